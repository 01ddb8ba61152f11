"""Audits without reference SQL files, checked against DuckDB computed here."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import duck, rows_of
from salesmith import jobs
from salesmith.sources.schemas import TABLES


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_data_quality_scorecard(spark, name):
    folder = data_dir(name)
    con = duck(folder)
    parts = []
    for table in TABLES:
        rel = con.sql(f"SELECT * FROM {table}")
        for col, dtype in zip(rel.columns, rel.dtypes):
            text = str(dtype) == "VARCHAR"
            padded = (f"count(*) FILTER (WHERE \"{col}\" <> trim(\"{col}\", ' '))" if text
                      else "NULL")
            blank = f"count(*) FILTER (WHERE trim(\"{col}\", ' ') = '')" if text else "NULL"
            parts.append(
                f"SELECT '{table}', '{col}', count(*), count(*) FILTER (WHERE \"{col}\" IS NULL), "
                f"count(DISTINCT \"{col}\"), {padded}, {blank} FROM {table}")
    expected = rows_of(con.sql(" UNION ALL ".join(parts)).fetchall())
    got = rows_of(tuple(r) for r in jobs.data_quality_scorecard(spark, folder).collect())
    assert got == expected


def test_check_bronze_schema_accepts_the_extracts(spark):
    rows = jobs.check_bronze_schema(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 32 and {r.status for r in rows} == {"ok"}


def test_preview_of_chosen_keys_shows_all_their_versions(spark):
    folder = data_dir("odd")
    every = jobs.preview_validity(spark, folder).collect()
    keys = sorted({r.prd_key for r in every if r.prd_key})[:3]
    chosen = jobs.preview_validity(spark, folder, keys).collect()
    assert rows_of(map(tuple, chosen)) == rows_of(tuple(r) for r in every if r.prd_key in keys)
