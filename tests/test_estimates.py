"""Jobs whose answers are estimates or mined sets, checked against exact
brute-force answers computed independently in DuckDB or Python."""

from __future__ import annotations

import itertools

import pytest

from conftest import data_dir
from oracle import duck
from salesmith import jobs
from salesmith.config import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from salesmith.plans.sql import reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_top_products(spark, folder):
    got = {r.product_number: r.est_lines for r in jobs.approx_top_products(spark, folder).collect()}
    counts = dict(duck(folder).sql(
        "SELECT sls_prd_key, count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    for key, n in counts.items():
        if n * 100 >= total:
            assert key in got
        if n * 1000 < 9 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) * 1000 <= total


def _baskets(folder):
    lines = reference_sql("silver_sales", DEFAULT_AS_OF, DEFAULT_LOAD_TIME)
    rows = duck(folder).sql(
        f"SELECT sls_ord_nm, list(DISTINCT sls_prd_key) FROM ({lines}) s "
        f"WHERE sls_ord_nm IS NOT NULL AND sls_prd_key IS NOT NULL GROUP BY 1").fetchall()
    return [frozenset(items) for _, items in rows]


def test_sampled_category_sales_full_fraction_is_exact(spark):
    folder = data_dir("sf0.01")
    full = {r.category: r for r in jobs.sampled_category_sales(spark, folder, fraction=1.0).collect()}
    share = {r.category: r.total_sales for r in jobs.category_share(spark, folder).collect()}
    assert {c: r.sampled_sales for c, r in full.items()} == share
    tenth = {r.category: r for r in jobs.sampled_category_sales(spark, folder, fraction=0.1).collect()}
    total_est = sum(r.estimated_sales or 0 for r in tenth.values())
    total = sum(v or 0 for v in share.values())
    assert abs(total_est - total) < 0.15 * total


def test_kmeans_assigns_every_measured_customer(spark):
    folder = data_dir("sf0.01")
    rows = jobs.customer_kmeans_segments(spark, folder).collect()
    measured = [r for r in rows if r.recency_days is not None and r.monetary is not None]
    assert measured and all(r.cluster is not None and 0 <= r.cluster < 4 for r in measured)
    assert len({r.cluster for r in measured}) == 4
    assert len(rows) == len({r.customer_key for r in rows})


def test_repurchase_scores_are_higher_for_buyers(spark):
    import datetime as dt

    folder, cutoff = data_dir("sf0.01"), dt.date(2023, 7, 1)
    rows = jobs.customer_repurchase_scores(spark, folder, cutoff).collect()
    by_bought = {b: [r.score for r in rows if r.bought is b] for b in (True, False)}
    mean = {b: sum(v) / len(v) for b, v in by_bought.items()}
    assert all(0 <= r.score <= 1 for r in rows) and mean[True] > mean[False]
