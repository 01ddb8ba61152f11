"""Hand-built edge cases for the cleaning expressions and generic operators."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from salesmith.functions import amounts, codes, dates
from salesmith.operators.distribution import nearest_rank_percentiles
from salesmith.operators.joins import lookup, row_bytes_bound
from salesmith.operators.keys import number_rows, rank_asc, rank_desc, rows_before
from salesmith.operators.ordering import asc_last
from salesmith.plans import silver

LOAD = dt.datetime(2025, 1, 1)


def test_sales_and_price_repair(spark):
    # (sales, quantity, price) -> (expected sales, expected price)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)), ((25, 2, None), (25, 12)), ((50, 2, -10), (20, 25)),
        ((20, 2, 0), (0, 10)), ((-25, 2, None), (None, -12)), ((None, 2, -10), (20, None)),
        ((None, 2, None), (None, None)), ((20, 0, None), (20, None)), ((20, None, None), (20, None)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "s int, q int, p int")
    got = df.select(amounts.repaired_sales("s", "q", "p").alias("s"),
                    amounts.repaired_price("s", "q", "p").alias("p")).collect()
    assert [tuple(r) for r in got] == [e for _, e in cases]


def test_newest_customer_record_wins_and_undated_beats_dated(spark):
    rows = [(1, "CU1", "a", "x", "S", "M", dt.date(2020, 1, 1)),
            (1, "CU1", "b", "x", "S", "M", dt.date(2021, 1, 1)),
            (2, "CU2", "c", "y", "M", "F", dt.date(2021, 1, 1)),
            (2, "CU2", "d", "y", "M", "F", None),
            (None, "CU3", "e", "z", "M", "F", dt.date(2021, 1, 1))]
    raw = spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, "
                                      "cst_lastname string, cst_marital string, cst_gndr string, "
                                      "cst_create_date date")
    got = {r.cst_id: r.cst_firstname for r in silver.silver_customers(raw, LOAD).collect()}
    assert got == {1: "b", 2: "d"}


def test_code_decoding(spark):
    df = spark.createDataFrame([(" s",), ("m ",), ("X",), ("",), (None,), (" f ",), ("male",),
                                ("Male",)], "v string")
    got = df.select(codes.decode_marital("v"), codes.decode_crm_gender("v"),
                    codes.decode_erp_gender("v")).collect()
    assert [tuple(r) for r in got] == [
        ("Single", "n/a", "n/a"), ("Married", "Male", "Male"), ("n/a", "n/a", "n/a"),
        ("n/a", "n/a", "n/a"), ("n/a", "n/a", "n/a"), ("n/a", "Female", "Female"),
        ("n/a", "n/a", "Male"), ("n/a", "n/a", "Male")]


def test_country_and_keys(spark):
    df = spark.createDataFrame([(" USA ",), ("us",), ("  ",), (None,), ("DE",), (" France",)],
                               "v string")
    assert [r[0] for r in df.select(codes.normalize_country("v")).collect()] == [
        "United States", "us", "n/a", "n/a", "Germany", "France"]
    keys = spark.createDataFrame([("AA-BB-P-1",), ("AB",), ("NASCU1",), ("nasCU1",),
                                  ("NASNAS1",), ("C-U-1",)], "k string")
    got = keys.select(codes.category_id("k"), codes.product_number("k"),
                      codes.strip_key_prefix("k", "NAS"), codes.strip_key_separators("k")).collect()
    assert got[0][:2] == ("AA_BB", "P-1")
    assert got[1][:2] == ("AB", "")
    assert [r[2] for r in got[2:5]] == ["CU1", "nasCU1", "NAS1"]
    assert got[5][3] == "CU1"


def test_integer_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (2024011,), (None,), (20230229,),
                                (20231332,), (-2024010,)], "d int")
    got = [r[0] for r in df.select(dates.parse_yyyymmdd("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_completed_months_and_years(spark):
    pairs = [("2023-01-15", "2023-02-14", 0), ("2023-01-15", "2023-02-15", 1),
             ("2023-01-31", "2023-02-28", 0), ("2020-02-29", "2023-02-28", 35),
             ("2023-03-15", "2023-01-16", -1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(dates.completed_months(F.col("a").cast("date"),
                                                          F.col("b").cast("date"))).collect()]
    assert got == [m for _, _, m in pairs]


def test_validity_rebuild(spark):
    ts = dt.datetime
    rows = [(1, "AA-BB-P-1", "n", 1, "R", ts(2019, 3, 1), None),
            (2, "AA-BB-P-1", "n", 1, "R", ts(2020, 3, 1, 10, 30), None),
            (3, "AA-CC-P-1", "n", 1, "R", ts(2019, 3, 1), None),
            (4, "AA-CC-P-1", "n", 1, "R", None, None),
            (5, "AA-DD-P-2", "n", None, "r ", ts(2019, 3, 1), ts(2018, 1, 1))]
    raw = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_nm string, prd_cost int, "
                                      "prd_line string, prd_start_dt timestamp_ntz, "
                                      "prd_end_dt timestamp_ntz")
    got = {r.prd_id: r for r in silver.silver_products(raw, LOAD).collect()}
    assert got[1].prd_end_dt == ts(2020, 2, 29)
    assert got[2].prd_end_dt is None and got[2].prd_start_dt == ts(2020, 3, 1)
    assert got[3].prd_end_dt is None and got[4].prd_end_dt is None
    assert got[5].prd_end_dt is None and got[5].prd_cost == 0 and got[5].prd_line == "Road"
    assert got[1].cat_id == "AA_BB" and got[3].cat_id == "AA_CC" and got[1].prd_key == "P-1"


def test_number_rows_is_gapless_under_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string")
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    for parts in (1, 3, 11):
        numbered = number_rows(df.repartition(parts), asc_last("k", "s"), "key")
        got = sorted((r.key, r.k, r.s) for r in numbered.df.collect())
        assert numbered.rows == 3000
        assert [g[0] for g in got] == list(range(1, 3001))
        assert [(g[1], g[2]) for g in got] == expected


def test_rows_before_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, *range(20)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    present = [v for v in values if v is not None]
    for descending in (False, True):
        before, total = rows_before(df, "v", descending)
        got = {r.v: r._before for r in before.collect()}
        assert total == len(present)
        for v, b in got.items():
            assert b == sum(1 for x in present if (x > v if descending else x < v))


def test_shuffled_lookup_keeps_group_columns(spark):
    """On either side, and also as the key."""
    def rows(df):
        return set(map(tuple, df.collect()))

    fact = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "_group int, v string")
    dim = spark.createDataFrame([(1, 7), (2, 8)], "k int, other int")
    found = lookup(fact, dim, "_group", "k", right_rows=2, broadcast_bytes=0)
    assert rows(found) == rows(lookup(fact, dim, "_group", "k"))
    named = dim.withColumnRenamed("other", "_group")
    lines = fact.withColumnRenamed("_group", "n")
    found = lookup(lines, named, "n", "k", right_rows=2, broadcast_bytes=0)
    assert rows(found) == rows(lookup(lines, named, "n", "k"))


def test_shuffled_lookup_equals_plain_join(spark):
    rnd = random.Random(5)
    fact = spark.createDataFrame(
        [(rnd.choice([1, 1, 1, 2, 3, None, 9]), i) for i in range(2000)], "k int, i int")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (3, "three-b")],
                                "dk int, name string")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    plain = rows(lookup(fact, dim, "k", "dk"))
    shuffled = rows(lookup(fact, dim, "k", "dk", right_rows=4, broadcast_bytes=0))
    unknown = rows(lookup(fact, dim, "k", "dk"))
    assert unknown == plain
    assert plain == shuffled
    assert len(plain) == 2000 + sum(1 for r in plain if r[0] == 3) // 2


def test_nearest_rank_percentiles(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(-5, 30)) for g in range(3) for _ in range(rnd.randint(1, 200))]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v",
                                                    {"p50": (1, 2), "p90": (9, 10)}).collect()}
    for g, items in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        vals = sorted(v for _, v in items)
        n = len(vals)
        p50 = min(d for d in vals if 2 * sum(1 for x in vals if x <= d) >= n)
        p90 = min(d for d in vals if 10 * sum(1 for x in vals if x <= d) >= 9 * n)
        assert (got[g].rows, got[g].p50, got[g].p90) == (n, p50, p90)


def test_ranks_count_strictly_better_rows(spark):
    values = [5, 3, 5, None, 9, 3, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    desc = {r.i: r.rank for r in rank_desc(df, "v").collect()}
    asc = {r.i: r.rank for r in rank_asc(df, "v").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert desc[i] is None and asc[i] is None
        else:
            assert desc[i] == 1 + sum(1 for x in present if x > v)
            assert asc[i] == 1 + sum(1 for x in present if x < v)


def test_row_size_bound_counts_text_at_its_cap(spark):
    schema = spark.createDataFrame([], "k long, name string, d date").schema
    assert row_bytes_bound(schema) == 8 + 404 + 4 + 3 * 8


def test_fact_through_shuffle_equals_broadcast_plan(spark):
    import contextlib
    import io

    from conftest import data_dir
    from salesmith.plans import gold
    from salesmith.sources.extracts import Extracts

    tables = silver.silver_tables(Extracts(spark, data_dir("sf0.01")), dt.date(2025, 1, 1), LOAD)
    customers = gold.dim_customers(tables["crm_cust_info"], tables["erp_cust_az12"],
                                   tables["erp_loc_a101"])
    products = gold.dim_products(tables["crm_prd_info"], tables["erp_px_cat_g1v2"])
    lines = tables["crm_sales_details"]
    broadcast = gold.fact_sales(lines, products, customers)
    shuffled = gold.fact_sales(lines, products, customers, broadcast_bytes=0)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        shuffled.explain()
    assert out.getvalue().count("SortMergeJoin") >= 2

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(shuffled) == rows(broadcast)


def test_balanced_validity_equals_per_key_window(spark):
    from conftest import data_dir
    from salesmith.operators.ordering import close_validity, next_in_order, version_order
    from salesmith.sources.extracts import Extracts

    rnd = random.Random(13)
    ts = dt.datetime
    # One heavy key holding most rows, NULL keys, repeated rows, missing starts.
    rows = [(i, rnd.choice(["HEAVY"] * 8 + ["a", "b", None]), "n", rnd.choice([1, 2, None]),
             "R", rnd.choice([None, ts(2019, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))]),
             None) for i in range(4000)]
    rows += rows[:50]
    schema = ("prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    frames = [spark.createDataFrame(rows, schema).repartition(7),
              Extracts(spark, data_dir("odd")).products]
    for df in frames:
        tiebreak = silver.PRODUCT_TIEBREAK
        split = close_validity(df, "prd_key", "prd_start_dt", tiebreak, "end")
        following = next_in_order(df, ["prd_key"], version_order("prd_start_dt", tiebreak),
                                  "prd_start_dt", "_next")
        plain = following.withColumn("end", F.date_sub(F.col("_next").cast("date"), 1)).drop("_next")
        assert sorted(map(repr, plain.collect())) == sorted(map(repr, split.collect()))


def test_balanced_cost_history_equals_per_key_window(spark):
    from conftest import data_dir
    from salesmith.operators.ordering import previous_in_order, version_order
    from salesmith.plans.versions import price_change_history
    from salesmith.sources.extracts import Extracts

    raw = Extracts(spark, data_dir("odd")).products
    order = version_order("prd_start_dt", silver.PRODUCT_TIEBREAK)
    costed = raw.withColumn("cost", F.coalesce("prd_cost", F.lit(0)))
    plain = previous_in_order(costed, ["prd_key"], order, "cost", "prev")
    expected = plain.select("prd_id", "cost", F.col("prev").cast("int"))
    found = price_change_history(raw).select("prd_id", "prd_cost", "prev_cost")
    assert sorted(map(tuple, expected.collect()), key=repr) == sorted(
        map(tuple, found.collect()), key=repr)


def test_reload_replaces_an_emptied_month(spark, scratch):
    from salesmith.plans import incremental
    from salesmith.sources.schemas import SILVER_SCHEMAS

    def lines(*days):
        rows = [("SO1", "P", 1, day, None, None, 5, 1, 5, LOAD) for day in days]
        return spark.createDataFrame(rows, SILVER_SCHEMAS["crm_sales_details"])

    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    incremental.write_sales_months(lines(may, may, june, None), scratch)
    incremental.write_sales_months(lines(june, june), scratch, [may, None])
    stored = {r.order_month: r.rows for r in incremental.month_partitions(spark, scratch).collect()}
    assert stored == {june: 1}


def test_preview_validity_of_listed_keys(spark):
    from conftest import data_dir
    from salesmith.plans.audits import preview_validity
    from salesmith.sources.extracts import Extracts

    raw = Extracts(spark, data_dir("sf0.001")).products
    everything = preview_validity(raw).collect()
    keys = sorted({r.prd_key for r in everything if r.prd_key})[:5]
    listed = preview_validity(raw, keys).collect()
    assert sorted(map(repr, listed)) == sorted(repr(r) for r in everything if r.prd_key in keys)
