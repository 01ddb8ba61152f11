"""Property tests: column expressions against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmith.functions import amounts, dates

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ints = st.one_of(st.none(), st.integers(-2_000_000_000, 2_000_000_000))
small = st.one_of(st.none(), st.integers(-50, 50))
date_like = st.one_of(
    st.none(),
    st.integers(-99_999_999, 99_999_999),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d,
              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)))


def python_date(value):
    if value is None or not 10_000_000 <= value <= 99_999_999:
        return None
    try:
        return dt.date(value // 10000, value // 100 % 100, value % 100)
    except ValueError:
        return None


def python_sales(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    bad = s is None or s <= 0 or (expected is not None and s != expected)
    return expected if bad else s


def python_price(s, q, p):
    if p is not None and p > 0:
        return p
    if s is None or q is None or q == 0:
        return None
    quotient = abs(s) // abs(q)
    return quotient if (s >= 0) == (q >= 0) else -quotient


def python_months(a, b):
    if b < a:
        return -python_months(b, a)
    return (b.year - a.year) * 12 + b.month - a.month - (1 if b.day < a.day else 0)


@SETTINGS
@given(st.lists(date_like, min_size=1, max_size=40))
def test_integer_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(dates.parse_yyyymmdd("d")).collect()]
    assert got == [python_date(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=40))
def test_amount_and_price_repairs(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = df.select(amounts.repaired_sales("s", "q", "p"),
                    amounts.repaired_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [(python_sales(*r), python_price(*r)) for r in rows]


days = st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(days, days), min_size=1, max_size=40))
def test_completed_months(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(dates.completed_months(F.col("a"), F.col("b"))).collect()]
    assert got == [python_months(a, b) for a, b in pairs]


@SETTINGS
@given(st.lists(st.tuples(ints, st.one_of(st.none(), st.integers(-1000, 1000))),
                min_size=1, max_size=40))
def test_cent_ratios_round_half_away_from_zero(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(amounts.cents_ratio("n", "d")).collect()]
    expected = [None if n is None or not d else
                (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                for n, d in rows]
    assert got == expected
