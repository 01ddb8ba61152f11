"""Both reports, and the jobs that derive from them, against plain Python over the star schema."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salesmith import jobs
from salesmith.config import DEFAULT_AS_OF as AS_OF
from tests.conftest import data_dir

CENT = Decimal("0.01")


def months(start: dt.date | None, end: dt.date | None) -> int | None:
    """Completed months; negative if the end comes first."""
    if start is None or end is None:
        return None
    if end < start:
        return -months(end, start)
    return 12 * (end.year - start.year) + end.month - start.month - (end.day < start.day)


def total(values) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def ratio(total_sales, count, whole: bool) -> Decimal | None:
    """Sales per order or month: cut to whole units, or rounded to cents."""
    if total_sales is None or not count:
        return None
    if whole:
        return Decimal(abs(total_sales) // count * (1 if total_sales > 0 else -1)).quantize(CENT)
    return (Decimal(total_sales) / count).quantize(CENT, ROUND_HALF_UP)


def gathered(lines, keys, describe):
    """What every report needs of each group of lines."""
    groups = defaultdict(list)
    for line in lines:
        groups[describe(keys.get(line.customer_key if describe is customer else line.product_key))
               ].append(line)
    for group, members in groups.items():
        days = [m.order_date for m in members if m.order_date]
        first, last = min(days, default=None), max(days, default=None)

        def distinct(column):
            return len({getattr(m, column) for m in members} - {None})

        yield (group, total(m.sales_amount for m in members), total(m.quantity for m in members),
               months(first, last), last, distinct)


def customer(row):
    if row is None:
        return None, " ", None
    age = months(row.birth_date, AS_OF)
    return (row.customer_number, f"{row.first_name or ''} {row.last_name or ''}",
            None if age is None else age // 12)


def product(row):
    return (row.product_name, row.category, row.sub_category, row.cost) if row else (None,) * 4


def expected_customers(lines, keys):
    for group, sales, quantity, life, last, distinct in gathered(lines, keys, customer):
        age = 99 if group[2] is None else group[2]
        bands = ((20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (999, "50 and above"))
        segment = "New"
        if life is not None and life >= 12 and sales is not None:
            segment = "VIP" if sales > 5000 else "Regular"
        orders = distinct("order_number")
        yield (*group, next(name for limit, name in bands if age < limit), segment, last, orders, sales,
               quantity, distinct("product_key"), life,
               Decimal(0) if sales == 0 else ratio(sales, orders, whole=True),
               sales if life == 0 else ratio(sales, life, whole=False), months(last, AS_OF))


def expected_products(lines, keys):
    for group, sales, quantity, life, _, distinct in gathered(lines, keys, product):
        rank = ("High-Performer" if (sales or 0) > 50000 else
                "Mid-Range" if (sales or 0) >= 10000 else "Low-Performer")
        orders = distinct("order_number")
        yield (*group[:3], rank, group[3], life, distinct("customer_key"), orders, sales, quantity,
               ratio(sales, orders, whole=True) if orders else Decimal(0),
               Decimal(0) if life == 0 else ratio(sales, life, whole=False))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_reports(spark, sample):
    folder = data_dir(sample)
    lines = jobs.fact_sales(spark, folder).collect()
    customers = Counter(expected_customers(
        lines, {r.customer_key: r for r in jobs.dim_customers(spark, folder).collect()}))
    products = Counter(expected_products(
        lines, {r.product_key: r for r in jobs.dim_products(spark, folder).collect()}))

    def bag(df):
        return Counter(map(tuple, df.collect()))

    assert bag(jobs.report_customers(spark, folder)) == customers
    assert bag(jobs.report_products(spark, folder)) == products
    assert bag(jobs.report_customers_as_written(spark, folder)) == Counter(
        (*r[:9], r[9], *r[11:13]) for r in customers)
    assert bag(jobs.recency_months(spark, folder)) == Counter((*r[:3], r[5], r[13]) for r in customers)
    assert bag(jobs.customer_winback_list(spark, folder)) == Counter(
        (r[0], r[1], r[4], r[5], r[13], r[6], r[7]) for r in customers
        if r[0] is not None and r[13] is not None and r[13] >= 6)
    sums = {"sales": total(r.sales_amount for r in lines), "quantity": total(r.quantity for r in lines)}
    assert bag(jobs.report_reconciliation(spark, folder)) == Counter(
        (f"{side}_{what}", n, n, True) for side in ("customer", "product") for what, n in sums.items())
