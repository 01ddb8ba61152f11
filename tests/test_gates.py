"""Every line of a load ends in the sales table or in the holding table, once."""

from collections import Counter

from salesmith import jobs
from salesmith.config import DEFAULT_LOAD_TIME
from salesmith.plans import gates, silver
from salesmith.sources.extracts import Extracts
from salesmith.sources.storage import LayerStore
from tests.conftest import data_dir


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_loads_are_gated_once_in_any_number_of_runs(spark, scratch):
    folder = data_dir("odd")
    extracts = Extracts(spark, folder)
    sent, lines = extracts.sales_loads, jobs.silver_sales(spark, folder)
    known = jobs.silver_customers(spark, folder), jobs.silver_products(spark, folder)
    store = LayerStore(spark, scratch)
    gates.start_gate(store, lines, sent)
    # A share of bad lines that some loads reach and others don't.
    rated = sorted(r.bad_lines * 100 // r.lines for r in jobs.gate_sales_loads(spark, folder).collect())
    limit = rated[len(rated) // 2]
    gates.gate_loads(store, sent.where("load_date < '2025-06-01'"), *known, DEFAULT_LOAD_TIME, limit)
    ledger = bag(gates.gate_loads(store, sent, *known, DEFAULT_LOAD_TIME, limit))
    assert bag(gates.gate_loads(store, sent, *known, DEFAULT_LOAD_TIME, limit)) == ledger
    assert ledger == bag(jobs.gate_sales_loads(spark, folder, max_bad_pct=limit))
    taken = [row[0] for row in ledger if row[8]]
    assert 0 < len(taken) < len(ledger)
    accepted = sent.where(sent.load_date.isin(taken))
    assert bag(gates.held_sales(store)) == bag(sent.where(~sent.load_date.isin(taken)))
    assert bag(gates.accepted_sales(store)) == bag(
        lines.unionByName(silver.silver_sales(accepted, DEFAULT_LOAD_TIME)))
