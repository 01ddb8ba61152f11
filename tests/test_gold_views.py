"""Gold as views: equal to the built tables, and always over the current silver rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmith import jobs
from salesmith.config import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from salesmith.plans import gold, silver
from salesmith.sources import catalog
from salesmith.sources.extracts import Extracts
from salesmith.sources.storage import LayerStore
from tests.conftest import data_dir


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_views_follow_silver_and_refreshes_are_whole(spark, scratch):
    folder, prefix = data_dir("odd"), "salesmith_views_"
    rows = {(r.layer, r.object_name): r for r in jobs.rebuild_layers(
        spark, folder, prefix=prefix, recreate=True, root=scratch).collect()}
    extracts = Extracts(spark, folder)
    lines, sent = extracts.sales.count(), extracts.sales_loads.count()
    assert len(rows) == 15
    for layer in ("bronze", "silver"):
        sales = rows[layer, "crm_sales_details"]
        assert (sales.kind, sales.first_rows, sales.second_rows) == ("table", lines, lines + sent)
    assert rows["gold", "fact_sales"].kind == "view"

    tables = silver.silver_tables(extracts, DEFAULT_AS_OF, DEFAULT_LOAD_TIME)
    tables["crm_sales_details"] = silver.silver_sales(extracts.sales.unionByName(
        extracts.sales_loads.drop("arrival_id", "load_date")), DEFAULT_LOAD_TIME)
    star = gold.build_star(tables)
    for view, df in (("dim_customers", star.dim_customers), ("dim_products", star.dim_products),
                     ("fact_sales", star.fact)):
        found = spark.newSession().table(f"{prefix}gold.{view}")
        assert found.columns == df.columns and bag(found) == bag(df)

    # A made-up order number of 51 letters stops the refresh of both tables.
    name = f"{prefix}silver.crm_sales_details"
    store = LayerStore(spark, scratch)
    long = spark.table(name).limit(1).withColumn("sls_ord_nm", F.lit("x" * 51))
    other = f"{prefix}silver.erp_px_cat_g1v2"
    before = bag(spark.table(other))
    with pytest.raises(Exception, match="over 50 characters"):
        catalog.full_refresh(spark, store, {name: long, other: spark.table(other).limit(0)})
    assert spark.table(name).count() == lines + sent and bag(spark.table(other)) == before
    with pytest.raises(ValueError, match="columns"):
        catalog.full_refresh(spark, store, {name: long.drop("sls_price")})


def test_layers_are_cleared_only_on_request(spark, scratch):
    prefix = "salesmith_clear_"
    catalog.create_layers(spark, prefix)
    spark.range(3).write.parquet(f"{scratch}/kept")
    catalog.publish_table(spark, f"{prefix}bronze.numbers", f"{scratch}/kept")
    catalog.publish_view(spark, f"{prefix}gold.numbers", f"SELECT * FROM {prefix}bronze.numbers")
    catalog.create_layers(spark, prefix)
    assert spark.table(f"{prefix}gold.numbers").count() == 3
    catalog.clear_layers(spark, prefix + "other_")
    assert spark.table(f"{prefix}gold.numbers").count() == 3
    catalog.clear_layers(spark, prefix)
    assert not spark.catalog.listTables(f"{prefix}bronze") + spark.catalog.listTables(f"{prefix}gold")
    assert spark.read.parquet(f"{scratch}/kept").count() == 3
