"""Sales analytics over the star schema and the clean order lines.

Every job aggregates before it shuffles: per-key totals are computed with
partial (map-side) aggregation, and windows run over those small
aggregates (months, customer-months, product-days), never over raw lines
of one hot key. Scalars that a formula needs (the number of baskets, the
month range) come from a one-row aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.config import materialize
from salesmith.functions import codes, dates, segments
from salesmith.operators.joins import lookup
from salesmith.operators.keys import rows_before
from salesmith.plans.gold import Star

# --- monthly and yearly trends ----------------------------------------------


def sales_monthly_trend(star: Star) -> DataFrame:
    """Per order month: sales, units, distinct customers and orders."""
    dated = star.fact.where(F.col("order_date").isNotNull())
    # Lines of an order are added up first: counting two kinds of keys copies every row for each.
    orders = (dated.groupBy(dates.month_start("order_date").alias("order_month"), "order_number", "customer_key")
              .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity")))
    return (orders.groupBy("order_month")
            .agg(F.sum("sales").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 F.countDistinct("order_number").alias("total_orders")))


def sales_yearly_by_product(star: Star) -> DataFrame:
    """Each product's yearly sales against its own average and its previous year."""
    lines = star.fact.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    dim = star.products.df.select("product_key", "product_name")
    named = lookup(lines.select("product_key", "order_date", "sales_amount"), dim,
                   "product_key", "product_key", right_rows=star.products.rows, how="inner")
    yearly = (named.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name")
              .agg(F.sum("sales_amount").cast("long").alias("current_sales")))
    per_product = Window.partitionBy("product_name")
    by_year = per_product.orderBy("order_year")
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return (yearly
            .withColumn("avg_sales", F.avg("current_sales").over(per_product).cast("double"))
            .withColumn("py_sales", F.lag("current_sales").over(by_year))
            .select("order_year", "product_name", "current_sales", "avg_sales",
                    diff_avg.cast("double").alias("diff_avg"),
                    F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg")
                     .when(diff_avg == 0, "Avg").alias("avg_change"),
                    "py_sales",
                    diff_py.cast("long").alias("diff_py"),
                    F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease")
                     .when(diff_py == 0, "No Change").alias("py_change")))


def category_monthly_growth(star: Star) -> DataFrame:
    """Per category and order month: sales against the previous calendar month.

    ``prev_sales`` is NULL when the category had no dated line in the
    previous calendar month; ``growth_pct`` is NULL when there is nothing to
    compare with (no previous month, or previous sales NULL or 0).
    """
    dated = _with_product(star, ["category"]).where(F.col("order_date").isNotNull())
    monthly = (dated.groupBy("category", dates.month_start("order_date").alias("order_month"))
               .agg(F.sum("sales_amount").cast("long").alias("sales")))
    prev = monthly.select(F.col("category").alias("_cat"),
                          F.add_months("order_month", 1).alias("_month"),
                          F.col("sales").alias("prev_sales"))
    joined = monthly.join(prev, F.col("category").eqNullSafe(F.col("_cat"))
                          & (F.col("order_month") == F.col("_month")), "left")
    growth = F.when(F.col("prev_sales") != 0,
                    (F.col("sales") - F.col("prev_sales")) * F.lit(100.0) / F.col("prev_sales"))
    return joined.select("category", "order_month", "sales", "prev_sales",
                         growth.alias("growth_pct"))


def cumulative_monthly_sales(star: Star) -> DataFrame:
    """Running sales total and moving average price by month.

    The running window spans calendar months only (one row per month), so
    its single partition is bounded by the length of the history.
    """
    dated = star.fact.where(F.col("order_date").isNotNull())
    monthly = (dated.groupBy(dates.month_start("order_date").alias("order_month"))
               .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                    F.avg("price").alias("avg_price")))
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "order_month", "total_sales",
        F.sum("total_sales").over(upto).cast("long").alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(upto).alias("moving_avg_price"))


# --- part-to-whole and segments ---------------------------------------------


def _with_product(star: Star, cols: list[str]) -> DataFrame:
    return star.fact_with_product(*cols)


def _with_customer(star: Star, cols: list[str]) -> DataFrame:
    return star.fact_with_customer(*cols)


def category_share(star: Star) -> DataFrame:
    """Each category's sales and its percentage of all sales.

    The whole is the sum of the category totals (the categories partition the
    fact rows), so the fact is read once.
    """
    totals = (_with_product(star, ["category"]).groupBy("category")
              .agg(F.sum("sales_amount").cast("long").alias("total_sales")))
    whole = F.sum("total_sales").over(Window.partitionBy())
    share = F.when(whole != 0, F.col("total_sales") * F.lit(100.0) / whole)
    return totals.select("category", "total_sales", share.cast("double").alias("share_pct"))


def product_cost_bands(star: Star) -> DataFrame:
    """Current products per cost band."""
    return (star.products.df.groupBy(segments.cost_band("cost").alias("cost_band"))
            .agg(F.count(F.lit(1)).alias("products")))


def customer_lifetimes(star: Star) -> DataFrame:
    """Per non-NULL customer key: total sales, first and last order, lifespan."""
    return (star.fact.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"),
                 F.countDistinct("order_number").alias("total_orders"))
            .withColumn("lifespan", dates.completed_months("first_order", "last_order")))


def customer_spend_segments(star: Star) -> DataFrame:
    """Buying customers per value segment, each judged by its own key."""
    per_customer = customer_lifetimes(star)
    return (per_customer.groupBy(
                segments.customer_segment("lifespan", "total_sales").alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers")))


def sales_by_country(star: Star) -> DataFrame:
    """Sales, units, orders and buying customers per customer country."""
    return (_with_customer(star, ["country"]).groupBy("country")
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.countDistinct("order_number").alias("total_orders"),
                 F.countDistinct("customer_key").alias("total_customers")))


def customer_demographics_mix(star: Star, as_of: dt.date) -> DataFrame:
    """Customer dimension rows by country, gender and age group."""
    age = dates.completed_years("birth_date", dates.date_lit(as_of))
    return (star.customers.df
            .groupBy("country", "gender", segments.age_group(age).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("customers")))


def rollup_category_sales(star: Star) -> DataFrame:
    """Sales and units by subcategory, with category subtotals and a grand total."""
    lines = _with_product(star, ["category", "sub_category"])
    rolled = (lines.rollup("category", "sub_category")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("sales_amount").cast("long").alias("total_sales"),
                   F.sum("quantity").cast("long").alias("total_quantity")))
    level = (F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "category", "sub_category", "lines",
                         "total_sales", "total_quantity")


# --- rankings -----------------------------------------------------------------


def top_products_per_category(star: Star, top: int = 5) -> DataFrame:
    """The best-selling current products of each category, ties kept.

    ``rank() <= top`` lets Spark cut each category to its top rows before
    the shuffle (a partial group limit).
    """
    totals = (star.fact.where(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(F.sum("sales_amount").cast("long").alias("total_sales"))
              .where(F.col("total_sales").isNotNull()))
    dim = star.products.df.select("product_key", "product_name", "category")
    named = lookup(totals, dim, "product_key", "product_key", right_rows=star.products.rows)
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    ranked = named.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", "product_key", "product_name", "total_sales",
                         F.col("rank").cast("int").alias("rank"))


def top_customers(star: Star, top: int = 10) -> DataFrame:
    """The customers with the highest total sales, ties kept, with order counts.

    The global ``rank() <= top`` keeps only each partition's top rows before
    they meet in one task.
    """
    totals = (star.fact.where(F.col("customer_key").isNotNull())
              .groupBy("customer_key")
              .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                   F.countDistinct("order_number").alias("total_orders"))
              .where(F.col("total_sales").isNotNull()))
    w = Window.orderBy(F.col("total_sales").desc())
    ranked = totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    dim = star.customers.df.select(
        "customer_key", "customer_number",
        codes.full_name("first_name", "last_name").alias("customer_name"))
    named = ranked.join(dim, "customer_key")
    return named.select("customer_key", "customer_number", "customer_name", "total_sales",
                        "total_orders", F.col("rank").cast("int").alias("rank"))


# --- customer behaviour -----------------------------------------------------------


def _customer_months(star: Star) -> DataFrame:
    """Distinct (customer_key, order_month) with the month's sales, plus the
    customer's first order month (a window over a customer's months only)."""
    dated = star.fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    months = (dated.groupBy("customer_key", dates.month_start("order_date").alias("order_month"))
              .agg(F.sum("sales_amount").cast("long").alias("sales")))
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    return months.withColumn("cohort_month", first)


def customer_first_order_cohorts(star: Star) -> DataFrame:
    """Customers by first order month, and how many buy again in each later month."""
    months = _customer_months(star)
    since = (12 * (F.year("order_month") - F.year("cohort_month"))
             + F.month("order_month") - F.month("cohort_month")).cast("int")
    active = (months.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .withColumn("retention",
                        F.col("active_customers").cast("double") / F.col("cohort_size")))


def new_vs_returning_customers(star: Star) -> DataFrame:
    """Per month, first-time buyers against buyers seen in an earlier month."""
    months = _customer_months(star)
    is_new = F.col("order_month") == F.col("cohort_month")
    return (months.groupBy("order_month")
            .agg(F.count(F.when(is_new, 1)).alias("new_customers"),
                 F.count(F.when(~is_new, 1)).alias("returning_customers"),
                 F.sum(F.when(is_new, F.col("sales"))).cast("long").alias("new_sales"),
                 F.sum(F.when(~is_new, F.col("sales"))).cast("long").alias("returning_sales")))


def customer_purchase_intervals(star: Star) -> DataFrame:
    """Per customer: purchase days, first and last dates, average and largest gap."""
    dated = star.fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    days = dated.select("customer_key", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")))
    with_gap = days.withColumn("gap", gap)
    per = (with_gap.groupBy("customer_key")
           .agg(F.count(F.lit(1)).alias("purchase_days"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
                F.max("gap").cast("int").alias("max_gap_days")))
    span = F.datediff("last_order_date", "first_order_date")
    avg_gap = F.when(F.col("purchase_days") > 1, span / (F.col("purchase_days") - 1))
    return per.select("customer_key", "purchase_days", "first_order_date", "last_order_date",
                      avg_gap.cast("double").alias("avg_gap_days"), "max_gap_days")


def customer_rfm_measures(star: Star, as_of: dt.date) -> DataFrame:
    """Per non-NULL customer key: days since the last order, orders, sales."""
    per = customer_lifetimes(star)
    return per.select(
        "customer_key",
        F.datediff(dates.date_lit(as_of), F.col("last_order")).cast("int").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_sales").alias("monetary"))


def _score(df: DataFrame, value: str, name: str, descending: bool) -> DataFrame:
    before, total = rows_before(df, value, descending)
    score = F.when(F.col(value).isNotNull(),
                   1 + F.floor(F.col("_before") * 5 / F.lit(max(total, 1))))
    return (df.join(before, on=value, how="left")
              .withColumn(name, score.cast("int")).drop("_before"))


def customer_rfm_scores(star: Star, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 from exact rank shares.

    Each score counts the customers with a strictly better value through a
    distributed cumulative count over the value histogram.
    """
    # Checkpointed once: three scores read the per-customer measures.
    measures = materialize(customer_rfm_measures(star, as_of))
    scored = _score(measures, "recency_days", "r_score", descending=True)
    scored = _score(scored, "frequency", "f_score", descending=False)
    scored = _score(scored, "monetary", "m_score", descending=False)
    return scored.select("customer_key", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def segment_migration(star: Star) -> DataFrame:
    """How customers move between VIP, Regular and New from one year end to the next.

    Lines are first reduced to one row per (customer, year); each customer's
    years are then filled from its first year to the last year of the
    history, and the cumulative totals carried forward by a window over that
    customer's handful of years.
    """
    dated = star.fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    # One row per (customer, year), checkpointed: the last year and the
    # migration both read it, and the fact is scanned once.
    yearly = materialize(
        dated.groupBy("customer_key", F.year("order_date").alias("year"))
        .agg(F.sum("sales_amount").cast("long").alias("y_sales"),
             F.min("order_date").alias("y_first"),
             F.max("order_date").alias("y_last")))
    last_year = yearly.agg(F.max("year")).first()[0]
    if last_year is None:
        return star.fact.sparkSession.createDataFrame(
            [], "year int, from_segment string, to_segment string, customers long")
    first_years = yearly.groupBy("customer_key").agg(F.min("year").alias("first_year"))
    all_years = first_years.select(
        "customer_key",
        F.explode(F.sequence(F.col("first_year"), F.lit(last_year))).alias("year"))
    filled = all_years.join(yearly, ["customer_key", "year"], "left")
    upto = (Window.partitionBy("customer_key").orderBy("year")
            .rowsBetween(Window.unboundedPreceding, 0))
    cumulative = filled.select(
        "customer_key", "year",
        F.sum("y_sales").over(upto).alias("c_sales"),
        F.min("y_first").over(upto).alias("c_first"),
        F.max("y_last").over(upto).alias("c_last"))
    segment = segments.customer_segment(
        dates.completed_months("c_first", "c_last"), "c_sales")
    with_segment = cumulative.withColumn("to_segment", segment)
    prev = F.lag("to_segment").over(Window.partitionBy("customer_key").orderBy("year"))
    moved = with_segment.withColumn("from_segment", F.coalesce(prev, F.lit("none")))
    return (moved.groupBy(F.col("year").cast("int").alias("year"), "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


# --- estimates ------------------------------------------------------------------


def monthly_sales_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Next months' sales per category from a least-squares line over monthly history.

    The fit needs only per-category sums of y and t*y (months without sales
    add zero), so it is one aggregation; the sums over t are closed forms.
    """
    dated = _with_product(star, ["category"]).where(F.col("order_date").isNotNull())
    # One row per (category, month), checkpointed: the month range and the
    # fit both read it, and the fact is scanned once.
    monthly = materialize(
        dated.groupBy("category", dates.month_start("order_date").alias("month"))
        .agg(F.sum(F.coalesce(F.col("sales_amount"), F.lit(0))).cast("long").alias("y")))
    bounds = monthly.agg(F.min("month"), F.max("month")).first()
    if bounds[0] is None:
        return star.fact.sparkSession.createDataFrame(
            [], "category string, forecast_month date, forecast double")
    start = bounds[0]
    m = (bounds[1].year - start.year) * 12 + bounds[1].month - start.month + 1
    t = (12 * (F.year("month") - start.year) + F.month("month") - start.month)
    sums = (monthly.groupBy("category")
            .agg(F.sum("y").cast("double").alias("sy"),
                 F.sum(t * F.col("y")).cast("double").alias("sty")))
    st = m * (m - 1) / 2.0
    stt = (m - 1) * m * (2 * m - 1) / 6.0
    denom = m * stt - st * st
    slope = (F.lit(0.0) if m == 1 or denom == 0
             else (F.lit(float(m)) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(denom))
    fitted = sums.withColumn("b", slope).withColumn(
        "a", (F.col("sy") - F.col("b") * F.lit(st)) / F.lit(float(m)))
    steps = fitted.select("category", "a", "b",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = F.lit(m - 1) + F.col("h")
    return steps.select(
        "category",
        F.add_months(dates.date_lit(start), ahead.cast("int")).alias("forecast_month"),
        (F.col("a") + F.col("b") * ahead).cast("double").alias("forecast"))


def approx_distinct_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++), exact line counts."""
    dated = star.fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return (dated.groupBy(dates.month_start("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double")
                 .alias("approx_customers"),
                 F.count(F.lit(1)).alias("lines")))


def sampled_category_sales(star: Star, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Estimate sales per category from a stratified random sample of lines.

    Each category (stratum) is sampled at about ``fraction``, and its sales are
    scaled by the share of its lines that was really drawn; a category without a
    drawn line has no estimate. The draw is a hash of the seed and the line's
    values, so it does not depend on partitioning or task order: a task
    recomputed after a lost executor draws exactly the same lines.
    """
    lines = _with_product(star, ["category"])
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in lines.columns]), F.lit(scale))
    drawn = draw < F.lit(int(round(fraction * scale)))
    per = (lines.groupBy("category")
           .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(drawn, 1)).alias("sampled_lines"),
                F.sum(F.when(drawn, F.col("sales_amount"))).cast("long").alias("sampled_sales")))
    share = F.when(F.col("sampled_lines") > 0, F.col("sampled_lines") / F.col("lines"))
    return per.select("category", "lines", "sampled_lines", "sampled_sales",
                      (F.col("sampled_sales") / share).alias("estimated_sales"),
                      share.alias("fraction"))


def customer_kmeans_segments(star: Star, as_of: dt.date, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buying customers by recency, frequency and spend with k-means.

    Features are log-scaled and standardized; training and assignment run
    in Spark ML. Customers with a missing measure get no cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Checkpointed once: scaling, training, assignment and the final join all
    # read the per-customer measures.
    measures = materialize(customer_rfm_measures(star, as_of))
    complete = measures.where(F.col("recency_days").isNotNull()
                              & F.col("monetary").isNotNull())
    features = complete.select(
        "customer_key",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    assigned = model.transform(features).select("customer_key",
                                                F.col("cluster").cast("int").alias("cluster"))
    return (measures.join(assigned, "customer_key", "left")
            .select("customer_key", "recency_days", "frequency", "monetary", "cluster"))
