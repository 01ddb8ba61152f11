"""Data-quality checks and audits of the raw extracts and of each layer.

Checks count findings with one aggregation pass per table wherever the
questions share a table; several counts become rows with ``stack``. Key
lookups against a dimension use distinct key sets, so a flag never
multiplies a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import materialize
from salesmith.functions import amounts, codes, dates
from salesmith.operators.joins import lookup
from salesmith.operators.keys import Numbered
from salesmith.operators.ordering import close_validity
from salesmith.plans import silver
from salesmith.plans.gold import Star
from salesmith.sources.schemas import BRONZE_SCHEMAS, TABLES


def _stack(df: DataFrame, keep: Sequence[str], names: Sequence[str],
           columns: Sequence[Sequence[str]], out: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per name (``keep`` columns repeated)."""
    parts = []
    for name, cols in zip(names, columns):
        parts.append(f"'{name}'")
        parts.extend(f"`{c}`" for c in cols)
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out)})"
    return df.selectExpr(*[f"`{k}`" for k in keep], expr)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


# --- schema -------------------------------------------------------------------


def schema_report(spark: SparkSession, actual: dict[str, DataFrame]) -> DataFrame:
    """Expected bronze columns against the extracts' actual columns.

    Only schemas are compared (metadata, no data is read).
    """
    rows = []
    for table in TABLES:
        expected = {f.name: f.dataType.simpleString() for f in BRONZE_SCHEMAS[table].fields}
        found = {f.name: f.dataType.simpleString() for f in actual[table].schema.fields}
        for name in list(expected) + [n for n in found if n not in expected]:
            e, a = expected.get(name), found.get(name)
            status = ("ok" if e == a else "missing" if a is None else "extra" if e is None
                      else "type_mismatch")
            rows.append((table, name, e, a, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "actual_type string, status string")


class SchemaMismatch(ValueError):
    """Raised when an extract's columns or types differ from its bronze schema."""


def require_bronze_schema(actual: dict[str, DataFrame]) -> None:
    """Refuse to load when any extract differs from its bronze schema."""
    problems = []
    for table in TABLES:
        expected = [(f.name, f.dataType.simpleString()) for f in BRONZE_SCHEMAS[table].fields]
        found = [(f.name, f.dataType.simpleString()) for f in actual[table].schema.fields]
        if sorted(expected) != sorted(found):
            problems.append(f"{table}: expected {expected}, found {found}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


# --- raw customer and product checks -------------------------------------------


def check_duplicate_keys(raw: DataFrame, key: str = "cst_id") -> DataFrame:
    """Key values held by two or more rows, and the NULL key if any row lacks one."""
    counted = raw.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | F.col(key).isNull())


def validate_product_extract(raw: DataFrame) -> DataFrame:
    """Duplicate ids, line profile, padded names and bad costs, as findings."""
    dup = (raw.groupBy("prd_id").agg(F.count(F.lit(1)).alias("rows"))
           .where((F.col("rows") > 1) | F.col("prd_id").isNull())
           .select(F.lit("duplicate_id").alias("check"),
                   F.col("prd_id").cast("string").alias("value"), "rows"))
    lines = (raw.groupBy("prd_line").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("line_profile").alias("check"), F.col("prd_line").alias("value"),
                     "rows"))
    padded = (raw.where(F.col("prd_nm") != codes.trim_spaces("prd_nm"))
              .groupBy("prd_nm").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("padded_name").alias("check"), F.col("prd_nm").alias("value"),
                      "rows"))
    cost = (raw.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull())
            .groupBy("prd_cost").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("bad_cost").alias("check"),
                    F.col("prd_cost").cast("string").alias("value"), "rows"))
    return dup.unionByName(lines).unionByName(padded).unionByName(cost)


def preview_validity(raw: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Raw product versions with the end date the load would rebuild.

    Only rows of the listed keys are read on, always with all rows of a key.
    ``keys=None`` previews every key.
    """
    if keys is not None:
        raw = raw.where(F.col("prd_key").isin(list(keys)))
    rebuilt = close_validity(raw, "prd_key", "prd_start_dt", silver.PRODUCT_TIEBREAK,
                             "new_prd_end_date")
    return rebuilt.select("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                          "prd_start_dt", "prd_end_dt", "new_prd_end_date")


def validity_anomalies(raw: DataFrame) -> DataFrame:
    """Per raw product key: versions, reversed and open raw ranges, missing
    starts, and how many category prefixes share its product number."""
    per_key = (raw.groupBy("prd_key")
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.count(F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), 1))
                     .alias("end_before_start"),
                    F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open_in_raw"),
                    F.count(F.when(F.col("prd_start_dt").isNull(), 1)).alias("null_starts"))
               .withColumn("_number", codes.product_number("prd_key")))
    sharing = (per_key.where(F.col("prd_key").isNotNull())
               .groupBy("_number").agg(F.count(F.lit(1)).alias("_prefixes")))
    joined = per_key.join(sharing, "_number", "left")
    return joined.select("prd_key", "versions", "end_before_start", "open_in_raw",
                         "null_starts",
                         F.coalesce(F.col("_prefixes"), F.lit(1)).cast("long").alias("prefixes"))


def customer_dedup_audit(raw: DataFrame) -> DataFrame:
    """Per customer id sent more than once: records, distinct records, the
    creation date the load kept, the latest date, and whether an undated
    record won."""
    full_row = F.struct(*[F.col(c) for c in raw.columns])
    per = (raw.where(F.col("cst_id").isNotNull()).groupBy("cst_id")
           .agg(F.count(F.lit(1)).alias("raw_rows"),
                F.countDistinct(full_row).alias("distinct_rows"),
                F.count("cst_create_date").alias("_dated"),
                F.max("cst_create_date").alias("latest_dated"))
           .where(F.col("raw_rows") >= 2))
    has_undated = F.col("_dated") < F.col("raw_rows")
    return per.select(
        "cst_id", "raw_rows", "distinct_rows",
        F.when(~has_undated, F.col("latest_dated")).alias("kept_create_date"),
        "latest_dated",
        (has_undated & (F.col("_dated") > 0)).alias("undated_won"))


# --- raw sales checks ----------------------------------------------------------------

DATE_COLUMNS = {"order": "sls_order_dt", "ship": "sls_ship_dt", "due": "sls_due_dt"}


def sales_date_anomalies(raw: DataFrame) -> DataFrame:
    """Lines per kind of date defect, every (column, problem) pair listed."""
    aggs: list[Column] = []
    names: list[str] = []
    for label, col in DATE_COLUMNS.items():
        c = F.col(col)
        text = c.cast("string")
        problems = {
            "null": c.isNull(),
            "zero": c == 0,
            "wrong_length": (c != 0) & (F.length(text) != 8),
            "impossible": (F.length(text) == 8) & F.try_to_date(text, "yyyyMMdd").isNull(),
        }
        for problem, cond in problems.items():
            names.append(f"{label}|{problem}")
            aggs.append(F.count(F.when(cond, 1)).alias(f"{label}|{problem}"))
    order = dates.parse_yyyymmdd("sls_order_dt")
    for label in ("ship", "due"):
        other = dates.parse_yyyymmdd(DATE_COLUMNS[label])
        names.append(f"{label}|before_order")
        aggs.append(F.count(F.when(other < order, 1)).alias(f"{label}|before_order"))
    wide = raw.agg(*aggs)
    stacked = _stack(wide, [], names, [[n] for n in names], ["_pair", "rows"])
    return stacked.select(F.split("_pair", r"\|")[0].alias("date_column"),
                          F.split("_pair", r"\|")[1].alias("problem"),
                          F.col("rows").cast("long").alias("rows"))


def sales_amount_repairs(raw: DataFrame) -> DataFrame:
    """Lines touched by each amount and price repair, and lines left inconsistent."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    clean_s = amounts.repaired_sales(s, q, p)
    clean_p = amounts.repaired_price(s, q, p)
    replaced = s.isNull() | (s <= 0) | (s != amounts.expected_sales(q, p))
    kinds = {
        "sales_replaced": F.coalesce(replaced, F.lit(False)),
        "price_replaced": p.isNull() | (p <= 0),
        "sales_missing": clean_s.isNull(),
        "price_missing": clean_p.isNull(),
        "still_inconsistent": (clean_s.isNotNull() & q.isNotNull() & clean_p.isNotNull()
                               & (clean_s != q * clean_p)),
    }
    change = (clean_s - s).cast("long")
    aggs = []
    for kind, cond in kinds.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"{kind}_rows"))
        aggs.append(F.sum(F.when(cond, change)).alias(f"{kind}_change"))
    wide = raw.agg(*aggs)
    stacked = _stack(wide, [], list(kinds), [[f"{k}_rows", f"{k}_change"] for k in kinds],
                     ["kind", "rows", "amount_change"])
    return stacked.select("kind", F.col("rows").cast("long"),
                          F.col("amount_change").cast("long"))


def bad_sales_reasons(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines with ``reasons``: why each cannot be loaded cleanly (may be empty).

    The unknown customer ids and product numbers are found first. They are few as a rule,
    and then the lines needn't be shuffled to be marked.
    """
    def unknown(column: str, known: DataFrame, key: str, name: str) -> Numbered:
        ids = raw.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        found = materialize(ids.join(known.select(key), F.col(name) == F.col(key), "left_anti"))
        return Numbered(found, found.count())

    no_customer = unknown("sls_cust_id", customers, "cst_id", "_no_cst")
    no_product = unknown("sls_prd_key", products, "prd_key", "_no_prd")
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    flagged = lookup(lookup(raw, no_customer.df, "sls_cust_id", "_no_cst", right_rows=no_customer.rows),
                     no_product.df, "sls_prd_key", "_no_prd", right_rows=no_product.rows)
    reasons = F.array_compact(F.array(
        F.when(dates.parse_yyyymmdd("sls_order_dt").isNull(), F.lit("bad_order_date")),
        F.when(amounts.repaired_sales(s, q, p).isNull(), F.lit("no_amount")),
        F.when(amounts.repaired_price(s, q, p).isNull(), F.lit("no_price")),
        F.when(F.col("sls_cust_id").isNull() | F.col("_no_cst").isNotNull(), F.lit("unknown_customer")),
        F.when(F.col("sls_prd_key").isNull() | F.col("_no_prd").isNotNull(), F.lit("unknown_product"))))
    return flagged.select(*[F.col(c) for c in raw.columns], reasons.alias("reasons"))


def split_bad_sales(raw: DataFrame, customers: DataFrame, products: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """(clean raw lines, quarantined raw lines with their reasons)."""
    flagged = bad_sales_reasons(raw, customers, products)
    bad = F.size("reasons") > 0
    return flagged.where(~bad).drop("reasons"), flagged.where(bad)


def code_decoding_audit(raw_customers: DataFrame, raw_products: DataFrame,
                        raw_demographics: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """How each raw code of the five coded columns decodes, with row counts."""
    specs = [
        ("crm_cust_info", "cst_marital", raw_customers, codes.decode_marital),
        ("crm_cust_info", "cst_gndr", raw_customers, codes.decode_crm_gender),
        ("crm_prd_info", "prd_line", raw_products, codes.decode_product_line),
        ("erp_cust_az12", "gen", raw_demographics, codes.decode_erp_gender),
        ("erp_loc_a101", "cntry", raw_locations, codes.normalize_country),
    ]
    parts = []
    for table, column, df, decode in specs:
        counted = df.groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.lit(column).alias("column_name"), "raw_value",
                                    decode(F.col("raw_value")).alias("clean_value"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def data_quality_scorecard(frames: dict[str, DataFrame]) -> DataFrame:
    """Per column of each extract: rows, NULLs, distinct values, padded and blank text.

    The plain counts of all columns of a table come from one pass. Distinct
    values are counted per column in its own branch, which reads only that
    column and shuffles only its distinct values (partially aggregated),
    instead of expanding every row once per column.
    """
    counts, distincts = [], []
    for table in TABLES:
        df = frames[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        names, cols = [], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            if field.dataType.simpleString() == "string":
                trimmed = F.trim(c)
                aggs += [F.count(F.when(c != trimmed, 1)).alias(f"p{i}"),
                         F.count(F.when(trimmed == "", 1)).alias(f"b{i}")]
            else:
                aggs += [F.lit(None).cast("long").alias(f"p{i}"),
                         F.lit(None).cast("long").alias(f"b{i}")]
            names.append(field.name)
            cols.append([f"n{i}", f"p{i}", f"b{i}"])
            distincts.append(
                df.select(c.alias("_v")).where(F.col("_v").isNotNull()).distinct()
                .agg(F.count(F.lit(1)).alias("distinct_values"))
                .select(F.lit(table).alias("_t"), F.lit(field.name).alias("_c"),
                        "distinct_values"))
        stacked = _stack(df.agg(*aggs), ["_rows"], names, cols,
                         ["column_name", "nulls", "padded", "blank"])
        counts.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                     F.col("_rows").cast("long").alias("rows"),
                                     F.col("nulls").cast("long"), F.col("padded").cast("long"),
                                     F.col("blank").cast("long")))
    plain, distinct = _union_all(counts), _union_all(distincts)
    joined = plain.join(distinct, (F.col("table_name") == F.col("_t"))
                        & (F.col("column_name") == F.col("_c")), "left")
    return joined.select("table_name", "column_name", "rows", "nulls",
                         F.col("distinct_values").cast("long"), "padded", "blank")


# --- silver-level checks --------------------------------------------------------------


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree."""
    c, d = customers.alias("c"), demographics.alias("d")
    joined = c.join(d, F.col("c.cst_key") == F.col("d.cid"), "inner")
    crm, erp = F.col("c.cst_gndr"), F.col("d.gen")
    conflict = (crm != codes.NOT_AVAILABLE) & (erp != codes.NOT_AVAILABLE) & (crm != erp)
    return (joined.where(conflict)
            .select(F.col("c.cst_id").alias("customer_id"),
                    F.col("c.cst_key").alias("customer_number"),
                    crm.alias("crm_gender"), erp.alias("erp_gender"))
            .distinct())


def customer_identity_crosswalk(customers: DataFrame, demographics: DataFrame,
                                locations: DataFrame) -> DataFrame:
    """Per clean customer: matching ERP demographic and location records, classified."""
    demo = demographics.groupBy("cid").agg(F.count(F.lit(1)).alias("_demo"))
    loc = locations.groupBy("cid").agg(F.count(F.lit(1)).alias("_loc"))
    c = customers.select("cst_id", "cst_key").alias("c")
    joined = (c.join(demo.alias("d"), F.col("c.cst_key") == F.col("d.cid"), "left")
               .join(loc.alias("l"), F.col("c.cst_key") == F.col("l.cid"), "left"))
    d_rows = F.coalesce(F.col("_demo"), F.lit(0)).cast("long")
    l_rows = F.coalesce(F.col("_loc"), F.lit(0)).cast("long")
    status = (F.when((d_rows == 0) | (l_rows == 0), "missing")
              .when((d_rows > 1) | (l_rows > 1), "ambiguous").otherwise("matched"))
    return joined.select(F.col("c.cst_id").alias("cst_id"), F.col("c.cst_key").alias("cst_key"),
                         d_rows.alias("demographic_rows"), l_rows.alias("location_rows"),
                         status.alias("status"))


# --- gold-level checks ------------------------------------------------------------------


def orphan_sales_audit(star: Star) -> DataFrame:
    """Fact lines whose customer or product is unknown, by kind of gap."""
    ck, pk = F.col("customer_key").isNull(), F.col("product_key").isNull()
    reason = (F.when(ck & ~pk, "customer").when(pk & ~ck, "product")
              .when(ck & pk, "both"))
    return (star.fact.where(ck | pk).groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("order_number").alias("orders"),
                 F.sum("sales_amount").cast("long").alias("sales"),
                 F.sum("quantity").cast("long").alias("quantity")))


def fact_fanout_audit(star: Star, lines: DataFrame) -> DataFrame:
    """Business keys held by several dimension rows, and the fact rows they add."""
    def one(dimension: str, dim: DataFrame, key: str, business: str, line_key: str
            ) -> DataFrame:
        repeated = (dim.where(F.col(business).isNotNull()).groupBy(business)
                    .agg(F.count(F.lit(1)).alias("dim_rows"))
                    .where(F.col("dim_rows") >= 2))
        keys = dim.select(key, business).join(repeated.select(business), business, "left_semi")
        fact_rows = (star.fact.where(F.col(key).isNotNull()).join(keys, key)
                     .groupBy(business).agg(F.count(F.lit(1)).alias("fact_rows")))
        line_rows = (lines.where(F.col(line_key).isNotNull())
                     .groupBy(F.col(line_key).alias(business))
                     .agg(F.count(F.lit(1)).alias("_lines"))
                     .join(repeated.select(business), business, "left_semi"))
        out = (repeated.join(fact_rows, business, "left").join(line_rows, business, "left"))
        fr = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long")
        return out.select(F.lit(dimension).alias("dimension"),
                          F.col(business).cast("string").alias("business_key"),
                          F.col("dim_rows").cast("long"), fr.alias("fact_rows"),
                          (fr - F.coalesce(F.col("_lines"), F.lit(0))).cast("long")
                          .alias("extra_rows"))

    customers = one("customer", star.customers.df, "customer_key", "customer_id", "sls_cust_id")
    products = one("product", star.products.df, "product_key", "product_number", "sls_prd_key")
    return customers.unionByName(products)


def surrogate_key_check(star: Star) -> DataFrame:
    """Rows, distinct keys, smallest and largest key, and whether keys are 1..N."""
    def one(dimension: str, df: DataFrame, key: str) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct(key).alias("distinct_keys"),
                     F.min(key).cast("long").alias("min_key"),
                     F.max(key).cast("long").alias("max_key"))
        gapless = ((F.col("rows") == 0)
                   | ((F.col("distinct_keys") == F.col("rows")) & (F.col("min_key") == 1)
                      & (F.col("max_key") == F.col("rows"))))
        return agg.select(F.lit(dimension).alias("dimension"), "rows", "distinct_keys",
                          "min_key", "max_key", gapless.alias("gapless"))

    return (one("customer", star.customers.df, "customer_key")
            .unionByName(one("product", star.products.df, "product_key")))


def products_missing_category(star: Star, categories: DataFrame) -> DataFrame:
    """Category codes of current products that the category extract lacks."""
    ids = categories.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    missing = star.products.df.join(ids, F.col("category_id") == F.col("id"), "left_anti")
    products = missing.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))
    fact = (star.fact.where(F.col("product_key").isNotNull())
            .join(missing.select("product_key", F.col("category_id").alias("_cid")),
                  "product_key")
            .groupBy("_cid")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("sales_amount").cast("long").alias("sales")))
    joined = products.join(fact, F.col("category_id").eqNullSafe(F.col("_cid")), "left")
    return joined.select("category_id", "products",
                         F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long")
                         .alias("fact_rows"), "sales")


def customers_without_orders(star: Star) -> DataFrame:
    """Customer dimension rows that no fact line refers to."""
    used = star.fact.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return (star.customers.df.join(used, "customer_key", "left_anti")
            .select("customer_key", "customer_id", "customer_number", "create_date"))


def products_without_sales(star: Star) -> DataFrame:
    """Current products that no fact line refers to."""
    used = star.fact.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return (star.products.df.join(used, "product_key", "left_anti")
            .select("product_key", "product_number", "product_name", "category", "start_date"))


def layer_reconciliation(raw: dict[str, DataFrame], silver_tables: dict[str, DataFrame],
                         star: Star) -> DataFrame:
    """Raw against silver row counts per extract; sales totals across layers.

    Each count or total is a one-row aggregate tagged with its table; the
    tagged rows are merged by a final group-by.
    """
    parts = []
    for table in TABLES:
        tag = F.lit(table).alias("table_name")
        if table == "crm_sales_details":
            parts.append(raw[table].agg(tag, F.count(F.lit(1)).alias("raw_rows"),
                                        F.sum("sls_sales").cast("long").alias("raw_sales")))
            parts.append(silver_tables[table].agg(
                tag, F.count(F.lit(1)).alias("silver_rows"),
                F.sum("sls_sales").cast("long").alias("silver_sales")))
            parts.append(star.fact.agg(tag, F.sum("sales_amount").cast("long")
                                       .alias("gold_sales")))
        else:
            parts.append(raw[table].agg(tag, F.count(F.lit(1)).alias("raw_rows")))
            parts.append(silver_tables[table].agg(tag, F.count(F.lit(1)).alias("silver_rows")))
    merged = (_union_all(parts).groupBy("table_name")
              .agg(*[F.max(c).cast("long").alias(c) for c in
                     ("raw_rows", "silver_rows", "raw_sales", "silver_sales", "gold_sales")]))
    return merged.select("table_name", "raw_rows", "silver_rows",
                         (F.col("raw_rows") - F.col("silver_rows")).alias("dropped"),
                         "raw_sales", "silver_sales", "gold_sales")


def report_reconciliation(star: Star, customer_report: DataFrame, product_report: DataFrame
                          ) -> DataFrame:
    """Both reports' sales and quantity totals against the fact's.

    The fact and each report are added up once, for all their checks together.
    """
    def totals(lines: DataFrame, sales: str, quantity: str, value: str, sides: Sequence[str]) -> DataFrame:
        sums = lines.agg(F.sum(sales).cast("long").alias("sales"), F.sum(quantity).cast("long").alias("quantity"))
        checks = F.array(*[F.struct(F.lit(f"{side}_{measure}").alias("check"), F.col(measure).alias(value))
                           for side in sides for measure in ("sales", "quantity")])
        return sums.select(F.explode(checks).alias("at")).select("at.*")

    parts = [totals(star.fact, "sales_amount", "quantity", "expected", ("customer", "product")),
             totals(customer_report, "total_sales", "total_quantity", "actual", ("customer",)),
             totals(product_report, "total_sales", "total_quantity", "actual", ("product",))]
    merged = (_union_all(parts).groupBy("check")
              .agg(F.max("expected").alias("expected"), F.max("actual").alias("actual")))
    return merged.select("check", "expected", "actual",
                         F.col("expected").eqNullSafe(F.col("actual")).alias("matches"))


def matchable_customers(star: Star) -> DataFrame:
    """Distinct (customer id, birth date, normalized names) of customers who have them all."""
    def norm(c: str) -> Column:
        stripped = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
        return F.lower(stripped)

    return (star.customers.df
            .where(F.col("customer_id").isNotNull() & F.col("first_name").isNotNull()
                   & F.col("last_name").isNotNull() & F.col("birth_date").isNotNull())
            .select("customer_id", "birth_date", norm("first_name").alias("first_name"),
                    norm("last_name").alias("last_name"))
            .distinct())


def duplicate_customer_candidates(star: Star) -> DataFrame:
    """Pairs of different customer ids with the same normalized names and birth date.

    Ids are first reduced to distinct (id, birth date, names) rows; pairs are
    then formed by an equality join on the whole match key, so only
    customers that truly match meet.
    """
    base = matchable_customers(star)
    a, b = base.alias("a"), base.alias("b")
    cond = ((F.col("a.birth_date") == F.col("b.birth_date"))
            & (F.col("a.first_name") == F.col("b.first_name"))
            & (F.col("a.last_name") == F.col("b.last_name"))
            & (F.col("a.customer_id") < F.col("b.customer_id")))
    return (a.join(b, cond, "inner")
            .select(F.col("a.customer_id").alias("customer_id_a"),
                    F.col("b.customer_id").alias("customer_id_b"),
                    F.col("a.birth_date").alias("birth_date"),
                    F.col("a.first_name").alias("first_name"),
                    F.col("a.last_name").alias("last_name"))
            .distinct())


def orders_with_mixed_customers(raw: DataFrame) -> DataFrame:
    """Order numbers whose lines name more than one customer id.

    An order belongs to one customer; several ids on one order number point
    to a re-used number or a mis-keyed line. Per such order: its lines, the
    distinct customer ids (sorted), and the lines without an id.
    """
    per = (raw.where(F.col("sls_ord_nm").isNotNull()).groupBy("sls_ord_nm")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.countDistinct("sls_cust_id").alias("customers"),
                F.array_sort(F.collect_set("sls_cust_id")).alias("customer_ids"),
                F.count(F.when(F.col("sls_cust_id").isNull(), 1)).alias("lines_without_customer")))
    return per.where(F.col("customers") > 1).select(
        F.col("sls_ord_nm").alias("order_number"), "lines", "customers", "customer_ids",
        "lines_without_customer")
