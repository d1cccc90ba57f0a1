"""Transforms that clean raw invoice lines and aggregate customer spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    size,
    to_date,
    trim,
    trunc,
)

from cupel.functions.cells import (
    parse_amount,
    as_time,
    is_positive_amount,
    integer_part,
)
from cupel.operators.frequent import frequent_itemsets
from cupel.operators.windows import rank_within_groups, running_sum
from cupel.sources.tables import materialize

# Sort order of a customer's lines. The columns after invoice_time are deterministic tie-breakers.
_LINE_ORDER = (
    "invoice_time",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "country",
)
# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Drop returns, free items, guest purchases and lines with unparseable amounts."""
    is_paid = is_positive_amount("quantity") & is_positive_amount("unit_price")
    return lines.filter(isnotnull("customer_id") & is_paid)


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Aggregate line count and value by country and ``outcome`` (first drop reason, or 'clean')."""
    parsed = lines.withColumns(
        {name: parse_amount(name) for name in ("quantity", "unit_price")}
    )
    outcome_expr = """
        CASE
            WHEN quantity IS NULL OR unit_price IS NULL THEN 'unreadable'
            WHEN quantity <= 0 THEN 'not_sold'
            WHEN unit_price <= 0 THEN 'not_charged'
            WHEN customer_id IS NULL THEN 'guest'
            ELSE 'clean'
        END AS outcome
    """
    return parsed.groupBy("country", expr(outcome_expr)).agg(
        F.count("*").alias("line_count"),
        expr("sum(int(quantity) * unit_price) AS total_price"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return purchases with typed columns and ``total_price``. Unparseable dates become null."""
    return (
        filter_purchases(lines)
        .select(
            "invoice_no",
            "stock_code",
            "description",
            integer_part("quantity").alias("quantity"),
            as_time("invoice_date").alias("invoice_time"),
            trim("unit_price").try_cast("double").alias("unit_price"),
            "customer_id",
            "country",
        )
        .withColumn("total_price", expr("quantity * unit_price"))
    )


def compute_exact_spend(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum ``total_spend`` by ``keys`` as a decimal, so ties don't depend on summation order."""
    price = trim("unit_price").try_cast("decimal(27,18)")
    total = F.sum(integer_part("quantity") * price)
    return filter_purchases(lines).groupBy(*keys).agg(total.alias("total_spend"))


def get_top_customer_lines(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the cleaned lines of the top customers by spend, with a running total per customer.

    Filtering to the top customers first avoids sorting the other customers' lines.
    """
    ranked = compute_exact_spend(lines, "customer_id").orderBy(
        desc("total_spend"), "customer_id"
    )
    top_customer_ids = [row.customer_id for row in ranked.take(count)]
    top_lines = clean_lines(lines.filter(col("customer_id").isin(top_customer_ids)))
    totals = running_sum(
        top_lines, ["customer_id"], _LINE_ORDER, "total_price", "cumulative_sum"
    )
    return totals.select(
        "customer_id",
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_time",
        "unit_price",
        "total_price",
        "cumulative_sum",
        "country",
    )


def rank_by_country(lines: DataFrame) -> DataFrame:
    """Compute each customer's dense rank by spend within each country."""
    spend = materialize(compute_exact_spend(lines, "country", "customer_id"))
    ranked = rank_within_groups(
        spend, ["country"], {"spend_rank": "total_spend"}, dense=True
    )
    return ranked.withColumn("total_spend", col("total_spend").cast("double"))


def compute_daily_running_spend(cleaned_lines: DataFrame) -> DataFrame:
    """Compute daily and cumulative spend per customer.

    Lines are pre-aggregated by day, so the window processes at most one row per customer and day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_day")
    return (
        cleaned_lines.dropna(subset="invoice_time")
        .groupBy("customer_id", to_date("invoice_time").alias("invoice_day"))
        .agg(F.count("*").alias("line_count"), F.sum("total_price").alias("day_spend"))
        .withColumn("cumulative_spend", F.sum("day_spend").over(customer_window))
    )


def estimate_distinct_customers(cleaned_lines: DataFrame) -> DataFrame:
    """Estimate distinct customers by country and month, by country and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    """
    grain_expr = (
        "element_at(map(0L, 'country_month', 1L, 'country', 3L, 'all'), grouping_id())"
    )
    return (
        cleaned_lines.groupBy(
            "country", trunc("invoice_time", "month").alias("invoice_month")
        )
        .agg(
            F.count("*").alias("lines"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
        .rollup("country", "invoice_month")
        .agg(
            expr(grain_expr).alias("grain"),
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("grain", "country", "invoice_month", "line_count", "approx_customers")
    )


def find_frequent_itemsets(
    lines: DataFrame, min_support: float = 0.005, min_count: int = 5
) -> DataFrame:
    """Find sets of products that frequently appear on the same invoice."""
    purchases = filter_purchases(lines).dropna(subset=["invoice_no", "stock_code"])
    itemsets = frequent_itemsets(
        purchases, "invoice_no", "stock_code", share=min_support, at_least=min_count
    )
    return itemsets.select(
        array_join("items", ",").alias("stock_codes"),
        size("items").alias("set_size"),
        "basket_count",
        "support",
    )


def get_user_item_pairs(lines: DataFrame) -> DataFrame:
    """Return the distinct (``user``, ``item``) pairs across all purchases."""
    pairs = filter_purchases(lines).selectExpr(
        "customer_id AS user", "stock_code AS item"
    )
    return pairs.dropna().distinct()
