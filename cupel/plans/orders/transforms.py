"""Transforms that parse, deduplicate, aggregate and reconcile the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, when

from cupel.functions.text import is_blank
from cupel.operators.decoding import decode_json
from cupel.operators.dedup import first_per_key
from cupel.quality import Format
from cupel.sources import schemas
from cupel.sources.tables import materialize

ORDER_COLUMNS = ("order_id", "product", "quantity", "price", "country", "customer_id")
ARRIVAL_ORDER = ("arrived_at", "line_id")
IS_SALE = "coalesce(quantity > 0 AND price > 0, false)"

# Expected formats of the order and customer IDs.
ID_FORMAT_RULES = (
    Format("order_id_format", "order_id", "ORD-[0-9]+-[0-9]+"),
    Format("customer_id_format", "customer_id", "CUST-[0-9]+"),
)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest, adding the order columns and a ``malformed`` flag."""
    return _with_order_fields(lines.filter(~is_blank("raw_line")))


def with_total_amount(orders: DataFrame) -> DataFrame:
    """Add ``total_amount`` as ``quantity * price``."""
    return orders.withColumn("total_amount", expr("quantity * price"))


def to_bronze(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its parsed fields and arrival order columns."""
    return decode_lines(lines).select(*ORDER_COLUMNS, *ARRIVAL_ORDER)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicate to each order's earliest line, then keep only valid sales.

    An order whose earliest line is invalid is dropped, even if a later line is valid.
    """
    first_lines = first_per_key(bronze, ["order_id"], ARRIVAL_ORDER)
    return with_total_amount(first_lines.filter(IS_SALE).select(*ORDER_COLUMNS))


def top_products(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue rounded to the cent, breaking ties by name."""
    revenue = silver.groupBy("product").agg(
        F.sum("total_amount").alias("total_revenue")
    )
    return revenue.orderBy(F.round("total_revenue", 2).desc(), "product").limit(count)


def aggregate_revenue_by_country(silver: DataFrame) -> DataFrame:
    """Return total revenue and average order value by country."""
    return silver.groupBy("country").agg(
        F.sum("total_amount").alias("total_revenue"),
        avg("total_amount").alias("avg_order"),
    )


def revenue_by_country(silver: DataFrame) -> DataFrame:
    """Return total revenue by country."""
    return aggregate_revenue_by_country(silver).drop("avg_order")


def avg_order_by_country(silver: DataFrame) -> DataFrame:
    """Return average order value by country."""
    return aggregate_revenue_by_country(silver).drop("total_revenue")


def find_format_violations(feed: DataFrame) -> DataFrame:
    """Return one row per line and failed format check, with the invalid value."""
    violation_columns = {
        "malformed_line": when(col("malformed"), col("raw_line")),
        **{
            rule.name: when(rule.broken(), col(rule.column)) for rule in ID_FORMAT_RULES
        },
    }
    return (
        decode_lines(feed)
        .withColumns(violation_columns)
        .filter(coalesce(*violation_columns).isNotNull())
        .unpivot(
            ["line_id", "file_name"], list(violation_columns), "check_name", "bad_value"
        )
        .dropna(subset="bad_value")
        .select("line_id", "check_name", "file_name", "bad_value")
    )


def reconcile_lines(feed: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome and the revenue it contributes to silver.

    Only each order's earliest line is shuffled. The duplicate count is derived by subtracting all
    other outcomes from the file's total line count.
    """
    classified_lines = materialize(
        with_total_amount(_with_order_fields(feed)).select(
            "file_name",
            "order_id",
            *ARRIVAL_ORDER,
            when(is_blank("raw_line"), "blank")
            .when(col("malformed"), "malformed")
            .when(expr(IS_SALE), "silver")
            .otherwise("invalid")
            .alias("kind"),
            when(expr(IS_SALE), col("total_amount")).alias("revenue"),
        )
    )
    is_unparseable = "kind IN ('blank', 'malformed')"
    all_lines = classified_lines.selectExpr(
        "file_name", "1 AS line", f"if({is_unparseable}, kind, NULL) AS kind"
    )
    first_lines = (
        first_per_key(
            classified_lines.filter("kind <> 'blank'"), ["order_id"], ARRIVAL_ORDER
        )
        .filter(f"NOT {is_unparseable}")
        .select("file_name", "kind", "revenue")
    )
    return (
        all_lines.unionByName(first_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            expr("count(line) AS line_count"),
            expr("count_if(kind = 'blank') AS blank_lines"),
            expr("count_if(kind = 'malformed') AS malformed_lines"),
            expr("count(line) - count(kind) AS duplicate_lines"),
            expr("count_if(kind = 'invalid') AS invalid_lines"),
            expr("count_if(kind = 'silver') AS silver_lines"),
            expr("coalesce(sum(revenue), 0) AS silver_revenue"),
        )
    )


def _with_order_fields(lines: DataFrame) -> DataFrame:
    return decode_json(lines, col("raw_line"), schemas.ORDER_JSON, "fields").selectExpr(
        *lines.columns, "fields.*", "fields IS NULL AS malformed"
    )
