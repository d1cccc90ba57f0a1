"""Queries over the ``order_feed`` table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.sizing import spread
from cupel.plans.orders import transforms
from cupel.plans.orders.incremental import merge_new_days, open_orders_table
from cupel.plans.orders.job import OrdersJob
from cupel.sources.folders import resolve_output_folder, create_scratch_folder
from cupel.sources.json_lines import append_lines, replay_feed
from cupel.sources.tables import materialize, publish, read_input, write_tables


def orders_lakehouse(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full orders job on JSON Lines; return each table's row count and control total."""
    landing_folder = create_scratch_folder(spark)
    replay_feed(read_input(spark, sf_dir, "order_feed"), landing_folder)
    return OrdersJob(spark, root, landing_folder).run_and_count()


def orders_bronze(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load a folder of JSON Lines files into bronze, one row per non-blank line."""
    landing_folder = create_scratch_folder(spark)
    append_lines(_read_feed(spark, sf_dir), landing_folder)
    job = OrdersJob(spark, root, landing_folder)
    job.run("bronze")
    return job.read("bronze").select(*transforms.ORDER_COLUMNS)


def orders_silver(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write each order's earliest line with its total, if its quantity and price are positive."""
    return publish(_build_silver(spark, sf_dir), root, "orders_silver")


def orders_top_products(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the top ten products by revenue."""
    return publish(
        transforms.top_products(_build_silver(spark, sf_dir)), root, "top_products"
    )


def orders_country_revenue(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write total revenue and average order value by country from a single aggregation."""
    country_metrics = materialize(
        transforms.aggregate_revenue_by_country(_build_silver(spark, sf_dir))
    )
    folder = resolve_output_folder(spark, root, "orders_by_country")
    write_tables(
        {
            f"{folder}/revenue_by_country": country_metrics.select(
                "country", "total_revenue"
            ),
            f"{folder}/avg_order_by_country": country_metrics.select(
                "country", "avg_order"
            ),
        }
    )
    return country_metrics


def orders_format_violations(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the lines that aren't JSON objects or whose IDs fail format validation."""
    return publish(
        transforms.find_format_violations(_read_feed(spark, sf_dir)),
        root,
        "order_rejects",
    )


def orders_layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each file's line counts between the feed and silver."""
    return transforms.reconcile_lines(_read_feed(spark, sf_dir))


def orders_incremental_merge(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into the orders table day by day, resuming after the last committed day."""
    table = open_orders_table(
        spark, resolve_output_folder(spark, root, "current_orders")
    )
    merge_new_days(table, _read_feed(spark, sf_dir))
    return table.read()


def _read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_input(spark, sf_dir, "order_feed"))


def _build_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transforms.to_silver(transforms.to_bronze(_read_feed(spark, sf_dir)))
