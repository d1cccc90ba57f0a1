"""Orders job: ingest JSON Lines into bronze, deduplicate into silver and aggregate into gold."""

from pyspark.sql import DataFrame

from cupel.plans.layers import MedallionJob
from cupel.plans.orders import transforms
from cupel.sources.json_lines import read_lines


class OrdersJob(MedallionJob):
    """Medallion job for orders. ``source`` is a folder of JSON Lines files."""

    name = "orders"
    gold_tables = {
        "top_products": transforms.top_products,
        "revenue_by_country": transforms.revenue_by_country,
        "avg_order_by_country": transforms.avg_order_by_country,
    }
    control_columns = {
        "bronze": "quantity",
        "silver": "total_amount",
        "top_products": "total_revenue",
        "revenue_by_country": "total_revenue",
        "avg_order_by_country": "avg_order",
    }

    def extract(self) -> DataFrame:
        return transforms.to_bronze(read_lines(self.spark, self.source))

    def refine(self, bronze: DataFrame, run_id: str) -> DataFrame:
        return transforms.to_silver(bronze)
