"""Queries over the ``employees`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cupel.functions.text import upper_case
from cupel.operators.filters import above_average
from cupel.sources.tables import publish, read_input


def employees_above_average(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write employees with an above-average salary, highest first, with upper-cased names."""
    above_average_df = (
        above_average(read_input(spark, sf_dir, "employees"), "salary")
        .withColumn("name_upper", upper_case("name"))
        .orderBy(desc("salary"), "id")
    )
    return publish(above_average_df, root, "employees_above_average")
