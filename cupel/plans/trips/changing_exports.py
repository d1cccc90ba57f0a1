"""Ingestion of trip exports with schema drift: columns added, removed or reordered across files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.plans.trips.rules import GATE_RULES
from cupel.sources import schemas
from cupel.sources.csv_files import (
    UNREADABLE_CELLS_COLUMN,
    CsvSource,
    report_unreadable_cells,
)
from cupel.sources.tables import (
    to_struct_type,
    create_dataframe,
    with_ingested_at,
    write_tables,
    write_table,
)

log = logging.getLogger(__name__)


def load_exports(
    spark: SparkSession,
    source: str,
    folder: str,
    schema: StructType | str = schemas.TAXI_TRIPS,
) -> DataFrame:
    """Overwrite ``bronze``, ``silver`` and ``refused_files`` under ``folder`` and return silver.

    Files missing a column required by a quality rule are reported and skipped; the rest still load.
    No quality threshold is enforced. Silver keeps undeclared columns and bronze's ``ingested_at``.
    """
    required_columns = GATE_RULES.columns_among(to_struct_type(schema).names)
    csv_source = CsvSource(schema, required=required_columns, keep_undeclared=True)
    trips, rejected_files = csv_source.read_acceptable(spark, source)
    for file, missing_columns in rejected_files.items():
        log.warning("refused %s, which lacks %s", file, ", ".join(missing_columns))
    report = create_dataframe(
        spark, rejected_files.items(), "file string, lacking array<string>"
    )
    bronze, _ = write_tables(
        {f"{folder}/bronze": with_ingested_at(trips), f"{folder}/refused_files": report}
    )
    report_unreadable_cells(bronze, source)
    return write_table(
        GATE_RULES.passed(bronze.drop(UNREADABLE_CELLS_COLUMN)), f"{folder}/silver"
    )
