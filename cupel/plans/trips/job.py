"""Taxi job: ingest CSV to bronze, validate to silver, and aggregate to three gold tables."""

from pyspark.sql import DataFrame, Observation

from cupel.plans.layers import CsvJob
from cupel.plans.trips import transforms
from cupel.plans.trips.rules import GATE_RULES, THRESHOLD
from cupel.quality import PASSED, tallied
from cupel.sources import schemas
from cupel.sources.tables import read_parquet


class TripsJob(CsvJob):
    """Medallion job for taxi trips.

    ``source`` is a file or folder, read as Parquet if it ends in ``.parquet`` and as CSV otherwise.
    """

    name = "trips"
    schema = schemas.TAXI_TRIPS
    rules = GATE_RULES
    default_threshold = THRESHOLD
    gold_tables = {
        "daily_income": transforms.hourly_revenue,
        "avg_distance": transforms.weekday_distance_tip,
        "top_10_income": transforms.most_expensive,
    }
    control_columns = {
        "bronze": "total_amount",
        "audit": "bad_row_count",
        "silver": "trip_duration_min",
        "daily_income": "total_revenue",
        "avg_distance": "avg_distance",
        "top_10_income": "total_amount",
    }
    # Quality gate metrics observed on the bronze write. Only set while running all layers.
    _tally: Observation | None = None

    def run(self, layer: str | None = None, run_id: str | None = None) -> None:
        """Run one layer or all three. A full run counts invalid rows while writing bronze.

        A silver-only run can't tell which run last wrote bronze, so it audits the stored table.
        """
        self._tally = Observation() if layer is None else None
        try:
            super().run(layer, run_id)
        finally:
            self._tally = None

    def extract(self) -> DataFrame:
        if self.source.rstrip("/").endswith(".parquet"):
            return read_parquet(self.spark, self.source, self.schema)
        return super().extract()

    def refine(self, bronze: DataFrame, run_id: str) -> DataFrame:
        flagged = self.gate.check(bronze, run_id, self._tally)
        return transforms.with_time_features(flagged.filter(PASSED).drop(PASSED))

    def _write(self, table: str, df: DataFrame) -> None:
        if table == "bronze" and self._tally is not None:
            df = tallied(df, self.gate.rules, self._tally)
        super()._write(table, df)
