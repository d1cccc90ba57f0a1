"""Silver, gold and quarantine tables, with quarantined trips reprocessed when a rule is relaxed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from cupel.errors import MissingInputError, UsageError
from cupel.plans.trips.rules import PICKUP
from cupel.plans.trips.transforms import hourly_revenue, with_time_features
from cupel.quality import FAILED_RULES, RuleSet
from cupel.sources import folders
from cupel.sources.tables import part_path, read_table, write_tables

RELEASE_COLUMN = "release"


@dataclass(frozen=True)
class QuarantinedTrips:
    """Silver, gold and quarantine tables, updated atomically in numbered releases.

    The initial load is release 0. Each release appends its trips to silver and writes new gold and
    quarantine snapshots, all partitioned by release number. It is committed only once all three
    are written, so an interrupted release can safely be retried. This requires no trip id and
    never reads existing silver rows.
    """

    spark: SparkSession
    folder: str

    def load(self, trips: DataFrame, rules: RuleSet) -> None:
        """Run the initial load, splitting trips between silver and quarantine."""
        if self._finished():
            raise UsageError(f"{self.folder} already holds trips")
        self._store(0, trips, rules, None)

    def release(self, rules: RuleSet) -> None:
        """Move quarantined trips that pass ``rules`` to silver. Rerunning changes no rows."""
        quarantined = self.quarantine().drop(FAILED_RULES)
        self._store(self._latest() + 1, quarantined, rules, self.gold())

    def silver(self) -> DataFrame:
        """Return the valid trips, each with the number of the ``release`` that added it."""
        paths = [
            self._part("silver", release_no) for release_no in range(self._latest() + 1)
        ]
        return self.spark.read.option("basePath", f"{self.folder}/silver").parquet(
            *paths
        )

    def gold(self) -> DataFrame:
        """Return the revenue and count of silver trips by hour of day."""
        return read_table(self.spark, self._part("gold", self._latest()))

    def quarantine(self) -> DataFrame:
        """Return the quarantined trips with the rules they failed in the latest validation."""
        return read_table(self.spark, self._part("quarantine", self._latest()))

    def hourly_account(self) -> DataFrame:
        """Return the gold metrics with ``released_rows`` and ``quarantined_rows`` per hour."""
        released = (
            self.silver()
            .filter(f"{RELEASE_COLUMN} > 0")
            .selectExpr("hour_of_day", "1 AS released")
        )
        quarantined = self.quarantine().selectExpr(
            f"hour({PICKUP}) AS hour_of_day", "1 AS held"
        )
        return (
            self.gold()
            .unionByName(released, allowMissingColumns=True)
            .unionByName(quarantined, allowMissingColumns=True)
            .groupBy("hour_of_day")
            .agg(
                zeroifnull(F.sum("trip_count")).alias("trip_count"),
                F.sum("total_revenue").alias("total_revenue"),
                count("released").alias("released_rows"),
                count("held").alias("quarantined_rows"),
            )
        )

    def _store(
        self, release_no: int, trips: DataFrame, rules: RuleSet, gold: DataFrame | None
    ) -> None:
        [new_trips, _] = write_tables(
            {
                self._part("silver", release_no): with_time_features(
                    rules.passed(trips)
                ),
                self._part("quarantine", release_no): rules.quarantined(trips),
            }
        )
        hourly = (
            hourly_revenue(new_trips)
            if gold is None
            else hourly_revenue(new_trips).unionByName(gold)
        )
        merge_aggs = [
            F.sum(name).alias(name) for name in ("total_revenue", "trip_count")
        ]
        updated_gold = (
            hourly.groupBy("hour_of_day").agg(*merge_aggs).orderBy("hour_of_day")
        )
        write_tables({self._part("gold", release_no): updated_gold})
        folders.create_file(
            self.spark, f"{self.folder}/releases/{release_no}", ",".join(rules.names)
        )

    def _finished(self) -> list[int]:
        return list(map(int, folders.list_names(self.spark, f"{self.folder}/releases")))

    def _latest(self) -> int:
        if not (committed_releases := self._finished()):
            raise MissingInputError(f"no trips were loaded into {self.folder}")
        return max(committed_releases)

    def _part(self, table: str, release_no: int) -> str:
        return part_path(f"{self.folder}/{table}", RELEASE_COLUMN, release_no)
