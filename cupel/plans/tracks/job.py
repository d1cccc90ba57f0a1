"""Music job: ingest CSV to bronze, validate and deduplicate to silver, and aggregate to gold."""

from pyspark.sql import DataFrame

from cupel.plans.layers import CsvJob
from cupel.plans.tracks import transforms
from cupel.plans.tracks.rules import GATE_RULES, THRESHOLD
from cupel.quality import PASSED
from cupel.sources import schemas

# The export's index column has a placeholder header.
CSV_HEADERS = {"row_index": "Unnamed: 0"}


class TracksJob(CsvJob):
    """Medallion job for the music catalogue. ``source`` is a CSV file or folder."""

    name = "tracks"
    schema = schemas.TRACKS
    headers = CSV_HEADERS
    rules = GATE_RULES
    default_threshold = THRESHOLD
    gold_tables = {
        "top_artists": transforms.top_artists,
        "genre_stats": transforms.genre_stats,
        "yearly_trends": transforms.yearly_trends,
    }
    control_columns = {
        "bronze": "popularity",
        "audit": "bad_row_count",
        "silver": "popularity",
        "top_artists": "avg_popularity",
        "genre_stats": "avg_energy",
        "yearly_trends": "avg_popularity",
    }

    def refine(self, bronze: DataFrame, run_id: str) -> DataFrame:
        return transforms.to_silver(
            self.gate.check(bronze, run_id).filter(PASSED).drop(PASSED)
        )
