"""Weather job: load API responses into bronze, validate each poll for silver, and build gold."""

from pyspark.sql import DataFrame

from cupel.operators.sizing import spread
from cupel.plans.layers import GatedJob
from cupel.plans.weather import transforms
from cupel.plans.weather.rules import GATE_RULES, THRESHOLD
from cupel.quality import PASSED
from cupel.sources import schemas
from cupel.sources.tables import read_parquet


class WeatherJob(GatedJob):
    """Medallion job whose ``source`` is a Parquet table of weather API responses.

    Each poll is validated as a separate run. A poll that fails the quality gate is audited,
    reported and excluded from silver and gold without blocking the other polls.
    """

    name = "weather"
    rules = GATE_RULES
    default_threshold = THRESHOLD
    gold_tables = {
        "temp_comparison": transforms.temp_comparison,
        "wind_comparison": transforms.wind_comparison,
        "windy_cities": transforms.windy_cities,
    }
    control_columns = {
        "bronze": "temp_k",
        "audit": "bad_row_count",
        "silver": "temperature_c",
        "temp_comparison": "temperature_c",
        "wind_comparison": "wind_speed",
        "windy_cities": "wind_speed",
    }

    def extract(self) -> DataFrame:
        responses = read_parquet(self.spark, self.source, schemas.WEATHER_RESPONSES)
        return transforms.to_readings(spread(responses))

    def refine(self, bronze: DataFrame, run_id: str) -> DataFrame:
        flagged = self.gate.check_each(bronze, ["poll_id"], run_id, time="polled_at")
        return transforms.with_celsius(flagged.filter(PASSED).drop(PASSED))
