"""Report data quality check results for each job, using only the stored audit logs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.plans.tracks.job import TracksJob
from cupel.plans.trips.job import TripsJob
from cupel.plans.weather.job import WeatherJob

GATED_JOBS = (TripsJob, TracksJob, WeatherJob)


def report_on_jobs(
    spark: SparkSession, root: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a report, such as ``trend`` or ``history``, to each ``job``'s runs under ``root``."""
    reports = [
        report(job_cls(spark, root).gate.audit_log.runs()).select(
            lit(job_cls.name).alias("job"), "*"
        )
        for job_cls in GATED_JOBS
    ]
    return reduce(DataFrame.unionByName, reports)
