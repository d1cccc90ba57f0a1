"""Quality gate that blocks invalid batches from reaching the silver and gold layers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit, pmod, try_divide, xxhash64

from cupel.errors import QualityGateError
from cupel.operators.filters import exclude_groups
from cupel.quality.audit import REPORT_COLUMNS, AuditLog, audit
from cupel.quality.rules import PASSED, RuleSet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Gate:
    """Fail a run when the fraction of rows violating any rule exceeds ``threshold``.

    The audit is persisted before the threshold is enforced, so failed runs are recorded too.
    """

    rules: RuleSet
    threshold: float
    audit_log: AuditLog

    def record(
        self,
        df: DataFrame,
        run_id: str | None = None,
        by: Sequence[str] = (),
        time: str | None = None,
        tally: Observation | None = None,
    ) -> DataFrame:
        """Store and return the table-level or per-group audit without enforcing the threshold."""
        audit_df = audit(df, self.rules, self.threshold, by=by, time=time, tally=tally)
        return self.audit_log.append(audit_df, run_id, by)

    def check(
        self, df: DataFrame, run_id: str | None = None, tally: Observation | None = None
    ) -> DataFrame:
        """Return the rows flagged with ``_dq_passed``, or raise ``QualityGateError``.

        Pass the ``tally`` observed during the write to avoid rescanning the data for the audit.
        """
        enforce_quality_gate(self.record(df, run_id, tally=tally), self.threshold)
        return self.rules.flag(df)

    def check_each(
        self,
        df: DataFrame,
        by: Sequence[str],
        run_id: str | None = None,
        time: str | None = None,
    ) -> DataFrame:
        """Validate each group as a separate run and return the flagged rows of passing groups."""
        audit_df = self.record(df, run_id, by, time)
        failed_groups = audit_df.filter(
            col("stopped") & (col("check_name") == self.rules.names[0])
        )
        if count := failed_groups.count():
            log.warning(
                "stopped %d runs by %s; see %s",
                count,
                ", ".join(by),
                self.audit_log.path,
            )
        return self.rules.flag(exclude_groups(df, failed_groups, by))


def enforce_quality_gate(audit_df: DataFrame, threshold: float) -> None:
    """Log a table-level audit (one row per rule) and raise ``QualityGateError`` if it failed."""
    checks = audit_df.collect()
    for check in checks:
        level = logging.WARNING if check.status == "FAIL" else logging.INFO
        log.log(
            level, "%s: %d bad (%.2f%%), %s", *(check[name] for name in REPORT_COLUMNS)
        )
    summary = checks[0]
    if summary.stopped:
        raise QualityGateError(summary.failed_rows, summary.total_rows, threshold)
    log.info(
        "gate passed: %d of %d rows are bad", summary.failed_rows, summary.total_rows
    )


def estimate_bad_share(
    df: DataFrame, rules: RuleSet, fraction: float, seed: int
) -> DataFrame:
    """Estimate the failure rate from a random sample; return its size, bad row count and rate.

    ``df`` must be read directly from Parquet files. Rows are sampled by hashing their file and
    row index, so a given seed produces the same sample regardless of input splits.
    """
    row_id_columns = [
        col("_metadata")[name] for name in ("file_name", "file_size", "row_index")
    ]
    is_sampled = (
        pmod(xxhash64(lit(seed), *row_id_columns), lit(2**40)) < fraction * 2**40
    )
    return (
        rules.flag(df.filter(is_sampled))
        .selectExpr("count(*) AS sample_rows", f"count_if(NOT {PASSED}) AS bad_rows")
        .withColumn("bad_share", try_divide("bad_rows", "sample_rows"))
    )
