"""Count violations per rule and persist the results across runs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from cupel.errors import UsageError
from cupel.functions.text import quoted
from cupel.quality.rules import RuleSet, Unique
from cupel.sources.folders import resolve_output_folder
from cupel.sources.tables import (
    append_part,
    create_dataframe,
    is_write_complete,
    new_run_id,
    part_path,
    read_or_empty,
    read_parquet,
    read_table,
)

ANY_RULE = "any_rule"
REPORT_COLUMNS = ("check_name", "bad_row_count", "bad_row_pct", "status")

_RUN_SCHEMA = """
    run_key string, run_at timestamp_ntz, check_name string, total_rows bigint,
    bad_row_count bigint, bad_row_pct double, status string, stopped boolean, checked_at timestamp
"""


def audit(
    rows: DataFrame,
    rules: RuleSet,
    threshold: float,
    *,
    by: Sequence[str] = (),
    time: str | None = None,
    overall: str | None = None,
    fail_at_threshold: bool = False,
    decimals: int | None = 4,
    tally: Observation | None = None,
) -> DataFrame:
    """Return one audit row per rule, for the whole table or for each ``by`` group.

    Row-level rules are counted in a single pass; each uniqueness rule adds a pass over its key
    columns. ``status`` is FAIL if the failure rate exceeds ``threshold`` (or equals it, with
    ``fail_at_threshold``), WARN for any other nonzero count, and OK otherwise. Each row also has
    the result for its table or group: ``total_rows``, ``failed_rows`` (rows violating any rule)
    and ``stopped`` (whether those rows breach the threshold). ``overall`` names an extra check
    that counts the failed rows. If ``time`` names a column, ``run_at`` is its minimum per group.

    If ``tallied`` collected metrics during the write, pass its ``tally`` to skip the row-level
    pass.
    """
    if not 0 <= threshold <= 1:
        raise UsageError(f"the threshold is a share from 0 to 1, not {threshold}")
    if overall in rules.names:
        raise UsageError(f"more than one rule is named {overall}")
    if tally is not None and (by or time):
        raise UsageError("a tally counts a whole table, and has no groups or times")
    count_aliases = _build_count_aliases(rules)
    extra_aggs = {"run_at": F.min(time).cast("timestamp_ntz")} if time else {}
    counts = _count_violations(rows, rules, by, count_aliases, extra_aggs, tally)
    check_columns = (
        count_aliases if overall is None else {**count_aliases, overall: "failed_rows"}
    )
    counts_by_check = map_from_arrays(
        lit(list(check_columns)), array(*check_columns.values())
    )

    def breaches_threshold(count_column: str) -> str:
        op = ">=" if fail_at_threshold else ">"
        return f"{count_column} > 0 AND {count_column} / greatest(total_rows, 1) {op} {float(threshold)}D"

    pct_expr = "100D * bad_row_count / greatest(total_rows, 1)"
    return counts.select(
        "*", explode(counts_by_check).alias("check_name", "bad_row_count")
    ).selectExpr(
        *map(quoted, by),
        "check_name",
        "bad_row_count",
        f"{pct_expr if decimals is None else f'round({pct_expr}, {decimals})'} AS bad_row_pct",
        f"if({breaches_threshold('bad_row_count')}, 'FAIL', if(bad_row_count > 0, 'WARN', 'OK')) AS status",
        "total_rows",
        "failed_rows",
        f"{breaches_threshold('failed_rows')} AS stopped",
        *extra_aggs,
    )


def tallied(rows: DataFrame, rules: RuleSet, tally: Observation) -> DataFrame:
    """Return the same rows with the ``tally`` observation attached to collect audit metrics.

    Metrics are collected on write. Do not shuffle before writing: retried tasks are counted
    exactly once only in the final stage.
    """
    # count_if is slower here because it copies every row to project its conditions as columns.
    counts = [
        count(when(condition, 1)).alias(name)
        for name, condition in _build_violation_conditions(rules).items()
    ]
    observed_df = rules.look_up(rows).observe(
        tally, count("*").alias("total_rows"), *counts
    )
    return observed_df.select(*map(quoted, rows.columns))


def _build_count_aliases(rules: RuleSet) -> dict[str, str]:
    return {name: f"_bad_{index}" for index, name in enumerate(rules.names)}


def _build_violation_conditions(rules: RuleSet) -> dict[str, Column]:
    """Return the violation conditions to count, keyed by output column name."""
    count_aliases = _build_count_aliases(rules)
    rule_conditions = {
        count_aliases[name]: condition for name, condition in rules.conditions().items()
    }
    return {"failed_rows": rules.any_broken(), **rule_conditions}


def _count_violations(
    rows: DataFrame,
    rules: RuleSet,
    by: Sequence[str],
    count_aliases: dict[str, str],
    extra_aggs: dict[str, Column],
    tally: Observation | None,
) -> DataFrame:
    """Return one row per group, with per-rule violation counts named by ``count_aliases``."""
    if tally is None:
        counts = (
            rules.look_up(rows)
            .groupBy(*by)
            .agg(
                count("*").alias("total_rows"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in _build_violation_conditions(rules).items()
                ),
                *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
            )
        )
    else:
        metrics = tally.get
        schema = ", ".join(f"{name} bigint NOT NULL" for name in metrics)
        counts = create_dataframe(rows.sparkSession, [metrics], schema)
    uniqueness_rules = [rule for rule in rules.rules if isinstance(rule, Unique)]
    if not uniqueness_rules:
        return counts
    for rule in uniqueness_rules:
        key_columns = [quoted(name) for name in rule.columns]
        duplicate_counts = (
            rows.dropna(subset=key_columns)
            .groupBy(*dict.fromkeys([*map(quoted, by), *key_columns]))
            .agg(expr("count(*) > 1 AS _repeated"))
            .groupBy(*by)
            .agg(count_if("_repeated").alias(count_aliases[rule.name]))
        )
        counts = counts.unionByName(duplicate_counts, allowMissingColumns=True)
    count_columns = ["total_rows", "failed_rows", *count_aliases.values()]
    return counts.groupBy(*by).agg(
        *(expr(f"nvl(max({name}), 0) AS {name}") for name in count_columns),
        *(F.max(name).alias(name) for name in extra_aggs),
    )


@dataclass(frozen=True)
class AuditLog:
    """Persisted audit results for all runs, tagged with ``run_id`` and ``checked_at``."""

    spark: SparkSession
    path: str

    def append(
        self, audit_df: DataFrame, run_id: str | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Append audit results and return the stored rows. Retrying a run ID adds no duplicates.

        ``run_key`` identifies the audited ``by`` group, or the run if ungrouped. Unless
        ``audit_df`` provides it, ``run_at`` is the time of the first attempt, so retries preserve
        run order.
        """
        run_id = run_id or new_run_id()
        key_parts = [
            concat_ws("=", lit(name), col(quoted(name)).cast("string")) for name in by
        ]
        run_metadata = {"run_key": concat_ws(",", *key_parts) if by else lit(run_id)}
        if "run_at" not in audit_df.columns:
            run_metadata["run_at"] = lit(self._first_tried(run_id).isoformat()).cast(
                "timestamp_ntz"
            )
        enriched_df = audit_df.withColumns(
            run_metadata | {"checked_at": current_timestamp()}
        )
        return append_part(enriched_df, self.path, "run_id", run_id)

    def runs(self, *extra_fields: str) -> DataFrame:
        """Return the latest audit for each run, or an empty DataFrame if the log does not exist.

        ``extra_fields`` are DDL definitions of additional columns to read.
        """
        log_df = read_or_empty(
            self.spark, self.path, ", ".join([*extra_fields, _RUN_SCHEMA])
        )
        latest = F.max("checked_at").over(Window.partitionBy("run_key"))
        return (
            log_df.withColumn("_latest", latest)
            .filter("checked_at = _latest")
            .drop("_latest")
        )

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the audit results for one run, or for all runs with a ``run_id`` column."""
        if run_id is not None:
            return read_table(self.spark, part_path(self.path, "run_id", run_id))
        schema = read_parquet(self.spark, self.path).drop("run_id").schema.toNullable()
        return read_parquet(self.spark, self.path, schema.add("run_id", "string"))

    def _first_tried(self, run_id: str) -> datetime:
        if is_write_complete(self.spark, part_path(self.path, "run_id", run_id)):
            if previous_attempt := self.read(run_id).first():
                return previous_attempt.run_at
        return datetime.now(UTC).replace(tzinfo=None)


def record_audit(
    audit_df: DataFrame, root: str | None, table_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Append an audit as a new run to ``table_name`` under ``root`` and return the stored rows."""
    spark = audit_df.sparkSession
    return AuditLog(spark, resolve_output_folder(spark, root, table_name)).append(
        audit_df, by=by
    )
