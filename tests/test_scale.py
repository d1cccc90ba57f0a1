"""Scalability tests: scans are pruned and never repeated, and no task gets a third of the rows."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from cupel.operators.clipping import clip_outliers
from cupel.operators.components import connected_components
from cupel.operators.filters import top_rows
from cupel.operators.joins import lookup
from cupel.operators.sizing import estimated_bytes
from cupel.operators.skew import hot_key_predicate
from cupel.operators.windows import rank_within_groups, running_sum
from cupel.plans.customers.merging import CustomerTable
from cupel.plans.retail.queries import retail_top_customers
from cupel.plans.shop.queries import shop_orphan_orders, shop_star_metrics
from cupel.plans.tracks.queries import tracks_top_artists_per_genre
from cupel.plans.tracks.rules import GATE_RULES as TRACK_RULES
from cupel.plans.trips.rules import GATE_RULES, THRESHOLD
from cupel.quality import audit
from cupel.sources import folders, schemas
from cupel.sources.csv_files import CsvSource, report_unreadable_cells
from cupel.sources.json_lines import replay_feed
from cupel.sources.tables import (
    computed_once,
    create_dataframe,
    materialize,
    read_input,
)
from cupel.sources.versioned import VersionedTable
from cupel.streaming.weather import compute_session_changes
from tests.support import assert_rows, get_physical_plan, session_settings


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame in which one key holds half the rows.

    AQE partition coalescing is disabled to keep all eight shuffle partitions.
    """
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = spark.range(40_000, numPartitions=8)
        yield df.selectExpr("if(id % 2 = 0, 0, id % 1000) AS key", "id DIV 7 AS value")


@pytest.fixture
def rows_read(spark):
    """Yield a function that runs a query and counts the rows read by its Parquet scans."""

    def count_scanned_rows(df: DataFrame) -> int:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
        parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
        return sum(
            scan.metrics().apply("numOutputRows").value() for scan in parquet_scans
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield count_scanned_rows


@pytest.fixture
def scans_run(spark, monkeypatch):
    """Record the row count of each file scan triggered by collect() in the code under test."""
    dataframe_cls = type(spark.range(0))
    scan_row_counts = []
    original_collect = dataframe_cls.collect

    def collect_and_record(df: DataFrame) -> list:
        result = original_collect(df)
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        for scan in map(leaves.apply, range(leaves.size())):
            if scan.nodeName().startswith("Scan"):
                scan_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return result

    monkeypatch.setattr(dataframe_cls, "collect", collect_and_record)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield scan_row_counts


def get_max_partition_share(df: DataFrame) -> float:
    # Hash every column so the optimizer cannot prune the transformation under test.
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(xxhash64("*"))).collect()
    )
    sizes = [size for _, size, _ in partition_stats]
    return max(sizes) / sum(sizes)


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def test_running_sum_spreads_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_share(
            running_sum(skewed, ["key"], ["value"], "value", "total")
        )
        < 0.2
    )


def test_running_sum_spreads_duplicate_rows_across_partitions(skewed):
    duplicates_df = skewed.withColumn("value", col("key") + 1)
    assert (
        get_max_partition_share(
            running_sum(duplicates_df, ["key"], ["value"], "value", "total")
        )
        < 0.2
    )


def test_ranking_spreads_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_share(rank_within_groups(skewed, ["key"], {"rank": "value"}))
        < 0.2
    )


def test_lookup_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
    assert get_max_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert get_max_partition_share(lookup(skewed, lookup_df, ["key"])) < 0.2


def test_detects_hot_key_with_default_config(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    assert_rows(
        df.filter(hot_key_predicate(df, ["key"])).groupBy("key").count(),
        [(None, 200_000)],
    )


def test_audit_reads_only_rule_columns_in_single_scan(spark, small):
    audit_df = audit(read_input(spark, small, "taxi_trips"), GATE_RULES, THRESHOLD)
    timestamp_columns = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
    numeric_columns = {
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    }
    assert get_scanned_columns(audit_df) == [timestamp_columns | numeric_columns]


def test_deduplication_prunes_unused_columns(spark, small):
    [columns] = get_scanned_columns(tracks_top_artists_per_genre(spark, small))
    assert "track_name" not in columns


def test_star_join_scans_tables_once_and_does_not_broadcast_large_dimension(
    spark, medium
):
    countries_size_bytes = str(
        estimated_bytes(read_input(spark, medium, "shop_countries"))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": countries_size_bytes}
    ):
        metrics = shop_star_metrics(spark, medium)
        assert "SortMergeJoin [customer_id" in get_physical_plan(metrics)
        assert get_scanned_columns(metrics) == [
            {"customer_id", "country_id", "amount"},
            {"country_id", "country_name"},
            {"customer_id", "tier"},
        ]


def test_salted_lookups_scan_orders_once(spark, odd_rows, as_if_large):
    orphans = shop_orphan_orders(spark, odd_rows)
    assert "_lookup_salt" in get_physical_plan(orphans)
    assert sum("order_id" in columns for columns in get_scanned_columns(orphans)) == 1


def test_rule_predicates_are_pushed_down_to_parquet_scan(spark, small):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(TRACK_RULES.passed(read_input(spark, small, "tracks")))
    for predicate in (
        "IsNotNull(genre)",
        "GreaterThanOrEqual(year,1900)",
        "Or(IsNull(energy),",
    ):
        assert predicate in plan.partition("PushedFilters")[2]


def test_retail_job_parses_input_files_once(spark, small, monkeypatch):
    parsed_row_count = spark.sparkContext.accumulator(0)
    original_read = CsvSource.read

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(len(batch))
            yield batch

    def read_and_count(*args) -> DataFrame:
        df = original_read(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(CsvSource, "read", read_and_count)
    retail_top_customers(spark, small).collect()
    assert parsed_row_count.value == read_input(spark, small, "retail_lines").count()


def test_feed_replay_avoids_global_sort(spark, small, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda writer, _: written_dfs.append(writer._df)
    )
    replay_feed(read_input(spark, small, "order_feed"), "nowhere")
    assert "rangepartitioning" not in get_physical_plan(*written_dfs)


def test_iterative_operators_clean_up_intermediate_results(spark):
    shared_dir = Path(folders.get_shared_folder(spark))
    initial_count = len(list(shared_dir.iterdir()))
    connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    clip_outliers(
        spark.range(40).selectExpr("0 AS key", "pow(id, 9) AS value"), "key", "value"
    )
    assert len(list(shared_dir.iterdir())) == initial_count + 2


def test_merge_job_count_does_not_grow_with_batch_backlog(spark, tmp_path):
    def count_merge_jobs(num_batches: int) -> int:
        table = CustomerTable(spark, str(tmp_path / str(num_batches)))
        table.load(create_dataframe(spark, [(0, "Ann", 0)], schemas.CUSTOMERS))
        updates = [(n, 1 + n % num_batches, n % 7, "Bo", 1) for n in range(60)]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", table.path)
        try:
            table.merge(create_dataframe(spark, updates, schemas.CUSTOMER_UPDATES))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert table.history().count() == num_batches + 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(table.path))

    assert 0 < count_merge_jobs(20) <= count_merge_jobs(2)


def test_versioned_table_lookup_skips_files_without_matching_keys(
    spark, rows_read, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(800, numPartitions=8).withColumn("value", lit(0)))
    for version in (1, 2):
        table.commit(version, spark.range(500).withColumn("value", lit(version)))
    matched_df = table.matching(
        create_dataframe(spark, [(798,), (None,), (5000,)], "id bigint")
    )
    assert rows_read(matched_df) == 100
    assert_rows(matched_df, [(798, 0)])


def test_incremental_sessionization_skips_old_sessions(spark, rows_read):
    def make_sessions(start_hour: int, end_hour: int) -> DataFrame:
        hours = spark.range(3600 * start_hour, 3600 * end_hour, 3600, numPartitions=8)
        return hours.selectExpr("'Oslo'", "id", "id", "1L", "6D").toDF(
            "city", "spell_start", "spell_end", "reading_count", "max_wind_speed"
        )

    assert (
        0
        < rows_read(
            compute_session_changes(
                materialize(make_sessions(0, 800)), make_sessions(799, 801)
            )
        )
        < 400
    )


def test_top_rows_reads_full_rows_only_from_files_with_top_values(spark, rows_read):
    materialized_df = materialize(
        spark.range(800, numPartitions=8).withColumn("note", lit("long"))
    )
    assert rows_read(top_rows(materialized_df, "id", 3)) == 100


def test_type_inference_scans_only_files_with_undeclared_columns(
    spark, scans_run, tmp_path
):
    (tmp_path / "old.csv").write_text("id\n1\n2\n3\n")
    (tmp_path / "new.csv").write_text("fee,id\n2,4\n2.5,5\n")
    df = CsvSource("id int", keep_undeclared=True).read(spark, str(tmp_path))
    assert scans_run == [2]
    assert_rows(df["id", "fee"], [(1, None), (2, None), (3, None), (4, 2.0), (5, 2.5)])


@pytest.mark.parametrize(
    ("lines", "counts"),
    # The malformed cells are synthetic test data.
    [([], {}), (["1,abc", "1,abc", "x,n/a", ",", '2,""'], {"id": 1, "miles": 3})],
)
def test_malformed_cells_are_counted_without_scanning_clean_files(
    spark, scans_run, tmp_path, lines, counts
):
    (tmp_path / "clean.csv").write_text("miles,id\n" + "2.5,1\n,\n" * 50)
    (tmp_path / "other.csv").write_text("\n".join(["id,miles", *lines]))
    materialized_df = materialize(
        CsvSource("id int, miles double").read(spark, str(tmp_path))
    )
    assert report_unreadable_cells(materialized_df, str(tmp_path)) == counts
    assert scans_run == [len(lines)]


def test_short_trips_skip_exact_duration_check(spark, small):
    plan = get_physical_plan(GATE_RULES.passed(read_input(spark, small, "taxi_trips")))
    assert "unix_timestamp" in plan.partition("INTERVAL")[0]


def test_computed_once_removes_temporary_files_on_exit(spark):
    initial_paths = set(Path(folders.get_shared_folder(spark)).glob("cupel-*"))
    with computed_once(spark.range(3)) as df:
        assert df.count() == 3
    assert set(Path(folders.get_shared_folder(spark)).glob("cupel-*")) == initial_paths
