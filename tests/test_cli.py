"""Test that the CLI runs each job and reports its status through exit codes."""

import json

import pytest

from cupel.catalog import QUERIES
from cupel.cli import main
from cupel.sources.csv_files import write_csv
from cupel.sources.tables import read_input
from cupel.streaming.orders import product_totals
from tests.support import assert_rows


@pytest.fixture
def run(spark, small, tmp_path):
    """Return a CLI runner that expands {in} to the input directory and {out} to a temporary one."""

    def run_command(command: str) -> int:
        return main(
            [arg.format_map({"in": small, "out": tmp_path}) for arg in command.split()]
        )

    return run_command


def test_exit_codes_distinguish_failure_types(spark, small, run, tmp_path):
    weather_command = "weather --root {out} --source {in}/weather_responses.parquet"
    layers = ["gold", "platinum", "bronze", "silver", "gold"]
    assert [run(f"{weather_command} {layer}") for layer in layers] == [3, 2, 0, 0, 0]

    write_csv(read_input(spark, small, "taxi_trips"), str(tmp_path / "csv"))
    assert run("trips --root {out} --source {out}/csv --threshold 0") == 4
    assert run("trips silver --root {out}") == 0
    assert run("backfill --source {out}/csv --folder {out}/by_date --load-no 1") == 0
    assert run("trips bronze --root {out} --source {out}/csv --one-line-rows") == 0
    assert run("tracks --root {out} --source {out}/csv") == 2
    assert run("exports --source {out}/csv --folder {out}/exports") == 0
    assert run("audits --root {out} --output {out}/history") == 0
    runs = spark.read.parquet(str(tmp_path / "history"))["job", "run_count"].distinct()
    assert (
        dict(runs.collect()).keys() == {"trips", "weather"}
        and ("trips", 2) in runs.collect()
    )


def test_updated_rules_release_quarantined_trips(run, tmp_path):
    rule = {
        "kind": "range",
        "name": "extreme_fare",
        "column": "fare_amount",
        "high": 900,
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    (tmp_path / "misnamed.json").write_text(json.dumps([rule | {"name": "fare"}]))
    assert run("quarantine --folder {out} --release {out}/rules.json") == 3
    assert run("quarantine --folder {out} --load {in}/taxi_trips.parquet") == 0
    assert run("quarantine --folder {out} --release {out}/misnamed.json") == 2
    assert run("quarantine --folder {out} --release {out}/rules.json") == 0


def test_stream_quality_gate_reports_quarantined_file_name(run, tmp_path, capsys):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a+b 1.json").write_text('{"quantity": 0, "price": 1}\n')
    assert run("stream-orders gate --source {out}/drop --folder {out}/live") == 0
    assert "|a+b 1.json|" in capsys.readouterr().out


def test_batch_and_stream_revenue_match_for_generated_orders(spark, run, tmp_path):
    assert run("generate orders --rows 200 --folder {out}/drop") == 0
    assert run("orders --source {out}/drop --root {out}") == 0
    assert run("stream-orders totals --source {out}/drop --folder {out}/live") == 0
    batch_df = spark.read.parquet(str(tmp_path / "orders" / "gold" / "top_products"))
    stream_df = product_totals(spark, str(tmp_path / "live")).read()
    assert_rows(stream_df.select(batch_df.columns), batch_df.collect())


def test_query_runs_on_generated_star_schema(spark, run, tmp_path):
    assert run("generate star --rows 1000 --folder {out}") == 0
    assert run("query shop_star_metrics --tables {out} --output {out}/metrics") == 0
    assert run("query shop_star_metrics --tables {out} --root {out}") == 2
    assert run("query shop_star_metrics --tables {out} --output {out}") == 2
    metrics_df = spark.read.parquet(str(tmp_path / "metrics")).drop("metric")
    subset_df = metrics_df.filter("group_key IN ('Aurelia', '0')")
    assert_rows(subset_df, [("Aurelia", 500.0, None), ("0", None, 340)])


def test_weather_stream_consumes_published_responses(run, capsys):
    assert (
        run("publish --source {in}/weather_responses.parquet --topic {out}/topic") == 0
    )
    assert (
        run("stream-weather display --topic {out}/topic --folder {out}/live --show 1")
        == 0
    )
    assert (
        run(
            "stream-weather compacted --topic {out}/topic --folder {out}/dated --show 0"
        )
        == 0
    )
    assert "°C | Влажность: " in capsys.readouterr().out


def test_streams_run_with_second_input_table(run):
    trip_args = "--source {in}/taxi_trips.parquet --zones {in}/taxi_zones.parquet"
    customer_args = (
        "--source {in}/customer_updates.parquet --load {in}/shop_customers.parquet"
    )
    assert run("stream-trips --folder {out}/trips " + trip_args) == 0
    assert run("stream-customers --folder {out}/customers " + customer_args) == 0


def test_customer_table_supports_time_travel(run, capsys):
    assert run("customers --folder {out}") == 3
    assert run("customers --folder {out} --load {in}/shop_customers.parquet") == 0
    assert (
        run("customers --folder {out} --merge {in}/customer_updates.parquet --history")
        == 0
    )
    assert capsys.readouterr().out.count("MERGE") == 6
    assert run("customers --folder {out} --changes-since 0 --as-of 1") == 0
    assert run("customers --folder {out} --as-of -1") == 2
    assert run("customers --folder {out} --restore 2") == 0
    assert (
        run("customers --folder {out} --delete-unless-in {in}/shop_orders.parquet") == 0
    )


@pytest.mark.parametrize(("threshold", "exit_code"), [(1, 0), (0, 4)])
def test_configured_gate_enforces_threshold(
    spark, small, run, tmp_path, threshold, exit_code
):
    rule = {"kind": "range", "name": "refund", "column": "amount", "low": 0}
    config = {
        "table": f"{small}/shop_orders.parquet",
        "threshold": threshold,
        "rules": [rule],
    }
    (tmp_path / "gate.json").write_text(json.dumps(config))
    assert (
        run("check {out}/gate.json --audit {out}/audit --run-id nightly") == exit_code
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit")).select(
        "run_id", "check_name"
    )
    assert_rows(audit_df, [("nightly", "refund"), ("nightly", "any_rule")])


@pytest.mark.parametrize("config", [None, "{", '{"table": "orders"}'])
def test_missing_or_invalid_config_is_usage_error(run, tmp_path, config):
    if config is not None:
        (tmp_path / "gate.json").write_text(config)
    assert run("check {out}/gate.json --audit {out}/audit") == 2


def test_saved_model_reproduces_original_predictions(spark, run, tmp_path):
    command = "score genre_model --root {out} --source {in}/tracks.parquet --output {out}/again"
    assert run(command) == 3
    assert (
        run("query tracks_genre_fill --tables {in} --root {out} --output {out}/first")
        == 0
    )
    assert run(command) == 0
    original, rescored = (
        spark.read.parquet(str(tmp_path / name)) for name in ("first", "again")
    )
    columns = ["row_index", "predicted_genre"]
    assert_rows(
        rescored.join(original, "row_index", "semi")[columns],
        original[columns].collect(),
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and f"{name}: " in help_text for name, query in QUERIES.items()
    )
