"""Test point-in-time URL blocklists with hand-written cases and a Python reference."""

import random

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from cupel.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_blocklists,
    validity_intervals,
)
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows

SECONDS_PER_HOUR = 3600


def make_entries_df(spark, rows):
    schema = (
        "list_name string, pattern string, action string, dated bigint, expires bigint"
    )
    timestamp_cols = {
        name: timestamp_seconds(col(name) * SECONDS_PER_HOUR)
        for name in ("dated", "expires")
    }
    return with_clashing_columns(
        create_dataframe(spark, rows, schema).withColumns(timestamp_cols)
    )


def make_captures_df(spark, rows):
    captures_df = create_dataframe(spark, rows, "url string, hour bigint")
    return with_clashing_columns(
        captures_df.withColumn(
            "fetched_at", timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
        )
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("bad", "A.example.", "block", 1, None),
        ("bad", "*.a.example", "block", 1, 2),
        ("bad", "a.example", "remove", 1, None),
        ("bad", "a.example", "remove", 5, None),
        ("bad", "http://a.example/", "allow", 7, 500),
        ("bad", "a.example", "block", 100, 110),
        ("bad", "b.example/x/", "block", 3, 3),
        ("other", "a.example", "block", 2, None),
        ("other", "a.example", "block", 2, None),
        ("other", "a.example", "forget", 9, None),
        ("other", "a.example", None, 9, None),
        ("other", "a.example", "remove", None, None),
        ("other", None, "block", 9, None),
        ("other", "/x", "block", 9, None),
        (None, "a.example", "block", 9, None),
    ]
    hour_cols = [
        (unix_seconds(name) / SECONDS_PER_HOUR).cast("int")
        for name in ("valid_from", "valid_to")
    ]
    intervals_df = validity_intervals(make_entries_df(spark, history))
    assert_rows(
        intervals_df.select("list_name", "pattern", "action", *hour_cols),
        [
            ("bad", "a.example", "block", 1, 5),
            ("bad", "a.example", "allow", 7, 100),
            ("bad", "a.example", "block", 100, 110),
            ("other", "a.example", "block", 2, None),
        ],
    )


def test_urls_are_matched_in_canonical_form(spark):
    entries = [
        ("bad", "bad.example", "block", 0, None),
        ("bad", "ok.example/forum", "block", 0, None),
        ("bad", "2.1", "block", 0, None),
        ("bad", "192.0.2.7", "block", 0, None),
        ("good", "bad.example/help", "allow", 0, None),
    ]
    # The credentials in the first URL are fake.
    expected_blocked = {
        "HTTPS://name:word@WWW.Bad.Example.:8080?q": True,
        " bad.example ": True,
        "//b%61d.example/help/../x": True,
        "http://ok.example/a/..//./%66orum/100%25#top": True,
        "http://192.0.2.7/": True,
        "http://" + "a." * 5000 + "bad.example/" + "b/" * 5000: True,
        "http://bad.example/help/me": False,
        "http://notbad.example/": False,
        "http://bad.example.org/": False,
        "http://bad.example@ok.example/?next=/forum": False,
        "http://ok.example/forums": False,
        "http://192.0.2.1/": False,
        "http://[::1]:80/%zz": False,
        "": False,
        None: False,
    }
    result_df = evaluate_blocklists(
        make_captures_df(spark, [(url, 1) for url in expected_blocked]),
        make_entries_df(spark, entries),
    )
    assert_rows(result_df.select("url", "blocked"), expected_blocked.items())


def test_random_histories_match_python_reference(spark, as_if_large):
    rng = random.Random(0)
    patterns = [
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "m.a.example",
        "b.example/x",
    ]
    history = [
        (rng.choice("pq"), rng.choice(patterns), rng.choice(ACTIONS), hour, expires)
        for hour in rng.choices(range(200), k=250)
        for expires in [rng.choice([None, hour + rng.randrange(30)])]
    ]
    urls = ["m.a.example/x/y/z"] * 3 + ["a.example/x", "b.example", "c.b.example/x/1"]
    fetches = [(rng.choice(urls), rng.randrange(-5, 260)) for _ in range(900)]

    def replay_history(url: str, hour: int) -> tuple:
        def sort_key(entry: tuple) -> tuple:
            return entry[3], ACTIONS.index(entry[2]), entry[4] is None, entry[4]

        host, _, path = f"{url}/".partition("/")
        latest_entries = {
            entry[:2]: entry
            for entry in sorted(history, key=sort_key)
            if entry[3] <= hour
        }
        active_entries = [
            (-len(domain), -len(path_prefix), action != "block", name, pattern)
            for name, pattern, action, _, expires in latest_entries.values()
            for domain, _, path_prefix in [f"{pattern}/".partition("/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
            if action != "remove" and (expires is None or hour < expires)
        ]
        *_, allowed, name, pattern = min(active_entries, default=(True, None, None))
        return url, hour, not allowed, name, pattern, len(active_entries)

    result_df = evaluate_blocklists(
        make_captures_df(spark, fetches), make_entries_df(spark, history)
    )
    assert_rows(
        result_df.select(
            "url", "hour", "blocked", "list_name", "pattern", "active_entries"
        ),
        [replay_history(*fetch) for fetch in fetches],
    )


def test_filter_preserves_schema_and_uses_half_open_intervals(spark):
    captures_df = make_captures_df(
        spark, [("a.example", hour) for hour in (9, 10, 19, 20, 20, None)]
    )
    captures_df = captures_df.withColumn("blocked", lit("mine"))
    filtered_df = drop_blocked(
        captures_df, make_entries_df(spark, [("bad", "a.example", "block", 10, 20)])
    )
    assert filtered_df.dtypes == captures_df.dtypes
    assert_rows(filtered_df.select("hour"), [(9,), (20,), (20,), (None,)])


@pytest.mark.parametrize("fetches", [[], [("a.example", 1)]])
def test_empty_blocklist_blocks_nothing(spark, fetches):
    result_df = evaluate_blocklists(
        make_captures_df(spark, fetches), make_entries_df(spark, []).drop("expires")
    )
    assert_rows(
        result_df.select("blocked", "active_entries"), [(False, 0)] * len(fetches)
    )
