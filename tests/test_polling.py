"""Tests for polling the weather API, which is stubbed with local files of synthetic responses."""

import io
import json
from datetime import datetime
from urllib.error import HTTPError

import pytest

from cupel.cli import main
from cupel.errors import UsageError
from cupel.sources import schemas, web
from cupel.sources.tables import create_dataframe, read_parquet
from tests.support import assert_rows, get_physical_plan


def make_weather_response(city: str) -> str:
    readings = {"main": {"temp": 280, "humidity": 50}, "wind": {"speed": 6}}
    return json.dumps(
        {"name": city, **readings, "weather": [{"description": "fog"}], "cod": 200}
    )


def test_polls_append_idempotently_and_feed_weather_job(spark, tmp_path, monkeypatch):
    (tmp_path / "service").mkdir()
    for city in ("Oslo", "New Town"):
        (tmp_path / "service" / f"{city}.json").write_text(make_weather_response(city))
    monkeypatch.setenv("SERVICE", (tmp_path / "service").as_uri())
    cities_file = tmp_path / "cities.txt"
    responses_dir = str(tmp_path / "answers")

    def poll(cities_text: str, polled_at: str) -> None:
        cities_file.write_text(cities_text)
        path_args = ["--cities", str(cities_file), "--answers", responses_dir]
        assert (
            main(["poll", *path_args, "--url", "$SERVICE/{}.json", "--at", polled_at])
            == 0
        )

    poll("Oslo\nNew Town\n\nOslo\n", "2025-02-10T01:00+01:00")
    for _ in range(2):
        poll("Oslo\nNowhere\n", "2025-02-10T00:10")

    first_poll = (1739145600, datetime(2025, 2, 10))
    second_poll = (1739146200, datetime(2025, 2, 10, 0, 10))
    responses_df = read_parquet(spark, responses_dir, schemas.WEATHER_RESPONSES)
    assert responses_df.select("response_id").distinct().count() == 4
    assert_rows(
        responses_df.select("poll_id", "polled_at", "requested_city", "body"),
        [
            (*first_poll, "Oslo", make_weather_response("Oslo")),
            (*first_poll, "New Town", make_weather_response("New Town")),
            (*second_poll, "Oslo", make_weather_response("Oslo")),
            (*second_poll, "Nowhere", None),
        ],
    )

    for source in (responses_dir, f"{responses_dir}/poll={first_poll[0]}"):
        assert main(["weather", "--source", source, "--root", str(tmp_path)]) == 0
        windy_df = spark.read.parquet(
            str(tmp_path / "weather" / "gold" / "windy_cities")
        )
        assert_rows(
            windy_df.select("poll_id", "city"),
            [(first_poll[0], "Oslo"), (first_poll[0], "New Town")],
        )


def test_get_text_returns_body_on_http_error_and_none_on_timeout(monkeypatch):
    http_error = HTTPError("", 404, "Not Found", {}, io.BytesIO(b'{"cod": "404"}'))
    for error, expected in ((http_error, '{"cod": "404"}'), (TimeoutError(), None)):

        def raise_error(url: str, timeout: float, error: OSError = error):
            raise error

        monkeypatch.setattr(web, "urlopen", raise_error)
        assert web.get_text("https://weather.example/Oslo", 1) == expected


def test_url_template_requires_placeholder_and_does_not_leak_into_plan(spark):
    cities_df = create_dataframe(spark, [("Oslo",)], "city string")
    with pytest.raises(UsageError):
        web.fetch_responses(cities_df, "city", "https://weather.example/", "body")
    # The API key is a dummy value for this test.
    responses_df = web.fetch_responses(
        cities_df, "city", "https://weather.example/{}?key=open-sesame", "body"
    )
    assert "sesame" not in get_physical_plan(responses_df)
