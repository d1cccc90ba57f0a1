"""Small input tables with boundary values, nulls, duplicates and a skewed key.

All rows are synthetic test data, and the malformed JSON and CSV values are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "#hash",
    "\\N",
    "null",
    "Straße 夜🎵",
]
# Local times that are skipped or repeated by daylight saving transitions in New York.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
DST_OVERLAP_TIME = datetime(2024, 11, 3, 1, 30)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "taxi_trips": _generate_trips(rng),
        "taxi_zones": [
            (1, "Field", "North"),
            (2, "Dock", None),
            (3, "Dock", ""),
            (4, "Hill", "S"),
        ],
        "tracks": _generate_tracks(rng),
        "retail_lines": _generate_retail_lines(rng),
        "order_feed": _generate_order_feed(rng),
        "weather_responses": _generate_weather_responses(rng),
        "weather_messages": _generate_weather_messages(rng),
        "shop_orders": _generate_shop_orders(rng),
        "shop_customers": [
            (n, rng.choice(EDGE_CASE_STRINGS), rng.choice([None, 0, 1, 2]))
            for n in range(25)
        ],
        "shop_countries": list(
            enumerate(["A/B", "Öst, Free State", "007", "50% = half ", "Idle"])
        ),
        "customer_updates": [
            (
                update_id,
                rng.choice([1, 2, 4, 9]),
                _choose_with_bias(rng, 1, [None, *range(35)], 0.4),
                rng.choice([None, "", "Ann", "Ann ", " Ann", "Ann\n", "Ann \n"]),
                rng.choice([None, -1, 0, 1, 2, 3]),
            )
            for update_id in rng.sample(range(1000), 120)
        ],
        "employees": [
            (
                n,
                rng.choice(EDGE_CASE_STRINGS),
                "HR",
                rng.choice([None, 2**62, 2**62 + 1, 2**62 + 2]),
            )
            for n in range(60)
        ],
    }


def _choose_with_bias(
    rng: random.Random, default, alternatives, default_prob: float = 0.9
):
    return default if rng.random() < default_prob else rng.choice(alternatives)


def _generate_shop_orders(rng: random.Random) -> list[tuple]:
    return [
        (
            n,
            _choose_with_bias(rng, 1, [None, *range(40)], 0.4),
            rng.choice([None, 0, 1, 2, 3, 9]),
            amount,
        )
        for n, amount in enumerate(rng.choices([None, 0.0, -4.5, 12.25, 99.99], k=300))
    ]


def _generate_trips(rng: random.Random) -> list[tuple]:
    def make_trip() -> tuple:
        start = datetime(2025, 1, 22) + timedelta(minutes=30 * rng.randrange(240))
        start = _choose_with_bias(
            rng, start, [DST_GAP_TIME, DST_OVERLAP_TIME, datetime(1960, 1, 1)]
        )
        end = start + timedelta(
            seconds=_choose_with_bias(rng, 63, [-5, 0, 1, 18_000, 18_001], 0.7)
        )
        return (
            date(2025, 1, rng.choice([22, 24, 25, 28])),
            _choose_with_bias(rng, start, [None], 0.97),
            _choose_with_bias(rng, end, [None], 0.97),
            _choose_with_bias(rng, 1, [None, 0, -1, 6]),
            _choose_with_bias(rng, 1.5, [None, 0.0, -0.0, 2.1, 2.11, 1e9], 0.6),
            _choose_with_bias(rng, "N", ["Y", "n", "N\n", *EDGE_CASE_STRINGS], 0.6),
            _choose_with_bias(rng, 1, [None, 2, 3, 4, 99], 0.4),
            rng.choice([None, 1, 2, 3, 4, 99]),
            rng.choice([None, 1, 2]),
            _choose_with_bias(
                rng, float(rng.randint(8, 12)), [None, -3.0, 30.0, 90.0, 500.0, 500.01]
            ),
            rng.choice([None, -1.0, 0.0, 5.0, 5.01]),
            rng.choice([None, 0.0]),
            _choose_with_bias(
                rng, rng.randint(40, 80) / 4, [None, 0.0, -2.0, 900.0], 0.8
            ),
        )

    start = datetime(2025, 1, 23, 8)
    trip_fields = (
        start.date(),
        start,
        start + timedelta(minutes=9),
        1,
        2.0,
        "N",
        1,
        4,
        1,
    )
    duplicates = [(*trip_fields, 10.0, 2.0, 0.0, 12.5)] * 200
    return (
        [make_trip() for _ in range(400)]
        + duplicates
        + [(date(2025, 1, 22), *[None] * 12)]
    )


def _generate_tracks(rng: random.Random) -> list[tuple]:
    def make_audio_feature() -> float | None:
        return _choose_with_bias(
            rng, rng.randint(0, 10) / 10, [None, -0.001, 1.001], 0.95
        )

    return [
        (
            row_index,
            _choose_with_bias(
                rng, rng.choice(["Ana", "ana ", "Éna", "Bo"]), EDGE_CASE_STRINGS
            ),
            _choose_with_bias(
                rng, f"Song {rng.randrange(900)}", [*EDGE_CASE_STRINGS, "long " * 2000]
            ),
            _choose_with_bias(
                rng, f"{rng.randrange(500)}{rng.choice('abc7')}", [None, "", "hot"], 0.7
            ),
            _choose_with_bias(
                rng, rng.choice([0, 40, 100]), [None, -1, 101, 2**31 - 1], 0.95
            ),
            _choose_with_bias(
                rng, rng.choice([1900, 2000, 2024]), [None, 1899, 2025], 0.95
            ),
            _choose_with_bias(rng, rng.choice(["pop", "Pop"]), EDGE_CASE_STRINGS),
            make_audio_feature(),
            make_audio_feature(),
            make_audio_feature(),
            _choose_with_bias(
                rng, 180_000.9, [None, -1.0, 29_999.9, 30_000.0, 4e4, 3.6e6, 1e300], 0.8
            ),
        )
        for row_index in rng.sample(range(-50, 5000), 600)
    ]


def _generate_retail_lines(rng: random.Random) -> list[tuple]:
    edge_case_numbers = [
        None,
        "",
        "n/a",
        "3,50",
        "0.5",
        " 2.5 ",
        "-1",
        "0",
        "1e2",
        "+3",
        "4.",
        "5\n",
        "٣",
    ]
    edge_case_timestamps = [
        None,
        "",
        "2/30/2024 9:15",
        "3/10/2024 2:30",
        " 12/1/2024 0:00 ",
        "1/2/2024 9:60",
    ]
    lines = [
        (
            _choose_with_bias(rng, str(rng.randrange(40)), [None, "", "C1"]),
            _choose_with_bias(rng, rng.choice("ABCDEé"), [None, "", "a"]),
            rng.choice(EDGE_CASE_STRINGS),
            _choose_with_bias(
                rng, rng.choice("123"), [*edge_case_numbers, "1234567890"], 0.8
            ),
            _choose_with_bias(
                rng,
                f"{rng.choice([2, 10])}/{rng.randint(1, 3)}/2024 9:05",
                edge_case_timestamps,
                0.8,
            ),
            _choose_with_bias(
                rng,
                rng.choice(["0.1", "0.2", "0.30"]),
                [*edge_case_numbers, "0.1000000001"],
                0.8,
            ),
            _choose_with_bias(rng, 7, [None, *range(60)], 0.35),
            _choose_with_bias(
                rng, "Home", [None, "", "home", " Home", "A/B", "007", "x\ny"], 0.6
            ),
        )
        for _ in range(400)
    ]
    duplicates = [("1", "A", "copy", "2", "2/1/2024 9:05", "0.1", 7, "Home")] * 150
    return [*lines, *duplicates, (None,) * 8]


def _to_fuzzed_json(rng: random.Random, document: dict) -> str:
    """Serialize the document to JSON, occasionally dropping a field or corrupting the output."""
    if rng.random() < 0.03:
        del document[rng.choice(list(document))]
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    truncated = text[: rng.randrange(len(text))]
    mutations = [truncated, f"{text} x", text * 2, f"[{text}]", f" {text} "]
    fuzzed_payloads = ["", "  ", "{}", "null", "7", "<html>", *mutations]
    return _choose_with_bias(rng, text, fuzzed_payloads, 0.93)


def _generate_order_feed(rng: random.Random) -> list[tuple]:
    files = [
        (f"batch_{n}.json", datetime(2025, 2, 4 + n // 4, 6 + n % 2)) for n in range(12)
    ]

    def make_order() -> dict:
        edge_case_ids = [None, "", "ORD-1-1", "ORD-1-1", "ord-1-1", "ORD-1-1\n", 17]
        return {
            "order_id": _choose_with_bias(
                rng, f"ORD-2-{rng.randrange(200)}", edge_case_ids, 0.6
            ),
            "product": _choose_with_bias(
                rng, "Lamp", [*EDGE_CASE_STRINGS, True, {"a": [1]}], 0.4
            ),
            "quantity": _choose_with_bias(
                rng, rng.randint(1, 3), [None, 0, -1, "2", 2.5, 2**31, [1]], 0.8
            ),
            "price": _choose_with_bias(
                rng, rng.choice([5, 0.1, 19.99]), [None, 0, -1.5, "3", "NaN"], 0.8
            ),
            "country": rng.choice([None, "", "UK", "uk", "UK "]),
            "customer_id": _choose_with_bias(
                rng, "CUST-1", [None, "", "CUST-", "CUST-٣"]
            ),
            "gift": {"price": 1, "quantity": "nested"},
        }

    line_ids = rng.sample(range(9999), 500)
    return [
        (line_id, *rng.choice(files), _to_fuzzed_json(rng, make_order()))
        for line_id in line_ids
    ]


def _generate_weather_responses(rng: random.Random) -> list[tuple]:
    def make_response(valid_prob: float) -> dict:
        temperatures = [180, 273.1, 280.5, 340]
        descriptions = [
            [],
            None,
            [{}],
            [{"description": ""}],
            [{"description": "a"}, 1],
            "rain",
        ]
        return {
            "name": _choose_with_bias(
                rng, rng.choice(["Oslo", "oslo", "Тверь"]), [None, "", 5], valid_prob
            ),
            "main": {
                "temp": _choose_with_bias(
                    rng, rng.choice(temperatures), [0, "280", 341], valid_prob
                ),
                "humidity": _choose_with_bias(
                    rng, rng.choice([0, 55.5, 100]), [None, 101], valid_prob
                ),
            },
            "wind": _choose_with_bias(
                rng, {"speed": rng.choice([0, 5, 5.01, 113])}, [None, 3, {}], valid_prob
            ),
            "weather": _choose_with_bias(
                rng, [{"description": "fog"}, {}], descriptions, valid_prob
            ),
            "dt": _choose_with_bias(rng, 1_739_000_000, [None, "1", 1.5]),
            "cod": _choose_with_bias(rng, 200, ["200", 404, "404", None]),
            "message": rng.choice([None, "not found", 0]),
        }

    def make_poll(poll_id: int) -> tuple:
        return poll_id, DST_GAP_TIME + timedelta(hours=poll_id)

    def make_fuzzed_body() -> str | None:
        return _choose_with_bias(
            rng, _to_fuzzed_json(rng, make_response(0.9)), [None], 0.97
        )

    large_poll = [
        (*make_poll(0), "Oslo", json.dumps(make_response(1))) for _ in range(150)
    ]
    small_polls = [
        (*make_poll(rng.randint(1, 150)), "Oslo", make_fuzzed_body())
        for _ in range(300)
    ]
    return [
        (response_id, *fields)
        for response_id, fields in enumerate(large_poll + small_polls)
    ]


def _generate_weather_messages(rng: random.Random) -> list[tuple]:
    def make_payload() -> bytes | None:
        edge_case_timestamps = [None, "1", -1, 601, 2**63 - 1]
        reading = {
            "city": _choose_with_bias(
                rng, "Oslo", [None, "", "🎵 Town", "A very long city name"], 0.5
            ),
            "temp_k": _choose_with_bias(
                rng, rng.choice([273.1, 273.2, 273.14, 280]), [0, None, "1", 400]
            ),
            "humidity": _choose_with_bias(rng, 50, [0, 0, 12.25, None]),
            "wind_speed": rng.choice([0, -0.0, 5, 5.5, 5.5, 9, 9, 114]),
            "weather": _choose_with_bias(rng, "fog", [None, "", "100% rain"]),
            "timestamp": _choose_with_bias(
                rng, 300 * rng.randint(-20, 60), edge_case_timestamps
            ),
        }
        return _choose_with_bias(
            rng,
            _to_fuzzed_json(rng, reading).encode(),
            [None, b'{"city": "\xff"}'],
            0.97,
        )

    payloads = [make_payload() for _ in range(350)]
    return [
        (
            n % 3,
            2 * (n // 3),
            DST_GAP_TIME + timedelta(minutes=rng.randrange(3)),
            payload,
        )
        for n, payload in enumerate(payloads + rng.choices(payloads, k=150))
    ]
