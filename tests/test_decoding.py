"""Test JSON decoding against Python's strict parser. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql.functions import col

from cupel.operators.decoding import decode_json
from cupel.sources.tables import create_dataframe
from tests.support import get_physical_plan

SCHEMA = "name string, count int, inner struct<size: double>"
VALID_JSON = (
    '{"skip":{"a":[1,"x"]},"name":"A\\"b","inner":{"size":2.5,"z":null},"count":12}'
)


def decode_texts(spark, texts) -> dict:
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(decode_json(df, col("text"), SCHEMA, "doc").collect())


def is_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_type_mismatch_nulls_only_affected_field(spark):
    bad_values = [
        '"12"',
        "1.5",
        "2147483648",
        "true",
        "[1]",
        '{"count": 1}',
        '""',
        "null",
    ]
    texts = [
        f'{{"name": "a", "count": {value}, "inner": {{"size": 3}}}}'
        for value in bad_values
    ]
    assert set(decode_texts(spark, texts).values()) == {("a", None, (3.0,))}
    texts = [
        f'{{"inner": {{"size": {value}}}, "count": 1}}'
        for value in ('"NaN"', '"3"', "{}")
    ]
    assert set(decode_texts(spark, texts).values()) == {(None, 1, (None,))}


def test_string_field_preserves_raw_json_of_non_string_values(spark):
    numbers = ["17", "12345678.5", "1.50", "1e2", "-0", "0", "-1E400", "9" * 40]
    values = [*numbers, "true", '{"a":[1,2.50,"3.0 \\" 4"]}']
    texts = [
        f'{{"count": 1, "x\\"": "5.0", "n\\u0061me": {value}}}' for value in values
    ]
    decoded = decode_texts(spark, texts)
    assert [decoded[text][:2] for text in texts] == [(value, 1) for value in values]


def test_json_like_strings_are_unchanged(spark):
    names = ["1.50", "0", "[1.0]", '{"a": 1e2}', "1." + '\\"' * 100_000]
    decoded = decode_texts(spark, [json.dumps({"name": name}) for name in names])
    assert sorted(doc.name for doc in decoded.values()) == sorted(names)


def test_decoding_requires_single_complete_object(spark):
    rng = random.Random(0)

    def mutate_json() -> str:
        chars = list(VALID_JSON)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"{}[]\",:\\x1 \t'"]
            )
        return "".join(chars)

    texts = [VALID_JSON[:length] for length in range(len(VALID_JSON) + 1)]
    texts += [
        VALID_JSON + suffix
        for suffix in (
            " ",
            " x",
            "}",
            "]",
            ",",
            VALID_JSON,
            f",{VALID_JSON}",
            ',"a":{}',
        )
    ]
    texts += [
        "{}",
        "null",
        "1",
        '"a"',
        f"[{VALID_JSON}]",
        "{'name': 'a'}",
        '{"count": NaN}',
    ]
    texts += ['{"name":"a","_ends":true} junk', '{"_ends":false,"_faulty":"x"}']
    texts += [mutate_json() for _ in range(20_000)]
    decoded = decode_texts(spark, texts)
    assert [
        text for text in texts if (decoded[text] is not None) != is_json_object(text)
    ] == []
    assert decode_texts(spark, [None]) == {None: None}


def test_field_filters_do_not_reparse_json(spark):
    df = decode_json(spark.range(1), col("id").cast("string"), SCHEMA, "doc").select(
        "doc.*"
    )
    assert (
        get_physical_plan(df.filter("count > 0 AND name <> ''")).count("from_json") == 1
    )
