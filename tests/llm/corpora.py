"""Synthetic texts, and DataFrames whose extra columns clash with the operators' internal names."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.sources.tables import create_dataframe

CLASHING_COLUMNS = (
    "row block bucket kept score fingerprint component_id features failure_bits n_words length "
    "offset ids rank leaf shard language size content payload day host a.b `c"
).split()

_DEFAULT_SYLLABLES = "an be co di er fa go hi in jo ka le mi no or pa qui re so tu ul ve wa xe yo zu".split()


def generate_text(
    seed: int, num_words: int, syllables: list[str] = _DEFAULT_SYLLABLES
) -> str:
    """Generate sentences and lines of words built from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).capitalize().strip()
    )


EDGE_CASE_TEXTS = [
    (0, None),
    (1, ""),
    (2, " \t\n\r\x0b\x0c "),
    (3, "One"),
    (4, "two WORDS"),
    (5, "1234 5678 !!! ..."),
    (
        6,
        "ÉCOLE straße İstanbul 東京の天気 😀😀 no\u00a0break\u2003wide  \u3000 x\u0085y \x00 end",
    ),
    (
        7,
        "it's we'LL 'd  two  spaces \n\n\n tab\t\tx <|endoftext|> a#b*c$d%e&f|g 3.14e-2 ",
    ),
    (8, "same line\nsame line\n\n \n\n \nsame line \nsame line\r\nother"),
    (9, "a " * 400),
    (10, "a" * 3000),
    (11, generate_text(1, 200)),
    (11, generate_text(1, 200)),
    (12, generate_text(1, 200)),
    (-13, generate_text(2, 80)),
    (2**62, generate_text(2, 80) + " " + generate_text(3, 80)),
    (None, generate_text(3, 80)),
    (None, None),
    (14, generate_text(4, 60_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and any ``extra_schema`` columns."""
    return with_clashing_columns(
        create_dataframe(spark, rows, "doc_id bigint, text string" + extra_schema)
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must not confuse with their internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def read_sample_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    rows = pq.read_table(
        f"{input_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
