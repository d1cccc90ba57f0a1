"""Detect hot keys that cause data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from cupel.functions.text import quoted
from cupel.session import get_hot_key_min_rows, get_shuffle_partitions

# Expected sample count for the smallest possible hot key, enough to estimate its size within 10%.
_HOT_KEY_SAMPLE_HITS = 1_000


def hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate matching rows with hot keys, or ``None`` if no key is hot.

    A hot key has more rows than the average shuffle partition, so there are fewer hot keys than
    shuffle partitions. Key sizes are estimated by sampling the key columns in one pass, as Spark
    does for a sort. The predicate only routes rows and never drops them, so neither sampling
    error nor hash collisions can change a result.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = get_hot_key_min_rows(spark)
    fraction = _HOT_KEY_SAMPLE_HITS / max(min_rows, _HOT_KEY_SAMPLE_HITS)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    top_counts = dict(
        df.selectExpr(f"{key_hash} AS key_hash")
        .sample(fraction=fraction, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") > min_rows * fraction)
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        str(key)
        for key, count in top_counts.items()
        if count * num_partitions > sample_size
    ]
    return expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None
