"""Bounded sampling for model fitting."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, *keys: str
) -> pa.Table:
    """Collect up to ``max_rows`` rows, sampled by key hash so partitioning has no effect.

    A map-side filter keeps slightly more than ``max_rows`` of the ``total_rows`` input rows, so the
    rest never leave their tasks.
    """
    bucket = pmod(xxhash64(*keys, lit("sample")), lit(max(total_rows, 1)))
    return (
        df.filter(bucket < 1.1 * max_rows + 10)
        .orderBy(bucket, *keys)
        .limit(max_rows)
        .toArrow()
    )
