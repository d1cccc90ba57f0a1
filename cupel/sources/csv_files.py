"""Read and write CSV files with a header row and RFC 4180 quoting.

An unquoted empty cell is null and a quoted one is an empty string. Whitespace is preserved.
"""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    isnotnull,
    json_object_keys,
    lit,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cupel.errors import MissingInputError, UsageError
from cupel.functions.text import is_full_match, quoted
from cupel.session import run_concurrently
from cupel.sources import folders
from cupel.sources.tables import to_struct_type, create_empty_dataframe

log = logging.getLogger(__name__)

# Holds a JSON object of the row's raw values that failed to cast, or null if none failed.
UNREADABLE_CELLS_COLUMN = "unreadable_cells"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark replaces unquoted empty cells with this value, then reads every cell equal to it as null.
# Using Unicode noncharacters, which don't occur in the data, keeps null and "" distinct.
_NULL_SENTINEL = "\ufdd0\ufdd1\ufdd2"
_READ_OPTIONS = {
    **_DIALECT,
    "nullValue": _NULL_SENTINEL,
    "charToEscapeQuoteEscaping": '"',
}

# Inferable types, narrowest first. Numbers with leading zeros or 19+ digits are treated as IDs.
_INTEGER_PATTERN = r"[-+]?(0|[1-9]\d{0,17})"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(\.\d*)?([eE][-+]?\d+)?",
    "boolean": "(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T][\d:.]+)?",
}
# Adjacent types above where the second accepts every value of the first. No other pair overlaps.
_TYPE_WIDENINGS = {("bigint", "double"), ("date", "timestamp_ntz")}


class CsvReadResult(NamedTuple):
    """Rows from the accepted files, and the missing columns of each rejected file."""

    rows: DataFrame
    refused: dict[str, list[str]]


@dataclass(frozen=True)
class CsvSource:
    """Schema and parsing options for a CSV source.

    Columns are matched against each file's header, ignoring order, case and punctuation, so
    ``UnitPrice`` maps to ``unit_price``. Use ``headers`` for columns with a different header name.
    Each file must have the ``required`` columns; other missing columns are null. With
    ``keep_undeclared``, undeclared columns are appended and their types inferred in an extra pass.

    Integers may end in ``.0``. A value that fails to cast becomes null, and its raw text is
    preserved in the last column, ``unreadable_cells``.

    By default, cells may span lines, so each file is read by a single task. Disable ``line_breaks``
    to make large files splittable: each line is then one row, and space-only lines are skipped.
    """

    schema: StructType | str
    headers: Mapping[str, str] = field(default_factory=dict)
    required: Collection[str] = ()
    keep_undeclared: bool = False
    line_breaks: bool = True

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or folder, raising ``UsageError`` if any file is rejected."""
        df, rejected = self.read_acceptable(spark, path)
        if rejected:
            file, missing = min(rejected.items())
            raise UsageError(
                f"refused {len(rejected)} files: {file} lacks {', '.join(missing)}"
            )
        return df

    def read_acceptable(self, spark: SparkSession, path: str) -> CsvReadResult:
        """Read the files that have all required columns and at least one declared column."""
        if not folders.exists(spark, path):
            raise MissingInputError(f"no CSV files at {path}")
        schema = to_struct_type(self.schema)
        text_df = spark.read.text(path)
        partition_columns = text_df.columns[1:]
        files_by_header = _group_files_by_header(text_df)
        accepted_dfs, rejected = [], {}
        for header, files in files_by_header.items():
            columns = self._columns_headed(next(csv.reader([header])), schema)
            missing = [
                name for name in schema.names if name not in columns + partition_columns
            ]
            required = missing if missing == schema.names else self.required
            if missing_required := [name for name in missing if name in required]:
                rejected |= dict.fromkeys(files, missing_required)
                continue
            reader = self._reader(spark, header, columns)
            if len(files_by_header) == 1:
                accepted_dfs.append(reader.csv(path))
            else:
                options = {"basePath": path} if partition_columns else {}
                accepted_dfs.append(
                    reader.options(**options).csv(list(map(_escape_glob, files)))
                )
        empty_df = create_empty_dataframe(spark, _build_string_schema(schema.names))
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return CsvReadResult(
            self._typed(reduce(union, accepted_dfs, empty_df), schema), rejected
        )

    def _reader(
        self, spark: SparkSession, header: str, columns: Sequence[str]
    ) -> DataFrameReader:
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        # The multiline parser only handles CRLF through auto-detection, so leave lineSep unset.
        sep_options = (
            {} if self.line_breaks and line_sep == "\r\n" else {"lineSep": line_sep}
        )
        reader = spark.read.options(
            **_READ_OPTIONS, **sep_options, multiLine=self.line_breaks
        )
        return reader.schema(_build_string_schema(columns))

    def _columns_headed(
        self, header_names: Sequence[str], schema: StructType
    ) -> list[str]:
        """Map header names to column names, treating an empty one as ``Unnamed: <index>``."""

        def normalize(header_name: str) -> str:
            return re.sub(r"[\W_]", "", header_name).lower()

        column_by_header = {
            normalize(self.headers.get(name, name)): name for name in schema.names
        }
        columns = []
        for index, header_name in enumerate(header_names):
            header_name = header_name or f"Unnamed: {index}"
            name = column_by_header.get(normalize(header_name)) or re.sub(
                r"\W+", "_", header_name
            )
            columns.append(
                f"{name}_{index}" if name.lower() in map(str.lower, columns) else name
            )
        return columns

    def _typed(self, raw_df: DataFrame, schema: StructType) -> DataFrame:
        types = {column.name: column.dataType for column in schema}
        undeclared = [name for name in raw_df.columns if name not in types]
        if self.keep_undeclared and undeclared:
            types |= _infer_types(raw_df, undeclared)
        raw_aliases = {
            quoted(name): f"_text_{index}" for index, name in enumerate(types)
        }
        cast_failed = {
            name: f"{name} IS NULL AND trim({alias}) <> ''"
            for name, alias in raw_aliases.items()
        }
        failed_fields = ", ".join(
            f"if({cast_failed[name]}, {raw_aliases[name]}, NULL) AS {name}"
            for name in raw_aliases
        )
        return raw_df.selectExpr(
            *(
                f"{_build_cast_expr(quoted(name), dtype)} AS {quoted(name)}"
                for name, dtype in types.items()
            ),
            *(f"string({name}) AS {alias}" for name, alias in raw_aliases.items()),
        ).selectExpr(
            *raw_aliases,
            f"if({' OR '.join(cast_failed.values())}, to_json(struct({failed_fields})), NULL) AS {UNREADABLE_CELLS_COLUMN}",
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the declared CSV columns, or all columns with inferred types if ``schema`` is None."""
    source = CsvSource(
        schema or StructType(), headers or {}, keep_undeclared=schema is None
    )
    return source.read(spark, path).drop(UNREADABLE_CELLS_COLUMN)


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Append CSV files to the folder ``path``; ``headers`` maps column names to header names."""
    (
        df.withColumnsRenamed(dict(headers or {}))
        .write.mode("append")
        .options(
            **_DIALECT, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
        )
        .csv(path)
    )


def report_unreadable_cells(stored_df: DataFrame, source: str) -> dict[str, int]:
    """Count cast failures per column in a stored table and log a warning per affected column."""
    if UNREADABLE_CELLS_COLUMN not in stored_df.columns:
        return {}
    # Unlike ``dropna``, this filter is pushed down to Parquet, which skips unaffected row groups.
    affected_df = stored_df.filter(isnotnull(UNREADABLE_CELLS_COLUMN))
    failed_columns_df = affected_df.select(
        explode(json_object_keys(UNREADABLE_CELLS_COLUMN))
    )
    counts = dict(sorted(failed_columns_df.groupBy("col").count().collect()))
    for name, count in counts.items():
        log.warning(
            "%s: %d cells of %s can't be read and are null", source, count, name
        )
    return counts


def _group_files_by_header(text_df: DataFrame) -> dict[str, list[str]]:
    """Group input files by header, fetching only their first lines. Empty files are skipped."""
    spark = text_df.sparkSession
    files = sorted(map(unquote, text_df.inputFiles()))
    headers = run_concurrently(
        spark, [partial(folders.first_line, spark, file) for file in files]
    )
    files_by_header = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            files_by_header[header].append(file)
    return files_by_header


def _escape_glob(file: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _build_cast_expr(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, IntegralType):
        expr = (
            f"if(contains({expr}, '.'), regexp_replace({expr}, '[.]0* *$', ''), {expr})"
        )
    return f"try_cast({expr} AS {dtype.simpleString()})"


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits each column's non-blank values, defaulting to string.

    Type checks short-circuit at the first match for each value. The narrowest and widest matches
    then determine the column's type.
    """
    dtypes = [*_TYPE_PATTERNS, "string"]

    def build_rank_bounds(name: str) -> Column:
        text = trim(quoted(name))
        matching_ranks = [
            when(
                is_full_match(text, pattern) & isnotnull(text.try_cast(dtype)),
                dtypes.index(dtype),
            )
            for dtype, pattern in _TYPE_PATTERNS.items()
        ]
        type_rank = when(
            text != "", coalesce(*matching_ranks, lit(dtypes.index("string")))
        )
        return array(F.min(type_rank), F.max(type_rank)).alias(name)

    def resolve_common_type(low: int | None, high: int | None) -> DataType:
        is_compatible = low is not None and (
            low == high or (dtypes[low], dtypes[high]) in _TYPE_WIDENINGS
        )
        return DataType.fromDDL(dtypes[high]) if is_compatible else StringType()

    # This filter is always false for files with none of these columns, so Spark skips them.
    non_null_df = raw_df.filter(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    rank_bounds = non_null_df.agg(*map(build_rank_bounds, columns)).first()
    return {
        name: resolve_common_type(*bounds) for name, bounds in zip(columns, rank_bounds)
    }
