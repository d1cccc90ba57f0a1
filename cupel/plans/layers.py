"""Base classes for medallion (bronze, silver, gold) jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel.errors import MissingInputError, QualityGateError, UnknownLayerError
from cupel.quality import AuditLog, Gate, RuleSet
from cupel.session import run_concurrently
from cupel.sources.csv_files import (
    UNREADABLE_CELLS_COLUMN,
    CsvSource,
    report_unreadable_cells,
)
from cupel.sources.folders import resolve_output_folder
from cupel.sources.tables import (
    INGESTED_AT,
    to_struct_type,
    is_write_complete,
    new_run_id,
    read_table,
    with_ingested_at,
    write_table,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

Transform = Callable[[DataFrame], DataFrame]


class MedallionJob(ABC):
    """A job whose layers exchange data through tables in the job's folder under ``root``.

    Each layer can run in a separate process, and rerunning a layer overwrites its tables.
    Silver drops bronze's ``ingested_at`` column unless ``keep_ingested_at`` is set.
    """

    name: ClassVar[str]
    gold_tables: ClassVar[Mapping[str, Transform]]
    # Maps each table name to the column summed for its control total.
    control_columns: ClassVar[Mapping[str, str]]

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        source: str | None = None,
        *,
        keep_ingested_at: bool = False,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, root, self.name)
        self.source = source
        self._bronze_only = (
            [UNREADABLE_CELLS_COLUMN]
            if keep_ingested_at
            else [UNREADABLE_CELLS_COLUMN, INGESTED_AT]
        )
        # Cache the schemas of tables written by this instance to skip schema inference on read.
        self._schemas: dict[str, StructType] = {}

    @abstractmethod
    def extract(self) -> DataFrame:
        """Read the bronze rows from ``source``."""

    @abstractmethod
    def refine(self, bronze: DataFrame, run_id: str) -> DataFrame:
        """Transform bronze rows into silver rows."""

    def run(self, layer: str | None = None, run_id: str | None = None) -> None:
        """Run one layer by name, or all three in order."""
        if layer is not None and layer not in LAYERS:
            raise UnknownLayerError(
                f"a layer is one of {', '.join(LAYERS)}, not {layer!r}"
            )
        steps = {
            "bronze": self._write_bronze,
            "silver": partial(self._write_silver, run_id or new_run_id()),
            "gold": self._write_gold,
        }
        for name in LAYERS if layer is None else [layer]:
            steps[name]()
            log.info("%s: wrote %s to %s", self.name, name, self.folder)

    def path(self, table: str) -> str:
        """Return the storage path of one of the job's tables."""
        layer_prefix = "gold/" if table in self.gold_tables else ""
        return f"{self.folder}/{layer_prefix}{table}"

    def read(self, table: str) -> DataFrame:
        """Read one of the job's tables."""
        return read_table(self.spark, self.path(table), self._schemas.get(table))

    def count(self, table: str) -> int | None:
        """Return a table's row count, or ``None`` if it hasn't been written yet."""
        return (
            self.read(table).count()
            if is_write_complete(self.spark, self.path(table))
            else None
        )

    def run_and_count(self) -> DataFrame:
        """Run all layers and return the row count and control total of each table written."""
        run_id = new_run_id()
        written_tables = list(self.control_columns)
        try:
            self.run(run_id=run_id)
        except QualityGateError as error:
            log.error("%s: %s", self.name, error)
            written_tables = ["bronze", "audit"]
        tasks = [
            partial(self._control_total, table, run_id) for table in written_tables
        ]
        return reduce(DataFrame.unionByName, run_concurrently(self.spark, tasks))

    def _control_total(self, table: str, run_id: str) -> DataFrame:
        is_audit = table == "audit"
        df = (
            AuditLog(self.spark, self.path(table)).read(run_id)
            if is_audit
            else self.read(table)
        )
        return df.select(
            lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(self.control_columns[table]).cast("double").alias("control_total"),
        )

    def _write_bronze(self) -> None:
        if self.source is None:
            raise MissingInputError(f"the bronze layer of {self.name} needs a source")
        self._write("bronze", with_ingested_at(self.extract()))
        report_unreadable_cells(self.read("bronze"), self.source)

    def _write_silver(self, run_id: str) -> None:
        bronze = self.read("bronze").drop(*self._bronze_only)
        self._write("silver", self.refine(bronze, run_id))

    def _write_gold(self) -> None:
        silver = self.read("silver")

        def write_gold_table(table: str) -> None:
            self._write(table, self.gold_tables[table](silver))

        run_concurrently(
            self.spark, [partial(write_gold_table, table) for table in self.gold_tables]
        )

    def _write(self, table: str, df: DataFrame) -> None:
        self._schemas[table] = write_table(df, self.path(table)).schema


class GatedJob(MedallionJob):
    """A medallion job with a data quality gate between bronze and silver."""

    rules: ClassVar[RuleSet]
    default_threshold: ClassVar[float]

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        source: str | None = None,
        threshold: float | None = None,
        *,
        keep_ingested_at: bool = False,
    ):
        super().__init__(spark, root, source, keep_ingested_at=keep_ingested_at)
        self.gate = Gate(
            self.rules,
            self.default_threshold if threshold is None else threshold,
            AuditLog(spark, self.path("audit")),
        )


class CsvJob(GatedJob):
    """A quality-gated job over CSV files, which must contain every column the rules reference.

    Set ``line_breaks=False`` if the source has no multiline fields, so that large files can be
    read in parallel.
    """

    schema: ClassVar[str]
    headers: ClassVar[Mapping[str, str]] = {}

    def __init__(self, *args, line_breaks: bool = True, **kwargs):
        super().__init__(*args, **kwargs)
        self.line_breaks = line_breaks

    @classmethod
    def csv_layout(cls, line_breaks: bool = True) -> CsvSource:
        """Build the ``CsvSource`` with the job's schema, headers and required columns."""
        required_columns = cls.rules.columns_among(to_struct_type(cls.schema).names)
        return CsvSource(
            cls.schema,
            cls.headers,
            required_columns,
            keep_undeclared=True,
            line_breaks=line_breaks,
        )

    def extract(self) -> DataFrame:
        return self.csv_layout(self.line_breaks).read(self.spark, self.source)
