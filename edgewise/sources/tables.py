"""Named tables backed by a directory of files, a catalog database or existing DataFrames."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewise.session import enable_skew_join_splitting, get_parallelism
from edgewise.sources.files import Location

# Limit micro-batch input per task so that a large backlog is processed incrementally.
_BATCH_BYTES_PER_TASK = 256 << 20

_ROW_GROUP_BYTES = 128 << 20


class Tables:
    """A collection of named tables. The base class exposes the DataFrames passed to it."""

    name = "memory"

    def __init__(
        self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None
    ) -> None:
        enable_skew_join_splitting(spark)
        self.spark = spark
        self._frames = dict(frames or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self._load(table)
        return self._frames[table]

    def _load(self, table: str) -> DataFrame:
        raise LookupError(f"no table is named {table}")

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table and conform it to the given schema."""
        return self[table].to(StructType.fromDDL(schema))

    def spread(self, table: str, key: str) -> DataFrame:
        """Return a table with enough partitions for expensive per-row processing.

        Repartition by ``key`` if it is too small to give every core a file split or row group.
        """
        df = self[table]
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return (
            df
            if size_bytes >= num_cores * _ROW_GROUP_BYTES
            else df.repartition(num_cores, key)
        )

    def stream(self, table: str, schema: str) -> DataFrame:
        """Read a table as a stream of appended rows."""
        raise LookupError(f"{table} is not stored anywhere that can be streamed")

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a view of these tables with some overridden by the given DataFrames."""
        return _OverlayTables(self, overrides)


class _OverlayTables(Tables):
    def __init__(self, base: Tables, overrides: Mapping[str, DataFrame]) -> None:
        super().__init__(base.spark, overrides)
        self.name = base.name
        self._base = base
        self._swapped = set(overrides)

    def _load(self, table: str) -> DataFrame:
        return self._base[table]

    def stream(self, table: str, schema: str) -> DataFrame:
        return (super() if table in self._swapped else self._base).stream(table, schema)


class Folder(Tables):
    """Tables stored as ``<path>/<table>.<format>``, each a file or a directory of files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        super().__init__(spark)
        self.name = path.rstrip("/")
        self._format = file_format
        self._options = options

    def _load(self, table: str) -> DataFrame:
        return self.read(table)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        path = f"{self.name}/{table}.{self._format}"
        return self.spark.read.load(path, self._format, schema, **self._options)

    def stream(self, table: str, schema: str) -> DataFrame:
        subpath = f"{table}.{self._format}"
        if Location(self.spark, f"{self.name}/{subpath}").is_file():
            # File stream sources require a directory or glob, so match a single file with a glob.
            subpath = "{" + subpath + "}"
        options = dict(self._options)
        if "maxFilesPerTrigger" not in options:
            options.setdefault(
                "maxBytesPerTrigger",
                get_parallelism(self.spark) * _BATCH_BYTES_PER_TASK,
            )
        return self.spark.readStream.load(
            f"{self.name}/{subpath}", self._format, schema, **options
        )


class Database(Tables):
    """Tables in a catalog database. An empty name selects the session's current database."""

    def __init__(self, spark: SparkSession, name: str = "") -> None:
        super().__init__(spark)
        self.name = name or spark.catalog.currentDatabase()

    def _load(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def stream(self, table: str, schema: str) -> DataFrame:
        return self.spark.readStream.table(f"{self.name}.{table}").to(
            StructType.fromDDL(schema)
        )


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a Parquet directory (a path object or a string with a slash) or a database by name."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, os.PathLike) or "/" in source:
        return Folder(spark, os.fspath(source))
    return Database(spark, source)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark sizes and scans without Python."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
