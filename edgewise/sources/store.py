"""An output directory with atomic commits across multiple tables.

Spark writes each table to a new subdirectory, and a small manifest then lists the directories
that make up the current version. A job that fails midway leaves no changes visible to readers,
and a rerun supersedes the previous result. Files are never overwritten or deleted;
``Store.superseded`` lists what a retention policy may remove. A store supports a single writer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgewise.functions.json import JSON_OPTIONS
from edgewise.plans.frames import quoted
from edgewise.plans.scratch import new_scratch_path
from edgewise.sources.files import Location

Output = str | os.PathLike | None
Combine = Callable[[DataFrame], DataFrame]

# Compact this many similarly sized parts into one to keep the directory count low.
_COMPACTION_THRESHOLD = 8

# Partition column that routes rows to multiple tables in a single write.
_TABLE_NAME_COLUMN = "store_table"


class Store:
    """Versioned tables in an output directory, by default an application-scoped scratch path."""

    def __init__(self, spark: SparkSession, folder: Output = None) -> None:
        self.spark = spark
        self.folder = (
            os.fspath(folder).rstrip("/") if folder else new_scratch_path(spark)
        )
        self.version = self._newest_version()
        self._manifest = self._read_manifest(self.version)

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as the last merged batch."""
        return self._manifest["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        parts = self._manifest["tables"][table]["parts"]
        return [f"{self.folder}/{part['path']}" for part in parts]

    def read(self, table: str, combine: Combine | None = None) -> DataFrame:
        """Read a table. If it was written with ``merge``, pass the same ``combine`` function."""
        entry = self._manifest["tables"][table]
        df = self._load(entry, entry["parts"])
        return combine(df) if combine and len(entry["parts"]) > 1 else df

    def read_files(self, table: str, file_names: Sequence[str]) -> DataFrame:
        """Read the given files of a single-part table without listing its other files."""
        entry = self._manifest["tables"][table]
        (part,) = entry["parts"]
        if not file_names:
            return self.spark.createDataFrame(
                [], StructType.fromJson(entry["schema"])
            ).limit(0)
        return self._load(
            entry, [{"path": f"{part['path']}/{name}"} for name in file_names]
        )

    def superseded(self) -> list[str]:
        """Return the directories referenced only by earlier versions."""
        previous_paths = {
            f"{self.folder}/{part['path']}"
            for version in range(1, self.version)
            for entry in self._read_manifest(version)["tables"].values()
            for part in entry["parts"]
        }
        return sorted(
            previous_paths.difference(*map(self.paths, self._manifest["tables"]))
        )

    @contextmanager
    def commit(self) -> Iterator[StoreTransaction]:
        """Open a transaction and commit its writes atomically if the block succeeds."""
        draft = StoreTransaction(self)
        yield draft
        self._manifest_file(self.version + 1).create(json.dumps(draft._manifest))
        self.version += 1
        self._manifest = draft._manifest

    def _load(self, entry: dict, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        df = self.spark.read.load(
            paths, entry["format"], schema, **_options(entry["format"])
        )
        # Spark returns partition columns last, so restore the schema's column order.
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/_manifests/{version:010d}.json")

    def _read_manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._manifest_file(version).read_text())

    def _newest_version(self) -> int:
        """Find the latest version. Versions have no gaps, so exponential search avoids listing."""
        version, stride = 0, 1
        while stride:
            if self._manifest_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class StoreTransaction(Store):
    """The uncommitted next version of a store. Reads include the transaction's own writes."""

    def __init__(self, store: Store) -> None:
        self.spark = store.spark
        self.folder = store.folder
        self.version = store.version + 1
        self._manifest = deepcopy(store._manifest)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``rows`` and return them as read back from storage."""
        path = self._write(table, rows, file_format, partition_by, options)
        return self._register(table, rows.schema, file_format, path, keep=False)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as read back from storage."""
        return self.merge(table, rows, _identity)

    def merge(self, table: str, rows: DataFrame, combine: Combine) -> DataFrame:
        """Upsert rows at a cost proportional to the batch size rather than the table size.

        ``combine`` must reduce rows to one per key, with the same result regardless of batching.
        Rows from separate writes are combined on read or during compaction.
        """
        rows = combine(rows)
        path = self._write(table, rows, "parquet")
        written_df = self._register(table, rows.schema, "parquet", path, keep=True)
        self._fold(table, combine)
        return written_df

    def split(
        self,
        rows: DataFrame,
        destination: Column,
        tables: Mapping[str, Sequence[str]],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        append: bool = False,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Route each row to the table named by ``destination`` in a single write.

        ``tables`` maps each destination table to its output columns.
        """
        all_columns = dict.fromkeys(chain(*tables.values(), partition_by))
        routed_df = rows.select(
            *map(quoted, all_columns), destination.alias(_TABLE_NAME_COLUMN)
        )
        partition_cols = [_TABLE_NAME_COLUMN, *partition_by]
        base_path = self._write(
            "-".join(tables), routed_df, file_format, partition_cols, options
        )
        for table, columns in tables.items():
            path = f"{base_path}/{_TABLE_NAME_COLUMN}={table}"
            Location(self.spark, f"{self.folder}/{path}").make_folder()
            schema = StructType([rows.schema[column] for column in columns])
            self._register(table, schema, file_format, path, keep=append)
            self._fold(table, _identity)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> str:
        path = f"{name}/v{self.version:06d}-{uuid4().hex[:12]}"
        writer = rows.write.format(file_format).options(
            **_options(file_format), **options or {}
        )
        writer.partitionBy(*partition_by).save(f"{self.folder}/{path}")
        return path

    def _register(
        self, table: str, schema: StructType, file_format: str, path: str, keep: bool
    ) -> DataFrame:
        tables = self._manifest["tables"]
        existing_parts = tables[table]["parts"] if keep and table in tables else []
        part = {"path": path, "appends": 1}
        tables[table] = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "parts": [*existing_parts, part],
        }
        return self._load(tables[table], [part])

    def _fold(self, table: str, combine: Combine) -> None:
        entry = self._manifest["tables"][table]
        parts = entry["parts"]
        while (
            len(parts) >= _COMPACTION_THRESHOLD
            and parts[-_COMPACTION_THRESHOLD]["appends"] == parts[-1]["appends"]
        ):
            compacted_df = combine(self._load(entry, parts[-_COMPACTION_THRESHOLD:]))
            path = self._write(table, compacted_df, entry["format"])
            parts[-_COMPACTION_THRESHOLD:] = [
                {"path": path, "appends": _COMPACTION_THRESHOLD * parts[-1]["appends"]}
            ]


def write_output_table(
    rows: DataFrame, output: Output, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a single table to an output directory and return it as read back from storage."""
    with Store(rows.sparkSession, output).commit() as draft:
        return draft.replace(table, rows, file_format)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _options(file_format: str) -> dict[str, str]:
    return JSON_OPTIONS if file_format == "json" else {}
