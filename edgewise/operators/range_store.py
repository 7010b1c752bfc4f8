"""Z-ordered storage with data skipping for range queries on multiple properties.

Sorting a table by one property does not cluster it by any other. Instead, each value is mapped to
its quantile rank, and the bits of a row's ranks are interleaved (Morton, 1966). Rows that are close
in the resulting Z-order are close in every property, even when values are skewed. Each file and
row group therefore covers a narrow min/max range for all of the properties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from math import ceil, inf
from operator import and_, or_
from typing import Any, NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    conv,
    count,
    expr,
    isnan,
    lit,
    percentile_approx,
    rpad,
    struct,
    substring,
    unix_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from edgewise.functions.times import duration_to_micros, to_micros
from edgewise.plans.frames import quoted
from edgewise.sources.store import Store

_RANK_BITS = 10
_MICROS = "_micros_of_"
_EPOCH = datetime(1970, 1, 1)


class ValueRange(NamedTuple):
    """A range of values, where a None bound means unbounded. Null and NaN never match."""

    low: Any = None
    high: Any = None
    include_low: bool = True
    include_high: bool = True

    def meets(
        self, min_value: Column, max_value: Column, data_type: DataType
    ) -> Column:
        """Return a predicate for whether this range overlaps ``[min_value, max_value]``."""
        overlaps = min_value.isNotNull()
        if self.low is not None:
            low = _bound(self.low, data_type)
            overlaps &= max_value >= low if self.include_low else max_value > low
        if self.high is not None:
            high = _bound(self.high, data_type)
            overlaps &= min_value <= high if self.include_high else min_value < high
        return overlaps


class RangeQueryResult(NamedTuple):
    """The rows matching a range query, with the number of files read and skipped."""

    rows: DataFrame
    parts_read: int
    parts_skipped: int


@dataclass(frozen=True)
class PartitionLayout:
    """Target about ``part_rows`` rows per partition, with at least ``least_parts`` partitions."""

    part_rows: int = 2_000_000
    least_parts: int = 32
    row_group_bytes: int = 16 << 20


@dataclass(frozen=True)
class RangeStore:
    """A Z-ordered ``table`` in a store, with an index table of per-file min/max statistics.

    Spark cannot skip row groups on TIMESTAMP_NTZ columns, so these properties are also stored as
    epoch microseconds in helper columns, which ``read`` and ``search`` drop.
    """

    store: Store
    table: str = "vertices"

    def write(
        self,
        df: DataFrame,
        key: str,
        properties: Sequence[str],
        layout: PartitionLayout = PartitionLayout(),
    ) -> None:
        """Write each row once, unchanged, Z-ordered by the given properties.

        Properties must be numeric, date, timestamp, boolean or string. Rows that tie on all of
        them are spread across partitions by ``key``.
        """
        if not 0 < len(properties) < 63:
            raise ValueError("a store is ordered by 1 to 62 properties")
        bits = min(_RANK_BITS, 62 // len(properties))
        types = [df.schema[name].dataType for name in properties]
        numeric_cols = [
            _to_sortable_double(name, data_type)
            for name, data_type in zip(properties, types)
        ]
        names = [f"number{i}" for i in range(len(properties))]
        # Parquet omits min/max statistics for row groups containing NaN, so isolate those rows.
        has_nan = reduce(or_, map(isnan, numeric_cols))
        numeric_df = df.select(struct("*"), quoted(key), has_nan, *numeric_cols)
        ranked, row_count = _ranked(
            numeric_df.toDF("row", "key", "spoilt", *names), names, bits
        )

        sort_cols = "spoilt", expr(_interleave_bits_sql(names, bits)).alias("z"), "key"
        num_partitions = max(layout.least_parts, ceil(row_count / layout.part_rows))
        ordered = ranked.select("row", *sort_cols).repartitionByRange(
            num_partitions, "spoilt", "z", "key"
        )
        ntz_names = (
            n
            for n, data_type in zip(properties, types)
            if isinstance(data_type, TimestampNTZType)
        )
        ordered = ordered.sortWithinPartitions("spoilt", "z").select("row.*")
        ordered = ordered.withColumns(
            {_MICROS + name: to_micros(quoted(name)) for name in ntz_names}
        )
        with self.store.commit() as txn:
            options = {"parquet.block.size": str(layout.row_group_bytes)}
            written = txn.replace(self.table, ordered, options=options)
            txn.replace(self._index, _compute_file_bounds(written, properties))

    def read(self) -> DataFrame:
        """Read all rows. The result can back a graph like any other table."""
        return _drop_micros_columns(self.store.read(self.table))

    def search(self, ranges: Mapping[str, ValueRange]) -> RangeQueryResult:
        """Return the rows matching every range, skipping files that cannot contain a match.

        Ranges on properties outside the Z-order still filter rows, but do not prune files.
        """
        index = self.store.read(self._index)
        file_filters = [
            ranges[field.name].meets(
                index.low[field.name], index.high[field.name], field.dataType
            )
            for field in index.schema["low"].dataType
            if field.name in ranges
        ]
        # Collecting is safe: Spark already keeps the list of files to read on the driver.
        candidate_files = collect_list(
            when(reduce(and_, file_filters, lit(True)), F.col("file"))
        )
        files, total_files = index.agg(candidate_files, count("*")).first()
        df = self.store.read_files(self.table, sorted(files))
        for name, value_range in ranges.items():
            value = F.col(quoted(name))
            data_type = df.schema[name].dataType
            df = df.where(value_range.meets(value, value, data_type))
            if isinstance(data_type, DoubleType | FloatType):
                df = df.where(~isnan(value))
            if _MICROS + name in df.columns:
                micros = F.col(quoted(_MICROS + name))
                df = df.where(
                    _to_micros_range(value_range).meets(micros, micros, LongType())
                )
        return RangeQueryResult(
            _drop_micros_columns(df), len(files), total_files - len(files)
        )

    @property
    def _index(self) -> str:
        return f"{self.table}_parts"


def _bound(value: Any, data_type: DataType) -> Column:
    """Convert a bound to a literal. Dates and times use ISO strings to avoid time zone shifts."""
    if not isinstance(value, date):
        return lit(value)
    has_timezone = isinstance(data_type, TimestampType)
    return lit(value.isoformat()).cast("timestamp" if has_timezone else "timestamp_ntz")


def _to_micros_range(time_range: ValueRange) -> ValueRange:
    timestamps = (
        bound and datetime.fromisoformat(str(bound)) for bound in time_range[:2]
    )
    return ValueRange(
        *(
            ts and duration_to_micros(ts.replace(tzinfo=None) - _EPOCH)
            for ts in timestamps
        )
    )


def _drop_micros_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(_MICROS)))


def _to_sortable_double(name: str, data_type: DataType) -> Column:
    """Map a property to a monotonically non-decreasing double, used only for clustering rows."""
    value = F.col(quoted(name))
    if isinstance(data_type, TimestampNTZType):
        value = to_micros(quoted(name))
    elif isinstance(data_type, DateType):
        value = unix_date(value)
    elif isinstance(data_type, StringType):
        value = conv(rpad(F.hex(substring(value, 1, 8)), 16, "0"), 16, 10)
    elif not isinstance(data_type, NumericType | BooleanType | TimestampType):
        raise TypeError(f"{name} has no order to search by")
    return value.cast("double")


def _ranked(df: DataFrame, names: list[str], bits: int) -> tuple[DataFrame, int]:
    """Replace each named column with a ``bits``-bit quantile rank. Also return the row count."""
    percentiles = expr(
        f"array({', '.join(f'{i / 2**bits}D' for i in range(1, 2**bits))})"
    )
    finite_cols = (when(F.abs(name) < inf, F.col(name) + 0.0) for name in names)
    row_count, *quantiles = df.agg(
        count("*"),
        *(percentile_approx(col, percentiles, 2 ** (bits + 1)) for col in finite_cols),
    ).first()
    splits = [
        [-inf, *sorted(set(col_quantiles or [0.0])), inf] for col_quantiles in quantiles
    ]
    buckets = [f"{name}_bucket" for name in names]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=names, outputCols=buckets)
    # Low-cardinality columns have few buckets, so scale their ranks to use the high-order bits.
    ranks = {
        name: expr(f"bigint({bucket} * {2**bits} / {len(col_splits) - 1})")
        for name, bucket, col_splits in zip(names, buckets, splits)
    }
    return bucketizer.transform(df.fillna(-inf, names)).withColumns(ranks), row_count


def _interleave_bits_sql(ranks: list[str], bits: int) -> str:
    return " | ".join(
        f"shiftleft({rank} & {1 << bit}, {bit * (len(ranks) - 1) + offset})"
        for offset, rank in enumerate(reversed(ranks))
        for bit in range(bits)
    )


def _compute_file_bounds(df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Compute per-file row counts and the min (``low``) and max (``high``) of each property."""
    values = {name: F.col(quoted(name)) for name in properties}
    for name, value in values.items():
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            values[name] = when(~isnan(value), value)
    low, high = (
        struct(*(agg_func(value).alias(name) for name, value in values.items()))
        for agg_func in (F.min, F.max)
    )
    by_file = df.groupBy(df.metadataColumn("_metadata")["file_name"].alias("file"))
    return by_file.agg(count("*").alias("rows"), low.alias("low"), high.alias("high"))
