"""Skew-tolerant running aggregates over the ordered rows of each key.

A window function processes all rows of a key in one task. When a key is too large for that, or there is no
partition key, the rows are range-partitioned by their sort order. Each range computes local running aggregates,
which are then combined with a one-row summary of the key's other ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.money import or_zero
from martwright.sources.scratch import materialize

# Session config: row count above which a key is treated as hot and triggers range partitioning.
HOT_KEY_ROWS_CONF = "spark.martwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_POSITION = "_position"
_RANGE = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the preceding or following rows. `combine` merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result
    looks_ahead: bool = False

    def frame(self, group_cols: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Return the window spec for this aggregate, excluding the current row."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _add(left: Column, right: Column) -> Column:
    return or_zero(left) + or_zero(right)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or zero for the first row."""
    return RunningAggregate(value, F.sum, _add, or_zero)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, or zero for the last row."""
    return RunningAggregate(value, F.sum, _add, or_zero, looks_ahead=True)


def row_number() -> RunningAggregate:
    """Return the 1-based row number."""
    return RunningAggregate(
        F.lit(1), F.sum, _add, lambda preceding_count: or_zero(preceding_count) + 1
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def max_after(value: Column) -> RunningAggregate:
    """Return the maximum over the following rows."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=True)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over the following rows."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def previous_value(value: Column) -> RunningAggregate:
    """Return the previous row's value (like `lag`), or null for the first row."""
    return RunningAggregate(
        F.struct(_POSITION, value.alias("value")),
        F.max,
        F.greatest,
        lambda row: row["value"],
    )


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    return not df.groupBy(*keys).count().where(F.col("count") > threshold).isEmpty()


@dataclass(frozen=True)
class Sequences:
    """Rows in ascending order within each key. Rows that tie in the sort order must be interchangeable."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Order rows within each key, or globally if `keys` is empty.

        This scans `df` to detect hot keys, so materialize it first if it is expensive to compute.
        """
        if not keys or _has_hot_key(df, keys):
            # Use the input partition ID as the last range column so that even duplicate rows are distributed.
            partitioned = df.withColumn(
                _RANGE, F.spark_partition_id()
            ).repartitionByRange(*keys, *order_by, _RANGE)
            df = materialize(partitioned.withColumn(_RANGE, F.spark_partition_id()))
        return cls(
            df.withColumn(_POSITION, F.struct(*order_by)), tuple(keys), tuple(order_by)
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregate columns added so far."""
        return self._rows.drop(_POSITION, _RANGE)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Aggregates added afterwards cover only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **values: RunningAggregate) -> Self:
        """Add running aggregates as columns."""
        is_range_partitioned = _RANGE in self._rows.columns
        group_cols = (*self.keys, _RANGE) if is_range_partitioned else self.keys
        results = {
            name: agg.aggregate(agg.value).over(agg.frame(group_cols, self.order))
            for name, agg in values.items()
        }
        df = self._rows.withColumns(results)
        if is_range_partitioned:
            # At most two rows per range boundary, so the broadcast is bounded by partition count, not data size.
            df = df.join(
                F.broadcast(self._carried(values)),
                F.struct(*group_cols) == F.col("_group"),
                "left",
            )
            combined = {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in values.items()
            }
            df = df.withColumns(combined).drop("_group", "_carried")
        return replace(
            self,
            _rows=df.withColumns(
                {name: agg.finish(F.col(name)) for name, agg in values.items()}
            ),
        )

    def _carried(self, values: dict[str, RunningAggregate]) -> DataFrame:
        """Return the partial aggregates carried into each range from other ranges of the same key."""
        totals = [agg.aggregate(agg.value).alias(name) for name, agg in values.items()]
        summaries = self._rows.groupBy(*self.keys, _RANGE).agg(*totals)
        carry_cols = [
            agg.aggregate(F.col(name)).over(agg.frame(self.keys, [_RANGE])).alias(name)
            for name, agg in values.items()
        ]
        carried = summaries.select(
            F.struct(*self.keys, _RANGE).alias("_group"), *carry_cols
        )
        return carried.dropna("all", subset=list(values)).select(
            "_group", F.struct(*values).alias("_carried")
        )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global 1-based row numbers with a single shuffle. The sort order must have no ties.

    Rows are numbered within each range partition. Only per-partition statistics are collected to compute the offsets.
    """
    id_cols = {
        _RANGE: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy(_RANGE).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    preceding_count = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = preceding_count + 1 - first_id
        preceding_count += row_count
    return sorted_df.withColumn(
        output_col, F.col(output_col) + F.get(F.lit(offsets), _RANGE)
    ).drop(_RANGE)


def explode_count(
    df: DataFrame, count: Column, output_col: str, block: int = 10_000
) -> DataFrame:
    """Repeat each row `count` times, numbering the copies from 1 in `output_col`.

    Rows are first split into blocks and rebalanced, so a very large count cannot overload a single array or task.
    """
    counted = df.withColumn("_count", count.cast("bigint")).where(F.col("_count") > 0)
    blocks = counted.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_count", F.lit(block)))
    )
    indices = F.sequence("_first", F.least("_count", F.col("_first") + (block - 1)))
    return (
        blocks.hint("rebalance")
        .withColumn(output_col, F.explode(indices))
        .drop("_count", "_first")
    )
