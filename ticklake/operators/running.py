"""Running totals along ordered series of any length.

A window over a whole series sorts it in one task, and the busiest asset then sets the pace of the
job. Here a series is cut into blocks, by default its UTC days. Windows run inside the blocks, in
parallel; only one total per block travels along the series, to be carried into the later blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName
from ticklake.functions.numbers import add_present
from ticklake.functions.times import DAY, time_bucket_index
from ticklake.operators.partitioning import repartition_and_aggregate

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Running:
    """An associative aggregate of `value`; `combine` joins two of its results, skipping null."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    own_rows: tuple[int, int] = _CUMULATIVE_FRAME
    other_blocks: tuple[int, int] = _PRECEDING_FRAME

    def before(self) -> "Running":
        """The same total without the current row: null at the start of a series."""
        return replace(self, own_rows=_PRECEDING_FRAME)

    def overall(self) -> "Running":
        """The total of the whole series, on each of its rows."""
        return replace(
            self, other_blocks=_UNBOUNDED_FRAME, combine=lambda carried, own: carried
        )


def running_sum(value: ColumnOrName) -> Running:
    """The sum of the values so far."""
    return Running(value, F.sum, add_present)


def running_product(value: ColumnOrName) -> Running:
    """The product of the values so far."""
    return Running(
        value, F.product, lambda carried, own: F.coalesce(carried * own, carried, own)
    )


def running_max(value: ColumnOrName) -> Running:
    """The highest value so far; of a struct that starts with the time, the latest one."""
    return Running(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> Running:
    """The lowest value so far."""
    return Running(value, F.min, F.least)


def running_count() -> Running:
    """The number of rows so far."""
    return running_sum(F.lit(1))


def with_running_totals(
    rows: DataFrame,
    totals: dict[str, Running],
    keys: Sequence[str] = ("asset",),
    order: Sequence[ColumnOrName] = ("timestamp",),
    block: Column | None = None,
) -> DataFrame:
    """Add the named running totals along each series of rows with the same `keys`.

    Keys must not be null. `block` must never fall along `order`; the default is the UTC day of
    the first order column.
    """
    block_key = [*keys, "_block"]
    block = time_bucket_index(order[0], DAY) if block is None else block
    # The join would imply this filter for one side only, and unequal sides cannot share a shuffle.
    keyed = rows.filter(reduce(and_, map(F.isnotnull, keys), F.lit(True)))
    blocks, block_totals = repartition_and_aggregate(
        keyed.withColumn("_block", block),
        block_key,
        [total.aggregate(total.value).alias(name) for name, total in totals.items()],
    )

    along_series = Window.partitionBy(*keys).orderBy("_block")
    carried = block_totals.select(
        *block_key,
        *(
            total.aggregate(name)
            .over(along_series.rowsBetween(*total.other_blocks))
            .alias(f"_carried_{name}")
            for name, total in totals.items()
        ),
    )

    along_block = Window.partitionBy(*block_key).orderBy(*order)
    own = blocks.select(
        "*",
        *(
            total.aggregate(total.value)
            .over(along_block.rowsBetween(*total.own_rows))
            .alias(f"_own_{name}")
            for name, total in totals.items()
        ),
    )
    return own.join(carried, block_key, "left").select(
        *rows.columns,
        *(
            total.combine(F.col(f"_carried_{name}"), F.col(f"_own_{name}")).alias(name)
            for name, total in totals.items()
        ),
    )


def number_bars(bars: DataFrame) -> DataFrame:
    """Add `bar_no`, which counts each asset's clean bars from 1 in time order."""
    return with_running_totals(bars, {"bar_no": running_count()})


def with_previous_price(bars: DataFrame) -> DataFrame:
    """Add `bar_no`, and as `previous` the `timestamp` and `price` of the asset's bar before."""
    previous = running_max(F.struct("timestamp", "price")).before()
    return with_running_totals(bars, {"bar_no": running_count(), "previous": previous})


def with_next_time(bars: DataFrame, time: str = "timestamp") -> DataFrame:
    """Add `next_at`, the time of the asset's next bar, or null after its last."""
    following = {"next_at": running_min(time).before()}
    return with_running_totals(
        bars, following, order=[F.desc(time)], block=-time_bucket_index(time, DAY)
    )
