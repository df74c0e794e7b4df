"""Backtests of moving-average crossover rules on each asset's price history, ignoring fees."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.numbers import decimal_digits, power_of_ten
from ticklake.operators.bars import clean_bars, filter_valid_rows
from ticklake.operators.lookback import with_lookback
from ticklake.operators.running import number_bars
from ticklake.sources.datasets import Inputs, read_dataset

_GROUP_DIGITS = 9


class Crossover(NamedTuple):
    """Stay long while the `fast`-bar moving average of closes is above the `slow`-bar average."""

    fast: int
    slow: int

    @property
    def is_long(self) -> str:
        return f"is_long_{self.fast}_{self.slow}"

    @property
    def was_long(self) -> str:
        return f"was_long_{self.fast}_{self.slow}"


RULES = (Crossover(5, 20), Crossover(10, 50), Crossover(20, 100))


def backtest_crossovers(
    silver: DataFrame, rules: Sequence[Crossover] = RULES
) -> DataFrame:
    """Return the entry count, bars held and growth factor for each asset and rule.

    Prices are split into as many digit groups as the data requires, and moving averages come from
    differences of each group's running sum. This is exact and costs the same for any window size.
    """
    window_sizes = sorted({size for rule in rules for size in rule})
    exponents = _digit_group_exponents(filter_valid_rows(silver, "price"))

    def add_positions(bars: DataFrame, window: WindowSpec) -> DataFrame:
        gross_return = F.col("price") / F.lag("price").over(window)
        lagged_sums = {
            f"sums_{n}_ago": F.lag("sums", n).over(window) for n in window_sizes
        }
        positions = {rule.is_long: _fast_above_slow(rule, exponents) for rule in rules}
        lagged_positions = {
            rule.was_long: F.lag(rule.is_long, 1, False).over(window) for rule in rules
        }
        return (
            bars.withColumn("decimal", decimal_digits("price"))
            .withColumns(
                {
                    "sums": _cumulative_price_sums(window, exponents),
                    "step": gross_return,
                }
            )
            .withColumns(lagged_sums)
            .withColumns(positions)
            .withColumns(lagged_positions)
        )

    bars = with_lookback(
        number_bars(clean_bars(silver, "price")), max(window_sizes), add_positions
    )
    assets = bars.groupBy("asset").agg(
        F.array(*map(_aggregate_rule_outcome, rules)).alias("outcomes"),
        (F.max_by("price", "bar_no") / F.min_by("price", "bar_no")).alias(
            "hold_growth"
        ),
    )
    return assets.select("asset", F.inline("outcomes"), "hold_growth")


def _digit_group_exponents(bars: DataFrame) -> range:
    """Return the base-10 exponent of each digit group's last digit, in descending order."""
    min_exponent, max_price = bars.agg(
        F.min(decimal_digits("price")["exponent"]), F.max("price")
    ).first()
    return range(
        min_exponent or 0, Decimal(max_price or 1).adjusted() + 2, _GROUP_DIGITS
    )[::-1]


def _cumulative_price_sums(window: WindowSpec, exponents: range) -> Column:
    def digit_group(exponent: int) -> Column:
        digits = F.col("decimal.digits")
        shift = F.col("decimal.exponent") - exponent
        scaled_up = digits % power_of_ten(_GROUP_DIGITS - shift) * power_of_ten(shift)
        scaled_down = (
            F.call_function("div", digits, power_of_ten(-shift)) % 10**_GROUP_DIGITS
        )
        return F.coalesce(scaled_up, scaled_down, F.lit(0))

    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.struct(
        *(F.sum(digit_group(e)).over(running_window).alias(str(e)) for e in exponents)
    )


def _fast_above_slow(rule: Crossover, exponents: range) -> Column:
    def scaled_spread(exponent: int) -> Column:
        """Return the fast minus the slow average for one digit group, times both window sizes."""
        fast_sum, slow_sum = (
            F.col("sums")[str(exponent)]
            - F.zeroifnull(F.col(f"sums_{n}_ago")[str(exponent)])
            for n in rule
        )
        return (fast_sum * rule.slow - slow_sum * rule.fast).cast("double")

    # The spread stays exact while it is small enough for a lower digit group to flip its sign.
    spread = reduce(
        lambda acc, x: acc * 10**_GROUP_DIGITS + x, map(scaled_spread, exponents)
    )
    return (F.col("bar_no") >= rule.slow) & (spread > 0)


def _aggregate_rule_outcome(rule: Crossover) -> Column:
    """Aggregate one rule's results. A bar's return (`step`) counts if the previous bar was long."""
    was_long = F.col(rule.was_long)
    return F.struct(
        F.lit(rule.fast).alias("fast"),
        F.lit(rule.slow).alias("slow"),
        F.count_if(F.col(rule.is_long) & ~was_long).alias("n_entries"),
        F.count_if(was_long).alias("bars_held"),
        F.product(F.when(was_long, F.col("step")).otherwise(1)).alias("growth"),
    )


def crossover_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest three crossover rules on each asset against a buy-and-hold baseline."""
    return backtest_crossovers(read_dataset(spark, inputs, "silver_bars"))
