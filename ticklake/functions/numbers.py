"""Numeric validity checks and order-independent sums."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName, as_column

# A "short" value has at most four decimal places and a magnitude below this limit, so its
# unscaled value fits in a long.
_SHORT_VALUE_LIMIT = 1e11
_SHORT_VALUE_SCALE = 4
_HALF_BITS = 25

# At or above `_SHORT_VALUE_LIMIT`, a double prints with at most six decimal places. Both decimal
# types can hold the sum of ten billion of their largest inputs without overflowing.
_FINE = "decimal(37, 15)"
_LARGE = "decimal(38, 6)"
_LARGE_VALUE_LIMIT = 1e22

# The return type of `exact_sum`.
EXACT_SUM_TYPE = f"struct<fine: {_FINE}, large: {_LARGE}, outsized: double>"
_SUM_FIELDS = ("fine", "large", "outsized")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive, or null for null input."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def is_non_negative(value: ColumnOrName) -> Column:
    """Return whether the value is finite and non-negative, or null for null input."""
    return (as_column(value) >= 0) & (as_column(value) < math.inf)


def add_present(left: Column, right: Column) -> Column:
    """Add two values, ignoring nulls. The result is null if both are null."""
    return F.coalesce(left + right, left, right)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check for multiple distinct values in a group, without floating-point error."""
    return F.min(value) < F.max(value)


def magnitude_band(value: ColumnOrName, bands_per_doubling: int = 32) -> Column:
    """Return a non-decreasing, log-scale bucket index. Buckets are about 2% wide by default."""
    value = as_column(value)
    log_magnitude = F.log2(F.abs(value)) - math.log2(math.ulp(0.0)) + 1
    return F.coalesce(
        F.floor(F.signum(value) * log_magnitude * bands_per_doubling), F.lit(0)
    )


def power_of_ten(exponent: Column) -> Column:
    """Return `10**exponent` as a long, or null if the exponent is outside 0 to 18."""
    return F.get(F.lit([10**n for n in range(19)]), exponent)


def decimal_digits(value: ColumnOrName) -> Column:
    """Decompose a finite double's printed value into a struct for `digits * 10**exponent`."""
    value = as_column(value)
    unscaled = _to_unscaled_units(value)
    text = _to_shortest_string(value)
    mantissa = F.substring_index(text, "E", 1)
    digits = F.replace(mantissa, F.lit("."), F.lit("")).cast("bigint")
    sci_exponent = F.zeroifnull(
        F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    )
    exponent = sci_exponent - F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
    return F.when(
        unscaled.isNull(), F.struct(digits.alias("digits"), exponent.alias("exponent"))
    ).otherwise(
        F.struct(unscaled.alias("digits"), F.lit(-_SHORT_VALUE_SCALE).alias("exponent"))
    )


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum doubles by their printed decimal values. Finalise with `round_sum`.

    Floating-point summation error depends on row order and can change how a tie is rounded.
    Short values (nearly all inputs) are summed as the high and low bits of an unscaled integer,
    which is about twice as fast as decimal arithmetic. The rest are summed as decimals, to 15
    places. Only NaN, infinities and magnitudes of 1e22 or more, whose sum could overflow a
    decimal, are summed as doubles.
    """
    value = as_column(value)
    unscaled = _to_unscaled_units(value)
    magnitude = F.abs(value)
    high_sum = F.sum(F.shiftright(unscaled, _HALF_BITS)).cast("decimal(20, 0)")
    low_sum = F.sum(unscaled.bitwiseAND(2**_HALF_BITS - 1))
    short_sum = (high_sum * 2**_HALF_BITS + low_sum) * F.lit(
        Decimal(1).scaleb(-_SHORT_VALUE_SCALE)
    )
    decimal_sum = F.sum(
        F.when(unscaled.isNull() & (magnitude < _SHORT_VALUE_LIMIT), value.cast(_FINE))
    )
    is_large = (magnitude >= _SHORT_VALUE_LIMIT) & (magnitude < _LARGE_VALUE_LIMIT)
    return F.struct(
        add_present(short_sum.cast(_FINE), decimal_sum.cast(_FINE)).alias("fine"),
        F.sum(F.when(is_large, _to_shortest_string(value).cast(_LARGE))).alias("large"),
        F.sum(F.when(magnitude >= _LARGE_VALUE_LIMIT, value)).alias("outsized"),
    )


def merge_sums(partial_sum: ColumnOrName) -> Column:
    """Aggregate: merge partial sums produced by `exact_sum`."""
    return F.struct(
        *(F.sum(as_column(partial_sum)[field]) for field in _SUM_FIELDS)
    ).cast(EXACT_SUM_TYPE)


def round_sum(total: ColumnOrName, scale: int, divisor: Column | int = 1) -> Column:
    """Divide an `exact_sum` by `divisor`, round half away from zero, and return a double."""
    fine, large, outsized = (as_column(total)[field] for field in _SUM_FIELDS)

    def add_decimal_fields(data_type: str) -> Column:
        return add_present(fine.cast(data_type), large.cast(data_type))

    def divide_and_round(dividend: Column) -> Column:
        return F.round(dividend / divisor, scale).cast("double")

    return (
        F.when(
            outsized.isNotNull(),
            divide_and_round(add_present(outsized, add_decimal_fields("double"))),
        )
        .when(
            F.abs(large) >= _LARGE_VALUE_LIMIT,
            divide_and_round(add_decimal_fields(_LARGE)),
        )
        .otherwise(divide_and_round(add_decimal_fields(_FINE)))
    )


def _to_unscaled_units(value: Column) -> Column:
    """Return a short value's unscaled integer at `_SHORT_VALUE_SCALE`, or null for other values."""
    unscaled = F.rint(value * 10**_SHORT_VALUE_SCALE)
    is_short = (F.abs(value) < _SHORT_VALUE_LIMIT) & (
        unscaled / 10**_SHORT_VALUE_SCALE == value
    )
    return F.when(is_short, unscaled.cast("bigint"))


def _to_shortest_string(value: Column) -> Column:
    """Return the shortest string that round-trips to the same double.

    A plain cast is not enough: Java prints extra digits for some doubles that fit in a long.
    """
    long_value = F.when(F.abs(value).between(2.0**53, 9e18), value.cast("bigint"))
    candidates = (F.round(long_value, -n_zeros) for n_zeros in (4, 3, 2, 1))
    shortest = F.coalesce(
        *(
            F.when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        )
    )
    return F.coalesce(shortest.cast("string"), value.cast("string"))
