"""Integer division and exact report aggregates that are independent of summation order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well above the fill values used by feeds, such as 1e36 and the float32 maximum. Aggregating
# a larger measure raises an error instead of losing precision.
MAX_MEASURE = 1e46

_MILLIONTHS_PER_HUNDREDTH = 10_000

# Limbs of this size can be summed over 10**11 rows without overflowing 64 bits.
_LIMB_BITS = 26
_LIMB = 2**_LIMB_BITS
_INTEGER_LIMBS = 5
_RADIXES = (*[_LIMB] * _INTEGER_LIMBS, 10**6, _LIMB)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for any 64-bit value."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def rounded_sum(measure: Column) -> Column:
    """Compute the exact sum, rounding inputs to six decimal places and the result to two."""
    return _rounded_ratio(_split_into_limbs(measure), F.lit(1))


def rounded_mean(measure: Column) -> Column:
    """Compute the exact mean, rounding inputs to six decimal places and the result to two."""
    return _rounded_ratio(_split_into_limbs(measure), F.count(measure))


def rounded_mean_difference(high: Column, low: Column) -> Column:
    """Compute the exact mean of ``high - low``, rounding inputs to six decimals and the result to two."""
    diff_mask = (high != low).cast("int")
    limb_pairs = zip(
        _split_into_limbs(high * diff_mask),
        _split_into_limbs(low * diff_mask),
        strict=True,
    )
    return _rounded_ratio(
        [high_limb - low_limb for high_limb, low_limb in limb_pairs], F.count(diff_mask)
    )


def _split_into_limbs(measure: Column) -> list[Column]:
    """Split a measure, in millionths, into signed mixed-radix limbs with bases ``_RADIXES``.

    Scaling a double by a power of two and subtracting its rounded high-order part are both exact.
    """
    overflow_error = F.raise_error(
        f"A measure of {MAX_MEASURE:.0e} or more can't be summed exactly"
    )
    quotients = [
        F.rint(measure * float(_LIMB) ** -exponent)
        for exponent in range(_INTEGER_LIMBS, 0, -1)
    ]
    top_limb = F.when(F.abs(measure) >= MAX_MEASURE, overflow_error).otherwise(
        quotients[0]
    )
    integer_limbs = [
        top_limb,
        *(lower - upper * _LIMB for upper, lower in pairwise(quotients)),
    ]
    remainder = measure - quotients[-1] * _LIMB
    sign = F.signum(measure).cast("bigint")
    millionths = F.floor(remainder * 1e6 * sign + 0.5) * sign
    remainder_limbs = [
        F.shiftright(millionths, _LIMB_BITS),
        millionths.bitwiseAND(_LIMB - 1),
    ]
    return [limb.cast("bigint") for limb in integer_limbs] + remainder_limbs


def _rounded_ratio(limbs: list[Column], divisor: Column) -> Column:
    """Sum each limb, combine the sums, divide, and round half away from zero.

    Unlike floating-point sums, integer sums do not depend on partitioning. A total of more than 38
    digits has no fractional precision as a double, so it is converted without rounding.
    """
    limb_sums = F.array(*map(F.sum, limbs)).alias("sum")
    digits = F.arrays_zip(limb_sums, F.expr(f"array{_RADIXES}").alias("radix"))

    def combine_limbs(data_type: str) -> Column:
        return F.aggregate(
            digits,
            F.lit(0).cast(data_type),
            lambda acc, digit: F.try_add(
                F.try_multiply(acc, digit["radix"]), digit["sum"]
            ),
        )

    total = combine_limbs("decimal(38,0)")
    scaled_divisor = F.nullifzero(divisor) * _MILLIONTHS_PER_HUNDREDTH
    biased_total = F.try_add(F.abs(total), divisor * (_MILLIONTHS_PER_HUNDREDTH // 2))
    hundredths = F.try_divide(
        biased_total - biased_total % scaled_divisor, scaled_divisor
    ).cast("double") * F.signum(total)
    # Adding 0.0 normalises -0.0 to 0.0.
    return F.coalesce(hundredths, combine_limbs("double") / scaled_divisor) / 100 + 0.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
