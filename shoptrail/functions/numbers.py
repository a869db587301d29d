"""Column expressions for integer arithmetic and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def floor_div(value: Column, divisor: int) -> Column:
    """Return ``value / divisor`` rounded toward negative infinity. Exact below 2**53."""
    return F.floor(value / divisor)


def ceil_div(value: Column, divisor: int) -> Column:
    """Return ``value / divisor`` rounded up. Exact below 2**53."""
    return F.ceil(value / divisor)


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, multiply by 100 and round down, so 29 of 100 gives 28.

    The order of operations is preserved for consistency with previously published reports.
    """
    return F.floor(numerator.cast("double") / denominator * 100)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.zeroifnull(F.sum(F.when(condition, value)))


def stored_count(text: Column) -> Column:
    """Parse a counter from the key-value store; null unless it consists of 1 to 15 digits."""
    return F.when(text.rlike(r"\A[0-9]{1,15}\z"), text.try_cast("bigint"))
