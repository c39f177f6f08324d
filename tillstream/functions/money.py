"""Exact money sums.

Line revenue is a double. Summing doubles depends on the order of the
additions, so a sum could change by a cent with the partitioning. Each value
is therefore widened to a decimal first; decimal addition is exact and
associative, so partial (map-side) and final aggregation give the same
result on any number of partitions. Rounding happens once, after the sum,
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for summing revenue: 28 integer and 10 fractional digits.
MONEY_SUM_TYPE = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money_decimal(c: Column | str) -> Column:
    """A double revenue value as an exact decimal (NULL stays NULL)."""
    return _col(c).try_cast(MONEY_SUM_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-NULL values (NULL when there are none)."""
    return F.sum(as_money_decimal(c))


def round_money(c: Column | str) -> Column:
    """A decimal amount rounded to cents, half away from zero, as a double."""
    return F.round(_col(c), 2).cast("double")


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum rounded to cents, as the reports show it."""
    return round_money(exact_sum(c))
