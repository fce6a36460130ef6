"""Exact money arithmetic.

Amounts arrive as doubles carrying floating-point residue such as
14.180000000000001. Sums are taken over values rounded to cents, half away
from zero, as decimals, so the result does not depend on the order in which
partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    """The amount rounded to cents, half away from zero, as an exact decimal.

    ``round`` on a double works on its shortest decimal form, which is the
    text the file carried.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("double"), 2).cast(CENTS)


def sum_cents(c: Column | str) -> Column:
    """Exact sum of amounts rounded to cents, returned as a double; null if all null."""
    return F.sum(cents(c)).cast("double")


def sum_cents_or_zero(c: Column | str) -> Column:
    """As ``sum_cents``, with nulls adding 0 and an all-null group giving 0."""
    return F.coalesce(F.sum(cents(c)), F.lit(0).cast(CENTS)).cast("double")
