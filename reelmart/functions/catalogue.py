"""Catalogue measures: broad types, year hierarchy and the exact mean rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.schemas import FILM_TYPES, TELEVISION_TYPES


def broad_type(title_type: Column | str) -> Column:
    """Television, Film or Other (every other type, NULL included)."""
    col = F.col(title_type) if isinstance(title_type, str) else title_type
    return (F.when(col.isin(TELEVISION_TYPES), F.lit("Television"))
            .when(col.isin(FILM_TYPES), F.lit("Film"))
            .otherwise(F.lit("Other")))


def decade_of(year: Column) -> Column:
    """year div 10 * 10 (integer division), as an int."""
    return (year - year % 10).cast("int")


def century_of(year: Column) -> Column:
    """year div 100 * 100 (integer division), as an int."""
    return (year - year % 100).cast("int")


def exact_mean(rating: Column | str) -> Column:
    """Mean of exact decimals, rounded once to 2 places, halves away from zero.

    ``avg`` of a decimal keeps only a few extra digits and then rounding to 2
    places rounds twice; the decimal quotient of the sum and count is exact
    enough for a single rounding.  NULL when there is no value.
    """
    col = F.col(rating) if isinstance(rating, str) else rating
    return F.round(F.try_divide(F.sum(col), F.count(col)), 2).cast("decimal(4,2)")


def exact_mean_of_parts(rating_sum: Column | str, rating_count: Column | str) -> Column:
    """:func:`exact_mean` from partial sums and counts of the exact decimals."""
    total = F.col(rating_sum) if isinstance(rating_sum, str) else rating_sum
    count = F.col(rating_count) if isinstance(rating_count, str) else rating_count
    # Nested sums widen the decimals until the quotient keeps too few places to round once.
    quotient = F.try_divide(F.sum(total).cast("decimal(19,1)"), F.sum(count).cast("decimal(18,0)"))
    return F.round(quotient, 2).cast("decimal(4,2)")
