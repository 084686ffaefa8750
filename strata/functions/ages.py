"""Age in whole years and the age-group banding of the silver layer.

Age is not calendar age: it is ``floor(days lived / 365.25)`` against a run
date (``as_of``).  Births after ``as_of`` give negative ages; an unknown or
negative age falls into the child band, as the banding's last branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import GROUP_ADULT, GROUP_CHILD, GROUP_SENIOR, GROUP_TEEN

# Mean length of a year in days, the divisor of the age formula.
DAYS_PER_YEAR = 365.25


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """A run date as a literal date column; ``None`` means today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_between(birth: Column, as_of: dt.date | str | Column | None) -> Column:
    """Signed days from the birth date to ``as_of`` (NULL without a birth date)."""
    return F.datediff(as_of_column(as_of), birth)


def age_years(birth: Column, as_of: dt.date | str | Column | None) -> Column:
    """``floor(days / 365.25)`` as an int; NULL without a birth date."""
    return F.floor(days_between(birth, as_of) / F.lit(DAYS_PER_YEAR)).cast("int")


def age_group(age: Column) -> Column:
    """First match wins: over 65, 18 to 65, 13 to 17, anything else (NULL too)."""
    return (
        F.when(age > 65, F.lit(GROUP_SENIOR))
        .when(age.between(18, 65), F.lit(GROUP_ADULT))
        .when(age.between(13, 17), F.lit(GROUP_TEEN))
        .otherwise(F.lit(GROUP_CHILD))
    )
