"""Calendar ages and reporting age bands.

Completed months are whole calendar months: the month difference, less one
when the as-of day of month is before the birth day.  ``months_between`` is
not used because it treats month ends as whole months (31 January to
28 February would count as one).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_days(birth, as_of) -> Column:
    """Days from birth to as_of (negative when born later)."""
    return F.datediff(_col(as_of), _col(birth))


def age_months(birth, as_of) -> Column:
    """Completed calendar months from birth to as_of, mirrored for negative ages."""
    b, a = _col(birth), _col(as_of)
    raw = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    forward = raw - F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)
    backward = raw + F.when(F.dayofmonth(a) > F.dayofmonth(b), 1).otherwise(0)
    return F.when(b.isNull() | a.isNull(), F.lit(None).cast("int")).when(a >= b, forward).otherwise(backward).cast("int")


def age_years(birth, as_of) -> Column:
    """Completed years: completed months divided by 12, truncated toward zero."""
    months = age_months(birth, as_of)
    return F.when(months >= 0, F.floor(months / 12)).otherwise(-F.floor(-months / 12)).cast("int")


def age_group(birth, as_of) -> Column:
    """Reporting age band of a birth date at as_of; 'unknown' without a birth date."""
    days, months, years = age_days(birth, as_of), age_months(birth, as_of), age_years(birth, as_of)
    return (
        F.when(_col(birth).isNull(), "unknown")
        .when(days < 30, "under_1_month")
        .when(months < 2, "under_2_months")
        .when(years < 1, "under_1")
        .when(years.between(1, 4), "1_to_4")
        .when(years.between(5, 10), "5_to_10")
        .when(years.between(11, 19), "11_to_19")
        .when(years.between(20, 24), "20_to_24")
        .when(years > 24, "over_24")
        .otherwise("unknown")
    )


def is_reproductive_age(gender, birth, as_of) -> Column:
    """Female and aged 15-49 completed years at as_of."""
    years = age_years(birth, as_of)
    return F.coalesce((F.lower(F.coalesce(_col(gender), F.lit(""))) == "female") & years.between(15, 49), F.lit(False))
