"""Column expressions for FHIR leaves.

Every raw leaf is read as text and cast here, so one malformed value becomes
NULL instead of failing a job.  All functions return Spark ``Column``s, so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthloom import settings

DECIMAL = T.DecimalType(28, 10)

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TRUE_WORDS = ["true", "t", "yes", "y", "1"]
_FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-blank text; the value unchanged otherwise."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def ref_id(c) -> Column:
    """Target id of a reference: the second '/' segment, or the whole text without '/'.

    'Patient/a', 'a' and 'Patient/a/_history/2' give 'a'; 'Patient/' and
    'https://h/Patient/a' give NULL; blank text gives NULL.
    """
    c = _col(c)
    target = F.when(F.instr(c, "/") > 0, F.split_part(c, F.lit("/"), F.lit(2))).otherwise(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(None).cast("string")).otherwise(
        F.when(target == "", F.lit(None).cast("string")).otherwise(target)
    )


def ref_type(c) -> Column:
    """Resource type of a reference: the text before the first '/', NULL without '/'."""
    c = _col(c)
    return F.when(F.instr(c, "/") > 0, F.substring_index(c, "/", 1))


def ref_without_prefix(c, type_name: str) -> Column:
    """The reference with only its expected 'Type/' prefix removed (form headers)."""
    return F.regexp_replace(_col(c), f"^{type_name}/", "")


def tag_code(tags, name: str) -> Column:
    """Code of the first meta.tag whose system is the named provenance tag."""
    system = settings.TAG_SYSTEM_PREFIX + name
    return F.get(F.filter(_col(tags), lambda t: t["system"] == F.lit(system)), 0)["code"]


def strict_date(c) -> Column:
    """A date only when the text starts with a real calendar date YYYY-MM-DD."""
    c = F.trim(_col(c))
    return F.when(c.rlike(_DATE_PREFIX), F.substring(c, 1, 10).try_cast("date"))


def strict_timestamp(c) -> Column:
    """A UTC timestamp from ISO-8601 text with a valid date prefix.

    A missing time is midnight UTC and offsets are honoured; '2024-05' and
    '2024-02-30' give NULL.
    """
    c = F.trim(_col(c))
    valid_day = F.substring(c, 1, 10).try_cast("date").isNotNull()
    return F.when(c.rlike(_DATE_PREFIX) & valid_day, c.try_cast("timestamp"))


def tolerant_bool(c, default: bool | None = None) -> Column:
    """Boolean from JSON true/false or text true/t/yes/y/1 and false/f/no/n/0; else the default."""
    word = F.lower(F.trim(_col(c)))
    fallback = F.lit(default).cast("boolean")
    return F.when(word.isin(_TRUE_WORDS), F.lit(True)).when(word.isin(_FALSE_WORDS), F.lit(False)).otherwise(fallback)


def to_decimal(c) -> Column:
    """Decimal(28,10) from a JSON number or numeric text; anything else is NULL."""
    return F.trim(_col(c)).try_cast(DECIMAL)


def first_coding(concept) -> Column:
    """coding[0] of a CodeableConcept."""
    return F.get(_col(concept)["coding"], 0)


def utc_time(value) -> Column:
    """A date, a time or a column as a timestamp; Python values without a zone are UTC, wherever the driver runs."""
    if isinstance(value, dt.date):  # datetimes too
        return F.lit(str(value)).cast("timestamp")
    return F.lit(value).cast("timestamp")


def first_of(arr) -> Column:
    """Element 0 of an array, NULL when the array is NULL or empty."""
    return F.get(_col(arr), 0)


def first_prefix(prefix) -> Column:
    """A name prefix written either as text or as a JSON array: its first element."""
    prefix = _col(prefix)
    as_array = F.from_json(prefix, T.ArrayType(T.StringType()))
    return F.when(F.ltrim(prefix).startswith("["), F.get(as_array, 0)).otherwise(prefix)


def human_name(names) -> Column:
    """name[0] as 'prefix given1 given2 family', NULL parts skipped, NULL when empty."""
    n = F.get(_col(names), 0)
    given = n["given"]
    joined = F.trim(F.concat_ws(" ", first_prefix(n["prefix"]), F.get(given, 0), F.get(given, 1), n["family"]))
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def best_phone(telecoms) -> Column:
    """First non-blank telecom value with use mobile, then home, then other."""
    t = _col(telecoms)

    def by_use(use: str) -> Column:
        hits = F.filter(t, lambda x: (x["use"] == F.lit(use)) & (F.trim(x["value"]) != F.lit("")))
        return F.get(hits, 0)["value"]

    return F.coalesce(by_use("mobile"), by_use("home"), by_use("other"))


def identifier_by_use(identifiers, use: str, pick: str = "max") -> Column:
    """Identifier value of a given use: the largest ('max') or the first ('first')."""
    values = F.transform(F.filter(_col(identifiers), lambda x: x["use"] == F.lit(use)), lambda x: x["value"])
    return F.array_max(values) if pick == "max" else F.get(values, 0)


def month_start(c) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def pct(numerator, denominator) -> Column:
    """round(100 * n / d, 1) as a double; NULL when d is 0 or NULL."""
    n, d = _col(numerator), _col(denominator)
    ratio = F.lit(100).cast("decimal(38,10)") * n.cast("decimal(38,10)") / F.when(d != 0, d).cast("decimal(38,10)")
    return F.round(ratio, 1).cast("double")
