"""Patient programme status: seven programme flags and their latest dates per patient.

Conditions and flags are each reduced to one row per patient before they
meet the patient dimension, so neither side multiplies the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthloom import settings

PROGRAMMES = ("visitor", *settings.PROGRAMME_CONDITION_CODES.keys())


def programme_status(patients: DataFrame, conditions: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per dimension patient with is_<programme> and last_<programme>_date.

    Programme codes count only on active conditions (any code system); the
    visitor code counts only on active flags.
    """
    codes = settings.PROGRAMME_CONDITION_CODES
    active = conditions.where(F.col("is_active") & F.col("patient_id").isNotNull() & F.col("code").isin(list(codes.values())))
    by_condition = active.groupBy("patient_id").agg(*[
        F.max(F.when(F.col("code") == code, F.to_date("start_at"))).alias(f"last_{name}_date")
        for name, code in codes.items()
    ] + [
        F.bool_or(F.col("code") == code).alias(f"is_{name}") for name, code in codes.items()
    ])
    visits = flags.where(
        (F.col("code") == settings.VISITOR_FLAG_CODE) & (F.col("status") == "active") & F.col("patient_id").isNotNull()
    ).groupBy("patient_id").agg(F.max(F.to_date("period_start")).alias("last_visitor_date"),
                                 F.lit(True).alias("is_visitor"))
    joined = patients.select("patient_id").join(by_condition, "patient_id", "left").join(visits, "patient_id", "left")
    cols = ["patient_id"]
    for name in PROGRAMMES:
        cols += [F.coalesce(F.col(f"is_{name}"), F.lit(False)).alias(f"is_{name}"), F.col(f"last_{name}_date")]
    return joined.select(*cols)


def programme_headcount(status: DataFrame) -> DataFrame:
    """Total patients and the number flagged in each programme."""
    return status.agg(
        F.count(F.lit(1)).alias("total_patients"),
        *[F.count_if(F.col(f"is_{name}")).alias(name) for name in PROGRAMMES],
    )
