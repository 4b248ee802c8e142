"""Commodities: the commodity dimension, stock movements, current stock and stock-outs.

Balances are read from the balance component of each movement, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import first_coding, to_decimal, utc_time


def dim_commodities(groups: DataFrame) -> DataFrame:
    """Current Groups coded as commodities, with the unit of the first unit characteristic."""
    r = F.col("r")
    unit_traits = F.filter(
        r["characteristic"],
        lambda c: first_coding(c["code"])["code"] == settings.COMMODITY_UNIT_CHARACTERISTIC,
    )
    unit_concept = F.get(unit_traits, 0)["valueCodeableConcept"]
    return groups.where(first_coding(r["code"])["code"] == settings.COMMODITY_GROUP_CODE).select(
        F.col("resource_id").alias("commodity_id"),
        r["name"].alias("commodity_name"),
        F.coalesce(unit_concept["text"], first_coding(unit_concept)["code"]).alias("default_unit"),
        "last_updated",
        "extracted_at",
    )


def movement_type(event_code, movement_code) -> F.Column:
    """Movement type from the event code, else a typed second category, else 'other'."""
    expr = None
    for code, kind in settings.MOVEMENT_TYPES.items():
        expr = (F.when(event_code == code, kind) if expr is None else expr.when(event_code == code, kind))
    return expr.when(movement_code.isin(list(settings.MOVEMENT_CATEGORY_TYPES)), movement_code).otherwise("other")


def balance_components(components: DataFrame) -> DataFrame:
    """The balance component of each observation (the lowest index when repeated)."""
    balance = components.where(F.col("component_code") == settings.STOCK_BALANCE_COMPONENT)
    picked = balance.groupBy("observation_id").agg(
        F.min(F.struct("component_index", "value_quantity", "value_unit")).alias("b"))
    return picked.select(
        "observation_id",
        F.col("b.value_quantity").alias("running_balance"),
        F.col("b.value_unit").alias("running_balance_unit"),
    )


MOVEMENT_COLUMNS = (
    "observation_id", "observation_status", "commodity_id", "commodity_name", "commodity_default_unit",
    "location_id", "location_tag_id", "effective_at", "event_code", "movement_code", "movement_type",
    "event_quantity", "event_quantity_unit", "running_balance", "running_balance_unit", "last_updated",
    "extracted_at",
)


def fact_stock_movements(observations: DataFrame, components: DataFrame, commodities: DataFrame) -> DataFrame:
    """Supply observations about a commodity, typed by movement, with the balance as read."""
    supply = observations.where(
        (F.col("category_1_code") == settings.SUPPLY_CATEGORY_CODE) & F.col("group_id").isNotNull()
    )
    event_code = F.coalesce(F.col("code"), F.col("code_text"))
    moves = supply.select(
        "observation_id",
        F.col("status").alias("observation_status"),
        F.col("group_id").alias("commodity_id"),
        "location_id",
        "location_tag_id",
        "effective_at",
        event_code.alias("event_code"),
        F.col("category_2_code").alias("movement_code"),
        movement_type(event_code, F.col("category_2_code")).alias("movement_type"),
        F.col("value_quantity").alias("event_quantity"),
        F.col("value_unit").alias("event_quantity_unit"),
        "last_updated",
        "extracted_at",
    )
    names = commodities.select("commodity_id", "commodity_name", F.col("default_unit").alias("commodity_default_unit"))
    return (
        moves.join(balance_components(components), "observation_id", "left")
        .join(names, "commodity_id", "left")
        .select(*MOVEMENT_COLUMNS)
    )


def current_commodity_stock(movements: DataFrame) -> DataFrame:
    """The latest preliminary movement per commodity, by effective, else updated, else extracted time.

    Ties go to the lowest observation id.  The pick is a ``min_by`` with
    partial aggregation, so a commodity with most of the movements is reduced
    on the map side.
    """
    prelim = movements.where(F.col("observation_status") == "preliminary")
    moment = F.coalesce("effective_at", "last_updated", "extracted_at")
    order = F.struct((-F.unix_micros(moment)).alias("t"), F.col("observation_id").alias("o"))
    kept = prelim.groupBy("commodity_id").agg(F.min_by(F.struct(*[c for c in MOVEMENT_COLUMNS if c != "commodity_id"]),
                                                         order).alias("m"))
    return kept.select(
        "commodity_id",
        F.col("m.commodity_name").alias("commodity_name"),
        F.col("m.observation_id").alias("observation_id"),
        F.col("m.running_balance").alias("running_balance"),
        F.coalesce("m.running_balance_unit", "m.commodity_default_unit").alias("running_balance_unit"),
        F.col("m.location_id").alias("location_id"),
        F.col("m.location_tag_id").alias("location_tag_id"),
        F.col("m.last_updated").alias("last_updated"),
    )


def fact_stockout_periods(flags: DataFrame, commodities: DataFrame, as_of) -> DataFrame:
    """Stock-out flags on commodities: start, end, whether current, duration up to ``as_of``."""
    as_of_ts = utc_time(as_of)
    stockouts = flags.where(F.col("group_id").isNotNull() & (F.col("code") == settings.STOCKOUT_FLAG_CODE))
    names = commodities.select(F.col("commodity_id"), "commodity_name")
    end = F.coalesce("period_end", as_of_ts)
    return stockouts.select(
        "flag_id",
        F.col("group_id").alias("commodity_id"),
        "location_tag_id",
        "status",
        F.col("period_start").alias("started_at"),
        F.col("period_end").alias("ended_at"),
        F.coalesce(F.col("status") == "active", F.lit(False)).alias("is_current"),
        F.when(F.col("period_start").isNotNull(),
               F.unix_seconds(end) - F.unix_seconds("period_start")).cast("long").alias("duration_seconds"),
    ).join(names, "commodity_id", "left").select(
        "flag_id", "commodity_id", "commodity_name", "location_tag_id", "status", "started_at", "ended_at",
        "is_current", "duration_seconds",
    )


def decimal_sum(c) -> F.Column:
    """Sum of a decimal column with NULL counted as 0."""
    return F.sum(F.coalesce(F.col(c), F.lit(0).cast("decimal(28,10)"))).cast("decimal(38,10)")


__all__ = [
    "dim_commodities", "fact_stock_movements", "current_commodity_stock", "fact_stockout_periods",
    "movement_type", "decimal_sum", "to_decimal",
]
