"""Intermediate tables in the shared checkpoint folder, and joins against sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from healthloom.runtime import remove_at_exit, shared_path, stored

__all__ = ["remove_at_exit", "shared_path", "small_side", "stored"]


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if its row count allows it.

    Beyond ``max_rows`` the frame comes back unmarked, and Spark shuffles both
    sides of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
