"""Shared fixtures: one local Spark session and helpers that build raw envelope rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from healthloom.runtime import build_session
from healthloom.sources import raw


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="healthloom-test-ckpt-")
    session = build_session("local[2]", app_name="healthloom-tests", shuffle_partitions=4, driver_memory="4g",
                            extra={"spark.checkpoint.dir": checkpoints})
    session.conf.set("healthloom.warehouse.dir", os.path.join(checkpoints, "warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def envelope(spark, resources, extracted=dt.datetime(2025, 1, 1, 12, 0, 0), raw_ids=None):
    """Raw envelope rows for a list of resource dicts (or JSON strings)."""
    rows = []
    for i, res in enumerate(resources):
        text = res if isinstance(res, str) else json.dumps(res)
        rid = res.get("id") if isinstance(res, dict) else None
        when = extracted[i] if isinstance(extracted, list) else extracted
        raw_id = raw_ids[i] if raw_ids else f"raw-{i}"
        rows.append((rid, text, when, raw_id, '{"changes":[],"sync_id":0}'))
    return spark.createDataFrame(rows, "id string, resource string, _airbyte_extracted_at timestamp, "
                                       "_airbyte_raw_id string, _airbyte_meta string")


def current(spark, resource_type, resources, **kw):
    """Current parsed rows (column ``r``) of hand-made resources."""
    return raw.parse(raw.current_resources(envelope(spark, resources, **kw)), resource_type)
