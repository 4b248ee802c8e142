"""The wide child mart: all months come from one stored row per child."""

from __future__ import annotations

import datetime as dt
import os
from healthloom.plans.warehouse import Warehouse


def test_shared_tables_are_stored_in_columns(spark, data_root):
    doses = Warehouse(spark, os.path.join(data_root, "sf0.001"), materialize=True).doses
    assert doses.inputFiles()
