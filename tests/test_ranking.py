"""Ranks and running totals over whole tables, against sorting in Python."""

from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from healthloom.operators.ranking import ranked, rows_before

ROWS = [(i % 3 or None, (i * 37) % 11, i) for i in range(200)] + [(1, 5, 5)] * 60


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "team int, score int, id int")


def test_running_totals_follow_the_order(table):
    found = rows_before(table, [F.desc("score"), "id"], "start", amount="id").collect()
    ids = [r[2] for r in sorted(ROWS, key=lambda r: (-r[1], r[2]))]
    assert sorted((r.start, r.id) for r in found) == sorted(zip([0, *accumulate(ids)], ids))


def test_ranks_over_the_table_and_within_teams(table):
    best = sorted(ROWS, key=lambda r: (-r[1], r[2]))
    assert [r[:3] for r in sorted(ranked(table, [F.desc("score"), "id"]).collect(), key=lambda r: r.rank)] == best
    found = sorted(ranked(table, [F.desc("score"), "id"], within=("team",)).collect(), key=lambda r: (r.team or 0, r["rank"]))
    for team, rows in groupby(found, lambda r: r.team):
        rows = list(rows)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [tuple(r[:3]) for r in rows] == [r for r in best if r[0] == team]


def test_an_empty_table_has_no_ranks(table):
    assert ranked(table.limit(0), ["id"]).count() == 0
