"""Location tree, admin paths and the location dimension."""

from __future__ import annotations

from healthloom.operators import locations
from healthloom.runtime import stored
from tests.conftest import current

JDN = [{"coding": [{"code": "jdn"}]}]


def _loc(i, name, parent=None, kind=JDN):
    res = {"resourceType": "Location", "id": i, "name": name, "status": "active", "type": kind}
    if parent:
        res["partOf"] = {"reference": f"Location/{parent}"}
    return res


def _seed(spark, rows):
    cols = ["location_id", "location_name", "region_name", "district_name", "county_name", "subcounty_name",
            "parish_name", "health_facility_name", "village_name", "reporting_facility_name",
            "reporting_dhis2_orgunit_uid", "is_active", "notes"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def test_tree_skips_orphans_and_cycles_and_ignores_dwellings(spark):
    locs = [
        _loc("n", "National"), _loc("r", "Lakeshore Region", "n"), _loc("d", "Kira District", "r"),
        _loc("c", "North County", "d"), _loc("s", "Lubu Subcounty", "c"), _loc("p", "Tani Parish", "s"),
        _loc("f", "Tani HC II", "p"), _loc("v", "Tani Village", "f"),
        _loc("h", "Dwelling 1", "v", kind=[{"coding": [{"code": "PTRES"}]}]),
        _loc("o", "Orphan", "missing"), _loc("x", "Cycle A", "y"), _loc("y", "Cycle B", "x"),
    ]
    stg = locations.stg_locations(current(spark, "location", locs))
    seed = _seed(spark, [{"location_id": "f", "reporting_facility_name": "Tani HC II", "reporting_dhis2_orgunit_uid": "UID00000001",
                          "is_active": "active"}])
    tree = {r["location_id"]: r for r in locations.location_tree(stg, seed).collect()}
    assert set(tree) == {"n", "r", "d", "c", "s", "p", "f", "v"}
    assert tree["v"]["is_leaf"] and not tree["f"]["is_leaf"]
    assert tree["v"]["depth"] == 8 and tree["v"]["id_path"][0] == "n"
    assert tree["f"]["reporting_dhis2_orgunit_uid"] == "UID00000001"
    assert tree["v"]["reporting_dhis2_orgunit_uid"] is None

    dim = {r["location_id"]: r for r in locations.dim_locations(locations.location_tree(stg, seed), stg).collect()}
    v = dim["v"]
    assert (v["region_name"], v["district_name"], v["county_name"], v["village_name"]) == (
        "Lakeshore Region", "Kira District", "North County", "Tani Village")
    assert v["admin_level"] == 7 and dim["f"]["mapping_level"] == "health_facility"
    assert dim["n"]["admin_path"] is None and dim["n"]["village_name"] == "National"


def test_five_level_district_shifts_levels_by_position(spark):
    locs = [_loc("r", "Central Region"), _loc("d", "Small District", "r"), _loc("s", "A Subcounty", "d"),
            _loc("p", "A Parish", "s"), _loc("f", "A HC", "p")]
    stg = locations.stg_locations(current(spark, "location", locs))
    seed = _seed(spark, [])
    dim = {r["location_id"]: r for r in locations.dim_locations(locations.location_tree(stg, seed), stg).collect()}
    assert dim["f"]["county_name"] == "A Subcounty" and dim["f"]["village_name"] == "A HC"
    assert dim["f"]["admin_level"] == 5


def test_village_of_every_level(spark):
    names = ["Central Region", "D", "C", "S", "P", "F", "Village", "Dwelling", "Room"]
    chain = [_loc(f"l{i}", name, f"l{i - 1}" if i > 1 else None) for i, name in enumerate(names, start=1)]
    stg = locations.stg_locations(current(spark, "location", [*chain, _loc("alone", "Elsewhere")]))
    dim = locations.dim_locations(locations.location_tree(stg, _seed(spark, [])), stg)
    villages = {r["location_id"]: (r["village_id"], r["village_name"]) for r in dim.collect()}
    assert villages["l3"] == ("l3", "C") and villages["l6"] == ("l6", "F")
    assert villages["l7"] == villages["l8"] == villages["l9"] == ("l7", "Village")
    assert villages["alone"] == ("alone", "Elsewhere")


def test_seed_cleaning_rejects_blank_and_conflicting_ids(spark):
    seed = _seed(spark, [
        {"location_id": " a ", "location_name": " A ", "is_active": "Active "},
        {"location_id": "a", "location_name": "A", "is_active": "active"},
        {"location_id": "b", "location_name": "B1"}, {"location_id": "b", "location_name": "B2"},
        {"location_id": "  ", "location_name": "blank"},
    ])
    accepted, rejected = locations.clean_seed(seed)
    acc = accepted.collect()
    assert [(r["location_id"], r["location_name"], r["is_active"]) for r in acc] == [("a", "A", "active")]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["conflicting_rows", "conflicting_rows", "missing_location_id"]


def test_deep_chains_take_few_joins_and_cycles_stay_out(spark, monkeypatch):
    written = []
    monkeypatch.setattr(locations, "stored", lambda df, name: written.append(name) or stored(df, name))
    chain = [(f"n{i}", f"Level {i}", f"n{i - 1}" if i else None) for i in range(300)]
    ring = [(f"r{i}", f"Ring {i}", f"r{(i + 1) % 5}") for i in range(5)]
    others = [("self", "Own parent", "self"), ("on-ring", "Below a ring", "r2"), ("under", "Below that", "on-ring"),
              ("orphan", "Orphan", "missing"), ("child", "Below an orphan", "orphan"), ("alone", None, None)]
    edges = spark.createDataFrame(chain + ring + others, "location_id string, location_name string, parent_location_id string")
    nodes = {r["location_id"]: r for r in locations.walk_tree(edges).collect()}
    assert set(nodes) == {row[0] for row in chain} | {"alone"}
    assert all(nodes[f"n{i}"]["id_path"] == [f"n{j}" for j in range(i + 1)] and nodes[f"n{i}"]["depth"] == i + 1 for i in range(300))
    assert nodes["n299"]["name_path"][:2] == ["Level 0", "Level 1"] and nodes["alone"]["name_path"] == [None]
    assert len(written) == 10  # the start and nine doublings: 2 ** 9 > 300


def test_no_locations_give_no_tree(spark):
    edges = spark.createDataFrame([], "location_id string, location_name string, parent_location_id string")
    assert locations.walk_tree(edges).collect() == []
