"""The daily refresh: every warehouse table brought up to date, in dependency order, for one as-of date.

Only what has changed is computed.  Landed files that an earlier refresh has
not seen give the resources that changed; their keys are passed from table to
table, so a changed household touches its members and a changed location the
people who live there.  Rows of other keys stay as stored.  Tables about
geography and staff are small; they are rebuilt whole, and only if one of
their raw tables has new files.  Files are recorded as seen once all tables
are written, so a refresh that was stopped does its work again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom.operators import clients, programmes, storage, surveillance
from healthloom.operators.immunization import AGGREGATE_COLUMNS, STATUS_COLUMNS, month_periods
from healthloom.plans.jobs import load_new_rows
from healthloom.plans.warehouse import DEFAULT_AS_OF, Warehouse
from healthloom.runtime import kept_dir, stored
from healthloom.sources import raw
from healthloom.streaming.loads import BUCKETS, STAGED, DoseUpsert, Staged, StagedUpsert

#: Tables that are rebuilt whole: step, table, the warehouse's name for it, and the landed tables behind it.
SNAPSHOTS = (
    ("geography", "seed_locations", "seed", {"location_mapping_seed"}),
    ("geography", "stg_locations", "stg_locations", {"raw_location"}),
    ("geography", "dim_locations", "dim_locations", {"location_mapping_seed", "raw_location"}),
    ("geography", "dim_organization_affiliations", "dim_organization_affiliations", {"raw_location", "raw_organization_affiliation"}),
    ("geography", "location_affiliation_counts", "location_affiliation_counts",
     {"location_mapping_seed", "raw_location", "raw_organization_affiliation"}),
    ("workforce", "stg_practitioners", "stg_practitioners", {"raw_practitioner"}),
    ("workforce", "stg_practitioner_roles", "stg_practitioner_roles", {"raw_practitioner", "raw_practitioner_role"}),
    ("workforce", "stg_care_teams", "stg_care_teams", {"raw_care_team"}),
    ("workforce", "bridge_care_team_members", "bridge_care_team_members", {"raw_care_team"}),
    ("workforce", "dim_practitioner_assignments", "practitioner_assignments",
     {"raw_location", "raw_organization_affiliation", "raw_practitioner", "raw_practitioner_role", "raw_care_team"}),
)
#: Observations of the refresh also feed the surveillance tables.
OBSERVATIONS = Staged("fact_observations", STAGED["observation"].build, "observation_id", {
    **STAGED["observation"].children,
    "fact_cebs_observation_components": surveillance.cebs_observation_components,
    "fact_cebs_observations": surveillance.fact_cebs_observations,
})


def _previous_month(month: dt.date) -> dt.date:
    return (month - dt.timedelta(days=1)).replace(day=1)


def _keys(*frames: DataFrame) -> DataFrame:
    """The distinct non-null values of frames of one column each."""
    found = reduce(DataFrame.union, frames)
    return found.where(F.col(found.columns[0]).isNotNull()).distinct()


def _only(df: DataFrame, keys: DataFrame | None, column: str | None = None) -> DataFrame:
    """The rows whose ``column`` is among the keys (None: all rows)."""
    if keys is None:
        return df
    name = keys.columns[0]
    return df.join(keys.withColumnRenamed(name, column or name), column or name, "left_semi")


class DailyRefresh:
    """Runs the refresh over one folder of landed tables and keeps its tables below one warehouse folder."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse_root: str, as_of: dt.date = DEFAULT_AS_OF, buckets: int = BUCKETS):
        self.spark = spark
        self.data_dir = data_dir
        self.root = warehouse_root.rstrip("/")
        self.as_of = as_of
        self.buckets = buckets
        self.all_parts = [str(b) for b in range(buckets)]
        self.w = Warehouse(spark, data_dir, as_of=as_of)
        self.store = storage.WatermarkStore(spark, f"{self.root}/refresh_state")
        self.log: list[tuple[str, str, bool, DataFrame]] = []
        self.seen: dict[str, DataFrame] = {}

    def note(self, step: str, table: str, refreshed: bool, df: DataFrame, attribute: str | None = None) -> DataFrame:
        """Record a table and let later steps read the stored copy."""
        self.log.append((step, table, refreshed, df))
        if attribute:
            self.w.__dict__[attribute] = df
        return df

    def snapshot(self, step: str, name: str, attribute: str, changed: bool) -> DataFrame:
        table = storage.VersionedTable(self.spark, f"{self.root}/{name}")
        changed = changed or not table.exists()
        return self.note(step, name, changed, table.commit(getattr(self.w, attribute)) if changed else table.read(), attribute)

    def merge(self, step: str, source: str, handler: StagedUpsert) -> tuple[DataFrame | None, DataFrame | None]:
        """Load a raw table's new files; the keys that changed and the rows that they had (both None on the first load)."""
        before = handler.rows.folders()
        old = handler.rows.read(folders=before)
        refreshed = load_new_rows(self.spark, self.data_dir, source, handler, self.store)
        self.note(step, handler.staged.table, refreshed, handler.result(), handler.staged.table)
        for name, table in handler.children.items():
            self.note(step, name, refreshed, table.read(), name)
        if not before:
            return None, None
        changed = stored(handler.rows.changes_since(before, handler.key), "changed")
        return changed, _only(old, changed)

    def replace(self, step: str, name: str, rows: DataFrame, keys: DataFrame | None, key: str, attribute: str | None = None) -> None:
        """Put the rows of the listed keys in place, if there are any."""
        table = storage.PartedTable(self.spark, f"{self.root}/{name}", storage.key_bucket(key, self.buckets))
        refreshed = keys is None or not keys.isEmpty()
        if refreshed:
            table.replace_rows(rows, keys, key, self.all_parts)
        self.note(step, name, refreshed, table.read(), attribute)

    def run(self) -> DataFrame:
        """Bring all tables up to date; one row per table with its step, row count and whether it was refreshed."""
        moved = self.refresh_places()
        people = self.refresh_clients(moved)
        self.refresh_facts(people)
        self.refresh_months(any(keys is None or not keys.isEmpty() for keys in (people, moved)))
        self.remember_files()
        return self.summary()

    def refresh_places(self) -> DataFrame | None:
        """Geography and staff; returns the locations that changed (None: all)."""
        landed = {name: raw.landed_files(self.spark, self.data_dir, name) for name in sorted(set().union(*(s[3] for s in SNAPSHOTS)))}
        seen = {name: self.store.files(name).read() for name in landed}
        new = {name for name in landed if seen[name] is None or not seen[name].exceptAll(landed[name]).isEmpty()
               or not landed[name].exceptAll(seen[name]).isEmpty()}
        places = storage.VersionedTable(self.spark, f"{self.root}/dim_locations").read()
        for step, name, attribute, sources in SNAPSHOTS:
            self.snapshot(step, name, attribute, bool(sources & new))
        self.seen = {name: landed[name] for name in new}
        return None if places is None else self.changed_locations(places)

    def remember_files(self) -> None:
        """Record the files behind geography and staff as seen."""
        for name, files in self.seen.items():
            self.store.files(name).commit(files.coalesce(1))

    def changed_locations(self, before: DataFrame) -> DataFrame:
        """Locations whose place in the dimension is new, gone or different."""
        states = [df.select("location_id", F.xxhash64(*clients.PLACE_COLUMNS).alias("place")) for df in (before, self.w.dim_locations)]
        differing = states[0].union(states[1]).groupBy("location_id", "place").count().where("count = 1")
        return stored(differing.select("location_id").distinct(), "changed-locations")

    def refresh_clients(self, moved: DataFrame | None) -> DataFrame | None:
        """Households and patients; returns the patients whose row may have changed (None: all)."""
        w = self.w
        groups = StagedUpsert(self.spark, self.root, "group", self.buckets)
        members = groups.children["bridge_household_members"].read()
        patients, _ = self.merge("clients", "patient", StagedUpsert(self.spark, self.root, "patient", self.buckets))
        households, _ = self.merge("clients", "group", groups)
        first = patients is None or households is None or moved is None
        homes = None if first else stored(
            _keys(households, _only(w.stg_households, moved).select("household_id")), "changed-households")
        self.replace("clients", "dim_households",
                     clients.dim_households(_only(w.stg_households, homes), _only(w.bridge_household_members, homes), w.dim_locations),
                     homes, "household_id", "dim_households")

        people = None
        if not first:
            dim = storage.PartedTable(self.spark, f"{self.root}/dim_patients", F.lit("")).read()
            people = stored(_keys(patients, *[_only(listed, households).select("patient_id") for listed in (members, w.bridge_household_members)],
                                  _only(dim, moved).select("patient_id")), "changed-patients")
        self.replace("clients", "dim_patients",
                     clients.placed_patients(_only(w.stg_patients, people), w.stg_households,
                                             _only(w.bridge_household_members, people), w.dim_locations),
                     people, "patient_id", "dim_patients")
        w.__dict__["dim_patients"] = clients.with_ages(w.dim_patients, self.as_of)
        return people

    def refresh_facts(self, people: DataFrame | None) -> None:
        """Clinical facts, programmes, code catalogues, supply and surveillance."""
        w, affected = self.w, [people]
        refreshed = False
        for source, staged in (("observation", OBSERVATIONS), ("condition", None), ("flag", None)):
            changed, before = self.merge("facts", source, StagedUpsert(self.spark, self.root, source, self.buckets, staged))
            refreshed = refreshed or self.log[-1][2]
            if source != "observation":
                now = w.__dict__[STAGED[source].table]
                affected += [None] if changed is None else [df.select("patient_id") for df in (before, _only(now, changed))]
        ill = None if any(keys is None for keys in affected) else stored(_keys(*affected), "changed-programmes")
        self.replace("programmes", "dim_patient_program_status", programmes.programme_status(
            _only(w.dim_patients, ill), _only(w.fact_conditions, ill), _only(w.fact_flags, ill)), ill, "patient_id")

        catalogues = storage.VersionedTable(self.spark, f"{self.root}/code_catalogues")
        self.note("programmes", "code_catalogues", refreshed,
                  catalogues.commit(w.refreshed_catalogues(catalogues.read())) if refreshed else catalogues.read())
        regrouped = any(done for _, name, done, _ in self.log if name == "stg_households")
        self.snapshot("supply", "dim_commodities", "dim_commodities", regrouped)
        for name, attribute in (("fact_commodity_stock_movements", "stock_movements"), ("dim_current_commodity_stock", "current_stock")):
            self.snapshot("supply", name, attribute, refreshed or regrouped)
        # Open stock-outs last until the as-of date, so their durations change every day.
        self.snapshot("supply", "fact_commodity_stockout_periods", "stockout_periods", True)

    def refresh_months(self, people_changed: bool) -> None:
        """Doses, then status and aggregates of the previous and the current month; older months stay, status for three."""
        w = self.w
        doses = DoseUpsert(self.spark, self.root, w.stg_patients.select("patient_id", "birth_date"), w.forms, self.buckets)
        new_forms = load_new_rows(self.spark, self.data_dir, "questionnaire_response", doses, self.store)
        self.note("immunization", "fact_immunizations", new_forms, doses.result(), "doses")

        current = self.as_of.replace(day=1)
        previous = _previous_month(current)
        periods, months = month_periods(previous, current), [str(previous), str(current)]
        for name, column, columns, build in (
                ("fact_immunization_status", "period_start", STATUS_COLUMNS, w.immunization_status),
                ("agg_immunization_monthly", "period_month", AGGREGATE_COLUMNS, w.immunization_aggregate)):
            table = storage.PartedTable(self.spark, f"{self.root}/{name}", F.col(column))
            changed = new_forms or people_changed or not table.folders().keys() >= {*months}
            if changed:
                table.replace(build(periods).select(*columns), months)
            if name == "fact_immunization_status" and (old := table.parts_before(_previous_month(previous))):
                table.drop_parts(old)
            self.note("immunization", name, changed, table.read())
        report = storage.VersionedTable(self.spark, f"{self.root}/mv_immunization_monthly_report")
        self.note("immunization", "mv_immunization_monthly_report", changed, report.commit(table.read()) if changed else report.read())

    def summary(self) -> DataFrame:
        """One row per table with its step, stored row count and whether this refresh wrote it."""
        parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(order).alias("step_order"), F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count",
            F.lit(refreshed).alias("refreshed")) for order, (step, name, refreshed, df) in enumerate(self.log, 1)]
        return reduce(DataFrame.unionByName, parts)


def daily_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, warehouse_root: str | None = None,
                  buckets: int = BUCKETS) -> DataFrame:
    """Bring every table up to date for ``as_of``, building on the last refresh; the tables with their row counts."""
    root = warehouse_root or kept_dir(spark, "daily_refresh", data_dir)
    return DailyRefresh(spark, data_dir, root, as_of, buckets).run()
