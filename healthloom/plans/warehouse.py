"""A warehouse built lazily over one folder of landed tables.

``Warehouse`` composes the transforms of ``healthloom.operators`` into the
staged tables, dimensions and facts of the warehouse.  Each table is built
once per instance and shared by everything that needs it, so a report plan
reuses the same DataFrame (and Spark reuses identical exchanges) instead of
rebuilding upstream tables.  Nothing here collects data to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.runtime import data_state, prepare_session, stored, table_path
from healthloom.sources import raw
from healthloom.sources.schemas import SEED_SCHEMA

DEFAULT_AS_OF = dt.date(2026, 1, 1)


class Warehouse:
    """Lazily built warehouse tables over the landed tables in ``data_dir``.

    ``as_of`` is the reporting date used wherever the warehouse would read the
    clock (ages, open durations, current quarter).  With ``materialize`` the
    tables that many jobs share (current resources, dimensions, doses) are
    stored in the session's checkpoint folder the first time they are computed.
    """

    _shared: dict = {}

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 forms: settings.FormSettings = settings.DEFAULT_FORMS, materialize: bool = False):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir
        self.as_of = as_of
        self.forms = forms
        self.materialize = materialize
        self._memo: dict = {}

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
               forms: settings.FormSettings = settings.DEFAULT_FORMS) -> "Warehouse":
        """One materialized warehouse per session, folder, reporting date and form settings.

        It serves only as long as the landed tables stay as they are: when rows
        have arrived, the next caller gets a new one.
        """
        key = (spark.sparkContext.applicationId, data_dir, as_of, forms)
        state = data_state(spark, data_dir)
        known, found = cls._shared.get(key, (None, None))
        if found is None or known != state:
            found = cls(spark, data_dir, as_of, forms, materialize=True)
            cls._shared[key] = state, found
        return found

    @classmethod
    def release_shared(cls) -> None:
        """Forget the shared warehouses (their tables are rebuilt on next use)."""
        for _, wh in cls._shared.values():
            wh.release()
        cls._shared.clear()

    def release(self) -> None:
        self._memo.clear()

    def _keep(self, key, build):
        """Build a table once; when this warehouse materializes, store it.

        The stored table (in the session's checkpoint folder) cuts the lineage,
        so later plans start from it instead of re-analysing the whole chain,
        and read only the columns they need.
        """
        if key not in self._memo:
            df = build()
            self._memo[key] = stored(df, "warehouse") if self.materialize else df
        return self._memo[key]

    # -- landed tables ------------------------------------------------------

    def raw(self, resource_type: str) -> DataFrame:
        return raw.read_raw(self.spark, self.data_dir, resource_type)

    def current(self, resource_type: str) -> DataFrame:
        """Current rows of a resource type with the parsed resource in column ``r``, without its text."""
        return self._keep(("current", resource_type), lambda: raw.latest_versions(
            raw.with_header(self.raw(resource_type), resource_type), ("r",)))

    @cached_property
    def seed_raw(self) -> DataFrame:
        return self.spark.read.schema(SEED_SCHEMA).parquet(table_path(self.data_dir, "location_mapping_seed"))

    # -- geography ------------------------------------------------------------

    @cached_property
    def seed_split(self):
        from healthloom.operators.locations import clean_seed

        return clean_seed(self.seed_raw)

    @cached_property
    def seed(self) -> DataFrame:
        return self.seed_split[0]

    @cached_property
    def stg_locations(self) -> DataFrame:
        from healthloom.operators.locations import stg_locations

        return stg_locations(self.current("location"))

    @cached_property
    def location_tree(self) -> DataFrame:
        from healthloom.operators.locations import location_tree

        return location_tree(self.stg_locations, self.seed)

    @cached_property
    def dim_locations(self) -> DataFrame:
        from healthloom.operators.locations import dim_locations

        return self._keep("dim_locations", lambda: dim_locations(self.location_tree, self.stg_locations))

    @cached_property
    def dim_organization_affiliations(self) -> DataFrame:
        from healthloom.operators.locations import dim_organization_affiliations

        return dim_organization_affiliations(self.current("organization_affiliation"), self.stg_locations)

    @cached_property
    def location_affiliation_counts(self) -> DataFrame:
        from healthloom.operators.locations import location_affiliation_counts

        return location_affiliation_counts(self.dim_locations, self.dim_organization_affiliations)

    def facility_of(self, frame: DataFrame, location_col, prefix: str = "") -> DataFrame:
        """Attach reporting facility name and UID of a location column (NULL when absent)."""
        dim = self.dim_locations.select(
            F.col("location_id").alias("_fac_location_id"),
            F.col("reporting_facility_name").alias(prefix + "reporting_facility_name"),
            F.col("reporting_dhis2_orgunit_uid").alias(prefix + "reporting_dhis2_orgunit_uid"),
        )
        loc = F.col(location_col) if isinstance(location_col, str) else location_col
        return frame.withColumn("_fac_location_id", loc).join(dim, "_fac_location_id", "left").drop("_fac_location_id")

    # -- workforce ------------------------------------------------------------

    @cached_property
    def stg_practitioners(self) -> DataFrame:
        from healthloom.operators.workforce import stg_practitioners

        return stg_practitioners(self.current("practitioner"))

    @cached_property
    def stg_practitioner_roles(self) -> DataFrame:
        from healthloom.operators.workforce import stg_practitioner_roles

        return stg_practitioner_roles(self.current("practitioner_role"), self.stg_practitioners)

    @cached_property
    def stg_care_teams(self) -> DataFrame:
        from healthloom.operators.workforce import stg_care_teams

        return stg_care_teams(self.current("care_team"))

    @cached_property
    def bridge_care_team_members(self) -> DataFrame:
        from healthloom.operators.workforce import bridge_care_team_members

        return bridge_care_team_members(self.current("care_team"))

    @cached_property
    def stg_organizations(self) -> DataFrame:
        from healthloom.operators.workforce import organizations_from_references

        return organizations_from_references(
            self.current("organization_affiliation"), self.current("practitioner_role"), self.current("care_team"))

    @cached_property
    def practitioner_assignments(self) -> DataFrame:
        from healthloom.operators.workforce import dim_practitioner_assignments

        return self._keep("practitioner_assignments", lambda: dim_practitioner_assignments(self.stg_practitioner_roles, self.bridge_care_team_members,
                                            self.stg_care_teams, self.dim_organization_affiliations))

    # -- clients --------------------------------------------------------------

    @cached_property
    def stg_patients(self) -> DataFrame:
        from healthloom.operators.clients import stg_patients

        return stg_patients(self.current("patient"))

    @cached_property
    def stg_households(self) -> DataFrame:
        from healthloom.operators.clients import stg_households

        return stg_households(self.current("group"))

    @cached_property
    def bridge_household_members(self) -> DataFrame:
        from healthloom.operators.clients import bridge_household_members

        return bridge_household_members(self.current("group"))

    @cached_property
    def dim_households(self) -> DataFrame:
        from healthloom.operators.clients import dim_households

        return dim_households(self.stg_households, self.bridge_household_members, self.dim_locations)

    @cached_property
    def dim_patients(self) -> DataFrame:
        from healthloom.operators.clients import dim_patients

        return self._keep("dim_patients", lambda: dim_patients(self.stg_patients, self.stg_households, self.bridge_household_members,
                            self.dim_locations, self.as_of))

    @cached_property
    def patient_geography(self) -> DataFrame:
        """Dimension patients with the ids and names of the six rollup levels of their location."""
        from healthloom.operators.immunization import GEO_COLUMNS

        geo = self.dim_locations.select(F.col("location_id").alias("_geo_location_id"), *GEO_COLUMNS)
        pats = self.dim_patients.select("patient_id", "birth_date", "gender", "is_active", "is_deceased",
                                        "location_id")
        return pats.join(geo, pats["location_id"] == geo["_geo_location_id"], "left").drop("_geo_location_id")

    # -- clinical facts ---------------------------------------------------------

    @cached_property
    def fact_observations(self) -> DataFrame:
        from healthloom.operators.facts import fact_observations

        return self._keep("fact_observations", lambda: fact_observations(self.current("observation")))

    @cached_property
    def fact_observation_components(self) -> DataFrame:
        from healthloom.operators.facts import fact_observation_components

        return fact_observation_components(self.current("observation"))

    @cached_property
    def fact_conditions(self) -> DataFrame:
        from healthloom.operators.facts import fact_conditions

        return fact_conditions(self.current("condition"))

    @cached_property
    def fact_flags(self) -> DataFrame:
        from healthloom.operators.facts import fact_flags

        return fact_flags(self.current("flag"))

    @cached_property
    def code_catalogues(self) -> DataFrame:
        return self.refreshed_catalogues(None)

    def refreshed_catalogues(self, stored: DataFrame | None) -> DataFrame:
        """The code catalogues as of now, with the review columns of the stored ones."""
        from healthloom.operators.codes import code_catalogues, merge_review_columns

        fresh = code_catalogues(self.fact_conditions, self.fact_flags, self.fact_observations,
                                self.fact_observation_components)
        return merge_review_columns(fresh, stored)

    @cached_property
    def programme_status(self) -> DataFrame:
        from healthloom.operators.programmes import programme_status

        return programme_status(self.dim_patients, self.fact_conditions, self.fact_flags)

    # -- supply and surveillance --------------------------------------------------

    @cached_property
    def dim_commodities(self) -> DataFrame:
        from healthloom.operators.supply import dim_commodities

        return dim_commodities(self.current("group"))

    @cached_property
    def stock_movements(self) -> DataFrame:
        from healthloom.operators.supply import fact_stock_movements

        return self._keep("stock_movements", lambda: fact_stock_movements(self.fact_observations, self.fact_observation_components, self.dim_commodities))

    @cached_property
    def current_stock(self) -> DataFrame:
        from healthloom.operators.supply import current_commodity_stock

        return current_commodity_stock(self.stock_movements)

    @cached_property
    def stockout_periods(self) -> DataFrame:
        from healthloom.operators.supply import fact_stockout_periods

        return fact_stockout_periods(self.fact_flags, self.dim_commodities,
                                     dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day))

    @cached_property
    def cebs_observations(self) -> DataFrame:
        from healthloom.operators.surveillance import fact_cebs_observations

        return self._keep("cebs_observations", lambda: fact_cebs_observations(self.current("observation")))

    # -- immunization -------------------------------------------------------------

    @cached_property
    def immunization_forms(self) -> DataFrame:
        from healthloom.operators.immunization import immunization_forms

        # The forms' own text is long and only needed to choose them.
        return self._keep("immunization_forms", lambda: immunization_forms(
            raw.parse(raw.current_resources(self.raw("questionnaire_response")), "questionnaire_response"), self.forms).drop("resource"))

    @cached_property
    def form_headers(self) -> DataFrame:
        from healthloom.operators.immunization import form_headers

        return form_headers(self.immunization_forms)

    @cached_property
    def flat_items(self) -> DataFrame:
        from healthloom.operators.immunization import flatten_items

        return flatten_items(self.spark, self.immunization_forms)

    @cached_property
    def form_items(self) -> DataFrame:
        from healthloom.operators.immunization import form_items

        return form_items(self.flat_items, self.form_headers)

    @cached_property
    def doses(self) -> DataFrame:
        """Immunization dose facts, matched to the schedule (with the form's extraction time)."""
        from healthloom.operators.immunization import dose_forms, doses_of, fact_immunizations

        forms = dose_forms(self.raw("questionnaire_response"), self.forms)
        return self._keep("doses", lambda: fact_immunizations(doses_of(forms.where("relevant")), self.stg_patients))

    @cached_property
    def dose_summary(self) -> DataFrame:
        from healthloom.operators.immunization import dose_summary

        return dose_summary(self.doses)

    def patient_periods(self, periods) -> DataFrame:
        from healthloom.operators.immunization import patient_periods

        # Not persisted: a join and column expressions, cheaper to recompute than to cache nested arrays.
        return patient_periods(self.patient_geography, self.dose_summary, periods)

    def immunization_status(self, periods) -> DataFrame:
        from healthloom.operators.immunization import status_rows

        key = ("status", tuple(periods))
        return self._keep(key, lambda: status_rows(self.patient_periods(periods)))

    def immunization_aggregate(self, periods) -> DataFrame:
        """The aggregate of consecutive months, given as (first day, first day of the next month)."""
        from healthloom.operators.immunization import monthly_aggregate

        def build():
            return monthly_aggregate(self.patient_geography, self.dose_summary, periods[0][0], periods[-1][0])

        # Over many months it is far larger than the doses behind it, so each reader computes what it needs.
        return build() if len(periods) > 1 else self._keep(("aggregate", tuple(periods)), build)
