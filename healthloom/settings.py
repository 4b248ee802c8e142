"""Deployment settings and fixed code lists.

Values here must match what the field applications write (tag systems, form
identifiers, code systems) or what the health programme defines (the vaccine
schedule, programme codes).  They are plain data so a deployment can override
them without touching the transforms.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Prefix of the meta.tag systems that carry submission provenance.
TAG_SYSTEM_PREFIX = "https://registry.example.org/"

# Provenance tag names, appended to TAG_SYSTEM_PREFIX.
TAG_PRACTITIONER = "practitioner-tag-id"
TAG_CARE_TEAM = "care-team-tag-id"
TAG_ORGANISATION = "organisation-tag-id"
TAG_LOCATION = "location-tag-id"
TAG_APP_VERSION = "app-version"

# Names that start the administrative part of a location path, compared
# trimmed and lower-cased.
LOCATION_ANCHORS = ("northern plateau region", "lakeshore region", "central region", "qa district")

# Location type code of a dwelling; every other type (or none) is a jurisdiction.
HOUSEHOLD_LOCATION_TYPE = "PTRES"

# Names of the seven administrative levels, by position in the admin path.
ADMIN_LEVEL_NAMES = (
    "region_name",
    "district_name",
    "county_name",
    "subcounty_name",
    "parish_name",
    "health_facility_name",
    "village_name",
)

# Practitioner role codes (SNOMED CT).
SUPERVISOR_ROLE_CODE = "236321002"
VHT_ROLE_CODE = "405623001"

# Group codes (SNOMED CT).
HOUSEHOLD_GROUP_CODE = "35359004"
COMMODITY_GROUP_CODE = "386452003"
COMMODITY_UNIT_CHARACTERISTIC = "767524001"
SUPPLY_CATEGORY_CODE = "386452003"
STOCK_BALANCE_COMPONENT = "255619001"
STOCKOUT_FLAG_CODE = "419182006"

# Programme condition codes (SNOMED CT) and the visitor flag code.
PROGRAMME_CONDITION_CODES = {
    "hiv": "165816005",
    "tb": "371569005",
    "family_planning": "408969000",
    "antenatal": "77386006",
    "postnatal": "133906008",
    "sick_child": "275142008",
}
VISITOR_FLAG_CODE = "visitor"

# Stock movement event codes and the movement type each one means.
MOVEMENT_TYPES = {
    "consumption": "consumption",
    "restocked": "restock",
    "physical-count-soh": "snapshot",
    "balance-before-restock": "snapshot",
    "balance-after-restock": "snapshot",
    "Physical Inventory count": "snapshot",
    "expiry": "negative_adjustment",
    "damage": "negative_adjustment",
    "over-reporting": "negative_adjustment",
    "donation": "positive_adjustment",
    "under-reporting": "positive_adjustment",
}
# Second-category codes that name a movement type by themselves.
MOVEMENT_CATEGORY_TYPES = ("subtraction", "addition", "snapshot")

# Community event-based surveillance (CEBS).
CEBS_CATEGORY_SYSTEM = "http://health.example.org/CodeSystem/cebs-category"
CEBS_SIGNAL_CATEGORY = "surveillance"
CEBS_NO_SIGNAL_CATEGORY = "surveillance-no-signal"
# Report statuses and the label each one is shown as.
CEBS_STATUS_LABELS = {"preliminary": "awaiting_verification", "cancelled": "dismissed"}
# Component codes pivoted into report columns (column name = code with '_' for '-').
CEBS_COMPONENT_CODES = (
    "vht-name",
    "vht-phone",
    "vht-village",
    "reporter-id",
    "verifier-id",
    "latitude",
    "longitude",
    "verification-method",
    "vht-signal-description",
    "chew-people-ill",
    "chew-people-dead",
    "threat-start-time",
    "chew-verification-timestamp",
)

# Immunization forms (questionnaire references).
FORM_RECORD_ALL = "Questionnaire/child-immunization-record-all"
FORM_MALARIA = "Questionnaire/malaria-vaccine-record"
FORM_HPV = "Questionnaire/hpv-vaccine-record"


@dataclass(frozen=True)
class FormSettings:
    """Identifiers of the immunization forms; the single-dose form is deployment-specific."""

    single_dose_form: str = "Questionnaire/5b0c2e7a-91d4-4f3e-8a61-2c9e7d40b1f5"
    single_dose_date_link: str = "c3a8f1d2-6e47-4b09-9f5a-7d2e1b6a4c83"
    record_all_form: str = FORM_RECORD_ALL
    malaria_form: str = FORM_MALARIA
    hpv_form: str = FORM_HPV
    extra_forms: tuple = field(default_factory=tuple)

    def immunization_forms(self) -> list[str]:
        return [self.record_all_form, self.single_dose_form, self.malaria_form, self.hpv_form, *self.extra_forms]


DEFAULT_FORMS = FormSettings()

# The vaccine schedule: programme, vaccine name, antigen group, dose label,
# dose number, due age in days, latest age in days, required for a fully
# immunised child (FIC).  HPV has no due age; girls aged 9-19 are eligible.
VACCINE_SCHEDULE = (
    ("child_immunization", "BCG at Birth Vaccine", "BCG", "Birth", 0, 0, 7, True),
    ("child_immunization", "HepB 0 at Birth Vaccine", "HepB", "Dose 0", 0, 0, 7, True),
    ("child_immunization", "Polio 0 at Birth Vaccine", "Polio", "Dose 0", 0, 0, 14, True),
    ("child_immunization", "Polio 1 at 6 weeks Vaccine", "Polio", "Dose 1", 1, 42, 56, True),
    ("child_immunization", "Rota 1 at 6 weeks Vaccine", "Rota", "Dose 1", 1, 42, 56, True),
    ("child_immunization", "PCV 1 at 6 weeks Vaccine", "PCV", "Dose 1", 1, 42, 56, True),
    ("child_immunization", "IPV 1 at 6 weeks Vaccine", "IPV", "Dose 1", 1, 42, 56, True),
    ("child_immunization", "DPT-HepB Hib 1 at 6 weeks Vaccine", "DPT-HepB-Hib", "Dose 1", 1, 42, 56, True),
    ("child_immunization", "Polio 2 at 10 weeks Vaccine", "Polio", "Dose 2", 2, 70, 84, True),
    ("child_immunization", "Rota 2 at 10 weeks Vaccine", "Rota", "Dose 2", 2, 70, 84, True),
    ("child_immunization", "PCV 2 at 10 weeks Vaccine", "PCV", "Dose 2", 2, 70, 84, True),
    ("child_immunization", "DPT-HepB Hib 2 at 10 weeks Vaccine", "DPT-HepB-Hib", "Dose 2", 2, 70, 84, True),
    ("child_immunization", "Polio 3 at 14 weeks Vaccine", "Polio", "Dose 3", 3, 98, 112, True),
    ("child_immunization", "PCV 3 at 14 weeks Vaccine", "PCV", "Dose 3", 3, 98, 112, True),
    ("child_immunization", "IPV 2 at 14 weeks Vaccine", "IPV", "Dose 2", 2, 98, 112, True),
    ("child_immunization", "DPT-HepB Hib 3 at 14 weeks Vaccine", "DPT-HepB-Hib", "Dose 3", 3, 98, 112, True),
    ("child_immunization", "Measles Rubella 1 at 9 months Vaccine", "Measles-Rubella", "Dose 1", 1, 270, 284, True),
    ("child_immunization", "Yellow Fever at 9 months Vaccine", "Yellow Fever", "Dose 1", 1, 270, 284, True),
    ("child_immunization", "Measles Rubella 2 at 18 months Vaccine", "Measles-Rubella", "Dose 2", 2, 540, 554, True),
    ("malaria_vaccine", "Malaria Vaccine Dose 1", "Malaria", "Dose 1", 1, 180, 194, False),
    ("malaria_vaccine", "Malaria Vaccine Dose 2", "Malaria", "Dose 2", 2, 210, 224, False),
    ("malaria_vaccine", "Malaria Vaccine Dose 3", "Malaria", "Dose 3", 3, 240, 254, False),
    ("malaria_vaccine", "Malaria Vaccine Dose 4", "Malaria", "Dose 4", 4, 540, 554, False),
    ("hpv_vaccine", "HPV Vaccine", "HPV", "Dose 1", 1, None, None, False),
)

CHILD_PROGRAMME = "child_immunization"
MALARIA_PROGRAMME = "malaria_vaccine"
HPV_PROGRAMME = "hpv_vaccine"
HPV_MIN_AGE_YEARS = 9
HPV_MAX_AGE_YEARS = 19
UNDER_FIVE_YEARS = 5

# Display order of child antigens in coverage tables; others sort last.
ANTIGEN_DISPLAY_ORDER = (
    "BCG",
    "HepB",
    "Polio",
    "DPT-HepB-Hib",
    "PCV",
    "Rota",
    "IPV",
    "Measles-Rubella",
    "Yellow Fever",
)

# Label of the whole-country row in geographic rollups.
NATIONAL_LOCATION_ID = "national"
NATIONAL_LOCATION_NAME = "national"

# First month of the immunization programme's reporting.
PROGRAMME_START_MONTH = "2023-09-01"
