"""Immunization: form flattening, dose extraction, row-level status and monthly aggregates.

Forms nest their items to any depth; they are opened within their own row.
Doses are read there too, before the current version of a form is chosen, so
only the doses move between tasks, not the forms.  Status is computed per patient: each patient row meets a one-row
summary of that patient's doses (first date per vaccine) in a single join,
then the reporting periods and the vaccine schedule are expanded on that row.
The monthly aggregate sweeps over changes instead: a dose adds a row only in
the months in which its state changes, and running sums give every month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthloom import settings
from healthloom.functions import ages
from healthloom.functions.fhir import ref_without_prefix, strict_date, strict_timestamp, tag_code, tolerant_bool
from healthloom.sources import raw
from healthloom.sources.schemas import DOSE_ITEMS, FORM_ITEMS

# ---------------------------------------------------------------------------
# Schedule
# ---------------------------------------------------------------------------

SCHEDULE_FIELDS = ("programme", "vaccine_name", "antigen_group", "dose_label", "dose_number", "due_days",
                   "latest_days", "fic_required")


def _schedule_struct(row) -> Column:
    return F.struct(*[
        F.lit(v).cast(t).alias(n)
        for n, v, t in zip(SCHEDULE_FIELDS, row, ("string", "string", "string", "string", "int", "int", "int", "boolean"))
    ])


def schedule_array(schedule=settings.VACCINE_SCHEDULE) -> Column:
    """The schedule as a literal array of structs, for expansion on each patient row."""
    return F.array(*[_schedule_struct(row) for row in schedule])


def normalised_vaccine(name) -> Column:
    """Vaccine name with '_' written as '-' (case and spaces unchanged)."""
    return F.replace(F.col(name) if isinstance(name, str) else name, F.lit("_"), F.lit("-"))


def schedule_lookup(name: Column, schedule=settings.VACCINE_SCHEDULE) -> Column:
    """The schedule entry whose vaccine name equals ``name`` with '_' as '-', else NULL."""
    pairs = []
    for row in schedule:
        pairs += [F.lit(row[1]), _schedule_struct(row)]
    return F.try_element_at(F.create_map(*pairs), normalised_vaccine(name))


# ---------------------------------------------------------------------------
# Forms
# ---------------------------------------------------------------------------

def _items(text: Column, schema: T.ArrayType = FORM_ITEMS, paths: bool = True) -> Column:
    """All items of a form at any depth, from the JSON text of its upper ones.

    Each pass opens the items below those of the last one, until there are
    none.  A level needs an item with that key above it, so the keys in the text
    bound the passes; where keys may be written with escapes, all objects do.
    Readers of answers alone need no ``paths``, which take long to write.
    """
    answers = schema.elementType["answer"].dataType
    form = F.struct(F.lit(None).cast("string").alias("position_path"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("link_id"),
                    F.lit(None).cast(answers).alias("answer"), text.alias("child"))

    def below(parent: Column) -> Column:
        return F.transform(F.coalesce(F.from_json(parent["child"], schema), F.array().cast(schema)), lambda item, i: F.struct(
            (F.concat_ws(".", parent["position_path"], (i + 1).cast("string")) if paths else F.lit(None).cast("string")).alias("position_path"), (parent["depth"] + 1).alias("depth"),
            item["linkId"].alias("link_id"), item["answer"].alias("answer"), item["item"].alias("child")))

    def open_next(levels: Column, _) -> Column:
        parents = F.filter(F.element_at(levels, -1), lambda item: item["child"].isNotNull())
        return F.when(F.size(F.element_at(levels, -1)) > 0, F.concat(levels, F.array(F.flatten(F.transform(parents, below))))).otherwise(levels)

    passes = F.sequence(F.lit(1), F.size(F.when(text.contains("\\u"), F.split(text, "[{]")).otherwise(F.split(text, '"item"'))))
    levels = F.reduce(passes, F.array(F.array(form)), open_next)
    return F.filter(F.flatten(levels), lambda item: item["depth"] > 0)


def immunization_forms(forms: DataFrame, form_settings: settings.FormSettings = settings.DEFAULT_FORMS) -> DataFrame:
    """Current forms that are one of the immunization forms or mention 'vaccine' anywhere."""
    return forms.where(about_immunization(form_settings))


def about_immunization(form_settings: settings.FormSettings = settings.DEFAULT_FORMS) -> Column:
    """Whether a parsed form is one of the immunization forms or mentions 'vaccine' anywhere."""
    return F.col("r")["questionnaire"].isin(form_settings.immunization_forms()) | F.lower("resource").contains("vaccine")


def _header() -> list[Column]:
    """Of a parsed form: questionnaire, subject patient, author, authored time, provenance tags."""
    r = F.col("r")
    tags = r["meta"]["tag"]
    return [
        r["questionnaire"].alias("questionnaire"),
        ref_without_prefix(r["subject"]["reference"], "Patient").alias("subject_patient_id"),
        ref_without_prefix(r["author"]["reference"], "Practitioner").alias("author_practitioner_id"),
        ref_without_prefix(r["encounter"]["reference"], "Encounter").alias("encounter_id"),
        strict_timestamp(r["authored"]).alias("recorded_at"),
        tag_code(tags, settings.TAG_PRACTITIONER).alias("practitioner_tag_id"),
        tag_code(tags, settings.TAG_LOCATION).alias("location_tag_id"),
    ]


def form_headers(forms: DataFrame) -> DataFrame:
    """Per form: questionnaire, subject patient, author, authored time, provenance tags, extraction."""
    return forms.select(F.col("resource_id").alias("questionnaire_response_id"), *_header(), "extracted_at")


def flatten_items(_spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Every item of every form at any depth, with its 1-based position path and all answers."""
    return forms.select(F.col("resource_id").alias("questionnaire_response_id"), F.inline(_items(F.col("r")["item"]))).drop("child")


FORM_ITEM_COLUMNS = (
    "questionnaire_response_id", "questionnaire", "position_path", "depth", "link_id", "answer_count",
    "value_string", "value_date", "value_boolean", "value_coding_code", "value_reference",
    "value_reference_display",
)


def form_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per item with the first answer's values as given."""
    a = F.get(F.col("answer"), 0)
    return items.join(headers.select("questionnaire_response_id", "questionnaire"), "questionnaire_response_id").select(
        "questionnaire_response_id", "questionnaire", "position_path", "depth", "link_id",
        F.coalesce(F.size("answer"), F.lit(0)).cast("int").alias("answer_count"),
        a["valueString"].alias("value_string"),
        a["valueDate"].alias("value_date"),
        a["valueBoolean"].alias("value_boolean"),
        a["valueCoding"]["code"].alias("value_coding_code"),
        a["valueReference"]["reference"].alias("value_reference"),
        a["valueReference"]["display"].alias("value_reference_display"),
    )


def _given(source_form: str, link: Column, name: Column, date: Column | None = None) -> Column:
    """One vaccine of a form, with its date as text; ticked vaccines share the date of their form."""
    return F.struct(F.lit(source_form).alias("source_form"), link.alias("link"), name.alias("name"),
                    (F.lit(None) if date is None else date).cast("string").alias("date"))


def _answers(form_settings: settings.FormSettings, of_form: bool = False) -> list[Column]:
    """From column ``items``: the greatest first-answer value of each link the dose extractors read, and all vaccines ticked.

    With ``of_form`` the header stands beside the items, and only what counts
    for that kind of form is looked up; the rest is NULL.
    """
    items, q = F.col("items"), F.col("questionnaire")

    def pick(links, value, needed: Column) -> Column:
        found = F.filter(items, lambda item: item["link_id"].isin(links))
        return when(needed, F.array_max(F.transform(found, lambda item: value(F.get(item["answer"], F.lit(0))))))

    def when(needed: Column, answer: Column) -> Column:
        return F.when(needed, answer) if of_form else answer

    def field(name):
        return lambda answer: answer[name]

    all_ticked, single = q == form_settings.record_all_form, q != form_settings.record_all_form
    malaria, hpv = q == form_settings.malaria_form, q == form_settings.hpv_form
    answers = [
        pick(["patient-id", "patient-id-hidden"], field("valueString"), F.col("subject_patient_id").isNull()).alias("patient_id_answer"),
        pick(["vaccines-date"], field("valueDate"), all_ticked).alias("vaccines_date"),
        pick(["vaccine-name"], field("valueString"), single).alias("single_vaccine_name"),
        pick([form_settings.single_dose_date_link], field("valueDate"), single).alias("single_date"),
        pick(["received-malaria-vaccine"], lambda answer: answer["valueCoding"]["code"], malaria).alias("received_malaria"),
        pick(["hpv-vaccine-received"], field("valueBoolean"), hpv).alias("hpv_received"),
        pick(["hpv-vaccine-date"], field("valueDate"), hpv).alias("hpv_date"),
    ]
    for n in range(1, 5):
        answers.append(pick([f"dose-{n}-received"], field("valueBoolean"), malaria).alias(f"dose_{n}_received"))
        answers.append(pick([f"dose-{n}-date"], field("valueDate"), malaria).alias(f"dose_{n}_date"))
    ticked = F.filter(items, lambda item: item["link_id"].startswith("selected-vaccines-") & item["answer"].isNotNull())
    vaccines = F.transform(ticked, lambda item: F.transform(item["answer"], lambda answer: _given(
        "child_immunization_record_all", item["link_id"], answer["valueReference"]["display"])))
    return [*answers, when(all_ticked, F.array_distinct(F.flatten(vaccines))).alias("selected_vaccines")]


def form_answers(items: DataFrame, form_settings: settings.FormSettings = settings.DEFAULT_FORMS) -> DataFrame:
    """One row per form, from its items: what the dose extractors read of it."""
    forms = items.groupBy("questionnaire_response_id").agg(F.collect_list(F.struct("link_id", "answer")).alias("items"))
    return forms.select("questionnaire_response_id", *_answers(form_settings))


DOSE_COLUMNS = (
    "questionnaire_response_id", "source_form", "source_link_id", "vaccine_name", "patient_id",
    "administered_date", "recorded_at", "programme", "antigen_group", "dose_label", "practitioner_id",
    "location_id", "age_days_at_dose",
)


DOSE_SCHEMA = (
    "questionnaire_response_id string, source_form string, source_link_id string, vaccine_name string, "
    "patient_id string, administered_date date, recorded_at timestamp, programme string, antigen_group string, "
    "dose_label string, practitioner_id string, location_id string, age_days_at_dose int"
)


def _doses_given(form_settings: settings.FormSettings) -> Column:
    """The vaccines that a form records, from its header and answers."""
    q = F.col("questionnaire")
    single = _given("child_immunization_single", F.lit("vaccine-name"), F.col("single_vaccine_name"), F.col("single_date"))
    doses = [F.when(q != form_settings.record_all_form, single)]
    for n in range(1, 5):
        received = (q == form_settings.malaria_form) & (F.col("received_malaria") == "yes") & tolerant_bool(F.col(f"dose_{n}_received"), False)
        doses.append(F.when(received, _given("malaria_vaccine_record", F.lit(f"dose-{n}-date"), F.lit(f"Malaria Vaccine Dose {n}"),
                                             F.col(f"dose_{n}_date"))))
    doses.append(F.when((q == form_settings.hpv_form) & tolerant_bool(F.col("hpv_received"), False),
                        _given("hpv_vaccine_record", F.lit("hpv-vaccine-date"), F.lit("HPV Vaccine"), F.col("hpv_date"))))
    return F.when(q == form_settings.record_all_form, F.col("selected_vaccines")).otherwise(F.array_compact(F.array(*doses)))


_FORM_COLUMNS = ("patient_id", "recorded_at", "practitioner_tag_id", "author_practitioner_id", "location_tag_id", "vaccines_date", "doses")


def _with_doses(answered: DataFrame, form_settings: settings.FormSettings, *keep) -> DataFrame:
    """Forms with header and answers, cut down to what their doses need."""
    return answered.select(
        *keep, F.coalesce("subject_patient_id", "patient_id_answer").alias("patient_id"), "recorded_at", "practitioner_tag_id",
        "author_practitioner_id", "location_tag_id",
        F.when(F.col("questionnaire") == form_settings.record_all_form, F.col("vaccines_date")).alias("vaccines_date"),
        _doses_given(form_settings).alias("doses"))


def dose_forms(raw_forms: DataFrame, form_settings: settings.FormSettings = settings.DEFAULT_FORMS) -> DataFrame:
    """The current version of every form, from raw rows: its doses and what they share, and whether it is about immunization.

    Forms are opened before the current version is chosen, so that what has to
    be brought together is short.
    """
    keys = ("resource_id", *raw.VERSION_KEYS)
    about = F.coalesce(about_immunization(form_settings), F.lit(False))
    versions = raw.with_header(raw_forms, "questionnaire_response").select(*keys, about.alias("relevant"), F.when(about, F.col("r")).alias("r"))
    opened = versions.select(*keys, "relevant", *_header(), _items(F.col("r")["item"], DOSE_ITEMS, paths=False).alias("items"))
    answered = opened.select(*keys, "relevant", *[c for c in opened.columns if c not in (*keys, "relevant", "items")], *_answers(form_settings, of_form=True))
    return raw.latest_versions(_with_doses(answered, form_settings, *keys, "relevant"), ("relevant", *_FORM_COLUMNS))


def doses_of(forms: DataFrame) -> DataFrame:
    """One row per dose with a vaccine name and a valid date, from the rows of ``dose_forms``, before schedule matching."""
    return forms.select(F.col("resource_id").alias("questionnaire_response_id"), *_FORM_COLUMNS[:-1], "extracted_at", F.explode("doses").alias("d")).select(
        "questionnaire_response_id", "d.source_form", F.col("d.link").alias("source_link_id"), F.col("d.name").alias("vaccine_name"),
        "patient_id", strict_date(F.coalesce("d.date", "vaccines_date")).alias("administered_date"),
        "recorded_at", "practitioner_tag_id", "author_practitioner_id", "location_tag_id", "extracted_at",
    ).where(F.col("administered_date").isNotNull() & F.col("vaccine_name").isNotNull())


def extract_doses(items: DataFrame, headers: DataFrame, answers: DataFrame,
                  form_settings: settings.FormSettings = settings.DEFAULT_FORMS) -> DataFrame:
    """Doses from the four immunization forms, before schedule matching.

    Columns: form id, source form, link, raw vaccine name, administered date,
    plus the form header.  ``answers`` holds all that is read of the ``items``,
    so each form is one row whose doses are listed and expanded in place.
    """
    answered = headers.join(answers, "questionnaire_response_id")
    return doses_of(_with_doses(answered, form_settings, F.col("questionnaire_response_id").alias("resource_id"), "extracted_at"))


def fact_immunizations(doses: DataFrame, patients: DataFrame) -> DataFrame:
    """Doses matched to the schedule, with practitioner, location and age at the dose.

    ``patients`` needs patient_id and birth_date.
    """
    entry = schedule_lookup(F.col("vaccine_name"))
    births = patients.select("patient_id", F.col("birth_date").alias("_birth"))
    return doses.join(births, "patient_id", "left").select(
        "questionnaire_response_id", "source_form", "source_link_id", "vaccine_name", "patient_id",
        "administered_date", "recorded_at",
        F.coalesce(entry["programme"], F.lit("unknown")).alias("programme"),
        entry["antigen_group"].alias("antigen_group"),
        F.coalesce(entry["dose_label"], F.lit("")).alias("dose_label"),
        F.coalesce("practitioner_tag_id", "author_practitioner_id").alias("practitioner_id"),
        F.col("location_tag_id").alias("location_id"),
        F.datediff("administered_date", "_birth").cast("int").alias("age_days_at_dose"),
        "extracted_at",
    )


# ---------------------------------------------------------------------------
# Status
# ---------------------------------------------------------------------------

def dose_summary(doses: DataFrame) -> DataFrame:
    """One row per patient: first date per normalised vaccine name, and of any child or malaria dose."""
    firsts = (
        doses.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", normalised_vaccine("vaccine_name").alias("vaccine"))
        .agg(F.min("administered_date").alias("first_date"),
             F.max(F.col("programme").isin(settings.CHILD_PROGRAMME, settings.MALARIA_PROGRAMME)).alias("is_under5"))
    )
    return firsts.groupBy("patient_id").agg(
        F.map_from_entries(F.collect_list(F.struct("vaccine", "first_date"))).alias("first_dates"),
        F.min(F.when(F.col("is_under5"), F.col("first_date"))).alias("first_under5_date"),
    )


def periods_array(periods) -> Column:
    """Literal array of (period_start, period_end) structs for ``[(start, end_exclusive), ...]``."""
    return F.array(*[
        F.struct(F.lit(s).cast("date").alias("period_start"), F.lit(e).cast("date").alias("period_end"))
        for s, e in periods
    ])


def month_periods(first_month: dt.date, last_month: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months from ``first_month`` to ``last_month`` inclusive, as half-open periods."""
    out = []
    y, m = first_month.year, first_month.month
    while (y, m) <= (last_month.year, last_month.month):
        start = dt.date(y, m, 1)
        y2, m2 = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((start, dt.date(y2, m2, 1)))
        y, m = y2, m2
    return out


def living_cohort(cohort: DataFrame) -> DataFrame:
    """Patients whose doses are followed: with a birth date, active and not deceased."""
    return cohort.where(
        F.col("birth_date").isNotNull() & F.coalesce("is_active", F.lit(True)) & ~F.coalesce("is_deceased", F.lit(False)))


def patient_periods(cohort: DataFrame, summary: DataFrame, periods, schedule=settings.VACCINE_SCHEDULE) -> DataFrame:
    """One row per period and cohort patient, with the patient's FIC flag in that period.

    ``cohort`` needs patient_id, birth_date, gender, is_active, is_deceased.
    The row keeps the patient's first dose dates (``first_dates``) and the
    applicability of the under-five and HPV schedules; ``expected_doses``
    expands it to one row per applicable dose.  The flag is unrolled over the
    schedule as plain boolean column expressions, so the whole step is
    code-generated and needs no window or second shuffle.
    """
    rows = living_cohort(cohort).join(summary, "patient_id", "left").select("*", F.inline(periods_array(periods)))
    end, birth = F.col("period_end"), F.col("birth_date")
    under5 = birth > F.add_months(end, -12 * settings.UNDER_FIVE_YEARS)
    girl = F.lower(F.coalesce(F.col("gender"), F.lit(""))).isin("female", "f")
    hpv_applies = girl & ages.age_years(birth, end).between(settings.HPV_MIN_AGE_YEARS, settings.HPV_MAX_AGE_YEARS)
    fic_due = fic_missing = F.lit(False)
    for programme, name, _, _, _, due_days, _, fic_required in schedule:
        if programme == settings.CHILD_PROGRAMME and fic_required:
            is_due = F.col("_under5") & (birth < F.date_sub(end, due_days))
            fic_due = fic_due | is_due
            fic_missing = fic_missing | (is_due & F.coalesce(F.col("first_dates").getItem(name) >= end, F.lit(True)))
    flagged = rows.withColumn("_under5", under5).withColumn("_hpv_applies", hpv_applies).where(
        F.col("_under5") | F.col("_hpv_applies"))
    return flagged.select(
        "*", (fic_due & ~fic_missing).alias("patient_fic"),
        (F.col("first_under5_date").isNull() | (F.col("first_under5_date") >= end)).alias("_no_basis_dose"))


def expected_doses(patient_periods_df: DataFrame, *keep, schedule=settings.VACCINE_SCHEDULE) -> DataFrame:
    """One row per period, patient and applicable dose (column ``x`` holds the dose).

    The schedule is a literal array (folded to a constant), exploded on each
    patient row; the dose's dates and flags are then computed once per row.
    """
    requested = {k for k in keep if isinstance(k, str)}
    internal = [c for c in ("birth_date", "period_start", "period_end", "first_dates", "_under5", "_hpv_applies",
                            "_no_basis_dose") if c not in requested]
    exploded = patient_periods_df.select(*keep, *internal, F.explode(schedule_array(schedule)).alias("s"))
    s = F.col("s")
    hpv = s["programme"] == settings.HPV_PROGRAMME
    applies = F.when(hpv, F.col("_hpv_applies")).otherwise(F.col("_under5"))
    end, start, birth = F.col("period_end"), F.col("period_start"), F.col("birth_date")
    due = F.date_add(birth, s["due_days"])
    latest = F.date_add(birth, s["latest_days"])
    first = F.col("first_dates")[s["vaccine_name"]]
    received = F.when(first < end, first)
    is_due = F.coalesce(due < end, F.lit(False))
    missing = is_due & received.isNull()
    dose = F.struct(
        s["programme"].alias("programme"), s["vaccine_name"].alias("vaccine_name"),
        s["antigen_group"].alias("antigen_group"), s["dose_label"].alias("dose_label"),
        s["dose_number"].alias("dose_number"), s["fic_required"].alias("fic_required"),
        due.alias("due_date"), latest.alias("latest_date"), received.alias("received_date"),
        is_due.alias("is_due"), F.coalesce(received > latest, F.lit(False)).alias("is_late"),
        F.when(missing, F.datediff(end, due)).cast("int").alias("days_overdue"),
        missing.alias("is_under_immunised"),
        (~hpv & F.col("_no_basis_dose")).alias("is_zero_dose"),
        F.coalesce((received >= start) & (received < end), F.lit(False)).alias("received_this_period"),
        F.when(due.isNull(), "eligible").when(~is_due, "not_due")
        .when(received.isNotNull(), "received").otherwise("due_missing").alias("follow_up_status"),
    )
    kept = [c for c in exploded.columns if c not in (*internal, "s")]
    return exploded.where(applies).select(*kept, dose.alias("x"))


STATUS_COLUMNS = (
    "period_start", "patient_id", "vaccine_name", "programme", "antigen_group", "dose_label", "due_date",
    "latest_date", "received_date", "is_due", "is_late", "days_overdue", "is_under_immunised", "is_zero_dose",
    "received_this_period", "is_fic", "follow_up_status",
)


def status_rows(patient_periods_df: DataFrame, extra: tuple = ()) -> DataFrame:
    """Row-level status: one row per period, patient and expected dose."""
    return expected_doses(
        patient_periods_df, "period_start", "period_end", "patient_id", *extra, F.col("patient_fic").alias("is_fic"),
    ).select(
        "period_start", "patient_id", "x.vaccine_name", "x.programme", "x.antigen_group", "x.dose_label",
        "x.due_date", "x.latest_date", "x.received_date", "x.is_due", "x.is_late", "x.days_overdue",
        "x.is_under_immunised", "x.is_zero_dose", "x.received_this_period", "is_fic", "x.follow_up_status",
        "x.dose_number", "period_end", *extra,
    )


# ---------------------------------------------------------------------------
# Monthly aggregate (six geographic levels)
# ---------------------------------------------------------------------------

LEVELS = (
    ("national", None, None),
    ("district", "district_id", "district_name"),
    ("subcounty", "subcounty_id", "subcounty_name"),
    ("parish", "parish_id", "parish_name"),
    ("facility", "health_facility_id", "health_facility_name"),
    ("village", "village_id", "village_name"),
)
GEO_COLUMNS = tuple(c for _, i, n in LEVELS[1:] for c in (i, n))

AGGREGATE_COLUMNS = (
    "period_month", "level", "location_id", "location_name", "indicator_code", "programme", "antigen_group",
    "dose_label", "eligible", "due", "received", "missed", "late", "received_this_period", "value",
)


def coverage_code(programme: Column, antigen: Column, dose_number: Column) -> Column:
    """IMM-COV-<programme>-<antigen>-<dose>, upper-cased, other characters as '_'."""
    def clean(c):
        return F.regexp_replace(c, "[^a-zA-Z0-9]+", "_")
    return F.upper(F.concat(F.lit("IMM-COV-"), clean(programme), F.lit("-"), clean(antigen), F.lit("-"),
                            dose_number.cast("string")))


def _place() -> Column:
    """A short key for all geographic columns of a row, which are long to carry along; tells NULLs apart."""
    values = [x for c in GEO_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*values).alias("a"), F.hash(*values).alias("b"))


def _level_fanout(fine: DataFrame, measure_cols: list[str], key_cols: list[str]) -> DataFrame:
    """Expand fine-grained partial counts to the six levels and add them up per level, location and name.

    ``key_cols`` are the non-geographic grouping keys kept in the result.
    """
    entries = []
    for level, id_col, name_col in LEVELS:
        if id_col is None:
            lid, lname = F.lit(settings.NATIONAL_LOCATION_ID), F.lit(settings.NATIONAL_LOCATION_NAME)
        else:
            lid, lname = F.coalesce(F.col(id_col), F.lit("unknown")), F.col(name_col)
        entries.append(F.struct(F.lit(level).alias("level"), lid.alias("location_id"), lname.alias("location_name")))
    fanned = fine.select(*key_cols, *measure_cols, F.inline(F.array(*entries)))
    return fanned.groupBy("level", "location_id", "location_name", *key_cols).agg(*[F.sum(m).alias(m) for m in measure_cols])


def _month_number(date) -> Column:
    """Months since year 0, so that calendar months can be counted and compared as integers."""
    return F.year(date) * 12 + F.month(date) - 1


DOSE_MEASURES = ("eligible", "due", "received", "late", "received_this_period", "given")
PATIENT_MEASURES = ("zero_dose", "under_immunised", "recovered", "fic_due", "fic")


def dose_changes(cohort: DataFrame, summary: DataFrame, first: int, last: int,
                 schedule=settings.VACCINE_SCHEDULE) -> DataFrame:
    """What changes in the state of each patient's scheduled doses, and in which month.

    A dose changes at most five times: when the patient enters and leaves the
    ages it is meant for, when it falls due, when it is given, and in the
    month after that.  Each row holds one month (as a number, from ``first``
    to ``last``) and adds +1, 0 or -1 to every measure of that dose; the
    running sum over the months is its state.
    """
    patients = living_cohort(cohort).join(summary, "patient_id", "left").select(
        "patient_id", _place().alias("place"), "birth_date", "gender", "first_dates", F.inline(schedule_array(schedule)))
    hpv = F.col("programme") == settings.HPV_PROGRAMME
    girl = F.lower(F.coalesce("gender", F.lit(""))).isin("female", "f")
    given_on = F.col("first_dates")[F.col("vaccine_name")]
    # A month counts ages on the first day after it, which is the first one at or after a birthday
    # in the month that follows the day before that birthday.
    born = _month_number(F.date_sub("birth_date", 1))
    doses = patients.select(
        "patient_id", "place", "programme", "antigen_group", "dose_label", "dose_number", "fic_required",
        F.when(~hpv, F.lit(first)).when(girl, F.greatest(born + 12 * settings.HPV_MIN_AGE_YEARS, F.lit(first))).alias("_from"),
        (born + F.when(hpv, 12 * (settings.HPV_MAX_AGE_YEARS + 1)).otherwise(12 * settings.UNDER_FIVE_YEARS)).alias("_until"),
        _month_number(F.date_add("birth_date", F.col("due_days"))).alias("_due"),
        _month_number(given_on).alias("_given"),
        F.coalesce(given_on > F.date_add("birth_date", F.col("latest_days")), F.lit(False)).alias("_is_late"),
    ).where((F.col("_from") < F.col("_until")) & (F.col("_from") <= last))

    def state(month: Column) -> dict[str, Column]:
        applies = (month >= F.col("_from")) & (month < F.col("_until"))
        due = applies & F.coalesce(F.col("_due") <= month, F.lit(False))
        given = applies & F.coalesce(F.col("_given") <= month, F.lit(False))
        return {"eligible": applies, "due": due, "received": due & given, "late": given & F.col("_is_late"),
                "received_this_period": given & (F.col("_given") == month), "given": given}

    # greatest() passes over a missing month, which then adds no month of its own.
    turns = F.array_distinct(F.array("_from", F.greatest("_from", "_due"), F.greatest("_from", "_given"),
                                     F.greatest("_from", F.col("_given") + 1), "_until"))
    month = F.col("month")
    rows = doses.withColumn("month", F.explode(turns)).where(month <= F.least(F.col("_until"), F.lit(last)))
    # Nothing applies in the month before ``_from``, so the first row of a dose holds its whole state.
    now, before = state(month), state(month - 1)
    return rows.select(
        "patient_id", "place", "programme", "antigen_group", "dose_label", "dose_number", "fic_required", "month",
        *[(now[m].cast("int") - before[m].cast("int")).alias(m) for m in DOSE_MEASURES])


def with_patient_changes(changes: DataFrame) -> DataFrame:
    """Dose changes with the changes of the patient's own flags beside them.

    Running sums over a patient's changes count the doses in each state, and
    the flags follow from the counts.  All rows of one month see the same
    counts, so a flag differs from the row before in the first row of a month
    only, and each change is counted once.
    """
    months = Window.partitionBy("patient_id").orderBy("month")
    child = F.col("programme") == settings.CHILD_PROGRAMME
    required = child & F.col("fic_required")

    def doses(measure, where=F.lit(True)):
        return F.sum(F.when(where, F.col(measure)).otherwise(0)).over(months)

    fic_due, fic_received = doses("due", required), doses("received", required)
    flags = {
        "zero_dose": (doses("eligible", child) > 0) & (doses("given", child) == 0),
        "under_immunised": doses("due") > doses("received"),
        "recovered": doses("received_this_period") > 0,
        "fic_due": fic_due > 0,
        "fic": (fic_due > 0) & (fic_due == fic_received),
    }
    flagged = changes.select("*", *[flags[m].cast("int").alias(f"_{m}") for m in PATIENT_MEASURES])
    return flagged.select(*changes.columns, *[
        (F.col(f"_{m}") - F.lag(f"_{m}", 1, 0).over(months)).alias(m) for m in PATIENT_MEASURES])


def monthly_aggregate(cohort: DataFrame, summary: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Dose coverage and four KPIs per month, level and location, for all months of a range.

    Patients contribute only what changes (``dose_changes``), not a row per
    month.  The changes are added up per place and dose, then per level and
    location; running sums over them give the counts of every month.  Only
    then is there a row per month, and such rows are never shuffled.  Each
    patient lies in exactly one location per level, so the sums are exact
    distinct patient counts.  Zero-dose counts doses of the child programme only.
    """
    first, last = (12 * m.year + m.month - 1 for m in (first_month, last_month))
    measures = [*DOSE_MEASURES, *PATIENT_MEASURES]
    dose = ["programme", "antigen_group", "dose_label", "dose_number"]
    at_place = with_patient_changes(dose_changes(cohort, summary, first, last)).groupBy("place", *dose, "month").agg(
        *[F.sum(m).alias(m) for m in measures])
    places = living_cohort(cohort).select(_place().alias("place"), *GEO_COLUMNS).distinct()
    # All that follows groups by location at least, so the rows stay where they are.
    changes = _level_fanout(at_place.join(places, "place"), measures, [*dose, "month"]).repartition("level", "location_id")

    # A flag may rise with one dose and fall with another: only their sum over all doses, the row without one, has a meaning.
    location = ["level", "location_id", "location_name"]
    zero = F.lit(0).cast("long")
    rows = F.array(
        F.struct(*dose, *DOSE_MEASURES, *[zero.alias(m) for m in PATIENT_MEASURES]),
        F.struct(*[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in dose], *DOSE_MEASURES, *PATIENT_MEASURES))
    months = Window.partitionBy(*location, *dose).orderBy("month")
    month = F.col("_each")
    counted = (
        changes.select(*location, "month", F.inline(rows)).groupBy(*location, *dose, "month").agg(*[F.sum(m).alias(m) for m in measures])
        .select(*location, *dose, *[F.sum(m).over(months).alias(m) for m in measures],
                F.sequence("month", F.lead("month", 1, last + 1).over(months) - 1).alias("_months"))
        .where("eligible > 0")
        .select(*location, *dose, *measures, "_months",
                coverage_code(F.col("programme"), F.col("antigen_group"), F.col("dose_number")).alias("_code"))
        .select(*location, *dose, "_code", *measures, F.explode("_months").alias("_each"))
        .groupBy("level", "location_id", *dose, "_code", "_each")
        .agg(F.max("location_name").alias("location_name"), *[F.sum(m).alias(m) for m in measures])
    )

    def row(code, value, **counts):
        return F.struct(code.alias("indicator_code"), *[counts.get(m, zero).cast("long").alias(m) for m in (
            "eligible", "due", "received", "missed", "late", "received_this_period")], value.cast("double").alias("value"))

    coverage = row(F.col("_code"), _pct("received", "due"),
                   missed=F.col("due") - F.col("received"),
                   **{m: F.col(m) for m in ("eligible", "due", "received", "late", "received_this_period")})
    kpis = [row(F.lit(code), F.col(m)) for code, m in (
        ("IMM-ZD-OPEN", "zero_dose"), ("IMM-UI-OPEN", "under_immunised"), ("IMM-RECOVERED", "recovered"))]
    kpis.append(row(F.lit("IMM-FIC-COV"), _pct("fic", "fic_due"), due=F.col("fic_due"), received=F.col("fic")))
    return counted.select(
        F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias("period_month"),
        "level", "location_id", "location_name", "programme", "antigen_group", "dose_label",
        F.inline(F.when(F.col("programme").isNull(), F.array(*kpis)).otherwise(F.array(coverage))),
    ).select(*AGGREGATE_COLUMNS)


def _pct(n, d) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    return F.round(F.lit(100).cast("decimal(38,6)") * n.cast("decimal(38,6)")
                   / F.when(d != 0, d).cast("decimal(38,6)"), 1).cast("double")
