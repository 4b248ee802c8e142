"""Dose extraction from nested forms and row-level status on a worked example."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from healthloom import settings
from healthloom.operators import immunization as imm
from tests.conftest import current


def _answers(link, **value):
    return {"linkId": link, "answer": [value]}


def test_nested_items_and_dose_extraction(spark):
    deep = {"linkId": "l1", "item": [{"linkId": "l2", "item": [{"linkId": "l3", "item": [{"linkId": "l4", "item": [
        {"linkId": "l5", "item": [{"linkId": "vaccine-name", "answer": [{"valueString": "DPT_HepB Hib 3 at 14 weeks Vaccine"}]}]}]}]}]}]}
    forms = [
        {"resourceType": "QuestionnaireResponse", "id": "q1", "questionnaire": "Questionnaire/5b0c2e7a-91d4-4f3e-8a61-2c9e7d40b1f5",
         "subject": {"reference": "Patient/p1"}, "authored": "2025-02-01T10:00:00+03:00",
         "item": [deep, _answers("c3a8f1d2-6e47-4b09-9f5a-7d2e1b6a4c83", valueDate="2025-01-30")]},
        {"resourceType": "QuestionnaireResponse", "id": "q2", "questionnaire": "Questionnaire/child-immunization-record-all",
         "item": [_answers("patient-id", valueString="p2"), _answers("vaccines-date", valueDate="2025-01-10"),
                  {"linkId": "selected-vaccines-6-weeks", "answer": [
                      {"valueReference": {"reference": "Task/1", "display": "Polio 1 at 6 weeks Vaccine"}},
                      {"valueReference": {"reference": "Task/2", "display": "Mystery Vaccine"}}]}]},
        {"resourceType": "QuestionnaireResponse", "id": "q3", "questionnaire": "Questionnaire/malaria-vaccine-record",
         "subject": {"reference": "Patient/p3"},
         "item": [_answers("received-malaria-vaccine", valueCoding={"code": "yes"}),
                  _answers("dose-1-received", valueBoolean=True), _answers("dose-1-date", valueDate="2025-01-05"),
                  _answers("dose-2-received", valueBoolean=False), _answers("dose-2-date", valueDate="2025-02-05")]},
        {"resourceType": "QuestionnaireResponse", "id": "q4", "questionnaire": "Questionnaire/household-visit",
         "item": [_answers("notes", valueString="all well")]},
    ]
    cur = current(spark, "questionnaire_response", forms)
    selected = imm.immunization_forms(cur)
    items = imm.flatten_items(spark, selected)
    depths = {r["position_path"]: r["depth"] for r in items.where("questionnaire_response_id = 'q1'").collect()}
    assert depths["1.1.1.1.1.1"] == 6
    doses = imm.extract_doses(items, imm.form_headers(selected), imm.form_answers(items))
    patients = spark.createDataFrame([("p1", dt.date(2024, 10, 1))], "patient_id string, birth_date date")
    facts = {(r["questionnaire_response_id"], r["vaccine_name"]): r for r in imm.fact_immunizations(doses, patients).collect()}
    assert set(facts) == {("q1", "DPT_HepB Hib 3 at 14 weeks Vaccine"), ("q2", "Polio 1 at 6 weeks Vaccine"),
                          ("q2", "Mystery Vaccine"), ("q3", "Malaria Vaccine Dose 1")}
    q1 = facts[("q1", "DPT_HepB Hib 3 at 14 weeks Vaccine")]
    assert q1["programme"] == "child_immunization" and q1["dose_label"] == "Dose 3" and q1["age_days_at_dose"] == 121
    assert facts[("q2", "Mystery Vaccine")]["programme"] == "unknown"
    assert facts[("q2", "Mystery Vaccine")]["dose_label"] == ""
    assert facts[("q2", "Polio 1 at 6 weeks Vaccine")]["patient_id"] == "p2"


def _golden_child(spark, malaria_only=False):
    birth = dt.date(2024, 10, 15)
    cohort = spark.createDataFrame([("c1", birth, "female", True, False)],
                                   "patient_id string, birth_date date, gender string, is_active boolean, is_deceased boolean")
    if malaria_only:
        given = [("Malaria Vaccine Dose 1", dt.date(2025, 4, 20), "malaria_vaccine")]
    else:
        given = [(n, birth, "child_immunization") for n in ("BCG at Birth Vaccine", "HepB 0 at Birth Vaccine", "Polio 0 at Birth Vaccine")]
        given += [(n, dt.date(2024, 11, 26), "child_immunization")
                  for n in ("Polio 1 at 6 weeks Vaccine", "DPT-HepB Hib 1 at 6 weeks Vaccine", "PCV 1 at 6 weeks Vaccine")]
    doses = spark.createDataFrame([("c1", n, d, p) for n, d, p in given],
                                  "patient_id string, vaccine_name string, administered_date date, programme string")
    for geo in imm.GEO_COLUMNS:
        cohort = cohort.withColumn(geo, F.lit(None).cast("string"))
    return cohort, imm.dose_summary(doses)


JULY = dt.date(2025, 7, 1)


def _july_status(cohort, summary):
    return imm.status_rows(imm.patient_periods(cohort, summary, [(JULY, dt.date(2025, 8, 1))]))


def test_golden_child_status(spark):
    status = _july_status(*_golden_child(spark))
    rows = {r["vaccine_name"]: r for r in status.collect()}
    assert len(rows) == 23
    assert sum(r["is_due"] for r in rows.values()) == 21
    assert sum(r["received_date"] is not None for r in rows.values()) == 6
    counts = {}
    for r in rows.values():
        counts[r["follow_up_status"]] = counts.get(r["follow_up_status"], 0) + 1
    assert counts == {"received": 6, "due_missing": 15, "not_due": 2}
    assert not any(r["is_late"] for r in rows.values())
    assert not any(r["is_zero_dose"] for r in rows.values())
    assert not any(r["is_fic"] for r in rows.values())
    polio2 = rows["Polio 2 at 10 weeks Vaccine"]
    assert polio2["due_date"] == dt.date(2024, 12, 24) and polio2["days_overdue"] == 220
    assert rows["Malaria Vaccine Dose 1"]["is_due"]


def test_malaria_only_child_is_zero_dose_in_the_aggregate_only(spark):
    child = _golden_child(spark, malaria_only=True)
    assert not any(r["is_zero_dose"] for r in _july_status(*child).collect())
    open_zero = imm.monthly_aggregate(*child, JULY, JULY).where("level = 'national' AND indicator_code = 'IMM-ZD-OPEN'")
    assert open_zero.first()["value"] == 1.0


def test_aggregate_levels_pool_unknown_locations(spark):
    agg = imm.monthly_aggregate(*_golden_child(spark), JULY, JULY)
    levels = {(r["level"], r["location_id"]) for r in agg.collect()}
    assert ("national", "national") in levels and ("facility", "unknown") in levels
    bcg = agg.where("level = 'national' AND antigen_group = 'BCG'").first()
    assert bcg["indicator_code"] == "IMM-COV-CHILD_IMMUNIZATION-BCG-0"
    assert (bcg["eligible"], bcg["due"], bcg["received"], bcg["value"]) == (1, 1, 1, 100.0)
    fic = agg.where("level = 'village' AND indicator_code = 'IMM-FIC-COV'").first()
    assert (fic["due"], fic["received"], fic["value"]) == (1, 0, 0.0)


def _mixed_patients(spark):
    """Made-up patients on the edges of the schedule, in two villages and without one."""
    d = dt.date
    people = [
        ("first-of-month", d(2020, 3, 1), "female", True, False, "v1"), ("day-after", d(2020, 3, 2), "male", True, False, "v1"),
        ("leap", d(2016, 2, 29), "F", True, False, "v2"), ("boy", d(2015, 6, 1), "male", True, False, "v2"),
        ("leaves-hpv", d(2005, 5, 1), "female", True, False, None), ("born-later", d(2025, 5, 31), None, None, None, "v1"),
        ("dead", d(2024, 1, 1), "female", True, True, "v1"), ("inactive", d(2024, 1, 1), "female", False, False, "v1"),
        ("no-birth-date", None, "female", True, False, "v1"), ("complete", d(2023, 1, 15), "female", True, False, "v2"),
        ("early-dose", d(2024, 12, 31), "male", True, False, "v2"),
    ]
    cohort = spark.createDataFrame(people, "patient_id string, birth_date date, gender string, is_active boolean, "
                                           "is_deceased boolean, village_id string")
    for geo in imm.GEO_COLUMNS:
        if geo != "village_id":
            cohort = cohort.withColumn(geo, F.concat(F.lit(geo), "village_id"))
    given = [("complete", row[1], d(2023, 1, 15) + dt.timedelta(row[5] + 20), row[0])
             for row in settings.VACCINE_SCHEDULE if row[0] == "child_immunization"]
    given += [("early-dose", "BCG at Birth Vaccine", d(2024, 11, 1), "child_immunization"),
              ("early-dose", "BCG_at_Birth Vaccine", d(2025, 1, 31), "child_immunization"),
              ("day-after", "Malaria Vaccine Dose 1", d(2025, 2, 1), "malaria_vaccine"),
              ("first-of-month", "Polio 0 at Birth Vaccine", d(2025, 2, 28), "child_immunization"),
              ("leap", "HPV Vaccine", d(2025, 3, 31), "hpv_vaccine"), (None, "HPV Vaccine", d(2025, 3, 31), "hpv_vaccine"),
              ("born-later", "Unlisted Vaccine", d(2025, 6, 1), "unknown")]
    doses = spark.createDataFrame(given, "patient_id string, vaccine_name string, administered_date date, programme string")
    return cohort, imm.dose_summary(doses)


def test_swept_months_equal_counts_over_status_rows(spark):
    cohort, summary = _mixed_patients(spark)
    first, last = dt.date(2024, 11, 1), dt.date(2025, 7, 1)
    swept = imm.monthly_aggregate(cohort, summary, first, last).where("level IN ('national', 'village')")
    status = imm.status_rows(imm.patient_periods(cohort, summary, imm.month_periods(first, last)), ("village_id",)).collect()

    doses, patients = {}, {}
    for r in status:
        for place in (("national", "national"), ("village", r["village_id"] or "unknown")):
            received = r["received_date"] is not None
            counts = doses.setdefault((r["period_start"], *place, r["antigen_group"], r["dose_label"]), [0] * 6)
            for i, hit in enumerate((True, r["is_due"], r["is_due"] and received, r["is_due"] and not received, r["is_late"],
                                     r["received_this_period"])):
                counts[i] += hit
            patients.setdefault((r["period_start"], *place), {}).setdefault(r["patient_id"], []).append(r)

    kpis = {}
    for place, rows in patients.items():
        child = {p: [r for r in rs if r["programme"] == "child_immunization"] for p, rs in rows.items()}
        due = {p for p, rs in child.items() if any(r["is_due"] for r in rs)}
        kpis[*place, "IMM-ZD-OPEN"] = (0, 0, sum(bool(rs) and all(r["received_date"] is None for r in rs) for rs in child.values()))
        kpis[*place, "IMM-UI-OPEN"] = (0, 0, sum(any(r["is_under_immunised"] for r in rs) for rs in rows.values()))
        kpis[*place, "IMM-RECOVERED"] = (0, 0, sum(any(r["received_this_period"] for r in rs) for rs in rows.values()))
        full = sum(rows[p][0]["is_fic"] for p in due)
        kpis[*place, "IMM-FIC-COV"] = (len(due), full, round(100 * full / len(due), 1) if due else None)

    got = swept.collect()
    measures = ("eligible", "due", "received", "missed", "late", "received_this_period")
    place = ("period_month", "level", "location_id")
    assert {tuple(r[c] for c in (*place, "antigen_group", "dose_label")): [r[m] for m in measures]
            for r in got if r["programme"]} == doses
    assert {(*(r[c] for c in place), r["indicator_code"]): (r["due"], r["received"], r["value"])
            for r in got if not r["programme"]} == kpis
    assert len(got) == len(doses) + len(kpis)


def test_a_dose_changes_at_most_five_times(spark):
    changes = imm.dose_changes(*_mixed_patients(spark), 12 * 2015, 12 * 2035)
    per_dose = changes.groupBy("patient_id", "antigen_group", "dose_label").count()
    assert 3 <= per_dose.agg(F.max("count")).first()[0] <= 5


def test_changes_carry_a_short_key_instead_of_all_place_names(spark):
    changes = imm.with_patient_changes(imm.dose_changes(*_mixed_patients(spark), 12 * 2024, 12 * 2025))
    assert not set(imm.GEO_COLUMNS) & set(changes.columns)
    assert changes.select("place").distinct().count() == 3


def test_items_below_the_levels_opened_at_once_are_found(spark):
    item = {"linkId": "level-12", "answer": [{"valueString": "x"}]}
    for level in range(11, 0, -1):
        item = {"linkId": f"level-{level}", "item": [{"linkId": f"beside-{level + 1}"}, item]}
    rows = imm.flatten_items(spark, current(spark, "questionnaire_response", [
        {"resourceType": "QuestionnaireResponse", "id": "deep", "item": [item]}])).collect()
    assert len(rows) == 23
    paths = {r["link_id"]: (r["position_path"], r["depth"]) for r in rows}
    assert paths["level-12"] == ("1" + ".2" * 11, 12) and paths["beside-3"] == ("1.2.1", 3)
