"""Resources are read before their current version is chosen: what moves between tasks is what tables are made of."""

import json

from healthloom.operators import immunization as imm
from healthloom.plans.warehouse import Warehouse
from healthloom.sources import raw
from tests.conftest import envelope


def nested(items, depth):
    for level in range(depth):
        items = [{"linkId": f"group-{level}", "item": items}]
    return items


def form(form_id, questionnaire, items, **fields):
    return json.dumps({"resourceType": "QuestionnaireResponse", "id": form_id, "questionnaire": questionnaire, "item": items, **fields})


def test_text_of_resources_is_not_grouped(spark, data_root):
    w = Warehouse(spark, f"{data_root}/sf0.001")
    for table in (w.doses, w.stg_patients):
        plan = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
        grouped = [line for line in plan if "Aggregate [" in line]
        assert grouped and not any("resource#" in line for line in grouped)


def test_doses_equal_those_of_the_items_at_any_depth(spark):
    # Forms made up for this test.
    single = [{"linkId": "patient-id", "answer": [{"valueString": "p1"}]}, {"linkId": "vaccine-name", "answer": [{"valueString": "BCG at Birth Vaccine"}]},
              {"linkId": imm.settings.DEFAULT_FORMS.single_dose_date_link, "answer": [{"valueDate": "2024-05-06"}]}]
    ticked = [{"linkId": "vaccines-date", "answer": [{"valueDate": "2024-02-03"}]}, {"linkId": "selected-vaccines-birth"},
              {"linkId": "selected-vaccines-6-weeks", "answer": [{"valueReference": {"display": name}} for name in ("A {", "B", "B")]}]
    rows = envelope(spark, [
        form("shallow", "Questionnaire/other", single), form("deep", "Questionnaire/other", nested(single, 20), note="vaccine"),
        form("escaped", "Questionnaire/other", nested(single, 3)).replace('"item"', '"\\u0069tem"'),
        form("ticked", imm.settings.FORM_RECORD_ALL, nested(ticked, 2), subject={"reference": "Patient/p2"}),
        form("empty", imm.settings.FORM_HPV, []), form("none", imm.settings.FORM_HPV, None)])
    forms = imm.immunization_forms(raw.parse(raw.current_resources(rows), "questionnaire_response"))
    items = imm.flatten_items(spark, forms)
    expected = imm.extract_doses(items, imm.form_headers(forms), imm.form_answers(items))
    found = imm.doses_of(imm.dose_forms(rows).where("relevant"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(found.columns).collect()))
    assert sorted((r["questionnaire_response_id"], r["vaccine_name"], r["patient_id"], str(r["administered_date"])) for r in found.collect()) == [
        ("deep", "BCG at Birth Vaccine", "p1", "2024-05-06"), ("escaped", "BCG at Birth Vaccine", "p1", "2024-05-06"),
        ("shallow", "BCG at Birth Vaccine", "p1", "2024-05-06"),
        ("ticked", "A {", "p2", "2024-02-03"), ("ticked", "B", "p2", "2024-02-03")]


def test_each_kind_of_form_gives_only_its_own_doses(spark):
    # Forms made up for this test: each holds the answers of every kind.
    forms = imm.settings.DEFAULT_FORMS
    answers = {"patient-id": {"valueString": "p1"}, "vaccine-name": {"valueString": "BCG at Birth Vaccine"},
               forms.single_dose_date_link: {"valueDate": "2024-01-01"}, "vaccines-date": {"valueDate": "2024-01-02"},
               "selected-vaccines-birth": {"valueReference": {"display": "A"}}, "received-malaria-vaccine": {"valueCoding": {"code": "yes"}},
               "dose-2-received": {"valueBoolean": True}, "dose-2-date": {"valueDate": "2024-01-03"},
               "hpv-vaccine-received": {"valueBoolean": True}, "hpv-vaccine-date": {"valueDate": "2024-01-04"}}
    items = [{"linkId": link, "answer": [answer]} for link, answer in answers.items()]
    kinds = {"all": forms.record_all_form, "hpv": forms.hpv_form, "malaria": forms.malaria_form, "single": forms.single_dose_form}
    rows = envelope(spark, [form(name, kind, items) for name, kind in kinds.items()])
    found = imm.doses_of(imm.dose_forms(rows).where("relevant")).collect()
    single = ("BCG at Birth Vaccine", "p1", "2024-01-01")
    assert sorted((r["questionnaire_response_id"], r["vaccine_name"], r["patient_id"], str(r["administered_date"])) for r in found) == [
        ("all", "A", "p1", "2024-01-02"), ("hpv", *single), ("hpv", "HPV Vaccine", "p1", "2024-01-04"),
        ("malaria", *single), ("malaria", "Malaria Vaccine Dose 2", "p1", "2024-01-03"), ("single", *single)]
