"""Resources built by the message and roster feeds: every reference resolves
to an entry of the same bundle, ids are unique per bundle, and the built
resources pass the required-field validation of incoming bundles."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from careloom import jobs
from careloom.plans import feeds, shared_savings
from careloom.sources.tables import read_table

FEEDS = [
    "hl7_results_to_resources",
    "hl7_vaccinations_to_resources",
    "practice_roster_to_resources",
    "member_roster_to_resources",
    "rx_claim_to_resources",
    "hl7_admissions_to_resources",
    "x12_claims_to_resources",
]

# Their rows may lack the code that validation asks for.
STAGED_FILES = ["cclf_claims_to_resources", "quality_program_feeds_to_resources", "ehr_feeds_to_resources"]


def _references(node):
    # A claim's link to the claim it adjusts may point outside the batch.
    if isinstance(node, dict):
        for k, v in node.items():
            if k == "reference" and isinstance(v, str):
                yield v
            elif k != "related":
                yield from _references(v)
    elif isinstance(node, list):
        for v in node:
            yield from _references(v)


@pytest.mark.parametrize("name", FEEDS + STAGED_FILES)
def test_references_resolve_inside_each_bundle(spark, odd, name):
    rows = getattr(jobs, name)(spark, odd).collect()
    assert rows, name
    by_bundle = {}
    for r in rows:
        by_bundle.setdefault(r.bundle_id, []).append(r)
    for bundle_id, entries in by_bundle.items():
        ids = {f"{e.resource_type}/{e.resource_id}" for e in entries}
        assert len(ids) == len(entries), bundle_id
        for e in entries:
            body = json.loads(e.resource_json)
            assert body["resourceType"] == e.resource_type and body["id"] == e.resource_id
            for ref in _references(body):
                assert ref in ids, (bundle_id, ref)


def test_message_patients_carry_name_birth_date_and_gender(spark, odd):
    patients = jobs.hl7_vaccinations_to_resources(spark, odd).filter(F.col("resource_type") == "Patient").collect()
    bodies = [json.loads(p.resource_json) for p in patients]
    assert bodies and all(b["identifier"][0]["type"]["coding"][0]["code"] == "MR" for b in bodies)
    assert any("birthDate" in b and "gender" in b and b.get("name") for b in bodies)


def test_medical_claim_bundles_resolve_their_references(spark, odd):
    bundles = jobs.medical_claim_to_resources(spark, odd).collect()
    resources = feeds.medical_claim_resources(read_table(spark, odd, "medical_claim_stage")).collect()
    assert len(bundles) == len({r.bundle_id for r in resources})
    for row in bundles:
        body = json.loads(row.bundle_json)
        entries = body["entry"]
        assert len(entries) == row.entry_count
        ids = {f"{e['resource']['resourceType']}/{e['resource']['id']}" for e in entries}
        assert len(ids) == len(entries)
        for e in entries:
            for ref in _references(e["resource"]):
                assert ref in ids, (row.bundle_id, ref)


@pytest.mark.parametrize(
    ("name", "types"),
    [
        ("cclf_claims_to_resources", "Claim ClaimResponse Condition Coverage Organization Patient Practitioner Procedure"),
        ("quality_program_feeds_to_resources", "Claim Condition Coverage Encounter MedicationRequest Observation Patient Procedure"),
        ("ehr_feeds_to_resources", "AllergyIntolerance Condition Coverage Encounter Immunization MedicationRequest Observation Patient Procedure QuestionnaireResponse"),
        ("migrate_legacy_records", "AllergyIntolerance Claim Condition Coverage Encounter MedicationRequest Observation Organization Patient Procedure"),
    ],
)
def test_staged_files_give_every_resource_type(spark, sf, name, types):
    built = {r.resource_type for r in getattr(jobs, name)(spark, sf).select("resource_type").distinct().collect()}
    assert set(types.split()) <= built


def test_parts_of_a_claim_meet(spark, sf):
    staged = read_table(spark, sf, "cclf_stage")
    numbers = staged.filter("feed in ('cclf1', 'cclf2', 'cclf3', 'cclf4')").select(F.trim("cur_clm_uniq_id").alias("n"), "feed", "clm_line_num")
    lines = {r.n: r.lines for r in numbers.filter("n != ''").groupBy("n").agg(F.count_distinct(F.when(F.col("feed") == "cclf2", F.trim("clm_line_num"))).alias("lines")).collect()}
    built = shared_savings.claims(staged).filter("not professional and claim_id is not null").select("claim_id", F.size("lines").alias("lines")).collect()
    assert {r.claim_id for r in built} == set(lines)
    assert all(r.lines >= lines[r.claim_id] for r in built)


def test_surgeries_tell_their_reason(spark, odd):
    surgeries = jobs.stage_surgical_history_file(spark, odd)
    built = feeds.surgical_history_resources(surgeries)
    reasons = {r[0] for r in built.select(F.get_json_object("resource_json", "$.reasonCode[0].text")).distinct().collect()}
    assert reasons - {None} == {r.reason for r in surgeries.filter("patient_id IS NOT NULL AND trim(reason) <> ''").select("reason").distinct().collect()} != set()


def test_message_bundles_hold_allergies_coverages_and_contacts(spark):
    lines = [  # made up for the test
        "MSH|^~\\&|APP|CLINIC|||202401020304||ADT^A01|1|P|2.5",
        "PID|1||55^^^AUTH||LOW^Ann||19800102|F",
        "AL1|1|DA|^Latex|SV|hives",
        "AL1|2|DA|^Latex|SV|hives",
        "IN1|1|PL1|PAY1|North Plan",
        "IN1|2|PL2|PAY1|North Plan Ltd",
        "NK1|1|LOW^Bo|FTH",
        "PV1|1|I",
    ]
    bodies = {"whole": lines, "nobody": [line.replace("55^^^AUTH", "") for line in lines]}
    messages = spark.createDataFrame([(k, "t", "hl7", "\r".join(v), k) for k, v in bodies.items()], "file_id string, tenant_id string, kind string, body string, file_name string")
    made = {}
    for r in feeds.hl7_admission_resources(messages).collect():
        made.setdefault(r.resource_type, []).append(json.loads(r.resource_json))
    patient = {"reference": f"Patient/{made['Patient'][0]['id']}"}
    (allergy,), (payer,), (contact,) = made["AllergyIntolerance"], made["Organization"], made["RelatedPerson"]
    assert (allergy["criticality"], allergy["category"], allergy["code"]["text"], allergy["patient"]) == ("high", ["medication"], "Latex", patient)
    assert sorted(c["class"][0]["value"] for c in made["Coverage"]) == ["PL1", "PL2"]
    assert all(c["payor"] == [{"reference": f"Organization/{payer['id']}"}] and c["beneficiary"] == patient for c in made["Coverage"])
    assert (contact["name"][0]["text"], contact["relationship"][0]["coding"][0]["code"], contact["patient"]) == ("Bo LOW", "FTH", patient)


def test_x12_bundles_hold_the_parties_of_each_claim(spark, odd):
    made = {}
    for r in jobs.x12_claims_to_resources(spark, odd).collect():
        made.setdefault(r.bundle_id, {})[f"{r.resource_type}/{r.resource_id}"] = json.loads(r.resource_json)
    told = []
    for bundle in made.values():
        (claim,) = [x for x in bundle.values() if x["resourceType"] == "Claim"]
        patient, payer, billing = [bundle[claim[k]["reference"]] if k in claim else {} for k in ["patient", "insurer", "provider"]]
        told.append((
            claim["identifier"][0]["value"], *[x["identifier"][0]["value"] if x else None for x in (patient, payer, billing)],
            patient.get("name", [{}])[0].get("family"), patient.get("birthDate"), payer.get("name"), billing.get("name"),
        ))
        if patient and payer:
            assert bundle[claim["insurance"][0]["coverage"]["reference"]]["beneficiary"] == claim["patient"]
    expected = [
        (r.claim_id, r.subscriber_id, r.payer_id, r.billing_npi, r.subscriber_last_name, r.birth_date and str(r.birth_date), r.payer_name, r.billing_name)
        for r in jobs.x12_claim_parties(spark, odd).collect()
    ]
    assert sorted(told, key=repr) == sorted(expected, key=repr) != []


def test_ids_of_loaded_claims_are_not_broadcast(spark, sf):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = jobs.claims_to_analytical_end_to_end(spark, sf)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_resources_are_sorted_only_after_they_are_dealt_out(spark):
    row = ("t", "b", "Patient", "p", '{"id":"p"}')
    rows = spark.createDataFrame([row, row, ("t", "b", "Patient", "p", '{"id":"p","x":1}'), ("t", None, "Patient", "p", None)], "tenant_id string, bundle_id string, resource_type string, resource_id string, resource_json string")
    once = feeds.distinct_resources(rows)
    below = once._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Sort" not in below and "Aggregate" not in below
    assert sorted(map(tuple, once.collect()), key=repr) == [("t", "b", "Patient", "p", '{"id":"p","x":1}'), ("t", None, "Patient", "p", None)]


def test_member_ids_are_not_broadcast(spark, sf):
    plan = jobs.quality_program_feeds_to_resources(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
