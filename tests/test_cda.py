"""C-CDA resources: element names, values, repeats and documents with parts missing."""

import json

from careloom.operators.cda import cda_to_resources

PROBLEMS, DRUGS, VITALS = "2.16.840.1.113883.10.20.22.2.5.1", "2.16.840.1.113883.10.20.22.2.1.1", "2.16.840.1.113883.10.20.22.2.4.1"
SCHEMA = "file_id string, tenant_id string, kind string, body string"


def _entry(code, day, value="", text=""):
    named = f'<originalText><reference value="#{text}"/></originalText>' if text else ""
    return f'<entry><observation><code {code}>{named}</code><effectiveTime value="{day}"/>{value}</observation></entry>'


def _document(*sections, mrn="77", npi="1234567893"):
    """A document made up for the test."""
    parts = "".join(
        f'<component><section><templateId root="{template}"/><text><content ID="a">first</content><content ID="b">second</content></text>'
        f'{"".join(entries)}</section></component>'
        for template, entries in sections
    )
    return (
        '<ClinicalDocument xmlns="urn:hl7-org:v3" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">'
        f'<recordTarget><patientRole><id extension="{mrn}" root="1.2.3"/><patient><name><given>Ann</given><family>Low</family></name>'
        '<administrativeGenderCode code="F"/><birthTime value="19800102"/></patient></patientRole></recordTarget>'
        f'<author><assignedAuthor><id extension="{npi}" root="4"/><assignedPerson><name><given>Bo</given><family>Hill</family></name></assignedPerson></assignedAuthor></author>'
        "<custodian><assignedCustodian><representedCustodianOrganization><name>North Clinic</name></representedCustodianOrganization></assignedCustodian></custodian>"
        f"<component><structuredBody>{parts}</structuredBody></component></ClinicalDocument>"
    )


def _resources(spark, *bodies):
    rows = [(f"f{i}", "t", "ccda", body) for i, body in enumerate(bodies)]
    made = [(r.file_id, r.resource_type, r.resource_id, json.loads(r.resource_json)) for r in cda_to_resources(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert all(body["id"] == rid and body["resourceType"] == kind for _, kind, rid, body in made)
    return made


def _of(made, kind):
    return [body for _, k, _, body in made if k == kind]


def test_elements_values_and_references(spark):
    body = _document(
        (PROBLEMS, [_entry('code="I10" codeSystem="6.90"', "20240102", text="a")]),
        (DRUGS, [_entry('code="197361" codeSystem="6.88"', "20240103")]),
        (VITALS, [
            _entry('code="8480-6" codeSystem="6.1"', "20240104", '<value xsi:type="PQ" value="120" unit="mm[Hg]"/>'),
            _entry('code="72166-2" codeSystem="6.1"', "20240104", '<value xsi:type="CD" code="8517006" codeSystem="6.96" displayName="Former smoker"/>'),
            _entry('code="8302-2" codeSystem="6.1"', "20240104", '<value xsi:type="ST">tall</value>'),
        ]),
    )
    made = _resources(spark, body)
    patient, author, clinic = [_of(made, kind)[0] for kind in ["Patient", "Practitioner", "Organization"]]
    assert patient["managingOrganization"]["reference"] == f"Organization/{clinic['id']}"
    assert (patient["gender"], patient["birthDate"], patient["identifier"][0]["value"]) == ("female", "1980-01-02", "77")
    condition, drug = _of(made, "Condition")[0], _of(made, "MedicationStatement")[0]
    assert condition["code"] == {"coding": [{"system": "6.90", "code": "I10"}], "text": "first"}
    assert condition["recorder"]["reference"] == f"Practitioner/{author['id']}" and condition["onsetDateTime"] == "2024-01-02"
    assert drug["medicationCodeableConcept"]["coding"][0]["code"] == "197361" and "code" not in drug
    assert drug["subject"]["reference"] == f"Patient/{patient['id']}" and drug["effectiveDateTime"] == "2024-01-03"
    found = {o["code"]["coding"][0]["code"]: o for o in _of(made, "Observation")}
    assert found["8480-6"]["valueQuantity"] == {"value": 120.0, "unit": "mm[Hg]"} and "valueString" not in found["8480-6"]
    assert found["72166-2"]["valueCodeableConcept"] == {"coding": [{"system": "6.96", "code": "8517006"}], "text": "Former smoker"}
    assert found["8302-2"]["valueString"] == "tall"


def test_only_equal_entries_are_one_resource(spark):
    code = 'code="8480-6" codeSystem="6.1"'
    low, high = '<value value="110" unit="mm[Hg]"/>', '<value value="120" unit="mm[Hg]"/>'
    entries = [_entry(code, "20240104", low), _entry(code, "20240104", low), _entry(code, "20240104", high), _entry(code, "20240105", low), _entry(code, "20240104", low, "b")]
    made = _resources(spark, _document((VITALS, entries)), _document((VITALS, entries[:1])))
    first, second = [{rid for f, kind, rid, _ in made if f == name and kind == "Observation"} for name in ["f0", "f1"]]
    assert len([1 for f, kind, _, _ in made if f == "f0" and kind == "Observation"]) == len(first) == 4
    assert second < first  # the same entry in another document keeps its id


def test_missing_parts(spark):
    uncoded = _entry('nullFlavor="UNK"', "20240104")
    made = _resources(spark, _document((DRUGS, [uncoded]), (VITALS, []), mrn="", npi=""), _document(mrn="", npi=""), "no document")
    assert {kind for _, kind, _, _ in made} == {"Patient", "Organization"}
    patients = [rid for _, kind, rid, _ in made if kind == "Patient"]
    assert len(patients) == len(set(patients)) == 2  # people without a record number stay apart


def test_documents_are_parsed_once(spark):
    plan = cda_to_resources(spark.createDataFrame([("f", "t", "ccda", _document())], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") == 1 and "Exchange" not in plan
