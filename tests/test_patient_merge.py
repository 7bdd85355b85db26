"""Merging of made-up patients that share identifiers."""

from __future__ import annotations

import json
from datetime import date, datetime

from careloom.plans import patient_merge


def test_linked_patients_become_one(spark):
    def patient(rid, day, tenant="t", values=(), **more):
        body = {"resourceType": "Patient", "id": rid, "identifier": [{"system": "s", "value": v, "type": {"coding": [{"code": "MB"}]}} for v in values], **more}
        return rid, "Patient", tenant, datetime(2024, 1, day), json.dumps(body)

    def owned(rid, subject):
        return rid, "Condition", "t", datetime(2024, 1, 1), json.dumps({"resourceType": "Condition", "id": rid, "subject": subject})

    rows = [
        patient("p1", 1, values=["1 "], birthDate="1980-01-01", gender="male"), patient("p2", 3, values=["1", "2"], birthDate="1980-02-30", gender="female"),
        patient("p3", 2, values=["2"], birthDate="1981-01-01"), patient("p4", 1, tenant="u", values=["2"]), patient("p5", 1, values=[" "]), patient("p6", 1, values=[" "]),
        owned("c1", {"reference": "Patient/p3"}), owned("c2", {"id": "p2", "type": "Patient"}), owned("c3", {"reference": "Patient/gone"}), owned("c4", {"reference": "Patient/p1"}),
    ]
    resources = spark.createDataFrame(rows, "resource_id string, resource_type string, tenant_id string, last_updated timestamp, body string")
    survivors = patient_merge.persons(resources)
    found = {r.patient_id: (r.merged_ids, [i.value for i in r.identifiers], r.birth_date, r.gender, r.resource_count) for r in patient_merge.merged_patients(resources, survivors).collect()}
    alone = ([], [], None, None, 0)
    assert found == {"p1": (["p2", "p3"], ["1", "2"], date(1981, 1, 1), "female", 3), "p4": ([], ["2"], None, None, 0), "p5": alone, "p6": alone}

    store = {r.resource_id: json.loads(r.body) for r in patient_merge.merged_store(resources, survivors).collect()}
    assert sorted(store) == ["c1", "c2", "c3", "c4", "p1", "p4", "p5", "p6"]
    assert [store[c]["subject"] for c in ("c1", "c2", "c3", "c4")] == [{"reference": "Patient/p1"}, {"id": "p1", "type": "Patient"}, {"reference": "Patient/gone"}, {"reference": "Patient/p1"}]
