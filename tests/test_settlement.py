"""What becomes of incoming entries, on a small made-up bundle and on stored ones."""

from __future__ import annotations

import json
import os
from datetime import datetime

from careloom import jobs
from careloom.plans import bundles as plans

NAMED = {"identifier": [{"system": "s", "value": "v1"}], "name": "Clinic"}


def ref(n):
    return {"reference": f"urn:uuid:{n}"}


def test_entries_wait_for_what_they_depend_on(spark):
    entries = [
        {"resourceType": "Organization", "id": "urn:uuid:1"},  # rejected: no identifier, no name
        {"resourceType": "Location", "id": "urn:uuid:2", "managingOrganization": ref(1)},
        {"resourceType": "Encounter", "id": "urn:uuid:3", "subject": ref(2), "provider": ref(8)},
        {"resourceType": "Condition", "id": "urn:uuid:4", "subject": ref(3), "code": {"text": "x"}},
        {"resourceType": "Location", "id": "urn:uuid:5", "managingOrganization": ref(6)},  # a circle
        {"resourceType": "Location", "id": "urn:uuid:6", "managingOrganization": ref(5)},
        {"resourceType": "Organization", "id": "urn:uuid:7", **NAMED},  # stored already
        {"resourceType": "Condition", "id": "urn:uuid:8", "subject": {"identifier": {"value": "z"}}, "code": {"text": ""}},  # rejected
        {"resourceType": "Location", "id": "urn:uuid:9", "managingOrganization": ref(7), "provider": ref("missing")},
        {"resourceType": "Practitioner", "identifier": [{"system": "s", "value": " "}]},
    ]
    incoming = spark.createDataFrame([("b", "t", json.dumps({"resourceType": "Bundle", "entry": entries}))], "bundle_id string, tenant_id string, body string")
    stored = [(i, "Organization", t, 1, datetime(2024, 1, 1), json.dumps({"resourceType": "Organization", "id": i, **NAMED})) for i, t in (("o2", "t"), ("o1", "t"), ("o0", "other"))]
    resources = spark.createDataFrame(stored, "resource_id string, resource_type string, tenant_id string, version_id long, last_updated timestamp, body string")
    loaded = plans.load_bundles(incoming, resources)
    found = {r.position: (r.outcome, r.stored_id, r.causes) for r in plans.settled(loaded).collect()}
    assert found == {
        1: ("rejected", None, []), 2: ("held", None, [1]), 3: ("held", None, [1, 8]), 4: ("held", None, [1, 8]), 5: ("loaded", None, []), 6: ("loaded", None, []),
        7: ("matched", "o1", []), 8: ("rejected", None, []), 9: ("loaded", None, []), 10: ("loaded", None, []),
    }


def test_no_stored_row_refers_to_a_rejected_one(spark, odd):
    settled = jobs.settle_bundle_entries(spark, odd)
    run = os.path.dirname(settled.inputFiles()[0].removeprefix("file://")).removesuffix("/entries")
    store, quarantine = (spark.read.parquet(f"{run}/{name}") for name in ("store", "quarantine"))
    outcomes = {r.outcome: r["count"] for r in settled.groupBy("outcome").count().collect()}
    assert quarantine.count() == outcomes["rejected"] + outcomes["held"] > 0 < store.count() <= outcomes["loaded"]
    named = {i for row in store.select("body").collect() for i in json.dumps(json.loads(row.body)).split('"') if "/" in i}
    assert not {f"{r.resource_type}/{r.resource_id}" for r in quarantine.collect()} & named - {f"{r.resource_type}/{r.resource_id}" for r in store.collect()}
