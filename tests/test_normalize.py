"""Normalised rows of resources, against rows written by hand."""

from __future__ import annotations

import datetime as dt

from careloom import jobs
from careloom.operators.normalize import normalize_resources


def test_normalized_rows(spark):
    # Made-up resources for the test.
    rows = [
        ("t", "p", "Patient", '{"gender":"female","birthDate":"1980-02-03","name":[{"family":"DOE ","given":["jo","x"]}]}'),
        ("t", "c", "Condition", "{}"),
        ("t", "o", "Organization", "{}"),
        ("t", "a", "AllergyIntolerance", '{"type":"intolerance"}'),
        ("t", "n", "Patient", None),
    ]
    df = spark.createDataFrame(rows, "tenant_id string, resource_id string, resource_type string, body string")
    got = {r.resource_id: r for r in normalize_resources(df).collect()}
    assert (got["p"].birth_date, got["p"].family_name, got["p"].given_name) == (dt.date(1980, 2, 3), "Doe", "Jo")
    assert got["c"].clinical_status == "active" and got["o"].organization_type == "other"
    assert got["n"].family_name is None and got["n"].gender is None


def test_every_stored_resource_has_a_row(spark, odd):
    stored = spark.read.parquet(f"{odd}/fhir_resource.parquet")
    assert jobs.normalize_resources(spark, odd).count() == stored.count()


def test_ehr_resources_are_distinct(spark, odd):
    built = jobs.ehr_feeds_to_resources(spark, odd)
    assert built.count() == built.select("bundle_id", "resource_type", "resource_id").distinct().count() > 0
