"""Claim versions, encounters and monthly cost on small made-up claims."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from careloom.operators import claim_versions

MEDICAL = """tenant_id claim_id previous_claim_id claim_disposition member_id line_amount_paid claim_start_date service_start_date service_end_date
admission_date discharge_date place_of_service attending_npi referring_npi row_id file_batch_id created_ts""".split()
PHARMACY = "tenant_id claim_id previous_claim_id claim_disposition member_id line_amount_paid claim_start_date dispense_date row_id file_batch_id created_ts".split()


def claims(spark, columns, rows):
    """Made-up lines; columns that a row leaves out are NULL."""
    filled = [tuple({"tenant_id": "t", "row_id": str(n), **row}.get(c) for c in columns) for n, row in enumerate(rows)]
    return spark.createDataFrame(filled, ", ".join(f"{c} string" for c in columns))


def test_versions_follow_chains_and_missing_ids(spark):
    lines = claims(spark, MEDICAL, [
        {"claim_id": "c3", "previous_claim_id": " c2 "}, {"claim_id": "c2", "previous_claim_id": "c1"}, {"claim_id": "c1", "previous_claim_id": "c1"},
        {"claim_id": "a", "previous_claim_id": "gone"}, {"claim_id": "b", "previous_claim_id": "gone", "claim_disposition": "VOID "},
        {"claim_id": "b", "previous_claim_id": " "}, {"claim_id": "x", "previous_claim_id": "y"}, {"claim_id": "y", "previous_claim_id": "x"},
        {"claim_id": "c1", "tenant_id": "other"},
    ])
    found = {(r.tenant_id, r.claim_id): (r.family_id, r.superseded, r.voided, r.is_final) for r in claim_versions.final_claim_versions(lines).collect()}
    assert found == {
        ("t", "c1"): ("c1", True, False, False), ("t", "c2"): ("c1", True, False, False), ("t", "c3"): ("c1", False, False, True),
        ("t", "a"): ("a", False, False, True), ("t", "b"): ("a", False, True, False),
        ("t", "x"): ("x", True, False, False), ("t", "y"): ("x", True, False, False), ("other", "c1"): ("c1", False, False, True),
    }


def test_monthly_cost_counts_final_claims_and_replays_once(spark):
    line = {"claim_id": "1", "member_id": " m", "line_amount_paid": "10.10", "service_start_date": "2024-02-29"}
    medical = claims(spark, MEDICAL, [
        line, line | {"file_batch_id": "R"}, line | {"place_of_service": "11"}, line | {"attending_npi": "11"},
        {"claim_id": "2", "member_id": "m", "line_amount_paid": "-0.20", "service_start_date": "junk", "claim_start_date": "20240201"},
        {"claim_id": "3", "member_id": "m", "line_amount_paid": "N/A"},
        {"claim_id": "4", "member_id": "m", "line_amount_paid": "99", "claim_disposition": "void"},
    ])
    pharmacy = claims(spark, PHARMACY, [{"claim_id": "1", "member_id": "m", "line_amount_paid": "5", "dispense_date": "2/3/2024"}])
    found = {r.month: tuple(r)[3:] for r in claim_versions.member_monthly_cost(medical, pharmacy).collect()}
    assert found == {
        date(2024, 2, 1): (Decimal("30.10"), Decimal("5.00"), Decimal("35.10"), 3),
        None: (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), 1),
    }


def test_encounters(spark):
    lines = claims(spark, MEDICAL, [
        {"claim_id": "stay", "member_id": "m2", "admission_date": "2024-03-02", "service_start_date": "2024-03-01", "service_end_date": "2024-03-09", "attending_npi": "2", "referring_npi": "1"},
        {"claim_id": "stay", "member_id": "m1", "admission_date": "bad", "discharge_date": "03/05/2024", "attending_npi": " 1 ", "place_of_service": " "},
        {"claim_id": "visit", "member_id": "m", "service_end_date": "2024-01-01", "place_of_service": "11"},
        {"claim_id": "undated", "member_id": "m"},
    ])
    found = {r.claim_id: tuple(r)[2:] for r in claim_versions.medical_claim_encounters(lines).collect()}
    assert found == {
        "stay": ("m1", date(2024, 3, 2), date(2024, 3, 5), [], ["1", "2"]),
        "visit": ("m", date(2024, 1, 1), date(2024, 1, 1), ["11"], []),
        "undated": ("m", None, None, [], []),
    }
