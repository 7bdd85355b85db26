"""People without a key of their own get no id, so they are never merged."""

from __future__ import annotations

from careloom.operators.messages import hl7_segments, lab_panels
from careloom.plans import feeds


def test_roster_rows_without_member_id_share_no_patient(spark, odd):
    from careloom.sources.tables import read_table

    roster = read_table(spark, odd, "beneficiary_stage").limit(20)
    built = feeds.member_roster_resources(roster.withColumn("member_id", roster.member_id.substr(1, 0)))
    assert built.filter("resource_type = 'Patient'").count() == 0


def test_lab_panels_keep_tenants_and_authorities_apart(spark):
    """Made-up messages: one record number under two tenants and two authorities."""

    def body(authority):
        return f"MSH|^~\\&|LAB|X|||20240101||ORU^R01|1|P|2.3\rPID|1||M1^^^{authority}\rOBR|1|||GLU|||20240101\rOBX|1|NM|G||5|mg"

    rows = [("f1", "t1", "hl7", body("A")), ("f2", "t2", "hl7", body("A")), ("f3", "t1", "hl7", body("B")), ("f4", "t1", "hl7", body("A"))]
    messages = spark.createDataFrame(rows, "file_id string, tenant_id string, kind string, body string")
    got = lab_panels(hl7_segments(messages), messages).collect()
    assert sorted((r.tenant_id, r.assigning_authority, r.patient_mrn, len(r.results)) for r in got) == [
        ("t1", "A", "M1", 2), ("t1", "B", "M1", 1), ("t2", "A", "M1", 1)
    ]
