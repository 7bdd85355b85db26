"""People and organizations of messages, on small made-up files."""

from __future__ import annotations

import json
from datetime import date, datetime

from careloom.operators import message_parties
from careloom.operators.messages import hl7_segments, x12_segments
from careloom.plans import feeds


def files(spark, kind, *bodies):
    rows = [(f"f{n}", "t2" if n == 9 else "t1", kind, datetime(2024, 1, 1 + n), body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id string, tenant_id string, kind string, received_ts timestamp, body string")


def pid(mrn, name, born="", gender=""):
    return f"PID|1||{mrn}||{name}||{born}|{gender}|||1 St^^Town^NY^ 12345 "


def head(sent):
    return f"MSH|^~\\&|A|B|C|D|{sent}||ADT^A01|1|P|2.5"


def test_patients_of_different_authorities_stay_apart(spark):
    messages = files(
        spark, "hl7",
        "\r".join([head("202401020000"), pid("1^^^NORTH~9^^^SSA", "New^Ann^", "19800230", "F"), head("202401010000"), pid("1^^^NORTH", "Old^Ann", "19800229", "M")]),
        "\n".join([head("bad"), pid("1^^^SOUTH", "South^Bo", "19900101"), head("202401010000"), pid(" ^^^SOUTH", "None"), head("202401010000")]),
        "\r\n".join([head(""), pid("1", "First"), head(""), pid("1^^^ ", "Second^ ")]),
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in message_parties.hl7_patients(hl7_segments(messages), messages).collect()}
    assert found == {
        ("t1", "NORTH", "1"): ("New", "Ann", None, "female", "12345", 2),
        ("t1", "SOUTH", "1"): ("South", "Bo", date(1990, 1, 1), "unknown", "12345", 1),
        ("t1", None, "1"): ("Second", None, None, "unknown", "12345", 2),
    }


def test_side_segments(spark):
    body = "\r".join([
        head("202401020000"), pid("7^^^N", "A^B"), "AL1|1|da|70618^Penicillin|SV|hives", "AL1|2|XX|^Dust||", "AL1|3||^Nuts|mo", "IN1|1|PL2|PAY1^x|Mutual ", "NK1|1|Doe^Jane|SPO^Spouse",
        head("202401020000"), "NK1|1|Doe^|", "AL1",
    ])
    found = [tuple(r)[2:] for r in message_parties.hl7_allergies_coverages_contacts(hl7_segments(files(spark, "hl7", body))).orderBy("segment_index").collect()]
    assert found == [
        ("AllergyIntolerance", "7", "70618", "Penicillin", "medication", "high", "hives"),
        ("AllergyIntolerance", "7", None, "Dust", "biologic", "unable-to-assess", None),
        ("AllergyIntolerance", "7", None, "Nuts", None, "low", None),
        ("Coverage", "7", "PAY1", "Mutual", "PL2", None, None),
        ("RelatedPerson", "7", "SPO", "Jane Doe", None, None, None),
        ("RelatedPerson", None, None, "Doe", None, None, None),
        ("AllergyIntolerance", None, None, None, None, "unable-to-assess", None),
    ]


def test_parties_start_afresh_with_each_transaction(spark):
    body = "~\n".join([
        "ISA*00**00**ZZ*A*ZZ*B*240101*0000*^*00501*1*0*P*:", "ST*837*1", "NM1*85*2*Clinic*****XX*111", "NM1*IL*1*Doe*Ann****MI*M1", "DMG*D8*19800101*F", "NM1*PR*2*Mutual*****PI*P1",
        "CLM*c1*10", "NM1*IL*1*Roe*Bob****MI*M2", "CLM*c2*10", "DMG*D8*19900101*M", "CLM*c1*99", "SE*1*1",
        "ST*837*2", "CLM*c3*10", "NM1*IL*1*Poe* ****MI*M3", "DMG*D8*20230230*U", "DMG*D8*20000101*F", "CLM*c4*10", "",
    ])
    found = {r.claim_id: tuple(r)[2:] for r in message_parties.x12_claim_parties(x12_segments(files(spark, "x12", body))).collect()}
    assert found == {
        "c1": ("M1", "Doe", "Ann", date(1980, 1, 1), "female", "P1", "Mutual", "111", "Clinic"),
        "c2": ("M2", "Roe", "Bob", None, "unknown", "P1", "Mutual", "111", "Clinic"),
        "c3": (None, None, None, None, "unknown", None, None, None, None),
        "c4": ("M3", "Poe", None, None, "unknown", None, None, None, None),
    }


def test_admissions_keep_patients_of_different_authorities_apart(spark):
    visit = "PV1|1|I|||||1^A"
    body = "\r".join([head("202401020000"), pid("1^^^NORTH", "A^B"), visit, head("202401020000"), pid("1^^^SOUTH", "C^D"), visit])
    built = feeds.hl7_admission_resources(files(spark, "hl7", body)).collect()
    patients = {r.resource_id for r in built if r.resource_type == "Patient"}
    encounters = [json.loads(r.resource_json) for r in built if r.resource_type == "Encounter"]
    assert len(patients) == 2 == len({e["subject"]["reference"] for e in encounters})
    assert not any("period" in e for e in encounters)
