"""Shared-savings records and EHR notes from small made-up files."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from careloom.operators import staged_claims
from careloom.sources.tables import read_table


def staged(spark, sf, table, rows):
    """Made-up rows in the columns of a staged table; the rest is NULL."""
    schema = read_table(spark, sf, table).schema
    filled = [tuple({"tenant_id": "t", "row_id": f"{n:03}", "file_batch_id": "b", **row}.get(c) for c in schema.names) for n, row in enumerate(rows)]
    for field in schema:
        field.nullable = True
    return spark.createDataFrame(filled, schema)


def test_institutional_claims(spark, sf):
    line = {"feed": "cclf2", "cur_clm_uniq_id": "1", "clm_line_num": "2", "clm_rev_apc_hipps_cd": "0450", "hcpcs_1_mdfr_cd": "GT", "hcpcs_2_mdfr_cd": "GT ", "clm_line_srvc_unit_qty": "1.5"}
    code = {"feed": "cclf4", "cur_clm_uniq_id": "1"}
    rows = staged(spark, sf, "cclf_stage", [
        {"feed": "cclf1", "cur_clm_uniq_id": "1", "bene_mbi_id": "old"},
        {"feed": "cclf1", "cur_clm_uniq_id": " 1", "bene_mbi_id": "m ", "clm_from_dt": "2024-01-02", "clm_mdcr_instnl_tot_chrg_amt": "10", "prncpl_dgns_cd": "B", "admtg_dgns_cd": "Z",
         "atndg_prvdr_npi_num": "7", "dgns_drg_cd": "470", "clm_nch_prmry_pyr_cd": " "},
        code | {"clm_val_sqnc_num": "10", "clm_dgns_cd": "A"}, code | {"clm_val_sqnc_num": "9", "clm_dgns_cd": "B"}, code | {"clm_val_sqnc_num": "x", "clm_dgns_cd": "C"}, code | {"clm_val_sqnc_num": "1"},
        line, line, line | {"clm_line_num": "1", "clm_line_prod_rev_ctr_cd": "0100"},
        {"feed": "cclf3", "cur_clm_uniq_id": "1", "clm_val_sqnc_num": "1", "clm_prcdr_cd": "P"}, {"feed": "cclf3", "cur_clm_uniq_id": "1"},
        {"feed": "cclf4", "cur_clm_uniq_id": "no header", "clm_dgns_cd": "A"},
    ])
    (found,) = staged_claims.institutional_claims(rows).collect()
    assert tuple(found)[:7] == ("t", "1", "m", date(2024, 1, 2), None, Decimal("10.00"), ["B", "A", "C", "Z"])
    assert [tuple(p) for p in found.procedures] == [(1, "P", None)]
    assert [tuple(x) for x in found.lines] == [(1, None, None, "0100", None, ["GT"], Decimal("1.50")), (2, None, None, "0450", None, ["GT"], Decimal("1.50"))]
    assert ([tuple(x) for x in found.care_team], [tuple(x) for x in found.supporting_info]) == ([("attending", "7")], [("dgns_drg_cd", "470")])


def test_beneficiaries(spark, sf):
    rows = staged(spark, sf, "cclf_stage", [
        {"feed": "cclf8", "bene_mbi_id": "M1", "bene_dob": "1950-01-01"},
        {"feed": "cclf8", "bene_mbi_id": "M1 ", "bene_dob": "bad", "bene_sex_cd": "2", "bene_race_cd": "9", "bene_dual_stus_cd": "NA", "bene_mdcr_stus_cd": " 10 "},
        {"feed": "cclf8", "bene_mbi_id": " "},
    ])
    crosswalk = spark.createDataFrame([("t", "M1", "P2"), ("t", "M1", "P1"), ("t", "M1", "P1"), ("t", "M1", None), ("u", "M1", "P0")], "tenant string, crnt_num string, prvs_num string")
    assert [tuple(r) for r in staged_claims.beneficiaries(rows, crosswalk).collect()] == [("t", "M1", ["P1", "P2"], None, "female", None, None, None, "10", None, None, None)]


def test_notes(spark, sf):
    note = {"feed": "note", "apuid": "a", "patient_id": "p", "encounter_id": "e", "note_type": "n", "category_id": "c", "item_id": "i2", "item_name": "Pain", "question_id": "1", "question": "Où?", "answers": " là "}
    rows = staged(spark, sf, "ehr_stage", [
        note, note, note | {"item_id": "i1 ", "answers": " "}, note | {"question_id": None, "answers": None, "item_name": "Ache"}, note | {"item_id": " "}, note | {"encounter_id": None},
    ])
    (found,) = staged_claims.note_questionnaires(rows).collect()
    assert [(i.item_id, i.item_name, [tuple(q) for q in i.questions]) for i in found["items"]] == [
        ("i1", "Pain", [("1", "Où?", None, " ")]), ("i2", "Ache", [(None, "Où?", None, None), ("1", "Où?", None, " là ")]),
    ]
    assert found.answered == 1
