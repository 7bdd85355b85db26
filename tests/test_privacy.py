"""Encryption round trip, key handling and masking rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from careloom import jobs
from careloom.operators import privacy
from careloom.sources.tables import read_table


def test_decrypt_inverts_encrypt(spark, odd):
    claims = read_table(spark, odd, "medical_claim_stage").select("row_id", "tenant_id", *privacy.MEMBER_COLUMNS)
    keys = privacy.generate_tenant_keys(claims)
    assert keys.count() == claims.select("tenant_id").distinct().count()
    enc = privacy.encrypt_columns(claims, keys)
    back = privacy.decrypt_columns(enc, keys)
    diff = back.exceptAll(claims).count() + claims.exceptAll(back).count()
    assert diff == 0
    # NULL stays NULL and the cipher text hides the value.
    row = enc.join(claims.select("row_id", F.col("member_id").alias("plain")), "row_id").filter(F.col("plain").isNotNull()).first()
    assert row.member_id != row.plain and all(ch in "0123456789ABCDEF" for ch in row.member_id)
    nulls = claims.filter(F.col("member_ssn").isNull()).count()
    assert enc.filter(F.col("member_ssn").isNull()).count() == nulls


def test_job_encrypts_under_the_given_keys(spark, odd):
    claims = read_table(spark, odd, "medical_claim_stage").select("row_id", "tenant_id", *privacy.MEMBER_COLUMNS)
    tenants = [r.tenant_id for r in claims.select("tenant_id").distinct().collect() if r.tenant_id]
    keys = privacy.new_tenant_keys(spark, tenants)
    back = privacy.decrypt_columns(jobs.encrypt_member_columns(spark, odd, keys), keys)
    known = claims.filter("tenant_id IS NOT NULL")
    assert known.exceptAll(back).count() == 0


def test_wrong_tenant_key_does_not_decrypt(spark):
    # Made-up member values for the test.
    cols = ", ".join(f"{c} string" for c in ["row_id", "tenant_id", *privacy.MEMBER_COLUMNS])
    df = spark.createDataFrame([("r1", "t1", "M1", None, "123", "Doe", "Jo")], cols)
    k1 = privacy.new_tenant_keys(spark, ["t1"])
    k2 = privacy.new_tenant_keys(spark, ["t1"])
    enc = privacy.encrypt_columns(df, k1)
    assert privacy.decrypt_columns(enc, k2).first().member_id is None
    assert privacy.decrypt_columns(enc, k1).first().member_id == "M1"


def test_keys_stay_out_of_plans(spark):
    df = spark.createDataFrame([("r1", "t1", "M1", "X", "1", "A", "B")], ["row_id", "tenant_id", *privacy.MEMBER_COLUMNS])
    key = b"k" * 32
    enc = privacy.encrypt_columns(df, privacy.tenant_keys(spark, {"t1": key}))
    plan = enc._jdf.queryExecution().toString()
    assert "kkkkkkkk" not in plan


def test_masking_map_is_complete_and_positions_fixed(spark):
    m = privacy.default_char_map()
    assert m["X"] == "K" and m["Z"] == "M" and m["0"] == "7" and m["9"] == "6"
    df = spark.createDataFrame([("r1", "123456789XYZ", "ABCDEFGHIJ"), ("r2", None, "A1")], ["row_id", "provider_org_tin", "insurance_group_plan_id"])
    out = {r.row_id: r for r in privacy.mask_identifiers(df).collect()}
    assert out["r1"].provider_org_tin == "823156489"
    assert out["r1"].insurance_group_plan_id == "AOPDRSGUV"
    assert out["r2"].provider_org_tin is None and out["r2"].insurance_group_plan_id == "A8"
