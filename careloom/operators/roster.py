"""Member roster operators: payer and physician dimensions, standard codes and
attribution of members to providers from usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.codes import deceased_flag, gender_code, marital_status_code, race_code
from careloom.functions.keys import stable_id
from careloom.functions.text import clean


def roster_payers(roster: DataFrame) -> DataFrame:
    """Distinct payers per tenant with their most frequent name and member count.

    Names are counted per payer first (map-side combined), then the most
    frequent one is picked by ``min_by``; the smallest name wins a tie.
    """
    base = roster.select(
        "tenant_id",
        clean("insurance_company_id").alias("insurance_company_id"),
        clean("insurance_company_name").alias("name"),
        "member_id",
    ).filter(F.col("insurance_company_id").isNotNull())
    keys = ["tenant_id", "insurance_company_id"]
    names = (
        base.filter(F.col("name").isNotNull())
        .groupBy(*keys, "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.min_by("name", F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("payer_name"))
    )
    members = base.groupBy(*keys).agg(F.countDistinct("member_id").alias("member_count"))
    out = members.join(names, keys, "left")
    return out.select(
        *keys,
        "payer_name",
        F.col("member_count").cast("bigint").alias("member_count"),
        stable_id(F.lit("payer"), "tenant_id", "insurance_company_id").alias("payer_key"),
    )


def roster_physicians(roster: DataFrame) -> DataFrame:
    """One practitioner per (tenant, NPI): the earliest loaded row, then the smallest row id."""
    base = roster.withColumn("physician_npi", clean("physician_npi")).filter(F.col("physician_npi").isNotNull())
    chosen = F.struct(
        F.col("physician_first_name").alias("first_name"),
        F.col("physician_last_name").alias("last_name"),
        F.col("provider_org_tin").alias("org_tin"),
    )
    order = F.struct(F.col("created_ts").isNull(), F.col("created_ts"), F.col("row_id"))
    agg = base.groupBy("tenant_id", "physician_npi").agg(
        F.min_by(chosen, order).alias("c"),
        F.countDistinct("member_id").alias("member_count"),
    )
    return agg.select(
        "tenant_id",
        "physician_npi",
        "c.first_name",
        "c.last_name",
        "c.org_tin",
        F.col("member_count").cast("bigint").alias("member_count"),
    )


def standardize_demographics(roster: DataFrame) -> DataFrame:
    """Standard gender, race, deceased flag and marital status codes per roster row."""
    return roster.select(
        "row_id",
        gender_code("member_gender").alias("gender"),
        race_code("member_race_code").alias("race_code"),
        deceased_flag("member_deceased_flag").alias("deceased"),
        marital_status_code("member_marital_status").alias("marital_status"),
    )


def attribute_members(usage: DataFrame) -> DataFrame:
    """Attribute each member to the provider with the highest total service count.

    Totals are summed per (member, provider, report) and per (member,
    provider) with partial aggregation; the winner per member is then a
    ``min_by`` over a (-total, TIN, NPI nulls last) key, so no member's rows
    are ever gathered into one task.
    """
    base = usage.select(
        "tenant_id",
        "member_mbi",
        clean("provider_tin").alias("provider_tin"),
        clean("provider_npi").alias("provider_npi"),
        "report_type",
        F.col("service_count").cast("bigint").alias("service_count"),
    ).filter(F.col("provider_tin").isNotNull())
    pair = ["tenant_id", "member_mbi", "provider_tin", "provider_npi"]
    per_report = base.groupBy(*pair, "report_type").agg(F.sum("service_count").alias("s"))
    per_pair = per_report.groupBy(*pair).agg(
        F.sum("s").alias("service_total"),
        F.min_by("report_type", F.struct((-F.col("s")).alias("neg"), F.col("report_type"))).alias("selected_by_report"),
    )
    winner = F.struct("provider_tin", "provider_npi", "service_total", "selected_by_report")
    order = F.struct(
        (-F.col("service_total")).alias("neg"),
        F.col("provider_tin"),
        F.col("provider_npi").isNull().alias("npi_null"),
        F.col("provider_npi"),
    )
    best = per_pair.groupBy("tenant_id", "member_mbi").agg(F.min_by(winner, order).alias("w"))
    return best.select(
        "tenant_id",
        "member_mbi",
        "w.provider_tin",
        "w.provider_npi",
        F.col("w.service_total").cast("bigint").alias("service_total"),
        "w.selected_by_report",
    )
