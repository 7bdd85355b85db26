"""Merge stored patients that are one person, and move their resources to the survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions import fhir as fx
from careloom.functions.dates import parse_iso_date
from careloom.functions.text import clean
from careloom.operators.identity import connected_components, stored_patient_keys
from careloom.plans.bundles import owner_patient


def persons(resources: DataFrame) -> DataFrame:
    """(resource_id, patient_id): the surviving record of every stored patient.

    Patients that share an identifier, directly or through others, are one person; the
    smallest id survives.
    """
    keys = stored_patient_keys(resources).select("resource_id", "key")
    groups = connected_components(keys, "resource_id", "key").withColumnRenamed("node", "resource_id")
    patients = resources.filter(F.col("resource_type") == "Patient").select("resource_id")
    return patients.join(groups, "resource_id", "left").select("resource_id", F.coalesce("component", "resource_id").alias("patient_id"))


def merged_patients(resources: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per person: all identifiers, the latest known birth date and gender, and how many resources belong to it."""
    details = fx.parse("body", fx.resource_schema(birthDate="string", gender="string"))
    records = resources.filter(F.col("resource_type") == "Patient").select("resource_id", "tenant_id", "last_updated", details.alias("r")).join(survivors, "resource_id")
    identifiers = stored_patient_keys(resources).select("resource_id", F.struct("key.type_code", "key.system", "key.value").alias("identifier"))
    known = identifiers.join(survivors, "resource_id").groupBy("patient_id").agg(F.sort_array(F.collect_set("identifier")).alias("identifiers"))
    owned = resources.filter(F.col("resource_type") != "Patient").select(owner_patient("body").alias("resource_id")).join(survivors, "resource_id")
    counts = owned.groupBy("patient_id").agg(F.count(F.lit(1)).alias("resource_count"))

    def latest(value: F.Column) -> F.Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct("last_updated", "resource_id")))

    people = records.groupBy("patient_id").agg(
        F.min("tenant_id").alias("tenant_id"),
        F.sort_array(F.collect_set(F.when(F.col("resource_id") != F.col("patient_id"), F.col("resource_id")))).alias("merged_ids"),
        latest(parse_iso_date("r.birthDate")).alias("birth_date"), latest(clean("r.gender")).alias("gender"),
    )
    none = F.array().cast(known.schema["identifiers"].dataType)
    return people.join(known, "patient_id", "left").join(counts, "patient_id", "left").select(
        "patient_id", "tenant_id", "merged_ids", F.coalesce("identifiers", none).alias("identifiers"), "birth_date", "gender", F.coalesce("resource_count", F.lit(0)).alias("resource_count")
    )


def merged_store(resources: DataFrame, survivors: DataFrame) -> DataFrame:
    """The stored resources without merged patients; what belonged to those names the survivor."""
    merged = survivors.filter(F.col("resource_id") != F.col("patient_id")).select(F.col("resource_id").alias("owner"), F.col("patient_id").alias("survivor"))
    kept = resources.join(merged.select(F.col("owner").alias("resource_id")), "resource_id", "left_anti")
    owned = kept.withColumn("owner", F.when(F.col("resource_type") != "Patient", owner_patient("body"))).join(merged, "owner", "left")
    body = F.col("body")
    for before in ("/", '"'):  # written as Type/id, or as an id of its own
        old, new = (F.concat(F.lit(before), F.col(c), F.lit('"')) for c in ("owner", "survivor"))
        body = F.replace(body, old, new)
    return owned.withColumn("body", F.when(F.col("survivor").isNotNull(), body).otherwise(F.col("body"))).select(resources.columns)
