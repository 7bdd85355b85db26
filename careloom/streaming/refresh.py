"""Keep all analytical tables current from the stream of change events.

Each batch looks up the stored resources that its create and update events name,
flattens them with the builders of the batch jobs, and replaces just their rows.
Deletes are ignored.  Payer affiliations are chosen anew for the practices that a
changed affiliation names or used to name; measure rows follow the calculation events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careloom.functions import fhir as fx
from careloom.operators.events import changed_resources
from careloom.plans import analytical
from careloom.streaming.keyed_tables import KeyedTables

# Resources that are refreshed only by events of such an owner.
OWNERS = {
    "Encounter": "Patient",
    "Observation": "Patient",
    "Condition": "Patient",
    "Procedure": "Patient",
    "AllergyIntolerance": "Patient",
    "Immunization": "Patient",
    "MedicationRequest": "Patient",
    "Location": "Organization",
    "PractitionerRole": "Practitioner",
}
AFFILIATIONS, MEASURES = "payer_practice", "measure"
MEASURE_KEY = ["patient_id", "practice_id", "measure_id"]


def analytical_store(spark: SparkSession, root: str, events: DataFrame, resources: DataFrame, **options) -> KeyedTables:
    """The analytical tables below ``root``, each keyed by the resource (or practice, or measured patient) that its rows come from."""
    schemas = {t.name: t.build(resources).schema for t in analytical.ANALYTICAL_TABLES.values()}
    keys = {t.name: t.parent for t in analytical.ANALYTICAL_TABLES.values()}
    schemas[AFFILIATIONS], keys[AFFILIATIONS] = analytical.flatten_payer_practice(resources).schema, "practice_id"
    schemas[MEASURES], keys[MEASURES] = _measures(events, resources).schema, "measure_key"
    return KeyedTables(spark, root, schemas, keys, **options)


def resources_to_refresh(events: DataFrame, resources: DataFrame) -> DataFrame:
    """Stored resources that create or update events name, with the owner that their type needs."""
    owner = F.coalesce(*[F.when(F.col("resource_type") == kind, F.lit(of)) for kind, of in OWNERS.items()])
    named = changed_resources(events).filter(owner.isNull() | (F.col("owner_type") == owner)).select("resource_type", "resource_id").distinct()
    return resources.join(named, ["resource_type", "resource_id"], "left_semi")


def _measures(events: DataFrame, resources: DataFrame) -> DataFrame:
    return analytical.flatten_measure(events, resources).withColumn("measure_key", F.to_json(F.array(*MEASURE_KEY)))


def _affiliations(changed: DataFrame, resources: DataFrame, store: KeyedTables) -> tuple[DataFrame, DataFrame]:
    """Practices with a changed affiliation, now or before, and the affiliation chosen for each."""
    practice = fx.ref_id(fx.parse("body", analytical.AFFILIATION_SCHEMA)["participatingOrganization"])
    of_type = F.col("resource_type") == "OrganizationAffiliation"
    changed = changed.filter(of_type)
    before = store.current(AFFILIATIONS).join(changed.select(F.col("resource_id").alias("affiliation_id")), "affiliation_id", "left_semi")
    practices = changed.select(practice.alias("practice_id")).union(before.select("practice_id")).distinct()
    stored = resources.filter(of_type).withColumn("practice_id", practice).join(practices, "practice_id", "left_semi")
    return practices, analytical.flatten_payer_practice(stored)


def refresh_all(resources: DataFrame, store: KeyedTables):
    """``foreachBatch`` function that brings every analytical table up to date."""

    def run(batch: DataFrame, number: int) -> None:
        changed = resources_to_refresh(batch, resources).persist()
        types = {r["resource_type"] for r in changed.select("resource_type").distinct().collect()}
        changes = {}
        for table in analytical.ANALYTICAL_TABLES.values():
            if table.resource_type in types:
                changes[table.name] = changed.filter(F.col("resource_type") == table.resource_type).select("resource_id"), table.build(changed)
        if "OrganizationAffiliation" in types:
            changes[AFFILIATIONS] = _affiliations(changed, resources, store)
        measured = _measures(batch, resources)
        changes[MEASURES] = measured.select("measure_key"), measured
        store.commit(number, changes)
        changed.unpersist()

    return run


def start_refresh_all(events: DataFrame, resources: DataFrame, store: KeyedTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``store`` current; it goes on from ``checkpoint`` after a restart."""
    writer = events.writeStream.foreachBatch(refresh_all(resources, store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def refreshed_rows(store: KeyedTables) -> DataFrame:
    """(table_name, resource_id, row_count) of every resource with rows in a table of its own."""
    counts = [
        store.current(t.name).groupBy(F.col(t.parent).alias("resource_id")).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t.name).alias("table_name"), "resource_id", "row_count")
        for t in analytical.ANALYTICAL_TABLES.values()
    ]
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    return found
