"""Patient identity: exact identifier matching, new ids for unmatched identities,
and grouping of records linked through chains of shared identifiers.

An identity key is (tenant, identifier type code, system, value), trimmed.
Matching is a join on that key, never a scan per record.  Linked groups are
connected components of the bipartite record-key graph, found by iterative
min-label propagation: each round is two grouped minimums and two joins,
and lineage is cut with ``checkpoint()`` (into the session's shared
checkpoint folder) so long chains stay cheap to plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.keys import stable_id
from careloom.operators.bundles import ENTRY_KEY, identifiers_of, type_identifiers
from careloom.session import checkpoint_dir


def _trimmed_key(tenant, type_code, system, value):
    return F.struct(
        F.trim(tenant).alias("tenant"),
        F.trim(type_code).alias("type_code"),
        F.trim(system).alias("system"),
        F.trim(value).alias("value"),
    )


def stored_patient_keys(resources: DataFrame) -> DataFrame:
    """(resource_id, tenant_id, key) for every identifier of stored Patient resources."""
    patients = resources.filter(F.col("resource_type") == "Patient")
    ids = identifiers_of(patients, "body", ["resource_id", "tenant_id"])
    ids = ids.filter(F.trim("value") != "")
    return ids.select("resource_id", "tenant_id", _trimmed_key(F.col("tenant_id"), F.col("type_code"), F.col("system"), F.col("value")).alias("key"))


def incoming_patient_keys(entries: DataFrame) -> DataFrame:
    """(bundle_id, position, tenant_id, key) for every identifier of incoming Patient entries."""
    ids = type_identifiers(entries).join(entries.select(*ENTRY_KEY, "tenant_id"), ENTRY_KEY)
    ids = ids.filter(F.trim("value") != "")
    return ids.select(*ENTRY_KEY, "tenant_id", _trimmed_key(F.col("tenant_id"), F.col("type_code"), F.col("system"), F.col("value")).alias("key"))


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Component of every node in the graph where nodes sharing a key are linked.

    Returns (node, component) with component = the smallest node of the
    group.  Each round hooks every node to the smallest label among the keys
    it shares, then jumps every label to its own label (so chains shorten
    geometrically).  Labels only decrease and are node ids, so the loop ends
    exactly when a round changes nothing; there is no round limit.
    """
    spark = memberships.sparkSession
    checkpoint_dir(spark)
    edges = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        key_labels = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(key_labels, "key").groupBy("node").agg(F.min("klabel").alias("plabel"))
        hooked = labels.join(proposed, "node", "left").select(
            "node", F.col("label").alias("old"), F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label")
        )
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"), "old"
        )
        updated = jumped.withColumn("changed", F.col("label") < F.col("old")).drop("old").checkpoint()
        changed = updated.filter("changed").limit(1).count()
        labels = updated.drop("changed")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def link_patient_identities(entries: DataFrame, resources: DataFrame) -> DataFrame:
    """Stored patients and incoming patient entries grouped by chains of shared keys.

    Every key includes the tenant, so no group crosses tenants.  Records
    without any identifier form groups of one.
    """
    stored = stored_patient_keys(resources).select(F.col("resource_id").alias("record_id"), "tenant_id", "key")
    incoming = incoming_patient_keys(entries).select(
        F.concat_ws("#", "bundle_id", F.col("position").cast("string")).alias("record_id"), "tenant_id", "key"
    )
    memberships = stored.unionByName(incoming)
    comps = connected_components(memberships, "record_id", "key")
    stored_records = resources.filter(F.col("resource_type") == "Patient").select(F.col("resource_id").alias("record_id"), "tenant_id")
    incoming_records = entries.filter(F.col("resource_type") == "Patient").select(
        F.concat_ws("#", "bundle_id", F.col("position").cast("string")).alias("record_id"), "tenant_id"
    )
    records = stored_records.unionByName(incoming_records)
    joined = records.join(comps.withColumnRenamed("node", "record_id"), "record_id", "left")
    joined = joined.withColumn("identity_id", F.coalesce("component", "record_id"))
    sizes = joined.groupBy("identity_id").agg(F.count(F.lit(1)).alias("group_size"))
    return joined.join(sizes, "identity_id").select("record_id", "tenant_id", "identity_id", F.col("group_size").cast("bigint"))


def match_or_create_patients(entries: DataFrame, resources: DataFrame) -> DataFrame:
    """Stored id of each incoming patient sharing a key with a stored one, else a new id.

    The smallest matching stored id wins.  Unmatched patients linked by
    shared keys within the batch get one id, a hash of the tenant and the
    smallest key of their group.
    """
    incoming = incoming_patient_keys(entries)
    stored = stored_patient_keys(resources)
    hits = incoming.join(stored.select("key", F.col("resource_id").alias("stored_id")), "key")
    matched = hits.groupBy(*ENTRY_KEY).agg(F.min("stored_id").alias("stored_id"))
    patients = entries.filter(F.col("resource_type") == "Patient").select(*ENTRY_KEY, "tenant_id")
    with_match = patients.join(matched, ENTRY_KEY, "left")

    unmatched_keys = incoming.join(matched.select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    node = F.concat_ws("#", "bundle_id", F.lpad(F.col("position").cast("string"), 10, "0"))
    comps = connected_components(unmatched_keys.select(node.alias("node"), "key"), "node", "key")
    node_keys = unmatched_keys.select(node.alias("node"), "key").join(comps, "node")
    group_key = node_keys.groupBy("component").agg(F.min("key").alias("gkey"))
    new_ids = node_keys.select("node", "component").distinct().join(group_key, "component").select(
        "node", stable_id(F.lit("Patient"), F.col("gkey.tenant"), F.col("gkey.type_code"), F.col("gkey.system"), F.col("gkey.value")).alias("new_id")
    )
    out = with_match.withColumn("node", node).join(new_ids, "node", "left")
    fallback = stable_id(F.lit("Patient"), F.col("tenant_id"), F.col("bundle_id"), F.col("position"))
    return out.select(
        *ENTRY_KEY,
        F.col("stored_id").isNotNull().alias("matched"),
        "stored_id",
        F.when(F.col("stored_id").isNull(), F.coalesce("new_id", fallback)).alias("new_id"),
    )


# -- registry lookups for staged feeds ------------------------------------------


def resolve_claim_members(claims: DataFrame, resources: DataFrame) -> DataFrame:
    """Stored patient of each staged claim member by member identifier (type RI), unmatched kept."""
    members = claims.select("tenant_id", "member_id").distinct()
    keys = stored_patient_keys(resources).filter(F.col("key.type_code") == "RI")
    registry = keys.select(F.col("key.tenant").alias("_t"), F.col("key.value").alias("_v"), "resource_id").distinct()
    joined = members.join(
        registry, (F.trim(members["tenant_id"]) == registry["_t"]) & (F.trim(members["member_id"]) == registry["_v"]), "left"
    )
    agg = joined.groupBy("tenant_id", "member_id").agg(
        F.min("resource_id").alias("patient_resource_id"), F.countDistinct("resource_id").alias("match_count")
    )
    return agg.select("tenant_id", "member_id", "patient_resource_id", F.col("match_count").cast("bigint"))


PRACTICE_SYSTEM_PREFIX = "urn:practice:"


def resolve_scoped_patients(vitals: DataFrame, resources: DataFrame) -> DataFrame:
    """Stored patient of each EHR row by record number within its practice; unmatched dropped."""
    keys = stored_patient_keys(resources).filter(
        (F.col("key.type_code") == "MR") & F.col("key.system").startswith(PRACTICE_SYSTEM_PREFIX)
    )
    registry = keys.select(
        F.col("tenant_id").alias("_t"),
        F.substring(F.col("key.system"), len(PRACTICE_SYSTEM_PREFIX) + 1, F.length("key.system")).alias("_practice"),
        F.col("key.value").alias("_v"),
        "resource_id",
    )
    rows = vitals.select("row_id", "tenant_id", "apuid", "patient_id").distinct()
    joined = rows.join(
        registry,
        (rows["tenant_id"] == registry["_t"]) & (rows["apuid"] == registry["_practice"]) & (F.trim(rows["patient_id"]) == registry["_v"]),
        "inner",
    )
    agg = joined.groupBy("row_id", "tenant_id", "apuid", "patient_id").agg(F.min("resource_id").alias("patient_resource_id"))
    return agg
