"""Bundle flows: load incoming bundles into the resource store and assemble
stored resources into one bundle per patient.

Loading is one set-based pass instead of a call per resource: entries are
validated (rejects are quarantined with their errors, the rest of the bundle
still loads), every entry gets its stored id (an identifier match, else a
deterministic new id), and temporary ``urn:uuid`` references are rewritten to
the stored ids through a per-bundle id map.  Because ids are deterministic,
loading the same bundle again creates nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions import fhir as fx
from careloom.functions._util import explode_rows
from careloom.functions.fhir import REFERENCE
from careloom.functions.keys import stable_id
from careloom.operators import bundles as bundle_ops
from careloom.operators.bundles import ENTRY_KEY
from careloom.operators.identity import match_or_create_patients
from careloom.operators.settlement import held_entries
from careloom.session import checkpoint_dir

# Load order of resource types: referenced types before the types that point at them.
TIER_ORDER = [
    "Organization",
    "Location",
    "Practitioner",
    "PractitionerRole",
    "OrganizationAffiliation",
    "InsurancePlan",
    "Patient",
    "Coverage",
    "Encounter",
    "Condition",
    "Procedure",
    "Observation",
    "AllergyIntolerance",
    "Immunization",
    "Medication",
    "MedicationRequest",
    "MedicationStatement",
    "ServiceRequest",
    "QuestionnaireResponse",
    "FamilyMemberHistory",
    "Communication",
    "Claim",
    "ClaimResponse",
]


def tier_of(resource_type) -> F.Column:
    """Load tier of a resource type (unknown types load last)."""
    m = F.create_map(*[x for i, t in enumerate(TIER_ORDER) for x in (F.lit(t), F.lit(i))])
    return F.coalesce(m[resource_type], F.lit(len(TIER_ORDER)))


# -- reference extraction from stored JSON -------------------------------------

_REF_TEXT = r'"reference"\s*:\s*"([^"]*)"'
_REF_ID_TYPE = r'\{\s*"id"\s*:\s*"([^"]*)"\s*,\s*"type"\s*:\s*"[A-Za-z]+"\s*\}'
_REF_TYPE_ID = r'\{\s*"type"\s*:\s*"[A-Za-z]+"\s*,\s*"id"\s*:\s*"([^"]*)"\s*\}'


def referenced_ids(body) -> F.Column:
    """Bare ids of every reference written in a resource's JSON, in either form."""
    texts = F.regexp_extract_all(body, F.lit(_REF_TEXT), 1)
    text_ids = F.transform(texts, lambda t: F.element_at(F.split(t, "/"), -1))
    objs = F.concat(F.regexp_extract_all(body, F.lit(_REF_ID_TYPE), 1), F.regexp_extract_all(body, F.lit(_REF_TYPE_ID), 1))
    return F.filter(F.concat(text_ids, objs), lambda x: x != "")


def _drop_reference(body, ref_id):
    """Replace references to ``ref_id`` by JSON null."""
    quoted = F.concat(F.lit(r"\Q"), ref_id, F.lit(r"\E"))
    by_text = F.concat(F.lit(r'\{\s*"reference"\s*:\s*"(?:[A-Za-z]+/)?'), quoted, F.lit(r'"\s*\}'))
    by_obj = F.concat(F.lit(r'\{\s*"id"\s*:\s*"'), quoted, F.lit(r'"\s*,\s*"type"\s*:\s*"[A-Za-z]+"\s*\}'))
    return F.regexp_replace(F.regexp_replace(body, by_text, F.lit("null")), by_obj, F.lit("null"))


def owner_patient(body) -> F.Column:
    """Id of the Patient a resource belongs to through subject, patient or beneficiary."""
    r = F.from_json(body, f"struct<subject:{REFERENCE},patient:{REFERENCE},beneficiary:{REFERENCE}>")
    refs = [r["subject"], r["patient"], r["beneficiary"]]
    return F.coalesce(*[F.when(fx.ref_type(x) == "Patient", fx.ref_id(x)) for x in refs])


def assemble_patient_bundles(resources: DataFrame) -> DataFrame:
    """One batch bundle per stored Patient: the patient first, then its resources by type and id.

    References to ids absent from the store are counted and replaced by
    JSON null in the bundle.  Counts are grouped aggregates; only the
    bundle text itself gathers a patient's resources into one row.
    """
    patients = resources.filter(F.col("resource_type") == "Patient").select(F.col("resource_id").alias("patient_id"))
    owned = resources.filter(F.col("resource_type") != "Patient").select(
        owner_patient("body").alias("patient_id"), "resource_id", "resource_type", "body"
    )
    owned = owned.join(patients, "patient_id", "left_semi")
    selves = resources.filter(F.col("resource_type") == "Patient").select(
        F.col("resource_id").alias("patient_id"), "resource_id", "resource_type", "body"
    )
    members = selves.unionByName(owned)
    store_ids = resources.select(F.col("resource_id").alias("ref_id")).distinct()
    refs = explode_rows(members, ["patient_id", "resource_id"], referenced_ids("body"), "ref_id")
    dangling = refs.join(store_ids, "ref_id", "left_anti")
    per_entry = dangling.groupBy("patient_id", "resource_id").agg(
        F.count(F.lit(1)).alias("n_dangling"), F.collect_set("ref_id").alias("dangling_ids")
    )
    entries = members.join(per_entry, ["patient_id", "resource_id"], "left")
    cleaned = F.aggregate(F.coalesce("dangling_ids", F.array().cast("array<string>")), F.col("body"), lambda acc, d: _drop_reference(acc, d))
    entry_json = F.concat(
        F.lit('{"fullUrl":"'), F.col("resource_type"), F.lit("/"), F.col("resource_id"), F.lit('","resource":'), cleaned,
        F.lit(',"request":{"method":"PUT","url":"'), F.col("resource_type"), F.lit("/"), F.col("resource_id"), F.lit('"}}'),
    )
    order = F.struct((F.col("resource_type") != "Patient").alias("not_patient"), F.col("resource_type"), F.col("resource_id"))
    grouped = entries.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sort_array(F.collect_set("resource_type")).alias("types"),
        F.coalesce(F.sum("n_dangling"), F.lit(0)).alias("dangling_refs"),
        F.sort_array(F.collect_list(F.struct(order.alias("o"), entry_json.alias("j")))).alias("e"),
    )
    bundle_json = F.concat(
        F.lit('{"resourceType":"Bundle","id":"'), F.col("patient_id"), F.lit('","type":"batch","entry":['),
        F.array_join(F.transform("e", lambda x: x["j"]), ","), F.lit("]}"),
    )
    return grouped.select(
        "patient_id",
        F.col("entry_count").cast("bigint"),
        "types",
        F.col("dangling_refs").cast("bigint"),
        bundle_json.alias("bundle_json"),
    )


def write_bundles(bundles: DataFrame, path: str) -> None:
    """Write one bundle per NDJSON line, into a folder that must not exist yet."""
    bundles.select(F.col("bundle_json").alias("value")).write.text(path)


# -- loading ---------------------------------------------------------------------


# Types that have identifiers of their own, by which they can match stored ones.
MATCHED_TYPES = [
    "Organization", "Location", "Patient", "Practitioner", "Encounter", "Procedure", "Condition", "Observation", "Immunization",
    "AllergyIntolerance", "InsurancePlan", "Coverage", "Medication", "Claim",
]


def _identity_keys(rows: DataFrame, json: str, keys: list[str]) -> DataFrame:
    """(*keys, key) of every identifier with a value: tenant, resource type, identifier type, system and value."""
    ids = bundle_ops.identifiers_of(rows, json, [*keys, "tenant_id", "resource_type"])
    key = F.struct(F.trim("tenant_id").alias("t"), "resource_type", F.trim("type_code").alias("c"), F.trim("system").alias("s"), F.trim("value").alias("v"))
    return ids.filter(F.trim("value") != "").select(*keys, key.alias("key"))


def assign_ids(entries: DataFrame, resources: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Stored id of every entry: matched by identifier within tenant and type, else a new id.

    Patients use :func:`match_or_create_patients`; other types match any
    identifier (tenant, its type, system, value) of a stored resource of the same
    type, and otherwise get a hash of their smallest identifier key, or of
    their bundle position when they carry no identifier.
    """
    pmatch = match_or_create_patients(entries, resources).select(
        *ENTRY_KEY, F.coalesce("stored_id", "new_id").alias("pid"), F.col("matched").alias("pmatched")
    )
    others = entries.filter(F.col("resource_type") != "Patient")
    matching = resources.filter(F.col("resource_type").isin(*types)) if types else resources
    keys = _identity_keys(others, "resource_json", ENTRY_KEY)
    stored = _identity_keys(matching.filter(F.col("resource_type") != "Patient"), "body", ["resource_id"])
    hits = keys.join(stored, "key").groupBy(*ENTRY_KEY).agg(F.min("resource_id").alias("stored_id"))
    smallest = keys.groupBy(*ENTRY_KEY).agg(F.min("key").alias("k"))
    out = entries.join(pmatch, ENTRY_KEY, "left").join(hits, ENTRY_KEY, "left").join(smallest, ENTRY_KEY, "left")
    new_id = F.when(
        F.col("k").isNotNull(), stable_id(F.col("resource_type"), F.col("k.t"), F.col("k.c"), F.col("k.s"), F.col("k.v"))
    ).otherwise(stable_id(F.col("resource_type"), F.col("tenant_id"), F.col("bundle_id"), F.col("position")))
    is_patient = F.col("resource_type") == "Patient"
    return out.select(
        *[c for c in entries.columns],
        F.when(is_patient, F.col("pid")).otherwise(F.coalesce("stored_id", new_id)).alias("resource_id"),
        F.when(is_patient, F.col("pmatched")).otherwise(F.col("stored_id").isNotNull()).alias("matched"),
    )


def _rewrite_json(json, id_map):
    """Replace the entry's own temporary id and every temporary reference by stored ids."""
    def step(acc, m):
        temp = F.concat(F.lit(r"\Q"), m["temp_id"], F.lit(r"\E"))
        acc = F.regexp_replace(acc, F.concat(F.lit(r'"reference"\s*:\s*"(?:[A-Za-z]+/)?'), temp, F.lit('"')),
                               F.concat(F.lit('"reference":"'), m["resource_type"], F.lit("/"), m["resource_id"], F.lit('"')))
        return F.regexp_replace(acc, F.concat(F.lit(r'"id"\s*:\s*"'), temp, F.lit('"')), F.concat(F.lit('"id":"'), m["resource_id"], F.lit('"')))

    return F.aggregate(id_map, json, step)


# Temporary ids named by the references of an entry's JSON, bare or after ``Type/``.
_TEMP_REF = r'"reference"\s*:\s*"(?:[A-Za-z]+/)?([^"]+)"'
_ID_MAP = "array<struct<temp_id:string,resource_type:string,resource_id:string>>"


def load_bundles(bundles: DataFrame, resources: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Every incoming entry with its load outcome: matched, rejected, held or created.

    An entry that matches a stored one is not validated.  One that leads to a rejected
    entry of its bundle is held, so that no stored row refers to a rejected one.
    Rows carry the tier, the stored id, the validation errors, the positions of the
    rejected entries that a held one depends on (``causes``) and the resource JSON
    with stored ids in place of temporary ones.  ``types`` limits which resource
    types can match a stored one.  The id
    assignment is written once to the shared checkpoint folder, since both
    the id map and the entries read it.  Each entry only looks up the
    temporary ids it names (its own id and its references), through a join on
    (bundle, temporary id), so no bundle's whole id map is gathered in a row.
    """
    checkpoint_dir(bundles.sparkSession)
    entries = bundle_ops.read_bundles(bundles)
    validated = bundle_ops.validate_entries(entries)
    with_ids = assign_ids(validated, resources, types).checkpoint()
    id_map = (
        with_ids.filter(F.col("temp_id").isNotNull())
        .groupBy("bundle_id", "temp_id")
        .agg(F.min_by(F.struct("resource_type", "resource_id"), F.col("position")).alias("m"))
        .select("bundle_id", "temp_id", "m.resource_type", "m.resource_id")
    )
    named = F.array_distinct(F.concat(F.regexp_extract_all("resource_json", F.lit(_TEMP_REF), 1), F.array_compact(F.array("temp_id"))))
    wanted = with_ids.select(*ENTRY_KEY, F.explode(named).alias("temp_id"))
    needed = wanted.join(id_map, ["bundle_id", "temp_id"]).groupBy(*ENTRY_KEY).agg(
        F.collect_list(F.struct("temp_id", "resource_type", "resource_id")).alias("id_map")
    )
    held = held_entries(with_ids, bundle_ops.rewrite_references(with_ids))
    joined = with_ids.join(needed, ENTRY_KEY, "left").join(held, ENTRY_KEY, "left")
    action = F.when(F.col("matched"), "matched").when(~F.col("valid"), "rejected").when(F.col("causes").isNotNull(), "held").otherwise("created")
    return joined.select(
        *ENTRY_KEY,
        "tenant_id",
        tier_of(F.col("resource_type")).alias("tier"),
        "resource_type",
        "temp_id",
        "resource_id",
        action.alias("action"),
        "errors",
        F.coalesce("causes", F.array().cast("array<int>")).alias("causes"),
        _rewrite_json(F.col("resource_json"), F.coalesce("id_map", F.array().cast(_ID_MAP))).alias("resource_json"),
    )


def store_rows(loaded: DataFrame, received_ts) -> DataFrame:
    """Created entries as rows of the resource store."""
    created = loaded.filter(F.col("action") == "created")
    return created.select(
        "resource_id", "resource_type", "tenant_id", F.lit(1).cast("bigint").alias("version_id"),
        F.lit(received_ts).cast("timestamp").alias("last_updated"), F.col("resource_json").alias("body"),
    )


def write_load(loaded: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Append created resources to the store, and rejected and held ones (with errors and causes) to quarantine."""
    store_rows(loaded, F.current_timestamp()).dropDuplicates(["resource_id"]).write.mode("append").parquet(store_path)
    loaded.filter(F.col("action").isin("rejected", "held")).write.mode("append").parquet(quarantine_path)


def settled(loaded: DataFrame) -> DataFrame:
    """(bundle_id, position, resource_type, outcome, stored_id, causes) of loaded bundles' entries."""
    outcome = F.when(F.col("action") == "created", "loaded").otherwise(F.col("action"))
    return loaded.select(*ENTRY_KEY, "resource_type", outcome.alias("outcome"), F.when(F.col("action") == "matched", F.col("resource_id")).alias("stored_id"), "causes")


def bundle_load_status(loaded: DataFrame) -> DataFrame:
    """Distinct loaded (matched or created) resource ids per bundle and type."""
    ok = loaded.filter(F.col("action").isin("matched", "created"))
    return ok.groupBy("bundle_id", "resource_type").agg(
        F.sort_array(F.collect_set("resource_id")).alias("resource_ids"),
        F.countDistinct("resource_id").alias("loaded_count"),
    )
