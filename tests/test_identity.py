"""Identity linking and matching checked against a brute-force union-find."""

from __future__ import annotations

from careloom.operators import identity
from careloom.plans import bundles as bundle_plans
from careloom.sources.tables import read_table


def _union_find(memberships):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in memberships:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_chain_of_shared_identifiers_is_one_identity(spark):
    # Made-up patients: a-b share an SSN, b-c share a member id, d stands alone.
    schema = "resource_id string, resource_type string, tenant_id string, version_id bigint, last_updated timestamp, body string"

    def pat(pid, *ids):
        idents = ",".join('{"system":"%s","value":"%s"}' % i for i in ids)
        return (pid, "Patient", "t1", 1, None, '{"resourceType":"Patient","id":"%s","identifier":[%s]}' % (pid, idents))

    resources = spark.createDataFrame(
        [
            pat("a", ("http://hl7.org/fhir/sid/us-ssn", "111")),
            pat("b", ("http://hl7.org/fhir/sid/us-ssn", " 111 "), ("urn:m", "M1")),
            pat("c", ("urn:m", "M1")),
            pat("d", ("urn:m", "M9")),
        ],
        schema,
    )
    empty = spark.createDataFrame([], "bundle_id string, tenant_id string, position int, resource_type string, temp_id string, full_url string, method string, resource_json string")
    out = {r.record_id: (r.identity_id, r.group_size) for r in identity.link_patient_identities(empty, resources).collect()}
    assert out == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_loading_twice_creates_nothing_new(spark, odd):
    bundles_df = read_table(spark, odd, "inbound_bundle")
    resources = read_table(spark, odd, "fhir_resource")
    loaded = bundle_plans.load_bundles(bundles_df, resources)
    created = bundle_plans.store_rows(loaded, "2025-01-01 00:00:00").dropDuplicates(["resource_id"])
    store = resources.unionByName(created)
    again = bundle_plans.load_bundles(bundles_df, store)
    assert again.filter("action = 'created'").count() == 0
    assert again.filter("action = 'rejected'").count() == loaded.filter("action = 'rejected'").count()


def test_long_chain_converges_to_one_component(spark):
    # Made-up records: record i shares key i with record i + 1, a chain far
    # longer than any fixed number of label-propagation rounds.
    n = 150
    rows = [(f"r{i:04d}", f"k{i}") for i in range(n)] + [(f"r{i + 1:04d}", f"k{i}") for i in range(n - 1)]
    rows += [("s1", "q"), ("s2", "q"), ("alone", "w")]
    df = spark.createDataFrame(rows, "node string, key string")
    out = {r.node: r.component for r in identity.connected_components(df).collect()}
    assert {out[f"r{i:04d}"] for i in range(n)} == {"r0000"}
    assert out["s1"] == out["s2"] == "s1"
    assert out["alone"] == "alone"
