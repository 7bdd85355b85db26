"""Streams equal their batch result, also after a restart from the checkpoint
and when batches are replayed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from careloom.operators import events as event_ops
from careloom.operators.upsert import SnapshotTable, upsert
from careloom.plans import analytical
from careloom.sources.tables import read_table
from careloom.streaming import change_events as streams
from careloom.streaming import refresh
from careloom.streaming.keyed_tables import KeyedTables


def _split_events(spark, tables_dir, parts):
    """Write the change events as ``parts`` files in a fresh folder; return folder and files."""
    events = read_table(spark, tables_dir, "change_event")
    staging = tempfile.mkdtemp(prefix="run-events-")
    events.repartition(parts).write.parquet(os.path.join(staging, "all"))
    files = sorted(f for f in os.listdir(os.path.join(staging, "all")) if f.endswith(".parquet"))
    return events, staging, files


def _feed(staging, files):
    src = os.path.join(staging, "incoming")
    os.makedirs(src, exist_ok=True)
    for f in files:
        os.link(os.path.join(staging, "all", f), os.path.join(src, f))
    return src


def test_routing_stream_survives_restart(spark, odd):
    events, staging, files = _split_events(spark, odd, 3)
    out, ck = os.path.join(staging, "routed"), os.path.join(staging, "ck")
    src = _feed(staging, files[:2])
    q = streams.start_routing(streams.read_event_stream(spark, src, events.schema, 1), out, ck)
    q.awaitTermination()
    _feed(staging, files[2:])
    q = streams.start_routing(streams.read_event_stream(spark, src, events.schema, 1), out, ck)
    q.awaitTermination()
    got = streams.read_routed(spark, out)
    want = {tuple(r) for r in event_ops.routed_events(events).collect()}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len({r[0] for r in rows}) == len(want)
    assert set(rows) == want
    assert "tenant_id=" in "".join(os.listdir(out))


def test_refresh_stream_equals_batch_after_restart(spark, odd):
    events, staging, files = _split_events(spark, odd, 3)
    resources = read_table(spark, odd, "fhir_resource")
    spec = analytical.ANALYTICAL_TABLES["patient"]
    table = SnapshotTable(spark, os.path.join(staging, "patient"), spec.build(resources).schema)
    ck = os.path.join(staging, "ck")
    src = _feed(staging, files[:1])
    for batch_files in (files[1:2], files[2:]):
        q = streams.start_refresh(streams.read_event_stream(spark, src, events.schema, 1), resources, table, spec.build, "Patient", "patient_id", ck)
        q.awaitTermination()
        _feed(staging, batch_files)
    q = streams.start_refresh(streams.read_event_stream(spark, src, events.schema, 1), resources, table, spec.build, "Patient", "patient_id", ck)
    q.awaitTermination()
    got = table.current()
    changed = event_ops.changed_resources(events).filter(F.col("resource_type") == "Patient")
    present = resources.join(
        changed.select(F.col("resource_id"), F.col("tenant_id")), ["resource_id", "tenant_id"], "left_semi"
    )
    want = spec.build(present)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_upsert_replaces_children_and_is_idempotent(spark):
    target = spark.createDataFrame([("p1", 1, "a"), ("p1", 2, "b"), ("p2", 0, "c")], "patient_id string, contact_index int, v string")
    updates = spark.createDataFrame([("p1", 0, "new")], "patient_id string, contact_index int, v string")
    once = upsert(target, updates, "patient_id")
    twice = upsert(once, updates, "patient_id")
    rows = sorted(tuple(r) for r in twice.collect())
    assert rows == [("p1", 0, "new"), ("p2", 0, "c")]
    assert sorted(tuple(r) for r in once.collect()) == rows


def test_replayed_commit_rewrites_the_same_snapshot(spark):
    root = tempfile.mkdtemp(prefix="run-snap-")
    schema = "patient_id string, contact_index int, v string"
    table = SnapshotTable(spark, root, spark.createDataFrame([], schema).schema)
    u1 = spark.createDataFrame([("p1", 0, "a")], schema)
    u2 = spark.createDataFrame([("p2", 0, "b")], schema)
    table.commit(u1, "patient_id", 0)
    table.commit(u2, "patient_id", 1)
    table.commit(u2, "patient_id", 1)
    assert sorted(tuple(r) for r in table.current().collect()) == [("p1", 0, "a"), ("p2", 0, "b")]


def test_keyed_tables_replace_only_changed_keys(spark):
    root = tempfile.mkdtemp(prefix="run-keyed-")
    schema = spark.createDataFrame([], "id string, n int").schema
    tables = KeyedTables(spark, root, {"a": schema, "b": schema}, {"a": "id", "b": "id"}, commits_between_merges=3)

    def change(keys, rows):
        return spark.createDataFrame([(k,) for k in keys], "key string"), spark.createDataFrame(rows, schema)

    def rows(table):
        return sorted(map(tuple, tables.current(table).collect()))

    assert rows("a") == []
    tables.commit(0, {"a": change(["x", "y"], [("x", 1), ("x", 2), ("y", 1)]), "b": change(["x"], [("x", 9)])})
    for _ in range(2):  # the second time is a replay
        tables.commit(1, {"a": change(["x", "z"], [("z", 3)])})
        assert (rows("a"), rows("b")) == ([("y", 1), ("z", 3)], [("x", 9)])
    for number in range(2, 7):  # merged on the way
        for _ in range(2):
            tables.commit(number, {"a": change(["w"], [("w", number)])})
            assert (rows("a"), rows("b")) == ([("w", number), ("y", 1), ("z", 3)], [("x", 9)])
    assert len([name for name in os.listdir(root) if name.startswith("generation=")]) > 1


def test_all_tables_equal_their_batch_result_after_restart(spark, odd):
    events, staging, files = _split_events(spark, odd, 2)
    resources = read_table(spark, odd, "fhir_resource")
    store = refresh.analytical_store(spark, os.path.join(staging, "tables"), events, resources, commits_between_merges=1)
    for part in files:
        source = streams.read_event_stream(spark, _feed(staging, [part]), events.schema, 1)
        refresh.start_refresh_all(source, resources, store, os.path.join(staging, "ck")).awaitTermination()
    refresh.refresh_all(resources, store)(spark.read.parquet(os.path.join(staging, "incoming", files[-1])), 1)  # a replay

    def same(found, expected):
        assert sorted(map(repr, found.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))

    named = refresh.resources_to_refresh(events, resources)
    for name in ("patient", "observation", "medical_claim_line", "facility", "practice_payer"):
        same(store.current(name), analytical.ANALYTICAL_TABLES[name].build(named))
    same(store.current("measure"), analytical.flatten_measure(events, resources))
    practices = store.current("payer_practice").select("practice_id")
    same(store.current("payer_practice"), analytical.flatten_payer_practice(resources).join(practices, "practice_id", "left_semi"))
    assert practices.count() > 0
