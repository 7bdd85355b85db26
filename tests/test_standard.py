"""Column standardisation, reshaping, field mapping and file helpers on small
made-up rows, including blank, junk and repeated values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from careloom.functions import standard as st
from careloom.operators import mapping, reshape
from careloom.sources import files


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_timestamp_tries_date_times_then_dates(spark):
    got = _one(spark, ["2023/06/04 10:11:12", "06/04/2023 10:11:12", "2023-06-04", "20230604", "2/30/2021", "junk", None], st.parse_timestamp)
    assert got == [
        dt.datetime(2023, 6, 4, 10, 11, 12),
        dt.datetime(2023, 6, 4, 10, 11, 12),
        dt.datetime(2023, 6, 4),
        dt.datetime(2023, 6, 4),
        None,
        None,
        None,
    ]


def test_parse_lenient_reads_zones_and_drops_placeholders(spark):
    got = _one(spark, ["2023-06-04T10:00:00Z", "2023-06-04T10:00:00+02:00", "202306041000-0500", "1899-01-01", "6/4/2023", ""], st.parse_lenient)
    assert got == [
        dt.datetime(2023, 6, 4, 10, 0),
        dt.datetime(2023, 6, 4, 8, 0),
        dt.datetime(2023, 6, 4, 15, 0),
        None,
        dt.datetime(2023, 6, 4),
        None,
    ]


def test_numbers_and_ranges(spark):
    assert _one(spark, ["12", "1.5", "$3", " 7 ", None], lambda c: st.to_number(c, "int")) == [12, None, None, 7, None]
    assert _one(spark, ["12", "1.5", "N/A"], lambda c: st.to_number(c, "double")) == [12.0, 1.5, None]
    df = spark.createDataFrame([("3.5-7",), ("10",), ("a-b",), (None,)], "v string")
    lo, hi = st.reference_range("v")
    assert [tuple(r) for r in df.select(lo, hi).collect()] == [(3.5, 7.0), (None, None), (None, None), (None, None)]
    lo2, _ = st.reference_range("v", keep_single_as_low=True)
    assert [r[0] for r in df.select(lo2).collect()] == [3.5, 10.0, None, None]


def test_birth_date_from_age(spark):
    df = spark.createDataFrame([("10",), ("x",)], "v string")
    got = [r[0] for r in df.select(st.birth_date_from_age("v", F.lit(dt.date(2024, 6, 1)))).collect()]
    assert got == [dt.date(2014, 1, 1), dt.date(1900, 1, 1)]


def test_split_name_styles(spark):
    def names(values, style):
        return [tuple(r) if r else None for r in _one(spark, values, lambda c: st.split_name(c, style))]

    assert names(["Ann Lee", "Ann", "Ann Marie Lee"], "first_last") == [("Ann", None, "Lee"), ("Ann", None, None), ("Ann", None, "Marie Lee")]
    assert names(["Lee, Ann M", "Lee"], "last_comma_first") == [("Ann", "M", "Lee"), (None, None, "Lee")]
    assert names(["Ann  B  Lee", "Ann Lee"], "first_middle_last") == [("Ann", "B", "Lee"), ("Ann", None, "Lee")]
    assert names(["Ann,Lee"], "given_comma_family") == [("Ann", None, "Lee")]


def test_code_systems_and_vocabularies(spark):
    assert _one(spark, ["snomed", "CPT", "x", "9", "?", None], st.code_system) == [
        "urn:oid:2.16.840.1.113883.6.96",
        "urn:oid:2.16.840.1.113883.6.12",
        "urn:oid:2.16.840.1.113883.6.90",
        "urn:oid:2.16.840.1.113883.6.103",
        None,
        None,
    ]
    assert _one(spark, ["0", "9"], lambda c: st.code_system(c, "claim")) == ["http://hl7.org/fhir/sid/icd-10-cm", "http://hl7.org/fhir/sid/icd-9-cm"]
    assert _one(spark, ["h", "Q"], lambda c: st.decode(c, st.INTERPRETATIONS)) == ["High", None]


def test_prefer_coding_takes_the_preferred_system(spark):
    schema = "c array<struct<system:string,code:string>>"
    rows = [
        ([("http://snomed.info/sct", "1"), ("http://hl7.org/fhir/sid/icd-9-cm", "250")],),
        ([("urn:other", "z"), ("http://snomed.info/sct", "")],),
        ([],),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(st.prefer_coding("c", st.CONDITION_SYSTEMS)["code"]).collect()]
    assert got == ["250", "z", None]


def test_unpivot_and_sequence_codes(spark):
    # Made-up claim lines: slot 1 repeats slot 3, one slot blank, one claim with two lines.
    df = spark.createDataFrame(
        [("c1", 1, "a10", " ", "A10", "b20"), ("c1", 2, "c30", "b20", None, None), ("c2", 1, None, None, None, None)],
        "claim string, line int, d1 string, d2 string, d3 string, d4 string",
    )
    rows = reshape.unpivot_codes(df, ["claim", "line"], ["d1", "d2", "d3", "d4"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("c1", 1, 1, "A10"), ("c1", 1, 4, "B20"), ("c1", 2, 1, "C30"), ("c1", 2, 2, "B20")]
    seq = reshape.sequence_codes(rows, ["claim"], ["line", "slot"])
    assert sorted(tuple(r) for r in seq.collect()) == [("c1", 1, "A10"), ("c1", 2, "B20"), ("c1", 3, "C30")]
    links = reshape.link_sequences(df, ["claim", "line"], seq, ["claim"], "code", ["d1", "d2", "d3", "d4"])
    assert {(r.claim, r.line): r.sequences for r in links.collect()} == {("c1", 1): [1, 2], ("c1", 2): [3, 2]}


def test_nest_and_attach_children(spark):
    parents = spark.createDataFrame([("p1",), ("p2",)], "id string")
    kids = spark.createDataFrame([("p1", 2, "b"), ("p1", 1, "a"), ("p1", 1, "a")], "id string, n int, v string")
    nested = reshape.nest_children(kids, ["id"], ["n"], ["v"], "kids")
    out = {r.id: [k.v for k in r.kids] for r in reshape.attach_children(parents, ["id"], kids=nested).collect()}
    assert out == {"p1": ["a", "a", "b"], "p2": []}


def test_slots_flags_and_dimensions(spark):
    df = spark.createDataFrame([("r1", "x", None, "z", "Y", "na", "1")], "row string, s1 string, s2 string, s3 string, f1 string, f2 string, f3 string")
    slots = reshape.collect_slots(["s1", "s2", "s3"], lambda c: F.when(c.isNotNull(), F.struct(c.alias("value"))))
    flags = reshape.flags_to_codes({"f1": "A", "f2": "B", "f3": "C"})
    r = df.select(slots.alias("slots"), flags.alias("flags")).first()
    assert [(s.value, s.sequence) for s in r.slots] == [("x", 1), ("z", 2)]
    assert r.flags == ["A", "C"]
    payers = spark.createDataFrame([("t", "P1", "Zeta"), ("t", "P1", "Alpha"), ("t", " ", "Blank"), ("u", "P1", "Other")], "tenant string, payer string, name string")
    dims = reshape.extract_dimension(payers, "Organization", "tenant", ["payer"], ["name"]).collect()
    assert sorted((d.tenant, d.payer, d.name) for d in dims) == [("t", "P1", "Alpha"), ("u", "P1", "Other")]
    assert len({d.resource_id for d in dims}) == 2


def test_map_fields_positions_slices_rules_and_conform(spark):
    # Made-up delimited and fixed-width lines.
    lines = spark.createDataFrame([("A|  |3.5|20230604",), ("B|x|oops|",)], "line string")
    fields = [
        mapping.Field("code", position=1),
        mapping.Field("flag", position=2, default="N"),
        mapping.Field("amount", position=3, type="double"),
        mapping.Field("day", position=4, type="date"),
        mapping.Field("src", const="feed"),
        mapping.Field("lower", position=1, rule=lambda c: F.lower(c)),
    ]
    out = mapping.map_fields(lines, fields, sep="|", exclude=["src"]).collect()
    assert [tuple(r) for r in out] == [("A", "N", 3.5, dt.date(2023, 6, 4), "a"), ("B", "x", None, None, "b")]
    fixed = spark.createDataFrame([("00123ABC",)], "line string")
    got = mapping.map_fields(fixed, [mapping.Field("n", start=1, length=5, type="int"), mapping.Field("t", start=6)], table_rules=[lambda d: d.withColumn("n2", F.col("n") * 2)])
    assert tuple(got.first()) == (123, "ABC", 246)
    schema = StructType([StructField("n", IntegerType()), StructField("missing", StringType())])
    assert tuple(mapping.conform(got, schema).first()) == (123, None)
    nested = spark.createDataFrame([("k", (1, "a"))], "id string, s struct<x:int,y:string>")
    assert mapping.flatten_struct(nested).columns == ["id", "x", "y"]


def test_batches_and_id_lists(spark):
    staged = spark.createDataFrame([("r1", "b1", "f.txt"), ("r2", "b2", "g.txt")], "row_id string, file_batch_id string, file_name string")
    assert [tuple(r) for r in files.read_batch(staged, "b2").collect()] == [("r2",)]
    events = spark.createDataFrame([("e1", "a, b,,c", "2024-01-02 03:04:05"), ("e2", None, "bad")], "id string, patients string, ts string")
    out = {r.id: r for r in files.split_id_lists(events, ["patients"], "ts").collect()}
    assert out["e1"].patients == ["a", "b", "c"] and out["e1"].ts == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out["e2"].patients == [] and out["e2"].ts is None


def test_risk_flags_become_coded_conditions(spark):
    # Made-up member flags and code table.
    members = spark.createDataFrame([("m1", "1", "0", "1"), ("m2", None, "0", " 0")], "member string, hcc_col_1 string, hcc_col_2 string, hcc_col_18 string")
    codes = spark.createDataFrame([("v24-1", "HCC1", "First", "urn:hcc"), ("v24-2", "HCC2", "Second", "urn:hcc")], "code_key string, code string, display string, system string")
    got = sorted(tuple(r) for r in reshape.risk_conditions(members, ["member"], ["hcc_col_1", "hcc_col_2", "hcc_col_18"], "v24", codes).select("member", "risk_key", "code").collect())
    assert got == [("m1", "v24-1", "HCC1"), ("m1", "v24-18", None)]


def test_questionnaire_answers_nest_under_questions(spark):
    # Made-up structured-note answers, one question answered twice.
    rows = [("e1", "smoker?", 2, "no", 1), ("e1", "pain?", 1, "mild", 2), ("e1", "pain?", 1, "back", 1), ("e2", "pain?", 1, "none", 1)]
    df = spark.createDataFrame(rows, "enc string, q string, qo int, a string, ao int")
    out = {r.enc: [(i.text, list(i.answer)) for i in r.item] for r in reshape.nest_questionnaire(df, ["enc"], "q", "qo", "a", "ao").collect()}
    assert out == {"e1": [("pain?", ["back", "mild"]), ("smoker?", ["no"])], "e2": [("pain?", ["none"])]}
