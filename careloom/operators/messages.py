"""HL7 v2 and X12 837 messages as segment tables.

A file row is exploded into ordered segments with ``posexplode`` (positions
come from the text, never from partition order).  Message numbering and loop
context (current message, order, claim, subscriber, payer, service line) are
running ``last(..., ignorenulls)`` windows over one file's segments, so a
file's segments are sorted once and every later step is a projection or a
grouped aggregate.  Delimiters are read from each message's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions._util import explode_rows
from careloom.functions.dates import parse_compact_date, parse_compact_ts
from careloom.functions.numbers import to_decimal, to_double, to_int

SEGMENT_BREAK = r"\r\n|\r|\n"


def _quote(c: Column) -> Column:
    return F.concat(F.lit(r"\Q"), c, F.lit(r"\E"))


def _running(partition: str, order: str):
    return Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


# -- HL7 ------------------------------------------------------------------------


def hl7_segments(messages: DataFrame) -> DataFrame:
    """One row per non-empty segment of HL7 files, with its message's type and control id."""
    files = messages.filter(F.col("kind") == "hl7")
    segs = F.filter(F.split(F.col("body"), SEGMENT_BREAK), lambda s: F.trim(s) != "")
    rows = explode_rows(files, ["file_id"], segs, "text", "pos")
    w = _running("file_id", "pos")
    is_msh = F.col("text").startswith("MSH")
    rows = rows.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("segment_index"),
        "text",
        F.sum(is_msh.cast("int")).over(w).cast("int").alias("message_index"),
        F.last(F.when(is_msh, F.col("text")), ignorenulls=True).over(w).alias("msh"),
    )
    field_sep = F.substring("msh", 4, 1)
    msh_fields = F.split(F.col("msh"), _quote(field_sep), -1)
    return rows.select(
        "file_id",
        "message_index",
        "segment_index",
        F.substring("text", 1, 3).alias("segment_type"),
        F.get(msh_fields, 8).alias("message_type"),
        F.get(msh_fields, 9).alias("control_id"),
        F.split(F.col("text"), _quote(field_sep), -1).alias("fields"),
        F.substring(F.get(msh_fields, 1), 1, 1).alias("component_sep"),
        F.substring(F.get(msh_fields, 1), 2, 1).alias("repetition_sep"),
    )


def field(n: int) -> Column:
    """Field ``n`` of the current segment (MSH counts its separator as field 1)."""
    idx = F.when(F.col("segment_type") == "MSH", F.lit(n - 1)).otherwise(F.lit(n))
    return F.get(F.col("fields"), idx)


def component(value: Column, k: int, sep: str = "component_sep") -> Column:
    """Component ``k`` (1-based) of a field value."""
    return F.get(F.split(value, _quote(F.col(sep)), -1), k - 1)


def first_repetition(value: Column) -> Column:
    """The first repetition of a field value."""
    return F.get(F.split(value, _quote(F.col("repetition_sep")), -1), 0)


def _blank_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


MESSAGE_KEY = ["file_id", "message_index"]


def _same_message(ctx: str) -> Column:
    """True when a carried context struct comes from the current row's message."""
    return F.col(f"{ctx}.message_index") == F.col("message_index")


def _per_message(segments: DataFrame, segment_type: str, values: dict) -> DataFrame:
    """First segment of a type per message, with the given field expressions."""
    seg = segments.filter(F.col("segment_type") == segment_type)
    payload = F.struct(*[v.alias(k) for k, v in values.items()])
    agg = seg.groupBy(*MESSAGE_KEY).agg(F.min_by(payload, F.col("segment_index")).alias("p"))
    return agg.select(*MESSAGE_KEY, *[F.col(f"p.{k}").alias(k) for k in values])


def hl7_admission_encounters(segments: DataFrame) -> DataFrame:
    """One encounter per ADT^A01 message keyed by visit number, account number, or patient and admit time."""
    adt = segments.filter(F.col("message_type") == "ADT^A01")
    heads = adt.groupBy(*MESSAGE_KEY).agg(F.first("control_id").alias("control_id"))
    pid = _per_message(adt, "PID", {"patient_mrn": component(first_repetition(field(3)), 1), "account": field(18)})
    pv1 = _per_message(
        adt,
        "PV1",
        {"patient_class": field(2), "attending_npi": component(field(7), 1), "visit": field(19), "admit_text": field(44)},
    )
    dg1 = adt.filter(F.col("segment_type") == "DG1").groupBy(*MESSAGE_KEY).agg(
        F.array_distinct(
            F.transform(
                F.array_sort(F.collect_list(F.struct("segment_index", component(field(3), 1).alias("code")))), lambda x: x["code"]
            )
        ).alias("diagnosis_codes")
    )
    out = heads.join(pid, MESSAGE_KEY, "left").join(pv1, MESSAGE_KEY, "left").join(dg1, MESSAGE_KEY, "left")
    key = F.coalesce(
        _blank_null(F.col("visit")),
        _blank_null(F.col("account")),
        F.concat_ws("|", F.coalesce("patient_mrn", F.lit("")), F.coalesce("admit_text", F.lit(""))),
    )
    return out.select(
        *MESSAGE_KEY,
        "control_id",
        key.alias("encounter_key"),
        "patient_mrn",
        "patient_class",
        "attending_npi",
        parse_compact_ts(F.col("admit_text")).alias("admit_ts"),
        F.coalesce("diagnosis_codes", F.array().cast("array<string>")).alias("diagnosis_codes"),
    )


RANGE = r"^\s*(-?\d+(?:\.\d+)?)\s*-\s*(-?\d+(?:\.\d+)?)\s*$"
INTERPRETATIONS = ["H", "L", "N"]


def hl7_results(segments: DataFrame) -> DataFrame:
    """One row per OBX of ORU^R01 messages, tied to the nearest preceding OBR of its message."""
    oru = segments.filter(F.col("message_type") == "ORU^R01")
    w = _running("file_id", "segment_index")
    order = F.last(F.when(F.col("segment_type") == "OBR", F.struct("message_index", field(2).alias("order_id"))), ignorenulls=True).over(w)
    rows = oru.select("*", order.alias("obr")).filter(F.col("segment_type") == "OBX")
    value = field(5)
    rng = field(7)
    interp = field(8)
    return rows.select(
        "file_id",
        "segment_index",
        F.when(F.col("obr.message_index") == F.col("message_index"), F.col("obr.order_id")).alias("order_id"),
        component(field(3), 1).alias("code"),
        component(field(3), 2).alias("name"),
        value.alias("value_text"),
        to_double(value).alias("value_number"),
        field(6).alias("unit"),
        F.when(rng.rlike(RANGE), F.regexp_extract(rng, RANGE, 1).cast("double")).alias("range_low"),
        F.when(rng.rlike(RANGE), F.regexp_extract(rng, RANGE, 2).cast("double")).alias("range_high"),
        F.when(interp.isin(*INTERPRETATIONS), interp).alias("interpretation"),
        field(11).alias("status"),
    )


def hl7_vaccinations(segments: DataFrame) -> DataFrame:
    """One immunization per RXA of VXU^V04 messages, with route and site of the next RXR."""
    vxu = segments.filter(F.col("message_type") == "VXU^V04")
    back = _running("file_id", "segment_index")
    ahead = Window.partitionBy("file_id").orderBy("segment_index").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pid = F.last(F.when(F.col("segment_type") == "PID", F.struct("message_index", component(first_repetition(field(3)), 1).alias("mrn"))), ignorenulls=True).over(back)
    rxr = F.first(F.when(F.col("segment_type") == "RXR", F.struct("message_index", field(1).alias("route"), field(2).alias("site"))), ignorenulls=True).over(ahead)
    rows = vxu.select("*", pid.alias("pid"), rxr.alias("rxr")).filter(F.col("segment_type") == "RXA")
    same = _same_message
    return rows.select(
        "file_id",
        "segment_index",
        F.when(same("pid"), F.col("pid.mrn")).alias("patient_mrn"),
        component(field(5), 1).alias("vaccine_code"),
        parse_compact_ts(field(3)).alias("administered_ts"),
        to_double(field(6)).alias("dose"),
        field(7).alias("dose_unit"),
        field(15).alias("lot"),
        component(field(17), 1).alias("manufacturer"),
        field(20).alias("completion"),
        F.when(same("rxr"), F.col("rxr.route")).alias("route"),
        F.when(same("rxr"), F.col("rxr.site")).alias("site"),
    )


def hl7_senders(segments: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct sending facilities (MSH-4, trimmed, upper-cased) per tenant."""
    msh = segments.filter(F.col("segment_type") == "MSH").select("file_id", F.upper(F.trim(field(4))).alias("sending_facility"))
    files = messages.select("file_id", "tenant_id", "received_ts")
    joined = msh.filter(F.col("sending_facility") != "").join(files, "file_id")
    return joined.groupBy("tenant_id", "sending_facility").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("received_ts").alias("first_seen")
    )


def lab_panels(segments: DataFrame, messages: DataFrame) -> DataFrame:
    """Per tenant, patient, encounter and test: earliest test time, latest result time and the results.

    Test is OBR-4 (component 1), its time OBR-7; a result's time is OBX-14,
    else its order's OBR-7.  Results are (code, value, unit, interpretation).
    A record number is unique only within its assigning authority (PID-3.4).
    """
    oru = segments.filter(F.col("message_type") == "ORU^R01")
    w = _running("file_id", "segment_index")
    record = first_repetition(field(3))
    ctx = F.struct("message_index", component(record, 1).alias("mrn"), _blank_null(component(record, 4)).alias("authority"))
    pid = F.last(F.when(F.col("segment_type") == "PID", ctx), ignorenulls=True).over(w)
    pv1 = F.last(F.when(F.col("segment_type") == "PV1", F.struct("message_index", field(19).alias("visit"))), ignorenulls=True).over(w)
    obr = F.last(
        F.when(F.col("segment_type") == "OBR", F.struct("message_index", component(field(4), 1).alias("test"), field(7).alias("test_time"))),
        ignorenulls=True,
    ).over(w)
    rows = oru.select("*", pid.alias("pid"), pv1.alias("pv1"), obr.alias("obr")).filter(F.col("segment_type") == "OBX")
    same = _same_message
    flat = rows.select(
        F.when(same("pid"), F.col("pid.mrn")).alias("patient_mrn"),
        F.when(same("pid"), F.col("pid.authority")).alias("assigning_authority"),
        F.when(same("pv1"), _blank_null(F.col("pv1.visit"))).alias("encounter_id"),
        F.when(same("obr"), F.col("obr.test")).alias("test_code"),
        parse_compact_ts(F.when(same("obr"), F.col("obr.test_time"))).alias("test_ts"),
        parse_compact_ts(F.coalesce(_blank_null(field(14)), F.when(same("obr"), F.col("obr.test_time")))).alias("result_ts"),
        F.struct(component(field(3), 1).alias("code"), field(5).alias("value"), field(6).alias("unit"), field(8).alias("interpretation")).alias("result"),
        "segment_index",
        "file_id",
    )
    flat = flat.join(messages.select("file_id", "tenant_id"), "file_id")
    return flat.groupBy("tenant_id", "assigning_authority", "patient_mrn", "encounter_id", "test_code").agg(
        F.min("test_ts").alias("first_test_ts"),
        F.max("result_ts").alias("last_result_ts"),
        F.transform(F.array_sort(F.collect_list(F.struct("file_id", "segment_index", "result"))), lambda x: x["result"]).alias("results"),
    )


# -- X12 837 --------------------------------------------------------------------


def x12_segments(messages: DataFrame) -> DataFrame:
    """One row per X12 segment: elements split on '*', components on the ISA-16 separator."""
    files = messages.filter(F.col("kind") == "x12")
    body = F.regexp_replace(F.col("body"), r"[\r\n]", "")
    segs = F.filter(F.split(body, "~"), lambda s: F.trim(s) != "")
    rows = explode_rows(files, ["file_id"], segs, "text", "pos")
    isa = F.first(F.when(F.col("text").startswith("ISA"), F.col("text")), ignorenulls=True).over(Window.partitionBy("file_id"))
    rows = rows.select("file_id", (F.col("pos") + 1).cast("int").alias("segment_index"), F.trim("text").alias("text"), isa.alias("isa"))
    elems = F.split(F.col("text"), r"\*", -1)
    return rows.select(
        "file_id",
        "segment_index",
        F.get(elems, 0).alias("segment_id"),
        elems.alias("elements"),
        F.get(F.split(F.col("isa"), r"\*", -1), 16).alias("component_sep"),
    )


def _el(n: int) -> Column:
    return F.get(F.col("elements"), n)


def _comp(value: Column, k: int) -> Column:
    return F.get(F.split(value, _quote(F.col("component_sep")), -1), k - 1)


def _with_loop_context(segs: DataFrame) -> DataFrame:
    w = _running("file_id", "segment_index")
    nm1 = F.col("segment_id") == "NM1"
    return segs.select(
        "*",
        F.last(F.when(nm1 & (_el(1) == "IL"), _el(9)), ignorenulls=True).over(w).alias("subscriber_id"),
        F.last(F.when(nm1 & (_el(1) == "PR"), _el(9)), ignorenulls=True).over(w).alias("payer_id"),
        F.last(F.when(F.col("segment_id") == "CLM", _el(1)), ignorenulls=True).over(w).alias("claim_id"),
        F.last(F.when(F.col("segment_id") == "CLM", F.col("segment_index")), ignorenulls=True).over(w).alias("claim_seg"),
        F.last(F.when(F.col("segment_id") == "LX", F.col("segment_index")), ignorenulls=True).over(w).alias("lx_seg"),
    )


def _service_dates(qualifier: Column, value: Column):
    parts = F.split(value, "-", -1)
    start = F.when(qualifier == "D8", parse_compact_date(value)).when(qualifier == "RD8", parse_compact_date(F.get(parts, 0)))
    end = F.when(qualifier == "D8", parse_compact_date(value)).when(qualifier == "RD8", parse_compact_date(F.get(parts, 1)))
    return start, end


def x12_claim_lines(segments: DataFrame) -> DataFrame:
    """One row per service line (LX) of each claim with its subscriber, payer and claim context."""
    ctx = _with_loop_context(segments).filter(F.col("lx_seg").isNotNull() & (F.col("lx_seg") > F.col("claim_seg")))
    keys = ["file_id", "claim_seg", "lx_seg"]
    lx = ctx.filter(F.col("segment_id") == "LX").select(*keys, "claim_id", "subscriber_id", "payer_id", to_int(_el(1)).alias("line_number"))
    sv1 = ctx.filter(F.col("segment_id") == "SV1").groupBy(*keys).agg(
        F.min_by(
            F.struct(
                _comp(_el(1), 2).alias("procedure"),
                F.filter(F.array(*[_comp(_el(1), k) for k in range(3, 7)]), lambda m: F.coalesce(m, F.lit("")) != "").alias("modifiers"),
                to_decimal(_el(2)).alias("charge"),
                to_double(_el(4)).alias("units"),
            ),
            F.col("segment_index"),
        ).alias("sv1")
    )
    start, end = _service_dates(_el(2), _el(3))
    dtp = ctx.filter((F.col("segment_id") == "DTP") & (_el(1) == "472")).groupBy(*keys).agg(
        F.min_by(F.struct(start.alias("s"), end.alias("e")), F.col("segment_index")).alias("dtp")
    )
    out = lx.join(sv1, keys, "left").join(dtp, keys, "left")
    return out.select(
        "file_id",
        "claim_id",
        "line_number",
        "subscriber_id",
        "payer_id",
        F.col("sv1.procedure").alias("procedure"),
        F.coalesce(F.col("sv1.modifiers"), F.array().cast("array<string>")).alias("modifiers"),
        F.col("sv1.charge").alias("charge"),
        F.col("sv1.units").alias("units"),
        F.col("dtp.s").alias("service_start"),
        F.col("dtp.e").alias("service_end"),
    )


PRINCIPAL_QUALIFIER = "ABK"


def x12_claim_diagnoses(segments: DataFrame) -> DataFrame:
    """Distinct diagnoses of each claim from its HI segments, in first-occurrence order."""
    ctx = _with_loop_context(segments).filter((F.col("segment_id") == "HI") & F.col("claim_id").isNotNull())
    codes = explode_rows(ctx, ["file_id", "claim_id", "segment_index", "component_sep"], F.slice(F.col("elements"), 2, F.size("elements")), "el", "pos")
    parts = codes.select(
        "file_id",
        "claim_id",
        F.struct("segment_index", "pos").alias("at"),
        _comp(F.col("el"), 1).alias("qualifier"),
        _comp(F.col("el"), 2).alias("diagnosis_code"),
    ).filter(F.coalesce(F.col("diagnosis_code"), F.lit("")) != "")
    firsts = parts.groupBy("file_id", "claim_id", "diagnosis_code").agg(F.min_by("qualifier", "at").alias("qualifier"), F.min("at").alias("at"))
    w = Window.partitionBy("file_id", "claim_id").orderBy("at")
    return firsts.select(
        "file_id",
        "claim_id",
        F.row_number().over(w).cast("int").alias("sequence"),
        "diagnosis_code",
        (F.col("qualifier") == PRINCIPAL_QUALIFIER).alias("principal"),
    )
