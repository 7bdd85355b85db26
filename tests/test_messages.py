"""HL7, X12 and bundle splitting checked against plain-Python readings of the
same files, on the small tables with odd rows and on the middle scale."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from careloom import jobs
from careloom.sources.tables import table_path


def _rows(tables_dir, name):
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def _get(items, i):
    return items[i] if 0 <= i < len(items) else None


def _hl7_messages(tables_dir):
    """(file_id, segment rows) with message index, type and control id, by plain splitting."""
    out = []
    for m in _rows(tables_dir, "inbound_message"):
        if m["kind"] != "hl7":
            continue
        segs = [s for s in re.split(r"\r\n|\r|\n", m["body"]) if s.strip() != ""]
        msg, sep, msh = 0, "|", []
        for i, text in enumerate(segs, start=1):
            if text.startswith("MSH"):
                msg += 1
                sep = text[3]
                msh = text.split(sep)
            out.append(
                dict(
                    file_id=m["file_id"],
                    message_index=msg,
                    segment_index=i,
                    segment_type=text[:3],
                    message_type=_get(msh, 8),
                    control_id=_get(msh, 9),
                    fields=text.split(sep),
                )
            )
    return out


def _as_set(rows, cols):
    return sorted(tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in rows)


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_hl7_segments_match_plain_split(spark, tables):
    expected = _hl7_messages(tables)
    got = [r.asDict() for r in jobs.hl7_segments(spark, tables).collect()]
    cols = ["file_id", "message_index", "segment_index", "segment_type", "message_type", "control_id", "fields"]
    assert _as_set(got, cols) == _as_set(expected, cols)


def _field(fields, n):
    return _get(fields, n)


def _comp(value, k):
    return None if value is None else _get(value.split("^"), k - 1)


def _num(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", text):
        return None
    return float(text)


def test_hl7_results_tie_each_obx_to_the_nearest_order(spark, tables):
    expected = []
    order = {}
    for s in _hl7_messages(tables):
        if s["message_type"] != "ORU^R01":
            continue
        key = (s["file_id"], s["message_index"])
        f = s["fields"]
        if s["segment_type"] == "OBR":
            order[key] = _field(f, 2)
        if s["segment_type"] != "OBX":
            continue
        rng = _field(f, 7) or ""
        m = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*-\s*(-?\d+(?:\.\d+)?)\s*", rng)
        interp = _field(f, 8)
        expected.append(
            dict(
                file_id=s["file_id"],
                segment_index=s["segment_index"],
                order_id=order.get(key),
                code=_comp(_field(f, 3), 1),
                name=_comp(_field(f, 3), 2),
                value_text=_field(f, 5),
                value_number=_num(_field(f, 5)),
                unit=_field(f, 6),
                range_low=float(m.group(1)) if m else None,
                range_high=float(m.group(2)) if m else None,
                interpretation=interp if interp in ("H", "L", "N") else None,
                status=_field(f, 11),
            )
        )
    got = [r.asDict() for r in jobs.hl7_results(spark, tables).collect()]
    cols = list(expected[0]) if expected else list(got[0]) if got else []
    assert _as_set(got, cols) == _as_set(expected, cols)


def _compact_ts(text):
    digits = re.match(r"\d{8,14}", (text or "").strip())
    if not digits:
        return None
    try:
        return dt.datetime.strptime(digits.group(0).ljust(14, "0"), "%Y%m%d%H%M%S")
    except ValueError:
        return None


def test_hl7_vaccinations_take_route_and_site_from_the_next_rxr(spark, tables):
    segs = [s for s in _hl7_messages(tables) if s["message_type"] == "VXU^V04"]
    expected = []
    for i, s in enumerate(segs):
        if s["segment_type"] != "RXA":
            continue
        same = [x for x in segs if x["file_id"] == s["file_id"] and x["message_index"] == s["message_index"]]
        pid = [x for x in same if x["segment_type"] == "PID" and x["segment_index"] < s["segment_index"]]
        rxr = [x for x in same if x["segment_type"] == "RXR" and x["segment_index"] > s["segment_index"]]
        f = s["fields"]
        mrn = _comp(_field(pid[-1]["fields"], 3).split("~")[0], 1) if pid else None
        expected.append(
            dict(
                file_id=s["file_id"],
                segment_index=s["segment_index"],
                patient_mrn=mrn,
                vaccine_code=_comp(_field(f, 5), 1),
                administered_ts=_compact_ts(_field(f, 3)),
                dose=_num(_field(f, 6)),
                lot=_field(f, 15),
                route=_field(rxr[0]["fields"], 1) if rxr else None,
                site=_field(rxr[0]["fields"], 2) if rxr else None,
            )
        )
    got = [r.asDict() for r in jobs.hl7_vaccinations(spark, tables).collect()]
    cols = ["file_id", "segment_index", "patient_mrn", "vaccine_code", "administered_ts", "dose", "lot", "route", "site"]
    assert _as_set(got, cols) == _as_set(expected, cols)


def _x12_segments(tables_dir):
    for m in _rows(tables_dir, "inbound_message"):
        if m["kind"] != "x12":
            continue
        body = re.sub(r"[\r\n]", "", m["body"])
        segs = [s.strip() for s in body.split("~") if s.strip() != ""]
        isa = next((s for s in segs if s.startswith("ISA")), "")
        comp = _get(isa.split("*"), 16) or ":"
        yield m["file_id"], [s.split("*") for s in segs], comp


def test_x12_claim_diagnoses_are_distinct_and_ordered(spark, tables):
    found = {}
    for file_id, segs, comp in _x12_segments(tables):
        claim = None
        for el in segs:
            if el[0] == "CLM":
                claim = el[1]
            if el[0] == "HI" and claim is not None:
                codes = found.setdefault((file_id, claim), [])
                for e in el[1:]:
                    parts = e.split(comp)
                    code = _get(parts, 1)
                    if code and code not in [c for c, _ in codes]:
                        codes.append((code, parts[0] == "ABK"))
    expected = [
        (f, c, i, code, principal) for (f, c), codes in found.items() for i, (code, principal) in enumerate(codes, start=1)
    ]
    got = [(r.file_id, r.claim_id, r.sequence, r.diagnosis_code, r.principal) for r in jobs.x12_claim_diagnoses(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_x12_claim_lines_carry_their_loop_context(spark, tables):
    expected = []
    for file_id, segs, comp in _x12_segments(tables):
        ctx = {}
        line = None
        for el in segs:
            tag = el[0]
            if tag == "NM1" and _get(el, 1) == "IL":
                ctx["subscriber_id"] = _get(el, 9)
            if tag == "NM1" and _get(el, 1) == "PR":
                ctx["payer_id"] = _get(el, 9)
            if tag == "CLM":
                ctx["claim_id"] = el[1]
                line = None
            if tag == "LX" and "claim_id" in ctx:
                n = _get(el, 1)
                line = dict(file_id=file_id, claim_id=ctx["claim_id"], subscriber_id=ctx.get("subscriber_id"),
                            payer_id=ctx.get("payer_id"), line_number=int(n) if n and n.isdigit() else None,
                            procedure=None, modifiers=[])
                expected.append(line)
            if tag == "SV1" and line is not None and line["procedure"] is None:
                parts = el[1].split(comp)
                line["procedure"] = _get(parts, 1)
                line["modifiers"] = [p for p in parts[2:6] if p]
    got = [r.asDict() for r in jobs.x12_claim_lines(spark, tables).collect()]
    cols = ["file_id", "claim_id", "line_number", "subscriber_id", "payer_id", "procedure", "modifiers"]
    assert _as_set(got, cols) == _as_set(expected, cols)


def test_read_bundles_accepts_bare_and_enveloped_entries(spark, tables):
    expected = []
    for b in _rows(tables, "inbound_bundle"):
        for i, entry in enumerate(json.loads(b["body"]).get("entry") or [], start=1):
            envelope = isinstance(entry.get("resource"), dict)
            res = entry["resource"] if envelope else entry
            expected.append(
                (b["bundle_id"], i, res.get("resourceType"), res.get("id"),
                 entry.get("fullUrl") if envelope else None,
                 (entry.get("request") or {}).get("method") if envelope else None, res)
            )
    got = [
        (r.bundle_id, r.position, r.resource_type, r.temp_id, r.full_url, r.method, json.loads(r.resource_json))
        for r in jobs.read_bundles(spark, tables).collect()
    ]
    assert sorted(got, key=_entry_key) == sorted(expected, key=_entry_key)


def _entry_key(row):
    return row[0], row[1]


def test_hl7_admission_encounters_match_plain_reading(spark, tables):
    segs = [s for s in _hl7_messages(tables) if s["message_type"] == "ADT^A01"]
    messages = {}
    for s in segs:
        messages.setdefault((s["file_id"], s["message_index"]), []).append(s)
    expected = []
    for (file_id, msg), rows in messages.items():
        first = {}
        codes = []
        for s in rows:
            first.setdefault(s["segment_type"], s["fields"])
            if s["segment_type"] == "DG1":
                code = _comp(_field(s["fields"], 3), 1)
                if code not in codes:
                    codes.append(code)
        pid, pv1 = first.get("PID", []), first.get("PV1", [])
        mrn = _comp((_field(pid, 3) or "").split("~")[0], 1) if pid else None
        visit, account, admit = _field(pv1, 19), _field(pid, 18), _field(pv1, 44)
        if visit and visit.strip():
            key = visit
        elif account and account.strip():
            key = account
        else:
            key = f"{mrn or ''}|{admit or ''}"
        expected.append(
            (file_id, msg, rows[0]["control_id"], key, mrn, _field(pv1, 2), _comp(_field(pv1, 7), 1), _compact_ts(admit), tuple(codes))
        )
    got = [
        (r.file_id, r.message_index, r.control_id, r.encounter_key, r.patient_mrn, r.patient_class, r.attending_npi, r.admit_ts, tuple(r.diagnosis_codes))
        for r in jobs.hl7_admission_encounters(spark, tables).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _cda_rows(tables_dir):
    import xml.etree.ElementTree as ET

    ns = {"h": "urn:hl7-org:v3"}
    out = []
    for m in _rows(tables_dir, "inbound_message"):
        if m["kind"] != "ccda":
            continue
        doc = ET.fromstring(m["body"].encode())
        mrn = doc.find("h:recordTarget/h:patientRole/h:id", ns)
        author = doc.find("h:author/h:assignedAuthor/h:id", ns)
        npi = author.get("extension") if author is not None else None
        index = 0
        for section in doc.findall("h:component/h:structuredBody/h:component/h:section", ns):
            template = section.find("h:templateId", ns)
            texts = {c.get("ID"): c.text for c in section.findall("h:text/h:content", ns)}
            for entry in section.findall("h:entry", ns):
                index += 1
                code = entry.find("h:observation/h:code", ns)
                own = code.get("code") if code is not None else None
                own = own if own and own.strip() else None
                tr = code.find("h:translation", ns) if code is not None else None
                ref = code.find("h:originalText/h:reference", ns) if code is not None else None
                eff = entry.find("h:observation/h:effectiveTime", ns)
                day = None
                if eff is not None and eff.get("value"):
                    try:
                        day = dt.datetime.strptime(eff.get("value")[:8], "%Y%m%d").date()
                    except ValueError:
                        day = None
                out.append(
                    (
                        m["file_id"],
                        index,
                        template.get("root") if template is not None else None,
                        own if own else (tr.get("code") if tr is not None else None),
                        code.get("codeSystem") if own else (tr.get("codeSystem") if tr is not None else None),
                        texts.get(ref.get("value").lstrip("#")) if ref is not None and ref.get("value") else None,
                        day,
                        mrn.get("extension") if mrn is not None else None,
                        npi if npi and npi.strip() else None,
                    )
                )
    return out


def test_cda_section_entries_match_an_element_tree_reading(spark, tables):
    got = [
        (r.file_id, r.entry_index, r.section_template, r.code, r.code_system, r.narrative, r.effective, r.patient_mrn, r.author_npi)
        for r in jobs.cda_section_entries(spark, tables).collect()
    ]
    assert sorted(got, key=repr) == sorted(_cda_rows(tables), key=repr)
