"""Feeds from staging to linked FHIR resources.

Each builder returns resource rows ``(tenant_id, bundle_id, resource_type,
resource_id, resource_json)``; :func:`bundles_of` groups them into one
batch bundle per claim, member or message.  Ids are deterministic hashes of
tenant, type and natural key, so rebuilding a batch reproduces the same ids
and every reference inside a bundle resolves to an entry of it.

Per-claim steps (diagnosis numbering, line renumbering, pointers from lines
to diagnoses) are grouped aggregates and windows keyed on the claim, so the
work partitions by claim across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions._util import explode_rows
from careloom.functions import resources as res
from careloom.functions.codes import gender_code
from careloom.functions.dates import complete_period, parse_compact_date, parse_date
from careloom.functions.keys import natural_id, stable_id
from careloom.functions.numbers import line_order, to_decimal, to_double, to_int
from careloom.functions.text import clean, clean_upper
from careloom.operators import claims as claim_ops
from careloom.operators.bundles import validate_entries
from careloom.operators import message_parties as party_ops
from careloom.operators import messages as message_ops
from careloom.operators import quality as quality_ops
from careloom.operators import roster as roster_ops
from careloom.plans.bundles import referenced_ids, tier_of

RESOURCE_COLUMNS = ["tenant_id", "bundle_id", "resource_type", "resource_id", "resource_json"]

ICD10 = "http://hl7.org/fhir/sid/icd-10-cm"
ICD9 = "http://hl7.org/fhir/sid/icd-9-cm"
CPT = "http://www.ama-assn.org/go/cpt"
HCPCS = "urn:hcpcs"
REVENUE = "urn:nubc:revenue"
NDC = "http://hl7.org/fhir/sid/ndc"
NPI_SYSTEM = "http://hl7.org/fhir/sid/us-npi"
CLAIM_TYPE_SYSTEM = "http://terminology.hl7.org/CodeSystem/claim-type"
MEMBER_SYSTEM = "urn:src:member"
MBI_SYSTEM = "urn:src:mb"
CLAIM_SYSTEM = "urn:src:claim"
PAYER_SYSTEM = "urn:src:payer"
PLACE_OF_SERVICE = "https://www.cms.gov/Medicare/Coding/place-of-service-codes"


def _rows(df: DataFrame, tenant, bundle, rtype: str, rid, resource) -> DataFrame:
    return df.select(
        F.col(tenant).alias("tenant_id") if isinstance(tenant, str) else tenant.alias("tenant_id"),
        bundle.alias("bundle_id"),
        F.lit(rtype).alias("resource_type"),
        rid.alias("resource_id"),
        b.resource_json(resource).alias("resource_json"),
    ).filter(F.col("resource_id").isNotNull())


def _many_rows(df: DataFrame, tenant, bundle, specs, extra=None, as_bundles: bool = False) -> DataFrame:
    """Several resources from each row of ``df`` in one pass.

    ``specs`` holds ``(resource_type, id, body)`` or ``(resource_type, id,
    body, keep)`` entries.  All are built from the same row and exploded,
    so the (aggregated) input is computed once instead of once per type.
    ``extra`` is an optional array of further ``(resource_type, resource_id,
    resource_json)`` structs of the row, such as one per diagnosis.  With
    ``as_bundles`` each input row becomes one bundle row instead (see
    :func:`_bundle_of_row`).
    """
    items = []
    for spec in specs:
        rtype, rid, body = spec[:3]
        keep = spec[3] if len(spec) > 3 else None
        item = F.struct(F.lit(rtype).alias("resource_type"), rid.alias("resource_id"), b.resource_json(body).alias("resource_json"))
        cond = rid.isNotNull() if keep is None else (rid.isNotNull() & F.coalesce(keep, F.lit(False)))
        items.append(F.when(cond, item))
    tenant_col = F.col(tenant) if isinstance(tenant, str) else tenant
    every = F.array_compact(F.array(*items))
    if extra is not None:
        every = F.concat(every, F.filter(extra, lambda r: r["resource_id"].isNotNull()))
    built = df.select(tenant_col.alias("_tenant"), bundle.alias("_bundle"), every.alias("_every"))
    if as_bundles:
        return _bundle_of_row(built)
    # An inner generator makes the optimizer infer a ``size(array) > 0`` filter
    # below it, which would build every resource twice; the outer form infers
    # none, and its one all-NULL row for an empty array is dropped after it.
    out = built.select(F.col("_tenant").alias("tenant_id"), F.col("_bundle").alias("bundle_id"), F.inline_outer("_every"))
    return out.filter(F.col("resource_id").isNotNull()).select("tenant_id", "bundle_id", "resource_type", "resource_id", "resource_json")


def _bundle_of_row(built: DataFrame) -> DataFrame:
    """One batch bundle per row of (``_tenant``, ``_bundle``, ``_every``): the row's
    resources in load-tier order, a repeated (type, id) kept once.  Same columns
    as :func:`bundles_of`, with no regrouping when a row already holds a bundle."""
    entries = F.array_sort(
        F.transform(
            "_every",
            lambda r: F.struct(
                tier_of(r["resource_type"]).alias("t"), r["resource_type"].alias("resource_type"),
                r["resource_id"].alias("resource_id"), r["resource_json"].alias("resource_json"),
            ),
        )
    )
    staged = built.select("_tenant", "_bundle", entries.alias("_e"))

    def first_of_id(x, i):
        prev = F.get(F.col("_e"), i - 1)
        same = (x["resource_type"] == prev["resource_type"]) & (x["resource_id"] == prev["resource_id"])
        return ~F.coalesce(same, F.lit(False))

    kept = staged.select("_tenant", "_bundle", F.filter("_e", first_of_id).alias("_e"))
    entry = F.transform(
        "_e",
        lambda x: F.concat(
            F.lit('{"fullUrl":"'), x["resource_type"], F.lit("/"), x["resource_id"], F.lit('","resource":'), x["resource_json"],
            F.lit(',"request":{"method":"PUT","url":"'), x["resource_type"], F.lit("/"), x["resource_id"], F.lit('"}}'),
        ),
    )
    body = F.concat(
        F.lit('{"resourceType":"Bundle","id":"'), F.col("_bundle"), F.lit('","type":"batch","entry":['), F.array_join(entry, ","), F.lit("]}"),
    )
    return kept.select(
        F.col("_tenant").alias("tenant_id"),
        F.col("_bundle").alias("bundle_id"),
        F.size("_e").cast("bigint").alias("entry_count"),
        F.array_sort(F.array_distinct(F.transform("_e", lambda x: x["resource_type"]))).alias("resource_types"),
        body.alias("bundle_json"),
    )


def distinct_resources(resources: DataFrame) -> DataFrame:
    """One row per (bundle, type, id); when copies differ, the smallest JSON text
    is kept, so the result does not depend on how the rows were partitioned.

    The rows are dealt out by their key first.  Otherwise every task that builds
    resources would also sort all their JSON, many times the size of its input.
    """
    key = ["bundle_id", "resource_type", "resource_id"]
    return resources.repartition(*key).groupBy(*key).agg(
        F.min("tenant_id").alias("tenant_id"), F.min("resource_json").alias("resource_json")
    ).select(*RESOURCE_COLUMNS)


def bundles_of(resources: DataFrame) -> DataFrame:
    """One batch bundle per bundle id with its entries in load-tier order (duplicates collapse)."""
    once = resources.transform(distinct_resources)
    entry = F.concat(
        F.lit('{"fullUrl":"'), F.col("resource_type"), F.lit("/"), F.col("resource_id"), F.lit('","resource":'), F.col("resource_json"),
        F.lit(',"request":{"method":"PUT","url":"'), F.col("resource_type"), F.lit("/"), F.col("resource_id"), F.lit('"}}'),
    )
    order = F.struct(tier_of(F.col("resource_type")).alias("t"), F.col("resource_type"), F.col("resource_id"))
    grouped = once.groupBy("tenant_id", "bundle_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sort_array(F.collect_set("resource_type")).alias("resource_types"),
        F.sort_array(F.collect_list(F.struct(order.alias("o"), entry.alias("j")))).alias("e"),
    )
    body = F.concat(
        F.lit('{"resourceType":"Bundle","id":"'), F.col("bundle_id"), F.lit('","type":"batch","entry":['),
        F.array_join(F.transform("e", lambda x: x["j"]), ","), F.lit("]}"),
    )
    return grouped.select("tenant_id", "bundle_id", F.col("entry_count").cast("bigint"), "resource_types", body.alias("bundle_json"))


def _h(c: str):
    """A field of the chosen header row ``h``."""
    return F.col(f"h.{c}")


def _patient_ids(tenant="tenant_id", member="member_id"):
    return natural_id("Patient", F.col(tenant), clean(member), required=[clean(member)])


def _payer_id(tenant="tenant_id", payer="insurance_company_id"):
    return natural_id("Organization", F.col(tenant), F.lit("payer"), clean(payer), required=[clean(payer)])


# -- medical claims -------------------------------------------------------------


def medical_claim_resources(claims: DataFrame, as_bundles: bool = False) -> DataFrame:
    """Patient, payer and facility organizations, practitioners, coverage, encounter,
    conditions, procedure, claim and claim response of every staged medical claim; one
    bundle per claim.  The claim's items, conditions and procedure name its encounter.

    Replayed lines collapse first; then each claim's lines are grouped once,
    and numbering, diagnosis sequencing, line pointers, items and the header
    are array work inside the claim's row (a Claim resource holds all its
    lines anyway), so the plan has two shuffles instead of one per step.
    With ``as_bundles`` the bundle of each claim is also built inside its row
    (no regrouping of the resources); otherwise one row per resource.
    """
    key = claim_ops.CLAIM_KEY
    lines = claim_ops.distinct_lines(claims)
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.col("claim_id"))
    claim_rid = natural_id("Claim", F.col("tenant_id"), F.col("claim_id"))

    # Values read several times are parsed once, in their own projection.
    lines = lines.withColumns(
        {
            "_start": parse_date("service_start_date"),
            "_end": parse_date("service_end_date"),
            "_n": line_order(F.col("line_number")),
            "_units": to_double("service_units"),
            "_charges": to_decimal("service_line_charges"),
            "_admitted": parse_date("admission_date"),
            "_discharged": parse_date("discharge_date"),
        }
    )
    service_start, service_end = F.col("_start"), F.col("_end")
    ss, se = complete_period(service_start, service_end)
    n = F.col("_n")
    units = F.col("_units")
    charges = F.col("_charges")
    product = F.coalesce(b.concept(CPT, clean("cpt_code")), b.concept(HCPCS, clean("hcpcs_code")))
    adjudication = b.compact(
        *[
            F.when(v.isNotNull(), F.struct(b.concept(None, F.lit(cat)).alias("category"), b.money(v).alias("amount")))
            for cat, v in [
                ("submitted", charges),
                ("benefit", to_decimal("line_amount_paid")),
                ("deductible", to_decimal("line_deduct_amount")),
                ("copay", to_decimal("line_copay_amount")),
            ]
        ]
    )
    # Header fields the resources read; only these travel through the shuffle.
    header_cols = [
        "claim_type", "claim_disposition", "previous_claim_id", "member_id", "member_mbi", "member_last_name",
        "member_first_name", "member_dob", "member_gender", "member_zip", "insurance_company_id",
        "insurance_company_name", "claim_start_date", "claim_end_date", "principal_procedure_code",
        "claim_total_charges", "claim_total_paid", "claim_deduct_amount", "claim_copay_amount",
        "rendering_facility_npi", "rendering_facility_name",
    ]
    # Per-line values, computed once in a projection.  ``order`` numbers the
    # items (numeric line number, blank last, then service start, then row
    # id); ``rank`` orders lines for diagnoses and the header (line number,
    # then row id).
    line = F.struct(
        F.struct(n.isNull().alias("a"), n.alias("b"), service_start.isNull().alias("c"), service_start.alias("d"), F.col("row_id").alias("e")).alias("order"),
        F.struct(n.isNull().alias("a"), n.alias("b"), F.col("row_id").alias("c")).alias("rank"),
        F.array(*[clean_upper(c) for c in claim_ops.DIAGNOSIS_SLOTS]).alias("slots"),
        clean_upper("primary_diagnosis").alias("primary"),
        clean_upper("admitting_diagnosis").alias("admitting"),
        product.alias("product"),
        b.concept(REVENUE, clean("revenue_code")).alias("revenue"),
        b.period(ss, se).alias("period"),
        F.when(units.isNotNull(), F.struct(units.alias("value"))).alias("quantity"),
        b.money(F.when(units > 0, F.bround(charges / units, 2))).alias("unit_price"),
        b.money(charges).alias("net"),
        adjudication.alias("adjudication"),
        service_start.alias("start"),
        F.coalesce(service_end, service_start).alias("end"),
        F.struct(
            F.col("_admitted").alias("admitted"),
            F.col("_discharged").alias("discharged"),
            service_end.alias("served_until"),
            clean("place_of_service").alias("place"),
            F.array(clean("attending_npi"), clean("referring_npi")).alias("npis"),
        ).alias("stay"),
        F.struct(*[F.col(c) for c in header_cols]).alias("h"),
    )
    grouped = lines.groupBy(*key).agg(F.collect_list(line).alias("lines"))

    ordered = F.array_sort("lines")
    by_rank = F.array_sort(F.transform("lines", lambda x: F.struct(x["rank"].alias("rank"), x["slots"].alias("slots"), x["primary"].alias("p"), x["admitting"].alias("a"))))
    # Diagnosis candidates: slot codes by line and slot, then principal, then admitting codes.
    candidates = F.concat(
        F.flatten(F.transform(by_rank, lambda x: x["slots"])),
        F.transform(by_rank, lambda x: x["p"]),
        F.transform(by_rank, lambda x: x["a"]),
    )
    stage = grouped.select(
        *key,
        ordered.alias("_lines"),
        F.array_distinct(F.filter(candidates, lambda c: c.isNotNull())).alias("_codes"),
        F.array_min(F.transform("lines", lambda x: x["start"])).alias("first_service"),
        F.array_max(F.transform("lines", lambda x: x["end"])).alias("last_service"),
        F.array_min(F.transform("lines", lambda x: F.struct(x["rank"].alias("rank"), x["h"].alias("h"))))["h"].alias("h"),
        F.array_min(F.transform("lines", lambda x: x["stay"]["admitted"])).alias("admitted"),
        F.array_max(F.transform("lines", lambda x: x["stay"]["discharged"])).alias("discharged"),
        F.array_max(F.transform("lines", lambda x: x["stay"]["served_until"])).alias("served_until"),
        F.array_sort(F.array_distinct(F.array_compact(F.transform("lines", lambda x: x["stay"]["place"])))).alias("places"),
        F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform("lines", lambda x: x["stay"]["npis"]))))).alias("npis"),
    )
    encounter_rid = F.col("_encounter_id")
    stage = stage.withColumn("_encounter_id", natural_id("Encounter", F.col("tenant_id"), F.lit("claim"), F.col("claim_id")))
    encounter = b.reference("Encounter", encounter_rid)

    def practitioner_id(npi):
        return natural_id("Practitioner", F.col("tenant_id"), npi, required=[npi])

    def pointers(x):
        present = F.filter(x["slots"], lambda c: c.isNotNull())
        seqs = F.array_distinct(F.transform(present, lambda c: F.array_position("_codes", c).cast("int")))
        return F.when(F.size(seqs) > 0, seqs)

    def item(x, i):
        return F.struct(
            (i + 1).alias("sequence"),
            x["product"].alias("productOrService"),
            x["revenue"].alias("revenue"),
            x["period"].alias("servicedPeriod"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unitPrice"),
            x["net"].alias("net"),
            pointers(x).alias("diagnosisSequence"),
            F.array(encounter).alias("encounter"),
        )

    claim = stage.select(
        *key,
        "first_service",
        "last_service",
        "h",
        "admitted",
        "discharged",
        "served_until",
        "places",
        "npis",
        "_encounter_id",
        F.transform("_lines", item).alias("items"),
        F.transform("_lines", lambda x, i: F.struct((i + 1).alias("itemSequence"), x["adjudication"].alias("adjudication"))).alias("adjudications"),
        F.transform("_codes", lambda c, i: F.struct((i + 1).cast("int").alias("sequence"), c.alias("diagnosis_code"))).alias("dx"),
    )
    diagnosis = F.transform(
        "dx", lambda x: F.struct(x["sequence"].alias("sequence"), b.concept(ICD10, x["diagnosis_code"]).alias("diagnosisCodeableConcept"))
    )
    h = _h
    member, payer, facility = [clean(h(c)) for c in ["member_id", "insurance_company_id", "rendering_facility_npi"]]
    starts, ends = complete_period(parse_date(h("claim_start_date")), parse_date(h("claim_end_date")))
    # Ids and dates that several resources, and every condition, name are made once, in their own projection.
    claim = claim.withColumns(
        {
            "_patient_id": natural_id("Patient", F.col("tenant_id"), member, required=[member]),
            "_payer_id": natural_id("Organization", F.col("tenant_id"), F.lit("payer"), payer, required=[payer]),
            "_facility_id": natural_id("Organization", F.col("tenant_id"), F.lit("npi"), facility, required=[facility]),
            "_coverage_id": natural_id("Coverage", F.col("tenant_id"), member, payer, required=[member, payer]),
            "_starts": starts,
            "_ends": ends,
        }
    )
    cs, ce = F.col("_starts"), F.col("_ends")
    kind = claim_ops.claim_kind(h("claim_type"))
    patient_rid, payer_rid, facility_rid, coverage_rid = [F.col(c) for c in ["_patient_id", "_payer_id", "_facility_id", "_coverage_id"]]
    principal = clean_upper(h("principal_procedure_code"))
    procedure_rid = natural_id("Procedure", F.col("tenant_id"), F.col("claim_id"), principal)
    claim_body = F.struct(
        F.lit("Claim").alias("resourceType"),
        claim_rid.alias("id"),
        F.array(b.identifier("RI", CLAIM_SYSTEM, F.col("claim_id"))).alias("identifier"),
        F.lit("active").alias("status"),
        b.concept(CLAIM_TYPE_SYSTEM, kind).alias("type"),
        F.lit("claim").alias("use"),
        b.reference("Patient", patient_rid).alias("patient"),
        b.period(F.coalesce(cs, F.col("first_service")), F.coalesce(ce, F.col("last_service"))).alias("billablePeriod"),
        b.reference("Organization", payer_rid).alias("insurer"),
        b.reference("Organization", facility_rid).alias("provider"),
        b.compact(
            F.when(
                clean(h("previous_claim_id")).isNotNull(),
                F.struct(b.reference("Claim", natural_id("Claim", F.col("tenant_id"), clean(h("previous_claim_id")))).alias("claim")),
            )
        ).alias("related"),
        diagnosis.alias("diagnosis"),
        b.compact(F.when(principal.isNotNull(), F.struct(F.lit(1).alias("sequence"), b.concept(ICD10, principal).alias("procedureCodeableConcept")))).alias("procedure"),
        F.array(F.struct(F.lit(1).alias("sequence"), F.lit(True).alias("focal"), b.reference("Coverage", coverage_rid).alias("coverage"))).alias("insurance"),
        F.col("items").alias("item"),
        b.money(to_decimal(h("claim_total_charges"))).alias("total"),
    )
    response_rid = natural_id("ClaimResponse", F.col("tenant_id"), F.col("claim_id"))
    totals = b.compact(
        *[
            F.when(v.isNotNull(), F.struct(b.concept(None, F.lit(cat)).alias("category"), b.money(v).alias("amount")))
            for cat, v in [
                ("submitted", to_decimal(h("claim_total_charges"))),
                ("benefit", to_decimal(h("claim_total_paid"))),
                ("deductible", to_decimal(h("claim_deduct_amount"))),
                ("copay", to_decimal(h("claim_copay_amount"))),
            ]
        ]
    )
    response_body = F.struct(
        F.lit("ClaimResponse").alias("resourceType"),
        response_rid.alias("id"),
        F.lit("active").alias("status"),
        b.concept(CLAIM_TYPE_SYSTEM, kind).alias("type"),
        F.lit("claim").alias("use"),
        F.lit("complete").alias("outcome"),
        h("claim_disposition").alias("disposition"),
        b.reference("Patient", patient_rid).alias("patient"),
        b.reference("Claim", claim_rid).alias("request"),
        b.reference("Organization", payer_rid).alias("insurer"),
        F.col("adjudications").alias("item"),
        totals.alias("total"),
        F.struct(b.money(to_decimal(h("claim_total_paid"))).alias("amount")).alias("payment"),
    )
    gender = gender_code(h("member_gender"))
    patient_body = F.struct(
        F.lit("Patient").alias("resourceType"),
        patient_rid.alias("id"),
        b.compact(b.identifier("RI", MEMBER_SYSTEM, clean(h("member_id"))), b.identifier("MB", MBI_SYSTEM, clean(h("member_mbi")))).alias("identifier"),
        F.array(F.struct(clean(h("member_last_name")).alias("family"), b.compact(clean(h("member_first_name"))).alias("given"))).alias("name"),
        gender.alias("gender"),
        F.date_format(parse_date(h("member_dob")), "yyyy-MM-dd").alias("birthDate"),
        b.compact(F.when(clean(h("member_zip")).isNotNull(), F.struct(clean(h("member_zip")).alias("postalCode")))).alias("address"),
        b.reference("Organization", payer_rid).alias("managingOrganization"),  # the payer keeps the member's records
    )
    payer_body = F.struct(
        F.lit("Organization").alias("resourceType"),
        payer_rid.alias("id"),
        b.compact(b.identifier("RI", PAYER_SYSTEM, clean(h("insurance_company_id")))).alias("identifier"),
        F.array(b.concept("http://terminology.hl7.org/CodeSystem/organization-type", F.lit("pay"))).alias("type"),
        clean(h("insurance_company_name")).alias("name"),
    )
    facility_body = F.struct(
        F.lit("Organization").alias("resourceType"),
        facility_rid.alias("id"),
        b.compact(b.identifier("NPI", NPI_SYSTEM, clean(h("rendering_facility_npi")))).alias("identifier"),
        F.array(b.concept("http://terminology.hl7.org/CodeSystem/organization-type", F.lit("prov"))).alias("type"),
        clean(h("rendering_facility_name")).alias("name"),
    )
    coverage_body = F.struct(
        F.lit("Coverage").alias("resourceType"),
        coverage_rid.alias("id"),
        b.compact(b.identifier("MB", MBI_SYSTEM, clean(h("member_mbi")))).alias("identifier"),
        F.lit("active").alias("status"),
        F.lit("insurance").alias("kind"),
        b.reference("Patient", patient_rid).alias("beneficiary"),
        b.compact(b.reference("Organization", payer_rid)).alias("payor"),
    )
    procedure_body = F.struct(
        F.lit("Procedure").alias("resourceType"),
        procedure_rid.alias("id"),
        F.lit("completed").alias("status"),
        b.concept(ICD10, principal).alias("code"),
        b.reference("Patient", patient_rid).alias("subject"),
        encounter.alias("encounter"),
        b.period(cs, ce).alias("performedPeriod"),
    )
    # A stay's own dates go before those of its services.
    since, until = complete_period(F.coalesce("admitted", "first_service"), F.coalesce("discharged", "served_until"))
    setting = F.when(F.col("admitted").isNotNull(), "IMP").otherwise("AMB")
    places = F.transform("places", lambda place: b.concept(PLACE_OF_SERVICE, place))
    participants = F.transform("npis", lambda npi: F.struct(b.reference("Practitioner", practitioner_id(npi)).alias("individual")))
    encounter_body = res.build_encounter(
        encounter_rid,
        identifier=F.array(b.identifier("VN", CLAIM_SYSTEM, F.col("claim_id"))),
        status="finished",
        type=F.when(F.size("places") > 0, places),
        subject=b.reference("Patient", patient_rid),
        participant=F.when(F.size("npis") > 0, participants),
        period=b.period(since, until),
        serviceProvider=b.reference("Organization", facility_rid),
        **{"class": b.coding("http://terminology.hl7.org/CodeSystem/v3-ActCode", setting)},
    )

    def practitioner(npi):
        rid = practitioner_id(npi)
        body = res.build_practitioner(rid, identifier=F.array(b.identifier("NPI", NPI_SYSTEM, npi)))
        return F.struct(F.lit("Practitioner").alias("resource_type"), rid.alias("resource_id"), b.resource_json(body).alias("resource_json"))

    # One condition per claim diagnosis, on the claim's patient.
    def condition(x):
        rid = natural_id("Condition", F.col("tenant_id"), F.col("claim_id"), x["diagnosis_code"])
        body = F.struct(
            F.lit("Condition").alias("resourceType"),
            rid.alias("id"),
            b.concept("http://terminology.hl7.org/CodeSystem/condition-clinical", F.lit("active")).alias("clinicalStatus"),
            b.concept(ICD10, x["diagnosis_code"]).alias("code"),
            b.reference("Patient", patient_rid).alias("subject"),
            encounter.alias("encounter"),
        )
        return F.struct(F.lit("Condition").alias("resource_type"), rid.alias("resource_id"), b.resource_json(body).alias("resource_json"))

    return _many_rows(
        claim,
        "tenant_id",
        bundle,
        [
            ("Claim", claim_rid, claim_body),
            ("ClaimResponse", response_rid, response_body),
            ("Patient", patient_rid, patient_body),
            ("Organization", payer_rid, payer_body),
            ("Organization", facility_rid, facility_body),
            ("Coverage", coverage_rid, coverage_body),
            ("Procedure", procedure_rid, procedure_body, principal.isNotNull()),
            ("Encounter", encounter_rid, encounter_body),
        ],
        extra=F.concat(
            F.transform(F.coalesce("dx", F.array().cast("array<struct<sequence:int,diagnosis_code:string>>")), condition),
            F.transform("npis", practitioner),
        ),
        as_bundles=as_bundles,
    )


# -- pharmacy claims -------------------------------------------------------------


def rx_claim_resources(rx: DataFrame) -> DataFrame:
    """Patient, payer, coverage, prescriber, medications, requests, claim and response per pharmacy claim."""
    key = claim_ops.CLAIM_KEY
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("rx"), F.col("claim_id"))
    ndc = clean(F.regexp_replace("drug_ndc_code", "-", ""))
    n = line_order(F.col("line_number"))
    w = Window.partitionBy(*key).orderBy(n.isNull(), n, F.col("row_id"))
    lines = rx.withColumn("seq", F.row_number().over(w))
    patient_rid = _patient_ids()
    drug = F.coalesce(ndc, clean("drug_ndc_desc"))  # drugs without a code are told apart by their names
    med_rid = natural_id("Medication", F.col("tenant_id"), drug, required=[drug])
    req_rid = natural_id("MedicationRequest", F.col("tenant_id"), F.col("claim_id"), clean("prescription_number"), ndc)
    prac_rid = natural_id("Practitioner", F.col("tenant_id"), clean("render_prescriber_npi"), required=[clean("render_prescriber_npi")])
    claim_rid = natural_id("Claim", F.col("tenant_id"), F.lit("rx"), F.col("claim_id"))
    payer_rid = _payer_id()
    coverage_rid = natural_id("Coverage", F.col("tenant_id"), clean("member_id"), clean("insurance_company_id"), required=[clean("member_id"), clean("insurance_company_id")])
    med_body = F.struct(
        F.lit("Medication").alias("resourceType"), med_rid.alias("id"),
        b.concept(NDC, ndc, clean("drug_ndc_desc")).alias("code")
    )
    req_body = F.struct(
        F.lit("MedicationRequest").alias("resourceType"), req_rid.alias("id"),
        b.compact(b.identifier("RI", "urn:src:prescription", clean("prescription_number"))).alias("identifier"),
        F.lit("completed").alias("status"), F.lit("order").alias("intent"),
        b.concept(NDC, ndc).alias("medicationCodeableConcept"),
        b.reference("Medication", med_rid).alias("medicationReference"),
        b.reference("Patient", patient_rid).alias("subject"),
        F.date_format(parse_date("prescription_date"), "yyyy-MM-dd").alias("authoredOn"),
        b.reference("Practitioner", prac_rid).alias("requester"),
        F.struct(
            F.struct(to_double("drug_quantity").alias("value")).alias("quantity"),
            F.struct(to_int("days_supply").cast("double").alias("value"), F.lit("days").alias("unit")).alias("expectedSupplyDuration"),
        ).alias("dispenseRequest"),
    )
    prac_body = F.struct(
        F.lit("Practitioner").alias("resourceType"), prac_rid.alias("id"),
        b.compact(b.identifier("NPI", NPI_SYSTEM, clean("render_prescriber_npi"))).alias("identifier"),
        F.array(F.struct(clean("render_prescriber_last_name").alias("family"), b.compact(clean("render_prescriber_first_name")).alias("given"))).alias("name"),
    )
    item = F.struct(
        F.col("seq").alias("sequence"), b.concept(NDC, ndc).alias("productOrService"),
        F.struct(to_double("drug_quantity").alias("value")).alias("quantity"), b.money(to_decimal("line_amount_paid")).alias("net"),
    )
    per_claim = lines.groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("seq", item.alias("i")))), lambda x: x["i"]).alias("items"),
        F.min_by(F.struct(*[F.col(c) for c in rx.columns if c not in key]), F.struct(n.isNull(), n, F.col("row_id"))).alias("h"),
        F.min_by(req_rid, F.struct(n.isNull(), n, F.col("row_id"))).alias("first_request"),
    )
    h = _h
    p_rid = natural_id("Patient", F.col("tenant_id"), clean(h("member_id")), required=[clean(h("member_id"))])
    claim_body = F.struct(
        F.lit("Claim").alias("resourceType"), claim_rid.alias("id"),
        F.array(b.identifier("RI", CLAIM_SYSTEM, F.col("claim_id"))).alias("identifier"),
        F.lit("active").alias("status"), b.concept(CLAIM_TYPE_SYSTEM, F.lit("pharmacy")).alias("type"), F.lit("claim").alias("use"),
        b.reference("Patient", p_rid).alias("patient"),
        b.period(parse_date(h("claim_start_date")), parse_date(h("claim_start_date"))).alias("billablePeriod"),
        b.reference("Organization", _payer_id(payer=h("insurance_company_id"))).alias("insurer"),
        b.reference("MedicationRequest", F.col("first_request")).alias("prescription"),
        F.col("items").alias("item"),
    )
    resp_rid = natural_id("ClaimResponse", F.col("tenant_id"), F.lit("rx"), F.col("claim_id"))
    resp_body = F.struct(
        F.lit("ClaimResponse").alias("resourceType"), resp_rid.alias("id"), F.lit("active").alias("status"),
        F.lit("complete").alias("outcome"), b.reference("Patient", p_rid).alias("patient"), b.reference("Claim", claim_rid).alias("request"),
        F.struct(b.money(to_decimal(h("claim_total_paid"))).alias("amount"), F.date_format(parse_date(h("claim_paid_date")), "yyyy-MM-dd").alias("date")).alias("payment"),
    )
    patient_body = F.struct(
        F.lit("Patient").alias("resourceType"), patient_rid.alias("id"),
        b.compact(b.identifier("RI", MEMBER_SYSTEM, clean("member_id")), b.identifier("MB", MBI_SYSTEM, clean("member_mbi"))).alias("identifier"),
        gender_code("member_gender").alias("gender"), F.date_format(parse_date("member_dob"), "yyyy-MM-dd").alias("birthDate"),
    )
    payer_body = F.struct(
        F.lit("Organization").alias("resourceType"), payer_rid.alias("id"),
        b.compact(b.identifier("RI", PAYER_SYSTEM, clean("insurance_company_id"))).alias("identifier"),
        F.array(b.concept("http://terminology.hl7.org/CodeSystem/organization-type", F.lit("pay"))).alias("type"),
        clean("insurance_company_name").alias("name"),
    )
    coverage_body = F.struct(
        F.lit("Coverage").alias("resourceType"), coverage_rid.alias("id"), F.lit("active").alias("status"), F.lit("insurance").alias("kind"),
        b.reference("Patient", patient_rid).alias("beneficiary"), b.compact(b.reference("Organization", payer_rid)).alias("payor"),
    )
    per_line = _many_rows(
        lines,
        "tenant_id",
        bundle,
        [
            ("Medication", med_rid, med_body),
            ("MedicationRequest", req_rid, req_body),
            ("Practitioner", prac_rid, prac_body),
            ("Patient", patient_rid, patient_body),
            ("Organization", payer_rid, payer_body),
            ("Coverage", coverage_rid, coverage_body),
        ],
    )
    claims = _many_rows(per_claim, "tenant_id", bundle, [("Claim", claim_rid, claim_body), ("ClaimResponse", resp_rid, resp_body)])
    return per_line.unionByName(claims).transform(distinct_resources)


# -- member roster ------------------------------------------------------------------


def member_roster_resources(roster: DataFrame) -> DataFrame:
    """Payer organizations, practitioners, patients and coverages of roster batches whose keys are complete.

    The roster is resent every month; a member's latest row (load time, then
    row id) gives the patient.  Batches with a blank key yield nothing.
    """
    ok = quality_ops.passing_batches(roster)
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("member"), clean("member_id"))
    latest = ok.groupBy("tenant_id", "member_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in roster.columns if c not in ("tenant_id", "member_id")]), F.struct("created_ts", "row_id")).alias("m")
    ).select("tenant_id", "member_id", "m.*")
    patient_rid = _patient_ids()
    payer_rid = _payer_id()
    prac_rid = natural_id("Practitioner", F.col("tenant_id"), clean("physician_npi"), required=[clean("physician_npi")])
    coverage_rid = natural_id("Coverage", F.col("tenant_id"), clean("member_id"), clean("insurance_company_id"), required=[clean("member_id"), clean("insurance_company_id")])
    d = roster_ops.standardize_demographics(latest.select("row_id", "member_gender", "member_race_code", "member_deceased_flag", "member_marital_status"))
    people = latest.join(d, "row_id")
    patient_body = F.struct(
        F.lit("Patient").alias("resourceType"), patient_rid.alias("id"),
        b.compact(
            b.identifier("RI", MEMBER_SYSTEM, clean("member_id")), b.identifier("MB", MBI_SYSTEM, clean("member_mbi")),
            b.identifier("MA", "urn:src:medicaid", clean("member_medicaid_id")), b.identifier("SN", "urn:src:sn", clean("subscriber_id")),
            b.identifier("SS", "http://hl7.org/fhir/sid/us-ssn", clean("member_ssn")),
        ).alias("identifier"),
        F.array(F.struct(F.initcap(clean("member_last_name")).alias("family"), b.compact(F.initcap(clean("member_first_name"))).alias("given"))).alias("name"),
        F.col("gender").alias("gender"),
        F.date_format(F.col("member_dob"), "yyyy-MM-dd").alias("birthDate"),
        F.col("deceased").alias("deceasedBoolean"),
        b.concept("http://terminology.hl7.org/CodeSystem/v3-MaritalStatus", F.col("marital_status")).alias("maritalStatus"),
        F.array(F.struct(b.compact(clean("member_address_line_1")).alias("line"), clean("member_city").alias("city"), F.upper(clean("member_state")).alias("state"), F.substring(clean("member_zip"), 1, 5).alias("postalCode"))).alias("address"),
        b.compact(b.reference("Practitioner", prac_rid)).alias("generalPractitioner"),
        b.reference("Organization", payer_rid).alias("managingOrganization"),  # the payer keeps the roster's records
    )
    # Payers and practitioners are chosen once per key (a fixed row among the
    # monthly copies) and joined to their members by id, so every member's
    # bundle carries the payer and practitioner its patient and coverage name.
    payers = roster_ops.roster_payers(ok).select(
        F.col("tenant_id").alias("_payer_tenant"),
        natural_id("Organization", F.col("tenant_id"), F.lit("payer"), F.col("insurance_company_id")).alias("_payer_rid"),
        F.col("insurance_company_id").alias("_payer_key"),
        F.col("payer_name").alias("_payer_name"),
    )
    pracs = roster_ops.roster_physicians(ok).select(
        F.col("tenant_id").alias("_prac_tenant"),
        natural_id("Practitioner", F.col("tenant_id"), F.col("physician_npi")).alias("_prac_rid"),
        F.col("physician_npi").alias("_prac_npi"),
        F.col("first_name").alias("_prac_first"),
        F.col("last_name").alias("_prac_last"),
    )
    members = (
        people.withColumn("_payer_rid", payer_rid)
        .withColumn("_prac_rid", prac_rid)
        .join(payers, "_payer_rid", "left")
        .join(pracs, "_prac_rid", "left")
    )
    payer_body = F.struct(
        F.lit("Organization").alias("resourceType"), F.col("_payer_rid").alias("id"),
        b.compact(b.identifier("RI", PAYER_SYSTEM, F.col("_payer_key"))).alias("identifier"),
        F.array(b.concept("http://terminology.hl7.org/CodeSystem/organization-type", F.lit("pay"))).alias("type"),
        F.col("_payer_name").alias("name"),
    )
    prac_body = F.struct(
        F.lit("Practitioner").alias("resourceType"), F.col("_prac_rid").alias("id"),
        F.array(b.identifier("NPI", NPI_SYSTEM, F.col("_prac_npi"))).alias("identifier"),
        F.array(F.struct(F.trim("_prac_last").alias("family"), b.compact(F.trim("_prac_first")).alias("given"))).alias("name"),
    )
    coverage_body = F.struct(
        F.lit("Coverage").alias("resourceType"), coverage_rid.alias("id"),
        b.compact(b.identifier("MB", MBI_SYSTEM, clean("member_mbi"))).alias("identifier"),
        F.lit("active").alias("status"), F.lit("insurance").alias("kind"), clean("subscriber_id").alias("subscriberId"),
        b.reference("Patient", patient_rid).alias("beneficiary"), b.compact(b.reference("Organization", payer_rid)).alias("payor"),
        b.period(F.col("insurance_effective_date").cast("date"), F.col("insurance_end_date").cast("date")).alias("period"),
        b.compact(F.when(clean("insurance_group_plan_id").isNotNull(), F.struct(b.concept(None, F.lit("plan")).alias("type"), clean("insurance_group_plan_id").alias("value")))).alias("class"),
    )
    per_member = _many_rows(
        members,
        "tenant_id",
        bundle,
        [
            ("Patient", patient_rid, patient_body),
            ("Coverage", coverage_rid, coverage_body),
            ("Organization", F.col("_payer_rid"), payer_body, F.col("_payer_key").isNotNull()),
            ("Practitioner", F.col("_prac_rid"), prac_body, F.col("_prac_npi").isNotNull()),
        ],
    )
    # Payers and practitioners that only earlier roster rows name still become
    # resources, each in a bundle of its own.
    named_payers = members.select("_payer_rid").distinct()
    named_pracs = members.select("_prac_rid").distinct()
    other_payers = payers.join(named_payers, "_payer_rid", "left_anti").withColumn("tenant_id", F.col("_payer_tenant"))
    other_pracs = pracs.join(named_pracs, "_prac_rid", "left_anti").withColumn("tenant_id", F.col("_prac_tenant"))
    lone_payers = _many_rows(
        other_payers, "tenant_id", stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("payer"), F.col("_payer_key")),
        [("Organization", F.col("_payer_rid"), payer_body)],
    )
    lone_pracs = _many_rows(
        other_pracs, "tenant_id", stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("practitioner"), F.col("_prac_npi")),
        [("Practitioner", F.col("_prac_rid"), prac_body)],
    )
    return per_member.unionByName(lone_payers).unionByName(lone_pracs)


# -- HL7 admissions and X12 claims -----------------------------------------------------


def hl7_admission_resources(messages: DataFrame) -> DataFrame:
    """Patient, encounter and conditions of every HL7 admission message, with the patient's
    allergies, coverages and related persons."""
    segs = message_ops.hl7_segments(messages)
    enc = message_ops.hl7_admission_encounters(segs).drop("patient_mrn").join(messages.select("file_id", "tenant_id"), "file_id")
    enc = enc.join(_message_patient(segs), ["file_id", "message_index"], "left")
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.col("file_id"), F.col("message_index"))
    patient_rid = _hl7_patient_id()
    enc_rid = natural_id("Encounter", F.col("tenant_id"), F.col("encounter_key"))
    prac_rid = natural_id("Practitioner", F.col("tenant_id"), F.col("attending_npi"), required=[F.col("attending_npi")])
    classes = F.create_map(F.lit("I"), F.lit("IMP"), F.lit("E"), F.lit("EMER"), F.lit("O"), F.lit("AMB"))
    enc_body = F.struct(
        F.lit("Encounter").alias("resourceType"), enc_rid.alias("id"),
        F.array(b.identifier("VN", "urn:hl7:visit", F.col("encounter_key"))).alias("identifier"),
        F.lit("in-progress").alias("status"),
        F.struct(F.coalesce(classes[F.col("patient_class")], F.col("patient_class")).alias("code")).alias("class"),
        b.reference("Patient", patient_rid).alias("subject"),
        F.when(F.col("admit_ts").isNotNull(), F.struct(F.date_format(F.col("admit_ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("start"))).alias("period"),
        b.compact(F.when(prac_rid.isNotNull(), F.struct(b.reference("Practitioner", prac_rid).alias("individual")))).alias("participant"),
        F.transform("diagnosis_codes", lambda c: F.struct(b.reference("Condition", natural_id("Condition", F.col("tenant_id"), F.col("encounter_key"), c)).alias("condition"))).alias("diagnosis"),
    )
    patient_body = _hl7_patient(patient_rid)
    prac_body = F.struct(F.lit("Practitioner").alias("resourceType"), prac_rid.alias("id"), F.array(b.identifier("NPI", NPI_SYSTEM, F.col("attending_npi"))).alias("identifier"))
    conds = enc.select("*", F.explode("diagnosis_codes").alias("code"))
    cond_rid = natural_id("Condition", F.col("tenant_id"), F.col("encounter_key"), F.col("code"))
    cond_body = F.struct(
        F.lit("Condition").alias("resourceType"), cond_rid.alias("id"), b.concept(ICD10, F.col("code")).alias("code"),
        b.reference("Patient", patient_rid).alias("subject"), b.reference("Encounter", enc_rid).alias("encounter"),
    )
    out = [
        _rows(enc, "tenant_id", bundle, "Encounter", enc_rid, enc_body),
        _rows(enc, "tenant_id", bundle, "Patient", patient_rid, patient_body),
        _rows(enc, "tenant_id", bundle, "Practitioner", prac_rid, prac_body),
        _rows(conds, "tenant_id", bundle, "Condition", cond_rid, cond_body),
        _side_resources(segs.filter(F.col("message_type") == "ADT^A01"), messages),
    ]
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


# Result interpretation flags of HL7 observations.
INTERPRETATION_SYSTEM = "http://terminology.hl7.org/CodeSystem/v3-ObservationInterpretation"
LOINC = "http://loinc.org"
CVX = "http://hl7.org/fhir/sid/cvx"
# HL7 result status (OBX-11) to observation status.
RESULT_STATUS = {"F": "final", "P": "preliminary", "C": "corrected", "X": "cancelled", "R": "registered"}
# RXA-20 completion status to immunization status.
COMPLETION_STATUS = {"CP": "completed", "PA": "completed", "RE": "not-done", "NA": "not-done"}


# HL7 administrative sex (PID-8) to FHIR gender.
HL7_GENDER = {"M": "male", "F": "female", "O": "other", "U": "unknown", "A": "other", "N": "unknown"}


def _message_patient(segments: DataFrame) -> DataFrame:
    """Patient of every HL7 message from its first PID: record number (PID-3, first
    repetition, component 1), family and given name (PID-5), birth date (PID-7)
    and sex (PID-8)."""
    pid = segments.filter(F.col("segment_type") == "PID")
    name = message_ops.first_repetition(message_ops.field(5))
    person = F.struct(
        message_ops.component(message_ops.first_repetition(message_ops.field(3)), 1).alias("patient_mrn"),
        clean(message_ops.component(message_ops.first_repetition(message_ops.field(3)), 4)).alias("authority"),
        message_ops.component(name, 1).alias("family"),
        message_ops.component(name, 2).alias("given"),
        parse_compact_date(F.substring(message_ops.field(7), 1, 8)).alias("birth_date"),
        message_ops.field(8).alias("sex"),
    )
    first = pid.groupBy("file_id", "message_index").agg(F.min_by(person, F.col("segment_index")).alias("p"))
    return first.select("file_id", "message_index", "p.*")


def _hl7_patient_id():
    """Id of a message's patient: a record number is unique only within its assigning authority."""
    return natural_id("Patient", F.col("tenant_id"), F.lit("mrn"), F.col("authority"), F.col("patient_mrn"), required=[F.col("patient_mrn")])


def _hl7_patient(patient_rid):
    """Patient resource of an HL7 message row carrying the columns of :func:`_message_patient`."""
    blank = F.lit(None).cast("string")
    family = F.when(F.trim("family") != "", F.col("family")).otherwise(blank)
    given = F.when(F.trim("given") != "", F.col("given")).otherwise(blank)
    return res.build_patient(
        patient_rid,
        identifier=b.compact(b.identifier("MR", F.concat_ws(":", F.lit("urn:hl7:mrn"), "authority"), F.col("patient_mrn"))),
        name=b.compact(F.when(family.isNotNull() | given.isNotNull(), F.struct(family.alias("family"), b.compact(given).alias("given")))),
        gender=decode_status(F.col("sex"), HL7_GENDER),
        birthDate=F.date_format("birth_date", "yyyy-MM-dd"),
    )


def _side_resources(segments: DataFrame, messages: DataFrame, with_patient: bool = False) -> DataFrame:
    """Allergies, coverages with their payers, and related persons that messages carry beside
    their main content, linked to the message's patient and in the message's bundle.

    Equal segments of a message are one resource.  Without a patient's record number there is
    nobody to link to, so such a message gives none.  ``with_patient`` adds the patient, for
    messages whose main content may be missing.
    """
    told = ["resource_type", "code", "text", "category", "criticality", "reaction"]
    side = party_ops.side_segments(segments).select("file_id", "message_index", *told).distinct()
    rows = side.join(_message_patient(segments), ["file_id", "message_index"]).join(messages.select("file_id", "tenant_id"), "file_id")
    rows = rows.withColumn("_patient_id", _hl7_patient_id()).filter(F.col("_patient_id").isNotNull())
    # A payer that a message names in several ways keeps one name.
    payer_names = Window.partitionBy("file_id", "message_index", "resource_type", "code")
    rows = rows.withColumns({"_id": stable_id("tenant_id", "_patient_id", *told), "_payer_name": F.min("text").over(payer_names)})
    c = F.col
    is_a = {kind: c("resource_type") == kind for kind in party_ops.SIDE_SEGMENTS.values()}
    patient, rid = b.reference("Patient", c("_patient_id")), c("_id")
    payer_rid = natural_id("Organization", c("tenant_id"), F.lit("payer"), c("code"), required=["code"])
    worded = F.when(F.coalesce("code", "text").isNotNull(), F.struct(b.compact(b.coding(None, c("code"))).alias("coding"), c("text").alias("text")))
    allergy = res.build_allergy_intolerance(
        rid,
        category=b.compact(c("category")),
        criticality=c("criticality"),
        code=worded,
        patient=patient,
        reaction=b.compact(F.when(c("reaction").isNotNull(), F.struct(F.array(F.struct(c("reaction").alias("text"))).alias("manifestation")))),
    )
    plan = F.struct(b.concept("http://terminology.hl7.org/CodeSystem/coverage-class", F.lit("plan")).alias("type"), c("category").alias("value"))
    coverage = res.build_coverage(
        rid,
        status="active",
        beneficiary=patient,
        payor=b.compact(b.reference("Organization", payer_rid)),
        **{"class": b.compact(F.when(c("category").isNotNull(), plan))},
    ).withField("kind", F.lit("insurance"))
    payer = res.build_organization(
        payer_rid,
        identifier=b.compact(b.identifier("RI", PAYER_SYSTEM, c("code"))),
        type=F.array(b.concept(ORG_TYPE_SYSTEM, F.lit("pay"))),
        name=c("_payer_name"),
    )
    contact = res.build_related_person(
        rid,
        patient=patient,
        relationship=b.compact(b.concept("http://terminology.hl7.org/CodeSystem/v2-0063", c("code"))),
        name=b.compact(F.when(c("text").isNotNull(), F.struct(c("text").alias("text")))),
    )
    first_of_payer = F.row_number().over(payer_names.orderBy("_id")) == 1
    first_of_message = F.row_number().over(Window.partitionBy("file_id", "message_index").orderBy("_id")) == 1
    rows = rows.withColumns({"_names_payer": first_of_payer, "_names_patient": first_of_message})
    specs = [
        ("AllergyIntolerance", rid, allergy, is_a["AllergyIntolerance"]),
        ("Coverage", rid, coverage, is_a["Coverage"]),
        ("Organization", payer_rid, payer, is_a["Coverage"] & c("_names_payer")),
        ("RelatedPerson", rid, contact, is_a["RelatedPerson"]),
    ]
    if with_patient:
        specs.append(("Patient", c("_patient_id"), _hl7_patient(c("_patient_id")), c("_names_patient")))
    return _many_rows(rows, "tenant_id", stable_id(F.lit("Bundle"), c("tenant_id"), c("file_id"), c("message_index")), specs)


def hl7_result_resources(messages: DataFrame) -> DataFrame:
    """Service requests (one per order) and observations (one per result) of HL7 result
    messages; each observation is based on the order it follows and belongs to the
    message's patient, as do its allergies, coverages and related persons.  One bundle per
    message."""
    segs = message_ops.hl7_segments(messages)
    files = messages.select("file_id", "tenant_id")
    results = message_ops.hl7_results(segs)
    placed = segs.filter(F.col("segment_type") == "OBX").select("file_id", "segment_index", "message_index")
    rows = results.join(placed, ["file_id", "segment_index"]).join(_message_patient(segs), ["file_id", "message_index"], "left").join(files, "file_id")
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.col("file_id"), F.col("message_index"))
    patient_rid = _hl7_patient_id()
    order_rid = natural_id("ServiceRequest", F.col("tenant_id"), F.col("authority"), F.col("patient_mrn"), F.col("order_id"), required=[F.col("order_id")])
    obs_rid = natural_id("Observation", F.col("tenant_id"), F.col("file_id"), F.col("segment_index"))
    status = F.coalesce(decode_status(F.col("status"), RESULT_STATUS), F.lit("unknown"))
    observation = res.build_observation(
        obs_rid,
        status=status,
        code=b.concept(LOINC, F.col("code"), F.col("name")),
        subject=b.reference("Patient", patient_rid),
        valueQuantity=F.when(F.col("value_number").isNotNull(), F.struct(F.col("value_number").alias("value"), F.col("unit").alias("unit"))),
        valueString=F.when(F.col("value_number").isNull(), F.col("value_text")),
        interpretation=b.compact(b.concept(INTERPRETATION_SYSTEM, F.col("interpretation"))),
        referenceRange=b.compact(
            F.when(
                F.col("range_low").isNotNull(),
                F.struct(F.struct(F.col("range_low").alias("value")).alias("low"), F.struct(F.col("range_high").alias("value")).alias("high")),
            )
        ),
    ).withField("basedOn", b.compact(b.reference("ServiceRequest", order_rid)))
    order = res.build_service_request(
        order_rid,
        identifier=b.compact(b.identifier("PLAC", "urn:hl7:placer", F.col("order_id"))),
        status=F.lit("completed"),
        intent=F.lit("order"),
        subject=b.reference("Patient", patient_rid),
    )
    patient = _hl7_patient(patient_rid)
    return _many_rows(
        rows,
        "tenant_id",
        bundle,
        [("Observation", obs_rid, observation), ("ServiceRequest", order_rid, order), ("Patient", patient_rid, patient)],
    ).unionByName(_side_resources(segs.filter(F.col("message_type") == "ORU^R01"), messages, with_patient=True)).transform(distinct_resources)


def hl7_vaccination_resources(messages: DataFrame) -> DataFrame:
    """One immunization per administered vaccine of HL7 vaccination messages, with its
    patient and the patient's allergies, coverages and related persons; one bundle per
    message."""
    segs = message_ops.hl7_segments(messages)
    vax = message_ops.hl7_vaccinations(segs)
    placed = segs.filter(F.col("segment_type") == "RXA").select("file_id", "segment_index", "message_index")
    rows = (
        vax.drop("patient_mrn")
        .join(placed, ["file_id", "segment_index"])
        .join(_message_patient(segs), ["file_id", "message_index"], "left")
        .join(messages.select("file_id", "tenant_id"), "file_id")
    )
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.col("file_id"), F.col("message_index"))
    patient_rid = _hl7_patient_id()
    imm_rid = natural_id("Immunization", F.col("tenant_id"), F.col("file_id"), F.col("segment_index"))
    immunization = res.build_immunization(
        imm_rid,
        status=F.coalesce(decode_status(F.col("completion"), COMPLETION_STATUS), F.lit("completed")),
        vaccineCode=b.concept(CVX, F.col("vaccine_code")),
        patient=b.reference("Patient", patient_rid),
        occurrenceDateTime=F.date_format(F.col("administered_ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        lotNumber=F.col("lot"),
        manufacturer=F.when(F.col("manufacturer").isNotNull(), F.struct(F.col("manufacturer").alias("display"))),
        site=b.concept("http://terminology.hl7.org/CodeSystem/v3-ActSite", F.col("site")),
        route=b.concept("http://terminology.hl7.org/CodeSystem/v3-RouteOfAdministration", F.col("route")),
        doseQuantity=F.when(F.col("dose").isNotNull(), F.struct(F.col("dose").alias("value"), F.col("dose_unit").alias("unit"))),
    )
    patient = _hl7_patient(patient_rid)
    return _many_rows(
        rows, "tenant_id", bundle, [("Immunization", imm_rid, immunization), ("Patient", patient_rid, patient)]
    ).unionByName(_side_resources(segs.filter(F.col("message_type") == "VXU^V04"), messages, with_patient=True)).transform(distinct_resources)


def decode_status(c, vocabulary: dict):
    """Status text looked up in a literal vocabulary after trimming and upper-casing."""
    return F.create_map(*[F.lit(x) for kv in vocabulary.items() for x in kv])[F.upper(F.trim(c))]


ORG_TYPE_SYSTEM = "http://terminology.hl7.org/CodeSystem/organization-type"
TAX_SYSTEM = "urn:oid:2.16.840.1.113883.4.4"
PRACTICE_SYSTEM = "urn:src:practice"


def practice_roster_resources(staged: DataFrame) -> DataFrame:
    """Practice and payer organizations of staged practice rosters, linked by an
    affiliation keyed on payer id and practice tax id; one bundle per practice.

    The tenant is read from the landed path.  Rows repeated across files give
    the same ids, so their resources collapse.
    """
    from careloom.sources.landing import path_parts

    rows = staged.withColumn("tenant_id", path_parts()["tenant"]).filter(F.col("practice_id").isNotNull())
    practice_rid = natural_id("Organization", F.col("tenant_id"), F.lit("practice"), F.col("practice_id"))
    payer_rid = natural_id("Organization", F.col("tenant_id"), F.lit("payer"), F.col("payer_id"), required=[F.col("payer_id")])
    affiliation_rid = natural_id("OrganizationAffiliation", F.col("tenant_id"), F.col("payer_id"), F.col("tax_id"))
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("practice"), F.col("practice_id"))
    address = b.compact(
        F.when(
            F.coalesce(F.col("address_line_1"), F.col("city"), F.col("state"), F.col("zip")).isNotNull(),
            F.struct(
                b.compact(F.col("address_line_1")).alias("line"),
                F.col("city").alias("city"),
                F.upper(F.col("state")).alias("state"),
                F.col("zip").alias("postalCode"),
            ),
        )
    )
    practice = res.build_organization(
        practice_rid,
        identifier=b.compact(b.identifier("RI", PRACTICE_SYSTEM, F.col("practice_id")), b.identifier("TAX", TAX_SYSTEM, F.col("tax_id"))),
        active=F.lit(True),
        type=F.array(b.concept(ORG_TYPE_SYSTEM, F.lit("prov"))),
        name=F.col("practice_name"),
        address=address,
    )
    payer = res.build_organization(
        payer_rid,
        identifier=b.compact(b.identifier("RI", PAYER_SYSTEM, F.col("payer_id"))),
        active=F.lit(True),
        type=F.array(b.concept(ORG_TYPE_SYSTEM, F.lit("pay"))),
    )
    affiliation = res.build_organization_affiliation(
        affiliation_rid,
        active=F.lit(True),
        organization=b.reference("Organization", payer_rid),
        participatingOrganization=b.reference("Organization", practice_rid),
    )
    return _many_rows(
        rows,
        "tenant_id",
        bundle,
        [
            ("Organization", practice_rid, practice),
            ("Organization", payer_rid, payer),
            ("OrganizationAffiliation", affiliation_rid, affiliation, F.col("tax_id").isNotNull()),
        ],
    ).transform(distinct_resources)


def x12_claim_resources(messages: DataFrame) -> DataFrame:
    """Every 837 claim with its lines and diagnoses, its patient, coverage, payer and billing
    provider; one bundle per claim.  A claim without service lines is kept."""
    segs = message_ops.x12_segments(messages)
    lines = message_ops.x12_claim_lines(segs)
    dx = message_ops.x12_claim_diagnoses(segs)
    files = messages.select("file_id", "tenant_id")
    key = ["file_id", "claim_id"]
    items = lines.groupBy(*key).agg(
        F.min("service_start").alias("start"),
        F.max(F.coalesce("service_end", "service_start")).alias("end"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("line_number", "procedure", "modifiers", "charge", "units", "service_start", "service_end"))),
            lambda x: F.struct(
                x["line_number"].alias("sequence"),
                b.concept(CPT, x["procedure"]).alias("productOrService"),
                F.transform(x["modifiers"], lambda m: b.concept("urn:modifier", m)).alias("modifier"),
                F.struct(x["units"].alias("value")).alias("quantity"),
                b.money(x["charge"]).alias("net"),
                b.period(x["service_start"], x["service_end"]).alias("servicedPeriod"),
            ),
        ).alias("items"),
    )
    diags = dx.groupBy(*key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("sequence", "diagnosis_code", "principal"))),
            lambda x: F.struct(x["sequence"].alias("sequence"), b.concept(ICD10, x["diagnosis_code"]).alias("diagnosisCodeableConcept")),
        ).alias("diagnosis")
    )
    parties = party_ops.x12_claim_parties(segs).filter(F.col("claim_id").isNotNull())
    claims = parties.join(items, key, "left").join(diags, key, "left").join(files, "file_id")
    c = F.col
    bundle = stable_id(F.lit("Bundle"), c("tenant_id"), c("file_id"), c("claim_id"))
    patient_rid = natural_id("Patient", c("tenant_id"), F.lit("subscriber"), c("subscriber_id"), required=["subscriber_id"])
    payer_rid = natural_id("Organization", c("tenant_id"), F.lit("payer"), c("payer_id"), required=["payer_id"])
    billing_rid = natural_id("Organization", c("tenant_id"), F.lit("npi"), c("billing_npi"), required=["billing_npi"])
    coverage_rid = natural_id("Coverage", c("tenant_id"), c("subscriber_id"), c("payer_id"), required=["subscriber_id", "payer_id"])
    claim_rid = natural_id("Claim", c("tenant_id"), F.lit("837"), c("claim_id"))
    patient, payer = b.reference("Patient", patient_rid), b.reference("Organization", payer_rid)
    cover = F.struct(F.lit(1).alias("sequence"), F.lit(True).alias("focal"), b.reference("Coverage", coverage_rid).alias("coverage"))
    claim_body = res.build_claim(
        claim_rid,
        identifier=F.array(b.identifier("RI", CLAIM_SYSTEM, c("claim_id"))),
        status="active",
        type=b.concept(CLAIM_TYPE_SYSTEM, F.lit("professional")),
        use="claim",
        patient=patient,
        billablePeriod=b.period("start", "end"),
        insurer=payer,
        provider=b.reference("Organization", billing_rid),
        diagnosis=c("diagnosis"),
        insurance=b.compact(F.when(coverage_rid.isNotNull(), cover)),
        item=c("items"),
    )
    named = F.coalesce("subscriber_last_name", "subscriber_first_name").isNotNull()
    patient_body = res.build_patient(
        patient_rid,
        identifier=F.array(b.identifier("MB", MBI_SYSTEM, c("subscriber_id"))),
        name=b.compact(F.when(named, F.struct(c("subscriber_last_name").alias("family"), b.compact(c("subscriber_first_name")).alias("given")))),
        gender=c("gender"),
        birthDate=F.date_format("birth_date", "yyyy-MM-dd"),
        managingOrganization=payer,  # the payer keeps the subscriber's records
    )
    coverage_body = res.build_coverage(
        coverage_rid,
        identifier=F.array(b.identifier("MB", MBI_SYSTEM, c("subscriber_id"))),
        status="active",
        subscriberId=c("subscriber_id"),
        beneficiary=patient,
        payor=b.compact(payer),
    ).withField("kind", F.lit("insurance"))

    def organization(rid, identifier, kind: str, name: str):
        return res.build_organization(rid, identifier=F.array(identifier), type=F.array(b.concept(ORG_TYPE_SYSTEM, F.lit(kind))), name=c(name))

    return _many_rows(
        claims,
        "tenant_id",
        bundle,
        [
            ("Claim", claim_rid, claim_body),
            ("Patient", patient_rid, patient_body),
            ("Coverage", coverage_rid, coverage_body),
            ("Organization", payer_rid, organization(payer_rid, b.identifier("RI", PAYER_SYSTEM, c("payer_id")), "pay", "payer_name")),
            ("Organization", billing_rid, organization(billing_rid, b.identifier("NPI", NPI_SYSTEM, c("billing_npi")), "prov", "billing_name")),
        ],
    )


# -- landed program files -------------------------------------------------------------


def _mbi(use: str, value, start, end):
    return F.struct(
        F.lit(use).alias("use"),
        b.concept(None, F.lit("MB")).alias("type"),
        F.lit(MBI_SYSTEM).alias("system"),
        value.alias("value"),
        b.period(start, end).alias("period"),
    )


def previous_identifiers(crosswalk: DataFrame) -> DataFrame:
    """(tenant, crnt_num, prev): the previous MBIs of every current one in the shared-savings crosswalk."""
    return crosswalk.filter(F.col("crnt_num").isNotNull()).groupBy("tenant", "crnt_num").agg(
        F.sort_array(F.collect_set(F.struct("prvs_num", "prvs_id_efctv_dt", "prvs_id_obslt_dt"))).alias("prev")
    )


def current_and_old_mbi(current):
    """The current MBI, then each previous one of ``prev`` as an old identifier."""
    usual = F.array(_mbi("usual", current, F.lit(None).cast("date"), F.lit(None).cast("date")))
    old = F.transform(
        F.filter("prev", lambda p: p["prvs_num"].isNotNull() & (p["prvs_num"] != current)),
        lambda p: _mbi("old", p["prvs_num"], p["prvs_id_efctv_dt"], p["prvs_id_obslt_dt"]),
    )
    return F.coalesce(F.concat(usual, old), usual)


def hedis_diagnosis_resources(diagnoses: DataFrame) -> DataFrame:
    """Patients and conditions of quality-program diagnosis files."""
    tenant = F.get(F.split(F.col("file_path"), "/"), 1)
    rows = diagnoses.withColumn("tenant_id", tenant).filter(F.col("member_id").isNotNull())
    patient_rid = natural_id("Patient", F.col("tenant_id"), clean("member_id"), required=[clean("member_id")])
    cond_rid = natural_id("Condition", F.col("tenant_id"), F.col("batch_id"), F.col("line_number"))
    status = F.when(F.col("end_date").isNotNull(), F.lit("resolved")).otherwise(F.lit("active"))
    cond_body = F.struct(
        F.lit("Condition").alias("resourceType"), cond_rid.alias("id"),
        b.concept("http://terminology.hl7.org/CodeSystem/condition-clinical", status).alias("clinicalStatus"),
        b.concept(ICD10, F.col("diagnosis_code")).alias("code"), b.reference("Patient", patient_rid).alias("subject"),
        F.date_format("start_date", "yyyy-MM-dd").alias("onsetDateTime"), F.date_format("end_date", "yyyy-MM-dd").alias("abatementDateTime"),
    )
    patient_body = F.struct(F.lit("Patient").alias("resourceType"), patient_rid.alias("id"), F.array(b.identifier("RI", MEMBER_SYSTEM, clean("member_id"))).alias("identifier"))
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("hedis"), clean("member_id"))
    return _rows(rows, "tenant_id", bundle, "Condition", cond_rid, cond_body).unionByName(
        _rows(rows, "tenant_id", bundle, "Patient", patient_rid, patient_body)
    ).transform(distinct_resources)


def surgical_history_resources(surgeries: DataFrame) -> DataFrame:
    """Procedures of EHR surgical-history files for the practice's patients."""
    tenant = F.get(F.split(F.col("file_path"), "/"), 1)
    rows = surgeries.withColumn("tenant_id", tenant).filter(F.col("patient_id").isNotNull())
    patient_rid = natural_id("Patient", F.col("tenant_id"), F.col("apuid"), F.col("patient_id"), required=[F.col("patient_id")])
    rid = natural_id("Procedure", F.col("tenant_id"), F.col("apuid"), F.col("record_id"))
    body = F.struct(
        F.lit("Procedure").alias("resourceType"), rid.alias("id"), F.lit("completed").alias("status"),
        b.concept(CPT, F.col("cpt_code"), F.col("reason")).alias("code"), b.reference("Patient", patient_rid).alias("subject"),
        F.date_format(parse_date("surgical_date"), "yyyy-MM-dd").alias("performedDateTime"),
        b.compact(F.when(clean("reason").isNotNull(), F.struct(F.col("reason").alias("text")))).alias("reasonCode"),
    )
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.col("apuid"), F.col("patient_id"))
    return _rows(rows, "tenant_id", bundle, "Procedure", rid, body)


def vital_observation_resources(vitals: DataFrame, observations: DataFrame) -> DataFrame:
    """Vital observations as resource rows, bundled per practice patient."""
    keyed = observations.join(vitals.dropDuplicates(["row_id"]).select("row_id", "tenant_id", "apuid", "patient_id"), "row_id")
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.col("apuid"), F.col("patient_id"))
    return keyed.select("tenant_id", bundle.alias("bundle_id"), "resource_type", "resource_id", "resource_json")


# -- legacy migration -------------------------------------------------------------------


def migrate_records(legacy: DataFrame, registry: DataFrame) -> DataFrame:
    """Legacy resources carried into the store: references checked against the registry,
    unmatched references kept and counted, invalid resources flagged as rejects."""
    entries = legacy.select(
        "tenant_id", F.col("resource_id").alias("bundle_id"), F.lit(1).alias("position"), "resource_type", F.col("resource_id").alias("temp_id"), F.col("body").alias("resource_json")
    )
    validated = validate_entries(entries)
    known = registry.select(F.col("resource_id").alias("ref_id")).distinct()
    refs = explode_rows(legacy, ["resource_id"], referenced_ids("body"), "ref_id")
    unmatched = refs.join(known, "ref_id", "left_anti").groupBy("resource_id").agg(F.count(F.lit(1)).alias("unmatched_refs"))
    out = validated.select(F.col("temp_id").alias("resource_id"), "tenant_id", "resource_type", "valid", "errors", "resource_json").join(unmatched, "resource_id", "left")
    return out.select(
        "resource_id", "tenant_id", "resource_type", F.coalesce("unmatched_refs", F.lit(0)).cast("bigint").alias("unmatched_refs"),
        "errors", F.when(F.col("valid"), F.lit("migrated")).otherwise(F.lit("rejected")).alias("outcome"), "resource_json",
    )


# -- claims to analytical tables -------------------------------------------------------------


def load_resources(store: DataFrame, resources: DataFrame, loaded_ts) -> DataFrame:
    """The store after upserting resource rows by id (new versions replace old ones)."""
    new = resources.dropDuplicates(["resource_id"]).select(
        "resource_id", "resource_type", "tenant_id", F.lit(1).cast("bigint").alias("version_id"),
        F.lit(loaded_ts).cast("timestamp").alias("last_updated"), F.col("resource_json").alias("body"),
    )
    kept = store.join(new.select("resource_id"), "resource_id", "left_anti")
    return kept.unionByName(new.select(*store.columns))
