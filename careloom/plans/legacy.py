"""Legacy exports as linked resources, checked on their way into the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions import resources as res
from careloom.functions.codes import deceased_flag, gender_code
from careloom.functions.dates import parse_date
from careloom.functions.keys import natural_id
from careloom.functions.numbers import line_order, to_decimal, to_double
from careloom.plans import feeds
from careloom.plans.staged_rows import day, feed_rows, measured, person_name, worded

RECORD = "record_kind record_key health_record_key code description start_date end_date value unit"
RECORD_KINDS = ["encounter", "condition", "procedure", "medication", "allergy", "lab", "vital"]
DIAGNOSES = ["diagnosis_code_1", "diagnosis_code_2", "diagnosis_code_3", "diagnosis_code_4", "primary_diagnosis"]


def _id(kind: str, key, *more) -> Column:
    """Id of an exported record; NULL without its key."""
    return natural_id(kind, F.col("tenant_id"), F.lit("legacy"), key, *more, required=[key])


def _patient() -> Column:
    return b.reference("Patient", _id("Patient", "health_record_key"))


def _rows(df: DataFrame, specs: list) -> DataFrame:
    return feeds._many_rows(df, "tenant_id", F.lit("legacy"), specs)


def directory(staged: DataFrame) -> DataFrame:
    """Exported organizations and patients; a patient keeps the link to an organization that the export lacks."""
    c = F.col
    organizations = feed_rows(staged, "organization", "organization_key name organization_type tax_id city state")
    organization_id = _id("Organization", F.coalesce("organization_key", "row_key"))
    organization = res.build_organization(
        organization_id, identifier=b.compact(b.identifier("RI", feeds.PRACTICE_SYSTEM, c("organization_key")), b.identifier("TAX", feeds.TAX_SYSTEM, c("tax_id"))),
        active=F.lit(True), type=b.compact(b.concept(feeds.ORG_TYPE_SYSTEM, c("organization_type"))), name=c("name"),
        address=b.compact(F.when(F.coalesce("city", "state").isNotNull(), F.struct("city", "state"))),
    )
    patients = feed_rows(staged, "patient", "health_record_key organization_key subscriber_id first_name last_name date_of_birth gender is_deceased")
    patient_id = _id("Patient", F.coalesce("health_record_key", "row_key"))
    patient = res.build_patient(
        patient_id, identifier=b.compact(b.identifier("MR", "urn:src:health-record", c("health_record_key")), b.identifier("SN", "urn:src:sn", c("subscriber_id"))),
        name=person_name("last_name", "first_name"), gender=gender_code("gender"), birthDate=day(parse_date("date_of_birth")),
        deceasedBoolean=deceased_flag("is_deceased"), managingOrganization=b.reference("Organization", _id("Organization", "organization_key")),
    )
    return _rows(organizations, [("Organization", organization_id, organization)]).unionByName(_rows(patients, [("Patient", patient_id, patient)]))


def clinical(staged: DataFrame) -> DataFrame:
    """Encounter, condition, procedure, medication request, allergy or observation of every clinical record."""
    rows, c = feed_rows(staged, "clinical", RECORD), F.col
    rows = rows.withColumn("record_kind", F.lower("record_kind")).withColumn("_start", parse_date("start_date")).withColumn("_end", parse_date("end_date"))
    period, start, number = b.period("_start", "_end"), day("_start"), to_double("value")

    def coded(system) -> Column:
        return worded(system, c("code"), c("description"))

    def observed(category: str) -> dict:
        return {
            "status": "final", "category": F.array(b.concept("http://terminology.hl7.org/CodeSystem/observation-category", F.lit(category))),
            "code": coded(feeds.LOINC), "subject": _patient(), "effectiveDateTime": start,
            "valueQuantity": measured(number, c("unit")), "valueString": F.when(number.isNull(), c("value")),
        }

    bodies = {
        "encounter": ("Encounter", {"status": "finished", "class": F.struct(F.lit("AMB").alias("code")), "type": b.compact(coded(None)), "subject": _patient(), "period": period}),
        "condition": ("Condition", {
            "clinicalStatus": b.concept("http://terminology.hl7.org/CodeSystem/condition-clinical", F.when(c("_end").isNotNull(), "resolved").otherwise("active")),
            "code": coded(feeds.ICD10), "subject": _patient(), "onsetDateTime": start, "abatementDateTime": day("_end")}),
        "procedure": ("Procedure", {"status": "completed", "code": coded(feeds.CPT), "subject": _patient(), "performedPeriod": period}),
        "medication": ("MedicationRequest", {
            "status": F.when(c("_end").isNotNull(), "completed").otherwise("active"), "intent": "order", "medicationCodeableConcept": coded(feeds.NDC),
            "subject": _patient(), "authoredOn": start}),
        "allergy": ("AllergyIntolerance", {"type": "allergy", "code": coded(None), "patient": _patient(), "onsetDateTime": start}),
        "lab": ("Observation", observed("laboratory")),
        "vital": ("Observation", observed("vital-signs")),
    }
    specs = []
    for kind, (resource_type, elements) in bodies.items():
        rid = _id(resource_type, F.coalesce("record_key", "row_key"), F.lit(kind))
        specs.append((resource_type, rid, res.build_resource(resource_type, rid, **elements), c("record_kind") == kind))
    return _rows(rows, specs)


def claims(staged: DataFrame) -> DataFrame:
    """Institutional claims linked to patient, coverage and insurer; a line without a claim number is a claim of its own."""
    c = F.col
    rows = feed_rows(staged, "claim", "claim_id line_number health_record_key insurer_id service_start_date cpt_code revenue_code svc_line_charges " + " ".join(DIAGNOSES))
    number, served = line_order(c("line_number")), parse_date("service_start_date")
    line = F.struct(
        number.isNull().alias("unnumbered"), number.alias("number"), served.alias("day"), b.concept(feeds.CPT, c("cpt_code")).alias("service"),
        b.concept(feeds.REVENUE, c("revenue_code")).alias("revenue"), to_decimal("svc_line_charges").alias("charge"),
        F.array_distinct(F.array_compact(F.array(*DIAGNOSES))).alias("codes"),
    )
    grouped = rows.groupBy("tenant_id", F.coalesce("claim_id", "row_key").alias("claim_key")).agg(
        *[F.max(x).alias(x) for x in ("claim_id", "health_record_key", "insurer_id")], F.array_sort(F.collect_list(line)).alias("lines")
    ).withColumn("codes", F.array_distinct(F.flatten(F.transform("lines", lambda x: x["codes"]))))
    claim_id, coverage_id = _id("Claim", "claim_key"), _id("Coverage", "health_record_key", "insurer_id")
    insurer_id = feeds._payer_id(payer="insurer_id")
    insurer = b.reference("Organization", insurer_id)
    dates = F.transform("lines", lambda x: x["day"])
    claim = res.build_claim(
        claim_id, identifier=b.compact(b.identifier("RI", feeds.CLAIM_SYSTEM, c("claim_id"))), status="active", use="claim",
        type=b.concept(feeds.CLAIM_TYPE_SYSTEM, F.lit("institutional")), patient=_patient(), billablePeriod=b.period(F.array_min(dates), F.array_max(dates)), insurer=insurer,
        insurance=b.compact(F.when(coverage_id.isNotNull(), F.struct(F.lit(1).alias("sequence"), F.lit(True).alias("focal"), b.reference("Coverage", coverage_id).alias("coverage")))),
        diagnosis=F.when(F.size("codes") > 0, F.transform("codes", lambda d, i: F.struct((i + 1).alias("sequence"), b.concept(feeds.ICD10, d).alias("diagnosisCodeableConcept")))),
        item=F.transform("lines", lambda x, i: F.struct(
            (i + 1).alias("sequence"), F.when(F.size(x["codes"]) > 0, F.transform(x["codes"], lambda d: F.array_position("codes", d))).alias("diagnosisSequence"),
            x["revenue"].alias("revenue"), x["service"].alias("productOrService"), day(x["day"]).alias("servicedDate"), b.money(x["charge"]).alias("net"),
        )),
        total=b.money(F.aggregate(F.transform("lines", lambda x: F.coalesce(x["charge"], F.lit(0))), F.lit(0).cast("decimal(38,2)"), lambda t, x: (t + x).cast("decimal(38,2)"))),
    )
    coverage = res.build_coverage(
        coverage_id, identifier=b.compact(b.identifier("RI", "urn:src:health-record", c("health_record_key"))), status="active", beneficiary=_patient(), payor=b.compact(insurer)
    ).withField("kind", F.lit("insurance"))
    payer = res.build_organization(
        insurer_id, identifier=F.array(b.identifier("RI", feeds.PAYER_SYSTEM, c("insurer_id"))), type=F.array(b.concept(feeds.ORG_TYPE_SYSTEM, F.lit("pay"))),
        name=c("insurer_id"),  # the export knows an insurer by its number only
    )
    return _rows(grouped, [("Claim", claim_id, claim), ("Coverage", coverage_id, coverage), ("Organization", insurer_id, payer)])


def migrate_exports(staged: DataFrame, store: DataFrame) -> DataFrame:
    """Every exported record as a resource with its outcome: unmatched references are kept and
    counted, incomplete resources and records of no known kind are rejected."""
    built = feeds.distinct_resources(directory(staged).unionByName(clinical(staged)).unionByName(claims(staged)))
    legacy = built.select("tenant_id", "resource_type", "resource_id", F.col("resource_json").alias("body"))
    migrated = feeds.migrate_records(legacy, store.select("resource_id").unionByName(legacy.select("resource_id")))
    strays = feed_rows(staged, "clinical", RECORD).filter(~F.coalesce(F.lower("record_kind").isin(RECORD_KINDS), F.lit(False)))
    return migrated.unionByName(strays.select(
        F.col("row_key").alias("resource_id"), "tenant_id", F.col("record_kind").alias("resource_type"), F.lit(0).cast("bigint").alias("unmatched_refs"),
        F.array(F.lit("record_kind")).alias("errors"), F.lit("rejected").alias("outcome"), F.to_json(F.struct(*RECORD.split())).alias("resource_json"),
    ))
