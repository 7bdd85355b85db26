"""Quality-program files as linked resources, one bundle per member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions import resources as res
from careloom.functions.codes import gender_code
from careloom.functions.dates import parse_date
from careloom.functions.keys import natural_id, stable_id
from careloom.functions.numbers import to_double
from careloom.plans import feeds
from careloom.plans.staged_rows import day, entry, feed_rows, latest_named, measured, person_name

DIAGNOSES = ["principal_icd_diagnosis", "icd_diagnosis_2", "icd_diagnosis_3", "icd_diagnosis_4"]


def _patient_id() -> Column:
    return natural_id("Patient", F.col("tenant_id"), F.col("member_id"), required=["member_id"])


def _provider_id(npi: str) -> Column:
    return natural_id("Practitioner", F.col("tenant_id"), F.col(npi), required=[npi])


def _rows(df: DataFrame, specs: list, extra: Column | None = None) -> DataFrame:
    bundle = stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("hedis"), F.col("member_id"))
    return feeds._many_rows(df, "tenant_id", bundle, specs, extra=extra)


def _practitioner(npi: str) -> tuple:
    rid = _provider_id(npi)
    return "Practitioner", rid, res.build_practitioner(rid, identifier=F.array(b.identifier("NPI", feeds.NPI_SYSTEM, F.col(npi))))


def members(staged: DataFrame) -> DataFrame:
    """Patient of every member whom a file names."""
    people = latest_named(staged, ["member_id"], "member", "member_first_name member_last_name gender date_of_birth race ethnicity zip state")
    home = F.when(F.coalesce("zip", "state").isNotNull(), F.struct(F.col("state"), F.col("zip").alias("postalCode")))
    codes = [F.when(F.col(c).isNotNull(), F.struct(F.lit(f"urn:src:{c}").alias("url"), F.col(c).alias("valueCode"))) for c in ("race", "ethnicity")]
    return _rows(people, [("Patient", _patient_id(), res.build_patient(
        _patient_id(), identifier=F.array(b.identifier("RI", feeds.MEMBER_SYSTEM, F.col("member_id"))), name=person_name("member_last_name", "member_first_name"),
        gender=F.when(F.col("gender").isNotNull(), gender_code("gender")), birthDate=day(parse_date("date_of_birth")), address=b.compact(home), extension=b.compact(*codes),
    ))])


def enrolments(staged: DataFrame) -> DataFrame:
    """One coverage per enrolment span; an end before the start is dropped."""
    rows = feed_rows(staged, "enrolment", "member_id start_date disenrollment_date payer health_plan_employee_flag")
    start, end = parse_date("start_date"), parse_date("disenrollment_date")
    rid = natural_id("Coverage", F.col("tenant_id"), F.col("row_key"))
    kind = F.when(F.upper("health_plan_employee_flag") == "Y", "group").otherwise("plan")
    return _rows(rows, [("Coverage", rid, res.build_coverage(
        rid, identifier=F.array(b.identifier("RI", feeds.MEMBER_SYSTEM, F.col("member_id"))), status="active", type=b.concept("urn:src:payer-type", F.col("payer")), beneficiary=b.reference("Patient", _patient_id()),
        period=b.period(start, F.when(start.isNull() | (end >= start), end)),
        **{"class": F.when(F.col("payer").isNotNull(), F.array(F.struct(b.concept(None, kind).alias("type"), F.col("payer").alias("value"))))},
    ).withField("kind", F.lit("insurance")))])


def visits(staged: DataFrame) -> DataFrame:
    """Encounter, conditions, procedures, one-line claim and response of every visit."""
    columns = "claim_id date_of_service admission_date discharge_date cpt hcpcs ub_revenue cms_place_of_service claim_status provider_id icd_identifier"
    rows = feed_rows(staged, "visit", f"member_id {columns} supplemental_data {' '.join(DIAGNOSES)}")
    c, patient = F.col, b.reference("Patient", _patient_id())
    encounter_id, claim_id, response_id = [natural_id(k, c("tenant_id"), F.lit("hedis"), c("row_key")) for k in ("Encounter", "Claim", "ClaimResponse")]
    served = parse_date("date_of_service")
    period = b.period(F.coalesce(parse_date("admission_date"), served), F.coalesce(parse_date("discharge_date"), served))
    system = F.when(c("icd_identifier") == "9", feeds.ICD9).otherwise(feeds.ICD10)
    codes = F.array_distinct(F.array_compact(F.array(*DIAGNOSES)))
    status = F.when(c("claim_status") == "1", "active").otherwise("cancelled")
    kind = b.concept(feeds.CLAIM_TYPE_SYSTEM, F.lit("institutional"))
    provider = b.reference("Practitioner", _provider_id("provider_id"))

    def condition_id(code: Column) -> Column:
        return natural_id("Condition", c("tenant_id"), c("row_key"), code)

    def condition(code: Column) -> Column:
        return entry("Condition", condition_id(code), res.build_condition(
            condition_id(code), code=b.concept(system, code), subject=patient, encounter=b.reference("Encounter", encounter_id)))

    def procedure(column: str, code_system: str) -> tuple:
        rid = natural_id("Procedure", c("tenant_id"), c("row_key"), F.lit(column))
        return "Procedure", rid, res.build_procedure(
            rid, status="completed", code=b.concept(code_system, c(column)), subject=patient, encounter=b.reference("Encounter", encounter_id), performedDateTime=day(served),
        ), c(column).isNotNull()

    encounter = res.build_encounter(
        encounter_id, status="finished", subject=patient, period=period, participant=b.compact(F.when(provider.isNotNull(), F.struct(provider.alias("individual")))),
        diagnosis=F.when(F.size(codes) > 0, F.transform(codes, lambda d: F.struct(b.reference("Condition", condition_id(d)).alias("condition")))),
        **{"class": F.struct(F.when(c("admission_date").isNotNull(), "IMP").otherwise("AMB").alias("code"))},
    )
    item = F.struct(
        F.lit(1).alias("sequence"), b.concept(feeds.REVENUE, c("ub_revenue")).alias("revenue"),
        F.coalesce(b.concept(feeds.CPT, c("cpt")), b.concept(feeds.HCPCS, c("hcpcs"))).alias("productOrService"), period.alias("servicedPeriod"),
        b.concept("urn:cms:place-of-service", c("cms_place_of_service")).alias("locationCodeableConcept"),
        F.array(b.reference("Encounter", encounter_id)).alias("encounter"),
    )
    claim = res.build_claim(
        claim_id, identifier=b.compact(b.identifier("RI", feeds.CLAIM_SYSTEM, c("claim_id"))), status=status, type=kind, use="claim", patient=patient,
        billablePeriod=period, provider=provider, item=F.array(item),
        diagnosis=F.when(F.size(codes) > 0, F.transform(codes, lambda d, i: F.struct((i + 1).alias("sequence"), b.concept(system, d).alias("diagnosisCodeableConcept")))),
    )
    response = res.build_claim_response(
        response_id, status=status, type=kind, use="claim", outcome="complete", patient=patient, request=b.reference("Claim", claim_id))
    specs = [("Encounter", encounter_id, encounter), ("Claim", claim_id, claim), ("ClaimResponse", response_id, response), _practitioner("provider_id")]
    return _rows(rows, [*specs, procedure("cpt", feeds.CPT), procedure("hcpcs", feeds.HCPCS)], extra=F.transform(codes, condition))


def labs(staged: DataFrame) -> DataFrame:
    """One observation per laboratory row; its CPT code comes before the LOINC code."""
    rows = feed_rows(staged, "lab", "member_id date_of_service cpt_code loinc_code value supplemental_data")
    rid, number = natural_id("Observation", F.col("tenant_id"), F.col("row_key")), to_double("value")
    codes = b.compact(b.coding(feeds.CPT, F.col("cpt_code")), b.coding(feeds.LOINC, F.col("loinc_code")))
    return _rows(rows, [("Observation", rid, res.build_observation(
        rid, status="final", category=F.array(b.concept("http://terminology.hl7.org/CodeSystem/observation-category", F.lit("laboratory"))),
        code=F.when(codes.isNotNull(), F.struct(codes.alias("coding"))), subject=b.reference("Patient", _patient_id()),
        effectiveDateTime=day(parse_date("date_of_service")), valueQuantity=measured(number, F.lit(None).cast("string")), valueString=F.when(number.isNull(), F.col("value")),
    ))])


def pharmacy(staged: DataFrame) -> DataFrame:
    """Medication request, claim and response of every dispensed drug."""
    rows = feed_rows(staged, "pharmacy", "member_id service_date ndc_drug_code days_supply quantity_dispensed claim_status provider_npi supplemental_data")
    c, patient, served = F.col, b.reference("Patient", _patient_id()), parse_date("service_date")
    request_id, claim_id, response_id = [natural_id(k, c("tenant_id"), F.lit("hedis"), c("row_key")) for k in ("MedicationRequest", "Claim", "ClaimResponse")]
    drug, quantity = b.concept(feeds.NDC, c("ndc_drug_code")), measured(to_double("quantity_dispensed"), F.lit(None).cast("string"))
    kind, prescriber = b.concept(feeds.CLAIM_TYPE_SYSTEM, F.lit("pharmacy")), b.reference("Practitioner", _provider_id("provider_npi"))
    request = res.build_medication_request(
        request_id, status="completed", intent="order", medicationCodeableConcept=drug, subject=patient, authoredOn=day(served), requester=prescriber,
        dispenseRequest=F.struct(quantity.alias("quantity"), measured(to_double("days_supply"), F.lit("days")).alias("expectedSupplyDuration")),
    )
    claim = res.build_claim(
        claim_id, status="active", type=kind, use="claim", patient=patient, billablePeriod=b.period(served, served), provider=prescriber,
        prescription=b.reference("MedicationRequest", request_id), item=F.array(F.struct(F.lit(1).alias("sequence"), drug.alias("productOrService"), quantity.alias("quantity"))),
    )
    response = res.build_claim_response(
        response_id, status="active", type=kind, use="claim", patient=patient, request=b.reference("Claim", claim_id),
        outcome=F.when(c("claim_status") == "1", "complete").when(c("claim_status") == "2", "error"),
    )
    return _rows(rows, [
        ("MedicationRequest", request_id, request), ("Claim", claim_id, claim), ("ClaimResponse", response_id, response), _practitioner("provider_npi")])


def quality_program_resources(staged: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """All resources of the staged quality-program files and the landed diagnosis files."""
    people = members(staged)
    landed = feeds.hedis_diagnosis_resources(diagnoses)
    # A diagnosis file knows only the number of a member, so a staged patient comes first.
    # Members are as many as their files hold, so their ids are merged, never sent to every task.
    others = landed.join(people.select("resource_id").hint("merge"), "resource_id", "left_anti").select(*people.columns)
    built = [enrolments(staged), visits(staged), labs(staged), pharmacy(staged), others]
    for rows in built:
        people = people.unionByName(rows)
    return feeds.distinct_resources(people)
