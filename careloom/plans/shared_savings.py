"""Shared-savings claim and beneficiary files as linked resources, one bundle per beneficiary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions import resources as res
from careloom.functions.codes import gender_code
from careloom.functions.dates import parse_date
from careloom.functions.keys import natural_id, stable_id
from careloom.functions.numbers import line_order, to_decimal, to_double
from careloom.functions.text import clean
from careloom.plans import feeds
from careloom.plans.staged_rows import day, entry, latest_named, person_name

VARIABLES = "https://bluebutton.cms.gov/resources/variables/"
CARE_ROLES = "http://hl7.org/fhir/us/carin-bb/CodeSystem/C4BBClaimCareTeamRole"
# Status columns of a beneficiary and the variables that they hold.
STATUSES = {"bene_mdcr_stus_cd": "ms_cd", "bene_dual_stus_cd": "dual_01", "bene_orgnl_entlmt_rsn_cd": "orec", "bene_entlmt_buyin_ind": "buyin01"}
# Supporting information of an institutional claim.
SUPPORTING = {"clm_nch_prmry_pyr_cd": "nch_prmry_pyr_cd", "bene_ptnt_stus_cd": "ptnt_dschrg_stus_cd", "dgns_drg_cd": "clm_drg_cd"}

HEADER = """clm_type_cd clm_from_dt clm_thru_dt prncpl_dgns_cd admtg_dgns_cd dgns_prcdr_icd_ind clm_pmt_amt
    clm_mdcr_instnl_tot_chrg_amt prvdr_oscar_num fac_prvdr_npi_num atndg_prvdr_npi_num oprtg_prvdr_npi_num clm_adjsmt_type_cd""".split()
CODED = """cur_clm_uniq_id bene_mbi_id clm_line_num clm_line_from_dt clm_line_thru_dt clm_line_prod_rev_ctr_cd clm_rev_apc_hipps_cd
    clm_line_hcpcs_cd hcpcs_1_mdfr_cd hcpcs_2_mdfr_cd clm_line_srvc_unit_qty clm_line_cvrd_pd_amt clm_val_sqnc_num clm_prcdr_cd
    clm_prcdr_prfrm_dt clm_dgns_cd clm_poa_ind rndrg_prvdr_npi_num clm_pos_cd clm_line_dgns_cd clm_dgns_1_cd clm_dgns_2_cd
    clm_dgns_3_cd clm_dgns_4_cd""".split()


def _patient_id(mbi: str = "mbi") -> Column:
    return natural_id("Patient", F.col("tenant_id"), F.lit("mbi"), F.col(mbi), required=[F.col(mbi)])


def _bundle() -> Column:
    return stable_id(F.lit("Bundle"), F.col("tenant_id"), F.lit("mbi"), F.col("mbi"))


def _npi(kind: str, npi: Column) -> Column:
    return natural_id(kind, F.col("tenant_id"), *([F.lit("npi")] if kind == "Organization" else []), npi, required=[npi])


def _icd(code: Column, indicator: Column) -> Column:
    """(system, code) of a diagnosis or procedure; NULL without a code."""
    system = F.when(indicator == "0", feeds.ICD10).when(indicator == "9", feeds.ICD9)
    return F.when(code.isNotNull(), F.struct(system.alias("system"), code.alias("code")))


def claims(staged: DataFrame) -> DataFrame:
    """One row per claim: header ``h``, ordered ``lines``, ``procedures``, distinct ``codes`` and ``team``.

    The parts of a claim meet in one grouping.  A claim whose header file is
    missing is kept with what its other files hold; parts without a claim
    number are grouped by beneficiary and give no claim.
    """
    texts = staged.filter(F.col("feed").isin("cclf1", "cclf2", "cclf3", "cclf4", "cclf5")).select(
        "tenant_id", "feed", "created_ts", "row_id", *[clean(c).alias(c) for c in [*HEADER, *SUPPORTING, *CODED]]
    )
    c, feed, indicator = F.col, F.col("feed"), F.col("dgns_prcdr_icd_ind")
    number, place = line_order(c("clm_line_num")), line_order(c("clm_val_sqnc_num"))
    line = F.struct(
        number.isNull().alias("unnumbered"), number.alias("number"),
        F.coalesce(parse_date("clm_line_from_dt"), parse_date("clm_from_dt")).alias("start"),
        F.coalesce(parse_date("clm_line_thru_dt"), parse_date("clm_thru_dt")).alias("end"),
        F.coalesce("clm_line_prod_rev_ctr_cd", "clm_rev_apc_hipps_cd").alias("revenue"),
        c("clm_line_hcpcs_cd").alias("service"),
        F.array_distinct(F.array_compact(F.array("hcpcs_1_mdfr_cd", "hcpcs_2_mdfr_cd"))).alias("modifiers"),
        to_double("clm_line_srvc_unit_qty").alias("units"), to_decimal("clm_line_cvrd_pd_amt").alias("paid"),
        F.array_compact(F.array(*[_icd(c(d), indicator) for d in ["clm_line_dgns_cd", *[f"clm_dgns_{i}_cd" for i in range(1, 5)]]])).alias("codes"),
        c("rndrg_prvdr_npi_num").alias("npi"), c("clm_pos_cd").alias("place"),
    )
    procedure = F.struct(place.alias("place"), _icd(c("clm_prcdr_cd"), indicator).alias("code"), parse_date("clm_prcdr_prfrm_dt").alias("day"))
    diagnosis = F.struct(place.isNull().alias("unnumbered"), place.alias("place"), _icd(c("clm_dgns_cd"), indicator).alias("code"), c("clm_poa_ind").alias("present"))
    grouped = texts.groupBy(
        "tenant_id", (feed == "cclf5").alias("professional"), c("cur_clm_uniq_id").alias("claim_id"),
        F.when(c("cur_clm_uniq_id").isNull(), c("bene_mbi_id")).alias("_whose"),
    ).agg(
        F.max(F.when(feed == "cclf1", F.struct("created_ts", "row_id", "bene_mbi_id", *HEADER, *SUPPORTING))).alias("h"),
        F.min("bene_mbi_id").alias("_mbi"),
        F.array_sort(F.collect_set(F.when(feed.isin("cclf2", "cclf5"), line))).alias("lines"),
        F.array_sort(F.collect_set(F.when((feed == "cclf3") & c("clm_prcdr_cd").isNotNull(), procedure))).alias("procedures"),
        F.array_sort(F.collect_set(F.when((feed == "cclf4") & c("clm_dgns_cd").isNotNull(), diagnosis))).alias("diagnoses"),
    )

    def carer(npi: Column, role: str) -> Column:
        return F.when(npi.isNotNull(), F.struct(npi.alias("npi"), F.lit(role).alias("role")))

    header_codes = F.array(*[_icd(c(f"h.{d}"), c("h.dgns_prcdr_icd_ind")) for d in ("prncpl_dgns_cd", "admtg_dgns_cd")])
    codes = F.concat(F.transform("diagnoses", lambda d: d["code"]), F.flatten(F.transform("lines", lambda x: x["codes"])), header_codes)
    team = F.concat(
        F.array(carer(c("h.oprtg_prvdr_npi_num"), "operating"), carer(c("h.atndg_prvdr_npi_num"), "attending")),
        F.transform("lines", lambda x: carer(x["npi"], "operating")),
    )
    return grouped.select(
        "tenant_id", "professional", "claim_id", F.coalesce("h.bene_mbi_id", "_mbi").alias("mbi"), "h", "lines", "procedures", "diagnoses",
        F.array_distinct(F.array_compact(codes)).alias("codes"), F.array_distinct(F.array_compact(team)).alias("team"),
    )


def claim_resources(staged: DataFrame) -> DataFrame:
    """Claim, response, facility, practitioners, conditions and procedures of every claim."""
    c = F.col
    patient = b.reference("Patient", _patient_id())
    # Files 1 and 5 number their claims apart.
    claim_key = [c("tenant_id"), F.when(c("professional"), "cclf5").otherwise("cclf1"), c("claim_id")]
    claim_id, response_id = [natural_id(kind, *claim_key, required=[c("claim_id")]) for kind in ("Claim", "ClaimResponse")]
    owner = [*claim_key, c("mbi")]
    facility_id = F.coalesce(
        _npi("Organization", c("h.fac_prvdr_npi_num")),
        natural_id("Organization", c("tenant_id"), F.lit("ccn"), c("h.prvdr_oscar_num"), required=[c("h.prvdr_oscar_num")]),
    )
    kind = b.concept(feeds.CLAIM_TYPE_SYSTEM, F.when(c("professional"), "professional").otherwise("institutional"))
    status = F.when(c("h.clm_adjsmt_type_cd") == "1", "cancelled").otherwise("active")

    def item(x: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).alias("sequence"),
            F.when(x["npi"].isNotNull(), F.array(F.array_position(F.transform("team", lambda t: t["npi"]), x["npi"]))).alias("careTeamSequence"),
            F.when(F.size(x["codes"]) > 0, F.array_distinct(F.transform(x["codes"], lambda d: F.array_position("codes", d)))).alias("diagnosisSequence"),
            b.concept(feeds.REVENUE, x["revenue"]).alias("revenue"),
            b.concept(feeds.HCPCS, x["service"]).alias("productOrService"),
            F.when(F.size(x["modifiers"]) > 0, F.transform(x["modifiers"], lambda m: b.concept("urn:modifier", m))).alias("modifier"),
            b.period(x["start"], x["end"]).alias("servicedPeriod"),
            b.concept(VARIABLES + "line_place_of_srvc_cd", x["place"]).alias("locationCodeableConcept"),
            F.when(x["units"].isNotNull(), F.struct(x["units"].alias("value"))).alias("quantity"),
        )

    def diagnosis(d: Column, i: Column) -> Column:
        present = F.get(F.filter("diagnoses", lambda x: (x["code"] == d) & x["present"].isNotNull()), F.lit(0))["present"]
        roles = b.compact(*[
            F.when(d["code"] == c(f"h.{column}"), b.concept("http://terminology.hl7.org/CodeSystem/ex-diagnosistype", F.lit(role)))
            for column, role in (("prncpl_dgns_cd", "principal"), ("admtg_dgns_cd", "admitting"))
        ])
        return F.struct(
            (i + 1).alias("sequence"), b.concept(d["system"], d["code"]).alias("diagnosisCodeableConcept"), roles.alias("type"),
            b.concept(VARIABLES + "clm_poa_ind_sw1", present).alias("onAdmission"),
        )

    def filled(array: Column, name: str) -> Column:
        return F.when(F.size(name) > 0, array)

    supporting = F.array_compact(F.array(*[b.concept(VARIABLES + variable, c(f"h.{column}")) for column, variable in SUPPORTING.items()]))
    claim = res.build_claim(
        claim_id, identifier=b.compact(b.identifier("RI", feeds.CLAIM_SYSTEM, c("claim_id"))), status=status, type=kind, use="claim", patient=patient,
        billablePeriod=b.period(
            F.coalesce(parse_date("h.clm_from_dt"), F.array_min(F.transform("lines", lambda x: x["start"]))),
            F.coalesce(parse_date("h.clm_thru_dt"), F.array_max(F.transform("lines", lambda x: x["end"]))),
        ),
        provider=b.reference("Organization", facility_id),
        careTeam=filled(F.transform("team", lambda t, i: F.struct(
            (i + 1).alias("sequence"), b.reference("Practitioner", _npi("Practitioner", t["npi"])).alias("provider"), b.concept(CARE_ROLES, t["role"]).alias("role"),
        )), "team"),
        diagnosis=filled(F.transform("codes", diagnosis), "codes"),
        procedure=filled(F.transform("procedures", lambda p, i: F.struct(
            (i + 1).alias("sequence"), day(p["day"]).alias("date"), b.concept(p["code"]["system"], p["code"]["code"]).alias("procedureCodeableConcept"),
        )), "procedures"),
        item=filled(F.transform("lines", item), "lines"),
        supportingInfo=F.when(F.size(supporting) > 0, F.transform(supporting, lambda s, i: F.struct((i + 1).alias("sequence"), s.alias("code")))),
        total=b.money(to_decimal("h.clm_mdcr_instnl_tot_chrg_amt")),
    )
    paid = F.transform("lines", lambda x, i: F.struct(
        (i + 1).alias("itemSequence"),
        b.compact(F.when(x["paid"].isNotNull(), F.struct(b.concept(None, F.lit("benefit")).alias("category"), b.money(x["paid"]).alias("amount")))).alias("adjudication"),
    ))
    payment = b.money(to_decimal("h.clm_pmt_amt"))
    response = res.build_claim_response(
        response_id, status=status, type=kind, use="claim", outcome="complete", patient=patient, request=b.reference("Claim", claim_id),
        payment=F.when(payment.isNotNull(), F.struct(payment.alias("amount"))), item=filled(paid, "lines"),
    )
    facility = res.build_organization(
        facility_id, identifier=b.compact(b.identifier("NPI", feeds.NPI_SYSTEM, c("h.fac_prvdr_npi_num")), b.identifier("CCN", "urn:src:ccn", c("h.prvdr_oscar_num"))),
        type=F.array(b.concept(feeds.ORG_TYPE_SYSTEM, F.lit("prov"))),
    )

    def condition(d: Column) -> Column:
        rid = natural_id("Condition", *owner, d["system"], d["code"])
        return entry("Condition", rid, res.build_condition(rid, code=b.concept(d["system"], d["code"]), subject=patient))

    def procedure(p: Column) -> Column:
        rid = natural_id("Procedure", *owner, p["code"]["system"], p["code"]["code"], p["day"])
        return entry("Procedure", rid, res.build_procedure(
            rid, status="completed", code=b.concept(p["code"]["system"], p["code"]["code"]), subject=patient, performedDateTime=day(p["day"])))

    def practitioner(t: Column) -> Column:
        rid = _npi("Practitioner", t["npi"])
        return entry("Practitioner", rid, res.build_practitioner(rid, identifier=F.array(b.identifier("NPI", feeds.NPI_SYSTEM, t["npi"]))))

    parts = F.concat(F.transform("codes", condition), F.transform("procedures", procedure), F.transform("team", practitioner))
    specs = [("Claim", claim_id, claim), ("ClaimResponse", response_id, response), ("Organization", facility_id, facility)]
    return feeds._many_rows(claims(staged), "tenant_id", _bundle(), specs, extra=parts)


def beneficiary_resources(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Patient with current and previous identifiers, and coverage, of every beneficiary whom a file names."""
    columns = "bene_1st_name bene_last_name bene_dob bene_sex_cd bene_race_cd bene_zip_cd bene_part_a_enrlmt_bgn_dt bene_death_dt " + " ".join(STATUSES)
    people = latest_named(staged, ["bene_mbi_id"], "cclf8", columns).withColumnRenamed("bene_mbi_id", "mbi")
    previous = feeds.previous_identifiers(crosswalk).select(F.col("tenant").alias("tenant_id"), F.col("crnt_num").alias("mbi"), "prev")
    known = people.join(previous, ["tenant_id", "mbi"], "full")
    c, died = F.col, parse_date("bene_death_dt")
    start = parse_date("bene_part_a_enrlmt_bgn_dt")
    coverage_id = natural_id("Coverage", c("tenant_id"), F.lit("medicare"), c("mbi"))
    patient = res.build_patient(
        _patient_id(), identifier=feeds.current_and_old_mbi(c("mbi")), name=person_name("bene_last_name", "bene_1st_name"),
        gender=F.when(c("bene_sex_cd").isNotNull(), gender_code("bene_sex_cd")), birthDate=day(parse_date("bene_dob")), deceasedDateTime=day(died),
        address=b.compact(F.when(c("bene_zip_cd").isNotNull(), F.struct(c("bene_zip_cd").alias("postalCode")))),
        extension=b.compact(_status("bene_race_cd", "race")),
    )
    coverage = res.build_coverage(
        coverage_id, identifier=b.compact(b.identifier("MB", feeds.MBI_SYSTEM, c("mbi"))), status="active", beneficiary=b.reference("Patient", _patient_id()),
        period=b.period(start, died), extension=b.compact(*[_status(column, variable) for column, variable in STATUSES.items()]),
    ).withField("kind", F.lit("insurance"))
    covered = reduce(lambda x, y: x | y, [c(s).isNotNull() for s in STATUSES], start.isNotNull())
    return feeds._many_rows(known, "tenant_id", _bundle(), [("Patient", _patient_id(), patient), ("Coverage", coverage_id, coverage, covered)])


def _status(column: str, variable: str) -> Column:
    """Extension with the code of a status variable; NULL when blank."""
    url = F.lit(VARIABLES + variable)
    return F.when(F.col(column).isNotNull(), F.struct(url.alias("url"), b.coding(url, F.col(column)).alias("valueCoding")))


def shared_savings_resources(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """All resources of the staged shared-savings files and the landed identifier crosswalk."""
    return feeds.distinct_resources(beneficiary_resources(staged, crosswalk).unionByName(claim_resources(staged)))
