"""Whole records from the files of a source: shared-savings claims and beneficiaries, and EHR notes.

The files of a claim are staged as rows of one table.  One grouping gathers a claim's
header, codes and lines; rows that were sent again fall together as equal entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.codes import gender_code, race_code
from careloom.functions.dates import parse_date
from careloom.functions.numbers import line_order, to_decimal, to_int
from careloom.functions.text import clean

HEADER_CODES = ["clm_nch_prmry_pyr_cd", "bene_ptnt_stus_cd", "dgns_drg_cd"]
NOTE_KEY = ["tenant_id", "apuid", "patient_id", "encounter_id", "note_type", "category_id"]


def _entries_of(feed: str, entry: Column, needed: Column | None = None) -> Column:
    """Distinct entries of one file, ascending, NULL first."""
    wanted = F.col("feed") == feed
    return F.sort_array(F.collect_set(F.when(wanted if needed is None else wanted & needed.isNotNull(), entry)))


def _listed(*pairs: tuple[str, Column], names: tuple[str, str]) -> Column:
    """The given (name, value) pairs that have a value."""
    label, value = names
    return F.array_compact(F.array(*[F.when(found.isNotNull(), F.struct(F.lit(name).alias(label), found.alias(value))) for name, found in pairs]))


def institutional_claims(staged: DataFrame) -> DataFrame:
    """One row per institutional claim with diagnoses, procedures, lines, care team and supporting codes.

    Of several headers the latest counts; codes and lines without a header are left out.
    """
    header = F.struct(
        "created_ts", "row_id", clean("bene_mbi_id").alias("bene_mbi_id"), parse_date("clm_from_dt").alias("from_date"), parse_date("clm_thru_dt").alias("thru_date"),
        to_decimal("clm_mdcr_instnl_tot_chrg_amt").alias("total_charges"),
        *[clean(c).alias(c) for c in ("prncpl_dgns_cd", "admtg_dgns_cd", "oprtg_prvdr_npi_num", "atndg_prvdr_npi_num", *HEADER_CODES)],
    )
    place = line_order(F.col("clm_val_sqnc_num"))
    diagnosis = F.struct(place.isNull().alias("unplaced"), place.alias("place"), clean("clm_dgns_cd").alias("code"))
    procedure = F.struct(to_int("clm_val_sqnc_num").alias("sequence"), clean("clm_prcdr_cd").alias("code"), parse_date("clm_prcdr_prfrm_dt").alias("performed_date"))
    line = F.struct(
        to_int("clm_line_num").alias("line_number"), parse_date("clm_line_from_dt").alias("from_date"), parse_date("clm_line_thru_dt").alias("thru_date"),
        F.coalesce(clean("clm_line_prod_rev_ctr_cd"), clean("clm_rev_apc_hipps_cd")).alias("revenue_code"), clean("clm_line_hcpcs_cd").alias("hcpcs_code"),
        F.array_distinct(F.array_compact(F.array(clean("hcpcs_1_mdfr_cd"), clean("hcpcs_2_mdfr_cd")))).alias("modifiers"), to_decimal("clm_line_srvc_unit_qty").alias("units"),
    )
    rows = staged.filter(F.col("feed").isin("cclf1", "cclf2", "cclf3", "cclf4")).withColumn("claim_id", clean("cur_clm_uniq_id")).filter("claim_id IS NOT NULL")
    claims = rows.groupBy("tenant_id", "claim_id").agg(
        F.max(F.when(F.col("feed") == "cclf1", header)).alias("h"),
        _entries_of("cclf4", diagnosis, clean("clm_dgns_cd")).alias("diagnoses"),
        _entries_of("cclf3", procedure, clean("clm_prcdr_cd")).alias("procedures"),
        _entries_of("cclf2", line).alias("lines"),
    ).filter("h IS NOT NULL")
    codes = F.concat(F.transform("diagnoses", lambda d: d["code"]), F.array("h.prncpl_dgns_cd", "h.admtg_dgns_cd"))
    return claims.select(
        "tenant_id", "claim_id", "h.bene_mbi_id", "h.from_date", "h.thru_date", "h.total_charges",
        F.array_distinct(F.array_compact(codes)).alias("diagnosis_codes"), "procedures", "lines",
        _listed(("operating", F.col("h.oprtg_prvdr_npi_num")), ("attending", F.col("h.atndg_prvdr_npi_num")), names=("role", "npi")).alias("care_team"),
        _listed(*[(c, F.col(f"h.{c}")) for c in HEADER_CODES], names=("category", "code")).alias("supporting_info"),
    )


def beneficiaries(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Beneficiaries as their latest row tells, with the identifiers they had before."""
    def status(column: str) -> Column:
        return F.when(clean(column) != "NA", clean(column))

    told = F.struct(
        "created_ts", "row_id", parse_date("bene_dob").alias("birth_date"), gender_code("bene_sex_cd").alias("gender"), race_code("bene_race_cd").alias("race_code"),
        parse_date("bene_part_a_enrlmt_bgn_dt").alias("coverage_start"), parse_date("bene_death_dt").alias("coverage_end"),
        status("bene_mdcr_stus_cd").alias("medicare_status"), status("bene_dual_stus_cd").alias("dual_status"),
        status("bene_orgnl_entlmt_rsn_cd").alias("entitlement_reason"), status("bene_entlmt_buyin_ind").alias("buyin"),
    )
    people = staged.filter(F.col("feed") == "cclf8").groupBy("tenant_id", clean("bene_mbi_id").alias("bene_mbi_id")).agg(F.max(told).alias("told"))
    previous = crosswalk.groupBy(F.col("tenant").alias("tenant_id"), F.col("crnt_num").alias("bene_mbi_id")).agg(F.sort_array(F.collect_set("prvs_num")).alias("previous_ids"))
    found = people.filter("bene_mbi_id IS NOT NULL").join(previous, ["tenant_id", "bene_mbi_id"], "left")
    none = F.array().cast("array<string>")
    return found.select("tenant_id", "bene_mbi_id", F.coalesce("previous_ids", none).alias("previous_ids"), "told.*").drop("created_ts", "row_id")


def note_questionnaires(staged: DataFrame) -> DataFrame:
    """Answers of structured notes, nested under questions, items and one row per encounter and category.

    Texts stay as written; a question without an answer stays too.
    """
    rows = staged.filter(F.col("feed") == "note").select(
        *[clean(c).alias(c) for c in (*NOTE_KEY, "item_id")], "item_name", F.struct("question_id", "question", "answers_id", "answers").alias("asked")
    ).dropna(subset=[*NOTE_KEY, "item_id"])
    items = rows.groupBy(*NOTE_KEY, "item_id").agg(F.min("item_name").alias("item_name"), F.sort_array(F.collect_set("asked")).alias("questions"))
    answered = F.size(F.filter("questions", lambda q: clean(q["answers"]).isNotNull()))
    return items.groupBy(*NOTE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "item_name", "questions"))).alias("items"), F.sum(answered).cast("int").alias("answered")
    )
