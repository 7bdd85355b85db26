"""People and organizations that messages name beside their main content.

HL7: the patients of all messages, and the allergies, coverages and related persons
of their AL1, IN1 and NK1 segments.  X12 837: subscriber, payer and billing provider
of each claim, looked up within the claim's own transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.codes import gender_code
from careloom.functions.dates import parse_compact_date
from careloom.functions.text import clean, clean_upper
from careloom.operators.messages import MESSAGE_KEY, _el, _per_message, component, field, first_repetition

PATIENT_KEY = ["tenant_id", "authority", "mrn"]


def hl7_patients(segments: DataFrame, messages: DataFrame) -> DataFrame:
    """One patient per tenant, assigning authority and record number, with the latest message's demographics.

    A record number is unique only within its authority; a blank authority is one of
    its own.
    """
    record = first_repetition(field(3))
    people = _per_message(segments, "PID", {
        "authority": clean(component(record, 4)), "mrn": clean(component(record, 1)),
        "last_name": clean(component(field(5), 1)), "first_name": clean(component(field(5), 2)),
        "birth_date": parse_compact_date(field(7)), "gender": gender_code(field(8)), "zip": clean(component(field(11), 5)),
    })
    sent = F.regexp_extract(F.trim(field(7)), r"^(\d{12})", 1)
    heads = _per_message(segments, "MSH", {"sent": F.try_to_timestamp(sent, F.lit("yyyyMMddHHmm"))})
    named = people.filter("mrn IS NOT NULL").join(heads, MESSAGE_KEY).join(messages.select("file_id", "tenant_id", "received_ts"), "file_id")
    shown = ["last_name", "first_name", "birth_date", "gender", "zip"]
    latest = F.max_by(F.struct(*shown), F.struct("sent", "received_ts", "file_id", "message_index"))  # NULL is the smallest
    found = named.groupBy(*PATIENT_KEY).agg(latest.alias("latest"), F.count(F.lit(1)).alias("message_count"))
    return found.select(*PATIENT_KEY, *[f"latest.{c}" for c in shown], "message_count")


# Segments that carry a resource of their own.
SIDE_SEGMENTS = {"AL1": "AllergyIntolerance", "IN1": "Coverage", "NK1": "RelatedPerson"}
ALLERGY_CATEGORIES = {"DA": "medication", "FA": "food", "EA": "environment"}


def _by_segment(**values: Column) -> Column:
    """The value given for the current segment's type; NULL for other types."""
    found = F.lit(None).cast("string")
    for segment_type, value in values.items():
        found = F.when(F.col("segment_type") == segment_type, value).otherwise(found)
    return found


def side_segments(segments: DataFrame) -> DataFrame:
    """What the AL1, IN1 and NK1 segments of any message tell, one row per segment."""
    kind = clean_upper(field(2))
    category = F.when(kind.isNotNull(), F.coalesce(*[F.when(kind == code, name) for code, name in ALLERGY_CATEGORIES.items()], F.lit("biologic")))
    severity = clean_upper(field(4))
    criticality = F.when(severity.startswith("S"), "high").when(severity.startswith("M"), "low").otherwise("unable-to-assess")
    full_name = clean(F.concat_ws(" ", clean(component(field(2), 2)), clean(component(field(2), 1))))
    return segments.filter(F.col("segment_type").isin(*SIDE_SEGMENTS)).select(
        *MESSAGE_KEY,
        "segment_index",
        _by_segment(**{s: F.lit(name) for s, name in SIDE_SEGMENTS.items()}).alias("resource_type"),
        clean(component(field(3), 1)).alias("code"),
        _by_segment(AL1=clean(component(field(3), 2)), IN1=clean(field(4)), NK1=full_name).alias("text"),
        _by_segment(AL1=category, IN1=clean(field(2))).alias("category"),
        _by_segment(AL1=criticality).alias("criticality"),
        _by_segment(AL1=clean(field(5))).alias("reaction"),
    )


def hl7_allergies_coverages_contacts(segments: DataFrame) -> DataFrame:
    """One row per AL1, IN1 or NK1 segment of any message, with the record number of the message's patient."""
    patients = _per_message(segments, "PID", {"patient_mrn": clean(component(first_repetition(field(3)), 1))})
    return side_segments(segments).join(patients, MESSAGE_KEY, "left").select(
        "file_id", "segment_index", "resource_type", "patient_mrn", "code", "text", "category", "criticality", "reaction"
    )


def x12_claim_parties(segments: DataFrame) -> DataFrame:
    """Subscriber, payer and billing provider of each claim: the nearest before it in its transaction.

    The demographics are the first ones between the subscriber and the claim.  A claim
    id that a file repeats keeps its first claim.
    """
    so_far = Window.partitionBy("file_id").orderBy("segment_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = Window.partitionBy("file_id", "transaction").orderBy("segment_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_subscriber = Window.partitionBy("file_id", "transaction", "subscriber.at").orderBy("segment_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def nearest(entity: str, **elements: int) -> Column:
        named = F.struct(F.col("segment_index").alias("at"), *[clean(_el(n)).alias(name) for name, n in elements.items()])
        return F.last(F.when((F.col("segment_id") == "NM1") & (F.trim(_el(1)) == entity), named), ignorenulls=True).over(inside)

    told = segments.withColumn("transaction", F.count_if(F.col("segment_id") == "ST").over(so_far)).withColumns({
        "billing": nearest("85", name=3, npi=9), "subscriber": nearest("IL", last=3, first=4, id=9), "payer": nearest("PR", name=3, id=9),
    })
    person = F.struct(parse_compact_date(_el(2)).alias("birth_date"), clean(_el(3)).alias("gender"))
    told = told.withColumn("person", F.first(F.when((F.col("segment_id") == "DMG") & F.col("subscriber").isNotNull(), person), ignorenulls=True).over(of_subscriber))
    claims = told.filter(F.col("segment_id") == "CLM").groupBy("file_id", _el(1).alias("claim_id"))
    first = claims.agg(F.min_by(F.struct("billing", "subscriber", "payer", "person"), "segment_index").alias("c"))
    gender = F.when(F.col("c.person.gender") == "M", "male").when(F.col("c.person.gender") == "F", "female").otherwise("unknown")
    return first.select(
        "file_id", "claim_id",
        F.col("c.subscriber.id").alias("subscriber_id"), F.col("c.subscriber.last").alias("subscriber_last_name"), F.col("c.subscriber.first").alias("subscriber_first_name"),
        F.col("c.person.birth_date").alias("birth_date"), gender.alias("gender"),
        F.col("c.payer.id").alias("payer_id"), F.col("c.payer.name").alias("payer_name"), F.col("c.billing.npi").alias("billing_npi"), F.col("c.billing.name").alias("billing_name"),
    )
