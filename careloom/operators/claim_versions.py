"""Adjusted claims: which version of a claim counts, and what final claims cost.

An adjusted claim names the claim that it replaces.  Whether a claim is final needs
only the direct links: no other claim names it and no line voids it.  The family of
all its versions is a connected group of those links, found for the few claims that
take part in any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.dates import parse_date
from careloom.functions.numbers import to_decimal
from careloom.functions.text import clean, strip
from careloom.operators.claims import CLAIM_KEY, REPLAY_COLUMNS
from careloom.operators.identity import connected_components

PAID = "decimal(28,2)"


def previous_claims(lines: DataFrame) -> DataFrame:
    """(tenant_id, claim_id, previous_id): the other claims that a claim's lines say it replaces."""
    links = lines.select(*CLAIM_KEY, clean("previous_claim_id").alias("previous_id"))
    return links.filter(F.col("previous_id") != F.col("claim_id")).distinct()


def claim_standing(lines: DataFrame) -> DataFrame:
    """(tenant_id, claim_id, superseded, voided, is_final) of every staged claim."""
    void = F.coalesce(F.lower(strip("claim_disposition")) == "void", F.lit(False))
    claims = lines.groupBy(*CLAIM_KEY).agg(F.bool_or(void).alias("voided"))
    named = previous_claims(lines).select("tenant_id", F.col("previous_id").alias("claim_id"), F.lit(True).alias("superseded")).distinct()
    found = claims.join(named, CLAIM_KEY, "left").withColumn("superseded", F.coalesce("superseded", F.lit(False)))
    return found.select(*CLAIM_KEY, "superseded", "voided", (~F.col("superseded") & ~F.col("voided")).alias("is_final"))


def final_claim_versions(lines: DataFrame) -> DataFrame:
    """Every staged claim with its family (the smallest claim id of all versions) and whether it counts.

    Ids without lines of their own join claims too, but give no row.
    """
    claims = claim_standing(lines)
    links = previous_claims(lines)
    own, previous = (F.struct("tenant_id", F.col(c).alias("claim_id")) for c in ("claim_id", "previous_id"))
    # Claims meet in the ids that they have or name; an id that no line has is only ever named.
    named = claims.join(links.select("tenant_id", F.col("previous_id").alias("claim_id")).distinct(), CLAIM_KEY, "left_semi")
    meeting = links.select(own.alias("node"), previous.alias("key")).union(links.select(own, own)).union(named.select(own, own))
    families = connected_components(meeting).select("node.*", F.col("component.claim_id").alias("family_id"))
    found = claims.join(families, CLAIM_KEY, "left")
    return found.select(*CLAIM_KEY, F.coalesce("family_id", "claim_id").alias("family_id"), "superseded", "voided", "is_final")


def _monthly(lines: DataFrame, served: str, kind: str) -> DataFrame:
    """What each final claim adds to a member's month."""
    content = [c for c in lines.columns if c not in REPLAY_COLUMNS]
    # Two hashes name a line's whole content, NULLs included, so that replays meet without shuffling all columns.
    whole = [*content, *[F.isnull(c) for c in content]]
    day = F.coalesce(parse_date(served), parse_date("claim_start_date"))
    each = lines.select(
        *CLAIM_KEY, clean("member_id").alias("member_id"), F.trunc(day, "month").alias("month"), to_decimal("line_amount_paid").alias("paid"),
        F.xxhash64(F.lit(1), *whole).alias("one"), F.xxhash64(F.lit(2), *whole).alias("two"),
    ).distinct()
    final = claim_standing(lines).filter("is_final").select(*CLAIM_KEY)
    claims = each.join(final, CLAIM_KEY, "left_semi").groupBy("tenant_id", "member_id", "month", "claim_id").agg(F.sum("paid").alias("paid"))
    none = F.lit(None).cast(PAID)
    medical = kind == "medical"
    return claims.select("tenant_id", "member_id", "month", (F.col("paid") if medical else none).alias("medical"), (none if medical else F.col("paid")).alias("pharmacy"))


def member_monthly_cost(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Paid amounts of each member and month over the lines of final claims, replayed lines once.

    The month is that of service (or dispensing), else of the claim's start; lines
    without a valid date fall under a NULL month.
    """
    claims = _monthly(medical, "service_start_date", "medical").unionByName(_monthly(pharmacy, "dispense_date", "pharmacy"))
    sums = claims.groupBy("tenant_id", "member_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(PAID).alias(f"{c}_paid") for c in ("medical", "pharmacy")], F.count(F.lit(1)).alias("claim_count")
    )
    total = (F.col("medical_paid") + F.col("pharmacy_paid")).cast(PAID)
    return sums.select("tenant_id", "member_id", "month", "medical_paid", "pharmacy_paid", total.alias("total_paid"), "claim_count")


def medical_claim_encounters(lines: DataFrame) -> DataFrame:
    """The stay or visit behind each claim: its period, places of service and practitioners.

    Admission and discharge dates go before those of the services; a period with one
    known end copies it.
    """

    def distinct(*columns: str) -> F.Column:
        return F.array_sort(F.array_distinct(F.concat(*[F.collect_set(clean(c)) for c in columns])))

    found = lines.groupBy(*CLAIM_KEY).agg(
        F.min("member_id").alias("member_id"),
        F.coalesce(F.min(parse_date("admission_date")), F.min(parse_date("service_start_date"))).alias("starts"),
        F.coalesce(F.max(parse_date("discharge_date")), F.max(parse_date("service_end_date"))).alias("ends"),
        distinct("place_of_service").alias("places_of_service"),
        distinct("attending_npi", "referring_npi").alias("practitioner_npis"),
    )
    return found.select(
        *CLAIM_KEY, "member_id", F.coalesce("starts", "ends").alias("start_date"), F.coalesce("ends", "starts").alias("end_date"), "places_of_service", "practitioner_npis"
    )
