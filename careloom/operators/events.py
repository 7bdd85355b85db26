"""Change-event operators: which stored resources need their analytical rows refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event types that change a resource; reads and deletes never refresh a table.
REFRESH_EVENT_TYPES = ["create", "update"]
RESOURCE_CHANGED = "resource.changed"

# Resource types routed by the change-event stream to analytical refresh.
ROUTED_TYPES = ["Patient", "Encounter", "Observation", "Condition", "Claim", "Coverage"]

CHANGE_KEY = ["tenant_id", "resource_type", "resource_id", "owner_type", "owner_id"]


def is_refresh_event(event_type) -> F.Column:
    """True for create or update events, whatever their case and padding."""
    return F.lower(F.trim(F.col(event_type) if isinstance(event_type, str) else event_type)).isin(*REFRESH_EVENT_TYPES)


def changed_resources(events: DataFrame) -> DataFrame:
    """Distinct resources to refresh, with the latest event time and distinct event count.

    Repeated deliveries share a trace id and count once.  NULL owners are
    kept and group with each other.
    """
    kept = events.filter((F.col("event") == RESOURCE_CHANGED) & is_refresh_event("event_type"))
    return kept.groupBy(*CHANGE_KEY).agg(
        F.max("ts").alias("last_ts"),
        F.countDistinct("trace_id").alias("event_count"),
    )


def routed_events(events: DataFrame, types=ROUTED_TYPES) -> DataFrame:
    """Create and update events of the routed resource types (stateless; works on streams)."""
    kept = events.filter(is_refresh_event("event_type") & F.col("resource_type").isin(*types))
    return kept.select("trace_id", "tenant_id", "resource_type", "resource_id", "ts")
