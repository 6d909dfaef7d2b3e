"""Business definitions shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An allocation is at risk once this percentage of it is spent.
AT_RISK_PCT = 90

# A completed visit may take up to this multiple of its scheduled hours.
HOURS_TOLERANCE = "1.2"


def is_completed() -> Column:
    """Return whether the visit was completed."""
    return F.expr("visit_status = 'Completed'")


def is_delayed() -> Column:
    """Return whether the visit's documentation was filed late."""
    return F.expr("documentation_delay_days > 0")


def billed_amount() -> Column:
    """Return the visit's unrounded billed amount."""
    return F.expr("completed_hours * hourly_rate")


def hours_variance() -> Column:
    """Return completed minus scheduled hours; negative if fewer were worked than scheduled."""
    return F.expr("completed_hours - scheduled_hours")


def over_tolerance_sql(prefix: str = "") -> str:
    """Build a SQL predicate for completed visits that exceed the hours tolerance.

    ``prefix`` qualifies the column names.
    """
    return (
        f"{prefix}visit_status = 'Completed'"
        f" AND {prefix}completed_hours > {prefix}scheduled_hours * {HOURS_TOLERANCE}"
    )


def is_approved() -> Column:
    """Return whether the funder approved the claim."""
    return F.expr("claim_status = 'Approved'")


def is_rejected() -> Column:
    """Return whether the funder rejected the claim."""
    return F.expr("claim_status = 'Rejected'")


def is_open() -> Column:
    """Match exceptions not marked Resolved, including null statuses. Used for headline metrics."""
    return F.expr("exception_status IS DISTINCT FROM 'Resolved'")


def is_unresolved() -> Column:
    """Match exceptions not marked Resolved, excluding null statuses. Used for work lists."""
    return F.expr("exception_status != 'Resolved'")


def is_high_priority() -> Column:
    """Return whether the exception is high priority."""
    return F.expr("priority = 'High'")


def priority_order() -> Column:
    """Return the priority sort key: 1 for High, 2 for Medium, 3 otherwise (including null)."""
    return F.expr("CASE priority WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END")


def is_at_risk(spend: str, budget: str = "allocated_amount") -> Column:
    """Return whether spend has reached ``AT_RISK_PCT`` of a positive budget, without rounding."""
    return F.expr(f"{budget} > 0 AND {spend} * 100 >= {budget} * {AT_RISK_PCT}")
