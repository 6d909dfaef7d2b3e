"""Row-level validation rules shared by cleaning, the warehouse load and constraint checks."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ValidationRule(NamedTuple):
    """A column constraint, violated when the SQL predicate ``broken_when`` is true."""

    column: str
    name: str
    broken_when: str

    @property
    def label(self) -> str:
        """The rule's identifier in the audit trail, for example ``claim_amount:negative``."""
        return f"{self.column}:{self.name}"


def violates_any_rule(rules: Iterable[ValidationRule]) -> Column:
    """Return whether the row violates any rule.

    Never null, so every row matches either this predicate or its negation.
    """
    return F.expr(
        "(" + " OR ".join(f"({rule.broken_when})" for rule in rules) + ") IS TRUE"
    )


def violated_rule_labels(rules: Iterable[ValidationRule]) -> Column:
    """Return the sorted, comma-separated labels of the rules that the row violates."""
    labels = (
        f"CASE WHEN {rule.broken_when} THEN '{rule.label}' END"
        for rule in sorted(rules, key=lambda rule: rule.label)
    )
    return F.expr(f"concat_ws(',', {', '.join(labels)})")
