"""Schemas for the seven source tables, their change feeds and the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

# Defaults for the ``as_of`` and ``year`` report parameters. Reports never use the system clock.
AS_OF = date(2025, 1, 15)
REPORT_YEAR = 2024

# Partition column for fact tables: the month of ``date_key`` as a yyyyMM integer.
MONTH_KEY = "month_key"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Source:
    """Definition of an exported source table.

    Exports add a ``row_no`` column, and change feeds add ``change_no`` and ``changed_at``. In
    both, a higher number means a later version of the record.
    """

    name: str
    columns: Mapping[str, str]
    """Column names and types, with the primary key first."""
    essential: tuple[str, ...]
    """Columns that must be populated for a row to be valid."""
    quantity: str | None = None
    """Column that must be non-negative for a row to be valid."""
    omissible: tuple[str, ...] = ()
    """Columns that are optional in a delivered file."""
    feed: str | None = None
    """Name of the table's change feed."""

    @property
    def key(self) -> str:
        """Name of the primary key column."""
        return next(iter(self.columns))

    @property
    def foreign_keys(self) -> list[str]:
        """Names of the columns that reference other tables."""
        return [
            name for name in self.columns if name.endswith("_id") and name != self.key
        ]

    @property
    def required_columns(self) -> list[str]:
        """Columns that every delivered file must have."""
        return [name for name in self.columns if name not in self.omissible]

    @property
    def export_schema(self) -> str:
        """Schema of the exported table."""
        return to_ddl({"row_no": "bigint", **self.columns})

    @property
    def feed_schema(self) -> str:
        """Schema of the change feed."""
        return to_ddl(
            {"change_no": "bigint", "changed_at": "timestamp", **self.columns}
        )

    @property
    def current_table(self) -> str:
        """Name of the table that stores the latest valid row per key for the reporting views."""
        return f"current_{self.name}"

    def columns_of_type(self, type_prefix: str) -> list[str]:
        """Return the names of the columns of a given type, such as ``date`` or ``decimal``."""
        return [
            name
            for name, dtype in self.columns.items()
            if dtype.startswith(type_prefix)
        ]


CLIENTS = Source(
    "care_clients",
    {
        "client_id": "string",
        "client_name": "string",
        "city": "string",
        "service_program": "string",
        "intake_date": "date",
        "active_flag": "boolean",
    },
    essential=("client_id", "client_name"),
)
WORKERS = Source(
    "care_workers",
    {
        "worker_id": "string",
        "worker_name": "string",
        "worker_type": "string",
        "home_city": "string",
        "weekly_capacity_hours": "decimal(5,1)",
        "hire_date": "date",
        "active_flag": "boolean",
    },
    essential=("worker_id", "worker_name"),
)
FUNDERS = Source(
    "funders",
    {
        "funder_id": "string",
        "funder_name": "string",
        "funding_type": "string",
        "claim_limit": "decimal(12,2)",
        "documentation_sla_days": "int",
    },
    essential=("funder_id", "funder_name"),
)
ALLOCATIONS = Source(
    "funding_allocations",
    {
        "allocation_id": "string",
        "client_id": "string",
        "funder_id": "string",
        "allocation_start_date": "date",
        "allocation_end_date": "date",
        "allocated_amount": "decimal(12,2)",
        "approved_hours": "decimal(10,1)",
    },
    essential=("allocation_id", "client_id", "funder_id", "allocated_amount"),
    quantity="allocated_amount",
)
VISITS = Source(
    "service_visits",
    {
        "visit_id": "string",
        "client_id": "string",
        "worker_id": "string",
        "service_date": "date",
        "service_type": "string",
        "scheduled_hours": "decimal(5,1)",
        "completed_hours": "decimal(5,1)",
        "hourly_rate": "decimal(6,2)",
        "visit_status": "string",
        "documentation_submitted_date": "date",
        "documentation_delay_days": "int",
    },
    essential=("visit_id", "client_id", "worker_id", "service_date", "scheduled_hours"),
    quantity="scheduled_hours",
    omissible=("documentation_submitted_date", "documentation_delay_days"),
    feed="visit_updates",
)
CLAIMS = Source(
    "claims",
    {
        "claim_id": "string",
        "visit_id": "string",
        "client_id": "string",
        "funder_id": "string",
        "claim_date": "date",
        "claim_amount": "decimal(10,2)",
        "claim_status": "string",
        "rejection_reason": "string",
        "submitted_late_flag": "boolean",
        "duplicate_candidate_flag": "boolean",
    },
    essential=("claim_id", "visit_id", "claim_date", "claim_amount"),
    quantity="claim_amount",
    omissible=("rejection_reason", "submitted_late_flag", "duplicate_candidate_flag"),
    feed="claim_updates",
)
EXCEPTIONS = Source(
    "reconciliation_exceptions",
    {
        "exception_id": "string",
        "claim_id": "string",
        "exception_type": "string",
        "detected_date": "date",
        "resolved_date": "date",
        "exception_status": "string",
        "exception_amount": "decimal(10,2)",
        "priority": "string",
    },
    essential=(
        "exception_id",
        "claim_id",
        "exception_type",
        "detected_date",
        "exception_amount",
    ),
    quantity="exception_amount",
    omissible=("resolved_date",),
    feed="exception_updates",
)

SOURCES = (CLIENTS, WORKERS, FUNDERS, ALLOCATIONS, VISITS, CLAIMS, EXCEPTIONS)


@dataclass(frozen=True, eq=False)
class StarTable:
    """A warehouse fact or dimension table with one row per source key."""

    name: str
    source: Source
    event_date: str | None = None
    """For fact tables, the column that ``date_key`` is derived from."""
    keeps_first_date: bool = False
    """Whether ``event_date`` keeps its value from the record's first version."""

    @property
    def columns(self) -> dict[str, str]:
        """Stored column names and types.

        A null change number means the version came from an export. ``version_at`` is the latest
        version's as-of time: its change timestamp, or the end of its export day if known.
        """
        columns = dict(self.source.columns)
        if self.event_date:
            columns.update({"date_key": "int", MONTH_KEY: "int"})
        if self.keeps_first_date:
            columns.update(first_change_no="bigint", last_change_no="bigint")
            columns["version_at"] = "timestamp"
        return columns


DIM_CLIENT = StarTable("dim_client", CLIENTS)
DIM_WORKER = StarTable("dim_worker", WORKERS)
DIM_FUNDER = StarTable("dim_funder", FUNDERS)
FACT_VISIT = StarTable(
    "fact_service_visit", VISITS, "service_date", keeps_first_date=True
)
FACT_CLAIM = StarTable("fact_claim", CLAIMS, "claim_date", keeps_first_date=True)
FACT_EXCEPTION = StarTable(
    "fact_reconciliation_exception", EXCEPTIONS, "detected_date", keeps_first_date=True
)
FACT_ALLOCATION = StarTable(
    "fact_funding_allocation", ALLOCATIONS, "allocation_start_date"
)

DIMENSIONS = (DIM_CLIENT, DIM_WORKER, DIM_FUNDER)
# Fact tables that have a change feed, in parent-to-child order.
CDC_FACTS = (FACT_VISIT, FACT_CLAIM, FACT_EXCEPTION)
FACTS = (*CDC_FACTS, FACT_ALLOCATION)
STAR_TABLES = DIMENSIONS + FACTS
PARENT_TABLE = {table.source.key: table for table in STAR_TABLES}

# The two dimensions that are derived from the facts rather than exported.
DIM_SERVICE = "dim_service"
DIM_SERVICE_COLUMNS = {
    "service_code": "string",
    "service_name": "string",
    "first_load": "string",
}
DIM_DATE = "dim_date"
DIM_DATE_COLUMNS = {
    "date_key": "int",
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "date_string": "date",
    "quarter": "int",
}
