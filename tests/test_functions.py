from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretally.functions import dates, numbers, text
from tests.support import settings


def evaluate(spark, expression, **columns) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def round_exact(value: Fraction, half_even: bool) -> float:
    tenths = abs(value) * 10
    rounded = round(tenths) if half_even else math.floor(tenths + Fraction(1, 2))
    return (rounded if value >= 0 else -rounded) / 10


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_percent_matches_exact_rounding(spark, half_even):
    rng = random.Random(0)
    cents = [
        (rng.randint(-999, 999), rng.choice([-16, 16, 80, 400, 7])) for _ in range(500)
    ]
    # Near-ties that the six decimal places kept by high-precision division cannot distinguish.
    cents += [
        (1_799 * 499_999_999 + offset, 2_000 * 499_999_999) for offset in (-1, 0, 1)
    ]
    numerators, denominators = (
        [Decimal(c) / 100 for c in column] for column in zip(*cents)
    )
    rounded = evaluate(
        spark,
        numbers.rounded_percent("part", "whole", half_even=half_even),
        part=pa.array(numerators, pa.decimal128(38, 2)),
        whole=pa.array(denominators, pa.decimal128(12, 2)),
    )
    assert rounded == [round_exact(Fraction(100 * a, b), half_even) for a, b in cents]


def test_zero_or_null_divisor_returns_null(spark):
    for divide in (numbers.ratio, numbers.percent, numbers.rounded_ratio):
        assert (
            evaluate(spark, divide("a", "b"), a=[1, 1, None], b=[0, None, 1])
            == [None] * 3
        )


def test_week_start_returns_monday_across_year_boundary(spark):
    days = [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 5)]
    mondays = [date(2024, 12, 23), date(2024, 12, 30), date(2024, 12, 30)]
    assert evaluate(spark, dates.week_start("day"), day=days) == mondays


def test_days_beyond_whole_months(spark):
    starts = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 1), date(2023, 1, 15)]
    ends = [date(2024, 3, 1), date(2024, 3, 1), date(2024, 1, 20), date(2025, 1, 15)]
    remaining_days = dates.days_beyond_whole_months(F.col("start"), F.col("end"))
    assert evaluate(spark, remaining_days, start=starts, end=ends) == [1, 1, -12, 0]


def test_utc_date_and_month_label_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 2, 1, hour, 30, tzinfo=timezone.utc) for hour in (0, 23)
    ]
    for zone in ("Pacific/Kiritimati", "America/Adak"):
        with settings(spark, {"spark.sql.session.timeZone": zone}):
            assert (
                evaluate(spark, dates.to_utc_date("at"), at=timestamps)
                == [date(2025, 2, 1)] * 2
            )
            assert evaluate(
                spark, dates.month_label("day"), day=[date(2025, 2, 1)]
            ) == ["2025-02"]


def test_split_fields_parses_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['say "so", ' * 20_000, "", "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    fields = F.transform(text.split_fields(F.col("line")), text.unquote)
    parsed = evaluate(spark, fields, line=buffer.getvalue().splitlines())
    assert parsed == [[field or None for field in record] for record in records]


# The `unreadable` inputs are intentionally malformed.
@pytest.mark.parametrize(
    ("dtype", "readable", "unreadable"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-29",
                "2024-2-9",
                "31/07/2024",
                "2024-01-01 ",
                "2024-01-01\n",
                "0000-01-01",
            ],
        ),
        (
            "decimal(5,1)",
            {"2.45": 2.5, "-2.45": -2.5, "007": 7, "1.04" + "9" * 60: 1},
            ["9999.95", "2,5", "$8", "+1", ".5", "5.", "1e2", " 1", "٣", "9" * 60],
        ),
        (
            "int",
            {"3.0": 3, "-2.5": -3, "2147483647.4": 2**31 - 1},
            ["2147483647.5", "x"],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["Y", "1", "t", "true "]),
    ],
)
def test_parse_value_accepts_only_strict_formats(spark, dtype, readable, unreadable):
    parsed = evaluate(
        spark, text.parse_value(F.col("text"), dtype), text=[*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]
