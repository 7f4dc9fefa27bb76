"""Column expressions shared by the jobs.

Everything here builds native Spark ``Column`` expressions, so it runs inside
whole-stage code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(delta: dt.timedelta) -> int:
    """A duration as whole microseconds."""
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


# ---------------------------------------------------------------------------
# Time grids.  Grids are aligned to the Unix epoch and computed on
# microseconds, so the result never depends on the session time zone.
# ---------------------------------------------------------------------------


def floor_to_grid(ts: Column | str, width_micros: int) -> Column:
    """Largest grid point at or before ``ts``."""
    us = F.unix_micros(col_or(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def ceil_to_grid(ts: Column | str, width_micros: int) -> Column:
    """Smallest grid point at or after ``ts`` (unchanged when already on it)."""
    us = F.unix_micros(col_or(ts))
    return F.timestamp_micros(us + F.pmod(-us, F.lit(width_micros)))


def is_on_grid(ts: Column | str, width_micros: int) -> Column:
    return F.pmod(F.unix_micros(col_or(ts)), F.lit(width_micros)) == 0


def utc_day(ts: Column | str) -> Column:
    """UTC midnight starting the day of ``ts``."""
    return floor_to_grid(ts, MICROS_PER_DAY)


def add_micros(ts: Column | str, amount: int | Column) -> Column:
    amount_col = amount if isinstance(amount, Column) else F.lit(amount)
    return F.timestamp_micros(F.unix_micros(col_or(ts)) + amount_col)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, floored."""
    diff = F.unix_micros(col_or(end)) - F.unix_micros(col_or(start))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


# ---------------------------------------------------------------------------
# Numbers
# ---------------------------------------------------------------------------


def round_half_up_long(x: Column | str) -> Column:
    """Round a non-negative double to the nearest integer, ties up (``Math.round``)."""
    return F.floor(col_or(x) + F.lit(0.5)).cast("bigint")


def round_decimal_half_up(x: Column | str, scale: int) -> Column:
    """Decimal rounding, ties away from zero (``ROUND`` on NUMERIC)."""
    return F.round(col_or(x), scale)


# ---------------------------------------------------------------------------
# Provider and model naming rules
# ---------------------------------------------------------------------------


def derive_provider(model: Column | str, model_id: Column | str) -> Column:
    """Provider of a gateway model, first match wins, tested case-insensitively.

    claude in the name or anthropic in the id -> anthropic; gpt in the name,
    a name starting o1- or o3-, or openai in the id -> openai; gemini in the
    name -> google; otherwise the id up to its first '-' (case kept), or
    'local' when that is empty.
    """
    m = F.lower(F.coalesce(col_or(model), F.lit("")))
    mid_raw = F.coalesce(col_or(model_id), F.lit(""))
    mid = F.lower(mid_raw)
    host = F.substring_index(mid_raw, "-", 1)
    return (
        F.when(m.contains("claude") | mid.contains("anthropic"), F.lit("anthropic"))
        .when(m.contains("gpt") | m.rlike("^o[13]-") | mid.contains("openai"), F.lit("openai"))
        .when(m.contains("gemini"), F.lit("google"))
        .when(host != "", host)
        .otherwise(F.lit("local"))
    )


def infer_provider(model_id: Column | str) -> Column:
    """Provider from a counter's model id by case-sensitive substrings."""
    mid = F.coalesce(col_or(model_id), F.lit(""))
    return (
        F.when(mid.contains("claude"), F.lit("anthropic"))
        .when(mid.contains("gpt") | mid.contains("o1") | mid.contains("o3"), F.lit("openai"))
        .when(mid.contains("gemini"), F.lit("google"))
        .when(mid.contains("mistral"), F.lit("mistral"))
        .otherwise(F.lit("unknown"))
    )


def model_family(model_id: Column | str) -> Column:
    """Model id without a trailing date stamp ('-' plus eight digits)."""
    return F.regexp_replace(col_or(model_id), r"-[0-9]{8}$", "")


def first_non_empty(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor the empty string (JavaScript ``a || b``)."""
    return F.coalesce(*[F.nullif(col_or(c), F.lit("")) for c in cols])


# ---------------------------------------------------------------------------
# Calendar rules
# ---------------------------------------------------------------------------


def rolled_date(year_month_first: Column, day: Column) -> Column:
    """Day ``day`` of the month starting at ``year_month_first``; days past the
    month's end roll into the next month (31 February is 3 or 2 March)."""
    return F.date_add(year_month_first, day - F.lit(1))


def billing_period(ref: Column | str, billing_day: Column | str) -> tuple[Column, Column]:
    """The billing period holding the UTC date of ``ref``.

    It starts on the billing day of the same month when that day is reached,
    else of the previous month, and ends one month later; days past a month's
    end roll over.  Returns (start, end) as UTC-midnight timestamps.
    """
    ref_date = F.to_date(col_or(ref))
    day = F.coalesce(col_or(billing_day), F.lit(1))
    month_first = F.trunc(ref_date, "MM")
    start_month = F.when(F.dayofmonth(ref_date) >= day, month_first).otherwise(F.add_months(month_first, -1))
    start = rolled_date(start_month, day)
    end = rolled_date(F.add_months(F.trunc(start, "MM"), 1), F.dayofmonth(start))
    return F.to_timestamp(start), F.to_timestamp(end)


def estimate_tokens_from_lines(accepted: Column | str, suggested: Column | str) -> tuple[Column, Column]:
    """(input, output) estimated from accepted lines, or suggested lines when
    accepted is absent: output = round(15 * lines), input = round(15 * lines * 1.2)."""
    lines = F.coalesce(col_or(accepted), col_or(suggested))
    output = round_half_up_long(lines * F.lit(15.0))
    inp = round_half_up_long(lines * F.lit(15.0) * F.lit(1.2))
    return inp, output


def complete_days(start: Column, end: Column) -> Column:
    """The starts of the whole UTC days within [start, end), an empty array if there is none."""
    first, last = ceil_to_grid(start, MICROS_PER_DAY), add_micros(floor_to_grid(end, MICROS_PER_DAY), -MICROS_PER_DAY)
    days = F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    return F.when(first <= last, days).otherwise(F.array().cast("array<timestamp>"))
