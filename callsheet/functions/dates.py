"""Date and time arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from callsheet.functions.expressions import sql_literal

# Sentinel end date for an open-ended interval or contract.
OPEN_END_DATE = sql_literal(date.max)


def date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(
            f"the range of dates ends on {end}, before it starts on {start}"
        )
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def next_anniversary(start: str, as_of_date: str) -> str:
    """Return the first anniversary of `start` on or after `as_of_date`, excluding `start` itself.

    Years are always added to the start date, so 29 February maps to the 28th in non-leap years and
    stays on the 29th in leap years.
    """
    years = f"greatest(year({as_of_date}) - year({start}), 1)"
    has_passed = f"add_months({start}, 12 * {years}) < {as_of_date}"
    return f"add_months({start}, 12 * ({years} + int({has_passed})))"


def month_index(date_expr: str) -> str:
    """Return a sequential index of the date's calendar month, increasing by one each month."""
    return f"(12 * year({date_expr}) + month({date_expr}))"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds, including fractions, between two TIMESTAMP_NTZ values."""
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def hour_start(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ value to the hour."""
    return f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
