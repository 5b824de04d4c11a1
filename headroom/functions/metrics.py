"""SQL expressions for the three scorecard metrics and the classifications derived from them."""

from collections.abc import Iterable
from datetime import datetime

from headroom import rules


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp literal without time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def units_added(years: Iterable[int] = rules.SCORED_YEARS) -> str:
    """Sum net housing units completed in ``years`` (``comp<year>`` columns); nulls count as 0."""
    return (
        "("
        + " + ".join(["0L", *(f"coalesce(comp{int(year)}, 0)" for year in years)])
        + ")"
    )


def nan_to_null(value: str) -> str:
    """Convert NaN to null, since both represent a missing value."""
    return f"nanvl({value}, NULL)"


def job_access(jobs: str) -> str:
    """Truncate the reachable job count toward zero; null if it is missing or overflows an int."""
    return f"try_cast({nan_to_null(jobs)} AS int)"


def enrollment_status(
    spare_seats: str, margin: int = rules.SEAT_MARGIN, floor: int = rules.SEAT_FLOOR
) -> str:
    """'Under enrolled' with more spare seats than the margin, 'Default' if they are unknown."""
    return f"""CASE WHEN {spare_seats} > {int(margin)} THEN 'Under enrolled'
        WHEN {spare_seats} >= {int(floor)} THEN 'Over enrolled' ELSE 'Default' END"""


def is_ready(
    spare_seats: str, rating: str, margin: int | str = rules.SEAT_MARGIN
) -> str:
    """Check for spare seats above ``margin`` and at least medium job access; false for nulls."""
    ready_labels = ", ".join(f"'{label}'" for label in rules.READY_LABELS)
    return f"coalesce({spare_seats} > {margin} AND {rating} IN ({ready_labels}), false)"


def housing_ready(
    spare_seats: str, rating: str, margin: int = rules.SEAT_MARGIN
) -> str:
    """Format ``is_ready`` as the published 'Yes' or 'No' flag."""
    return f"IF({is_ready(spare_seats, rating, margin)}, 'Yes', 'No')"
