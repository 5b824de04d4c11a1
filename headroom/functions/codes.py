"""SQL expressions for parsing community district codes and census block geoids.

A community district code consists of a borough digit, a two-digit district number and, when
several cities share a table, extra digits identifying the city. A block geoid has 15 digits:
state (2), county (3), tract (6) and block (4).
"""

from collections.abc import Iterable

from headroom import rules


def _substring_digits(code: str, start: int, length: int) -> str:
    return f"substring(CAST({code} AS string), {start}, {length})"


def is_excluded(code: str, excluded: Iterable[int] = rules.EXCLUDED_DISTRICTS) -> str:
    """Check whether the borough digit and district number are in ``excluded``; false for null."""
    in_list = ", ".join(f"'{int(district)}'" for district in excluded)
    return (
        f"coalesce({_substring_digits(code, 1, 3)} IN ({in_list}), false)"
        if in_list
        else "false"
    )


def borough_name(code: str) -> str:
    """Return the borough name for a community district code, or 'Unknown'."""
    cases = " ".join(
        f"WHEN '{digit}' THEN '{name}'" for digit, name in rules.BOROUGHS.items()
    )
    return f"CASE {_substring_digits(code, 1, 1)} {cases} ELSE 'Unknown' END"


def district_number(code: str) -> str:
    """Extract a community district's number within its borough."""
    return f"try_cast({_substring_digits(code, 2, 2)} AS bigint)"


def district_label(code: str) -> str:
    """A name for readers, such as 'Bronx Community District 01'."""
    return f"concat({borough_name(code)}, ' Community District ', {_substring_digits(code, 2, 2)})"


def census_tract(geoid: str) -> str:
    """Extract a block's tract code within its county, as a zero-padded string."""
    return f"substring({geoid}, 6, 6)"


def census_id(geoid: str) -> str:
    """Extract a block's numeric tract id, the join key for the transit table."""
    return f"try_cast(substring({geoid}, 1, 11) AS bigint)"
