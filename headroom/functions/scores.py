"""SQL expressions for ranks and quantile bins, computed from a value's rank statistics.

``rank_stats`` is a ``struct(smaller, equal, total)`` computed by ``operators.ranking``. It holds
the number of non-null values in the group that are less than this value, the number equal to it,
and the total. For a null value, the struct and every score derived from it are null.
"""

from collections.abc import Sequence


def rank(rank_stats: str) -> str:
    """Return the descending rank from 1; ties share the lowest rank, as in 1, 2, 2, 4."""
    return f"({rank_stats}.total - {rank_stats}.smaller - {rank_stats}.equal + 1)"


def average_rank(rank_stats: str) -> str:
    """Return the ascending rank from 1; ties share the mean of their positions."""
    return f"({rank_stats}.smaller + ({rank_stats}.equal + 1) / 2)"


def quantile_bin(rank_stats: str, num_bins: int) -> str:
    """Return the 1-based bin using exact quantile edges. Unlike ``ntile``, ties share a bin.

    Integer arithmetic ensures that a value exactly on a bin edge always falls in the lower bin.
    """
    smaller = f"{rank_stats}.smaller"
    max_index = f"greatest({rank_stats}.total - 1, 1)"
    return f"CAST(IF({smaller} = 0, 1, ({smaller} * {num_bins} - 1) div {max_index} + 1) AS int)"


def tertile(rank_stats: str) -> str:
    """Return the tertile: 1 for the highest third, 3 for the lowest."""
    return f"(4 - {quantile_bin(rank_stats, 3)})"


def level(bin_number: str, labels: Sequence[str]) -> str:
    """Map a 1-based bin number to its label."""
    literals = ", ".join(f"'{label}'" for label in labels)
    return f"get(array({literals}), {bin_number} - 1)"


def rating(rank_stats: str, labels: Sequence[str]) -> str:
    """Return the label of the value's quantile bin, using one bin per entry in ``labels``."""
    return level(quantile_bin(rank_stats, len(labels)), labels)
