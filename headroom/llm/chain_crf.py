"""Batched forward-backward inference for linear-chain CRFs with labels bad (0) and good (1).

A labelling's score is the sum of the ``unary_scores`` of the positions labelled good, plus
``coupling`` for each adjacent pair with the same label. Its probability is proportional to
``exp(score)``.
"""

import numpy as np

from headroom.llm.texts import counts_to_offsets
from headroom.llm.training import sigmoid

# Clip unary scores to avoid overflow; larger values would not change a double-precision result.
MAX_EVIDENCE = 50.0


def compute_marginals(
    unary_scores: np.ndarray, coupling: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's probabilities of being good and of matching the previous label.

    The chains are concatenated, with sizes given by ``lengths``. The match probability is 0 at the
    first position of each chain.
    """
    unary_scores = np.clip(unary_scores.astype(float), -MAX_EVIDENCE, MAX_EVIDENCE)
    positions = np.arange(len(unary_scores)) - np.repeat(
        counts_to_offsets(lengths)[:-1], lengths
    )
    reverse_positions = np.repeat(lengths, lengths) - 1 - positions
    forward = _forward_messages(unary_scores, coupling, positions)
    backward = _forward_messages(unary_scores[::-1], coupling, reverse_positions[::-1])[
        ::-1
    ]
    prev_forward = np.roll(forward, 1)
    match_logits = (
        coupling
        + np.logaddexp(0, prev_forward + backward)
        - np.logaddexp(prev_forward, backward)
    )
    return sigmoid(forward + backward - unary_scores), sigmoid(match_logits) * (
        positions > 0
    )


def _forward_messages(
    unary_scores: np.ndarray, coupling: float, positions: np.ndarray
) -> np.ndarray:
    """Return the log-odds of good at each position, given the chain up to and including it.

    The recursion multiplies one 2x2 matrix [[a, b], [c, d]] per position. The products are computed
    with a parallel prefix scan that doubles its stride, so a chain of a million positions takes
    twenty vectorized steps.
    """
    same_weight = np.where(positions > 0, np.exp(coupling), 1.0)
    good_weight = np.exp(unary_scores)
    product = np.stack(
        [same_weight, good_weight, np.ones(len(good_weight)), same_weight * good_weight]
    )
    active, stride = np.flatnonzero(positions > 0), 1
    while len(active):
        (a, b, c, d), (e, f, g, h) = product.take(
            active - stride, axis=1
        ), product.take(active, axis=1)
        combined = np.stack(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        product[:, active] = combined / combined.sum(axis=0)
        stride *= 2
        active = active[positions[active] >= stride]
    return np.log(product[1] / product[0])
