"""Choose the number of MinHash bands needed to detect a short text contained in a longer one."""

import math
from fractions import Fraction


def min_shared_shingles(num_shingles: int, containment: float) -> int:
    """Return the minimum number of shared shingles that meets the ``containment`` threshold."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    return math.ceil(Fraction(str(containment)) * num_shingles)


def bands_needed(
    num_shingles: int, window_size: int, containment: float, miss_probability: float
) -> int:
    """Return the number of one-row bands for a false-negative rate of at most ``miss_probability``.

    The short text has ``num_shingles`` shingles; the long one is covered by windows of
    ``window_size``. A band collides if a shared shingle has the minimum hash in both the short text
    and its window, whose union has at most ``num_shingles + window_size - 1`` shingles. These events
    are mutually exclusive, so their probabilities add regardless of how shared shingles are
    distributed across windows. Multi-row bands would need far more hashes, because a text of a few
    words always has low Jaccard similarity to a window.
    """
    if not 0 < miss_probability < 1:
        raise ValueError("miss_probability must lie between 0 and 1")
    collision_prob = min_shared_shingles(num_shingles, containment) / (
        num_shingles + window_size - 1
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )
