"""SetSketch (Ertl 2021): a compact, mergeable, locality-sensitive sketch of a set.

Each element draws an exponentially distributed value for every register. A register stores the minimum, quantised
on a logarithmic scale and clipped to 16 bits, so a higher register value corresponds to a smaller minimum.
"""

import numpy as np

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_row_ids,
    run_start_mask,
    seeds,
)

NUM_REGISTERS = 160
BASE = 1.001
RATE = 20
MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
MAX_MISS_RATE = 1e-5
POINTS_PER_STEP = 1 << 15
ELEMENTS_PER_CHUNK = 1 << 19


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes, or zeros for an empty set.

    Large sets are sketched in chunks and merged.
    """
    sketches = np.zeros((len(offsets) - 1, NUM_REGISTERS), np.uint16)
    for start in range(0, len(elements), ELEMENTS_PER_CHUNK):
        chunk = elements[start : start + ELEMENTS_PER_CHUNK]
        sketches = merge(
            sketches, _sketch_chunk(chunk, (offsets - start).clip(0, len(chunk)))
        )
    return sketches


def _sketch_chunk(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketch one chunk of elements.

    Each element generates ascending values from exponential spacings and assigns each to a random register. It stops
    early once it can no longer update any register of its set, which takes only one or two values for a large set.
    """
    min_values = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = offsets_to_row_ids(offsets)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        batch_size = min(
            max(POINTS_PER_STEP // len(elements), 1, n_drawn // 4), 4 * NUM_REGISTERS
        )
        bits = mix64(elements + seeds(batch_size, n_drawn)[:, None])
        values = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        values[0] += last_values
        values = values.cumsum(0)
        register_ids = ((bits & 0xFFFFFF) * NUM_REGISTERS >> 24).view(np.int64)
        np.minimum.at(
            min_values.ravel(),
            (set_ids * NUM_REGISTERS + register_ids).ravel(),
            values.ravel(),
        )
        active_sets = set_ids[run_start_mask(set_ids)]
        upper_bounds = np.zeros(len(min_values))
        upper_bounds[active_sets] = min_values[active_sets].max(1)
        active = np.flatnonzero(values[-1] < upper_bounds[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        n_drawn = n_drawn + batch_size
    return (
        np.floor(1 - np.log(min_values / (RATE * NUM_REGISTERS)) / np.log(BASE))
        .clip(0, MAX_REGISTER_VALUE)
        .astype(np.uint16)
    )


def merge(sketch_a: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(sketch_a, sketch_b)


def choose_band_width(threshold: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``MAX_MISS_RATE``."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_REGISTERS // width) <= MAX_MISS_RATE
        ),
        default=1,
    )


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return one LSH key per sketch and band, hashed from the band index and its register values."""
    n_bands = NUM_REGISTERS // band_width
    keys = np.tile(seeds(n_bands), (len(sketches), 1))
    for offset in range(band_width):
        keys = (
            keys + sketches[:, offset : n_bands * band_width : band_width]
        ) * GOLDEN_RATIO_64
    return mix64(keys)


def estimate_jaccard(
    sketches_a: np.ndarray,
    sketches_b: np.ndarray,
    sizes_a: np.ndarray,
    sizes_b: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each pair of non-empty sets, given their sketches and sizes.

    The likelihood is based on the counts of higher, lower and equal registers. Combining all three with the set sizes
    is more precise than using only the fraction of equal registers.
    """
    n_higher = (sketches_a > sketches_b).sum(1)
    n_lower = (sketches_a < sketches_b).sum(1)
    fraction_a = sizes_a / (sizes_a + sizes_b)
    fraction_b = sizes_b / (sizes_a + sizes_b)

    def prob_register_higher(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(-exclusive_fraction * (1 - 1 / BASE)) / np.log(BASE), 1e-300
        )

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p_higher = prob_register_higher(fraction_a - fraction_b * similarity)
        p_lower = prob_register_higher(fraction_b - fraction_a * similarity)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-300)
        return (
            n_higher * np.log(p_higher)
            + n_lower * np.log(p_lower)
            + (NUM_REGISTERS - n_higher - n_lower) * np.log(p_equal)
        )

    low = np.zeros(len(sketches_a))
    high = np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)
    for _ in range(30):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        is_increasing = log_likelihood(left) < log_likelihood(right)
        low = np.where(is_increasing, left, low)
        high = np.where(is_increasing, high, right)
    return (low + high) / 2
