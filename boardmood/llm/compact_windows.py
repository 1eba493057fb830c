"""Compact windows (Peng, Wang and Deng 2023) and the interval operations used to compare them.

In the Cartesian tree of a text's token hashes, the node at ``center`` is the minimum of the token span
``[left, right)``. All subsequences of that span that include the center share this min-hash, so a single window
represents them. Only about ``2n / width`` windows are wide enough to contain a subsequence of ``width`` tokens.
"""

import numpy as np

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    count_interval_coverage,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
)


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_candidate_centers(values: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that are the minimum of at least one window of ``width`` consecutive values."""
    window_minima = np.pad(
        _sliding_extreme(np.minimum, values, width),
        (width - 1, min(width - 1, len(values))),
    )
    return np.flatnonzero(values == _sliding_extreme(np.maximum, window_minima, width))


def build_compact_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left``, ``center`` and ``right`` for the nodes of each row's tree that span at least ``width`` values.

    All trees are built together, top-down, one level at a time. Among equal minima the leftmost is the parent, and
    the whole chain of ties is processed in one level, so repetitive text does not add iterations. Only the few
    candidate center positions are searched. Values must be non-negative.
    """
    left = offsets[:-1]
    right = offsets[1:]
    candidates = _find_candidate_centers(values, width)
    windows = [(left[:0],) * 3]
    while (is_wide := right - left >= width).any():
        left, right = left[is_wide], right[is_wide]
        low = np.searchsorted(candidates, left)
        sizes = np.searchsorted(candidates, right) - low
        starts = sizes_to_offsets(sizes)[:-1]
        positions = candidates[concat_ranges(low, sizes)]
        level_values = values[positions]
        minima = np.flatnonzero(
            level_values == np.repeat(np.minimum.reduceat(level_values, starts), sizes)
        )
        node = np.searchsorted(starts, minima, "right") - 1
        center = positions[minima]
        is_first = run_start_mask(node)
        window_left = np.where(is_first, left[node], np.roll(center, 1) + 1)
        windows.append((window_left, center, right[node]))
        left = np.append(window_left, center[np.roll(is_first, -1)] + 1)
        right = np.append(center, right)
    left, center, right = map(np.concatenate, zip(*windows))
    is_wide = right - left >= width
    return left[is_wide], center[is_wide], right[is_wide]


def find_window_repeats(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find the maximal ranges of starts whose ``width``-token window contains a token at least ``count`` > 1 times.

    Windows stay within a row. Returns the position of the token's first occurrence in those windows, ``count``, and
    the ``start`` and ``end`` of the range.
    """
    truncated = tokens.astype(np.uint32)
    is_repeated = np.zeros(len(tokens), bool)
    for distance in range(1, min(width, len(tokens))):
        matches = np.flatnonzero(truncated[distance:] == truncated[:-distance])
        is_repeated[matches] = is_repeated[matches + distance] = True
    positions = np.flatnonzero(is_repeated)
    positions = positions[np.argsort(tokens[positions], kind="stable")]
    row_ids = np.searchsorted(offsets, positions, "right") - 1
    group_ids = np.cumsum(run_start_mask(tokens[positions], row_ids))
    first_idx = np.arange(len(positions))
    repeats = [(positions[:0],) * 4]
    for count in range(2, width + 1):
        first_idx = first_idx[first_idx + count <= len(positions)]
        start = np.maximum(
            positions[first_idx + count - 1] - width + 1, offsets[row_ids[first_idx]]
        )
        end = (
            np.minimum(positions[first_idx], offsets[row_ids[first_idx] + 1] - width)
            + 1
        )
        valid = np.flatnonzero(
            (group_ids[first_idx] == group_ids[first_idx + count - 1]) & (start < end)
        )
        if not len(valid):
            break
        first_idx = first_idx[valid]
        start = start[valid]
        end = end[valid]
        is_run_start = run_start_mask(group_ids[first_idx]) | (start > np.roll(end, 1))
        repeats.append(
            (
                positions[first_idx[is_run_start]],
                np.full(is_run_start.sum(), count),
                start[is_run_start],
                end[np.roll(is_run_start, -1)],
            )
        )
    return tuple(map(np.concatenate, zip(*repeats)))


def find_covered_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Return the group, start and end of each maximal span covered by at least ``min_depth`` of a group's intervals."""
    # A position reaches that depth if, for some n, n + min_depth intervals have started and at most n have ended.
    starts = np.sort((group << 32) + start)[min_depth - 1 :]
    ends = np.sort((group << 32) + end)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_span_start = starts > np.append(-1, ends[:-1])
    return (
        starts[is_span_start] >> 32,
        starts[is_span_start] & 0xFFFFFFFF,
        ends[np.roll(is_span_start, -1)] & 0xFFFFFFFF,
    )


def merge_intervals_by_label(
    group: np.ndarray, label: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals per group and label, returning a representative index, start and end."""
    order = np.lexsort((label, group))
    is_new_key = run_start_mask(group[order], label[order])
    key_ids, start, end = find_covered_spans(
        np.cumsum(is_new_key) - 1, start[order], end[order], 1
    )
    return order[is_new_key][key_ids], start, end


def find_quorum_intervals(
    group: np.ndarray,
    voter: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    quorum: int,
) -> tuple[np.ndarray, ...]:
    """Return the indexes of the intervals that overlap a span covered by at least ``quorum`` of their group's voters.

    Also returns each interval's bounds, clipped to run from its first such overlap to its last.
    """
    merged_idx, *merged_bounds = merge_intervals_by_label(group, voter, start, end)
    span_groups, span_starts, span_ends = find_covered_spans(
        group[merged_idx], *merged_bounds, quorum
    )
    low = np.searchsorted(
        (span_groups << 32) + span_ends, (group << 32) + start, "right"
    )
    high = np.searchsorted((span_groups << 32) + span_starts, (group << 32) + end) - 1
    matched = np.flatnonzero(low <= high)
    return (
        matched,
        np.maximum(start[matched], span_starts[low[matched]]),
        np.minimum(end[matched], span_ends[high[matched]]),
    )


def _disambiguate_repeats(values: np.ndarray) -> np.ndarray:
    """Make duplicate values distinct by adding each one's occurrence index."""
    order = np.argsort(values, kind="stable")
    result = values.copy()
    ranks = np.arange(len(values))
    result[order] += (
        ranks - np.maximum.accumulate(ranks * run_start_mask(values[order]))
    ).view(np.uint64)
    return result


def align_tokens(
    left: np.ndarray, right: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching tokens less than ``width`` apart in pairs of equal-length rows.

    Matches are sorted by their position in ``left``. Tokens are matched one-to-one, at the same position where
    possible, so repeated tokens are never overcounted.
    """
    row_ids = offsets_to_row_ids(offsets)
    aligned = np.flatnonzero(left == right)
    mismatched = np.flatnonzero(left != right)
    salt = row_ids[mismatched].view(np.uint64) * GOLDEN_RATIO_64
    match_keys = (
        _disambiguate_repeats(tokens[mismatched] + salt) for tokens in (left, right)
    )
    _, left_pos, right_pos = np.intersect1d(
        *match_keys, assume_unique=True, return_indices=True
    )
    left_pos = np.append(aligned, mismatched[left_pos])
    right_pos = np.append(aligned, mismatched[right_pos])
    in_range = np.flatnonzero(np.abs(left_pos - right_pos) < width)
    in_range = in_range[np.argsort(left_pos[in_range], kind="stable")]
    return left_pos[in_range], right_pos[in_range]


def find_similar_spans(
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    offsets: np.ndarray,
    width: int,
    min_matches: int,
) -> tuple[np.ndarray, ...]:
    """Find the sliding windows of ``width`` tokens with at least ``min_matches`` matches from :func:`align_tokens`.

    Returns the row, start and end of each run of such windows, trimmed to its outermost matching tokens.
    """
    row_ids = offsets_to_row_ids(offsets)
    match_counts = count_interval_coverage(
        np.maximum(np.maximum(left_pos, right_pos) - width + 1, 0),
        np.minimum(left_pos, right_pos) + 1,
        len(row_ids),
    )
    window_starts = np.flatnonzero(
        (match_counts >= min_matches)
        & (np.arange(len(row_ids)) + width <= offsets[1:][row_ids])
    )
    is_run_start = run_start_mask(
        window_starts - np.arange(len(window_starts)), row_ids[window_starts]
    )
    start = left_pos[np.searchsorted(left_pos, window_starts[is_run_start])]
    end = (
        left_pos[
            np.searchsorted(left_pos, window_starts[np.roll(is_run_start, -1)] + width)
            - 1
        ]
        + 1
    )
    return (
        row_ids[start],
        start - offsets[row_ids[start]],
        end - offsets[row_ids[start]],
    )


def _running_max_end(group: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the maximum end of the preceding intervals in each interval's group. Groups must be sorted ascending."""
    running_max = np.maximum.accumulate((group << 32) + end) & 0xFFFFFFFF
    return np.where(run_start_mask(group), 0, np.roll(running_max, 1))


def align_runs(
    group: np.ndarray, start: np.ndarray, end: np.ndarray, shift: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and trim each group's runs of matching tokens so they are ordered and non-overlapping in both texts.

    ``shift`` is a run's relative offset in the other text. Returns the remaining runs' indexes and their new starts.
    """
    order = np.lexsort((-end, start, group))
    group = group[order]
    start = start[order]
    end = end[order]
    shift = shift[order]
    start = np.maximum.reduce(
        [
            start,
            _running_max_end(group, end),
            _running_max_end(group, end + shift) - shift,
        ]
    )
    return order[start < end], start[start < end]


def find_similar_chains(
    group: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    other_gaps: np.ndarray | int,
    width: int,
    min_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last run of each maximal chain of at least ``width`` tokens and ``min_percent`` similarity.

    A chain links ordered runs of the same group that are less than ``width`` tokens apart. ``other_gaps`` is the
    number of unmatched tokens before each run in the other text.
    """
    gaps = start - np.roll(end, 1)
    match_scores = (end - start) * (100 - min_percent)
    is_break = run_start_mask(group) | (np.maximum(gaps, other_gaps) >= width)
    # A chain qualifies if its match scores offset its gap penalties. A break costs more than all match scores combined.
    cumulative_score = np.cumsum(
        match_scores
        - np.where(is_break, match_scores.sum() + 1, (gaps + other_gaps) * min_percent)
    )
    suffix_max = np.maximum.accumulate(cumulative_score[::-1])[::-1]
    last_run = (
        np.searchsorted(-suffix_max, match_scores - cumulative_score, "right") - 1
    )
    first_run = np.flatnonzero(
        run_start_mask(np.maximum.accumulate(last_run))
        & (end[last_run] - start >= width)
    )
    return first_run, last_run[first_run]
