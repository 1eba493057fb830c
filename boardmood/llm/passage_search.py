"""Match criteria for duplicate passages, and the vectorized search steps that run on batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    count_interval_coverage,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
    seeds,
)
from boardmood.llm.compact_windows import (
    find_quorum_intervals,
    build_compact_windows,
    align_runs,
    merge_intervals_by_label,
    align_tokens,
    find_window_repeats,
    find_similar_chains,
    find_similar_spans,
    find_covered_spans,
)
from boardmood.llm.texts import hash_shingles

REPEAT_MARKER = -1

Arrays = tuple[np.ndarray, ...]


def shingle_packed_words(
    packed: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and offsets for rows of packed 32-bit word hashes."""
    words, offsets = from_binary_array(packed, np.uint32)
    return hash_shingles(words.astype(np.uint64), offsets, n_words)


def _hash_with_seed(seed: np.uint64, tokens: np.ndarray) -> np.ndarray:
    return (tokens * seed >> 32).astype(np.uint32)


@dataclass(frozen=True)
class PassageSearch:
    """Subsequences of ``min_words`` or more match if their shingle multisets reach ``percent`` Jaccard similarity.

    A candidate needs the same min-hash under ``min_votes`` of ``n_hashes`` hash functions. A shingle that is the
    minimum under several functions votes only once; otherwise any common phrase would generate candidates. A
    subsequence is identified by the position of its first word, and ``[first, end)`` is a range of start positions.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 6
    min_votes: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words < 1 << 15
            and 0 < self.min_votes <= self.n_hashes < 1 << 7
        ):
            raise ValueError(
                "A passage must hold a shingle, and a candidate needs from one vote to n_hashes."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length subsequence."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """The number of shingles that two minimum-length subsequences must share to match."""
        return -(-2 * self.width * self.percent // (100 + self.percent))

    def windows(self, tokens: np.ndarray, offsets: np.ndarray) -> Arrays:
        """Return each compact window's ``key``, ``function``, ``row``, ``center`` and start range ``[first, end)``.

        Adjacent windows with the same min-hash are merged; otherwise text that repeats one phrase would have a window
        at every word. As in verification, the second and later occurrences of a shingle in a subsequence are distinct
        elements. Each gets a window, with ``REPEAT_MARKER`` as its function, wherever it can be the minimum.
        """
        repeat_pos, occurrence, repeat_first, repeat_end = find_window_repeats(
            tokens, offsets, self.width
        )
        repeat_tokens = mix64(
            tokens[repeat_pos] + occurrence.view(np.uint64) * GOLDEN_RATIO_64
        )
        window_parts = []
        repeat_order = np.lexsort((occurrence, tokens[repeat_pos]))
        shingle_ids = np.cumsum(run_start_mask(tokens[repeat_pos[repeat_order]]))
        for function, seed in enumerate(seeds(self.n_hashes) | 1):
            hashes = _hash_with_seed(seed, tokens)
            left, center, right = build_compact_windows(hashes, offsets, self.width)
            order = np.argsort(center)
            left = left[order]
            center = center[order]
            right = right[order]
            first, end = (
                np.maximum(left, center - self.width + 1),
                np.minimum(center, right - self.width) + 1,
            )
            is_run_start = (
                run_start_mask(tokens[center])
                | (first != np.roll(end, 1))
                | np.isin(first, offsets)
            )
            center, first, end = (
                center[is_run_start],
                first[is_run_start],
                end[np.roll(is_run_start, -1)],
            )
            window_parts.append(
                (
                    tokens[center] * seed,
                    np.full(len(center), function),
                    center,
                    first,
                    end,
                )
            )

            # A repeat must hash lower than its shingle's earlier occurrences, and than the min-hash at some start.
            repeat_hashes = _hash_with_seed(seed, repeat_tokens)
            offset_hashes = repeat_hashes[repeat_order] - (shingle_ids << 32)
            running_min_idx = repeat_order[
                offset_hashes == np.minimum.accumulate(offset_hashes)
            ]
            low, high = (
                np.searchsorted(first, bound[running_min_idx], "right")
                for bound in (repeat_first, repeat_end - 1)
            )
            window_min_hashes = hashes[center[concat_ranges(low - 1, high - low + 1)]]
            selected = running_min_idx[
                repeat_hashes[running_min_idx]
                < np.maximum.reduceat(
                    window_min_hashes, sizes_to_offsets(high - low + 1)[:-1]
                )
            ]
            positions = (
                repeat_pos[selected],
                repeat_first[selected],
                repeat_end[selected],
            )
            window_parts.append(
                (
                    repeat_tokens[selected] * seed,
                    np.full(len(selected), REPEAT_MARKER),
                    *positions,
                )
            )
        key, function, center, first, end = map(np.concatenate, zip(*window_parts))
        row = np.searchsorted(offsets, center, "right") - 1
        return (
            key,
            function,
            row,
            center - offsets[row],
            first - offsets[row],
            end - offsets[row],
        )

    def voted_lines(
        self,
        pair: np.ndarray,
        shift: np.ndarray,
        voter: np.ndarray,
        first: np.ndarray,
        end: np.ndarray,
    ):
        """Interval-join paired windows to find where enough agree on a ``pair`` of texts and the source's ``shift``.

        ``first`` and ``end`` bound the start positions covered by both windows. Returns the start ranges to verify,
        padded with context, each as the index of one of its votes, a first and an end.
        """
        order = np.flatnonzero(first < end)
        order = order[np.lexsort((shift[order], pair[order]))]
        # Insertions and deletions move the alignment slightly, so votes for nearby shifts are counted together.
        is_group_start = run_start_mask(pair[order])
        is_group_start[1:] |= np.diff(shift[order]) > self.width - self.needed
        vote_idx, low, high = find_quorum_intervals(
            np.cumsum(is_group_start),
            voter[order],
            first[order],
            end[order],
            self.min_votes,
        )
        vote_idx = order[vote_idx]
        padded_bounds = (
            np.maximum(low - self.width, np.maximum(-shift[vote_idx], 0)),
            high + self.width,
        )
        merged_idx, low, high = merge_intervals_by_label(
            pair[vote_idx], shift[vote_idx], *padded_bounds
        )
        return vote_idx[merged_idx], low, high

    def compared(
        self, tokens: np.ndarray, source_tokens: np.ndarray, offsets: np.ndarray
    ) -> Arrays:
        """Find the shared shingle runs and the minimum-length matches between pairs of equal-length rows.

        Each result has a ``row``, a ``first``, an ``end``, its relative shift in the source row, and ``is_match``.
        """
        token_idx, source_idx = align_tokens(tokens, source_tokens, offsets, self.width)
        match_rows, low, high = find_similar_spans(
            token_idx, source_idx, offsets, self.width, self.needed
        )
        row_ids = offsets_to_row_ids(offsets)[token_idx]
        is_run_start = run_start_mask(
            row_ids, token_idx - np.arange(len(token_idx)), source_idx - token_idx
        )
        positions = token_idx - offsets[row_ids]
        row = np.append(match_rows, row_ids[is_run_start])
        relative_shift = np.append(
            np.zeros_like(match_rows), (source_idx - token_idx)[is_run_start]
        )
        first = np.append(low, positions[is_run_start])
        end = np.append(high, positions[np.roll(is_run_start, -1)] + 1)
        return row, first, end, relative_shift, np.arange(len(row)) < len(match_rows)

    def judged(
        self,
        pair: np.ndarray,
        first: np.ndarray,
        end: np.ndarray,
        shift: np.ndarray,
        is_match: np.ndarray,
    ):
        """Combine each pair's :meth:`compared` results into matching word spans: ``pair``, ``first`` and ``end``."""
        matches = [(pair[is_match], first[is_match], end[is_match])]
        order = np.flatnonzero(~is_match)
        order = order[np.lexsort((shift[order], pair[order]))]
        is_new_alignment = run_start_mask(pair[order], shift[order])
        alignment_ids, first, end = find_covered_spans(
            np.cumsum(is_new_alignment) - 1, first[order], end[order], 1
        )
        pair = pair[order[is_new_alignment][alignment_ids]]
        shift = shift[order[is_new_alignment][alignment_ids]]
        shift_cluster_ids = np.cumsum(
            run_start_mask(pair) | (shift - np.roll(shift, 1) >= self.width)
        )
        # Also try each alignment on its own, since a repeated phrase can put a spurious run between two of its runs.
        for group_ids in alignment_ids, shift_cluster_ids:
            run_idx, low = align_runs(group_ids, first, end, shift)
            source_gaps = (
                low + shift[run_idx] - np.roll(end[run_idx] + shift[run_idx], 1)
            )
            chain_first, chain_last = find_similar_chains(
                group_ids[run_idx],
                low,
                end[run_idx],
                source_gaps,
                self.width,
                self.percent,
            )
            matches.append(
                (pair[run_idx[chain_first]], low[chain_first], end[run_idx[chain_last]])
            )
        pair, first, end = map(np.concatenate, zip(*matches))
        return pair, first, end + self.shingle_words - 1

    def chained(self, is_known: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the known shingles that would be part of a match if a single source contained them all.

        Assumes that the edit behind each gap also breaks source shingles, as many as an insertion would.
        """
        positions = np.flatnonzero(is_known)
        is_run_start = run_start_mask(
            row_ids[positions], positions - np.arange(len(positions))
        )
        first = positions[is_run_start]
        end = positions[np.roll(is_run_start, -1)] + 1
        source_gaps = np.minimum(first - np.roll(end, 1), np.roll(end - first, 1)).clip(
            0, self.shingle_words - 1
        )
        chain_first, chain_last = find_similar_chains(
            row_ids[first], first, end, source_gaps, self.width, self.percent
        )
        return is_known & (
            count_interval_coverage(first[chain_first], end[chain_last], len(is_known))
            > 0
        )

    def prospects(
        self, is_known: np.ndarray, is_removed: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute an upper bound on further removals by assuming that one source contains all the known shingles.

        Returns the start positions of minimum-length matches that include a shingle not yet removed, and a mask of the
        remaining shingles that would form a match on their own.
        """
        is_matchable = self.chained(is_known, row_ids)
        prefix_sums = sizes_to_offsets(is_known), sizes_to_offsets(
            is_matchable & ~is_removed
        )
        n_known, n_remaining = (
            sums[self.width :] - sums[: -self.width] for sums in prefix_sums
        )
        in_one_row = row_ids[self.width - 1 :] == row_ids[: len(n_known)]
        starts = np.flatnonzero(
            (n_known >= self.needed) & (n_remaining > 0) & in_one_row
        )
        return starts, self.chained(is_matchable & ~is_removed, row_ids)
