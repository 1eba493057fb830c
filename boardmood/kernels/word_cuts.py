"""Vectorised, dictionary-based word segmentation for batches of texts.

The texts are concatenated into one array of code points. Each segmentation method computes a step for every
position (the length of the segment that would start there), then follows those steps from the beginning.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

NUM_CODE_POINTS = 0x110000
MIN_TOKEN_LENGTH = 2
# Segmentations whose log-probabilities differ by at most this much are treated as tied.
TIE_TOLERANCE = 1e-9
CHARS_PER_BATCH = 100_000

# A trie stored as a hash index of its (node, character) edges; the log-probability of the word ending at each
# edge, or NaN if there is none; and the log-probability of an unknown character.
Lexicon = tuple[pd.Index, np.ndarray, float]


def build_lexicon(
    frequencies: dict[str, int | None], total: int | None = None
) -> Lexicon:
    """Build a trie from word frequencies. If the words are a subset, ``total`` is the full dictionary's frequency.

    Missing or zero frequencies and out-of-vocabulary characters count as 1.
    """
    counts = [count or 1 for count in frequencies.values()]
    total = total or sum(counts) or 1
    edges, terminal_nodes = {}, []
    for word in frequencies:
        node = -1
        for character in word:
            node = edges.setdefault(node * NUM_CODE_POINTS + ord(character), len(edges))
        terminal_nodes.append(node)
    log_probs = np.full(len(edges), np.nan)
    log_probs[terminal_nodes] = [math.log(count / total) for count in counts]
    return pd.Index(list(edges), dtype="int64"), log_probs, math.log(1 / total)


def segment_texts(texts: list[str], segment_fn: Callable, lexicon: Lexicon) -> pa.Array:
    """Apply ``segment_fn`` to small batches of whole texts to limit the size of intermediate arrays."""
    batch_ids = np.cumsum([len(text) for text in texts]) // CHARS_PER_BATCH
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [
            segment_fn(TextBatch(texts[start:end]), lexicon)
            for start, end in pairwise(bounds)
        ]
    )


class TextBatch:
    """A batch of texts joined by newlines, which never occur in a dictionary word."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(texts) + "\n"
        self.utf8 = joined.encode()
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        self.positions = np.arange(len(self.codes))
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.han = self._between("\u4e00", "\u9fa5")
        self.ascii_word = (
            self._between("0", "9") | self._between("A", "Z") | self._between("a", "z")
        )

    def _between(self, low: str, high: str) -> np.ndarray:
        return (self.codes >= ord(low)) & (self.codes <= ord(high))

    def words(
        self, lexicon: Lexicon, mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the length, start positions and log-probabilities of dictionary matches within ``mask``, shortest first."""
        edges, node_log_probs, _ = lexicon
        codes = np.where(mask, self.codes, ord("\n"))
        starts = np.flatnonzero(mask)
        nodes, length = np.full(len(starts), -1), 0
        while len(starts):
            nodes = edges.get_indexer(nodes * NUM_CODE_POINTS + codes[starts + length])
            active = np.flatnonzero(nodes >= 0)
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1
            terminal = np.flatnonzero(~np.isnan(node_log_probs[nodes]))
            yield length, starts[terminal], node_log_probs[nodes[terminal]]

    def plain_steps(self) -> np.ndarray:
        """Return the default steps, without a dictionary: to the end of an ASCII alphanumeric run, otherwise 1."""
        steps = np.ones(len(self.codes), np.int64)
        ascii_positions = np.flatnonzero(self.ascii_word)
        starts, ends = _find_runs(self.ascii_word)
        steps[ascii_positions] = np.repeat(ends, ends - starts) - ascii_positions
        return steps

    def sure_cuts(self, steps: np.ndarray) -> np.ndarray:
        """Return a mask of forced boundaries: the positions that no step crosses."""
        return np.append(
            True,
            np.maximum.accumulate(self.positions + steps)[:-1] == self.positions[1:],
        )

    def follow(self, steps: np.ndarray) -> np.ndarray:
        """Return a mask of segment starts. The spans between forced boundaries are short and are traversed in parallel."""
        visited = np.append(self.sure_cuts(steps), True)
        frontier = np.flatnonzero(visited[:-1] & (steps > 1))
        while len(frontier):
            frontier = frontier + steps[frontier]
            frontier = frontier[~visited[frontier]]
            visited[frontier] = True
        return visited[:-1]

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Extract the sorted spans as one list of strings per text, dropping any shorter than ``MIN_TOKEN_LENGTH``."""
        valid_indices = np.flatnonzero(ends - starts >= MIN_TOKEN_LENGTH)
        starts = starts[valid_indices]
        ends = ends[valid_indices]
        char_to_byte = np.flatnonzero(np.frombuffer(self.utf8, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(
            char_to_byte[np.column_stack([starts, ends]).ravel()], len(self.utf8)
        ).astype(np.int32)
        spans_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.utf8)
        )
        spans = spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.text_starts).astype(np.int32), spans
        )

    def tokens(self, start_mask: np.ndarray, steps: np.ndarray) -> pa.ListArray:
        starts = np.flatnonzero(start_mask)
        return self.slices(starts, starts + steps[starts])


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of each maximal run of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[0::2], changes[1::2]


def _longest_match_steps(
    batch: TextBatch, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    steps = batch.plain_steps()
    has_match = np.zeros(len(batch.codes), bool)
    for length, starts, _ in batch.words(lexicon, batch.codes != ord("\n")):
        steps[starts], has_match[starts] = length, True
    return steps, has_match


def longest_match(batch: TextBatch, lexicon: Lexicon) -> pa.Array:
    """Tokenise by forward maximum matching: take the longest word at each position, from left to right."""
    steps, _ = _longest_match_steps(batch, lexicon)
    return batch.tokens(batch.follow(steps), steps)


def unmatched_runs(batch: TextBatch, lexicon: Lexicon) -> pa.Array:
    """Return the runs of Chinese characters that :func:`longest_match` leaves unmatched."""
    steps, has_match = _longest_match_steps(batch, lexicon)
    return batch.slices(*_find_runs(batch.follow(steps) & batch.han & ~has_match))


def most_probable(batch: TextBatch, lexicon: Lexicon) -> pa.Array:
    """Return the tokens and log-probability of the most probable segmentation of the Chinese runs.

    Ties are broken in favour of placing longer segments first.
    """
    steps, _, log_prob = _max_probability_steps(batch, lexicon)
    tokens = batch.tokens(batch.follow(steps), steps)
    return pa.StructArray.from_arrays(
        [tokens, pa.array(log_prob)], ["tokens", "log_prob"]
    )


def most_probable_with_unknown(batch: TextBatch, lexicon: Lexicon) -> pa.Array:
    """Return the tokens of :func:`most_probable`, with each run of unmatched characters merged into one token."""
    steps, is_word, _ = _max_probability_steps(batch, lexicon)
    start_mask = batch.follow(steps)
    starts, ends = _find_runs(start_mask & batch.han & (steps == 1) & ~is_word)
    steps[starts] = ends - starts
    return batch.tokens(start_mask, steps)


def _max_probability_steps(
    batch: TextBatch, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best segmentation's steps, a mask of single-character words, and each text's log-probability."""
    is_word = np.zeros(len(batch.codes), bool)
    *_, unknown_log_prob = lexicon
    char_log_probs = np.where(batch.han, unknown_log_prob, 0.0)
    max_lengths = np.ones(len(char_log_probs), np.int64)
    matches = []
    for length, starts, log_probs in batch.words(lexicon, batch.han):
        max_lengths[starts] = length
        if length == 1:
            char_log_probs[starts], is_word[starts] = log_probs, True
        else:
            matches.append((length, starts, log_probs))
    is_boundary = batch.sure_cuts(max_lengths)
    best_scores, suffix_scores = _compute_best_scores(
        batch, is_boundary, char_log_probs, matches
    )

    steps, near_ties = batch.plain_steps(), {}
    for length, starts, log_probs in matches:
        loss = best_scores[starts] - (log_probs + suffix_scores[starts + length])
        steps[starts[loss == 0]] = length
        for match_index in np.flatnonzero((loss > 0) & (loss <= TIE_TOLERANCE)):
            near_ties.setdefault(starts[match_index], []).append(
                (length, loss[match_index])
            )
    _resolve_near_ties(batch, steps, near_ties)
    return (
        steps,
        is_word,
        np.add.reduceat(
            np.where(is_boundary, best_scores, 0.0), batch.text_starts[:-1]
        ),
    )


def _resolve_near_ties(
    batch: TextBatch, steps: np.ndarray, near_ties: dict[int, list[tuple[int, float]]]
) -> None:
    """Extend ``steps`` in place to longer, nearly tied words, keeping each run's total loss within ``TIE_TOLERANCE``."""
    run_starts, run_ends = _find_runs(batch.han)
    for run in np.unique(np.searchsorted(run_ends, list(near_ties), side="right")):
        pos, loss_budget = run_starts[run], TIE_TOLERANCE
        while pos < run_ends[run]:
            candidates = [
                (length, loss)
                for length, loss in near_ties.get(pos, ())
                if loss <= loss_budget
            ]
            steps[pos], loss = max([(steps[pos], 0.0), *candidates])
            pos, loss_budget = pos + steps[pos], loss_budget - loss


def _compute_best_scores(
    batch: TextBatch, is_boundary: np.ndarray, char_log_probs: np.ndarray, matches: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best score from each position to the next forced boundary, and a copy with 0 at the boundaries."""
    han_positions = np.flatnonzero(batch.han)
    candidates = [(1, han_positions, char_log_probs[han_positions]), *matches]
    starts = np.concatenate([positions for _, positions, _ in candidates])
    ends = np.concatenate([positions + length for length, positions, _ in candidates])
    log_probs = np.concatenate([log_prob for _, _, log_prob in candidates])
    next_boundary = np.append(np.flatnonzero(is_boundary), len(is_boundary))[
        np.cumsum(is_boundary)
    ]
    distance = next_boundary[starts] - starts
    order = np.argsort(
        distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
    )

    best_scores = np.where(batch.han, -np.inf, 0.0)
    suffix_scores = np.zeros(len(is_boundary) + 1)
    for layer in np.split(order, np.flatnonzero(np.diff(distance[order])) + 1):
        positions = starts[layer]
        np.maximum.at(
            best_scores, positions, log_probs[layer] + suffix_scores[ends[layer]]
        )
        suffix_scores[positions] = np.where(
            is_boundary[positions], 0.0, best_scores[positions]
        )
    return best_scores, suffix_scores
