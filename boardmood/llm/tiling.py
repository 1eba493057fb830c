"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

# The polynomial hash is computed modulo a Mersenne prime.
MODULUS = 2**61 - 1
RADIX = 1_000_003


def _rolling_hashes(
    tokens: Sequence[int], marked: bytearray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and hash of every window of ``length`` unmarked tokens."""
    outgoing_weight = pow(RADIX, length, MODULUS)
    hash_value = run_length = 0
    for pos, token in enumerate(tokens):
        if marked[pos]:
            hash_value = run_length = 0
            continue
        hash_value = hash_value * RADIX + token
        run_length = run_length + 1
        if run_length > length:
            hash_value -= tokens[pos - length] * outgoing_weight
        hash_value %= MODULUS
        if run_length >= length:
            yield pos - length + 1, hash_value


def _previous_unmarked_token(
    tokens: Sequence[int | None], marked: bytearray, pos: int
) -> int | None:
    """Return the token just before ``pos``, or None if there is none or it is marked."""
    return tokens[pos - 1] if pos and not marked[pos - 1] else None


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles as ``(pattern position, text position, length)``, in the order they are marked.

    Repeatedly marks the longest common run of unmarked tokens until none has at least ``min_match`` tokens. Ties go to
    the earliest position in the pattern, then in the text. ``None`` in the text matches nothing.
    """
    pattern_marked = bytearray(len(pattern))
    text_marked = bytearray(token is None for token in text)

    def is_unmarked_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] == text[text_pos]
            and not pattern_marked[pattern_pos]
            and not text_marked[text_pos]
        )

    def find_maximal_matches(search_length: int) -> Iterator[tuple[int, int, int]]:
        # Group positions by their preceding token, so those that only continue a match can be skipped together.
        hash_index = defaultdict(lambda: defaultdict(list))
        for pattern_pos, hash_value in _rolling_hashes(
            pattern, pattern_marked, search_length
        ):
            hash_index[hash_value][
                _previous_unmarked_token(pattern, pattern_marked, pattern_pos)
            ].append(pattern_pos)
        for text_pos, hash_value in (
            _rolling_hashes(text, text_marked, search_length) if hash_index else ()
        ):
            for previous_token, starts in hash_index.get(hash_value, {}).items():
                if (
                    previous_token is not None
                    and previous_token
                    == _previous_unmarked_token(text, text_marked, text_pos)
                ):
                    continue
                for pattern_pos in starts:
                    # Verification of the hashed tokens is deferred until the tile is marked.
                    length = search_length
                    while is_unmarked_match(pattern_pos + length, text_pos + length):
                        length += 1
                    yield -length, pattern_pos, text_pos

    tiles, search_length = [], max(len(pattern), min_match)
    while True:
        matches = sorted(find_maximal_matches(search_length))
        while matches and -matches[0][0] >= search_length:
            neg_length, pattern_pos, text_pos = heapq.heappop(matches)
            length = -neg_length
            if (
                min(
                    pattern_marked.count(0, pattern_pos, pattern_pos + length),
                    text_marked.count(0, text_pos, text_pos + length),
                )
                < search_length
            ):
                continue
            match_mask = [
                is_unmarked_match(pattern_pos + offset, text_pos + offset)
                for offset in range(length)
            ]
            if all(match_mask):
                pattern_marked[pattern_pos : pattern_pos + length] = text_marked[
                    text_pos : text_pos + length
                ] = match_mask
                tiles.append((pattern_pos, text_pos, length))
                continue
            for is_match, offsets in groupby(range(length), match_mask.__getitem__):
                if is_match and len(run := list(offsets)) >= search_length:
                    heapq.heappush(
                        matches, (-len(run), pattern_pos + run[0], text_pos + run[0])
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
