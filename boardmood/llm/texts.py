"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    to_binary_array,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
LOWER_CASE = UPPER_CASE.lower()
DIGITS = b"0123456789"
# In UTF-8, a non-ASCII character is one lead byte and up to three continuation bytes.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
LEAD_BYTES = bytes(range(0xC0, 0x100))


def complement_bytes(byte_set: bytes) -> bytes:
    """Return all byte values that are not in ``byte_set``."""
    return bytes(value for value in range(256) if value not in byte_set)


@dataclass(frozen=True)
class Spans:
    """Half-open byte ranges in a batch, and the index of each text's first range."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: bytes = b"", after: bytes = b"\n") -> "Texts":
        """Wrap each text in the given bytes. The default keeps words and lines of adjacent texts from merging."""
        return cls(
            *from_binary_array(
                pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
            )
        )

    def is_in(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_set``."""
        table = bytes(value in byte_set for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return row_sums(self.is_in(byte_set), self.offsets)

    def split(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Return the spans between separators. Every text must end in a separator."""
        boundaries = np.flatnonzero(np.diff(self.is_in(separators), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each full span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = spans.ends - spans.starts

        def read_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (np.maximum(8 - remaining, 0) << 3).view(
                np.uint64
            )

        hashes = mix64(read_blocks(spans.starts, sizes)) + sizes.view(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, n_extra_blocks)
        byte_offsets = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) << 3
        blocks = read_blocks(
            spans.starts[span_idx] + byte_offsets, sizes[span_idx] - byte_offsets
        )
        hashes[long_spans] += row_sums(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_extra_blocks),
            np.uint64,
        )
        return mix64(hashes)

    def distinct_chunks(
        self, split_after: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split between texts and after each byte flagged in ``split_after``, which excludes the last byte.

        Returns the distinct chunks, the dictionary index of every chunk in order, and each text's first chunk offset.
        Expensive work can then run once per distinct chunk.
        """
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(self.data, boundaries).dictionary_encode()
        return (
            chunks.dictionary,
            chunks.indices.to_numpy().astype(np.intp),
            np.searchsorted(boundaries, self.offsets),
        )


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and per-text offsets."""
    batch = Texts.of(pc.ascii_lower(texts))
    words = batch.split()
    return batch.hashes(words), words.offsets


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's shingles of ``width`` consecutive words, in order.

    A text with fewer words has no shingles, unless ``keep_short`` is set, in which case a non-empty text is one shingle.
    """
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    sizes = np.diff(offsets)
    rolling_hashes = word_hashes.copy()
    for step in range(1, width):
        short_text_starts = offsets[:-1][(sizes > 0) & (sizes <= step)]
        short_text_hashes = rolling_hashes[short_text_starts]
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(word_hashes)]
        rolling_hashes[short_text_starts] = short_text_hashes
    counts = np.maximum(sizes - width + 1, (sizes > 0) & keep_short)
    return mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(
        counts
    )
