"""Counts sliding word windows (n-grams) in a corpus: each word together with the next words in its clause.

Windows are padded at the end of a clause, so every word starts exactly one. Nearly all windows occur only once or
twice. They are therefore packed as text for the single shuffle, after which rare suffixes are also replaced with
padding. This preserves the total count of every frequent prefix in a small fraction of the rows.

Windows are partitioned by their first word, so each group has the full count of each of its prefixes. To limit skew,
a prefix that sampling shows to be hot is extended by one more word in the shuffle key and assumed to be frequent.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    run_start_mask,
    to_binary_array,
    to_list_array,
)
from boardmood.llm.batches import Columns, map_slices
from boardmood.llm.texts import Spans, Texts

# Punctuation and line breaks end a clause; spaces and tabs separate the words within it.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = CLAUSE_DELIMITERS + b" \t"
PADDING = ""
TARGET_GROUP_BYTES = 3 << 20
MIN_GROUPS = 256
SAMPLED_SHARE = 0.01
HOT_PREFIX_GROUP_FRACTION = 0.125
MAX_HOT_PREFIXES = 1 << 20


def word_columns(width: int) -> list[str]:
    """Return the column names for a window of the given width."""
    return [f"word_{position}" for position in range(1, width + 1)]


def _lead(values: np.ndarray, offset: int) -> np.ndarray:
    return np.append(values[offset:], np.full(min(offset, len(values)), -1))


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a vocabulary with the padding token at index 0, and each word's index in it."""
    encoded = pa.concat_arrays(
        [pa.array([PADDING], pa.binary()), words]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


@dataclass(frozen=True)
class _Windows:
    """Windows and their counts. ``language`` indexes into ``languages``, and ``columns`` into ``vocabulary``."""

    languages: pa.Array
    vocabulary: pa.Array
    language: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, docs: pa.RecordBatch, width: int) -> "_Windows":
        batch = Texts.of(pc.ascii_lower(docs["text"]))
        languages = docs["lang"].dictionary_encode()
        word_spans = batch.split(SEPARATORS)
        words = to_binary_array(
            batch.data[~batch.is_in(SEPARATORS)],
            sizes_to_offsets(word_spans.ends - word_spans.starts),
        )
        vocabulary, codes = _dictionary_encode(words)
        clause_ids = np.searchsorted(
            np.flatnonzero(batch.is_in(CLAUSE_DELIMITERS)), word_spans.starts
        )
        columns = np.array(
            [
                _lead(codes, offset) * (_lead(clause_ids, offset) == clause_ids)
                for offset in range(width)
            ]
        )
        language_ids = languages.indices.to_numpy()[
            offsets_to_row_ids(word_spans.offsets)
        ]
        return cls(
            languages.dictionary,
            vocabulary,
            language_ids,
            columns,
            np.ones(len(codes), np.int64),
        )

    @classmethod
    def unpacked(cls, group: pa.Table, width: int) -> "_Windows":
        languages = group["lang"].combine_chunks().dictionary_encode()
        vocabulary, codes = _dictionary_encode(
            pc.split_pattern(
                group["words"].combine_chunks().cast(pa.binary()), " "
            ).flatten()
        )
        counts, offsets = from_binary_array(group["counts"].combine_chunks(), np.int32)
        language_ids = languages.indices.to_numpy()[offsets_to_row_ids(offsets)]
        return cls(
            languages.dictionary,
            vocabulary,
            language_ids,
            codes.reshape(-1, width).T,
            counts,
        )

    def packed(self, group_ids: np.ndarray) -> Columns:
        """Serialize to one row per group and language, with the words of all its windows joined by spaces."""
        order = np.lexsort((self.language, group_ids))
        starts = np.flatnonzero(run_start_mask(group_ids[order], self.language[order]))
        offsets = np.append(starts, len(order))
        words = self.vocabulary.take(self.columns.T[order].ravel())
        return {
            "group": group_ids[order[starts]],
            "lang": self.languages.take(self.language[order[starts]]),
            "words": pc.binary_join(
                to_list_array(words, offsets * len(self.columns)), b" "
            ),
            "counts": to_binary_array(self.counts[order].astype(np.int32), offsets),
        }

    def prefix_numbers(self) -> Iterator[np.ndarray]:
        """For each prefix length, yield ids that are equal for windows with the same language and prefix."""
        prefix_ids = self.language
        for column in self.columns:
            composite_keys = prefix_ids.astype(np.int64) * len(self.vocabulary) + column
            yield (
                prefix_ids := pa.array(composite_keys)
                .dictionary_encode()
                .indices.to_numpy()
            )

    def prefix_hashes(self) -> np.ndarray:
        """Hash each window's prefix of every length. The hashes are consistent across tasks."""
        words = Texts.of(self.vocabulary)
        hashes = words.hashes(
            Spans(words.offsets[:-1], words.offsets[1:], words.offsets)
        )[self.columns]
        for position in range(1, len(hashes)):
            hashes[position] += hashes[position - 1] * GOLDEN_RATIO_64
        return hashes.view(np.int64)

    def summed(self) -> "_Windows":
        """Deduplicate the windows, summing their counts."""
        *_, window_ids = self.prefix_numbers()
        counts = np.bincount(window_ids, self.counts).astype(np.int64)
        unique_indices = np.empty(len(counts), np.intp)
        unique_indices[window_ids] = np.arange(len(window_ids))
        return replace(
            self,
            language=self.language[unique_indices],
            columns=self.columns[:, unique_indices],
            counts=counts,
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _find_hot_prefixes(texts_df: DataFrame, width: int, n_groups: int) -> np.ndarray:
    """Return the sorted hashes of prefixes frequent enough to skew a group. They only determine partitioning."""

    def count_prefixes(docs: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(
            _Windows.of_texts(docs, width).prefix_hashes(), return_counts=True
        )
        return {"prefix": hashes, "n": counts}

    sample_counts_df = map_slices(
        texts_df.sample(SAMPLED_SHARE, seed=0),
        count_prefixes,
        "prefix bigint, n bigint",
    )
    totals_df = (
        sample_counts_df.groupBy("prefix").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    # At most n_groups / HOT_PREFIX_GROUP_FRACTION prefixes of each length can fill that fraction of a group.
    max_prefixes = width * int(n_groups / HOT_PREFIX_GROUP_FRACTION)
    hot_prefixes_df = totals_df.orderBy(desc("n"), "prefix").limit(
        min(max_prefixes, MAX_HOT_PREFIXES)
    )
    return np.sort(hot_prefixes_df.toArrow()["prefix"].to_numpy())


def count_windows(texts_df: DataFrame, width: int, min_count: int) -> DataFrame:
    """Count the windows in rows of ``lang`` and ``text``, returning ``lang``, the :func:`word_columns` and count ``n``.

    A window is padded from the first word at which its prefix has fewer than ``min_count`` occurrences, unless that
    prefix is hot. One window's count may be split across several rows. Both input columns must be non-null.
    """
    n_groups = max(
        MIN_GROUPS,
        (texts_df.select(F.sum(octet_length("text"))).first()[0] or 0)
        // TARGET_GROUP_BYTES,
    )
    hot_prefixes_bc = texts_df.sparkSession.sparkContext.broadcast(
        _find_hot_prefixes(texts_df, width, n_groups)
    )
    word_cols = word_columns(width)

    def partition_windows(docs: pa.RecordBatch) -> Columns:
        windows = _Windows.of_texts(docs, width).summed()
        shuffle_keys, *longer_prefix_hashes = windows.prefix_hashes()
        hot_indices = np.arange(len(shuffle_keys))
        for hashes in longer_prefix_hashes:
            hot_indices = hot_indices[
                _isin_sorted(shuffle_keys[hot_indices], hot_prefixes_bc.value)
            ]
            shuffle_keys[hot_indices] = hashes[hot_indices]
        return windows.packed((mix64(shuffle_keys) % n_groups).view(np.int64))

    def aggregate_group(group: pa.Table) -> pa.Table:
        windows = _Windows.unpacked(group, width)
        totals = np.array(
            [
                np.bincount(prefix_ids, windows.counts)[prefix_ids]
                for prefix_ids in windows.prefix_numbers()
            ]
        )
        is_frequent = np.logical_and.accumulate(
            (totals >= min_count)
            | _isin_sorted(windows.prefix_hashes(), hot_prefixes_bc.value)
        )
        pruned = replace(windows, columns=windows.columns * is_frequent).summed()
        words = {
            name: pruned.vocabulary.take(codes).cast(pa.string())
            for name, codes in zip(word_cols, pruned.columns)
        }
        return pa.table(
            {
                "lang": pruned.languages.take(pruned.language),
                **words,
                "n": pruned.counts,
            }
        )

    packed_df = map_slices(
        texts_df,
        partition_windows,
        "group bigint, lang string, words binary, counts binary",
    )
    schema = ", ".join(f"{name} string" for name in ["lang", *word_cols]) + ", n bigint"
    return packed_df.groupBy("group").applyInArrow(aggregate_group, schema)
