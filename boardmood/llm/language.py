"""Language identification with bit-sliced Bloom filters of character n-grams.

All language filters share the same hash functions, and each slot stores one bit per language. ANDing three probes
therefore yields every language that contains an n-gram. A text is assigned the language that matches the largest
fraction of its n-grams, after correcting for the expected false positives.

Languages are grouped into planes of eight, each sized for its largest language. If the total size is within the
broadcast limit, the planes are broadcast and prediction needs no shuffle. Otherwise they are kept as a table and joined
to the texts' n-grams, with identical results.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    row_sums,
    take_rows,
)
from boardmood.llm.batches import (
    Columns,
    map_slices,
    slices,
    temp_column_name,
    whole_text,
    with_computed_columns,
)
from boardmood.llm.texts import CONTINUATION_BYTES, WHITE_SPACE, Texts, complement_bytes
from boardmood.operators.hot_keys import lookup
from boardmood.scratch import materialize, materialized

UNDETERMINED_LANGUAGE = "und"
MAX_BROADCAST_BYTES = 128 << 20
MAX_BUFFERED_COUNTS = 1_000_000
NGRAMS_PER_LETTER = 3
NUM_PROBES = 3
# Each probe rotates the hash by a further SLOT_BITS bits. A plane is kept sparse until it reaches NUM_SLOTS, the number
# of slots those bits can address. Beyond that, it only grows to maintain SLOTS_PER_NGRAM slots per n-gram.
SLOT_BITS = 21
NUM_SLOTS = 1 << SLOT_BITS
SPARSE_SLOTS_PER_NGRAM = 256
SLOTS_PER_NGRAM = 8
NUM_TEXT_FOLDS = 1 << 15


def _hash_word_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' n-gram hashes and offsets, then the word id sequence and each text's offset into it.

    Every letter is the second character of one 2-gram, one 3-gram and one 4-gram. Case is ignored, and non-letters
    are treated as word boundaries.
    """
    batch = Texts(*from_binary_array(texts))
    words, word_ids, text_offsets = batch.distinct_chunks(batch.is_in(WHITE_SPACE)[:-1])
    padded = Texts.of(words, before=b" ", after=b"")
    codepoints = np.frombuffer(
        (padded.data.tobytes().decode() + "  ").encode("utf-32-le"), np.uint32
    )
    lowercase_map = np.bincount(codepoints).astype(np.uint64)
    present = np.flatnonzero(lowercase_map)
    lowercase_map[present] = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, present)
    ]
    codepoints = lowercase_map[codepoints]
    letter_pos = np.flatnonzero(codepoints)
    next_codepoints = codepoints[letter_pos + 1]
    ngrams = np.empty((len(letter_pos), NGRAMS_PER_LETTER), np.uint64)
    ngrams[:, 0] = (codepoints[letter_pos - 1] + 1) * GOLDEN_RATIO_64 + codepoints[
        letter_pos
    ]
    ngrams[:, 1] = ngrams[:, 0] * GOLDEN_RATIO_64 + next_codepoints
    ngrams[:, 2] = ngrams[:, 1] * GOLDEN_RATIO_64 + codepoints[letter_pos + 2] * (
        next_codepoints > 0
    )
    letter_offsets = np.searchsorted(
        letter_pos, sizes_to_offsets(padded.count(complement_bytes(CONTINUATION_BYTES)))
    )
    return (
        mix64(ngrams.ravel()),
        letter_offsets * NGRAMS_PER_LETTER,
        word_ids,
        text_offsets,
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, in descending order of training text size. Each slot is a bitmask of eight languages.

    The planes are concatenated at ``offsets`` and stored in the ``slots`` array or, if too large, in the ``cells``
    table with eight slots per row. ``usual_scores`` holds the overall score of each language's training texts.
    """

    languages: list[str]
    offsets: np.ndarray
    false_positive_rates: np.ndarray
    usual_scores: np.ndarray
    slots: np.ndarray | None = None
    cells: DataFrame | None = None

    @classmethod
    def of(cls, languages: list[str], planes: np.ndarray) -> "LanguageFilters":
        """Build filters from equal-sized planes, estimating false positive rates from their fill ratios."""
        set_bit_counts = [
            np.count_nonzero(planes[number // 8] & (1 << number % 8))
            for number in range(len(languages))
        ]
        offsets = sizes_to_offsets([planes.shape[1]] * len(planes))
        fp_rates = (np.array(set_bit_counts) / planes.shape[1]) ** NUM_PROBES
        return cls(
            languages, offsets, fp_rates, np.ones(len(languages)), planes.ravel()
        )

    def identify(self, texts: pa.Array) -> Columns:
        """Predict each text's language and score using the in-memory ``slots``."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(texts),
                "score": np.zeros(len(texts)),
            }
        ngrams, ngram_offsets, word_ids, text_offsets = _hash_word_ngrams(texts)
        shifts = range(0, NUM_PROBES * SLOT_BITS, SLOT_BITS)
        rotated = [
            (ngrams >> shift | ngrams << -shift % 64).view(np.int64) for shift in shifts
        ]
        ngram_counts = row_sums(np.diff(ngram_offsets)[word_ids], text_offsets)
        best_idx = np.zeros(len(texts), int)
        best_scores = np.zeros(len(texts))
        for number, fp_rate in enumerate(self.false_positive_rates):
            if number % 8 == 0:
                plane = self.slots[
                    self.offsets[number // 8] : self.offsets[number // 8 + 1]
                ]
                masks = np.bitwise_and.reduce(
                    [plane[hashes & len(plane) - 1] for hashes in rotated]
                )
            hits = row_sums(
                row_sums(masks >> number % 8 & 1, ngram_offsets)[word_ids], text_offsets
            )
            scores = (
                (hits / np.maximum(ngram_counts, 1) - fp_rate) / max(1 - fp_rate, 1e-9)
            ).clip(0, 1)
            best_idx[scores > best_scores], best_scores = number, np.maximum(
                best_scores, scores
            )
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        return {
            "lang_pred": labels[np.where(ngram_counts > 0, best_idx, -1)],
            "score": best_scores,
        }


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in first-seen order, each with its total count, minimum ``low`` and maximum ``high``."""
    encoded = pa.array(keys).dictionary_encode()
    key_ids = encoded.indices.to_numpy().astype(np.intp)
    n_keys = len(encoded.dictionary)
    min_low = np.full(n_keys, NUM_TEXT_FOLDS, low.dtype)
    max_high = np.zeros(n_keys, high.dtype)
    np.minimum.at(min_low, key_ids, low)
    np.maximum.at(max_high, key_ids, high)
    return (
        encoded.dictionary.to_numpy(),
        np.bincount(key_ids, counts).astype(np.int64),
        min_low,
        max_high,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts and fold ranges per language and n-gram, pre-aggregated in the task up to the buffer limit."""

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, columns = buffer.popitem()
            yield pa.record_batch(
                [pa.repeat(language, len(columns[0])), *columns],
                ["lang", "gram", "n", "low", "high"],
            )

    buffer: dict[str, tuple[np.ndarray, ...]] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for rows in slices(batch.filter(pc.equal(batch["lang"], language))):
                ngrams, offsets, word_ids, text_offsets = _hash_word_ngrams(
                    rows["text"]
                )
                fold = rows["fold"].to_numpy()[offsets_to_row_ids(text_offsets)]
                _, *word_stats = _aggregate_by_key(
                    word_ids, np.ones(len(word_ids)), fold, fold
                )
                ngram_stats = ngrams.view(np.int64), *(
                    np.repeat(stat, np.diff(offsets)) for stat in word_stats
                )
                buffer[language] = _aggregate_by_key(
                    *(
                        map(np.concatenate, zip(buffer[language], ngram_stats))
                        if language in buffer
                        else ngram_stats
                    )
                )
                if (
                    sum(len(stats[0]) for stats in buffer.values())
                    > MAX_BUFFERED_COUNTS
                ):
                    yield from flush()
    yield from flush()


def _lookup_by_index(values: np.ndarray, number: Column | str) -> Column:
    """Return ``values[number]`` as a column, where ``values`` has one entry per language or plane."""
    element_type = "double" if values.dtype.kind == "f" else "bigint"
    return get(
        split(lit(",".join(map(repr, values.tolist()))), ",").cast(
            f"array<{element_type}>"
        ),
        number,
    )


def _probe_slots(offsets: np.ndarray, plane: Column) -> Column:
    """Return the slot indexes that the ``gram`` column hashes to in the given plane."""
    plane_start = _lookup_by_index(offsets, plane)
    slot_mask = _lookup_by_index(np.diff(offsets) - 1, plane)
    rotated = (
        shiftrightunsigned("gram", SLOT_BITS * probe).bitwiseOR(
            shiftleft("gram", -SLOT_BITS * probe % 64)
        )
        for probe in range(NUM_PROBES)
    )
    return array(*(plane_start + hashes.bitwiseAND(slot_mask) for hashes in rotated))


def _plane_size(ngram_count: int) -> int:
    return (
        1
        << (
            max(
                min(SPARSE_SLOTS_PER_NGRAM * ngram_count, NUM_SLOTS),
                SLOTS_PER_NGRAM * ngram_count,
            )
            - 1
        ).bit_length()
    )


def _build_filters(
    language_ngrams: DataFrame, languages: list[str], ngram_counts: list[int]
) -> LanguageFilters:
    """Build filters from rows of ``gram``, ``number`` (language index) and ``rate`` (frequency in that language)."""

    def sum_by_language(rows: DataFrame, value: Column | str) -> np.ndarray:
        totals = rows.groupBy("number").agg(F.sum(value).cast("double")).toArrow()
        return np.bincount(
            *(column.to_numpy() for column in totals.columns), len(languages)
        )[: len(languages)]

    offsets = sizes_to_offsets(
        [
            _plane_size(max(ngram_counts[start : start + 8]))
            for start in range(0, len(languages), 8)
        ]
    )
    probes = language_ngrams.withColumn(
        "slot", explode(_probe_slots(offsets, shiftright("number", 3)))
    )
    bits = expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + number % 8)))").alias("bits")
    by_cell = probes.groupBy(
        shiftright("slot", 3).alias("cell"), shiftright("number", 3).alias("plane")
    )
    cells = materialize(by_cell.agg(bits), "language_cells")
    cells_by_language = cells.withColumn(
        "number", explode(sequence(8 * col("plane"), 8 * col("plane") + 7))
    )
    set_bit_counts = sum_by_language(
        cells_by_language,
        expr(f"bit_count(bits & shiftleft({0x0101010101010101}L, number % 8))"),
    )
    fp_rates = (
        set_bit_counts / np.diff(offsets)[np.arange(len(languages)) // 8]
    ) ** NUM_PROBES
    filters = LanguageFilters(
        languages, offsets, fp_rates, sum_by_language(language_ngrams, "rate").round(9)
    )
    if offsets[-1] > MAX_BROADCAST_BYTES:
        return replace(filters, cells=cells.drop("plane"))
    collected = cells.toArrow()
    bitmap = np.zeros(offsets[-1] // 8, "<i8")
    bitmap[collected["cell"].to_numpy()] = collected["bits"].to_numpy()
    return replace(filters, slots=bitmap.view(np.uint8))


def fit_language_filters(
    labelled_docs: DataFrame, min_ratio: float = 0.2, corroborated: bool = False
) -> LanguageFilters:
    """Fit filters on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    A language's filter includes every n-gram of its texts, however rare, whose relative frequency is at least
    ``min_ratio`` of its highest in any language. This excludes quoted foreign text and mislabelled rows. Any number of
    languages is supported.

    Set ``corroborated`` when the filters will score their own training rows. Texts are assigned to folds by hash, and
    an n-gram must occur in at least two folds. Each row is then scored as if it and its duplicates had been held out.
    """
    fold = pmod(xxhash64(whole_text()), lit(NUM_TEXT_FOLDS)).cast("int").alias("fold")
    texts = labelled_docs.filter("lang IS NOT NULL")
    texts = texts.select(
        whole_text("lang").alias("lang"), whole_text().alias("text"), fold
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint, low int, high int"
    )
    aggregations = F.sum("n").alias("n"), (F.min("low") < F.max("high")).alias(
        "in_two_folds"
    )
    with materialized(
        partial_counts.groupBy("lang", "gram").agg(*aggregations), "language_grams"
    ) as counts:
        sizes = counts.groupBy("lang").agg(F.sum("n").alias("total"), count("*"))
        if not (sorted_sizes := sizes.orderBy(desc("total"), "lang").collect()):
            return LanguageFilters.of([], np.zeros((0, NUM_SLOTS), np.uint8))
        languages, totals, ngram_counts = map(list, zip(*sorted_sizes))
        language_ngrams = (
            counts.withColumn(
                "number", array_position(lit(languages), col("lang")).cast("int") - 1
            )
            .withColumn("rate", col("n") / _lookup_by_index(np.array(totals), "number"))
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(
                (col("rate") >= min_ratio * col("highest"))
                & (col("in_two_folds") | lit(not corroborated))
            )
        )
        with materialized(
            language_ngrams.select("gram", "number", "rate"), "language_members"
        ) as materialized_ngrams:
            return _build_filters(materialized_ngrams, languages, ngram_counts)


def _extract_text_ngrams(rows: pa.RecordBatch) -> Columns:
    """Return the n-grams of each distinct word in each text, with the word's count in that text as ``n``."""
    ngrams, ngram_offsets, word_ids, text_offsets = _hash_word_ngrams(rows["text"])
    text_word_pairs, counts = np.unique(
        (offsets_to_row_ids(text_offsets) << 32) + word_ids, return_counts=True
    )
    ngrams, offsets = take_rows(
        ngrams.view(np.int64), ngram_offsets, text_word_pairs & 0xFFFFFFFF
    )
    pair_idx = offsets_to_row_ids(offsets)
    return {
        "digest": rows["digest"].take(text_word_pairs[pair_idx] >> 32),
        "gram": ngrams,
        "n": counts[pair_idx],
    }


def _detect_language_by_join(texts: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``digest``, ``lang_pred`` and ``score`` for each distinct text with a letter, by joining to ``cells``."""
    word_ngrams = map_slices(
        texts.distinct(), _extract_text_ngrams, "digest binary, gram bigint, n bigint"
    )
    ngrams = materialize(
        word_ngrams.groupBy("digest", "gram").agg(F.sum("n").alias("n")), "text_grams"
    )
    planes = explode(sequence(lit(0), lit(len(filters.offsets) - 2)))
    probes = ngrams.select("gram").distinct().withColumn("plane", planes)
    probes = probes.withColumn(
        "slot", explode(_probe_slots(filters.offsets, col("plane")))
    )
    probe_results = probes.withColumn("cell", shiftright("slot", 3)).join(
        filters.cells, "cell", "left"
    )
    mask = expr("bit_and(shiftright(zeroifnull(bits), int(slot % 8 * 8)))").alias(
        "mask"
    )
    masks = probe_results.groupBy("gram", "plane").agg(mask)
    language_indexes = expr(
        "filter(sequence(8 * plane, 8 * plane + 7), number -> getbit(mask, number % 8) = 1)"
    )
    ngram_languages = materialize(
        masks.select("gram", explode(language_indexes).alias("number")),
        "gram_languages",
    )

    hits = (
        lookup(ngrams, ngram_languages, "gram", "digest")
        .groupBy("digest", "number")
        .agg(F.sum("n").alias("hits"))
    )
    counts = (
        ngrams.groupBy("digest")
        .agg(F.sum("n").alias("n_grams"))
        .join(hits, "digest", "left")
    )
    fp_rate = _lookup_by_index(filters.false_positive_rates, "number")
    score = (col("hits") / col("n_grams") - fp_rate) / greatest(1 - fp_rate, lit(1e-9))
    sort_key = when(
        score > 0,
        struct(
            least(score, lit(1.0)).alias("score"), (-col("number")).alias("negated")
        ),
    )
    best_matches = counts.groupBy("digest").agg(F.max(sort_key).alias("best"))
    language = get(lit(filters.languages), -zeroifnull("best.negated"))
    return best_matches.select(
        "digest", language.alias("lang_pred"), zeroifnull("best.score").alias("score")
    )


def _with_prediction(
    docs: DataFrame, filters: LanguageFilters, language: str, score: str
) -> DataFrame:
    if filters.cells is None:
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))

        def identify(texts: pa.Array) -> Columns:
            return dict(
                zip(
                    [language, score],
                    LanguageFilters(**broadcast_filters.value).identify(texts).values(),
                )
            )

        return with_computed_columns(
            docs, whole_text(), identify, f"{language} string, {score} double"
        )
    key_col = temp_column_name()
    digest = unhex(sha2(whole_text(), 256))
    predictions = _detect_language_by_join(
        docs.select(digest.alias("digest"), whole_text().alias("text")), filters
    )
    materialized_predictions = materialize(
        predictions.toDF(key_col, language, score), "text_languages"
    )
    joined = lookup(
        docs.withColumn(key_col, digest),
        materialized_predictions,
        key_col,
        "doc_id" if "doc_id" in docs.columns else key_col,
        "left",
    )
    defaults = {
        language: coalesce(language, lit(UNDETERMINED_LANGUAGE)),
        score: zeroifnull(score),
    }
    return joined.drop(key_col).withColumns(defaults)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language, corrected for false positives.

    Texts with no letters get ``und`` and a score of 0, as do all texts if the filters have no languages. Ties are
    broken by the amount of training text, largest first, and then by language name.
    """
    language = temp_column_name()
    score = temp_column_name()
    predictions = _with_prediction(docs, filters, language, score)
    return predictions.withColumns(
        {"lang_pred": col(language), "score": col(score)}
    ).drop(language, score)


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows in a ``wanted`` language that score at least ``min_score`` times that language's baseline score.

    Rows are returned unchanged, and ``wanted`` defaults to all trained languages. When most n-grams are rare, as with a
    large alphabet, even a typical text has many unseen ones. A threshold relative to ``usual_scores`` keeps such texts.
    """
    allowed = set(filters.languages if wanted is None else wanted) - {
        UNDETERMINED_LANGUAGE
    }
    thresholds = np.where(
        [name in allowed for name in filters.languages],
        min_score * filters.usual_scores,
        np.inf,
    )
    language = temp_column_name()
    score = temp_column_name()
    number = array_position(
        lit(filters.languages).cast("array<string>"), col(language)
    ).cast("int")
    meets_threshold = col(score) >= _lookup_by_index(
        np.append(np.inf, thresholds), number
    )
    return (
        _with_prediction(docs, filters, language, score)
        .filter(meets_threshold)
        .drop(language, score)
    )
