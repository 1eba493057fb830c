"""Quality filtering with weak supervision: heuristic rules vote, and a label model weights the votes by accuracy.

No labels are required. Expectation-maximisation (Dawid and Skene 1979) uses agreement between rules to estimate how
often each one votes good, votes bad or abstains on good and on bad documents. Documents are then filtered on their
posterior probability of being good, so a single unreliable rule cannot reject one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    count_interval_coverage,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from boardmood.llm.batches import Columns, map_slices, whole_text, with_computed_columns
from boardmood.llm.texts import (
    CONTINUATION_BYTES,
    DIGITS,
    LEAD_BYTES,
    LOWER_CASE,
    UPPER_CASE,
    WHITE_SPACE,
    Texts,
    complement_bytes,
    hash_shingles,
)
from boardmood.scratch import materialized

SYMBOLS = b"#*$%&|<>"
SENTENCE_TERMINATORS = b".?!"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_COLLECTED_VOTES = 5_000_000
BAD, ABSTAIN, GOOD = range(3)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_plain_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_sentence_ends",
)


def _mark_duplicates(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicates within each text: all but one occurrence, and all occurrences."""
    keys = hashes + offsets_to_row_ids(offsets).view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    equals_previous = ~run_start_mask(keys[order])
    is_redundant, is_repeated = np.zeros((2, len(keys)), bool)
    is_redundant[order[equals_previous]] = True
    is_repeated[order[equals_previous | np.roll(equals_previous, -1)]] = True
    return is_redundant, is_repeated


def _compute_statistics(texts: pa.Array) -> Columns:
    batch = Texts.of(texts)
    words, lines = batch.split(), batch.split(b"\n")
    word_hashes = batch.hashes(words)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    shingles, shingle_offsets = hash_shingles(word_hashes, words.offsets, REPEAT_WINDOW)
    repeat_starts = concat_ranges(words.offsets[:-1], np.diff(shingle_offsets))[
        _mark_duplicates(shingles, shingle_offsets)[1]
    ]
    is_letter_byte = batch.is_in(
        LOWER_CASE + UPPER_CASE + LEAD_BYTES + CONTINUATION_BYTES
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": batch.count(complement_bytes(WHITE_SPACE + CONTINUATION_BYTES)),
        "n_symbols": batch.count(SYMBOLS),
        "n_dup_lines": row_sums(
            _mark_duplicates(batch.hashes(lines), lines.offsets)[0] & has_word,
            lines.offsets,
        ),
        "n_repeat_words": row_sums(
            count_interval_coverage(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_hashes)
            )
            > 0,
            words.offsets,
        ),
        "n_lines": row_sums(has_word, lines.offsets),
        "n_distinct_words": row_sums(
            ~_mark_duplicates(word_hashes, words.offsets)[0], words.offsets
        ),
        "n_doubled_words": row_sums(
            ~run_start_mask(word_hashes, offsets_to_row_ids(words.offsets)),
            words.offsets,
        ),
        "n_plain_words": row_sums(
            is_letter_byte[words.starts] & is_letter_byte[words.ends - 1], words.offsets
        ),
        "n_letters": batch.count(LOWER_CASE + UPPER_CASE + LEAD_BYTES),
        "n_capitals": batch.count(UPPER_CASE),
        "n_digits": batch.count(DIGITS),
        "n_sentence_ends": batch.count(SENTENCE_TERMINATORS),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts listed in ``STATISTIC_COLUMNS``. All are zero for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code points in words,
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by an
    eight-word shingle that occurs more than once in the text. A doubled word equals the previous word, and a plain
    word starts and ends with a letter. All non-ASCII characters are treated as letters.
    """
    return with_computed_columns(
        docs,
        whole_text(),
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS),
    )


@dataclass(frozen=True)
class QualityRule:
    """Votes good if the SQL expression ``measure`` is within ``good``, bad if outside ``tolerable``, else abstains."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return a column of ``GOOD``, ``BAD`` or ``ABSTAIN``. A null measure yields ``ABSTAIN``."""
        value = expr(self.measure)
        return (
            when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


# Heuristics for ordinary prose in languages that separate words with spaces.
PROSE_RULES = (
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good=(3.5, 8),
        tolerable=(3, 10),
    ),
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good=(0, 0.02), tolerable=(0, 0.1)
    ),
    QualityRule(
        "letters",
        "try_divide(n_letters, word_chars)",
        good=(0.9, 1),
        tolerable=(0.75, 1),
    ),
    QualityRule(
        "capitals",
        "try_divide(n_capitals, n_letters)",
        good=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    QualityRule(
        "digits", "try_divide(n_digits, word_chars)", good=(0, 0.05), tolerable=(0, 0.2)
    ),
    QualityRule(
        "plain_words",
        "try_divide(n_plain_words, n_words)",
        good=(0.7, 1),
        tolerable=(0.6, 1),
    ),
    QualityRule(
        "sentences",
        "try_divide(n_sentence_ends, n_words)",
        good=(0.02, 0.3),
        tolerable=(0.005, 0.5),
    ),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=(0.75, 1),
        tolerable=(0.65, 1),
    ),
    QualityRule(
        "doubled_words",
        "try_divide(n_doubled_words, n_words)",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        good=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    QualityRule(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Label model with the ``prior`` of a good document and the vote probabilities ``rates[is_good, rule, vote]``."""

    rules: Sequence[QualityRule]
    prior: float
    rates: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.rates[1] / self.rates[0])

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.prior / (1 - self.prior)))

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_correct = (
            self.prior * self.rates[1, :, GOOD]
            + (1 - self.prior) * self.rates[0, :, BAD]
        )
        p_incorrect = (
            self.prior * self.rates[1, :, BAD]
            + (1 - self.prior) * self.rates[0, :, GOOD]
        )
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, p_correct / (p_correct + p_incorrect))
        }

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its statistics."""
        log_odds_terms = (
            lit(weights)[rule.vote()]
            for rule, weights in zip(self.rules, self.evidence.tolist())
        )
        return 1 / (1 + exp(-sum(log_odds_terms, lit(self.prior_log_odds))))


# Pseudocounts for each rule's votes on bad and good documents. They assume that rules beat chance and that a bad
# document rarely violates all of them. They prevent label switching and dominate the estimate on a tiny corpus.
_PRIOR_VOTES = np.array([[[3.0, 2.0, 5.0]], [[0.2, 1.0, 8.8]]])


def _expected_vote_counts(patterns: pa.Table, model: VoteModel) -> np.ndarray:
    """E-step: return the expected vote counts per class, rule and vote under the current model."""
    votes = (
        patterns["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(model.rules))
    )
    one_hot_votes = np.eye(3, dtype=bool)[votes]
    counts = patterns["count"].to_numpy()
    log_odds = model.prior_log_odds + np.einsum(
        "prv,rv->p", one_hot_votes, model.evidence
    )
    # Fix the posterior at 1 for documents with no BAD votes, so EM does not split a clean corpus into two classes.
    posterior = np.where(
        one_hot_votes[:, :, BAD].any(1), 0.5 + 0.5 * np.tanh(log_odds / 2), 1.0
    )
    return np.einsum(
        "cp,prv->crv", counts * np.stack([1 - posterior, posterior]), one_hot_votes
    )


def _expected_vote_counts_distributed(
    patterns: DataFrame, model: VoteModel
) -> np.ndarray:
    def compute_partial_counts(batch: pa.RecordBatch) -> Columns:
        partial_counts = _expected_vote_counts(pa.table(batch), model).ravel()
        return {"place": np.arange(len(partial_counts)), "n": partial_counts}

    totals_df = (
        map_slices(patterns, compute_partial_counts, "place int, n double")
        .groupBy("place")
        .sum("n")
    )
    return np.reshape(
        [total for _, total in sorted(totals_df.collect())], model.rates.shape
    )


def _run_em(
    e_step: Callable[[VoteModel], np.ndarray],
    rules: Sequence[QualityRule],
    max_steps: int,
) -> VoteModel:
    def m_step(expected_counts: np.ndarray) -> VoteModel:
        (n_bad, n_good), smoothed_counts = (
            expected_counts[:, 0].sum(1),
            expected_counts + _PRIOR_VOTES,
        )
        return VoteModel(
            rules,
            (n_good + 1) / (n_good + n_bad + 2),
            smoothed_counts / smoothed_counts.sum(2, keepdims=True),
        )

    model = m_step(np.zeros((2, len(rules), 3)))
    for _ in range(max_steps):
        previous, model = model, m_step(e_step(model))
        if (
            np.abs(previous.evidence - model.evidence).sum()
            + abs(previous.prior_log_odds - model.prior_log_odds)
            < 1e-7
        ):
            break
    return model


def fit_vote_model(
    stats_df: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    max_steps: int = 500,
) -> VoteModel:
    """Estimate the accuracies of any number of rules from their votes on the output of :func:`with_statistics`.

    Spark counts the documents per vote pattern, which is a sufficient statistic for the estimate. The patterns are
    collected to the driver if they contain at most ``MAX_COLLECTED_VOTES`` votes in total. Otherwise each E-step runs
    as a distributed aggregation, with the same result.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    pattern_counts_df = stats_df.groupBy(
        array(*(rule.vote().cast("tinyint") for rule in rules)).alias("votes")
    ).count()
    with materialized(pattern_counts_df, "vote_patterns") as patterns:
        if patterns.count() * len(rules) > MAX_COLLECTED_VOTES:
            return _run_em(
                partial(_expected_vote_counts_distributed, patterns), rules, max_steps
            )
        return _run_em(
            partial(_expected_vote_counts, patterns.orderBy("votes").toArrow()),
            rules,
            max_steps,
        )


def with_quality_verdict(
    stats_df: DataFrame, model: VoteModel, min_posterior: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``posterior`` and ``kept`` to the output of :func:`with_statistics`.

    A text fails the base checks if it has fewer than 20 words (including null or empty text) or if more than 30% of
    its words are in repeated shingles. Any other text is kept if its posterior is at least ``min_posterior``.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = stats_df.withColumns(
        {"base_failed": base_failed, "posterior": model.posterior()}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("posterior") >= min_posterior)
    )
