"""Groups misspellings and variants under more frequent words at edit distance one.

Splitting a word gives a prefix, which is a node in the trie of all words, and a suffix, which is a node in the trie of
reversed words. Each word is keyed by the pair of node ids of every split, with and without skipping a character. Two
words with the same key differ by a substitution if both skip, and otherwise by an insertion; every pair of neighbours
shares such a key. No verification is needed and word pairs are never enumerated, because each word's counts come from
per-key aggregates. A key has at most one word per character of the alphabet, plus one.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    translate,
    when,
)

from boardmood.llm.batches import whole_text
from boardmood.llm.steps import keeping_only_result, checkpoint_step
from boardmood.llm.tries import with_trie_nodes
from boardmood.operators.hot_keys import lookup

# ASCII letters and the upper quarter of Latin-1, as the body of a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingRule:
    """Minimum word length (in code points), occurrence count, and frequency ratio of a form to its variant."""

    min_length: int = 5
    min_count: int = 3
    min_ratio: int = 2

    def __post_init__(self):
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "A word needs a character, and a form must be commoner than its variants."
            )


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of letters, with A-Z lowercased. Null or empty texts give no rows."""
    lowercased = translate(whole_text(), ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id",
        explode(regexp_extract_all(lowercased, lit(f"[{letters}]+"), 0)).alias("word"),
    )


def _build_vocabulary(occurrences: DataFrame, rule: SpellingRule) -> DataFrame:
    """Return each word with its count ``n``, an order-preserving ``id``, and its ``prefixes`` and ``suffixes``."""
    words = occurrences.select(whole_text("word").alias("word")).filter(
        length("word") >= rule.min_length
    )
    counts = (
        words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= rule.min_count)
    )
    with_suffixes = with_trie_nodes(
        checkpoint_step(counts, "word_counts"), reverse("word"), "suffixes", "id"
    ).drop("id")
    return checkpoint_step(
        with_trie_nodes(
            checkpoint_step(with_suffixes, "word_suffixes"),
            col("word"),
            "prefixes",
            "id",
        ),
        "word_nodes",
    )


def _shared_prefix_suffix_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return one row per word split whose ``prefix`` and ``suffix`` nodes are both shared with other words."""
    position, skips = col("place"), col("skips")
    with_letters = vocabulary.withColumn("letters", split("word", ""))
    splits = with_letters.select(
        "id",
        "n",
        "letters",
        "suffixes",
        posexplode("prefixes").alias("place", "prefix"),
    )
    splits = splits.withColumn("skips", explode(lit([False, True])))
    suffix = get("suffixes", size("letters") - position - skips.cast("int"))
    # Deleting either of two identical adjacent characters gives the same word, which must be counted only once.
    deletes = skips & ~get("letters", position).eqNullSafe(get("letters", position - 1))
    return splits.select(
        "id", "n", "prefix", suffix.alias("suffix"), skips, deletes.alias("deletes")
    ).dropna()


def _summarize_neighbours(pairs: DataFrame, rule: SpellingRule) -> DataFrame:
    """Return ``n_near`` for each word with neighbours, plus ``form_id`` and ``form_n`` if it has a canonical form."""
    key_window = Window.partitionBy("prefix", "suffix")
    n_skipping, n_longer, n_unskipped = (
        count_if(condition).over(key_window)
        for condition in ("skips", "deletes", ~col("skips"))
    )
    n_near = when(
        col("skips"), n_skipping - 1 + n_unskipped * col("deletes").cast("int")
    ).otherwise(n_longer)
    # The most frequent word for a key may be the word itself, but then no other word with that key can be its form.
    most_frequent = F.min(struct((-col("n")).alias("negated"), "id")).over(key_window)
    matched = pairs.select(
        "id", "n", n_near.alias("n_near"), most_frequent.alias("best")
    ).filter("n_near > 0")
    by_word = matched.groupBy("id", "n").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    form = when(-col("best.negated") >= rule.min_ratio * col("n"), col("best"))
    return by_word.select(
        "id", "n_near", form["id"].alias("form_id"), (-form["negated"]).alias("form_n")
    )


def _resolve_roots(neighbour_stats: DataFrame) -> DataFrame:
    """Return ``id`` and ``root_id`` for words with a form. Pointer jumping doubles the links followed on each pass."""
    roots = neighbour_stats.select("id", col("form_id").alias("root_id")).dropna()
    while True:
        jumped = checkpoint_step(
            lookup(roots, roots.toDF("root_id", "beyond"), "root_id", "id", "left"),
            "form_chains",
        )
        roots = jumped.select("id", coalesce("beyond", "root_id").alias("root_id"))
        if jumped.filter("beyond IS NOT NULL").isEmpty():
            return roots


@keeping_only_result
def group_spellings(
    occurrences: DataFrame, rule: SpellingRule = SpellingRule()
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per word, given one row per occurrence.

    A word occurs ``n`` times and has ``n_near`` neighbours that differ by one inserted, deleted or substituted code
    point. The most frequent neighbour, with ties broken by code-point order, is its canonical form if it is frequent
    enough; otherwise ``form`` and ``form_n`` are null. The root is the end of the chain of forms, and may be the word
    itself.

    Null and empty words are dropped, duplicate rows are each counted, and columns other than ``word`` are ignored.
    Words may have any length, and empty input gives no rows.
    """
    vocabulary = _build_vocabulary(occurrences, rule)
    neighbour_stats = checkpoint_step(
        _summarize_neighbours(_shared_prefix_suffix_pairs(vocabulary), rule),
        "near_words",
    )
    word_lookup = vocabulary.select("id", "word")
    forms = (
        neighbour_stats.select("id", "form_id")
        .join(word_lookup.toDF("form_id", "form"), "form_id")
        .select("id", "form")
    )
    roots = lookup(
        _resolve_roots(neighbour_stats),
        word_lookup.toDF("root_id", "root"),
        "root_id",
        "id",
    )
    words = (
        vocabulary.join(neighbour_stats, "id", "left")
        .join(forms, "id", "left")
        .join(roots, "id", "left")
    )
    root = coalesce("root", "word").alias("root")
    n_near = coalesce("n_near", lit(0)).alias("n_near")
    return words.select("word", "form", root, "n", n_near, "form_n")
