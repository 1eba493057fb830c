"""Queries that run each corpus operator with its standard settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, size

from boardmood.llm.decontamination import with_contamination
from boardmood.llm.inputs import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    held_out,
    read_corpus_table,
    get_tokenizer_path,
)
from boardmood.llm.language import fit_language_filters, with_language
from boardmood.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from boardmood.llm.passages import remove_passages
from boardmood.llm.phrases import find_collocations
from boardmood.llm.pieces import PieceModel, encode_pieces
from boardmood.llm.quality_classifier import fit_quality_model, with_quality_score
from boardmood.llm.quality_rules import (
    fit_vote_model,
    with_quality_verdict,
    with_statistics,
)
from boardmood.llm.sharding import text_bytes, write_shards
from boardmood.llm.spellings import group_spellings, extract_words
from boardmood.llm.token_files import read_token_files, write_token_files
from boardmood.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    generate_weak_labels,
    with_url_verdict,
)
from boardmood.scratch import materialize, new_scratch_path

END_ID = 2
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model = PieceModel.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    return encode_pieces(_read_texts(spark, data_dir), model, verify=True).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, excluding held-out labels from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored_df = with_quality_score(docs, model)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token_files")
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        END_ID,
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a tree model when no rule matches.

    The model is trained on ``labels``, the path to a Parquet table with ``url`` and ``blocked`` columns. If omitted,
    weak labels are generated from the rules and a keyword list.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_df = (
        spark.read.parquet(labels)
        if labels
        else generate_weak_labels(pages_df, URL_RULES)
    )
    verdicts_df = with_url_verdict(pages_df, URL_RULES, fit_url_model(labelled_df))
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = with_language(
        docs.select("doc_id", "text"), fit_language_filters(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting the matched item and the amount of overlap."""
    return with_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read back each document's shard assignment."""
    sharded_df = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
    )
    return sharded_df.select(
        "doc_id",
        "shard_id",
        "shard_depth",
        "shard_bytes",
        text_bytes().alias("n_bytes"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the remaining text and the removed word spans."""
    n_removed_words = aggregate(
        "passages",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return remove_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        (size("passages") > 0).alias("has_repeat"),
        n_removed_words.alias("n_removed_words"),
        "passages",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted vote of the quality rules."""
    stats_df = materialize(
        with_statistics(_read_texts(spark, data_dir)).drop("text"), "text_statistics"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts_df = with_quality_verdict(stats_df, fit_vote_model(stats_df))
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", "posterior")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent word it is likely a spelling variant of."""
    return group_spellings(extract_words(_read_texts(spark, data_dir)))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return find_collocations(read_corpus_table(spark, data_dir, "documents"))
