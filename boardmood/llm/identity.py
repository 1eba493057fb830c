"""Deduplicate documents by id for the operators that compare documents with each other."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from boardmood.llm.batches import whole_text
from boardmood.llm.joins import split_by_membership
from boardmood.llm.steps import checkpoint_step


@dataclass(frozen=True)
class Corpus:
    """The ``texts`` keyed by unique ``doc_id``, with their count, total size and any ids duplicated in the input."""

    texts: DataFrame
    n_docs: int
    n_bytes: int
    shared_ids: DataFrame | None

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus, dropping rows with a null id and keeping the text that sorts last for each duplicate id."""
        valid_docs = docs.filter(col("doc_id").isNotNull())
        texts = valid_docs.select(
            col("doc_id").cast("bigint"), whole_text().alias("text")
        )
        stats_by_id = valid_docs.groupBy("doc_id").agg(
            count("*").alias("n_rows"), F.max(octet_length("text")).alias("size")
        )
        sizes = checkpoint_step(stats_by_id, "document_sizes")
        n_docs, n_bytes, max_rows_per_id = sizes.agg(
            count("*"), F.sum("size"), F.max("n_rows")
        ).first()
        if not n_docs or max_rows_per_id == 1:
            return cls(texts, n_docs, n_bytes or 0, None)
        duplicate_ids = sizes.filter(col("n_rows") > 1).select("doc_id")
        duplicate_rows, unique_rows = split_by_membership(
            texts, col("doc_id"), duplicate_ids
        )
        return cls(
            unique_rows.union(duplicate_rows.groupBy("doc_id").agg(F.max("text"))),
            n_docs,
            n_bytes or 0,
            duplicate_ids,
        )
