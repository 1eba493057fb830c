"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "123 456 !!",
    "  two  spaces\r\n\x0b\x0cand controls \x00 inside ",
    "no break   wide　 spaces\u0085 ▁marker▁ ▁",
    "ÉCOLE école İstanbul ß 漢字かな 😀😀 \U0010ffff",
    "x" * 3000,
]
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "first",
    "end",
    "score",
    "kept",
    "size",
    "words",
    "entry",
    "suffix",
    "length",
    "doc",
]


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words, so that lists from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def generate_text(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words grouped into sentences and lines."""
    words = generate_words(seed, count, alphabet)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edited(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for new_word in generate_words(-seed - 1_000_000, n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[new_word], [new_word], [words[i], new_word], []]
        )
    return words


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a three-partition ``(doc_id, text)`` DataFrame from tuples, or from plain texts numbered from 0."""
    rows = [
        value if isinstance(value, tuple) else (doc_id, value)
        for doc_id, value in enumerate(texts)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its own name."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows, *output_columns: str) -> None:
    """Assert that column names are unique and that conflicting columns other than ``output_columns`` are unchanged."""
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert all(
            row[name] == name
            for name in CONFLICTING_COLUMNS
            if name not in output_columns
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_documents(data_dir, rows: list[tuple]) -> str:
    """Write ``(doc_id, text, lang)`` rows as the ``documents`` table in ``data_dir`` and return the directory path."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def query_documents(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
