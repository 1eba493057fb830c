"""Stores token ids as flat binary files that a training job can memory-map.

Each range partition of document ids is written as one part, consisting of three little-endian files:

- ``NAME.bin``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``NAME.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``NAME.docs``: each document's ``doc_id``, as int64.

The Parquet table ``manifest`` lists the parts. A part's ``base`` is the total token count of all preceding parts, so
a document's global offset is its part's base plus its local offset. Every task attempt writes to a unique file name
and the manifest is written last, so output from failed or duplicate attempts is never read.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer, models, normalizers
from tokenizers.pre_tokenizers import ByteLevel

from boardmood.files import resolve_hadoop_path
from boardmood.kernels.per_worker import cache_per_worker
from boardmood.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    take_rows,
    to_binary_array,
    to_list_array,
)
from boardmood.llm.batches import slices, whole_text
from boardmood.llm.texts import DIGITS, LOWER_CASE, UPPER_CASE, WHITE_SPACE, Texts

CHUNKS_PER_CALL = 256
MAX_REMEMBERED_BYTES = 32 << 20
IDS_PER_READ = 1 << 20

# Delimits chunks within one tokenizer call. It cannot occur in a chunk, because texts are split before its space.
_SEPARATOR = "\x7f \x7f"
# A chunk that a byte-level tokenizer would not split further: an optional space, then Latin or Cyrillic letters.
_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
_WORD_SEPARATOR = "\0"
_PART_SCHEMA = "part int, name string, id_bytes int, n_docs bigint, n_null_ids bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_PART_SCHEMA}, base bigint"


class TextEncoder:
    """Encodes text to the same ids as a ``tokenizers`` tokenizer, without special tokens, padding or truncation.

    A byte-level tokenizer never merges a word with trailing whitespace, or a run of letters or digits with the
    character that ends it. For such tokenizers, texts are split into chunks at those boundaries and only uncached
    chunks are tokenized. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunks = self._keeps_words_apart()
        if self._by_chunks:
            self._separable, self._word_tokenizer = (
                self._separable_pairs(),
                self._without_splitting(),
            )
            self._tokenizer.add_special_tokens([_SEPARATOR])
        self._forget()

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not getattr(self._tokenizer.model, "dropout", None)
            and not any(
                " " in token.content or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _separable_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs no token can span, assuming the first byte does not end a whitespace character."""
        separable = np.zeros((256, 256), bool)
        separable[ord(" ") + 1 :, list(WHITE_SPACE)] = True
        for char_class in (LOWER_CASE + UPPER_CASE, DIGITS):
            separable[
                np.ix_(
                    list(char_class),
                    [byte for byte in range(128) if byte not in char_class],
                )
            ] = True
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for pair in pairwise(token.content.encode()):
                separable[pair] = False
        return separable.ravel()

    def _without_splitting(self) -> Tokenizer | None:
        """Build a single-word tokenizer with the same model but no pre-tokenization, which is half of the encoding cost.

        Return None if it could encode words differently or merge them with ``_WORD_SEPARATOR``.
        """
        model = self._tokenizer.model
        word_tokenizer = Tokenizer(self._tokenizer.model)
        word_tokenizer.normalizer = normalizers.ByteLevel()
        separator = word_tokenizer.normalizer.normalize_str(_WORD_SEPARATOR)
        is_equivalent = (
            isinstance(model, models.BPE)
            and not (
                model.ignore_merges
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and not any(
                token.content.isalpha()
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and [token for token in word_tokenizer.get_vocab() if separator in token]
            == [separator]
        )
        return word_tokenizer if is_equivalent else None

    def _ask_library(
        self, tokenizer: Tokenizer, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        rows = [np.array(encode([text])[0].ids, np.uint32) for text in texts]
        return np.concatenate([np.zeros(0, np.uint32), *rows]), sizes_to_offsets(
            np.fromiter(map(len, rows), np.int64)
        )

    def _forget(self) -> None:
        self._chunks, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, int),
        )

    def _learn(
        self, chunks: pa.Array, tokenizer: Tokenizer, separator: str
    ) -> np.ndarray:
        """Tokenize and cache new chunks, and return their cache indices."""
        joined = Texts.of(chunks, after=separator.encode())
        batches = np.split(
            joined.data, joined.offsets[CHUNKS_PER_CALL:-1:CHUNKS_PER_CALL]
        )
        ids, _ = self._ask_library(
            tokenizer, [batch.tobytes().decode() for batch in batches]
        )
        [separator_id] = tokenizer.encode(separator, add_special_tokens=False).ids
        ends = np.flatnonzero(ids == separator_id)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._offsets = np.append(
            self._offsets, len(self._ids) + ends - np.arange(len(ends))
        )
        self._ids = np.append(self._ids, np.delete(ids, ends))
        return np.arange(len(self._chunks) - len(chunks), len(self._chunks))

    def _remembered_as(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, adding any misses to the cache. The chunks must be distinct."""
        if self._chunks.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if self._word_tokenizer is not None:
            is_word = pc.match_substring_regex(
                chunks.take(misses).cast(pa.string()), _WORD_PATTERN
            ).to_numpy(zero_copy_only=False)
            word_misses = misses[is_word]
            misses = misses[~is_word]
            cache_indices[word_misses] = self._learn(
                chunks.take(word_misses), self._word_tokenizer, _WORD_SEPARATOR
            )
        cache_indices[misses] = self._learn(
            chunks.take(misses), self._tokenizer, _SEPARATOR
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self._by_chunks:
            return self._ask_library(self._tokenizer, texts.to_pylist())
        batch = Texts(*from_binary_array(texts))
        can_split = self._separable.take(
            batch.data[:-1].astype(np.uint16) << 8 | batch.data[1:]
        )
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
        can_split[1:] &= batch.data[:-2] != 0xC2
        can_split[2:] &= ~batch.is_in(b"\xe1\xe2\xe3")[:-3]
        chunks, chunk_indices, chunk_offsets = batch.distinct_chunks(can_split)
        cache_indices = self._remembered_as(chunks)
        ids, offsets = take_rows(self._ids, self._offsets, cache_indices[chunk_indices])
        return ids, offsets[chunk_offsets]


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.resolvePath(path).toUri().toASCIIString()


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    id_bytes: int,
):
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_system, root = fs.FileSystem.from_uri(folder)
    name = f"tokens-{partition_id:06d}-{uuid4().hex}"
    n_docs = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, index_file, doc_ids_file = (
            stack.enter_context(file_system.open_output_stream(f"{root}/{name}.{ext}"))
            for ext in ("bin", "idx", "docs")
        )
        index_file.write(np.zeros(1, "<u8"))
        for docs in chain.from_iterable(map(slices, chain([first_batch], batches))):
            ids, offsets = encoder.encode(docs["text"])
            tokens_file.write(
                np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
            )
            index_file.write((n_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8"))
            doc_ids_file.write(docs["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs += len(docs)
            n_null_ids += docs["doc_id"].null_count
            n_tokens += len(ids) + len(docs)
    part = {
        "part": np.int32(partition_id),
        "name": name,
        "id_bytes": np.int32(id_bytes),
    }
    yield pa.RecordBatch.from_pylist(
        [part | {"n_docs": n_docs, "n_null_ids": n_null_ids, "n_tokens": n_tokens}]
    )


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by a hash of their text. Empty input produces an empty manifest, and other columns are ignored.
    The folder must be accessible to both Spark and ``pyarrow.fs``. There are at most ``spark.sql.shuffle.partitions``
    parts, and only one row of counts per part is collected to the driver.
    """
    spark = docs_df.sparkSession
    file_system, manifest_path = resolve_hadoop_path(spark, f"{folder}/manifest")
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{folder} already holds token files.")
    file_system.mkdirs(manifest_path.getParent())
    folder_uri = _resolve_uri(spark, folder)
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    get_encoder = cache_per_worker(spark, lambda: TextEncoder(tokenizer_json_bc.value))
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else 4
    )

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs_df.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    parts_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_part(
                iter(batches), folder_uri, get_encoder(), end_id, id_bytes
            ),
            _PART_SCHEMA,
        )
    )
    parts = sorted(parts_df.collect())
    bases = accumulate((part.n_tokens for part in parts), initial=0)
    manifest_df = spark.createDataFrame(
        [(*part, base) for part, base in zip(parts, bases)], _MANIFEST_SCHEMA
    )
    manifest_df.coalesce(1).write.parquet(f"{folder}/manifest")


def read_part(
    part: dict, file_system: fs.FileSystem, root: str, packed: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of one manifest row, in batches of about ``IDS_PER_READ`` tokens or one longer document."""
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )

    def read_array(
        file: pa.NativeFile, dtype: str, start: int, count: int
    ) -> np.ndarray:
        file.seek(int(start) * np.dtype(dtype).itemsize)
        return np.frombuffer(
            file.read_buffer(int(count) * np.dtype(dtype).itemsize), dtype, count
        )

    with ExitStack() as stack:
        tokens_file, index_file, doc_ids_file = (
            stack.enter_context(open_file(f"{root}/{part['name']}.{ext}"))
            for ext in ("bin", "idx", "docs")
        )
        n_read = 0
        while n_read < part["n_docs"]:
            offsets = read_array(
                index_file, "<u8", n_read, min(part["n_docs"] - n_read, 1 << 14) + 1
            ).astype(np.int64)
            offsets = offsets[
                : max(2, np.searchsorted(offsets, offsets[0] + IDS_PER_READ))
            ]
            batch_size, batch_offsets = len(offsets) - 1, offsets - offsets[0]
            ids = read_array(
                tokens_file, f"<u{part['id_bytes']}", offsets[0], batch_offsets[-1]
            )
            is_null = np.arange(n_read, n_read + batch_size) < part["n_null_ids"]
            columns = {
                "doc_id": pa.array(
                    read_array(doc_ids_file, "<i8", n_read, batch_size).copy(),
                    mask=is_null,
                ),
                "start": part["base"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary_array(ids.astype("<u4"), batch_offsets)
                    if packed
                    else to_list_array(ids.astype(np.int32), batch_offsets)
                ),
            }
            yield pa.record_batch(columns)
            n_read += batch_size


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. Files on a mounted file system are
    memory-mapped; others are fetched with range reads.
    """
    folder_uri = _resolve_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from read_part(part, *fs.FileSystem.from_uri(folder_uri), packed)

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_parts, schema
    )
