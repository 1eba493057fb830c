"""SentencePiece encoding with unigram Viterbi search (Kudo 2018), and decoding. Neither requires a shuffle.

Text is not normalised, so the round trip is lossless. Pieces represent a space with the marker ``▁``, and one is
prepended to each text. A literal ``▁`` in the input is encoded with byte fallback to distinguish it from a space.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from boardmood.llm.arrays import (
    from_binary_array,
    from_list_array,
    sizes_to_offsets,
    run_start_mask,
    take_rows,
    to_binary_array,
    to_list_array,
)
from boardmood.llm.batches import Columns, whole_text, with_computed_columns
from boardmood.llm.double_array import DoubleArray
from boardmood.llm.texts import Texts

# SentencePiece conventions: the space marker, the decoded text for an unknown id, and the penalty subtracted
# from the minimum piece score for an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

STARTS_PER_LATTICE = 1 << 15


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with log scores, indexed for Viterbi search."""

    trie: DoubleArray
    scores: np.ndarray
    fallback_score: float
    byte_ids: np.ndarray
    surfaces: pa.Array
    has_marker: np.ndarray
    separable: np.ndarray

    @classmethod
    def of(
        cls, pieces: Sequence[str], scores: Sequence[float], reserved: dict[int, str]
    ) -> "PieceModel":
        """Build a model that uses each piece's index as its id.

        ``pieces`` must include ``<0x00>`` to ``<0xFF>``. Ids in ``reserved`` are never emitted by the encoder, and
        decode to their mapped text.
        """
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        byte_ids = [piece_to_id.get(f"<0x{byte:02X}>") for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                "The vocabulary lacks the byte pieces <0x00> to <0xFF> that unknown characters need."
            )
        special_surfaces = {
            piece_id: text.encode() for piece_id, text in reserved.items()
        }
        special_surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        surfaces = [
            special_surfaces.get(i, piece.replace(SPACE_MARKER, " ").encode())
            for i, piece in enumerate(pieces)
        ]
        surface_to_id = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if piece_id not in special_surfaces
        }
        # If a byte pair occurs in no piece, no piece can span it, so the search can restart at that boundary.
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {pair for surface in surface_to_id for pair in pairwise(surface)}:
            separable[pair] = False
        return cls(
            trie=DoubleArray.of(surface_to_id),
            scores=np.array(scores, np.float64),
            fallback_score=min(
                (scores[piece_id] for piece_id in surface_to_id.values()), default=0.0
            )
            - UNKNOWN_PENALTY,
            byte_ids=np.array(byte_ids, np.int32),
            surfaces=pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.binary()),
            has_marker=np.array(
                [*(piece.startswith(SPACE_MARKER) for piece in pieces), False]
            ),
            separable=separable.ravel(),
        )

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load the vocabulary from a SentencePiece ``.model`` file.

        Unigram scores are used as is. BPE models store merge ranks instead, which are converted to log probabilities
        using Zipf's law. The resulting ids are valid for that vocabulary, but may differ from BPE encoder output.
        """
        processor = SentencePieceProcessor(model_file=model_file)
        ids = list(range(processor.get_piece_size()))
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if (scores == np.round(scores)).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        reserved = {
            piece_id: ""
            for piece_id in ids
            if processor.is_control(piece_id) or processor.is_unused(piece_id)
        }
        return cls.of(
            processor.id_to_piece(ids),
            scores,
            reserved | {processor.unk_id(): UNKNOWN_TEXT},
        )

    def _lattice(
        self, data: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each lattice edge's index into ``starts``, length, piece id and score, sorted by start and length."""
        first_bytes = data[starts]
        matches = self.trie.prefixes(data, starts, remaining)
        sources = np.concatenate(
            [np.arange(len(starts)), *(start_indices for start_indices, _ in matches)]
        )
        lengths = np.repeat(
            [1, *range(1, len(matches) + 1)],
            [len(starts), *(len(ids) for _, ids in matches)],
        )
        piece_ids = np.concatenate(
            [self.byte_ids[first_bytes], *(ids for _, ids in matches)]
        )
        edge_scores = self.scores[piece_ids]
        # Apply the byte fallback score once per character, on its first byte.
        edge_scores[: len(starts)] = np.where(
            first_bytes & 0xC0 == 0x80, 0.0, self.fallback_score
        )
        order = np.argsort(sources, kind="stable")
        return sources[order], lengths[order], piece_ids[order], edge_scores[order]

    def _first_pieces(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        best_scores: np.ndarray,
    ) -> tuple:
        """Return the id and end position of the first piece on the best path from each start.

        Path scores are written to ``best_scores`` in place. ``starts`` must be sorted by ascending ``remaining``, and
        ``best_scores`` must already hold the scores of all later positions outside this batch.
        """
        sources, lengths, piece_ids, path_scores = self._lattice(
            data, starts, remaining
        )
        targets = np.where(
            lengths == remaining[sources], len(data), starts[sources] + lengths
        )
        edge_offsets = sizes_to_offsets(np.bincount(sources, minlength=len(starts)))
        for low, high in pairwise(
            [*np.flatnonzero(run_start_mask(remaining)).tolist(), len(starts)]
        ):
            edge_slice = slice(edge_offsets[low], edge_offsets[high])
            path_scores[edge_slice] += best_scores[targets[edge_slice]]
            best_scores[starts[low:high]] = np.maximum.reduceat(
                path_scores[edge_slice], edge_offsets[low:high] - edge_slice.start
            )
        best_edges = np.flatnonzero(path_scores == best_scores[starts][sources])
        selected_edges = np.zeros(len(starts), np.intp)
        np.maximum.at(selected_edges, sources[best_edges], best_edges)
        return piece_ids[selected_edges], targets[selected_edges]

    def _best_paths(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward Viterbi search, vectorised across all chunks.

        A run of spaces or dashes has over a dozen edges per byte, so the lattice is built in batches.
        """
        data, offsets = from_binary_array(chunks)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        end_node = len(data)
        best_scores = np.zeros(end_node + 1)
        piece_ids = np.empty(end_node, np.int32)
        targets = np.empty(end_node, np.intp)
        for batch_start in range(0, end_node, STARTS_PER_LATTICE):
            starts = order[batch_start : batch_start + STARTS_PER_LATTICE]
            piece_ids[starts], targets[starts] = self._first_pieces(
                data, starts, remaining[starts], best_scores
            )

        on_path = np.zeros(end_node, bool)
        cursors = offsets[:-1]
        while len(cursors):
            on_path[cursors] = True
            cursors = targets[cursors]
            cursors = cursors[cursors != end_node]
        path_positions = np.flatnonzero(on_path)
        return piece_ids[path_positions], np.searchsorted(path_positions, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids of each text's highest-scoring segmentation. Ties go to the longer first piece."""
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        batch = Texts(*from_binary_array(prefixed))
        byte_pairs = batch.data[:-1].astype(np.uint16) << 8 | batch.data[1:]
        chunks, chunk_indices, chunk_offsets = batch.distinct_chunks(
            self.separable[byte_pairs]
        )
        ids, offsets = take_rows(*self._best_paths(chunks), chunk_indices)
        return to_list_array(ids, offsets[chunk_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids, offsets = from_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy().astype(np.intp)
        ids[(ids < 0) | (ids >= len(self.scores))] = len(self.scores)
        data, byte_offsets = take_rows(*from_binary_array(self.surfaces), ids)
        first_nonempty = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], "right") - 1
        )
        has_prefix_space = np.append(self.has_marker[ids], False)[
            first_nonempty
        ].tolist()
        raw_texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                text[skip:].decode(errors="replace")
                for text, skip in zip(raw_texts, has_prefix_space)
            ],
            pa.string(),
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces``. Null or empty text produces no pieces.

    If ``verify`` is set, also decode the ids in the same pass and add ``round_trip``, true if they match the input.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        verification_cols = (
            {"round_trip": pc.equal(model.decode(ids), texts)} if verify else {}
        )
        return {"piece_ids": ids, "n_pieces": ids.value_lengths()} | verification_cols

    schema = "piece_ids array<int>, n_pieces bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, whole_text(), encode_batch, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded_text`` by decoding ``piece_ids``.

    A null list decodes to an empty string, and control ids are skipped. A null or unknown id decodes to `` ⁇ ``,
    and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    return with_computed_columns(
        encoded_df,
        col("piece_ids"),
        lambda ids: {"decoded_text": model.decode(ids)},
        "decoded_text string",
    )
