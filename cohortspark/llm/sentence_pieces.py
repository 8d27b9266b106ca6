"""SentencePiece encoding with subword sampling, and lossless decoding."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from cohortspark.llm.kernels.arrays import counts_to_offsets
from cohortspark.llm.kernels.piece_lattice import PieceTrie, sample_pieces
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.support.batches import struct, batched_text_udf
from cohortspark.llm.support.rows import expand_struct

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Penalize fallback bytes relative to the rarest piece, so they are used only where no other piece matches.
_FALLBACK_PENALTY = 50.0
# Forward filtering cost scales with the number of distinct words, and larger batches have fewer of them per byte.
_PART_BYTES = 4 << 20


class Vocabulary:
    """Vocabulary of a SentencePiece model with byte fallback. Only the driver reads the model file.

    The default model is loaded from ``TOKENIZER_DIR``. Unigram model scores are log probabilities.
    BPE model scores are merge ranks, which are converted to probabilities using Zipf's law.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = list(range(model.vocab_size()))
        self.fallbacks = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(self.fallbacks)):
            raise ValueError(
                "without byte fallback a model cannot encode every text losslessly"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_special = np.any([check(ids) for check in special_checks], axis=0)
        regular_ids = np.flatnonzero(~is_special).tolist()
        piece_to_id = {
            model.id_to_piece(i).replace(_SPACE_MARKER, " ").encode(): i
            for i in regular_ids
        }
        self.trie = PieceTrie(piece_to_id, self.fallbacks)
        self.adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)

        id_to_bytes = {i: piece for piece, i in piece_to_id.items()} | {
            i: bytes([b]) for b, i in enumerate(self.fallbacks)
        }
        self.surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.log_probabilities = np.array(model.get_score(ids))
        if np.all(self.log_probabilities % 1 == 0):
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            self.log_probabilities[regular_ids] = np.log(
                zipf_weights / zipf_weights.sum()
            )

    def weights(self, alpha: float) -> np.ndarray:
        weights = alpha * self.log_probabilities
        weights[self.fallbacks] = weights.min() - _FALLBACK_PENALTY
        return weights

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        lookup = pa.concat_arrays([self.surfaces, pa.array([b""], self.surfaces.type)])
        data, piece_offsets = Texts.of(lookup.take(np.minimum(ids, len(self.surfaces))))
        texts = Texts(
            data,
            piece_offsets[
                counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        prefixed_rows = np.flatnonzero(
            pc.starts_with(texts.arrow(), " ").to_numpy(zero_copy_only=False)
            & self.adds_space
        )
        texts = texts.without(
            prefixed_rows,
            texts.offsets[prefixed_rows],
            texts.offsets[prefixed_rows] + 1,
        )
        return pc.if_else(id_lists.is_valid(), texts.arrow(), None)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key_columns: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to its probability raised to the power ``alpha``.

    Sampling uses forward filtering and backward sampling over all segmentations. It depends only on the
    text, the row key and ``seed``, so reruns and duplicate rows get the same result. Null keys are treated
    like any other key. Text is not normalized. Out-of-vocabulary characters and literal space markers use
    byte fallback. Also adds ``n_pieces`` and ``lossless``, which is true if the ids decode to the input text.
    Null text yields null ids, and empty text yields an empty list.
    Text is never truncated, other columns pass through, and empty input produces empty output.
    """
    if alpha < 0:
        raise ValueError("alpha cannot be negative")
    weights = vocabulary.weights(alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.StructArray:
        data, offsets = Texts.of(texts)
        needs_prefix = (np.diff(offsets) > 0) & vocabulary.adds_space
        prefixed = Texts(
            np.insert(data, offsets[:-1][needs_prefix], ord(" ")),
            offsets + counts_to_offsets(needs_prefix),
        )
        ids, id_offsets = sample_pieces(
            prefixed, seeds.to_numpy(), vocabulary.trie, weights
        )
        id_lists = pa.LargeListArray.from_arrays(id_offsets, ids, mask=texts.is_null())
        lossless = pc.equal(vocabulary.spell(id_lists), texts).fill_null(True)
        return struct(
            piece_ids=id_lists, n_pieces=id_lists.value_lengths(), lossless=lossless
        )

    row_seed = xxhash64(*(col(name).cast("string") for name in key_columns), lit(seed))
    encode_udf = batched_text_udf(
        encode_batch,
        "piece_ids array<int>, n_pieces int, lossless boolean",
        _PART_BYTES,
    )
    return expand_struct(docs, encode_udf(col(text_column).cast("binary"), row_seed))


def decode(ids_column: str, vocabulary: Vocabulary) -> Column:
    """Decode a list of piece ids to text, returning null for a null list. Control, null and unknown ids are skipped."""

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(id_lists).cast(pa.binary())

    return decode_udf(col(ids_column).cast("array<int>")).cast("string")
