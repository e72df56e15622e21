"""Encode and decode documents with a SentencePiece vocabulary."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cytoscore.llm.frames import apply_kernel, column, as_valid_utf8
from cytoscore.llm.kernels.piece_viterbi import (
    PieceDecoder,
    PieceEncoder,
    Vocabulary,
    decode,
    encode_and_verify,
)

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.

    The file is only needed on the driver. The sentencepiece package reads it and applies its
    normalisation rules; tokenisation and detokenisation are implemented in this package.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    all_ids = range(model.get_piece_size())
    ids = {
        model.id_to_piece(i): i
        for i in all_ids
        if not any(check(i) for check in special_checks)
    }
    scores = {piece: model.get_score(i) for piece, i in ids.items()}
    return Vocabulary(
        ids=ids,
        scores=scores,
        normalise=model.Normalize,
        size=len(all_ids),
        unknown_id=model.unk_id(),
        byte_ids=sorted(filter(model.is_byte, all_ids), key=model.id_to_piece),
        # BPE models store negated merge ranks as scores; unigram models store log probabilities.
        merges=all(score.is_integer() for score in scores.values()),
    )


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenise each text, adding or replacing ``token_ids``, ``n_tokens`` and ``round_trip``.

    A unigram vocabulary yields the most likely segmentation. For a BPE vocabulary the search only
    takes steps consistent with BPE merging, so the ids match SentencePiece's. Out-of-vocabulary
    characters fall back to byte pieces, or to the unknown id if the model has no byte pieces.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false when encoding
    is lossy, e.g. for a literal U+2581, which the model treats as a space. A null text gives null
    ids and an empty text an empty array, both with 0 tokens. Preserves all rows and does not
    shuffle.
    """
    kernel = partial(
        encode_and_verify,
        encoder=PieceEncoder(vocabulary),
        decoder=PieceDecoder(vocabulary),
    )
    ddl = "token_ids array<int>, n_tokens long, round_trip boolean"
    return apply_kernel(docs, kernel, ddl, as_valid_utf8(text_column))


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded_text`` column, which is null for a null array.

    Null, control and out-of-vocabulary ids are skipped. Byte pieces that are not valid UTF-8
    become U+FFFD.
    """
    kernel = partial(decode, decoder=PieceDecoder(vocabulary))
    return apply_kernel(
        df, kernel, "decoded_text string", column(ids_column).cast("array<long>")
    )
