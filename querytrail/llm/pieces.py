"""SentencePiece encoding with n-best segmentation, and lossless decoding."""

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.llm.frames import SLICE_BYTES, let, map_texts
from querytrail.llm.piece_lattice import Segmenter
from querytrail.llm.vocabularies import PieceModel, broadcast_vocabulary

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVE_TYPE = pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
_ENCODED_SCHEMA = pa.schema(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": pa.list_(_ALTERNATIVE_TYPE),
    }
)


def encode_pieces(docs: DataFrame, tokenizer: str, n_best: int = 4) -> DataFrame:
    """Add the ``n_best`` segmentations of each text, using the model file at ``tokenizer``.

    ``ids`` is the most probable segmentation and ``score`` is its log probability.
    ``alternatives`` holds the next best, or fewer if no more exist. Each has a score and a list of
    edits that replace ``length`` ids at ``start``; see ``alternative_ids``. A null or empty text
    has no ids, a score of 0 and no alternatives. Texts are never truncated, and memory use is
    proportional to text length.

    For a unigram model, the results are the model's true n-best. A BPE model has no probabilities,
    and its best path rarely matches the output of BPE merging: use those ids as alternative
    tokenizations, not as a replacement for the encoding that a trained network expects.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer, PieceModel)

    def encode_batch(texts: pa.Array) -> dict:
        return _segmenter(vocabulary.value).segment(texts, n_best)

    # Use larger slices, because they contain a higher proportion of repeated words.
    return map_texts(docs, encode_batch, _ENCODED_SCHEMA, slice_bytes=3 * SLICE_BYTES)


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Reconstruct the full token id sequence for one of a text's ``alternatives``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(alternative["edits"]), ids, apply_edit)


def decode_pieces(ids: Column, tokenizer: str) -> Column:
    """Decode token ids to text, skipping control tokens, unknown ids and null ids."""
    model = PieceModel(Path(tokenizer).read_bytes())
    bytes_by_id = {id_: piece.encode() for piece, id_ in model.pieces.items()}
    bytes_by_id |= {id_: bytes([value]) for value, id_ in enumerate(model.byte_ids)}
    # Concatenate pieces as hex, because a byte piece is only part of a character.
    hex_pieces = ",".join(
        bytes_by_id.get(id_, b"").hex() for id_ in range(len(model.scores))
    )
    lookup_table = F.split(F.lit(hex_pieces), ",")
    decoded = F.unhex(
        F.array_join(F.transform(ids, lambda id_: F.get(lookup_table, id_)), "")
    )

    def strip_prefix_space(text: Column) -> Column:
        return F.substr(text, F.when(F.startswith(text, F.lit(b" ")), 2).otherwise(1))

    return let(decoded, strip_prefix_space).cast("string")


@lru_cache(maxsize=1)
def _segmenter(content: bytes) -> Segmenter:
    return Segmenter(PieceModel(content))
