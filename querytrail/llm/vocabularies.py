"""Loaders for public tokenizer vocabularies. The files are small, read once and broadcast as bytes."""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

SPACE_MARK = "▁"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex can overflow the stack on a run of about a million characters of the same class.
_MAX_FAST_PATH_LENGTH = 200_000
# Splitting here preserves the tokens: a space between two visible characters always starts a word.
_WORD_START = re.compile(r"(?<=[!-~]) (?=[!-~])")


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str, load) -> Broadcast:
    """Broadcast a vocabulary file after checking its size and validating its content with ``load``."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} holds more than {MAX_VOCABULARY_BYTES} bytes")
    content = Path(path).read_bytes()
    load(content)
    return spark.sparkContext.broadcast(content)


class PieceModel:
    """A lossless SentencePiece model, with byte fallback and no normalisation but a prefix space.

    ``pieces`` maps each non-special piece, with ``SPACE_MARK`` replaced by a space, to its id.
    """

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece_ids = range(model.vocab_size())
        self.scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        self.byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        probe = " Aﬁ\t \né  "
        preserves_text = model.normalize(probe).replace(SPACE_MARK, " ") == f" {probe}"
        if not preserves_text or not all(map(model.is_byte, self.byte_ids)):
            raise ValueError(
                "the model must leave text unnormalised and have byte fallback"
            )

    @property
    def is_bpe(self) -> bool:
        """Whether the scores are integer merge ranks (BPE) rather than log probabilities (unigram)."""
        return bool((self.scores == np.round(self.scores)).all())


class BytePairEncoder:
    """Byte-level BPE encoder that produces the same ids as ``tokenizers``, four times as fast.

    Encodes with ``tiktoken`` and falls back to ``tokenizers`` for the rare long segment with no
    word boundary to split on. ``spellings`` maps each token id to its bytes.
    """

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
            or config["normalizer"]
        ):
            raise ValueError(
                "expected a byte-level BPE without a normaliser or a prefix space"
            )
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError("expected ids that follow the order of the merges")

        # Visible Latin-1 characters map to their own byte; the other bytes use U+0100 onwards.
        visible_bytes = [value for value in range(33, 256) if chr(value).isprintable()]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(visible_bytes)), 256)
        )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
            if token not in special_tokens
        }
        self.spellings = [b""] * (max([*ranks.values(), *special_tokens.values()]) + 1)
        for token_bytes, rank in ranks.items():
            self.spellings[rank] = token_bytes
        self._content = content
        self._special = set(special_tokens)
        self._engine = tiktoken.Encoding(
            "byte_pairs",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text. Special tokens are recognised but never added."""
        id_chunks, start = [np.empty(0, np.uint32)], 0
        while start < len(text):
            boundary = _WORD_START.search(text, start + _MAX_FAST_PATH_LENGTH // 2)
            segment = text[start : boundary.start() if boundary else None]
            start += len(segment)
            if len(segment) > _MAX_FAST_PATH_LENGTH:
                encoding = _load_hf_tokenizer(self._content).encode(
                    segment, add_special_tokens=False
                )
                id_chunks.append(np.array(encoding.ids, np.uint32))
            else:
                options = {"allowed_special": self._special, "disallowed_special": ()}
                id_chunks.append(self._engine.encode_to_numpy(segment, **options))
        return np.concatenate(id_chunks)


@lru_cache(maxsize=1)
def _load_hf_tokenizer(content: bytes) -> Tokenizer:
    return Tokenizer.from_str(content.decode())
