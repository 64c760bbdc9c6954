"""Byte-level BPE encoding of a text column, from a published file of token ranks."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession

from tickloom.llm.arrays import run_offsets, run_sums
from tickloom.llm.execution import apply_text_udf
from tickloom.llm.words import SPACE

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for these vocabularies. BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that consumes whitespace in blocks, because matching a million characters
# one at a time overflows the regex engine.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*\s+(?!\S)"
)

# Larger chunks have a smaller fraction of distinct words to encode.
_COUNT_CHUNK_SIZE = 1 << 24

# Whether a byte starts a character that is guaranteed not to be whitespace.
_IS_VISIBLE = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class Tokenizer:
    """A BPE tokenizer built from token ranks. Special token strings are encoded as ordinary text."""

    def __init__(self, path: str | None = None):
        """Read a ``.tiktoken`` file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        pairs = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        # Never emitted, but without any special token the encoder would look for one at each byte.
        special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "ranks",
            pat_str=_STRIDING_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: bytes) -> list[int]:
        """Return the token ids of a UTF-8 text."""
        return self._encoding.encode_ordinary(text.decode(errors="replace"))

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        tokens = self._encoding.token_byte_values()
        sizes = np.zeros(self._encoding.n_vocab, np.int64)
        sizes[list(map(self._encoding.encode_single_token, tokens))] = list(
            map(len, tokens)
        )
        return sizes

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the exact number of tokens in each UTF-8 text.

        A space before a non-whitespace character always starts a token, regardless of what
        precedes it. Texts are split into words at these boundaries, and the distinct words are
        concatenated and encoded once.
        """
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = run_offsets([len(text) for text in texts])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == SPACE) & _IS_VISIBLE[data[1:]]
        is_word_start[text_offsets - 1] = False
        prefix_offsets = np.unique(text_offsets[~is_word_start[text_offsets]])
        is_word_start[prefix_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()

        # Encode the prefix before each text's first word boundary separately, since it could
        # merge with anything concatenated before it.
        is_prefix = np.zeros(len(words.dictionary), bool)
        is_prefix[word_ids[np.searchsorted(word_offsets, prefix_offsets[:-1])]] = True
        token_counts = np.empty(len(is_prefix), np.int64)
        token_counts[is_prefix] = [
            len(self.encode(prefix.as_py()))
            for prefix in words.dictionary.filter(is_prefix)
        ]
        token_counts[~is_prefix] = self._word_lengths(
            words.dictionary.filter(~is_prefix)
        )
        return run_sums(
            token_counts[word_ids], np.searchsorted(word_offsets, text_offsets)
        )

    def _word_lengths(self, words: pa.LargeBinaryArray) -> np.ndarray:
        word_offsets = run_offsets(pc.binary_length(words).to_numpy())
        joined = words.buffers()[2][: word_offsets[-1]].to_pybytes().decode()
        ids = self._encoding.encode_to_numpy(joined, disallowed_special=())
        return np.diff(
            np.searchsorted(run_offsets(self._token_bytes[ids]), word_offsets)
        )


def token_count(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the ``text`` column, or 0 for null text."""
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    return apply_text_udf(
        spark,
        lambda texts: broadcast_tokenizer.value.lengths(texts),
        "bigint",
        chunk_bytes=_COUNT_CHUNK_SIZE,
    )


def token_ids(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    """Return the token ids of the ``text`` column, or an empty array for null text."""
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    return apply_text_udf(
        spark,
        lambda texts: pa.array(
            map(broadcast_tokenizer.value.encode, texts), pa.list_(pa.int32())
        ),
        "array<int>",
    )
