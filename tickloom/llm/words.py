"""Vectorized tokenization, normalization and hashing for batches of texts."""

import unicodedata
from functools import cache

import numpy as np

from tickloom.llm.arrays import run_offsets, mix64, concat_ranges, run_sums

SPACE = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts tokenized on ASCII whitespace (space and ``\\x09`` to ``\\x0D``).

    ``text_starts`` holds each text's offset in ``data``. Text ``i`` contains words ``edges[i]`` up
    to ``edges[i + 1]``. ``starts`` and ``ends`` hold each word's byte offsets, end exclusive.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.data == SPACE) | (self.data - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = run_offsets([len(text) + 1 for text in texts]) + 1
        self.edges = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.edges)

    def hashes(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes padded with ``gap`` zeros around each text, and each text's offset."""
        offsets = self.edges + gap * np.arange(1, len(self.edges) + 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = span_hashes(
            self.data, self.starts, self.ends
        )
        return padded, offsets[:-1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans to 64 bits. ``data`` must extend 7 bytes past the last span."""
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = blocks[offsets] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(content + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    offsets = np.repeat(starts[long_spans], tail_block_counts) + 8 * concat_ranges(
        1, tail_block_counts
    )
    tail_hashes = hash_blocks(
        offsets, np.repeat(ends[long_spans], tail_block_counts) - offsets
    )
    hashes[long_spans] += run_sums(tail_hashes, run_offsets(tail_block_counts))
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes along the last axis."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    combined = hashes[..., :num_windows].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[..., shift : shift + num_windows]
    return mix64(combined)


class NormalizedTexts:
    """Texts as lower-case code points (``codes``), with non-alphanumeric runs collapsed to a space.

    ``gap`` zeros are added before, between and after the texts. Text ``i`` starts at ``begins[i]``.
    """

    def __init__(self, texts: list[bytes], gap: int):
        decoded = [text.decode(errors="replace") for text in texts]
        joined = (" " * gap).join(["", *decoded, ""]).encode("utf-32-le")
        codes = _normalization_table().take(np.frombuffer(joined, "<u4"))
        self._lengths = np.array([len(text) for text in decoded], np.int64)
        self._text_places = run_offsets(self._lengths + gap) + gap
        codes[self._text_places[:, None] - np.arange(1, gap + 1)] = 0
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] > SPACE
        self._places = np.flatnonzero(keep_mask)
        self.codes = codes.take(self._places)
        self.begins = np.searchsorted(self._places, self._text_places)

    def original_place(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map ``positions`` in ``codes`` to the nearest character offsets in the original texts."""
        offsets = (
            self._places.take(positions, mode="clip") - self._text_places[text_indices]
        )
        return np.clip(offsets, 0, self._lengths[text_indices] - 1)


@cache
def _normalization_table() -> np.ndarray:
    """Build the code point lookup table. Only the first two Unicode planes are normalized."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x20000] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else SPACE
        )
        for character in map(chr, range(0x20000))
    ]
    return table
