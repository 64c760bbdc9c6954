"""Approximate string matching for many passages at once, filtered by the q-gram lemma.

If a passage of m characters occurs with at most k edits, at least m + 1 - q(k + 1) of its q-grams
are preserved (Jokinen and Ukkonen, 1991), and they lie on k + 1 adjacent diagonals. Shared q-grams
are therefore counted in a sliding window over overlapping diagonal bands, as in Rasmussen et al.
(2006), and only passages whose window meets the threshold are aligned. The filter has no false
negatives, regardless of a passage's offset within its item.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import run_ids, slice_by_weight, concat_ranges, run_starts
from tickloom.llm.words import SPACE, NormalizedTexts

_HITS_AT_ONCE = 1 << 20
_PASSAGES_PER_BATCH = 4096

# Keys are encoded as band index * _BAND + position in the concatenated items.
_BAND = 1 << 32


@dataclass(frozen=True)
class EditBudget:
    """Passage length and edit distance limits for approximate matching.

    Lengths are in normalized characters. Every substring of ``passage_length`` characters in an
    item is a passage. A shorter item is a single passage, unless it is below ``min_length`` and too
    short for a meaningful match. A passage allows ``edit_rate`` edits per character, capped so
    that at least one ``q``-gram is always preserved.
    """

    passage_length: int = 100
    min_length: int = 32
    edit_rate: float = 0.08
    q: int = 9

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_length <= self.passage_length
            or self.edit_rate < 0
        ):
            raise ValueError(
                "need 0 < q <= min_length <= passage_length and edit_rate >= 0"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        uncapped = np.floor(length * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(uncapped, length // self.q - 1)


class PassageIndex:
    """A hash index over a list of items, with one entry per q-gram occurrence."""

    def __init__(self, items: list[bytes], budget: EditBudget):
        self._budget = budget
        self._slack = int(budget.edits(budget.passage_length))
        normalized = NormalizedTexts(items, gap=budget.q)
        self._codes = normalized.codes
        starts = normalized.begins[:-1]
        ends = normalized.begins[1:] - budget.q
        sizes = ends - starts - (self._codes[ends - 1] == SPACE)

        self._lengths = np.minimum(sizes, budget.passage_length)
        self._begins, self._last_starts = starts, starts + sizes - self._lengths
        self._edits = budget.edits(self._lengths)
        self._needed = self._lengths + 1 - budget.q * (self._edits + 1)

        qgram_counts = (sizes >= budget.min_length) * (sizes - budget.q + 1)
        positions = concat_ranges(starts, qgram_counts)
        self._items = np.zeros(len(self._codes), np.int32)
        self._items[positions] = run_ids(qgram_counts)
        self._bits = min(len(positions).bit_length() + 4, 23)
        slots = self._slots(self._codes)[positions]
        self._places = positions.astype(np.int32)[np.argsort(slots)]
        self._first = np.zeros((1 << self._bits) + 1, np.int32)
        np.add.at(self._first, slots + 1, 1)
        self._used = self._first[1:] > 0
        np.cumsum(self._first, out=self._first)

    def search(self, texts: list[bytes]) -> np.ndarray:
        """Return matches as five rows: text index, item index, minimum edits, start and end.

        Columns are sorted by (text, item), one per matching pair, spanning all its passages.
        """
        normalized = NormalizedTexts(texts, gap=max(self._band_width, self._budget.q))
        matches = [np.zeros((5, 0), np.int64)]
        for passages, diagonals in self._promising_passages(normalized.codes):
            edits, starts, ends = self._align(normalized.codes, passages, diagonals)
            items = self._items[passages]
            is_match = edits <= self._edits[items]
            items, edits, starts, ends = (
                items[is_match],
                edits[is_match],
                starts[is_match],
                ends[is_match],
            )
            text_ids = (
                np.searchsorted(normalized.begins, (starts + ends) // 2, "right") - 1
            )
            first, last = (
                normalized.original_place(text_ids, pos) for pos in (starts, ends - 1)
            )
            matches.append(
                _merge_matches(np.array([text_ids, items, edits, first, last + 1]))
            )
        return _merge_matches(np.concatenate(matches, axis=1))

    @property
    def _band_width(self) -> int:
        """Number of diagonals to align: half a filter band plus the edit budget on each side."""
        return 3 * self._slack + 1

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions can only inflate hit counts."""
        count = len(codes) - self._budget.q + 1
        hashes = np.zeros(count, np.uint32)
        for shift in range(self._budget.q):
            hashes += codes[shift : shift + count]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._bits)

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted batches of q-gram hits, keyed by the band whose lower half contains them."""
        half_band = self._slack + 1
        max_length = self._budget.passage_length
        slots = self._slots(codes)
        positions = np.flatnonzero(self._used.take(slots))
        offsets = self._first.take(slots[positions])
        counts = self._first.take(slots[positions] + 1) - offsets
        for batch in slice_by_weight(counts, _HITS_AT_ONCE):
            # Extend the batch so that any match starting in it is counted in full.
            stop = np.searchsorted(
                positions, positions[batch.stop - 1] + max_length + half_band
            )
            batch = slice(batch.start, stop)
            item_positions = self._places.take(
                concat_ranges(offsets[batch], counts[batch])
            )
            diagonals = np.repeat(positions[batch], counts[batch]) - item_positions
            yield np.sort(diagonals // half_band * _BAND + item_positions)

    def _promising_passages(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate passages that meet the q-gram threshold within one band.

        Each batch has start offsets in the items and, on the lowest diagonal, in ``codes``.
        """
        for lower_keys in self._hits(codes):
            keys = np.sort(
                np.concatenate([lower_keys - _BAND, lower_keys]), kind="stable"
            )
            start_keys, counts = self._full_windows(keys)
            for batch in slice_by_weight(counts, _PASSAGES_PER_BATCH):
                windows = concat_ranges(start_keys[batch], counts[batch])
                stops = (
                    windows
                    + self._lengths[self._items[windows % _BAND]]
                    - self._budget.q
                    + 1
                )
                # If the lower half has no hit, the next band covers the entire match.
                has_lower_hit = np.searchsorted(lower_keys, windows) < np.searchsorted(
                    lower_keys, stops
                )
                if has_lower_hit.any():
                    bands, passages = np.divmod(windows[has_lower_hit], _BAND)
                    yield passages, passages + bands * (self._slack + 1)

    def _full_windows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start key and length of each run of passages that meet the hit threshold.

        Each hit in the sorted ``keys`` covers the passages that start after the previous hit and
        include the last hit required by the threshold, so no passage is duplicated within a band.
        """
        items = self._items.take(keys & (_BAND - 1))
        last_hit = np.arange(len(keys)) + self._needed.take(items) - 1
        min_starts = (
            keys.take(last_hit, mode="clip")
            + self._budget.q
            - self._lengths.take(items)
        )
        hits = np.flatnonzero((last_hit < len(keys)) & (min_starts <= keys))
        items = items[hits]
        bands = keys[hits] // _BAND * _BAND
        after_prev_hit = np.where(hits > 0, keys[hits - 1] + 1, bands)
        earliest = np.maximum.reduce(
            [min_starts[hits], after_prev_hit, bands + self._begins[items]]
        )
        latest = np.minimum(keys[hits], bands + self._last_starts[items])
        return earliest, np.maximum(latest - earliest + 1, 0)

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each passage's banded edit distance and the start and end of its best match.

        Each DP cell encodes edits * band width + reversed start offset, so a single minimum
        selects the lowest edit distance and breaks ties by the shortest alignment.
        """
        width = self._band_width
        lengths = self._lengths[self._items[passages]]
        origins = diagonals - self._slack
        offsets = np.arange(lengths.max() + width)[:, None]
        text = codes.take(origins + offsets, mode="clip")
        pattern = self._codes.take(passages + offsets, mode="clip")
        cost_type = np.min_scalar_type(-width * (len(offsets) + 1)).type
        edit_cost = cost_type(width)
        strides = [1 << power for power in range(self._slack.bit_length())]
        costs = np.repeat(
            np.arange(width, dtype=cost_type)[::-1, None], len(passages), axis=1
        )
        final_costs = costs.copy()
        for row in range(lengths.max()):
            next_costs = costs + edit_cost * (text[row : row + width] != pattern[row])
            np.minimum(next_costs[:-1], costs[1:] + edit_cost, out=next_costs[:-1])
            # Power-of-two strides combine to cover any run of insertions within the edit budget.
            for stride in strides:
                np.minimum(
                    next_costs[stride:],
                    next_costs[:-stride] + edit_cost * stride,
                    out=next_costs[stride:],
                )
            costs = next_costs
            finished = np.flatnonzero(lengths == row + 1)
            final_costs[:, finished] = costs[:, finished]
        edits, reversed_offsets = np.divmod(final_costs.min(axis=0), width)
        return (
            edits,
            origins + width - 1 - reversed_offsets,
            origins + final_costs.argmin(axis=0) + lengths,
        )


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge matches by (text, item), keeping the minimum edit distance and the overall span."""
    text_ids, items, edits, starts, ends = matches[:, np.lexsort(matches[1::-1])]
    group_starts = np.flatnonzero(run_starts(text_ids) | run_starts(items))
    minima = (np.minimum.reduceat(values, group_starts) for values in (edits, starts))
    return np.array(
        [
            text_ids[group_starts],
            items[group_starts],
            *minima,
            np.maximum.reduceat(ends, group_starts),
        ]
    )
