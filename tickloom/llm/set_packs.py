"""Delta-encoded packs of similar sets, with intersection sizes derived from a shared core set."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    run_offsets,
    find_sorted_indices,
    run_ids,
    slice_by_weight,
    concat_ranges,
)
from tickloom.llm.execution import Columns

_PAIRS_PER_BATCH = 1 << 20


class Pack(NamedTuple):
    """Sets delta-encoded against a ``core`` of the shingles present in a majority of them.

    Delta ``i`` records that member ``holders[i]`` adds ``shingles[i]`` to the core
    (``signs[i]`` is 1) or removes it (-1). Deltas are sorted by shingle to form an inverted index.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    core: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "Pack":
        """Build a pack from structs of set id, size, copy count and shared shingles."""
        *metadata, shingle_lists = members.flatten()
        shingles = shingle_lists.flatten().to_numpy()
        member_idx = run_ids(shingle_lists.value_lengths().to_numpy())
        distinct, counts = np.unique(shingles, return_counts=True)
        core = distinct[2 * counts > len(members)]
        core_idx = find_sorted_indices(core, shingles)
        is_added = core_idx == len(core)
        is_missing = np.ones((len(members), len(core)), bool)
        is_missing[member_idx[~is_added], core_idx[~is_added]] = False
        missing_member_idx, missing_core_idx = np.nonzero(is_missing)
        deltas = (
            np.concatenate([shingles[is_added], core[missing_core_idx]]),
            np.concatenate([member_idx[is_added], missing_member_idx]),
            np.repeat([1, -1], [is_added.sum(), len(missing_core_idx)]),
        )
        order = np.argsort(deltas[0])
        return cls(
            *(field.to_numpy() for field in metadata),
            core,
            *(field[order] for field in deltas),
        )

    def to_bytes(self) -> bytes:
        """Serialize the field lengths followed by the field values, all as 64-bit integers."""
        return np.concatenate(
            [[len(field) for field in self], *self], dtype="<i8"
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Pack":
        """Deserialize a pack written by ``to_bytes``."""
        lengths, values = np.split(np.frombuffer(data, "<i8"), [len(cls._fields)])
        return cls(*np.split(values, run_offsets(lengths)[1:-1]))

    def gains_against(self, other_set: np.ndarray) -> np.ndarray:
        """Return each member's intersection size with a sorted set, minus that of the core."""
        in_other_set = find_sorted_indices(other_set, self.shingles) < len(other_set)
        return np.bincount(
            self.holders, self.signs * in_other_set, len(self.ids)
        ).astype(np.int64)

    def overlaps(self, other: "Pack") -> np.ndarray:
        """Return the intersection size of each member with each member of ``other``.

        Sizes are computed once for the core, then adjusted for each member using the posting
        lists of the few shingles in which it differs from the core.
        """
        shared_core_size = np.count_nonzero(
            find_sorted_indices(self.core, other.core) < len(self.core)
        )
        core_overlaps = shared_core_size + other.gains_against(self.core)
        overlap_sizes = core_overlaps + self.gains_against(other.core)[:, None]
        match_starts = np.searchsorted(other.shingles, self.shingles)
        match_counts = (
            np.searchsorted(other.shingles, self.shingles, "right") - match_starts
        )
        for chunk in slice_by_weight(match_counts, _PAIRS_PER_BATCH):
            self_idx = run_ids(match_counts[chunk]) + chunk.start
            other_idx = concat_ranges(match_starts[chunk], match_counts[chunk])
            flat_idx = (
                self.holders[self_idx] * len(other.ids) + other.holders[other_idx]
            )
            np.add.at(
                overlap_sizes.reshape(-1),
                flat_idx,
                self.signs[self_idx] * other.signs[other_idx],
            )
        return overlap_sizes


def encode_packs(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Replace each row's member list with a serialized pack, keeping the key columns."""
    *keys, groups = batch.columns
    yield *keys, pa.array([Pack.of(group.values).to_bytes() for group in groups])


def link_tiles(batch: pa.RecordBatch, ratio: Fraction) -> Iterator[Columns]:
    """Link similar sets across each row's two packs, or within the first if the second is null."""
    results = []
    for left_blob, right_blob in zip(*batch.columns):
        left = Pack.from_bytes(left_blob.as_py())
        right = Pack.from_bytes(right_blob.as_py()) if right_blob.is_valid else left
        results.append(_link_tile_sets(left, right, ratio))
    yield [np.concatenate(column) for column in zip(*results)]


def _link_tile_sets(left: Pack, right: Pack, ratio: Fraction) -> Columns:
    """Link the sets in a tile whose Jaccard similarity is at least ``ratio``.

    Return each linked set's id, the smallest id in its connected component within the tile, and
    its number of matches in the tile, including copies.
    """
    intersection_sizes = left.overlaps(right)
    union_sizes = left.sizes[:, None] + right.sizes - intersection_sizes
    rows, columns = np.nonzero(
        intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator
    )
    if left is right:
        rows, columns = rows[rows < columns], columns[rows < columns]
    ids = np.union1d(left.ids, right.ids)
    src = np.searchsorted(ids, left.ids)[rows]
    dst = np.searchsorted(ids, right.ids)[columns]
    match_counts = np.zeros(len(ids), np.int64)
    np.add.at(match_counts, src, right.copies[columns])
    np.add.at(match_counts, dst, left.copies[rows])
    is_linked = match_counts > 0
    return (
        ids[is_linked],
        ids[_connected_components(len(ids), src, dst)][is_linked],
        match_counts[is_linked],
    )


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root
