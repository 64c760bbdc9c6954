"""Remove passages that already occur in an earlier document, using seed-and-extend matching.

Seed: winnowing (Schleimer et al., 2003) selects an anchor for each window of ``min_words`` words,
namely the shorter n-gram inside it with the smallest hash. Identical windows have identical
anchors, so only anchors shared by at least two documents can be part of a repeat.

Extend: each occurrence of a shared anchor is joined to one in the first document containing it,
and the match is extended word by word in both directions. Windows left unmatched could still
match another occurrence, so they are compared with each other at full length. No repeat is
missed, and a passage found in a third of all documents still costs only one row per occurrence.

Words and n-grams are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_list_array,
    struct_fields,
    mix64,
    run_ids,
    concat_ranges,
    run_starts,
)
from tickloom.llm.execution import (
    Columns,
    map_batches,
    map_texts,
    deduplicate_by_id,
    store,
    apply_text_udf,
    unique_column_name,
)
from tickloom.llm.words import Words, window_hashes

_SPANS_SCHEMA = "array<struct<start_word: int, end_word: int>>"


def find_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return maximal repeats as ``doc_id``, ``start_word`` (0-based) and ``end_word`` (exclusive).

    A word is part of a repeat if a window of ``min_words`` consecutive words containing it also
    occurs in a document with a smaller id. Words come from splitting the full text on ASCII
    whitespace, without normalization. Repeats within a single document are ignored.

    Null texts and texts shorter than ``min_words`` have no repeats. Rows with a null id are
    skipped, and for duplicate ids the greatest text is used. No other column is read. Empty input
    returns no rows.
    """
    return _find_repeat_spans(_deduplicate_texts(documents), min_words).select(
        "doc_id", F.inline("spans")
    )


def remove_repeats_with_stats(
    documents: DataFrame, min_words: int = 50, single_spaced: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for each document.

    Each span from ``find_repeats`` is removed along with its trailing whitespace, or its leading
    whitespace at the end of a text. The rest is preserved verbatim, unless ``single_spaced`` is
    set, in which case the remaining words are joined with single spaces. Null text stays null.
    """
    joined, result = _with_removal_result(
        _deduplicate_texts(documents), min_words, single_spaced
    )
    return joined.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        result["n_removed"].alias("n_removed"),
        F.coalesce(result["left"].cast("string"), "text").alias("text"),
    )


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove repeats as in ``remove_repeats_with_stats``, preserving all input columns.

    Documents with every word removed are dropped. If there is an ``n_chars`` column, it is updated
    for modified texts. Rows with a null id or no words are unchanged.
    """
    joined, result = _with_removal_result(deduplicate_by_id(documents), min_words)
    cleaned_text = result["left"].cast("string")
    updates = {"text": F.coalesce(cleaned_text, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(F.length(cleaned_text), "n_chars")
    all_words_removed = (result["n_removed"] == result["n_words"]) & (
        result["n_words"] > 0
    )
    return (
        joined.filter(~all_words_removed).withColumns(updates).drop(joined.columns[-1])
    )


class _Seeds(NamedTuple):
    """The anchors of a chunk of texts. ``places`` are indices into the flat word ``hashes`` array."""

    hashes: np.ndarray
    begins: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


@dataclass(frozen=True)
class _Matcher:
    """Executor-side matching steps for a fixed window length."""

    min_words: int

    @property
    def anchor_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words in a window, excluding its anchor."""
        return self.min_words - self.anchor_words

    def _winnow(self, texts: list[bytes]) -> _Seeds:
        words = Words(texts)
        hashes, text_starts = words.hashes(gap=self.min_words)
        ngram_hashes = window_hashes(hashes, self.anchor_words)
        window_counts = np.maximum(words.counts - self.min_words + 1, 0)
        windows = concat_ranges(text_starts, window_counts)
        # Pack the offset into the low bits so the minimum hash carries its position.
        # Ties resolve to the leftmost n-gram.
        offset_mask = np.uint64((1 << self.reach.bit_length()) - 1)
        ranks = ngram_hashes & ~offset_mask
        min_ranks = ranks[: -self.reach].copy()
        for offset in range(1, self.reach + 1):
            np.minimum(
                min_ranks,
                ranks[offset:][: len(min_ranks)] | np.uint64(offset),
                out=min_ranks,
            )
        selected = windows + (min_ranks[windows] & offset_mask).view(np.int64)
        is_first = run_starts(selected)
        anchor_offsets = selected[is_first]
        anchors = ngram_hashes[anchor_offsets].view(np.int64)
        text_idx = run_ids(
            np.diff(
                np.searchsorted(anchor_offsets, text_starts), append=len(anchor_offsets)
            )
        )
        return _Seeds(
            hashes,
            text_starts,
            anchors,
            anchor_offsets,
            text_idx,
            windows[is_first],
            windows[np.roll(is_first, -1)],
        )

    def anchors(self, texts: list[bytes], ids: pa.Array) -> Columns:
        """Return every anchor with its document id and word position."""
        seeds = self._winnow(texts)
        return (
            seeds.anchors,
            ids.take(seeds.texts),
            seeds.places - seeds.begins[seeds.texts],
        )

    def flanked(
        self,
        texts: list[bytes],
        ids: pa.Array,
        encoded_seeds: pa.Array,
        first_only: bool,
    ) -> Columns:
        """Return the requested anchors with the hashes of the flanking words in their windows.

        If ``first_only`` is set, return one representative occurrence from the first document
        containing each anchor. Otherwise, return all the other occurrences.
        """
        seeds = self._winnow(texts)
        positions, in_first_document = np.divmod(encoded_seeds.flatten().to_numpy(), 2)
        anchor_offsets = (
            seeds.begins[run_ids(encoded_seeds.value_lengths().to_numpy())] + positions
        )
        selected = np.searchsorted(seeds.places, anchor_offsets)
        representatives = selected[in_first_document == 1]
        representatives = representatives[
            np.lexsort((representatives, seeds.anchors[representatives]))
        ]
        # Use the middle occurrence: in a run of repeating words, its context matches most others.
        _, group_starts, group_sizes = np.unique(
            seeds.anchors[representatives], return_index=True, return_counts=True
        )
        representatives = representatives[group_starts + group_sizes // 2]
        selected = (
            representatives
            if first_only
            else np.setdiff1d(selected, representatives, assume_unique=True)
        )
        steps = np.arange(self.reach)
        flank_idx = (
            seeds.places[selected, None]
            + np.r_[steps - self.reach, steps + self.anchor_words]
        )
        in_window = flank_idx >= seeds.first_windows[selected, None]
        in_window &= flank_idx < seeds.last_windows[selected, None] + self.min_words
        buffer = pa.py_buffer(seeds.hashes[flank_idx] * in_window)
        flanks = pa.Array.from_buffers(
            pa.binary(16 * self.reach), len(selected), [None, buffer]
        )
        text_idx = seeds.texts[selected]
        positions = seeds.places[selected] - seeds.begins[text_idx]
        return seeds.anchors[selected], ids.take(text_idx), positions, flanks

    def extend(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield matches that extend to at least ``min_words``, then unmatched windows with hashes."""
        anchors, ids, positions, is_later = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:4]
        )
        flanks, first_flanks = (
            np.frombuffer(
                b"".join(column.to_numpy(zero_copy_only=False)), np.uint64
            ).reshape(len(batch), -1)
            for column in batch.columns[4:]
        )
        matched_left, matched_right = self._outwards(
            (flanks == first_flanks) & (flanks != 0)
        )
        is_repeat = is_later & (matched_left + matched_right >= self.reach)
        ends = positions + self.anchor_words + matched_right
        yield ids[is_repeat], (positions - matched_left)[is_repeat], ends[
            is_repeat
        ], pa.nulls(is_repeat.sum(), pa.int64())

        # Window w has reach - w words before the anchor and w after it.
        words_after = np.arange(self.reach + 1)
        words_before = self.reach - words_after
        available_left, available_right = self._outwards(flanks != 0)
        in_bounds = (words_before <= available_left[:, None]) & (
            words_after <= available_right[:, None]
        )
        seed_idx, window_idx = np.nonzero(
            in_bounds
            & (
                (words_before > matched_left[:, None])
                | (words_after > matched_right[:, None])
            )
        )
        unmatched_seeds, inverse_idx = np.unique(seed_idx, return_inverse=True)
        flank_hashes = window_hashes(flanks[unmatched_seeds], self.reach)[
            inverse_idx, window_idx
        ]
        full_hashes = (
            mix64((anchors[seed_idx] + window_idx).view(np.uint64)) + flank_hashes
        )
        starts = positions[seed_idx] - words_before[window_idx]
        yield ids[seed_idx], starts, starts + self.min_words, full_hashes.view(np.int64)

    def _outwards(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the consecutive true values immediately left and right of each anchor."""
        sides = mask[:, self.reach - 1 :: -1], mask[:, self.reach :]
        return tuple(
            np.where(side.all(axis=1), self.reach, side.argmin(axis=1))
            for side in sides
        )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    return deduplicate_by_id(documents.select("doc_id", "text").dropna(subset="doc_id"))


def _find_repeat_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted ``spans`` of each document that has repeats. Ids must be unique."""
    if min_words < 2:
        raise ValueError("a repeat needs at least two words")
    matcher = _Matcher(min_words)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    extended = store(
        _extend_seeds(texts, store(_find_shared_seeds(texts, matcher)), matcher)
    )
    unmatched_windows = extended.filter(F.col("window").isNotNull())
    repeated = unmatched_windows.join(
        store(_find_first_occurrences(unmatched_windows, "window")), "window"
    )
    repeated = repeated.filter(F.col("doc_id") > F.col("first_id")).drop("first_id")
    matches = (
        extended.filter(F.col("window").isNull())
        .unionByName(repeated)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start_word", "end_word")))
    )
    return store(
        map_batches(matches, _merge_spans, f"doc_id bigint, spans {_SPANS_SCHEMA}")
    )


def _find_first_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return keys found in multiple documents, with the smallest ``doc_id`` as ``first_id``."""
    return (
        occurrences.groupBy(key)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )


def _find_shared_seeds(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Collect the anchors that each document shares with other documents.

    Each is encoded as ``2 * position``, plus 1 if this is the first document containing it.
    """
    schema = "anchor bigint, doc_id bigint, position int"
    anchors = map_texts(texts, matcher.anchors, schema, "doc_id")
    encoded_seed = 2 * F.col("position") + (F.col("doc_id") == F.col("first_id")).cast(
        "int"
    )
    return (
        anchors.join(store(_find_first_occurrences(anchors, "anchor")), "anchor")
        .select("doc_id", encoded_seed.alias("seed"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("seed").alias("seeds"))
    )


def _extend_seeds(texts: DataFrame, seeds: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return spans matching an earlier document, plus unmatched windows with a ``window`` hash."""
    with_seeds = texts.join(seeds, "doc_id")
    schema = "anchor bigint, doc_id bigint, position int, flanks binary"
    representatives, other_occurrences = (
        map_texts(
            with_seeds,
            partial(matcher.flanked, first_only=first_only),
            schema,
            "doc_id",
            "seeds",
        )
        for first_only in (True, False)
    )
    representatives = representatives.drop("position").toDF(
        "anchor", "first_id", "first_flanks"
    )
    is_later = F.col("doc_id") > F.col("first_id")
    pairs = other_occurrences.join(representatives, "anchor").select(
        "anchor",
        "doc_id",
        "position",
        is_later.alias("is_later"),
        "flanks",
        "first_flanks",
    )
    return map_batches(
        pairs,
        matcher.extend,
        "doc_id bigint, start_word int, end_word int, window bigint",
    )


def _merge_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Merge overlapping or adjacent spans within each document."""
    ids, span_lists = batch.columns
    doc_offsets = run_ids(span_lists.value_lengths().to_numpy()) << 32
    starts, ends = (
        np.sort(field + doc_offsets) for field in struct_fields(span_lists.flatten())
    )
    is_new_span = np.r_[True, starts[1:] > ends[:-1]]
    merged = [
        (starts - doc_offsets)[is_new_span],
        (ends - doc_offsets)[np.roll(is_new_span, -1)],
    ]
    spans = pa.StructArray.from_arrays(merged, ["start_word", "end_word"])
    yield ids, to_list_array(
        spans, np.bincount(doc_offsets[is_new_span] >> 32, minlength=len(ids))
    )


def _with_removal_result(
    documents: DataFrame, min_words: int, single_spaced: bool = False
) -> tuple[DataFrame, Column]:
    """Append the ``_remove_spans`` result as the last column; return the DataFrame and that column."""
    key_col, spans_col, result_col = (
        unique_column_name(documents, name) for name in ("repeater", "spans", "outcome")
    )
    repeats = _find_repeat_spans(documents, min_words).toDF(key_col, spans_col)
    return_type = "struct<n_words: bigint, n_removed: bigint, left: binary>"
    remove_fn = partial(_remove_spans, single_spaced=single_spaced)
    result = apply_text_udf(documents.sparkSession, remove_fn, return_type, spans_col)
    joined = documents.join(repeats, F.col("doc_id") == F.col(key_col), "left")
    # Wrap the UDF in a generator (explode) so filtering on its result does not evaluate it twice.
    return joined.withColumn(result_col, F.explode(F.array(result))).drop(
        key_col, spans_col
    ), F.col(result_col)


def _remove_spans(
    texts: list[bytes], spans: pa.Array, single_spaced: bool
) -> pa.StructArray:
    """Remove the given spans from each text.

    Return the total and removed word counts, and the remaining text as ``left`` (null means the
    text is unchanged).
    """
    words = Words(texts)
    removed_counts, cleaned_texts = np.zeros(len(texts), np.int64), [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        starts, ends = struct_fields(spans[row].values)
        word_starts = (
            words.starts[words.edges[row] : words.edges[row + 1]]
            - words.text_starts[row]
        )
        offsets = np.append(word_starts, len(texts[row]))
        keep_ranges = zip([0, *offsets[ends]], [*offsets[starts], None])
        cleaned = b"".join(texts[row][start:stop] for start, stop in keep_ranges)
        cleaned_texts[row] = (
            cleaned.rstrip() if ends[-1] == words.counts[row] else cleaned
        )
        removed_counts[row] = (ends - starts).sum()
    if single_spaced:
        current_texts = (
            text if cleaned is None else cleaned
            for text, cleaned in zip(texts, cleaned_texts)
        )
        cleaned_texts = [
            b" ".join(cleaned.split()) if text else None
            for text, cleaned in zip(texts, current_texts)
        ]
    columns = [words.counts, removed_counts, pa.array(cleaned_texts, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "left"])
