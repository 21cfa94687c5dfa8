"""Removing passages that repeat earlier documents, by recompression.

Recompression names runs of one symbol, then pairs of symbols, and repeats that
on the names.  Whether two neighbours form a pair depends on nothing but their
own names, and names are hashes, so every task gives equal substrings the same
symbols inside, whatever stands around them.  Each symbol therefore knows the
words that decide it.

Every window of ``WINDOW_WORDS`` words takes the longest symbol that it alone
decides as its anchor.  Equal windows have equal anchors, so a window whose
anchor stands in one document only cannot repeat.  That settles most of a
corpus with one small count of the anchors.  The windows that are left meet by
anchor and are compared by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm import cells, words
from linkwise.session import shuffle_partitions

WINDOW_WORDS = 13
ROUNDS = 2

_FAR = 1 << 40


class Symbols:
    """Symbols of consecutive texts: names, the words each spans, and the words that decide it."""

    def __init__(self, w: words.Words) -> None:
        self.name, self.text = w.hashes, w.text_of
        self.start = np.arange(len(w.hashes))
        self.end = self.start + 1
        self.from_word, self.to_word = self.start, self.end

    def _neighbour(self, values: np.ndarray, step: int, absent: int) -> np.ndarray:
        """Each symbol's value of the one before (-1) or after it (1) in its text."""
        out = np.full(len(values), absent)
        here, there = (slice(1, None), slice(None, -1)) if step < 0 else (slice(None, -1), slice(1, None))
        out[here] = np.where(self.text[here] == self.text[there], values[there], absent)
        return out

    def _merge(self, first: np.ndarray, name: np.ndarray) -> None:
        """Make one symbol of each stretch that begins at ``first``."""
        last = np.append(first[1:], len(self.name)) - 1
        self.from_word = np.minimum.reduceat(self.from_word, first)
        self.to_word = np.maximum.reduceat(self.to_word, first)
        self.name, self.text, self.start, self.end = name, self.text[first], self.start[first], self.end[last]

    def name_runs(self) -> None:
        # A run ends where other symbols stand, so both neighbours decide it; next to a text's border nothing does.
        same = np.zeros(len(self.name), bool)
        same[1:] = (self.name[1:] == self.name[:-1]) & (self.text[1:] == self.text[:-1])
        first = np.flatnonzero(~same)
        before, after = self._neighbour(self.from_word, -1, -_FAR), self._neighbour(self.to_word, 1, _FAR)
        self.from_word, self.to_word = np.minimum(self.from_word, before), np.maximum(self.to_word, after)
        size = np.diff(np.append(first, len(same)))
        self._merge(first, np.where(size > 1, words.pair(self.name[first], size.astype(np.uint64)), self.name[first]))

    def name_pairs(self, turn: int) -> None:
        left = (words.mix(self.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        second = np.zeros(len(left), bool)
        second[1:] = left[:-1] & ~left[1:] & (self.text[1:] == self.text[:-1])
        begins = np.append(second[1:], False)
        # A left symbol stays alone because of the one after it, a right one because of the one before.
        low, high = [], []
        for step, alone in ((1, left & ~begins), (-1, ~left & ~second)):
            low.append(np.where(alone, self._neighbour(self.from_word, step, -_FAR), self.from_word))
            high.append(np.where(alone, self._neighbour(self.to_word, step, _FAR), self.to_word))
        self.from_word, self.to_word = np.minimum(self.from_word, np.minimum(*low)), np.maximum(self.to_word, np.maximum(*high))
        first = np.flatnonzero(~second)
        following = self.name[np.minimum(first + 1, len(self.name) - 1)]
        self._merge(first, np.where(begins[first], words.pair(self.name[first], following), self.name[first]))


def anchors(w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window: its first word, the hash of its words, and its anchor.

    A window without a symbol of its own, as inside a long run, is its own anchor.
    """
    at = np.flatnonzero(w.left() >= WINDOW_WORDS)
    if not len(at):
        return at, w.hashes[:0], w.hashes[:0]
    s = Symbols(w)
    for turn in range(ROUNDS):
        s.name_runs()
        s.name_pairs(turn)
    # Longest symbol first, then the least name.
    span = np.minimum(s.end - s.start, 15).astype(np.uint64)
    rank = (np.uint64(15) - span) << np.uint64(60) | s.name >> np.uint64(4)
    best = np.full(len(w.hashes), np.iinfo(np.uint64).max)
    fits = np.flatnonzero(s.to_word - s.from_word <= WINDOW_WORDS)
    for shift in range(WINDOW_WORDS):
        fits = fits[(s.from_word[fits] >= shift) & (s.to_word[fits] - s.from_word[fits] + shift <= WINDOW_WORDS)]
        np.minimum.at(best, s.from_word[fits] - shift, rank[fits])
    window = words.grams(w.hashes, WINDOW_WORDS)[at]
    own = best[at] == np.iinfo(np.uint64).max
    return at, window, np.where(own, window, words.mix(best[at]))


def _each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, words.Words]]:
    for batch in batches:
        for a, b in words.text_slices(batch.column(1)):
            yield batch.slice(a, b - a), words.split(batch.column(1).slice(a, b - a), words.WHITE_SPACE)


def shared_anchors(texts: DataFrame) -> np.ndarray:
    """Cells of the anchors that more than one text holds."""

    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, w in _each_slice(batches):
            at, _, anchor = anchors(w)
            # Each text counts once for a cell.
            yield np.unique(w.text_of[at] << cells.CELL_BITS | cells.cells(anchor)) & (1 << cells.CELL_BITS) - 1

    return cells.met(texts, cells_of, times=2)


def repeated_windows(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """``id`` and ``windows`` (hashes): windows of a text that also stand in one with a lesser id, in several rows per text."""
    groups = 4 * shuffle_partitions(texts.sparkSession)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, w in _each_slice(batches):
            at, window, anchor = anchors(w)
            maybe = np.flatnonzero(cells.holds(shared.value, anchor))
            ids = batch.column(0).to_numpy()[w.text_of[at[maybe]]]
            window, group = window[maybe], (anchor[maybe] % np.uint64(groups)).astype(np.int64)
            order = np.lexsort((ids, window))
            ids, window, group = ids[order], window[order], group[order]
            if not len(ids):
                continue
            new = np.append(True, (window[1:] != window[:-1]) | (ids[1:] != ids[:-1]))
            ids, window, group = ids[new], window[new], group[new]
            # Of the texts here only the one with the least id has to meet those of other tasks.
            least = np.append(True, window[1:] != window[:-1])
            for settled, rows in ((False, np.flatnonzero(least)), (True, np.flatnonzero(~least))):
                key = ids[rows] % groups if settled else group[rows]
                rows, key = rows[np.argsort(key, kind="stable")], np.sort(key)
                borders = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else np.zeros(1, np.int64)
                pieces = [rows[a:b] for a, b in zip(borders, borders[1:], strict=False)]
                columns = [pa.array([x[p].tobytes() for p in pieces], pa.binary()) for x in (ids, window)]
                yield pa.RecordBatch.from_arrays([pa.array(key[borders[:-1]]), pa.array([settled] * len(pieces), pa.bool_()), *columns], names=["group", "settled", "ids", "windows"])

    def repeats(parts: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(parts["ids"]), np.int64)
        window = np.frombuffer(b"".join(parts["windows"]), np.uint64)
        if not parts["settled"].iloc[0]:
            order = np.lexsort((ids, window))
            ids, window = ids[order], window[order]
            first = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
            later = ids > np.repeat(ids[first], np.diff(np.append(first, len(ids))))
            ids, window = ids[later], window[later]
        order = np.argsort(ids, kind="stable")
        ids, window = ids[order], window[order]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        return pd.DataFrame({"id": ids[first], "windows": [x.tobytes() for x in np.split(window, first[1:])] if len(first) else []})

    found = texts.mapInArrow(candidates, "group long, settled boolean, ids binary, windows binary")
    return found.groupBy("group", "settled").applyInPandas(repeats, "id long, windows binary")


def _kept_text(w: words.Words, offsets: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Kept words of each text, joined by one space."""
    data = np.append(w.data, 32).astype(np.uint8)
    take = np.zeros(len(data) + 1, np.int8)
    np.add.at(take, w.starts[kept], 1)
    np.add.at(take, w.ends[kept], -1)
    take = np.cumsum(take[:-1], dtype=np.int8).astype(bool)
    # The byte after a word becomes the space before the next one.
    word = np.flatnonzero(kept)
    followed = word[:-1][w.text_of[word[:-1]] == w.text_of[word[1:]]]
    data[w.ends[followed]] = 32
    take[w.ends[followed]] = True
    borders = np.append(0, np.cumsum(take))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(borders.astype(np.int64).tobytes()), pa.py_buffer(data[take].tobytes())).cast(pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words that windows of earlier texts cover.

    Returns one row per row of ``docs``: ``id_column``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the other words, unchanged, joined by one
    space).  A word goes if a window of ``WINDOW_WORDS`` words around it also
    stands in a text with a lesser id, as the texts were given.  Texts of
    equal id do not count as earlier than each other.  Null and shorter texts
    keep all their words.  Ids must be whole numbers.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(texts))
    repeats = repeated_windows(texts, shared).groupBy("id").agg(F.collect_list("windows").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, w in _each_slice(batches):
            edge = np.zeros(len(w.hashes) + 1, np.int64)
            window = words.grams(w.hashes, WINDOW_WORDS)
            for i, found in enumerate(batch.column(2).to_pylist()):
                if found:
                    own = np.arange(w.first[i], w.first[i + 1] - WINDOW_WORDS + 1)
                    hit = own[np.isin(window[own], np.frombuffer(b"".join(found), np.uint64))]
                    edge[hit] += 1
                    np.add.at(edge, hit + WINDOW_WORDS, -1)
            kept = np.cumsum(edge)[:-1] == 0
            n_kept = np.diff(np.append(0, np.cumsum(kept))[w.first])
            _, offsets = words.text_bytes(batch.column(1))
            n_words = np.diff(w.first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_words - n_kept), _kept_text(w, offsets, kept)], names=[id_column, "n_words", "n_removed", "kept_text"])

    kinds = {id_column: T.LongType(), "n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()}
    return texts.join(repeats, "id", "left").select("id", "text", "windows").mapInArrow(cut, T.StructType([T.StructField(*k) for k in kinds.items()]))
