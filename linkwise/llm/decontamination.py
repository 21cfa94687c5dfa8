"""Finding benchmark passages in documents by winnowing.

Of every ``WINDOW_GRAMS`` consecutive word k-grams the one with the least hash
is a fingerprint.  A span of ``k + WINDOW_GRAMS - 1`` words (ten) that stands in
two texts has the same k-grams in both, hence the same fingerprint: joining the
fingerprints of documents and benchmark finds every shared span that long.
Each joined fingerprint is then extended word by word to both sides, and counts
if the common run has ten words or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.llm import words
from linkwise.session import cut_lineage

SPAN_WORDS = 10
GRAM_WORDS = 6
WINDOW_GRAMS = SPAN_WORDS - GRAM_WORDS + 1
#: Benchmark text sent to the tasks at once; a larger benchmark is searched in blocks of this size.
BLOCK_CHARS = 16 << 20


def winnow(hashes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of the k-grams that are the least of some window inside their text; of equal ones the last."""
    grams = words.grams(hashes, GRAM_WORDS)
    n = len(grams) - WINDOW_GRAMS + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, at = grams[:n].copy(), np.arange(n)
    for i in range(1, WINDOW_GRAMS):
        new = grams[i : n + i] <= least
        least = np.where(new, grams[i : n + i], least)
        at = np.where(new, np.arange(i, n + i), at)
    return np.unique(at[left[:n] >= SPAN_WORDS])


class Benchmark:
    """Fingerprints of one block of benchmark items."""

    def __init__(self, ids: list[str], texts: list[str], short_inside: bool = True) -> None:
        w = words.split(pa.array(texts, pa.large_string()), words.NOT_ALPHANUMERIC, fold_case=True)
        self.ids, self.hashes, self.item, self.first, self.short_inside = ids, w.hashes, w.text_of, w.first, short_inside
        at = winnow(w.hashes, w.left())
        keys = words.grams(w.hashes, GRAM_WORDS)[at] if len(at) else w.hashes[:0]
        order = np.argsort(keys, kind="stable")
        self.keys, self.at = keys[order], at[order]
        #: Items of fewer than SPAN_WORDS words are looked up whole: by length, hashes and items.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.diff(w.first)
        for n in range(1, SPAN_WORDS):
            items = np.flatnonzero(sizes == n)
            if len(items):
                whole = words.grams(w.hashes, n)[w.first[items]]
                order = np.argsort(whole, kind="stable")
                self.short[n] = whole[order], items[order]

    def hits(self, w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and item of each run of words that a document shares with an item."""
        found = [self._runs(w)]
        left = w.left()
        for n, (keys, items) in self.short.items():
            grams = words.grams(w.hashes, n)
            at, of = _equal(np.where(left[: len(grams)] >= n, grams, 0), keys)
            inside = left[at] >= n
            if not self.short_inside:
                inside &= np.diff(w.first)[w.text_of[at]] == n
            found.append((at[inside], at[inside] + n, items[of[inside]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _runs(self, w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = winnow(w.hashes, w.left())
        if not len(at) or not len(self.keys):
            return (np.zeros(0, np.int64),) * 3
        which, of = _equal(words.grams(w.hashes, GRAM_WORDS)[at], self.keys)
        here, there = at[which], self.at[of]
        text = np.searchsorted(w.first, here, side="right") - 1
        item = self.item[there]
        start = here - _common(w.hashes, here, w.first[text], self.hashes, there, self.first[item], -1)
        end = here + _common(w.hashes, here, w.first[text + 1], self.hashes, there, self.first[item + 1], 1)
        long = end - start >= SPAN_WORDS
        return start[long], end[long], item[long]


def _equal(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of positions with equal value; ``keys`` are sorted."""
    low, high = np.searchsorted(keys, values), np.searchsorted(keys, values, side="right")
    n = high - low
    which = np.repeat(np.arange(len(values)), n)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)


def _common(a: np.ndarray, at: np.ndarray, a_end: np.ndarray, b: np.ndarray, to: np.ndarray, b_end: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each pair of positions on (``step`` 1) or before them (-1)."""
    most = np.minimum((a_end - at) * step, (b_end - to) * step)
    same, going, n = np.zeros(len(at), np.int64), np.arange(len(at)), 0
    while len(going):
        going = going[most[going] > n]
        shift = n if step == 1 else -n - 1
        going = going[a[at[going] + shift] == b[to[going] + shift]]
        n += 1
        same[going] = n
    return same


def _search(benchmark: Benchmark, id_column: str, text_column: str, keep_text: bool):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            for a, b in words.text_slices(texts):
                w = words.split(texts.slice(a, b - a), words.NOT_ALPHANUMERIC, fold_case=True)
                start, end, item = benchmark.hits(w)
                text = np.searchsorted(w.first, start, side="right") - 1
                found: list[list[str]] = [[] for _ in range(b - a)]
                for t, i in np.unique(np.stack([text, item]), axis=1).T if len(text) else ():
                    found[t].append(benchmark.ids[i])
                if "spans" in batch.schema.names:  # hits of earlier blocks
                    for t, row in enumerate(batch.slice(a, b - a).select(["spans", "items"]).to_pylist()):
                        found[t] = sorted({*found[t], *row["items"]})
                        start = np.append(start, [w.first[t] + s["start"] for s in row["spans"]]).astype(np.int64)
                        end = np.append(end, [w.first[t] + s["end"] for s in row["spans"]]).astype(np.int64)
                edge = np.zeros(len(w.starts) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, end, -1)
                hit = np.cumsum(edge)[:-1] > 0
                begins, ends, first = words.word_bounds(hit, w.first, hit)
                before = np.repeat(w.first[:-1], np.diff(first))
                spans = pa.StructArray.from_arrays([pa.array(begins - before), pa.array(ends - before)], ["start", "end"])
                columns = {
                    id_column: batch.column(id_column).slice(a, b - a),
                    "n_words": pa.array(np.diff(w.first)),
                    "spans": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans).cast(span),
                    "items": pa.array(found, pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(columns | ({text_column: texts.slice(a, b - a)} if keep_text else {}))

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS, short_inside: bool = True) -> DataFrame:
    """Words of each document that stand in a ten-word span of a benchmark item.

    Returns one row per document: ``id_column``, ``n_words``, ``spans`` (first
    word and end of each run of hit words) and ``items`` (the items found, as
    text).  A null or empty text has no words and no hits.  An item of fewer
    than ten words is searched as a whole; one without words never hits.
    Without ``short_inside`` such an item hits only texts that have no other
    words, so that an answer of one word does not hit every text that uses it.
    Items of equal text are all reported, repeated documents each get their
    row, and other columns are ignored.

    The benchmark goes to every task, so it is cut into blocks of about
    ``block_chars`` characters; the documents are searched once for each
    block, and each search adds its hits to those before.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // block_chars + 1
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    found = docs.select(id_column, text_column)
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(blocks)) == k)
        rows = rows.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).collect()
        block = Benchmark([r[0] for r in rows], [r[1] for r in rows], short_inside)
        last = k == blocks - 1
        found = found.mapInArrow(_search(block, id_column, text_column, not last), schema if last else f"{schema}, `{text_column}` string")
        if not last:
            found = cut_lineage(found, "benchmark-hits")
    return found


def hit_words(spans: str = "spans") -> Column:
    """Number of words in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
