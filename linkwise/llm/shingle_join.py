"""Linking texts whose sets of word shingles have a high Jaccard similarity.

Two sets of n and m shingles are similar enough if they share at least T, and
then a text that lacks all but T - 1 of the other's inverted lists cannot
qualify.  So the lists of a text are divided: the T - 1 longest are skipped, and
only the short ones, those of its rarest shingles, are built.  Texts that meet in
one of them are candidates.  The long lists, which hold most shingles, are never
built: both texts of a candidate pair are fetched whole, and each shingle of the
smaller set is looked up in the larger one.

List lengths come from one count of all shingles, in a table of fixed size.
Counts that share a cell only make the order of the lists less sharp, never
the result.  Equal sets are one text from the start.  In each short list all
texts are first compared with the one that is most typical of the list, which
joins a group of near copies without listing its pairs; then only texts that
are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.llm import cells, words
from linkwise.operators.components import connected
from linkwise.session import cut_lineage

#: Cells of the table of list lengths (one byte each), and the ranges that it is summed in.
COUNT_BITS = 24
RANGE_BITS = 18
#: Shingles that a task collects before it counts them.
COUNTED_AT_ONCE = 2_000_000
#: Candidate pairs whose texts are unpacked together.
PAIRS_AT_ONCE = 64


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's begin.

    A text of fewer words is one shingle; one without words has none.
    """
    w = words.split(texts, words.WHITE_SPACE, fold_case=True)
    sizes = np.diff(w.first)
    found, owner = [], []
    for n in {*sizes[sizes < shingle_words].tolist(), shingle_words} - {0}:
        grams, text = words.grams(w.hashes, n), w.text_of
        at = np.flatnonzero(w.left()[: len(grams)] >= n)
        at = at[sizes[text[at]] >= n if n == shingle_words else sizes[text[at]] == n]
        found.append(grams[at] if n == shingle_words else words.pair(grams[at], np.full(len(at), n, np.uint64)))
        owner.append(text[at])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(w.first), np.int64)
    shingles, owners = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(w.first)))


def _each_slice(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for a, b in words.text_slices(batch.column(1)):
            yield batch.column(0).slice(a, b - a), *shingle_sets(batch.column(1).slice(a, b - a), shingle_words)


def list_lengths(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many texts hold the shingles of each cell, on a logarithmic scale of one byte."""
    cell, inside = np.uint64(64 - COUNT_BITS), 1 << RANGE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            cells = np.concatenate(waiting)
            waiting.clear()
            cells.sort()
            borders = np.searchsorted(cells, np.arange((1 << COUNT_BITS - RANGE_BITS) + 1, dtype=np.uint32) * np.uint32(inside))
            packed = []
            for k, (a, b) in enumerate(zip(borders, borders[1:], strict=False)):
                row = np.bincount(cells[a:b] - np.uint32(k * inside), minlength=inside).astype(np.uint32)
                packed.append(zstandard.compress(row.view(np.uint8).reshape(-1, 4).T.tobytes(), 1))
            return pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], names=["range", "counts"])

        for _, shingles, _ in _each_slice(batches, shingle_words):
            waiting.append((shingles >> cell).astype(np.uint32))
            if sum(map(len, waiting)) > COUNTED_AT_ONCE:
                yield summed()
        if waiting:
            yield summed()

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(inside, np.uint64)
        for packed in parts["counts"]:
            total += np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(-1)
        return pd.DataFrame({"range": parts["range"].iloc[:1], "counts": [np.minimum(np.log2(total + 1) * 8, 255).astype(np.uint8).tobytes()]})

    lengths = np.zeros((1 << COUNT_BITS - RANGE_BITS, inside), np.uint8)
    ranges = texts.mapInArrow(count, "range int, counts binary").groupBy("range").applyInPandas(add, "range int, counts binary")
    for row in ranges.collect():
        lengths[row["range"]] = np.frombuffer(row["counts"], np.uint8)
    return lengths.reshape(-1)


def _short_lists(lengths: Broadcast, shingle_words: int, least: Fraction):
    """For each text: its number of shingles, a hash of the whole set, and its short lists from the shortest on."""
    cell = np.uint64(64 - COUNT_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, first in _each_slice(batches, shingle_words):
            n = np.diff(first)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((shingles, lengths.value[(shingles >> cell).astype(np.int64)], owner))
            # Any similar set shares at least this many of the n shingles.
            shared = -(-n * least.numerator // least.denominator)
            rank = np.arange(len(shingles)) - np.repeat(first[:-1], n)
            kept = order[rank < np.repeat(n - shared + 1, n)]
            offsets = np.concatenate([[0], np.cumsum(np.where(n, n - shared + 1, 0))])
            sums = [np.concatenate([[0], np.cumsum(words.mix(shingles + np.uint64(seed)), dtype=np.uint64)]) for seed in (1, 2)]
            keys = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles[kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(n), *map(pa.array, keys), lists], names=["id", "n", "key1", "key2", "short"])

    return run


def _sets(packed: list[pa.Scalar], shingle_words: int) -> list[np.ndarray]:
    """Whole shingle sets of compressed texts."""
    unpack = zstandard.ZstdDecompressor()
    texts = pa.array([unpack.decompress(x.as_buffer()) for x in packed], pa.large_binary()).view(pa.large_string())
    sets = []
    for a, b in words.text_slices(texts):
        shingles, first = shingle_sets(texts.slice(a, b - a), shingle_words)
        sets += [shingles[i:j] for i, j in zip(first, first[1:], strict=False)]
    return sets


def _overlap(shingle_words: int, least: Fraction):
    """Keep the pairs of texts whose sets reach the overlap: each shingle of the smaller set is probed in the larger one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAIRS_AT_ONCE):
                some, similar = batch.slice(at, PAIRS_AT_ONCE), []
                for a, b in zip(*(_sets(list(some.column(c)), shingle_words) for c in ("text_a", "text_b")), strict=True):
                    a, b = (a, b) if len(a) <= len(b) else (b, a)
                    shared = int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
                    similar.append(shared * least.denominator >= least.numerator * (len(a) + len(b) - shared))
                yield some.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def linked_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """For every row: ``id_column``, ``n_shingles`` and ``component_id``, the least id that links lead to.

    Texts link if their sets of distinct shingles (runs of ``shingle_words``
    words, with A-Z as a-z) have a Jaccard similarity of ``similarity`` or
    more.  A text of fewer words is one shingle.  One without words, or null,
    links to nothing.  Repeated rows are linked like any equal texts.  Ids
    must be whole numbers, and rows of equal id hold equal texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    lengths = spark.sparkContext.broadcast(list_lengths(texts, shingle_words))  # 16 MB, whatever the input
    sets = cut_lineage(texts.mapInArrow(_short_lists(lengths, shingle_words, similarity), "id long, n long, key1 long, key2 long, short array<long>"), "short-lists")

    # Texts of equal sets are one class, named by its least id.
    key = ["n", "key1", "key2"]
    classes = cut_lineage(sets.where("n > 0").groupBy(*key).agg(F.min(F.struct("id", "short")).alias("least")).select(*key, "least.*"), "classes")
    shared = spark.sparkContext.broadcast(cells.met_twice(classes.select("short"), _hashes_of_lists))
    entries = classes.select("id", "n", "short").mapInArrow(_common_lists(shared), "shingle long, id long, n long, rank long, lone long")
    # The most typical text of a list is the one with the fewest shingles of its own: near copies agree on it in all their lists.
    hubs = entries.groupBy("shingle").agg(F.min(F.struct("lone", "id", "n", "rank")).alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    entries = cut_lineage(entries.join(cut_lineage(hubs.select("shingle", "hub"), "hubs"), "shingle"), "entries")

    hub = entries.select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b"), F.col("rank").alias("rank_a"), F.col("hub.rank").alias("rank_b"))
    to_hubs = hub.where((F.col("a") != F.col("b")) & _can_reach(similarity)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _verified(to_hubs, texts, shingle_words, similarity)
    joined = connected(links)

    # What its hub has not joined is compared with every text of the list that is still apart.
    placed = cut_lineage(_with_component(entries, joined, "id", "component"), "placed")
    placed = _with_component(placed.withColumn("hub_id", F.col("hub.id")), joined, "hub_id", "hub_component")
    x = placed.where("component != hub_component").select("shingle", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("rank").alias("rank_a"), F.col("component").alias("component_a"))
    y = placed.select("shingle", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("rank").alias("rank_b"), F.col("component").alias("component_b"), "hub_id")
    apart = x.join(y, "shingle").where((F.col("component_a") != F.col("component_b")) & (F.col("b") != F.col("hub_id")) & _can_reach(similarity))
    rest = apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _verified(rest, texts, shingle_words, similarity)
    if not more.isEmpty():
        joined = connected(links.unionByName(more))

    named = cut_lineage(_with_component(classes.select(*key, "id"), joined, "id", "component_id").drop("id"), "named")
    return sets.select("id", *key).join(named, key, "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _can_reach(least: Fraction) -> Column:
    """Whether two sets that share a list can reach the overlap, by their sizes and the shingles left after that list."""
    top, below = least.numerator, least.denominator
    n, m = F.col("n_a"), F.col("n_b")
    # The lists are in one order for all texts.  For the first list that two texts share, all before it differ.
    after = F.least(n - F.col("rank_a"), m - F.col("rank_b"))
    return (F.least(n, m) * below >= F.greatest(n, m) * top) & (after * (top + below) >= (n + m) * top)


def _hashes_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    # Short lists are those of little-used ranges of shingles, so these are spread over all cells.
    for batch in batches:
        yield words.mix(batch.column(0).flatten().to_numpy().view(np.uint64))


def _cells_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield cells.cells(words.mix(batch.column(0).to_numpy().view(np.uint64)))


def _common_lists(shared: Broadcast):
    """Each text's entries in the short lists that hold other texts too: its rank there, and the shingles before its first such list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("short").value_lengths().to_numpy()
            shingle, owner = batch.column("short").flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            rank = np.arange(len(shingle)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(cells.holds(shared.value, words.mix(shingle.view(np.uint64))))
            lone = np.full(len(sizes), len(shingle))
            np.minimum.at(lone, owner[kept], rank[kept])
            columns = [shingle[kept], *(batch.column(c).to_numpy()[owner[kept]] for c in ("id", "n")), rank[kept], lone[owner[kept]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["shingle", "id", "n", "rank", "lone"])

    return run


def _whole_texts(involved: Broadcast):
    """Compressed texts of the ids that may be among those involved.  They take less room than their sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            met = cells.holds(involved.value, words.mix(batch.column(0).to_numpy().view(np.uint64)))
            some = batch.filter(pa.array(met & batch.column(1).is_valid().to_numpy(zero_copy_only=False)))
            packed = [pack.compress(x.as_buffer()) for x in some.column(1)]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(packed, pa.binary())], names=["id", "packed"])

    return run


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    """The pairs whose whole sets reach the overlap.  Only the texts in ``pairs`` are fetched, compressed, and made into sets again."""
    pairs = cut_lineage(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    involved = texts.sparkSession.sparkContext.broadcast(cells.met(ids, _cells_of_ids, times=1))
    whole = cut_lineage(texts.mapInArrow(_whole_texts(involved), "id long, packed binary"), "texts")
    a = whole.select(F.col("id").alias("a"), F.col("packed").alias("text_a"))
    b = whole.select(F.col("id").alias("b"), F.col("packed").alias("text_b"))
    return cut_lineage(pairs.join(a, "a").join(b, "b").mapInArrow(_overlap(shingle_words, least), "a long, b long"), "links")


def _with_component(rows: DataFrame, components: DataFrame, id_column: str, name: str) -> DataFrame:
    """Add the component of an id; one without links is its own."""
    found = components.select(F.col("id").alias(id_column), F.col("component").alias("_component"))
    return rows.join(found, id_column, "left").withColumn(name, F.coalesce("_component", id_column)).drop("_component")
