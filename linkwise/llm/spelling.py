"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter leads from one to
the other.  Such words have nearly the same letters: as a binary vector, with a
one for the first ``a``, the second ``a``, the first ``b`` and so on, they differ
in at most two places.  So the places are partitioned into ``PARTS`` parts, and
each way to leave out two parts gives a signature of the rest.  Two differences
spoil two parts at most, so near words share a signature exactly, and an
equi-join finds them all.  Words with the same letters in another order share
signatures too; as near words also begin or end with the same half, a signature
holds that half as well.  What meets is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.llm import words
from linkwise.session import cut_lineage

#: Parts of the letter vector, of which a signature leaves out two.
PARTS = 4

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with A-Z as a-z, first byte and end of each run of letters, and the runs before each text.

    Letters are A to Z in either case and U+00C0 to U+00FF, which UTF-8 writes as C3 and one more byte.
    """
    data, offsets = words.text_bytes(texts)
    inside = _LETTER[data]
    accented = np.flatnonzero(data == 0xC3)
    inside[accented] = inside[accented + 1] = True
    return _LOWER[data], *words.word_bounds(data, offsets, inside)


def count_words(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_uses: int = 3) -> DataFrame:
    """``word`` and ``n``, its uses in all texts: words of ``least_letters`` or more that are used ``least_uses`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.text_slices(batch.column(0)):
                data, starts, ends, _ = letter_runs(batch.column(0).slice(a, b - a))
                # Accented letters have two bytes, so this keeps a few that are too short.
                long = ends - starts >= least_letters
                starts, ends = starts[long], ends[long]
                kept = np.zeros(len(data) + 1, np.int8)
                kept[starts] += 1
                kept[ends] -= 1
                packed = data[np.cumsum(kept[:-1], dtype=np.int8).astype(bool)]
                borders = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
                column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(packed))
                found = pc.value_counts(column)
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    found = docs.select(text_column).mapInArrow(count, "word string, n long").where(F.length("word") >= least_letters)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def signatures(column: pa.Array) -> np.ndarray:
    """Hashed signatures of each word, one row for each word.

    The halves are those of a word as long as the longer of a pair, and which
    of the two is longer is not known yet: each signature is made for a partner
    of at most a word's own length, and for one that is a letter longer.
    """
    sizes = pc.utf8_length(column).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum(sizes)
    starts, word = ends - sizes, np.repeat(np.arange(len(sizes)), sizes)

    # The how-manieth of its kind each letter of a word is.
    order = np.lexsort((letters, word))
    letter, at = letters[order], np.arange(len(order))
    new = np.ones(len(order), bool)
    new[1:] = (letter[1:] != letter[:-1]) | (word[1:] != word[:-1])
    places = words.mix((letter << np.uint64(32)) + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))
    parts = np.zeros((len(sizes), PARTS), np.uint64)
    np.add.at(parts, (word, (places % np.uint64(PARTS)).astype(np.int64)), words.mix(places))

    # Hashes of the first and the last half, from running sums over letters weighted by their distance from either end.
    power = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    ahead, behind = np.arange(len(word)) - starts[word], ends[word] - np.arange(len(word)) - 1
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(letters) * power[x], dtype=np.uint64)]) for x in (ahead, behind)]
    halves = []
    for longer in (sizes, sizes + 1):
        half = longer // 2
        length = longer.astype(np.uint64)
        halves += [words.pair(sums[0][starts + half] - sums[0][starts], length), words.pair(sums[1][ends] - sums[1][ends - half], ~length)]

    rests = [words.pair(parts[:, list(rest)].sum(axis=1, dtype=np.uint64), np.full(len(sizes), i, np.uint64)) for i, rest in enumerate(combinations(range(PARTS), PARTS - 2))]
    return np.stack([words.pair(rest, half) for rest in rests for half in halves], axis=1)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each word of ``vocabulary`` (``word``, ``n``) with each near one: ``word``, ``n``, ``near``, ``near_n``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = signatures(batch.column(0))
            rows = batch.take(pa.array(np.repeat(np.arange(len(found)), found.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1).view(np.int64)), *rows.columns], names=["signature", "word", "n"])

    signed = vocabulary.select("word", "n").mapInArrow(sign, "signature long, word string, n long").hint("merge")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = signed.join(other, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that begins with its ``form``.  Each round doubles the steps taken."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def group_variants(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_uses: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts with the more common spelling that each is a variant of.

    Words are runs of Latin letters with A-Z as a-z, of ``least_letters`` or
    more, used ``least_uses`` times or more.  Returns ``word``, ``n`` (uses),
    ``n_near`` (near words), ``form`` and ``form_n`` (the most used near word,
    the first in code-point order among equals, if used ``times`` as often as
    the word itself, else null) and ``root``, the last word that forms lead to,
    or the word itself.  ``times`` must be over 1, so that forms never lead in a
    circle.  Null and empty texts have no words; repeated rows count each time.
    """
    vocabulary = cut_lineage(count_words(docs, text_column, least_letters, least_uses), "vocabulary")
    # The least of (-uses, word) is the most used near word, and the first one of those.
    best = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("uses"), "near")).alias("best"))
    joined = vocabulary.join(best, "word", "left")
    has_form = -F.col("best.uses") >= F.col("n") * times
    named = cut_lineage(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.uses")).alias("form_n")), "forms")
    found = named.join(roots(named.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
