"""Encoding whole texts as ids of a byte-pair tokenizer, and decoding them.

Two ways lead to exactly the ids of ``Tokenizer.encode``:

* ``WordEncoder`` encodes each distinct word once and looks the others up,
  for tokenizers that drop white space, so that no token spans two words;
* texts over ``LEAF_CHARS`` are halved until the parts are short enough, the
  parts are encoded in parallel, and neighbours are joined as a tree.  At
  each join a growing window around the cut is encoded anew, until its
  tokens agree with those of both sides.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from linkwise.llm import words
from linkwise.session import cut_lineage

#: A text of more characters is encoded in parts.
LEAF_CHARS = 32_768
#: Tokens on each side of a join that are encoded anew at first.
JOIN_TOKENS = 8
#: Words after which an encoder begins to forget those that it has not met for as many.
KNOWN_WORDS = 600_000
#: As many in workers that also hold the rows of their texts.
FEW_KNOWN_WORDS = 200_000
#: Bytes of text encoded at once.  In longer slices, words are looked up less often.
SLICE_BYTES = 4 << 20

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(words.WHITE_SPACE)] = False
_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[[*range(48, 58), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True


@lru_cache(maxsize=4)
def load(tokenizer_json: str) -> Tokenizer:
    """Tokenizer of a serialised definition, without truncation and padding; kept in each Python worker."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def encoder(tokenizer_json: str, known_words: int = KNOWN_WORDS) -> WordEncoder:
    return WordEncoder(load(tokenizer_json), known_words)


class WordEncoder:
    """Encodes columns of texts, each distinct word once."""

    def __init__(self, tokenizer: Tokenizer, known_words: int = KNOWN_WORDS) -> None:
        self.tokenizer, self.known_words = tokenizer, known_words
        #: Ids of words in use, and of those used before; the latter are forgotten when there are too many.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        probe = "Ab  c1d.\n e, 'tis"
        parts = [i for word in ("ab", "c1d", ".", "e", ",", "'tis") for i in self._ids(word)]
        #: Whether white space, and the case of A-Z, never matter to the ids.
        self.by_word = self._ids(probe) == parts

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more entry: the end)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        data, offsets = words.text_bytes(texts)
        # Texts that may hold special tokens keep their case: those are recognised as they are written.
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        data = np.where(np.repeat(special, np.diff(offsets)), data, _LOWER[data]) if special.any() else _LOWER[data]
        # A mark after a letter is a token of its own in any case; cut off, it leaves fewer distinct words.
        breaks = np.zeros(len(data), bool)
        breaks[1:] = _MARK[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
        starts, ends, first = words.word_bounds(data, offsets, _IN_WORD[data], breaks)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        borders = np.concatenate([[0], np.cumsum(ends - starts)])
        packed = pa.py_buffer(data[_IN_WORD[data]].tobytes())
        column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders.astype(np.int64).tobytes()), packed).dictionary_encode()
        ids = self._lookup(column.dictionary.to_pylist())
        which = column.indices.to_numpy()
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(size) - size
        sizes = size[which]
        to = np.cumsum(sizes)
        flat = np.frombuffer(b"".join(ids), np.uint32)
        out = flat[np.arange(to[-1]) + np.repeat(begin[which] - to + sizes, sizes)]
        return out, np.concatenate([[0], to])[first]

    def _lookup(self, wanted: list[str]) -> list[bytes]:
        for word in wanted:
            if word not in self.known and word in self.before:
                self.known[word] = self.before[word]
        new = [w for w in wanted if w not in self.known]
        for i in range(0, len(new), 10_000):
            some = new[i : i + 10_000]
            for word, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[word] = array("I", e.ids).tobytes()
        found = [self.known[w] for w in wanted]
        if len(self.known) > self.known_words:
            self.known, self.before = {}, self.known
        return found


def _can_cut(text: str, at: int) -> bool:
    """Whether Unicode normalisation leaves both sides of the cut apart."""
    c = text[at]
    return c < "\x80" or not (unicodedata.category(c)[0] == "M" or "ᄀ" <= c <= "ᇿ" or unicodedata.combining(c))


def halves(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """Parts of a text, halved until none is over ``leaf_chars`` or none can be cut."""
    parts, cut = [text], True
    while cut:
        cut, next_parts = False, []
        for part in parts:
            middle = next((i for i in range(len(part) // 2, len(part)) if i and _can_cut(part, i)), 0) if len(part) > leaf_chars else 0
            next_parts += [part[:middle], part[middle:]] if middle else [part]
            cut |= middle > 0
        parts = next_parts
    return parts


#: Ids, and the first character and end of each token.
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]


def _tokens(tokenizer: Tokenizer, text: str, at: int = 0) -> Tokens:
    e = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(e.offsets, np.int64).reshape(-1, 2) + at
    return np.array(e.ids, np.int64), spans[:, 0], spans[:, 1]


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, begin: int, end: int) -> Tokens:
    """Tokens of ``text[begin:end]`` from those of its two sides.

    The window begins with a token of the left side and is right once its
    first token is that very token: what precedes is then tokenised alike.
    To the right it must meet a token of the right side, and agree with all
    that follow but its own last one, which its end may have changed.  A
    window that reaches the end of a side needs no agreement there.
    """
    reach = JOIN_TOKENS
    while True:
        i, j = max(0, len(left[0]) - reach), min(len(right[0]), reach)
        while i and left[2][i - 1] > left[1][i]:  # inside a character of several tokens
            i -= 1
        low, high = left[1][i] if i else begin, right[2][j - 1] if j < len(right[0]) else end
        window = _tokens(tokenizer, text[low:high], low)
        if i == 0 or (len(window[0]) and all(w[0] == side[i] for w, side in zip(window, left, strict=True))):
            if high == end:
                return tuple(np.concatenate([a[:i], w]) for a, w in zip(left, window, strict=True))
            there = {t: q for q, t in enumerate(zip(*(side[:j].tolist() for side in right), strict=True))}
            seen = list(zip(*(w.tolist() for w in window), strict=True))
            for p in range(1, len(seen) - 2):
                q = there.get(seen[p])
                if q is not None and seen[p - 1][2] <= seen[p][1] and seen[p:-1] == [t for t, n in there.items() if q <= n < q + len(seen) - 1 - p]:
                    return tuple(np.concatenate([a[:i], w[:p], b[q:]]) for a, w, b in zip(left, window, right, strict=True))
        reach *= 2


def join_all(tokenizer: Tokenizer, parts: list[str], tokens: list[Tokens]) -> np.ndarray:
    """Ids of the whole text: neighbouring parts are joined in pairs until one is left."""
    text, borders = "".join(parts), np.cumsum([0, *map(len, parts)])
    nodes = [(a, b, (ids, start + a, end + a)) for a, b, (ids, start, end) in zip(borders.tolist(), borders[1:].tolist(), tokens, strict=False)]
    while len(nodes) > 1:
        pairs = [(x[0], y[1], join(tokenizer, text, x[2], y[2], x[0], y[1])) for x, y in zip(nodes[::2], nodes[1::2], strict=False)]
        nodes = pairs + nodes[len(pairs) * 2 :]
    return nodes[0][2][0]


def _id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode(docs: DataFrame, tokenizer_json: str, text_column: str = "text", name: str = "ids", leaf_chars: int = LEAF_CHARS, decoded: str | None = None) -> DataFrame:
    """Add ``name``: the ids of each text, as ``Tokenizer.encode`` gives them without added special tokens.

    Every row stays, repeated ones too, with all its columns; a null or empty
    text has no ids.  ``name`` must be new to ``docs``.  Only texts of over
    ``leaf_chars`` characters are shuffled.  With ``decoded``, a
    column of that name gets the text that the ids decode to, in the same pass.
    """
    added = [T.StructField(name, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    out = T.StructType([*docs.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_json, FEW_KNOWN_WORDS)
        for batch in batches:
            texts = batch.column(text_column)
            for a, b in words.text_slices(texts, SLICE_BYTES):
                ids = _id_lists(*known.encode(texts.slice(a, b - a)))
                rest = batch.slice(a, b - a)
                for i in range(0, len(ids), DECODED_ROWS):
                    some = ids.slice(i, DECODED_ROWS)
                    columns = [*rest.slice(i, DECODED_ROWS).columns, some, *([_decoded(tokenizer_json, some)] if decoded else [])]
                    yield pa.RecordBatch.from_arrays(columns, names=out.names)

    is_long = F.coalesce(F.length(text_column), F.lit(0)) > leaf_chars
    return docs.where(~is_long).mapInArrow(run, out).unionByName(_encode_long(docs.where(is_long), tokenizer_json, text_column, added, leaf_chars))


def _encode_long(docs: DataFrame, tokenizer_json: str, text_column: str, added: list[T.StructField], leaf_chars: int) -> DataFrame:
    """Encode texts in parts, spread over all tasks, and join the parts of each text; add ids and, if asked for, what they decode to."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                parts = halves(text.as_py(), leaf_chars)
                yield pa.RecordBatch.from_arrays([pa.array([row.as_py()] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names=["_row", "part", "text"])

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_json)
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                tokens = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in _tokens(tokenizer, text.as_py())]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, *tokens], names=[*batch.schema.names, "ids", "first", "end"])

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        tokens = [tuple(x.astype(np.int64) for x in t) for t in zip(parts["ids"], parts["first"], parts["end"], strict=True)]
        tokenizer = load(tokenizer_json)
        ids = join_all(tokenizer, list(parts["text"]), tokens)
        values = [ids, *([_decoded(tokenizer_json, pa.array([ids]))[0].as_py()] if len(added) > 1 else [])]
        return pd.DataFrame({"_row": parts["_row"].iloc[:1], **{f.name: [value] for f, value in zip(added, values, strict=True)}})

    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    parts = rows.select("_row", text_column).mapInArrow(cut, "_row long, part int, text string").repartition("_row", "part")
    tokens = parts.mapInArrow(encode_parts, "_row long, part int, text string, ids array<int>, first array<int>, end array<int>")
    ids = tokens.groupBy("_row").applyInPandas(joined, T.StructType([T.StructField("_row", T.LongType()), *added]))
    return rows.join(ids, "_row").drop("_row")


#: Rows decoded at once.
DECODED_ROWS = 500


@lru_cache(maxsize=4)
def _spellings(tokenizer_json: str) -> pa.Array | None:
    """The token of each id, if decoding does no more than join tokens by spaces."""
    tokenizer = load(tokenizer_json)
    if tokenizer.decoder is not None:
        return None
    return pa.array([tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values(), default=-1) + 1)], pa.large_string())


def _decoded(tokenizer_json: str, ids: pa.Array) -> pa.Array:
    """What ``Tokenizer.decode`` makes of each list of ids, special tokens included."""
    spellings, flat = _spellings(tokenizer_json), ids.flatten()
    if spellings is not None and not flat.null_count and (not len(flat) or (pc.min(flat).as_py() >= 0 and pc.max(flat).as_py() < len(spellings))):
        tokens = spellings.take(flat)
        if not tokens.null_count:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), tokens)
            return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
    return pa.array(load(tokenizer_json).decode_batch([x or [] for x in ids.to_pylist()], skip_special_tokens=False), pa.string())


def decode(docs: DataFrame, tokenizer_json: str, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the text that ``Tokenizer.decode`` makes of each row's ids, special tokens included; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), DECODED_ROWS):
                some = batch.slice(i, DECODED_ROWS)
                yield some.append_column(name, _decoded(tokenizer_json, some.column(ids_column)))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())]))
