"""Language identification by compression.

A text takes fewest bytes when it is compressed with a dictionary of its own
language.  The dictionaries are raw text of each language, taken from labelled
documents; zstandard finds the repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Documents per language in a dictionary.
DICTIONARY_TEXTS = 100
#: Texts are compressed in pieces of this many bytes, so that the dictionary stays in reach everywhere.
PIECE_BYTES = 32 << 10
LEVEL = 3
#: A text is decided if the runner-up takes at least this share more bytes.
LEAST_MARGIN = 0.01
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and punctuation, which say little about its language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def dictionaries(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> dict[str, bytes]:
    """Raw text of each language: ``DICTIONARY_TEXTS`` whole documents chosen by the hash of their id.

    Rows without a language or text are left out.  Only ids are sorted; the
    chosen ones are few and broadcast.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    ids = rows.select(F.col(lang_column).alias("_lang"), F.col(id_column).alias("_id"))
    chosen = ids.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= DICTIONARY_TEXTS).select("_lang", "_id").distinct()
    texts = rows.select(F.col(lang_column).alias("_lang"), F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    found: dict[str, set[str]] = {}
    for r in texts.join(F.broadcast(chosen), ["_lang", "_id"]).collect():
        found.setdefault(r["_lang"], set()).add(r["_text"])
    return {lang: b"\n".join(map(_letters, sorted(found[lang]))) for lang in sorted(found)}


class Languages:
    """Compressors of each language, made once in each Python worker."""

    def __init__(self, texts: dict[str, bytes]) -> None:
        self.names = list(texts)
        self.compressors = []
        for text in texts.values():
            known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, how sure it is (0 to 1), and whether the margin is wide enough."""
        data = memoryview(_letters(text or ""))
        # Fractions and the like are words to a pattern, but no letters.
        if not data or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for c, name in zip(self.compressors, self.names, strict=True))
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        margin = sizes[1][0] / sizes[0][0] - 1
        return sizes[0][1], min(1.0, 0.5 + margin), margin >= LEAST_MARGIN


def identify(docs: DataFrame, texts: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of each text: ``id_column``, ``lang_pred``, ``score`` (0 to 1) and ``decided``.

    ``lang_pred`` is the language whose dictionary compresses the text best;
    of equal ones the first by name.  ``decided`` is false where the margin is
    too narrow to rely on it.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Languages(texts)
        for batch in batches:
            found = [languages.identify(t.as_py()) for t in batch.column(text_column)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *columns], names=[id_column, "lang_pred", "score", "decided"])

    out = [docs.schema[id_column], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("decided", T.BooleanType())]
    return docs.select(id_column, text_column).mapInArrow(run, T.StructType(out))
