"""Cleaning texts line by line before judging them whole.

A page is rarely bad throughout: menus, notices and broken lines stand around
good prose.  So every line is judged first, and those that fail are left out:

* punctuation: a line of prose ends with a closing mark, and letters and digits
  far outnumber marks;
* navigation: entries of a menu or a trail, with a separator after every few words;
* boilerplate: a short line with a phrase of legal, licence, cookie or sharing
  notices, or a line that the text has had before.

A document is rejected if too much of it went, or if its whole text fails on
length or repeats.  Everything here runs on Spark's own functions, within each
row: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes name single characters: Java tests those by a table, and ranges one after the other.
WORD = r"[^ \t\n\x0B\f\r]+"
SPACE = r"[ \t\n\x0B\f\r]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"

#: A sentence's last mark, with what may close after it.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
#: The mark is looked for in so many characters at the end.
END_CHARS = 5
NOT_MARK = r"""[^!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""
#: Most marks in a line, in percent of its characters; shorter lines may have any number.
MOST_MARKS = 20
FEW_CHARS = 12

NOT_SEPARATOR = r"[^|>»·]+"
#: A menu has this many separators at least, and one for this many words at most.
MENU_SEPARATORS = 3
MENU_ENTRY_WORDS = 4

NOTICE = (
    r"(?i)©|\b(?:all rights reserved|licen[sc]ed under|released under the|copyright \d{4}|privacy policy|terms of (?:use|service)"
    r"|(?:use|accept)s? (?:all )?cookies|enable javascript|lorem ipsum|click here|read more|sign up|subscribe to|share (?:this|on)|follow us)"
)
#: A longer line, in words, that mentions such a phrase is prose about it.
NOTICE_WORDS = 25

#: Words that a document needs.
LEAST_WORDS = 50
#: Most words in repeated three-word windows, in percent of all.
MOST_REPEATED = 50
#: Most characters that may go with the lines, in percent of all.
MOST_LOST = 50


def _left(text: Column, other: str) -> Column:
    """Number of characters that are left once every match of ``other`` is gone."""
    return F.length(F.regexp_replace(text, other, "")).cast("long")


def is_good_line(line: Column) -> Column:
    """Whether a line passes every rule, the cheapest first."""
    n_words = F.size(F.split(line, " "))
    separators = _left(line, NOT_SEPARATOR)
    menu = (separators >= MENU_SEPARATORS) & (separators * MENU_ENTRY_WORDS >= n_words)
    notice = (n_words <= NOTICE_WORDS) & line.rlike(NOTICE)
    marks = (F.length(line) >= FEW_CHARS) & (_left(line, NOT_MARK) * 100 > F.length(line) * MOST_MARKS)
    return F.right(line, F.lit(END_CHARS)).rlike(SENTENCE_END) & ~notice & ~marks & ~menu


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the ``words`` that stand in three-word windows found twice or more in the row.

    Windows are sorted by hash, so that equal ones are neighbours, and the
    places of repeated ones are sorted again to count what they cover.  Both
    take little more than one step for each word, however long the text.
    """
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    hashes = F.when(F.size("words") >= 3, F.slice(hashes, F.lit(1), F.size("words") - 2)).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn("_hashes", hashes)
    by_hash = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Most texts repeat no window and need no sorting.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    rows = rows.withColumn("_windows", F.when(repeats, by_hash)).drop("_hashes")

    def repeated(w: Column, k: Column) -> Column:
        same = [F.coalesce(F.get("_windows", k + step)["h"] == w["h"], F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    rows = rows.withColumn("_places", F.sort_array(F.transform(F.filter("_windows", repeated), lambda w: w["i"]))).drop("_windows")
    covered = F.transform("_places", lambda place, k: F.least(F.lit(3), F.coalesce(F.get("_places", k + 1) - place, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_places")


def clean(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Judge the lines of every text, and the text by what is left.

    Returns one row for each row of ``docs``:

    * ``id_column`` and ``clean_text``, the good lines;
    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
      ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
      one) and ``n_repeat_words`` (words in three-word windows that the text has twice or more);
    * ``n_lines`` with a word, ``n_good_lines``, and ``lost_percent``, the share of their characters that went;
    * ``base_failed``: too few words, or too many of them in repeated windows;
    * ``kept``: neither that nor too much lost.

    Null and empty texts count nothing and are not kept.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), text.alias("text"))
    rows = rows.withColumns({
        "words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
        "n_symbols": _left(F.col("text"), NOT_SYMBOL),
        "lines": F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)),
    }).drop("text")
    rows = _repeated_words(rows)
    rows = rows.withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long")}).drop("words")
    rows = rows.withColumns({"n_lines": F.size("lines").cast("long"), "chars": F.length(F.array_join("lines", "")), "once": F.array_distinct("lines")}).drop("lines")
    rows = rows.withColumns({"n_dup_lines": F.col("n_lines") - F.size("once"), "good": F.filter("once", is_good_line)}).drop("once")
    left = F.length(F.array_join("good", ""))
    rows = rows.withColumns({
        "n_good_lines": F.size("good").cast("long"),
        "clean_text": F.array_join("good", "\n"),
        "lost_percent": F.when(F.col("chars") > 0, (F.col("chars") - left) * 100 / F.col("chars")).otherwise(0.0),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED),
    }).drop("good", "chars")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= MOST_LOST))
