"""Finding credentials in texts and telling live ones from copied examples.

Patterns find candidate spans.  What a pattern cannot tell, the corpus can: a
value that stands in the texts of many owners is an example that everyone
copied from the same documentation, while a value that one owner alone uses
looks live.  So the distinct owners of candidate values are counted over the
whole corpus, and each owner-specific value adds a ``live`` span.  How often an
owner repeats a value says nothing: a credential in use stands in many files.

Everything here runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.session import cut_lineage

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "live")
ASSIGNED_CHARS = 6
#: A value of more owners is a copied example.
LIVE_OWNERS = 1


def _matches(text: Column, pattern: str, kind: str, group: int) -> Column:
    """Spans of all leftmost matches: kind, start and end in characters, and the value in ``group``.

    The text between the matches and the matches themselves, in turn, add up
    to the positions.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.from_json(F.lit("[]"), "array<struct<kind:string,start:int,end:int,value:string>>")

    def add(found: Column, piece: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + F.length(piece["gap"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(piece["whole"])).alias("end"), piece["value"].alias("value"))
        return F.concat(found, F.array(span))

    return F.when(text.rlike(pattern), F.aggregate(pieces, empty, add)).otherwise(empty)


def find_candidates(docs: DataFrame, text_column: str = "text", name: str = "candidates") -> DataFrame:
    """Add the candidate spans of each text, by start and then kind; null and empty texts have none.

    An assignment needs a value of six characters or more, an access key
    twenty in all, a hexadecimal run 24.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNMENT, KINDS[0], 1), lambda s: F.length(s["value"]) >= ASSIGNED_CHARS)
    spans = F.concat(assigned, _matches(text, ACCESS_KEY, KINDS[1], 0), _matches(text, HEX, KINDS[2], 0))
    return docs.withColumn(name, _in_order(spans))


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)


def _in_order(spans: Column) -> Column:
    def key(s: Column) -> Column:
        return F.struct(s["start"], _rank(s["kind"]))

    return F.array_sort(spans, lambda a, b: F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0))


def live_values(uses: DataFrame, most_owners: int = LIVE_OWNERS) -> DataFrame:
    """Hashes of the values that few owners use.

    ``uses`` has ``value_hash`` and ``owner``.  Repeats are dropped before
    values meet, so no task gathers every use of a common value.
    """
    owners = uses.select("value_hash", "owner").distinct().groupBy("value_hash").agg(F.count("owner").alias("owners"))
    return owners.where(F.col("owners") <= most_owners).select("value_hash")


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner: str = "source") -> DataFrame:
    """Credentials of every text: ``id_column`` and ``spans``, an array of kind, start and end in order.

    The spans of patterns are always there.  A span of kind ``live`` is added
    for each value that at most ``LIVE_OWNERS`` owner uses, in however many
    texts; null owners are not counted.  Every row is returned, repeated ones
    too.  Values leave the scan only as hashes.
    """
    columns = {"id": id_column, "owner": owner, "text": text_column}
    found = find_candidates(docs.select(*(F.col(c).alias(name) for name, c in columns.items())))
    hashed = F.transform("candidates", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.sha2(s["value"].cast("binary"), 256).alias("value_hash"), F.length(s["value"]).alias("chars")))
    rows = cut_lineage(found.select("id", "owner", hashed.alias("candidates"), F.monotonically_increasing_id().alias("row")), "credentials")
    uses = rows.select("row", "owner", F.explode("candidates").alias("c")).select("row", "owner", "c.*")
    live = cut_lineage(live_values(uses), "live-values")
    # A value may be followed by nothing but its end: it is the last part of its span.
    value = F.struct(F.lit("live").alias("kind"), (F.col("end") - F.col("chars")).alias("start"), "end")
    added = uses.join(live, "value_hash").groupBy("row").agg(F.array_distinct(F.collect_list(value)).alias("live"))
    spans = F.transform("candidates", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = rows.join(added, "row", "left")
    return joined.select(F.col("id").alias(id_column), _in_order(F.when(F.col("live").isNull(), spans).otherwise(F.concat(spans, "live"))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
