"""The operators over whole tables of a corpus folder: each ``job(spark, data_dir)`` returns one row per document or page."""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.llm import bpe, credentials, decontamination, exact_dedup, importance, language, line_cleaning, packed_ids, shingle_join, substring_dedup, toxicity, url_filter
from linkwise.session import hold_few_texts, work_dir

#: Definition of the tokenizer in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
#: Ends each document in a file of ids.
END_ID = 2
#: Sites to keep and to leave out: host, start of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold(of: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def read_tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of the benchmark, and in passages of which items."""
    found = decontamination.find_benchmark_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words()
    items = F.sha2(F.array_join(F.array_sort(F.array_distinct("items")), ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(F.array_distinct("items")).cast("long").alias("n_items"), items.alias("items_sha256"), (hit > 0).alias("contaminated"), "spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labelled documents is held out from training."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.fit(toxicity.training_sample(docs, labels.where(_fold(5) != 0)))
    scored = toxicity.score(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of the documents is held out from the dictionaries."""
    docs = _read(spark, data_dir, "documents")
    found = language.identify(docs, language.dictionaries(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "decided")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's ids, and digest of the text that they decode to."""
    decoded = bpe.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), read_tokenizer(), decoded="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents packed, read them back, and return where each document's ids are, with a checksum."""
    path = work_dir(spark, "packed-ids")
    packed_ids.write(_read(spark, data_dir, "documents"), path, read_tokenizer(), END_ID)
    return packed_ids.read(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with those that look live."""
    found = credentials.scan(_read(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = {kind: F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS}
    live = counts.pop("live")
    base = F.sha2(credentials.listed(of(*credentials.KINDS[:3])).cast("binary"), 256)
    return found.select("doc_id", *counts.values(), base.alias("base_sha256"), credentials.listed(F.col("spans")).alias("spans"), live)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be kept, by the list of sites."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_read(spark, data_dir, "pages"), rules)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text; the lower half of the ids is the history that the rest is looked up in."""
    docs = _read(spark, data_dir, "documents")
    found = exact_dedup.keepers(docs, exact_dedup.lower_half(docs))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    hold_few_texts(spark)
    return shingle_join.linked_components(_read(spark, data_dir, "documents"), shingle_words=3, similarity=Fraction(9, 10))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of thirteen words or more that earlier documents hold."""
    found = substring_dedup.remove_repeats(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    return importance.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), percent=25)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's words and lines, and whether enough of it is left once bad lines are gone."""
    found = line_cleaning.clean(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_good_lines", "lost_percent")
