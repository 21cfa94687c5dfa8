"""Preparing a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept, and all but the last
return them with the same columns and ``ROW``, a number of each row's own.
Rows are kept or left out by that number, because a ``doc_id`` may stand in
several rows, with one text or with different ones.  ``run`` writes every
stage's result as a table in the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.llm import bpe, decontamination, exact_dedup, shingle_join, toxicity
from linkwise.llm.corpus_queries import read_tokenizer
from linkwise.session import cut_lineage, hold_few_texts

#: A document of this toxicity or more is left out.
TOXIC = 0.5
#: Column that the stages add; a table that has it comes from one of them.
ROW = "_corpus_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with row keys.  New keys are written, as they could differ when computed again."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    # Written first, a short list is known to be short, and the texts need no shuffle.
    left_out = cut_lineage(rows.select(ROW), "left-out")
    return docs.join(left_out, ROW, "left_anti").select(docs.columns)


def _one_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Keep exactly one row of each group, one with the least ``doc_id``."""
    members = groups.select(ROW, group).join(docs.select(ROW, "doc_id"), ROW)
    first = members.groupBy(group).agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)).alias("first"))
    return _without(docs, groups.select(ROW).join(first.select(f"first.{ROW}"), ROW, "left_anti"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that a classifier, trained on the labelled ones among them, rejects."""
    hold_few_texts(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.training_sample(docs, labels))
    return toxicity.score(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC).select(docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of the rows with equal text, keep one with the least id."""
    hold_few_texts(spark)
    docs = _keyed(docs)
    return _one_of_each(docs, exact_dedup.keepers(docs, exact_dedup.lower_half(docs), id_column=ROW), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more over five-word shingles."""
    hold_few_texts(spark)
    docs = _keyed(docs)
    return _one_of_each(docs, shingle_join.linked_components(docs, id_column=ROW), "component_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that hold a ten-word passage of the benchmark, or are a shorter item and nothing else."""
    hold_few_texts(spark)
    docs = _keyed(docs)
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=ROW, short_inside=False)
    return _without(docs, found.where(F.size("spans") > 0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document that is left, with its language and source."""
    hold_few_texts(spark)
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), read_tokenizer()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents: ``doc_id``, ``lang``, ``source`` and ``ids`` of each document that is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
