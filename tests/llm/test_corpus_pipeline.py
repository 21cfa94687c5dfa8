"""Stages of the corpus pipeline on small made-up documents whose ids repeat."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, n=40):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(d, t, "en", "s") for d, t in rows], SCHEMA).repartition(3)
    return sorted((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, str(folder)).collect())


@pytest.fixture
def benchmark(spark, tmp_path):
    def write(*texts):
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return tmp_path

    return write


def test_one_row_stays_of_each_text(spark):
    a, b, c, d = map(prose, range(4))
    # Rows 1 and 9 are loaded twice, id 5 has two texts, and one copy has no id.
    rows = [(1, a), (1, a), (5, a), (5, b), (7, b.replace(" ", "  ")), (9, c), (9, c), (None, c), (8, d)]
    assert kept(corpus_pipeline.drop_exact_copies, spark, rows) == [(1, a), (5, b), (8, d), (9, c)]


def test_one_row_stays_of_each_group_of_near_copies(spark):
    a, b, c = (prose(seed, 100) for seed in range(3))
    rows = [(1, a), (1, a), (5, f"{a} more"), (5, b), (6, c), (7, f"{c} more")]
    assert kept(corpus_pipeline.drop_near_copies, spark, rows) == [(1, a), (5, b), (6, c)]


def test_a_benchmark_passage_removes_only_its_own_row(spark, benchmark):
    a, b, item = prose(1), prose(2), prose(3, 12)
    rows = [(1, f"{a} {item}"), (1, b), (2, a)]
    assert kept(corpus_pipeline.drop_benchmark_passages, spark, rows, benchmark(item)) == [(1, b), (2, a)]


def test_a_short_benchmark_item_removes_only_texts_that_are_that_item(spark, benchmark):
    a = prose(1)
    word, *_, last = a.split()
    rows = [(1, a), (2, f"{word}!"), (3, f"{word} {last}"), (4, f"{word} " * 12)]
    assert kept(corpus_pipeline.drop_benchmark_passages, spark, rows, benchmark(word, last)) == [(1, a), (3, f"{word} {last}"), (4, f"{word} " * 12)]


def test_all_stages(spark, tmp_path):
    """Of these made-up documents, toxic ones, copies, near copies and one with a benchmark passage go."""
    rows = [(i, prose(i, 60), 0) for i in range(40)] + [(100 + i, f"{prose(i + 500, 20)} worthless idiots", 1) for i in range(20)]
    item = prose(999, 12)
    rows += [(200, rows[3][1].replace(" ", "\n"), 0), (201, f"{rows[4][1]} more", 0), (202, f"{prose(7000, 60)} {item}", 0), (203, None, 0), (204, "", 0)]
    spark.createDataFrame([(d, t, "en", "s") for d, t, _ in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, toxic) for d, _, toxic in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(40), 203]
    assert found[203] == []
    tokenizer = Tokenizer.from_str(corpus_pipeline.read_tokenizer())
    assert all(found[d] == tokenizer.encode(rows[d][1], add_special_tokens=False).ids for d in range(40))
