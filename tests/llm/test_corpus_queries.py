"""What each query over a corpus folder returns, against plain Python over small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from test_corpus_operators import components_of, corpus, lower
from tokenizers import Tokenizer

from linkwise.llm import corpus_queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


@pytest.fixture(scope="module")
def rows():
    """The made-up corpus, with invented credentials and three languages."""
    pick = random.Random(1)
    samples = {"en": "the and of that with from this have which there", "de": "der die und nicht mit eine sich auch werden über", "fr": "les des une dans pour que avec sont être leur"}
    found = [(d, t, "en", s) for d, t, _, s in corpus()]
    found += [(1000 + i, " ".join(pick.choices(samples[lang].split(), k=40)) + (" worthless idiots" if i % 4 == 0 else ""), lang, "s0") for i, lang in enumerate([*samples] * 20)]
    return found + [(2001, "password = 'abc123xyz' and AKIA" + "B" * 16, None, "s1"), (2002, "½ ² Ⅷ", "en", None), (2003, "token: 0123456789abcdef01234567", "en", "s2")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(d, 1, int("worthless" in (t or ""))) for d, t, *_ in rows if d >= 1000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    long = next(t for _, t, *_ in rows if t and len(t.split()) > 60)
    spark.createDataFrame([("b", long), ("a", "One, TWO"), ("c", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    urls = ["http://Example.com/en/1", "http://www.example.com/en/1?x", "https://a.net/es/#y", "https://a.net/de/", "no url", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


def collected(query, spark, folder, *columns):
    return sorted(tuple(r[c] for c in columns) for r in query(spark, folder).collect())


def test_ids(spark, folder, rows):
    tokenizer, start, packed, whole = Tokenizer.from_str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")), 0, [], []
    for d, t, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        whole.append((d, len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
        ids.append(2)
        packed.append((d, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert collected(corpus_queries.packed_token_files, spark, folder, "doc_id", "start", "n_tokens", "ids_crc32") == packed
    assert collected(corpus_queries.token_round_trip, spark, folder, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == whole


def test_copies(spark, folder, rows):
    groups = defaultdict(list)
    for d, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(d)
    expected = sorted((d, min(g), len(g), d == min(g), sha(text)) for text, g in groups.items() for d in g)
    assert collected(corpus_queries.exact_copies, spark, folder, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected
    assert collected(corpus_queries.near_copies, spark, folder, "doc_id", "n_shingles", "component_id") == components_of(rows, 3, 0.9)


def test_repeated_passages(spark, folder, rows):
    least, expected = {}, []
    texts = sorted((d, WORD.findall(t or "")) for d, t, *_ in rows)
    for d, w in texts:
        for i in range(len(w) - 12):
            least.setdefault(tuple(w[i : i + 13]), d)
    for d, w in texts:
        gone = {i + k for i in range(len(w) - 12) if least[tuple(w[i : i + 13])] < d for k in range(13)}
        expected.append((d, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert collected(corpus_queries.repeated_passages, spark, folder, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_credentials(spark, folder, rows):
    query = corpus_queries.credential_spans(spark, folder)
    assert query.columns[:6] == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    patterns = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = {r["doc_id"]: r for r in query.collect()}
    assert len(found) == len(rows)
    for d, t, *_ in rows:
        spans = [(m.start(), k, name, m.end()) for k, (name, (pattern, group, least)) in enumerate(patterns.items()) for m in re.finditer(pattern, t or "") if len(m[group]) >= least]
        base = ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(spans))
        assert (found[d]["n_assign"], found[d]["n_access"], found[d]["n_hex"]) == tuple(sum(s[2] == name for s in spans) for name in patterns)
        assert found[d]["base_sha256"] == sha(base)
        assert {*base.split(",")} <= {*found[d]["spans"].split(","), ""}


def test_languages_and_toxicity(spark, folder, rows):
    languages = {r["doc_id"]: r for r in corpus_queries.document_languages(spark, folder).collect()}
    assert {d: r["held_out"] for d, r in languages.items()} == {d: fold(d, 3) == 1 for d, *_ in rows}
    assert all(0 <= r["score"] <= 1 for r in languages.values())
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, t or ""))) for d, t, *_ in rows for r in [languages[d]])
    held_out = [(languages[d]["lang_pred"], lang) for d, _, lang, _ in rows if 1000 <= d < 2000 and fold(d, 3) == 1]
    assert sum(a == b for a, b in held_out) >= 0.9 * len(held_out)

    scores = {r["doc_id"]: r for r in corpus_queries.toxicity_scores(spark, folder).collect()}
    assert {d: r["held_out"] for d, r in scores.items()} == {d: fold(d, 5) == 0 for d, *_ in rows}
    assert all(r["predicted"] == int(r["score"] >= 0.5) for r in scores.values())
    held_out = [(scores[d]["predicted"], int("worthless" in t)) for d, t, *_ in rows if 1000 <= d < 2000 and fold(d, 5) == 0]
    assert sum(a == b for a, b in held_out) >= 0.9 * len(held_out)


def test_pages(spark, folder):
    expected = [(0, "example.com", "/en/1", "example.com/en/", "block"), (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (2, "a.net", "/es/", "net/es/", "block"), (3, "a.net", "/de/", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow")]
    assert collected(corpus_queries.page_verdicts, spark, folder, "page_id", "host", "path", "rule", "verdict") == expected


def test_benchmark_passages(spark, folder, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = word.findall(lower(r["text"]))
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows[tuple(w[k : k + 10])].add(r["item_id"])
    expected = []
    for d, t, *_ in sorted(rows, key=lambda r: r[0]):
        w = word.findall(lower(t))
        met = [(k, x) for x in windows for k in range(len(w) - len(x) + 1) if tuple(w[k : k + len(x)]) == x]
        hit, items = {k + i for k, x in met for i in range(len(x))}, {i for _, x in met for i in windows[x]}
        expected.append((d, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert any(r[5] for r in expected)
    assert collected(corpus_queries.benchmark_contamination, spark, folder, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
