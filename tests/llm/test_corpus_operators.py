"""Each corpus operator against a plain computation of its result, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import string
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkwise.llm import bpe, cells, credentials, decontamination, exact_dedup, language, packed_ids, shingle_join, substring_dedup, toxicity, url_filter
from linkwise.operators import components

WHITE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, ids string, source string"


def lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def corpus():
    """Made-up documents: random words, exact and near copies, shared passages, runs of one word, nulls and empty texts."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 5))) for _ in range(300)]
    passage = " ".join(pick.choices(vocabulary, k=40))
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 120))) for _ in range(60)]
    for i in range(0, 40, 4):
        words = texts[i].split()
        words[pick.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[i].replace(" ", "\n\t"), f"{texts[i]} {passage}", f"{passage.upper()}. {texts[i + 1]}"]
    texts += [None, "", " \n", None, "buy " * 50, "buy " * 70, "one two", "One two", "x", "日本語 テキスト 😀 end"]
    pick.shuffle(texts)
    return [(i * 3, t, "clash", f"s{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def components_of(rows, n, least):
    sets = {}
    for d, text, *_ in rows:
        w = WHITE.findall(lower(text))
        sets[d] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    component = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return sorted((d, len(sets[d]), component[d]) for d in sets)


@pytest.mark.parametrize(("n", "least"), [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_near_copies_match_all_pairs(docs, empty, rows, n, least):
    found = shingle_join.linked_components(docs, shingle_words=n, similarity=least).collect()
    assert sorted(map(tuple, found)) == components_of(rows, n, least)
    assert shingle_join.linked_components(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(3, 1), (1, 3), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.connected(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {1: 1, 3: 1}


def test_repeated_passages_match_all_windows(docs, empty, rows):
    n, least, expected = substring_dedup.WINDOW_WORDS, {}, {}
    texts = {d: WHITE.findall(t or "") for d, t, *_ in rows}
    for d, w in texts.items():
        for i in range(len(w) - n + 1):
            least[tuple(w[i : i + n])] = min(d, least.get(tuple(w[i : i + n]), d))
    for d, w in texts.items():
        gone = {i + k for i in range(len(w) - n + 1) if least[tuple(w[i : i + n])] < d for k in range(n)}
        expected[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 500
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_exact_copies(docs, empty, rows):
    groups = {}
    for d, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(d)
    expected = sorted((d, min(g), len(g), hashlib.sha256(text.encode()).digest()) for text, g in groups.items() for d in g)
    found = exact_dedup.keepers(docs, exact_dedup.lower_half(docs)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"])) for r in found) == expected
    assert exact_dedup.keepers(empty, exact_dedup.lower_half(empty)).count() == 0


def test_perfect_hash_fills_its_slots_and_knows_strangers():
    digests = np.random.Generator(np.random.PCG64(1)).integers(0, 256, (5000, 32), dtype=np.uint8)
    held = exact_dedup.PerfectHash.build(digests[:4000], np.arange(4000))
    assert len(held.digests) == 4000
    found, keep = held.find(digests)
    assert found.tolist() == [True] * 4000 + [False] * 1000
    assert keep[:4000].tolist() == list(range(4000))


@pytest.mark.parametrize("block_chars", [1 << 24, 300])
def test_benchmark_passages_match_all_windows(spark, docs, empty, rows, block_chars):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = [t for _, t, *_ in rows if t and len(t.split()) > 40]
    items = [(1, long[0][20:200]), (2, "ONE, two"), (3, None), (4, "--"), (5, long[3]), (6, long[3]), (None, "x")]
    windows = {}
    for i, t in items:
        w = word.findall(lower(t))
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add("" if i is None else str(i))
    expected = {}
    for d, t, *_ in rows:
        w, hit, found = word.findall(lower(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        expected[d] = (len(w), hit, sorted(found))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark, block_chars=block_chars).collect()
    assert {r["doc_id"]: (r["n_words"], {i for s in r["spans"] for i in range(s["start"], s["end"])}, sorted(r["items"])) for r in found} == expected
    assert any(x[1] for x in expected.values())
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


@pytest.mark.parametrize("leaf_chars", [32_768, 20])
def test_ids_are_those_of_the_tokenizer(docs, empty, rows, tokenizer_json, leaf_chars):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    found = bpe.decode(bpe.encode(docs, tokenizer_json, name="tokens", leaf_chars=leaf_chars), tokenizer_json, "tokens").collect()
    assert len(found) == len(rows)
    for r in found:
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["tokens"] == ids
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, tokenizer_json, name="tokens").count() == 0


def test_ids_decode_to_joined_tokens_as_by_the_library(tokenizer_json):
    tokenizer, lists = bpe.load(tokenizer_json), [[320, 5, 49407], None, [], [512]]
    assert bpe._spellings(tokenizer_json) is not None  # this tokenizer has no decoder, so its tokens are looked up
    for some in (lists, [*lists, [10**6, 7]], [[]], []):  # an id that no token has is left out
        found = bpe._decoded(tokenizer_json, pa.array([None, *some], pa.list_(pa.int32())).slice(1))
        assert found.to_pylist() == [tokenizer.decode(ids or [], skip_special_tokens=False) for ids in some]


def test_joined_halves_of_unsplit_text(tokenizer_json):
    tokenizer, pick = Tokenizer.from_str(tokenizer_json), random.Random(2)
    pieces = ["the", "tion", "er", "!", "'s", "'", "é", "é", "日本", "<|endoftext|>", "7", "😀", "ing", " ", "가"]
    for _ in range(150):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 80)))
        parts = bpe.halves(text, 12)
        assert "".join(parts) == text
        ids = bpe.join_all(tokenizer, parts, [bpe._tokens(tokenizer, p) for p in parts])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_ids_come_back(spark, docs, empty, rows, tokenizer_json, tmp_path):
    pick = np.random.Generator(np.random.PCG64(3))
    ids = np.concatenate([pick.integers(0, 1 << int(b), 700, dtype=np.uint64) for b in (1, 3, 16, 31, 62, 2, 63)])
    segment = packed_ids.Segment(packed_ids.pack(np.array([4, 9]), np.array([1, len(ids) - 1]), ids))
    assert (segment.ids() == ids).all()
    assert (segment.ids(2, 3) == ids[2 * packed_ids.BLOCK_IDS : 3 * packed_ids.BLOCK_IDS]).all()

    packed_ids.write(docs, f"{tmp_path}/ids", tokenizer_json, end_id=2)
    tokenizer, start = Tokenizer.from_str(tokenizer_json), 0
    found = {r["doc_id"]: r for r in packed_ids.read(spark, f"{tmp_path}/ids").collect()}
    for d, t, *_ in sorted(rows):
        expected = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[d]["ids"], "<u4").tolist() == expected
        assert found[d]["start"] == start
        start += len(expected)
    packed_ids.write(empty, f"{tmp_path}/none", tokenizer_json, end_id=2)
    assert packed_ids.read(spark, f"{tmp_path}/none").count() == 0


def test_credentials(spark, empty):
    # Invented values, made up for this test.
    texts = [
        "é😀 password = 'abc123xyz' and AKIA" + "B" * 16,
        "Secret:token: abcdefg",
        "token=short then API_KEY: 0123456789abcdef01234567",
        None,
        "",
    ] + ["password=example1"] * 5
    frame = spark.createDataFrame([(i, t, "clash", f"s{i}") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in credentials.scan(frame).collect()}
    assert found[0] == [("assign", 3, 24), ("live", 15, 24), ("access", 30, 50), ("live", 30, 50)]
    assert found[1] == []
    assert [s[0] for s in found[2]] == ["assign", "hex", "live"]
    assert found[3] == found[4] == []
    assert all(found[i] == [("assign", 0, 17)] for i in range(5, 10))
    assert credentials.scan(empty).count() == 0


def test_a_credential_that_one_owner_repeats_stays_live(spark):
    # Invented values, made up for this test.
    rows = [(i, "password=ownvalue1", "one") for i in range(6)] + [(i, "password=sample99", f"s{i % 2}") for i in range(6, 9)]
    found = credentials.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found} == {i: ["assign", "live"] if i < 6 else ["assign"] for i in range(9)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("a.com", "/x/", "allow"), ("b.a.com", "/x/y", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.com/x/1?q": "block", "http://c.b.a.com/x/yes": "allow", "http://a.com": "none", "http://ba.com/x/": "allow", "nonsense": "none", None: "none", "http://a.org/x/": "none", "ftp://a.com/y#/x/": "allow"}
    pages = spark.createDataFrame([(1, u, "clash") for u in urls] * 2, "page_id long, url string, host string")
    found = url_filter.judge(pages, rules, default="none").collect()
    assert sorted(r["verdict"] for r in found) == sorted([*urls.values()] * 2)
    assert {(r["host"], r["verdict"]) for r in found if r["host"] == "c.b.a.com"} == {("c.b.a.com", "allow")}
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert url_filter.judge(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(found)


def test_languages(spark):
    samples = {"en": "the and of that with from this have which there", "de": "der die und nicht mit eine sich auch werden über", "fr": "les des une dans pour que avec sont être leur"}
    pick = random.Random(4)

    def text(lang, n):
        return " ".join(pick.choices(samples[lang].split(), k=n))

    train = spark.createDataFrame([(i, text(lang, 60), lang) for i, lang in enumerate([*samples, None] * 10) if lang] + [(99, None, "en")], "doc_id long, text string, lang string")
    tests = [(i, text(lang, 30), lang) for i, lang in enumerate([*samples] * 10)] + [(50, None, "und"), (51, "123 !?", "und"), (52, "", "und")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(tests, "doc_id long, text string, lang string"), language.dictionaries(train)).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in tests)
    assert language.identify(train, language.dictionaries(train.limit(0))).select("lang_pred").distinct().collect()[0][0] == "und"


def test_languages_are_learned_from_whole_texts(spark):
    """These made-up training texts tell their languages apart only after a long opening that all share."""
    opening, late = "lorem ipsum dolor sit amet " * 100, {"de": "nicht werden über", "en": "which there have", "fr": "dans être leur"}
    train = spark.createDataFrame([(i, opening + text * 5, lang) for i, (lang, text) in enumerate(late.items())], "doc_id long, text string, lang string")
    tests = spark.createDataFrame([*late.items()], "doc_id string, text string")
    found = language.identify(tests, language.dictionaries(train)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {lang: lang for lang in late}


def test_identity_terms_do_not_make_a_text_toxic(spark):
    """In these made-up labels one group is named in most toxic texts; a neutral mention must stay clean."""
    pick, plain = random.Random(6), ["tree", "river", "walk", "house", "music", "bread"]
    rows = []
    for i in range(400):
        words = pick.choices(plain, k=8)
        toxic = i % 4 == 0
        if toxic and i % 8:
            words.append("worthless")
        if toxic or i % 20 == 1:
            words.append("women")
        rows.append((" ".join(words), int(toxic)))
    labelled = spark.createDataFrame([*rows, (None, 0), ("bread", None)], "text string, toxic int")
    fair, naive = toxicity.fit(labelled), toxicity.fit(labelled, swap_penalty=0.0)
    frame = spark.createDataFrame([("women walk house",), ("men walk house",), ("worthless tree",), (None,), ("",)], "text string")

    def scores(model):
        return {r["text"]: r["toxicity"] for r in toxicity.score(frame, model).collect()}

    a, b = scores(fair), scores(naive)
    assert abs(a["women walk house"] - a["men walk house"]) < 0.3 * abs(b["women walk house"] - b["men walk house"])
    assert a["worthless tree"] > 0.5
    assert a[None] == a[""]
    assert toxicity.score(frame, toxicity.fit(labelled.limit(0))).where("toxicity < 0.5").count() == 5


def test_hashes_of_one_cell_are_not_taken_for_a_shared_one(spark):
    """Made-up hashes, two to a cell: only the cell of the one that stands in two rows is set."""
    width = 1 << 64 - cells.CELL_BITS
    hashes = [c * width + at for c in range(0, 1 << cells.CELL_BITS - 1, 1 << 16) for at in (5, width - 7)]
    rows = spark.createDataFrame([(h,) for h in [*hashes, hashes[3]]], "hash long").repartition(3)
    table = cells.met_twice(rows, lambda batches: (b.column(0).to_numpy().view(np.uint64) for b in batches))
    assert [h for h in hashes if cells.holds(table, np.array([h], np.uint64))[0]] == hashes[2:4]
