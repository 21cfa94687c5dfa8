"""Line cleaning, importance resampling and spelling variants against plain computations, on small made-up texts with odd rows."""

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkwise.llm import importance, line_cleaning, spelling, words

SCHEMA = "doc_id long, text string, words string, source string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def rows():
    """Random prose of a small vocabulary with typing errors, menus, notices, repeated lines, nulls, empty texts and one long text."""
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdeéÀ", k=pick.randint(1, 8))) for _ in range(150)]
    texts = []
    for i in range(80):
        lines = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 40))) + pick.choice([".", ".", "", "!!", '."']) for _ in range(pick.randint(1, 6))]
        lines += pick.choice([[], ["Home | News | Sport | Contact"], [lines[0]], ["All rights reserved."], ["\t ", ""], ["$$ ## ** && %%"]])
        texts.append("\n".join(lines))
    texts += [None, "", " \n\r\n", "buy now " * 60, "one", "One two\x0btwo\x0ctwo", "日本語 テキスト 😀 end.", texts[0], " ".join(pick.choices(vocabulary, k=30_000)), "x" * 5000]
    texts.append(" ".join("stepabcde"[: 5 + i] for i in range(5) for _ in range(2 << i)))
    return [(i * 3, t, "clash", "s") for i, t in enumerate(texts)] + [(9, texts[3], "clash", "s")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_line_measures(docs, rows):
    def measures(text):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    found = line_cleaning.clean(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((r["doc_id"], *(r[c] for c in columns)) for r in found) == sorted((r[0], *measures(r[1])) for r in rows)
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert line_cleaning.clean(docs.limit(0)).count() == 0


def test_bad_lines_go_and_texts_that_lose_too_much(spark):
    bad = ["Home | News | Sport | About us.", "All rights reserved.", "This site uses cookies.", "no closing mark here", "BUY!! NOW!! BEST!! DEAL!! HERE!!", "Shop > Tools > Saws > Hand saws."]
    good = [" ".join(f"word{x}{i}" for i in range(20)) + "." for x in "abcdef"]
    long_mention = "Whoever wants to read more about the bridge can ask in the library, which keeps all the letters that the builders wrote to the council in those years, and many plans."
    frame = spark.createDataFrame([(1, "\n".join([*good, *bad, good[0], long_mention])), (2, "\n".join([good[0], *bad * 4, "x y " * 40]))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_cleaning.clean(frame).collect()}
    assert found[1]["clean_text"] == "\n".join([*good, long_mention])
    assert found[1]["kept"]
    assert (found[1]["n_lines"], found[1]["n_good_lines"]) == (14, 7)
    assert found[2]["lost_percent"] > 50
    assert not found[2]["kept"]


def test_checksums_of_many_runs():
    pick = np.random.Generator(np.random.PCG64(1))
    data = pick.integers(0, 256, 5000, dtype=np.uint8)
    starts, sizes = pick.integers(0, 4000, 300), pick.choice([0, 1, 5, 63, 64, 65, 900], 300)
    before = pick.integers(0, 1 << 32, 300, dtype=np.uint32)
    expected = [zlib.crc32(data[a : a + n].tobytes(), int(b)) for a, n, b in zip(starts, sizes, before, strict=True)]
    assert words.crc32(data, starts, starts + sizes, before).tolist() == expected


def test_bit_planes_add_up():
    pick = np.random.Generator(np.random.PCG64(2))
    counts = np.zeros((5, importance.PLANE_BITS), np.int64)
    counts[:4, : importance.BUCKETS] = pick.integers(0, 70_000, (4, importance.BUCKETS)) * (pick.random((4, importance.BUCKETS)) < 0.1)
    gains = pick.integers(-9000, 9000, importance.BUCKETS)
    assert importance.gain_sums(counts, importance.signed_planes(gains)).tolist() == (counts[:, : importance.BUCKETS] @ gains).tolist()
    assert importance.gain_sums(counts, importance.signed_planes(gains * 0)).tolist() == [0] * 5


def test_drawn_documents(spark, docs, rows):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(found), [zlib.crc32(x.encode()) % 10_000 for x in found + [f"{a} {b}" for a, b in zip(found, found[1:], strict=False)]]

    target = [(1, rows[0][1]), (2, "One two."), (3, None)]
    here, there = (Counter(b for r in table for b in features(r[1])[1]) for table in (rows, target))
    s, t = sum(here.values()), sum(there.values())
    gain = [math.floor(1000 * math.log((there[b] + 1) * (s + 10_000) / ((here[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    expected = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    enough = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(enough[: len(enough) * 25 // 100], 1):
        r[4] = rank
    found = importance.resample(docs, spark.createDataFrame(target, "item_id long, text string"), percent=25)
    assert sorted(map(tuple, found.fillna(0).collect())) == sorted((*r[:4], r[4] or 0) for r in expected)
    assert importance.resample(docs.limit(0), docs, percent=25).count() == 0
    assert importance.resample(docs, docs.limit(0), percent=100).where("rank is not null").count() == len(enough)


def near(a, b):
    """Whether one inserted, deleted or replaced letter leads from a to b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spelling_variants(docs, rows):
    uses = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (r[1] or "").translate(LOWER)) if len(w) >= 4)
    uses = {w: n for w, n in uses.items() if n >= 2}
    form, expected = {}, {}
    for w, n in uses.items():
        others = sorted((-uses[x], x) for x in uses if near(w, x))
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        expected[w] = (form[w], n, len(others), uses.get(form[w]))
    found = {r["word"]: r for r in spelling.group_variants(docs, least_letters=4, least_uses=2).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == expected
    for w, r in found.items():
        while form[w]:
            w = form[w]
        assert r["root"] == w
    assert any(f and form[f] for f in form.values())
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_near_words_share_a_signature():
    pick = random.Random(3)
    for _ in range(300):
        word = "".join(pick.choices("abcé", k=pick.randint(5, 12)))
        i = pick.randrange(len(word) + 1)
        other = pick.choice([word[:i] + pick.choice("abx") + word[i:], word[:i] + pick.choice("abx") + word[i + 1 :]])
        signed = spelling.signatures(pa.array([word, other]))
        assert set(signed[0]) & set(signed[1]), (word, other)
