"""Fill-in-the-middle texts, spelling variants and secret scans against plain Python.

All texts, keys and passwords below are made up for these tests.
"""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from geomarts.llm import credentials, infill, spelling
from geomarts.llm.scratch import Scratch
from geomarts.llm.wavelet import WaveletMatrix

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " ", "\t\n ", "one", " one", "one ", "a  b\nc \n", "x <M> y", "é ü 漢字 😀 end\r\n", "no spaces" * 3, "<P", "a" * 70,
]


def documents(spark, rows):
    """Rows of (doc_id, text) with columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", "'f' as form", "1 as n", "'w' as word", "'b' as base", "'s' as spans")


def test_rank_equals_counting():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, size)
        matrix, places = WaveletMatrix(symbols, 3), np.arange(size + 1)
        for symbol in range(8):
            assert matrix.rank(symbol, places).tolist() == [int((symbols[:i] == symbol).sum()) for i in places]


def expected_infill(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return text, "plain", len(tokens), None, None
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(tokens), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(tokens), len(prefix), len(middle)


def test_infill_equals_plain_cutting_and_is_restored(spark, monkeypatch):
    rng = random.Random(3)
    texts = ODD_TEXTS * 12 + ["".join(rng.choices("ab é\n\t😀", k=rng.randint(1, 400))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id at all"), (5, "a repeated id"), (5, "a repeated id")]
    monkeypatch.setattr(infill, "TOGETHER", 1000)
    cut = infill.fill_in_middle(documents(spark, rows))
    found = cut.select("*", infill.restored(cut.output, cut.form).alias("restored")).collect()
    key = lambda row: tuple(str(value) for value in row)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *expected_infill(i, t)) for i, t in rows), key=key)
    assert sorted((str(r.doc_id), r.restored) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(documents(spark, [])).collect() == []


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts):
    counts = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c in string.ascii_uppercase else c for c in run)
            counts[word] = counts.get(word, 0) + 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None))
    return rows


@pytest.mark.parametrize("slice_size", [2048, 3])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, slice_size):
    """Small slices too, so that blocks of words are parted and compared slice by slice."""
    monkeypatch.setattr(spelling, "SLICE", slice_size)
    rng = random.Random(5)
    bases = ["".join(rng.choices("abeé", k=rng.randint(5, 7))) for _ in range(60)] + ["ÀÉÎõü", "z" * 2100, "quick", "quack"]
    words = []
    for word in bases:
        for _ in range(6):
            at, letter = rng.randrange(len(word)), rng.choice("abeÉé")
            changed = rng.choice([word, word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            words += [rng.choice([changed, changed.title()])] * rng.choice([1, 3, 4, 9, 20, 60])
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 34", "thing,thing;thing_thing"]
    found = spelling.spelling_variants(documents(spark, list(enumerate(texts))), Scratch(spark))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_variants(texts)
    assert max(len(row[0]) for row in rows) > 2000


def test_spelling_variants_without_words(spark):
    for rows in ([], [(1, None), (2, "")], [(1, "only rare words here")]):
        assert spelling.spelling_variants(documents(spark, rows), Scratch(spark)).collect() == []


PATTERN_CASES = {
    'password = "hunter2hunter2" end': "assign:0:26",
    "Api_Key:abcdefgh12 and APIKEY = 'zyxwvuts'": "assign:0:18,assign:23:41",
    "token=short": "",
    # The short value ends the first match, so that no second one starts within it.
    "token=token: abcdefghij": "",
    "secret=token=abcdefgh": "assign:0:21",
    "ſecret=abcdefgh12345678": "",
    "AKIAABCDEFGH1234 AKIA1234": "access:0:16",
    "é" + "0123456789abcdef" * 2 + "g " + "ab" * 15: "hex:1:33",
    "token = '" + "0123456789abcdef" * 3 + "'": "assign:0:57,hex:9:57",
}


def random_key(rng, letters, size):
    return "".join(rng.choices(letters, k=size))


@pytest.fixture(scope="module")
def prose(spark):
    rng = random.Random(11)
    syllables = ["ing", "the", "ver", "tion", "er", "an", "con", "heit", "user", "name", "get", "list", "value", "index", "Order", "Id"]
    name = lambda parts: rng.choice(["", "_", "-", "/"]).join(rng.choices(syllables, k=parts))
    return [" ".join(name(rng.randint(1, 8)) for _ in range(80)) + f" in {rng.randint(1, 2024)}" for _ in range(300)]


def test_pattern_spans(spark, prose):
    texts = [*PATTERN_CASES, None, ""]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])]
    samples = credentials.labelled_samples(documents(spark, list(enumerate(prose))))
    found = credentials.find_secrets(documents(spark, rows), Scratch(spark), samples)
    listed = found.select("doc_id", credentials.span_list(found.base).alias("base")).collect()
    expected = [(i, PATTERN_CASES.get(text, "")) for i, text in rows]
    assert sorted(map(str, map(tuple, listed))) == sorted(map(str, expected))
    empty = documents(spark, [])
    assert credentials.find_secrets(empty, Scratch(spark)).collect() == []


def test_models_tell_random_keys_from_names_held_out(spark, prose):
    rng = random.Random(13)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
    keys = [random_key(rng, rng.choice(alphabets), rng.randint(20, 60)) for _ in range(300)]
    ratios = credentials.train(credentials.labelled_samples(documents(spark, list(enumerate(prose[:200])))))
    threshold = np.log(credentials.ODDS)
    names = [run for text in prose[200:] for run in credentials.JUDGED.findall(text)]
    assert len(names) > 1000
    assert sum(credentials.score(ratios, key) > threshold for key in keys) >= 0.99 * len(keys)
    assert sum(credentials.score(ratios, name) > threshold for name in names) <= 0.001 * len(names)


def test_models_add_spans_and_keep_those_of_patterns(spark, prose):
    key = "q7Zk29XwPv4LmT8rBd61YcNs"
    rows = [*enumerate(prose), (1000, f"{key} token=abcdefgh12 then {key}."), (1001, f"token={key}")]
    found = credentials.find_secrets(documents(spark, rows), Scratch(spark))
    listed = {r.doc_id: r.spans for r in found.select("doc_id", credentials.span_list(found.spans).alias("spans")).collect()}
    assert listed.pop(1000) == "random:0:24,assign:25:41,random:47:71" and listed.pop(1001) == "assign:0:30"
    assert set(listed.values()) == {""}
