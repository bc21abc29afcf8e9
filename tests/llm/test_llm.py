"""Corpus preparation against brute force, round trips and hand-made odd rows.

All texts, pages and labels below are made up for these tests.
"""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from geomarts.llm import chunks, lines, mixing, neighbours, packing, quality, repeats, similar_sets, suffixes, token_files, warc
from geomarts.llm.components import components
from geomarts.llm.scratch import Scratch



def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Ids and texts with copies, near copies, shared passages, null, empty and odd texts."""
    rng = random.Random(7)
    texts = [words(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = words(rng, 90)
    texts += [texts[3], texts[3], f"{texts[5]} {passage}", f"{passage} {texts[6]}", "", None, " \t\n", "é" * 700, "a" * 900]
    for base in (texts[7] + " " + texts[8], passage):
        for _ in range(4):
            changed = base.split(" ")
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return list(enumerate(texts))


def frame(spark, rows, extra=False):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns whose names the operators use themselves.
    return df.selectExpr("*", "'x' as id", "'y' as key", "1 as n", "'host' as source", "'z' as spans") if extra else df


def test_archive_round_trip(spark):
    html = ["<p>" + "x" * 200, "short", None, "<p>" + "x" * 200, "short", "ü\r\n\r\nWARC/1.1" * 20, ""]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = Scratch(spark).path("archive")
    warc.write_archive(pages, path, "2024-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    assert all(bytes(found[i].payload).decode() == (h or "") and found[i].intact for i, h in enumerate(html))
    assert [found[i].refers_to for i in range(7)] == [None, None, None, 0, None, None, None]
    assert found[3].record_type == "revisit" and found[4].record_type == "response"
    assert spark.read.parquet(path + "/payloads").count() == 4
    warc.export_files(warc.read_archive(spark, path), path + "/files")
    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(path + "/files").collect())
    records = 0
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        length = int(header.rsplit(b"Content-Length: ", 1)[1])
        assert header.startswith(b"WARC/1.1") and data[length : length + 4] == b"\r\n\r\n"
        data, records = data[length + 4 :], records + 1
    assert records == 7


def test_quality_measures_and_host_verdict(spark, corpus):
    assert quality.measure("a b c d e x a b c d e") == (11, 11, 0, 0, 10)
    assert quality.measure("x #\n\nx #\ny") == (5, 5, 2, 1, 0)
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0)
    rng = random.Random(1)
    rows = [(i, words(rng, 30) if i % 10 else "few words", "good" if i < 100 else None) for i in range(110)]
    rows += [(200 + i, "few words" if i % 10 else words(rng, 30), "bad") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as measures")
    judged = {r.doc_id: r for r in quality.judge(docs, Scratch(spark)).collect()}
    assert len(judged) == 210 and judged[1].kept and judged[101].kept
    assert not judged[200].base_failed and not judged[200].kept
    kept = quality.keep_good(docs, Scratch(spark))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in judged.items() if r.kept}


def test_similar_groups_match_brute_force(spark, corpus, monkeypatch):
    sets = {i: similar_sets._shingle_set(t) for i, t in corpus}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) > 0:
                root = {i: min(root[a], root[b]) if r in (root[a], root[b]) else r for i, r in root.items()}
    got = similar_sets.similar_groups(frame(spark, corpus, True), Scratch(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_every_similar_pair_shares_a_signature():
    rng = random.Random(3)
    phrases = np.zeros(16, dtype=bool)
    for _ in range(400):
        size = rng.choice([1, 2, 4, 5, 6, 7, 11, 12, 30, 95, 200])
        one = {rng.getrandbits(64) for _ in range(size)}
        two = set(one)
        while True:
            changed = two ^ {rng.choice(sorted(two | one)) if rng.random() < 0.6 else rng.getrandbits(64)}
            if 4 * len(one & changed) < 3 * len(one | changed):
                break
            two = changed
        value = np.array([*sorted(one), *sorted(two)], dtype=np.uint64)
        text, key = similar_sets.signatures(np.repeat([0, 1], [len(one), len(two)]), value, 2, phrases)
        assert set(key[text == 0]) & set(key[text == 1]), (len(one), len(two))


def test_families_in_blocks(spark):
    rng = random.Random(5)
    base = words(rng, 60).split()
    texts = [(i, " ".join(base[:40] + words(rng, i % 3 * 8).split() + base[40:])) for i in range(25)]
    families = spark.createDataFrame([(0, i) for i, _ in texts], "family long, id long")
    rows = spark.createDataFrame(texts, "id long, text string")
    results = []
    for block in (3, 100):
        found = similar_sets.links_in_families(families, rows, block)
        results.append({(r.id, r.component) for r in components(found, Scratch(spark)).collect()})
    assert results[0] == results[1] and results[0]


def test_suffix_arrays():
    rng = np.random.default_rng(2)
    for n in range(80):
        text = rng.integers(0, 3, n).astype(np.uint8)
        data = text.tobytes()
        order = sorted(range(n), key=lambda i: data[i:])
        found = suffixes.suffix_array(text)
        assert found.tolist() == order
        common = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]
        assert suffixes.common_prefixes(text, found).tolist()[1:] == common


@pytest.mark.parametrize("group", [8_000, 1])
def test_repeated_strings_match_brute_force(spark, corpus, group):
    data = {i: (t or "").encode() for i, t in corpus}
    count = Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    rows = frame(spark, corpus).selectExpr("doc_id", "cast(coalesce(text, '') as binary) as data")
    got = {r.doc_id: {(s.start, s.end) for s in r.spans} for r in repeats.repeated_spans(rows, Scratch(spark), group).collect()}
    for i, d in data.items():
        cut = {j for a in range(len(d) - 399) if count[d[a : a + 400]] > 1 for j in range(a, a + 400)}
        assert {j for a, b in got.get(i, ()) for j in range(a, b)} == cut


def test_chunks_resist_insertions(spark):
    rng = random.Random(4)
    passage = words(rng, 200)
    rows = [(1, words(rng, 50) + passage), (2, words(rng, 30) + passage + words(rng, 20)), (3, words(rng, 80)), (4, None), (None, passage)]
    got = {r.doc_id: r for r in chunks.remove_repeats(frame(spark, rows, True), Scratch(spark)).collect()}
    assert got[1].n_removed == got[3].n_removed == got[4].n_removed == got[None].n_removed == 0
    assert got[2].n_removed > 0.8 * len(passage)
    assert got[2].kept_sha256 == hashlib.sha256(got[2].text.encode()).hexdigest()


def test_every_copied_passage_of_fifty_words_is_cut_whole(spark):
    rng = random.Random(12)
    passages = [words(rng, 51) for _ in range(150)]
    rows = [(i, f"{words(rng, 40)} <{p}> {words(rng, 40)}") for i, p in enumerate(passages)]
    rows += [(1000 + i, f"{words(rng, 30)} ({p}) {words(rng, 50)}") for i, p in enumerate(passages)]
    rows += [(2000, "a" * 900), (2001, f"{passages[0][::-1]} - {passages[0][::-1]}")]
    got = {r.doc_id: r for r in chunks.remove_repeats(frame(spark, rows, True), Scratch(spark)).collect()}
    assert all(got[i].n_removed == 0 and got[1000 + i].text == rows[150 + i][1].replace(p, "") for i, p in enumerate(passages))
    assert chunks.REACH <= len(got[2000].text) < 2 * chunks.MIN_RUN and got[2001].text == f"{passages[0][::-1]} - "


def test_chunk_tables_are_deleted_after_use(spark):
    passage = " ".join(f"word{i}" for i in range(100))
    scratch = Scratch(spark)
    rows = [(1, f"one {passage} first"), (2, f"two {passage} second")]
    got = {r.doc_id: r.n_removed for r in chunks.remove_repeats(frame(spark, rows, True), scratch).collect()}
    # All that comes between the words "one" and "first".
    assert got == {1: 0, 2: len(passage) + 2}
    assert {name.split("-")[1] for name in os.listdir(scratch.root)} == {"spans", "edges"}


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    ring = [(i, 200 + (i - 199) % 20) for i in range(200, 220)]
    links = chain[::-1] + ring + [(5, n) for n in range(6, 30)] + [(7, 7), (6, 5), (40, 39), (39, 41)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()}
    want = {n: 100 for n in range(100, 161)} | {n: 200 for n in range(200, 220)} | {n: 5 for n in range(5, 30)}
    assert got == want | {39: 39, 40: 39, 41: 39}


def test_similar_lines(spark):
    rng = random.Random(6)
    line, other = words(rng, 40), words(rng, 40)
    near = line.replace(line.split()[5], "changed")
    rows = [(1, f"{line}\n\n{other}"), (2, f"{near}\nown line of this text"), (3, f"{other}\n{other}"), (4, None), (5, ""), (None, line)]
    got = {r.doc_id: r for r in lines.drop_similar_lines(frame(spark, rows, True), Scratch(spark)).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "own line of this text" and got[3].text == ""
    assert got[4].text is None and got[5].text == "" and got[None].text == line
    assert (got[3].n_lines, got[3].n_removed) == (2, 2)


def test_lines_without_spaces_are_compared_to_their_end(spark):
    # Made-up addresses and Chinese characters.
    rng = random.Random(11)
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    opening, paragraph = han(12), han(80)
    texts = [f"https://www.example.org/{words(rng, 6).replace(' ', '/')}" for _ in range(5)]
    texts += [opening + han(60) for _ in range(4)] + [paragraph]
    near = [f"{han(1)}{paragraph[1:]}", f"{paragraph[:40]}{han(2)}{paragraph[40:]}"]
    got = {r.doc_id: r.n_removed for r in lines.drop_similar_lines(frame(spark, list(enumerate(texts + near))), Scratch(spark)).collect()}
    assert got == {i: int(i >= len(texts)) for i in range(len(texts + near))}


def test_best_boundaries_match_all_divisions():
    from itertools import combinations

    rng = random.Random(8)
    lengths, counts = sorted(rng.sample(range(1, 60), 9)), [rng.randint(1, 20) for _ in range(9)]
    padding = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(padding((*some, lengths[-1])) for some in combinations(lengths[:-1], 3))
    assert padding(packing.best_boundaries(lengths, counts, 4)) == best
    assert packing.best_boundaries([], [], 4) == [] and packing.best_boundaries([5], [2], 4) == [5]


def test_pack_keeps_every_word(spark, corpus):
    rows = packing.pack(frame(spark, corpus, True), Scratch(spark), max_length=50, buckets=3, batch_tokens=200).toPandas()
    totals = rows.groupby("doc_id").length.sum().to_dict()
    assert totals == {i: len((t or "").encode().split()) for i, t in corpus}
    assert (rows.groupby(["bucket", "batch"]).size() * rows.groupby(["bucket", "batch"]).bucket.first() <= 200).all()
    assert not rows.duplicated(["bucket", "batch", "slot"]).any()


def test_mix_reaches_targets(spark):
    rng = random.Random(9)
    kinds = {"good": ["river", "stone", "cloud"], "poor": ["buy", "click", "now"], "toxic": ["foul", "vile", "mean"]}
    rows = [(i, k, " ".join(rng.choice(kinds[k]) for _ in range(20))) for i, k in enumerate(["good", "good", "poor", "toxic"] * 50)]
    docs = spark.createDataFrame([(i, t) for i, _, t in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, k, _ in rows if i % 2 or i % 4 == 0 or i % 3 == 0], "doc_id long, domain string")
    got = mixing.mix(docs, labels, {"good": 0.8, "poor": 0.2, "toxic": 0.0}, Scratch(spark), total_tokens=2500).toPandas()
    taken = (got.tokens * got.rate).groupby(got.domain).sum()
    assert len(got) == 201 and abs(taken["good"] - 2000) < 60 and abs(taken["poor"] - 500) < 60 and taken["toxic"] < 60
    empty = mixing.mix(docs.limit(0), labels, {"good": 1.0}, Scratch(spark))
    assert empty.count() == 0


@pytest.mark.parametrize("n_poor", [0, 2, 150])
def test_mix_keeps_good_text_when_poor_text_is_scarce(spark, n_poor):
    rng = random.Random(10)
    kinds = {"good": ["river", "stone", "cloud"], "poor": ["buy", "click", "now"]}
    rows = [(i, k, " ".join(rng.choice(kinds[k]) for _ in range(20))) for i, k in enumerate(["good"] * 200 + ["poor"] * n_poor)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, domain string, text string"), [(i, k) for i, k, _ in rows]
    labels = spark.createDataFrame(labels, "doc_id long, domain string")
    got = mixing.mix(docs.drop("domain"), labels, {"good": 0.95, "poor": 0.05, "toxic": 0.0}, Scratch(spark)).toPandas()
    copies = got.copies.groupby(got.doc_id < 200).sum()
    assert copies[True] >= 195 and got[got.doc_id < 200].rate.between(0.95, 1.05).all()
    assert copies.get(False, 0) <= min(n_poor, 25)


def test_mix_learns_from_labels_of_its_own_documents(spark):
    """Most labels belong to other documents, and a column of the documents is named like the labels'."""
    rows = [(i, "x", "river stone" if i % 2 else "buy click") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, text string")
    labels = spark.createDataFrame([(i, "good" if i % 2 else "poor") for i in range(2000)], "doc_id long, domain string")
    got = mixing.mix(docs, labels, {"good": 0.5, "poor": 0.5}, Scratch(spark), max_labelled=20).toPandas()
    assert len(got) == 40 and (got.domain == got.doc_id.map(lambda i: "good" if i % 2 else "poor")).all()


def test_mix_splits_each_text_into_words_once(spark, capsys):
    rows = [(i, f"{kind} \t{i}  word\n", kind) for i in range(20) for kind in ("good", "poor")] + [(90, None, "good"), (91, " ", "poor")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs.drop("domain"), docs.drop("text"), ["good", "poor"])
    got = mixing.posteriors(docs, model, 2)
    assert sorted(r.tokens for r in got.collect()) == [0, 0] + [3] * 40
    got.explain()
    assert "regexp" not in capsys.readouterr().out


def test_token_files_match_tokenizer(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["two  spaces", " lead", "trail ", "line\n next", "tab\t\tx", "<|endoftext|> name", "it's 12,5 \n\n x"]
    rows = corpus + [(1000 + i, t) for i, t in enumerate(odd)]
    store = Scratch(spark).path("tokens")
    token_files.write_store(frame(spark, rows), store, path)
    got = token_files.read_store(spark, store, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "crc long").collect()
    tokenizer, start, expected = Tokenizer.from_file(path), 0, set()
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in got} == expected


def test_new_words_are_encoded_together_and_common_ones_once(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 400)
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, handed = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    rng = random.Random(5)
    texts = [f"{words(rng, 20)} it's\nusual, Straße {words(rng, 20)}" for _ in range(60)]
    got = [ids for at in range(0, 60, 3) for ids in encoder.encode(texts[at : at + 3])]
    assert got == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u2").tobytes() for t in texts]
    assert len(handed) < 150 and "".join(handed).count("Straße") == 1


def test_nearest_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16)) * 3
    x = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    x[100:140] = x[100]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, df.filter("vec_id % 100 = 0"), Scratch(spark)).toPandas()
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), d)) if i != q][:10]
        mine = got[got.query_id == q].sort_values("rank")
        assert len(mine) == 10 and np.allclose(mine.score, d[mine.vec_id])
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.9 * 300 and got.query_id.nunique() == 30
    assert got[got.query_id == 100].vec_id.tolist() == list(range(101, 111))


def test_nearest_recall_without_clusters_and_vectors_of_other_lengths(spark):
    x = np.random.default_rng(2).normal(size=(1500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, [1.0, 0.0]), (2001, [4.0, 4.0]), (2002, [1.0, 1.0]), (2003, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df, Scratch(spark)).toPandas().sort_values(["query_id", "rank"])
    found = got.groupby("query_id").vec_id.apply(list)
    hits = 0
    for q in range(1500):
        d = ((x - x[q]) ** 2).sum(1)
        d[q] = np.inf
        hits += len(set(np.argsort(d)[:10]) & set(found[q]))
    assert hits >= 0.9 * 15_000
    assert found[2000] == [2002, 2001] and found[2001] == [2002, 2000] and 2003 not in found
    assert got[got.query_id == 2001].score.tolist() == [np.sqrt(18), 5.0]


def test_empty_tables(spark):
    docs = frame(spark, []).selectExpr("*", "'a' as source")
    for result in (
        quality.judge(docs, Scratch(spark)),
        similar_sets.similar_groups(docs, Scratch(spark)),
        repeats.remove_repeats(docs, Scratch(spark)),
        chunks.remove_repeats(docs, Scratch(spark)),
        lines.drop_similar_lines(docs, Scratch(spark)),
        packing.pack(docs, Scratch(spark)),
    ):
        assert result.count() == 0


def test_families_of_near_lines_end_in_one_group_each(spark):
    # Made-up lines: every line differs from the family's first in one or two words.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    texts = []
    for _ in range(6):
        base = [word() for _ in range(24)]
        for _ in range(25):
            copy = list(base)
            for at in rng.sample(range(24), rng.choice([1, 2, 3])):
                copy[at] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)

    def shingles(text):
        return {text[i : i + lines.SHINGLE_CHARS] for i in range(len(text) - lines.SHINGLE_CHARS + 1)}

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= lines.SIMILARITY * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in lines.drop_similar_lines(docs, Scratch(spark)).filter("n_removed = 0").collect()}
    assert kept == set(group)


def test_common_shingles_equal_sets_of_substrings(monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_CHARS", 100)
    forms = ["the quick brown fox jumps", "the quick brown cat jumps", "aaaaaaaaaaaaaaaaaaaa", "a line without the others' parts", "caf\u00e9 \U0001f600 au lait, caf\u00e9 \U0001f600 au lait"]
    shingles = lambda form: {form[i : i + lines.SHINGLE_CHARS] for i in range(len(form) - lines.SHINGLE_CHARS + 1)}
    pairs = [(a, b) for a in forms for b in forms]
    got = lines.common_shingles.func(*(pa.array(side) for side in zip(*pairs)))
    assert got.to_pylist() == [len(shingles(a) & shingles(b)) for a, b in pairs]
    assert lines.common_shingles.func(pa.array([], pa.string()), pa.array([], pa.string())).to_pylist() == []


def test_stored_lines_take_less_room_than_their_shingles():
    """Sets are compared from the text, not from a stored hash of each shingle."""
    text = "".join(chr(97 + i * i % 26) for i in range(5000))
    [batch] = lines._set_rows(iter([pa.RecordBatch.from_pydict({"id": [1], "form": [text]})]))
    assert batch.nbytes < 2 * len(text)


def test_search_for_near_copies_lists_keys_in_parts_and_deletes_used_tables(spark, corpus):
    scratch = Scratch(spark)
    similar_sets.similar_groups(frame(spark, corpus, True), scratch)
    left = Counter(name.split("-")[1] for name in os.listdir(scratch.root))
    assert left["keys"] == similar_sets.KEY_PARTS > 1
    assert not left.keys() & {"sets", "shared", "wanted"}
