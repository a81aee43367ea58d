"""The text operators against libraries, brute force and round trips, on small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cratedig.llm import (
    archives, byte_pairs, decontamination, language, near_copies, quality, repeated_passages, search, token_counts, toxicity,
)

ODD = [
    "", None, " ", "\n\n a", " 's it's don't 'tis ''s !'s x'd\n's", "a  b   c \t d\n", "a" * 50, "=====  ===", "日本語 テキスト", "naïve café ",
    " x 　y", "1234 5 67a8", "😀 x", "İstanbul ΟΔΟΣ", "<|endoftext|>x<|startoftext|>", "ab" * 400, "\x00\x01",
]
DOC = "doc_id long, text string, score string, id long, a string, text_a string"


def prose(seed: int, count: int) -> str:
    """Made-up sentences of six to twelve words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ke", "lo", "mi", "su", "ra", "ti"]) for _ in range(rng.randint(1, 4)))
    out = []
    while len(out) < count:
        sentence = [word() for _ in range(rng.randint(6, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out)


def frame(spark, texts):
    """Documents with ids from 0 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, t, "s", 1, "a", "b") for n, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def noise():
    rng = random.Random(4)
    return ["".join(rng.choice("aabbcdest'' \n\t é日1! lrvm-=_") for _ in range(rng.randrange(60))) for _ in range(2000)]


def test_byte_pairs_equal_the_library_and_decode_back(spark, noise):
    import tiktoken

    ranks = byte_pairs.default_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    docs = frame(spark, ODD + noise)
    rows = docs.select("text", byte_pairs.encoded(spark, "text").alias("ids")).withColumn("bytes", byte_pairs.decoded(spark, "ids")).collect()
    for r in rows:
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.bytes).decode() == (r.text or "")


def test_token_counts_equal_the_library(spark, noise):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = frame(spark, ODD + noise).select("text", token_counts.token_count(spark, "text").alias("n")).collect()
    assert [r.n for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_archives_give_back_every_page_wherever_they_are_cut(spark, scratch):
    pages = [(1, "u", "a" * 200), (2, None, "a" * 200), (3, "x\r\ny", "b"), (4, "u", "b"), (5, "u", None), (6, "u", "é" * 99), (None, "u", "z")]
    written = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}/w")
    for size in (7, 300, 1 << 20):
        rows = archives.read_archives(spark, written, range_bytes=size).collect()
        assert Counter(r.type for r in rows) == {"response": 6, "revisit": 1}
        assert {(r.id, r.digest) for r in rows} == {
            (f"<urn:page:{i or ''}>", "sha256:" + hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in pages}
        assert [(r.id, r.refers_to, r.payload_bytes) for r in rows if r.type == "revisit"] == [("<urn:page:2>", "<urn:page:1>", 200)]
    assert archives.read_archives(spark, written.limit(0)).count() == 0


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(1), [prose(n, 120) for n in range(6)]
    for n in range(60):
        words = texts[n % 6].split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += ["", "", None, None, "one two", "One, two!", "x " * 300]
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame(spark, texts)).collect()}
    runs, limits = near_copies.labelled_runs([t or "" for t in texts])
    part = [runs[limits[k]:limits[k + 1]] for k in range(len(texts))]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            same = texts[a] == texts[b] if not len(part[a]) or not len(part[b]) else near_copies.aligned_similarity(part[b], part[a], 0.8) >= 0.8
            if same and texts[a] is not None:
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    assert got == dict(enumerate(least))
    kept = near_copies.one_of_each(frame(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(least)) and set(kept[0].asDict()) == {"doc_id", "text", "score", "id", "a", "text_a"}
    assert near_copies.near_copy_classes(frame(spark, texts).limit(0)).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage, own = prose(50, 60), [prose(n, 80) for n in range(4)]
    cut = [t.split() for t in own]
    texts = [" ".join([*w[:33], passage, *w[33:]]) for w in cut] + ["", None, "Short. Text.", prose(9, 70)]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()}
    assert got[0] == texts[0] and [got[n] for n in (4, 5, 6, 7)] == texts[4:]
    for n in (1, 2, 3):
        assert passage not in got[n] and set(passage.split()[8:-8]) - set(own[n].split()) - set(got[n].split())
        assert len(set(own[n].split()) - set(got[n].split())) <= 12


@pytest.mark.parametrize("every", [1, 2, 3, 5, 25, 1000])
def test_passages_of_fifty_words_go_however_they_are_punctuated(spark, every):
    texts = []
    for k in range(30):
        passage = " ".join(f"p{k}x{n}" + "," * (n % every == every - 1) for n in range(50))
        texts += [f"{prose(2 * k + n, 40 + k)} {passage} {prose(2 * k + n + 500, 40)}" for n in (0, 1)]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()}
    for k in range(0, 60, 2):
        assert got[k] == texts[k]
        lost = Counter(texts[k + 1].split()) - Counter(got[k + 1].split())
        assert lost.total() >= 20 and all(w.startswith(f"p{k // 2}x") for w in lost)


def test_only_documents_that_were_cut_to_nothing_go(spark):
    rows = [(1, prose(1, 60), 9), (2, prose(1, 60), 9), (3, "", None), (4, "", 7), (5, "", 0), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_leaks_are_found_exactly(spark):
    items = [(n, prose(100 + n, 30)) for n in range(20)] + [(20, None), (21, ""), (22, "just three words"), (None, "x")]
    edited = items[3][1].split()
    edited[0] = "other"
    texts = [prose(1, 90) + " " + items[2][1].upper() + " " + prose(2, 40), " ".join(edited), prose(3, 200), None, "", "So just three words", items[5][1] * 2]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(frame(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(0, 2), (1, 3), (6, 5)}
    assert {r.doc_id for r in found} <= {0, 1, 5, 6}
    kept = decontamination.without_leaks(frame(spark, texts), bench)
    assert {2, 3, 4} <= {r.doc_id for r in kept.collect()} and decontamination.benchmark_leaks(frame(spark, texts), bench.limit(0)).count() == 0


def test_leaks_are_found_where_a_document_cuts_the_item(spark):
    items = [(n, prose(200 + n, 30)) for n in range(6)]
    words = [t.split() for _, t in items]
    texts = [" ".join([*words[n][n + 1:], prose(n, 60)]) for n in range(3)] + [" ".join([prose(n, 60), *words[n][:2 - n]]) for n in (3, 4, 5)]
    found = decontamination.benchmark_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in range(6)}
    assert [r.at for r in found if r.doc_id < 3] == [0] * 3


def test_search_equals_scoring_every_document(spark):
    texts = [prose(n % 40, 30 + n) for n in range(90)] + ["", None]
    docs = frame(spark, texts)
    queries = docs.selectExpr("doc_id AS query_id", "text").where("query_id % 10 = 0")
    got = {}
    for r in search.search(docs, queries, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 6)))
    counts = [Counter(re.findall(r"\w+", (t or "").lower())) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    full = sum(s > 0 for s in sizes)
    seen = Counter(w for c in counts for w in c)
    for query in range(0, 90, 10):
        score = [round(sum(
            n * math.log(1 + (full - seen[w] + .5) / (seen[w] + .5)) * c[w] * 2.2 / (c[w] + 1.2 * (.25 + .75 * sizes[k] * full / sum(sizes)))
            for w, n in counts[query].items() if w in c), 6) for k, c in enumerate(counts)]
        assert [s for _, s in got[query]] == pytest.approx(sorted(score, reverse=True)[:5], abs=1e-5)


def test_classifiers_learn_what_marks_a_text(spark):
    insult = ["vile grub", "foul toad"]  # made-up stand-ins for toxic expressions
    rows = [(f"{prose(n, 60)} {insult[n % 4 // 2]} {prose(n + 900, 60)}" if n % 2 else prose(n, 120), n % 2) for n in range(400)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int")
    tests = frame(spark, [prose(5000, 90), prose(5001, 50) + " vile grub " + prose(5002, 50), "", None])
    model = toxicity.fit(labelled, label="label")
    clean, toxic, empty, null = [r.toxicity for r in toxicity.with_score(tests, model).orderBy("doc_id").collect()]
    assert clean < 0.5 < toxic and empty == null < 0.5
    loud = spark.createDataFrame([(t.upper() if n % 3 else t, int(n % 3 == 0)) for n, (t, _) in enumerate(rows)], "text string, quality int")
    weights = quality.fit(loud)
    tests = frame(spark, [prose(6000, 90), prose(6001, 90).upper(), None])
    good, bad, null = [r[0] for r in tests.select(quality.score(tests, weights)).collect()]
    assert bad < 0.5 < good and 0 <= null <= 1


def test_rare_toxic_expressions_count_in_a_large_corpus(spark, monkeypatch):
    # A made-up stand-in for a toxic expression, in 12 texts beside 20 million other words.
    filler = " ".join(f"w{n}" for n in range(4000))
    toxic = spark.createDataFrame([(f"{prose(n, 30)} vile grub {prose(n + 900, 30)}", 1) for n in range(12)], "text string, label int")
    labelled = spark.range(5000).selectExpr(f"concat(id, ' {filler}') AS text", "0 AS label").union(toxic)
    tests = frame(spark, ["vile grub", "unseen", "", None, "w1 w2 vile grub w3 w4", "w1 w2", "w1 w2"])
    scores = []
    for entries in (toxicity.BROADCAST_ENTRIES, 0):
        monkeypatch.setattr(toxicity, "BROADCAST_ENTRIES", entries)
        model = toxicity.fit(labelled, label="label")
        assert (model.compiled is None) == (entries == 0)
        scores.append([r.toxicity for r in toxicity.with_score(tests, model).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6) and scores[0][0] > scores[0][1] == scores[0][2] == scores[0][3]


def test_a_large_model_scores_texts_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(toxicity, "_LOOKED_UP", 50)
    labelled = spark.createDataFrame([(prose(n % 9, 30), n % 2) for n in range(60)], "text string, label int")
    scored = toxicity.with_score(frame(spark, [prose(3, 40), None, "", prose(3, 40), "unseen"]).coalesce(1), toxicity.fit(labelled, label="label"))
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    first, null, empty, again, unseen = [r.toxicity for r in scored.collect()]
    assert first == pytest.approx(again) and first != null == empty == unseen


def test_texts_that_do_not_calibrate_are_counted(spark):
    rows = [(f"n{n} " + " ".join(f"w{n // 5}x{k}" for k in range(9)), n % 2) for n in range(100)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"), label="label", calibration_rows=0)
    assert model.words.count() == 180


def test_language_of_words_and_texts(spark):
    swap = str.maketrans("baklmisurt", "poqjndevyz")
    rows = [(prose(n, 60).translate(swap) if n % 2 else prose(n, 60), "xx" if n % 2 else "yy") for n in range(120)]
    chain = language.fit(spark.createDataFrame([*rows, (None, "xx"), ("a", None)], "text string, lang string"))
    tests = frame(spark, [prose(700, 40), prose(701, 40).translate(swap), prose(702, 60) + prose(703, 20).translate(swap), "12 !", "", None])
    got = [tuple(r[0]) for r in tests.select(language.predict(tests, chain)).collect()]
    assert [x for x, _ in got] == ["yy", "xx", "yy", "und", "und", "und"] and got[2][1] < got[0][1] and got[3][1] == 0
