"""Mixing, packing, fingerprints, licences, grades, token totals and scores on small made-up texts."""

import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripweave.llm import grader, language_model, licenses, mixing, packing, sketches, token_totals

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up(n, seed=0, vocabulary=300):
    rng = random.Random(seed)
    return [(i, " ".join(f"word{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(rng.randrange(0, 60))))
            for i in range(n)]


def test_targets_share_the_excess_until_none_is_above(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 30, 3.0), (None, 0, 2.0)],
                                  "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.with_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 920.0, "c": 90.0, None: 0.0})


def test_mix_reaches_targets_and_keeps_columns(spark):
    rows = [(i, t, ["x", "y", None][i % 3] if i % 4 else "x", "m") for i, t in made_up(300)] + [(999, None, "y", "m")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")
    parts, name = mixing.with_parts(frame)
    part = parts.select("source", "doc_id", f"{name}.*").collect()
    assert len(part) == len(rows) and sum(r.size for r in part) == sum(len((t or "").split()) for _, t, _, _ in rows)
    for source in ("x", "y", None):
        own = [r for r in part if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
    out = mixing.mix_documents(frame)
    assert out.columns == frame.columns
    assert sum(len(r.text.split()) for r in out.collect()) == sum(r.taken for r in part)
    assert mixing.mix_documents(frame.limit(0)).count() == 0


def test_documents_come_when_their_source_is_asked_for(spark):
    # Weights in the order of names: 1 fades out over training, 2 stays level, 3 rises.
    schedules = {"a": (1.5, 0.5), "b": (1.0, 1.0), "c": (0.5, 1.5)}
    frame = spark.createDataFrame([(i, t, "abc"[i % 3]) for i, t in made_up(300)], "doc_id long, text string, source string")
    parts, name = mixing.with_parts(frame)
    reads = [(read.moment, r.doc_id, r.source, read.words, r[name].target)
             for r in parts.collect() for read in r[name].reads]
    for source, (first, last) in schedules.items():
        given = 0
        for moment, _, _, words, target in sorted(r for r in reads if r[2] == source):
            demanded = first * moment + (last - first) * moment**2 / 2
            assert demanded * int(target + 0.5) == pytest.approx(given, abs=0.01)
            given += words
    order = [r.doc_id for r in mixing.mix_documents(frame).collect()]
    expected = [doc for _, doc, *_ in sorted(reads)]
    # The three sources' first documents share the first moment.
    assert sorted(order[:3]) == sorted(expected[:3]) and order[3:] == expected[3:]


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = made_up(60) + [(100, None), (101, "Été!? it's A<|endoftext|> b's x1y ... É"), (102, "long " * 9000), (103, "ÀB. σΣ  ća")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    pieces = packing.packed(frame, path, end_id=2).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece in pieces[pieces.doc_id == doc].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == [0, *np.cumsum(held.length)[:-1]] and held.length.sum() <= 4096
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 4096)


def test_packing_gets_documents_in_training_order(spark, scratch, monkeypatch):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=20 + 300 * (i // 50 * 3 % 8)))) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mixed")
    monkeypatch.setattr(corpus_pipeline, "packed", lambda docs, *_, **__: docs)
    out = corpus_pipeline.packing(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    assert [r.doc_id for r in out.collect()] == list(range(400))


def test_sketches_merge_and_estimate_containment(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:800])), (2, " ".join(words[800:])), (3, "a b"), (4, " "), (5, None)]
    frame = sketches.with_sketch(spark.createDataFrame(rows, "doc_id long, text string"), "text", "sketch")
    held = {r.doc_id: r.sketch for r in frame.collect()}
    assert len(held[3]) == 1 and held[4] == held[5] == []
    a, b = frame.filter("doc_id = 1").select(F.col("sketch").alias("a")), frame.filter("doc_id = 2").select(F.col("sketch").alias("b"))
    whole = frame.filter("doc_id = 0").select("sketch")
    got = whole.join(a).join(b).select(sketches.merged(F.col("a"), F.col("b")).alias("m"),
                                       sketches.containment(F.col("sketch"), F.col("a")).alias("c")).first()
    assert set(got.m) <= set(held[0]) and len(held[0]) - len(got.m) <= 4 and got.c == 1.0


@pytest.mark.parametrize("expression, names, allowed", [
    ("MIT", {"mit"}, True),
    ("MIT OR GPL-3.0-only", {"mit", "gpl-3.0-only"}, True),
    ("MIT AND GPL-3.0-only", {"mit", "gpl-3.0-only"}, False),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT AND Apache-2.0", {"gpl-2.0-only", "mit", "apache-2.0"}, True),
    ("(MIT OR GPL-3.0-only) AND GPL-2.0-only */", {"mit", "gpl-3.0-only", "gpl-2.0-only"}, False),
    ("MIT OR", set(), False),
    ("", set(), False),
])
def test_licence_expressions(expression, names, allowed):
    assert licenses.resolve(expression) == (names, allowed)


def test_many_licence_tags_are_read_once():
    text = "\n".join(f"// SPDX-License-Identifier: {name}" for name in ["MIT", "Apache-2.0"] * 10_000)
    began = time.process_time()
    assert licenses.scan(text)[5:] == ("apache-2.0,mit", 1.0, True)
    assert time.process_time() - began < 2


def test_licence_scan_counts_and_locates_phrases():
    text = "Under the\nMIT-License, or CC BY CC BY-NC.\n// SPDX-License-Identifier: Apache-2.0"
    assert licenses.scan(text) == (16, 3, 2, 7, "cc-by,mit", "apache-2.0,cc-by,cc-by-nc,mit", 1.0, True)
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0, None)


def test_grades_hold_on_unseen_documents(spark):
    # Made-up texts: one marker word for each fault, among random words.
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        faults = rng.choice([0, 0, 1, 2])
        words = [f"w{rng.randrange(2000)}" for _ in range(30)] + ["bad", "worse"][:faults]
        rows.append((i, " ".join(rng.sample(words, len(words))), 2 - faults))
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grader.fit_grades(frame.drop("grade"), frame.filter("doc_id < 1000").select("doc_id", "grade"), 3)
    assert model.thresholds[0] < model.thresholds[1]
    out = grader.graded(frame.filter("doc_id >= 1000").union(frame.limit(1).select(F.lit(None), F.lit(None), "grade")), model, 2)
    got = {r.doc_id: r for r in out.collect()}
    right = [got[i].kept == (grade == 2) for i, _, grade in rows[1000:]]
    assert np.mean(right) > 0.95 and not got[None].kept


def test_fit_is_as_likely_as_a_plain_search_finds():
    rng = np.random.default_rng(3)
    rows = [np.flatnonzero(rng.random(4) < 0.5) for _ in range(400)]
    pull = np.array([2.0, -1.0, 0.5, 0.0])
    grades = np.digitize([pull[r].sum() + rng.logistic() for r in rows], [-0.5, 1.0])

    def surprise(free):
        score = np.array([free[r].sum() for r in rows])
        tails = [np.ones(len(rows)), *(1 / (1 + np.exp(edge - score)) for edge in free[4:]), np.zeros(len(rows))]
        chance = np.choose(grades, [a - b for a, b in zip(tails, tails[1:])])
        return -np.log(np.maximum(chance, 1e-12)).mean()

    plain, step = np.array([0.0, 0, 0, 0, -1, 1]), 1.0
    while step > 1e-4:
        tries = [plain + sign * step * way for way in np.eye(6) for sign in (1, -1)]
        best = min(tries, key=surprise)
        plain, step = (best, step) if surprise(best) < surprise(plain) else (plain, step / 2)
    model = grader.fit(rows, grades, 3, least=0.0)
    found = np.concatenate([model.weights[:4], model.thresholds])
    assert surprise(found) < surprise(plain) + 1e-3
    assert found == pytest.approx(plain, abs=0.1)


def test_few_ratings_teach_a_marker_stem(spark):
    # Made-up texts: one in eight has a word of one stem, with an ending of its own.
    rng = random.Random(4)
    rows = [(i, " ".join([f"w{rng.randrange(300)}" for _ in range(30)] + [f"vilest{rng.randrange(10**6)}"] * (i % 8 == 0)),
             2 - (i % 8 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grader.fit_grades(frame.drop("grade"), frame.filter("doc_id < 400").select("doc_id", "grade"), 3)
    kept = {r.doc_id: r.kept for r in grader.graded(frame.filter("doc_id >= 400"), model, 2).collect()}
    assert not any(kept[i] for i in range(400, 800, 8))
    assert np.mean([kept[i] for i in range(400, 800) if i % 8]) > 0.95


def test_token_totals_follow_changes_and_count_a_batch_once(spark, scratch):
    rows = [(1, "one two", "a", "en"), (2, "three", "a", "en"), (3, None, None, "en")]
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    counts = token_totals.counted(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), ranks, "v1")
    folder = f"{scratch}/totals"
    load = token_totals.changes(come=counts)
    assert token_totals.totals(spark, folder).count() == 0
    token_totals.commit(load.limit(0), folder, "0")
    token_totals.commit(load, folder, "0")
    for more in (0, 99, 7, 1000):
        token_totals.commit(load.withColumn("tokens", F.col("tokens") + more), folder, "1")
    assert token_totals.totals(spark, folder, ["0", "1"]).agg(F.sum("tokens")).first()[0] == 3
    revised = counts.filter("doc_id = 1")
    token_totals.commit(token_totals.changes(come=revised.withColumn("tokens", F.lit(10).cast("long")), go=revised), folder, "2")
    token_totals.commit(token_totals.changes(go=counts.filter("doc_id = 2")), folder, "3")
    got = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_totals.totals(spark, folder).collect()}
    assert got == {("a", "en", "v1"): (1, 10), (None, "en", "v1"): (1, 0)}


def test_scores_match_a_plain_backoff(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 2000)
    monkeypatch.setattr(language_model, "PART_GRAMS", 500)
    texts = made_up(80) + [(100, None), (101, "unheard of")]
    split = [(i, (t or "").split()) for i, t in texts]
    words = Counter(w for _, x in split for w in x)
    pairs = Counter(p for _, x in split for p in zip(x, x[1:]))
    got = {r.doc_id: r for r in language_model.scored(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for doc, x in split:
        own, own_pairs, total = Counter(x), Counter(zip(x, x[1:])), 0.0
        for at, w in enumerate(x):
            alone = (words[w] - own[w] or 0.4) / (sum(words.values()) - len(x))
            seen = pairs[x[at - 1], w] - own_pairs[x[at - 1], w] if at else 0
            total += math.log(seen / (words[x[at - 1]] - own[x[at - 1]]) if seen else (0.4 if at else 1) * alone)
        assert (got[doc].n_words, got[doc].log_score) == (len(x), pytest.approx(total, abs=1e-6))


def test_totals_after_each_batch_equal_a_plain_count(spark, scratch):
    rows = [(1, "One  two", "a", "en"), (2, "three\tfour", "a", "de"), (3, None, None, "en"), (4, "it's 12", "a", "en"), (5, "", "b", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(4, 1), (1, 1), (2, 0), (9, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    encode = token_totals._encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).encode_ordinary

    def plain(rows):
        found = {}
        for _, text, source, lang in rows:
            n, tokens = found.get((source, lang), (0, 0))
            found[source, lang] = n + 1, tokens + len(encode(text or ""))
        return found

    revised = [(i, t and " ".join(t.split()), s, x) for i, t, s, x in rows]
    want = {"load": plain(rows), "revision": plain(revised), "takedown": plain([r for r in revised if r[0] not in (1, 4)])}
    got = {}
    for r in token_totals.token_totals(spark, scratch).collect():
        got.setdefault(r.after, {})[r.source, r.lang] = r.documents, r.tokens
    assert got == want
