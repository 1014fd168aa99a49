"""Removal of shared word windows against a comparison of all windows."""

import random

import numpy as np
import pytest

from tripweave.llm import shared_windows
from tripweave.llm.shared_windows import anchors, run_hashes, without_shared_windows


def plain(rows, width):
    """Words, removed words and the text left of every row."""
    first, out = {}, []
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - width + 1):
            if doc is not None:
                window = tuple(words[i:i + width])
                first[window] = min(doc, first.get(window, doc))
    for (doc, words), (_, text) in zip(split, rows):
        gone = {i + k for i in range(len(words) - width + 1) for k in range(width)
                if doc is not None and first[tuple(words[i:i + width])] < doc}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc, len(words), len(gone), None if text is None else left))
    return out


def check(spark, rows, width, parts):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, spans string, rest int")
    got = without_shared_windows(docs.repartition(parts), width=width, words_col="n", removed_col="gone")
    order = lambda row: tuple((x is None, x) for x in row)
    assert sorted([(r.doc_id, r.n, r.gone, r.text) for r in got.collect()], key=order) == sorted(plain(rows, width), key=order)


def made_up(rng, n):
    return [rng.choice(["w", "é", "W", " "]) + str(rng.randrange(500)) for _ in range(n)]


@pytest.mark.parametrize("width, parts, held", [(50, 4, 1_000_000), (50, 1, 100), (7, 3, 50)])
def test_equals_a_comparison_of_all_windows(spark, monkeypatch, width, parts, held):
    monkeypatch.setattr(shared_windows, "HELD_WINDOWS", held)
    monkeypatch.setattr(shared_windows, "HELD_ANCHORS", held)
    rng = random.Random(width + parts)
    shared = [made_up(rng, n) for n in (width - 1, width, width + 1, 3 * width, 200)]
    rows = []
    for doc in rng.sample(range(1000), 60):
        words = made_up(rng, rng.randrange(80))
        for passage in rng.sample(shared, rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((doc, rng.choice([" ", "  ", "\n", " \t"]).join(words)))
    text = " ".join(shared[4])
    rows += [(5000 + i, text) for i in range(20)] + [(5000, text), (5001, "short"), (None, text), (None, None), (6000, None)]
    rows += [(6001, ""), (6002, " \n"), (6003, "ha " * 20_000), (6004, "ha " * (width + 3)), (6003, text + " more")]
    check(spark, rows, width, parts)


def test_no_documents_give_no_rows(spark):
    assert without_shared_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_runs_have_equal_hashes_and_anchors_lie_inside():
    words = np.random.default_rng(1).integers(0, 1 << 63, 300).astype(np.uint64)
    words[200:260] = words[20:80]
    hashes = run_hashes(words, 50)
    assert (hashes[200:211] == hashes[20:31]).all() and len(np.unique(hashes)) == len(hashes) - 11
    halves = run_hashes(words, 25)
    assert (anchors(words, 50) == [halves[i:i + 26].min() for i in range(251)]).all()
    assert len(anchors(words[:49], 50)) == 0
