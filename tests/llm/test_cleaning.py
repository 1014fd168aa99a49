"""Line rules, repeated passages and near-copies on small made-up texts and against brute force."""

import random
import re
from collections import Counter

import pytest

from tripweave.llm.components import connected_components
from tripweave.llm.line_rules import assess, failed_rule, keep_good
from tripweave.llm.near_copies import near_copy_groups, without_near_copies
from tripweave.llm.repeated_passages import own_texts, repeated_lines, without_repeats

DOC = "doc_id long, text string, source string, removed string, verdict string"


def docs(spark, rows):
    """Made-up documents whose extra columns have the names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "r", "v") for i, t in rows], DOC)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."


@pytest.mark.parametrize("line, rule", [
    ("A sentence that says something and ends.", None),
    ("Home | News | Sport | Weather", "navigation"),
    ("About us", "navigation"),
    ("That*** was*** a&&& test$$$ indeed###", "punctuation"),
    ("All rights reserved.", "boilerplate"),
])
def test_line_rules(line, rule):
    assert failed_rule(line, len(line.split())) == rule


def test_base_counts_match_a_plain_count():
    text = "a b c x a b c\nB#\n\nB#\n" + "q  r\n" * 2
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    got = assess(text)
    assert got[:5] == (len(words), sum(map(len, words)), 2, 2, len(covered))
    assert assess(None)[:7] == (0, 0, 0, 0, 0, True, False) == assess("")[:7]


@pytest.mark.parametrize("own, repeated, failed", [
    (49, 0, True), (50, 0, False),
    (30, 30, False),  # half of the words lie in repeated windows: still allowed
    (29, 30, True), (60, 60, False), (59, 60, True),
])
def test_limits_of_the_base_rules(own, repeated, failed):
    phrase = [f"r{k}" for k in range(repeated // 2)]
    text = " ".join([*phrase, *(f"w{k}" for k in range(own)), *phrase])
    got = assess(text)
    assert (got[0], got[4], got[5]) == (own + repeated, repeated, failed)


def test_keep_good_drops_lines_then_documents(spark):
    good, menu = prose(1), "Home | News | Sport | Weather"
    frame = docs(spark, [(1, f"{good}\n{menu}"), (2, "\n".join([menu] * 30)), (3, None), (4, ""), (1, f"{good}\n{menu}")])
    out = keep_good(frame)
    assert out.columns == frame.columns
    assert [(r.doc_id, r.text, r.verdict) for r in out.collect()] == [(1, good, "v")] * 2
    assert keep_good(frame.limit(0)).count() == 0


def plain_repeats(texts):
    seen, gone = set(), {}
    for doc, text in sorted(texts):
        lines = [(at, line.strip(" ")) for at, line in enumerate(text.split("\n")) if line.strip(" ")]
        for run in zip(lines, lines[1:], lines[2:]):
            key = tuple(line for _, line in run)
            if key in seen:
                gone.setdefault(doc, set()).update(at for at, _ in run)
            seen.add(key)
    return {doc: sorted(places) for doc, places in gone.items()}


def test_repeated_lines_match_a_plain_scan(spark):
    rng = random.Random(5)
    texts = [(i, "\n".join(rng.choice("abcd ") for _ in range(rng.randrange(12)))) for i in range(60)]
    frame = docs(spark, [*texts, (100, None), (None, "a\nb\nc")])
    assert {r.doc_id: r.removed for r in repeated_lines(frame).collect()} == plain_repeats(texts)
    out = without_repeats(frame)
    assert out.columns == frame.columns and out.count() == 62
    gone = plain_repeats(texts)
    got = {r.doc_id: (r.text, r.removed) for r in out.collect()}
    for doc, text in texts:
        left = "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone.get(doc, []))
        assert got[doc] == (left, "r")
    assert without_repeats(frame.limit(0)).count() == 0


def test_passages_inside_long_lines_are_found(spark):
    # Made-up texts: one passage of four sentences, each time inside a line or across lines that break elsewhere.
    own = [prose(seed, 20) for seed in range(8)]
    passage = [f"{prose(100 + k, 8)[:-1]}, {prose(200 + k, 8)}" for k in range(4)]
    texts = [(1, " ".join([own[0], *passage, own[1]])),
             (2, " ".join([own[2], *passage, own[3]])),
             (3, f"{own[4]} {passage[0]} {passage[1]}\n\n{passage[2]} {passage[3]} {own[5]}"),
             (4, f"{own[6]} Yes, well, so. {own[7]}"), (5, f"{own[7][:30]}. Yes, well, so.")]
    got = {r.doc_id: r.text for r in without_repeats(docs(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: f"{own[2]} {own[3]}", 3: f"{own[4]}\n\n{own[5]}", 4: texts[3][1], 5: texts[4][1]}


def plain_passages(texts):
    """The texts' parts that lie in a later copy of three lines, or of the shortest run of 3 parts and 80 characters."""
    seen, gone = {}, {}
    for doc, text in sorted(texts, key=lambda row: row[0]):
        parts, heads = [], []
        for line in text.split("\n"):
            clauses = re.split(r"(?<=[.,])(?= )", line)
            filled = [(at, c.strip(" ")) for at, c in enumerate(clauses, parts[-1][0] + 1 if parts else 0) if c.strip(" ")]
            if filled:
                heads.append(len([p for p in parts if p[1]]))
            parts += [(at, c.strip(" ")) for at, c in enumerate(clauses, parts[-1][0] + 1 if parts else 0)]
        parts = [p for p in parts if p[1]]
        ends = [*heads, len(parts)]
        runs = {(ends[i], ends[i + 3]) for i in range(len(heads) - 2)}
        for a in range(len(parts)):
            runs.update([(a, b) for b in range(a + 3, len(parts) + 1) if sum(len(t) + 1 for _, t in parts[a:b]) > 80][:1])
        for a, b in sorted(runs):
            passage = tuple(t for _, t in parts[a:b])
            if seen.setdefault(passage, (doc, a)) != (doc, a):
                gone.setdefault(doc, set()).update(at for at, _ in parts[a:b])
    return {doc: sorted(places) for doc, places in gone.items()}


@pytest.mark.parametrize("parts", [1, 5])
def test_clause_windows_match_a_plain_scan(spark, parts):
    rng = random.Random(parts)
    clauses = [prose(seed, rng.randrange(1, 6))[:-1] + rng.choice([".", ",", ""]) for seed in range(9)]
    texts = [(i, "".join(rng.choice(clauses) + rng.choice([" ", " ", " ", "\n", " \n\n"]) for _ in range(rng.randrange(14))))
             for i in range(80)]
    got = repeated_lines(docs(spark, texts + texts[:5]).repartition(parts))
    assert {r.doc_id: r.removed for r in got.collect()} == plain_passages(texts)


def test_texts_under_one_id_keep_what_is_their_own(spark):
    shared, own = "\n".join(prose(seed, 9) for seed in range(4)), "\n".join(prose(seed, 9) for seed in range(10, 14))
    out = without_repeats(docs(spark, [(1, shared), (2, shared), (2, own), (2, f"{own}\nand more.")]))
    assert sorted(r.text for r in out.collect()) == sorted([shared, "", own, f"{own}\nand more."])


def test_documents_made_of_repeats_go(spark):
    shared, own = "\n".join(prose(seed, 9) for seed in range(8)), prose(50, 50)
    frame = docs(spark, [(1, shared), (2, f"{shared}\na stub."), (3, f"{shared}\n{own}"), (4, "short"), (5, None), (None, shared)])
    out = own_texts(frame)
    assert out.columns == frame.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: shared, 3: own, 4: "short", 5: None, None: shared}


def plain_groups(texts, percent=75):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [(0, None), (1, ""), (2, "two words"), (3, "Two  Words"), (4, " \n")]
    for group in range(12):
        words = prose(group, 80).split()
        for _ in range(6):
            texts.append((len(texts), " ".join(words)))
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
    frame = docs(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(frame).collect()}
    assert got == plain_groups(texts)
    kept = without_near_copies(frame.union(frame.filter("doc_id = 2")))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, root) in got.items() if i == root)
    assert near_copy_groups(frame.limit(0)).count() == 0


def test_documents_without_an_id_stay(spark):
    out = near_copy_groups(docs(spark, [(None, prose(1)), (None, None), (7, prose(2))])).collect()
    assert [(r.component_id, r.kept) for r in sorted(out, key=lambda r: r.doc_id or 0)] == [(None, True)] * 2 + [(7, True)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(5, 5), (None, 3), (1, 2)]
    out = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {r.node: r.root for r in out.collect()} == {**{i: 1 for i in range(1, 41)}, **{k: 100 for k in range(100, 150)}}
