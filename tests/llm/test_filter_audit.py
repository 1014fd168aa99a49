"""The audit of filter orders against a plain run of every order."""

import re
from itertools import permutations

from tripweave.llm.filter_audit import failed_filters, filter_orders

LONG = " ".join(f"word{i}" for i in range(120))


def plain_failures(rows):
    """The failed filters of every row, by comparing all rows with each other."""
    out = []
    for doc, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, failed in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows),
        }.items() if failed})
    return out


def plain_orders(rows, good, toxic):
    failures, found = plain_failures(rows), {}
    for part in {p or "" for _, _, p in rows}:
        of = [(doc, failed) for (doc, _, p), failed in zip(rows, failures) if (p or "") == part]
        first = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = of
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                first[name] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in of) - len(removed),
                    sum(f == {name} for _, f in of), sum(d in good for d, _ in removed),
                    sum(d in toxic for d, _ in removed), name]
        for key, row in found.items():
            if key[0] == part:
                row[-1] = first[row[-1]]
    return found


def test_every_order_matches_a_plain_run(spark):
    rows = [(1, LONG, "en"), (2, LONG, "fr"), (3, LONG, "en"), (3, LONG, "en"), (4, LONG + " $", "en"),
            (5, "a b " * 90, None), (6, "A B " * 90, ""), (7, "A B " * 90, "en"), (8, None, "en"), (9, "", "fr"),
            (None, LONG, "en"), (None, None, None), (10, "word " * 30_000 + "#", "de"), (11, LONG.upper(), "de"),
            (12, " \t  \n", "fr"), (2, "another text under a repeated id", "fr")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows],
                                 "doc_id long, text string, lang string, part string, `key` string").repartition(3)
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, 1), (7, 0, 1), (9, 1, None), (9, None, 1), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_orders(failed_filters(docs), labels).collect()}
    assert got == plain_orders(rows, good={1, 3, 9}, toxic={3, 7, 9})


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders(failed_filters(docs), labels).count() == 0
