"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from tripweave.llm.collocations import collocations


def plain(rows, longest, least, top, swallowed=50):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {k for k, a in f.items() if len(k) > 2 and a >= least}
    inside = {(k[0], *k[i:j]) for k in candidates for i in range(1, len(k)) for j in range(i + 2, len(k) + 1)
              if j - i < len(k) - 1 and 100 * f[k] >= swallowed * f[k[0], *k[i:j]]}
    scored = []
    for lang, *words in candidates - inside:
        a = f[lang, *words]
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        scored.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (3, 3, 7), (4, 4, 2000)])
def test_equals_a_plain_count(spark, longest, least, top):
    rng = random.Random(4)
    names = ["New", "york", "CITY", "of", "the", "a b", "Été", "red", "x" * 50]
    rows = [("".join(rng.choice(names) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "fr"), (" . ,", "fr"), ("the end", "es"), ("\t New york ", "en")]
    rows += [("New York City Hall " * 3_000, "en"), ("ha " * 2_000, "de")] + [("to be, or not to be", "en")] * 12
    docs = spark.createDataFrame([(i, *row, 1, "x") for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, f int, phrase string").repartition(5)
    got = [tuple(r) for r in collocations(docs, longest, least, top).collect()]
    assert sorted(got) == sorted(plain(rows, longest, least, top))


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
