"""Fingerprints of documents and their edited texts against a plain computation of both."""

import hashlib
import random
import struct

import pytest
import xxhash

from tripweave.llm import sketches


def signed_hash(data: bytes, seed: int) -> int:
    return struct.unpack("<q", struct.pack("<Q", xxhash.xxh64_intdigest(data, seed)))[0]


def fold(codes) -> int:
    seed = 42
    for code in codes:
        seed = signed_hash(struct.pack("<q", code), seed % (1 << 64))
    return seed


def plain_sketch(text: str) -> list[int]:
    words = [signed_hash(w.encode(), 42) for w in text.lower().split()]
    runs = [words[k:k + 5] for k in range(len(words) - 4)] or ([words] if words else [])
    codes = sorted({fold(run) for run in runs})
    return [c for at, c in enumerate(codes) if at == 0 or c < -(1 << 63) + (1 << 61)]


def plain_likeness(a: list[int], b: list[int]) -> float:
    smaller = min(len(a), len(b))
    return len(set(a) & set(b)) / smaller if smaller else float(len(a) == len(b))


def as_text(sketch: list[int]) -> str:
    return "".join(f"{code % (1 << 64):016x}" for code in sketch)


def made_up_texts():
    rng = random.Random(5)
    texts = [" ".join(f"W{rng.randrange(40)}é" for _ in range(rng.choice([0, 1, 4, 5, 9, 80, 300]))) for _ in range(60)]
    texts += [None, "", " \n ", "x", "one two three four 𝒳", texts[5], texts[5], "long text " * 20_000]
    rng.shuffle(texts)
    return [(7 * at - 50, text) for at, text in enumerate(texts)]


@pytest.mark.parametrize("files", [1, 5])
def test_equals_a_plain_computation(spark, scratch, files):
    rows = made_up_texts()
    (spark.createDataFrame(rows, "doc_id long, text string").repartition(files)
     .write.parquet(f"{scratch}/documents.parquet"))
    got = {r.doc_id: r for r in sketches.edit_fingerprints(spark, scratch).collect()}
    falling = [(doc, text or "") for doc, text in sorted(rows, key=lambda row: -row[0])]
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(falling, falling[1:] + falling[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, changed = plain_sketch(text), plain_sketch(edited)
        r = got[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (as_text(own), as_text(changed))
        assert r.near_edited == pytest.approx(plain_likeness(own, changed))
        assert r.near_next == pytest.approx(plain_likeness(own, plain_sketch(after)))


@pytest.mark.parametrize("rows", [[], [(3, "the only document there is here")]])
def test_tables_of_no_or_one_document(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sketches.edit_fingerprints(spark, scratch).count() == len(rows)
