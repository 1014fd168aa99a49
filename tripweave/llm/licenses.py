"""Licence scan: notice phrases and identifier tags found by an Aho-Corasick automaton.

Texts are reduced to lower-case words, so one pass finds every phrase whatever
the punctuation or line breaks between its words. Where an
``SPDX-License-Identifier`` tag stands, the expression behind it is read from
the text and its ``AND``, ``OR`` and ``WITH`` are resolved with the shunting-yard
method, to tell which licences it names and whether an allowed choice exists.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tripweave.llm.tables import free_name

#: The phrases that are counted and located, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases that add a label without being counted.
MORE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
#: How sure a mention is to be a grant: a tag, a grant's verb before the phrase, the phrase alone.
TAG_SCORE, GRANT_SCORE, PHRASE_SCORE = 1.0, 0.9, 0.5
#: Licences that a corpus may use without asking.
ALLOWED = frozenset({"0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc0-1.0", "isc", "mit",
                     "unlicense"})

_TAG = "spdx license identifier"
_GRANTS = ("licensed under", "released under", "distributed under", "available under", "governed by")
_NOT_WORD = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes(32 if c in _NOT_WORD else ord(chr(c).lower()) if c < 128 else c for c in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("base", BASE_PHRASES), ("more", MORE_PHRASES), ("tag", {_TAG: ""}),
                          ("grant", dict.fromkeys(_GRANTS, ""))):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase.split())))
    found.make_automaton()
    return found


def to_postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order, in lower case; None if it is malformed."""
    output, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(" or token not in _BINDS and token != ")":
            if not operand_next:
                break  # the expression is over, as before a comment's end mark
            if token == "(":
                waiting.append(token)
            else:
                output.append(token)
                operand_next = False
        elif operand_next:
            return None
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        else:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def resolve(expression: str, allowed: Iterable[str] = ALLOWED) -> tuple[set[str], bool]:
    """The licences an expression names, and whether some choice in it needs only allowed ones.

    ``a OR b`` needs one side, ``a AND b`` both; ``a WITH x`` is licence ``a``
    with more permissions, so it is allowed when ``a`` is. A malformed expression
    names nothing and is not allowed.
    """
    allowed, names, stack = set(allowed), set(), []
    for token in to_postfix(expression) or []:
        if token not in _BINDS:
            stack.append((token in allowed, token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(left)
        else:
            names |= {name for _, name in (left, right) if name}
            stack.append(((left[0] or right[0]) if token == "or" else (left[0] and right[0]), None))
    if not stack:
        return set(), False
    return names | ({stack[-1][1]} if stack[-1][1] else set()), stack[-1][0]


def scan(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base labels, labels, score, allowed) of one text."""
    words = (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, score, allowed, granted = [], set(), set(), 0.0, None, -1
    at, counted, tagged = 0, 0, False
    for end, (kind, label, length) in _automaton().iter(line):
        counted += line.count(" ", at, end)
        at = end
        if kind == "grant":
            granted = counted
        elif kind == "tag":
            tagged = True
        else:
            labels.add(label)
            close = granted >= 0 and counted - length - granted <= 3
            score = max(score, GRANT_SCORE if close else PHRASE_SCORE)
            if kind == "base":
                base.add(label)
                starts.append(counted - length)
    for expression in set(_EXPRESSION.findall(text)) if tagged else ():
        names, free = resolve(expression)
        labels |= names
        score = max(score, TAG_SCORE if names else 0.0)
        allowed = free if allowed is None else allowed and free
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score, allowed)


_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("allowed", T.BooleanType())])


@F.arrow_udf(_FOUND)
def _scanned(texts: pa.Array) -> pa.Array:
    return pa.array([dict(zip(_FOUND.names, scan(t.as_py()), strict=True)) for t in texts], to_arrow_type(_FOUND))


def with_licenses(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of what the scan found, and that column's name.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the base phrases
    by word, from 0. ``score`` says how sure it is that a licence is granted.
    ``allowed`` is NULL without an identifier tag. NULL and empty texts have no
    words and no labels.
    """
    name = free_name(docs, "license")
    return docs.withColumn(name, _scanned(F.col(f"`{text_col}`").cast("string"))), name


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and their places in every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found, license = with_licenses(docs)
    return found.select("doc_id", f"{license}.*")
