"""Line-first quality rules: drop bad lines, then drop documents that lost too much.

Every non-blank line is judged alone, by three kinds of rules:

* punctuation: many words carry markup symbols or runs of punctuation;
* navigation: menus, either items between separators or a few words without an
  end mark;
* boilerplate: a short line with a stock notice, such as a cookie banner.

Failed lines are removed. A document is then kept if enough of its words are
left. Two counts over the whole text come first and reject a document whatever
its lines look like: too few words, or too many words in repeated phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.tables import free_name
from tripweave.llm.words import window_hashes, word_hashes

#: Characters that are markup rather than prose.
SYMBOLS = "#*$%&|<>"
#: Stock notices that say nothing about the page they stand on.
NOTICES = ("all rights reserved", "accept cookies", "cookie policy", "enable javascript",
           "privacy policy", "terms of service", "terms of use", "subscribe to our newsletter")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are between 0 and 1."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_marked_words: float = 0.3
    min_separators: int = 3
    menu_words: int = 3
    notice_words: int = 20
    min_words_left: float = 0.7


_WHITE = " \t\n\r\x0b\x0c"
_GAPS = re.compile(f"[{_WHITE}]+")
_SYMBOL_BYTES = SYMBOLS.encode()
_NO_WORD_BYTES = bytes(range(0x80, 0xC0)) + _WHITE.encode()
_MARKED = re.compile(f"[{re.escape(SYMBOLS)}]|[!?.,;:=_~^-]{{2,}}[{_WHITE}]|!(?=[{_WHITE}])")
_SEPARATORS = re.compile(r"[|•·»›]")
_NOTICE = re.compile("|".join(map(re.escape, NOTICES)), re.IGNORECASE)
_END_MARKS = tuple(".!?:;,…。！？।؟\"'”’»)]}")


def failed_rule(line: str, n_words: int, rules: LineRules = LineRules()) -> str | None:
    """The first rule that a non-blank line breaks, or None."""
    if len(_SEPARATORS.findall(line)) >= rules.min_separators:
        return "navigation"
    if sum(1 for _ in _MARKED.finditer(line + " ")) > rules.max_marked_words * n_words and n_words > 1:
        return "punctuation"
    if n_words <= rules.menu_words and not line.rstrip().endswith(_END_MARKS):
        return "navigation"
    if n_words <= rules.notice_words and _NOTICE.search(line):
        return "boilerplate"
    return None


def repeated_words(text: str) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = window_hashes(word_hashes(text, lower=False), 3)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(windows) + 2, bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def assess(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, n_words_left, clean text)."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    word_chars = len(data.translate(None, _NO_WORD_BYTES))
    n_symbols = len(data) - len(data.translate(None, _SYMBOL_BYTES))
    total = left = repeated_lines = 0
    seen, lines = set(), []
    for line in text.split("\n"):
        n_words = len(line.encode("utf-8", "surrogatepass").split())
        if not n_words:
            lines.append(line)
            continue
        total += n_words
        repeated_lines += line in seen
        seen.add(line)
        if failed_rule(line, n_words, rules) is None:
            left += n_words
            lines.append(line)
    in_repeats = repeated_words(text)
    base_failed = total < rules.min_words or 100 * in_repeats > rules.max_repeated_percent * total
    kept = not base_failed and left >= rules.min_words_left * total
    return (total, word_chars, n_symbols, repeated_lines, in_repeats, base_failed, kept, left,
            text if left == total else "\n".join(lines))


_FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
           ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
           ("kept", pa.bool_()), ("n_words_left", pa.int64()), ("clean_text", pa.string())]
_STRUCT = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
           "base_failed:boolean,kept:boolean,n_words_left:long,clean_text:string>")


def judged(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules(),
           with_text: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of the verdict on each text, and that column's name.

    The name is free in ``docs``, so no column can clash. ``clean_text`` is the
    text without its failed lines (NULL without ``with_text``). A NULL text
    counts as an empty one: no words, so it fails.
    """
    fields = [pa.field(name, kind) for name, kind in _FIELDS]

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            rows = [assess(t.as_py(), rules) for t in texts]
            values = list(zip(*rows, strict=True)) or [()] * len(fields)
            if not with_text:
                values[-1] = (None,) * len(rows)
            yield pa.StructArray.from_arrays(
                [pa.array(v, f.type) for v, f in zip(values, fields, strict=True)], fields=fields)

    name = free_name(docs, "verdict")
    verdict = F.arrow_udf(judge, _STRUCT, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    return docs.withColumn(name, verdict(F.col(f"`{text_col}`").cast("string"))), name


def keep_good(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failed lines; the columns stay those of ``docs``."""
    found, verdict = judged(docs, text_col, rules)
    return (found.filter(F.col(verdict)["kept"])
            .withColumn(text_col, F.col(verdict)["clean_text"]).drop(verdict))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found, verdict = judged(docs, with_text=False)
    return found.select("doc_id", *(F.col(verdict)[name].alias(name) for name, _ in _FIELDS[:-1]))
