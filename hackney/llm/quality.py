"""Quality rules that clean a document line by line before judging it.

Web text is mostly good documents with bad lines in them: menus, cookie
notices, decorated headings. Each line is held against three rules:

- punctuation: most of its words carry runs of marks such as ``!!`` or ``$$$``
- navigation: its words are separated by ``|``, ``>`` and the like, as in a menu
- boilerplate: it is short and holds a stock phrase such as "all rights reserved", or
  it says each word over and over, as filler does

Lines that fail one are removed. A document is rejected when too large a share
of its words went with them, when it is too short, or when it repeats itself.

Words are runs of characters other than ASCII white space. Defined cases: a null
or empty text has no words and is rejected; other columns, whatever their names,
pass through ``keep_good_documents`` unchanged; repeated rows are judged alike; an
empty table gives an empty result. Whole texts are read, whatever their length.
"""

from __future__ import annotations

import re
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tables import free_name, read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 40
# A power of two, see repeated_window_words.
REPEAT_WINDOW = 8

# A boilerplate phrase condemns a line only if the line has at most this many words.
BOILERPLATE_WORDS = 15
BOILERPLATE = re.compile(
    "all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|use of cookies"
    "|accept (?:all )?cookies|enable javascript|click here|read more|sign up for|log in to"
    "|subscribe to our|follow us on|share on (?:facebook|twitter)|lorem ipsum",
    re.IGNORECASE,
)
MENU_SEPARATORS = frozenset("| > < » « · • / :: -> »»".split())
# Two or more marks in a row, other than an ellipsis, which prose uses.
MARK_RUN = re.compile(r"[!?#*$%&=~^_+<>|]{2,}")

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_words long, clean_text string"
)


class Verdict(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    lost_words: int
    clean_text: str | None


def repeated_window_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the list.

    Runs of 1, 2, 4, ... words are numbered in turn, equal runs alike, each from the
    numbers of its two halves; so the answer is exact, without comparing texts.
    """
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    runs = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    width = 1
    while width < window:
        if len(number) == len(runs):
            return 0
        pairs = runs[:-width] * len(words) + runs[width:]
        number, runs = np.unique(pairs, return_inverse=True)
        width *= 2
    found = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[found] += 1
    edges[found + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def line_fails(line: str, words: list[str]) -> bool:
    """Whether the punctuation, navigation or boilerplate rule removes a line."""
    # A run has two marks or more, so runs can only be too many where marks are.
    if sum(map(line.count, "!?#*$%&=~^_+<>|")) > len(words):
        if 2 * len(MARK_RUN.findall(line)) > len(words):
            return True
    if len(words) > 4 and not MENU_SEPARATORS.isdisjoint(words):
        if 5 * sum(w in MENU_SEPARATORS for w in words) > len(words):
            return True
    if len(words) <= BOILERPLATE_WORDS:
        return BOILERPLATE.search(line) is not None
    return 2 * sum(map(eq, words, words[1:])) > len(words)


def judge(text: str | None) -> Verdict:
    """All counts of one text, its cleaned form and whether it is kept."""
    text = text or ""
    words = text.encode().split()
    repeated = repeated_window_words(words)
    seen: set[str] = set()
    good: list[str] = []
    repeats = lost = 0
    for line in text.split("\n"):
        own = line.split()
        if line.strip(WHITE_SPACE):
            repeats += line in seen
            seen.add(line)
        if own and line_fails(line, own):
            lost += len(own)
        else:
            good.append(line)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return Verdict(
        n_words=len(words),
        word_chars=len(text) - sum(map(text.count, WHITE_SPACE)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=repeats,
        n_repeat_words=repeated,
        base_failed=failed,
        kept=not failed and 100 * lost <= MAX_LOST_PERCENT * len(words),
        lost_words=lost,
        clean_text="\n".join(good),
    )


def _judge_batch(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([judge(t) for t in texts], columns=Verdict._fields)


def _verdicts(text_col: str) -> Column:
    # Spark would judge each text a second time to filter by the verdict, if it were free to.
    return F.pandas_udf(_judge_batch, RESULT).asNondeterministic()(F.col(text_col))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, counts, verdict and cleaned text."""
    judged = docs.select(F.col(id_col), _verdicts(text_col).alias("verdict"))
    return judged.select(id_col, "verdict.*")


def keep_good_documents(
    docs: DataFrame, text_col: str = "text", length_col: str | None = None
) -> DataFrame:
    """The kept documents with their failing lines removed, in the columns of ``docs``.

    ``length_col`` names a column with the text's length, to be counted anew.
    """
    verdict = free_name(docs, "verdict")
    good = docs.withColumn(verdict, _verdicts(text_col)).where(F.col(verdict)["kept"])
    good = good.withColumn(text_col, F.col(verdict)["clean_text"])
    if length_col:
        kind = docs.schema[length_col].dataType
        good = good.withColumn(length_col, F.length(text_col).cast(kind))
    return good.select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``."""
    return judge_documents(read_table(spark, folder, "documents")).drop("clean_text")
