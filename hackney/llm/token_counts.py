"""Token counts by byte-pair merging, without producing the tokens.

A word's symbols form a doubly linked list and its adjacent pairs a heap ordered by
merge rank. The lowest-ranked pair is merged until no pair has a rank; the count is
the number of symbols at first less the merges. A word's count is kept in a table of
bounded size, since a few words make up most of any text.

The tokenizer is a byte-level BPE in the JSON format of the ``tokenizers`` library,
and the counts are those of its ``encode`` without special tokens added at the ends,
truncation or padding. Special tokens written inside a text count as one token each,
as they do there.

Defined cases: a null text counts as empty and has no tokens; repeated rows count
alike; an empty table gives an empty result. Whole texts are read.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tables import read_table

TOKEN_LIMIT = 512
TOKENIZER_FILE = "byte_bpe_50k.json"

# Characters with the White_Space property.
SPACES = r"\t-\r \x85\xa0  -     　"
# Words with their marks, and the white space between them. No piece reaches over the
# ends of such a chunk, so chunks can be counted one by one.
CHUNK = regex.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)

# Chunks and pieces whose counts a task remembers, and how long they may be.
REMEMBERED = 500_000
REMEMBERED_CHARS = 48

RESULT = "n_bytes long, n_tokens long"


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves and the others, in order, for
    the characters from U+0100.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def count_after_merges(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pair, the first on a tie, to the end.

    ``merges`` gives a pair's rank and the symbol it becomes.
    """
    symbols = list(symbols)
    count = len(symbols)
    after = [*range(1, count), -1]
    before = list(range(-1, count - 1))
    heap = [
        (*merges[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges
    ]
    heapq.heapify(heap)
    while heap:
        _, merged, at, pair = heapq.heappop(heap)
        right = after[at]
        if right < 0 or (symbols[at], symbols[right]) != pair:
            continue
        symbols[at], symbols[right] = merged, -1
        after[at] = after[right]
        if after[at] >= 0:
            before[after[at]] = at
        count -= 1
        for left in (before[at], at):
            if left >= 0 and after[left] >= 0:
                pair = (symbols[left], symbols[after[left]])
                if pair in merges:
                    heapq.heappush(heap, (*merges[pair], left, pair))
    return count


class _Remembered(dict):
    """Counts by text, computed on first use and kept while there is room."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> int:
        n = self.count(text)
        if len(text) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = n
        return n


class TokenCounter:
    """Counts tokens by the vocabulary and merges of a tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        kinds = spec["model"]["type"], (spec["pre_tokenizer"] or {}).get("type")
        if kinds != ("BPE", "ByteLevel") or spec["normalizer"]:
            raise ValueError(f"expected a byte-level BPE without a normalizer, got {kinds}")
        vocab = spec["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self.of_byte = [vocab[c] for c in byte_characters()]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = _Remembered(self._count_piece)
        self.chunks = _Remembered(self._count_chunk)

    def _count_piece(self, piece: str) -> int:
        return count_after_merges([self.of_byte[b] for b in piece.encode()], self.merges)

    def _count_chunk(self, chunk: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECE.findall(chunk)))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        inside = sum(sum(map(self.chunks.__getitem__, CHUNK.findall(part))) for part in parts)
        return inside + len(parts) - 1


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Per document its id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    # Sent to each executor once, and parsed once per task.
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            texts = texts.fillna("")
            yield pd.DataFrame(
                {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [counter.count(t) for t in texts]}
            )

    counted = F.pandas_udf(counts, RESULT)(F.col(text_col))
    return (
        docs.select(F.col(id_col), counted.alias("counted"))
        .select(id_col, "counted.*")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of every row of ``documents``.

    ``tokenizer_dir`` holds the tokenizer file; the environment variable TOKENIZER_DIR
    names it by default.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return count_tokens(read_table(spark, folder, "documents"), file.read())
