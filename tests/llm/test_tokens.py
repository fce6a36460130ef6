"""Both tokenizers against the public libraries, on odd and ordinary texts."""

from __future__ import annotations

import os
import random

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hackney.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [*" \t\n\x1c\x85\xa0　​ab'²٣!_-中é😀\"\\", "<|endoftext|>", "'ll", "  ", "hello world", "ß"]
    return [None, "", "x" * 300, *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(800))]


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        counted = token_counts.count_tokens(docs, file.read()).collect()
    library = Tokenizer.from_file(path)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in sorted(counted)] == expected


def ranks_and_library() -> tuple[dict[str, int], tiktoken.Encoding]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, encoding="ascii") as file:
        ranks = byte_bpe.read_ranks(file.read())
    symbols = {symbol.encode("latin-1"): rank for symbol, rank in ranks.items()}
    return ranks, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=symbols, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks, library = ranks_and_library()
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(byte_bpe.encode_and_decode(docs.withColumn("ids", F.lit(0)), ranks).collect())
    assert [r.ids for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]


def test_very_long_words_equal_the_library(spark):
    ranks, library = ranks_and_library()
    rng = random.Random(2)
    alphabets = ["acgt", "etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz", "的一是不了人我在", "-", "-=", "0123456789", "éa"]
    texts = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (127, 129, 1000, 2500)]
    texts.append("".join(rng.choices(alphabets[2], k=100_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    rows = sorted(byte_bpe.encode_and_decode(docs, ranks).collect())
    assert [r.ids for r in rows] == [library.encode_ordinary(t) for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == texts
