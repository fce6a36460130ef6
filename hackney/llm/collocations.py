"""Collocations: phrases whose words stand together more often than chance has it.

A phrase is cut in two at every place, and its score compares how often it occurs with how
often its parts would meet by chance. That takes the counts of every first part and every
rest, and of phrases one word longer.

Counting reads the corpus once for words, once for pairs and once for all longer phrases.
A phrase can only be frequent if its parts are, so each reading counts only phrases whose
parts passed the one before. Tasks know these from a bitmap of hashed phrases with a
fixed greatest size: it may let a rare phrase through to the exact count, but holds none back.

The counts are then laid out as sorted streams. In prefix order, where phrases are sorted by
their first word, then the second and so on, the last phrase of k words before a longer one
is that one's first part. One pass that remembers the last count of each length thus gives
all left counts; a second stream in suffix order, sorted from the last word backwards, gives
the right ones. The two streams are merged by phrase. A phrase as frequent as one with a word
more is only a fragment of it, which the streams show too.

Defined cases: a null text is empty and a null language is ``und``; repeated rows count each
time; an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.tables import read_table
from hackney.operators.ranking import top_k_per_group
from hackney.session import staged_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

# Phrases don't cross these; a byte that no UTF-8 text holds takes their place.
END = b"\xff"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(PIECE_ENDS + b"\t", END * len(PIECE_ENDS) + b" ")

CHUNK_BYTES = 4 << 20
BITS_A_PHRASE = 32
MOST_BITS = 1 << 27

COUNTS = "lang string, phrase string, count long"


def token_chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The words of the texts, with ``END`` between pieces, in parts of bounded size."""
    joined = END.join(texts).lower().translate(TO_WORDS)
    start = 0
    while start < len(joined):
        stop = joined.find(END, start + CHUNK_BYTES)
        stop = len(joined) if stop < 0 else stop
        yield joined[start:stop].replace(END, b" " + END + b" ").split()
        start = stop


def _chunks_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
        texts.setdefault(lang, []).append(text)
    for lang, several in texts.items():
        for tokens in token_chunks(several):
            yield lang, tokens


def _counted(lang: str, phrases: list[bytes], counts: np.ndarray | list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(phrases), pa.string()),
            pa.array(phrases, pa.binary()).cast(pa.string()),
            pa.array(counts, pa.int64()),
        ],
        ["lang", "phrase", "count"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, tokens in _chunks_by_language(batch):
            counts = Counter(tokens)
            del counts[END]
            yield _counted(lang, list(counts), list(counts.values()))


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = crc32(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def slots(first: np.ndarray, second: np.ndarray | int, n_bits: int) -> np.ndarray:
    """Bitmap positions of pairs of word hashes; a single word has 0 for its second."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) ^ second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) % np.uint64(n_bits)


def phrase_bitmap(frequent: DataFrame) -> np.ndarray:
    """A boolean array that is true at the slots of all phrases of one or two words."""
    n_bits = 64
    while n_bits < min(BITS_A_PHRASE * frequent.count(), MOST_BITS):
        n_bits *= 2

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                parts = word_hashes(lang, phrase.encode().split(b" "))
                found.append((parts[0], parts[1] if len(parts) > 1 else 0))
            first, second = np.array(found, np.uint64).reshape(-1, 2).T
            slot = slots(first, second, n_bits)
            bit = (np.uint64(1) << (slot % np.uint64(64))).view(np.int64)
            block = (slot // np.uint64(64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bit)], ["block", "bit"])

    # A row per 64 bits at most, so the greatest size of the bitmap bounds what is gathered.
    blocks = (
        frequent.select("lang", "phrase")
        .mapInArrow(marks, "block long, bit long")
        .groupBy("block")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def growing_phrases(
    lang: str, tokens: list[bytes], known: np.ndarray, pairs: np.ndarray | None, longest: int
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Phrases of two words and more whose parts may be frequent, with their counts.

    ``known`` is the bitmap of words and ``pairs`` that of pairs, if these are counted.
    Phrases grow word by word. A phrase's number and its next word's make the longer
    phrase's key, so equal phrases are counted by sorting numbers.
    """
    distinct = list(dict.fromkeys(tokens))
    hashes = word_hashes(lang, distinct)
    may_be = known[slots(hashes, 0, len(known))]
    number = {word: i for i, word in enumerate(distinct) if may_be[i] and word != END}
    ids = np.fromiter(map(number.get, tokens, repeat(-1)), np.int64, len(tokens))
    follows = (ids[:-1] >= 0) & (ids[1:] >= 0)
    at = np.flatnonzero(follows)
    if pairs is not None:
        at = at[pairs[slots(hashes[ids[at]], hashes[ids[at + 1]], len(pairs))]]
        follows = np.zeros(len(tokens), bool)
        follows[at] = True
    phrase = ids[at]
    for length in range(2, longest + 1):
        keys = phrase * len(distinct) + ids[at + length - 1]
        _, first, phrase, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        if pairs is None or length > 2:
            yield [b" ".join(tokens[i : i + length]) for i in at[first]], counts
        # A phrase can grow if its last word and the next one are a pair that may be frequent.
        grows = follows[np.minimum(at + length - 1, len(follows) - 1)]
        at, phrase = at[grows], phrase[grows]


def _frequent(texts: DataFrame, count_in_batches, min_count: int) -> DataFrame:
    counts = texts.mapInArrow(count_in_batches, COUNTS)
    counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where(F.col("count") >= min_count)


def phrase_counts(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Per language, phrases found at least ``min_count`` times, and the number of all words."""
    texts = docs.select(
        F.coalesce(lang_col, F.lit("und")).alias("lang"),
        F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"),
    )
    words = staged_table(_frequent(texts, _count_words, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("count") >= min_count)
    context = docs.sparkSession.sparkContext

    def counter(known, pairs, longest: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            maps = known.value, pairs and pairs.value
            for batch in batches:
                for lang, tokens in _chunks_by_language(batch):
                    for phrases, counts in growing_phrases(lang, tokens, *maps, longest):
                        yield _counted(lang, phrases, counts)

        return count

    known = context.broadcast(phrase_bitmap(words))
    pairs = staged_table(_frequent(texts, counter(known, None, 2), min_count), "pair-counts")
    known_pairs = context.broadcast(phrase_bitmap(pairs))
    longer = _frequent(texts, counter(known, known_pairs, max_words), min_count)
    longer = staged_table(longer, "phrase-counts")
    known.destroy()
    known_pairs.destroy()
    return words.unionByName(pairs).unionByName(longer), totals


def with_part_counts(counts: DataFrame, order: Column, name: str, max_words: int) -> DataFrame:
    """``counts`` with the counts of each phrase's parts of 1 word, 2 words and so on.

    ``order`` is the phrase's words as an array, from the end where parts begin. The column
    ``name`` is an array that holds the count of the part of k words at k - 1.
    """
    lengths = range(1, max_words)
    columns = [f"part_{k}" for k in lengths]

    def remember(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        last, place = dict.fromkeys(lengths, -1), 0
        for batch in batches:
            count, size = batch["count"].to_numpy(), batch["size"].to_numpy()
            rows = np.arange(len(count))
            parts = []
            for k in lengths:
                latest = np.maximum.accumulate(np.where(size == k, rows, -1))
                parts.append(np.where(latest < 0, last[k], count[latest]))
                last[k] = int(parts[-1][-1]) if len(count) else last[k]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(np.full(len(count), task, np.int64)),
                    pa.array(rows + place),
                    *(pa.array(part.astype(np.int64)) for part in parts),
                ],
                [*batch.schema.names, "task", "place", *columns],
            )
            place += len(count)

    added = ", ".join(f"{c} long" for c in ("task", "place", *columns))
    ordered = (
        counts.select("lang", "phrase", "count", order.alias("words"))
        .repartitionByRange("lang", "words")
        .sortWithinPartitions("lang", "words")
        .select("lang", "phrase", "count", F.size("words").alias("size"))
    )
    stream = staged_table(ordered.mapInArrow(remember, f"{COUNTS}, size int, {added}"), "stream")
    # What a task could not know stood last in an earlier one. There is a row for each task.
    ends = stream.groupBy("task").agg(*[F.max_by(c, "place").alias(c) for c in columns])
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "task",
        *[F.last(F.when(F.col(c) >= 0, F.col(c)), True).over(before).alias(f"{c}_before") for c in columns],
    )
    known = [F.when(F.col(c) >= 0, F.col(c)).otherwise(F.col(f"{c}_before")) for c in columns]
    return stream.join(F.broadcast(carried), "task").select(
        "lang", "phrase", "count", "size", F.array(*known).alias(name)
    )


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Per language and phrase that is no mere fragment, its weakest cut.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language,
    and ``score`` is 1000 a n / (l r), rounded down. The lowest score of all cuts counts.
    """
    counts, totals = phrase_counts(docs, text_col, lang_col, min_count, max_words)
    words = F.split("phrase", " ")
    left = with_part_counts(counts, words, "lefts", max_words)
    right = with_part_counts(counts, F.reverse(words), "rights", max_words)
    merged = staged_table(
        left.hint("merge").join(right.select("lang", "phrase", "rights"), ["lang", "phrase"]),
        "merged-streams",
    ).where("size > 1")
    # One word more that leaves the count as it was: the shorter phrase is a fragment.
    longer = merged.where("size > 2").select("lang", "count", "size", "lefts", "rights", words.alias("words"))
    fragments = longer.select(
        "lang",
        F.explode(
            F.array(
                F.when(F.expr("lefts[size - 2] = count"), F.expr("slice(words, 1, size - 1)")),
                F.when(F.expr("rights[size - 2] = count"), F.expr("slice(words, 2, size - 1)")),
            )
        ).alias("words"),
    ).where("words IS NOT NULL")
    fragments = fragments.select("lang", F.array_join("words", " ").alias("phrase"))
    # Products may pass 64 bits, so they are decimals.
    cut = """
        transform(sequence(1, size - 1), k -> struct(
            (1000BD * CAST(count AS DECIMAL(20, 0)) * n)
                div (CAST(lefts[k - 1] AS DECIMAL(19, 0)) * rights[size - k - 1]) AS score,
            k, lefts[k - 1] AS l, rights[size - k - 1] AS r))
    """
    return (
        merged.join(fragments, ["lang", "phrase"], "left_anti")
        .join(F.broadcast(totals), "lang")
        .withColumn("cut", F.array_min(F.expr(cut)))
        .select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``, ranked from 1."""
    found = collocations(read_table(spark, folder, "documents"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    return top_k_per_group(found, ["lang"], order, TOP).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
