"""Near-duplicate documents by SimHash, joined over the anchors of a covering code.

A document's fingerprint has the majority of each bit over the hashes of its word
shingles; similar documents differ in few bits. To find all pairs within a few bits
without comparing all with all, the points of a covering code serve as anchors: every
fingerprint lies within the code's covering radius of one. Each fingerprint is at home
at its nearest anchor and also visits every anchor within the covering radius plus the
allowed distance. If two fingerprints are close, the second visits the first one's
home, so comparing the home and visiting fingerprints of each anchor finds every pair.

The code is two blocks of the binary Golay code, whose 4,096 words cover all 23-bit
strings within three bits. It is perfect, so the nearest anchor is unique. The 46 bits
used give 16.8 million anchors; a fingerprint visits about 60 of them. The other 18
bits count in the comparison alone.

Only different fingerprints are joined: exact copies, however many, are one.

Defined cases: texts without a word, null ones included, have fingerprint zero and are
linked like others; a null id joins its text's component but never names it; rows that
repeat an id are documents of their own, so one row of each component stays, without an
id only if none has one; an empty table gives an empty result. Extra columns pass through ``drop_near_duplicates`` unchanged.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.components import connected_components
from hackney.llm.tables import free_name, keyed_rows, read_table
from hackney.session import staged_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2

# The Golay code: multiples of x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
BLOCK_BITS = 23
CHECK_BITS = 11
RADIUS = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Per document its ``id`` and ``fingerprint``, a long with the same 64 bits."""

    def batch(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select(
        F.col(id_col).alias("id"), F.pandas_udf(batch, "long")(F.col(text_col)).alias("fingerprint")
    )


def syndrome(value: int) -> int:
    """Remainder by the generator: zero for code words, and equal within a coset."""
    for bit in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        if value >> bit & 1:
            value ^= GENERATOR << (bit - CHECK_BITS)
    return value


@cache
def _flips(max_distance: int) -> list[list[np.ndarray]]:
    """By syndrome and excess, the flips that lead from a string to an anchor.

    The excess is how far beyond the covering radius the anchor lies.
    """
    single = [syndrome(1 << bit) for bit in range(BLOCK_BITS)]
    found = [[[] for _ in range(max_distance + 1)] for _ in range(1 << CHECK_BITS)]
    for weight in range(RADIUS + max_distance + 1):
        for bits in combinations(range(BLOCK_BITS), weight):
            rest = flip = 0
            for bit in bits:
                rest ^= single[bit]
                flip |= 1 << bit
            found[rest][max(0, weight - RADIUS)].append(flip)
    return [[np.array(flips, dtype=np.int64) for flips in by_excess] for by_excess in found]


def anchors(value: int, max_distance: int = MAX_DISTANCE) -> np.ndarray:
    """Anchors that a fingerprint visits, its home first.

    Twelve consecutive bits determine a code word, so an anchor is named by 24.
    """
    flips = _flips(max_distance)
    mask = (1 << BLOCK_BITS) - 1
    blocks = value & mask, value >> BLOCK_BITS & mask
    one, two = (
        [(block ^ flip) >> CHECK_BITS for flip in flips[syndrome(block)]] for block in blocks
    )
    shift = BLOCK_BITS - CHECK_BITS
    return np.concatenate(
        [
            np.bitwise_or.outer(a << shift, b).ravel()
            for i, a in enumerate(one)
            for b in two[: max_distance + 1 - i]
        ]
    )


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs of different fingerprints, ``one`` < ``two``, within the distance."""

    def batch(values: pd.Series) -> pd.Series:
        return pd.Series([anchors(int(v) & (1 << 64) - 1, max_distance) for v in values])

    visits = F.pandas_udf(batch, "array<int>")(F.col("fingerprint"))
    placed = staged_table(
        fingerprints.select("fingerprint").distinct().select("fingerprint", visits.alias("anchors")),
        "anchors",
    )
    home = placed.select(F.col("anchors")[0].alias("anchor"), F.col("fingerprint").alias("one"))
    visiting = placed.select(F.explode("anchors").alias("anchor"), F.col("fingerprint").alias("two"))
    close = F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= max_distance
    return home.join(visiting, "anchor").where((F.col("one") < F.col("two")) & close).select("one", "two")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per document its ``id``, ``fingerprint`` and ``component``.

    The component is the least id reachable over links between documents.
    """
    marked = staged_table(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(close_pairs(marked, max_distance))
    linked = roots.withColumnRenamed("node", "fingerprint").join(first, "fingerprint")
    joined = linked.groupBy("root").agg(F.min("first").alias("joined_first"))
    components = first.join(
        linked.join(joined, "root").select("fingerprint", "joined_first"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("joined_first", "first").alias("component"))
    return marked.join(components, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with one row of each component, the first with the least id."""
    rows, key = keyed_rows(docs)
    order = free_name(rows, "order")
    # Nulls sort first, so rows with an id are put before them.
    ordered = rows.withColumn(
        order, F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(key).alias("key"))
    )
    groups = near_duplicate_groups(ordered, order, text_col, shingle_words, max_distance)
    copies = groups.where(F.col("id.key") != F.col("component.key")).select(F.col("id.key").alias(key))
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
