"""Finding benchmark items inside documents, down to near copies.

An item is looked for with windows of its own size:

1. Documents are reduced to word hashes. A filter of fixed size tells which of their
   shingles an item may have, and of what size such items are. It passes few places.
2. Every item-sized window in which enough shingles pass gets a SimHash of its words.
3. A multi-index pairs windows with items of one size. The fingerprints are cut into
   blocks, and each item is listed under its blocks' bits and all changes of a few of
   them, so that any two fingerprints within the radius meet in some block.
4. The pairs found are verified by the exact weighted Jaccard similarity of their
   shingles, each shingle weighing as often as it occurs.

Words are runs of letters and digits in lower case, so marks and line breaks don't
hide a copy. Everything runs as built-in functions of Spark.

Defined cases: null texts have no words; items of fewer words than a shingle can't be
told from ordinary prose and are never found; items with one text are all reported;
a document that repeats an item gives one row, for its best window; repeated rows are
reported each, and ``drop_leaking`` removes leaking rows whatever their id; empty tables
give an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tables import keyed_rows, read_table
from hackney.session import staged_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Bits in which similar passages may differ. At a similarity of 0.8 a passage of 40
# words differs in about 9 bits, with a deviation of 3.
RADIUS = 19
# More blocks list an item under fewer keys, but pair it with more windows by chance.
BLOCKS = 5

# The shingle filter has 2^20 bits and tests three of them for each shingle.
FILTER_BITS = 20
FILTER_PROBES = (0, 20, 40)


def word_hashes(text_col: str) -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(hashes: str) -> Column:
    """Hashes of all runs of five words of an array column."""
    last = F.size(hashes) - SHINGLE_WORDS
    run = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE_WORDS)))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(
        F.array().cast("array<bigint>")
    )


def simhash(hashes: str) -> Column:
    """The majority of each bit over an array column of hashes."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
            2 * aggregate({hashes}, 0, (n, h) -> n + getbit(h, b)) > size({hashes}),
            shiftleft(1L, b), 0L))"""
    )


def numbered(sorted_hashes: str) -> Column:
    """Each value of a sorted array with the number of equal ones before it, as one hash.

    Sets of these intersect as the multisets of the values do.
    """
    return F.expr(
        f"transform({sorted_hashes}, (h, i) -> xxhash64(h, i - array_position({sorted_hashes}, h)))"
    )


def _probe(shingle: Column, probe: int) -> Column:
    return F.shiftrightunsigned(shingle, probe).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def shingle_filter(items: DataFrame) -> Column:
    """A literal array of longs whose bits are set for the items' shingles, alone and with the item's size."""
    keys = items.select("size", F.explode("shingles").alias("shingle")).select(
        F.explode(F.array("shingle", F.xxhash64("shingle", "size"))).alias("key")
    )
    bits = keys.select(F.explode(F.array(*(_probe(F.col("key"), p) for p in FILTER_PROBES))).alias("bit"))
    words = [0] * (1 << FILTER_BITS - 6)
    for at, word in bits.groupBy(F.expr("bit div 64")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))")).collect():
        words[at] = word
    return F.from_json(F.lit(json.dumps(words)), "array<bigint>")


def _may_hold(filter_bits: Column, shingle: Column) -> Column:
    found = F.lit(True)
    for probe in FILTER_PROBES:
        bit = _probe(shingle, probe)
        word = F.get(filter_bits, F.shiftright(bit, 6).cast("int"))
        found = found & (F.getbit(word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return found


def _by_block(table: DataFrame, radius: int, changed: bool) -> DataFrame:
    """A row per block of each fingerprint, with the block's number and bits.

    If ``changed``, there are also rows for all changes of as many bits as two
    fingerprints within the radius can differ by in the block where they differ least.
    """
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    most = radius // BLOCKS if changed else 0
    keys = []
    for block, (first, end) in enumerate(zip(edges, edges[1:])):
        own = F.shiftrightunsigned("simhash", first).bitwiseAND(F.lit((1 << end - first) - 1))
        changes = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(end - first), n)]
        bits = F.from_json(F.lit(json.dumps(changes)), "array<bigint>")
        keys.append(F.transform(bits, lambda c: F.struct(F.lit(block).alias("block"), own.bitwiseXOR(c).alias("bits"))))
    return table.withColumn("key", F.explode(F.concat(*keys))).select("*", "key.*").drop("key")


def index_pairs(windows: DataFrame, items: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every ``window`` and ``item`` of one ``size`` whose ``simhash`` differ in at most ``radius`` bits."""
    apart = F.bit_count(F.col("w.simhash").bitwiseXOR(F.col("i.simhash")))
    return (
        _by_block(windows.select("window", "size", "simhash"), radius, changed=False)
        .alias("w")
        .join(
            _by_block(items.select("item", "size", "simhash"), radius, changed=True).alias("i"),
            ["size", "block", "bits"],
        )
        .select("window", "item", apart.alias("bits_apart"))
        .where(F.col("bits_apart") <= radius)
        .distinct()
    )


def benchmark_items(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The different item texts: ``item`` (a hash), ``words``, ``size``, shingles and SimHash."""
    return (
        benchmark.select(word_hashes(text_col).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS)
        .distinct()
        .select("words", F.size("words").alias("size"), shingles("words").alias("shingles"))
        .select(
            F.xxhash64("words").alias("item"),
            "size",
            "shingles",
            F.array_sort("shingles").alias("sorted"),
            simhash("words").alias("simhash"),
        )
        .withColumn("numbered", numbered("sorted"))
        .drop("sorted")
    )


def _starts(places: Column, size: Column, least: float) -> Column:
    """Where windows of ``size`` words start that hold enough of the sorted places of shingles."""
    n = size - (SHINGLE_WORDS - 1)
    enough = F.ceil(n * F.lit(least) - 1e-9).cast("int")

    def around(place: Column, i: Column) -> Column:
        # Windows with this place as their first must reach the last one needed.
        earliest = F.get(places, i + enough - 1) - n + 1
        return F.when(earliest <= place, F.sequence(F.greatest(earliest, F.lit(0)), place)).otherwise(
            F.array().cast("array<int>")
        )

    return F.array_distinct(F.flatten(F.transform(places, around)))


def item_sized_windows(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    """The documents' windows of an item's size in which enough shingles pass the filter."""
    filter_bits = shingle_filter(items)
    # At most one size for each length that an item has.
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())

    def if_shared(shingle: Column, at: Column) -> Column:
        return F.when(
            _may_hold(filter_bits, shingle), F.struct(at.alias("at"), shingle.alias("shingle"))
        )

    def places(size: Column) -> Column:
        of_size = F.filter("shared", lambda s: _may_hold(filter_bits, F.xxhash64(s["shingle"], size)))
        return F.struct(size.alias("size"), F.transform(of_size, lambda s: s["at"]).alias("places"))

    # Only documents that share something are kept, as hashes, for the later steps. The
    # row number keeps Spark from moving the filter below, into the arrays it reads.
    sharing = staged_table(
        docs.select(F.col(id_col).alias("id"), word_hashes(text_col).alias("words"))
        .withColumn("shingles", shingles("words"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "words",
            F.array_compact(F.transform("shingles", if_shared)).alias("shared"),
        )
        .where(F.size("shared") > 0),
        "sharing-documents",
    )
    return (
        sharing.withColumn("of_size", F.explode(F.transform(F.lit(sizes).cast("array<int>"), places)))
        .select("row", "id", "words", "of_size.*")
        .withColumn("start", F.explode(_starts(F.col("places"), F.col("size"), least)))
        .select("row", "id", "start", "size", F.expr("slice(words, start + 1, size)").alias("words"))
        .withColumn("shingles", F.array_sort(shingles("words")))
        .select(
            F.struct("row", "start", "size").alias("window"),
            "id",
            "size",
            simhash("words").alias("simhash"),
            numbered("shingles").alias("numbered"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """A row per document and benchmark item in it: ids, best window, bits apart, similarity."""
    items = staged_table(benchmark_items(benchmark, item_text_col), "benchmark-items")
    windows = staged_table(item_sized_windows(docs, items, id_col, text_col, min_similarity), "windows")
    near = index_pairs(windows, items, radius)
    common = F.size(F.array_intersect("w.numbered", "i.numbered"))
    verified = (
        near.join(windows.alias("w"), "window")
        .join(items.select("item", "numbered").alias("i"), "item")
        .select(
            "window",
            "item",
            "id",
            "bits_apart",
            (common / (F.size("w.numbered") + F.size("i.numbered") - common)).alias("similarity"),
        )
        .where(F.col("similarity") >= min_similarity)
    )
    best = verified.groupBy("window.row", "item").agg(
        F.max_by(
            F.struct("id", "window", "bits_apart", "similarity"),
            F.struct("similarity", -F.col("window.start")),
        ).alias("best")
    )
    names = benchmark.select(
        F.col(item_col).alias("item_id"), F.xxhash64(word_hashes(item_text_col)).alias("item")
    )
    return best.join(names, "item").select(
        F.col("best.id").alias(id_col),
        "item_id",
        F.col("best.window.start").alias("first_word"),
        F.col("best.window.size").alias("n_words"),
        F.col("best.bits_apart").alias("bits_apart"),
        F.col("best.similarity").alias("similarity"),
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    rows, key = keyed_rows(docs)
    leaks = find_leaks(rows, benchmark, key, text_col).select(key).distinct()
    return rows.join(leaks, key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in any row of ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
