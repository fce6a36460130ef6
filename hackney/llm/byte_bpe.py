"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A split pattern cuts texts into words. A word's bytes start as symbols of their own,
and a fold merges the adjacent pair of lowest rank until none has a rank; the ranks are
a literal map inside the expression. A few words make up most of a corpus, so the most
frequent different words are encoded once and become a second literal map, and only the
others are folded where they occur. Both maps have a fixed greatest size. Decoding
looks up each id's bytes and concatenates them.

Bytes are held as text with one Latin-1 character each, since literals and maps of text
are the cheaper ones. Documents are never shuffled, only counts of words.

Defined cases: a null text counts as empty and has no ids; repeated rows are encoded
alike; an empty table gives an empty result. Whole texts are encoded. Very long words are
merged piece by piece, so their time grows with their length.
"""

from __future__ import annotations

import base64
import json
import os
import uuid
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tables import free_name, read_table
from hackney.session import staged_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Characters with the White_Space property, which \s means in the vocabulary's pattern.
SPACES = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)

# Frequent words encoded once, and their greatest length in bytes. More words save time
# and cost memory on Spark's driver.
FREQUENT_WORDS = 250_000
FREQUENT_BYTES = 32
FREQUENT_FILES = 32

# Words of more than two pieces are merged piece by piece.
PIECE_BYTES = 64

NO_RANK = 2**31 - 1


def read_ranks(text: str) -> dict[str, int]:
    """Rank by symbol from a file of base64 symbols and ranks; a rank is also the symbol's id."""
    pairs = (line.split() for line in text.splitlines() if line)
    return {base64.b64decode(symbol).decode("latin-1"): int(rank) for symbol, rank in pairs}


def literal_map(buckets: list[str], kind: str) -> tuple[Column, int]:
    """A map as a literal array of small maps, each given in JSON, and the array's size.

    A key is in the map numbered by its checksum. Spark searches a map from its start, so
    one large map would be slow.
    """
    return F.from_json(F.lit(f"[{','.join(buckets)}]"), f"array<map<string,{kind}>>"), len(buckets)


def rank_map(ranks: dict[str, int]) -> tuple[Column, int]:
    buckets: list[dict[str, int]] = [{} for _ in range(len(ranks) // 2 + 1)]
    for symbol, rank in ranks.items():
        buckets[crc32(symbol.encode()) % len(buckets)][symbol] = rank
    return literal_map([json.dumps(bucket) for bucket in buckets], "int")


def look_up(literal: tuple[Column, int], key: Column) -> Column:
    buckets, size = literal
    return F.try_element_at(F.get(buckets, (F.crc32(key) % size).cast("int")), key)


def to_bytes_text(text: Column) -> Column:
    """A text's UTF-8 bytes, as Latin-1 characters."""
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")


def split_words(text_col: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(PATTERN), 0)


def merged_symbols(word: Column, ranks: tuple[Column, int]) -> Column:
    """The symbols that one word, given as a text of bytes, ends as."""

    def pair_rank(parts: Column):
        def ranked(at: Column) -> Column:
            rank = look_up(ranks, F.concat(F.get(parts, at - 1), F.get(parts, at)))
            return F.struct(F.coalesce(rank, F.lit(NO_RANK)).alias("rank"), at.alias("at"))

        return ranked

    def state(parts: Column, is_open: bool) -> Column:
        return F.struct(parts.alias("parts"), F.lit(is_open).alias("open"))

    def merge(parts: Column):
        def at_pair(best: Column) -> Column:
            at = best["at"]
            pair = F.array(F.concat(F.get(parts, at - 1), F.get(parts, at)))
            merged = F.concat(F.slice(parts, 1, at - 1), pair, F.slice(parts, at + 2, F.size(parts)))
            return F.when(best["rank"] < NO_RANK, state(merged, True)).otherwise(state(parts, False))

        return at_pair

    def step(now: Column, _: Column) -> Column:
        parts = now["parts"]
        pairs = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), pair_rank(parts))
        # The array of one gives the best pair a name, so it is looked for once.
        merged = F.get(F.transform(F.array(F.array_min(pairs)), merge(parts)), 0)
        return F.when(now["open"] & (F.size(parts) > 1), merged).otherwise(now)

    return F.aggregate(
        F.sequence(F.lit(1), F.length(word)),
        state(F.split(word, ""), True),
        step,
        lambda now: now["parts"],
    )


def merged_in_pieces(word: Column, ranks: tuple[Column, int]) -> Column:
    """As ``merged_symbols``, in time that grows with the word's length, not its square.

    Symbols are the right ones if each two neighbours stay apart when merged by themselves.
    So pieces are merged one after another, each together with the last symbols before it,
    and only the seam to the symbols before those is left to check. Null if a seam fails.
    """

    def add(now: Column, start: Column) -> Column:
        piece = F.concat(now["tail"], F.substring(word, start, F.lit(PIECE_BYTES)))

        def settle(symbols: Column) -> Column:
            last = lambda n: F.slice(symbols, -F.least(F.lit(n), F.size(symbols)), F.lit(n))
            tail = F.when(F.length(F.array_join(last(8), "")) <= PIECE_BYTES, last(8)).otherwise(last(2))
            settled = F.slice(symbols, F.lit(1), F.size(symbols) - F.size(tail))
            seam = F.concat(now["before"], F.get(symbols, 0))
            holds = (now["before"] == "") | (F.size(merged_symbols(seam, ranks)) == 2)
            return F.struct(
                F.concat(now["settled"], F.array(settled)).alias("settled"),
                F.coalesce(F.get(settled, F.size(settled) - 1), now["before"]).alias("before"),
                F.array_join(tail, "").alias("tail"),
                (now["holds"] & holds).alias("holds"),
            )

        return F.get(F.transform(F.array(merged_symbols(piece, ranks)), settle), 0)

    start = F.struct(
        F.array().cast("array<array<string>>").alias("settled"),
        F.lit("").alias("before"),
        F.lit("").alias("tail"),
        F.lit(True).alias("holds"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(word), F.lit(PIECE_BYTES)),
        start,
        add,
        lambda now: F.when(
            now["holds"], F.concat(F.flatten(now["settled"]), merged_symbols(now["tail"], ranks))
        ),
    )


def fold_merges(word: Column, ranks: tuple[Column, int]) -> Column:
    """The ids of one word, given as a text of bytes."""
    literal, size = ranks

    def ids(named: Column) -> Column:
        known = named, size
        whole = merged_symbols(word, known)
        symbols = F.when(F.length(word) <= 2 * PIECE_BYTES, whole).otherwise(
            F.coalesce(merged_in_pieces(word, known), whole)
        )
        return F.transform(symbols, lambda symbol: look_up(known, symbol))

    # The array of one gives the literal a name, so the plan holds it once.
    return F.get(F.transform(F.array(literal), ids), 0)


def frequent_words(
    docs: DataFrame, text_col: str, ranks: tuple[Column, int], most: int
) -> tuple[str, int]:
    """The ids of the words found most often, at most ``most`` of them.

    They are in a session variable, an array of maps of the given size.
    """
    size = most // 2 + 1
    # Written by map and read again, so that no plan with a shuffle holds the literals:
    # Spark's driver keeps the text of every plan, once for each change at run time.
    frequent = staged_table(
        docs.select(F.explode(split_words(text_col)).alias("word"))
        .groupBy("word")
        .count()
        .where((F.col("count") > 1) & (F.octet_length("word") <= FREQUENT_BYTES))
        .orderBy(F.desc("count"), "word")
        .limit(most)
        .groupBy((F.crc32("word") % size).alias("bucket"))
        .agg(F.collect_list("word").alias("words"))
        .repartition(FREQUENT_FILES),
        "frequent-words",
    )
    ids = F.transform(
        "words",
        lambda word: F.struct(word.alias("word"), fold_merges(to_bytes_text(word), ranks).alias("ids")),
    )
    encoded = staged_table(frequent.select("bucket", ids.alias("ids")), "frequent-ids")
    spark = docs.sparkSession
    every_bucket = spark.range(size).join(encoded, F.col("id") == F.col("bucket"), "left")
    none = F.array().cast(encoded.schema["ids"].dataType)
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("ids", none).alias("ids"))))
    buckets = every_bucket.agg(in_order.alias("buckets")).select(
        F.transform("buckets", lambda bucket: F.map_from_entries(bucket["ids"])).alias("buckets")
    )
    # A session variable stays inside the JVM in Spark's compact format, and becomes a
    # literal where it is used. A literal sent from Python takes several times the memory.
    name = f"frequent_words_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} array<map<string, array<int>>>")
    spark.sql(f"SET VARIABLE {name} = (SELECT buckets FROM {{buckets}})", buckets=buckets)
    return name, size


def encode(
    docs: DataFrame,
    ranks: dict[str, int],
    text_col: str = "text",
    ids_col: str = "ids",
    frequent: int = FREQUENT_WORDS,
) -> DataFrame:
    """``docs`` with the token ids of each text in the new column ``ids_col``."""
    literal = rank_map(ranks)
    variable, size = frequent_words(docs, text_col, literal, frequent)
    known = F.col(variable), size

    def word_ids(word: Column) -> Column:
        return F.coalesce(look_up(known, word), fold_merges(to_bytes_text(word), literal))

    encoded = docs.withColumn(ids_col, F.flatten(F.transform(split_words(text_col), word_ids)))
    # The plan has its own hold on the value; the session would keep it for good.
    docs.sparkSession.sql(f"DROP TEMPORARY VARIABLE {variable}")
    return encoded


def concatenated(ids: str, pieces: list[bytes]) -> Column:
    """The binary pieces of an array column of ids, one after another."""
    literal = F.from_json(F.lit(json.dumps([piece.hex() for piece in pieces])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(literal, i)), ""))


def decode(ids: str, ranks: dict[str, int]) -> Column:
    """The bytes that an array column of ids stands for."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for symbol, rank in ranks.items():
        pieces[rank] = symbol.encode("latin-1")
    return concatenated(ids, pieces)


def little_endian(ids: str, size: int) -> Column:
    """An array column of ids below ``size`` as unsigned 32-bit integers."""
    return concatenated(ids, [i.to_bytes(4, "little") for i in range(size)])


def encode_and_decode(
    docs: DataFrame,
    ranks: dict[str, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = FREQUENT_WORDS,
) -> DataFrame:
    """Per document its id, token ids, and the bytes decoded from these."""
    ids = free_name(docs, "ids")
    encoded = encode(docs.select(id_col, text_col), ranks, text_col, ids, frequent)
    return encoded.select(id_col, F.col(ids).alias("ids"), decode(ids, ranks).alias("decoded"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every row of ``documents``, with hashes of ids and decoded bytes.

    ``tokenizer_dir`` holds the file of ranks; the environment variable TOKENIZER_DIR
    names it by default.
    """
    return token_digests(read_table(spark, folder, "documents"), tokenizer_dir)


def token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None, frequent: int = FREQUENT_WORDS
) -> DataFrame:
    """Per document its id, number of tokens, and SHA-256 of ids and decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, encoding="ascii") as file:
        ranks = read_ranks(file.read())
    return encode_and_decode(docs, ranks, frequent=frequent).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian("ids", len(ranks)), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
