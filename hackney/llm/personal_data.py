"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form. Masking them isn't enough if a
word in the text is as good as the value itself, as the name of a phone number's owner can be.
The corpus tells which words are: if nearly every text with a word also holds one value,
reading the word reveals the value.

In terms of information, a value is worth -log p bits, where p is the share of all texts that
hold it. A word that stands in texts of which the share q hold the value tells log(q / p) of
these bits. Words that tell at least ``DISCLOSURE`` of them, and do so in several different
texts, are generalised, or removed if they tell everything. They are treated wherever they
stand in a text with the value; texts without it are left alone.

The patterns match what their plain forms in ``PLAIN_PATTERNS`` match, but in time that grows
with the text's length only: a match starts at the first character it can, or right behind
the one before, and takes no character back.

Defined cases: a null text is empty; repeated rows and null ids each keep their own spans; an
empty table gives an empty result. Positions count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.tables import free_name, keyed_rows, read_table
from hackney.session import staged_table

KINDS = ("email", "ip", "card", "phone", "term")

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold to be searched for a kind at all.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9 -]{14}", "phone": r"\+[0-9]"}

OVER_255 = r"(?<![0-9])0*+(?:[1-9][0-9]{3}|2(?:5[6-9]|[6-9][0-9])|[3-9][0-9]{2})"

# A word that is no part of an address.
TERM = r"(?<![\p{L}\p{N}@._%+-])\p{L}{2,}+(?![\p{N}@_%+-]|\.[\p{L}\p{N}])"

DIFFERENT_TEXTS = 3
DISCLOSURE = 0.95

PIECE = "array<struct<kind:int,place:int,gap_length:int,value:string>>"


def _pieces(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the text before it; the last piece has no match."""
    pattern = F.lit(PATTERNS[kind])
    zipped = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("value")
    )
    pieces = F.transform(
        zipped,
        lambda piece, place: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            place.alias("place"),
            F.char_length(piece["gap"]).alias("gap_length"),
            piece["value"].alias("value"),
        ),
    ).cast(PIECE)
    return F.when(text.rlike(NEEDED[kind]), pieces).otherwise(F.array().cast(PIECE))


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to tens."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, at: F.when(at % 2 == 0, digit.cast("int")).otherwise(
            digit.cast("int") * 2 - F.when(digit > "4", 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _is_valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(F.col("kind") == KINDS.index("ip"), ~F.col("value").rlike(OVER_255))
        .when(F.col("kind") == KINDS.index("card"), F.when(n.between(16, 19), _passes_luhn(digits)))
        .when(F.col("kind") == KINDS.index("phone"), n.between(8, 15))
        .otherwise(F.col("value").isNotNull())
    )


def find_by_form(docs: DataFrame, key_col: str, text_col: str = "text") -> DataFrame:
    """Per match its ``row``, ``kind`` (a place in ``KINDS``), position and value.

    ``key_col`` tells rows apart, and ``content`` is equal for equal texts. Each row also gives
    one line whose other columns are null.
    """
    text = F.coalesce(text_col, F.lit(""))
    nothing = F.array(F.lit(None).cast(PIECE[len("array<") : -1]))
    pieces = docs.select(
        F.col(key_col).alias("row"),
        F.xxhash64(text).alias("content"),
        F.inline(F.concat(nothing, *[_pieces(text, kind) for kind in KINDS[:-1]])),
    )
    in_order = Window.partitionBy("row", "kind").orderBy("place")
    length = F.coalesce(F.char_length("value"), F.lit(0))
    placed = pieces.repartition("row").select(
        "row",
        "content",
        "kind",
        "value",
        F.sum(F.col("gap_length") + length).over(in_order).alias("end"),
    )
    return placed.where(F.col("kind").isNull() | _is_valid()).select(
        "row", "content", "kind", "value", (F.col("end") - length).alias("start"), "end"
    )


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), 0), F.lower))


def _places(texts: DataFrame) -> DataFrame:
    """Every word of ``texts`` (row and text) with its position."""
    zipped = F.arrays_zip(
        F.split("text", TERM, -1).alias("gap"), F.regexp_extract_all("text", F.lit(TERM), 0).alias("word")
    )
    words = texts.select("row", F.posexplode(zipped).alias("place", "piece")).select(
        "row",
        "place",
        F.char_length("piece.gap").alias("gap_length"),
        F.coalesce(F.char_length("piece.word"), F.lit(0)).alias("length"),
        F.lower("piece.word").alias("term"),
    )
    in_order = Window.partitionBy("row").orderBy("place")
    end = F.sum(F.col("gap_length") + F.col("length")).over(in_order)
    return words.withColumn("end", end).select("row", "term", (F.col("end") - F.col("length")).alias("start"), "end")


def disclosing_terms(found: DataFrame, docs: DataFrame, key_col: str, text_col: str = "text") -> DataFrame:
    """The places of words that give away a value in their text.

    ``found`` is the result of ``find_by_form`` for ``docs``, whose texts also tell how often a
    word stands elsewhere. ``everything`` says that it stands nowhere else. ``key_col`` has to
    be stored, as the texts are read more than once.
    """
    value = ["kind", "value"]
    texts = docs.select(F.col(key_col).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    mentions = found.where("value IS NOT NULL").select("row", "content", *value).distinct()
    # Equal texts are read once, and count as one different text.
    contents = mentions.groupBy("content", *value).agg(F.count("*").alias("texts"), F.min("row").alias("row"))
    repeated = (
        contents.groupBy(*value)
        .agg(F.sum("texts").alias("with_value"), F.count("*").alias("different"))
        .where(F.col("different") >= DIFFERENT_TEXTS)
        .drop("different")
    )
    contents = staged_table(contents.join(repeated, value), "repeated-values")
    pairs = (
        texts.join(contents.select("row").distinct(), "row", "left_semi")
        .select("row", _terms(F.col("text")).alias("terms"))
        .join(contents, "row")
        .select(*value, "with_value", "texts", F.explode("terms").alias("term"))
        .groupBy(*value, "with_value", "term")
        .agg(F.sum("texts").alias("with_both"), F.count("*").alias("different"))
        .where(F.col("different") >= DIFFERENT_TEXTS)
    )
    corpus = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term")
    chance = F.col("with_value") / F.lit(max(docs.count(), 1))
    share = F.col("with_both") / F.col("with_term")
    telling = (
        pairs.join(corpus.agg(F.count("*").alias("with_term")), "term")
        .where((chance < 1) & (F.log(share / chance) >= -DISCLOSURE * F.log(chance)))
        .select(*value, "term", (share == 1).alias("everything"))
    )
    marked = staged_table(
        mentions.join(telling, value).groupBy("row", "term").agg(F.bool_or("everything").alias("everything")),
        "telling-words",
    )
    held = texts.join(marked.select("row").distinct(), "row", "left_semi")
    return _places(held).join(marked, ["row", "term"]).select("row", "start", "end", "everything")


def find_personal_data(docs: DataFrame, key_col: str, text_col: str = "text") -> DataFrame:
    """Per row its ``spans``: kind, start, end and whether to remove, ordered by kind and start."""
    found = staged_table(find_by_form(docs, key_col, text_col), "personal-data")
    terms = disclosing_terms(found, docs, key_col, text_col).select(
        "row", F.lit(KINDS.index("term")).alias("kind"), "start", "end", "everything"
    )
    spans = found.select("row", "kind", "start", "end", F.lit(False).alias("everything")).unionByName(terms)
    span = F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "end", "everything"))
    return spans.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each value replaced by its kind, and telling words by ``[term]`` or nothing.

    Spans that overlap are replaced as one, by the kind of the first.
    """
    rows, key = keyed_rows(docs)
    spans = find_personal_data(rows, key, text_col).where("size(spans) > 0")
    label = F.when(F.col("everything"), "").otherwise(
        F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1), F.lit("]"))
    )
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spans.select("row", F.inline("spans"))
        .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .where("end > done")
        .select(
            "row",
            F.struct(
                "start", "done", "end", F.when(F.expr("start < done"), "").otherwise(label).alias("label")
            ).alias("cut"),
        )
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    )
    name = free_name(rows, "cuts")
    joined = rows.join(cuts.select(F.col("row").alias(key), F.col("cuts").alias(name)), key, "left")

    def kept(characters: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), "")

    # The array of one gives the characters a name, so a text is split once.
    replaced = F.get(
        F.transform(
            F.array(F.split(F.col(text_col), "")),
            lambda text: F.concat(
                F.array_join(
                    F.transform(name, lambda c: F.concat(kept(text, c["done"], c["start"]), c["label"])), ""
                ),
                kept(text, F.element_at(name, -1)["end"], F.size(text)),
            ),
        ),
        0,
    )
    changed = F.when(F.col(name).isNotNull(), replaced).otherwise(F.col(text_col))
    return joined.withColumn(text_col, changed).select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of ``documents`` the personal data found, as counts, a hash and a list of spans."""
    docs = read_table(spark, folder, "documents")
    # The id is kept in the key, so that the result needs no join with the documents.
    keyed = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("at")).alias("key"), "text")
    found = find_personal_data(staged_table(keyed, "keyed-texts"), "key")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
            ),
            ",",
        )

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_form = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return found.select(
        "row.doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:-1])],
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
