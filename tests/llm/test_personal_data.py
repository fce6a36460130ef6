"""Personal data against plain regular expressions. All values here are made up for the tests."""

from __future__ import annotations

import random
import re

from hackney.llm.personal_data import KINDS, PLAIN_PATTERNS, document_personal_data, find_personal_data, sanitise

DOCS = "doc_id long, text string, row string, kind string"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PLAIN_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(kind, m[0])
    ]


def spans_by_text(found, texts) -> dict:
    return {
        texts[r.row]: [(KINDS[s.kind], s.start, s.end) for s in r.spans if KINDS[s.kind] in PLAIN_PATTERNS]
        for r in found.collect()
    }


def test_values_are_those_of_the_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", "+", "%", " ", "\n", "é", "𝒳", "1", "255", "256", "0300", "(", ")"]
    parts += ["4539 5787 6362 1486", "4539578763621486", "+1 (201) 555-0123", "10.20.30.40", "x@mail.example"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]
    texts = sorted({*texts, "", "a" * 5_000 + "@", "1" * 5_000, "1 " * 5_000, "+1" + "(" * 5_000, "a@b.c" * 2000})
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = spans_by_text(find_personal_data(docs, "id"), texts)
    assert found == {text: plain_spans(text) for text in texts}


def test_words_that_stand_only_beside_one_value_are_removed(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    texts = [f"{prose(30)} Wilhelmina Quux, {prose(2)} quux@mail.example {prose(30)}" for _ in range(6)]
    # Near one value in most places, but not in all: generalised.
    texts[0] = texts[0].replace("Wilhelmina", "Zebedee") + " " + prose(40)
    texts += [prose(60) for _ in range(200)] + [f"{prose(40)} quux {prose(40)}"]
    docs = spark.createDataFrame([(i % 9, t, "r", "k") for i, t in enumerate(texts)], DOCS)
    cleaned = [r.text for r in sanitise(docs).collect()]
    assert len(cleaned) == len(texts)
    assert not any("quux@" in t or "Wilhelmina" in t or "Quux" in t for t in cleaned)
    assert sum("[term]," in t and "[email]" in t for t in cleaned) == 6
    # Elsewhere the word and all other texts stay.
    assert set(texts[6:]) <= set(cleaned)
    assert any("Zebedee" in t for t in cleaned)


def test_words_far_from_the_value_are_found(spark):
    # Made-up texts: the name stands far before the address, with other addresses between them.
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    texts = [f"Wilhelmina {prose(80)} x{i}@mail.example {prose(80)} quux@mail.example Wilhelmina" for i in range(5)]
    texts += [prose(60) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], DOCS)
    cleaned = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert not any("Wilhelmina" in t for t in cleaned.values())
    assert [cleaned[i] for i in range(5, len(texts))] == texts[5:]
    spans = find_personal_data(docs, "doc_id").where("row = 0").first().spans
    assert [texts[0][s.start : s.end] for s in spans if KINDS[s.kind] == "term"] == ["Wilhelmina"] * 2


def test_overlapping_values_and_odd_rows(spark):
    rows = [
        (1, "é +4539 5787 6362 1486 and a@b.example", None, "k"),
        (None, None, "r", "k"),
        (None, "", "r", "k"),
        (2, "1.2.3.4", "r", "k"),
        (2, "1.2.3.4", "r", "k"),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    cleaned = sorted((tuple(r) for r in sanitise(docs).collect()), key=repr)
    assert cleaned == sorted(
        [
            (1, "é +[card] and [email]", None, "k"),
            *rows[1:3],
            (2, "[ip]", "r", "k"),
            (2, "[ip]", "r", "k"),
        ],
        key=repr,
    )
    assert sanitise(docs.limit(0)).count() == 0


def test_the_registered_columns(spark, scratch_dir):
    docs = spark.createDataFrame([(7, "a@b.example 1.2.3.4"), (8, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_personal_data(spark, scratch_dir)
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert sorted((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in found.collect()) == [
        (7, 1, 1, 0, 0, "email:0:11,ip:12:19"),
        (8, 0, 0, 0, 0, ""),
    ]
