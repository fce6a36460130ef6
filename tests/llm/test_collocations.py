"""Collocations against a version that counts every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from hackney.llm import collocations

DOCS = "text string, lang string, phrase string"


def plain_collocations(rows, min_count, max_words):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {
            longer[i : i + k]
            for longer, a in frequent.items()
            for k in range(2, len(longer))
            for i in range(len(longer) - k + 1)
            if a >= count[longer[i : i + k]]
        }
        for p in frequent.keys() - inner:
            a, n = count[p], totals[lang]
            cuts = ((count[p[:k]], count[p[k:]], k) for k in range(1, len(p)))
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
            found.add((lang, " ".join(p), a, left, right, n, score))
    return found


def test_collocations_are_those_of_a_plain_count(spark, monkeypatch):
    # Small parts, so that texts are cut into many.
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 64)
    rng = random.Random(3)
    words = ["a", "B", "ça", "É", "d\x01", "e-f", "the", " x", "END"]
    rows = []
    for _ in range(400):
        text = "".join(
            rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"])
            for _ in range(rng.randrange(30))
        )
        rows.append((text, rng.choice(["en", "fr", None, "und"]), "column of the caller"))
    rows += [(None, "en", None), ("", "en", None), ("New York City ! ", "de", None)] * 9
    found = collocations.collocations(spark.createDataFrame(rows, DOCS), min_count=8, max_words=4)
    columns = ["lang", "phrase", "a", "l", "r", "n", "score"]
    result = [tuple(r) for r in found.select(columns).collect()]
    assert set(result) == plain_collocations(rows, 8, 4)
    assert len(result) == len(set(result)) > 20


def test_no_collocations_in_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_the_registered_columns_and_ranks(spark, scratch_dir):
    # Made up: two phrases of one language that tie on their score.
    texts = ["alpha beta", "gamma delta"] * 120 + ["epsilon zeta eta"] * 110
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = collocations.document_collocations(spark, scratch_dir)
    assert [f"{n} {t}" for n, t in found.dtypes] == [
        "lang string", "rank bigint", "phrase string", "a bigint", "l bigint", "r bigint", "n bigint", "score bigint",
    ]
    n = 2 * 240 + 3 * 110
    assert sorted(tuple(r) for r in found.collect()) == [
        ("en", 1, "epsilon zeta eta", 110, 110, 110, n, 1000 * n // 110),
        ("en", 2, "alpha beta", 120, 120, 120, n, 1000 * n // 120),
        ("en", 3, "gamma delta", 120, 120, 120, n, 1000 * n // 120),
    ]
