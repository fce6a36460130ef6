"""The jobs over whole tables against plain versions, column by column, with odd rows among ordinary ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from hackney.llm import byte_bpe, quality, sharding, simhash_dedup, token_counts, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_documents() -> list[tuple[int, str | None]]:
    """Made-up texts: none, empty, without words, with repeats, symbols and unusual spaces."""
    rng = random.Random(20)
    words = [*"ABCÉßab", "naïve", "x#y", "|", "$5", "a\xa0b", "日本語", "😀", "<|endoftext|>", "don't", "İ", "\x85"]
    words += ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    texts = [None, "", " ", "\n\n", "\x1c", "one", "One", "two words", "a b c", "x" * 3000]
    for n in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randrange(14))) for _ in range(rng.randrange(1, 12))]
        lines += rng.choices(lines, k=rng.randrange(3))
        texts.append(rng.choice(["\n", "\r\n", "\n\n"]).join(lines))
    texts += texts[10:16] + [f"{t} x" for t in texts[16:22]]
    return [(1000 - 7 * i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents() -> dict[int, str | None]:
    return dict(odd_documents())


@pytest.fixture
def folder(spark, scratch_dir, documents):
    table = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    known = [(i, int(i % 2)) for i in documents]
    spark.createDataFrame(known, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_quality_counts(spark, folder, documents):
    rows = quality.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    failed = 0
    for r in rows:
        text = documents[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
        assert r.n_words == len(words)
        assert r.word_chars == sum(map(len, words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)
        failed += r.base_failed
    assert 0 < failed < len(rows)


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, documents):
    marks = {i: plain_fingerprint(text) for i, text in documents.items()}
    least = {i: i for i in marks}
    changed = True
    while changed:
        now = {i: min(least[j] for j, b in marks.items() if (a ^ b).bit_count() <= 2) for i, a in marks.items()}
        changed, least = now != least, now
    rows = simhash_dedup.document_near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{mark:016x}", least[i]) for i, mark in marks.items()
    }
    assert len(rows) == len(documents) > len(set(least.values()))


def test_toxicity_columns(spark, folder, documents):
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in documents}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_byte_level_tokens(spark, folder, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), encoding="ascii") as file:
        ranks = {symbol.encode("latin-1"): rank for symbol, rank in byte_bpe.read_ranks(file.read()).items()}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.document_tokens(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        text = documents[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, folder, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    rows = token_counts.document_token_counts(spark, folder).collect()
    expected = {}
    for i, text in documents.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[i] = (len((text or "").encode()), n, n > 512)
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == expected
    assert len(rows) == len(documents)


def test_shards(spark, folder, documents):
    rows = sharding.document_shards(spark, folder).collect()
    expected = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in documents.items()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == expected
    slots = defaultdict(list)
    for r in rows:
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def test_url_rules(spark, scratch_dir):
    hosts = ["net", "example.net", "A.Example.NET", "badexample.net", "example.com", "www.example.com", "org", "x.org", "forg", ""]
    paths = ["", "/", "/en/", "/en", "/en/a?b=/de/", "/de/x#y", "/fr/", "?q=/fr/", "#/fr/", "/EN/"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths] + [None, "", "example.net/en/", "a://b.net://c/en/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    rows = url_filter.page_url_verdicts(spark, scratch_dir).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for r in rows:
        match = re.match(r".*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "", re.S)
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [
            (len(h + p), h + p, verdict)
            for (h, p), verdict in RULES.items()
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        assert (r.host, r.path) == (host, path)
        assert r.rule == (max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")
