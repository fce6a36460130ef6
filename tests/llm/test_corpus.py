"""Near duplicates, decontamination, toxicity and sharding against plain versions."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from hackney.llm import decontamination, sharding, simhash_dedup, toxicity

DOCS = "doc_id long, text string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("aeioubcdfg", k=rng.randrange(3, 9))) for _ in range(words)]


def test_every_close_pair_meets_at_an_anchor():
    rng = random.Random(2)
    for _ in range(2000):
        one = rng.getrandbits(64)
        two = one
        for bit in rng.sample(range(64), rng.randrange(3)):
            two ^= 1 << bit
        assert simhash_dedup.anchors(one)[0] in simhash_dedup.anchors(two)


def test_shingle_hashes_are_those_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b ç"))).first()
    assert simhash_dedup.fingerprint("A b ç") == row[0] % (1 << 64)


def test_components_match_a_plain_search(spark):
    rng = random.Random(4)
    texts = [" ".join(prose(rng, rng.choice([1, 2, 300]))) for _ in range(30)]
    texts += [f"{t} {rng.choice(['x', 'y'])}" for t in texts for _ in range(5)] + [None, "", " \n"] + texts[:5]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], DOCS)
    marks = [simhash_dedup.fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    changed = True
    while changed:
        near = [min(least[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2) for a in marks]
        changed, least = near != least, near
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.id: r.component for r in found} == {100 + i: 100 + m for i, m in enumerate(least)}
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({100 + m for m in least})
    assert simhash_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_copies_go_by_row_whatever_their_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(prose(rng, 60)) for _ in range(4))
    rows = [(5, a), (7, a), (5, b), (2, b), (None, c), (None, c), (None, d), (9, d), (9, d)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = Counter(map(tuple, simhash_dedup.drop_near_duplicates(docs).collect()))
    assert kept == Counter([(5, a), (2, b), (None, c), (9, d)])
    benchmark = spark.createDataFrame([(1, b), (2, c)], "item_id long, text string")
    clean = Counter(map(tuple, decontamination.drop_leaking(docs, benchmark).collect()))
    assert clean == Counter(r for r in rows if r[1] in (a, d))


def test_copied_items_are_found_and_clean_documents_left(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (20, 40, 60, 60, 3)]
    changed = items[2][:30] + ["changed"] + items[2][31:]
    half = items[3][:30] + prose(rng, 30)
    inside = [items[0], items[1], changed, half, items[4], []]
    rows = [(i, " ".join(prose(rng, 80) + p + prose(rng, 80))) for i, p in enumerate(inside)]
    rows[1] = (1, rows[1][1].upper().replace(" ", ",\n"))
    docs = spark.createDataFrame([*rows, (9, None), (10, "")], DOCS)
    benchmark = spark.createDataFrame(
        [*((i, " ".join(w)) for i, w in enumerate(items)), (None, None)], "item_id long, text string"
    )
    leaks = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(0, 0), (1, 1), (2, 2)]
    assert all(r.first_word == 80 for r in leaks)
    kept = decontamination.drop_leaking(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 9, 10]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def weighted_similarity(one: list[str], two: list[str]) -> float:
    a, b = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (one, two))
    return (a & b).total() / max(1, (a | b).total())


def test_changed_copies_are_found_as_by_a_search_of_all_windows(spark):
    rng = random.Random(16)
    items = [prose(rng, rng.choice([20, 33, 34, 60])) for _ in range(40)]
    items += [items[0] + items[1], items[2][3:18]]
    texts = []
    for item in items * 4:
        copy = list(item)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = prose(rng, rng.randrange(2))
        texts.append(prose(rng, rng.randrange(30)) + copy + prose(rng, rng.randrange(30)))
    texts += [items[3][2:], items[3][:-2], items[4] * 3, prose(rng, 100)]
    close = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        for start in range(len(text) - 4)
        if text[start] in item or text[min(start + 9, len(text) - 1)] in item
        if weighted_similarity(text[start : start + len(item)], item) >= 0.8
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert len(close) > 100 and found <= close
    assert len(found) >= 0.95 * len(close)


def test_the_index_pairs_all_fingerprints_within_the_radius(spark):
    rng = random.Random(18)
    signed = lambda mark: mark - (1 << 64) if mark >> 63 else mark
    marks = [rng.getrandbits(64) for _ in range(40)]
    near = [(m ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(24))), 30 + i % 2) for i, m in enumerate(marks * 5)]
    items = [(i, 30 + i % 2, signed(m)) for i, m in enumerate(marks)]
    schema = "{} long, size int, simhash long"
    found = decontamination.index_pairs(
        spark.createDataFrame([(i, size, signed(m)) for i, (m, size) in enumerate(near)], schema.format("window")),
        spark.createDataFrame(items, schema.format("item")),
    )
    expected = {
        (w, i, (one ^ two).bit_count())
        for w, (one, size) in enumerate(near)
        for i, two in enumerate(marks)
        if size == 30 + i % 2 and (one ^ two).bit_count() <= decontamination.RADIUS
    }
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_held_out_insults_are_recognised(spark):
    rng = random.Random(8)
    vocabulary = prose(rng, 400)

    def text(toxic: bool) -> str:
        words = rng.choices(vocabulary, k=rng.randrange(20, 200))
        # Made-up insults with a common stem.
        return " ".join(words[:9] + ["zwux" + rng.choice(["o", "ar", "ent", "im"])] * toxic + words[9:])

    labels = [i % 2 for i in range(600)]
    texts = [text(bool(label)) for label in labels]
    model = toxicity.train(texts[:400], labels[:400])
    right = (model.scores(texts[400:]) >= toxicity.THRESHOLD) == [label == 1 for label in labels[400:]]
    assert right.mean() > 0.95
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "zwuxo " + texts[0])], DOCS)
    scores = [r[0] for r in docs.select(toxicity.toxicity(model, "text", spark)).collect()]
    assert scores[0] < 0.5 and scores[1] < 0.5 < scores[2]
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, nothing).count() == 3
    corpus = spark.createDataFrame(list(enumerate(texts)), DOCS)
    known = spark.createDataFrame(list(enumerate(labels[:400])), "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(corpus, known).collect()}
    assert sum((i in kept) == (label == 0) for i, label in enumerate(labels)) > 570


def test_shards_hold_each_row_once_in_gapless_slots(spark, scratch_dir):
    rows = [(i if i % 7 else None, "x" * (i % 50) if i % 5 else None, "s") for i in range(503)]
    docs = spark.createDataFrame(rows, f"{DOCS}, shard string")
    sharded = sharding.assign_shards(docs, f"{scratch_dir}/shuffled", shards=4, bucket_bytes=4000)
    found = sharded.collect()
    assert Counter((r[0], r[1], r[2]) for r in found) == Counter(rows)
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r["shard_"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [125, 126, 126, 126]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), f"{scratch_dir}/none").count() == 0


def test_long_labelled_texts_are_learnt_from_in_parts(spark):
    words = [f"w{i}" for i in range(9000)]
    texts = ["short", " ".join(words), None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = [r[0] for r in docs.select(toxicity.spread_parts("text", most=1000, parts=10)).collect()]
    parts = found[1].split("\n")
    assert found[0] == "short" and found[2] is None
    assert len(found[1]) <= 1000 and len(parts) == 10 and all(part in texts[1] for part in parts)
    assert texts[1].startswith(parts[0]) and texts[1].endswith(parts[-1])
    # Every labelled text is too long to be read whole, and all are still learnt from.
    rng = random.Random(6)
    vocabulary = prose(rng, 400)
    # A made-up insult now and then.
    long = [" ".join(rng.choices([*vocabulary, *["zwuxo"] * (9 * (i % 2))], k=9000)) for i in range(40)]
    corpus = spark.createDataFrame(list(enumerate(long)), DOCS)
    known = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity.drop_toxic(corpus, known).collect()} == set(range(0, 40, 2))


def test_a_seed_always_gives_the_same_shards_and_files_keep_their_order(spark, scratch_dir):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") % 9).alias("text"))
    docs.write.parquet(f"{scratch_dir}/docs")
    stored = spark.read.parquet(f"{scratch_dir}/docs")
    runs = [
        sharding.assign_shards(stored, f"{scratch_dir}/{run}", shards=4, seed=seed, bucket_bytes=20_000)
        for run, seed in (("one", 1), ("two", 1), ("other", 2))
    ]
    one, two, other = (sorted(map(tuple, run.collect())) for run in runs)
    assert one == two != other
    sharding.write_shards(runs[0], f"{scratch_dir}/files")
    written = spark.read.parquet(f"{scratch_dir}/files")
    assert sorted(map(tuple, written.select("doc_id", "text", "shard", "slot").collect())) == one
    files = written.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), "slot")
    by_file: dict[str, list[int]] = {}
    for r in sorted(files.collect(), key=lambda r: r["at"]):
        by_file.setdefault(r["file"], []).append(r["slot"])
    assert all(slots == sorted(slots) for slots in by_file.values())


def test_repeated_rows_and_wide_columns_spread_over_buckets(spark, scratch_dir):
    docs = spark.createDataFrame([(None, None, "x" * 200)] * 2000, f"{DOCS}, note string")
    placed = sharding.shuffle_to_buckets(docs, f"{scratch_dir}/shuffled", bucket_bytes=40_000)
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000
    assert max(sizes) * 200 < 2 * 40_000
