"""The corpus pipeline stage by stage: each removes what it should and leaves clean documents alone."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_its_own_kind(spark, scratch_dir):
    rng = random.Random(22)
    vocabulary = ["".join(rng.choices("aeioubcdfglmnrst", k=rng.randrange(2, 9))) for _ in range(900)]

    def sentence(extra: str = "") -> str:
        words = rng.choices(vocabulary, k=rng.randrange(9, 14))
        words.insert(4, extra) if extra else None
        return " ".join(words).capitalize() + "."

    def prose(extra: str = "") -> str:
        return " ".join(sentence(extra if i == 2 else "") for i in range(9))

    clean = {i: prose() for i in range(200)}
    # A made-up insult.
    toxic = {i: prose("zwuxo") for i in range(200, 400)}
    item = " ".join(sentence() for _ in range(4))
    short = {400: "Too short.", 401: None, 402: ""}
    copies = {410: clean[7], 411: clean[7], 412: clean[8]}
    leaking = {420: f"{prose()} {item} {prose()}", 421: f"{item} {prose()}"}
    texts = clean | toxic | short | copies | leaking
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts if i < 350]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = set(texts)
    gone = [set(short), set(toxic), set(copies), set(leaking), set()]
    for at, ((name, stage), removed) in enumerate(zip(corpus_pipeline.STAGES, gone, strict=True)):
        before = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/stage-{at}")
        docs = spark.read.parquet(f"{scratch_dir}/stage-{at}")
        left -= removed
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(left), name
        assert docs.columns == before or at == len(gone) - 1
    assert left == set(clean)
    assert all(r.n_tokens > 0 for r in docs.collect())
