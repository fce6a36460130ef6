"""The trie of shared conversation beginnings, with totals for every subtree.

A node stands for a distinct sequence of turns that conversations begin with, and the root
for the empty one. Conversations with a common beginning share its nodes, so the trie shows
how many tokens a trainer saves by computing each beginning once.

A beginning is known by a polynomial of its turns' digests modulo a large prime. Turns are
sorted by conversation over all tasks, and each task computes the polynomials of its rows in
one pass. A conversation may go on in the next task, as long as it likes: polynomials can be
continued, so only the state at each task's end is passed on. Subtree totals come from
parallel tree contraction (``tree_totals``).

Defined cases: null roles and texts count as empty; null turns come first; turns with equal
numbers go by role, then text; repeated rows are turns of their own; rows without a
conversation id belong to no conversation and are left out; without any conversation there
is no root. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.tree_totals import subtree_totals
from hackney.session import staged_table

WORD = r"[^\x20\x09-\x0D]+"

PRIME = 2**127 - 1
BASE = 0x5DEECE66D1B5A3F9C2E7B4A1D3F60817
ROOT = f"{0:032x}"

# Parents with more than one of so many parts of all nodes as children are fewer than this.
HOT_PARENTS = 1000


def _continue_key(before: int, length: int, key: int) -> int:
    """The key of a beginning of known key, followed by ``length`` turns that alone have ``key``."""
    return (before * pow(BASE, length, PRIME) + key) % PRIME


def _local_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Depths and keys counted from each conversation's first row in this task.

    The last row is the state at the task's end: it has no words.
    """
    task, conv, depth, key = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        out = []
        for at, digest, words in zip(batch["conv_id"], batch["digest"], batch["words"]):
            if at != conv:
                conv, depth, key = at, 0, 0
            parent, depth = key, depth + 1
            key = (key * BASE + int(digest, 16) + 1) % PRIME
            out.append((task, conv, depth, f"{key:032x}", f"{parent:032x}", words))
        yield pd.DataFrame(out, columns=["task", "conv_id", "depth", "node", "parent", "words"])
    if conv is not None:
        end = (task, conv, depth, f"{key:032x}", None, None)
        yield pd.DataFrame([end], columns=["task", "conv_id", "depth", "node", "parent", "words"]).astype(
            {"words": "Int64"}
        )


def _open_before(ends: list) -> list[tuple]:
    """Per task the conversation that an earlier task left open, its depth and key.

    ``ends`` holds the state at the end of each task, in order.
    """
    before, conv, depth, key = [], None, 0, 0
    for end in ends:
        if conv is not None:
            before.append((end.task, conv, depth, f"{key:032x}"))
        local = int(end.node, 16)
        if end.conv_id == conv:
            depth, key = depth + end.depth, _continue_key(key, end.depth, local)
        else:
            conv, depth, key = end.conv_id, end.depth, local
    return before


def _continued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for column, less in (("node", 0), ("parent", 1)):
            batch[column] = [
                f"{_continue_key(int(before, 16), depth - less, int(key, 16)):032x}"
                for before, depth, key in zip(batch["key_before"], batch["depth"], batch[column])
            ]
        batch["depth"] += batch["depth_before"]
        yield batch[["conv_id", "depth", "node", "parent", "words"]]


def beginnings(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per turn: the ``node`` of the conversation up to it, and the ``parent`` before it."""
    spark = turns.sparkSession
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        # Rows that repeat in all columns are told apart, so they spread over tasks too.
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["conv_id", "turn", "role", "text", "row"]
    digest = F.md5(F.encode(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), "UTF-8"))
    local = staged_table(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words"))
        .mapInPandas(
            _local_keys, "task int, conv_id long, depth long, node string, parent string, words long"
        ),
        "beginnings",
    )
    # A row per task.
    ends = local.where("words IS NULL").orderBy("task").collect()
    open_before = F.broadcast(
        spark.createDataFrame(
            _open_before(ends), "task int, conv_id long, depth_before long, key_before string"
        )
    )
    found = local.where("words IS NOT NULL")
    carried = found.join(open_before, ["task", "conv_id"])
    return (
        found.join(open_before, ["task", "conv_id"], "left_anti")
        .drop("task")
        .unionByName(
            carried.mapInPandas(
                _continued, "conv_id long, depth long, node string, parent string, words long"
            )
        )
    )


def prefix_trie(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node of the trie that ``beginnings`` gives the turns of.

    ``ids`` holds each ``conv_id`` once, those without turns included. Result: ``node``,
    ``parent``, ``depth``, ``conv_id`` (the smallest of the node's conversations),
    ``parent_conv_id``, ``n_convs``, ``n_children``, and over the subtree ``n_leaves`` and
    ``saved_tokens``: the words of each node's last text, times its conversations but one.
    """
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    shared = (
        steps.groupBy("node")
        .agg(
            F.any_value("parent").alias("parent"),
            F.any_value("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.any_value("words").alias("words"),
        )
        .unionByName(
            root.select(
                F.lit(ROOT).alias("node"),
                F.lit(None).cast("string").alias("parent"),
                F.lit(0).cast("long").alias("depth"),
                "conv_id",
                "n_convs",
                F.lit(0).cast("long").alias("words"),
            )
        )
    )
    shared = staged_table(shared, "trie-nodes")
    children = shared.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    nodes = shared.join(children.agg(F.count("*").alias("n_children")), "node", "left").fillna(0, ["n_children"])
    nodes = staged_table(
        nodes.withColumn("n_leaves", F.expr("IF(n_children = 0, 1L, 0L)"))
        .withColumn("saved_tokens", F.expr("(n_convs - 1) * words"))
        .drop("words"),
        "trie",
    )
    sums = ["n_leaves", "saved_tokens"]
    nodes_with_totals = nodes.drop(*sums).join(subtree_totals(nodes, sums), "node")
    return with_parent_ids(nodes_with_totals, nodes)


def with_parent_ids(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with their parents' ``conv_id``, for parents of any number of children."""
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    many = nodes.count() / HOT_PARENTS
    hot = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    others = parents.where(F.col("n_children") <= many).drop("n_children")
    return rows.join(hot, "parent").unionByName(
        rows.join(hot, "parent", "left_anti").join(others, "parent", "left")
    )


def ends_hashes(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids, ascending and comma-joined.

    A hash of one text has to read it in order. The ids of a node are joined in sorted parts by
    all tasks, so that the one that hashes them reads few rows and holds one part at a time.
    """
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = ids.join(last, "conv_id", "left").fillna(ROOT, ["node"])

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for node, run in groupby(zip(batch["node"], batch["conv_id"]), lambda pair: pair[0]):
                several = [conv for _, conv in run]
                out.append((node, several[0], ",".join(map(str, several))))
            yield pd.DataFrame(out, columns=["node", "first_id", "ids"])

    def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            out = []
            for node, part in zip(batch["node"], batch["ids"]):
                if node == current:
                    digest.update(b"," + part.encode())
                    continue
                if current is not None:
                    out.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(part.encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["node", "ends_sha256"])

    return (
        ends.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .select("node", "conv_id")
        .mapInPandas(join_ids, "node string, first_id long, ids string")
        .repartition("node")
        .sortWithinPartitions("node", "first_id")
        .mapInPandas(hash_ids, "node string, ends_sha256 string")
    )


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie of a table of turns, with a hash of the conversations that end at each node.

    ``ids`` names conversations that may have no turns; without it, those with turns count.
    """
    steps = staged_table(beginnings(turns), "trie-steps")
    ids = (turns if ids is None else ids).select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = ids.where("conv_id IS NOT NULL").distinct()
    none = hashlib.sha256(b"").hexdigest()
    return (
        prefix_trie(steps, ids).join(ends_hashes(steps, ids), "node", "left").fillna(none, ["ends_sha256"])
    )
