"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from hackney.llm.prefix_trie import conversation_trie
from hackney.llm.tree_totals import subtree_totals

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(rows, ids):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(turns[c])) for c in ids}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    found = Counter()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        totals = (len(convs), children[path], leaves[path], saved[path])
        found[min(convs), len(path), parent, *totals, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return found


def trie_rows(trie):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Counter(tuple(r) for r in trie.select(*columns, "ends_sha256").collect())


def test_trie_is_that_of_a_plain_walk(spark):
    rng = random.Random(5)
    # Made-up turns, few enough that conversations often begin alike.
    rows = [
        (conv, rng.choice([turn, turn, None, 1]), rng.choice(["user", None]), rng.choice(["a b", "c", "", None]), "x")
        for conv in range(80)
        for turn in range(rng.randrange(1, 7))
    ]
    # One conversation that repeats a turn far more often than a task has rows, and rows of none.
    rows += [(200, 1, "user", "again and again", "x")] * 50 + [(None, 1, "user", "lost", "x")]
    ids = sorted({r[0] for r in rows if r[0] is not None}) + [900, 901]
    known = spark.createDataFrame([(i,) for i in ids + [900]], "conv_id long")
    assert trie_rows(conversation_trie(spark.createDataFrame(rows, TURNS), known)) == plain_trie(rows, ids)


def test_no_conversations_give_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_subtree_totals_of_stars_and_chains(spark):
    # A chain of 60 nodes that ends in a star of 50, beside a tree of random shape.
    parents = {i: i - 1 if i else None for i in range(60)} | {i: 59 for i in range(60, 110)}
    rng = random.Random(7)
    parents |= {200: None} | {i: rng.randrange(max(200, i - 9), i) for i in range(201, 300)}
    totals = {i: i for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            totals[parents[i]] += totals[i]
    children = Counter(parents.values())
    nodes = spark.createDataFrame(
        [(i, p, children[i], i) for i, p in parents.items()],
        "node long, parent long, n_children long, weight long",
    )
    assert {r.node: r.weight for r in subtree_totals(nodes, ["weight"]).collect()} == totals
