"""The prefix trie against a brute-force count of all openings."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for run in members:
        if run:
            children[run[:-1]].append(run)
    leaves, saved, rows = {}, {}, []
    for run in sorted(members, key=len, reverse=True):
        chars = len(run[-1][1]) if run else 0
        leaves[run] = sum(leaves[x] for x in children[run]) or 1
        saved[run] = (len(members[run]) - 1) * chars + sum(saved[x] for x in children[run])
        digest = hashlib.sha256(",".join(map(str, sorted(ends[run]))).encode()).hexdigest()
        rows.append((min(members[run]), len(run), min(members[run[:-1]]) if run else None, len(members[run]), len(children[run]), leaves[run], saved[run], digest))
    return sorted(rows, key=str)


def found(spark, talks, **options):
    rows = [(conv, i, role, text, "x") for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA), conversations=ids, **options)
    return sorted((tuple(r)[2:] for r in nodes.collect()), key=str)


@pytest.mark.parametrize("stretch", [1024, 3])  # short stretches: conversations of several
def test_random_conversations(spark, stretch):
    rng = random.Random(stretch)
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", ""])) for _ in range(rng.randint(0, 9))] for i in range(150)}
    talks |= {1000 + i: [("user", "same")] * 7 for i in range(40)} | {2000 + i: [("user", "same")] * i for i in range(12)}
    assert found(spark, talks, stretch=stretch) == brute_force(talks)


def test_odd_rows(spark):
    turns = [(1, None, None, None, "x"), (1, 0, "user", "b", "x"), (2, 5, "", "", "x"), (2, 5, "user", "b", "x"), (3, 0, "a", "bc", "x"), (4, 0, "ab", "c", "x"),
             (5, 0, "user", "word " * 50_000, "x")]
    talks = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("a", "bc")], 4: [("ab", "c")], 5: [("user", "word " * 50_000)]}
    nodes = prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted((tuple(r)[2:] for r in nodes), key=str) == brute_force(talks)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
