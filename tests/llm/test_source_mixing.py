"""Source mixing: targets, the flow against a plain linear search, and the documents taken."""

import itertools
from collections import Counter

from tessera.llm.source_mixing import mix_documents, mix_sources, route, share_targets


def test_targets_are_capped_and_shared_anew():
    targets = share_targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 315)
    assert targets == {"a": 20.0, "b": 295 / 3, "c": 590 / 3}
    assert share_targets({"a": 0, None: 4}, {"a": 1, None: 1}, 6) == {"a": 0.0, None: 6.0}
    assert share_targets({}, {}, 0) == {}


def cost(sent, patterns):
    total = 0
    for p, (_, words) in enumerate(patterns):
        used = sum(n for (q, _), n in sent.items() if q == p)
        total += used + max(0, used - words)
    return total


def test_flow_is_full_and_of_least_cost():
    cases = [([(frozenset("ab"), 3), (frozenset("a"), 2), (frozenset("b"), 1)], {"a": 4, "b": 3}),
             ([(frozenset("ab"), 2), (frozenset("bc"), 2), (frozenset("c"), 1)], {"a": 3, "b": 3, "c": 2}),
             ([(frozenset("a"), 2), (frozenset("ab"), 2)], {"b": 2, "a": 5})]
    for patterns, quotas in cases:
        arcs = [(p, s) for p, (members, _) in enumerate(patterns) for s in sorted(members)]
        feasible = []
        for amounts in itertools.product(*[range(quotas[s] + 1) for _, s in arcs]):
            sent = dict(zip(arcs, amounts, strict=True))
            if all(sum(n for (q, _), n in sent.items() if q == p) <= 2 * w for p, (_, w) in enumerate(patterns)):
                if all(sum(n for (_, t), n in sent.items() if t == s) <= q for s, q in quotas.items()):
                    feasible.append((-sum(amounts), cost(sent, patterns)))
        sent = route(patterns, quotas)
        assert (-sum(sent.values()), cost(sent, patterns)) == min(feasible)


def test_overlapping_sources(spark):
    rows = [(i, (["a"], ["a", "b"], ["b", None])[i % 3], 5 + i % 7, "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, sources array<string>, size bigint, pattern string")
    targets = {"a": 2000.0, "b": 1500.0, None: 800.0}
    found = mix_sources(docs, targets).collect()
    assert len(found) == 600 and all(0 <= r.times <= 2 for r in found)
    assert abs(sum(r.times * r.size for r in found) - 4300) <= 20
    assert Counter(map(tuple, [(r.id, r.times) for r in mix_sources(docs.repartition(3), targets).collect()])) == Counter((r.id, r.times) for r in found)


def test_odd_rows(spark):
    rows = [(1, ["a"], 10), (1, ["a"], 10), (None, ["a"], 10), (2, None, 5), (3, [], 5), (4, ["a"], None), (5, ["a"], 0), (6, ["zzz"], 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, sources array<string>, size bigint")
    found = mix_sources(docs, {"a": 60.0}).collect()
    assert sorted((str(r.id), r.times) for r in found) == [("1", 2), ("1", 2), ("2", 0), ("3", 0), ("4", 0), ("5", 0), ("6", 0), ("None", 2)]
    assert mix_sources(docs.limit(0), {"a": 1.0}).count() == 0
    assert sum(r.times for r in mix_sources(docs, {}).collect()) == 0


def test_whole_table(spark, tables_dir):
    docs = {r.doc_id: (r.source, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = mix_documents(spark, tables_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    taken, largest, targets = Counter(), Counter(), {}
    for r in rows:
        source, text = docs[r.doc_id]
        assert r.size == len(text.encode().split()) and r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
        targets[source] = r.target
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.02 * target, largest[source] / 4), source
