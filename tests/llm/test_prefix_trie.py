"""Trees of conversation beginnings."""

import hashlib

from pyspark.sql import functions as F

from countwise.llm import prefix_trie as module
from countwise.llm.hot_keys import join_groups
from countwise.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def _sha(ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _nodes(spark, turns, branches=None):
    plan = None if branches is None else spark.createDataFrame(branches, "conv_id long, base_id long, head int")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(turns, TURNS), plan).collect()), key=repr)


def plain_nodes(sequences):
    """The same from written-out conversations: {conv_id: [(role, text), ...]}."""
    nodes = {tuple(turns[:d]) for turns in sequences.values() for d in range(len(turns) + 1)}
    members = {node: [c for c, turns in sequences.items() if tuple(turns[:len(node)]) == node] for node in nodes}
    rows = []
    for node in nodes:
        below = [other for other in nodes if other[:len(node)] == node]
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            sum(len(other) == len(node) + 1 for other in below),
            sum(not any(o[:-1] == other and o for o in nodes) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
            _sha(sorted(c for c, turns in sequences.items() if tuple(turns) == node))))
    return sorted(rows, key=repr)


# Chat turns made up for the test.
CHATS = {
    1: [("user", "hello there"), ("bot", "hi"), ("user", "what is the time")],
    2: [("user", "hello there"), ("bot", "hi"), ("user", "tell me a joke"), ("bot", "no")],
    3: [("user", "hello there"), ("bot", "hi")],
    10: [("user", "hello there"), ("bot", "hi")],
    4: [("bot", "hello there")],
    5: [("user", "hello"), ("user", "there")],
}


def _turns(chats):
    return [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]


def test_shared_beginnings(spark):
    assert _nodes(spark, _turns(CHATS)) == plain_nodes(CHATS)


def test_branches_take_the_head_of_another_conversation(spark):
    plan = [(1, 2, 1), (2, 2, 2), (3, 1, 9), (4, 99, 1), (5, 3, 1), (77, 2, 3), (78, 99, 2)]
    rebuilt = {c: CHATS.get(base, [])[:head] + CHATS.get(c, [])[head:] for c, base, head in plan} | {10: CHATS[10]}
    assert _nodes(spark, _turns(CHATS), plan) == plain_nodes(rebuilt)


def test_odd_rows(spark):
    turns = [(1, None, None, "first"), (1, 5, "user", None), (1, 5, "user", None), (2, 0, "", "first"),
             (None, 1, "user", "no conversation")]
    assert _nodes(spark, turns) == plain_nodes({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert _nodes(spark, []) == []


def test_conversation_cut_by_partitions_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "DEPTHS_AT_ONCE", 7)
    monkeypatch.setattr(module, "IDS_AT_ONCE", 2)
    long_chat = [("user", f"turn {i % 5}") for i in range(900)]
    chats = {1: long_chat, 2: long_chat[:400] + [("bot", "over")], 3: [("user", "short")]}
    chats |= {c: [("user", "the same")] for c in range(20, 60)}
    nodes = {(row[0], row[1]): row for row in _nodes(spark, _turns(chats))}
    assert len(nodes) == 1 + 900 + 1 + 1 + 1
    assert nodes[1, 400][2:7] == (1, 2, 2, 2, 2)
    assert nodes[1, 0][2:7] == (None, 43, 3, 4, 2 * 400 + 39 * 2)
    assert nodes[20, 1][7] == _sha(range(20, 60))
    plan = {(row[0], row[1]): row for row in _nodes(spark, _turns(chats), [(3, 1, 500)])}
    assert plan[1, 500][3] == 2 and (1, 501) in plan and plan[1, 500][7] == _sha([3])


def test_clashing_fingerprints_are_noticed(spark, monkeypatch):
    tried, real = [], module.ordered_turns

    def ordered(conversations, factor):
        tried.append(factor)
        rows = real(conversations, factor)
        # At first, every turn leads to one and the same fingerprint.
        return rows.withColumn("after", F.lit(bytes(15) + b"1")) if len(tried) == 1 else rows

    monkeypatch.setattr(module, "ordered_turns", ordered)
    assert _nodes(spark, _turns(CHATS)) == plain_nodes(CHATS)
    assert len(set(tried)) == 2


def test_rows_of_large_groups_meet_their_group(spark):
    rows = spark.range(1000).selectExpr("IF(id < 900, 0, id) AS k", "id")
    groups = rows.groupBy("k").count().selectExpr("k AS g", "count AS n")
    joined = join_groups(rows, "k", groups, "g", "n")
    assert joined.count() == 1000 and joined.where("k != g").count() == 0
    assert joined.where("n = 900").count() == 900
