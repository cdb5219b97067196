import hashlib

import numpy as np
import pytest

from drivefleet.llm.prefix_trie import Parentheses, shared_beginnings


def plain_beginnings(conversations):
    """The same numbers from sets of members, beginning by beginning."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    after = lambda node: [n for n in members if n[: len(node)] == node]
    children = lambda node: [n for n in members if len(n) == len(node) + 1 and n[: len(node)] == node]
    saved = lambda node: (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children(node)), sum(not children(n) for n in after(node)),
            sum(map(saved, after(node))), hashlib.sha256(ends(node).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


@pytest.mark.parametrize("shard_turns", [1, 9, 1_000])
def test_beginnings_agree_with_sets_of_members(spark, shard_turns):
    """Made-up chats, many of them alike, over shards that cut through shared beginnings."""
    rng = np.random.default_rng(shard_turns)
    turns = [("user", "hi"), ("", "hi"), ("user", ""), ("bot", "漢字 ñ" * 9)]
    chats = {int(i) * 7 - 50: tuple(turns[t] for t in rng.integers(0, 4, rng.integers(0, 6)) % 3 + (rng.random() < 0.2)) for i in rng.permutation(120)}
    chats |= {i: chats[-50] for i in range(1_000, 1_030)} | {2_000: tuple(turns * 40)}
    rows = [(c, p, role or None, text or None, "x") for c, chat in chats.items() for p, (role, text) in enumerate(chat)]
    rows += [(c, None, None, None, "x") for c in chats] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, key string").repartition(3)
    found = shared_beginnings(table, shard_turns)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[1], r[3])) == sorted(plain_beginnings(chats), key=lambda r: (r[0], r[1], r[3]))


def test_no_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], "conv_id long, position int, role string, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 31, 32, 33, 5_000])
def test_parentheses_close_where_a_stack_says(n):
    rng = np.random.default_rng(n)
    for bias in (0.5, 0.9):
        bits, depth = [], 0
        while len(bits) + depth < 2 * n:
            opens = depth == 0 or rng.random() < bias
            bits.append(opens)
            depth += 1 if opens else -1
        bits += [False] * depth
        stack, closes = [], {}
        for i, opens in enumerate(bits):
            if opens:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opens = np.flatnonzero(bits)
        assert Parentheses(np.array(bits)).find_close(opens).tolist() == [closes[i] for i in opens.tolist()]
