import hashlib
import random
from collections import defaultdict

import pytest

from kneelab.llm import prefix_trie


def plain(turns, ids):
    """The trie as nested dictionaries of all prefixes."""
    convs = {c: [] for c in ids}
    for c, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        convs[c].append((role or "", text or ""))
    nodes, children = defaultdict(list), defaultdict(set)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            nodes[tuple(convs[c][:d])].append(c)
            if d:
                children[tuple(convs[c][:d - 1])].add(tuple(convs[c][:d]))
    leaves, saved, out = {}, {}, []
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(nodes[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in nodes[node] if len(convs[c]) == len(node))
        out.append((nodes[node][0], len(node), nodes[node[:-1]][0] if node else None, len(nodes[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("chunk", "block"), [(200_000, 12), (7, 1)])
def test_nodes_equal_nested_dictionaries(spark, monkeypatch, chunk, block):
    """Small chunks and blocks need many rounds and give the same."""
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hello there", "a b c", None]))  # made-up turns for the test
             for c in rng.sample(range(-50, 2000), 60) for t in range(rng.randrange(1, 7))]
    turns += [(5000, t, "user", "on and on") for t in range(40)] + [(5001, t, "user", "on and on") for t in range(39)]
    turns += [(6000, None, "user", "first"), (6000, 0, "user", "x"), (6001, 3, "user", "same"), (6001, 3, "user", "same"), (None, 1, "user", "lost")]
    ids = {r[0] for r in turns} - {None} | {7000, 7001}
    d = spark.createDataFrame([(*r, 1, 2) for r in turns], "conv_id long, turn int, role string, text string, depth int, p int")
    every = spark.createDataFrame([(c, "x") for c in ids], "conv_id long, q string")
    got = sorted(map(tuple, prefix_trie.prefix_trie(spark, d, every).collect()), key=str)
    assert got == plain(turns, ids)


def test_no_conversations(spark):
    d = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(spark, d).count() == 0
