import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from txnflow.llm import prefix_trie
from txnflow.llm.prefix_trie import conversation_keys, conversation_prefixes, packed_trie, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, keys string, depth int"


def brute_force(rows):
    """Nodes of the trie of ``rows`` (conv_id, turn, role, text), counted one conversation at a time."""
    turns = defaultdict(list)
    for c, n, role, text in rows:
        if c is not None:
            turns[c].append((n is not None, n or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, t in turns.items():
        path = tuple((role, text) for *_, role, text in sorted(t))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = sum(saved[k] for k in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
    return sorted((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p in members)


def nodes(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0], r[1]))


# Made-up turns: few texts, so that many conversations begin alike, and one that is copied often.
def made_up(seed, n):
    rng = random.Random(seed)
    texts = ["yes", "no way", "", None, "a  b\tc", "long " * 50]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for c in range(n) for t in range(rng.choice([1, 2, 3, 9]))]
    rows += [(c, t, "user", f"hello {t}") for c in range(n, 2 * n) for t in range(4)]
    return rows + [(None, 1, "user", "x"), (5, None, "user", "first"), (5, None, "user", "first"), (3 * n, None, None, None)]


@pytest.mark.parametrize("shard_turns, piece_ids", [(200_000, 50_000), (40, 3)])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns, piece_ids):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", piece_ids)
    rows = made_up(7, 120)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert nodes(prefix_nodes(conversation_keys(table))) == brute_force(rows)


def test_few_and_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nodes(prefix_nodes(conversation_keys(empty))) == []
    silent = spark.sql("select 7L as conv_id, cast(array() as array<binary>) as keys union all select 3L, array()")
    end = hashlib.sha256(b"3,7").hexdigest()
    assert nodes(prefix_nodes(silent)) == [(3, 0, None, 2, 0, 1, 0, end)]


def test_long_conversations_take_little_room():
    rng = np.random.default_rng(4)
    lengths = np.array([3000, 2999, 5, 1])
    trie, levels = packed_trie(rng.integers(0, 6000, lengths.sum()), np.append(0, np.cumsum(lengths)))
    assert len(levels) == 3001 and len(trie.check) < 40_000


def test_double_array_finds_each_prefix():
    rng = np.random.default_rng(3)
    rows = [rng.integers(0, rng.choice([3, 500]), rng.integers(0, 12)).tolist() for _ in range(2000)]
    offsets = np.append(0, np.cumsum([len(r) for r in rows]))
    trie, levels = packed_trie(np.concatenate(rows).astype("i8"), offsets)
    known = {tuple(r[:d]) for r in rows for d in range(len(r) + 1)}
    assert (trie.check >= 0).sum() == len(known) == sum(len(np.unique(n)) for _, n in levels)

    def node(path):
        at = 0
        for symbol in path:
            at = int(trie.step(np.array([at]), np.array([symbol]))[0])
            if at < 0:
                return None
        return at

    assert len({node(p) for p in known}) == len(known) and None not in {node(p) for p in known}
    others = [tuple(rng.integers(0, 500, 3).tolist()) for _ in range(500)]
    assert all((node(p) is not None) == (p in known) for p in others)


def test_stored_conversations(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = table.collect()
    turns = [(r.conv_id, r.turn) for r in rows]
    got = nodes(conversation_prefixes(spark, data_dir))
    if len(set(turns)) == len(turns):  # the order of turns with one number is not by text
        assert got == brute_force(rows)
    root = [r for r in got if r[1] == 0]
    assert len(root) == 1 and root[0][3] == len({c for c, _ in turns if c is not None})
