import random

import numpy as np
import xxhash

from txnflow.llm import simhash
from txnflow.llm.components import connected_components
from txnflow.llm.simhash import drop_near_duplicates, fingerprint, group_links, near_duplicates, near_fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items, linked):
    """Smallest member of each item's component, by brute force."""
    root = {x: x for x in items}
    for _ in items:
        before = dict(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_fingerprints():
    texts = [None, "", " \n", "A", "a b", "a b c d", "a  B\tc d e É é", "x\x1cy", "z " * 999, "a b c d " * 3]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def random_prints(n, rng):
    """Made-up fingerprints: chains and clusters of close ones among random ones."""
    out = [rng.getrandbits(64) for _ in range(n)]
    for _ in range(n):
        x = rng.choice(out)
        for _ in range(rng.randrange(1, 7)):
            x ^= 1 << rng.randrange(64)
        out.append(x)
    return sorted(set(out))


def test_groups_match_brute_force(monkeypatch):
    rng = random.Random(5)
    for near, tile in [(32, 1024), (2, 5)]:
        monkeypatch.setattr(simhash, "NEAR", near)
        monkeypatch.setattr(simhash, "TILE", tile)
        prints = random_prints(150, rng)
        group = np.sort(np.array([rng.randrange(3) for _ in prints]))
        links = [(i, j) for i in range(len(prints)) for j in range(i) if group[i] == group[j] and (prints[i] ^ prints[j]).bit_count() <= 4]
        got = group_links(group, np.array(prints, "u8"))
        assert got.tolist() == list(components(range(len(prints)), links).values())


def test_no_close_pair_is_lost(spark):
    prints = random_prints(300, random.Random(6))
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    frame = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    got = {r.node: r.root for r in connected_components(near_fingerprints(frame)).collect()}
    exp = components(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])
    groups = lambda root: {frozenset(x for x in prints if root(x) == r) for r in map(root, prints)}
    assert groups(lambda x: got.get(signed(x), signed(x))) == groups(exp.get)


def test_chain_and_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1500)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == 201 + 500
    roots = {r.node: r.root for r in got}
    assert len({roots[i] for i in range(201)}) == len({roots[i] for i in range(1000, 1500)}) == 1 and len(set(roots.values())) == 2


def test_documents(spark):
    rng = random.Random(7)
    base = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(99)) for _ in range(300)) for _ in range(12)]
    texts = [*base, *[b + " end" for b in base], *base[:3], None, "", " ", "A b", "a B", "long " * 20_000]
    rows = [(i if i != 3 else None, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, row_id int")
    prints = {i: plain_fingerprint(t) for i, t, _, _ in rows}
    order = lambda i: (i is None, i or 0)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    close = [(order(a), order(b)) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    exp = components([order(i) for i in prints], close)
    for i, p in prints.items():
        assert got[i].fingerprint == f"{p:016x}" and got[i].component_id == exp[order(i)][1]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[1] for r in exp.values()})
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
