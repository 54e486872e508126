import random
import re

import numpy as np
import xxhash

from churnkit.llm.components import connected_components
from churnkit.llm.simhash_dedup import TrieWalk, fingerprint, keep_one_of_each, near_duplicates, trie_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_brute_force(codes, max_bits):
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a in codes:
        for b in codes:
            if bin(a ^ b).count("1") <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {c: find(c) for c in codes}


def clustered_codes(count, seed):
    """Random fingerprints, many of them a few bits from another one."""
    rng = random.Random(seed)
    codes = {rng.getrandbits(64) for _ in range(count)}
    for code in list(codes)[: count // 2]:
        for _ in range(6):
            code ^= 1 << rng.randrange(64)
            code ^= 1 << rng.randrange(64)
            codes.add(code)
    return sorted(codes)


def test_fingerprints_match_their_definition():
    for text in ("", " \t\n", "one", "One two", "a b c d a b c", "x y z\x0bw é", "word " * 3000):
        assert fingerprint(text) == plain_fingerprint(text.lower()), text
    assert fingerprint(None) == 0


def test_trie_walk_joins_what_brute_force_joins():
    codes = np.array(clustered_codes(120, 5), np.uint64)
    found = TrieWalk(np.zeros(len(codes), np.uint64), codes, 64).link(3)
    expected = components_by_brute_force([int(c) for c in codes], 3)
    assert {int(c): int(codes[k]) for c, k in zip(codes, found)} == expected


def test_links_connect_the_same_groups_across_tasks(spark):
    codes = clustered_codes(300, 9)
    signed = [(c - (1 << 64) if c >= 1 << 63 else c,) for c in codes]
    links = trie_links(spark.createDataFrame(signed, "fingerprint long").repartition(5), 3)
    groups = connected_components(links).collect()
    expected = {}
    for code, root in components_by_brute_force(codes, 3).items():
        expected.setdefault(root, set()).add(code)
    found = {}
    for row in groups:
        found.setdefault(row.root, set()).add(row.node % (1 << 64))
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in expected.values() if len(g) > 1}


def test_long_chains_are_one_component(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain.union(spark.createDataFrame([(900, 901)], "a long, b long")))
    assert {(r.node, r.root) for r in found.collect()} == {(k, 0) for k in range(201)} | {(900, 900), (901, 900)}


def test_groups_of_documents(documents):
    text = " ".join(f"word{k}" for k in range(3000))
    docs = documents([(7, text), (3, text.upper()), (9, text + " more"), (5, "else entirely here"),
                      (2, None), (4, ""), (None, text)])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found[7] == found[3] == found[None] and found[9][1] == found[7][1] == 3
    assert found[2] == found[4] == ("0" * 16, 2)
    assert found[5][1] == 5
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 2, 3, 5}
    assert near_duplicates(documents([])).count() == 0
