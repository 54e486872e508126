import random
import re

from churnkit.llm.shingle_join import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def groups_by_brute_force(rows, percent):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    smallest = {}
    for k, (doc_id, _) in enumerate(rows):
        smallest[find(k)] = min(smallest.get(find(k), doc_id), doc_id)
    return {doc_id: (len(sets[k]), smallest[find(k)]) for k, (doc_id, _) in enumerate(rows)}


def edited_copies(seed, families, copies):
    """Made-up texts, in families whose members differ by a few words, more or less."""
    rng = random.Random(seed)
    rows = []
    for _ in range(families):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [f"w{rng.randrange(400)}"]
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_those_of_brute_force(documents):
    rows = edited_copies(1, 12, 14) + [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two"),
                                       (905, " \t"), (906, "É été"), (907, "é été")]
    for percent in (90, 80):
        expected = groups_by_brute_force(rows, percent)
        assert len({c for _, c in expected.values()}) < len(rows) - 20
        assert found(similar_documents(documents(rows).repartition(5), percent)) == expected


def test_rows_without_an_id_link_others(documents):
    base = [f"word{k}" for k in range(40)]
    # Each text has one word more than the one before; the first and last are linked only through the middle.
    texts = [" ".join(base + ["x", "y", "z", "v"][:k]) for k in (0, 2, 4)]
    rows = [(8, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[2]), (None, "alone in the world")]
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(documents(rows), 93).collect()), key=str)
    assert got == [(3, 3), (3, 3), (8, 3), (None, 3), (None, None)]
    assert similar_documents(documents([])).count() == 0
