import math
import random
import re
from collections import Counter

from churnkit.llm import lexical_search
from churnkit.llm.lexical_search import search_documents


def plain_terms(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def ranked_by_brute_force(docs, items, k):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counts:
            norm = 50 + 50 * count.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 20 * norm)) for t in set(plain_terms(text)) if t in count)
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranking_equals_that_of_brute_force(spark, documents, monkeypatch):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    often = [1 / (k + 1) for k in range(300)]
    docs = [(k, " ".join(rng.choices(words, often, k=rng.choice([3, 20, 90])))) for k in range(1500)]
    docs += [(2000 + k, "W7, w250! w250") for k in range(9)] + [(None, "w250 w250"), (3000, None), (3001, ""), (3002, "?!")]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([1, 4, 30])))) for k in range(40)]
    items += [(50, None), (51, "..."), (52, "unheard of"), (53, "W250 w250 w7")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for k in (5, 50):
        expected = ranked_by_brute_force(docs, items, k)
        assert sorted(map(tuple, search_documents(documents(docs).repartition(2), table, k).collect())) == expected
    assert search_documents(documents([]), table).count() == 0
    assert search_documents(documents(docs), table.limit(0)).count() == 0
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 17)
    assert sorted(map(tuple, search_documents(documents(docs).repartition(2), table, 50).collect())) == expected


def test_shards_carry_the_best_over(spark):
    """What a first shard found lets the next one skip lists and blocks, without any change of results."""
    import numpy as np
    rng = np.random.default_rng(2)
    terms = np.sort(rng.zipf(1.3, (4000, 12)) % 60, axis=1).astype(np.int32)
    owner = np.repeat(np.arange(4000), 12)
    held = np.unique(np.stack([owner, terms.ravel()]), axis=1)
    times = rng.integers(1, 5, held.shape[1])
    shard = lexical_search.Shard(held[0], held[1], times, rng.integers(50, 200, 4000))
    weights = {t: 900 - 10 * t for t in range(0, 60, 3)} | {99: 5}
    docs, scores = lexical_search.search_shard(shard, weights, 1)
    for place in (1, 50, 1000):
        least = int(np.sort(scores)[-place])
        again = lexical_search.search_shard(shard, weights, least)
        assert np.array_equal(again[0], docs[scores >= least]) and np.array_equal(again[1], scores[scores >= least])
