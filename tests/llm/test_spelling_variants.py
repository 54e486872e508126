import random
import re
import zlib
from collections import Counter

from churnkit.llm.spelling_variants import spelling_variants, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants_by_brute_force(counts):
    found = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        form = best if close and counts[best] >= 2 * n else None
        found[word] = (form, n, len(close), form and counts[form])
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_those_of_brute_force(spark):
    rng = random.Random(3)
    words = {"abcde", "abxde", "abcdef", "zabcde", "aaaaa", "aaaaaa", "aaaaaaa", "ÿéabc", "ÿèabc", "x" * 300, "x" * 299 + "y"}
    while len(words) < 900:     # made up of few letters, so that many are near
        words.add("".join(rng.choice("abcèe") for _ in range(rng.randrange(5, 9))))
    counts = {w: rng.choice([3, 4, 6, 9, 20, 70]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert found(spelling_variants(table)) == variants_by_brute_force(counts)
    assert spelling_variants(table.limit(0)).count() == 0


def test_word_counts_follow_their_definition(documents):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["Éclair", "HOUSE", "houses", "ab", "naïve-ness", "wörter4you", "thousands"])
                      for _ in range(60)) for _ in range(80)]
    rows = [*enumerate(texts), (None, "houses " * 5), (500, None), (501, "")]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += 1
    assert len(expected) > 9        # some runs have lost a letter
    got = {r.word: r.n for r in word_counts(documents(rows).repartition(3)).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
