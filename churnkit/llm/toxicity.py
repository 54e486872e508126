"""Toxicity scores: boosted trees over dense text features, isotonically calibrated.

The features of a text are lexicon densities, the nearness of insults to second-person
words, capitals, punctuation and obfuscated spellings.  The lexicon has two parts: a
short list of common insults, and word beginnings that labelled toxic texts hold far
more often than clean ones, learnt from a bounded sample.  Word beginnings catch every
ending of an inflected insult.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from churnkit.llm.common import read_table, stored

# Labelled texts that the lexicon and the trees learn from, at most.
TRAINING_ROWS = 10_000
HELD_OUT_FOLD, FOLDS = 0, 5

# Common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumbass fool garbage idiot imbecile jerk loser
    moron parasite pathetic scum scumbag stupid trash vermin worthless
    abschaum arschloch dummkopf hurensohn idiotin miststück schwachkopf trottel vollidiot wichser
    abruti connard connasse crétin imbécile ordure salaud salope
    basura cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo
""".split()
# Words that address the reader, in the same languages.
SECOND_PERSON = set("""
    you your yours yourself u ur du dich dir dein deine deiner ihr euch euer
    tu toi te ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros
""".split())
NEAR_WORDS = 5                      # an insult this near to such a word is aimed at the reader
HEAD = 4                            # letters every learnt word beginning has at least
BEGINNINGS = (4, 5, 6, 8)           # lengths of the word beginnings that are weighed
FALSE_ENTRIES = 0.05                # expected entries that enter the lexicon by chance

# Letters that digits and signs stand for in obfuscated words; separators disappear.
PLAIN_LETTERS = str.maketrans("013457@$!|", "oieastasil", "*.-_+")
UPPER, PUNCTUATION = string.ascii_uppercase.encode(), string.punctuation.encode()
WORD = re.compile(r"[^\W\d_]+")
FEATURES = ["log_words", "lexicon_density", "lexicon_weight", "lexicon_hits", "listed_density",
            "second_person_density", "insults_near_reader", "capitals", "punctuation", "obfuscated"]


def word_keys(word: str) -> list[str]:
    """The lexicon keys of a word: its beginnings, and the whole word with a full stop."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + "."]


@dataclass(frozen=True)
class Lexicon:
    """Weights (log odds) of word keys."""

    weights: dict[str, float]

    def __post_init__(self):
        object.__setattr__(self, "heads", {k.rstrip(".")[:HEAD] for k in self.weights})

    def weight(self, word: str) -> float:
        if word[:HEAD] not in self.heads:
            return 0.0
        return max((self.weights.get(k, 0.0) for k in word_keys(word)), default=0.0)

    def features(self, text: str | None) -> list[float]:
        """The values of FEATURES for a whole text; NULL counts as empty."""
        text = text or ""
        heads, hits, reader, hidden = self.heads, [], [], 0
        tokens = text.lower().split()
        for at, token in enumerate(tokens):
            if token.isalpha():
                if token[:HEAD] in heads and (w := self.weight(token)):
                    hits.append((at, w, token))
                elif token in SECOND_PERSON:
                    reader.append(at)
                continue
            words = WORD.findall(token)
            found = [(at, w, x) for x in words if (w := self.weight(x))]
            reader += [at for x in words if x in SECOND_PERSON]
            if not found and (len(words) > 1 or any(c.isdigit() or c in "@$!|" for c in token)):
                plain = token.strip(string.punctuation.replace("@", "").replace("$", "")).translate(PLAIN_LETTERS)
                if w := self.weight(plain):
                    found, hidden = [(at, w, plain)], hidden + 1
            hits += found
        size, n = max(len(text), 1), max(len(tokens), 1)
        raw = text.encode("utf-8", "surrogatepass")
        aimed = 0
        if hits and reader:
            spots = np.array(reader)
            where = np.array([h[0] for h in hits])
            after = np.searchsorted(spots, where)
            gap = np.minimum(np.abs(spots[np.minimum(after, len(spots) - 1)] - where),
                             np.abs(spots[np.maximum(after - 1, 0)] - where))
            aimed = int((gap <= NEAR_WORDS).sum())
        listed = sum(h[2] in LISTED for h in hits)
        return [math.log1p(len(tokens)), len(hits) / n, max((h[1] for h in hits), default=0.0),
                math.log1p(len(hits)), listed / n, len(reader) / n, aimed / n,
                (len(raw) - len(raw.translate(None, UPPER))) / size,
                (len(raw) - len(raw.translate(None, PUNCTUATION))) / size, hidden / n]


LISTED = frozenset(INSULTS)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The listed insults, and word keys that toxic texts hold significantly more often.

    ``labelled`` (``text``, ``toxic``) is a bounded sample.  A key enters if the
    likelihood-ratio test between toxic and clean texts leaves ``FALSE_ENTRIES``
    chance findings over all keys that were weighed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                keys = {k for w in set(WORD.findall((text or "").lower())) if len(w) > 2 for k in word_keys(w)}
                seen[toxic].update(keys)
        keys = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array([seen[1][k] for k in keys], pa.int64()),
             pa.array([seen[0][k] for k in keys], pa.int64())], ["key", "toxic", "clean"])

    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(n or 0) for n in totals)
    weights = {w + ".": math.log(100.0) for w in INSULTS}
    if not toxic or not clean:
        return Lexicon(weights)
    counts = (labelled.select("text", "toxic").mapInArrow(count, "key string, toxic long, clean long")
              .groupBy("key").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
              .where("t > 1"))
    # G = 2 * sum(observed * ln(observed / expected)) over the texts that hold the key.
    n, share = F.col("t") + F.col("c"), toxic / (toxic + clean)
    term = lambda k, p: F.when(k > 0, k * F.log(k / (n * p))).otherwise(0.0)
    counts = counts.where(F.col("t") / n > share).withColumn(
        "g", 2 * (term(F.col("t"), share) + term(F.col("c"), 1 - share)))
    tried = max(counts.count(), 1)
    odds = F.log((F.col("t") + 0.5) / toxic) - F.log((F.col("c") + 0.5) / clean)
    bar = 2 * math.log(tried / FALSE_ENTRIES)
    # Entries are bounded by the bounded sample; those with weak odds say little.
    strong = counts.withColumn("odds", odds).where((F.col("g") > bar) & (F.col("odds") > math.log(10.0)))
    return Lexicon(weights | {r["key"]: r["odds"] for r in strong.select("key", "odds").collect()})


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: PipelineModel | None     # None: the labels had one class only
    calibration: object | None
    rate: float

    def score(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """``df`` with the probability ``name`` that its text is toxic; no shuffle."""
        if self.trees is None:
            return df.withColumn(name, F.lit(self.rate))
        kept = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
        scored = self.trees.transform(df.select(kept, feature_vector(self.lexicon)(text).alias("values"))
                                      .select("row", array_to_vector("values").alias("features")))
        scored = self.calibration.transform(
            scored.select("row", vector_to_array("probability")[1].alias("raw")))
        return scored.select("row.*", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(name))


def feature_vector(lexicon: Lexicon) -> Callable[[Column], Column]:
    @pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([lexicon.features(t) for t in batch])

    return features


def fit_toxicity(docs: DataFrame, labels: DataFrame, fold: Column | None = None,
                 rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``.  Rows
    whose label is NULL, or for which ``fold`` is false, teach nothing.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    if fold is not None:
        usable = usable.where(fold)
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return ToxicityModel(lexicon, None, None, float(bool(toxic)))
    features = stored(sample.select("toxic", array_to_vector(feature_vector(lexicon)("text")).alias("features"),
                                    (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)) < 3).alias("calibrates")),
                      "toxicity-features").coalesce(4)
    both = lambda part: part.select("toxic").distinct().count() == 2
    fitted, checks = features.where("not calibrates"), features.where("calibrates")
    if not (both(fitted) and both(checks)):         # too few labels to set some aside
        fitted = checks = features
    trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxDepth=3, maxIter=15, stepSize=0.3, seed=7).fit(fitted)
    raw = trees.transform(checks).select(F.col("toxic").cast("double").alias("label"),
                                         vector_to_array("probability")[1].alias("raw"))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    return ToxicityModel(lexicon, trees, isotonic, toxic / n)


def is_held_out(doc_id: Column) -> Column:
    """True for the fold of ids that never teaches the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    NULL and empty texts are scored like any text without words.  Labels, and any
    column but ``text``, play no part in a score.
    """
    model = fit_toxicity(docs, labels, ~is_held_out(F.col("doc_id")))
    scored = model.score(docs.select("doc_id", "text"), F.col("text"), "score")
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not.

    ``texts`` holds the labelled documents if ``docs`` is not the table they are in.
    """
    model = fit_toxicity(docs if texts is None else texts, labels, ~is_held_out(F.col("doc_id")))
    scored = model.score(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")),
                         F.col("doc.text"), "score")
    return scored.where("score < 0.5").select("doc.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside the held-out fold."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
