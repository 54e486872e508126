"""Language identification by Bayesian evidence fusion.

Four pieces of evidence meet in one posterior per document:

* the text, by a byte-trigram naive Bayes model of every declared language, learnt from
  a bounded sample of the rows that declare it;
* the language that the markup (or the table) declares, weighed by how often each
  declaration goes with each language;
* the address suffix (``de``, ``com``), weighed the same way;
* the host, whose prior is its own mix of languages, smoothed towards that of its
  domain, which is smoothed towards that of the whole corpus.

Texts are read once; everything after works on narrow rows and grouped sums, so a host
with a third of all pages costs one partial sum per task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored
from churnkit.llm.language_codes import LANGUAGE_NAMES

UNKNOWN = "und"
TRAINING_ROWS = 4_000           # texts that the text model learns each language from, at most about
COUNTED_TOGETHER = 50           # languages whose trigrams a task holds at a time
SLOTS = 1 << 16                 # hashed trigrams
EVIDENCE = 0.3                  # trigrams overlap: each counts for about a third
PRIOR_WEIGHT = 10.0             # documents that the next wider group counts for in a prior

HIDDEN = re.compile(r"(?i)<(?:(script|style|noscript|template)\b|!--)")
HIDDEN_ENDS = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript", "template")} | {
    "": re.compile("-->")}
TAG = re.compile(r"<[^>]*>")
DECLARED = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})\b"""
DECLARATION = re.compile(DECLARED)


def visible_text(page: str | None) -> str:
    """The text of an HTML page without markup, scripts, styles and comments.

    Of an element that is never closed only the tag goes.  Every part of the page is read a
    fixed number of times, however many tags are left open.
    """
    page = page or ""
    shown, at, never_closed = [], 0, set()
    for tag in HIDDEN.finditer(page):
        name = (tag.group(1) or "").lower()
        if tag.start() < at or name in never_closed:
            continue
        end = HIDDEN_ENDS[name].search(page, tag.end())
        if end is None:
            never_closed.add(name)
        else:
            shown.append(page[at:tag.start()])
            at = end.end()
    text = " ".join([*shown, page[at:]])
    last = text.rfind(">") + 1
    return html.unescape(TAG.sub(" ", text[:last]) + text[last:])


def declared_language(page: str | None) -> str | None:
    """The language that the page's ``html`` element declares; None if the code isn't assigned."""
    found = DECLARATION.search(page or "")
    return LANGUAGE_NAMES.get(found.group(1).lower()) if found else None


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased words of a whole text."""
    line = " ".join(w for w in text.lower().split() if w.isalpha() or any(map(str.isalpha, w)))
    codes = np.frombuffer(f" {line} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(codes) < 3 or not line:
        return np.zeros(0, np.uint32)
    mixed = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """Log likelihood of hashed trigrams by language."""

    languages: list[str]
    logs: np.ndarray            # SLOTS x languages

    def likelihoods(self, text: str) -> list[float] | None:
        """Tempered log likelihood by language; None for a text without letters."""
        found = trigrams(text)
        if not len(found):
            return None
        if not self.languages:
            return []
        counts = np.bincount(found, minlength=SLOTS) if len(found) > SLOTS else None
        total = counts @ self.logs if counts is not None else self.logs[found].sum(axis=0, dtype=np.float64)
        total *= EVIDENCE
        return (total - total.max()).tolist()


def fit_text_model(texts: DataFrame, rows: int = TRAINING_ROWS,
                   shown: Callable[[str | None], str] = lambda text: text or "") -> TextModel:
    """Learn every language that ``texts`` (``id``, ``text``, ``declared``) declare.

    A language declared by more than ``rows`` rows is learnt from about so many, chosen by a
    hash of the id; rarer ones are learnt from all of theirs.  ``shown`` takes the readable part
    of a text.
    """
    declared = texts.where(F.col("declared") != UNKNOWN)
    place = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5       # from 0 to 1
    # The first row always counts, so that no language is lost to equal ids.
    shares = declared.groupBy("declared").agg(
        F.greatest(F.lit(float(rows)) / F.count("*"), F.min(place)).alias("share"))
    sample = declared.join(F.broadcast(shares), "declared").where(place <= F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column("text").to_pylist(), batch.column("declared").to_pylist()):
                if language not in sums and len(sums) == COUNTED_TOGETHER:
                    yield from _counts(sums)
                    sums = {}
                own = sums.setdefault(language, np.zeros(SLOTS, np.int64))
                own += np.bincount(trigrams(shown(text)), minlength=SLOTS)
        yield from _counts(sums)

    counts = (sample.select("text", "declared").mapInArrow(count, "language string, slot long, n long")
              .groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(counts["language"].unique().to_pylist())
    table = np.full((SLOTS, len(languages)), 0.5)
    column = pc.index_in(counts["language"], pa.array(languages, counts["language"].type)).to_numpy()
    table[counts["slot"].to_numpy(), column] += counts["n"].to_numpy()
    return TextModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _counts(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, own in sums.items():
        slots = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(slots), pa.string()), pa.array(slots), pa.array(own[slots])],
            ["language", "slot", "n"])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def fuse(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """``id, language, confidence, letters`` from narrow rows of evidence.

    ``evidence`` has ``id``, ``logs`` (text log likelihoods, NULL without letters),
    ``declared``, ``suffix``, ``domain`` and ``host``, each of which may be NULL.  All
    arrays hold one value for each of ``languages``.  ``letters`` is false for texts without
    letters; the others are unknown only if there are no ``languages``.
    """
    unknown = evidence.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"),
                              F.col("logs").isNotNull().alias("letters"))
    if not languages:
        return unknown
    rows = evidence.where("logs is not null")
    rows = _probabilities(rows, "logs", "text")
    sums = F.array(*[F.coalesce(F.sum(F.col("text")[k]), F.lit(0.0)) for k in range(len(languages))])
    counts = np.array(rows.agg(sums).first()[0], float) + 1.0
    corpus = F.array(*[F.lit(float(s)) for s in counts / counts.sum()])

    def with_prior(rows: DataFrame, key: str, wider: Column) -> DataFrame:
        """Add ``{key}_prior``: the languages of the other documents with the same ``key``,
        smoothed towards ``wider``."""
        grouped = stored(rows.where(F.col(key).isNotNull()).groupBy(key).agg(sums.alias("sums")), f"language-by-{key}")
        others = F.when(F.col("sums").isNull(), F.transform("text", lambda _: F.lit(0.0))).otherwise(
            F.zip_with("sums", "text", lambda s, own: F.greatest(s - own, F.lit(0.0))))
        rows = rows.join(grouped, key, "left").withColumn("others", others).withColumn("size", _total(F.col("others")))
        smoothed = F.zip_with("others", wider, lambda o, w: o + PRIOR_WEIGHT * w)
        return rows.withColumn(f"{key}_prior", F.transform(smoothed, lambda x: x / (F.col("size") + PRIOR_WEIGHT))).drop(
            "sums", "others", "size")

    for key, wider in (("domain", corpus), ("host", F.col("domain_prior")), ("suffix", corpus), ("declared", corpus)):
        rows = with_prior(rows, key, wider)
    # P(value | language) is P(language | value) / P(language), up to a common factor.
    summed = F.col("logs")
    for key in ("host", "suffix", "declared"):
        summed = F.zip_with(summed, f"{key}_prior", lambda x, p: x + F.log(p))
    rows = rows.withColumn("joint", F.zip_with(summed, corpus, lambda x, p: x - 2 * F.log(p)))
    rows = _probabilities(rows, "joint", "posterior").withColumn("confidence", F.array_max("posterior"))
    named = F.array(*[F.lit(name) for name in languages])
    known = rows.select("id", F.get(named, (F.array_position("posterior", F.col("confidence")) - 1).cast("int")).alias("language"),
                        "confidence", F.lit(True).alias("letters"))
    return known.unionByName(unknown.where("not letters"))


def _probabilities(rows: DataFrame, logs: str, name: str) -> DataFrame:
    """Add ``name``: the array ``logs`` as probabilities that sum to one."""
    rows = rows.withColumn("top", F.array_max(logs))
    rows = rows.withColumn("parts", F.transform(logs, lambda x: F.exp(x - F.col("top"))))
    rows = rows.withColumn("whole", _total(F.col("parts")))
    return rows.withColumn(name, F.transform("parts", lambda x: x / F.col("whole"))).drop("top", "parts", "whole")


def _evidence(rows: DataFrame, model: TextModel, markup: bool, label: str) -> DataFrame:
    """Replace the texts of ``rows`` by their log likelihoods, and store the result."""
    others = [c for c in rows.columns if c not in ("text", "declared")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            declared = [declared_language(t) for t in texts] if markup else batch.column("declared")
            logs = [model.likelihoods(visible_text(t) if markup else t or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(declared, pa.string()), pa.array(logs, pa.list_(pa.float64()))],
                [*others, "declared", "logs"])

    schema = rows.select(*others, F.lit(None).cast("string").alias("declared"),
                         F.lit(None).cast("array<double>").alias("logs")).schema
    return stored(rows.select("text", "declared", *others).mapInArrow(run, schema), label)


def page_languages(pages: DataFrame) -> DataFrame:
    """``page_id, language, confidence`` for every row of ``pages`` (``url``, ``html``).

    Pages whose visible text has no letters get ``und`` with confidence 0, and so does
    every page if none declares a language.  Only assigned language codes count as declared,
    and the two- and three-letter codes of a language are one.  A NULL or unreadable address only takes
    the host and the suffix out of the evidence.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    names = F.create_map(*[F.lit(code) for pair in LANGUAGE_NAMES.items() for code in pair])
    rows = pages.select(F.col("page_id").alias("id"), F.col("html").alias("text"),
                        F.nullif(host, F.lit("")).alias("host"))
    rows = rows.select("*", F.substring_index("host", ".", -2).alias("domain"),
                       F.substring_index("host", ".", -1).alias("suffix"),
                       F.try_element_at(names, F.lower(F.regexp_extract("text", DECLARED, 1))).alias("declared"))
    model = fit_text_model(rows.select("id", "text", "declared"), shown=visible_text)
    found = fuse(_evidence(rows, model, markup=True, label="page-evidence"), model.languages)
    return found.withColumnRenamed("id", "page_id").drop("letters")


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, language, confidence`` for every row of ``docs``.

    ``lang`` is the declared language and ``source`` stands for the host.
    """
    return _judged(docs).drop("letters")


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id, language, confidence, letters`` for every row of ``docs``."""
    none = F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.lower("lang").alias("declared"),
                       F.col("source").cast("string").alias("host"), none.alias("domain"), none.alias("suffix"))
    model = fit_text_model(rows.select("id", "text", "declared"))
    found = fuse(_evidence(rows, model, markup=False, label="document-evidence"), model.languages)
    return found.withColumnRenamed("id", "doc_id")


def keep_known_languages(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """``docs`` that are in some language, and in one of ``languages`` if given.

    ``lang`` then names the language that a document was found to be in, whatever it declared.
    Only texts without letters are in none: if no document declares a language, there are
    no names for the languages, but the documents stay.  Rows without an id can't be named,
    so they stay as they are.
    """
    found = _judged(docs)
    wrong = ~F.col("letters")
    if languages is not None:
        wrong = wrong | ~F.col("language").isin(languages)
    found = found.groupBy("doc_id").agg(F.bool_or(wrong).alias("wrong"), F.min(F.nullif("language", F.lit(UNKNOWN))).alias("found"))
    # Only documents that go or get another language, so that texts needn't move to meet them.
    declared = docs.select("doc_id", "lang").join(found, "doc_id")
    changed = stored(declared.where(F.col("wrong") | ~F.col("found").eqNullSafe(F.coalesce("lang", F.lit("")))).select(
        "doc_id", "wrong", "found").distinct(), "language-changes")
    kept = docs.join(changed, "doc_id", "left").where(~F.coalesce("wrong", F.lit(False)))
    return kept.select(*[F.coalesce("found", "lang").alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def web_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address suffix and host."""
    return page_languages(read_table(spark, tables_dir, "pages"))
