"""Exact, linearly interpolated quantiles without gathering a column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not hold for a column of billions of rows.
Here an approximate sketch (bounded memory per task) brackets each wanted
rank.  Values inside a bracket are counted by value before they are ordered,
so a value that fills most of the column is one row of the ordering, and the
count of values below the bracket turns their ranks into ranks of the column.

Quantile p of n values is the linear interpolation between order statistics
``floor(p * (n - 1))`` and the next one (the usual "linear" definition).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000
SHORT_COLUMN = 10_000


def _finite(c: str):
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def bracket(c: str, probs: list[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """An aggregate of column ``c`` that :func:`exact_quantiles` needs first.

    It holds the count, the extremes, and values on either side of every wanted rank.
    """
    margin = 2.0 / accuracy + 2.0 / SHORT_COLUMN
    shares = [min(1.0, max(0.0, p + side * margin)) for p in probs for side in (-1, 1)]
    c = _finite(c)
    return F.struct(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"),
                    F.percentile_approx(c, shares, accuracy).alias("bounds"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY, brackets: list[Row] | None = None) -> DataFrame:
    """Rows (column_name, p, value) of exact interpolated quantiles.

    NULL and NaN values are skipped; a column without values gives NULL.  One small
    aggregation finds the brackets, one counts the values below them, and one counts the
    distinct values inside.  A caller that aggregates the columns anyway can add
    :func:`bracket` of each there and pass the ``brackets``, which saves the first one.  A rank
    that no bracket holds is an error, never a NULL.
    """
    spark = df.sparkSession
    vals = df.select([_finite(c).alias(f"c{i}") for i, c in enumerate(columns)])
    brackets = brackets or vals.agg(*[bracket(c, probs, accuracy) for c in vals.columns]).first()
    counts = [b["n"] for b in brackets]
    filled = [i for i, n in enumerate(counts) if n]
    # All values of a short column are inside its brackets.
    sketched = [brackets[i]["bounds"] if counts[i] >= SHORT_COLUMN else [brackets[i]["lo"], brackets[i]["hi"]] * len(probs)
                for i in filled]
    wanted = []                 # bracket, column, p, lower and upper bound, first rank, share of the next one
    for i, bounds in zip(filled, sketched):
        for k, p in enumerate(probs):
            rank = p * (counts[i] - 1)
            wanted.append((len(wanted), i, p, bounds[2 * k], bounds[2 * k + 1], math.floor(rank), rank % 1.0))
    missing = [(columns[i], p, None) for i, n in enumerate(counts) if not n for p in probs]
    empty = spark.createDataFrame(missing, "column_name string, p double, value double")
    if not wanted:
        return empty

    below = vals.agg(*[F.count_if(F.col(f"c{i}") < lo) for _, i, _, lo, _, _, _ in wanted]).first()
    inside = F.array(*[F.when(F.col(f"c{i}").between(lo, hi), F.struct(F.lit(b).alias("b"), F.col(f"c{i}").alias("v")))
                       for b, i, _, lo, hi, _, _ in wanted])
    found = (vals.select(F.explode(F.filter(inside, lambda x: x.isNotNull())).alias("x"))
             .groupBy("x.b", "x.v").count())
    # One row for each bracket: columns x probabilities.
    spec = spark.createDataFrame(
        [(b, columns[i], p, first - below[b], min(first + 1, counts[i] - 1) - below[b], share)
         for b, i, p, _, _, first, share in wanted],
        "b int, column_name string, p double, first long, second long, share double")
    upto = F.sum("count").over(Window.partitionBy("b").orderBy("v"))
    ranked = found.withColumn("end", upto).join(F.broadcast(spec), "b")

    def at(rank: str):
        held = (F.col(rank) < F.col("end")) & (F.col(rank) >= F.col("end") - F.col("count"))
        return F.coalesce(F.max(F.when(held, F.col("v"))), F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))

    picked = ranked.groupBy("column_name", "p").agg(at("first").alias("a"), at("second").alias("b"), F.first("share").alias("share"))
    return picked.select("column_name", "p", (F.col("a") + F.col("share") * (F.col("b") - F.col("a"))).alias("value")).union(empty)


def grouped_medians(rows: DataFrame, keys: list[str], value: str, accuracy: int = 200) -> DataFrame:
    """The exact median of ``value`` for every combination of ``keys``, NULLs skipped.

    Values are counted in narrow spans first, about ``accuracy`` of them for each e-fold of the
    value.  Only the distinct values of the span that holds the middle are ordered.  Counts need
    little memory, where a sketch of each of many groups makes Spark sort all rows.
    Groups without values give no row.  ``rows`` is read twice; the number of groups has to be
    small, as their middle spans are sent to every task.
    """
    v = F.col("v").cast("double")
    values = (rows.select(*keys, F.col(value).alias("v")).where(F.col("v").isNotNull())
              .withColumn("span", F.rint(F.signum(v) * F.log1p(F.abs(v)) * accuracy)))
    group = Window.partitionBy(*keys)
    spans = (values.groupBy(*keys, "span").agg(F.count("v").alias("count"))
             .withColumn("before", F.sum("count").over(group.orderBy("span")) - F.col("count"))
             .withColumn("n", F.sum("count").over(group)))
    lower, upper = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = spans.where((F.col("before") <= upper) & (F.col("before") + F.col("count") > lower)).drop("count")
    counted = (values.join(F.broadcast(middle), [*keys, "span"]).groupBy(*keys, "span", "before", "n", "v")
               .agg(F.count("v").alias("count")))
    end = F.col("before") + F.sum("count").over(Window.partitionBy(*keys, "span").orderBy("v"))
    ranked = counted.withColumn("end", end)

    def ranked_at(rank):
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("count")), F.col("v")))

    return ranked.groupBy(*keys).agg(((ranked_at(lower) + ranked_at(upper)) / 2).alias("median"))
