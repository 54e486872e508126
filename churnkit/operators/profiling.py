"""Data-quality profiles and distributions of the feature and raw tables.

Each profile is one or two aggregation passes whose result has one row per
column (or per value, bin, or column pair), never a gather of the data: wide
profiles aggregate every column in a single pass and then unpivot the one-row
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import sqlref as sq
from churnkit.functions.aggregates import exact_mean
from churnkit.functions.dates import parse_yyyymmdd
from churnkit.functions.quantiles import bracket, exact_quantiles
from churnkit.operators.features import COMPLETE_CASE_FEATURES_SQL, USER_FEATURES_SQL
from churnkit.operators.usage import plausible_days
from churnkit.schemas import FEATURE_COLUMNS, FEATURE_TYPES, NON_NUMERIC_FEATURES, sql_type_name


def _is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN for floating columns."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _is_bad(df: DataFrame, c: str) -> Column:
    """Missing, NaN or infinite."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col) | (F.abs(col) == float("inf"))
    return col.isNull()


def complete_flag(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when no column (of ``columns``) is NULL or NaN."""
    cols = columns or df.columns
    flag = F.lit(True)
    for c in cols:
        flag = flag & ~_is_missing(df, c)
    return flag


def _unpivot_row(one_row: DataFrame, names: list[str], fields: list[str],
                 keep: list[str] = ()) -> DataFrame:
    """Turn a one-row wide result with ``<field>__<i>`` columns into one row per name."""
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
                        *[F.col(f"{f}__{i}").alias(f) for f in fields])
               for i, n in enumerate(names)]
    return one_row.select(*keep, F.explode(F.array(*structs)).alias("r")).select("r.*", *keep)


def column_profile(features: DataFrame) -> DataFrame:
    """Position, name, SQL type and non-missing count of every column."""
    cols = features.columns
    wide = features.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~_is_missing(features, c)).alias(f"non_null__{i}") for i, c in enumerate(cols)],
        *[F.lit(sql_type_name(features.schema[c].dataType)).alias(f"data_type__{i}")
          for i, c in enumerate(cols)])
    return _unpivot_row(wide, cols, ["data_type", "non_null"], keep=["rows"]).select(
        F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows")


def percent_null(features: DataFrame) -> DataFrame:
    """Percentage (0-100) of rows where each column is NULL or NaN."""
    cols = features.columns
    wide = features.agg(*[
        (100.0 * F.try_divide(F.count_if(_is_missing(features, c)).cast("double"),
                              F.count(F.lit(1)).cast("double"))).alias(f"pct_null__{i}")
        for i, c in enumerate(cols)])
    return _unpivot_row(wide, cols, ["pct_null"]).select("column_name", "pct_null")


def complete_share(features: DataFrame) -> DataFrame:
    """Rows, complete rows and their share."""
    flag = complete_flag(features)
    return features.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(flag).alias("complete_rows")).withColumn(
        "complete_share", F.try_divide(F.col("complete_rows").cast("double"),
                                       F.col("rows").cast("double")))


def finite_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: whether every value is finite, and how many are not."""
    wide = df.agg(*[F.count_if(_is_bad(df, c)).alias(f"bad_values__{i}")
                    for i, c in enumerate(columns)])
    return (_unpivot_row(wide, columns, ["bad_values"])
            .select("column_name", (F.col("bad_values") == 0).alias("all_finite"), "bad_values"))


def null_patterns(features: DataFrame) -> DataFrame:
    """Users per pattern of missing columns (names in column order, comma-joined)."""
    cols = features.columns
    pattern = F.concat_ws(",", *[F.when(_is_missing(features, c), F.lit(c)) for c in cols])
    missing = sum((_is_missing(features, c).cast("int") for c in cols), F.lit(0))
    return (features.groupBy(pattern.alias("pattern"))
            .agg(F.first(missing).alias("missing_columns"), F.count(F.lit(1)).alias("users"))
            .select("pattern", F.col("missing_columns").cast("int"), "users"))


def _index_pairs(k: int) -> Column:
    """Array of (a, b) index structs with a < b over k columns."""
    idx = F.sequence(F.lit(0), F.lit(k - 1))
    return F.flatten(F.transform(idx, lambda a: F.transform(
        F.filter(idx, lambda b: b > a),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))


def _names(columns: list[str]) -> Column:
    return F.array(*[F.lit(c) for c in columns])


def null_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of missing-value indicators for every column pair.

    Rows are first reduced to their pattern of missing columns (a distributed
    count per pattern); pair statistics come from that small table.  The
    indicators are 0/1, so the statistic uses exact integer counts:
    r = (n*s_ab - s_a*s_b) / sqrt((n*s_a - s_a^2) * (n*s_b - s_b^2)).
    Columns never or always missing are left out.
    """
    cols = features.columns
    flags = F.array(*[_is_missing(features, c).cast("long") for c in cols])
    patterns = features.groupBy(flags.alias("m")).agg(F.count(F.lit(1)).alias("n"))
    pairs = patterns.select("m", "n", F.explode(_index_pairs(len(cols))).alias("p"))
    m_a, m_b = F.col("m")[F.col("p.a")], F.col("m")[F.col("p.b")]
    stats = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * m_a).alias("s_a"),
        F.sum(F.col("n") * m_b).alias("s_b"), F.sum(F.col("n") * m_a * m_b).alias("s_ab"))
    n, sa, sb, sab = (F.col(c).cast("double") for c in ("n", "s_a", "s_b", "s_ab"))
    var_a, var_b = n * sa - sa * sa, n * sb - sb * sb
    r = (n * sab - sa * sb) / F.sqrt(var_a * var_b)
    names = _names(cols)
    return (stats.where((var_a > 0) & (var_b > 0))
            .select(names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"),
                    F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("r")))


PAIR_SUMS = ("a int, b int, n long, mean_a double, mean_b double, aa double, bb double, ab double, "
             "low_a double, high_a double, low_b double, high_b double")


def pair_sums(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """What the rows of one task say about each pair of ``k`` columns (see PAIR_SUMS).

    Only rows with both values count.  ``aa``, ``bb`` and ``ab`` are sums of squares and
    products of the distances from the means; low and high tell constant columns exactly.
    """
    shift = None
    n, sums, squares, products = np.zeros((4, k, k))
    low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    for batch in batches:
        x = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
        there = ~np.isnan(x)
        if shift is None:       # near the means, so that squares keep their precision
            shift = np.where(there, x, 0.0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
        z, seen = np.where(there, x - shift, 0.0), there.astype(float)
        n += seen.T @ seen
        sums += z.T @ seen
        squares += (z * z).T @ seen
        products += z.T @ z
        for rows in np.unique(there, axis=1).T:         # columns often miss the same rows
            same = (there == rows[:, None]).all(axis=0)
            low[:, same] = np.minimum(low[:, same], np.fmin.reduce(x[rows], axis=0, initial=np.inf)[:, None])
            high[:, same] = np.maximum(high[:, same], np.fmax.reduce(x[rows], axis=0, initial=-np.inf)[:, None])
    a, b = np.triu_indices(k)
    rows = np.maximum(n, 1)
    means = (0.0 if shift is None else shift[:, None]) + sums / rows
    own = squares - sums ** 2 / rows
    both = products - sums * sums.T / rows
    yield pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n[a, b].astype(np.int64)),
         *[pa.array(m[i, j]) for m, i, j in ((means, a, b), (means, b, a), (own, a, b), (own, b, a), (both, a, b),
                                             (low, a, b), (high, a, b), (low, b, a), (high, b, a))]],
        [field.split()[0] for field in PAIR_SUMS.split(", ")])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows.

    Each task reduces its rows to one row per pair by a few matrix products, so the
    shuffle does not grow with the rows.  A pair with fewer than two complete rows or a
    constant column gives NULL, never an error.
    """
    k = len(columns)
    parts = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(
        lambda batches: pair_sums(batches, k), PAIR_SUMS)
    pair = Window.partitionBy("a", "b")
    from_mean = lambda mean: F.col(mean) - F.try_divide(F.sum(F.col("n") * F.col(mean)).over(pair), F.sum("n").over(pair))
    parts = parts.withColumns({"da": from_mean("mean_a"), "db": from_mean("mean_b")})
    merged = lambda within, x, y: F.sum(F.col(within) + F.col("n") * F.col(x) * F.col(y)).alias(within)
    stats = parts.groupBy("a", "b").agg(
        F.sum("n").alias("n"), merged("aa", "da", "da"), merged("bb", "db", "db"), merged("ab", "da", "db"),
        (F.min("low_a") < F.max("high_a")).alias("a_varies"), (F.min("low_b") < F.max("high_b")).alias("b_varies"))
    ok = (F.col("n") >= 2) & F.col("a_varies") & F.col("b_varies") & (F.col("aa") > 0) & (F.col("bb") > 0)
    r = F.when(ok & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        ok, F.least(F.greatest(F.col("ab") / (F.sqrt("aa") * F.sqrt("bb")), F.lit(-1.0)), F.lit(1.0)))
    upper = stats.select("a", "b", r.alias("r"))
    # Both orders from one row, so r(a, b) equals r(b, a) to the last digit.
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    names = _names(columns)
    return upper.select("r", F.explode(F.array_distinct(ends)).alias("p")).select(
        names[F.col("p.a")].alias("col_a"), names[F.col("p.b")].alias("col_b"), "r")


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    vals = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    aggs = []
    for i, c in enumerate(columns):
        integral = not isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        aggs += [F.count(vals[c]).alias(f"count__{i}"),
                 (exact_mean(c, integral=True) if integral else exact_mean(c)).alias(f"mean__{i}"),
                 F.stddev_samp(vals[c]).alias(f"std__{i}"),
                 F.min(vals[c]).alias(f"min__{i}"), F.max(vals[c]).alias(f"max__{i}")]
    quarters = [0.25, 0.5, 0.75]
    totals = df.agg(*aggs, *[bracket(c, quarters).alias(f"bracket__{i}") for i, c in enumerate(columns)])
    found = totals.first()
    kept = df.sparkSession.createDataFrame([found], totals.schema)
    stats = _unpivot_row(kept, columns, ["count", "mean", "std", "min", "max"])
    q = exact_quantiles(df, columns, quarters, brackets=[found[f"bracket__{i}"] for i in range(len(columns))])
    quart = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    return stats.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def approx_describe(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """count, exact mean/min/max and sketch-based quartiles (rank error <= count/accuracy)."""
    aggs = []
    for i, c in enumerate(columns):
        val = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        integral = not isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        aggs += [F.count(val).alias(f"count__{i}"),
                 (exact_mean(c, integral=True) if integral else exact_mean(c)).alias(f"mean__{i}"),
                 F.min(val).alias(f"min__{i}"), F.max(val).alias(f"max__{i}"),
                 F.percentile_approx(val, [0.25, 0.5, 0.75], accuracy).alias(f"q__{i}")]
    out = _unpivot_row(df.agg(*aggs), columns, ["count", "mean", "min", "max", "q"])
    return out.select("column_name", "count", "mean", "min", "max",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def value_shares(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Share of each non-NULL value of one column, repeats counted."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("value")).count()
    return counts.withColumn("total", _total("count")).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                         "value", F.col("count").alias("rows"),
                         (F.col("count") / F.col("total")).alias("share"))


def _total(counts: str) -> Column:
    """Sum of grouped counts; the window runs over one row per distinct value."""
    return F.sum(counts).over(Window.partitionBy(F.lit(0))).cast("double")


def distinct_levels(members: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per distinct value (as text, NULL kept as a level) of each column, in one pass."""
    long = members.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("e")).select("e.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def joint_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows and share of every (x, y) pair among rows where both are present."""
    present = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    counts = present.groupBy(x, y).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(x, y, "rows", (F.col("rows") / _total("rows")).alias("share"))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values (ties: smaller value first) with shares."""
    present = df.where(F.col(column).isNotNull())
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("users")).withColumn("total", _total("users"))
    top = counts.orderBy(F.col("users").desc(), F.col(column)).limit(k)
    # The window runs over at most k rows.
    order = Window.orderBy(F.col("users").desc(), F.col(column))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), column, "users",
                      (F.col("users") / F.col("total")).alias("share"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_active_users(user_logs: DataFrame, log_entries: int = 13) -> DataFrame:
    """Distinct listening users per valid day, by one sketch per day in one scan.

    A day with fewer than ``2 ** log_entries`` users is counted exactly.
    """
    logs = (user_logs.select("msno", parse_yyyymmdd("date", strict=False).alias("day"))
            .where(F.col("day").isNotNull()))
    sketch = F.theta_sketch_agg("msno", log_entries)
    return logs.groupBy("day").agg(F.theta_sketch_estimate(sketch).cast("long").alias("active_users"))


def histogram(values: DataFrame, column: str, max_bins: int = 50) -> DataFrame:
    """Equal-width density histogram with a Freedman-Diaconis bin count (at most ``max_bins``).

    Bin count k = min(max_bins, ceil((hi - lo) / h)), h = 2 * IQR * n^(-1/3),
    IQR from exact interpolated quartiles; when h is 0, k = min(max_bins,
    floor(sqrt(n))); k is 1 when n < 2 or lo = hi.  The last bin also holds hi.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    stats = v.agg(bracket("v", [0.25, 0.75]).alias("b")).first()["b"]
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows bigint, density double")
    if n < 2 or lo == hi:
        k = 1
    else:
        q = {r["p"]: r["value"] for r in exact_quantiles(v, ["v"], [0.25, 0.75], brackets=[stats]).collect()}
        h = 2.0 * (q[0.75] - q[0.25]) * n ** (-1.0 / 3.0)
        k = min(max_bins, int(math.ceil((hi - lo) / h))) if h > 0 else min(max_bins, int(math.floor(math.sqrt(n))))
        k = max(k, 1)
    w = (hi - lo) / k
    bin_of = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)), F.lit(k - 1)) if w > 0 else F.lit(0)
    counts = v.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                    F.when(F.col("bin") == k - 1, F.lit(hi)).otherwise(
                        F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    (F.coalesce("rows", F.lit(0)) / F.lit(n * w) if w > 0 else F.lit(None).cast("double"))
                    .alias("density")))


def density_curve(values: DataFrame, column: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points.

    Bandwidth b = s * n^(-1/5) (Scott's rule, s the sample deviation); the
    grid spans min - 3b to max + 3b.  All grid points are evaluated in one
    aggregation pass (one average per point), so no row is replicated.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    stats = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s = stats["n"], stats["s"]
    schema = "point int, x double, density double"
    if not n or n < 2 or not s or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    b = s * n ** (-0.2)
    start, stop = stats["lo"] - 3 * b, stats["hi"] + 3 * b
    xs = [start + (stop - start) * i / (points - 1) for i in range(points)]
    norm = 1.0 / (b * math.sqrt(2 * math.pi))
    aggs = [F.avg(F.exp(-0.5 * ((F.lit(x) - F.col("v")) / F.lit(b)) ** 2)).alias(f"d{i}")
            for i, x in enumerate(xs)]
    wide = v.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("point"), F.lit(x).alias("x"), (F.col(f"d{i}") * norm).alias("density"))
        for i, x in enumerate(xs)])).alias("r")).select("r.*")


def plausible_seconds(user_logs: DataFrame) -> DataFrame:
    """total_secs of plausible log rows (below a day; negatives and repeats kept)."""
    return plausible_days(user_logs).select("total_secs")


# ---------------------------------------------------------------------------
# The same results stated in SQL over the raw tables.
# ---------------------------------------------------------------------------

_F = "feats"
_C = "complete_feats"
_WITH_F = f"WITH feats AS MATERIALIZED ({USER_FEATURES_SQL}) "
_WITH_C = f"WITH complete_feats AS MATERIALIZED ({COMPLETE_CASE_FEATURES_SQL}) "
_NUMERIC = [c for c in FEATURE_COLUMNS if c not in NON_NUMERIC_FEATURES]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if FEATURE_TYPES[c] == "DOUBLE" else f"({c} IS NULL)"


COLUMN_PROFILE_SQL = _WITH_F + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{FEATURE_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS non_null, count(*) AS rows FROM {_F} f"
    for i, c in enumerate(FEATURE_COLUMNS))

PERCENT_NULL_SQL = _WITH_F + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS pct_null "
    f"FROM {_F} f" for c in FEATURE_COLUMNS)

COMPLETE_SHARE_SQL = _WITH_F + f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE {' AND '.join('NOT ' + _missing_sql(c) for c in FEATURE_COLUMNS)})
       AS complete_rows,
       CAST(count(*) FILTER (WHERE {' AND '.join('NOT ' + _missing_sql(c) for c in FEATURE_COLUMNS)}) AS DOUBLE)
       / NULLIF(count(*), 0) AS complete_share
FROM {_F} f
"""

NULL_PATTERNS_SQL = _WITH_F + f"""
SELECT pattern, CAST(any_value(missing) AS INTEGER) AS missing_columns, count(*) AS users
FROM (SELECT concat_ws(',', {', '.join(f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in FEATURE_COLUMNS)}) AS pattern,
             {' + '.join(f"CAST({_missing_sql(c)} AS INTEGER)" for c in FEATURE_COLUMNS)} AS missing
      FROM {_F} f) p
GROUP BY pattern
"""

_IND = ", ".join(f"CAST({_missing_sql(c)} AS BIGINT) AS m{i}" for i, c in enumerate(FEATURE_COLUMNS))
NULL_CORRELATION_SQL = _WITH_F + ", ind AS MATERIALIZED (SELECT " + _IND + " FROM feats) " + " UNION ALL ".join(
    f"SELECT '{FEATURE_COLUMNS[a]}' AS col_a, '{FEATURE_COLUMNS[b]}' AS col_b, "
    f"greatest(-1.0, least(1.0, (CAST(count(*) AS DOUBLE) * sum(m{a} * m{b}) - CAST(sum(m{a}) AS DOUBLE) * sum(m{b})) "
    f"/ sqrt((CAST(count(*) AS DOUBLE) * sum(m{a}) - CAST(sum(m{a}) AS DOUBLE) * sum(m{a})) "
    f"* (CAST(count(*) AS DOUBLE) * sum(m{b}) - CAST(sum(m{b}) AS DOUBLE) * sum(m{b}))))) AS r "
    f"FROM ind "
    f"HAVING sum(m{a}) > 0 AND sum(m{a}) < count(*) AND sum(m{b}) > 0 AND sum(m{b}) < count(*)"
    for a, b in combinations(range(len(FEATURE_COLUMNS)), 2))


def _corr_sql(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    if a == b:
        return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 "
                f"THEN 1.0 END AS r FROM {_F} f")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({y}, {x}) >= 2 AND "
            f"regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN greatest(-1.0, least(1.0, "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS r FROM {_F} f")


CORRELATION_MATRIX_SQL = _WITH_F + " UNION ALL ".join(_corr_sql(a, b) for a in _NUMERIC for b in _NUMERIC)

FINITE_CHECK_SQL = _WITH_C + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}"
    + (f" OR isinf({c})" if FEATURE_TYPES[c] == "DOUBLE" else "")
    + f") = 0 AS all_finite, count(*) FILTER (WHERE {_missing_sql(c)}"
    + (f" OR isinf({c})" if FEATURE_TYPES[c] == "DOUBLE" else "")
    + f") AS bad_values FROM {_C} c" for c in _NUMERIC)


def _describe_sql(c: str) -> str:
    mean = sq.exact_mean(c) if FEATURE_TYPES[c] == "DOUBLE" else sq.int_mean(c)
    x = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, count({c}) AS count, {mean} AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({x}) END AS std, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM {_F} f")


DESCRIBE_COLUMNS_SQL = _WITH_F + " UNION ALL ".join(_describe_sql(c) for c in _NUMERIC)

CHURN_BY_MISSINGNESS_SQL = _WITH_F + f"""
SELECT user_group, is_churn, count(*) AS users,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY user_group) AS share
FROM (SELECT 'all' AS user_group, is_churn FROM {_F} f
      UNION ALL SELECT 'no_logs', is_churn FROM {_F} f WHERE num_log_entries IS NULL) g
GROUP BY user_group, is_churn
"""

VALUE_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, count(*) AS rows, "
    f"CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c in [("transactions", "payment_method_id"), ("transactions", "is_auto_renew"),
                 ("transactions", "is_cancel"), ("churn_labels", "is_churn"), ("submission", "is_churn")])

DISTINCT_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM members GROUP BY {c}"
    for c in ["city", "bd", "gender", "registered_via"])

PRICE_PAID_JOINT_COUNTS_SQL = """
SELECT plan_list_price, actual_amount_paid, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM transactions WHERE plan_list_price IS NOT NULL AND actual_amount_paid IS NOT NULL
GROUP BY plan_list_price, actual_amount_paid
"""

TOP_COMMON_AGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY users DESC, bd) AS INTEGER) AS rank, bd, users, share
FROM (SELECT m.bd, count(*) AS users, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
      FROM churn_labels l JOIN members m ON l.msno = m.msno WHERE m.bd IS NOT NULL
      GROUP BY m.bd ORDER BY users DESC, bd LIMIT 5) t
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["members", "transactions", "user_logs", "churn_labels", "submission"])

LISTENING_HISTOGRAM_SQL = """
WITH v AS (SELECT total_secs AS v FROM user_logs WHERE total_secs < 86400),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
             2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) * pow(count(*), -1.0 / 3) AS h FROM v),
k AS (SELECT n, lo, hi, CASE WHEN n < 2 OR lo = hi THEN 1
                             WHEN h > 0 THEN greatest(1, least(50, CAST(ceil((hi - lo) / h) AS BIGINT)))
                             ELSE greatest(1, least(50, CAST(floor(sqrt(n)) AS BIGINT))) END AS k FROM s),
b AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / k)), k - 1) AS INTEGER) AS bin, count(*) AS rows
      FROM v, k WHERE hi > lo GROUP BY 1
      UNION ALL SELECT 0, count(*) FROM v, k WHERE hi = lo HAVING count(*) > 0)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * ((hi - lo) / k) AS lower,
       CASE WHEN g.i = k - 1 THEN hi ELSE lo + (g.i + 1) * ((hi - lo) / k) END AS upper,
       coalesce(b.rows, 0) AS rows,
       CASE WHEN hi > lo THEN coalesce(b.rows, 0) / (n * ((hi - lo) / k)) END AS density
FROM k, range(k.k) g(i) LEFT JOIN b ON b.bin = g.i
"""

LISTENING_DENSITY_CURVE_SQL = """
WITH v AS (SELECT total_secs AS v FROM user_logs WHERE total_secs < 86400),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS b, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, (lo - 3 * b) + ((hi + 3 * b) - (lo - 3 * b)) * i / 99 AS x, b
      FROM s, range(100) r(i) WHERE n >= 2 AND b > 0)
SELECT point, x, avg(exp(-0.5 * pow((x - v) / b, 2))) / (b * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, b
"""
