"""Persistable Spark ML stages the built-in library lacks.

* :class:`CenteredPCA` - first principal component of a block of columns,
  centred and unscaled, with a deterministic sign (largest loading positive).
* :class:`PopulationScaler` - z-scores with the population deviation; a
  constant column becomes 0.
* :class:`ChannelIndicators` - one 0/1 column per level, levels sorted by
  numeric value and named ``<prefix><value>`` (``neg`` for a minus sign).
* :class:`TargetRateEncoder` - a category's mean label over training rows.

Fitting reads only aggregates (means, a covariance matrix, level lists or
per-level rates) back to the driver; applying is plain column arithmetic,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", TypeConverters.toString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def getOutputCol(self) -> str:
        return self.getOrDefault(self.outputCol)


class CenteredPCAModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Scores = (x - mean) . loading."""

    mean = Param(Params._dummy(), "mean", "column means", TypeConverters.toListFloat)
    loading = Param(Params._dummy(), "loading", "unit loading vector", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, mean=None, loading=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        mean, load = self.getOrDefault(self.mean), self.getOrDefault(self.loading)
        score = F.lit(0.0)
        for c, m, w in zip(cols, mean, load):
            score = score + (F.col(c).cast("double") - F.lit(m)) * F.lit(w)
        return df.withColumn(self.getOutputCol(), score)


class CenteredPCA(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """First principal component of ``inputCols`` (centred, not scaled).

    Two aggregation passes: the means, then the centred co-moments (stable for
    columns of very different magnitude).  The 6x6-sized covariance matrix is
    decomposed on the driver.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> CenteredPCAModel:
        cols = self.getInputCols()
        x = {c: F.col(c).cast("double") for c in cols}
        means_row = df.agg(*[F.avg(x[c]).alias(c) for c in cols]).first()
        mean = [float(means_row[c]) for c in cols]
        d = {c: x[c] - F.lit(m) for c, m in zip(cols, mean)}
        pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
        row = df.agg(*[F.sum(d[cols[i]] * d[cols[j]]).alias(f"c{i}_{j}") for i, j in pairs]).first()
        cov = np.zeros((len(cols), len(cols)))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
        vals, vecs = np.linalg.eigh(cov)
        w = vecs[:, int(np.argmax(vals))]
        if w[int(np.argmax(np.abs(w)))] < 0:
            w = -w
        return CenteredPCAModel(inputCols=cols, outputCol=self.getOutputCol(),
                                mean=mean, loading=[float(v) for v in w])


class PopulationScalerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by (x - mean) / sd (0 where sd is 0)."""

    mean = Param(Params._dummy(), "mean", "column means", TypeConverters.toListFloat)
    std = Param(Params._dummy(), "std", "population deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, mean=None, std=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        scaled = {}
        for c, m, s in zip(cols, self.getOrDefault(self.mean), self.getOrDefault(self.std)):
            scaled[c] = ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0)
        return df.withColumns(scaled)


class PopulationScaler(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Z-score with the population standard deviation (not the sample one)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
                     ).first()
        return PopulationScalerModel(
            inputCols=cols, outputCol="",
            mean=[float(row[f"m{i}"]) for i in range(len(cols))],
            std=[float(row[f"s{i}"] or 0.0) for i in range(len(cols))])


def level_name(prefix: str, value: int) -> str:
    """Indicator name of a level: ``reg_via_3``, ``reg_via_neg1``."""
    return f"{prefix}{'neg' + str(-value) if value < 0 else value}"


class ChannelIndicatorsModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per fitted level; an unseen level gets all zeros."""

    levels = Param(Params._dummy(), "levels", "sorted levels", TypeConverters.toListInt)
    prefix = Param(Params._dummy(), "prefix", "name prefix", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, levels=None, prefix=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def names(self) -> list[str]:
        return [level_name(self.getOrDefault(self.prefix), v) for v in self.getOrDefault(self.levels)]

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getInputCols()[0])
        return df.withColumns({n: (c == F.lit(v)).cast("int")
                               for n, v in zip(self.names(), self.getOrDefault(self.levels))})


class ChannelIndicators(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the sorted list of levels of one integer category (none dropped)."""

    prefix = Param(Params._dummy(), "prefix", "name prefix", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, prefix="reg_via_"):
        super().__init__()
        self._setDefault(prefix="reg_via_")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ChannelIndicatorsModel:
        c = self.getInputCols()[0]
        levels = sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect())
        return ChannelIndicatorsModel(inputCols=[c], outputCol="", levels=[int(v) for v in levels],
                                      prefix=self.getOrDefault(self.prefix))


class TargetRateEncoderModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Replace a category by the mean label of its training rows (prior when unseen)."""

    levels = Param(Params._dummy(), "levels", "levels", TypeConverters.toListInt)
    rates = Param(Params._dummy(), "rates", "mean label per level", TypeConverters.toListFloat)
    prior = Param(Params._dummy(), "prior", "overall mean label", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, levels=None, rates=None, prior=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getInputCols()[0])
        expr = F.lit(self.getOrDefault(self.prior))
        for v, r in zip(self.getOrDefault(self.levels), self.getOrDefault(self.rates)):
            expr = F.when(c == F.lit(v), F.lit(r)).otherwise(expr)
        return df.withColumn(self.getOutputCol(), expr)


class TargetRateEncoder(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fit per-level mean labels (the level table is one row per category level)."""

    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, labelCol="is_churn"):
        super().__init__()
        self._setDefault(labelCol="is_churn")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> TargetRateEncoderModel:
        c, y = self.getInputCols()[0], self.getOrDefault(self.labelCol)
        rows = df.groupBy(c).agg(F.avg(y).alias("rate")).where(F.col(c).isNotNull()).collect()
        prior = df.agg(F.avg(y)).first()[0]
        return TargetRateEncoderModel(inputCols=[c], outputCol=self.getOutputCol(),
                                      levels=[int(r[c]) for r in rows],
                                      rates=[float(r["rate"]) for r in rows], prior=float(prior or 0.0))
