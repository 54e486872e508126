"""Churn classifiers: estimators and their fitted scoring.

Every classifier reads a ``features`` vector and the ``is_churn`` label and is
scored as (probability of churn, prediction at 0.5).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.ml.design import Preprocessing, fit_components
from churnkit.ml.forest import FullTrees
from churnkit.ml.split import dealt_evenly, stratified_folds
from churnkit.ml.stages import TargetRateEncoder
from churnkit.schemas import PASSTHROUGH_FLAGS, SHARED_FEATURES

LABEL = "is_churn"
# Deepest tree Spark grows; stands in for "fully grown" trees.
FULL_DEPTH = 30


def logistic_regression(n_train: int, c: float = 1.0) -> Estimator:
    """L2 logistic regression with penalty strength C on the weights.

    The objective sum(log loss) + ||w||^2 / (2C) equals Spark's mean-loss form
    with regParam = 1 / (C * n); the intercept is not penalised.
    """
    return LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=1.0 / (c * max(n_train, 1)),
                              elasticNetParam=0.0, standardization=False, maxIter=200)


def random_forest(seed: int = 12) -> Estimator:
    """Ten fully grown trees on bootstrap samples, sqrt(features) tried per split."""
    return FullTrees(labelCol=LABEL, featuresCol="features", numTrees=10, maxDepth=FULL_DEPTH,
                     featureSubsetStrategy="sqrt", bootstrap=True, minInstancesPerNode=1, maxBins=64, seed=seed)


def gradient_boosting(max_iter: int = 100, depth: int = 3, rate: float = 0.1, seed: int = 12,
                      sample: float = 1.0, least_rows: int = 1) -> Estimator:
    """Boosted regression trees minimising log loss.

    Each tree sees a share ``sample`` of the rows, and its leaves hold ``least_rows`` or more.
    """
    return GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=max_iter, maxDepth=depth,
                         stepSize=rate, lossType="logistic", seed=seed, subsamplingRate=sample,
                         minInstancesPerNode=least_rows)


def bagged_trees(seed: int = 12) -> Estimator:
    """Ten fully grown trees on bootstrap samples, every feature tried at each split."""
    return FullTrees(labelCol=LABEL, featuresCol="features", numTrees=10, maxDepth=FULL_DEPTH,
                     featureSubsetStrategy="all", bootstrap=True, minInstancesPerNode=1, maxBins=64, seed=seed)


def churn_probability(scored: DataFrame) -> DataFrame:
    """Add probability (of class 1) and prediction (1 when probability >= 0.5)."""
    p = vector_to_array("probability")[1]
    return (scored.withColumn("probability", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
            .withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))


@dataclass
class FittedModel:
    """Preprocessing and classifier fitted together on one training set."""

    preprocessing: PipelineModel
    classifier: object

    def score(self, df: DataFrame) -> DataFrame:
        return churn_probability(self.classifier.transform(self.preprocessing.transform(df)))

    def as_pipeline(self) -> PipelineModel:
        return PipelineModel(stages=[*self.preprocessing.stages, self.classifier])


# Candidate name -> (feature set, scaled, estimator factory of the training size).
CANDIDATES = {
    "LogReg-FS1": ("fs1", True, lambda n: logistic_regression(n)),
    "LogReg-FS2": ("fs2", True, lambda n: logistic_regression(n)),
    "RandFor": ("fs1", False, lambda n: random_forest()),
    "GradBst": ("fs1", False, lambda n: gradient_boosting()),
    "Bagged-DecTr": ("fs1", False, lambda n: bagged_trees()),
}


def fit_candidate(name: str, train: DataFrame, components: PipelineModel | None = None) -> FittedModel:
    """Fit one named candidate (preprocessing included) on ``train``.

    ``components`` fitted on the same training rows can be shared between
    candidates instead of being refitted by each.
    """
    if name == "Cat Boost":
        return fit_categorical_boosting(train, components=components)
    feature_set, scaled, factory = CANDIDATES[name]
    pre = Preprocessing(feature_set, scaled).fit(train, components)
    size = train.count()
    data = dealt_evenly(pre.transform(train).select("msno", LABEL, "features"), size).persist()
    try:
        model = factory(size).fit(data)
    finally:
        data.unpersist()
    return FittedModel(pre, model)


# ---------------------------------------------------------------------------
# Categorical boosting: boosted trees on raw feature set 1 with the channel
# replaced by an out-of-fold churn rate, so no training user's own label
# enters its own encoding.
# ---------------------------------------------------------------------------

CAT_NUMERICS = [c for c in SHARED_FEATURES if c != "registered_via"
                and c not in PASSTHROUGH_FLAGS] + ["song_pca", "transactions_pca"]
CAT_INPUTS = ["channel_rate", *CAT_NUMERICS, *PASSTHROUGH_FLAGS]


def out_of_fold_rates(train: DataFrame, fold_col: str = "fold", label: str = LABEL) -> DataFrame:
    """channel_rate per training row: mean label of other folds' rows with its channel.

    Per (channel, fold) sums and counts form a table of channels x folds; a
    row's rate is (channel total - own fold) / (channel count - own fold),
    NULL when no other fold has the channel.
    """
    per = train.groupBy("registered_via", fold_col).agg(
        F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
    tot = per.groupBy("registered_via").agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
    rates = per.join(tot, "registered_via").select(
        "registered_via", fold_col,
        F.try_divide((F.col("_ts") - F.col("_s")).cast("double"),
                     (F.col("_tn") - F.col("_n")).cast("double")).alias("channel_rate"))
    # One row for each channel and fold.
    return train.join(F.broadcast(rates), ["registered_via", fold_col], "left")


def _fold_of(df: DataFrame, k: int = 5) -> DataFrame:
    """Training rows with their stratified fold (kept when already present)."""
    return df if "fold" in df.columns else stratified_folds(df, k=k)


@dataclass
class CatBoostModel:
    """Components, the full-training channel encoder and the boosted trees."""

    components: PipelineModel
    encoder: object
    assembler: VectorAssembler
    classifier: object
    prior: float

    def score(self, df: DataFrame) -> DataFrame:
        return self.score_features(self.components.transform(df))

    def score_features(self, df: DataFrame) -> DataFrame:
        """Score rows that hold the component scores already."""
        return churn_probability(self.classifier.transform(self.inputs(df)))

    def inputs(self, df: DataFrame) -> DataFrame:
        """Add the classifier's ``features`` to rows that hold the component scores."""
        data = self.encoder.transform(df)
        return self.assembler.transform(data.withColumn("channel_rate", F.coalesce("channel_rate", F.lit(self.prior))))

    @property
    def preprocessing(self) -> PipelineModel:
        return PipelineModel(stages=[*self.components.stages, self.encoder, self.assembler])

    def as_pipeline(self) -> PipelineModel:
        return PipelineModel(stages=[*self.preprocessing.stages, self.classifier])


def categorical_encoding(train: DataFrame, components: PipelineModel | None = None,
                         columns: list[str] | None = None) -> tuple[CatBoostModel, DataFrame]:
    """The chosen model without its classifier, and the label and ``features`` to fit that on.

    ``columns`` lists the features if they are not those of feature set 1; an id or
    label among them is skipped.
    """
    inputs = ["channel_rate" if c == "registered_via" else c for c in columns
              if c not in ("msno", LABEL)] if columns else CAT_INPUTS
    components = components or fit_components(train)
    data = components.transform(_fold_of(train))
    size, rate = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
    prior = float(rate or 0.0)
    encoded = out_of_fold_rates(data).withColumn(
        "channel_rate", F.coalesce("channel_rate", F.lit(prior)))
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    encoder = TargetRateEncoder(inputCols=["registered_via"], outputCol="channel_rate").fit(train)
    to_fit = dealt_evenly(assembler.transform(encoded).select("msno", LABEL, "features"), size)
    return CatBoostModel(components, encoder, assembler, None, prior), to_fit.select(LABEL, "features")


def fit_categorical_boosting(train: DataFrame, max_iter: int = 50, depth: int = 4,
                             rate: float = 0.1, components: PipelineModel | None = None,
                             columns: list[str] | None = None) -> CatBoostModel:
    """Fit the chosen model on ``train``: raw feature set 1, channel as a category.

    ``components`` and ``columns`` are those of :func:`categorical_encoding`.
    """
    model, fit_data = categorical_encoding(train, components, columns)
    fit_data = fit_data.persist()
    try:
        return replace(model, classifier=gradient_boosting(max_iter, depth, rate).fit(fit_data))
    finally:
        fit_data.unpersist()
