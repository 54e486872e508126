"""Feature sets and the model design matrix.

Feature set 1 is eight selected columns plus two principal-component scores
(song usage and billing); feature set 2 replaces the scores by two raw
columns.  The design matrix orders the model inputs as channel indicators,
six numerics (scaled or not) and three flags.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.ml.stages import CenteredPCA, ChannelIndicators, PopulationScaler
from churnkit.operators.features import COMPLETE_CASE_FEATURES_SQL
from churnkit.schemas import (
    BILLING_PCA_INPUTS, FS2_EXTRA, PASSTHROUGH_FLAGS, SCALED_NUMERICS, SHARED_FEATURES,
    SONG_PCA_INPUTS,
)
from churnkit.session import checkpointed

FS1_COLUMNS = ["msno", "is_churn", *SHARED_FEATURES, "song_pca", "transactions_pca"]
FS2_COLUMNS = ["msno", "is_churn", *SHARED_FEATURES, *FS2_EXTRA]
# Numerics of feature set 2 in design order (the raw pair replaces the scores).
FS2_NUMERICS = ["short_pct_mean", "plan_actual_diff_abs_max", "trans_count",
                "time_since_registration", *FS2_EXTRA]


def fit_components(train: DataFrame) -> PipelineModel:
    """Fit the song and billing components on ``train`` (two independent models)."""
    song = CenteredPCA(inputCols=SONG_PCA_INPUTS, outputCol="song_pca").fit(train)
    bill = CenteredPCA(inputCols=BILLING_PCA_INPUTS, outputCol="transactions_pca").fit(train)
    return PipelineModel(stages=[song, bill])


def feature_set_one(complete: DataFrame, components: PipelineModel | None = None) -> DataFrame:
    """Feature set 1 per user; components are fitted on ``complete`` unless given."""
    components = components or fit_components(complete)
    return components.transform(complete).select(*FS1_COLUMNS)


def feature_set_two(complete: DataFrame) -> DataFrame:
    return complete.select(*FS2_COLUMNS)


def numerics_of(feature_set: str) -> list[str]:
    return SCALED_NUMERICS if feature_set == "fs1" else FS2_NUMERICS


class Preprocessing:
    """Fitted preprocessing of one feature set and variant.

    ``fit`` learns, on training rows only, the components (feature set 1),
    the channel levels and (for the scaled variant) the scaling; ``model``
    is one persistable PipelineModel ending in a ``features`` vector.
    """

    def __init__(self, feature_set: str = "fs1", scaled: bool = True):
        self.feature_set, self.scaled = feature_set, scaled

    def fit(self, train: DataFrame, components: PipelineModel | None = None) -> PipelineModel:
        """Fit on ``train``; ``components`` already fitted on the same rows may be passed in."""
        stages = []
        data = train
        if self.feature_set == "fs1":
            comps = components or fit_components(train)
            stages += comps.stages
            data = comps.transform(train)
        numerics = numerics_of(self.feature_set)
        indicators = ChannelIndicators(inputCols=["registered_via"]).fit(data)
        stages.append(indicators)
        if self.scaled:
            stages.append(PopulationScaler(inputCols=numerics).fit(data))
        stages.append(VectorAssembler(inputCols=[*indicators.names(), *numerics, *PASSTHROUGH_FLAGS],
                                      outputCol="features", handleInvalid="keep"))
        return PipelineModel(stages=stages)


def feature_names(model: PipelineModel) -> list[str]:
    """Design-matrix feature names in order, from a fitted preprocessing model."""
    return list(model.stages[-1].getInputCols())


def one_hot_long(complete: DataFrame) -> DataFrame:
    """(msno, feature, position, value) indicators of the sorted channel levels."""
    complete = checkpointed(complete.select("msno", "registered_via"))      # read twice
    model = ChannelIndicators(inputCols=["registered_via"]).fit(complete)
    names = model.names()
    wide = model.transform(complete)
    return wide.select("msno", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(i + 1).alias("position"), F.col(n).alias("value"))
        for i, n in enumerate(names)])).alias("x")).select("msno", "x.feature", "x.position", "x.value")


def design_values(fs1: DataFrame) -> DataFrame:
    """(msno, position, feature, raw, unscaled, scaled) for every model input of feature set 1.

    ``raw`` is the column the feature comes from, NULL for channel indicators.  All values
    of a user are in one row, so nothing is shuffled or joined.
    """
    indicators = ChannelIndicators(inputCols=["registered_via"]).fit(fs1)
    before = indicators.transform(fs1).withColumn("before", F.struct(*SCALED_NUMERICS))
    wide = PopulationScaler(inputCols=SCALED_NUMERICS).fit(fs1).transform(before)

    def value(position: int, name: str) -> Column:
        scaled = F.col(name).cast("double")
        unscaled = F.col(f"before.{name}").cast("double") if name in SCALED_NUMERICS else scaled
        raw = unscaled if name in fs1.columns else F.lit(None).cast("double")
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("feature"), raw.alias("raw"),
                        unscaled.alias("unscaled"), scaled.alias("scaled"))

    names = [*indicators.names(), *SCALED_NUMERICS, *PASSTHROUGH_FLAGS]
    return wide.select("msno", F.explode(F.array(*[value(i + 1, n) for i, n in enumerate(names)])).alias("x")).select(
        "msno", "x.*")


def design_long(fs1: DataFrame) -> DataFrame:
    """(msno, variant, position, feature, value) for both variants of feature set 1."""
    variants = F.array(*[F.struct(F.lit(v).alias("variant"), F.col(v).alias("value")) for v in ("unscaled", "scaled")])
    return design_values(fs1).select("msno", F.explode(variants).alias("v"), "position", "feature").select(
        "msno", "v.variant", "position", "feature", "v.value")


def scale_population(fs1: DataFrame) -> DataFrame:
    """Z-score the six numerics of feature set 1 over all rows (population deviation)."""
    model = PopulationScaler(inputCols=SCALED_NUMERICS).fit(fs1)
    return model.transform(fs1).select("msno", *SCALED_NUMERICS)


FEATURE_SET_TWO_SQL = f"SELECT {', '.join(FS2_COLUMNS)} FROM ({COMPLETE_CASE_FEATURES_SQL}) c"

ONE_HOT_REGISTRATION_SQL = f"""
WITH c AS ({COMPLETE_CASE_FEATURES_SQL}),
levels AS (SELECT v, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS position
           FROM (SELECT DISTINCT registered_via AS v FROM c) d)
SELECT c.msno, 'reg_via_' || CASE WHEN v < 0 THEN 'neg' || CAST(-v AS VARCHAR) ELSE CAST(v AS VARCHAR) END
         AS feature, position, CAST(c.registered_via = v AS INTEGER) AS value
FROM c, levels
"""
