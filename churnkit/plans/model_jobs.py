"""Model preparation, training, evaluation and scoring jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.ml import design, evaluation, models, search, split
from churnkit.operators import features as feature_ops
from churnkit.operators.features import COMPLETE_CASE_FEATURES_SQL
from churnkit.operators.profiling import complete_flag
from churnkit.plans.feature_jobs import complete_feature_table, saved
from churnkit.plans.stages import input_fingerprint
from churnkit.session import checkpointed, run_path, runs_root
from churnkit.sources.storage import newest_run
from churnkit.sources.tables import load_inputs, write_table

def complete_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete-case feature rows, checkpointed once: every model job reads them repeatedly."""
    return checkpointed(complete_feature_table(spark, base_dir))


def split_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.train_test_split(complete_users(spark, base_dir))


def users_and_listed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The users of :func:`split_users`, and the feature rows of the users to score, from one build."""
    t = load_inputs(spark, base_dir)
    both = checkpointed(feature_ops.features_of_both_lists(
        t.churn_labels, t.submission, t.members, t.user_logs, t.transactions))
    labelled = feature_ops.complete_cases(both.where("not to_score").drop("to_score"))
    return split.train_test_split(labelled), both.where("to_score").drop("to_score", "is_churn")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_users(spark, base_dir).select("msno", "is_churn", "split")


def pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = complete_users(spark, base_dir)
    return design.fit_components(complete).transform(complete).select("msno", "song_pca", "transactions_pca")


def pca_holdout_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components fitted on training users, applied unchanged to every user."""
    users = split_users(spark, base_dir)
    comps = design.fit_components(users.where(F.col("split") == "train"))
    return comps.transform(users).select("msno", "split", "song_pca", "transactions_pca")


def feature_set_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return design.feature_set_one(complete_users(spark, base_dir))


def feature_set_two(spark: SparkSession, base_dir: str) -> DataFrame:
    return design.feature_set_two(complete_feature_table(spark, base_dir))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return design.scale_population(design.feature_set_one(complete_users(spark, base_dir)))


def one_hot_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    return design.one_hot_long(complete_feature_table(spark, base_dir))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return design.design_long(checkpointed(design.feature_set_one(complete_users(spark, base_dir))))


def preprocess_audit(spark: SparkSession, base_dir: str, users: list[str] | None = None) -> DataFrame:
    """Raw, unscaled and scaled value of each model feature, side by side, for chosen users."""
    values = design.design_values(checkpointed(design.feature_set_one(complete_users(spark, base_dir))))
    if users is not None:
        values = values.where(F.col("msno").isin(users))
    return values.select("msno", "feature", "raw", "unscaled", "scaled")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    train = split_users(spark, base_dir).where(F.col("split") == "train")
    return split.stratified_folds(train).select("msno", "is_churn", "fold")


def target_encoding_out_of_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold channel churn rate for training users; full-training rate for test users."""
    users = split_users(spark, base_dir)
    train = split.stratified_folds(users.where(F.col("split") == "train"))
    enc = models.out_of_fold_rates(train).select("msno", "fold", "registered_via", "channel_rate")
    rates = train.groupBy("registered_via").agg(F.avg(F.col("is_churn").cast("double")).alias("channel_rate"))
    test = (users.where(F.col("split") == "test").select("msno", "registered_via")
            .join(F.broadcast(rates), "registered_via", "left")
            .select("msno", F.lit(None).cast("int").alias("fold"), "registered_via", "channel_rate"))
    return enc.unionByName(test)


def constant_baseline_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.constant_baseline(complete_feature_table(spark, base_dir))


def _train_and_score(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    users = split_users(spark, base_dir)
    model = models.fit_candidate(name, users.where(F.col("split") == "train"))
    return model.score(users).select("msno", "split", "probability", "prediction")


def logistic_regression_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_and_score(spark, base_dir, "LogReg-FS1")


def random_forest_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_and_score(spark, base_dir, "RandFor")


def gradient_boosting_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_and_score(spark, base_dir, "GradBst")


def bagged_trees_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_and_score(spark, base_dir, "Bagged-DecTr")


def categorical_boosting_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_and_score(spark, base_dir, "Cat Boost")


def _training_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    users = split_users(spark, base_dir)
    return checkpointed(split.stratified_folds(users.where(F.col("split") == "train")))


def cross_validated_loss(spark: SparkSession, base_dir: str, model: str = "LogReg-FS1") -> DataFrame:
    """Five-fold train and test log loss of one candidate, with the fold means."""
    return evaluation.cv_table(spark, evaluation.cross_validate(model, _training_folds(spark, base_dir)))


STUDY_COLUMNS = "feature_set_one_columns"
STUDY_ONE = ["LogReg-FS1", "LogReg-FS2", "RandFor", "GradBst", "Cat Boost"]
STUDY_TWO = ["LogReg", "LogReg-FS2", "RandFor", "GradBst", "Bagged-DecTr", "Cat Boost"]


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five candidates by five-fold log loss on the training split; saves the study's state.

    Saves the components fitted on the training split, the feature set 1
    column list and the comparison table under the shared folder.
    """
    folds = _training_folds(spark, base_dir)
    zero = evaluation.constant_baseline(folds).first()["log_loss"]
    table = evaluation.compare_models(spark, folds, STUDY_ONE, zero_loss=zero)
    _save_study(spark, base_dir, folds)
    return saved(spark, "model_comparison", base_dir, table).orderBy("test_loss", "model")


def study_runs(spark: SparkSession, base_dir: str) -> str:
    """The name under which studies of the tables as they are now are saved."""
    return "model_study/" + input_fingerprint(spark, base_dir, ["churn_labels", "members", "user_logs", "transactions"])


def _save_study(spark: SparkSession, base_dir: str, train: DataFrame) -> str:
    """Save the components fitted on ``train`` and the list of feature set 1; return the folder."""
    root = run_path(spark, study_runs(spark, base_dir), base_dir)
    design.fit_components(train).save(f"{root}/components")
    spark.createDataFrame([(i, c) for i, c in enumerate(design.FS1_COLUMNS)],
                          "position int, column_name string").write.parquet(f"{root}/{STUDY_COLUMNS}")
    return root


def second_model_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six candidates by five-fold log loss over all complete-case users (no hold-out)."""
    folds = checkpointed(split.stratified_folds(complete_users(spark, base_dir)))
    fitted_as = {"LogReg": "LogReg-FS1"}
    names = [fitted_as.get(n, n) for n in STUDY_TWO]
    rows = evaluation.mean_losses(evaluation.cross_validate_many(names, folds), names,
                                  labels={v: k for k, v in fitted_as.items()})
    return spark.createDataFrame(rows, "model string, train_loss double, test_loss double")


TUNING_GRID = [(it, depth, 0.1) for it in (30, 60) for depth in (3, 5)]


def tune_categorical_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated log loss of the chosen model over a grid of its settings, best first.

    Every (setting, fold) fit is independent; they run from a small thread
    pool so their Spark jobs share the cluster.  :func:`tuned_model_scoring` goes on to
    use the best settings.
    """
    return _compare_settings(_training_folds(spark, base_dir))


def successive_halving_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search many settings of the chosen model; only the better half of each round is trained further.

    Test users influence nothing.  Saves every compared setting with its losses, and the
    winner as the table ``halving_winner``.
    """
    compared = saved(spark, "halving_settings", base_dir, search.search_boosting(_training_folds(spark, base_dir)))
    last = compared.agg(F.max("round")).first()[0]
    saved(spark, "halving_winner", base_dir, compared.where(F.col("kept") & (F.col("round") == last)))
    return compared


def _compare_settings(folds: DataFrame) -> DataFrame:
    """Mean losses of every setting of the grid.

    A fold's fits share their components, encodings and feature vectors.  Settings that
    differ in the number of rounds alone are judged along one fit, as boosting only adds trees.
    """
    spark, folds = folds.sparkSession, folds.persist()
    shared, cached = {}, [folds]

    def prepare(f: int) -> None:
        train, test = folds.where(F.col("fold") != f), folds.where(F.col("fold") == f)
        m, to_fit = models.categorical_encoding(train)
        judged = [m.inputs(m.components.transform(side)).select(models.LABEL, "features") for side in (train, test)]
        shared[f] = [df.persist() for df in (to_fit, *judged)]
        cached.extend(shared[f])

    def one(task):
        (depth, rate), f = task
        to_fit, *judged = shared[f]
        rounds = [it for it, *others in TUNING_GRID if others == [depth, rate]]
        fitted = models.gradient_boosting(max(rounds), depth, rate).fit(to_fit)
        losses = [evaluation.losses_by_round(fitted, side) for side in judged]
        return [((it, depth, rate), *[by_round[it - 1] for by_round in losses]) for it in rounds]

    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(prepare, range(split.N_FOLDS)))
            tasks = [(g, f) for g in dict.fromkeys(g[1:] for g in TUNING_GRID) for f in range(split.N_FOLDS)]
            results = [found for part in pool.map(one, tasks) for found in part]
    finally:
        for df in cached:
            df.unpersist()
    rows = []
    for g in TUNING_GRID:
        mine = [(a, b) for key, a, b in results if key == g]
        rows.append((*g, sum(a for a, _ in mine) / len(mine), sum(b for _, b in mine) / len(mine)))
    out = spark.createDataFrame(rows, "max_iter int, max_depth int, learning_rate double, "
                                      "train_loss double, test_loss double")
    return out.orderBy("test_loss", "max_iter", "max_depth")


def tuned_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune the chosen model, refit it with the best settings, and score both lists.

    Settings are compared on folds of the training users; test users influence neither the
    choice nor the fit.  Saves the comparison, the chosen settings, the model and the
    submission file, and the hold-out loss as the table ``tuned_model_metrics``.
    """
    root = run_path(spark, "tuned_model", base_dir)
    users, listed = users_and_listed(spark, base_dir)
    folds = checkpointed(split.stratified_folds(users.where(F.col("split") == "train")))
    compared = _compare_settings(folds)
    write_table(compared, f"{root}/compared_settings")
    best = compared.first()
    write_table(compared.limit(1), f"{root}/chosen_settings")
    model = models.fit_categorical_boosting(folds, best["max_iter"], best["max_depth"], best["learning_rate"])
    model.as_pipeline().save(f"{root}/model")

    holdout = model.score(users.where(F.col("split") == "test")).select("msno", "is_churn", "probability")
    submission = _score_or_rate(model.score, listed, model.prior)
    scores = (holdout.select(F.lit("holdout").alias("scored_list"), "*").unionByName(
        submission.select(F.lit("submission").alias("scored_list"), "msno",
                          F.lit(None).cast("int").alias("is_churn"), "probability")))
    result = saved(spark, "tuned_model_scores", base_dir, scores)
    (result.where("scored_list = 'submission'").select("msno", F.col("probability").alias("is_churn"))
     .write.option("header", True).csv(f"{root}/submission_csv"))
    saved(spark, "tuned_model_metrics", base_dir, evaluation.loss_report(result.where("scored_list = 'holdout'")))
    return result


def _score_or_rate(score: Callable[[DataFrame], DataFrame], feats: DataFrame, rate: float) -> DataFrame:
    """``msno, probability`` of every row of ``feats``; incomplete rows get ``rate``."""
    feats = feats.withColumn("complete", complete_flag(feats))
    known = score(feats.where("complete")).select("msno", "probability")
    return known.unionByName(feats.where("not complete").select("msno", F.lit(rate).alias("probability")))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the hold-out loss of the chosen model grows when one feature is shuffled."""
    users = split_users(spark, base_dir)
    model = models.fit_categorical_boosting(users.where(F.col("split") == "train"))
    test = design.feature_set_one(users.where(F.col("split") == "test"), model.components)
    return evaluation.shuffled_losses(model.score_features, checkpointed(test), design.FS1_COLUMNS[2:])


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen model on the 30% hold-out, with components fitted on training users only.

    The components and the list of features come from the newest model study of
    these tables as they are now; only if there is none are they fitted (and saved) here.  The hold-out log loss (and the constant-rate bar it
    must beat) is saved beside the scores as the table ``holdout_metrics``.
    """
    users = split_users(spark, base_dir)
    train = users.where(F.col("split") == "train")
    root = (newest_run(spark, runs_root(spark, study_runs(spark, base_dir), base_dir), STUDY_COLUMNS)
            or _save_study(spark, base_dir, train))
    components = PipelineModel.load(f"{root}/components")
    columns = [r["column_name"] for r in
               spark.read.parquet(f"{root}/{STUDY_COLUMNS}").orderBy("position").collect()]
    model = models.fit_categorical_boosting(train, components=components, columns=columns)
    test = users.where(F.col("split") == "test")
    scored = model.score(test).select("msno", "is_churn", "probability")
    result = saved(spark, "holdout_scores", base_dir, scored)
    metrics = evaluation.loss_report(result)
    saved(spark, "holdout_metrics", base_dir, metrics.withColumn("features", F.lit(",".join(columns))))
    return result


def submission_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every user to predict with the chosen model and write the submission CSV.

    The model (components, channel encoder, boosted trees) is fitted on
    labelled complete-case training users, saved, and loaded back to score;
    users whose feature row is incomplete get the training churn rate.
    """
    users, feats = users_and_listed(spark, base_dir)
    train = users.where(F.col("split") == "train")
    fitted = models.fit_categorical_boosting(train)
    root = run_path(spark, "submission", base_dir)
    fitted.as_pipeline().write().save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    scored = _score_or_rate(lambda df: models.churn_probability(model.transform(df)), feats, fitted.prior)
    out = scored.select("msno", F.col("probability").alias("is_churn"))
    path = f"{root}/submission_csv"
    out.write.option("header", True).csv(path)
    return spark.read.schema("msno string, is_churn double").option("header", True).csv(path)


def model_bundle_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted preprocessing and classifier, reload them in a new session, compare.

    The bundle (components, scaler, channel levels, logistic regression) is one
    PipelineModel.  Test users are scored by the fitted bundle and, in a fresh
    session, by the bundle loaded back from storage.
    """
    users = split_users(spark, base_dir)
    fitted = models.fit_candidate("LogReg-FS1", users.where(F.col("split") == "train"))
    bundle = fitted.as_pipeline()
    root = run_path(spark, "bundle", base_dir)
    bundle.write().save(f"{root}/logistic_regression")
    write_table(users.where(F.col("split") == "test"), f"{root}/test_users")

    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(f"{root}/logistic_regression")
    after = models.churn_probability(reloaded.transform(fresh.read.parquet(f"{root}/test_users")))
    write_table(after.select("msno", F.col("probability").alias("probability_after")), f"{root}/after")

    before = models.churn_probability(bundle.transform(spark.read.parquet(f"{root}/test_users")))
    return (before.select("msno", F.col("probability").alias("probability_before"))
            .join(spark.read.parquet(f"{root}/after"), "msno"))


# Out-of-fold channel rates in SQL, over the folds restated in SQL.
TARGET_ENCODING_OUT_OF_FOLD_SQL = f"""
WITH c AS ({COMPLETE_CASE_FEATURES_SQL}),
s AS ({split.TRAIN_TEST_SPLIT_SQL}),
f AS ({split.STRATIFIED_FOLDS_SQL}),
tr AS (SELECT f.msno, f.fold, f.is_churn, c.registered_via FROM f JOIN c USING (msno)),
per AS (SELECT registered_via, fold, sum(is_churn) AS sc, count(*) AS n FROM tr GROUP BY ALL),
tot AS (SELECT registered_via, sum(sc) AS tsc, sum(n) AS tn FROM per GROUP BY ALL)
SELECT tr.msno, tr.fold, tr.registered_via,
       CAST(tot.tsc - per.sc AS DOUBLE) / NULLIF(tot.tn - per.n, 0) AS channel_rate
FROM tr JOIN per USING (registered_via, fold) JOIN tot USING (registered_via)
UNION ALL
SELECT s.msno, CAST(NULL AS INTEGER), c.registered_via, CAST(tot.tsc AS DOUBLE) / tot.tn
FROM s JOIN c USING (msno) LEFT JOIN tot USING (registered_via) WHERE s.split = 'test'
"""
