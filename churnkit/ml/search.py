"""Search for good settings by successive halving.

Every setting starts with little training.  After each round only the better half goes on,
with at least twice as much, so most of the training goes to settings that deserve it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.ml import evaluation, models
from churnkit.ml.split import N_FOLDS

# Sixteen settings of the boosted trees.
BOOSTING_SETTINGS = [dict(depth=depth, rate=rate, sample=sample, least_rows=rows)
                     for depth, rate, sample, rows in product((3, 5), (0.1, 0.3), (0.7, 1.0), (1, 20))]
# For each round: how many folds are left out in turn, and the boosting rounds of each fit.
BOOSTING_BUDGET = [(1, 5), (1, 10), (2, 10), (N_FOLDS, 10)]


def setting_name(setting: dict) -> str:
    return ", ".join(f"{name}={value}" for name, value in sorted(setting.items()))


def successive_halving(settings: list[dict], budget: list[tuple[int, int]],
                       loss: Callable[[dict, int, int], float], folds: int = N_FOLDS, parallelism: int = 8) -> list[dict]:
    """One record for each round and setting compared in it; the last round keeps the winner.

    ``loss(setting, fold, amount)`` trains with ``amount`` on all folds but ``fold`` and judges on that
    one.  ``budget`` has the number of folds and the amount for every round.  Of equal
    losses, the first setting by name is kept.
    """
    if math.ceil(len(settings) / 2 ** len(budget)) != 1 or math.ceil(len(settings) / 2 ** (len(budget) - 1)) != 2:
        raise ValueError(f"{len(budget)} rounds don't lead from {len(settings)} settings to one")
    records, first = [], 0
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for number, (left_out, amount) in enumerate(budget, 1):
            chosen = [(first + k) % folds for k in range(left_out)]
            first += left_out
            found = list(pool.map(lambda task: loss(*task, amount), [(s, f) for s in settings for f in chosen]))
            means = [sum(found[k:k + left_out]) / left_out for k in range(0, len(found), left_out)]
            ranked = sorted(zip(means, map(setting_name, settings), settings), key=lambda entry: entry[:2])
            kept = -(-len(ranked) // 2)
            records += [{"round": number, "setting": name, "boosting_rounds": left_out * amount, "validation_loss": mean,
                         "kept": place < kept} for place, (mean, name, _) in enumerate(ranked)]
            settings = [setting for _, _, setting in ranked[:kept]]
    return records


def search_boosting(folds: DataFrame, settings: list[dict] | None = None,
                    budget: list[tuple[int, int]] | None = None) -> DataFrame:
    """Settings of the categorical boosting compared by their loss on left-out ``fold``s.

    What a fold's fits share (components, channel rates, feature vectors) is computed once
    for all settings.
    """
    folds = folds.persist()
    shared, cached = {}, [folds]

    def prepare(fold: int) -> None:
        model, train = models.categorical_encoding(folds.where(F.col("fold") != fold))
        test = model.inputs(model.components.transform(folds.where(F.col("fold") == fold))).select(models.LABEL, "features")
        shared[fold] = train.persist(), test.persist()
        cached.extend(shared[fold])

    def loss(setting: dict, fold: int, amount: int) -> float:
        train, test = shared[fold]
        fitted = models.gradient_boosting(amount, **setting).fit(train)
        return evaluation.log_loss(models.churn_probability(fitted.transform(test)))

    try:
        with ThreadPoolExecutor(max_workers=N_FOLDS) as pool:
            list(pool.map(prepare, range(N_FOLDS)))
        records = successive_halving(settings or BOOSTING_SETTINGS, budget or BOOSTING_BUDGET, loss)
    finally:
        for df in cached:
            df.unpersist()
    return folds.sparkSession.createDataFrame(
        [tuple(r.values()) for r in records],
        "round int, setting string, boosting_rounds long, validation_loss double, kept boolean")
