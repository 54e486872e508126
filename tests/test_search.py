"""Successive halving: its schedule on a known loss, and a small search on real folds."""

import pytest

from churnkit.ml import models, search, split
from churnkit.plans import model_jobs

SETTINGS = [{"x": k} for k in range(16)]


def test_the_better_half_goes_on():
    asked = []

    def loss(setting, fold, amount):
        asked.append((setting["x"], fold, amount))
        return (abs(setting["x"] - 6) if amount < 10 else abs(setting["x"] - 5)) + fold

    records = search.successive_halving(SETTINGS, search.BOOSTING_BUDGET, loss, parallelism=1)
    rounds = [[r for r in records if r["round"] == k] for k in (1, 2, 3, 4)]
    assert [len(r) for r in rounds] == [16, 8, 4, 2]
    for now, later in zip(rounds, rounds[1:]):
        assert {r["setting"] for r in now if r["kept"]} == {r["setting"] for r in later}
        assert later[0]["boosting_rounds"] >= 2 * now[0]["boosting_rounds"]
    assert [r["setting"] for r in rounds[3] if r["kept"]] == ["x=5"]
    assert {fold for _, fold, _ in asked[-10:]} == set(range(5))
    assert sum(r["boosting_rounds"] for r in records) == sum(amount for *_, amount in asked)
    assert 2 * sum(r["boosting_rounds"] for r in records) <= 16 * rounds[3][0]["boosting_rounds"]


def test_a_budget_has_to_lead_to_one_setting():
    with pytest.raises(ValueError):
        search.successive_halving(SETTINGS[:5], search.BOOSTING_BUDGET, lambda *_: 0.0)
    names = [r["setting"] for r in search.successive_halving(SETTINGS[:3], [(1, 1), (1, 2)], lambda *_: 0.0) if r["kept"]]
    assert names == ["x=0", "x=1", "x=0"]


def test_settings_that_differ_in_rounds_share_a_fit(spark, small_dir, monkeypatch):
    fits = []
    boosting = models.gradient_boosting
    monkeypatch.setattr(model_jobs, "TUNING_GRID", [(1, 2, 0.1), (3, 2, 0.1)])
    monkeypatch.setattr(models, "gradient_boosting", lambda *setting: fits.append(setting) or boosting(*setting))
    rows = model_jobs.tune_categorical_boosting(spark, small_dir).collect()
    assert fits == [(3, 2, 0.1)] * 5
    assert [r.max_iter for r in sorted(rows, key=lambda r: -r.train_loss)] == [1, 3]
