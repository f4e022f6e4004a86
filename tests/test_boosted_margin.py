"""Tests for the boosted model's prediction interval margin, using synthetic readings."""

from unittest.mock import patch

import numpy as np
import pytest

from tests.builders import make_daily_cycle, make_panel
from wattmend.models import boosted, boosting
from wattmend.models.boosting import BoostingSettings
from wattmend.models.training_set import TrainingSet


def test_margin_is_computed_without_scoring_design_matrix(spark):
    training = TrainingSet(
        make_panel(
            spark,
            make_daily_cycle("a", 10.0, range(100))
            + make_daily_cycle("b", 40.0, range(77)),
        )
    )
    with patch.object(
        boosted, "apply_forest", wraps=boosted.apply_forest
    ) as apply_forest_spy:
        model = boosted.BoostedForecaster(
            BoostingSettings(trees=3, depth=2, seed=1)
        ).fit_shared(training)
    fitted_rows = boosted.apply_forest(model.forest, training.design).collect()
    errors = [abs(row.fitted_kwh - row.demand_kwh) for row in fitted_rows]
    assert model.margin_kwh == pytest.approx(np.quantile(errors, 0.9), rel=1e-12)
    assert not apply_forest_spy.called


def test_final_residuals_resume_from_last_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_REWRITE", 4)
    training = TrainingSet(make_panel(spark, make_daily_cycle("a", 10.0, range(100))))
    forest, residuals = boosting.fit_with_residuals(
        training.binned(64), BoostingSettings(trees=6, depth=1, seed=1)
    )
    errors = [
        row.demand_kwh - row.fitted_kwh
        for row in boosted.apply_forest(forest, training.design).collect()
    ]
    assert sorted(row.residual for row in residuals.collect()) == pytest.approx(
        sorted(errors), abs=1e-12
    )
    assert set(residuals.inputFiles()).isdisjoint(
        training.binned(64).blocks.table.inputFiles()
    )
