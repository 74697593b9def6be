"""Tests for the model queries on league data: holdout performance and consistency across scoring methods."""

from dataclasses import replace
from datetime import date

import pytest

from matchframe.columns import FIXTURE_COLUMNS
from matchframe.plans import collect
from matchframe.plans.playoffs import play_round_by_model
from matchframe.queries import features, training
from matchframe.sources.dataset import read_table
from tests.builders import day, game, timestamp_at_hour


def assert_no_nulls(df) -> None:
    assert df.dropna().count() == df.count() > 0


def test_postgame_models_predict_results_accurately(spark, small_dir):
    metrics = {
        row.target: row for row in training.train_models(spark, small_dir).collect()
    }
    assert (
        metrics["home_win"].score > 0.8
        and metrics["home_win"].test_rows < metrics["home_score"].test_rows
    )
    assert all(
        metrics[target].score < 0.6 * metrics[target].baseline
        for target in ("home_score", "away_score")
    )
    assert {row.n_features for row in metrics.values()} == {56}


def test_top_features_include_home_and_away(spark, small_dir):
    rows = training.top_features(spark, small_dir).collect()
    for model in ("forest", "logistic"):
        names = [
            row.feature
            for row in sorted(rows, key=lambda row: row.feature_rank)
            if row.model_name == model
        ]
        assert len(set(names)) == 20 and {name[:4] for name in names[:10]} == {
            "home",
            "away",
        }
        assert any("goals" in name or "shots" in name for name in names[:10])


def test_logistic_tuning_selects_best_model_with_plausible_auc(spark, small_dir):
    rows = training.tune_logistic(spark, small_dir).collect()
    (best,) = [row for row in rows if row.is_best]
    assert len(rows) == 18 and best.mean_auc == max(row.mean_auc for row in rows)
    assert 0.58 < best.mean_auc < 0.8


def test_backtest_trains_on_earlier_seasons_only(spark, small_dir):
    rows = sorted(training.season_backtest(spark, small_dir).collect())
    assert [row.season for row in rows] == ["20222023", "20232024", "20242025"]
    assert all(
        later.train_rows == earlier.train_rows + earlier.test_rows
        for earlier, later in zip(rows, rows[1:])
    )
    assert all(
        0.57 < row.roc_auc < 0.8 and row.accuracy > row.baseline_accuracy
        for row in rows
    )
