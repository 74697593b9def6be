"""Test exact metrics against brute-force results and approximate metrics against exact values."""

import random

import pytest
from pyspark.sql import functions as F

from matchframe.operators import audits
from matchframe.queries import cleaning, definitions, forecasts
from matchframe.sources.dataset import read_tables
from matchframe.sources.workspace import materialize
from tests.compare import assert_rows_equal, connect_duckdb

SCORED_SCHEMA = "model string, label int, win_probability double"


def compute_pairwise_auc(rows: list[tuple]) -> float | None:
    positives, negatives = (
        [probability for label, probability in rows if label == target]
        for target in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    labels = [rng.randrange(2) for _ in range(300)]
    return {
        "spread": [(label, (rng.random() + label / 2) / 1.5) for label in labels],
        "tied": [(label, rng.choice([0.0, 0.5, 0.5, 1.0])) for label in labels],
        "bunched": [(label, 0.6 + (rng.random() + label) * 1e-9) for label in labels],
        "one label": [(1, 0.2), (1, 0.3)],
    }


def test_approx_roc_auc_matches_pairwise_auc_per_season(spark, tiny_dir):
    scored_sql = definitions.sql("scored_forecasts")
    seasons = connect_duckdb(tiny_dir).sql(
        f"SELECT model_name, season, list((label, win_probability)) FROM ({scored_sql}) GROUP BY ALL"
    )
    estimates = {
        (row.model_name, row.season): row
        for row in forecasts.approx_roc_auc(spark, tiny_dir).collect()
    }
    for model, season, rows in seasons.fetchall():
        estimate = estimates.pop((model, season))
        positives = sum(label for label, _ in rows)
        assert (estimate.positives, estimate.negatives) == (
            positives,
            len(rows) - positives,
        )
        assert estimate.roc_auc == pytest.approx(compute_pairwise_auc(rows), abs=0.005)
    assert not estimates


def test_approx_quantile_rank_error_is_within_one_percent(spark, small_dir):
    games_sql = definitions.sql("clean_schedule")
    boxscores_sql = definitions.sql("current_boxscores")
    pdf = (
        connect_duckdb(small_dir)
        .sql(f"SELECT * FROM ({games_sql}) JOIN ({boxscores_sql}) USING (game_id)")
        .df()
    )
    profiles = cleaning.approx_boxscore_quantiles(spark, small_dir).collect()
    assert len(profiles) == 10 * pdf.season.nunique()
    for row in profiles:
        all_values = (
            pdf.loc[
                pdf.season == row.season, [f"home_{row.measure}", f"away_{row.measure}"]
            ]
            .melt()
            .value
        )
        values = all_values.dropna()
        assert row[2:6] == (
            len(values),
            len(all_values) - len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[6:]):
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )
            assert (values == estimate).any()


def test_approx_coverage_is_within_five_percent(spark, small_dir):
    exact_counts = connect_duckdb(small_dir).sql(
        """SELECT entity, coalesce(season, 'all'), count(id), count(DISTINCT id)
           FROM (
               SELECT unnest(['game', 'team', 'team']), season, unnest([game_id, home_team_id, away_team_id])
               FROM game_schedule
               UNION ALL SELECT 'player', season, player_id FROM player_stats
           ) AS mentions(entity, season, id)
           GROUP BY entity, ROLLUP (season)"""
    )
    estimates = {
        (row.entity, row.season): row
        for row in cleaning.approx_season_coverage(spark, small_dir).collect()
    }
    for entity, season, mentions, distinct_count in exact_counts.fetchall():
        estimate = estimates.pop((entity, season))
        assert (estimate.is_total, estimate.mentions) == (season == "all", mentions)
        assert estimate.approx_distinct == pytest.approx(distinct_count, rel=0.05)
    assert not estimates


def test_approx_coverage_is_invariant_to_duplicates_order_and_partitioning(
    spark, small_dir
):
    tables = read_tables(spark, small_dir, "game_schedule", "player_stats")
    expected = audits.estimate_season_coverage(*tables).drop("mentions").collect()
    for num_partitions in (1, 7):
        shuffled_dfs = [
            df.union(df).repartition(num_partitions).sortWithinPartitions(F.rand(1))
            for df in tables
        ]
        assert_rows_equal(
            audits.estimate_season_coverage(*map(materialize, shuffled_dfs)).drop(
                "mentions"
            ),
            expected,
        )
