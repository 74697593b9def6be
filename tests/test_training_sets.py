from pathlib import Path
from urllib.parse import urlparse

from matchframe.columns import TARGETS
from matchframe.models.model import MLLIB_MAX_ROWS_CONF, TrainingSet
from matchframe.models.scaling import Scaling
from matchframe.queries import training
from matchframe.sources.workspace import get_shared_dir
from tests.builders import make_df, settings
from tests.compare import assert_rows_equal

GAMES_SCHEMA = (
    "game_id bigint, home_score bigint, away_score bigint, home_win double, form double"
)


def test_score_targets_share_checkpoint_and_match_individually_prepared_vectors(spark):
    scores = [(key, key % 5, key % 3) for key in range(30)]
    rows = [
        (key, home, away, 0.5 if home == away else float(home > away), key / 4)
        for key, home, away in scores
    ]
    games_df = make_df(spark, GAMES_SCHEMA, rows)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    training_sets = TrainingSet.prepare_each(games_df, dict.fromkeys(TARGETS, ["form"]))
    assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 2
    for target in TARGETS:
        vectors = training_sets[target].vectors.collect()
        assert (
            vectors == TrainingSet.prepare(games_df, target, ["form"]).vectors.collect()
        )
        assert len(vectors) == (24 if target == "home_win" else 30)


def test_scaling_fit_uses_one_missing_value_check_for_all_features(spark, monkeypatch):
    games_df = make_df(
        spark,
        "a double, b double, c double",
        [(1.0, float("inf"), None), (3.0, 5.0, float("nan"))],
    )
    collected_dfs = []
    collect = type(games_df).collect
    monkeypatch.setattr(
        type(games_df), "collect", lambda df: collected_dfs.append(df) or collect(df)
    )
    assert Scaling.fit(games_df, ["a", "b", "c"]) == Scaling(
        2, {"a": 2.0, "b": 5.0, "c": 0.0}, dict.fromkeys("abc", 1.0)
    )
    assert (
        collected_dfs[0]._jdf.queryExecution().analyzed().toString().count("abs(") == 1
    )


def test_large_differences_table_keeps_all_games_and_prunes_unused_features(
    spark, tiny_dir
):
    full_df = training.build_differences_table(spark, tiny_dir)
    with settings(spark, {MLLIB_MAX_ROWS_CONF: "0"}):
        pruned_df = training.build_differences_table(spark, tiny_dir)
    assert (len(full_df.columns), len(pruned_df.columns)) == (40, 16)
    assert_rows_equal(pruned_df, full_df.select(pruned_df.columns))
