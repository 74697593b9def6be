"""Run a job from a shell or with ``spark-submit``: ``python -m matchframe <job> --data DIR --workspace DIR``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.columns import TARGETS
from matchframe.models import forests, split, tuning
from matchframe.models.model import GameModel
from matchframe.operators import cleaning, odds, reports, standings
from matchframe.operators.brackets import ROUNDS, SERIES_KEY, enumerate_possible_games
from matchframe.operators.seasons import choose_season
from matchframe.plans import (
    collect,
    csv_tables,
    full_run,
    playoffs,
    predict,
    preprocess,
    raw_import,
    serve,
    train,
)
from matchframe.plans.feed_audit import MIN_VALUES, TOLERANCE, audit_feed
from matchframe.plans.lineage import trace_entries
from matchframe.queries import features, predictions
from matchframe.session import build_session
from matchframe.sources.constants import create_literal_df
from matchframe.sources.dataset import FILES_PER_BATCH, read_table, stream_table
from matchframe.sources.workspace import Workspace, materialize
from matchframe.streaming.ingest import LiveGames
from matchframe.streaming.predictions import LivePredictions
from matchframe.streaming.results import LiveAccuracy, LiveForm, LiveStandings
from matchframe.streaming.runner import await_all


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _run(workspace: Workspace, args: argparse.Namespace) -> DataFrame | None:
    """Collect, preprocess, train, and predict the coming days."""
    return full_run.run(
        workspace,
        args.data,
        args.as_of,
        args.days_ahead,
        args.seasons,
        args.retrain,
        args.only,
    )


def _collect(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Build the raw layer from the landed responses, or merge them into it."""
    job = collect.update if args.update else collect.collect
    return job(
        workspace, read_table(workspace.spark, args.data, "api_responses"), args.seasons
    )


def _pending(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """List the requests that are needed and have no usable response yet."""
    return collect.pending_requests(
        workspace, read_table(workspace.spark, args.data, "api_responses"), args.seasons
    )


def _trace(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Write what collection does with every listed entry, and count the entries by fate."""
    traced = trace_entries(
        workspace, read_table(workspace.spark, args.data, "api_responses")
    )
    return traced.groupBy("source", "fate").count().orderBy("source", "fate")


def _audit_feed(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Count how every field of the payloads could be read, and show where the feed seems to have changed."""
    responses = read_table(workspace.spark, args.data, "api_responses")
    audit = audit_feed(
        workspace, responses, args.since, args.tolerance, args.min_values
    )
    return audit.dropna(subset="alert").orderBy(F.desc("fetched_on"), "path")


def _import_csv(workspace: Workspace, args: argparse.Namespace) -> None:
    """Start the folder of input tables from one league's CSV files."""
    csv_tables.import_league(
        workspace.spark,
        args.folder,
        args.data,
        args.league_id,
        datetime.now(timezone.utc),
    )


def _import_raw(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Merge the CSV files of any number of leagues into the raw layer."""
    fetched_at = args.fetched_at or datetime.now(timezone.utc)
    return raw_import.import_raw_tables(
        workspace, args.folder, fetched_at, args.league_id
    )


def _export_csv(workspace: Workspace, _: argparse.Namespace) -> None:
    """Write the workspace's processed tables as CSV."""
    csv_tables.export_processed(workspace)


def _get_training_table(
    workspace: Workspace, args: argparse.Namespace, hindsight: bool = False
) -> DataFrame:
    """The workspace's training table, rebuilt first if input tables are given."""
    if args.data:
        names = ["game_schedule", "game_stats", "team_stats"]
        preprocess.clean(
            workspace,
            {name: read_table(workspace.spark, args.data, name) for name in names},
        )
        return (
            preprocess.write_postgame_table(workspace)
            if hindsight
            else preprocess.write_pregame_table(workspace)
        )
    return workspace.table(
        "processed/model_data" if hindsight else "processed/pregame_features"
    ).read()


def _train(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Train and save the win model and both score models, and report their held-out quality."""
    table = _get_training_table(workspace, args, args.hindsight)
    store = train.get_model_store(workspace, args.hindsight)
    settings = forests.ForestSettings(args.trees, args.max_depth)
    models = train.train_forests(
        store,
        table,
        features=args.features,
        test_share=args.test_share,
        settings=settings,
    )
    _, quality = train.evaluate(workspace, table, models, args.test_share)
    return quality


def _tune(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Tune several kinds of win model, save the best of each and compare them."""
    families = {kind: tuning.FAMILIES[kind] for kind in args.kinds}
    grids = {
        kind: family.full_grid if args.full_grid else family.quick_grid
        for kind, family in families.items()
    }
    table = _get_training_table(workspace, args)
    return train.tune_and_compare(
        workspace,
        table,
        args.folds,
        args.test_share,
        grids,
        parallelism=args.parallelism,
        keep_share=args.keep_share,
    )


def _report(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Write a CSV report on the scheduled games with the newest saved model of a kind."""
    spark = workspace.spark
    differences = features.relative_matchup_features(
        spark, args.data, args.as_of, args.days, season=None
    )
    figures = features.prediction_table(spark, args.data, args.as_of, args.days)
    games = differences.join(figures.drop(*differences.columns[1:]), "game_id")
    return predict.publish_report(
        workspace, args.kind, games, read_table(spark, args.data, "teams")
    )


def _load_or_train_models(
    workspace: Workspace, args: argparse.Namespace, targets: Sequence[str] = TARGETS
) -> dict[str, GameModel]:
    return train.load_or_train(
        train.get_model_store(workspace),
        lambda: _get_training_table(workspace, args),
        targets,
    )


def _build_team_profiles(
    workspace: Workspace, args: argparse.Namespace, season: str | None = None
) -> DataFrame:
    season = season or choose_season(
        read_table(workspace.spark, args.data, "team_stats")
    )
    return materialize(
        features.team_profiles(workspace.spark, args.data, season, args.as_of)
    )


def _matchup(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Predict a game between any two teams."""
    pairing = [{"home_team_id": args.home, "away_team_id": args.away}]
    game = create_literal_df(
        workspace.spark, pairing, "home_team_id bigint, away_team_id bigint"
    )
    return reports.with_picks(
        predict.score_pairings(
            game,
            _build_team_profiles(workspace, args),
            _load_or_train_models(workspace, args),
        )
    )


def _refresh(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Show the coming days' predictions, recomputed first if the last ones are too old."""
    now = args.now or datetime.now(timezone.utc)
    lifetime = timedelta(seconds=args.lifetime)
    return serve.predictions_at(
        workspace,
        args.data,
        now,
        lambda: _load_or_train_models(workspace, args),
        args.days_ahead,
        lifetime,
    )


def _audit(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Compare each league's features for the coming days with those of the training games, furthest first."""
    audit = features.audit_coming_games(
        workspace, args.data, args.as_of, args.days_ahead
    )
    return audit.orderBy(F.abs("mean_shift").desc())


def _project_season(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Project the final standings and seeds from the win model's chances in the remaining games."""
    model = _load_or_train_models(workspace, args, ["home_win"])["home_win"]
    projected = predictions.project_latest_season(
        workspace, args.data, model, args.as_of, args.last_day
    )
    return projected.orderBy(F.asc_nulls_last("league_id"), F.desc("projected_pts"))


def _playoffs(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Draw the brackets, play one round of the saved ones, or project them to the end."""
    spark = workspace.spark
    teams = read_table(spark, args.data, "teams")
    points = cleaning.compute_team_rates(read_table(spark, args.data, "team_stats"))
    figures = standings.get_league_team_stats(points, teams)
    season = (
        choose_season(points, args.season) if args.source == "model" else args.season
    )
    seeds = standings.compute_conference_seeds(
        playoffs.filter_by_season(figures, season)
    )

    def chances() -> DataFrame:
        if args.source == "quotes":
            return odds.get_pair_probabilities(
                read_table(spark, args.data, "matchup_odds")
            )
        profiles = _build_team_profiles(workspace, args, season)
        models = _load_or_train_models(workspace, args, ["home_win"])
        return odds.get_pair_probabilities(
            predict.score_pairings(enumerate_possible_games(seeds), profiles, models)
        )

    if args.action == "draw":
        series = playoffs.draw_brackets(workspace, figures, season)
    elif args.action == "play" and args.source == "model":
        profiles = _build_team_profiles(workspace, args, season)
        model = _load_or_train_models(workspace, args, ["home_win"])["home_win"]
        series = playoffs.play_round_by_model(
            workspace, season, args.round, profiles, model, seeds, args.edge_to
        )
    elif args.action == "play":
        series = playoffs.play_round(
            workspace, args.round, points, chances(), season, args.edge_to
        )
    else:
        series = playoffs.project_brackets(
            workspace, seeds, chances(), season, args.edge_to, args.source
        )
    label = "short_label" if args.abbreviate else "label"
    return (
        reports.with_series_labels(series, teams)
        .select(*SERIES_KEY, label)
        .orderBy(*SERIES_KEY)
    )


def _stream(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    """Keep a table current as files land in the input tables."""
    spark = workspace.spark

    def landing(name: str) -> DataFrame:
        return stream_table(spark, args.data, name, args.files_per_batch)

    if args.table == "games":
        live = LiveGames(workspace)
        await_all(*live.start(landing("api_responses"), args.every))
    elif args.table == "accuracy":
        live = LiveAccuracy(workspace)
        await_all(
            live.start(landing("game_forecasts"), landing("game_schedule"), args.every)
        )
    elif args.table == "predictions":
        today = (lambda: args.as_of) if args.as_of else _today
        live = LivePredictions(workspace, follow_form=True)
        models = _load_or_train_models(workspace, args)
        figures = partial(features.season_figures, spark, args.data)
        live.run(landing("game_schedule"), figures, models, today, every=args.every)
        if args.changes:
            return live.changes()
    else:
        live = LiveForm(workspace) if args.table == "form" else LiveStandings(workspace)
        await_all(live.start(landing("game_schedule"), args.every))
    return live.read()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchframe", description="League and match analytics on Apache Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(action: Callable, needs_data: bool = True) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_").replace("_", "-")
        options = jobs.add_parser(name, help=action.__doc__, description=action.__doc__)
        options.set_defaults(job=action)
        options.add_argument(
            "--data", required=needs_data, help="folder of the input tables"
        )
        options.add_argument(
            "--workspace", required=True, help="folder for tables, models and reports"
        )
        options.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return options

    options = job(_run)
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=_today(), metavar="DAY"
    )
    options.add_argument("--days-ahead", type=int, default=7)
    options.add_argument("--seasons", nargs="+")
    options.add_argument(
        "--no-retrain",
        dest="retrain",
        action="store_false",
        help="use the saved models",
    )
    options.add_argument("--only", choices=full_run.STAGES, help="run a single stage")

    options = job(_collect)
    options.add_argument("--seasons", nargs="+")
    options.add_argument(
        "--update",
        action="store_true",
        help="merge into the raw layer instead of replacing it",
    )

    job(_pending).add_argument("--seasons", nargs="+")

    job(_trace)

    options = job(_audit_feed)
    options.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DAY",
        help="keep the counts of earlier days",
    )
    options.add_argument(
        "--tolerance",
        type=float,
        default=TOLERANCE,
        help="of a rise in the share of lost values",
    )
    options.add_argument(
        "--min-values", type=int, default=MIN_VALUES, help="that a share is judged by"
    )

    options = job(_refresh)
    options.add_argument(
        "--now",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="in UTC; default: the clock's",
    )
    options.add_argument("--days-ahead", type=int, default=7)
    options.add_argument(
        "--lifetime",
        type=float,
        default=serve.LIFETIME.total_seconds(),
        metavar="SECONDS",
    )

    options = job(_import_csv)
    options.add_argument(
        "folder", help=f"holds {', '.join(csv_tables.LEAGUE_FILES.values())}"
    )
    options.add_argument("--league-id", type=int, default=1)

    options = job(_import_raw, needs_data=False)
    options.add_argument(
        "folder",
        help="holds the same files as for import-csv, or a subfolder of them per league",
    )
    options.add_argument(
        "--fetched-at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="in UTC; default: now",
    )
    options.add_argument(
        "--league-id", type=int, help="of the files that have no such column"
    )

    job(_export_csv, needs_data=False)

    options = job(_train, needs_data=False)
    options.add_argument("--features", nargs="+", help="use only these features")
    options.add_argument("--test-share", type=float, default=split.TEST_FRACTION)
    options.add_argument("--trees", type=int, default=forests.ForestSettings.trees)
    options.add_argument(
        "--max-depth", type=int, default=forests.ForestSettings.max_depth
    )
    options.add_argument(
        "--hindsight",
        action="store_true",
        help="also learn from each game's own box score",
    )

    options = job(_tune, needs_data=False)
    options.add_argument(
        "--kinds", nargs="+", choices=tuning.FAMILIES, default=list(tuning.FAMILIES)
    )
    options.add_argument(
        "--parallelism",
        type=int,
        default=tuning.PARALLELISM,
        help="the most fits at once",
    )
    options.add_argument(
        "--keep-share",
        type=float,
        default=1.0,
        help="of the candidates that go on after each fold",
    )
    options.add_argument("--folds", type=int, default=split.NUM_FOLDS)
    options.add_argument("--test-share", type=float, default=split.TEST_FRACTION)
    options.add_argument(
        "--full-grid",
        action="store_true",
        help="search the large grids, which takes thousands of fits",
    )

    options = job(_report)
    options.add_argument("--kind", choices=tuning.FAMILIES, default="boosting")
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=_today(), metavar="DAY"
    )
    options.add_argument("--days", type=int, default=7)

    options = job(_matchup)
    options.add_argument("home", type=int, help="id of the host")
    options.add_argument("away", type=int, help="id of the visitor")
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=_today(), metavar="DAY"
    )

    options = job(_audit)
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=_today(), metavar="DAY"
    )
    options.add_argument("--days-ahead", type=int, default=7)

    options = job(_project_season)
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=_today(), metavar="DAY"
    )
    options.add_argument(
        "--last-day",
        type=date.fromisoformat,
        required=True,
        metavar="DAY",
        help="of the season",
    )

    options = job(_playoffs)
    options.add_argument("action", choices=["draw", "play", "project"])
    options.add_argument("--season", help="default: all, or the latest with the model")
    options.add_argument(
        "--source",
        choices=["quotes", "model"],
        default="quotes",
        help="of the game probabilities",
    )
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=_today(), metavar="DAY"
    )
    options.add_argument(
        "--round", type=int, choices=ROUNDS, default=1, help="the round to play"
    )
    options.add_argument(
        "--edge-to",
        choices=["seed", "host"],
        default="seed",
        help="who gets the playoff edge",
    )
    options.add_argument("--abbreviate", action="store_true")

    options = job(_stream)
    options.add_argument(
        "table", choices=["games", "form", "standings", "accuracy", "predictions"]
    )
    options.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 hour'; default: once over all that has landed",
    )
    options.add_argument(
        "--changes",
        action="store_true",
        help="of predictions, show what the last refresh changed",
    )
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DAY",
        help="default: the day of each refresh",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.job(Workspace(build_session(), args.workspace), args)
    if result is not None and args.show:
        result.show(args.show, truncate=False)
