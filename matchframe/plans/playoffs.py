"""Playoff jobs: generate brackets, project them through the final, and simulate a round of saved brackets."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.models.model import GameModel
from matchframe.operators import brackets, odds, standings
from matchframe.plans.predict import score_pairings
from matchframe.plans.stages import content_signature, run_stages, resolve_run_timestamp
from matchframe.session import run_concurrently
from matchframe.sources.snapshots import keep_snapshot
from matchframe.sources.workspace import Workspace, materialize


def filter_by_season(df: DataFrame, season: str | None) -> DataFrame:
    """Filter to one season, or return all rows if ``season`` is None."""
    return df if season is None else df.filter(F.col("season") == season)


def draw_brackets(
    workspace: Workspace, team_stats: DataFrame, season: str | None = None
) -> DataFrame:
    """Generate and save brackets from :func:`standings.get_league_team_stats`, overwriting only the input's seasons.

    League-seasons with too few teams in a conference get no bracket and are listed in ``reports/short_conferences``.
    """
    team_stats = filter_by_season(team_stats, season)
    new_brackets = materialize(
        brackets.draw(standings.compute_conference_seeds(team_stats))
    )
    table = workspace.table("playoffs/brackets")
    table.recover()
    table.rewrite(
        new_brackets, table.partitions_of(team_stats) if season is None else [season]
    )
    workspace.save(
        "reports/short_conferences",
        standings.compute_conference_balance(team_stats).filter(~F.col("has_bracket")),
    )
    return new_brackets


def project_brackets(
    workspace: Workspace,
    seeds: DataFrame,
    probabilities: DataFrame,
    season: str | None = None,
    edge_to: str = "seed",
    source: str = "quotes",
    run_ts: datetime | None = None,
) -> DataFrame:
    """Project every bracket through all four rounds, advancing the favourites, and save a snapshot.

    ``probabilities`` is the output of :func:`odds.get_pair_probabilities`, and ``source`` names its origin. Each
    round is saved before the next, which reads only that round's winners. An interrupted run resumes from the last
    saved round if its seeds and probabilities are unchanged.
    """
    table = workspace.table("playoffs/projection")
    seeds = materialize(filter_by_season(seeds, season))
    seeded_teams = seeds.select(F.col("team_id").alias("home_team_id"), "season")
    probabilities = materialize(
        filter_by_season(probabilities, season).join(
            seeded_teams, seeded_teams.columns, "left_semi"
        )
    )

    def initialize_and_project_first_round() -> None:
        new_brackets = brackets.draw(seeds)
        is_first_round = F.col("round_no") == 1
        decided_series = brackets.decide_series(
            new_brackets.filter(is_first_round), probabilities, edge_to
        )
        write = table.write if season is None else table.write_partitions
        write(
            decided_series.unionByName(
                new_brackets.filter(~is_first_round), allowMissingColumns=True
            )
        )

    def project_round(round_no: int) -> None:
        previous_round = filter_by_season(table.read(), season).filter(
            F.col("round_no") == round_no - 1
        )
        table.write_partitions(
            brackets.decide_series(
                brackets.next_pairings(previous_round, seeds), probabilities, edge_to
            )
        )

    def save_snapshot() -> DataFrame:
        return keep_snapshot(
            filter_by_season(table.read(), season),
            workspace.path(f"playoffs/from_{source}"),
            resolve_run_timestamp(run_ts),
        )

    stages = {
        "round 1": initialize_and_project_first_round,
        **{
            f"round {round_no}": partial(project_round, round_no)
            for round_no in brackets.ROUNDS[1:]
        },
        "snapshot": save_snapshot,
    }
    parameters = (season, edge_to, source, content_signature(seeds, probabilities))
    return run_stages(workspace, "playoff_projection", parameters, stages)


def play_round(
    workspace: Workspace,
    round_no: int,
    points: DataFrame,
    probabilities: DataFrame,
    season: str | None = None,
    edge_to: str = "seed",
) -> DataFrame:
    """Simulate one round of the saved brackets, completing the previous round first, and return the new results.

    Completed series are never modified. Brackets whose previous round was incomplete are listed in
    ``reports/unfinished_rounds``.
    """
    _validate_round(round_no)
    table = workspace.table("playoffs/brackets")
    table.recover()
    saved_brackets = filter_by_season(table.read(), season)
    points = filter_by_season(points, season).select("team_id", "season", "pts")
    points, probabilities = run_concurrently(
        workspace.spark, materialize, [points, filter_by_season(probabilities, season)]
    )

    _report_unfinished(workspace, saved_brackets, round_no - 1)
    decided_series = saved_brackets.limit(0)
    for current_round in range(max(1, round_no - 1), round_no + 1):
        # A newly decided series appears twice in the union, but its stored row is undecided and advances no team.
        results = brackets.play_round(
            saved_brackets.unionByName(decided_series),
            current_round,
            points,
            probabilities,
            edge_to,
        )
        decided_series = decided_series.unionByName(materialize(results))
    table.upsert(brackets.SERIES_KEY, decided_series)
    return decided_series


def play_round_by_model(
    workspace: Workspace,
    season: str,
    round_no: int,
    profiles: DataFrame,
    model: GameModel,
    seeds: DataFrame | None = None,
    edge_to: str = "seed",
) -> DataFrame:
    """Simulate one round of a season's saved brackets with a win model, and return the new results with their odds.

    If a bracket's previous round is incomplete, all earlier rounds are simulated first and the bracket is listed in
    ``reports/unfinished_rounds``. Each round is saved before the next, and completed series are never modified.
    ``profiles`` is the season's materialized :func:`features.build_team_profiles` output. If ``seeds`` is given,
    a bracket is generated for each league without a saved one.
    """
    _validate_round(round_no)
    table = workspace.table("playoffs/brackets")
    join_keys = standings.LEAGUE_SEASON_KEY
    table.recover()
    if seeds is not None:
        seeds_without_bracket = filter_by_season(seeds, season).join(
            table.read_or_empty(), join_keys, "left_anti"
        )
        table.upsert(
            brackets.SERIES_KEY, materialize(brackets.draw(seeds_without_bracket))
        )
    unfinished_rounds = _report_unfinished(
        workspace, filter_by_season(table.read(), season), round_no - 1
    )
    points = profiles.select("team_id", F.lit(season).alias("season"), "pts")
    both_venues_expr = "stack(2, home_team_id, away_team_id, away_team_id, home_team_id) AS (home_team_id, away_team_id)"

    results = []
    for current_round in range(
        round_no if unfinished_rounds.isEmpty() else 1, round_no + 1
    ):
        saved_brackets = filter_by_season(table.read(), season)
        pending_brackets = (
            saved_brackets
            if current_round == round_no
            else saved_brackets.join(unfinished_rounds, join_keys, "left_semi")
        )
        series = materialize(
            brackets.get_ready_series(pending_brackets, current_round, points)
        )
        predictions = score_pairings(
            series.selectExpr("season", both_venues_expr), profiles, {"home_win": model}
        )
        results.append(
            materialize(
                brackets.decide_series(
                    series, odds.get_pair_probabilities(predictions), edge_to
                )
            )
        )
        table.upsert(brackets.SERIES_KEY, results[-1])
    return reduce(DataFrame.unionByName, results)


def _validate_round(round_no: int) -> None:
    if round_no not in brackets.ROUNDS:
        raise ValueError(f"a bracket has the rounds 1 to 4, not {round_no}")


def _report_unfinished(
    workspace: Workspace, saved_brackets: DataFrame, round_no: int
) -> DataFrame:
    status = brackets.get_round_status(
        saved_brackets.filter(F.col("round_no") == round_no)
    )
    return workspace.save(
        "reports/unfinished_rounds",
        status.filter(~F.col("round_complete")).drop("playable"),
    )
