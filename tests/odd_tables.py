"""Generate a full set of small, synthetic input tables covering the edge cases their schemas allow.

The data is skewed, with a third of the rows sharing one team, one game and one league. Every nullable column
has nulls, duplicate keys have conflicting values, and strings are empty, padded or full of delimiters.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from matchframe.columns import (
    BOXSCORE_MEASURES,
    GOALIE_MEASURES,
    SKATER_MEASURES,
    TEAM_MEASURES,
    home_away_types,
)
from matchframe.operators.brackets import FEEDER_SERIES
from matchframe.sources.payloads import API_FIELD_NAMES
from tests.builders import make_arrow_table, timestamp_at_hour, make_response

EDGE_CASE_SEASONS = (
    ["20242025"] * 4 + ["20232024"] * 2 + ["unknown", "", "007", "a/b=c %"]
)
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'Fjord "Kings", Jr.',
    "Łódź\nLynx",
    "{0} %s \\",
]
TEAM_IDS = range(1, 61)


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def team(self, nullable: bool = True) -> int | None:
        return self.pick([1] * 30 + [*TEAM_IDS, 99] + [None] * 2 * nullable)

    def game_id(self) -> int:
        return 2**40 + self.pick(
            [0, self.random.randrange(400), self.random.randrange(400)]
        )

    def day(self) -> date:
        return date(2025, 3, 1) + timedelta(
            days=self.pick(
                [-3, self.random.randint(-190, 9), self.random.randint(-9, 9)]
            )
        )

    def measures(self, column_types: dict[str, str]) -> dict:
        edge_values = {
            "bigint": [None, 0, -1],
            "double": [None, 0.0, math.nan, math.inf, -math.inf, 47.25],
        }
        return {
            name: self.pick([*edge_values[dtype], *range(1, 9)])
            for name, dtype in column_types.items()
        }

    def probability(self) -> float | None:
        return self.pick(
            [
                None,
                math.nan,
                -1.0,
                1.5,
                0.0,
                0.5,
                0.5,
                1.0,
                *[self.random.randrange(100) / 100 for _ in range(12)],
            ]
        )

    def fetches(
        self, count: int, make_row, timestamp_col: str = "fetched_at"
    ) -> list[dict]:
        """Generate rows with distinct timestamps from mid-December to March, plus some exact duplicates."""
        rows = [
            {**make_row(), timestamp_col: timestamp_at_hour(half_hours / 2)}
            for half_hours in self.random.sample(range(-700, 2900), count)
        ]
        return rows + rows[::15]

    def game(self) -> dict:
        scores = [
            None,
            "",
            "x",
            "NaN",
            "inf",
            "3 OT",
            " 3 ",
            "3.7",
            "-1",
            "1e1",
            "1e9",
            *"00112233445",
        ]
        return {
            "game_id": self.game_id(),
            "league_id": self.pick([1, 2, 3]),
            "game_date": self.pick([None, *[self.day()] * 20]),
            "home_team_id": self.team(),
            "away_team_id": self.team(),
            "home_score": self.pick(scores),
            "away_score": self.pick(scores),
            "status": self.pick(
                ["Final"] * 14 + ["Preview"] * 3 + ["Live", "final", "Final ", None]
            ),
            "venue": self.pick(EDGE_CASE_NAMES),
            "season": self.pick(EDGE_CASE_SEASONS),
        }

    def player(self) -> dict:
        return {
            "player_id": self.random.randrange(6),
            "player_name": self.pick(EDGE_CASE_NAMES),
            "team_id": self.team(nullable=False),
            "position_type": self.pick(
                ["Forward", "Goalie", "Goalie", "goalie", "", None]
            ),
            "season": self.pick(EDGE_CASE_SEASONS),
            **self.measures({"games": "bigint", **SKATER_MEASURES, **GOALIE_MEASURES}),
        }

    def forecasts(self) -> list[dict]:
        keys = {
            (
                self.game_id(),
                self.pick(["forest", "", "a/b"]),
                self.pick([0, 0.0001, 170]),
            )
            for _ in range(900)
        }
        rows = [
            {
                "game_id": game_id,
                "model_name": model_name,
                "run_ts": timestamp_at_hour(run_hour),
                "league_id": self.pick([1, 2, self.random.randrange(40)]),
                "game_date": self.day(),
                "home_team_id": self.team(),
                "away_team_id": self.team(),
                "win_probability": self.probability(),
                "predicted_home_score": self.pick(
                    [None, math.nan, math.inf, 2.85, 2.75, 3.0, 0.04]
                ),
                "predicted_away_score": self.pick([None, 1.25, 2.0, 3.349]),
            }
            for game_id, model_name, run_hour in sorted(keys)
        ]
        return rows + rows[::15]

    def stat(self, column_types: dict[str, str]) -> dict:
        values = [None, "n/a", "7", " 2.5 ", 1.0, 0, 3, 12.75, True, {}, [1]]
        return {
            API_FIELD_NAMES.get(name, name): self.pick(values)
            for name in column_types
            if self.random.random() < 0.8
        }

    def some(self, make_item) -> list:
        return [make_item() for _ in range(self.pick([0, 1, 2, 3, 3]))]

    def payload(self, endpoint: str) -> object:
        def fuzz_id(value: int | None) -> object:
            return self.pick([value] * 9 + [str(value), 1.0, None])

        def make_game_team() -> dict:
            return {
                "team": {"id": fuzz_id(self.team())},
                **self.stat({"score": "bigint"}),
            }

        def make_scheduled_game() -> dict:
            status = {
                "abstractGameState": self.pick(["Final", "Final", "Preview", None])
            }
            venue = self.pick([None, {}, [], {"name": self.pick(EDGE_CASE_NAMES)}])
            return {
                "gamePk": fuzz_id(self.game_id() + 300),
                "teams": {"home": make_game_team(), "away": make_game_team()},
                "status": status,
                "venue": venue,
            }

        def make_team_entry() -> dict:
            year = self.pick([1917, "1967", "n/a", 1999.0, 1999.5, None])
            return {
                "id": fuzz_id(self.team()),
                "name": self.pick(EDGE_CASE_NAMES),
                "conference": {},
                "firstYearOfPlay": year,
            }

        def make_roster_entry() -> dict:
            position = self.pick(
                [{"type": "Goalie", "code": "G"}, {"type": "Forward"}, None]
            )
            return {
                "person": {
                    "id": fuzz_id(self.random.randrange(6)),
                    "fullName": self.pick(EDGE_CASE_NAMES),
                },
                "position": position,
            }

        def make_player_split() -> dict:
            stats = self.stat({"games": "bigint", **SKATER_MEASURES, **GOALIE_MEASURES})
            return {
                "season": self.pick(EDGE_CASE_SEASONS[:6]),
                "stat": self.pick([stats, stats, stats, {}, None, {"x": 1}]),
            }

        payloads = {
            "teams": {"teams": self.some(make_team_entry)},
            "schedule": {
                "dates": self.some(
                    lambda: {
                        "date": self.pick(
                            [*[str(self.day())] * 5, "TBD", "2025-02-30", "2025-3-1"]
                        ),
                        "games": self.some(make_scheduled_game),
                    }
                )
            },
            "boxscore": {
                "teams": {
                    "home": {
                        "teamStats": {"teamSkaterStats": self.stat(BOXSCORE_MEASURES)}
                    },
                    "away": {},
                }
            },
            "team_stats": {
                "teams": [
                    {
                        "teamStats": [
                            {
                                "splits": self.some(
                                    lambda: {"stat": self.stat(TEAM_MEASURES)}
                                )
                            }
                        ]
                    }
                ]
            },
            "roster": {"roster": self.some(make_roster_entry)},
            "player_stats": {"stats": [{"splits": self.some(make_player_split)}]},
        }
        malformed_payloads = [
            None,
            "",
            " \n",
            "[]",
            "7",
            "<html>",
            '{"teams": [',
            '{"a": 1} x',
            {"message": "no"},
        ]
        return (
            payloads[endpoint]
            if self.random.random() < 0.85
            else self.pick(malformed_payloads)
        )

    def responses(self) -> list[dict]:
        endpoints = [
            "teams",
            "schedule",
            "schedule",
            "boxscore",
            "team_stats",
            "roster",
            "player_stats",
        ] * 50
        return [
            make_response(
                response_id,
                endpoint,
                self.payload(endpoint),
                fetched_at=timestamp_at_hour(self.random.randrange(40) * 40),
                league_id=self.pick([1, 2, 7]),
                season=self.pick([*EDGE_CASE_SEASONS, "20252026", None]),
                team_id=self.team() if endpoint in ("team_stats", "roster") else None,
                game_id=(
                    self.pick([None, *[self.game_id() + 300] * 9])
                    if endpoint == "boxscore"
                    else None
                ),
                player_id=(
                    self.pick([None, *range(6)]) if endpoint == "player_stats" else None
                ),
            )
            for response_id, endpoint in enumerate(endpoints)
        ]

    def csv_text(self) -> str:
        column_values = {
            "game_id": ["20210000010001", "402.0", "402", "402", "4.5", "g-1", ""],
            "date": [*["2020-02-29"] * 5, "2021-02-29", "2020-2-9"],
            "home_team_id": ["1", '"2"', "3.0"],
            "away_team_id": ["4"],
            "home_score": ["3", "3.7", "x", ""],
            "venue": ['"Rink, ""Old"""', " Pond ", '""', ""],
            "crowd": ["100"],
        }
        header = self.random.sample(sorted(column_values), self.pick([6, 7, 7, 7]))
        lines = [
            ",".join(self.pick(column_values[name]) for name in header)
            + self.pick(["", "", "", "", ","])
            for _ in range(12)
        ]
        return self.pick(["\n", "\r\n"]).join(
            [",".join(header), *lines, "", "1,2", lines[0], ""]
        )

    def brackets(self) -> list[dict]:
        slots = [
            *[
                (1, f"{conference}{seed}")
                for conference in "EW"
                for seed in range(1, 5)
            ],
            *FEEDER_SERIES,
            (5, "X"),
        ]
        return [
            {
                "league_id": league_id,
                "season": season,
                "round_no": round_no,
                "series_id": series_id,
                "home_team_id": self.team(),
                "away_team_id": self.team(),
                "home_wins": self.random.randrange(5),
                "away_wins": self.random.randrange(5),
                "winner_id": self.team(),
                "completed": self.random.random() < 0.5,
            }
            for league_id in (1, 2)
            for season in sorted(set(EDGE_CASE_SEASONS))
            for round_no, series_id in slots
            if self.random.random() < 0.93
        ]

    def tables(self) -> dict[str, list]:
        conferences = [
            *["Eastern", "WEST ", "southwest", "East-West"] * 4,
            "North",
            "",
            None,
        ]

        def make_team_stats() -> dict:
            return {
                "team_id": self.team(nullable=False),
                "season": self.pick(EDGE_CASE_SEASONS),
                **self.measures(TEAM_MEASURES),
            }

        def make_matchup_odds() -> dict:
            teams = {
                "home_team_id": self.team(nullable=False),
                "away_team_id": self.team(nullable=False),
            }
            return {
                **teams,
                "season": self.pick(EDGE_CASE_SEASONS),
                "win_probability": self.probability(),
            }

        return {
            "teams": [
                (
                    team_id,
                    self.pick([1] * 8 + [2, 2, None]),
                    *self.random.choices(EDGE_CASE_NAMES, k=2),
                    self.pick(conferences),
                    self.pick(EDGE_CASE_NAMES),
                    self.pick([None, 1917]),
                )
                for team_id in TEAM_IDS[:-3]
            ],
            "game_schedule": self.fetches(1000, self.game),
            "game_stats": self.fetches(
                800,
                lambda: {
                    "game_id": self.game_id(),
                    **self.measures(home_away_types(BOXSCORE_MEASURES)),
                },
            ),
            "team_stats": self.fetches(900, make_team_stats),
            "player_stats": self.fetches(600, self.player),
            "api_responses": self.responses(),
            "schedule_files": [
                (file_id, 1, "a.csv", text)
                for file_id, text in enumerate(
                    [None, "", "date", *[self.csv_text() for _ in range(8)]]
                )
            ],
            "game_forecasts": self.forecasts(),
            "matchup_odds": self.fetches(1500, make_matchup_odds),
            "playoff_brackets": self.brackets(),
            "feature_lists": [
                (
                    1,
                    "win",
                    timestamp_at_hour(1),
                    [
                        "home_pts",
                        "Home_Pts",
                        None,
                        "away_ot_losses",
                        "home_pts",
                        "home_score",
                        "a`b'c",
                    ],
                ),
                (2, "win", timestamp_at_hour(0), ["away_pts"]),
                (3, "score", timestamp_at_hour(0), ["x"]),
                (
                    4,
                    "score",
                    timestamp_at_hour(0),
                    ["home_pts", "away_shots_allowed", "home_wins", "home_hits"],
                ),
                (5, "empty", timestamp_at_hour(0), []),
            ],
        }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    for name, rows in _EdgeCaseTableGenerator(seed).tables().items():
        # Omit Parquet statistics so readers cannot infer from a column's min/max that it contains no NaN.
        pq.write_table(
            make_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)
