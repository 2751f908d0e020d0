"""Game results as delivered in text: typing, totals, season sums and win counts.

Every column of the game table arrives as text.  Scores are read as integers
after trimming; anything that is not integer text (empty, ``NA``) becomes NULL
instead of failing the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.scalars import text_concat, text_to_int
from tableworks.operators.dependencies import keys_and_dependencies
from tableworks.operators.profile import duplicate_count
from tableworks.session import load_table, ship_by_value, work_path
from tableworks.sinks.files import write_csv
from tableworks.sources.files import read_csv

ship_by_value(__name__)

TYPED_GAME_SCHEMA = ("season int, w_team_id string, l_team_id string, w_score_int int, "
                     "l_score_int int, total_points int")


def score_text(games: DataFrame) -> DataFrame:
    """Each game's two score texts joined as text addition does (no casting)."""
    return games.select("season", "w_team_id", "l_team_id", text_concat("w_score", "l_score").alias("score_text"))


def typed_games(games: DataFrame) -> DataFrame:
    """Typed scores and each game's total points; NULL when a score is not integer text."""
    w, l = text_to_int("w_score"), text_to_int("l_score")
    return games.select(text_to_int("season").alias("season"), "w_team_id", "l_team_id",
                        w.alias("w_score_int"), l.alias("l_score_int"), (w + l).alias("total_points"))


def season_points(games: DataFrame) -> DataFrame:
    """Sum of the winners' points per season, missing scores ignored."""
    return (games.groupBy(text_to_int("season").alias("season"))
            .agg(F.sum(text_to_int("w_score")).cast("bigint").alias("w_points")))


def wins_by_season(games: DataFrame) -> DataFrame:
    """Wins per (season, winning team).

    The grouping combines map-side before the shuffle, so a team holding a
    tenth (or a third) of all rows sends one partial count per task, not its
    rows; AQE splits any still-oversized reducer partition.
    """
    return (games.groupBy(text_to_int("season").alias("season"), F.col("w_team_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("wins")))


def team_ratings(games: DataFrame) -> DataFrame:
    """Rate each season's teams from who beat whom, so that wins over strong opponents count more.

    The ratings of a season solve ``(2 + games) * rating = 1 + (wins - losses) / 2 +
    the sum of the opponents' ratings``, with one equation per team.  Games are
    first added up per pair of teams, so a season's size is set by its teams.
    """
    played = games.filter(F.col("w_team_id") != F.col("l_team_id")).select(
        text_to_int("season").alias("season"), "w_team_id", "l_team_id")
    sides = played.select("season", F.inline(F.array(
        F.struct(F.col("w_team_id").alias("team_id"), F.col("l_team_id").alias("opponent"), F.lit(1).alias("won")),
        F.struct(F.col("l_team_id").alias("team_id"), F.col("w_team_id").alias("opponent"), F.lit(0).alias("won")))))
    pairs = sides.groupBy("season", "team_id", "opponent").agg(F.count("*").alias("games"), F.sum("won").alias("wins"))

    def solve(season: pd.DataFrame) -> pd.DataFrame:
        teams = season.groupby("team_id", as_index=False).agg(
            season=("season", "first"), games=("games", "sum"), wins=("wins", "sum")).sort_values("team_id")
        place = {team: number for number, team in enumerate(teams.team_id)}
        equations = np.diag(2.0 + teams.games.to_numpy())
        equations[season.team_id.map(place), season.opponent.map(place)] -= season.games
        teams["rating"] = np.linalg.solve(equations, 1 + teams.wins.to_numpy() - teams.games.to_numpy() / 2)
        return teams[["season", "team_id", "games", "wins", "rating"]]

    return pairs.groupBy("season").applyInPandas(
        solve, "season int, team_id string, games bigint, wins bigint, rating double")


# ---------------------------------------------------------------- stored jobs

def season_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_ratings(load_table(spark, data_dir, "games"))


def game_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns identify a game, and which follow from others."""
    return keys_and_dependencies(load_table(spark, data_dir, "games"))


def string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_text(load_table(spark, data_dir, "games"))


def team_wins_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return wins_by_season(load_table(spark, data_dir, "games"))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_count(load_table(spark, data_dir, "games"))


def season_points_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_points(load_table(spark, data_dir, "games"))


def game_total_points(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Type the games, store them as a CSV folder with a header, and return the
    stored rows read back with their declared types."""
    out_path = out_path or work_path(spark, "game_total_points")
    write_csv(typed_games(load_table(spark, data_dir, "games")), out_path, header=True, null_value="\\N")
    return read_csv(spark, out_path, schema=TYPED_GAME_SCHEMA, null_value="\\N")


# ------------------------------------------- expected results in SQL (DuckDB)
_INT_TEXT = "CASE WHEN regexp_matches(trim({c}, ' \t\n\r'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}, ' \t\n\r') AS INTEGER) END"

STRING_CONCAT_SQL = "SELECT season, w_team_id, l_team_id, w_score || l_score AS score_text FROM games"

TEAM_WINS_BY_SEASON_SQL = ("SELECT CAST(season AS INTEGER) AS season, w_team_id, count(*) AS wins "
                           "FROM games GROUP BY ALL")

DUPLICATE_ROW_COUNT_SQL = ("SELECT CAST((SELECT count(*) FROM games) - (SELECT count(*) FROM "
                           "(SELECT DISTINCT * FROM games)) AS BIGINT) AS duplicate_rows")

SEASON_POINTS_SQL = (f"SELECT CAST(season AS INTEGER) AS season, CAST(sum({_INT_TEXT.format(c='w_score')}) AS BIGINT) "
                     "AS w_points FROM games GROUP BY 1")

GAME_TOTAL_POINTS_SQL = f"""
SELECT CAST(season AS INTEGER) AS season, w_team_id, l_team_id,
       {_INT_TEXT.format(c='w_score')} AS w_score_int, {_INT_TEXT.format(c='l_score')} AS l_score_int,
       CAST({_INT_TEXT.format(c='w_score')} + {_INT_TEXT.format(c='l_score')} AS INTEGER) AS total_points
FROM games
"""
