"""Single building blocks run over the stored tables, one small job each.

These are the steps the larger jobs are made of (projections, filters,
casts, joins, aggregates, sorts, unions, sinks), each applied to the table it
serves in practice so that it can be run, timed and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.names import with_clean_names
from tableworks.functions.scalars import indicator, month_start, pass_fail_score, row_total, text_to_int
from tableworks.operators.profile import distinct_count, drop_empty_columns, table_shape
from tableworks.operators.reshape import enrich, head, qcol, stack, to_long, update_where
from tableworks.plans.gradebook import score_facts
from tableworks.plans.prices import accepted_price_fetches
from tableworks.session import load_table, read_stored, work_path
from tableworks.sinks.files import has_line_breaks, write_csv, write_table
from tableworks.sources.files import read_csv

NUMERIC_ITEMS = ("quiz1", "quiz2", "test1", "assignment1", "quiz3", "quiz4", "test2", "assignment2", "quiz5",
                 "quiz6", "test3", "assignment3", "final_exam", "extra_credit")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def _int_items(grades: DataFrame) -> list[str]:
    return [f.name for f in grades.schema.fields if f.name != "student_id" and isinstance(f.dataType, T.IntegerType)]


def _mark_items(grades: DataFrame) -> list[str]:
    return [f.name for f in grades.schema.fields if isinstance(f.dataType, T.StringType)]


# -------------------------------------------------------------- scans and sinks

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide gradebook read from Parquet with its stored types."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/grades.parquet")


def table_sink_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the roster as a catalog table (replacing any earlier version) and
    read it back by name.  Each call writes its own table, so an earlier
    result never reads files a later call replaced."""
    import uuid

    name = write_table(_t(spark, data_dir, "roster"), f"roster_{uuid.uuid4().hex[:12]}")
    return read_stored(spark, name)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game table as a CSV folder without a header (failing if the
    folder exists) and read it back as text columns."""
    games = _t(spark, data_dir, "games")
    path = write_csv(games, work_path(spark, "games_csv"), header=False, mode="errorifexists", null_value="\\N")
    return read_csv(spark, path, schema=games.schema, header=False, null_value="\\N")


def csv_single_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster as one CSV file with a header (upstream stays parallel;
    only the final write is one task) and read it back, by many tasks unless a
    value has a line break."""
    roster = _t(spark, data_dir, "roster")
    path = write_csv(roster, work_path(spark, "roster_csv"), header=True, mode="overwrite",
                     null_value="\\N", single_file=True)
    return read_csv(spark, path, schema=roster.schema, null_value="\\N", multi_line=has_line_breaks(roster))


def json_envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every accepted price envelope, with the envelope's
    declared total; record fields as delivered (text)."""
    fetches = accepted_price_fetches(_t(spark, data_dir, "api_requests"), _t(spark, data_dir, "api_responses"))
    return fetches.select("response_id", "request_id", "page", "declared_total",
                          F.inline("env.response.data")).select(
        "response_id", "request_id", "page", "declared_total", "period", "stateid", "stateDescription",
        "sectorid", "sectorName", "price", F.col("`price-units`").alias("price_units"))


# ------------------------------------------------------ projections and filters

def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "roster").select("student_id", "major", "full_name")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "games").drop("day_num", "num_ot")


def filter_equals(spark: SparkSession, data_dir: str, major: str = "Data Science") -> DataFrame:
    """Roster rows whose major equals the value exactly (case-sensitive, NULL never matches)."""
    return _t(spark, data_dir, "roster").filter(F.col("major") == F.lit(major))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season lines that have a team."""
    return _t(spark, data_dir, "pitching_seasons").filter(F.col("team").isNotNull())


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster with a missing major recorded as ``Undeclared``; other rows unchanged."""
    roster = _t(spark, data_dir, "roster")
    return update_where(roster, F.col("major").isNull(), {"major": "Undeclared"})


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_names(_t(spark, data_dir, "pitching_seasons"))


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_empty_columns(_t(spark, data_dir, "pitching_seasons"))


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gradebook's integer item columns as ``(student_id, item, points)``, NULL cells kept."""
    grades = _t(spark, data_dir, "grades")
    return to_long(grades, ["student_id"], _int_items(grades), "item", "points")


# ------------------------------------------------------------------- scalars

def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game columns read as integers; text that is not an integer becomes NULL."""
    g = _t(spark, data_dir, "games")
    return g.select(*[text_to_int(c).alias(c) if c not in ("w_loc",) else F.col(c) for c in g.columns])


def cast_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delivered price month and the first day of that month."""
    recs = json_envelope_records(spark, data_dir)
    return recs.select(F.col("period").alias("period_text")).distinct() \
        .withColumn("period", month_start("period_text"))


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gradebook row, the sum of the tests and the final (NULL if any is NULL)."""
    return _t(spark, data_dir, "grades").select(
        "student_id", row_total(["test1", "test2", "test3", "final_exam"], "bigint").alias("test_total"))


def indicator_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: 1 when their row count equals the number of seasons, else 0."""
    p = _t(spark, data_dir, "pitching_seasons")
    seasons = p.agg(F.count_distinct("season").alias("_all"))
    per = p.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return per.crossJoin(F.broadcast(seasons)).select(
        "name", indicator(F.col("rows") == F.col("_all")).alias("in_every_season"))


def pass_fail_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pass/fail mark with the item's points and the score it earns."""
    grades, items = _t(spark, data_dir, "grades"), _t(spark, data_dir, "grade_items")
    marks = to_long(grades, ["student_id"], _mark_items(grades), "item", "mark")
    joined = marks.join(items.select("item", "total_points"), "item", "left")
    return joined.select("student_id", "item", "mark", "total_points",
                         pass_fail_score("mark", "total_points").alias("score"))


# --------------------------------------------------------------------- joins

def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradebook rows with the student's major and home state (unknown students drop out)."""
    roster = _t(spark, data_dir, "roster").select("student_id", "major", "home_state")
    return _t(spark, data_dir, "grades").join(roster, "student_id", "inner")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradebook facts with item details; items without details (extra credit) are kept."""
    facts = score_facts(_t(spark, data_dir, "grades"), _t(spark, data_dir, "grade_items"))
    return facts.join(_t(spark, data_dir, "grade_items"), "item", "left")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradebook facts joined to the roster and item dimensions; orphan facts drop out."""
    items = _t(spark, data_dir, "grade_items")
    facts = score_facts(_t(spark, data_dir, "grades"), items)
    return enrich(facts, [(_t(spark, data_dir, "roster").select("student_id", "major", "home_state"), "student_id"),
                          (items, "item")])


# ---------------------------------------------------------------- aggregates

def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shape(_t(spark, data_dir, "pitching_seasons"))


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total wins over all season lines (NULL on an empty table)."""
    return _t(spark, data_dir, "pitching_seasons").agg(F.sum("w").cast("bigint").alias("total_wins"))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season lines per player name."""
    return _t(spark, data_dir, "pitching_seasons").groupBy("name").count()


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names, teams and seasons, NULL counting as a value."""
    p = _t(spark, data_dir, "pitching_seasons")
    return p.agg(distinct_count(p, "name").alias("names"), distinct_count(p, "team").alias("teams"),
                 distinct_count(p, "season").alias("seasons"))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season lines by wins above replacement, highest first (NULLs last), ties by name, season, team."""
    return _t(spark, data_dir, "pitching_seasons").orderBy(
        F.col("war").desc_nulls_last(), "name", "season", F.col("team").asc_nulls_last())


def head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten best season lines by wins above replacement (a top-k, not a full sort)."""
    p = _t(spark, data_dir, "pitching_seasons").filter(F.col("war").isNotNull() & ~F.isnan("war"))
    return head(p, n, [F.col("war").desc(), "name", "season", F.col("team").asc_nulls_last()])


# --------------------------------------------------------------------- unions

def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric facts and pass/fail facts stacked by position; duplicates kept."""
    grades, items = _t(spark, data_dir, "grades"), _t(spark, data_dir, "grade_items")
    numeric = to_long(grades, ["student_id"], _int_items(grades), "item", "score")
    marks = pass_fail_scores(spark, data_dir).select("student_id", "item", F.col("score").cast("int"))
    return numeric.union(marks)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster batches of different shape appended by column name: students with
    a score and students without one; the missing column is NULL."""
    roster = _t(spark, data_dir, "roster")
    scored = roster.filter(F.col("act_score").isNotNull())
    unscored = roster.filter(F.col("act_score").isNull()).drop("act_score")
    return stack([scored, unscored]).select(*roster.columns)


# ------------------------------------------- expected results in SQL (DuckDB)
_INT_TEXT = ("CASE WHEN regexp_matches(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+$') "
             "THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END")
_GAME_COLUMNS = ("season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score", "w_loc", "num_ot")
_ROSTER = "SELECT * FROM roster"

PARQUET_SCAN_SQL = "SELECT * FROM grades"
TABLE_SINK_AND_SCAN_SQL = _ROSTER
CSV_SINK_SQL = "SELECT * FROM games"
CSV_SINGLE_FILE_SINK_SQL = _ROSTER
SELECT_COLUMNS_SQL = "SELECT student_id, major, full_name FROM roster"
DROP_COLUMNS_SQL = "SELECT season, w_team_id, w_score, l_team_id, l_score, w_loc FROM games"
FILTER_EQUALS_SQL = "SELECT * FROM roster WHERE major = 'Data Science'"
FILTER_NOT_NULL_SQL = "SELECT * FROM pitching_seasons WHERE team IS NOT NULL"
CONDITIONAL_UPDATE_SQL = ("SELECT student_id, full_name, coalesce(major, 'Undeclared') AS major, home_state, act_score "
                          "FROM roster")
CLEAN_COLUMN_NAMES_SQL = "SELECT * FROM pitching_seasons"
DROP_ALL_NULL_COLUMNS_SQL = "SELECT * EXCLUDE (dollars, pace_pi) FROM pitching_seasons"
UNPIVOT_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT student_id, '{c}' AS item, {c} AS points FROM grades" for c in NUMERIC_ITEMS)
CAST_NUMERIC_SQL = "SELECT " + ", ".join(
    c if c == "w_loc" else f"{_INT_TEXT.format(c=c)} AS {c}" for c in _GAME_COLUMNS) + " FROM games"
ROW_TOTALS_SQL = ("SELECT student_id, CAST(test1 AS BIGINT) + test2 + test3 + final_exam AS test_total "
                  "FROM grades")
INDICATOR_FLAG_SQL = """
SELECT name, CASE WHEN count(*) = (SELECT count(DISTINCT season) FROM pitching_seasons) THEN 1 ELSE 0 END
       AS in_every_season
FROM pitching_seasons GROUP BY name
"""
PASS_FAIL_SCORES_SQL = """
SELECT u.student_id, u.item, u.mark, i.total_points,
       CASE WHEN u.mark = 'P' THEN i.total_points ELSE 0 END AS score
FROM (SELECT student_id, 'special_event1' AS item, special_event1 AS mark FROM grades
      UNION ALL SELECT student_id, 'special_event2', special_event2 FROM grades) u
LEFT JOIN grade_items i ON i.item = u.item
"""
INNER_JOIN_SQL = "SELECT g.*, r.major, r.home_state FROM grades g JOIN roster r ON r.student_id = g.student_id"
GLOBAL_SUM_SQL = "SELECT CAST(sum(w) AS BIGINT) AS total_wins FROM pitching_seasons"
GROUP_COUNT_SQL = "SELECT name, count(*) AS count FROM pitching_seasons GROUP BY name"
DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names,
       count(DISTINCT team) + max(CASE WHEN team IS NULL THEN 1 ELSE 0 END) AS teams,
       count(DISTINCT season) + max(CASE WHEN season IS NULL THEN 1 ELSE 0 END) AS seasons
FROM pitching_seasons
"""
UNION_BY_NAME_SQL = _ROSTER
