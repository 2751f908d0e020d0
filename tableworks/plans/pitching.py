"""Season statistics: ingest of a season range, profiling and an answer sheet.

The statistics feed has no key (a traded player has a ``- - -`` total row plus
one row per team) and carries columns that are empty (all NULL or all NaN).
All profiles here are single aggregates or one frequency table; answers stay
inside the plan instead of passing through Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.names import with_clean_names
from tableworks.functions.payloads import is_json
from tableworks.operators.profile import (approx_column_profile, column_profile, distinct_count,
                                          distribution_shape, drop_empty_columns, histogram,
                                          in_all_periods, null_counts, numeric_columns, present)
from tableworks.operators.statistics import anderson_darling, rank_correlations
from tableworks.session import load_table, read_stored, work_path
from tableworks.sinks.files import write_table
from tableworks.sources.rest import land_responses, range_requests

# The numbered questions of the exploration answer sheet, in order.
QUESTIONS = (
    (1, "Rows in the ingested table"),
    (2, "Columns in the ingested table"),
    (3, "Seasons in the table"),
    (4, "Distinct teams in the table"),
    (5, "ERA distribution notes"),
    (6, "Age distribution notes"),
    (7, "Players listed in every season"),
)
GIVEN_ANSWERS = {5: "ERA: see histogram", 6: "Age: see histogram"}


def answer_sheet(df: DataFrame, entity: str = "name", period: str = "season", team: str = "team") -> DataFrame:
    """Seven answers about a statistics table as ``number, question, answer, points``.

    All computed answers come from one wide aggregate plus one grouping by
    player, joined as one-row results; they are rendered as decimal text.
    """
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.col(period)).alias("periods"),
                 distinct_count(df, team).alias("teams"),
                 *[F.max(F.when(present(df, c), 1).otherwise(0)).alias(f"_f{i}") for i, c in enumerate(cols)])
    filled = sum((F.coalesce(F.col(f"_f{i}"), F.lit(0)) for i in range(len(cols))), F.lit(0))
    one = one.select("rows", "periods", "teams", filled.alias("filled"))
    every = (df.groupBy(F.col(entity)).agg(F.count(F.lit(1)).alias("_n"))
             .crossJoin(F.broadcast(one.select("periods")))
             .agg(F.count_if(F.col("_n") == F.col("periods")).alias("everyone")))
    computed = {1: F.col("rows"), 2: F.col("filled"), 3: F.col("periods"), 4: F.col("teams"), 7: F.col("everyone")}
    answers = [F.struct(F.lit(n).cast("bigint").alias("number"), F.lit(q).alias("question"),
                        (F.lit(GIVEN_ANSWERS[n]) if n in GIVEN_ANSWERS else computed[n].cast("string")).alias("answer"),
                        F.lit(0.0).alias("points"))
               for n, q in QUESTIONS]
    return one.crossJoin(every).select(F.inline(F.array(*answers)))


def season_quantiles(df: DataFrame, value: str = "era", period: str = "season", accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of ``value`` per period from a mergeable sketch."""
    v = F.when(present(df, value), F.col(value))
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(period).agg(F.count(v).alias("n"), q.alias("_q"))
            .filter(F.col("n") > 0)
            .select(period, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def season_range(df: DataFrame, first: int, last: int, period: str = "season") -> DataFrame:
    """Rows with ``first <= period <= last``; the filter reaches the Parquet scan."""
    return df.filter(F.col(period).between(first, last))


def clean_season_stats(df: DataFrame, first: int, last: int) -> DataFrame:
    """Season range, cleaned column names, and no column without a value."""
    return drop_empty_columns(with_clean_names(season_range(df, first, last)))


# ---------------------------------------------------------------- stored jobs

def _pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pitching_seasons")


def answer_sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_sheet(_pitching(spark, data_dir))


def null_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(_pitching(spark, data_dir))


def era_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_pitching(spark, data_dir), "era", 20)


def era_age_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution_shape(_pitching(spark, data_dir), ["era", "age"])


def column_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _pitching(spark, data_dir)
    return column_profile(df, numeric_columns(df))


def approx_column_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _pitching(spark, data_dir)
    return approx_column_profile(df, numeric_columns(df))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether earned run average and age are normally distributed."""
    return anderson_darling(_pitching(spark, data_dir), ["era", "age"])


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which statistics move together, as the rank correlation of every pair."""
    return rank_correlations(_pitching(spark, data_dir))


def approx_era_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_quantiles(_pitching(spark, data_dir), "era", "season")


def players_in_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    out = in_all_periods(_pitching(spark, data_dir), "name", "season", by="periods")
    return out.withColumnRenamed("periods", "seasons")


def ingest_season_stats(spark: SparkSession, data_dir: str, first: int = 2022, last: int = 2024,
                        table: str = "pitching_seasons") -> DataFrame:
    """Load seasons ``first..last`` (both inclusive), clean names, drop empty
    columns, replace the catalog table and return the stored rows."""
    return read_stored(spark, write_table(clean_season_stats(_pitching(spark, data_dir), first, last), table))


def load_season_range(spark: SparkSession, ask: Callable[[DataFrame], DataFrame], schema: T.StructType,
                      first: int = 2022, last: int = 2024, url: str = "https://stats.example.com/pitching",
                      table: str = "pitching_range") -> DataFrame:
    """Request seasons ``first..last`` one by one, store the raw answers, and
    store their rows as one table, replacing it.

    ``ask`` fetches the requests it is given (see ``tableworks.sources.rest.fetch``).
    Fields are matched by name; one that no answer holds is a column of NULLs.
    """
    answers = land_responses(ask(range_requests(spark, url, "season", first, last)), work_path(spark, "season_answers"))
    if not answers.filter(F.coalesce(F.col("status") != 200, F.lit(True)) | ~is_json("body", "[")).isEmpty():
        raise RuntimeError("a season's request failed; the stored table is unchanged")
    rows = answers.select(F.inline(F.from_json("body", T.ArrayType(schema))))
    return read_stored(spark, write_table(rows, table))


# ------------------------------------------- expected results in SQL (DuckDB)
# The int and double columns of the statistics table, in stored order.
NUMERIC_COLUMNS = ("season", "age", "w", "l", "era", "g", "gs", "ip", "k_per_9", "bb_per_9", "k_pct", "bb_pct",
                   "fb_pct_sc", "xfip", "war", "dollars", "pace_pi")
ALL_COLUMNS = ("name", "team", "season", "age", "w", "l", "era", "g", "gs", "ip", "k_per_9", "bb_per_9", "k_pct",
               "bb_pct", "fb_pct_sc", "age_range", "xfip", "war", "dollars", "pace_pi")
_DOUBLES = ("era", "ip", "k_per_9", "bb_per_9", "k_pct", "bb_pct", "fb_pct_sc", "xfip", "war", "dollars", "pace_pi")


def _isnan(c: str) -> str:
    # NaN test by text form: DuckDB's isnan() misses NaNs read from Parquet in filters.
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_isnan(c)})" if c in _DOUBLES else f"({c} IS NULL)"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing, "
    f"(count(*) FILTER (WHERE {_missing(c)}) = count(*) AND count(*) > 0) AS all_missing FROM pitching_seasons"
    for c in ALL_COLUMNS)

HISTOGRAM_SQL = f"""
WITH v AS (SELECT era AS v FROM pitching_seasons WHERE era IS NOT NULL AND NOT {_isnan('era')}),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(*) AS n FROM v),
bw AS (SELECT lo, hi, (hi - lo) / 20 AS w FROM b WHERE n > 0),
c AS (SELECT least(greatest(CAST(floor((v - lo) / w) AS INTEGER), 0), 19) AS bin, count(*) AS cnt
      FROM v, bw GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + g.bin * w + w AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM bw, (SELECT range AS bin FROM range(20)) g LEFT JOIN c ON c.bin = g.bin
"""

DISTRIBUTION_SHAPE_SQL = f"""
WITH x AS (SELECT 'era' AS column_name, era AS v FROM pitching_seasons WHERE era IS NOT NULL AND NOT {_isnan('era')}
           UNION ALL SELECT 'age', CAST(age AS DOUBLE) FROM pitching_seasons WHERE age IS NOT NULL),
m AS (SELECT column_name, count(*) AS n, avg(v) AS mu FROM x GROUP BY 1),
c AS (SELECT x.column_name, m.n, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4
      FROM x JOIN m USING (column_name) GROUP BY 1, 2),
s AS (SELECT column_name, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS sk,
             CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS ku FROM c)
SELECT column_name, n, sk AS skewness, ku AS excess_kurtosis, n / 6.0 * (sk * sk + ku * ku / 4) AS jarque_bera FROM s
"""

_PROFILE_CELLS = "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS c, CAST({c} AS DOUBLE) AS v FROM pitching_seasons" for c in NUMERIC_COLUMNS)

COLUMN_PROFILE_SQL = f"""
WITH x AS (
{_PROFILE_CELLS}
),
p AS (SELECT c, v FROM x WHERE v IS NOT NULL AND NOT {_isnan('v')}),
f AS (SELECT c, v, count(*) AS cnt FROM p GROUP BY c, v),
cf AS (SELECT c, v, cnt, sum(cnt) OVER (PARTITION BY c ORDER BY v) AS cum, sum(cnt) OVER (PARTITION BY c) AS n FROM f),
q AS (SELECT c, count(*) AS distinct_values,
             min(v) FILTER (WHERE cum >= 0.25 * n) AS q1, min(v) FILTER (WHERE cum >= 0.5 * n) AS median,
             min(v) FILTER (WHERE cum >= 0.75 * n) AS q3, first(v ORDER BY cnt DESC, v) AS mode FROM cf GROUP BY c),
m AS (SELECT c, count(v) FILTER (WHERE v IS NOT NULL AND NOT {_isnan('v')}) AS present, count(*) AS total,
             min(v) FILTER (WHERE NOT {_isnan('v')}) AS mn, max(v) FILTER (WHERE NOT {_isnan('v')}) AS mx,
             avg(v) FILTER (WHERE NOT {_isnan('v')}) AS mean, stddev_samp(v) FILTER (WHERE NOT {_isnan('v')}) AS sd
      FROM x GROUP BY c)
SELECT m.c AS column_name, m.present, m.total - m.present AS missing,
       CAST(coalesce(q.distinct_values, 0) AS BIGINT) AS "distinct",
       m.mn AS min, m.mx AS max, m.mean, CASE WHEN m.present >= 2 THEN m.sd END AS stddev,
       q.q1, q.median, q.q3, q.mode
FROM m LEFT JOIN q ON q.c = m.c
"""

PRESENT_IN_ALL_PERIODS_SQL = """
SELECT name, count(DISTINCT season) AS seasons FROM pitching_seasons GROUP BY name
HAVING count(DISTINCT season) = (SELECT count(DISTINCT season) FROM pitching_seasons)
"""

_FILLED = " + ".join(f"(count(*) FILTER (WHERE NOT {_missing(c)}) > 0)::INT" for c in ALL_COLUMNS)

ANSWER_SHEET_SQL = f"""
WITH one AS (
  SELECT count(*) AS n_rows, {_FILLED} AS filled, count(DISTINCT season) AS seasons,
         count(DISTINCT team) + max(CASE WHEN team IS NULL THEN 1 ELSE 0 END) AS teams
  FROM pitching_seasons),
everyone AS (
  SELECT count(*) AS n FROM (SELECT name, count(*) AS k FROM pitching_seasons GROUP BY name) t, one
  WHERE t.k = one.seasons)
SELECT * FROM (
  SELECT 1::BIGINT AS number, 'Rows in the ingested table' AS question, CAST(n_rows AS VARCHAR) AS answer, 0.0::DOUBLE AS points FROM one
  UNION ALL SELECT 2, 'Columns in the ingested table', CAST(filled AS VARCHAR), 0.0 FROM one
  UNION ALL SELECT 3, 'Seasons in the table', CAST(seasons AS VARCHAR), 0.0 FROM one
  UNION ALL SELECT 4, 'Distinct teams in the table', CAST(teams AS VARCHAR), 0.0 FROM one
  UNION ALL SELECT 5, 'ERA distribution notes', 'ERA: see histogram', 0.0
  UNION ALL SELECT 6, 'Age distribution notes', 'Age: see histogram', 0.0
  UNION ALL SELECT 7, 'Players listed in every season', CAST(n AS VARCHAR), 0.0 FROM everyone)
"""

INGEST_SEASON_STATS_SQL = """
SELECT name, team, season, age, w, l, era, g, gs, ip, k_per_9, bb_per_9, k_pct, bb_pct, fb_pct_sc, age_range, xfip, war
FROM pitching_seasons WHERE season BETWEEN 2022 AND 2024
"""
