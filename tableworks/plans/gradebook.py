"""Gradebook star schema and its reports.

The wide export (one row per graded student, one column per item) becomes a
long fact table ``(student_id, item, score)``; reports join the facts to the
roster and item dimensions and aggregate.  Every step is a built-in Spark
operator: one ``Expand`` for the unpivot, a native expression for pass/fail
scoring, and aggregates that combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.scalars import pass_fail_score, row_total
from tableworks.operators.reshape import qcol, to_long, unmatched
from tableworks.session import load_table, read_stored
from tableworks.sinks.files import write_table

TEST_COLUMNS = ["test1", "test2", "test3", "final_exam"]


def score_facts(grades: DataFrame, items: DataFrame, id_col: str = "student_id") -> DataFrame:
    """Wide gradebook to ``(student_id, item, score)``, one row per cell.

    Integer columns keep their points (NULL kept).  String columns hold
    pass/fail marks and score the item's ``total_points`` for exactly ``"P"``
    and 0 otherwise.  Both kinds go through one unpivot of ``(points, mark)``
    pairs, then one join to the item dimension, so the wide table is read once.
    """
    value_cols = [f for f in grades.schema.fields if f.name != id_col]
    marks = {f.name for f in value_cols if isinstance(f.dataType, T.StringType)}
    cells = grades.select(
        qcol(id_col),
        *[F.struct((F.lit(None).cast("int") if f.name in marks else qcol(f.name).cast("int")).alias("points"),
                   (qcol(f.name) if f.name in marks else F.lit(None).cast("string")).alias("mark"))
          .alias(f.name) for f in value_cols])
    long = to_long(cells, [id_col], [f.name for f in value_cols], "item", "cell")
    points = items.select("item", F.col("total_points").alias("_points"))
    joined = long.join(points, "item", "left")
    score = F.when(F.col("item").isin(sorted(marks)), pass_fail_score(F.col("cell.mark"), F.col("_points"))) \
        .otherwise(F.col("cell.points"))
    return joined.select(qcol(id_col), "item", score.cast("int").alias("score"))


def _per_student(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Sum earned and available points per student over facts of known items."""
    known = facts.join(items.select("item", "total_points"), "item", "inner")
    return known.groupBy("student_id").agg(
        F.sum("score").cast("bigint").alias("student_total_points"),
        F.sum("total_points").cast("bigint").alias("total_points_available"))


def student_totals(facts: DataFrame, students: DataFrame, items: DataFrame, ordered: bool = True) -> DataFrame:
    """Points earned and available per rostered student, highest earners first.

    Facts are summed per student before meeting the roster, so the roster join
    shuffles one row per student instead of one per fact.  The roster key is
    unique, which makes this equal to joining first and grouping after.
    """
    per = _per_student(facts, items)
    out = per.join(students.select("student_id", "major", "home_state"), "student_id", "inner") \
        .select("student_id", "major", "home_state", "student_total_points", "total_points_available")
    if ordered:
        out = out.orderBy(F.col("student_total_points").desc_nulls_last(), F.col("student_id").asc())
    return out


def major_averages(totals: DataFrame) -> DataFrame:
    """Student count and mean of per-student totals per major (NULL its own group)."""
    return totals.groupBy("major").agg(F.count(F.lit(1)).cast("bigint").alias("student_count"),
                                       F.avg("student_total_points").alias("average_total"))


def type_totals(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Points earned and available per item type."""
    return (facts.join(items.select("item", "item_type", "total_points"), "item", "inner")
            .groupBy("item_type")
            .agg(F.sum("score").cast("bigint").alias("item_total_points"),
                 F.sum("total_points").cast("bigint").alias("total_points_available"))
            .orderBy(F.col("item_total_points").desc_nulls_last(), F.col("item_type").asc()))


def state_averages(grades: DataFrame, students: DataFrame, major: str | None = None) -> DataFrame:
    """Per home state: graded students and their mean of three tests plus the final.

    With ``major``, only students whose major equals it exactly are grouped;
    the filter is applied to the roster before the join.
    """
    roster = students.select("student_id", "major", "home_state")
    if major is not None:
        roster = roster.filter(F.col("major") == F.lit(major))
    scored = grades.select("student_id", row_total(TEST_COLUMNS, "double").alias("total_test_score"))
    return (scored.join(roster, "student_id", "inner")
            .groupBy("home_state")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_students"),
                 F.avg("total_test_score").alias("average_total_test_score")))


def ungraded(students: DataFrame, facts: DataFrame, items: DataFrame) -> DataFrame:
    """Roster rows with no fact for a known item (each student once)."""
    graded = facts.join(items.select("item"), "item", "left_semi").select("student_id")
    return unmatched(students, graded, "student_id")


def item_averages(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Per known item: number of scores present and their mean."""
    return (facts.join(items.select("item", "item_type", "total_points"), "item", "inner")
            .groupBy("item", "item_type", "total_points")
            .agg(F.count("score").cast("bigint").alias("scored"), F.avg("score").alias("average_score")))


def violations(grades: DataFrame, items: DataFrame, students: DataFrame) -> DataFrame:
    """Every faulty entry of the wide gradebook: ``student_id, item, value, reason``.

    Faults are points outside 0 to the item's total, marks other than ``P`` and
    ``F``, and students missing from the roster.  A missing cell is no fault.
    """
    cells = [F.struct(F.lit(f.name).alias("item"), qcol(f.name).cast("string").alias("value"),
                      F.lit(isinstance(f.dataType, T.StringType)).alias("mark"))
             for f in grades.schema.fields if f.name != "student_id"]
    entries = (grades.select("student_id", F.inline(F.array(*cells))).filter(F.col("value").isNotNull())
               .join(items.select("item", "total_points"), "item"))
    wrong_mark = F.col("mark") & ~F.col("value").isin("P", "F")
    points = F.when(~F.col("mark"), F.col("value").cast("int"))
    reason = (F.when(wrong_mark, "unknown mark")
              .when((points < 0) | (points > F.col("total_points")), "out of range"))
    unknown = grades.join(students, "student_id", "left_anti").selectExpr(
        "student_id", "CAST(NULL AS string) AS item", "CAST(NULL AS string) AS value", "'unknown student' AS reason")
    return entries.select("student_id", "item", "value", reason.alias("reason")).filter("reason IS NOT NULL").union(unknown)


# ---------------------------------------------------------------- stored jobs

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (load_table(spark, data_dir, "grades"), load_table(spark, data_dir, "grade_items"),
            load_table(spark, data_dir, "roster"))


def gradebook_facts(spark: SparkSession, data_dir: str, table: str = "gradebook_facts") -> DataFrame:
    """Build the fact table and store it in the catalog, replacing any earlier
    version; returns the facts."""
    grades, items, _ = _inputs(spark, data_dir)
    return read_stored(spark, write_table(score_facts(grades, items), table))


def gradebook_violations(spark: SparkSession, data_dir: str, quarantine: str = "gradebook_faults",
                         clean: str = "gradebook_clean") -> DataFrame:
    """Store the gradebook's faults in one table and the rows without any in
    another, one per student; return the faults."""
    grades, items, students = _inputs(spark, data_dir)
    grades = grades.dropDuplicates(["student_id"])
    faults = read_stored(spark, write_table(violations(grades, items, students), quarantine))
    # NULL equals NULL here: a row without student is faulty too.
    write_table(grades.join(faults, grades["student_id"].eqNullSafe(faults["student_id"]), "left_anti"), clean)
    return faults


def student_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    grades, items, roster = _inputs(spark, data_dir)
    return student_totals(score_facts(grades, items), roster, items)


def major_averages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    grades, items, roster = _inputs(spark, data_dir)
    return major_averages(student_totals(score_facts(grades, items), roster, items, ordered=False))


def item_type_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    grades, items, roster = _inputs(spark, data_dir)
    rostered = grades.join(roster.select("student_id"), "student_id", "left_semi")  # before one row becomes many
    return type_totals(score_facts(rostered, items), items)


def state_test_averages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    grades, _, roster = _inputs(spark, data_dir)
    return state_averages(grades, roster)


def state_test_averages_for_major_report(spark: SparkSession, data_dir: str,
                                         major: str = "Data Science") -> DataFrame:
    grades, _, roster = _inputs(spark, data_dir)
    return state_averages(grades, roster, major)


def students_without_grades_report(spark: SparkSession, data_dir: str) -> DataFrame:
    grades, items, roster = _inputs(spark, data_dir)
    return ungraded(roster, score_facts(grades, items), items)


def item_averages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    grades, items, _ = _inputs(spark, data_dir)
    return item_averages(score_facts(grades, items), items)


# ------------------------------------------- expected results in SQL (DuckDB)
# The gradebook export's item columns in stored order; the two string columns
# hold pass/fail marks.
GRADE_COLUMNS = ("quiz1", "quiz2", "test1", "assignment1", "special_event1", "quiz3", "quiz4", "test2",
                 "assignment2", "quiz5", "quiz6", "test3", "assignment3", "special_event2", "final_exam",
                 "extra_credit")
MARK_COLUMNS = ("special_event1", "special_event2")

_CELLS_SQL = "\n  UNION ALL\n".join(
    f"  SELECT student_id, '{c}' AS item, "
    + (f"NULL::INTEGER AS points, {c} AS mark" if c in MARK_COLUMNS else f"{c}::INTEGER AS points, NULL::VARCHAR AS mark")
    + " FROM grades" for c in GRADE_COLUMNS)

GRADEBOOK_FACTS_SQL = f"""
WITH cells AS (
{_CELLS_SQL}
)
SELECT c.student_id, c.item,
       CAST(CASE WHEN c.item IN ('special_event1', 'special_event2')
                 THEN CASE WHEN c.mark = 'P' THEN i.total_points ELSE 0 END
                 ELSE c.points END AS INTEGER) AS score
FROM cells c LEFT JOIN grade_items i ON i.item = c.item
"""

_JOINED_SQL = f"""
WITH facts AS ({GRADEBOOK_FACTS_SQL}),
joined AS (
  SELECT f.student_id, f.item, f.score, r.major, r.home_state, i.item_type, i.total_points
  FROM facts f JOIN roster r ON r.student_id = f.student_id JOIN grade_items i ON i.item = f.item
)"""

STUDENT_TOTALS_SQL = _JOINED_SQL + """
SELECT student_id, major, home_state, CAST(sum(score) AS BIGINT) AS student_total_points,
       CAST(sum(total_points) AS BIGINT) AS total_points_available
FROM joined GROUP BY student_id, major, home_state
ORDER BY student_total_points DESC NULLS LAST, student_id
"""

MAJOR_AVERAGES_SQL = f"""
WITH totals AS ({STUDENT_TOTALS_SQL})
SELECT major, count(*) AS student_count, avg(student_total_points) AS average_total
FROM totals GROUP BY major
"""

ITEM_TYPE_TOTALS_SQL = _JOINED_SQL + """
SELECT item_type, CAST(sum(score) AS BIGINT) AS item_total_points,
       CAST(sum(total_points) AS BIGINT) AS total_points_available
FROM joined GROUP BY item_type
ORDER BY item_total_points DESC NULLS LAST, item_type
"""

STATE_TEST_AVERAGES_SQL = """
SELECT r.home_state, count(*) AS total_students,
       avg(CAST(g.test1 AS DOUBLE) + g.test2 + g.test3 + g.final_exam) AS average_total_test_score
FROM grades g JOIN roster r ON r.student_id = g.student_id
GROUP BY r.home_state
"""

STATE_TEST_AVERAGES_FOR_MAJOR_SQL = """
SELECT r.home_state, count(*) AS total_students,
       avg(CAST(g.test1 AS DOUBLE) + g.test2 + g.test3 + g.final_exam) AS average_total_test_score
FROM grades g JOIN roster r ON r.student_id = g.student_id
WHERE r.major = 'Data Science'
GROUP BY r.home_state
"""

STUDENTS_WITHOUT_GRADES_SQL = _JOINED_SQL + """
SELECT * FROM roster WHERE student_id NOT IN (SELECT student_id FROM joined)
"""

ITEM_AVERAGES_SQL = f"""
WITH facts AS ({GRADEBOOK_FACTS_SQL})
SELECT f.item, i.item_type, i.total_points, count(f.score) AS scored, avg(f.score) AS average_score
FROM facts f JOIN grade_items i ON i.item = f.item
GROUP BY f.item, i.item_type, i.total_points
"""

LEFT_JOIN_SQL = f"""
WITH facts AS ({GRADEBOOK_FACTS_SQL})
SELECT f.item, f.student_id, f.score, i.item_type, i.total_points, i.topic
FROM facts f LEFT JOIN grade_items i ON i.item = f.item
"""

STAR_JOIN_SQL = f"""
WITH facts AS ({GRADEBOOK_FACTS_SQL})
SELECT f.item, f.student_id, f.score, r.major, r.home_state, i.item_type, i.total_points, i.topic
FROM facts f JOIN roster r ON r.student_id = f.student_id JOIN grade_items i ON i.item = f.item
"""

UNION_ALL_SQL = f"SELECT student_id, item, score FROM ({GRADEBOOK_FACTS_SQL})"
