from pyspark.sql import functions as F

from tableworks.functions.scalars import pass_fail_score
from tableworks.plans import gradebook as gb
from tests.conftest import assert_matches_sql


def test_pass_fail_score_cases(spark):
    rows = [("P", 10), ("F", 10), ("Q", 10), (None, 10), ("p", 10), (" P", 10), ("P", None)]
    df = spark.createDataFrame(rows, "mark string, points int")
    got = [r[0] for r in df.select(pass_fail_score("mark", "points")).collect()]
    assert got == [10, 0, 0, 0, 0, 0, None]


def test_facts_row_law(spark, mid_dir):
    facts = gb.gradebook_facts(spark, mid_dir)
    grades = spark.read.parquet(f"{mid_dir}/grades.parquet")
    assert facts.count() == 16 * grades.count()
    assert_matches_sql(facts, gb.GRADEBOOK_FACTS_SQL, mid_dir)


def test_student_totals_matches_sql_in_order(spark, mid_dir):
    assert_matches_sql(gb.student_totals_report(spark, mid_dir), gb.STUDENT_TOTALS_SQL, mid_dir, ordered=True)


def test_reports_match_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(gb.major_averages_report(spark, data), gb.MAJOR_AVERAGES_SQL, data)
        assert_matches_sql(gb.item_type_totals_report(spark, data), gb.ITEM_TYPE_TOTALS_SQL, data, ordered=True)
        assert_matches_sql(gb.state_test_averages_report(spark, data), gb.STATE_TEST_AVERAGES_SQL, data)
        assert_matches_sql(gb.state_test_averages_for_major_report(spark, data),
                           gb.STATE_TEST_AVERAGES_FOR_MAJOR_SQL, data)
        assert_matches_sql(gb.students_without_grades_report(spark, data), gb.STUDENTS_WITHOUT_GRADES_SQL, data)
        assert_matches_sql(gb.item_averages_report(spark, data), gb.ITEM_AVERAGES_SQL, data)


def test_gradebook_plan_has_no_python(spark, mid_dir):
    plan = gb.student_totals_report(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" in plan
