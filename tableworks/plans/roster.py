"""Exploration of the student roster: categories and per-group completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.operators.profile import distinct_values, non_null_counts_by
from tableworks.session import load_table


def major_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories of ``major``, NULL included, compared exactly."""
    return distinct_values(load_table(spark, data_dir, "roster"), "major")


def major_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per major (NULL left out), the non-null count of every other column."""
    return non_null_counts_by(load_table(spark, data_dir, "roster"), "major")


DISTINCT_VALUES_SQL = "SELECT DISTINCT major FROM roster"

GROUP_NON_NULL_COUNTS_SQL = """
SELECT major, count(student_id) AS student_id, count(full_name) AS full_name,
       count(home_state) AS home_state, count(act_score) AS act_score
FROM roster WHERE major IS NOT NULL GROUP BY major
"""
