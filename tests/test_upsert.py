"""Merging into stored tables: what is written, what stays, and what a new session finds."""

import os

from tableworks.session import durable_path

COLUMNS = "k long, o long, v string"


def _files(table):
    folder = table.folder.removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _rows(table):
    return {r.k: r.v for r in table.current().collect()}


def test_stored_tables_lie_outside_the_folder_of_one_application(spark):
    assert spark.sparkContext.applicationId not in durable_path(spark, "tables")
    assert durable_path(spark, "tables") == f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/tableworks-state/tables"
