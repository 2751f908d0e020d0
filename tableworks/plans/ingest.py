"""Ingest jobs that start from HTTP: download, parse, clean, store.

Each one fetches on executors (``tableworks.sources.rest``), so the driver
never holds data rows, and ends with a catalog table that replaces the
previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableworks.operators.profile import drop_empty_columns
from tableworks.session import materialize, work_path
from tableworks.sinks.files import write_table
from tableworks.sources.rest import HttpTransport, land_responses, read_remote_csv


def ingest_remote_csv(requests: DataFrame, transport: HttpTransport, table: str, column_type=None) -> DataFrame:
    """Download one CSV file per request row, drop columns with no value, and
    replace the catalog table.  Any HTTP error fails the job before the table
    is touched.

    The answers are stored before they are parsed, so no later step fetches a
    file a second time.
    """
    folder = work_path(requests.sparkSession, "csv_downloads")
    rows = materialize(read_remote_csv(requests, transport, lambda answers: land_responses(answers, folder), column_type))
    cleaned = drop_empty_columns(rows)
    write_table(cleaned, table)
    return cleaned
