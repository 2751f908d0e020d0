"""Live HTTP pulls driven by the stored request table.

These call the servers named in ``api_requests``; without network access each
request comes back as a row with a NULL status and the failure reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.session import load_table, work_path
from tableworks.sources.rest import HttpTransport, fetch, fetch_linked, land_responses


def rest_scan(spark: SparkSession, data_dir: str, timeout: float = 10.0) -> DataFrame:
    """One GET per stored request, keeping status and raw body; the responses
    are landed once and the stored copy is returned."""
    fetched = fetch(load_table(spark, data_dir, "api_requests"), HttpTransport(timeout=timeout, pause=0.01))
    return land_responses(fetched, work_path(spark, "rest_scan"))


def rest_link_scan(spark: SparkSession, data_dir: str, timeout: float = 100.0) -> DataFrame:
    """Follow ``next`` links from each stored request, 100 s timeout and a 10 ms
    pause per request; the pages are landed once and the stored copy returned."""
    fetched = fetch_linked(load_table(spark, data_dir, "api_requests"), HttpTransport(timeout=timeout, pause=0.01))
    return land_responses(fetched, work_path(spark, "rest_link_scan"))
