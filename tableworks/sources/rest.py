"""HTTP sources that run on executors.

A *requests* table (``request_id, url, params``) goes in; a *responses* table
comes out.  Fetching happens inside ``mapInPandas`` tasks, so requests are
spread over the cluster and the partition count caps how many run at once.
Raw responses should be stored once and parsed from the stored copy: a lazy
plan would otherwise call the server again on every action, and a retried
task would repeat its calls.

Credentials are added inside the transport at request time, so they never
appear in a table, a plan or an error message.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import materialize, ship_by_value
from tableworks.sinks.files import write_dataset
from tableworks.sources.headers import parse_csv_texts

ship_by_value(__name__)

RESPONSE_SCHEMA = ("request_id bigint, page int, url string, status int, body string, next_url string, "
                   "error string, fetched_at timestamp")


class HttpTransport:
    """GET over HTTP(S) with a timeout, a pause between requests and optional
    credential parameters that are merged in only when the request is sent.

    ``secret_params`` maps a query parameter to the name of an environment
    variable on the executors holding its value.
    """

    def __init__(self, timeout: float = 100.0, pause: float = 0.01, headers: dict[str, str] | None = None,
                 secret_params: dict[str, str] | None = None):
        self.timeout, self.pause = timeout, pause
        self.headers = dict(headers or {})
        self.secret_params = dict(secret_params or {})

    def full_url(self, url: str, params: dict[str, str] | None) -> str:
        query = urllib.parse.urlencode(list((params or {}).items()))
        if not query:
            return url
        return url + ("&" if "?" in url else "?") + query

    def get(self, url: str, params: dict[str, str] | None = None) -> tuple[int | None, str | None, dict[str, str], str | None]:
        """Return ``(status, body, headers, error)``; never raises for HTTP or network errors."""
        merged = dict(params or {})
        for key, env in self.secret_params.items():
            merged[key] = os.environ.get(env, "")
        target = self.full_url(url, merged)
        if self.pause:
            time.sleep(self.pause)
        try:
            req = urllib.request.Request(target, headers=self.headers)
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return getattr(resp, "status", 200) or 200, body, dict(resp.headers.items()), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, dict(exc.headers.items()) if exc.headers else {}, None
        except Exception as exc:  # network failure: keep the row, record why
            return None, None, {}, self._redact(f"{type(exc).__name__}: {exc}", merged)

    def _redact(self, text: str, params: dict[str, str]) -> str:
        for key in self.secret_params:
            value = params.get(key)
            if value:
                text = text.replace(value, "***")
        return text


_LINK_NEXT = re.compile(r'<([^>]+)>\s*;[^,]*rel="?next"?', re.IGNORECASE)


def next_link(headers: dict[str, str], body: str | None) -> str | None:
    """The ``rel="next"`` target of an RFC 8288 ``Link`` header, if any."""
    for k, v in headers.items():
        if k.lower() == "link":
            m = _LINK_NEXT.search(v)
            if m:
                return m.group(1)
    return None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _spread(requests: DataFrame, partitions: int | None) -> DataFrame:
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(n)


def fetch(requests: DataFrame, transport: HttpTransport, partitions: int | None = None) -> DataFrame:
    """One GET per request row: ``request_id, page, url, status, body, next_url, error, fetched_at``.

    ``requests`` needs ``request_id, url`` and may carry ``params``
    (``map<string,string>``) and ``page``.
    """
    has_params, has_page = "params" in requests.columns, "page" in requests.columns
    cols = ["request_id", "url"] + (["params"] if has_params else []) + (["page"] if has_page else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                params = dict(row.params) if has_params and row.params is not None else {}
                page = int(row.page) if has_page and row.page is not None else None
                if page is not None:
                    params["page"] = str(page)
                status, body, headers, error = transport.get(row.url, params)
                out.append((row.request_id, page, row.url, status, body, next_link(headers, body), error, _now()))
            yield pd.DataFrame(out, columns=["request_id", "page", "url", "status", "body", "next_url", "error",
                                             "fetched_at"])

    return _spread(requests.select(*cols), partitions).mapInPandas(run, RESPONSE_SCHEMA)


def fetch_linked(requests: DataFrame, transport: HttpTransport, partitions: int | None = None) -> DataFrame:
    """Follow ``next`` links from each request's first page.

    Pages of one chain are fetched one after another (each needs the previous
    link) and passed on as they arrive; chains run in parallel across tasks.  A
    chain may have any length, but a link back to a page of its own raises.
    """
    has_params = "params" in requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                params = dict(row.params) if has_params and row.params is not None else {}
                url, page, visited = row.url, 1, set()
                while url is not None:
                    if url in visited:
                        raise RuntimeError(f"request {row.request_id}: the linked pages form a loop")
                    visited.add(url)
                    status, body, headers, error = transport.get(url, params if page == 1 else None)
                    link = next_link(headers, body)
                    if link is not None:
                        link = urllib.parse.urljoin(url, link)
                    yield pd.DataFrame([(row.request_id, page, url, status, body, link, error, _now())],
                                       columns=["request_id", "page", "url", "status", "body", "next_url", "error",
                                                "fetched_at"])
                    url, page = link, page + 1

    cols = ["request_id", "url"] + (["params"] if has_params else [])
    return _spread(requests.select(*cols), partitions).mapInPandas(run, RESPONSE_SCHEMA)


def fetch_pages(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], land, page_size: int = 100,
                wave: int = 4, on_error: str = "raise") -> DataFrame:
    """Read numbered pages 1, 2, ... of each request up to the first short page.

    ``ask`` fetches the pages it is given, usually by :func:`fetch`.  Pages are
    fetched in waves of ``wave`` pages per open request; with 1, no page after a
    listing's end is ever called.  Each wave's
    responses are handed to ``land`` (which stores them and returns the stored
    DataFrame), so no page is ever refetched by a later action.  A request
    stops at its first short page.  A failed page (non-200 status or a body
    that is not a JSON array) before that raises by default; with
    ``on_error="stop"`` the request simply ends there and only its earlier
    pages count.  Returns all landed responses; :func:`tableworks.operators.paging.kept_pages` picks the pages
    that belong to the result.
    """
    from tableworks.functions.payloads import array_length

    if on_error not in ("raise", "stop"):
        raise ValueError("on_error must be 'raise' or 'stop'")
    open_requests = requests
    landed: list[DataFrame] = []
    first = 1
    while True:
        pages = open_requests.withColumn("page", F.explode(F.sequence(F.lit(first), F.lit(first + wave - 1))))
        stored = land(ask(pages))
        landed.append(stored)
        marked = stored.withColumn("n", array_length("body")).withColumn(
            "failed", (F.col("status") != 200) | F.col("status").isNull() | F.col("n").isNull())
        per = marked.groupBy("request_id").agg(
            F.min(F.when(~F.col("failed") & (F.col("n") < page_size), F.col("page"))).alias("short"),
            F.min(F.when(F.col("failed"), F.col("page"))).alias("error"))
        if on_error == "raise":
            bad = per.filter(F.col("error").isNotNull() & (F.col("short").isNull() | (F.col("error") < F.col("short"))))
            if not bad.isEmpty():
                raise RuntimeError("a page failed before the end of its listing; use on_error='stop' to keep "
                                   "the pages before it")
        ended = per.filter(F.col("short").isNotNull() | F.col("error").isNotNull()).select("request_id")
        open_requests = materialize(open_requests.join(ended, "request_id", "left_anti"))
        if open_requests.isEmpty():
            break
        first += wave
    out = landed[0]
    for more in landed[1:]:
        out = out.unionByName(more)
    return out


def read_remote_csv(requests: DataFrame, transport: HttpTransport, land, column_type=None) -> DataFrame:
    """Download one CSV file per request row and parse them as one table, by
    header name; the request id comes first.

    ``land`` stores the answers and returns the stored copy, so each file is
    fetched once.  Any HTTP or network error then fails the job.
    """
    answers = land(fetch(requests, transport))
    failed = answers.filter(F.col("error").isNotNull() | F.col("status").isNull() | ~F.col("status").between(200, 299))
    first = failed.select("request_id", "status", "error").first()
    if first is not None:
        raise RuntimeError(f"request {first.request_id}: download failed ({first.status or first.error})")
    return parse_csv_texts(answers.select("request_id", "body"), column_type)


def range_requests(spark, url: str, param: str, first: int, last: int,
                   params: dict[str, str] | None = None) -> DataFrame:
    """One request per value ``first..last`` (both inclusive) of ``param``,
    for example one per season; other ``params`` are added to every request."""
    fixed = [x for k, v in (params or {}).items() for x in (F.lit(k), F.lit(v))]
    return spark.range(first, last + 1).select(
        F.col("id").alias("request_id"), F.lit(url).alias("url"),
        F.map_concat(F.create_map(F.lit(param), F.col("id").cast("string")),
                     F.create_map(*fixed) if fixed else F.create_map().cast("map<string,string>")).alias("params"))


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Store fetched responses once as Parquet and return the stored copy, so
    later actions read the copy instead of calling the servers again."""
    write_dataset(responses, path)
    return responses.sparkSession.read.parquet(path)
