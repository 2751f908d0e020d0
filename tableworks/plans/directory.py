"""Paged venue-directory listings: from stored HTTP responses to a venue table.

Raw responses are landed once (see ``tableworks.sources.rest``) and every job
here reads the stored copy, so no page is fetched twice by later actions.
Bodies are JSON arrays of up to ``page_size`` venue records; an error arrives
as a status-200 object such as ``{"message": ...}``, or as a non-200 status.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.fields import array_records
from tableworks.functions.payloads import array_length
from tableworks.operators.latest import latest_by
from tableworks.operators.paging import kept_pages, page_runs
from tableworks.operators.profile import drop_empty_columns
from tableworks.operators.similar import similar_texts
from tableworks.session import load_table, materialize, read_stored, scoped_name, work_path
from tableworks.sinks.files import write_table
from tableworks.sinks.tables import NewestTable
from tableworks.sources.rest import fetch_pages, land_responses

PAGE_SIZE = 100
# The fields of one venue record, in delivery order; all are read as text.
VENUE_FIELDS = ("id", "name", "venue_type", "address_1", "address_2", "address_3", "city", "state_province",
                "postal_code", "country", "longitude", "latitude", "phone", "website_url")


def directory_responses(requests: DataFrame, responses: DataFrame, source: str = "directory") -> DataFrame:
    """Responses whose request belongs to ``source`` (the request table is a
    small dimension; Spark broadcasts it when its measured size allows)."""
    wanted = requests.filter(F.col("source") == source).select("request_id")
    return responses.join(wanted, "request_id", "left_semi")


def usable_fetches(responses: DataFrame) -> DataFrame:
    """Status-200 fetches whose body is a JSON array, with ``records`` = its length."""
    return (responses.withColumn("records", array_length("body"))
            .filter((F.col("status") == 200) & F.col("records").isNotNull()))


def page_index(usable: DataFrame) -> DataFrame:
    """The light part of usable fetches: ids, page, time and record count, no body."""
    return usable.select("response_id", "request_id", "page", "fetched_at", "records")


def chosen_fetches(usable: DataFrame) -> DataFrame:
    """Per (request, page) the fetch with the latest ``fetched_at``, ties to the larger id.

    Works on the page index only, so the page bookkeeping (choice, runs, gaps)
    never moves response bodies through a shuffle; bodies are looked up once,
    at the end, by response id.
    """
    return latest_by(page_index(usable), ["request_id", "page"], ["fetched_at", "response_id"],
                     ["response_id", "fetched_at", "records"])


def with_bodies(index: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach each chosen fetch's body by response id (one scan of the bodies)."""
    return index.join(responses.select("response_id", "body"), "response_id", "inner")


def records(fetches: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element of each body: ``keep`` columns, ``position``
    (0-based) and the venue fields as text; a missing key is NULL, and so are
    all fields of an element that is no object."""
    return array_records(fetches, keep, VENUE_FIELDS)


def chosen_index(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The chosen fetch of every page of every directory listing, one small row
    each, stored because the run analysis reads it several times."""
    return materialize(chosen_fetches(usable_fetches(directory_responses(requests, responses))))


def kept_fetches(requests: DataFrame, responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen fetch of every kept page, with its body; only bodies of
    successful directory answers are read."""
    answers = directory_responses(requests, responses.filter(F.col("status") == 200))
    return with_bodies(kept_pages(chosen, PAGE_SIZE), answers)


def resume_plan(requests: DataFrame, chosen: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per directory request: pages kept, whether a short page ended it, and
    the page a resumed fetch should ask for next."""
    runs = page_runs(chosen.select("request_id", "page", "records"), page_size)
    return (requests.filter(F.col("source") == "directory").select("request_id")
            .join(runs, "request_id", "left")
            .select("request_id", F.coalesce("kept_pages", F.lit(0)).cast("int").alias("kept_pages"),
                    F.coalesce("complete", F.lit(False)).alias("complete"),
                    F.when(F.col("complete"), F.lit(None)).otherwise(F.coalesce("next_page", F.lit(1)))
                    .cast("int").alias("next_page")))


def venue_candidates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Records of kept pages with what decides between versions of one venue."""
    kept = kept_fetches(requests, responses, chosen_index(requests, responses))
    return records(kept, ["response_id", "fetched_at"]).filter(F.col("id").isNotNull())


def current_venues(candidates: DataFrame) -> DataFrame:
    """One row per venue id: the version from the newest fetch (then larger
    response id, then later position in the body)."""
    order = ["fetched_at", "response_id", "position"]
    return latest_by(candidates, ["id"], order, [*VENUE_FIELDS[1:], *order]).select(*VENUE_FIELDS, *order)


# ---------------------------------------------------------------- stored jobs

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "api_requests"), load_table(spark, data_dir, "api_responses")


def rest_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pages of each listing, as a paged reader would have collected them."""
    kept = kept_pages(chosen_index(*_inputs(spark, data_dir)), PAGE_SIZE)
    return kept.select("request_id", "page", "response_id", F.col("records").cast("int"))


def directory_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, data_dir)
    return resume_plan(requests, chosen_index(requests, responses))


def ingest_paged_directory(spark: SparkSession, data_dir: str, table: str = "venue_listing") -> DataFrame:
    """All records of all kept pages, without empty columns, stored in the catalog.

    Requests whose pages stopped before a short page are flagged in the
    ``<table>_incomplete`` table with the page to fetch next.
    """
    requests, responses = _inputs(spark, data_dir)
    chosen = chosen_index(requests, responses)
    parsed = materialize(records(kept_fetches(requests, responses, chosen), []).drop("position"))
    write_table(resume_plan(requests, chosen).filter(~F.col("complete")), f"{table}_incomplete")
    return read_stored(spark, write_table(drop_empty_columns(parsed), table))


def ingest_listings(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], table: str = "venues_live") -> DataFrame:
    """Fetch every listing page by page, store the raw answers, and store their
    venue records without empty columns, replacing the table.

    ``ask`` fetches the pages it is given (see ``tableworks.sources.rest.fetch``).
    A listing ends at its first short page or at an error, which keeps the
    records before it; ``<table>_stopped`` lists those that an error ended.
    """
    spark = requests.sparkSession
    answers = fetch_pages(requests, ask, lambda wave: land_responses(wave, work_path(spark, "listing_pages")),
                          page_size=PAGE_SIZE, wave=1, on_error="stop")
    usable = usable_fetches(answers)
    stopped = answers.join(usable.select("request_id", "page"), ["request_id", "page"], "left_anti")
    write_table(stopped.select("request_id", "page", "status", "error"), f"{table}_stopped")
    rows = materialize(records(usable, ["request_id", "page"]).drop("position"))
    return read_stored(spark, write_table(drop_empty_columns(rows), table))


class VenueDirectory:
    """The stored directory: the chosen fetch of every page, and the venue records of these fetches.

    Which pages of a listing count depends on all its pages, so it is decided on
    read, from the small page table.  A newer fetch that lacks a venue, or that
    ends a listing early, thereby takes effect at once, and pages may arrive in
    any order.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.pages = NewestTable(
            spark, f"{name}_pages", "request_id bigint, page int, response_id bigint, fetched_at timestamp, records int",
            ["request_id", "page"], ["fetched_at", "response_id"])
        self.records = NewestTable(
            spark, f"{name}_records", "response_id bigint, position int, fetched_at timestamp, "
            + ", ".join(f"{field} string" for field in VENUE_FIELDS), ["response_id", "position"], ["fetched_at"])

    def merge(self, requests: DataFrame, responses: DataFrame) -> None:
        """Add the usable fetches among ``responses``; records first, so no page lacks its records after a failure."""
        usable = usable_fetches(directory_responses(requests, responses))
        chosen = materialize(chosen_fetches(usable))
        self.records.merge(records(with_bodies(chosen, responses), ["response_id", "fetched_at"]))
        self.pages.merge(chosen)

    def venues(self) -> DataFrame:
        """One row per venue id on the kept pages, from the newest fetch."""
        kept = kept_pages(self.pages.current(), PAGE_SIZE).select("response_id")
        counted = self.records.current().join(kept, "response_id", "left_semi").filter(F.col("id").isNotNull())
        return current_venues(counted).select(*VENUE_FIELDS, "fetched_at")


def venue_directory_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all stored responses into the venue directory (by default one per
    input folder) and return the current venues."""
    directory = VenueDirectory(spark, table or scoped_name("venues", data_dir))
    directory.merge(*_inputs(spark, data_dir))
    return directory.venues()


def listed_twice(venues: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of venues of one region whose names are almost the same, whatever their case and outer white space."""
    named = venues.select("id", "name", "state_province", F.regexp_replace(F.lower("name"), r"(?U)^\s+|\s+$", "").alias("plain"))
    alike = similar_texts(named, "state_province", "plain", edits).withColumnRenamed("group", "state_province")
    side = lambda letter: named.select("state_province", F.col("plain").alias(f"text_{letter}"), F.struct("id", "name").alias(letter))
    pairs = (alike.join(side("a"), ["state_province", "text_a"]).join(side("b"), ["state_province", "text_b"])
             .filter((F.col("text_a") != F.col("text_b")) | (F.col("a.id") < F.col("b.id"))))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(first["id"].alias("id_a"), second["id"].alias("id_b"), first["name"].alias("name_a"), second["name"].alias("name_b"), "edits")


def venue_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues of the current directory that are probably listed twice."""
    return listed_twice(materialize(venue_directory_upsert(spark, data_dir)))


def venues_by_type_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current venues per (type, region); NULL is a group of its own."""
    venues = current_venues(venue_candidates(*_inputs(spark, data_dir)))
    return (venues.groupBy("venue_type", "state_province")
            .agg(F.count_distinct("id").cast("bigint").alias("venues")))


def json_array_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory fetch with an array body (retries and trailing pages
    included), one row per element."""
    fetches = usable_fetches(directory_responses(*_inputs(spark, data_dir)))
    return records(fetches, ["response_id", "request_id", "page"]).drop("position")


def approx_distinct_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct venue ids over every stored page."""
    rows = json_array_records(spark, data_dir)
    return rows.agg(F.coalesce(F.approx_count_distinct("id", 0.01), F.lit(0)).cast("bigint").alias("distinct_venues"))


# ------------------------------------------- expected results in SQL (DuckDB)
_FIELDS_SQL = ", ".join(f"json_extract_string(body, '$[' || pos || '].{f}') AS {f}" for f in VENUE_FIELDS)

_DIRECTORY_BASE_SQL = f"""
WITH usable AS (
  SELECT r.response_id, r.request_id, r.page, r.body, r.fetched_at,
         json_array_length(r.body) AS records
  FROM api_responses r JOIN api_requests q ON q.request_id = r.request_id AND q.source = 'directory'
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
),
chosen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn FROM chosen WHERE page >= 1
),
contig AS (SELECT * FROM runs WHERE page = rn),
lim AS (
  SELECT request_id, min(page) FILTER (WHERE records < 100) AS first_short, max(page) AS last_contig
  FROM contig GROUP BY request_id
),
kept AS (
  SELECT c.* FROM contig c JOIN lim USING (request_id) WHERE c.page <= coalesce(lim.first_short, lim.last_contig)
),
kept_records AS (
  SELECT response_id, request_id, page, fetched_at, pos, {_FIELDS_SQL}
  FROM kept, (SELECT unnest(range(CAST(records AS BIGINT))) AS pos) AS p
),
venues AS (
  SELECT * FROM kept_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)"""

REST_PAGED_SCAN_SQL = _DIRECTORY_BASE_SQL + """
SELECT request_id, page, response_id, CAST(records AS INTEGER) AS records FROM kept
"""

DIRECTORY_RESUME_PLAN_SQL = _DIRECTORY_BASE_SQL + """
SELECT q.request_id,
       CAST(coalesce(l.first_short, l.last_contig, 0) AS INTEGER) AS kept_pages,
       l.first_short IS NOT NULL AS complete,
       CAST(CASE WHEN l.first_short IS NULL THEN coalesce(l.last_contig, 0) + 1 END AS INTEGER) AS next_page
FROM api_requests q LEFT JOIN lim l USING (request_id)
WHERE q.source = 'directory'
"""

INGEST_PAGED_DIRECTORY_SQL = _DIRECTORY_BASE_SQL + """
SELECT id, name, venue_type, address_1, city, state_province, postal_code, country, longitude, latitude,
       phone, website_url
FROM kept_records
"""

VENUE_DIRECTORY_UPSERT_SQL = _DIRECTORY_BASE_SQL + f"""
SELECT {", ".join(VENUE_FIELDS)}, fetched_at FROM venues
"""

VENUES_BY_TYPE_REGION_SQL = _DIRECTORY_BASE_SQL + """
SELECT venue_type, state_province, count(DISTINCT id) AS venues FROM venues GROUP BY ALL
"""

JSON_ARRAY_RECORDS_SQL = _DIRECTORY_BASE_SQL.replace("FROM kept, (SELECT", "FROM usable, (SELECT") + f"""
SELECT response_id, request_id, page, {", ".join(VENUE_FIELDS)} FROM kept_records
"""
