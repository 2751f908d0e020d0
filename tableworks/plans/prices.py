"""Monthly retail prices from a keyed, paged REST feed.

Bodies are envelopes ``{"response": {"total", "data": [records]}}``; records
carry ``period`` (``yyyy-MM``), area and sector keys and a decimal ``price``
that may be NULL, empty or ``NA``.  Error bodies (``{"error": ...}``) and
non-200 statuses are not accepted.  Refetches of a page can revise prices,
so the merged table keeps, per (period, area, sector), the record of the
newest fetch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tableworks.functions.payloads import starts_with_json
from tableworks.functions.scalars import month_start, text_to_double, text_to_int
from tableworks.operators.latest import latest_by
from tableworks.operators.profile import in_all_periods
from tableworks.plans.directory import directory_responses
from tableworks.session import load_table, read_stored, scoped_name
from tableworks.sinks.files import write_table
from tableworks.sinks.tables import NewestTable
from tableworks.sources.rest import HttpTransport
from tableworks.sources.service import Service

# Record fields of the price feed as delivered (all text).
PRICE_FIELDS = ("period", "stateid", "stateDescription", "sectorid", "sectorName", "price", "price-units")
ENVELOPE_SCHEMA = ("struct<response:struct<total:string,data:array<struct<"
                   + ",".join(f"`{f}`:string" for f in PRICE_FIELDS) + ">>>>")
PRICE_KEY = ["period", "stateid", "sectorid"]
FETCH_ORDER = ["fetched_at", "response_id", "position"]


def accepted_price_fetches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Status-200 price fetches whose body is an envelope holding a data array.

    Adds ``env`` (the parsed envelope), ``records`` (array length) and
    ``declared_total`` (``response.total`` as a number, quoted or not).
    """
    fetches = directory_responses(requests, responses, source="prices")
    parsed = fetches.withColumn(
        "env", F.when(starts_with_json("body", "{"), F.from_json("body", ENVELOPE_SCHEMA)))
    data = F.col("env.response.data")
    return (parsed.filter((F.col("status") == 200) & data.isNotNull())
            .withColumn("records", F.size(data))
            .withColumn("declared_total", text_to_int(F.col("env.response.total"), "bigint")))


def price_records(fetches: DataFrame) -> DataFrame:
    """Typed records of price fetches: month as a date, price as a double,
    area description without outer spaces; with the fetch's ordering columns."""
    exploded = fetches.select("request_id", "page", "response_id", "fetched_at",
                              F.posexplode("env.response.data").alias("position", "r"))
    return exploded.select(
        month_start(F.col("r.period")).alias("period"), F.col("r.stateid").alias("stateid"),
        F.trim(F.col("r.stateDescription")).alias("state_description"), F.col("r.sectorid").alias("sectorid"),
        F.col("r.sectorName").alias("sector_name"), text_to_double(F.col("r.price")).alias("price"),
        F.col("r.`price-units`").alias("price_units"),
        "request_id", "page", "response_id", "fetched_at", "position")


def chosen_price_fetches(fetches: DataFrame) -> DataFrame:
    """Per (request, page) the accepted fetch with the latest ``fetched_at``, ties to the larger id.

    The choice is made on ids and times; envelopes only meet the chosen ids.
    """
    chosen = latest_by(fetches, ["request_id", "page"], ["fetched_at", "response_id"], ["response_id"])
    return fetches.join(chosen.select("response_id"), "response_id", "left_semi")


def merged_prices(records: DataFrame) -> DataFrame:
    """One row per (period, area, sector): the record of the newest fetch."""
    cols = ["state_description", "sector_name", "price", "price_units", *FETCH_ORDER]
    return latest_by(records, PRICE_KEY, FETCH_ORDER, cols)


def revisions(records: DataFrame) -> DataFrame:
    """Keys whose non-NULL price took more than one value across fetches."""
    order = F.struct(*[F.col(c) for c in FETCH_ORDER])
    priced = F.col("price").isNotNull()
    return (records.groupBy(*PRICE_KEY)
            .agg(F.min_by(F.when(priced, F.col("price")), F.when(priced, order)).alias("first_price"),
                 F.max_by(F.when(priced, F.col("price")), F.when(priced, order)).alias("latest_price"),
                 F.count(F.lit(1)).cast("bigint").alias("fetches"),
                 F.count_distinct("price").cast("bigint").alias("values"))
            .filter(F.col("values") > 1))


def price_versions(records: DataFrame) -> DataFrame:
    """Every price that a key had, with the fetch times from and until which it was the known one.

    Fetches that repeat a price extend its version; a price that comes back is a
    new one.  Missing prices are a value like any other.
    """
    fetched = latest_by(records, [*PRICE_KEY, "fetched_at"], ["response_id", "position"], ["price"])
    by_time = W.partitionBy(*PRICE_KEY).orderBy("fetched_at")
    first = F.row_number().over(by_time) == 1
    changed = fetched.withColumn("_new", first | ~F.col("price").eqNullSafe(F.lag("price").over(by_time))).filter("_new")
    return changed.select(*PRICE_KEY, "price", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"))


def missing_months(prices: DataFrame) -> DataFrame:
    """The runs of months in which an (area, sector) pair has no price, between
    the first and the last month of the whole table."""
    pair = ["stateid", "sectorid"]
    number = 12 * F.year("period") + F.month("period") - 1
    ends = prices.agg(F.min(number).alias("_first"), F.max(number).alias("_last"))
    edges = prices.select(*pair).distinct().crossJoin(F.broadcast(ends)).select(
        *pair, F.explode(F.array(F.col("_first") - 1, F.col("_last") + 1)).alias("n"))
    priced = prices.filter(F.col("price").isNotNull()).select(*pair, number.alias("n")).union(edges)
    after = priced.withColumn("next", F.lead("n").over(W.partitionBy(*pair).orderBy("n"))).filter("next > n + 1")
    month = lambda n: F.make_date((n / 12).cast("int"), F.pmod(n, F.lit(12)) + 1, F.lit(1))
    return after.select(*pair, month(F.col("n") + 1).alias("first_month"), month(F.col("next") - 1).alias("last_month"),
                        (F.col("next") - F.col("n") - 1).cast("bigint").alias("months"))


def sector_year_averages(prices: DataFrame) -> DataFrame:
    return (prices.groupBy("sectorid", F.year("period").alias("year"))
            .agg(F.count("price").cast("bigint").alias("priced"), F.avg("price").alias("average_price")))


def areas_in_all_periods(prices: DataFrame) -> DataFrame:
    return in_all_periods(prices.filter(F.col("price").isNotNull()), "stateid", "period", by="periods")


def price_service(url: str, transport: HttpTransport, page_size: int = 500) -> Service:
    """The price service, which selects by month, area and sector, but not by price."""
    return Service("price_service", url, "period date, stateid string, sectorid string, price double", "period",
                   ("stateid", "sectorid"), transport, page_size)


def priced_since(prices: DataFrame, first: dt.date, sector: str) -> DataFrame:
    """The known prices of one sector from a month on."""
    return prices.filter((F.col("period") >= F.lit(first)) & (F.col("sectorid") == sector) & F.col("price").isNotNull())


# ---------------------------------------------------------------- stored jobs

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, responses = load_table(spark, data_dir, "api_requests"), load_table(spark, data_dir, "api_responses")
    return price_records(accepted_price_fetches(requests, responses))


def ingest_monthly_prices(spark: SparkSession, data_dir: str, table: str = "monthly_prices") -> DataFrame:
    """Typed records of the chosen fetch of every page, stored in the catalog."""
    requests, responses = load_table(spark, data_dir, "api_requests"), load_table(spark, data_dir, "api_responses")
    chosen = chosen_price_fetches(accepted_price_fetches(requests, responses))
    rows = price_records(chosen)
    return read_stored(spark, write_table(rows, table))


def monthly_prices_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the newest record per (period, area, sector) into the stored table
    (by default one table per input folder)."""
    rows = merged_prices(_records(spark, data_dir))
    stored = NewestTable(spark, table or scoped_name("monthly_prices_current", data_dir), rows.schema, PRICE_KEY,
                         FETCH_ORDER)
    stored.merge(rows)
    return stored.current().select(*PRICE_KEY, "state_description", "sector_name", "price", "price_units", "fetched_at")


def monthly_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each monthly price and when it was the known one."""
    return price_versions(_records(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months that still lack a price, as ranges to request again."""
    return missing_months(monthly_prices_upsert(spark, data_dir))


def price_sector_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_year_averages(merged_prices(_records(spark, data_dir)))


def price_areas_in_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas_in_all_periods(merged_prices(_records(spark, data_dir)))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions(_records(spark, data_dir)).select(*PRICE_KEY, "first_price", "latest_price", "fetches", "values")


# ------------------------------------------- expected results in SQL (DuckDB)
_DECIMAL_SQL = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

_PRICE_BASE_SQL = f"""
WITH accepted AS (
  SELECT r.response_id, r.request_id, r.page, r.body, r.fetched_at
  FROM api_responses r JOIN api_requests q ON q.request_id = r.request_id AND q.source = 'prices'
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.response.data') = 'ARRAY'
),
raw AS (
  SELECT response_id, request_id, page, fetched_at, pos,
         json_extract_string(body, '$.response.data[' || pos || '].period') AS period_text,
         json_extract_string(body, '$.response.data[' || pos || '].stateid') AS stateid,
         json_extract_string(body, '$.response.data[' || pos || '].stateDescription') AS state_description,
         json_extract_string(body, '$.response.data[' || pos || '].sectorid') AS sectorid,
         json_extract_string(body, '$.response.data[' || pos || '].sectorName') AS sector_name,
         json_extract_string(body, '$.response.data[' || pos || '].price') AS price_text,
         json_extract_string(body, '$.response.data[' || pos || '].price-units') AS price_units
  FROM accepted, (SELECT unnest(range(CAST(json_array_length(body, '$.response.data') AS BIGINT))) AS pos) AS p
),
recs AS (
  SELECT CASE WHEN regexp_matches(trim(period_text), '^[0-9]{{4}}-[0-9]{{2}}$')
              THEN TRY_CAST(trim(period_text) || '-01' AS DATE) END AS period,
         stateid, trim(state_description) AS state_description, sectorid, sector_name,
         CASE WHEN regexp_matches(trim(price_text), {_DECIMAL_SQL}) THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price,
         price_units, request_id, page, response_id, fetched_at, pos
  FROM raw
),
merged AS (
  SELECT * FROM recs
  QUALIFY row_number() OVER (PARTITION BY period, stateid, sectorid ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)"""

MONTHLY_PRICES_UPSERT_SQL = _PRICE_BASE_SQL + """
SELECT period, stateid, sectorid, state_description, sector_name, price, price_units, fetched_at FROM merged
"""

PRICES_SINCE_2019_SQL = _PRICE_BASE_SQL + """
SELECT period, stateid, sectorid, price FROM merged WHERE period >= DATE '2019-01-01' AND sectorid = 'RES' AND price IS NOT NULL
"""

PRICE_SECTOR_AVERAGES_SQL = _PRICE_BASE_SQL + """
SELECT sectorid, CAST(year(period) AS INTEGER) AS year, count(price) AS priced, avg(price) AS average_price
FROM merged GROUP BY ALL
"""

PRICE_AREAS_IN_ALL_PERIODS_SQL = _PRICE_BASE_SQL + """
SELECT stateid, count(DISTINCT period) AS periods FROM merged WHERE price IS NOT NULL GROUP BY stateid
HAVING count(DISTINCT period) = (SELECT count(DISTINCT period) FROM merged WHERE price IS NOT NULL)
"""

PRICE_REVISIONS_SQL = _PRICE_BASE_SQL + """
SELECT period, stateid, sectorid,
       first(price ORDER BY fetched_at, response_id, pos) FILTER (WHERE price IS NOT NULL) AS first_price,
       last(price ORDER BY fetched_at, response_id, pos) FILTER (WHERE price IS NOT NULL) AS latest_price,
       count(*) AS fetches, count(DISTINCT price) AS "values"
FROM recs GROUP BY period, stateid, sectorid HAVING count(DISTINCT price) > 1
"""
