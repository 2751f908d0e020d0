"""Health of stored API responses: error marking and per-request completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.fields import json_fields
from tableworks.functions.payloads import error_kind
from tableworks.functions.scalars import text_to_int
from tableworks.plans import directory, prices
from tableworks.session import load_table


def flag_errors(responses: DataFrame) -> DataFrame:
    """Mark each response: ``http`` failure, ``body`` error behind a 2xx status, or NULL."""
    kind = error_kind("status", "body")
    return responses.select("response_id", "request_id", "page", "status", kind.alias("error_kind"),
                            kind.isNotNull().alias("is_error"))


def completeness(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: pages and records received, the declared total, and whether
    a full last page means more records may exist."""
    price_pages = prices.chosen_price_fetches(prices.accepted_price_fetches(requests, responses)) \
        .select("request_id", "page", "records", "declared_total")
    dir_pages = directory.chosen_fetches(directory.usable_fetches(directory.directory_responses(requests, responses))) \
        .select("request_id", "page", "records", F.lit(None).cast("bigint").alias("declared_total"))
    per = (price_pages.unionByName(dir_pages).groupBy("request_id")
           .agg(F.count(F.lit(1)).alias("pages"), F.sum("records").alias("records"),
                F.min_by("declared_total", "page").alias("declared_total"),
                F.max_by("records", "page").alias("last_records")))
    page_size = text_to_int(F.coalesce(F.col("params")["length"], F.col("params")["per_page"]))
    return (requests.select("request_id", "source", page_size.alias("page_size"))
            .join(per, "request_id", "left")
            .select("request_id", "source",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    "declared_total",
                    (F.col("declared_total") - F.coalesce("records", F.lit(0))).cast("bigint").alias("shortfall"),
                    "page_size",
                    F.coalesce(F.col("last_records") == F.col("page_size"), F.lit(False)).alias("may_have_more")))


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_errors(load_table(spark, data_dir, "api_responses"))


def ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness(load_table(spark, data_dir, "api_requests"), load_table(spark, data_dir, "api_responses"))


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the stored service answers, by the source that was asked; crew polls are one too."""
    sources = load_table(spark, data_dir, "api_requests").select("request_id", "source")
    answers = load_table(spark, data_dir, "api_responses").join(sources, "request_id").select("source", "body", "fetched_at")
    polls = load_table(spark, data_dir, "crew_polls").select(F.lit("crew"), "body", "polled_at")
    return json_fields(answers.union(polls).withColumnRenamed("fetched_at", "seen_at"))


RESPONSE_ERRORS_SQL = """
SELECT response_id, request_id, page, status,
       CASE WHEN status IS NULL OR status < 200 OR status > 299 THEN 'http'
            WHEN starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{"message"')
              OR starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{"error"') THEN 'body' END AS error_kind,
       (status IS NULL OR status < 200 OR status > 299
        OR starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{"message"')
        OR starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{"error"')) AS is_error
FROM api_responses
"""

INGEST_COMPLETENESS_SQL = """
WITH price_pages AS (
  SELECT r.request_id, r.page, json_array_length(r.body, '$.response.data') AS records,
         CASE WHEN regexp_matches(trim(json_extract_string(r.body, '$.response.total')), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(json_extract_string(r.body, '$.response.total')) AS BIGINT) END AS declared_total,
         r.fetched_at, r.response_id
  FROM api_responses r JOIN api_requests q ON q.request_id = r.request_id AND q.source = 'prices'
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(r.body, '$.response.data') = 'ARRAY'
),
dir_pages AS (
  SELECT r.request_id, r.page, json_array_length(r.body) AS records, NULL::BIGINT AS declared_total,
         r.fetched_at, r.response_id
  FROM api_responses r JOIN api_requests q ON q.request_id = r.request_id AND q.source = 'directory'
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'
),
chosen AS (
  SELECT * FROM (SELECT * FROM price_pages UNION ALL SELECT * FROM dir_pages)
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
per AS (
  SELECT request_id, count(*) AS pages, sum(records) AS records, arg_min(declared_total, page) AS declared_total,
         arg_max(records, page) AS last_records
  FROM chosen GROUP BY request_id
)
SELECT q.request_id, q.source, coalesce(p.pages, 0) AS pages, CAST(coalesce(p.records, 0) AS BIGINT) AS records,
       p.declared_total, CAST(p.declared_total - coalesce(p.records, 0) AS BIGINT) AS shortfall,
       TRY_CAST(trim(coalesce(q.params['length'], q.params['per_page'])) AS INTEGER) AS page_size,
       coalesce(p.last_records = TRY_CAST(trim(coalesce(q.params['length'], q.params['per_page'])) AS INTEGER), false)
         AS may_have_more
FROM api_requests q LEFT JOIN per p USING (request_id)
"""
