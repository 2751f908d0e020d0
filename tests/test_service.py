"""A REST service read as a table: which requests a filter sends, and that it never changes the result."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tableworks.plans.prices import price_service, priced_since
from tableworks.sources import service as source
from tableworks.sources.rest import HttpTransport

MONTHS = [f"{year}-{month:02d}" for year in (2018, 2019, 2020) for month in range(1, 13)]
#: Made-up prices: one is missing, one is no number, and one record has no sector.
RECORDS = [{"period": month, "stateid": state, "sectorid": sector, "price": price}
           for month in MONTHS for state in ("CO", "TX") for sector, price in (("RES", "12.50"), ("COM", "8.25"), ("IND", None))]
RECORDS += [{"period": "2020-01", "stateid": "NY", "sectorid": "RES", "price": "NA"}, {"period": "2020-01", "stateid": "NY", "sectorid": None, "price": "1"}]


class Answers(HttpTransport):
    """Plays the service from ``RECORDS`` and keeps every request in a folder."""

    def __init__(self, log: str, broken: bool = False):
        super().__init__(pause=0)
        self.log, self.broken = log, broken

    def get(self, url, params=None):
        with open(os.path.join(self.log, uuid.uuid4().hex), "w") as file:
            json.dump(params, file)
        if self.broken:
            return 503, "busy", {}, None
        found = [r for r in RECORDS if params.get("start", "") <= r["period"] <= params.get("end", "9")
                 and all(params.get(key, r[key]) == r[key] for key in ("stateid", "sectorid"))]
        first = int(params["offset"])
        page = found[first:first + int(params["length"])]
        return 200, json.dumps({"response": {"total": str(len(found)), "data": page}}), {}, None


@pytest.fixture
def asked(tmp_path):
    def read() -> list[dict]:
        return [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    return read


def prices(spark, tmp_path, **options):
    return source.read_service(spark, price_service("http://prices.example/data", Answers(str(tmp_path), **options)))


def test_month_and_sector_travel_with_the_requests(spark, tmp_path, asked):
    rows = priced_since(prices(spark, tmp_path), dt.date(2019, 1, 1), "RES").collect()
    assert len(rows) == 48 and {row.price for row in rows} == {12.5}
    assert min(row.period for row in rows) == dt.date(2019, 1, 1)
    assert asked() and all(one["start"] == "2019-01" and one["sectorid"] == "RES" and "end" not in one for one in asked())


FILTERS = {
    "stateid = 'TX' AND period < '2018-03-01'": {"stateid": "TX", "end": "2018-02"},
    "period > '2020-10-01'": {"start": "2020-11"},
    "period >= '2020-10-15'": {"start": "2020-11"},
    "period = '2019-05-01' AND sectorid IN ('COM', 'IND')": {"start": "2019-05", "end": "2019-05"},
    "period = '2019-05-02'": None,
    "period BETWEEN '2019-02-01' AND '2019-03-31'": {"start": "2019-02", "end": "2019-03"},
    "stateid = 'TX' AND stateid = 'CO'": None,
    "stateid = 'TX' OR period < '2018-03-01'": {},
    "price > 10": {},
    "sectorid IS NULL": {},
    "sectorid <=> 'RES'": {},
    "sectorid <> 'RES'": {},
    "upper(sectorid) = 'RES'": {},
    "TRUE": {},
}


@pytest.mark.parametrize("condition", FILTERS)
def test_a_filter_changes_the_requests_but_not_the_rows(spark, tmp_path, asked, condition):
    price = F.expr("try_cast(price AS double)").alias("price")
    everything = spark.createDataFrame([tuple(r.values()) for r in RECORDS], "period string, stateid string, sectorid string, price string")
    everything = everything.select(F.to_date("period", "yyyy-MM").alias("period"), "stateid", "sectorid", price)
    key = lambda row: tuple(map(str, row))
    assert sorted(prices(spark, tmp_path).filter(condition).collect(), key=key) == sorted(everything.filter(condition).collect(), key=key)
    if FILTERS[condition] is None:
        assert not asked()
    else:
        assert asked() and all(FILTERS[condition].items() <= one.items() for one in asked())


def test_all_pages_are_fetched_once(spark, tmp_path, asked, monkeypatch):
    monkeypatch.setattr(source, "PAGES_PER_TASK", 2)
    service = price_service("http://prices.example/data", Answers(str(tmp_path)), page_size=8)
    assert source.read_service(spark, service).count() == len(RECORDS)
    pages = sorted(int(one["offset"]) for one in asked() if one["length"] != "1")
    assert pages == list(range(0, len(RECORDS), 8))


def test_a_failed_request_fails_the_query(spark, tmp_path):
    with pytest.raises(Exception, match="request failed"):
        prices(spark, tmp_path, broken=True).count()
