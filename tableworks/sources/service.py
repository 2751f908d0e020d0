"""A keyed, paged REST service read as a table, whose filters travel with the requests.

Filters on the month column and on the key columns become request parameters,
so only matching records come back.  Spark applies every filter again to what
arrives, so a service that knows a filter only roughly, or not at all, still
gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, LessThan, LessThanOrEqual)

from tableworks.session import ship_by_value
from tableworks.sources.rest import HttpTransport

ship_by_value(__name__)

#: Pages that one task fetches, one after another.
PAGES_PER_TASK = 20
DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class Service:
    """Where records come from and which parameters a request may carry.

    ``month`` names the column that ``start`` and ``end`` (``yyyy-MM``, both
    inclusive) select by; its values are first days of a month.  Each of
    ``keys`` is a text column with a parameter of its own.  Answers are
    envelopes ``{"response": {"total": n, "data": [records]}}``.
    """

    name: str
    url: str
    schema: str
    month: str
    keys: tuple[str, ...]
    transport: HttpTransport
    page_size: int = 500


def month_number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def first_month_from(day: dt.date) -> int:
    """The first month that starts on ``day`` or later."""
    return month_number(day) + (day.day > 1)


def month_text(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


class Pages(InputPartition):
    """The records from ``first`` up to ``last`` of those that ``params`` select."""

    def __init__(self, params: dict[str, str], first: int, last: int):
        super().__init__((params, first, last))
        self.params, self.first, self.last = params, first, last


class ServiceReader(DataSourceReader):
    def __init__(self, service: Service, schema: T.StructType):
        self.service, self.fields = service, schema.fields
        self.start: int | None = None
        self.end: int | None = None
        #: For each key column with a filter, the values that it allows.
        self.allowed: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            self.narrow(one)
        return filters

    def narrow(self, one: Filter) -> None:
        """Ask for less, if the service can select by this filter."""
        column, value = getattr(one, "attribute", ("",))[0], getattr(one, "value", None)
        if value is None:
            return
        if column in self.service.keys and isinstance(one, (EqualTo, In)):
            values = {v for v in (value if isinstance(one, In) else [value]) if v is not None}
            self.allowed[column] = self.allowed.get(column, values) & values
        if column == self.service.month:
            low = {EqualTo: value, GreaterThanOrEqual: value}.get(type(one)) or (value + DAY if isinstance(one, GreaterThan) else None)
            high = {EqualTo: value, LessThanOrEqual: value}.get(type(one)) or (value - DAY if isinstance(one, LessThan) else None)
            if low is not None:
                self.start = max(first_month_from(low), self.start or 0)
            if high is not None:
                self.end = min(month_number(high), month_number(high) if self.end is None else self.end)

    def partitions(self) -> list[InputPartition]:
        """One request per combination of key values tells how many records there are to share out."""
        if self.start is not None and self.end is not None and self.start > self.end:
            return []
        span = {"start": self.start, "end": self.end}
        months = {name: month_text(number) for name, number in span.items() if number is not None}
        found, step = [], self.service.page_size * PAGES_PER_TASK
        for values in itertools.product(*[sorted(own) for own in self.allowed.values()]):
            params = months | dict(zip(self.allowed, values))
            total = self.ask(params, 0, 1)[0]
            found += [Pages(params, first, min(first + step, total)) for first in range(0, total, step)]
        return found

    def read(self, partition: Pages) -> Iterator[tuple]:
        if partition is None:  # Spark asks so when there is nothing to share out
            return
        for offset in range(partition.first, partition.last, self.service.page_size):
            length = min(self.service.page_size, partition.last - offset)
            total, records = self.ask(partition.params, offset, length)
            if len(records) != length:
                raise RuntimeError(f"{self.service.name}: {len(records)} records instead of {length} from {offset} of {total}")
            for record in records:
                yield tuple(typed(record.get(field.name), field.dataType) for field in self.fields)

    def ask(self, params: dict[str, str], offset: int, length: int) -> tuple[int, list[dict]]:
        status, body, _, error = self.service.transport.get(
            self.service.url, params | {"offset": str(offset), "length": str(length)})
        if error is not None or status != 200:
            raise RuntimeError(f"{self.service.name}: request failed ({error or status})")
        answer = json.loads(body, parse_float=str)["response"]
        return int(answer["total"]), answer["data"]


def typed(value: object, kind: T.DataType) -> object:
    """A record's value as its column holds it; text that is no number is missing."""
    if value is None:
        return None
    if isinstance(kind, T.DateType):
        return dt.date.fromisoformat(f"{value}-01" if len(str(value)) == 7 else str(value))
    if isinstance(kind, T.DoubleType):
        try:
            return float(value)
        except ValueError:
            return None
    return str(value)


def read_service(spark: SparkSession, service: Service) -> DataFrame:
    """The service's records as a table.  Nothing is requested before rows are needed.

    Switches on the session's filter pushdown for Python sources, without which
    every query would fetch everything.
    """
    class ServiceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return service.name

        def schema(self) -> str:
            return service.schema

        def reader(self, schema: T.StructType) -> ServiceReader:
            return ServiceReader(service, schema)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ServiceSource)
    return spark.read.format(service.name).load()
