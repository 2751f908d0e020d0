"""Which columns identify a row, and which columns follow from others."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.operators.reshape import qcol
from tableworks.operators.sequence import ROWS_PER_PART
from tableworks.session import ship_by_value

ship_by_value(__name__)

#: Of so many groups and rows, one takes part in the first look at all column sets.
SHARE = 200
#: Of so many groups, one is compared before all rows are dealt out.
GROUPS = 20
#: So many tests at most use one shuffle, which keeps its plan short.
MOST_TESTS = 32
#: The number of column sets doubles with every column.
MOST_COLUMNS = 16


def hashed_rows(df: DataFrame) -> DataFrame:
    """The rows, each value as 128 bits that depend on its column too; NULL is a value."""
    hashes = lambda salt: F.array(*[F.xxhash64(F.lit(2 * place + salt), qcol(name)) for place, name in enumerate(df.columns)])
    return df.select(hashes(0).alias("a"), hashes(1).alias("b"))


def places(columns: int) -> list[int]:
    return [place for place in range(columns.bit_length()) if columns >> place & 1]


def shared_columns(tests: list[tuple[int, int]]) -> int:
    return reduce(and_, [one for one, _ in tests])


@dataclass(frozen=True)
class Dealer:
    """Tests sets of columns that have many values by dealing the rows out by columns that several sets share.

    Every such set then finds the rows that agree on it in one part, so one
    shuffle of the rows serves all of them.
    """

    rows: DataFrame
    total: int
    #: Per column, about how many values it has.
    values: list[int]
    rows_per_part: int

    @classmethod
    def of(cls, df: DataFrame, rows_per_part: int = ROWS_PER_PART) -> Dealer:
        rows = df.toDF(*[f"c{place}" for place in range(len(df.columns))])
        total, *values = rows.agg(F.count("*"), *[F.approx_count_distinct(name) for name in rows.columns]).first()
        return cls(rows, total, [max(1, value) for value in values], rows_per_part)

    def spreads(self, columns: int) -> bool:
        """Whether these columns have as many values as the smaller of two even halves of all columns."""
        least = math.prod(sorted(self.values, reverse=True)[1::2])
        return columns > 0 and math.prod(self.values[place] for place in places(columns)) >= least

    def deals(self, asked: dict[int, int]) -> list[list[tuple[int, int]]]:
        """Each set with each column asked for, in lists whose sets share columns that spread the rows."""
        found: list[list[tuple[int, int]]] = []
        for one, columns in asked.items():
            tests = [(one, place) for place in places(columns)]
            fitting = [deal for deal in found if len(deal) + len(tests) <= MOST_TESTS and self.spreads(shared_columns(deal + tests))]
            if fitting:
                fitting[0].extend(tests)
            else:
                found.append(tests)
        return found

    def undetermined(self, asked: dict[int, int]) -> dict[int, int]:
        """For each set, those of the columns asked for that differ between two rows which agree on the set.

        In a large table a share of the groups comes first.  Only what it doesn't
        disprove needs all rows.
        """
        found = dict.fromkeys(asked, 0)
        for share in (GROUPS, 1) if self.total > self.rows_per_part else (1,):
            left = {one: columns & ~found[one] for one, columns in asked.items() if columns & ~found[one]}
            for deal in self.deals(left):
                for row in self.differing(deal, share).collect():
                    found[row["columns"]] |= 1 << row["place"]
        return found

    def differing(self, tests: list[tuple[int, int]], share: int = 1) -> DataFrame:
        """Those of the tests, each a set and a column, in which rows that agree on the set differ in the column."""
        shared = [f"c{place}" for place in places(shared_columns(tests))]
        others = [place for place, name in enumerate(self.rows.columns) if name not in shared]
        taken = self.rows.filter(F.pmod(F.xxhash64(*shared), F.lit(share)) == 0) if share > 1 else self.rows
        # A task holds one group per row and test, which takes about as much memory as two rows.
        parts = max(1, math.ceil(2 * len(tests) * self.total / share / self.rows_per_part))
        cells = [F.struct(F.lit(one).alias("columns"), F.lit(place).alias("place"), F.xxhash64(f"c{place}").alias("value"),
                          *[F.when(F.lit(bool(one >> other & 1)), F.col(f"c{other}")).alias(f"own{other}") for other in others])
                 for one, place in tests]
        groups = (taken.repartition(parts, *shared).select(*shared, F.inline(F.array(*cells)))
                  .groupBy(*shared, "columns", "place", *[f"own{other}" for other in others]))
        return groups.agg((F.min("value") != F.max("value")).alias("differs")).filter("differs").select("columns", "place").distinct()


def undetermined_by_the_rest(df: DataFrame, rows_per_part: int = ROWS_PER_PART, dealer: Dealer | None = None) -> dict[int, int]:
    """For each set of all columns but one: that column, if two rows differ in it alone.

    Of two halves of the columns, each such set includes one as a whole.  So two
    shuffles serve all sets.  Both halves get columns of many values.
    """
    dealer, everything = dealer or Dealer.of(df, rows_per_part), (1 << len(df.columns)) - 1
    by_values = sorted(places(everything), key=lambda place: -dealer.values[place])
    return dealer.undetermined({everything & ~(1 << place): 1 << place for place in by_values[::2] + by_values[1::2]})


def undetermined(rows: DataFrame, width: int, sets: list[int], share: int = 1) -> dict[int, int]:
    """For each set of columns, those that differ between two rows which agree on the set.

    Sets are bit masks.  With a ``share`` above 1 only one of so many groups, and
    one of so many rows, are compared: all that is found then holds, but more may.
    """
    names = [f"v{place}" for place in range(width)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (column.flatten().to_numpy().reshape(-1, width) for column in batch.columns)
            chosen = np.bitwise_xor.reduce(b, axis=1) % share == 0
            for one in sets:
                columns = [place for place in range(width) if one >> place & 1]
                group_a, group_b = (np.bitwise_xor.reduce(values[:, columns], axis=1) for values in (a, b))
                taken = np.flatnonzero(chosen | (group_b % share == 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(taken), one, np.int64)), pa.array(group_a[taken]), pa.array(group_b[taken]),
                     *[pa.nulls(len(taken), pa.int64()) if place in columns else pa.array(a[taken, place]) for place in range(width)]],
                    names=["columns", "a", "b", *names])  # a set's own columns are equal within a group

    grouped = (rows.mapInArrow(spread, "columns long, a long, b long, " + ", ".join(f"{name} long" for name in names))
               .groupBy("columns", "a", "b").agg(*[(F.min(name) != F.max(name)).alias(name) for name in names]))
    differing = sum((F.when(F.col(name), F.lit(1 << place)).otherwise(0) for place, name in enumerate(names)), F.lit(0).cast("bigint"))
    # One row per set of columns.
    found = grouped.select("columns", differing.alias("differing")).groupBy("columns").agg(F.bit_or("differing").alias("differing")).collect()
    return {one: 0 for one in sets} | {row["columns"]: row["differing"] for row in found}


def keys_and_dependencies(df: DataFrame, share: int = SHARE, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The smallest keys of a table and, per column, the smallest sets that determine it.

    Returns ``kind`` (``key`` or ``dependency``), ``determinant`` (column names
    joined by commas, empty for the empty set) and ``dependent`` (NULL for keys).
    Repeated rows count once and NULL equals NULL.  A table of at most one
    distinct row has the empty set as its key.

    What two rows disprove for a set of columns is disproved for its subsets
    too.  So the largest sets, and then a share of the groups for the others,
    rule out most sets.  What is left is tested over all rows, small sets first.
    """
    width = len(df.columns)
    if not 0 < width <= MOST_COLUMNS:
        raise ValueError(f"a search needs 1 to {MOST_COLUMNS} columns, not {width}")
    rows, dealer, everything = hashed_rows(df), Dealer.of(df, rows_per_part), (1 << width) - 1
    by_size = sorted(range(everything), key=int.bit_count)
    # For each set, the columns that it is known not to determine, and those that a smaller one determines.
    refuted, known = np.zeros(1 << width, np.int64), np.zeros(1 << width, np.int64)
    masks = np.arange(1 << width)

    def note(found: dict[int, int]) -> None:
        for one, columns in found.items():
            refuted[masks & ~one == 0] |= columns

    def unsure(sets: Iterable[int]) -> dict[int, int]:
        """Those of the sets that may determine more columns, with these columns."""
        left = {one: everything & ~(one | int(refuted[one] | known[one])) for one in sets}
        return {one: columns for one, columns in left.items() if columns}

    done = undetermined_by_the_rest(df, rows_per_part, dealer) if width > 1 else undetermined(rows, width, [0])
    note(done)
    if others := [one for one in unsure(by_size) if one not in done]:
        note(undetermined(rows, width, others, share))
    dependencies = []
    for size in range(width):
        level = unsure(one for one in by_size if one.bit_count() == size)
        untested = {one: columns for one, columns in level.items() if one not in done}
        # Sets of few values are combined where the rows are read; a small table needs no dealing.
        dealt = {one: columns for one, columns in untested.items() if dealer.total > rows_per_part and dealer.spreads(one)}
        note(dealer.undetermined(dealt))
        if combined := [one for one in untested if one not in dealt]:
            note(undetermined(rows, width, combined))
        for one, new in unsure(level).items():
            dependencies += [(one, place) for place in places(new)]
            known[masks & one == one] |= new
    keys = [int(one) for one in masks[(masks | known) == everything]]
    smallest = [one for one in keys if not any(other != one and other & one == other for other in keys)]
    names = lambda one: ",".join(name for place, name in enumerate(df.columns) if one >> place & 1)
    return df.sparkSession.createDataFrame(
        [("key", names(one), None) for one in smallest] + [("dependency", names(one), df.columns[place]) for one, place in dependencies],
        "kind string, determinant string, dependent string")
