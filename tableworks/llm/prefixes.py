"""The trie of shared conversation beginnings, found by hashing blocks of turns before single turns."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.llm.batches import stored
from tableworks.llm.ordering import number_in_order, run_starts

#: Turns hashed together.
BLOCK = 8
#: Blocks of one conversation that one task adds up; longer conversations are added up in two steps.
SPAN = 1_000
#: A path is named by 128 bits: the exclusive or of the hashes of its turns, each taken with its place.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def accumulate(rows: DataFrame, columns: dict[str, str], combine: Callable[[str], Column], backwards: bool = False) -> DataFrame:
    """For each block of a conversation, combine a column over the blocks before it, or after it if ``backwards``.

    ``columns`` names the column for each new one.
    """
    along = lambda name: F.desc(name) if backwards else F.asc(name)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("span", F.floor(F.col("block") / SPAN))
    totals = rows.groupBy("conv_id", "span").agg(*[combine(old).alias(f"_{new}") for new, old in columns.items()])
    carried = totals.select("conv_id", "span", *[combine(f"_{new}").over(before("conv_id").orderBy(along("span"))).alias(f"_{new}")
                                                 for new in columns]).dropna(subset=[f"_{new}" for new in columns])
    near = rows.withColumns({new: combine(old).over(before("conv_id", "span").orderBy(along("block"))) for new, old in columns.items()})
    # Nothing is carried but in conversations of more than one span.
    both = lambda new: combine_two(combine, F.coalesce(new, F.lit(0)), F.coalesce(f"_{new}", F.lit(0)))
    return (near.join(carried, ["conv_id", "span"], "left").withColumns({new: both(new) for new in columns})
            .drop("span", *[f"_{new}" for new in columns]))


def combine_two(combine: Callable[[str], Column], one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other) if combine is F.bit_xor else one + other


def hash_blocks(turns: DataFrame) -> DataFrame:
    """Every conversation's blocks, with the ``path`` that leads to the end of each and the one ``before`` it."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digests = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.char_length(text).cast("long").alias("chars"))
    placed = number_in_order(digests, "conv_id", ["turn", "a", "b"]).select(
        "conv_id", F.floor(F.col("place") / BLOCK).alias("block"),
        F.struct("place", F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"), "chars").alias("turn"))
    blocks = placed.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"),
                                                    F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"))
    return accumulate(blocks, {"before_a": "a", "before_b": "b"}, F.bit_xor).selectExpr(
        "conv_id", "block", "turns", "named_struct('a', before_a, 'b', before_b) AS before",
        "named_struct('a', a ^ before_a, 'b', b ^ before_b) AS path")


def trie_nodes(groups: DataFrame) -> DataFrame:
    """All nodes below the root, from the distinct blocks with their ``n_convs`` and smallest ``conv_id``.

    A block without siblings holds a chain of nodes with its own members. Only
    where siblings diverge are their turns compared one by one.
    """
    alone = (groups.groupBy("before").agg(F.count("*").alias("siblings"), F.max("path").alias("path"))
             .filter("siblings = 1").select("path", F.lit(True).alias("alone")))
    steps = (groups.join(alone, "path", "left")
             .select("conv_id", "n_convs", "alone", "turns", "paths", F.posexplode("paths").alias("i", "path"))
             .selectExpr("path", "conv_id", "n_convs", "alone", "turns[i].place + 1 AS depth", "turns[i].chars AS chars",
                         "named_struct('a', path.a ^ turns[i].a, 'b', path.b ^ turns[i].b) AS parent", "slice(paths, 1, i + 1) AS above"))
    same = ["depth", "chars", "parent", "above"]
    merged = steps.filter("alone IS NULL").groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *[F.any_value(name).alias(name) for name in same])
    return merged.unionByName(steps.filter("alone").select(merged.columns))


def subtree_sums(nodes: DataFrame, blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node's subtree, by ``path``.

    Each node counts for its smallest conversation, which passes through all
    nodes above it. What a conversation counts for in later blocks is added to
    each of its blocks; inside a block, a node adds to the few nodes above it.
    """
    sums = ["n_leaves", "saved_tokens"]
    counted = nodes.filter("n_leaves > 0 OR saved_tokens > 0")
    own = counted.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(*[F.sum(s).alias(s) for s in sums])
    passing = blocks.select("conv_id", "block", "path").join(own, ["conv_id", "block"], "left").fillna(0, sums)
    later = (accumulate(passing, {f"later_{s}": s for s in sums}, F.sum, backwards=True)
             .groupBy("path").agg(*[F.sum(f"later_{s}").alias(s) for s in sums]).filter("n_leaves > 0 OR saved_tokens > 0"))
    below = groups.select("path", "paths").join(later, "path").select(F.explode("paths").alias("path"), *sums)
    inside = counted.select(F.explode("above").alias("path"), *sums)
    return below.union(inside).groupBy("path").agg(*[F.sum(s).alias(s) for s in sums])


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each path, as ``path`` and ``ends_sha256``.

    Ids are first joined in pieces along their order, wherever they lie; the
    pieces of a path then stream through one hash.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (column.to_numpy() for column in batch.columns)
            starts = run_starts(a, b)
            texts = [",".join(map(str, run.tolist())) for run in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]),
                                              pa.array(texts, pa.string())], names=["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digester = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
                if (a, b) == path:
                    digester.update(b",")
                else:
                    done += [(*path, digester.hexdigest())] if path else []
                    path, digester = (a, b), hashlib.sha256()
                digester.update(ids.encode())
            yield rows(done)
        yield rows([(*path, digester.hexdigest())] if path else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        a, b, digests = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                          names=["a", "b", "ends_sha256"])

    pieces = (ends.select("path.a", "path.b", F.col("conv_id").cast("long")).repartitionByRange("a", "b", "conv_id")
              .sortWithinPartitions("a", "b", "conv_id").mapInArrow(join, "a long, b long, first long, ids string"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("path"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` (the smallest that starts so), ``depth`` (its turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that need no second reading when each
    beginning is read once, over the subtree) and ``ends_sha256``, a digest of
    the ids of the conversations that end there.

    Turns are ordered by ``turn``, null first; turns of one number follow in an
    order that depends on their content alone. A null role or text is an empty
    one. Rows without ``conv_id`` belong to no conversation. ``conversations``
    may list further ids, of conversations without turns. Without any
    conversation there is no row. Other columns are not read.
    """
    blocks = stored(hash_blocks(turns), "turn-blocks")
    groups = stored(blocks.groupBy("path").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("before").alias("before"), F.any_value("turns").alias("turns"),
    ).withColumn("paths", F.expr("""transform(turns, (turn, i) -> aggregate(slice(turns, 1, i + 1), before,
        (path, one) -> named_struct('a', path.a ^ one.a, 'b', path.b ^ one.b)))""")), "block-groups")
    plain = stored(trie_nodes(groups), "nodes")

    ends = blocks.groupBy("conv_id").agg(F.max_by("path", "block").alias("path"))
    if conversations is not None:
        turnless = conversations.select("conv_id").dropna().distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(turnless.select("conv_id", F.expr(ROOT).alias("path")))
    ends = stored(ends, "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").selectExpr(
        f"{ROOT} AS path", "conv_id", "n_convs", "0L AS depth", "0L AS chars",
        "CAST(NULL AS struct<a: bigint, b: bigint>) AS parent", f"array({ROOT}) AS above")

    children = plain.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "path")
    nodes = stored(plain.unionByName(root).join(children, "path", "left").fillna(0, ["n_children"])
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")), "family")
    below = nodes.filter("depth > 0")
    total = nodes.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    sums = subtree_sums(below, blocks, groups).unionByName(total.withColumn("path", F.expr(ROOT)))
    parents = nodes.filter("n_children > 0").selectExpr("path AS parent", "conv_id AS parent_conv_id")
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "path").join(digest_ids(ends), "path", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
