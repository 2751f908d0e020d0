"""A Merkle tree over a table's records, per source and over all sources, with a proof for every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.batches import stored
from tableworks.llm.ordering import number_in_order

#: Nodes that share a parent.
WIDTH = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One step towards the root: the digests left and right of a node, each joined to one string.
NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 over each field's length in bytes and value, so that no two records have the same input; null is ``-``."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the record's neighbours up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def steps_past(children: str, place: str) -> str:
    """SQL of the step that leads past the other ``children`` of the node at ``place``."""
    joined = lambda part: f"array_join(transform({part}, child -> child.digest), '')"
    return (f"named_struct('left', {joined(f'slice({children}, 1, {place})')}, "
            f"'right', {joined(f'slice({children}, {place} + 2, {WIDTH})')})")


def grow_runs(nodes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build one tree per ``tree`` from nodes numbered by ``place``, level by level.

    Returns one row per run of up to ``WIDTH`` neighbours: its ``level``,
    ``place``, ``children`` and their common ``digest``; ``last`` marks the top
    of a tree. A tree of one node has no run.
    """
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    level = nodes.join(sizes.filter("size > 1"), "tree")
    levels, number = [], 0
    while True:
        children = F.array_sort(F.collect_list(F.struct("place", "digest", *(extra if not number else ()))))
        runs = (level.groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("run")).agg(children.alias("children"))
                .select("tree", F.ceil(F.col("size") / WIDTH).alias("size"), F.lit(number).alias("level"), F.col("run").alias("place"), "children",
                        F.sha2(F.array_join(F.transform("children", lambda child: child["digest"]), ""), 256).alias("digest"))
                .withColumn("last", F.col("size") == 1))
        runs = stored(runs, "runs")
        levels.append(runs)
        level, number = runs.filter("NOT last").select("tree", "size", "place", "digest"), number + 1
        if level.isEmpty():
            break
    plain = "transform(children, child -> named_struct('place', child.place, 'digest', child.digest)) AS children"
    every = [runs.selectExpr("tree", "level", "place", plain, "digest", "last") for runs in levels]
    all_runs = every[0]
    for more in every[1:]:
        all_runs = all_runs.union(more)
    return levels[0], all_runs


def climb(runs: DataFrame) -> DataFrame:
    """The proof of every run's digest up to the top of its tree, as ``tree``, ``level``, ``place`` and ``proof``.

    Each run first holds the step to its parent. Every round joins the runs with
    themselves: a run takes over the steps of the one that it has reached, so the
    distance doubles until all have reached the top.
    """
    parents = runs.selectExpr("tree", "level - 1 AS level", "place AS up", "children")
    paths = (runs.filter("NOT last").selectExpr("tree", "level", "place", f"place div {WIDTH} AS up")
             .join(parents, ["tree", "level", "up"])
             .selectExpr("tree", "level", "place", "level + 1 AS up_level", "up",
                         f"array({steps_past('children', f'place % {WIDTH}')}) AS proof"))
    tops = runs.filter("last").selectExpr("tree", "level", "place", f"{NO_STEPS} AS proof")
    while True:
        paths = stored(paths, "paths")
        reached = paths.selectExpr("tree", "level AS up_level", "place AS up", "up_level AS next_level", "up AS next", "proof AS more")
        moving = paths.join(reached, ["tree", "up_level", "up"], "left")
        if moving.filter("next IS NOT NULL").isEmpty():
            return paths.select("tree", "level", "place", "proof").union(tops)
        paths = moving.selectExpr("tree", "level", "place", "coalesce(next_level, up_level) AS up_level", "coalesce(next, up) AS up",
                                  f"concat(proof, coalesce(more, {NO_STEPS})) AS proof")


def prove(nodes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add each node's ``proof`` and its tree's ``top`` to ``tree``, ``place``, ``digest`` and the ``extra`` columns.

    Neighbours travel as one row with the proof of their common parent, and
    part only at the end.
    """
    lowest, runs = grow_runs(nodes, extra)
    tops = runs.filter("last").select("tree", F.col("digest").alias("top"))
    proofs = climb(runs).filter("level = 0").drop("level")
    own = lowest.select("tree", "place", "children").join(proofs, ["tree", "place"]).join(tops, "tree")
    step = steps_past("children", "i")
    parted = own.select("tree", "top", "children", "proof", F.posexplode("children").alias("i", "child")).selectExpr(
        "tree", "child.place", "child.digest", *[f"child.`{name}`" for name in extra], f"concat(array({step}), proof) AS proof", "top")
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size")).filter("size = 1").select("tree")
    single = nodes.join(sizes, "tree", "left_semi").selectExpr("tree", "place", "digest", *[f"`{name}`" for name in extra],
                                                              f"{NO_STEPS} AS proof", "digest AS top")
    return parted.union(single)


def prove_records(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build the manifest of ``records`` (``doc_id``, ``source``, ``leaf``) and the proof of each.

    Adds ``subroot`` (of the record's source), ``root`` and ``proof``; columns
    named in ``extra`` stay. In each source, records are ordered by ``doc_id``,
    null first, and those that repeat an id by ``leaf``. A null source is a
    source and comes first. No records give no rows. Other columns are not read.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    plain = records.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), *extra)
    leaves = number_in_order(plain, "tree", ["doc_id", "digest"])
    proven = stored(prove(leaves, ["doc_id", *extra]), "proofs")
    subroots = proven.select("tree", F.col("top").alias("digest")).distinct().selectExpr("'' AS tree", "tree AS source", "digest")
    above = (prove(number_in_order(subroots, "tree", ["source"]), ["source"])
             .selectExpr("source AS tree", "proof AS upper", "top AS root"))
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1))
    return proven.join(above, "tree").select(
        "doc_id", source.alias("source"), F.col("digest").alias("leaf"), *extra, F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"))
