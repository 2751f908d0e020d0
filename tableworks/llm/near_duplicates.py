"""Group near-duplicate documents by a chosen-path join of their shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.llm.batches import byte_texts, chunks, stored
from tableworks.llm.components import connected_components
from tableworks.llm.passages import hash_runs, word_hashes

SHINGLE = 5
SIMILARITY = 0.75
#: Minwise tokens kept per document, two bytes each.
TOKENS = 64
#: Independent trees. A pair at the least similarity meets in the first levels of one with a chance of over two thirds.
TREES = 10
#: Levels that documents go down between two looks at the nodes.
STEP = 2
#: Nodes of at most this many documents are compared exhaustively.
NODE = 4096
#: Mean size of the parts into which a larger node is cut, and of the blocks of documents that meet every part.
PART = 2048
#: Documents of a large node that meet all others in the first tree.
ANCHORS = 32
#: Level at which nodes are compared whatever their size.
LAST_LEVEL = 32
#: Shingles whose sets a task holds at a time; two longer sets alone may take more.
GROUP_SHINGLES = 4_000_000
#: Pairs whose tokens agree less often than the similarity less this margin (almost four standard errors) are not confirmed.
MARGIN = 0.2

SETS = "doc_id long, n_shingles long, set_id long, tokens binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = (np.random.default_rng(7).integers(0, 2**32, (2, TOKENS, 1), np.uint32) | np.uint32(1))


def shingle_set(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words none."""
    words = word_hashes(text.lower().split())
    return np.unique(hash_runs(words, min(size, len(words)), int(_MIX))) if len(words) else words


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """For each of ``TOKENS`` orders of all shingles, two bytes that name the set's first one."""
    own = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(own), 4096):
        first = np.minimum(first, ((own[start:start + 4096] ^ _FACTORS[0]) * _FACTORS[1]).min(axis=1))
    return ((first * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype("<u2").tobytes()


def describe_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Each document's number of shingles, a hash of its whole set, and its minwise tokens."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = [shingle_set(text, size) for text in byte_texts(part["text"])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([set_id(own) for own in sets], pa.int64()),
                     pa.array([minwise_tokens(own) for own in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "set_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, SETS)


def set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _mixed(*values: np.ndarray) -> np.ndarray:
    total = np.uint64(0)
    for value in values:
        total = (total ^ np.asarray(value).astype(np.uint64)) * _MIX
        total = total ^ (total >> np.uint64(31))
    return total


def choose_paths(node: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The children that each row goes on to, with the row's number.

    A node picks one or two of the token places, 1 / ``similarity`` on average;
    all its documents go to the child of their own token there. A pair of that
    similarity so shares one child on average, at whatever depth.
    """
    pick = _mixed(node, np.uint64(1))
    first = (pick % np.uint64(TOKENS)).astype(np.int64)
    second = (first + 1 + ((pick >> np.uint64(16)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
    both = np.flatnonzero((pick >> np.uint64(40)) % np.uint64(1000) < 1000 * (1 / similarity - 1))
    rows, places = np.concatenate([np.arange(len(node)), both]), np.concatenate([first, second[both]])
    return rows, _mixed(node[rows], places + 1, tokens[rows, places])


def grow_trees(rows: DataFrame, similarity: float, trees: range | None = None) -> DataFrame:
    """Move every document ``STEP`` levels down, from the roots of ``trees`` or else from its ``node``."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = as_tokens(batch["tokens"])
            if trees is None:
                starts = [batch["node"].to_numpy().view(np.uint64)]
            else:
                starts = [_mixed(np.full(len(tokens), tree + 1)) for tree in trees]
            for node in starts:
                own = np.arange(len(tokens))
                for _ in range(STEP):
                    chosen, node = choose_paths(node, tokens[own], similarity)
                    own = own[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), batch["set_id"].take(pa.array(own)), batch["component"].take(pa.array(own))],
                    names=["node", "set_id", "component"])

    return rows.mapInArrow(grow, "node long, set_id long, component long")


def as_tokens(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, TOKENS)


def open_nodes(placed: DataFrame) -> DataFrame:
    """The rows of nodes that hold more than one component, with the node's ``count``; the others have no link left to find."""
    mixed = (placed.groupBy("node").agg(F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("node", "count"))
    return placed.join(mixed, "node")


def mark_outsiders(nodes: DataFrame) -> DataFrame:
    """Add ``guest``, whether a document is outside its node's largest component, and ``guests``, how many are."""
    sizes = nodes.groupBy("node", "component").agg(F.count("*").alias("size"))
    mains = (sizes.groupBy("node").agg(F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("main"))
             .select("node", F.col("main.component").alias("main"), (F.col("all") - F.col("main.size")).alias("guests")))
    return nodes.join(mains, "node").withColumn("guest", F.col("component") != F.col("main")).drop("main")


def deal(nodes: DataFrame) -> DataFrame:
    """Cut nodes of more than ``NODE`` documents into cells, so that every guest shares a cell with every document.

    The documents are dealt to parts and the guests to blocks; each part meets
    each block in a cell of its own. A smaller node is one cell.
    """
    large = F.col("count") > NODE
    number = lambda column: F.when(large, F.expr(f"{column} div {PART}")).otherwise(0)  # the last part or block
    part, block = (F.pmod(F.xxhash64("set_id", F.lit(name)), F.col(name) + 1) for name in ("parts", "blocks"))
    as_member = F.transform(F.sequence(F.lit(0).cast("long"), "blocks"), lambda other: F.xxhash64("node", part, other))
    as_guest = F.transform(F.sequence(F.lit(0).cast("long"), "parts"), lambda other: F.xxhash64("node", other, block))
    cells = F.when(large & F.col("guest"), F.array_union(as_member, as_guest)).otherwise(as_member)
    return (nodes.withColumns({"parts": number("count").cast("long"), "blocks": number("guests").cast("long")})
            .select(F.explode(cells).alias("node"), "set_id", "component"))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by ``column``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch[column].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def join_rows(label: np.ndarray, row: int, partners: np.ndarray) -> None:
    """Give the groups of a row and of its partners (a mask) one label."""
    joined = np.zeros(len(label), bool)
    joined[label[partners]] = joined[label[row]] = True
    if joined.sum() > 1:
        label[joined[label]] = joined.argmax()


def groups_of(label: np.ndarray) -> list[np.ndarray]:
    """The rows of each label that two or more have."""
    order = np.argsort(label, kind="stable")
    cuts = np.flatnonzero(np.diff(label[order])) + 1
    return [rows for rows in np.split(order, cuts) if len(rows) > 1]


def alike_groups(tokens: np.ndarray, component: np.ndarray, least: float) -> list[np.ndarray]:
    """Groups of rows connected by pairs of different components that share at least ``least`` of their tokens."""
    _, component, sizes = np.unique(component, return_inverse=True, return_counts=True)
    outside, places = np.flatnonzero(component != sizes.argmax()), np.ascontiguousarray(tokens.T)
    label, tile = np.arange(len(tokens)), max(1, 2**22 // tokens.size)
    for start in range(0, len(outside), tile):
        rows = outside[start:start + tile]
        same = (places[:, rows, None] == places[:, None]).sum(axis=0, dtype=np.uint8)
        near = (same >= least * TOKENS) & (component[rows, None] != component)
        for at in np.flatnonzero(near.any(axis=1)):
            join_rows(label, rows[at], near[at])
    return groups_of(label)


def bounded_groups(sizes: np.ndarray, limit: int = GROUP_SHINGLES) -> Iterator[np.ndarray]:
    """Cut a group so that every pair of its rows is in a group of about ``limit`` shingles at most."""
    part = np.cumsum(sizes) // max(1, limit // 2) if sizes.sum() > limit else np.zeros(len(sizes), np.int64)
    names = np.unique(part)
    for place, one in enumerate(names):
        for other in names[place + 1:] if len(names) > 1 else names:
            yield np.flatnonzero((part == one) | (part == other))


def compare_tokens(cells: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare the documents of each cell by their tokens; the ones that seem alike form a candidate group.

    A group is named by its members, so one that several trees find is one group.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_groups(batches, "node"):
            ids, sizes = cell["set_id"].to_numpy(), cell["n_shingles"].to_numpy()
            for alike in alike_groups(as_tokens(cell["tokens"]), cell["component"].to_numpy(), similarity - MARGIN):
                alike = alike[np.argsort(ids[alike])]
                for some in bounded_groups(sizes[alike]):
                    members = ids[alike[some]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(members), set_id(members))), pa.array(members)],
                                                     names=["node", "set_id"])

    return (cells.join(sets.select("set_id", "n_shingles", "tokens"), "set_id")
            .repartition("node").sortWithinPartitions("node").mapInArrow(compare, "node long, set_id long").distinct())


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(shingles[order]) != 0]))
    counts = np.diff(np.append(starts, len(order)))
    both = np.zeros((len(sets), len(sets)), np.float32)
    often = counts > max(2, len(sets) // 32)
    for count in np.unique(counts[(counts > 1) & ~often]):  # rare shingles: add up the pairs of their owners
        owners = owner[order[starts[counts == count][:, None] + np.arange(count)]]
        for some in np.array_split(owners, 1 + owners.size * count // 2**20):
            np.add.at(both, (some[:, :, None], some[:, None]), 1)
    column = np.repeat(np.where(often, np.cumsum(often) - 1, -1), counts)
    for first in range(0, int(often.sum()), 1024):  # frequent ones: multiply their columns
        some = (column >= first) & (column < first + 1024)
        holds = np.zeros((len(sets), 1024), np.float32)
        holds[owner[order[some]], column[some] - first] = 1
        both += holds @ holds.T
    return both


def confirm_links(groups: DataFrame, docs: DataFrame, first: DataFrame, size: int, similarity: float) -> DataFrame:
    """Compare the full sets of each candidate group; return enough links to connect all that are similar.

    Each group links its similar members through one that differs from group to
    group, so a document in many groups doesn't collect all their links.
    """
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (part for batch in batches for part in chunks(batch, "text"))
        for group in whole_groups(small, "node"):
            found = {}
            for name, text in zip(group["set_id"].to_pylist(), group["text"].to_pylist()):
                own = shingle_set((text or "").encode(), size)
                if set_id(own) == name:
                    found[name] = own
            if len(found) < 2:
                continue
            ids, sizes = np.array(list(found)), np.array([len(own) for own in found.values()])
            both, label = shared_shingles(list(found.values())), np.arange(len(ids))
            for row in range(len(ids)):
                join_rows(label, row, 100 * both[row].astype(np.int64) >= percent * (sizes[row] + sizes - both[row].astype(np.int64)))
            name = group["node"][0].as_py()
            for linked in groups_of(label):
                lead = ids[linked[name % len(linked)]]
                others = ids[linked][ids[linked] != lead]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), lead)), pa.array(others)], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text")
    return (texts.join(groups.join(first, "set_id").hint("shuffle_hash"), "first_id").select("node", "set_id", "text")
            .repartition("node").sortWithinPartitions("node").mapInArrow(confirm, "a long, b long"))


def find_links(sets: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links that connect all similar sets, as ``a`` and ``b``.

    The first tree links most copies. From then on only nodes that hold several
    components can have a link left to find, and only pairs across components
    are compared. The other trees branch until their nodes are small, or until all but a few
    documents of a node are one component; those few then meet all the others.
    """
    first = sets.select("set_id", "first_id")
    single = sets.withColumn("component", F.col("set_id"))
    nodes = open_nodes(stored(grow_trees(single, similarity, range(1)), "paths"))
    anchor = F.pmod(F.xxhash64("node", "set_id"), F.greatest(F.lit(1), F.expr(f"count div {ANCHORS}"))) == 0
    cells = deal(nodes.withColumns({"guest": anchor, "guests": F.lit(0)}))
    groups = stored(compare_tokens(cells, sets, similarity), "groups")
    labels = connected_components(confirm_links(groups, docs, first, size, similarity)).toDF("set_id", "component")
    rows = stored(sets.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
                  .select("set_id", "component", "tokens"), "linked-sets")
    trees, level, candidates = range(1, TREES), 0, None
    while trees or not rows.isEmpty():
        nodes = stored(open_nodes(stored(grow_trees(rows, similarity, trees), "paths")), "nodes")
        trees, level = None, level + STEP
        large = stored(mark_outsiders(nodes.filter(F.col("count") > NODE)), "large-nodes")
        few = (F.col("guests") <= PART) if level < LAST_LEVEL else F.lit(True)
        small = nodes.filter(F.col("count") <= NODE).withColumns({"guests": F.lit(0).cast("long"), "guest": F.lit(False)})
        cells = deal(small.unionByName(large.filter(few)))
        found = stored(compare_tokens(cells, sets, similarity), "groups")
        candidates = found if candidates is None else candidates.union(found)
        rows = large.filter(~few).select("node", "set_id", "component").join(sets.select("set_id", "tokens"), "set_id")
    found = confirm_links(candidates.distinct(), docs, first, size, similarity)
    return stored(labels.toDF("a", "b").filter("a <> b").union(found), "links")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """Link documents whose shingle sets have at least this Jaccard similarity, and name each linked group.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, the document's own included) and ``kept``
    (true for that document). Shingles are runs of ``shingle`` words, split at
    ASCII white space, with A-Z in lower case. Documents without words or
    without id are linked with nothing and kept. Rows that repeat an id are one
    document. Other columns are not read.

    Equal sets count as one from the start, so copies are never compared. Of the
    others, the trees find a link with high probability; every link is confirmed
    on the full sets.
    """
    described = stored(describe_sets(docs, shingle), "shingle-sets")
    sets = stored(described.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
                  .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.max("tokens").alias("tokens")),
                  "distinct-sets")
    links = find_links(sets, docs, shingle, similarity)
    first = sets.select("set_id", "first_id")
    named = (links.join(first.toDF("a", "a_id"), "a").join(first.toDF("b", "b_id"), "b")
             .selectExpr("a_id AS a", "b_id AS b").filter("a <> b"))
    components = connected_components(named).toDF("first_id", "component")
    labels = first.join(components, "first_id", "left").selectExpr("set_id", "coalesce(component, first_id) AS component")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.col("component")).otherwise(F.col("doc_id"))
    return (described.drop("tokens").join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
