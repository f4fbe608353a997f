"""The tree of conversation prefixes, built as a burst trie.

Every turn gets a 16-byte name, and a conversation is the sequence of its turns'
names.  Conversations lie in containers under the prefix they share (Heinz et
al., 2002).  A container that holds too many different conversations bursts into
one container for each next turn.  The others are dealt to tasks, sorted, and
swept into nodes: neighbours in sorted order share the longest prefixes, so a task
keeps only the nodes on the way to the current conversation and their children.
The nodes that burst are few; they are put together from the nodes below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyline.sources.workspace import checkpoint_root

NAME = 16
#: Different conversations in a container at most, and the share of all above which it is larger.
CONTAINER, CONTAINER_SHARE = 200, 1 / 10_000
#: Neighbouring ids that are written out together.
ID_BLOCK = 4096
BATCH = 10_000
FIELDS = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


@dataclass
class _Node:
    """A prefix, with sums over the nodes below it; ``size`` is the length of its last text."""

    depth: int
    size: int
    first: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    below: list[tuple] = field(default_factory=list)

    def add(self, first: int, n: int, leaves: int = 0, saved: int = 0, children: int = 0) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n, self.leaves, self.saved, self.children = self.n + n, self.leaves + leaves, self.saved + saved, self.children + children

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.size

    def row(self, parent: int | None) -> tuple:
        return self.first, self.depth, parent, self.n, self.children, self.leaves, self.saved, self.ends


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True)


def _with_ends(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """One row for each path, with a digest of its conversation ids; the blocks of a path follow each other."""
    path = None
    for next_path, sizes, ids, n, first in blocks:
        if next_path != path:
            if path is not None:
                yield path, known, total, least, digest.hexdigest()
            path, known, total, least, digest = next_path, sizes, 0, first, hashlib.sha256()
        digest.update(("," * (total > 0) + ids).encode())
        total += n
    if path is not None:
        yield path, known, total, least, digest.hexdigest()


def _shared_turns(one: bytes, other: bytes) -> int:
    at, end = 0, min(len(one), len(other))
    while at < end and one[at : at + NAME] == other[at : at + NAME]:
        at += NAME
    return at // NAME


def _sweep(paths: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of sorted containers: their rows, and for the top of each container its path."""
    way: list[_Node] = []
    head, before = None, b""

    def close_to(depth: int) -> Iterator[tuple]:
        while way and way[-1].depth > depth:
            node = way.pop()
            node.close()
            yield from ((*row[:2], node.first, *row[3:], None) for row in node.below)
            if way:
                way[-1].add(node.first, node.n, node.leaves, node.saved, 1)
                way[-1].below.append(node.row(None))
            else:
                yield (*node.row(None), before[: node.depth * NAME])

    for own_head, path, sizes, n, first, ends in paths:
        if own_head != head:
            yield from close_to(-1)
            opened = len(own_head) // NAME
        else:
            opened = _shared_turns(before, path) + 1
            yield from close_to(opened - 1)
        head, before = own_head, path
        way += [_Node(depth, sizes[depth - 1] if depth else 0) for depth in range(opened, len(path) // NAME + 1)]
        way[-1].add(first, n)
        way[-1].ends = ends
    yield from close_to(-1)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Different conversations: path, text sizes, how many there are, smallest id, digest of the ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    named = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull(), "turn", name.alias("name"), F.length(text).alias("size")).alias("turn"))
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # Conversations without turns have only a null, which is not collected.
    ordered = named.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), ""))
    whole = ordered.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
    blocks = whole.groupBy("path", "block").agg(
        F.first("sizes").alias("sizes"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("first")
    )
    schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])
    together = blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "sizes", "ids", "n", "first")
    return together.mapInArrow(lambda b: _batches(_with_ends(_rows(b)), schema), "path binary, sizes array<int>, n bigint, first bigint, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one on.

    ``turns`` holds ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    turns are ordered by ``turn``, nulls first.  Null roles and texts count as
    empty, rows with null ``conv_id`` are passed over, and other columns are not
    read.  ``conversations`` may name further ids, for conversations without turns.
    Without any conversation there are no rows.

    A node is named by its ``depth`` (number of turns) and ``conv_id``, the
    smallest id of the conversations that begin with it; there are ``n_convs``.
    ``parent_conv_id`` is null for the root.  ``n_children`` counts the nodes one
    turn longer, ``n_leaves`` the childless ones at or below it.  ``saved_tokens``
    adds up, at and below it, the characters of each node's last text for every
    conversation but one.  ``ends_sha256`` is the digest of the ids that end here,
    in order, with commas between.

    A conversation travels as one row with 20 bytes for each turn.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = _paths(turns, conversations).checkpoint()
    limit = max(CONTAINER, int(paths.count() * CONTAINER_SHARE))
    depth, nodes = F.lit(0), {}
    while True:
        # At most one in ``limit`` of the conversations names a container here.
        level = len(next(reversed(nodes))) // NAME + 1 if nodes else 0
        inside = paths.where(depth == level)
        size = F.lit(0) if level == 0 else F.get("sizes", F.lit(level - 1))
        counts = inside.groupBy(F.substring("path", 1, level * NAME).alias("head")).agg(F.count("*").alias("n"), F.first(size).alias("size"))
        burst = {bytes(r.head): _Node(level, r["size"]) for r in counts.where(F.col("n") > limit).collect()}
        if not burst:
            break
        nodes |= burst
        bursts = (depth == level) & F.substring("path", 1, level * NAME).isin([bytearray(head) for head in burst])
        depth = F.when(bursts, level + 1).otherwise(depth)
    # A conversation that ends where a container burst lies in none.
    contained = F.length("path") >= depth * NAME
    for row in paths.where(~contained).collect():
        nodes[bytes(row.path)].add(row["first"], row.n)
        nodes[bytes(row.path)].ends = row.ends
    arrow = pa.schema(
        [(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in (f.split()[0] for f in FIELDS.split(", "))] + [("top", pa.binary())]
    )
    heads = F.substring(F.col("path"), F.lit(1), depth * NAME).alias("head")
    containers = paths.where(contained).select(heads, "path", "sizes", "n", "first", "ends").repartition("head").sortWithinPartitions("head", "path")
    swept = containers.mapInArrow(lambda b: _batches(_sweep(_rows(b)), arrow), f"{FIELDS}, top binary")
    if not nodes:
        return swept.drop("top")
    swept = swept.withColumn("above", F.substring(F.col("top"), F.lit(1), F.length("top") - NAME)).drop("top").checkpoint()
    sums = swept.where("above is not null").groupBy("above").agg(
        F.min("conv_id").alias("first"), F.sum("n_convs").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.count("*").alias("children")
    )
    for row in sums.collect():
        nodes[bytes(row.above)].add(*row[1:])
    for path, node in reversed(nodes.items()):
        node.close()
        if path:
            nodes[path[:-NAME]].add(node.first, node.n, node.leaves, node.saved, 1)
    rows = [node.row(nodes[path[:-NAME]].first if path else None) for path, node in nodes.items()]
    firsts = spark.createDataFrame([(bytearray(path), node.first) for path, node in nodes.items()], "above binary, above_first bigint")
    below = swept.join(F.broadcast(firsts), "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_first"))
    columns = [f.split()[0] for f in FIELDS.split(", ")]
    return below.select(*columns).unionAll(spark.createDataFrame(rows, FIELDS))
