"""The tree of conversation beginnings: which conversations start alike, and what sharing the start saves.

Conversations are sorted by their turns, so those with a common beginning lie side by side, and each range of the
sort holds a shard of the tree. Subtree totals travel by time-forward processing: a shard's nodes are sorted from
the deepest level up, and every node sends its totals to its parent through a priority queue that spills to disk.
Nodes at the edges of a shard may have parts in other shards. These are put together at the end, in the same way.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator
from hashlib import md5
from itertools import islice
from tempfile import TemporaryFile
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storelens.llm.texts import prepare_session
from storelens.session import scratch_dir

#: Bytes of a turn's digest in a path.
NAME = 16
#: Messages that a queue holds in memory, and rows that a task gives back at a time.
IN_MEMORY, TOGETHER = 200_000, 20_000
#: A node with its totals so far. ``ends`` conversations end here; ``edge`` nodes may have parts in other shards.
NODE = ("name binary, parent binary, depth int, size long, edge boolean, conv_id {key}, n_convs long, n_children long, "
        "n_leaves long, saved long")


class Totals(NamedTuple):
    """What a node tells its parent: its smallest conversation, and how many conversations, leaves and saved bytes lie below."""

    first: Any
    convs: int
    children: int
    leaves: int
    saved: int


class Mailbox:
    """A priority queue of messages; what does not fit into memory waits in sorted runs on disk."""

    def __init__(self, most: int = IN_MEMORY):
        self.most, self.near, self.runs = most, [], []

    @staticmethod
    def _read(file: Any) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return

    def send(self, address: tuple, message: Totals) -> None:
        heapq.heappush(self.near, (address, message))
        if len(self.near) > self.most:
            file = TemporaryFile()  # without a name, so it is gone with the task
            for item in sorted(self.near):
                pickle.dump(item, file)
            file.seek(0)
            self.near, run = [], self._read(file)
            heapq.heappush(self.runs, (next(run), len(self.runs), run))

    def take(self, address: tuple) -> Iterator[Totals]:
        """All messages to this address. Addresses are asked for in ascending order."""
        while self.near and self.near[0][0] == address:
            yield heapq.heappop(self.near)[1]
        while self.runs and self.runs[0][0][0] == address:
            (_, message), number, run = self.runs[0]
            following = next(run, None)
            if following:
                heapq.heapreplace(self.runs, (following, number, run))
            else:
                heapq.heappop(self.runs)
            yield message


def _least(ids: Iterable[Any]) -> Any:
    return min((i for i in ids if i is not None), default=None)


def pass_up(nodes: Iterable[dict], most: int = IN_MEMORY) -> Iterator[dict]:
    """The nodes with the totals of their subtrees. They come deepest first and, within a level, by name.

    Edge nodes keep what they have: their totals are not known before all shards are put together.
    """
    mail = Mailbox(most)
    for node in nodes:
        got = [*mail.take((-node["depth"], node["name"]))]
        convs = node["n_convs"] + sum(m.convs for m in got)
        node |= {"conv_id": _least([node["conv_id"], *(m.first for m in got)]), "n_convs": convs, "n_children": node["n_children"] + sum(m.children for m in got),
                 "n_leaves": node["n_leaves"] + sum(m.leaves for m in got), "saved": node["saved"] + sum(m.saved for m in got)}
        if not node["edge"]:
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved"] += (convs - 1) * node["size"]
            if node["depth"]:
                mail.send((1 - node["depth"], node["parent"]), Totals(node["conv_id"], convs, 1, node["n_leaves"], node["saved"]))
        yield node


def grow(conversations: Iterable[dict]) -> Iterator[dict]:
    """The nodes of sorted conversations (``path``, ``sizes``, ``conv_id``), without the totals of their subtrees.

    Nodes on the way to the first or the last conversation are edges: the shards beside may have them too.
    """
    way: list[tuple[dict, Any]] = []  # from the root to the latest conversation's end: nodes, and digests to go on with
    path = None
    for c in conversations:
        if c["path"] != path:
            turns = [c["path"][at : at + NAME] for at in range(0, len(c["path"]), NAME)]
            same = 0
            while same < min(len(way) - 1, len(turns)) and path[same * NAME : (same + 1) * NAME] == turns[same]:
                same += 1
            while len(way) > same + 1:
                yield way.pop()[0]
            for depth in range(len(way), len(turns) + 1):
                digest = way[-1][1].copy() if depth else md5(usedforsecurity=False)
                digest.update(turns[depth - 1] if depth else b"")
                way.append(({"name": digest.digest(), "parent": way[-1][0]["name"] if depth else None, "depth": depth, "size": c["sizes"][depth - 1] if depth else 0,
                             "edge": path is None, "conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0}, digest))
            path = c["path"]
        end = way[-1][0]
        end["conv_id"] = _least([end["conv_id"], c["conv_id"]])
        end["n_convs"] += 1
    for node, _ in reversed(way):
        yield node | {"edge": True}


def _mapped(rows: DataFrame, work: Callable[[Iterable[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``work`` over the rows of each partition, which it reads and gives back one after the other."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(row for batch in batches for row in batch.to_pylist())
        while some := [*islice(found, TOGETHER)]:
            yield pa.RecordBatch.from_pylist(some, arrow)

    return rows.mapInArrow(run, schema)


def paths(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, path, sizes): each conversation as the digests of its turns, one after the other, and their sizes in bytes.

    Turns are in ascending order, null first, and those with equal numbers in the order of their digests. Null
    roles and texts count as empty. A row without number, role and text stands for a conversation, but for no
    turn of it. Rows without a conversation id are left out. A conversation takes about 40 bytes a turn of
    one task's memory, however long its texts are.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    there = F.col(turn).isNotNull() | F.col(role).isNotNull() | F.col(text).isNotNull()
    digest = F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said))
    step = F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.octet_length(said[1]).cast("long").alias("size"))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv_id"), F.when(there, step).alias("step"))
    steps = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))


def build(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree over the result of ``paths``; a node is one distinct sequence of first turns.

    Each has a ``name`` (MD5 of its path) and ``parent`` (the parent's name), ``depth`` (turns), ``conv_id`` (the smallest
    conversation that starts so) and ``parent_conv_id``, ``n_convs`` (how many start so), ``n_children``, ``n_leaves``
    (childless nodes in its subtree) and ``saved``: the bytes that need not be repeated if every turn in
    the subtree is kept once. The root stands for the empty beginning. Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    prepare_session(spark)
    schema = NODE.format(key=conversations.schema["conv_id"].dataType.simpleString())
    up = [F.col("depth").desc(), F.col("name")]
    ordered = conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    path = scratch_dir(spark, "prefixes")
    _mapped(_mapped(ordered, grow, schema).sortWithinPartitions(*up), pass_up, schema).write.parquet(path)
    nodes = spark.read.schema(schema).parquet(path)

    # Two ways from the root for each shard at most, so one task can put them together.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    edges = nodes.where("edge").groupBy("name", "parent", "depth", "size").agg(F.lit(False).alias("edge"), F.min("conv_id").alias("conv_id"), *sums)
    top = _mapped(edges.select(*nodes.columns).coalesce(1).sortWithinPartitions(*up), pass_up, schema)
    whole = nodes.where("not edge").union(top).drop("edge", "size").checkpoint()
    parents = whole.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left")


def name_ends(conversations: DataFrame) -> DataFrame:
    """(name, conv_id): the node at which each conversation of ``paths`` ends."""
    return conversations.select(F.unhex(F.md5("path")).alias("name"), "conv_id")
