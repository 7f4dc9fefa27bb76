"""The trie of conversation prefixes: what conversations share from their first turn on.

A conversation is dealt into blocks of a few turns, with one column per place
in the block.  ROLLUP over these columns gives every prefix of a block in one
aggregation, and ``grouping_id`` tells how long the prefix is.  A later block
is also grouped by the node where the block before it ends, so conversations
of any length take the same single pass.

A node is named by its depth and two 64-bit sums (exclusive or) of the hashes
of its turns and their places, which rows of either side can work out alone.
Each node belongs to its smallest conversation.  The nodes of one conversation
are then the lower end of its path, so the total of a subtree is that of all
its members less what the node's own conversation has above the node; this
turns subtree totals into a second ROLLUP.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.joins import attach
from tollbook.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Turns in a block, each with its own columns in the ROLLUP.
SLOTS = 4
#: A long conversation is numbered in spans of so many turn numbers, each in a task of its own.
SPAN = 1000
NODE = ["depth", "x", "y"]


def earlier_totals(rows: DataFrame, group: str, order: list[str], totals: dict[str, tuple]) -> DataFrame:
    """``rows`` with totals over the earlier rows of their group.

    ``totals`` maps a new column to an aggregate function, the column it reads
    and the way to join two results.  ``order`` starts with a whole number;
    nulls come first.  Groups are dealt in spans of that number, and what a
    span needs from earlier ones is found on one row per span.
    """
    span = F.coalesce(F.floor(F.col(order[0]) / SPAN), F.lit(-(1 << 62))).cast("long")
    rows = rows.withColumn("_span", span)
    spans = rows.groupBy(group, "_span").agg(*[function(column).alias(name) for name, (function, column, _) in totals.items()])
    before = Window.partitionBy(group).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(group, "_span", *[function(F.col(name)).over(before).alias(f"_{name}") for name, (function, _, _) in totals.items()])
    rows = rows.join(carried.where(F.col(f"_{next(iter(totals))}").isNotNull()), [group, "_span"], "left")
    within = Window.partitionBy(group, "_span").orderBy(*[F.asc_nulls_first(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    made = {name: join(F.coalesce(function(column).over(within), F.lit(0)), F.coalesce(f"_{name}", F.lit(0))) for name, (function, column, join) in totals.items()}
    return rows.withColumns(made).drop("_span", *[f"_{name}" for name in totals])


def add(a: Column, b: Column) -> Column:
    return a + b


def differ(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def place_hashes(depth: Column, a: Column, b: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at a place; their sums along a path name its nodes."""
    return F.xxhash64(depth.cast("long"), a, b), F.xxhash64(b, depth.cast("long"), a)


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block: ids and words of its turns by place, and the node before the block.

    A conversation without turns has one empty block.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    half = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        half(1).alias("a"), half(16).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("w"), F.lit(1).cast("long").alias("one"),
    )
    slim = materialize(slim, "turns")
    placed = earlier_totals(slim, "conv_id", ["turn", "a", "b"], {"place": (F.sum, "one", add)})
    x, y = place_hashes(F.col("place") + 1, F.col("a"), F.col("b"))
    placed = placed.select("conv_id", F.floor(F.col("place") / SLOTS).alias("block"), (F.col("place") % SLOTS).alias("slot"), "a", "b", "w", x.alias("x"), y.alias("y"))
    slots = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i + 1}") for i in range(SLOTS) for c in "abw"]
    blocks = placed.groupBy("conv_id", "block").agg(*slots, F.count(F.lit(1)).alias("turns"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    blocks = earlier_totals(blocks, "conv_id", ["block"], {"key_x": (F.bit_xor, "x", differ), "key_y": (F.bit_xor, "y", differ)})
    every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    empty = every.join(slim.select("conv_id"), "conv_id", "left_anti")
    zeros = [F.lit(0).cast("long").alias(c) for c in ("block", "turns", "x", "y", "key_x", "key_y")]
    return materialize(blocks.unionByName(empty.select("conv_id", *zeros), allowMissingColumns=True), "turn-blocks")


def roll_up(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the members of each node, with the node's name, its parent's and the words of its last turn."""
    places = range(1, SLOTS + 1)
    rolled = blocks.sparkSession.sql(
        f"""SELECT *, {SLOTS} - bit_count(left_out) DIV 3 AS level FROM (
              SELECT block, key_x, key_y, {", ".join(f"a{i}, b{i}, w{i}" for i in places)}, grouping_id() AS left_out, {totals}
              FROM {{blocks}}
              GROUP BY block, key_x, key_y, ROLLUP ({", ".join(f"(a{i}, b{i}, w{i})" for i in places)}))""",
        blocks=blocks,
    )
    # A block shorter than the prefix has nulls at its end, and the node before a later block is counted in the block where it ends.
    filled = reduce(add, [F.col(f"a{i}").isNotNull().cast("int") for i in places])
    rolled = rolled.where((F.col("level") == filled) & ((F.col("level") > 0) | (F.col("block") == 0)))
    hashes = [place_hashes(F.col("block") * SLOTS + i, F.col(f"a{i}"), F.col(f"b{i}")) for i in places]
    turns = [[F.when(F.col(f"a{i}").isNotNull(), hashes[i - 1][way]) for i in places] for way in (0, 1)]
    name = [reduce(differ, [F.coalesce(t, F.lit(0)) for t in turns[way]], F.col(key)) for way, key in ((0, "key_x"), (1, "key_y"))]
    last = [F.coalesce(*reversed(turns[way]), F.lit(0)) for way in (0, 1)]
    made = [c for c in rolled.columns if c not in {"block", "key_x", "key_y", "left_out", "level", *(f"{c}{i}" for c in "abw" for i in places)}]
    return rolled.select(
        (F.col("block") * SLOTS + F.col("level")).cast("long").alias("depth"), name[0].alias("x"), name[1].alias("y"),
        differ(name[0], last[0]).alias("parent_x"), differ(name[1], last[1]).alias("parent_y"),
        F.coalesce(*[f"w{i}" for i in reversed(places)], F.lit(0)).alias("words"), *made,
    )


def end_digests(blocks: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, in ascending order and joined by commas.

    Ids are first joined in groups of at most 1,000 neighbours; the digest of a
    node then reads these groups one after another.
    """
    ends = blocks.groupBy("conv_id").agg(F.sum("turns").alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / 1000).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *own, ids in zip(*[batch[c].tolist() for c in NODE], batch["ids"]):
                if own != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(digest, "depth long, x long, y long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix, the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken in ascending order of ``turn``, null first;
    equal numbers are put in an order that depends on role and text alone, and
    repeated rows are turns of their own.  Null roles and texts are empty.
    Rows without ``conv_id`` belong to no conversation.  ``conversations`` may
    name further conversations, which have no turns.

    A prefix is named by ``conv_id``, the smallest conversation that starts
    with it, and its ``depth`` in turns.  ``n_convs`` conversations start with
    it, ``n_children`` prefixes are one turn longer, and ``n_leaves`` prefixes
    from here on have no longer one.  ``saved_tokens`` are the words that need
    not be stored or computed again when each prefix from here on is kept once.
    ``ends_sha256`` tells which conversations end here.  Without conversations
    there are no rows.
    """
    blocks = turn_blocks(turns, turns if conversations is None else conversations)
    nodes = materialize(roll_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id"), "prefixes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("words")})
    nodes = materialize(nodes.drop("words"), "prefixes")

    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    below = attach(nodes.where("depth > 0"), parents, ["depth", "parent_x", "parent_y"], "_n").drop("_n")
    placed = below.unionByName(nodes.where("depth = 0"), allowMissingColumns=True).drop("parent_x", "parent_y")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    totals = roll_up(blocks.join(owned, "conv_id", "left"), "coalesce(sum(saved), 0) AS all_saved, coalesce(sum(leaves), 0) AS n_leaves")
    placed = earlier_totals(placed, "conv_id", ["depth"], {"above": (F.sum, "saved", add)})
    whole = placed.join(totals.select(*NODE, "all_saved", "n_leaves"), NODE).join(end_digests(blocks), NODE, "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
