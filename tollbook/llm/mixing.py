"""Mixing of sources to target weights by Sainte-Laguë apportionment.

The words of the mix are given to the sources one at a time, each to the source
with the highest quotient of its target by 1, 3, 5, ...  A source gives all its
documents as often as its number of words allows; the words that are left are
given by the same quotients to bundles of its shards, and from these to the
shards.  A shard then supplies its number of words from a seeded place in a
seeded order of its documents.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.session import materialize
from tollbook.sources.tables import read_table

#: Weights of the sources in code-point order, repeated.
WEIGHTS = (1, 2, 3)
#: Times that a mix may use a source's words, at most.
MOST_REPEATS = 3
#: Documents of a source in one of its shards, about.
SHARD_ROWS = 1000
#: Shards of a source that share out words in one task.
BUNDLE = 1000
WORD = r"[^\x20\x09-\x0D]+"
SEED = 20_260_601


def apportion(weights: list[float], seats: int, most: list[int] | None = None) -> list[int]:
    """Seats for each weight, up to its ``most``, by highest quotients weight / 1, / 3, / 5, ...; ties go to the earlier one."""
    total, most = math.fsum(weights), most or [seats] * len(weights)
    if total <= 0 or seats <= 0:
        return [0] * len(weights)
    # Whoever has a quotient above this bound gets that seat in any case; the rest is given out singly.
    given = [min(math.floor(w * max(seats - len(weights), 0) / total + 0.5), m) for w, m in zip(weights, most)]
    queue = [(-w / (2 * n + 1), i) for i, (w, n, m) in enumerate(zip(weights, given, most)) if w > 0 and n < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * given[i] + 1), i))
    return given


def capped_targets(sizes: list[int], weights: list[float], most_repeats: float = MOST_REPEATS) -> list[float]:
    """Shares of the total size by weight; what is above a source's cap is shared again among the others."""
    total, targets, free = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while free:
        weight = math.fsum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight > most_repeats * sizes[i]}
        for i in over or free:
            targets[i] = float(most_repeats * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        free -= over
        left = total - math.fsum(targets[i] for i in range(len(sizes)) if i not in free)
    return targets


def counted(docs: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """``columns`` of each row as ``doc``, with its ``origin``, its number of words and its place in the seeded order."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
    )


def dealt(parts: DataFrame, within: list[str], by: str) -> DataFrame:
    """``parts`` with the ``rest`` of their group shared out among them by ``held``, in the order of ``by``."""

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(by)
        held = group["held"].tolist()
        return group.assign(rest=apportion(held, int(group["rest"].iloc[0]), held))

    return parts.groupBy(*within).applyInPandas(deal, parts.schema)


def taken_words(docs: DataFrame, columns: list[str], seed: int, shard_rows: int) -> DataFrame:
    """Each row's ``columns`` as ``doc``, with the columns that ``mix_sources`` describes."""
    spark, whole = docs.sparkSession, "text" in columns
    rows = materialize(counted(docs, ["doc_id"], seed), "word-counts")

    # One row per source reaches the driver, where the targets are shared out.
    sources = rows.groupBy("origin").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sources.sort(key=lambda r: (r["origin"] == "", r["origin"]))
    sizes = [r["size"] for r in sources]
    targets = capped_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    quotas = apportion(targets, sum(sizes), [MOST_REPEATS * size for size in sizes])
    table = pd.DataFrame({
        "origin": [r["origin"] for r in sources], "source_size": sizes, "target": targets,
        "rounds": [quota // max(size, 1) for quota, size in zip(quotas, sizes)],
        "rest": [quota % max(size, 1) for quota, size in zip(quotas, sizes)],
        "shards": [math.ceil(r["n"] / shard_rows) for r in sources],
    })
    per_source = F.broadcast(spark.createDataFrame(table, "origin string, source_size long, target double, rounds long, rest long, shards long"))

    def sharded(rows: DataFrame) -> DataFrame:
        return rows.join(per_source, "origin").withColumn("shard", F.expr("pmod(xxhash64(order), shards)"))

    shards = sharded(rows).groupBy("origin", "shard", "rest").agg(F.sum("size").alias("held")).withColumn("bundle", F.expr(f"shard div {BUNDLE}"))
    bundles = dealt(shards.groupBy("origin", "bundle", "rest").agg(F.sum("held").alias("held")), ["origin"], "bundle")
    shards = shards.drop("rest").join(bundles.drop("held"), ["origin", "bundle"])
    supplies = dealt(shards, ["origin", "bundle"], "shard").selectExpr("origin", "shard", "held AS shard_size", "rest")
    # A shard's words lie on a circle; after the whole rounds, the mix takes the arc [first, first + rest).
    supplies = supplies.withColumn("first", F.pmod(F.xxhash64(F.lit(seed), "origin", "shard"), F.expr("greatest(shard_size, 1)")))

    before = Window.partitionBy("origin", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = sharded(counted(docs, columns, seed) if whole else rows).drop("rest")
    placed = placed.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0))).join(supplies, ["origin", "shard"])
    placed = placed.selectExpr(
        "doc", "size", "source_size", "target", "rounds", "begin", "first",
        "greatest(least(begin + size, first + rest) - greatest(begin, first), 0) AS straight",
        "greatest(least(begin + size, first + rest - shard_size) - begin, 0) AS wrapped",
    )
    return placed.selectExpr(
        "doc", "size", "source_size", "target",
        "rounds * size + straight + wrapped AS taken",
        "IF(straight > 0 AND wrapped = 0, greatest(first - begin, 0), 0) AS part_from",
        "IF(size = 0, 0, (straight + wrapped) % size) AS part_words",
    )


def mix_sources(docs: DataFrame, seed: int = SEED, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (of its source), ``taken``, and ``part_from`` and ``part_words``: besides
    taking the document ``taken`` div ``size`` times, the mix takes so many of
    its words from that word on.  A null source is a source of its own, null
    and empty texts have size 0, and of repeated rows each counts.
    """
    return taken_words(docs, ["doc_id"], seed, shard_rows).select("doc.doc_id", "size", "source_size", "target", "taken", "part_from", "part_words")


def mix_documents(docs: DataFrame, seed: int = SEED, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document comes as often as the mix takes it whole; where it takes only
    some of its words, these come as one more row, joined by single spaces.
    Rows without an id or with the id of another row are documents of their own.
    """
    rows = taken_words(docs, docs.columns, seed, shard_rows).where("taken > 0")
    whole = F.expr("taken div size").cast("int")
    copies = F.concat(F.array_repeat(F.lit(False), whole), F.array_repeat(F.lit(True), F.when(F.col("part_words") > 0, 1).otherwise(0)))
    rows = rows.withColumn("_part", F.explode(copies))
    words = F.regexp_extract_all("doc.text", F.lit(f"({WORD})"))
    part = F.array_join(F.slice(words, (F.col("part_from") + 1).cast("int"), F.col("part_words").cast("int")), " ")
    text = F.when(F.col("_part"), part).otherwise(F.col("doc.text"))
    return rows.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each one, with sources weighing 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
