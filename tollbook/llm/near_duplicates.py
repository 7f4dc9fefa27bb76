"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two sets with a similarity of 3/4 differ in at most a seventh of their added
sizes.  The universe of shingles is cut by hash into segments, whose number
depends on the band of sizes, so of a set's subsets by segment at most that
many are not the same in the other set.  It is enough to index one subset more
than may differ, if both sets choose by the same order; the order puts subsets
last whose shingles are frequent in the corpus, as these cost most to compare.
Sets of up to seven shingles are one segment and may differ by one, so these
are indexed whole and with each shingle left out.  Whatever meets in the index
is verified on the full sets.

Sets that are equal are one class from the start.  A class is first compared
with the leading one of those that it shares subsets with.  After that, only classes that share
a subset and are not yet connected are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm.components import components
from tollbook.llm.sharding import mix64
from tollbook.llm.shingles import shingle_sets
from tollbook.session import materialize
from tollbook.sources.tables import read_table

#: Sets are linked from this percentage of their union on.
LEAST_PERCENT = 75
#: Binary logarithm of the number of segments by that of the largest size in a band; above, half a segment for
#: each shingle.  The chance that a set has fewer subsets than it must index is below one in a million million.
SEGMENT_BITS = {4: 10, 5: 6, 6: 6, 7: 7}
#: Largest set that is indexed as one segment, and smallest one that is indexed by many.
ONE_SEGMENT, MANY_SEGMENTS = 7, 6
COST_BITS = 16
#: What the cost of a subset of one shingle is raised by, as it is shared by chance more often than larger ones.
SINGLE_COST = 6
COST_BLOCKS, COST_SALTS = 16, 32
#: Classes in a part of a large meeting, about, and pairs that are compared at a time.
MEETING_PART, PAIRS_TOGETHER = 2000, 300_000
#: Shingles whose keys meet in one task, and classes that one task compares, about.
SHINGLES_TOGETHER, CLASSES_TOGETHER = 3_000_000, 50_000
#: Documents, about, in which frequent keys are looked for, and how many of them must share such a key.
SAMPLED, FREQUENT = 5000, 15


def fingerprint(tokens: np.ndarray) -> int:
    """A hash of a set, as a signed 64-bit integer."""
    return int(mix64(tokens).sum(dtype=np.uint64, keepdims=True).view(np.int64)[0])


def subset_keys(tokens: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """What a set is indexed under; sets with a similarity of 3/4 or more that are not equal share a key."""
    size, keys = len(tokens), []
    if size <= ONE_SEGMENT:
        whole = tokens.sum(dtype=np.uint64, keepdims=True)
        keys.append(mix64(np.concatenate([whole, whole - tokens])))
    if size >= MANY_SEGMENTS:
        largest, band = size * 4 // 3, max(4, (size - 1).bit_length())
        while True:
            differ = (size + min(largest, 1 << band)) // 7
            segment = tokens >> np.uint64(64 - SEGMENT_BITS.get(band, band - 1))
            first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            subset = mix64(np.add.reduceat(tokens, first) + np.uint64(band))
            cost = np.minimum.reduceat(costs[tokens >> np.uint64(64 - COST_BITS)], first).astype(np.uint64)
            cost += np.uint64(SINGLE_COST) * (np.diff(first, append=size) == 1)
            # The cost leads, so that the order of the keys is the order of choice.
            made = (cost << np.uint64(56)) | (subset >> np.uint64(8))
            keys.append(np.partition(made, differ)[: differ + 1] if differ + 1 < len(made) else made)
            if largest <= 1 << band:
                break
            band += 1
    return np.unique(np.concatenate(keys)) if len(keys) > 1 else np.unique(keys[0])


def sketch(tokens: np.ndarray) -> bytes:
    """For each of four to eight times as many ranges of hashes as the set has shingles, whether it holds an odd number."""
    bits = 2 + max(4, (len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1).tobytes()


def similar_sketches(sketches: list[bytes], sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sets at places ``a`` and ``b`` may be similar enough by their sizes and sketches.

    Every shingle that two sets differ in turns one bit, so they differ in as
    many as their sketches do at least.  The larger sketch of two is folded to
    the size of the other.
    """
    near = LEAST_PERCENT * np.maximum(sizes[a], sizes[b]) <= 100 * np.minimum(sizes[a], sizes[b])
    lengths = np.fromiter(map(len, sketches), dtype=np.int64, count=len(sketches))
    shorter = np.minimum(lengths[a], lengths[b])
    for length in np.unique(shorter[near]).tolist():
        pairs = np.flatnonzero(near & (shorter == length))
        rows = np.unique(np.concatenate([a[pairs], b[pairs]]))
        place = np.zeros(len(sketches), dtype=np.int64)
        place[rows] = np.arange(len(rows))
        table = np.empty((len(rows), length), dtype=np.uint8)
        for i, row in enumerate(rows.tolist()):
            own = np.frombuffer(sketches[row], dtype=np.uint8)
            if len(own) > length:
                own = np.packbits(np.bitwise_xor.reduce(np.unpackbits(own).reshape(-1, 2), axis=1))
            table[i] = own
        table = table.view(np.uint64)
        # Sketches folded to a quarter tell most pairs apart at a quarter of the work.
        folded = [np.bitwise_xor.reduce(table.reshape(len(table), 4, -1), axis=1)] if length >= 32 else []
        for made in [*folded, table]:
            for some in np.array_split(pairs, len(pairs) * made.shape[1] // 1_000_000 + 1):
                turned = np.bitwise_count(made[place[a[some]]] ^ made[place[b[some]]]).sum(axis=1, dtype=np.int32)
                near[some] = 7 * turned <= sizes[a[some]] + sizes[b[some]]
            pairs = pairs[near[pairs]]
    return near


def segment_costs(docs: DataFrame) -> np.ndarray:
    """A cost below 256 for each range of shingle hashes, by how many documents hold a shingle of it.

    The table has a fixed size, whatever the corpus; it steers the choice of
    subsets and never the result.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COST_BITS, dtype=np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                sets = [s for s in shingle_sets(list(batch["text"].iloc[begin : begin + 2000])) if len(s)]
                if sets:
                    counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - COST_BITS)).astype(np.int64), minlength=len(counts))
        blocks = counts.astype("<u8").reshape(COST_BLOCKS, -1)
        yield pd.DataFrame({"block": range(COST_BLOCKS), "salt": TaskContext.get().partitionId() % COST_SALTS, "counts": [b.tobytes() for b in blocks]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, dtype="<u8") for c in group["counts"]], axis=0, dtype=np.uint64)
        return group.iloc[:1].assign(counts=[total.astype("<u8").tobytes()])

    schema = "block int, salt int, counts binary"
    parts = docs.select("text").mapInPandas(count, schema).groupBy("block", "salt").applyInPandas(add, schema)
    rows = parts.groupBy("block").applyInPandas(add, schema).collect()
    if not rows:
        return np.zeros(1 << COST_BITS, dtype=np.uint8)
    counts = np.concatenate([np.frombuffer(r["counts"], dtype="<u8") for r in sorted(rows, key=lambda r: r["block"])])
    return np.minimum(16 * np.log2(1 + counts / max(counts.mean(), 1)), 255 - SINGLE_COST).astype(np.uint8)


def tasks_for(spark: SparkSession, rows: int, together: int) -> int:
    """How many tasks share ``rows`` so that each has about ``together`` at most."""
    return max(16, int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / together))


def keys_of(texts: list[str | None], costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of all different sets of some texts, and the class that each key is from."""
    keys, own = [np.empty(0, dtype=np.uint64)], {}
    for tokens in shingle_sets(texts):
        if len(tokens) and (name := fingerprint(tokens)) not in own:
            keys.append(subset_keys(tokens, costs))
            own[name] = len(keys[-1])
    return np.concatenate(keys), np.repeat(np.array(list(own), dtype=np.int64), np.array(list(own.values()), dtype=np.int64))


def frequent_keys(docs: DataFrame, costs: np.ndarray, rows: int) -> np.ndarray:
    """Keys that many documents share, judged by a sample; they steer where classes meet and never the result."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, owner = keys_of(list(batch["text"]), costs)
            yield pd.DataFrame({"key": key.view(np.int64), "class": owner})

    keys = docs.select("text").sample(min(1.0, SAMPLED / max(rows, 1)), seed=1).mapInPandas(index, "key long, class long")
    frequent = keys.distinct().groupBy("key").count().where(F.col("count") >= FREQUENT).select("key").toPandas()
    return np.sort(frequent["key"].to_numpy(dtype=np.int64).view(np.uint64))


def shared_subsets(docs: DataFrame, rows: int, shingles: int) -> DataFrame:
    """Classes that meet in the index: ``meeting``, ``class`` and ``weight``.

    Meetings of the same classes are one, and ``weight`` says how many they were.
    The classes of a frequent key are dealt over all tasks, and its meeting is
    one of its own.  ``rows`` and ``shingles`` are the totals of ``docs``.
    """
    spark = docs.sparkSession
    partitions = tasks_for(spark, shingles, SHINGLES_TOGETHER)
    costs = spark.sparkContext.broadcast(segment_costs(docs))
    frequent = spark.sparkContext.broadcast(frequent_keys(docs, costs.value, rows))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                key, owner = keys_of(list(batch["text"].iloc[begin : begin + 2000]), costs.value)
                if not len(key):
                    continue
                spread = np.where(np.isin(key, frequent.value), owner.view(np.uint64), np.uint64(0))
                part = (mix64(key ^ spread) % np.uint64(partitions)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, key, owner = part[order], key[order], owner[order]
                ends = [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                filled = list(zip([0, *ends[:-1]], ends))
                yield pd.DataFrame({"part": part[[a for a, _ in filled]], "keys": [key[a:b].tobytes() for a, b in filled], "owners": [owner[a:b].tobytes() for a, b in filled]})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        key = np.frombuffer(b"".join(group["keys"]), dtype=np.uint64)
        owner = np.frombuffer(b"".join(group["owners"]), dtype=np.int64)
        order = np.argsort(key, kind="stable")
        key = key[order]
        same = np.concatenate([key[1:] == key[:-1], [False]])
        shared = same | np.concatenate([[False], same[:-1]]) | np.isin(key, frequent.value)
        key, owner = key[shared], owner[order][shared]
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
        key, owner = key[new], owner[new]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, dtype=np.int64)
        counts = np.diff(np.append(first, len(key)))
        often = np.isin(key[first], frequent.value)
        met = often | (counts > 1)
        first, counts, often = first[met], counts[met], often[met]
        if not len(first):
            return pd.DataFrame({"meeting": [], "class": [], "weight": []}, dtype="int64")
        names = np.add.reduceat(np.append(mix64(owner), np.uint64(0)), np.stack([first, first + counts], axis=1).ravel())[::2]
        names[often] = mix64(key[first[often]])
        _, kept, weight = np.unique(names, return_index=True, return_counts=True)
        first, counts, names = first[kept], counts[kept], names[kept].view(np.int64)
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return pd.DataFrame({"meeting": np.repeat(names, counts), "class": owner[at], "weight": np.repeat(weight, counts)})

    packed = docs.select("text").mapInPandas(index, "part long, keys binary, owners binary")
    meetings = packed.repartition(partitions, "part").groupBy("part").applyInPandas(meet, "meeting long, class long, weight long")
    return meetings.groupBy("meeting", "class").agg(F.sum("weight").alias("weight"))


def plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of classes that may be similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, n = np.concatenate([batch["na"], batch["nb"]]), np.arange(len(batch))
            yield batch.loc[similar_sketches([*batch["one"], *batch["other"]], sizes, n, n + len(n)), ["a", "b"]]

    sides = pairs.join(classes.selectExpr("class AS a", "size AS na", "sketch AS one"), "a")
    sides = sides.join(classes.selectExpr("class AS b", "size AS nb", "sketch AS other"), "b")
    return materialize(sides.mapInPandas(compare, "a long, b long"), "plausible-pairs")


def open_pairs(meetings: DataFrame, joined: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of classes that meet, are not yet connected, and may be similar enough.

    Pairs are formed and compared inside tasks, so that only those that pass
    become rows.  A large meeting is cut into parts, and each two parts are a
    piece of work of their own.  The largest component of a meeting has parts of
    its own, which need no comparing with each other; so a large group that is
    all but connected takes work in proportion to its size.
    """
    placed = meetings.select("meeting", "class").join(joined.withColumnRenamed("node", "class"), "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    held = placed.groupBy("meeting", "component").agg(F.count(F.lit(1)).alias("n"))
    unfinished = held.groupBy("meeting").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("own"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("components"))
    unfinished = unfinished.where("components > 1").selectExpr(
        "meeting", "main", "own", "n - own AS others",
        f"CAST(ceil((n - own) / {MEETING_PART}) AS INT) AS parts",
        f"IF(n <= {MEETING_PART}, 0, CAST(ceil(own / {MEETING_PART}) AS INT)) AS main_parts",
    )
    unfinished = materialize(unfinished, "unfinished-meetings")
    copies = unfinished.agg(F.sum(F.expr("own * parts + others * (parts + main_parts)"))).first()[0] or 0
    tasks = tasks_for(meetings.sparkSession, copies, CLASSES_TOGETHER)
    placed = placed.join(unfinished, "meeting").withColumn("in_main", F.expr("component = main AND main_parts > 0"))
    placed = placed.withColumn("part", F.expr("CAST(IF(in_main, parts + pmod(xxhash64(class), main_parts), pmod(xxhash64(class), parts)) AS INT)"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, IF(in_main, parts, parts + main_parts) - 1)")))
    placed = placed.withColumn("work", F.xxhash64("meeting", F.least("part", "other"), F.greatest("part", "other")))
    placed = placed.withColumn("within", F.col("part") == F.col("other")).withColumn("task", F.pmod("work", F.lit(tasks)))
    rows = placed.join(classes.select("class", "size", "sketch"), "class").select("task", "work", "within", "part", "class", "component", "size", "sketch")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["work", "class"], ignore_index=True)
        work, part, within, name, component, sizes = (group[c].to_numpy() for c in ("work", "part", "within", "class", "component", "size"))
        first = np.flatnonzero(np.concatenate([[True], work[1:] != work[:-1]]))
        counts = np.diff(np.append(first, len(work)))
        later = np.repeat(first + counts, counts) - np.arange(len(work)) - 1
        sketches, found, begin, ends = list(group["sketch"]), [], 0, np.cumsum(later)
        while begin < len(work):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PAIRS_TOGETHER, "right")))
            own = later[begin:end]
            a = np.repeat(np.arange(begin, end), own)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(own) - own, own)
            kept = (component[a] != component[b]) & (within[a] | (part[a] != part[b]))
            a, b = a[kept], b[kept]
            if len(a):
                kept = similar_sketches(sketches, sizes, a, b)
                found.append(np.unique(np.stack([name[a[kept]], name[b[kept]]], axis=1), axis=0))
            begin = end
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return materialize(rows.repartition(tasks, "task").groupBy("task").applyInPandas(compare, "a long, b long").distinct(), "open-pairs")


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose whole sets are similar enough, by a text of each class."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(list(batch["one"])), shingle_sets(list(batch["other"]))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    needed = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    chosen = classes.join(needed, "class").selectExpr("class", "doc_id AS id", "text_key AS key")
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    texts = materialize(texts.select("class", "text").dropDuplicates(["class"]), "texts")
    sides = pairs.join(texts.selectExpr("class AS a", "text AS one"), "a").join(texts.selectExpr("class AS b", "text AS other"), "b")
    return materialize(sides.mapInPandas(check, "a long, b long"), "links")


def lowest_row() -> Column:
    """``doc_id`` and ``text_key`` of the row with the smallest id, or of one without an id if there is no other."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``size`` (shingles) and ``component`` of every row.

    Rows with shingles are reachable by links if they have the same component.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(len(s), fingerprint(s), sketch(s)) for s in shingle_sets(list(batch["text"]))]
            yield pd.DataFrame(sets, columns=["size", "class", "sketch"]).assign(doc_id=batch["doc_id"], text_key=batch["text_key"])

    described = materialize(docs.mapInPandas(describe, f"doc_id {kind}, text_key long, size long, class long, sketch binary"), "described")
    total = described.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("shingles")).first()
    meetings = materialize(shared_subsets(docs, total["rows"], total["shingles"]), "meetings")

    met = described.join(meetings.select("class").distinct(), "class")
    classes = met.groupBy("class").agg(lowest_row().alias("row"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    classes = materialize(classes.select("class", "row.doc_id", "row.text_key", "size", "sketch"), "classes")

    # The class that shares most subsets leads a meeting: of edited copies, that is one with few edits.
    shared = meetings.groupBy("class").agg(F.sum("weight").alias("shared"))
    leads = meetings.join(shared, "class").groupBy("meeting").agg(F.max_by("class", F.struct("shared", "class")).alias("lead"))
    closest = meetings.join(leads, "meeting").where("class <> lead").groupBy("class", "lead").agg(F.sum("weight").alias("weight"))
    closest = closest.groupBy("class").agg(F.max_by("lead", F.struct("weight", "lead")).alias("lead"))
    links = verified(plausible(closest.select(F.col("lead").alias("a"), F.col("class").alias("b")), classes), classes, docs)
    joined = components(links)

    rest = open_pairs(meetings, joined, classes)
    if not rest.isEmpty():
        joined = components(links.union(verified(rest, classes, docs)))

    named = described.join(joined.withColumnRenamed("node", "class"), "class", "left")
    return named.select("doc_id", "text_key", "size", F.coalesce("component", "class").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` among all documents that are
    reachable by links, the document itself included.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows that
    repeat an id are documents of their own; other columns are ignored.
    """
    named = linked_documents(docs)
    lowest = named.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    named = named.join(lowest, "component", "left")
    return named.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document is in."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows without an id or with the id of another row are documents of their
    own, and all documents without words are kept.
    """
    linked = materialize(linked_documents(docs), "linked")
    first = linked.where("size > 0").groupBy("component").agg(lowest_row().alias("row"))
    chosen = first.selectExpr("row.doc_id AS _id", "row.text_key AS _key", "false AS _wordless")
    chosen = chosen.union(linked.where("size = 0").selectExpr("doc_id", "text_key", "true").distinct())
    kept = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
    # Rows that share their id and text are copies, of which one stays, unless they have no words.
    kept = kept.withColumn("_row", F.when(F.col("_wordless"), F.monotonically_increasing_id()))
    return kept.dropDuplicates(["_id", "_key", "_row"]).select(docs.columns)
