"""Documents that contain or quote benchmark items, possibly with edits.

Texts are compared in lower case with single spaces.  An item of n characters
may differ from the document by 10 % of n edits, so that one replaced word does
not hide it.  Long items are also looked for as overlapping passages, which may
differ by 6 %.  By the q-gram lemma a region with that many edits shares at
least n - q + 1 - q * edits of the q-grams, and these lie within a few diagonals
(place in the document minus place in the item).  So shared q-grams are counted
in overlapping bands of diagonals, bands below the bound are dropped, and an
alignment decides about the others.  Short items are looked for as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.session import materialize
from tollbook.sources.tables import read_table

Q = 8
EDIT_RATE, PASSAGE_EDIT_RATE = 0.1, 0.06
#: Characters of a passage, and from the start of one to that of the next; a literal quote of both together holds a passage.
PASSAGE, PASSAGE_STEP = 60, 30
#: Items below this length must occur without edits and as whole words.
SHORT = 12
#: An item in more than this share of the documents, and in some more, is everyday language.
COMMON_SHARE, COMMON_EXTRA = 0.01, 10
#: Characters of benchmark items that are looked for in one pass over the documents.
PASS_CHARS = 4_000_000
#: Document characters that are looked at together.
CHUNK = 1_000_000
TABLE_BITS, COUNTERS = 22, 1 << 20
FIRST, LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def folded(text: str) -> np.ndarray:
    """One byte per character; different characters may share one, which can only add candidates."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return (points ^ (points >> np.uint32(8))).astype(np.uint8)


def gram_hashes(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A hash of the ``q`` characters from each place on, for up to 16."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    padded = np.append(codes, np.zeros(8, dtype=np.uint8))
    own = np.uint64((1 << 8 * min(q, 8)) - 1)
    made = (np.ndarray((n,), dtype="<u8", buffer=padded, strides=(1,)) & own) * FIRST
    made ^= made >> np.uint64(29)
    if q > 8:
        made += np.ndarray((n,), dtype="<u8", buffer=padded, offset=q - 8, strides=(1,)) * LAST
    return made * FIRST


def pieces(text: str) -> list[tuple[str, float]]:
    """What an item is looked for as, with the rate of edits: the whole and, of a long one, its passages."""
    last = len(text) - PASSAGE
    return [(text, EDIT_RATE)] + [(text[b : b + PASSAGE], PASSAGE_EDIT_RATE) for b in [*range(0, last, PASSAGE_STEP), last] if last > 0]


def distance_within(item: str, region: str, most: int) -> tuple[int, int] | None:
    """Fewest edits from ``item`` to any part of ``region`` and where that part ends, if no more than ``most``."""
    if (at := region.find(item)) >= 0:
        return 0, at + len(item)
    own = np.frombuffer(region.encode("utf-32-le", "replace"), dtype=np.uint32)
    places = np.arange(len(own) + 1)
    row = np.zeros(len(own) + 1, dtype=np.int64)
    for i, char in enumerate(np.frombuffer(item.encode("utf-32-le", "replace"), dtype=np.uint32), 1):
        new = row + 1
        np.minimum(new[1:], row[:-1] + (own != char), out=new[1:])
        row = np.minimum.accumulate(new - places) + places
        if row.min() > most:
            return None
    end = int(row.argmin())
    return (int(row[end]), end) if row[end] <= most else None


class ItemIndex:
    """The q-grams of some benchmark items and of their passages, and the hashes of short items."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [i for i, _ in items]
        self.short: dict[int, dict[int, list[tuple[int, str]]]] = {}
        for i, (_, text) in enumerate(items):
            if len(text) < SHORT:
                name = int(gram_hashes(folded(text), len(text))[0])
                self.short.setdefault(len(text), {}).setdefault(name, []).append((i, text))
        made = [(i, *piece) for i, (_, text) in enumerate(items) if len(text) >= SHORT for piece in pieces(text)]
        self.owner = [i for i, _, _ in made]
        self.texts = [t for _, t, _ in made]
        self.part = [i == before for i, before in zip(self.owner, [None, *self.owner])]
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.minimum((lengths * np.array([rate for _, _, rate in made])).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - Q * self.edits
        self.width = 2 * self.edits + 1
        grams = [gram_hashes(folded(t)) for t in self.texts]
        hashes = np.concatenate([np.empty(0, dtype=np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), np.array([len(g) for g in grams], dtype=np.int64))[order]
        self.place = np.concatenate([np.empty(0, dtype=np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.known = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.known[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    def find_short(self, texts: list[str], codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, bool, int, int]]:
        """What ``find`` gives, for short items."""
        for length, named in self.short.items():
            hashes = gram_hashes(codes, length)
            at = np.flatnonzero(np.isin(hashes, np.array(list(named), dtype=np.uint64)))
            met = np.unique(np.stack([np.searchsorted(starts, at, "right").astype(np.uint64) - np.uint64(1), hashes[at]]), axis=1)
            for t, name in met.T.tolist():
                for i, text in named[name]:
                    if found := re.search(rf"(?<!\w){re.escape(text)}(?!\w)", texts[t]):
                        yield t, i, False, 0, found.end()

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, bool, int, int]]:
        """(text, item, whether only a passage, edits, end of the region in the text) for every item that a text contains."""
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        codes = folded("\0".join(texts))
        yield from self.find_short(texts, codes, starts)
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(starts, at, "right") - 1
        item = self.item[entry]
        diagonal = at - starts[text] - self.place[entry] + self.edits[item]
        # Two bands of double width cover every diagonal, so some band holds all diagonals of a region.
        band = diagonal // self.width[item]
        # Counts by a hash of the band are never too low, so most bands go before anything is sorted.
        slot = (text * 0x9E3779B1 + item * 0x85EBCA77 + band) % COUNTERS
        met = np.bincount(slot, minlength=COUNTERS)
        likely = met[slot] + np.maximum(met[slot - 1], met[(slot + 1) % COUNTERS]) >= self.least[item]
        text, item, band = text[likely], item[likely], band[likely]
        keys = np.stack([np.concatenate([text, text]), np.concatenate([item, item]), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]) if keys.shape[1] else np.empty(0, dtype=int)
        counts = np.diff(np.r_[first, keys.shape[1]])
        for t, i, b in keys[:, first[counts >= self.least[keys[1, first]]]].T.tolist():
            edits, width = int(self.edits[i]), int(self.width[i])
            begin = max(0, b * width - 2 * edits)
            region = texts[t][begin : (b + 2) * width + len(self.texts[i]) + edits]
            if found := distance_within(self.texts[i], region, edits):
                yield t, self.owner[i], self.part[i], found[0], begin + found[1]


def find_items(docs: DataFrame, items: DataFrame, shortest: int = 1) -> DataFrame:
    """One row for each document and benchmark item that it contains or quotes: ``doc_id``, ``item_id``, ``edits``, ``ends_at``.

    ``ends_at`` is where the closest occurrence ends in the document's text in
    lower case with single spaces; where the document has only a passage of the
    item, ``edits`` and ``ends_at`` are those of the passage.  Null texts contain
    nothing, and items shorter than 12 characters are found as whole words only.
    Items of fewer than ``shortest`` characters are left out.  Repeated rows are
    reported each for itself; other columns are ignored.
    """
    spark, passes, size = docs.sparkSession, [[]], 0
    for row in items.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        text = normal(row["text"])
        if len(text) < shortest:
            continue
        chars = sum(len(piece) for piece, _ in pieces(text))
        if size and size + chars > PASS_CHARS:
            passes.append([])
            size = 0
        passes[-1].append((row["item_id"], text))
        size += chars

    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema, found = f"doc_id {kind}, item_id {item_kind}, edits int, ends_at long", None
    for some in passes:
        if not some:
            return spark.createDataFrame([], schema)
        index = spark.sparkContext.broadcast(ItemIndex(some))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, texts, rows, begin, size = list(batch["doc_id"]), [normal(t) for t in batch["text"]], [], 0, 0
                for i, text in enumerate(texts):
                    size += len(text)
                    if size >= CHUNK or i + 1 == len(texts):
                        best: dict[tuple[int, int], tuple[bool, int, int]] = {}
                        for t, item, *what in index.value.find(texts[begin : i + 1]):
                            best[t, item] = min(best.get((t, item), tuple(what)), tuple(what))
                        rows += [(ids[begin + t], index.value.ids[item], *what[1:]) for (t, item), what in best.items()]
                        begin, size = i + 1, 0
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "ends_at"])

        part = docs.select("doc_id", "text").dropna(subset=["text"]).mapInPandas(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain or quote a benchmark item, whatever their ids.

    Items that occur in more than 1 % of the distinct texts and 10 more are
    everyday language and drop nothing.
    """
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = materialize(find_items(keyed, items).select("doc_id", "item_id").distinct(), "found-items")
    most = COMMON_EXTRA + COMMON_SHARE * docs.count()
    rare = found.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= most)
    dropped = found.join(rare, found["item_id"].eqNullSafe(rare["item_id"]), "left_semi").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(dropped, F.xxhash64("text") == F.col("_key"), "left_anti")
