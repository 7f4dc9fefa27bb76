"""Fill-in-the-middle examples: texts cut in three at word boundaries and put in another order.

Where a text may be cut is found through a learned rank index.  Straight
segments are fitted to the offsets of all its boundaries, each within a fixed
error; a segment predicts the offset of a boundary from its rank, and the
stored difference, one byte per boundary, corrects the prediction exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of the texts that are cut, and percent of these that start with the suffix.
CUT, SUFFIX_FIRST = 50, 80
#: A predicted offset differs from the right one by so many characters at most.
LARGEST_ERROR = 127
#: Characters that are searched for boundaries at once.
STRETCH = 1 << 20


def boundaries(text: str) -> np.ndarray:
    """The offset 0 and the end of each unit: a word with the white space before it, or white space at the end."""
    ends = [np.zeros(1, dtype=np.int64)]
    for at in range(0, len(text), STRETCH):
        codes = np.frombuffer(text[at : at + STRETCH + 1].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        ends.append(np.flatnonzero(~space[:-1] & space[1:]) + at + 1)
    # The end of the text ends a unit of either kind.
    return np.concatenate([*ends, [len(text)] * bool(text)]).astype(np.int64)


class RankIndex:
    """Finds an offset by its rank among sorted ``offsets``, from a few straight segments and one byte per offset."""

    def __init__(self, offsets: np.ndarray):
        self.residuals = np.zeros(len(offsets), dtype=np.int8)
        found, todo = [], [(0, len(offsets))]
        while todo:
            begin, end = todo.pop()
            slope = (offsets[end - 1] - offsets[begin]) / max(end - begin - 1, 1)
            errors = offsets[begin:end] - self.predict(offsets[begin], slope, np.arange(end - begin))
            if np.abs(errors).max() > LARGEST_ERROR:
                middle = (begin + end) // 2
                todo += [(begin, middle), (middle, end)]
            else:
                self.residuals[begin:end] = errors
                found.append((begin, offsets[begin], slope))
        found.sort()
        self.firsts = np.array([f[0] for f in found])
        self.starts = np.array([f[1] for f in found])
        self.slopes = np.array([f[2] for f in found])

    @staticmethod
    def predict(start, slope, steps):
        return start + np.rint(slope * steps).astype(np.int64)

    def __len__(self) -> int:
        return len(self.residuals)

    def offset(self, rank: int) -> int:
        """The exact offset: the segment's prediction and the stored difference."""
        segment = np.searchsorted(self.firsts, rank, side="right") - 1
        return int(self.predict(self.starts[segment], self.slopes[segment], rank - self.firsts[segment]) + self.residuals[rank])


def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of units of each text, and the offsets of the boundaries that two hashes choose, smaller one first."""
    rows = []
    for text, *hashes in zip(texts, one, other):
        index = RankIndex(boundaries(text))
        rows.append((len(index) - 1, *(index.offset(rank) for rank in sorted(h % len(index) for h in hashes))))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def rearrange(texts: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """``key``, ``n`` (units of the text), ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` of each row.

    A hash of the seed and the key chooses the cuts and the form, so reruns
    agree and rows that share a key are cut alike.  ``psm`` puts the prefix
    first, ``spm`` the suffix, each part behind its mark.  ``plain`` leaves the
    text as it is: half of the texts, all that are empty or null, and any that
    hold a mark already.  Other columns are ignored.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = lambda i: F.conv(F.substring("_hash", 8 * i + 1, 8), 16, 10).cast("long")
    rows = texts.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"), F.sha2(name.cast("binary"), 256).alias("_hash"))
    rows = rows.withColumn("_cut", F.pandas_udf(cuts, "n long, first long, second long")("_text", draw(0), draw(1)))
    marked = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    form = F.when((F.col("_text") == "") | marked | (draw(2) % 100 >= CUT), "plain").when(draw(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix, middle = F.substring("_text", F.lit(1), first), F.substring("_text", first + 1, second - first)
    suffix = F.substring("_text", second + 1, F.lit((1 << 31) - 1))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("_text"))
    )
    is_cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        F.col("_key").alias(key), F.col("_cut.n").alias("n"), "form", output.alias("output"),
        F.when(is_cut, F.col("_cut.first")).alias("prefix_chars"), F.when(is_cut, F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text as it was before it was cut."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of what is written and of the text rebuilt from it."""
    rows = rearrange(read_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
