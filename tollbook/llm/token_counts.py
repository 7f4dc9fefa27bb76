"""Token counts of whole texts, counted once per distinct pre-token.

No piece of the vocabulary holds a space after another character, so a text
can be cut before each run of spaces and the pieces of the parts add up to
those of the text.  A task asks the tokenizer once for each distinct part and
sums these counts over the frequencies of the parts in each document.  The ids
of a document are never built.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.sources.tables import read_table

TOKEN_LIMIT = 4096
#: Distinct pre-tokens that a worker remembers between batches; more are counted again.
REMEMBERED = 400_000

SPACED = re.compile(r" *[^ ]+(?: +\Z)?| +\Z")


def pre_tokens(text: str) -> list[str]:
    """The parts of a text whose piece counts add up to those of the text.

    The tokenizer puts one space before whatever it reads, so the first space
    of each part is left out.  A text that spells out the tokenizer's own mark
    for a space is one part.
    """
    if not text:
        return []
    if "▁" in text:
        return [text]
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in SPACED.findall(" " + text)]
    return text.split(" ")


class PieceCounter:
    """Counts the pieces of texts with a sentencepiece model."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        frequencies = [Counter(pre_tokens(t)) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*frequencies).difference(self.known)) if frequencies else []
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            self.known.update(zip(some, map(len, self.model.encode(some, num_threads=1))))
        known = self.known
        return [sum(known[part] * n for part, n in f.items()) for f in frequencies]


def count_tokens(texts: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row.

    Null and empty texts have none of either; repeated rows are counted each
    for itself, and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(model_file)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at : at + 1000]
                yield pd.DataFrame({"key": some["key"], "n_bytes": some["n_bytes"], "n_tokens": counter.count(list(some["text"]))})

    rows = texts.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the context of 4,096 tokens."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, folder, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
