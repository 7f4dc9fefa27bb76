"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of stored tables.  All but the last return documents with the same
columns; the last returns where each document lies in the record files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tollbook.llm.decontamination import drop_contaminated
from tollbook.llm.language import keep_known_languages
from tollbook.llm.mixing import mix_documents
from tollbook.llm.near_duplicates import keep_one_of_each_group
from tollbook.llm.token_records import encode_texts
from tollbook.session import materialize
from tollbook.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the known languages."""
    return keep_known_languages(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that the sources come near their target weights."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all documents to record files with an index."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", join_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; what a stage returns is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
