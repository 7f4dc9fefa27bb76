"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  Three letters in a
row are bound into one vector, by multiplying them after permuting each
according to its place; the vectors of all trigrams of a text are added up.
The sum over the labelled texts of a language is its prototype, and a text is
given the language whose prototype has the largest cosine with its own vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.sources.tables import read_table

DIMENSIONS = 1024
#: Classes of letters: 0 for anything else, 1 to 26 for a to z; other letters share the rest by code point.
CLASSES = 64
SEED = 7
#: Characters whose trigrams are counted at a time.
CHUNK = 1_000_000
UNDETERMINED = "und"
#: Cosine below which a text is in no learned language.
LEAST_SCORE = 0.1


@cache
def letter_classes() -> np.ndarray:
    """The class of every code point."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in points), dtype=bool, count=len(points))
    classes = np.where(letter, 27 + points % (CLASSES - 27), 0).astype(np.uint8)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


@cache
def letter_vectors() -> np.ndarray:
    """For each of the three places, the permuted vectors of all classes."""
    random = np.random.default_rng(SEED)
    letters = random.choice(np.array([-1, 1], dtype=np.float32), size=(CLASSES, DIMENSIONS))
    order = random.permutation(DIMENSIONS)
    return np.stack([letters[:, order][:, order], letters[:, order], letters])


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    first, second, third = letter_vectors()
    return first[trigrams // CLASSES**2] * second[trigrams // CLASSES % CLASSES] * third[trigrams % CLASSES]


def trigrams_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram codes of all texts, the text that each is from, and whether a text has a letter.

    Each run of other characters counts as one, as do the ends of a text.
    """
    texts = [f" {t.lower()} " for t in texts]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = letter_classes()[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    kept = codes != 0
    lettered = np.bincount(owner[kept], minlength=len(texts)) > 0
    kept[1:] |= codes[:-1] != 0
    kept[np.cumsum(lengths) - lengths] = True
    codes, owner = codes[kept].astype(np.int32), owner[kept]
    grams = codes[:-2] * CLASSES**2 + codes[1:-1] * CLASSES + codes[2:]
    own = owner[:-2] == owner[2:]
    return grams[own], owner[:-2][own], lettered


def bundle(texts: list[str], group: np.ndarray | None = None, groups: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, or of each group of texts, and whether each text has a letter."""
    grams, owner, lettered = trigrams_of(texts)
    if group is not None:
        owner = group[owner]
    rows = groups if group is not None else len(texts)
    found = np.flatnonzero(np.bincount(grams, minlength=CLASSES**3))
    place = np.zeros(CLASSES**3, dtype=np.int64)
    place[found] = np.arange(len(found))
    counts = np.bincount(owner * np.int64(len(found)) + place[grams], minlength=rows * len(found))
    return counts.reshape(rows, len(found)).astype(np.float32) @ trigram_vectors(found), lettered


def chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of about ``CHUNK`` characters, of one text at least."""
    begin, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(t) + 2
    if begin < len(texts):
        yield slice(begin, len(texts))


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes of unit length from all rows of ``labelled`` (``text``, ``lang``); rows with a null are left out."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, group = np.unique(batch["lang"].to_numpy(dtype=str), return_inverse=True)
            texts = list(batch["text"])
            for some in chunks(texts):
                made, _ = bundle(texts[some], group[some], len(langs))
                for lang, vector in zip(langs, made.astype(np.float64)):
                    sums[lang] = sums.get(lang, 0) + vector
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": str(lang), "dimension": np.arange(DIMENSIONS), "value": vector})

    parts = labelled.select("text", "lang").dropna().mapInPandas(add_up, "lang string, dimension int, value double")
    sums = parts.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas()
    prototypes = {}
    for lang, own in sums.sort_values(["lang", "dimension"]).groupby("lang"):
        vector = own["value"].to_numpy()
        if norm := math.sqrt(vector @ vector):
            prototypes[lang] = vector / norm
    return prototypes


def identify(texts: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 at least).

    A null text, one without letters, or any text if no language was learned
    gets ``und`` and 0.  Ties go to the first language by name.  Columns of
    ``texts`` with these two names are replaced.
    """
    texts = texts.drop("lang_pred", "score")
    langs = np.array(sorted(prototypes), dtype=object)
    matrix = np.stack([prototypes[x] for x in langs]).astype(np.float32) if len(langs) else None

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [t if isinstance(t, str) else "" for t in batch["text"]]
            pred, score = np.full(len(own), UNDETERMINED, dtype=object), np.zeros(len(own))
            for some in chunks(own) if matrix is not None else ():
                vectors, lettered = bundle(own[some])
                cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
                best = cosines.argmax(axis=1)
                pred[some] = np.where(lettered, langs[best], UNDETERMINED)
                score[some] = np.where(lettered, cosines.max(axis=1).clip(0, 1), 0)
            yield batch.assign(lang_pred=pred, score=score)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInPandas(predict, f"{fields}, lang_pred string, score double")


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a document is kept from training, by the crc32 of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    prototypes = learn_prototypes(docs.where(~F.col("held_out")))
    # Only the id, the fold and the answer leave the Python workers, not the text.
    return identify(docs.select("doc_id", "held_out", "text"), prototypes).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text has no letter or is in none of the languages that ``lang`` names.

    The cosine of a text of n characters varies by about 1 / sqrt(n) by chance,
    so a text goes only if its cosine is below ``LEAST_SCORE`` by more than that.
    """
    prototypes = learn_prototypes(docs.where(~held_out()))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") + 1 / F.sqrt(F.greatest(F.length("text"), F.lit(1))) >= LEAST_SCORE)
    return identify(docs, prototypes).where(known).select(docs.columns)
