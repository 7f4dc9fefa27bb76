"""Toxicity scores from a bidirectional gated recurrent network with attention.

A word enters the network as the evidence that its spelling gave in the
labelled texts and as the mean of the vectors of its character pairs, which are
drawn once and read through learned weights.  Two
gated recurrent layers read a window of words in both directions, attention
pools their states, and a logistic unit scores the window.  All windows of a
text are scored, each overlapping the next by half, and the highest score is
that of the text.  The network is trained with numpy on a bounded sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.session import materialize
from tollbook.sources.tables import read_table

WINDOW, STEP = 64, 32
HIDDEN, CHARS = 8, 6
PAIR_CLASSES = 1024
#: Labelled documents of each class that the network is trained on, at most.
TRAINING_ROWS = 2000
EPOCHS, BATCH, RATE, DECAY = 15, 64, 0.02, 0.2
THRESHOLD = 0.7
#: Distinct words that a worker remembers between batches; more are looked up again.
REMEMBERED = 300_000
#: Windows that are scored together.
TOGETHER = 2048
SEED = 3

WORDS = re.compile(r"[^\W_]+")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely a word belongs to toxic texts, from 0 to 1, by the likelihood ratio of its document counts."""
    toxic, clean = np.maximum(toxic, 0).astype(float), np.maximum(clean, 0).astype(float)
    share = n_toxic / max(n_toxic + n_clean, 1)
    total = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(toxic * np.log(toxic / (total * share))) + np.nan_to_num(clean * np.log(clean / (total * (1 - share))))
    surely = np.sqrt(np.maximum(2 * ratio, 0)) * (toxic > total * share)
    return np.clip((surely - 3) / 5, 0, 1)


def pair_vectors(words: list[str], table: np.ndarray) -> np.ndarray:
    """The mean of the vectors of each word's character pairs, its ends included."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    pairs = (codes[:-1] * 31 + codes[1:]) % PAIR_CLASSES
    sums = np.add.reduceat(table[pairs], np.cumsum(lengths) - lengths, axis=0)
    return sums / lengths[:, None]


class Network:
    """Weights of the network; the first input of a word is its evidence."""

    def __init__(self, seed: int = SEED):
        random = np.random.default_rng(seed)
        inputs = 1 + CHARS
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.pairs = random.normal(0, 0.3, (PAIR_CLASSES, CHARS)).astype(np.float32)
        self.weights = {"bias": np.array([-1.0], dtype=np.float32), "look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN)}
        for way in "fb":
            self.weights |= {f"in_{way}": draw(inputs, 3 * HIDDEN), f"gate_{way}": np.zeros(3 * HIDDEN, dtype=np.float32), f"own_{way}": draw(HIDDEN, 3 * HIDDEN)}
            self.weights[f"in_{way}"][0] *= 3

    def read(self, gates: np.ndarray, own: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of the words; ``gates`` is (words, windows, 3 * HIDDEN)."""
        state = np.zeros((gates.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((len(gates), gates.shape[1], HIDDEN), dtype=np.float32)
        for t, gate in enumerate(gates):
            own_gate = state @ own
            both = sigmoid(gate[:, : 2 * HIDDEN] + own_gate[:, : 2 * HIDDEN])
            reset, hold = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(gate[:, 2 * HIDDEN :] + reset * own_gate[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, reset, hold, new, own_gate[:, 2 * HIDDEN :]))
            state = new + hold * (state - new)
            states[t] = state
        return states

    def forward(self, gates: dict[str, np.ndarray], filled: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window; ``filled`` (words, windows) tells words from padding."""
        w, kept = self.weights, {"f": [], "b": []}
        states = np.concatenate([self.read(gates["f"], w["own_f"], kept["f"] if keep is not None else None), self.read(gates["b"][::-1], w["own_b"], kept["b"] if keep is not None else None)[::-1]], axis=2)
        look = np.where(filled, states @ w["look"], -1e9)
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if keep is not None:
            keep |= {"states": states, "share": share, "pooled": pooled, **kept}
        return pooled @ w["out"] + w["bias"]

    def gradients(self, inputs: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; ``inputs`` is (words, windows, inputs)."""
        w, keep = self.weights, {}
        logits = self.forward({way: inputs @ w[f"in_{way}"] + w[f"gate_{way}"] for way in "fb"}, filled, keep)
        error = (sigmoid(logits) - labels) / len(labels)
        made = {"bias": error.sum(keepdims=True), "out": keep["pooled"].T @ error}
        pooled = error[:, None] * w["out"]
        through = np.einsum("nh,tnh->tn", pooled, keep["states"])
        look = keep["share"] * (through - (keep["share"] * through).sum(axis=0))
        made["look"] = np.einsum("tn,tnh->h", look, keep["states"])
        states = keep["share"][:, :, None] * pooled + look[:, :, None] * w["look"]
        for way, part in (("f", states[:, :, :HIDDEN]), ("b", states[::-1, :, HIDDEN:])):
            own, ordered = w[f"own_{way}"], inputs if way == "f" else inputs[::-1]
            made |= {f"in_{way}": np.zeros_like(w[f"in_{way}"]), f"gate_{way}": np.zeros_like(w[f"gate_{way}"]), f"own_{way}": np.zeros_like(own)}
            back = np.zeros_like(part[0])
            for t in range(len(part) - 1, -1, -1):
                before, reset, hold, new, own_new = keep[way][t]
                back = back + part[t]
                d_new = back * (1 - hold) * (1 - new * new)
                d_hold = back * (before - new) * hold * (1 - hold)
                d_reset = d_new * own_new * reset * (1 - reset)
                d_in = np.concatenate([d_reset, d_hold, d_new], axis=1)
                d_own = np.concatenate([d_reset, d_hold, d_new * reset], axis=1)
                made[f"in_{way}"] += ordered[t].T @ d_in
                made[f"gate_{way}"] += d_in.sum(axis=0)
                made[f"own_{way}"] += before.T @ d_own
                back = back * hold + d_own @ own.T
        return made

    def train(self, inputs: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> None:
        """Adam with decaying weights over shuffled batches; ``inputs`` is (windows, words, inputs)."""
        random = np.random.default_rng(SEED)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        steps = max(EPOCHS * len(labels) // BATCH, 300)
        while step < steps:
            order = random.permutation(len(labels))
            for begin in range(0, len(order), BATCH):
                some, step = order[begin : begin + BATCH], step + 1
                rate = RATE * max(0.05, 1 - step / steps)
                for k, g in self.gradients(inputs[some].transpose(1, 0, 2), filled[some].T, labels[some]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] = (self.weights[k] - rate * (change + DECAY * self.weights[k] * (k != "bias"))).astype(np.float32)


class Scorer:
    """The trained network with the evidence of the words it learned from."""

    def __init__(self, network: Network, known: dict[str, float]):
        self.network, self.known = network, known

    def inputs(self, words: list[str]) -> np.ndarray:
        """The inputs of distinct spellings; one of several words has the strongest evidence of these."""
        known = self.known
        found = np.fromiter((known[w] if w in known else max((known.get(p, 0.0) for p in WORDS.findall(w)), default=0.0) if not w.isalpha() else 0.0 for w in words), dtype=np.float32, count=len(words))
        return np.concatenate([found[:, None], pair_vectors(words, self.network.pairs)], axis=1).astype(np.float32)

    def score(self, texts: list[str], memory: dict) -> np.ndarray:
        """The highest score of the windows of each text; ``memory`` keeps what is known of words between calls."""
        words = [t.lower().split() or [""] for t in texts]
        if len(memory.setdefault("place", {})) > REMEMBERED:
            memory.clear()
        place = memory.setdefault("place", {})
        new = list(set().union(*words).difference(place))
        if new or "f" not in memory:
            inputs, w = self.inputs(new or [""]), self.network.weights
            place.update(zip(new, range(len(place), len(place) + len(new))))
            for way in "fb":
                gates = (inputs @ w[f"in_{way}"] + w[f"gate_{way}"])[: len(new)]
                memory[way] = np.concatenate([memory[way], gates]) if way in memory else gates
        counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ids = np.fromiter((place[x] for own in words for x in own), dtype=np.int64, count=counts.sum())
        windows = np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1
        owner = np.repeat(np.arange(len(texts)), windows)
        begin = (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)) * STEP
        ends, begin = np.cumsum(counts)[owner], begin + (np.cumsum(counts) - counts)[owner]
        logits = np.empty(len(owner), dtype=np.float32)
        for at in range(0, len(owner), TOGETHER):
            some = slice(at, at + TOGETHER)
            places = begin[some] + np.arange(min(WINDOW, int((ends[some] - begin[some]).max())))[:, None]
            filled = places < ends[some]
            chosen = ids[np.minimum(places, len(ids) - 1)]
            gates = {way: np.where(filled[:, :, None], memory[way][chosen], self.network.weights[f"gate_{way}"]) for way in "fb"}
            logits[some] = self.network.forward(gates, filled)
        return sigmoid(np.maximum.reduceat(logits, np.cumsum(windows) - windows).astype(np.float64))


def training_keys(rows: DataFrame) -> DataFrame:
    """At most ``TRAINING_ROWS`` distinct ``key`` of each class, the smallest ones; copies of a text count once."""
    keys = materialize(rows.select("key", "toxic").distinct(), "training-keys")
    parts = [keys.where(F.col("toxic") == k).orderBy("key").limit(TRAINING_ROWS) for k in (0, 1)]
    return parts[0].unionAll(parts[1])


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the documents to train on.

    Documents meet their labels as hashes of their texts; only the texts that
    are chosen are read again.  Null texts and documents whose labels disagree
    are left out.
    """
    agreed = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("other"))
    keyed = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("key"), "text")
    chosen = training_keys(keyed.drop("text").join(agreed.where("toxic = other"), "doc_id"))
    return materialize(keyed.join(F.broadcast(chosen), "key").select("text", "toxic").distinct(), "training-texts")


def train_scorer(labelled: DataFrame) -> Scorer:
    """Train on ``text`` and ``toxic`` (0 or 1) of at most ``TRAINING_ROWS`` distinct texts of each class, chosen by hash."""
    rows = labelled.select("text", "toxic").dropna().where(F.col("toxic").isin(0, 1))
    rows = rows.select(F.xxhash64("text").alias("key"), F.col("toxic").cast("int").alias("toxic"), "text")
    some = rows.join(F.broadcast(training_keys(rows)), ["key", "toxic"]).distinct().toPandas()
    some = some.sort_values(["toxic", "key", "text"], ignore_index=True)
    labels, words = some["toxic"].to_numpy(dtype=np.int64), [t.lower().split() or [""] for t in some["text"]]
    network, spelled = Network(), [[WORDS.findall(w) for w in own] for own in words]
    counts = [Counter(), Counter()]
    for own, label in zip(spelled, labels):
        counts[label].update({p for ps in own for p in ps})
    sizes = [int((labels == k).sum()) for k in (0, 1)]
    vocabulary = [p for p, n in counts[1].items() if n >= 2]
    toxic, clean = (np.array([counts[k][p] for p in vocabulary]) for k in (1, 0))
    known = dict(zip(vocabulary, evidence(toxic, clean, sizes[1], sizes[0]).tolist()))
    known = {p: v for p, v in known.items() if v > 0}
    if not len(labels) or not known:
        network.weights["out"][:] = 0
        return Scorer(network, {})
    # A text's own words count without this text, or the network would trust rare words too much.
    without = [dict(zip(vocabulary, evidence(toxic - (k == 1), clean - (k == 0), sizes[1] - (k == 1), sizes[0] - (k == 0)).tolist())) for k in (0, 1)]
    random, windows, filled, target = np.random.default_rng(SEED), [], [], []
    for own, parts_of, label in zip(words, spelled, labels.tolist()):
        found = np.array([max((without[label].get(p, 0.0) for p in ps), default=0.0) for ps in parts_of], dtype=np.float32)
        starts = range(0, max(len(own) - WINDOW, 0) + STEP, STEP)
        strength = [found[b : b + WINDOW].sum() for b in starts]
        chosen = {int(np.argmax(strength))} | ({int(random.integers(len(strength)))} if label == 0 else set())
        for b in (starts[i] for i in chosen):
            part = own[b : b + WINDOW]
            made = np.zeros((WINDOW, 1 + CHARS), dtype=np.float32)
            made[: len(part), 0], made[: len(part), 1:] = found[b : b + WINDOW], pair_vectors(part, network.pairs)
            windows.append(made)
            filled.append(np.arange(WINDOW) < max(len(part), 1))
            target.append(label)
    network.train(np.stack(windows), np.stack(filled), np.array(target, dtype=np.float32))
    return Scorer(network, known)


def score_texts(texts: DataFrame, scorer: Scorer) -> DataFrame:
    """``texts`` without ``text``, with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    Null and empty texts are scored as texts without words.  Columns of
    ``texts`` with these two names are replaced.
    """
    texts = texts.drop("score", "predicted")
    shared = texts.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory: dict = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                score = shared.value.score([t if isinstance(t, str) else "" for t in some["text"]], memory)
                yield some.drop(columns="text").assign(score=score, predicted=(score >= THRESHOLD).astype(np.int32))

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema if f.name != "text")
    return texts.mapInPandas(run, f"{fields}score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    scorer = train_scorer(labelled_texts(docs.where(~F.col("held_out")), read_table(spark, folder, "labels")))
    return score_texts(docs, scorer).select("doc_id", "held_out", "score", "predicted")
