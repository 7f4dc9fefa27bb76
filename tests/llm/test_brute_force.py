"""The numeric cores of the training-data operators against plain enumeration.  All texts are made up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from tollbook.llm import decontamination, language, main_text, near_duplicates, sharding, toxicity


def test_labels_equal_the_best_of_all_sequences():
    dice = np.random.default_rng(1)
    field = main_text.Field()
    for n in range(1, 8):
        field.weights, field.follow = dice.normal(size=field.weights.shape), dice.normal(size=(2, 2))
        features = dice.integers(0, 2, (n, len(field.weights))).astype(float)
        scores = features @ field.weights
        worth = lambda labels: sum(scores[i, y] for i, y in enumerate(labels)) + sum(field.follow[pair] for pair in itertools.pairwise(labels))
        assert tuple(field.label(features)) == max(itertools.product((0, 1), repeat=n), key=worth)


def test_gradients_equal_finite_differences():
    dice = np.random.default_rng(2)
    network = toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    inputs = dice.normal(size=(6, 3, 1 + toxicity.CHARS))
    filled, labels = np.arange(6)[:, None] < np.array([6, 4, 1]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        w = network.weights
        logits = network.forward({way: inputs @ w[f"in_{way}"] + w[f"gate_{way}"] for way in "fb"}, filled)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    made = network.gradients(inputs, filled, labels)
    assert made.keys() == network.weights.keys()
    for name, weights in network.weights.items():
        for place in {tuple(dice.integers(0, weights.shape)) for _ in range(6)}:
            kept, sides = weights[place], []
            for step in (1e-2, -1e-2):
                weights[place] = kept + step
                sides.append(loss())
            weights[place] = kept
            assert math.isclose((sides[0] - sides[1]) / 2e-2, made[name][place], rel_tol=0.02, abs_tol=2e-5), (name, place)


def test_long_texts_score_as_their_worst_window():
    dice = random.Random(3)
    vocabulary = ["".join(dice.choices("abcdefgh", k=dice.randint(1, 8))) for _ in range(300)]
    scorer = toxicity.Scorer(toxicity.Network(), {w: dice.uniform(-3, 3) for w in vocabulary[:100]})
    for n in (1, toxicity.WINDOW, toxicity.WINDOW + 1, 5 * toxicity.WINDOW + 3):
        words = dice.choices(vocabulary, k=n)
        starts = range(0, max(n - toxicity.WINDOW, 0) + toxicity.STEP, toxicity.STEP)
        windows = [" ".join(words[b : b + toxicity.WINDOW]) for b in starts if b == 0 or b - toxicity.STEP + toxicity.WINDOW < n]
        alone = [scorer.score([w], {})[0] for w in windows]
        assert math.isclose(scorer.score([" ".join(words)], {})[0], max(alone), rel_tol=1e-3)


def test_text_vectors_add_up_the_bound_letters_of_all_trigrams():
    first, second, third = language.letter_vectors()
    texts, vectors = ["Ab  c1d", "éa", "", "7"], []
    for text in texts:
        codes = [int(language.letter_classes()[ord(c)]) for c in f" {text.lower()} "]
        codes = [c for i, c in enumerate(codes) if i == 0 or c or codes[i - 1]]
        vectors.append(sum((first[a] * second[b] * third[c] for a, b, c in zip(codes, codes[1:], codes[2:])), np.zeros(language.DIMENSIONS)))
    made, lettered = language.bundle(texts)
    assert np.allclose(made, vectors) and lettered.tolist() == [True, True, False, False]


def edits_to_any_part(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_items_are_found_wherever_few_edits_lead_to_them():
    dice = random.Random(4)
    for trial in range(150):
        item = "".join(dice.choices("abcdefgh ijklm", k=dice.randint(12, 59))).strip().ljust(12, "x")
        own = list(item)
        for _ in range(dice.randint(0, 6)):
            at = dice.randrange(len(own))
            own[at : at + 1] = dice.choice([[], ["z"], [own[at], "z"]])
        text = "".join(dice.choices("nopqrst ", k=dice.randint(0, 200))) + "".join(own) + "".join(dice.choices("nopqrst ", k=dice.randint(0, 200)))
        index = decontamination.ItemIndex([(trial, item)])
        fewest, most = edits_to_any_part(item, text), int(index.edits[0])
        assert decontamination.distance_within(item, text, len(item))[0] == fewest
        assert [edits for _, _, _, edits, _ in index.find(["", text, "other"])][:1] == [fewest] * (fewest <= most)


def test_growing_moves_keys_into_new_shards_only():
    keys = np.array([0, 1, -1, 2**62, *range(1000, 3000)])
    placed = [sharding.jump_hash(keys, shards) for shards in range(1, 40)]
    assert not placed[0].any()
    for shards, (before, after) in enumerate(itertools.pairwise(placed), 1):
        moved = before != after
        assert (after[moved] == shards).all() and abs(moved.mean() - 1 / (shards + 1)) < 0.05


def test_sketches_never_part_similar_sets():
    dice = np.random.default_rng(5)
    sets = [np.unique(dice.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)) for n in (1, 6, 30, 200, 900)]
    sets += [s[dice.random(len(s)) > 0.1] for s in sets for _ in range(3)]
    sets = [s for s in sets if len(s)]
    pairs = np.array(list(itertools.combinations(range(len(sets)), 2)))
    near = near_duplicates.similar_sketches([near_duplicates.sketch(s) for s in sets], np.array([len(s) for s in sets]), pairs[:, 0], pairs[:, 1])
    for (a, b), kept in zip(pairs.tolist(), near.tolist()):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert kept or 100 * both < 75 * (len(sets[a]) + len(sets[b]) - both)
