"""Training-data operators against brute force, exact round trips and held-out rows.  All texts are made up."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollbook.llm import blocks, decontamination, language, main_text, mixing, near_duplicates, neighbours, sharding, token_counts, token_records, toxicity

DOCS = "doc_id long, text string, lang string, source string, size long, shard int, score double"
ODD = [None, "", " ", "  a  b ", "a ", "\n", "a\n\nb", "\t x", "x▁ y", "a\xa0 b", "<s> </s>", "<|endoftext|> a", "日本語 テキスト", "a\x1cb .\x1c", "don't  I'll", "w " * 30_000]


def words(dice: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(dice.choices(letters, k=dice.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, null ids and sources, copies and edited copies; some columns share names with results."""
    dice, texts = random.Random(1), list(ODD)
    for n in (3, 5, 6, 7, 9, 12, 40, 150, 700):
        base = words(dice, n).split()
        texts += [" ".join(base), " ".join(base).upper()]
        for edits in (1, 2, n // 60, n // 30, n // 12):
            own = list(base)
            for _ in range(edits):
                own[dice.randrange(n)] = "edited"
            texts.append(" ".join(own))
    rows = [(i, t, "en", dice.choice(["s", "t", None]), 1, 2, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None, None, None)], DOCS).cache()


def shingles(text: str | None) -> frozenset:
    own = (text or "").encode().lower().split()
    return frozenset(tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))) if own else frozenset()


@pytest.mark.parametrize(("part", "frequent"), [(2000, 15), (2, 3)])
def test_near_duplicate_groups_equal_brute_force(docs, monkeypatch, part, frequent):
    monkeypatch.setattr(near_duplicates, "MEETING_PART", part)
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, x) in enumerate(rows):
        for j, (_, y) in enumerate(rows[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = sorted(((d, len(x), lowest[g]) for (d, x), g in zip(rows, group)), key=str)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=str) == want


def test_one_document_of_each_group_is_kept_whatever_the_ids(spark):
    dice = random.Random(9)
    texts = [words(dice, 60) for _ in range(8)]
    ids = [None, None, None, 5, 5, 5, 6, 7]
    rows = [*zip(ids, texts), (None, texts[0] + " edited"), (5, texts[4].upper()), (9, texts[1] + " edited"), (5, texts[3]), (None, ""), (None, ""), (5, None)]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 11 and sum(not r["text"] for r in kept) == 3
    assert {(r["text"] or "").lower().removesuffix(" edited") for r in kept} == {*texts, ""}
    assert (9, texts[1] + " edited") in {tuple(r) for r in kept}


def test_similar_sets_share_a_key():
    dice, costs = np.random.default_rng(2), np.random.default_rng(3).integers(0, 200, 1 << 16).astype(np.uint8)
    for size in [*range(1, 40), 60, 64, 65, 100, 128, 170, 257, 400, 513, 1000]:
        for _ in range(20):
            x = np.unique(dice.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            kept = x[dice.random(len(x)) > dice.random() / 4]
            y = np.unique(np.concatenate([kept, dice.integers(0, 1 << 63, size // 9, dtype=np.uint64)]))
            both = len(np.intersect1d(x, y))
            if 100 * both >= 75 * (len(x) + len(y) - both) and not np.array_equal(x, y):
                assert len(np.intersect1d(near_duplicates.subset_keys(x, costs), near_duplicates.subset_keys(y, costs)))
                assert near_duplicates.similar_sketches([near_duplicates.sketch(x), near_duplicates.sketch(y)], np.array([len(x), len(y)]), np.array([0]), np.array([1])).all()


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    want = sorted(((r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or ""))) for r in docs.collect()), key=str)
    assert sorted(map(tuple, token_counts.count_tokens(docs, file).collect()), key=str) == want


def test_token_records_round_trip(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(file), 0
    found = token_records.encode_texts(docs, file).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in sorted(found, key=lambda r: r["start"]):
        with open(r["file"].removeprefix("file:"), "rb") as records:
            key, ids = token_records.read_record(records.read(), r["offset"], r["length"], "<u2")
        assert ids.tolist() == [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"]) == (start, len(ids)) and (key == r["doc_id"] or r["doc_id"] is None)
        start += len(ids)
    assert len(found) == docs.count()


def test_token_counts_and_ids_with_any_white_space(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    dice, folder = random.Random(12), os.environ["TOKENIZER_DIR"]
    texts = ["a  \n", " a \n", "a\n\n", "\n"] + ["".join(dice.choices(["a", "É", "ll", "'", "s", "1", "_", ",", "ß", "²", "日", " ", " ", "\n", "\t", "\r", "\xa0"], k=dice.randint(0, 12))) for _ in range(4000)]
    counter, pieces = token_counts.PieceCounter(f"{folder}/piece_bpe_32k.model"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    assert counter.count(texts) == [len(pieces.encode(t)) for t in texts]
    encoder, library = token_records.text_encoder(f"{folder}/byte_bpe_50k.json"), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in texts:
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    # Made-up words of four letters.
    known = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4), 300_000)]
    texts = [" ".join(known[i : i + 10_000]) for i in range(0, len(known), 10_000)]
    encoder = token_records.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first = [encoder.encode(t) for t in texts]
    monkeypatch.setattr(encoder, "pre_token", None)
    assert [encoder.encode(t) for t in texts] == first
    unspaced = "日" * 5000
    assert encoder.encode(unspaced) == encoder.whole(unspaced) and max(map(len, encoder)) < 100


def test_an_encoder_holds_a_bounded_number_of_words_and_keeps_those_that_recur(monkeypatch):
    monkeypatch.setattr(token_records, "REMEMBERED", 1000)
    encoder, encoded = token_records.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    pre_token = encoder.pre_token
    monkeypatch.setattr(encoder, "pre_token", lambda text: encoded.append(text) or pre_token(text))
    # Made-up words of four letters, each once, with one that comes again and again.
    words = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4), 5000)]
    text = " ".join(f"{word} often" if i % 100 == 0 else word for i, word in enumerate(words))
    assert encoder.encode(text) == encoder.whole(text)
    assert len(encoder) + len(encoder.pre_tokens) + len(encoder.earlier) <= 2000
    assert encoded.count(" often") == 1


def test_records_start_after_those_of_all_earlier_files(spark):
    names = [f"file:/x/part-{part:05d}-8d1c-c{file:03d}.txt" for part in (0, 7, 99_999, 100_000) for file in (0, 1, 999, 1000, 1001)]
    rows = [(i, name, 0, 3 + i) for i, name in enumerate(names)]
    found = token_records.with_starts(spark.createDataFrame(rows, "key long, file string, file_start long, n_tokens long"))
    assert [r["start"] for r in found.orderBy("key").collect()] == [sum(range(3, 3 + i)) for i in range(len(names))]


def test_large_records_are_spread_over_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    made = [bytes(b) for frame in blocks.in_blocks([b"aaaa", b"bbbb", b"c" * 20, b"d"], b"\n") for b in frame["value"]]
    assert made == [b"aaaa\nbbbb", b"c" * 20, b"d"]
    rows = spark.createDataFrame([(bytes([65 + i]),) for i in range(40)], "value binary").coalesce(1)
    blocks.write_blocks(rows, "\n", f"{tmp_path}/out")
    assert sorted(len(f.read_bytes()) for f in (tmp_path / "out").glob("part-*")) == [16, 32, 32]


def test_damaged_records_are_found():
    framed = token_records.frame(b"12345678ab") + b"\n"
    assert list(token_records.unframe(framed * 2)) == [(0, b"12345678ab"), (27, b"12345678ab")]
    with pytest.raises(ValueError):
        list(token_records.unframe(framed[:14] + b"x" + framed[15:]))


def test_shards_are_stable_and_numbered_without_gaps(docs):
    rows = sharding.assign_shards(docs.select("doc_id", "shard"), "doc_id", 7).collect()
    assert len(rows) == docs.count() and all(r["grown_shard"] in (r["shard"], 7) for r in rows)
    for shard in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert np.bincount(sharding.jump_hash(np.arange(70_000), 7)).min() > 9_500


def test_apportionment_by_highest_quotients():
    dice = random.Random(4)
    for _ in range(50):
        weights, seats = [dice.choice([0, dice.random() * 100]) for _ in range(dice.randint(1, 8))] + [1.0], dice.randint(0, 60)
        best = sorted(((-w / (2 * k + 1), i) for i, w in enumerate(weights) if w for k in range(seats)))[:seats]
        assert mixing.apportion(weights, seats) == [sum(i == j for _, j in best) for i in range(len(weights))]


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 3
    assert mixing.capped_targets([10, 100, 0], [3, 1, 2]) == [30.0, 80.0, 0.0]


@pytest.mark.parametrize("bundle", [1000, 3])
def test_small_sources_meet_their_targets_beside_large_ones(spark, monkeypatch, bundle):
    monkeypatch.setattr(mixing, "BUNDLE", bundle)
    large = spark.range(200).selectExpr("id AS doc_id", "'large' AS source", "repeat('w ', 50000) AS text")
    small = spark.range(40).selectExpr("IF(id < 9, null, id % 20) AS doc_id", "'small' AS source", "concat(id, repeat(' w', 9)) AS text")
    rows = mixing.mix_sources(large.union(small), shard_rows=20).collect()
    taken = lambda size: sum(r["taken"] for r in rows if r["size"] == size)
    assert (taken(10), taken(50_000)) == (1200, 9_999_200)
    mixed = mixing.mix_documents(small.union(large.limit(1)), shard_rows=20).where("source = 'small'")
    assert sorted(r["text"].split()[0] for r in mixed.collect()) == sorted(str(i) for i in range(40) for _ in range(3))


def test_language_of_held_out_texts(spark):
    dice, letters = random.Random(5), {"xx": "abcde", "yy": "efghi"}
    rows = [(words(dice, dice.randint(3, 40), letters[lang]), lang) for lang in ("xx", "yy") for _ in range(60)]
    prototypes = language.learn_prototypes(spark.createDataFrame([*rows[::2], (None, "xx"), ("abc", None)], "text string, lang string"))
    odd = [(None, "und"), ("", "und"), ("12 !", "und")]
    found = language.identify(spark.createDataFrame(rows[1::2] + odd, "text string, want string"), prototypes)
    assert found.where("lang_pred <> want").count() == 0
    assert language.identify(spark.createDataFrame([("abc",)], "text string"), {}).first()["lang_pred"] == "und"


def test_documents_in_no_known_language_go(spark):
    dice = random.Random(14)
    known = [(i, words(dice, n), "xx") for i, n in enumerate((1, 3, 30, 300) * 5)]
    odd = [(30, None, "xx"), (31, "", None), (32, "12 34", "xx"), (33, words(dice, 500, "стуфхцчш"), None)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.drop("score").columns + ["score"] and {r["doc_id"] for r in kept.collect()} == set(range(20))


def test_passages_with_few_edits_are_found(spark):
    dice = random.Random(6)
    items = [(i, words(dice, 40)) for i in range(20)] + [(20, None), (21, "short"), (22, "")]
    inside = lambda text: f"{words(dice, 90)}\n{text} {words(dice, 50)}"
    changed = items[1][1][:50] + "zz" + items[1][1][53:120] + items[1][1][122:]
    texts = [inside(items[0][1].upper()), inside(changed), inside("  ".join(items[2][1].split())), words(dice, 300), inside(items[3][1][:90]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, bench).collect()) == [(0, 0), (1, 1), (2, 2), (4, 3)]
    assert decontamination.drop_contaminated(docs, bench).count() == 3
    assert decontamination.find_items(docs, bench.limit(0)).count() == 0


def test_quotes_replaced_words_and_short_items_are_found(spark):
    dice = random.Random(11)
    item, long = words(dice, 30)[:81], words(dice, 80)
    begin = item.index(" ", 35) + 1
    replaced = item[:begin] + "xyzxyz" + item[item.index(" ", begin) :]
    texts = [f"{words(dice, 50)} {t} {words(dice, 50)}" for t in (replaced, long[137:227], "Zig, zag!", "zigs zag", "zig")]
    docs = spark.createDataFrame([(None if i == 0 else 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item), (1, long), (2, "zig, zag"), (3, "zig")], "item_id long, text string")
    found = decontamination.find_items(docs, bench).collect()
    assert sorted((r["item_id"], r["edits"] > 0) for r in found) == [(0, True), (1, False), (2, False), (3, False), (3, False)]
    assert [r["text"] for r in decontamination.drop_contaminated(docs, bench).collect()] == [texts[3]]


def test_everyday_language_drops_nothing(spark):
    dice = random.Random(13)
    texts = [f"{words(dice, 9)} yes {words(dice, 9)}" for _ in range(30)] + [f"{words(dice, 9)} {t}" for t in ("maybe", "maybe so", "no")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "yes"), (2, "maybe"), (None, "no")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, bench).collect()) == list(range(30))


def test_neighbours_equal_brute_force_on_small_data(spark):
    dice = np.random.default_rng(7)
    rows = [(i, v.tolist()) for i, v in enumerate(dice.normal(size=(300, 8)))] + [(300 + i, [1.0] * 8) for i in range(12)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0]), (None, [1.0] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    held = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    for query in range(0, 312, 20):
        scores = (held @ held[query]).round(12)
        scores[query] = -2
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == np.lexsort((np.arange(312), -scores))[:5].tolist()


def test_toxicity_of_held_out_texts(spark):
    dice, bad = random.Random(8), ["vile", "nasty", "rotten"]
    rows = [(" ".join(words(dice, 150).split() + [dice.choice(bad)] * (i % 4 == 0) + words(dice, 60).split()), int(i % 4 == 0)) for i in range(400)]
    scorer = toxicity.train_scorer(spark.createDataFrame(rows[:280] + [(None, 1), ("x", None)], "text string, toxic int"))
    found = toxicity.score_texts(spark.createDataFrame(rows[280:] + [(None, 0), ("", 0)], "text string, want int"), scorer)
    assert found.where("predicted <> want").count() <= 2
    assert toxicity.train_scorer(spark.createDataFrame([], "text string, toxic int")).score(["a"], {})[0] < toxicity.THRESHOLD


def test_labels_that_disagree_are_not_learned(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d"), (6, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 1), (None, 1), (6, 1), (6, 7)], "doc_id long, toxic int")
    assert [tuple(r) for r in toxicity.labelled_texts(docs, labels).collect()] == [("a", 1)]


def test_copies_of_a_text_do_not_change_what_toxicity_learns(spark):
    dice = random.Random(10)
    rows = [(" ".join([*words(dice, 40).split(), *["vile"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(200)]
    once = spark.createDataFrame(rows, "text string, toxic int")
    first = once.where("toxic = 1").orderBy(F.xxhash64("text")).limit(1)
    copied = once.union(first.withColumn("text", F.explode(F.array_repeat("text", 2500))))
    assert toxicity.train_scorer(copied).known == toxicity.train_scorer(once).known != {}


def test_main_text_of_unseen_layouts(spark):
    field = main_text.trained_field()
    pages = list(main_text.example_pages(100, seed=77))
    assert sum(main_text.main_text(html, field) == "\n".join(main) for html, main in pages) >= 90
    page = '<body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two.<p>Three<script>x="</p>"</script> four.</article><footer>&copy; us</footer>'
    rows = main_text.extract_text(spark.createDataFrame([(1, page, 9), (2, None, 9), (3, "", 9)], "page_id long, html string, n_chars int")).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {1: "A & B\nOne two.\nThree four.", 2: "", 3: ""}


@pytest.mark.parametrize("start", ["<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<title>T</title><body>", "<head><title>T</title></head><body>"])
def test_pages_may_leave_out_the_tags_of_their_head(start):
    texts, _ = main_text.blocks_of(f"<!doctype html><html>{start}<p>One.<p>Two.</html>")
    assert texts == ["One.", "Two."]
    assert main_text.blocks_of(f"<html>{start}Bare text.<p>Two.</html>")[0] == ["Bare text.", "Two."]


PROSE = "<h1>Of rivers</h1><p>" + "Water runs down the long hill and into the sea below. " * 6 + "</p><p>It never comes back the same way.</p>"
KEPT = "Of rivers\n" + ("Water runs down the long hill and into the sea below. " * 6).strip() + "\nIt never comes back the same way."


@pytest.mark.parametrize(("page", "text"), [
    (f'<body><form id="aspnetForm" action="/"><div class="topmenu"><a href="/">Home</a></div><div>{PROSE}</div><form class="search"><label>Find it</label></form></form></body>', KEPT),
    (f'<body><article>{PROSE}</article><ol class="commentlist"><li><p>I like this text about rivers a lot.</p></li></ol></body>', KEPT),
    (f'<body><div class="rightcol"><h4>Also read</h4><p>Ten hills you must see.</p></div><main>{PROSE}</main></body>', KEPT),
    ('<body><form class="login"><label>User name</label><p>Forgot your password?</p><button>Go</button></form></body>', ""),
])
def test_forms_around_pages_and_compound_names(page, text):
    assert main_text.main_text(page, main_text.trained_field()) == text


def test_deep_pages_take_linear_time():
    texts, features = main_text.blocks_of("<div>" * 30_000 + "deep" + "<p>x<b>y" * 30_000)
    assert len(texts) == len(features) == 30_001 and texts[0] == "deep"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for made in (near_duplicates.near_duplicate_groups(none), mixing.mix_sources(none), sharding.assign_shards(none, "doc_id"), token_counts.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))):
        assert made.count() == 0
    assert token_records.encode_texts(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
