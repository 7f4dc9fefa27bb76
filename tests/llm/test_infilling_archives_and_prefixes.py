"""Infilling examples, WARC archives and the trie of conversation prefixes against brute force.  All texts are made up."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollbook.llm import infilling, joins, prefix_trie, warc

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = ["", " ", "\n\t", "a", " a", "a ", "a  b\n", "\xa0", "日本 語 x", "😀 😀", "\x1c \x85", "x " * 3000 + "y" * 2000 + " z" * 2000]


@pytest.mark.parametrize("text", ODD)
def test_boundaries_are_the_ends_of_units(text, monkeypatch):
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    assert infilling.boundaries(text).tolist() == ends
    monkeypatch.setattr(infilling, "STRETCH", 3)
    assert infilling.boundaries(text).tolist() == ends


def test_rank_index_is_exact_and_small():
    dice = np.random.default_rng(1)
    for steps in (dice.integers(1, 12, 5000), dice.geometric(0.001, 3000), np.ones(4, dtype=int), np.array([0]), np.array([0, 10**6, 1, 1])):
        offsets = np.cumsum(steps)
        index = infilling.RankIndex(offsets)
        assert [index.offset(i) for i in range(len(offsets))] == offsets.tolist()
    assert len(infilling.RankIndex(np.arange(0, 10**6, 5)).firsts) == 1


def test_cut_texts_are_restored(spark):
    dice = random.Random(2)
    texts = [*ODD, None, "has <P> in it", "<", "<S", "ends with <"] + ["".join(dice.choices("ab<PSM> \n", k=30)) for _ in range(300)]
    rows = spark.createDataFrame([(i if i % 50 else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    made = infilling.rearrange(rows.withColumn("doc_id", F.xxhash64("text")))
    made = made.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert Counter(r["restored"] for r in made) == Counter(t or "" for t in texts)
    assert {r["form"] for r in made} == {"plain", "psm", "spm"} and infilling.rearrange(rows).count() == len(texts)
    for r in made:
        assert r["n"] == len(UNIT.findall(r["restored"]))
        if r["form"] != "plain":
            ends = [0, *(m.end() for m in UNIT.finditer(r["restored"]))]
            assert r["prefix_chars"] in ends and r["prefix_chars"] + r["middle_chars"] in ends
            prefix, middle = r["restored"][: r["prefix_chars"]], r["restored"][r["prefix_chars"] :][: r["middle_chars"]]
            suffix = r["restored"][len(prefix + middle) :]
            assert r["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        elif r["output"] == "" or any(mark in r["output"] for mark in ("<P>", "<S>", "<M>")):
            assert (r["prefix_chars"], r["middle_chars"]) == (None, None)
    assert infilling.rearrange(rows.limit(0)).count() == 0


PAGES = [
    (1, "http://a/1", "same"), (2, "http://a/2", "same"), (9, "http://a/\r\n9", "same"), (3, None, None), (4, "http://a/4", ""),
    (5, "http://a/5", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "http://a/6", "é" * 500), (7, "http://a/7", "12345678"),
    (None, "http://a/0", "same"), (None, "http://a/0", "no id"), (None, "http://a/0", "no id"), (8, "http://a/8", "twice"), (8, "http://a/8", "twice"), (8, "http://a/8", "other"),
]


@pytest.mark.parametrize(("chunk_bytes", "smallest"), [(1 << 20, 0), (7, 0), (8, 5)])
def test_archives_round_trip(spark, tmp_path, chunk_bytes, smallest):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{tmp_path}/warc", smallest_revisit=smallest, chunk_bytes=chunk_bytes)
    last = defaultdict(lambda: -1)
    for key, _, html in PAGES:
        last[html or ""] = max(last[html or ""], -1 if key is None else key)
    want = []
    for key, _, html in PAGES:
        data = (html or "").encode()
        revisit = len(data) >= smallest and last[html or ""] not in (-1, key)
        want.append((key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", last[html or ""] if revisit else None))
    assert sorted(map(tuple, warc.read_records(spark, f"{tmp_path}/warc").collect()), key=str) == sorted(want, key=str)
    stored = warc.read_chunks(spark, f"{tmp_path}/warc").where("record_type = 'response'").agg(F.max("n_bytes")).first()[0]
    assert stored <= chunk_bytes


def test_an_archive_without_pages_and_a_damaged_one(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "some text")], "page_id long, url string, html string")
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_records(spark, f"{tmp_path}/none").count() == 0
    warc.write_archives(pages, f"{tmp_path}/one", written_at=dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    whole = b"".join(file.read_bytes() for file in (tmp_path / "one").glob("part-*"))
    ((fields, block),) = warc.parse(whole)
    assert fields["WARC-Date"] == "2026-06-01T00:00:00Z" and bytes(block).endswith(b"\r\n\r\nsome text")
    with pytest.raises(ValueError):
        list(warc.parse(whole[:-6]))


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(1 if i < 3000 else i, i) for i in range(5000)], "k long, v long")
    facts = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("v").alias("low"))
    assert joins.attach(rows, facts, ["k"], "n").agg(F.count("*"), F.sum("low"), F.sum("v")).first() == (5000, sum(range(3000, 5000)), sum(range(5000)))


def brute_force_prefixes(turns, others=()):
    """Every prefix with its members, from whole conversations held in memory."""
    conversations = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in turns:
        if conv is not None:
            conversations[conv].append((-1 if turn is None else turn, (role or "", text or "")))
    whole = {c: tuple(t for _, t in sorted(own)) for c, own in conversations.items()}
    members = defaultdict(list)
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
    children, leaves, saved, rows = Counter(p[:-1] for p in members if p), Counter(), Counter(), []
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        saved[prefix] += (len(members[prefix]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        if prefix:
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(whole[c]) == len(prefix))
        rows.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), children[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_prefixes_equal_brute_force(spark):
    dice, turns = random.Random(3), []
    for conv in range(0, 6000, 97):
        # Turn numbers far apart, so that a conversation lies in several spans; few texts, so that prefixes are shared.
        steps = sorted(dice.sample(range(9000), dice.choice([1, 2, 4, 5, 9, 17])))
        turns += [(conv, t, dice.choice(["user", "tool"]) if i > 3 else "user", dice.choice(["a b", "a  c d"]) if i else "hello") for i, t in enumerate(steps)]
    turns += [(97, None, None, None), (194, None, "user", ""), (291, 3, "us", "era"), (291, 4, "user", "a"), (-5, 1, "user", "hello"), (None, 1, "user", "x")]
    turns += [(conv, turn, role, text) for conv in (7000, 7001, 9005) for turn, role, text in [(1, "user", "same"), (1, "user", "same"), (2, "user", None)]]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    assert sorted(map(tuple, prefix_trie.prefix_nodes(table).collect()), key=str) == brute_force_prefixes(turns)


def test_conversations_without_turns_end_at_the_empty_prefix(spark):
    turns = spark.createDataFrame([(1, 1, "user", "hello")], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1,), (0,), (0,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_nodes(turns, every).collect()), key=str) == brute_force_prefixes([(1, 1, "user", "hello")], [0])
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0
