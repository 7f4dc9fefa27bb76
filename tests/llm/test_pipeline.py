"""The corpus pipeline from documents to token files, on a few made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import corpus_pipeline
from tollbook.llm.token_records import read_record, text_encoder


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, tmp_path):
    dice = random.Random(1)
    text = lambda n: " ".join("".join(dice.choices("abcdefgh", k=dice.randint(2, 7))) for _ in range(n))
    clean, item = [text(80) for _ in range(30)], text(20)
    odd = [None, "", "123 456", f"{text(30)} {item} {text(30)}", clean[0], clean[1] + " edited"]
    rows = [(i, t, "xx", f"source {i % 3}", len(t or "")) for i, t in enumerate(clean + odd)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = set()
    for r in found:
        with open(r["file"].removeprefix("file:"), "rb") as records:
            key, ids = read_record(records.read(), r["offset"], r["length"], encoder.kind)
        assert key == r["doc_id"] and len(ids) == r["n_tokens"]
        texts.add(encoder.tokenizer.decode(np.asarray(ids[:-1]).tolist()))
    # The mix may repeat a text or take only a part of it.
    kept = {t for t in clean if any(part in t for part in texts)} | {t for t in clean if any(t in part for part in texts)}
    assert len(kept) >= 25 and not any(item in t or t.strip() in ("", "123 456") for t in texts)
    assert len({r["doc_id"] for r in found} & {0, 34}) <= 1 and len({r["doc_id"] for r in found} & {1, 35}) <= 1
