"""The whole corpus pipeline on a small collection made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_texts_and_packs_them(spark, tmp_path):
    rng = np.random.default_rng(7)
    vocabulary = {1: [f"plain{i}" for i in range(3000)], 0: [f"junk{i}" for i in range(300)]}

    def text(quality: int, words: int = 120) -> str:
        return " ".join(rng.choice(vocabulary[quality], words))

    qualities = {i: int(i % 4 != 0) for i in range(1000, 1400)}
    texts = {i: text(quality) for i, quality in qualities.items()}
    passage = text(1, 70)
    texts |= {
        1: text(1),
        2: f"{text(1)} {passage}",
        3: f"{passage} {text(1)}",
        5: "too short",
        6: None,
        7: "over and over " * 60,
        8: text(0),
    }
    texts[4] = texts[1] + " more"
    spark.createDataFrame([(i, own, "en", "made-up", len(own or "")) for i, own in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, quality, 0) for i, quality in qualities.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {r.doc_id: r.doc_tokens for r in packed}
    # Bad, short, repetitive and copied texts are gone; clean ones stay.
    assert set(tokens) == {1, 2, 3} | {i for i, quality in qualities.items() if quality}
    # The passage stays in the first text that has it and is cut from the second.
    assert tokens[3] < 0.75 * tokens[2]
    assert sum(r.length for r in packed) == sum(tokens.values())
    assert max(r.offset + r.length for r in packed) <= 1024
