"""The whole corpus pipeline on documents made up for the test: good and bad ones, copies and benchmark leaks."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(6)
    word = [f"word{i}" for i in range(300)]
    good = {i: " ".join(rng.choices(word, k=80)) + "." for i in range(240)}
    bad = {i: "".join(rng.choices("!$%&#0123456789 ", k=400)) for i in range(1000, 1060)}
    leaks = {2000: "Quiz: " + " ".join(f"secret{i}" for i in range(20)) + " " + " ".join(rng.choices(word, k=60))}
    copies = {3000 + i: good[5] for i in range(30)}
    texts = good | bad | leaks | copies
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", rng.choice("aab"), len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1000)) for i in [*range(0, 240, 2), *range(1000, 1060, 2)]],
                          "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"secret{i}" for i in range(20)))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "tested")
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert set(kept["quality classifier"]) == set(texts) - set(bad)
    assert set(kept["near-duplicates"]) == set(good) | set(leaks)
    assert set(kept["benchmark decontamination"]) == set(good)
    assert set(kept["source mix"]) <= set(good) and len(kept["source mix"]) > len(good)
    rows = docs.collect()
    assert len(rows) == len(kept["source mix"]) and {r["shard"] for r in rows} <= set(range(corpus_pipeline.SHARDS))
    assert {r["doc_id"]: r["text"] for r in rows}.items() <= good.items()
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()) == sorted(kept["source mix"])
