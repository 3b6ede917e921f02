"""The corpus pipeline on made-up documents with null and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(n))

    item = text(40)
    docs = [(i, text(80), "en", f"s{i % 2}", "clash") for i in range(200)]
    docs += [(200 + i, text(60) + " zorkel" * 5, None, "s0", None) for i in range(40)]
    docs += [(300, docs[0][1], None, None, None), (301, text(30) + " " + item, "en", "s1", None), (302, None, None, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, shard string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 240)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [frame]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], str(tmp_path)))
    ids = [{r["doc_id"] for r in k.select("doc_id").collect()} for k in kept]
    assert all(k.columns == frame.columns for k in kept[:-1])
    assert ids[0] - ids[1] == set(range(200, 240))
    assert ids[1] - ids[2] == {300}
    assert ids[2] - ids[3] == {301}
    assert ids[4] == ids[5] and kept[5].count() == kept[4].count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept[5].count()


def test_repeated_and_null_ids_lose_no_text(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(60)) for _ in range(6)]
    docs = [(1, texts[0]), (7, texts[0]), (7, texts[1]), (8, texts[2]), (8, texts[2]), (8, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (9, texts[5]), (None, texts[5])]
    frame = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, frame, str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts) and kept.columns == frame.columns
    spark.createDataFrame([(1, texts[4]), (2, texts[1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted(set(texts) - {texts[1], texts[4]})


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
