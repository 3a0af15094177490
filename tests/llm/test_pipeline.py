"""The whole pipeline on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from seismic_spark.llm import mixing


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(5)
    text = lambda: " ".join(f"{rng.choice(['ra', 'lo', 'té'])}{rng.randint(0, 9999)}" for _ in range(300))
    texts = [text() for _ in range(40)]
    texts[5] = texts[4] + " end"
    texts[6] += " password: made4up4test"  # invented for the test
    rows = [(i, t, "s1" if i % 2 else None, len(t), "own") for i, t in enumerate(texts)] + [(40, "too short", "s1", 9, "own"), (41, None, "s1", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint, kept string")
    docs = docs.selectExpr("*", *(f"'own' AS {name}" for name in ("start", "slot", "_id", "_may", "simhash", "_source")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).filter("doc_id = 6").first()
    assert masked.text.endswith(" <secret>")
    assert masked.n_chars == len(masked.text)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == [i for i in range(40) if i != 5]
    assert all(r.decodes and r.n_tokens == len(r.token_ids) for r in result)


def test_result_is_in_the_order_of_the_mix_over_several_files(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    rows = [(i, "word " * rng.randint(1, 9000), "s1" if i % 3 else "s2") for i in range(60)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(result.inputFiles()) > 1
    places = {r.doc_id: (r.slot, r.start) for r in mixing.mixed_slots(docs).collect()}
    got = result.collect()
    assert [r.doc_id for r in got] == sorted(places, key=places.get)
    assert all((r.slot, r.start) == places[r.doc_id] for r in got)
