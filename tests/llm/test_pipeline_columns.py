"""Pipeline stages on tables with more columns than they need."""

import os

import corpus_pipeline


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    item = " ".join(f"i{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", "a", f"mine {i}", "k") for i in range(3)] + [(3, item, "en", "a", "mine 3", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _key string, text_key string")
    for stage, kept in ((corpus_pipeline.quality_stage, rows), (corpus_pipeline.deduplication_stage, rows), (corpus_pipeline.decontamination_stage, rows[:3])):
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == kept
