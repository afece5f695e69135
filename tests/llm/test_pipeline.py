"""The corpus pipeline on small made-up tables."""

import corpus_pipeline
from threatloom.llm.common import saved


def test_stages_keep_columns_and_take_effect(spark, documents, no_documents, texts, scratch):
    item = " ".join(texts[4][1].split()[20:60])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for start in (documents, no_documents):
        docs, kept = start, {}
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs.columns, saved(stage(spark, docs, scratch), "stage")
            assert docs.columns[:len(before)] == before
            kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert "shard" in docs.columns
        if start is documents:
            assert {40, 41, 43, 47} & set(kept["quality rules"]) == set()
            assert {20, 21, 22, 23} & set(kept["near duplicates"]) == set() and 0 in kept["near duplicates"]
            assert len(kept["near duplicates"]) == len(set(kept["near duplicates"]))
            assert 4 in kept["near duplicates"] and 4 not in kept["benchmark decontamination"]
