import corpus_pipeline
from tests.llm.corpus import documents, prose


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    item = prose(7777, 40)
    texts = {i: prose(i, 60) for i in range(300)}
    # Harmless invented words stand for insults, and example.com for a person's address.
    texts |= {i: f"{texts[i]} blorped" for i in range(0, 300, 6)}
    texts |= {301: texts[1], 302: f"{prose(302, 300)} {item}", 303: f"{prose(303, 60)} me@example.com", 304: None}
    labels = [(i, int(i % 6 == 0)) for i in range(300)]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p["doc_id"] for p in packed} == set(texts) - set(range(0, 300, 6)) - {301, 302}
