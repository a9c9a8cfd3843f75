"""The corpus pipeline over the documents table and over tables with odd rows. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberwx.plans.layout import new_layout


@pytest.fixture(scope="module")
def folder(spark):
    """A small folder of tables: copies, a benchmark item, a secret, NULLs and an extra column."""
    path = new_layout(spark, "test_pipeline").root
    words = [f"w{i * 7919 % 1000}x" for i in range(400)]
    plain = [" ".join(words[k * 40 : k * 40 + 40]) for k in range(8)]
    item = "which of these seven rivers runs through the old town before it meets the northern sea in late spring"
    texts = [*plain, plain[0], plain[0], plain[1] + " and " + item, " ".join(words[320:360]) + " password = hunter2hunter2", None, "", None]
    rows = [(i, t, "en", "web", len(t or ""), 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score double")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_decides_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        if name != "pieces":
            assert docs.columns == columns
        if name == "secrets":
            assert docs.where(F.col("text").contains("hunter2")).count() == 0
    everything = list(range(15))
    assert kept["toxicity"] == everything
    assert len({0, 8, 9} & set(kept["similar documents"])) == 1
    assert set(everything) - {0, 8, 9} <= set(kept["similar documents"])
    assert set(kept["similar documents"]) - set(kept["benchmark decontamination"]) == {10}
    assert kept["pieces"] == kept["secrets"] == kept["benchmark decontamination"]


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test-stage")
        assert docs.count() == 0
