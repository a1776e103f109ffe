"""The stages one after another over a small corpus."""

import corpus_pipeline
from tablelens.llm.exact_dedup import equal_texts
from tablelens.llm.near_dedup import near_duplicate_groups
from tablelens.llm.personal_data import personal_data


def test_each_stage_takes_effect(spark, sf0001):
    docs = given = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == given.columns, name
        assert 0 < out.count() <= docs.count()
        docs = out
    assert equal_texts(docs, "doc_id", "text").where("NOT kept").count() == 0
    assert near_duplicate_groups(docs, "doc_id", "text").where("id != component").count() == 0
    # masks leave nothing that a second look would find
    assert personal_data(docs, "doc_id", "text").where("size(spans) > 0").count() == 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_odd_and_empty_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).where("length > 4096 OR sequence_id IS NULL").count() == 0
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
