"""The stages of the corpus pipeline on sample and made-up rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.tables import table_path


def test_pipeline_ends_in_tokens(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "ids", "decoded"] and 0 < found.where("size(ids) > 0").count()


def test_stages_keep_the_columns_of_odd_tables(spark, sf001):
    # made up: repeated rows, null in every column, names that stages use themselves
    rows = [(1, None, "en", "a", 0), (None, "", None, None, None), (2, "a b c d", "en", "a", 7), (2, "a b c d", "en", "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.withColumns({name: F.lit(1) for name in ("row", "score", "quality", "key", "size", "id", "copies", "hash")})
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, sf001).columns == docs.columns
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001).collect()
    assert len(kept) == 2


def test_clean_documents_pass_the_first_stage(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    labels = spark.read.parquet(table_path(sf001, "labels"))
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf001).join(labels, "doc_id").groupBy("quality").count()
    all_ = docs.join(labels, "doc_id").groupBy("quality").count()
    kept, all_ = ({r.quality: r["count"] for r in t.collect()} for t in (kept, all_))
    assert kept[1] >= 0.97 * all_[1] and kept.get(0, 0) <= 0.2 * all_[0]
