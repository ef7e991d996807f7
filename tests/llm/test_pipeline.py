"""The corpus pipeline end to end on a small folder of tables."""

import corpus_pipeline
from tests.support import data_dir


def test_stages_keep_the_columns_of_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, folder).cache()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[3] > 0 and sizes[4] == sizes[5]
    assert docs.filter("n_tokens < 1 OR n_tokens <> size(token_ids)").count() == 0


def test_documents_stay_without_labels_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, None)], "doc_id long, text string")
    # Made-up labels of documents that do not exist.
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100, 110)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).count() == 3
