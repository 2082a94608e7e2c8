import os

import corpus_pipeline
from haulspec.llm import queries
from haulspec.sources.tables import table_path


def test_stages_run_in_order_over_the_corpus(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    kept = docs.count()
    assert 0 < kept <= 2 * before
    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    assert encoded.count() == kept
    assert encoded.where("n_tokens <= 0").count() == 0


def test_odd_rows_and_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0),
            (3, "one clear sentence of text", "en", "a", 26), (4, "ein klarer deutscher Satz", "de", None, 25)]
    for name, part in (("odd", rows), ("empty", [])):
        folder = os.path.join(tmp_path, name)
        spark.createDataFrame(part, schema).write.parquet(table_path(folder, "documents"))
        assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "n_tokens", "ids"]


def test_document_queries_return_one_row_per_document(spark, sf001):
    n = spark.read.parquet(table_path(sf001, "documents")).count()
    for query in (queries.document_languages, queries.document_simhash_groups, queries.document_tokens,
                  queries.document_personal_data, queries.document_mix):
        found = query(spark, sf001)
        assert found.count() == n, query.__name__
        assert found.select("doc_id").distinct().count() == n, query.__name__
