import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD, documents, prose


@pytest.fixture
def tables(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    item = prose(77, 40)
    texts = [*[prose(i, 200) for i in range(20)], prose(0, 200), prose(90, 100) + "\n" + item, *ODD]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_clean_documents_and_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.select("doc_id").collect()} >= set(range(20)), name


def test_run_encodes_what_is_kept(spark, tables):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(range(20)) <= set(rows) and 21 not in rows
    assert all(r.restored for r in rows.values())
