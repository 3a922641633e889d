"""The whole chain from documents to token files."""

import corpus_pipeline
from oracle import data_root


def test_all_stages_run_on_documents(spark):
    root = data_root("sf0.001")
    documents = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: r.start)
    assert len({r.doc_id for r in rows}) > len(documents) / 3 and {r.doc_id for r in rows} <= set(documents)
    assert all(documents[r.doc_id].text for r in rows)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_no_documents_give_no_tokens(spark, tmp_path):
    root = data_root("sf0.001")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
