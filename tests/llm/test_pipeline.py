import os

import corpus_pipeline


def test_stages_hand_on_documents_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.dtypes == docs.dtypes, name
        rows = left.collect()
        assert len({r.doc_id for r in rows}) == len(rows) and {r.doc_id for r in rows} <= set(before)
        left = spark.createDataFrame(rows, docs.schema)
    assert 0.4 * len(before) < len(rows) < len(before)
    assert any(r.text != before[r.doc_id] for r in rows)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in rows}
