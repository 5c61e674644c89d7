"""The corpus pipeline on the smallest tables: what each stage drops and keeps."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_drop_documents(spark, small_root, tmp_path):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        stage(spark, docs, small_root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        left = docs.count()
        assert 0 < left <= rows and docs.select("doc_id").distinct().count() == left
        rows = left
    packed = run(spark, small_root)
    assert packed.select("doc_id").distinct().count() == rows
