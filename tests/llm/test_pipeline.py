"""The corpus pipeline, stage by stage, on documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from catalogflow.workspace import written


def test_stages_keep_columns_and_end_in_packed_pieces(spark, odd_docs, tmp_path):
    docs, left = odd_docs.withColumn("n_chars", odd_docs.doc_id), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = written(stage(spark, docs, str(tmp_path)), name)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert not left[0] & {4, 5, 9}  # texts without letters
    assert not left[1] & {1}  # a copy of a text with a larger id
    assert 3 not in left[2]  # a near copy
    assert left[4] == left[3]
