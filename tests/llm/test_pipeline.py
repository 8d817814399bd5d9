"""The corpus pipeline, stage by stage, over the sample documents."""

from __future__ import annotations

import re

import corpus_pipeline
from paddock.llm.queries import SEQUENCE_TOKENS
from paddock.llm.texts import stored

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_every_stage_works_on_what_the_one_before_it_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, folder), "stage")
        rows = docs.collect()
        after = {r.doc_id: r.text for r in rows}
        assert docs.columns == columns and len(rows) == len(after), name
        assert set(after) <= set(before) and len(after) > len(before) / 2, name
        if name == "personal data":
            assert set(after) == set(before)
            assert any(EMAIL.search(t or "") for t in before.values())
            assert not any(EMAIL.search(t or "") for t in after.values())
            assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
        else:
            assert len(after) < len(before), name
            assert all(after[i] == before[i] for i in after), name
        before = after
    pieces = pack(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == set(before)
    end: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= SEQUENCE_TOKENS
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
