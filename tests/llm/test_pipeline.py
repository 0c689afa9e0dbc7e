"""The pipeline's stages on tables with columns named like their own."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from outreach.llm.words import id_blocks
from outreach.session import materialize

NAMES = ["_id", "_key", "_spans", "_near", "_near_id", "_row", "_rank", "_quality", "_hit_clean_text"]


def test_stages_leave_other_columns_alone(spark, small_dir):
    """Each extra column holds a made-up value that depends on the id."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, small_dir), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.where(" OR ".join(f"NOT `{c}` <=> concat('{c}', doc_id)" for c in NAMES)).count() == 0, name
        docs = kept
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    whole = corpus_pipeline.run(spark, small_dir)
    assert ids.count() == docs.count() and ids.exceptAll(whole).count() == whole.exceptAll(ids).count() == 0


def test_text_ids_are_dealt_in_order(spark):
    docs = spark.range(900).selectExpr("concat('k', lpad(id, 4, '0'), \"'\") AS id", "repeat('x', 100) AS text")
    block, count = id_blocks(docs, "id", "text", 4000)
    found = sorted(map(tuple, docs.select("id", block).collect()))
    assert count > 10 and [b for _, b in found] == sorted(b for _, b in found) and {b for _, b in found} == set(range(count))
