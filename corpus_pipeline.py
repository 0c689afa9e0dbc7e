"""From raw documents to token ids: quality filter, near-duplicate removal,
benchmark removal, redaction of personal data, and encoding.

    run(spark, "/data/corpus")   # a folder with documents, labels and benchmark
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from outreach.llm import queries
from outreach.session import materialize

STAGES = [
    ("quality", queries.keep_good),
    ("near_duplicates", queries.keep_one_of_each),
    ("benchmark", queries.cut_benchmark),
    ("personal_data", queries.redact_personal_data),
    ("tokens", queries.encode_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each is written once and read by the next."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
