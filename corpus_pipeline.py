"""From raw documents to the shards of a training mix, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  It works on
all documents that the stage before it kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.decontamination import drop_leaked
from ordermart.llm.mixing import draw_mix
from ordermart.llm.quality import drop_low_quality
from ordermart.llm.sharding import shard_corpus
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.workspace import materialize

STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_leaked),
    ("source_mix", draw_mix),
    ("shards", shard_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each stored before the next one reads it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: materialize(stage[1](spark, docs, sf_dir), stage[0]), STAGES, documents)
