"""A training corpus from raw documents: five stages, each written before the next one reads it."""

from pyspark.sql import DataFrame, SparkSession

from aulamart.llm import stages
from aulamart.session import scratch_path

STAGES = [
    ("language", stages.keep_known_languages),
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.keep_one_of_each_group),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
