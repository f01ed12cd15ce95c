"""From raw documents to training sequences: a pipeline of stages that are stored in between.

Each stage takes ``(spark, docs, data_dir)`` and returns what is left of the documents, with all
their columns; the last returns packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import exact, jaccard, jobs, mixing, packing, toxicity
from kestrel.llm.corpus import documents, shared_folder

#: Tokens of the training mix as a share of those that reach the mixing stage.
MIX_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    dropped = exact.find_copies(*jobs.batches(docs)).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    dropped = jaccard.near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the training mix, each at most once."""
    mixed = mixing.mix(docs, jobs.LANGUAGE_SHARES, budget_share=MIX_SHARE, max_epochs=1)
    return mixed.where("mix_copies > 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the documents in training sequences, with their ids."""
    return packing.pack(docs, jobs.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written as Parquet and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
