"""The corpus operators applied to whole landed tables, each ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    centroids, chunks, exact, filter_audit, jaccard, licences, mixing, packing, personal, repeats, search, toxicity, warc,
)
from kestrel.llm.corpus import documents, shared_folder

#: Shares of the training mix by language within a domain; other and unknown languages divide the rest, a twentieth.
LANGUAGE_SHARES = {"src/en": 0.57, "src/de": 0.133, "src/fr": 0.133, "src/es": 0.114}
#: A query vector for every so many ids.
QUERY_EVERY = 100


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names, as tokens by rank."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def batches(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents as two deliveries: ids in the upper half of their range came in last."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    is_new = F.col("doc_id").isNull() | (F.col("doc_id") > middle)
    return docs.where(is_new), docs.where(~is_new)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays: the latest one."""
    return exact.find_copies(*batches(documents(spark, data_dir)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that occur before, in the same document or another."""
    return chunks.repeated_passages(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 1,024 ids."""
    pieces = packing.pack(documents(spark, data_dir), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model of the labels that are not held out."""
    docs = documents(spark, data_dir)
    scored = toxicity.score(docs, toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is in a mix of the corpus's size with set shares of languages."""
    mixed = mixing.mix(documents(spark, data_dir), LANGUAGE_SHARES)
    return mixed.select("doc_id", "lang", "source", F.col("mix_copies").alias("copies"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = documents(spark, data_dir)
    found = personal.find_personal_data(docs, personal.fit(docs))
    kinds = F.transform("pattern_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    digest = F.sha2(_listed("pattern_spans").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed("spans").alias("spans"))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(search.usable(F.col("embedding")))
    vectors = table.select("vec_id", search.scaled(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and the number of documents it is similar to."""
    return jaccard.near_duplicates(documents(spark, data_dir))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_notices(documents(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = repeats.remove_repeats(documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among eight, its distance to the centroid, and how well the clusters fit."""
    found = centroids.cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components.cast("binary"), 256).alias("centroid_sha256"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from the documents of a language, in every order of them."""
    return filter_audit.audit(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all pages as read back from web archives, which are written first."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = warc.write_archives(pages, f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}")
    found = warc.read_archives(archives, payload=False)
    page, first = (warc.page_id(F.col(c)).cast("long") for c in ("record_id", "refers_to"))
    return found.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", first.alias("refers_to"))
