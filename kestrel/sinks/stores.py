"""Bulk writers to external stores: key-value hashes, search indexes, SQL tables, topics.

Every writer runs inside the executors with ``foreachPartition`` (or Spark's own JDBC and
Kafka writers) and sends requests in batches. The store client comes from a factory the
caller passes, so no connection is opened on the Spark driver and any client library
can be used; connection details are arguments, never built in.

Replays are safe: hash fields and upserted rows are keyed, search documents carry their
own ids, the SQL upsert runs as one statement in one transaction, and topic records name
their input row in headers. ``kestrel.streaming.deliveries`` runs the writers on streams.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.delivery import nan_as_null
from kestrel.session import ensure_importable


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...

    def close(self) -> None: ...


class IndexClient(Protocol):
    def bulk_index(self, index: str, doc_type: str, docs: list[tuple[str, dict]]) -> None: ...

    def close(self) -> None: ...


def _chunks(rows: Iterable, size: int):
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_hash(
    fields: DataFrame, name: str, client_factory: Callable[[], HashClient], batch_size: int = 1000
) -> None:
    """Set ``field -> value`` pairs of ``fields`` in the hash ``name``, in batches per task.

    ``fields`` must hold one row per field (``kestrel.operators.delivery.hash_fields``),
    so the order of writes cannot matter and writing twice leaves the same hash.
    """

    def run(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch_size):
                client.hset_many(name, {r["field"]: r["value"] for r in chunk})
        finally:
            client.close()

    ensure_importable(fields.sparkSession)
    fields.select("field", "value").foreachPartition(run)


def write_documents(
    docs: DataFrame,
    index: str,
    doc_type: str,
    client_factory: Callable[[], IndexClient],
    batch_size: int = 500,
) -> None:
    """Index ``doc_id`` plus string fields ``id, ts, temperature`` in bulk requests per task.

    Documents carry their own ids, so a replay after a failure overwrites instead of
    adding copies.
    """

    def run(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch_size):
                client.bulk_index(
                    index,
                    doc_type,
                    [(r["doc_id"], {"id": r["id"], "ts": r["ts"], "temperature": r["temperature"]}) for r in chunk],
                )
        finally:
            client.close()

    ensure_importable(docs.sparkSession)
    docs.select("doc_id", "id", "ts", "temperature").foreachPartition(run)


def merge_statement(table: str, staging: str, key: str, value: str) -> str:
    """The standard SQL ``MERGE`` that updates ``table`` by ``key`` from ``staging`` and inserts new keys."""
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
        f"WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})"
    )


def upsert_jdbc(
    updates: DataFrame,
    url: str,
    table: str,
    key: str,
    value: str,
    properties: dict[str, str],
    merge: Callable[[str, str, str, str], str] = merge_statement,
) -> None:
    """Merge one row per key into a SQL table atomically; a NaN value is stored as null.

    The rows go to a staging table of this run's own with Spark's JDBC writer (in parallel, in
    bulk); one ``MERGE`` then updates matching keys and inserts the others inside a single
    transaction on the database, so readers see the old or the new table, never a mix.
    ``merge`` gives the statement for databases without ``MERGE`` (for example MySQL's
    ``INSERT ... ON DUPLICATE KEY UPDATE``). Needs the JDBC driver on the classpath.
    """
    staging = staging_name(table)
    stored = updates.select(key, nan_as_null(F.col(value)).alias(value))
    stored.write.jdbc(url, staging, mode="error", properties=properties)
    jvm = updates.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        connection.createStatement().executeUpdate(merge(table, staging, key, value))
        connection.commit()
        connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def staging_name(table: str) -> str:
    """A name for a staging table that no other run uses."""
    return f"{table}_staging_{uuid.uuid4().hex[:12]}"


def topic_records(messages: DataFrame, position: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Kafka records without a key: ``value`` and ``headers`` that name the input row.

    Kafka's sink may produce a record again after a failure. Both copies carry the same headers
    ``source-<column>``, one for each column of ``position``, so consumers can tell a repeat from
    a new message.
    """
    headers = [
        F.struct(F.lit(f"source-{c}").alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
        for c in position
    ]
    return messages.select(F.col("value").cast("string").alias("value"), F.array(*headers).alias("headers"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Produce ``topic_records`` to a Kafka topic (needs ``spark-sql-kafka``)."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def stream_to_topic(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Start a stream producing ``topic_records`` to a Kafka topic; the checkpoint keeps progress."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
