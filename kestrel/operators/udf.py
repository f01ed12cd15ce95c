"""User functions with per-task setup and teardown, and user-defined mergeable aggregates.

``rich_map`` runs a user's ``setup`` once per task before its first row and ``teardown``
after its last row, also when the task fails; the rows pass through ``fn`` in Arrow
batches. ``mergeable_aggregate`` runs a user aggregate with ``create/add/merge/result``
steps as a two-phase aggregation: partial accumulators per task and key, then a merge
per key, so no key's rows are ever gathered in one place.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ensure_importable


def keep_nan(frame: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    """Mark only missing values as null in double columns, so NaN reaches Spark as NaN.

    Spark's pandas-to-Arrow conversion treats every ``isnull()`` value as null, and plain
    float columns report NaN as null; a nullable float array with an explicit mask does not.
    """
    for field in schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            values = [None if v is None or v is pd.NA else v for v in frame[field.name].tolist()]
            missing = np.array([v is None for v in values], dtype=bool)
            data = np.array([0.0 if v is None else v for v in values], dtype="float64")
            frame[field.name] = pd.arrays.FloatingArray(data, missing)
    return frame


def rich_map(
    rows: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str | T.StructType,
    setup: Callable[[], Any] = lambda: None,
    teardown: Callable[[Any], None] = lambda resource: None,
) -> DataFrame:
    """Map batches with ``fn(batch, resource)``; ``resource = setup()`` once per task.

    ``teardown(resource)`` runs after the task's last batch, and also when a batch fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            teardown(resource)

    ensure_importable(rows.sparkSession)
    return rows.mapInPandas(run, schema)


@dataclass(frozen=True)
class Aggregate:
    """A user aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(acc, acc) -> acc`` and ``result(acc) -> value``."""

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


#: Accumulators that one task of ``mergeable_aggregate`` holds at most.
MAX_ACCUMULATORS = 50_000


def mergeable_aggregate(
    rows: DataFrame,
    keys: list[str],
    columns: list[str],
    agg: Aggregate,
    result_type: str,
    max_accumulators: int = MAX_ACCUMULATORS,
) -> DataFrame:
    """Apply ``agg`` per group of ``keys``; one row per group: ``keys`` and ``result``.

    Phase one folds each task's rows into pickled accumulators per key (a partial
    aggregate, like Spark's own map-side combine). A task passes them on whenever it holds
    ``max_accumulators``, so its memory does not grow with the number of keys. Phase two
    shuffles only these accumulators by key, gathers them per key and merges them, many
    keys per Arrow batch, so no key's rows are ever gathered in one place.
    """
    key_schema = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)

    names = list(dict.fromkeys([*keys, *columns]))

    def packed(accs: dict[tuple, Any]) -> pd.DataFrame:
        out = {c: [k[i] for k in accs] for i, c in enumerate(keys)}
        out["acc"] = [pickle.dumps(a) for a in accs.values()]
        return pd.DataFrame(out, columns=[*keys, "acc"])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for batch in batches:
            for values in zip(*[batch[c].tolist() for c in names]):
                record = dict(zip(names, values))
                k = values[: len(keys)]
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, record)
                if len(accs) >= max_accumulators:
                    yield packed(accs)
                    accs = {}
        if accs:
            yield packed(accs)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for blobs in batch["accs"]:
                acc = None
                for blob in blobs:
                    part = pickle.loads(blob)
                    acc = part if acc is None else agg.merge(acc, part)
                results.append(agg.result(acc))
            out = batch[keys].copy()
            out["result"] = results
            yield keep_nan(out, T.StructType([T.StructField("result", result_schema)]))

    result_schema = T._parse_datatype_string(result_type)
    ensure_importable(rows.sparkSession)
    partials = rows.select(*keys, *[c for c in columns if c not in keys]).mapInPandas(
        partial, f"{key_schema}, acc binary"
    )
    gathered = partials.groupBy(*keys).agg(F.collect_list("acc").alias("accs"))
    return gathered.mapInPandas(final, f"{key_schema}, result {result_type}")


def average_aggregate(column: str) -> Aggregate:
    """The example aggregate: mean of ``column`` as ``(sum, count)`` accumulators."""
    return Aggregate(
        create=lambda: (0.0, 0),
        add=lambda acc, row: (acc[0] + row[column], acc[1] + 1),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        result=lambda acc: acc[0] / acc[1] if acc[1] else None,
    )


def id_length_batch(batch: pd.DataFrame, resource: Any) -> pd.DataFrame:
    """The example rich map: ``line_id, id, id_length`` (UTF-16 code units of ``id``)."""
    lengths = batch["id"].map(lambda s: len(s.encode("utf-16-le")) // 2)
    return pd.DataFrame({"line_id": batch["line_id"], "id": batch["id"], "id_length": lengths.astype("int32")})
