"""Running aggregates in arrival order that never put a whole key in one task.

Most results of a keyed stream depend on arrival order: the count so far, the maximum so
far, the previous reading. A plain ``Window.partitionBy(key).orderBy(seq)`` computes them,
but it sends every row of a key to one task, and one sensor or word may hold a third of
all rows. The global forms (a watermark over all keys, a running row number) are worse:
an unpartitioned window moves everything to a single task.

The operators here use a two-level scan instead:

1. ``with_order_buckets`` cuts the rows at quantiles of the order column into arrival
   buckets of about ``rows_per_bucket`` rows. A small input is one bucket.
2. ``running`` computes each aggregate within ``(key, bucket)`` groups, which spreads
   a hot key over many tasks; it aggregates each group to one summary row, takes the
   prefix over earlier buckets of the key on that small table, and adds it back.

The aggregates must be associative: sums, counts, maxima and minima of numbers or of
structs (a max over ``struct(order, value)`` is "the last value", a max over
``struct(value, -order)`` is "the earliest maximum"). Spark orders NaN above every
number, so maxima and minima over doubles treat NaN as the largest value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel import session

BUCKET = "_order_bucket"

_AGGREGATE = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``how`` of ``value`` so far."""

    name: str
    value: Column
    how: str  # "sum", "max" or "min"

    def __post_init__(self) -> None:
        if self.how not in _AGGREGATE:
            raise ValueError(f"unsupported running aggregate {self.how!r}")


def _combine(how: str, before: Column, local: Column) -> Column:
    if how == "sum":
        return (
            F.when(before.isNull(), local).when(local.isNull(), before).otherwise(before + local)
        )
    if how == "max":
        return F.greatest(before, local)
    return F.least(before, local)


#: Buckets that are cut at once, by numbers that the Spark driver holds.
MAX_CUTS = 10_000
#: Buckets that each of them is cut into, level by level, where an input needs more.
CHILDREN = 100
#: Column metadata of ``BUCKET``: how often buckets were cut again, and into how many.
_LEVELS, _CHILDREN = "kestrel.levels", "kestrel.children"


def with_order_buckets(
    df: DataFrame, order: str, rows_per_bucket: int | None = None, max_cuts: int = MAX_CUTS, children: int = CHILDREN
) -> DataFrame:
    """Add ``BUCKET``, a range bucket of ``order`` that never decreases with it.

    Buckets hold about ``rows_per_bucket`` rows, and at most half as many again for each level, however the
    order values are spread: they are cut at quantiles, whose rank error is a quarter of a bucket. Only
    equal order values stay together in any number. Rows without an order value come first.

    Two small jobs run here, a row count and the quantiles of the order column. The Spark driver
    gets one number per bucket, ``max_cuts`` at most. If that is not enough, every bucket is cut into
    ``children`` again, at quantiles that are kept as a table in the shared checkpoint folder.
    """
    limit = rows_per_bucket or session.rows_per_bucket(df.sparkSession)
    needed = math.ceil(df.count() / limit)
    buckets = min(needed, max_cuts)
    cuts = []
    if buckets > 1:
        shares = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(df.approxQuantile(order, shares, 1 / (4 * buckets))))
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    splits = [-math.inf, *cuts, math.inf]
    out = Bucketizer(splits=splits, inputCol=order, outputCol=BUCKET, handleInvalid="keep").transform(df)
    out = out.withColumn(BUCKET, F.coalesce(F.col(BUCKET).cast("long"), F.lit(-1).cast("long")))
    levels = 0
    while buckets < needed:
        out = _cut_again(out, order, children)
        buckets, levels = buckets * children, levels + 1
    return out.withMetadata(BUCKET, {_LEVELS: levels, _CHILDREN: children})


def _cut_again(df: DataFrame, order: str, children: int) -> DataFrame:
    """Cut each bucket at quantiles of its own rows."""
    shares = [i / children for i in range(1, children)]
    cuts = df.groupBy(BUCKET).agg(F.percentile_approx(order, shares, 4 * children).alias("_cuts"))
    cuts = session.stored(cuts)
    child = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= F.col(order))), F.lit(0))
    joined = df.join(cuts, BUCKET).withColumn(BUCKET, F.col(BUCKET) * children + F.greatest(child, F.lit(0)))
    return joined.select(*df.columns)


def has_buckets(df: DataFrame) -> bool:
    return BUCKET in df.columns


def running(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    aggregates: list[Running],
    exclusive: bool = False,
    carried: DataFrame | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Add one column per ``Running`` aggregate over each key's rows in ``order``.

    With ``exclusive`` the current row is left out (the value over strictly earlier rows,
    null for the first row of a key). ``keys`` may be empty for a scan over all rows.
    Keys compare null-safely. ``carried`` holds what the aggregates came to over rows before
    these, in their names' columns: one row per key.

    The rows are read twice, for the summaries and for the values within buckets. With ``read_once`` both
    take them from one shuffle; that needs rows whose columns are all keys, order or input of the aggregates.
    """
    frame_end = -1 if exclusive else Window.currentRow
    if carried is not None and not has_buckets(df):
        return running(df.withColumn(BUCKET, F.lit(0).cast("long")), keys, order, aggregates, exclusive, carried, read_once).drop(BUCKET)
    if not has_buckets(df):
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select(
            "*", *[_AGGREGATE[a.how](a.value).over(window).alias(a.name) for a in aggregates]
        )

    # Null-safe forms of the keys, so that the join can use the partitioning of the window.
    safe = [f"_k{i}" for i in range(len(keys))] + [f"_n{i}" for i in range(len(keys))]
    parts = [*safe, BUCKET]

    def with_safe_keys(frame: DataFrame) -> DataFrame:
        return frame.select(
            "*",
            *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}") for i, k in enumerate(keys)],
            *[F.col(k).isNull().alias(f"_n{i}") for i, k in enumerate(keys)],
        )

    rows = with_safe_keys(df)
    if read_once:
        rows = rows.repartition(*parts)
    # One row per key and bucket, combined before it is shuffled.
    summed = [replace(a, name=f"_s_{a.name}") for a in aggregates]
    # Spark shares a shuffle between steps that use the same columns of it, so there the summaries name the keys too.
    summary = rows.groupBy(*parts, *(keys if read_once else [])).agg(*[_AGGREGATE[a.how](a.value).alias(a.name) for a in summed])
    summary = summary.select(*parts, *[a.name for a in summed])
    if carried is not None:
        before = with_safe_keys(carried).select(*safe, F.lit(_BEFORE_ALL).alias(BUCKET), *[F.col(a.name).alias(f"_s_{a.name}") for a in aggregates])
        summary = summary.unionByName(before)
    marks = df.schema[BUCKET].metadata
    prefix = _prefix(summary, safe, summed, marks.get(_LEVELS, 0), marks.get(_CHILDREN, CHILDREN))
    prefix = prefix.select(*parts, *[F.col(f"_s_{a.name}").alias(f"_p_{a.name}") for a in aggregates])
    within = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = rows.select("*", *[_AGGREGATE[a.how](a.value).over(within).alias(f"_l_{a.name}") for a in aggregates])
    return local.join(prefix, parts).select(
        *df.columns,
        *[_combine(a.how, F.col(f"_p_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name) for a in aggregates],
    )


#: Bucket of what came before all rows.
_BEFORE_ALL = -(1 << 60)


def _prefix(summary: DataFrame, keys: list[str], aggregates: list[Running], levels: int, children: int) -> DataFrame:
    """Each aggregate over the key's earlier buckets, from one row per key and bucket.

    Where buckets were cut in several levels, so are their summaries: those with one parent are scanned
    together, after what the parent's own scan says came before it. No task gets more rows of a key than
    there are first-level buckets.
    """
    names = [a.name for a in aggregates]

    def before(*scope: str) -> list[Column]:
        earlier = Window.partitionBy(*scope).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        return [_AGGREGATE[a.how](a.name).over(earlier).alias(a.name) for a in aggregates]

    if not levels:
        return summary.select(*keys, BUCKET, *before(*keys))
    nested = summary.withColumn("_parent", F.floor(F.col(BUCKET) / children))
    parents = nested.groupBy(*keys, F.col("_parent").alias(BUCKET)).agg(*[_AGGREGATE[a.how](a.name).alias(a.name) for a in aggregates])
    above = _prefix(parents, keys, aggregates, levels - 1, children)
    above = above.select(*keys, F.col(BUCKET).alias("_parent"), *[F.col(n).alias(f"_above_{n}") for n in names])
    here = nested.select(*keys, "_parent", BUCKET, *before(*keys, "_parent"))
    return here.join(above, [*keys, "_parent"]).select(
        *keys, BUCKET, *[_combine(a.how, F.col(f"_above_{a.name}"), F.col(a.name)).alias(a.name) for a in aggregates]
    )


def previous(df: DataFrame, keys: list[str], order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row in ``order`` (null for the first)."""
    last = Running(f"_last_{name}", F.struct(F.col(order).alias("o"), value.alias("v")), "max")
    out = running(df, keys, order, [last], exclusive=True)
    return out.withColumn(name, F.col(f"_last_{name}.v")).drop(f"_last_{name}")


def sliding_frame(
    df: DataFrame,
    keys: list[str],
    rank: str,
    lookback: int,
    aggregates: dict[str, Column],
    include_current: bool = True,
    block_rows: int | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Aggregates over the ``lookback`` rows before each row of a key (by ``rank``).

    ``rank`` must number each key's rows 1, 2, 3, ... (see ``running``). ``aggregates``
    maps output names to window aggregate expressions such as ``F.avg("temperature")``.
    With buckets present, the rows are grouped into blocks of ``block_rows`` ranks per
    key, and the last ``lookback`` rows of each block are copied into the next block, so
    every frame is complete inside one block and no key needs a single task. ``carried`` holds
    ranked rows from before these, which frames may reach; they give no rows of their own.
    """
    end = Window.currentRow if include_current else -1
    if carried is None and not has_buckets(df):
        window = Window.partitionBy(*keys).orderBy(rank).rowsBetween(-lookback, end)
        return df.select("*", *[expr.over(window).alias(name) for name, expr in aggregates.items()])

    size = block_rows or session.rows_per_bucket(df.sparkSession)
    if size <= lookback:
        raise ValueError("block_rows must exceed lookback")
    columns = [c for c in df.columns if c != BUCKET]
    base = df.select(*columns).withColumn("_halo", F.lit(False))
    if carried is not None:
        base = base.unionByName(carried.withColumn("_halo", F.lit(True)), allowMissingColumns=True)
    # The last ``lookback`` ranks of each block are copied into the next block.
    own = F.floor((F.col(rank) - 1) / size)
    blocks = F.when(F.col(rank) > (own + 1) * size - lookback, F.array(own, own + 1)).otherwise(F.array(own))
    framed = base.select("*", F.explode(blocks).alias("_block")).withColumn("_halo", F.col("_halo") | (F.col("_block") > own))
    window = Window.partitionBy(*keys, "_block").orderBy(rank).rowsBetween(-lookback, end)
    return (
        framed.select("*", *[expr.over(window).alias(name) for name, expr in aggregates.items()])
        .where(~F.col("_halo"))
        .drop("_block", "_halo")
    )
