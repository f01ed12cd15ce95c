"""Mix sources to target weights along a tree of domains, languages and sources.

A budget of tokens runs down the tree. At each node it is shared among the children by weight; what
a child cannot supply goes to its siblings first, and what a whole subtree cannot supply to the
siblings of its parent. Each leaf then gives whole passes over its documents and, of one more pass in
a seeded order, the prefix that holds the rest of its tokens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.corpus import durable, whole_text

#: Children without a given share divide what is left in proportion to their tokens to this power.
SMOOTHING = 0.7
#: What they divide if nothing is left: so little that they only take up what their siblings cannot supply.
SPARE_SHARE = 1e-18
#: Tokens below which a budget is none.
_LEAST_BUDGET = 1e-3
#: Leaves whose budgets are sent to every executor; more are joined with a shuffle.
BROADCAST_LEAVES = 10_000
_HISTOGRAM_BITS = 10
_LEVELS = ("mix_domain", "mix_language", "mix_leaf")


def leaf_columns() -> dict[str, Column]:
    """The paths of a document's domain, language and source in the tree.

    The domain is the run of letters that the source's name begins with; null names count as empty.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    domain = F.regexp_extract(source, r"^\p{L}*", 0)
    language = F.concat_ws("/", domain, F.coalesce(F.col("lang").cast("string"), F.lit("")))
    return dict(zip(_LEVELS, (domain, language, F.concat_ws("/", language, source))))


def mix(
    documents: DataFrame,
    shares: Mapping[str, float] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The documents (``doc_id, text, lang, source``, others pass through) with ``mix_copies``.

    ``mix_copies`` says how often the document is in the mix, 0 for those left out. ``shares`` gives
    children, by path such as ``web/en`` or ``web/en/web3``, their share of their parent's budget. If the
    shares add up to 1, children without one only take up what the others cannot supply; a share of 0 leaves a child out.
    The whole budget is ``budget_share`` times the corpus's tokens, estimated as a quarter of the
    bytes and at least 1 a document; no document is taken more than ``max_epochs`` times. Rows with
    the same ``doc_id`` and leaf share their place in the order and are taken together.
    """
    tokens = F.greatest(F.lit(1), F.ceil(F.octet_length(whole_text()) / 4)).cast("long")
    sized = durable(documents.select("doc_id", *[c.alias(k) for k, c in leaf_columns().items()], tokens.alias("tokens")))
    budgets = _leaf_budgets(sized, shares or {}, budget_share, max_epochs)
    plan = durable(_cutoffs(sized, budgets, seed))
    small = F.broadcast(plan) if plan.count() <= BROADCAST_LEAVES else plan
    others = [F.col(f"`{c}`") for c in documents.columns if c != "mix_copies"]
    rows = documents.select(F.struct(*others).alias("row"), leaf_columns()["mix_leaf"].alias("mix_leaf"))
    in_last = _place(F.col("row.doc_id"), seed) <= F.coalesce("mix_last", F.lit(-1))
    return rows.join(small, "mix_leaf").select("row.*", (F.col("mix_epochs") + in_last.cast("int")).alias("mix_copies"))


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded order of the leaf's last, partial pass: 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed), F.col("mix_epochs")), 2)


def _leaf_budgets(sized: DataFrame, shares: Mapping[str, float], budget_share: float, max_epochs: int) -> DataFrame:
    """Per leaf: its ``supply`` in tokens and the ``budget`` it is to give."""
    given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else None
    nodes = {}
    below = sized.groupBy(*_LEVELS).agg(F.sum("tokens").alias("supply")).withColumn("capacity", F.col("supply") * F.lit(float(max_epochs)))
    for depth in (2, 1, 0):
        siblings = Window.partitionBy(*_LEVELS[:depth])
        share = given[F.col(_LEVELS[depth])] if shares else F.lit(None).cast("double")
        smooth = F.when(share.isNull(), F.pow(F.col("supply"), F.lit(SMOOTHING)))
        left = 1 - F.coalesce(F.sum(share).over(siblings), F.lit(0.0))
        left = F.when(left > 1e-9, left).otherwise(SPARE_SHARE)
        weight = F.coalesce(share, left * smooth / F.sum(smooth).over(siblings))
        level = below.withColumn("weight", weight).withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
        nodes[depth] = level
        below = level.groupBy(*_LEVELS[:depth]).agg(F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")) if depth else level
    total = F.sum("supply").over(Window.partitionBy()) * budget_share
    budget = _shared_out(nodes[0].withColumn("budget", total), 0)
    for depth in (1, 2):
        budget = _shared_out(nodes[depth].join(budget.select(*_LEVELS[:depth], "budget"), list(_LEVELS[:depth])), depth)
    return budget.select("mix_leaf", "supply", "budget")


def _shared_out(children: DataFrame, depth: int) -> DataFrame:
    """Each parent's ``budget`` shared by ``weight``, nowhere above ``capacity``.

    Children are filled in the order of capacity to weight: each one that its share would overfill
    gives its capacity, and the others divide what those leave.
    """
    siblings = Window.partitionBy(*_LEVELS[:depth])
    in_order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0), _LEVELS[depth])
    before = F.coalesce(F.sum("capacity").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("capacity") * weight_left <= F.col("weight") * (F.col("budget") - before)
    flagged = children.withColumn("full", full)
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    share = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * rest / open_weight)
    return flagged.withColumn("budget", F.when(share < _LEAST_BUDGET, 0.0).otherwise(share))


def _cutoffs(sized: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Per leaf: the whole passes ``mix_epochs`` and ``mix_last``, the last place taken of one more.

    A histogram of the places finds the range in which the budget runs out; only the documents of
    that range are then added up one by one.
    """
    goal = budgets.select(
        "mix_leaf", F.floor(F.col("budget") / F.col("supply")).cast("int").alias("mix_epochs"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("supply")) * F.col("supply")).alias("rest"),
    )
    placed = sized.join(goal, "mix_leaf").withColumn("place", _place(F.col("doc_id"), seed))
    placed = placed.withColumn("range", F.shiftright("place", 62 - _HISTOGRAM_BITS))
    by_range = Window.partitionBy("mix_leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("mix_leaf", "range", "rest").agg(F.sum("tokens").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(by_range), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") >= F.col("rest")))
        .select("mix_leaf", "range", "before")
    )
    one_by_one = Window.partitionBy("mix_leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    last = (
        placed.join(ranges, ["mix_leaf", "range"])
        .withColumn("sum_before", F.col("before") + F.coalesce(F.sum("tokens").over(one_by_one), F.lit(0)))
        .where(F.col("sum_before") < F.col("rest"))
        .groupBy("mix_leaf").agg(F.max("place").alias("mix_last"))
    )
    return goal.select("mix_leaf", "mix_epochs").join(last, "mix_leaf", "left")
