"""Score documents for toxicity: boosted trees over dense features, calibrated by isotonic regression.

A lexicon of word stems that mark toxic texts is learned from labelled documents, together with
their weights. The features of a text are the densities of lexicon words, how many stand near a
second-person word, the rates of capitals, exclamation and symbol characters, and how many lexicon
words appear only once digits and symbols are read as letters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.corpus import durable, in_slices, whole_text
from kestrel.session import ensure_importable

#: Labelled documents that the model is fitted on, about; a seeded choice if there are more.
SAMPLE_ROWS = 24_000
#: Stems that the lexicon holds at most, those that mark toxic texts most surely.
LEXICON_STEMS = 2_000
STEM_LETTERS = 5
FOLDS = 4
#: Words for the one spoken to, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes vosotros".split()
)
#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
FEATURES = (
    "weight_density", "top_weight", "hits", "strong_density", "near_second_person", "capitals", "exclaimed",
    "symbols", "disguised", "words",
)
_WORD = re.compile(r"[^\W_]+")
_MIXED = re.compile(r"[^\W\d_]+[013457@$!]+[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon`` holds, by stem, the weight in all folds and with each fold left out."""

    lexicon: dict[str, tuple[float, ...]]
    trees: PipelineModel | None
    base_rate: float


def features(text: str, lexicon: dict[str, tuple[float, ...]], fold: int = 0) -> list[float]:
    """The features of one text. ``fold`` picks the weights: 0 for all, else without that fold."""
    raw = text.encode("utf-8", "replace")
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words = _WORD.findall(text.lower())
    found = [(i, lexicon[stem][fold]) for i, stem in enumerate([w[:STEM_LETTERS] for w in words]) if stem in lexicon]
    found = [(i, w) for i, w in found if w > 0]
    weights = [w for _, w in found]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i, _ in found)
    disguised = 0
    if kinds[list(b"013457@$!")].any():
        plain = (w.lower().translate(DISGUISES)[:STEM_LETTERS] for w in _MIXED.findall(text))
        disguised = sum(lexicon[w][fold] > 0 for w in plain if w in lexicon)
    number = max(1, len(words))
    return [
        sum(weights) / number, max(weights, default=0.0), math.log1p(len(found)), sum(w > 3 for w in weights) / number,
        near / max(1, len(found)), kinds[65:91].sum() / size, kinds[list(b"!?")].sum() / size,
        kinds[list(b"#$%&*@")].sum() / size, math.log1p(disguised), math.log1p(len(words)),
    ]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of them, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0) -> ToxicityModel:
    """A model of ``labels`` (``doc_id, toxic``) over ``documents`` (``doc_id, text``).

    Labels that are null or belong to held-out documents are not used; of several labels of one
    document the highest counts. The lexicon weights of a training document leave out the fold it
    lies in. Without labels of both kinds every text gets the share of toxic labels as its score.
    """
    ensure_importable(documents.sparkSession)
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    share = sample_rows / max(1, usable.count())
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    fold = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(FOLDS)) + 1).cast("int")
    # At most about sample_rows rows of three numbers go to each executor.
    chosen = F.broadcast(usable.where(place < share).withColumn("fold", fold))
    sample = durable(documents.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id").select("text", "toxic", "fold"))
    counts = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    base_rate = counts.get(1.0, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return ToxicityModel({}, None, base_rate)
    lexicon = _lexicon(sample)
    rows = sample.select("text", "toxic", "fold").mapInArrow(lambda b: _training_rows(b, lexicon), _schema("toxic double, fold int"))
    rows = durable(rows.repartition(6))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    booster = GBTClassifier(labelCol="toxic", maxIter=16, maxDepth=3, stepSize=0.3, seed=seed)
    ready = assembler.transform(rows)
    trees = booster.fit(ready.where(F.col("fold") != FOLDS))
    # Calibrated on a fold that the trees have not seen.
    judged = trees.transform(ready.where(F.col("fold") == FOLDS)).select("toxic", "probability")
    stages = [assembler, trees]
    if judged.select("toxic").distinct().count() == 2:
        stages.append(IsotonicRegression(labelCol="toxic", featuresCol="probability", featureIndex=1, predictionCol="calibrated").fit(judged))
    return ToxicityModel(lexicon, PipelineModel(stages), base_rate)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each document; null and empty texts are scored as texts without words."""
    scored = _scored(documents.select(F.col("doc_id").cast("long").alias("kept"), whole_text().alias("text")), model)
    return scored.select(F.col("kept").alias("doc_id"), "score")


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents whose score is below ``limit``, with all their columns and no shuffle."""
    scored = _scored(documents.select(F.struct("*").alias("kept"), whole_text().alias("text")), model)
    return scored.where(F.col("score") < limit).select("kept.*")


def _scored(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``kept, score`` for rows of ``kept, text``."""
    ensure_importable(texts.sparkSession)
    if model.trees is None:
        return texts.select("kept", F.lit(model.base_rate).alias("score"))
    lexicon = model.lexicon
    schema = T.StructType([texts.schema["kept"], *(T.StructField(name, T.DoubleType()) for name in FEATURES)])
    judged = model.trees.transform(texts.mapInArrow(lambda b: _scoring_rows(b, lexicon), schema))
    raw = vector_to_array("probability")[1]
    # The steps of the calibration hold many texts; the trees' own order is kept within a step.
    value = 0.98 * F.col("calibrated") + 0.02 * raw if "calibrated" in judged.columns else raw
    return judged.select("kept", F.greatest(F.lit(0.0), F.least(F.lit(1.0), value)).alias("score"))


def _schema(first: str) -> str:
    return ", ".join([first, *(f"{name} double" for name in FEATURES)])


def _training_rows(batches: Iterator[pa.RecordBatch], lexicon: dict) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 0):
        folds = batch.column(2).to_pylist()
        yield _feature_batch([features(t, lexicon, f) for t, f in zip(batch.column(0).to_pylist(), folds)], batch.columns[1:], ["toxic", "fold"])


def _scoring_rows(batches: Iterator[pa.RecordBatch], lexicon: dict) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 1):
        yield _feature_batch([features(t, lexicon) for t in batch.column(1).to_pylist()], [batch.column(0)], ["kept"])


def _feature_batch(rows: list[list[float]], first: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    table = np.array(rows, dtype=np.float64).reshape(len(rows), len(FEATURES))
    return pa.RecordBatch.from_arrays([*first, *(pa.array(c) for c in table.T)], names=[*names, *FEATURES])


def _lexicon(sample: DataFrame) -> dict[str, tuple[float, ...]]:
    """Stems with their log odds of a toxic text against a clean one, in all and without each fold."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    stems = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM_LETTERS)))
    held = [F.sum(F.when((F.col("fold") == k) & (F.col("toxic") == t), 1).otherwise(0)) for t in (1, 0) for k in range(1, FOLDS + 1)]
    held = [c.alias(f"n{i}") for i, c in enumerate(held)]
    totals = np.array(sample.agg(*held).first(), dtype=float).reshape(2, FOLDS)
    toxic, clean = (sum((F.col(f"n{i}") for i in part), F.lit(0)) for part in (range(FOLDS), range(FOLDS, 2 * FOLDS)))
    odds = F.log((toxic + 0.5) / (totals[0].sum() + 1)) - F.log((clean + 0.5) / (totals[1].sum() + 1))
    surest = (
        sample.select(F.explode(stems).alias("stem"), "toxic", "fold").where("stem <> ''")
        .groupBy("stem").agg(*held).withColumn("odds", odds).withColumn("seen", toxic)
        .where("seen >= 3 AND odds > 1").orderBy(F.desc(F.col("odds") * F.sqrt("seen")), "stem").limit(LEXICON_STEMS)
    )
    lexicon = {}
    for row in surest.collect():
        n = np.array(row[1 : 1 + 2 * FOLDS], dtype=float).reshape(2, FOLDS)
        weights = []
        for fold in range(FOLDS + 1):
            use = np.arange(1, FOLDS + 1) != fold
            (t, c), (all_t, all_c) = n[:, use].sum(axis=1), totals[:, use].sum(axis=1)
            weight = math.log((t + 0.5) / (all_t + 1)) - math.log((c + 0.5) / (all_c + 1))
            weights.append(weight if t >= 2 and weight > 1 else 0.0)
        lexicon[row["stem"]] = tuple(weights)
    return lexicon
