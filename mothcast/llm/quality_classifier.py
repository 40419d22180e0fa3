"""Text quality classifier: a linear hinge-loss model over n-gram indicators scaled by class log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mothcast.llm.texts import map_texts

#: Feature 0 says that a text repeats a word at once; the others are hashed byte trigrams.
BUCKETS = 1 << 18
SMOOTHING = 1.0
#: Distinct labelled texts, about, that the hinge-loss model is fitted on at most, half of them for each label. The
#: log-count ratios always cover all texts.
FIT_TEXTS = 8_000
#: Parts of the range of text hashes by which texts are drawn.
DRAWS = 1 << 40
PASSES = 12
COST = 1.0


def features(text: bytes) -> np.ndarray:
    """Distinct feature numbers of a text, ascending. Texts under three bytes have none."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    codes = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:] if len(codes) > 2 else codes[:0]
    found = np.unique((codes * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int32)
    found = found[found > 0]
    words = text.split()
    if 20 * sum(map(bytes.__eq__, words, words[1:])) > len(words):
        found = np.concatenate([np.zeros(1, np.int32), found])
    return found


@dataclass(frozen=True)
class Model:
    """Weights per feature (log-count ratio times hinge-loss weight), and the map from margins to probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(len(found), 1)))

    def __call__(self, text: bytes) -> tuple[float, int]:
        score = float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))
        return score, int(score >= 0.5)


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """log((p / |p|) / (q / |q|)) per feature, for its smoothed text counts p with label 1 and q with label 0."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label, features(text)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"feature": seen, "good": counts[1, seen], "bad": counts[0, seen]})

    parts = labelled.select(F.col("text").cast("binary").alias("text"), "label")
    sums = (parts.mapInPandas(count, "feature long, good long, bad long")
            .groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas())
    p, q = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    p[sums["feature"]] += sums["good"]
    q[sums["feature"]] += sums["bad"]
    return np.log(p / p.sum()) - np.log(q / q.sum())


def hinge_weights(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent, over the given rows in seeded random order.

    Row i has the values scale[rows[i]] / sqrt(its number of features).
    """
    weights, dual = np.zeros(BUCKETS), np.zeros(len(rows))
    values = [scale[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([v @ v for v in values])
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            if norms[i] == 0:
                continue
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            changed = min(max(dual[i] - gradient / norms[i], 0.0), costs[i])
            if changed != dual[i]:
                weights[rows[i]] += (changed - dual[i]) * signs[i] * values[i]
                dual[i] = changed
    return weights


def _calibrated(margins: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``labels`` best, by damped Newton steps.

    ``counts`` says how many rows each margin stands for.
    """
    counts = counts * (len(counts) / counts.sum())
    high, low = (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    target, x = np.where(labels == 1, high, low), np.column_stack([margins, np.ones(len(margins))])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve(x.T * (counts * p * (1 - p)) @ x + 1e-3 * np.eye(2), x.T @ (counts * (target - p)) - 1e-3 * at)
        at = at + step / max(1.0, np.abs(step).max() / 5)
    return float(at[0]), float(at[1])


def fitting_sample(labelled: DataFrame, texts: DataFrame) -> DataFrame:
    """key, label, rows and text of up to about ``FIT_TEXTS`` / 2 distinct texts of each label, all of a rarer one.

    ``rows`` is how many rows of ``labelled`` (key, label) the text has. ``texts`` (key, text) holds the texts by their hash.
    """
    distinct = labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("rows"))
    shares = {r["label"]: min(1.0, FIT_TEXTS / 2 / r["count"]) for r in distinct.groupBy("label").count().collect()}
    most = F.when(F.col("label") == 1, int(shares.get(1, 0) * DRAWS)).otherwise(int(shares.get(0, 0) * DRAWS))
    drawn = distinct.where(F.pmod("key", F.lit(DRAWS)) < most)
    return (texts.join(F.broadcast(drawn), "key").groupBy("key", "label")
            .agg(F.first("rows").alias("rows"), F.first("text").alias("text")))


def fit(labelled: DataFrame, texts: DataFrame) -> Model:
    """Fit on ``labelled`` (key, text, label 0 or 1), where ``key`` is a hash of the text; ``texts`` has (key, text) of them all.

    The ratios cover every row. The hinge-loss weights are fitted in one task on the fitting sample, where a text counts
    as often as it has rows: four in five of each label for the weights and the others to calibrate scores, at the
    labels' shares of all rows. Without rows of both labels there is nothing to tell apart: every score is then the
    smoothed share of label 1.
    """
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, bad = totals.get(1, 0), totals.get(0, 0)
    constant = Model(np.zeros(BUCKETS), 0.0, float(np.log((good + 1) / (bad + 1))))
    if not good or not bad:
        return constant
    ratios = log_count_ratios(labelled)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[features(text).astype(np.int32).tobytes() for text in batch["text"]])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, parts = [], []
        for batch in batches:
            rows += [np.frombuffer(found, np.int32) for found in batch["text"]]
            parts.append(batch[["key", "label", "rows"]])
        if not rows:
            return
        sample = pd.concat(parts, ignore_index=True).sort_values(["label", "key"])  # the same for any order of arrival
        rows = [rows[i] for i in sample.index]
        label, count = sample["label"].to_numpy(int), sample["rows"].to_numpy(float)
        held = sample.groupby("label").cumcount().to_numpy() % 5 == 4
        share = np.bincount(label[~held], count[~held], minlength=2)
        if not share.all():
            return
        costs = COST * count * share.sum() / (2 * share[label])
        used = np.flatnonzero(~held)
        weights = ratios * hinge_weights([rows[i] for i in used], 2 * label[used] - 1, ratios, costs[used])
        model = Model(weights, 1.0, 0.0)
        if len(set(label[held])) < 2:
            held[:] = True  # too few texts of a label to hold any back
        stands_for = count * (np.array([bad, good]) / np.bincount(label[held], count[held], minlength=2))[label]
        slope, offset = _calibrated(np.array([model.margin(rows[i]) for i in np.flatnonzero(held)]), label[held], stands_for[held])
        yield pd.DataFrame({"weights": [weights.tobytes()], "slope": [slope], "offset": [offset]})

    # the single task gets feature numbers, at most BUCKETS of a text, however long it is
    fitted = (fitting_sample(labelled, texts).withColumn("text", F.col("text").cast("binary"))
              .mapInPandas(describe, "key long, label int, rows long, text binary").repartition(1)
              .mapInPandas(learn, "weights binary, slope double, offset double").collect())
    if not fitted:
        return constant
    return Model(np.frombuffer(fitted[0]["weights"], float), fitted[0]["slope"], fitted[0]["offset"])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on) for every row of ``documents``.

    ``labels`` (doc_id, quality) teaches the model, but for documents held out by their id: those with a CRC-32 of
    the id's digits that leaves 1 when divided by 3. Only the text is an input of a score. Rows of ``labels`` with a
    null are left out; null and empty texts get the score of a text without features.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out)
    texts = (documents.where("doc_id is not null").where(~held_out)
             .select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text")))
    taught = (texts.join(known.select("doc_id", F.col("quality").cast("int").alias("label")).hint("merge"), "doc_id")
              .select("key", "text", "label"))
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return map_texts(rows, "text", fit(taught, texts.select("key", "text")), "score double, predicted int")
