"""A quality score learnt from labelled documents.

Random cosine features of a text's statistics stand for a Gaussian kernel, ridge
regression on them gives a raw score, and an isotonic fit turns this into the
chance that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from steelyard.llm.codepoints import LETTER, NUMBER, OTHER, classes, joined, slices
from steelyard.llm.shingles import word_hashes

FEATURES, WIDTH, RIDGE = 192, 2.5, 1e-2
#: Rows whose sums one task adds up, and steps of the calibration.
ROWS, BINS = 50_000, 200
#: Punctuation of ordinary prose.
PROSE = ".,;:'\"()-?"
STATISTICS = 11


def statistics(texts: list[str]) -> np.ndarray:
    """A row of numbers for each text: length, shares of kinds of characters, repetition and word length."""
    _, points, bounds = joined(texts)
    kind, n = classes()[points], len(texts)
    row = np.repeat(np.arange(n), np.diff(bounds))
    share = lambda chosen: np.bincount(row[chosen], minlength=n)
    letters, size = share(kind == LETTER), np.maximum(np.diff(bounds), 1)
    _, upper, _ = joined([t.lower() if len(t.lower()) == len(t) else t for t in texts])
    prose = np.isin(points, [ord(c) for c in PROSE])
    hashes, ends = word_hashes(texts)
    words = np.maximum(np.diff(ends), 1)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(ends, ends[1:])])
    text = np.repeat(np.arange(n), np.diff(ends))
    again = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=n)
    return np.column_stack([
        np.log1p(np.diff(ends)), letters / size, share(upper != points) / np.maximum(letters, 1), share(kind == NUMBER) / size,
        share(prose) / size, share((kind == OTHER) & ~prose) / size, share(points == ord("\n")) / size, letters / words / 10,
        distinct / words, again / words, share((kind == OTHER) & ~prose) / words])


def with_statistics(text: Column) -> Column:
    """The statistics of each whole text as an array; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.concatenate([np.zeros((0, STATISTICS)), *(statistics(texts) for texts in slices(batch))])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * STATISTICS, pa.int32()), pa.array(rows.ravel()))

    return measured(text)


@dataclass
class QualityModel:
    """Scaling, weights and calibration; ``predict`` gives chances between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(5)
        directions = draw.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        waves = np.cos((rows - self.mean) / self.scale @ directions + draw.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(rows))])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.raw, self.chance)

    def score(self, measured: Column) -> Column:
        """The score of each array of statistics."""

        @F.arrow_udf("double")
        def scored(batch: pa.Array) -> pa.Array:
            return pa.array(self.predict(batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)))

        return scored(measured)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest sequence that never falls: neighbours that fall are pooled to their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            v, w, n = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + n]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def learn(rows: DataFrame) -> QualityModel:
    """Fit a model to all ``rows`` (``stats``, ``label`` 0 or 1); without any, every score is 0.5. A text with two labels counts twice.

    Each task adds up the products of its features, and only these sums, whose
    size is fixed, reach the driver. The calibration uses the labels' means in
    ``BINS`` equal steps of the raw score.
    """
    flat = [F.avg(F.get("stats", i)) for i in range(STATISTICS)] + [F.stddev_pop(F.get("stats", i)) for i in range(STATISTICS)]
    count, *moments = rows.agg(F.count("*"), *flat).first()
    if not count:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    moments = np.array(moments, float)
    model = QualityModel(moments[:STATISTICS], np.maximum(moments[STATISTICS:], 1e-6), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "total": pa.array(total.tolist())})

    parts = rows.select("stats", F.col("label").cast("double").alias("label")).repartition(-(-count // ROWS))
    sums = (parts.mapInArrow(products, "row int, total array<double>").select("row", F.posexplode("total"))
            .groupBy("row", "pos").agg(F.sum("col").alias("value")).collect())
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for row, column, value in sums:
        total[row, column] = value
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model.raw, model.chance = np.array([-10.0, 10.0]), np.array([-10.0, 10.0])  # for now the raw score itself
    step = F.least(F.greatest(F.floor(model.score(F.col("stats")) * BINS / 2 + BINS / 4), F.lit(0)), F.lit(BINS))
    steps = sorted(rows.groupBy(step.alias("step")).agg(F.avg("label"), F.count("*")).collect())
    place, mean, weight = (np.array(x, float) for x in zip(*steps))
    model.raw, model.chance = (place + 0.5 - BINS / 4) * 2 / BINS, np.clip(rising(mean, weight), 0, 1)
    return model
