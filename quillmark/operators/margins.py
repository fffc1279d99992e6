"""Linear margin models (support vector machines), all fitted and scored together.

A model tells some classes from others; a search has one for every pair of
classes and every setting. One pass over the rows gives the losses and
gradients of all models that have not settled yet, so a search takes about as
many passes as its slowest fit. The loss is the hinge with a rounded corner,
which L-BFGS can follow. A model's tolerance is how far its gradient must
shrink, so settings that differ only in it are points of one and the same fit.

The driver holds a few copies of the coefficients. Settings are fitted in groups
if all would exceed COEFFICIENTS; the rows stay distributed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quillmark.operators.fitting import BLOCK_ROWS, Block, feature_blocks

#: Width of the rounded corner of the hinge.
CORNER = 0.1
#: Past steps that shape the next one.
MEMORY = 8
COEFFICIENTS = 2_000_000
#: No fit is expected to need as many passes; one that does is reported.
MAX_PASSES = 2000


@dataclass(frozen=True)
class MarginData:
    """Rows as blocks, what a row of each class weighs, and how many rows each class has."""

    blocks: RDD
    size: int
    weights: np.ndarray
    counts: np.ndarray

    def release(self) -> None:
        """Free the cached rows."""
        self.blocks.unpersist()


def margin_data(rows: DataFrame, size: int, weights: list[float]) -> MarginData:
    """Prepare ``rows`` (class: number of the class, at, value: places and values of features below ``size``).

    ``weights`` gives what a row of each class counts.
    """
    blocks = feature_blocks(rows)
    counts = np.zeros(len(weights))
    for group, count in blocks.map(lambda b: (b.group, b.count)).reduceByKey(lambda a, b: a + b).collect():
        counts[group] = count
    return MarginData(blocks, size, np.asarray(weights, float), counts)


def rounded_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hinge loss with a rounded corner and its slope, taken with the opposite sign."""
    short = 1 - margin
    slope = np.clip(short / CORNER, 0, 1)
    return slope * (short - slope * CORNER / 2), slope


def loss_sums(data: MarginData, signs: np.ndarray, models: np.ndarray, loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sum of each model's ``loss``, and its gradient, in one pass over the rows."""
    shared = data.blocks.context.broadcast((signs, models, data.weights))

    def part(blocks: Iterator[Block]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signs, models, weights = shared.value
        losses, gradients = np.zeros(len(models)), np.zeros_like(models)
        for block in blocks:
            own = np.flatnonzero(signs[:, block.group])
            if not len(own):
                continue
            sign, weight, seen = signs[own, block.group], weights[block.group], np.ix_(own, block.places)
            lost, slope = loss(sign * (block.times(models[seen].T) + models[own, -1]))  # the intercept comes last
            losses[own] += weight * lost.sum(axis=0)
            gradients[seen] -= weight * block.turned_times(slope * sign).T
            gradients[own, -1] -= weight * (slope * sign).sum(axis=0)
        yield losses, gradients

    total = data.blocks.mapPartitions(part).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    shared.destroy()
    return total


def minimise(evaluate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], shape: tuple[int, int], goals: list[list[float]]) -> tuple[list[dict[float, np.ndarray]], np.ndarray]:
    """Minimise many smooth functions side by side with L-BFGS.

    ``evaluate(which, points)`` gives values and gradients of the functions
    ``which`` at ``points``. Returns for each function its point when the
    gradient first fell to each of its ``goals`` (shares of its length at the
    start), and whether it reached all of them.
    """
    count, size = shape
    points, found = np.zeros(shape), [{} for _ in range(count)]
    active = np.arange(count)
    values, gradients = evaluate(active, points)
    start = np.linalg.norm(gradients, axis=1)
    moves, turns, taken = np.zeros((MEMORY, *shape)), np.zeros((MEMORY, *shape)), np.zeros(count, int)

    def settle() -> np.ndarray:
        left = []
        for i in active:
            length = np.linalg.norm(gradients[i])
            for goal in goals[i]:
                if goal not in found[i] and length <= goal * start[i]:
                    found[i][goal] = points[i].copy()
            if len(found[i]) < len(set(goals[i])):
                left.append(i)
        return np.array(left, int)

    def directions(which: np.ndarray) -> np.ndarray:
        ahead, shares = -gradients[which], []
        steps = range(min(MEMORY, int(taken[which].max(initial=0))))
        for back in steps:
            slot = (taken[which] - 1 - back) % MEMORY
            move, turn = moves[slot, which], turns[slot, which]
            curve = (move * turn).sum(axis=1)
            known = (back < taken[which]) & (curve > 0)
            share = np.where(known, (move * ahead).sum(axis=1) / np.where(known, curve, 1), 0)
            ahead = ahead - share[:, None] * turn
            shares.append((move, turn, np.where(known, curve, 1), known, share))
            if back == 0:
                scale = np.where(known, curve / np.maximum((turn ** 2).sum(axis=1), 1e-300), 1 / np.maximum(np.linalg.norm(gradients[which], axis=1), 1e-300))
        ahead = ahead * (scale if len(steps) else 1 / np.maximum(start[which], 1e-300))[:, None]
        for move, turn, curve, known, share in reversed(shares):
            ahead = ahead + np.where(known, share - (turn * ahead).sum(axis=1) / curve, 0)[:, None] * move
        return ahead

    active = settle()
    ahead, length = np.zeros(shape), np.ones(count)
    ahead[active] = directions(active)
    for _ in range(MAX_PASSES):
        if not len(active):
            break
        tried = points[active] + length[active, None] * ahead[active]
        new_values, new_gradients = evaluate(active, tried)
        slope = (gradients[active] * ahead[active]).sum(axis=1)
        good = new_values <= values[active] + 1e-4 * length[active] * slope + 1e-14 * np.abs(values[active])
        length[active[~good]] /= 2
        moved = active[good]
        slot = taken[moved] % MEMORY
        moves[slot, moved], turns[slot, moved] = tried[good] - points[moved], new_gradients[good] - gradients[moved]
        taken[moved] += 1
        points[moved], values[moved], gradients[moved], length[moved] = tried[good], new_values[good], new_gradients[good], 1
        active = settle()
        going = np.intersect1d(moved, active)
        if len(going):
            ahead[going] = directions(going)
    reached = np.ones(count, bool)
    reached[active] = False
    for i in active:
        found[i] |= {goal: points[i].copy() for goal in goals[i] if goal not in found[i]}
    return found, reached


def fit_margins(data: MarginData, signs: np.ndarray, settings: list[tuple[float, float]]) -> list[tuple[np.ndarray, bool]]:
    """Coefficients (a row for each row of ``signs``, the intercept last) of every setting (C, tolerance), and whether its fits settled.

    ``signs`` has a row for each model and a column for each class: 1 and -1
    for the two sides, 0 for classes that the model doesn't see. A model
    minimises half its squared coefficients, without the intercept, plus C
    times the weighted losses.
    """
    penalties = list(dict.fromkeys(c for c, _ in settings))
    at_once = max(1, COEFFICIENTS // (len(signs) * (data.size + 1)))
    fitted: dict[tuple[float, float], tuple[np.ndarray, bool]] = {}
    totals = np.abs(signs) @ (data.weights * data.counts)
    totals = np.where(totals > 0, totals, 1)
    for at in range(0, len(penalties), at_once):
        group = penalties[at:at + at_once]
        all_signs, share = np.tile(signs, (len(group), 1)), 1 / (np.repeat(group, len(signs)) * np.tile(totals, len(group)))
        total = np.tile(totals, len(group))

        def evaluate(which: np.ndarray, models: np.ndarray, signs=all_signs, share=share, total=total) -> tuple[np.ndarray, np.ndarray]:
            losses, gradients = loss_sums(data, signs[which], models, rounded_hinge)
            plain = models.copy()
            plain[:, -1] = 0
            return losses / total[which] + share[which] * (plain ** 2).sum(axis=1) / 2, gradients / total[which, None] + share[which, None] * plain

        goals = [[tol for c, tol in settings if c == own] for own in group for _ in signs]
        found, reached = minimise(evaluate, (len(goals), data.size + 1), goals)
        for i, own in enumerate(group):
            part = slice(i * len(signs), (i + 1) * len(signs))
            for tol in goals[part.start]:
                fitted[own, tol] = np.array([f[tol] for f in found[part]]), bool(reached[part].all())
    for (c, tol), (_, settled) in fitted.items():
        if not settled:
            logging.getLogger(__name__).warning("margin models with C=%s stopped before their gradient shrank to %s", c, tol)
    return [fitted[setting] for setting in settings]


def margins(spark: SparkSession, at: Column, value: Column, models: np.ndarray) -> Column:
    """Every model's intercept + features . coefficients, in the order of ``models``, for
    features given as places and values."""
    shared = spark.sparkContext.broadcast(np.ascontiguousarray(models.T))

    @F.pandas_udf("array<double>")
    def score(places: pd.Series, values: pd.Series) -> pd.Series:
        coefficients = shared.value
        return pd.Series([v @ coefficients[p] + coefficients[-1] for p, v in zip(places, values, strict=True)])

    return score(at, value)


def vote(rows: DataFrame, key: str, models: list[np.ndarray], signs: np.ndarray) -> DataFrame:
    """(key, votes) with, for each group of ``models``, the class that wins most of them; ties go to the first class.

    ``rows`` has (key, at, value). A margin of 0 counts for the side with sign -1.
    """
    shared = rows.sparkSession.sparkContext.broadcast((np.concatenate(models), np.maximum(signs, 0), np.maximum(-signs, 0)))
    kind = rows.schema[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coefficients, above, below = shared.value
        for batch in batches:
            for some in (batch.slice(i, BLOCK_ROWS) for i in range(0, batch.num_rows, BLOCK_ROWS)):
                at = some["at"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                places, column = np.unique(at, return_inverse=True)
                values = np.zeros((some.num_rows, len(places)))
                values[np.repeat(np.arange(some.num_rows), some["at"].value_lengths().to_numpy(zero_copy_only=False)), column] = some["value"].flatten().to_numpy(zero_copy_only=False)
                wins = ((values @ coefficients[:, places].T + coefficients[:, -1]) > 0).reshape(some.num_rows, -1, len(above))
                best = (wins @ above + ~wins @ below).argmax(axis=2).astype(np.int32)
                yield pa.RecordBatch.from_arrays([some[key], pa.array(list(best), pa.list_(pa.int32()))], [key, "votes"])

    return rows.select(key, "at", "value").mapInArrow(run, StructType([kind, StructField("votes", ArrayType(IntegerType()))]))
