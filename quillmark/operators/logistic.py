"""L2 logistic regressions over sparse term features, all fitted together.

Settings that share their training rows differ only in how they are penalised, so one
pass over the rows serves all fits that have not settled yet. Terms are numbered
on Spark; the driver holds coefficients, never the vocabulary.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.operators.fitting import Block
from quillmark.operators.margins import COEFFICIENTS, MarginData, loss_sums, minimise
from quillmark.operators.terms import numbered_terms

#: Share of its length at the start to which a fit's gradient must shrink.
TOLERANCE = 1e-6
#: So many of the most frequent terms are scaled by how they bend the loss together, all others each by itself.
FREQUENT = 1000


@dataclass(frozen=True)
class LogisticSetting:
    """``C`` weighs the losses against half the squared coefficients. The intercept is free,
    or the coefficient of a constant feature of value ``scaling``, penalised like all others; 0 means no intercept."""

    C: float
    scaling: float | None = None


def presence_features(rows: DataFrame, terms: DataFrame, keys: list[str], places: DataFrame) -> DataFrame:
    """``rows`` with ``at`` and ``value``: the numbers of their terms that ``places`` has, and ones.

    ``terms`` has distinct (keys, term), ``places`` (term, at).
    """
    found = terms.join(places, "term").groupBy(*keys).agg(F.array_sort(F.collect_list("at")).alias("at"))
    full = rows.join(found, keys, "left").withColumn("at", F.coalesce("at", F.array().cast("array<int>")))
    return full.withColumn("value", F.transform("at", lambda _: F.lit(1.0)))


def term_places(terms: DataFrame) -> tuple[DataFrame, int]:
    """(term, at) with a number from 0 for each distinct term, and how many there are."""
    places = numbered_terms(terms)
    return places, places.count()


def logistic_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln(1 + exp(-margin)) and its slope, taken with the opposite sign."""
    return np.logaddexp(0, -margin), np.exp(-np.logaddexp(0, margin))


def _curvature(data: MarginData) -> np.ndarray:
    """How strongly each coefficient at zero bends the loss sum; the intercept comes last."""
    def part(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        total = np.zeros(data_size + 1)
        for block in blocks:
            total[block.places] += weights[block.group] * np.bincount(block.column, block.values ** 2, len(block.places)) / 4
            total[-1] += weights[block.group] * block.count / 4
        yield total

    data_size, weights = data.size, data.weights
    return data.blocks.mapPartitions(part).treeReduce(np.add)


def _joint_curvature(data: MarginData, places: np.ndarray) -> np.ndarray:
    """How the coefficients at ``places`` bend the loss sum together, at zero."""
    def part(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        total, position = np.zeros((len(places), len(places))), np.full(size + 1, -1)
        position[places] = np.arange(len(places))
        for block in blocks:
            own = position[np.append(block.places, size)]
            held = np.column_stack([block.filled, np.ones(block.count)])[:, own >= 0]
            own = own[own >= 0]
            total[np.ix_(own, own)] += weights[block.group] / 4 * (held.T @ held)
        yield total

    size, weights = data.size, data.weights
    return data.blocks.mapPartitions(part).treeReduce(np.add)


def fit_logistic(data: MarginData, settings: list[LogisticSetting], tolerance: float = TOLERANCE) -> np.ndarray:
    """A row of coefficients per setting, the intercept last. Class 1 is the positive one, class 0 the other.

    Frequent terms bend the loss far more than rare ones, and many of them occur together. So the
    solver works on coefficients scaled by their curvature, for the most frequent
    terms by their joint one, which saves it most of its passes.
    """
    total = max(1.0, float(data.weights @ data.counts))
    at_once, models = max(1, COEFFICIENTS // (data.size + 1)), []
    curvature = _curvature(data) / total
    together = min(FREQUENT, int((COEFFICIENTS / max(1, min(at_once, len(settings)))) ** 0.5))
    top = np.sort(np.argsort(-curvature, kind="stable")[:together])
    joint = _joint_curvature(data, top) / total
    for start in range(0, len(settings), at_once):
        group = settings[start:start + at_once]
        share = np.array([1 / (s.C * total) for s in group])
        scaling = np.array([1.0 if s.scaling is None else s.scaling for s in group])
        penalty = np.tile(share[:, None], data.size + 1)
        penalty[[s.scaling is None for s in group], -1] = 0
        constant = np.ones_like(penalty)
        constant[:, -1] = scaling
        steps = 1 / np.sqrt(curvature * constant ** 2 + share[:, None])
        bends = joint * constant[:, top, None] * constant[:, None, top]
        least = share + 1e-12 * bends.max(axis=(1, 2))  # above rounding errors
        turns = np.linalg.inv(np.linalg.cholesky(bends + least[:, None, None] * np.eye(len(top)))).transpose(0, 2, 1)

        def unscaled(which: np.ndarray, points: np.ndarray, steps=steps, turns=turns) -> np.ndarray:
            plain = points * steps[which]
            plain[:, top] = (turns[which] @ points[:, top, None])[:, :, 0]
            return plain

        def evaluate(which: np.ndarray, points: np.ndarray, penalty=penalty, constant=constant, steps=steps, turns=turns, unscaled=unscaled) -> tuple[np.ndarray, np.ndarray]:
            plain = unscaled(which, points)
            losses, gradients = loss_sums(data, np.tile([-1, 1], (len(which), 1)), plain * constant[which], logistic_loss)
            value = losses / total + (penalty[which] * plain ** 2).sum(axis=1) / 2
            gradients = gradients * constant[which] / total + penalty[which] * plain
            scaled = gradients * steps[which]
            scaled[:, top] = (gradients[:, None, top] @ turns[which])[:, 0]
            return value, scaled

        found, reached = minimise(evaluate, (len(group), data.size + 1), [[tolerance]] * len(group))
        models.append(unscaled(np.arange(len(group)), np.array([f[tolerance] for f in found])) * constant)
        for setting in (s for s, ended in zip(group, reached, strict=True) if not ended):
            logging.getLogger(__name__).warning("%s stopped before its gradient shrank to %s", setting, tolerance)
    return np.concatenate(models)
