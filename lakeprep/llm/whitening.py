"""Whiten embeddings by an incremental eigendecomposition.

Every task keeps the spectrum of the vectors it has seen: their number, mean, and the
eigenvectors and eigenvalues of their scatter. More vectors change the scatter by
rank-one terms, and each of these updates the spectrum by the roots of a secular
equation, after deflation of the directions that it doesn't touch. The spectra of all
tasks are combined the same way, a few at a time. As rounding adds up over many
updates, a last pass over all vectors measures their covariance in the basis found and
turns that basis by its small remaining error (Rayleigh-Ritz).

A block of vectors is first condensed by a QR decomposition to as many rows as it has
dimensions, with the same scatter, so updates don't grow with the number of vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.tasks import ship_code
from lakeprep.session import shared_root

#: Results of tasks that are combined in one task.
FAN_IN = 16
#: Halvings of the interval that holds a root; its error then is below double precision.
HALVINGS = 60
EPS = np.finfo(float).eps
#: Variance below this share of the largest one is rounding.
NO_VARIANCE = 1e-12


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors (columns) of ``V diag(values) V' + row row'``."""
    z = vectors.T @ row
    strength = float(z @ z)
    if strength == 0.0:
        return values, vectors
    small = 8 * EPS * max(float(np.abs(values).max()), strength)
    # Deflation: among equal eigenvalues any basis will do, so take one in which a single vector meets the row.
    edges = np.flatnonzero(np.diff(values) > small) + 1
    if len(edges) < len(values) - 1:
        vectors = vectors.copy()
        for group in np.split(np.arange(len(values)), edges):
            if len(group) > 1 and (length := np.linalg.norm(z[group])) > 0:
                mirror = z[group].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                own = vectors[:, group]
                vectors[:, group] = own - np.outer(own @ mirror, mirror) * (2 / (mirror @ mirror))
                z[group] = 0
                z[group[-1]] = -np.copysign(length, mirror[-1])
    # Deflation: directions that the row hardly meets keep their eigenvalue.
    met = np.flatnonzero(np.abs(z) * np.sqrt(strength) > small)
    d, z = values[met], z[met]
    if not len(met):
        return values, vectors
    # A root lies between each two eigenvalues and one beyond the last. It is sought as the distance from the nearer end.
    gap = np.diff(np.append(d, d[-1] + z @ z))
    between = d[:, None] - d[None, :]  # [j, i]: eigenvalue j less eigenvalue i

    def secular(shifted: np.ndarray) -> np.ndarray:
        return 1 + (z[:, None] ** 2 / shifted).sum(0)

    with np.errstate(divide="ignore"):
        upper = (secular(between - gap / 2) < 0) & (np.arange(len(d)) < len(d) - 1)
        near = np.arange(len(d)) + upper
        shift = d[:, None] - d[near]
        low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, np.append(gap[:-1] / 2, gap[-1]))
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            below = secular(shift - middle) < 0
            low, high = np.where(below, middle, low), np.where(below, high, middle)
    root = (low + high) / 2
    apart = shift - root  # [j, i]: eigenvalue j less root i, without cancellation
    # The row for which these roots are exact; with it, the new eigenvectors are orthogonal.
    ratio = np.abs(apart / (between + np.eye(len(d))))
    exact = np.copysign(np.sqrt(np.exp(np.log(np.maximum(ratio, 1e-300)).sum(1))), z)
    turned = exact[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[met] = d[near] + root
    vectors[:, met] = vectors[:, met] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sum of some whole-number vectors, and the eigendecomposition of their scatter."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Spectrum:
        """The spectrum of a block of vectors, a row each."""
        n, width = block.shape
        total = block.sum(0)
        found = cls(n, total, np.zeros(width), np.eye(width))
        found._add_rows(np.linalg.qr((n * block - total) / n, mode="r"))
        return found

    def _add_rows(self, rows: np.ndarray) -> None:
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def __add__(self, other: Spectrum) -> Spectrum:
        n = self.n + other.n
        apart = (other.total / other.n - self.total / self.n) * np.sqrt(self.n * other.n / n)
        both = Spectrum(n, self.total + other.total, self.values, self.vectors)
        both._add_rows(np.vstack([np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T, apart]))
        return both


@dataclass
class Whitening:
    """How to whiten a vector. The columns of ``vectors`` are eigenvectors, by falling variance.

    It was fitted to ``n`` vectors with the sum ``total``. ``explained`` is each component's
    share of the whole variance.
    """

    n: int
    total: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors less their mean; only the division rounds."""
        return (self.n * x - self.total) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of whole-number vectors; NaN for a component without variance."""
        varies = self.variances > NO_VARIANCE * self.variances.max(initial=0)
        return self.centred(x) @ self.vectors * np.where(varies, 1 / np.sqrt(np.where(varies, self.variances, 1)), np.nan)

    def deviations(self, x: np.ndarray) -> pd.arrays.IntegerArray:
        """Exact squared distances from the mean, times ``n ** 2``; null if they don't fit 64 bits."""
        apart = self.n * x - self.total
        return pd.arrays.IntegerArray((apart**2).sum(1), (apart.astype(float) ** 2).sum(1) > 2.0**62)


def whole_numbers(embedding: Column) -> Column:
    """Entries in steps of 1/1024, moved so that usual ones are positive."""
    return F.transform(embedding, lambda x: F.floor(1024 * x.cast("double")).cast("long") + 100_000)


def usable(embedding: Column) -> Column:
    """True for a vector with entries that are all finite numbers."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def _matrices(x: pd.Series) -> Iterator[tuple[int, pd.Index, np.ndarray]]:
    """Vectors of equal length as the rows of a matrix, with that length and their places in ``x``."""
    for width, own in x.groupby(x.map(len)):
        yield width, own.index, np.array(own.tolist(), np.int64)


def summed(vectors: DataFrame, measure: Callable[[int, np.ndarray], Any]) -> dict[int, Any]:
    """Add up, for each length of the vectors ``x``, what ``measure(length, matrix)`` gives for blocks of them.

    Each task adds up its own results, then ``FAN_IN`` of them are added in one task until one is left.
    """

    def own_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Any] = {}
        for batch in batches:
            for width, _, block in _matrices(batch["x"]):
                own = measure(width, block)
                found[width] = found[width] + own if width in found else own
        task = TaskContext.get().partitionId()
        yield pd.DataFrame([(w, task, pickle.dumps(x)) for w, x in found.items()], columns=["width", "task", "x"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        total = reduce(add, map(pickle.loads, group.sort_values("task")["x"]))
        return pd.DataFrame({"width": group["width"][:1], "task": group["task"].min() // FAN_IN, "x": pickle.dumps(total)})

    schema = "width int, task int, x binary"
    sums = vectors.mapInPandas(own_sums, schema).checkpoint()
    last = sums.agg(F.max("task")).first()[0] or 0
    while last:
        sums = sums.groupBy("width", F.floor(F.col("task") / FAN_IN)).applyInPandas(lambda group: join(group), schema)
        last //= FAN_IN
    return {row["width"]: pickle.loads(row["x"]) for row in sums.collect()}  # a row for each length


def fit(vectors: DataFrame) -> dict[int, Whitening]:
    """Fit a whitening to all vectors of each length; ``x`` holds them as whole numbers."""
    models = {}
    for width, found in summed(vectors, lambda _, block: Spectrum.of(block)).items():
        # Rounding has left the basis slightly askew.
        basis = np.linalg.qr(found.vectors[:, ::-1])[0]
        models[width] = Whitening(found.n, found.total, np.ones(width), basis, np.zeros(width))

    def scatter(width: int, block: np.ndarray) -> np.ndarray:
        placed = models[width].centred(block) @ models[width].vectors
        return placed.T @ placed

    refined = {}
    for width, total in summed(vectors, scatter).items():
        model = models[width]
        variances, turn = np.linalg.eigh(total / model.n)
        variances = np.maximum(variances[::-1], 0)
        share = variances / (variances.sum() or 1)
        refined[width] = Whitening(model.n, model.total, variances, model.vectors @ turn[:, ::-1], share)
    return refined


def whiten(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """Whiten all vectors and keep the ``most`` components with the largest variance.

    Returns ``row, n, deviation, components, identity_error``: the row as a struct of all its
    columns, the number of vectors fitted, the exact squared distance from their mean times
    ``n ** 2`` (null beyond 64 bits), an array of ``whitened, explained`` by falling variance, and
    how far the covariance of the whitened components is from the identity at most.

    Vectors that are null, empty or hold a null, NaN or infinite entry are left out. Vectors of
    different lengths are fitted apart. A component without variance has a null ``whitened``.
    Repeated rows count as often as they occur. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    shared_root(spark)
    ship_code(spark)
    rows = embeddings.where(usable(F.col("embedding"))).select(
        F.struct("*").alias("row"), whole_numbers(F.col("embedding")).alias("x")
    )
    models = {
        width: Whitening(m.n, m.total, m.variances[:most], m.vectors[:, :most], m.explained[:most])
        for width, m in fit(rows.select("x")).items()
    }

    def products(width: int, block: np.ndarray) -> np.ndarray:
        whitened = models[width].apply(block)
        return whitened.T @ whitened

    found = summed(rows.select("x"), products)
    errors = {w: np.nanmax(np.abs(x / models[w].n - np.eye(len(x))), initial=0) for w, x in found.items()}

    @F.pandas_udf("n long, deviation long, components array<struct<whitened: double, explained: double>>, identity_error double")
    def apply(x: pd.Series) -> pd.DataFrame:
        parts = []
        for width, places, block in _matrices(x):
            model = models[width]
            components = [
                [{"whitened": None if np.isnan(a) else a, "explained": b} for a, b in zip(own, model.explained, strict=True)]
                for own in model.apply(block).tolist()
            ]
            parts.append(
                pd.DataFrame(
                    {
                        "n": model.n,
                        "deviation": model.deviations(block),
                        "components": components,
                        "identity_error": errors[width],
                    },
                    index=places,
                )
            )
        return pd.concat(parts).sort_index()

    return rows.select("row", apply("x").alias("found")).select("row", "found.*")
