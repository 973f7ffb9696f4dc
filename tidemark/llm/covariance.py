"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in Spark SQL.

This is the concentration method of Rousseeuw and Van Driessen (1999). Each C-step recomputes the mean and covariance
from the points nearest to the current estimate, which never increases the determinant. Each group is initialised
from both its mean and its median. The fit with the lower determinant is kept, then reweighted to include all inliers.

The estimate is regularised, following Boudt, Rousseeuw, Vanduffel and Verdonck (2020), so it exists for any group
size. The prior has the weight of one point per dimension: its centre is added to the group and trimmed like any other
point, and the covariance is shrunk towards its spread by its share of the weight, which decreases as the group grows.

No group is sorted or collected. Each step pre-aggregates moments into narrow distance bins before the shuffle, then
takes whole bins in order of distance and a fraction of the last. Points tied in distance therefore get equal weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from tidemark.functions.sql import PRECEDING_ROWS_FRAME, exprs, over
from tidemark.joins import skew_join
from tidemark.operators.ordering import first_per_key
from tidemark.session import materialize_as_table

_BINS_PER_DOUBLING = 32
_GRID_STEPS = 256
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at `value`, with `dof` degrees of freedom."""
    half, odd = value / 2, dof % 2
    terms = (
        half ** (k + odd / 2) / math.gamma(k + odd / 2 + 1) for k in range(dof // 2)
    )
    return (math.erf(math.sqrt(half)) if odd else 1) - math.exp(-half) * sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Fits `size`-dimensional `point` arrays per `cohort`, using the most concentrated `support` fraction of each.

    Each initialisation converges once its log-determinant decreases by less than `tolerance`.
    """

    size: int
    support: float = 0.75
    tolerance: float = 0.01

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.size), 2))

    def squared_distance(self, model: str = "model") -> str:
        """Return a SQL expression for the squared Mahalanobis distance of `point` from a model."""
        deviations = [f"(point[{i}] - {model}.centre[{i}])" for i in range(self.size)]
        return " + ".join(
            f"{1 + (i != j)} * {model}.precision[{i * self.size + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in self._pairs
        )

    def summarise(
        self, points: DataFrame, group_col: str, weight: str = "1"
    ) -> DataFrame:
        """Compute the median (`centre`) and an IQR-based variance (`spread`) of each dimension, per group.

        `mean` and `variance` are the classical estimates. Quartiles use quantised values to bound aggregation state.
        """

        def per_dimension(template: str) -> str:
            return f"array({', '.join(template.format(x=f'point[{i}]') for i in range(self.size))})"

        mean, mean_square = (
            f"sum({weight} * {power}) / sum({weight})" for power in ("{x}", "{x} * {x}")
        )
        quartiles = f"percentile(rint({{x}} * {_GRID_STEPS}) / {_GRID_STEPS}, array(0.25, 0.5, 0.75), {weight})"
        summaries = {
            "mean": mean,
            "variance": f"{mean_square} - pow({mean}, 2)",
            "quartiles": quartiles,
        }
        return (
            points.groupBy(group_col)
            .agg(
                *exprs(
                    *(
                        f"{per_dimension(summary)} AS {name}"
                        for name, summary in summaries.items()
                    )
                )
            )
            .selectExpr(
                "* EXCEPT (quartiles)",
                "transform(quartiles, q -> q[1]) AS centre",
                f"transform(quartiles, q -> pow((q[2] - q[0]) / {_NORMAL_IQR}, 2)) AS spread",
            )
        )

    def fit(self, points: DataFrame, priors: DataFrame) -> DataFrame:
        """Fit a `model` with a `centre` and a flattened `precision` matrix for each cohort.

        `priors` holds each cohort's `centre`, `spread` and positive measurement `noise` variances. The noise is
        added to every estimate, which keeps the covariance invertible when most points are identical.
        """
        priors = materialize_as_table(
            priors.join(points.groupBy("cohort").count(), "cohort")
            .selectExpr("*", f"count / (count + {self.size}) AS trust")
            .selectExpr(
                "cohort",
                "centre",
                "trust",
                "zip_with(spread, noise, (s, n) -> (1 - trust) * s + n) AS ridge",
            )
        )
        points = points.selectExpr("cohort", "point", "1 AS mass").union(
            priors.selectExpr("cohort", "centre", str(self.size))
        )
        priors = priors.drop("centre")
        fit_keys = ["cohort", "start"]
        preceding_count = (
            f"coalesce(sum(n) {over(fit_keys, 'bin', PRECEDING_ROWS_FRAME)}, 0)"
        )
        support_weight = f"least(greatest(({self.support}D * sum(n) {over(fit_keys)} - {preceding_count}) / n, 0), 1)"
        is_converged = f"previous - model.log_determinant < {self.tolerance}"

        active = materialize_as_table(self._starts(points, priors))
        converged = []
        while not converged or not active.isEmpty():
            updated = materialize_as_table(
                self._step(points, priors, active, support_weight, self.support)
            )
            converged.append(updated.filter(is_converged))
            active = updated.filter(f"NOT {is_converged}")

        best = first_per_key(
            reduce(DataFrame.union, converged),
            ["cohort"],
            "model.log_determinant, start",
        )
        cutoff = self._bin(f"{chi_square_quantile(_REWEIGHTING_QUANTILE, self.size)}D")
        # Reweight twice: outliers inflate the raw estimate, so the first cutoff is too loose. The second is unbiased.
        for _ in range(2):
            best = materialize_as_table(
                self._step(
                    points,
                    priors,
                    best,
                    f"IF(bin <= {cutoff}, 1D, 0D)",
                    _REWEIGHTING_QUANTILE,
                )
            )
        return best.select("cohort", "model")

    @staticmethod
    def _bin(squared_distance: str) -> str:
        return f"floor({_BINS_PER_DOUBLING} * log2(1 + {squared_distance}))"

    def _starts(self, points: DataFrame, priors: DataFrame) -> DataFrame:
        """Build two initial diagonal models per cohort, centred on its mean and on its median."""

        def diagonal_model(centre: str, variance: str) -> str:
            indices = product(range(self.size), repeat=2)
            precision = ", ".join(
                f"1 / ({variance}[{i}] + ridge[{i}])" if i == j else "0D"
                for i, j in indices
            )
            return f"struct({centre} AS centre, array({precision}) AS precision, double('inf') AS log_determinant)"

        models = f"array({diagonal_model('mean', 'variance')}, {diagonal_model('centre', 'spread')})"
        summaries = self.summarise(points, "cohort", "mass").join(priors, "cohort")
        return summaries.selectExpr("cohort", f"posexplode({models}) AS (start, model)")

    def _step(
        self,
        points: DataFrame,
        priors: DataFrame,
        models: DataFrame,
        weight: str,
        coverage: float,
    ) -> DataFrame:
        """Refit the models, weighting distance bins by `weight`, which retains about `coverage` of Gaussian data."""
        moments = {"n": "mass"}
        moments |= {f"sum{i}": f"mass * point[{i}]" for i in range(self.size)}
        moments |= {
            f"sum{i}_{j}": f"mass * point[{i}] * point[{j}]" for i, j in self._pairs
        }
        # Correct for truncation: trimming a normal distribution underestimates its covariance by this factor.
        consistency_factor = coverage / chi_square_cdf(
            chi_square_quantile(coverage, self.size), self.size + 2
        )
        covariance = (
            f"trust * {consistency_factor}D * (sum{min(i, j)}_{max(i, j)} - sum{i} * sum{j} / n) / n"
            + f" + ridge[{i}]" * (i == j)
            for i, j in product(range(self.size), repeat=2)
        )
        centre = ", ".join(f"sum{i} / n" for i in range(self.size))
        return (
            skew_join(points, models.select("cohort", "start", "model"), "cohort")
            .selectExpr(
                "*",
                f"{self._bin(self.squared_distance())} AS bin",
                "model.log_determinant AS previous",
            )
            .groupBy("cohort", "start", "previous", "bin")
            .agg(
                *exprs(*(f"sum({value}) AS {name}" for name, value in moments.items()))
            )
            .selectExpr("*", f"{weight} AS weight")
            .groupBy("cohort", "start", "previous")
            .agg(*exprs(*(f"sum(weight * {name}) AS {name}" for name in moments)))
            .join(priors, "cohort")
            .selectExpr(
                "*", f"explode(array({self._swept(', '.join(covariance))})) AS swept"
            )
            .selectExpr(
                "cohort",
                "start",
                "previous",
                f"struct(array({centre}) AS centre, transform(swept.cells, cell -> -cell) AS precision, "
                "swept.log_determinant) AS model",
            )
        )

    def _swept(self, matrix: str) -> str:
        """Return SQL that applies the sweep operator to a symmetric matrix, giving its negated inverse and log-determinant."""
        size = self.size
        row = f"(at DIV {size})"
        column = f"(at % {size})"
        pivot = f"so_far.cells[k * {size + 1}]"
        updated_cell = f"""CASE WHEN {row} = k AND {column} = k THEN -1 / {pivot}
            WHEN {row} = k OR {column} = k THEN cell / {pivot}
            ELSE cell - so_far.cells[at - {column} + k] * so_far.cells[k * {size} + {column}] / {pivot} END"""
        return f"""aggregate(sequence(0, {size - 1}), struct(array({matrix}) AS cells, 0D AS log_determinant),
            (so_far, k) -> struct(transform(so_far.cells, (cell, at) -> {updated_cell}) AS cells,
                so_far.log_determinant + ln({pivot}) AS log_determinant))"""
