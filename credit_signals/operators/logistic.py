"""The explainable PD model: L2-penalised logistic regression on unscaled inputs.

A fit minimises the summed log loss plus ``1 / (2c)`` times the squared weights; the intercept is not penalised.
PD models have few inputs, so each Newton step is one Spark aggregation of the gradient and the Hessian,
and only those sums are collected to the driver.

MLlib's ``LogisticRegression`` reaches the same optimum. It is not used because it takes two to four times
as many passes over the data, gives no standard errors, and fits one model at a time, whereas folds, cohorts
and scoring runs can share their passes here.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
)

from credit_signals.errors import ConvergenceError
from credit_signals.functions.columns import nested_literal
from credit_signals.functions.numeric import sigmoid
from credit_signals.schemas import INTERCEPT, LABEL, MODEL_INPUTS
from credit_signals.settings import BROADCAST_ROWS
from credit_signals.sources.small_tables import create_small_df
from credit_signals.sources.workspace import cached

MAX_ITER = 1_000

# Step size thresholds, in log-odds. A fit has converged below the first. Below the second, a step that
# stops shrinking means that only floating-point summation error is left.
_TOLERANCE = 1e-7
_LOSS_NOISE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class PdModel:
    """A fitted PD model. ``coefficients`` is empty unless both classes are present, as there is no optimum."""

    inputs: tuple[str, ...]
    rows: int
    defaults: int
    constant_inputs: tuple[str, ...] = ()
    coefficients: dict[str, float] = field(default_factory=dict)
    std_errors: dict[str, float] = field(default_factory=dict)

    @property
    def terms(self) -> tuple[str, ...]:
        """The names of the intercept and the inputs."""
        return (INTERCEPT, *self.inputs)

    def probability(self) -> Column:
        """Return the predicted PD as a column; null if the model has no coefficients."""
        if not self.coefficients:
            return lit(None).cast("double")
        weighted_inputs = (col(name) * self.coefficients[name] for name in self.inputs)
        return sigmoid(sum(weighted_inputs, lit(self.coefficients[INTERCEPT])))


def fit_pd_model(
    rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL,
    c: float = 1.0,
    max_iter: int = MAX_ITER,
) -> PdModel:
    """Fit one model on rows whose inputs are finite and whose label is 0 or 1."""
    with cached(
        _design(rows.withColumn("own_fit", lit(0)), inputs, label)
    ) as design_df:
        summary = _sample_summary(design_df.drop("own_fit", "sign").columns, "sign")
        state = _NewtonState(inputs, c, *design_df.agg(summary).first()[0])
        _run_newton_iterations(
            [state], design_df, len(inputs), max_iter, leave_out=False
        )
    return state.model()


def fit_pd_models(
    rows: DataFrame,
    group_cols: Sequence[str],
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL,
    c: float = 1.0,
    max_iter: int = MAX_ITER,
    leave_out: bool = False,
) -> Iterator[tuple[tuple, PdModel]]:
    """Yield each group's key with a model fitted on its rows or, with ``leave_out``, on all other rows.

    Group keys must not be null. Models are fitted in batches no larger than the broadcast limit.
    """
    spark = rows.sparkSession
    summary = _sample_summary(inputs, label)
    total = rows.agg(summary).first()[0] if leave_out else None
    key_schema = rows.select(*group_cols).schema.toDDL()
    for batch in batched(
        rows.groupBy(*group_cols).agg(summary).toLocalIterator(),
        BROADCAST_ROWS.of(spark),
    ):
        keys, group_stats = [row[:-1] for row in batch], [row[-1] for row in batch]
        if leave_out:
            group_stats = [
                (
                    total.rows - stats.rows,
                    total.defaults - stats.defaults,
                    total.low,
                    total.high,
                )
                for stats in group_stats
            ]
        states = [_NewtonState(inputs, c, *stats) for stats in group_stats]
        fit_ids_df = create_small_df(
            spark,
            [(*key, fit_id) for fit_id, key in enumerate(keys)],
            f"{key_schema}, own_fit int",
        )
        indexed_df = rows.join(
            broadcast(fit_ids_df), list(group_cols), "left" if leave_out else "inner"
        )
        with cached(_design(indexed_df, inputs, label)) as design_df:
            _run_newton_iterations(states, design_df, len(inputs), max_iter, leave_out)
        yield from zip(keys, (state.model() for state in states), strict=True)


class _NewtonState:
    """The solver state of one fit between iterations: its current coefficients and last step."""

    def __init__(
        self,
        inputs: Sequence[str],
        c: float,
        rows: int,
        defaults: int,
        min_values: list[float],
        max_values: list[float],
    ) -> None:
        self.inputs = tuple(inputs)
        self.rows = rows
        self.defaults = defaults
        min_values = np.array([0, *min_values], dtype=float)
        max_values = np.array([1, *max_values], dtype=float)
        # A constant input's weight stays 0, since the unpenalised intercept absorbs its effect.
        self.free = min_values < max_values
        self.reach = np.maximum(np.abs(min_values), np.abs(max_values))
        self.penalty = np.array([0] + [1 / c] * len(inputs))
        self.point = np.zeros(len(self.penalty))
        self.step = self.hessian = None
        self.loss = self.step_size = np.inf
        self.running = 0 < defaults < rows
        if self.running:
            # Shrink the initial intercept: starting at the base rate, the first step overshoots for groups
            # that default far more often.
            self.point[0] = 0.75 * np.log(defaults / (rows - defaults))

    def advance(
        self, loss: float, gradient: list[float], hessian: list[list[float]]
    ) -> None:
        """Take a Newton step from the unpenalised loss and derivatives, or halve the last step if the loss rose."""
        loss += self.penalty @ self.point**2 / 2
        if loss > self.loss * (1 + _TOLERANCE):
            self.step /= 2
            self.point -= self.step
            return
        self.loss, self.hessian = loss, hessian + np.diag(self.penalty)
        if not np.isfinite(self.hessian).all():
            raise ConvergenceError("the model's inputs are too large to be squared")
        penalised_gradient = gradient + self.penalty * self.point
        self.step = np.zeros_like(self.point)
        self.step[self.free] = (
            -_invert_hessian(self.hessian[np.ix_(self.free, self.free)])
            @ penalised_gradient[self.free]
        )
        self.point += self.step
        step_size = np.max(
            np.abs(self.step) * self.reach / (1 + np.abs(self.point) * self.reach)
        )
        self.running = (
            step_size > _TOLERANCE
            and not self.step_size <= step_size < _LOSS_NOISE_TOLERANCE
        )
        self.step_size = step_size

    def model(self) -> PdModel:
        """Build a ``PdModel`` from the current coefficients."""
        constant_inputs = tuple(
            name
            for name, is_free in zip(self.inputs, self.free[1:], strict=True)
            if not is_free
        )
        if self.hessian is None:
            return PdModel(self.inputs, self.rows, self.defaults, constant_inputs)
        terms = (INTERCEPT, *self.inputs)
        estimates = (self.point, np.sqrt(np.diag(_invert_hessian(self.hessian))))
        estimates_by_term = [
            dict(zip(terms, values.tolist(), strict=True)) for values in estimates
        ]
        return PdModel(
            self.inputs, self.rows, self.defaults, constant_inputs, *estimates_by_term
        )


def _invert_hessian(hessian: np.ndarray) -> np.ndarray:
    """Invert the Hessian, scaling it to a unit diagonal first as amounts and flags differ by orders of magnitude."""
    scale = np.outer(*[np.sqrt(np.diag(hessian))] * 2)
    return np.linalg.pinv(hessian / scale, hermitian=True) / scale


def _sample_summary(inputs: Sequence[str], label: str) -> Column:
    return struct(
        count("*").alias("rows"),
        count_if(col(label) == 1).alias("defaults"),
        array(*[F.min(name).cast("double") for name in inputs]).alias("low"),
        array(*[F.max(name).cast("double") for name in inputs]).alias("high"),
    )


def _design(rows: DataFrame, inputs: Sequence[str], label: str) -> DataFrame:
    """Build the design matrix: ``own_fit``, the label as a ``sign`` of -1 or 1, and the inputs as ``x1`` to ``xN``."""
    input_cols = [
        col(name).cast("double").alias(f"x{index}")
        for index, name in enumerate(inputs, 1)
    ]
    return rows.select("own_fit", (col(label) * 2.0 - 1).alias("sign"), *input_cols)


def _run_newton_iterations(
    states: Sequence[_NewtonState],
    design_df: DataFrame,
    num_inputs: int,
    max_iter: int,
    leave_out: bool,
) -> None:
    """Iterate all fits together until they converge. ``own_fit`` is the index in ``states`` of each row's group."""
    if leave_out:
        all_fit_ids = explode(sequence(lit(0), lit(len(states) - 1)))
        assigned_df = design_df.withColumn("fit", all_fit_ids).filter(
            ~col("fit").eqNullSafe(col("own_fit"))
        )
    else:
        assigned_df = design_df.withColumnRenamed("own_fit", "fit")
    iteration = 0
    while any(state.running for state in states):
        if (iteration := iteration + 1) > max_iter:
            raise ConvergenceError(f"the fit did not converge in {max_iter} passes")
        coefficients = [
            state.point.tolist() if state.running else None for state in states
        ]
        for fit_id, *aggregates in _loss_and_derivatives(
            assigned_df, coefficients, num_inputs
        ).collect():
            states[fit_id].advance(*aggregates)


def _loss_and_derivatives(
    assigned_df: DataFrame, coefficients: list[list[float] | None], num_inputs: int
) -> DataFrame:
    """Compute the log loss, gradient and Hessian of every running fit in a single pass.

    The coefficients are passed as one array literal so that every iteration reuses the same generated code.
    """
    terms = ["1d", *[f"x{index}" for index in range(1, num_inputs + 1)]]
    log_odds = " + ".join(
        f"point[{index}] * {term}" for index, term in enumerate(terms)
    )
    gradient = ", ".join(f"sum(residual * {term})" for term in terms)
    hessian = ", ".join(
        "array("
        + ", ".join(
            f"sum(weight * {min(row, term)} * {max(row, term)})" for term in terms
        )
        + ")"
        for row in terms
    )
    return (
        assigned_df.withColumn(
            "point", get(nested_literal(coefficients, "array<array<double>>"), "fit")
        )
        .filter("point IS NOT NULL")
        .selectExpr("*", f"sign * ({log_odds}) AS margin", "exp(-abs(margin)) AS odds")
        .selectExpr(
            "*",
            "log1p(odds) + greatest(-margin, 0d) AS loss",
            "-sign * if(margin > 0, odds, 1d) / (1 + odds) AS residual",
            "odds / ((1 + odds) * (1 + odds)) AS weight",
        )
        .groupBy("fit")
        .agg(
            F.sum("loss"),
            expr(f"array({gradient}) AS gradient"),
            expr(f"array({hessian}) AS hessian"),
        )
    )
