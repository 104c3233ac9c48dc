"""Corpus sampling to match target token shares by source, language, topic or any other column.

Documents with the same values in all target columns form a cell. Iterative proportional fitting (raking) rescales the
cell weights to each column's targets in turn until they converge. Of all mixes that meet the targets, this finds the
one closest to the original distribution. Iterations run only on the cell table; the documents are read once.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from credit_signals.functions.columns import ColumnOrName, as_column, nested_literal
from credit_signals.functions.draws import SEED, keyed_uniform
from credit_signals.llm.joins import MAX_BROADCAST_ROWS, join_lookup_table
from credit_signals.llm.text import null_to_empty
from credit_signals.sources.workspace import materialize

_UNKNOWN_LEVEL = ""
_ITERATIONS_PER_CHECK = 4


@dataclass(frozen=True)
class WeightedTarget:
    """Target shares proportional to explicit weights, keyed by each level's string value.

    Unlisted levels get a share of 0. Use ``""`` for the unknown level.
    """

    by_level: Mapping[str, float]

    def __post_init__(self) -> None:
        if not all(0 <= weight < float("inf") for weight in self.by_level.values()):
            raise ValueError("weights must be finite and not negative")

    def share(self, levels_df: DataFrame) -> Column:
        """Return each level's target share, given ``levels_df`` with columns ``level`` and ``level_tokens``."""
        weight_map = nested_literal(dict(self.by_level), "map<string, double>")
        weight = coalesce(try_element_at(weight_map, col("level")), lit(0.0))
        return _safe_divide(weight, lit(levels_df.agg(F.sum(weight)).first()[0]))


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to each level's token count raised to ``exponent``.

    An exponent of 1 preserves the distribution and 0 makes it uniform. The unknown level is excluded from rebalancing
    and keeps its original share.
    """

    exponent: float

    def share(self, levels_df: DataFrame) -> Column:
        """Return each level's target share, given ``levels_df`` with columns ``level`` and ``level_tokens``."""
        tokens = col("level_tokens")
        is_known = (col("level") != _UNKNOWN_LEVEL) & (tokens > 0)
        weight = when(is_known, tokens**self.exponent)
        total_weight, known_tokens, total_tokens = levels_df.agg(
            F.sum(weight), F.sum(when(is_known, tokens)), F.sum(tokens)
        ).first()
        return _safe_divide(
            coalesce(weight / lit(total_weight) * lit(known_tokens), tokens),
            lit(total_tokens),
        )


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, WeightedTarget | TemperatureTarget],
    tokens: ColumnOrName,
    token_budget: int | None = None,
    id_col: str = "doc_id",
    seed: int = SEED,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
    least_share: float = 0.0,
) -> DataFrame:
    """Sample documents with probabilities chosen so that the expected token shares match ``targets``.

    ``targets`` maps column names to their target shares. Without a ``token_budget``, the sample is as large as the
    raked weights allow without replacement. With one, cells are raked to that total, with probabilities capped at 1.
    Raking stops when a sweep reallocates less than a ``tolerance`` fraction of the tokens, or after ``max_sweeps``.
    If the targets conflict, later columns take precedence; ``mix_report`` shows the resulting mix.

    Without a budget, one very small level can shrink the whole sample. ``least_share`` sets a minimum fraction of the
    input tokens, which then becomes the budget: levels too small for their targets are included in full, and the
    others cover the shortfall. Only levels with a target of 0 can leave the expected tokens below that fraction.

    Returns one row per input row: the id, the target columns, ``n_tokens``, ``probability`` and ``selected``.
    Null and empty values form a single unknown level. Null or negative token counts are treated as 0, and a cell with
    no tokens has probability 0. The random draw depends only on the seed and id, so rows with duplicate or null ids
    share the same draw.
    """
    if not targets:
        raise ValueError("at least one column needs a target")
    if not 0 <= least_share <= 1 or (least_share and token_budget is not None):
        raise ValueError(
            "least_share must be from 0 to 1, and cannot go with a token_budget"
        )
    alias_to_col = {f"value_{index}": name for index, name in enumerate(targets)}
    doc_tokens_df = materialize(
        docs.select(
            col(id_col).alias("id"),
            *[col(name).alias(alias) for alias, name in alias_to_col.items()],
            greatest(as_column(tokens).cast("long"), lit(0)).alias("tokens"),
        )
    )
    levels = array(
        *[null_to_empty(col(alias).cast("string")) for alias in alias_to_col]
    )
    cells = materialize(
        doc_tokens_df.groupBy(levels.alias("levels")).agg(
            F.sum("tokens").alias("tokens")
        )
    )
    raked_df = _Raking(cells, list(targets.values()), tolerance, max_sweeps).fit(
        token_budget, least_share
    )
    probabilities_df = raked_df.select(to_json("levels").alias("cell"), "probability")
    draw = keyed_uniform("mix", seed, null_to_empty(col("id").cast("string")))
    return join_lookup_table(
        doc_tokens_df.withColumn("cell", to_json(levels)), probabilities_df, "cell"
    ).select(
        col("id").alias(id_col),
        *[col(alias).alias(name) for alias, name in alias_to_col.items()],
        col("tokens").alias("n_tokens"),
        "probability",
        (draw < col("probability")).alias("selected"),
    )


def mix_report(mixed_df: DataFrame, target_col: str) -> DataFrame:
    """Sum the available, expected and selected tokens per level of ``target_col`` in a ``mix_documents`` result."""
    tokens = col("n_tokens")
    return mixed_df.groupBy(target_col).agg(
        F.sum(tokens).alias("offered_tokens"),
        F.sum(tokens * col("probability")).alias("expected_tokens"),
        F.sum(when(col("selected"), tokens).otherwise(0)).alias("selected_tokens"),
    )


class _Raking:
    """Iterative proportional fitting on a materialized cell table with columns ``levels`` and ``tokens``."""

    def __init__(
        self,
        cells: DataFrame,
        targets: list[WeightedTarget | TemperatureTarget],
        tolerance: float,
        max_sweeps: int,
    ) -> None:
        self.few = cells.count() <= MAX_BROADCAST_ROWS.of(cells.sparkSession)
        self.cells = self._gathered(cells)
        self.targets = targets
        self.tolerance = tolerance
        self.max_sweeps = max_sweeps

    def fit(self, token_budget: int | None, least_share: float) -> DataFrame:
        tokens, weight = col("tokens"), col("weight")
        cells = self.cells.withColumn("weight", (tokens > 0).cast("double"))
        for index, target in enumerate(self.targets):
            by_level = self.cells.groupBy(col("levels")[index].alias("level"))
            share = target.share(by_level.agg(F.sum("tokens").alias("level_tokens")))
            cells = self._with_level_tokens(cells, index).withColumn(
                f"share_{index}", share
            )

        cells = self._rake(cells, token_budget)
        if token_budget is not None:
            return cells.select("levels", weight.alias("probability"))
        max_weight, weighted_tokens, total_tokens = cells.agg(
            F.max(weight), F.sum(tokens * weight), F.sum(tokens)
        ).first()
        if not max_weight or weighted_tokens / max_weight >= least_share * total_tokens:
            return cells.select(
                "levels", _safe_divide(weight, lit(max_weight)).alias("probability")
            )
        # Raise the budget by the small levels' shortfall, then rake again to restore the other levels' shares.
        cells = self._rake(
            cells,
            weighted_tokens
            * _solve_scale_factor(cells, least_share * total_tokens, 1 / max_weight),
        )
        scale = _solve_scale_factor(cells, least_share * total_tokens, 1.0)
        return cells.select(
            "levels", least(weight * scale, lit(1.0)).alias("probability")
        )

    def _rake(self, cells: DataFrame, token_budget: float | None) -> DataFrame:
        weighted_tokens = F.sum(col("tokens") * col("weight"))
        token_delta = F.sum(col("tokens") * F.abs(col("weight") - col("weight_before")))
        for sweep in range(1, self.max_sweeps + 1):
            cells = cells.withColumn("weight_before", col("weight"))
            for index in range(len(self.targets)):
                cells = self._rescale(cells, index, token_budget)
            if sweep % _ITERATIONS_PER_CHECK == 0 or sweep == self.max_sweeps:
                cells = self._gathered(materialize(cells))
                if (
                    cells.agg(_safe_divide(token_delta, weighted_tokens)).first()[0]
                    < self.tolerance
                ):
                    break
        return cells

    def _rescale(
        self, cells: DataFrame, target_index: int, token_budget: float | None
    ) -> DataFrame:
        weight = col("weight") * _safe_divide(
            col(f"share_{target_index}"), col("level_tokens")
        )
        if token_budget is not None:
            weight = least(weight * token_budget, lit(1.0))
        return self._with_level_tokens(cells, target_index).withColumn("weight", weight)

    def _with_level_tokens(self, cells: DataFrame, target_index: int) -> DataFrame:
        """Add each cell's ``level`` for one target column and that level's weighted token total, ``level_tokens``."""
        cells = cells.drop("level_tokens").withColumn(
            "level", col("levels")[target_index]
        )
        weighted_tokens = F.sum(col("tokens") * col("weight"))
        if self.few:
            return cells.withColumn(
                "level_tokens", weighted_tokens.over(Window.partitionBy("level"))
            )
        materialized_df = materialize(cells)
        return join_lookup_table(
            materialized_df,
            materialized_df.groupBy("level").agg(weighted_tokens.alias("level_tokens")),
            "level",
        )

    def _gathered(self, cells: DataFrame) -> DataFrame:
        """Coalesce a small cell table to one partition so that window functions need no shuffle."""
        return cells.coalesce(1) if self.few else cells


def _solve_scale_factor(cells: DataFrame, target_tokens: float, scale: float) -> float:
    """Find the smallest factor >= ``scale`` at which the scaled weights, capped at 1, yield ``target_tokens``.

    If the target is unreachable, return a factor at which every nonzero weight is capped.
    """
    tokens, weight = col("tokens"), col("weight")
    while True:
        is_capped = weight * scale >= 1
        capped_tokens, uncapped_tokens = cells.agg(
            F.sum(when(is_capped, tokens)), F.sum(when(~is_capped, tokens * weight))
        ).first()
        required_scale = (
            (target_tokens - (capped_tokens or 0)) / uncapped_tokens
            if uncapped_tokens
            else scale
        )
        if required_scale <= scale * (1 + 1e-9):
            return scale
        scale = required_scale


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
