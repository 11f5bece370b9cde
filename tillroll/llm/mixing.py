"""Mix a corpus to target weights by iterative proportional fitting, using DataFrame functions.

Tokens are summed per cell, a combination of one category from each margin (source, language, topic
and so on). A cell's sampling probability is the product of one factor per category. Raking updates
the factors one margin at a time until the expected sample meets all targets (Deming and Stephan,
1940). Probabilities are capped at 1, so no document is upsampled; the shortfall of a saturated cell
is drawn from the rest of its category.

Cells and factors stay distributed regardless of cardinality. Every step uses partial aggregation,
and Spark broadcasts a factor table only if its measured size is small.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillroll.llm.frames import evaluate_once, deterministic_uniform
from tillroll.llm.words import WORD_PATTERN
from tillroll.plans.lookup import join_dimension
from tillroll.plans.totals import union_by_name
from tillroll.sources.scratch import materialize

# Cap factors to keep them finite: they grow every iteration if a category cannot meet its target.
_MAX_FACTOR = 1e50

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """A stratification dimension and each category's target share of the sampled tokens.

    With ``weights``, shares are proportional to the weights and unlisted categories get zero.
    Otherwise they are proportional to each category's token count raised to ``exponent``: 1 keeps
    the natural distribution and 0 makes it uniform. Categories are compared as strings, and null
    is a regular category.
    """

    category: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.weights is not None and min(self.weights.values(), default=-1) < 0:
            raise ValueError("weights must name a category and may not be negative")

    def on(self, category: Column) -> "Margin":
        """Return a copy with the same targets on another column, such as a precomputed category."""
        return replace(self, category=category)

    def weight(self, category: Column, tokens: Column) -> Column:
        """Return a category's target weight given its token count, before scaling to the budget."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())).cast("array<double>"),
        )
        null_weight = when(category.isNull(), float(self.weights.get(None, 0)))
        return coalesce(try_element_at(weight_map, category), null_weight, lit(0.0))


def word_count(text: Column) -> Column:
    """Count words as a tokenizer-free proxy for the token count. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with one of its lowercase keywords in the text, or ``default``."""

    def match_first_topic(lower_text: Column) -> Column:
        matches = [
            when(reduce(or_, map(lower_text.contains, words)), topic)
            for topic, words in keywords.items()
        ]
        return coalesce(*matches, lit(default))

    return evaluate_once(lower(text), match_first_topic)


def rake(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    tokens: Column,
    fraction: float,
    tolerance: float = 1e-3,
    max_iterations: int = 60,
) -> DataFrame:
    """Compute ``tokens`` and sampling ``probability`` per ``cell`` (a struct of categories).

    The expected sample holds ``fraction`` of all tokens and meets every category's target within a
    relative error of ``tolerance``. If the targets are infeasible, raking stops once it no longer
    improves and logs a warning with the remaining error. Null and negative token counts are treated
    as zero, and categories without tokens have no target.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError("raking needs a margin, and a fraction above 0 and at most 1")
    cells = docs.select(_cell_key(margins), greatest(tokens, lit(0)).alias("tokens"))
    cells = materialize(
        cells.groupBy("cell").agg(F.sum("tokens").alias("tokens")), "cells"
    )
    factors = {
        name: materialize(_compute_targets(cells, name, margin, fraction), "factors")
        for name, margin in margins.items()
    }
    for _ in range(max_iterations):
        for name in margins:
            factors[name] = materialize(
                _update_factors(_apply_factors(cells, factors, fraction), name),
                "factors",
            )
        convergence = union_by_name(factors.values()).agg(
            F.max(F.abs(col("shortfall") - 1)), F.max("moved")
        )
        max_error, max_delta = convergence.fillna(0).first()
        if max_error <= tolerance or max_delta <= tolerance / 10:
            break
    if max_error > tolerance:
        _log.warning(
            "The corpus cannot meet the targets; one is missed by %.1f%%",
            100 * max_error,
        )
    return materialize(
        _apply_factors(cells, factors, fraction).drop("margins"), "cells"
    )


def flag_sampled_rows(
    docs: DataFrame, margins: Mapping[str, Margin], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each row's ``probability`` from the raked ``cells`` and a ``selected`` flag.

    The random draw depends only on ``seed`` and ``doc_id`` (or the text if the id is null), so
    duplicate rows get the same result. Rows in an unknown cell have probability 0. Existing columns
    with these two names are overwritten, and all others are preserved.
    """
    row = col("row").withField("probability", col("probability"))
    row = row.withField("selected", col("selected"))
    return (
        _with_sampling_columns(docs, margins, cells, seed)
        .select(row.alias("row"))
        .select("row.*")
    )


def mix(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    tokens: Column,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Rake and sample the corpus, returning the selected rows with their original columns.

    Documents are sampled whole, and empty texts are sampled at the same rate as the rest of their
    cell. Empty input gives an empty sample.
    """
    cells = rake(docs, margins, tokens, fraction)
    return (
        _with_sampling_columns(docs, margins, cells, seed)
        .filter("selected")
        .select("row.*")
    )


def _cell_key(margins: Mapping[str, Margin]) -> Column:
    categories = [
        margin.category.cast("string").alias(name) for name, margin in margins.items()
    ]
    return struct(*categories).alias("cell")


def _category_join_key(name: str) -> Column:
    """Return a cell's category for one margin, wrapped in a struct as a null-safe join key."""
    return struct(col("cell")[name].alias("value"))


def _compute_targets(
    cells: DataFrame, name: str, margin: Margin, fraction: float
) -> DataFrame:
    """Compute the ``target`` token count and initial factor for each ``category`` of a margin."""
    totals = cells.groupBy(_category_join_key(name).alias("category")).agg(
        F.sum("tokens").alias("tokens")
    )
    weight = when(
        col("tokens") > 0, margin.weight(col("category.value"), col("tokens"))
    )
    tokens_per_weight = totals.agg(
        try_divide(fraction * F.sum("tokens"), F.sum(weight))
    ).scalar()
    return totals.select(
        "category",
        coalesce(weight * tokens_per_weight, lit(0.0)).alias("target"),
        lit(1.0).alias("factor"),
        lit(float("inf")).alias("shortfall"),
    )


def _apply_factors(
    cells: DataFrame, factors: Mapping[str, DataFrame], fraction: float
) -> DataFrame:
    """Add each cell's ``probability`` and a ``margins`` struct of its categories' factor rows."""
    weighted_cells = cells.withColumns(
        {"margins": struct(), "product": lit(float(fraction))}
    )
    for name, factor_df in factors.items():
        factor_lookup = factor_df.select("category", struct("*").alias("own"))
        weighted_cells = join_dimension(
            weighted_cells.withColumn("category", _category_join_key(name)),
            factor_lookup,
            ["category"],
        ).select(
            *cells.columns,
            col("margins").withField(name, col("own")).alias("margins"),
            (col("product") * col("own.factor")).alias("product"),
        )
    return weighted_cells.withColumn("probability", least("product", lit(1.0))).drop(
        "product"
    )


def _update_factors(weighted_cells: DataFrame, name: str) -> DataFrame:
    """Scale one margin's factors by ``shortfall``, the ratio of target to expected tokens."""
    factor_row = col("margins")[name]
    fields = [
        factor_row[field].alias(field)
        for field in ("category", "target", "factor", "shortfall")
    ]
    expected = F.sum(col("tokens") * col("probability")).alias("expected")
    totals = weighted_cells.groupBy(*fields).agg(expected)
    shortfall = coalesce(try_divide("target", "expected"), lit(1.0))
    return totals.select(
        "category",
        "target",
        least(col("factor") * shortfall, lit(_MAX_FACTOR)).alias("factor"),
        F.abs(shortfall - col("shortfall")).alias("moved"),
        shortfall.alias("shortfall"),
    )


def _with_sampling_columns(
    docs: DataFrame, margins: Mapping[str, Margin], cells: DataFrame, seed: int
) -> DataFrame:
    uniform_draw = deterministic_uniform(
        lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))
    )
    rows = docs.select(
        _cell_key(margins), uniform_draw.alias("lot"), struct("*").alias("row")
    )
    # Round off floating-point noise, which depends on the order in which cells are summed.
    probabilities = cells.select(
        "cell", F.round("probability", 12).alias("probability")
    )
    rows = join_dimension(rows, probabilities, ["cell"], "left").fillna(
        0.0, ["probability"]
    )
    return rows.withColumn("selected", col("lot") < col("probability"))
