"""Resample sources to target weights using entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Among all sampling rates that meet each source's token target, entropy balancing selects those closest in
relative entropy to using every document once. The rates are exponentially tilted: a document of ``n``
tokens has rate ``min(max_copies, exp(tilt * n))``, with one tilt per source. Long documents are therefore
dropped first when downsampling and repeated first when upsampling, which affects the fewest documents.
The tilts minimise a convex dual whose gradient is the difference between a source's expected and target
token counts. Each Newton step aggregates that gradient and its derivative across the cluster.

Documents are never shuffled, and a large source costs no more than a small one: all sums start from
counts per source and size, and only a few values per source are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.tables import (
    create_literal_df,
    collect_distinct,
    with_struct_fields,
    with_lookup_column,
    word_count,
)
from skerry.operators.relational import unique_column_name
from skerry.workspace import pin

Source = str | None

_MAX_SOURCES = 100_000
_MAX_NEWTON_STEPS = 100
_STEP_LENGTHS = (0.5, 1, 2, 4, 8)
_TOLERANCE = 1e-6
_MAX_TILT = 1000.0
_PRIORITY_BUCKETS = 1024
_HASH_RANGE = 2**52


@dataclass(frozen=True)
class Mixture:
    """Target mix: ``budget`` times the corpus token count, split across sources by ``weights`` (0 if missing).

    No document is used more than ``max_copies`` times. ``seed`` selects among equally good roundings.
    """

    weights: Mapping[Source, float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_copies < 1 or not all(
            0 <= value < math.inf for value in (self.budget, *self.weights.values())
        ):
            raise ValueError(
                "weights and the budget must be finite and not negative, and max_copies at least 1"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target token count per source, redistributing any shortfall to the others by weight."""
        weights = {
            source: Fraction(self.weights[source])
            for source in sizes
            if self.weights.get(source)
        }
        remaining_tokens = Fraction(self.budget) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, 0.0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            quota = min(
                remaining_tokens * weights[source] / remaining_weight,
                self.max_copies * sizes[source],
            )
            targets[source], remaining_tokens, remaining_weight = (
                float(quota),
                remaining_tokens - quota,
                remaining_weight - weights[source],
            )
        return targets


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> dict[Source, float]:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    return dict(
        zip(
            collect_distinct(
                docs.select(F.col(source_col).cast("string")), _MAX_SOURCES
            ),
            cycle(pattern),
        )
    )


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, its ``rate`` and its ``copies``.

    ``size`` defaults to the word count of the ``text`` column. Null or negative sizes count as 0, and such
    rows get no copies. Null is treated as a regular source; more than 100,000 sources raise an error.
    ``copies`` is the rate rounded down or up so that each source is as close to its target as whole
    documents allow, to about 0.1%. The result is deterministic across reruns. Rows with the same key
    (including null), source and size are all counted and are rounded the same way.
    """
    plan_col = unique_column_name("plan", docs)
    return with_struct_fields(
        _with_plan(docs, plan_col, mixture, size, key_col, source_col), F.col(plan_col)
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row, unchanged, once per copy assigned by ``plan_mixture``."""
    plan_col = unique_column_name("plan", docs)
    planned = _with_plan(docs, plan_col, mixture, size, key_col, source_col)
    return planned.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _with_plan(
    docs: DataFrame,
    output_col: str,
    mixture: Mixture,
    size: Column | None,
    key_col: str,
    source_col: str,
) -> DataFrame:
    item_col, target_col, extra_col = (
        unique_column_name(prefix, docs) for prefix in ("item", "goal", "extra")
    )
    size = F.greatest(
        (word_count("text") if size is None else size).cast("bigint"), F.lit(0)
    )
    metadata = F.struct(
        _source_key(source_col),
        size.alias("size"),
        F.xxhash64(key_col, F.lit(mixture.seed)).alias("hash"),
    )
    annotated = docs.withColumn(item_col, metadata)
    items = pin(annotated.select(item_col))
    targets = _compute_source_targets(items.select(f"{item_col}.*"), mixture)

    item = F.col(item_col)
    rate = _sampling_rate(item["size"], F.col(target_col)["tilt"], mixture.max_copies)
    cell_key = F.struct(
        item["source"].alias("source"),
        _sampling_priority(rate, F.xxhash64(item["hash"], item["size"])).alias(
            "ticket"
        ),
    )
    cells = (
        with_lookup_column(items, target_col, item["source"], targets)
        .groupBy(cell_key.alias("cell"), F.col(target_col)["target"].alias("target"))
        .agg(
            F.sum(F.floor(rate) * item["size"]).alias("certain"),
            F.sum(item["size"]).alias("tokens"),
        )
    )
    planned = with_lookup_column(
        with_lookup_column(annotated, target_col, item["source"], targets),
        extra_col,
        cell_key,
        _select_cells_to_round_up(cells),
    )
    plan = F.struct(
        item["size"].alias("size"),
        F.col(target_col)["source_size"].alias("source_size"),
        F.col(target_col)["target"].alias("target"),
        rate.alias("rate"),
        (F.floor(rate) + F.coalesce(extra_col, F.lit(0))).cast("int").alias("copies"),
    )
    return planned.withColumn(output_col, plan).drop(item_col, target_col, extra_col)


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("name")).alias("source")


def _sampling_rate(size: Column, tilt: Column, max_copies: int) -> Column:
    return F.when(
        size > 0, F.least(F.exp(tilt * size), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _compute_source_targets(items: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with a struct of its ``source_size``, ``target`` and ``tilt``."""
    histogram = pin(items.groupBy("source", "size").count())
    totals = histogram.groupBy("source.name").agg(F.sum(F.col("size") * F.col("count")))
    sizes = dict(
        collect_distinct(totals.select(F.struct("*").alias("source")), _MAX_SOURCES)
    )
    targets = mixture.targets(sizes)
    tilts = _solve_dual(histogram, sizes, targets, mixture.max_copies)
    rows = [(source, sizes[source], targets[source], tilts[source]) for source in sizes]
    targets_df = create_literal_df(
        items.sparkSession,
        rows,
        "name string, source_size bigint, target double, tilt double",
    )
    return targets_df.select(
        _source_key("name"), F.struct("source_size", "target", "tilt")
    )


@dataclass
class _NewtonSearch:
    """Newton solver state for one source's tilt, bracketed by ``low`` and ``high``."""

    target: float
    low: float
    high: float
    tilt: float = 0.0
    gradient: float = math.inf
    curvature: float = 0.0

    def trials(self) -> list[float]:
        """Return candidate tilts: Newton steps of several sizes, plus the bracket midpoint as a fallback."""
        if abs(self.gradient) <= _TOLERANCE * self.target:
            return []
        if not self.curvature:
            return [self.tilt]
        candidates = (
            self.tilt - step_size * self.gradient / self.curvature
            for step_size in _STEP_LENGTHS
        )
        return [
            (self.low + self.high) / 2,
            *(tilt for tilt in candidates if self.low < tilt < self.high),
        ]

    def learn(self, tilt: float, expected_tokens: float, curvature: float) -> None:
        """Narrow the bracket with a trial result, and accept it if it is the best so far with non-zero curvature."""
        gradient = expected_tokens - self.target
        self.low, self.high = (
            (max(self.low, tilt), self.high)
            if gradient < 0
            else (self.low, min(self.high, tilt))
        )
        if curvature and abs(gradient) < abs(self.gradient):
            self.tilt, self.gradient, self.curvature = tilt, gradient, curvature


def _solve_dual(
    histogram: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Solve for each source's tilt. Sources are disjoint, so the Hessian is diagonal and one pass updates them all."""
    searches = {
        source: _NewtonSearch(
            target, min(math.log(target / sizes[source]), 0.0), math.log(max_copies)
        )
        for source, target in targets.items()
        if 0 < target < max_copies * sizes[source]
    }
    size, tilt = F.col("size"), F.col("tilt")
    expected_tokens = F.col("count") * size * _sampling_rate(size, tilt, max_copies)
    curvature = F.when(
        tilt * size <= math.log(max_copies), expected_tokens * size
    ).otherwise(0.0)
    # Sum as decimals so that the result does not depend on aggregation order.
    sums = [
        F.sum(term.cast("decimal(36, 10)")).cast("double")
        for term in (expected_tokens, curvature)
    ]
    for _ in range(_MAX_NEWTON_STEPS):
        rows = [
            (source, trial)
            for source, search in searches.items()
            for trial in set(search.trials())
        ]
        if not rows:
            break
        trials = create_literal_df(
            histogram.sparkSession, rows, "name string, tilt double"
        )
        joined = histogram.join(
            F.broadcast(trials.select(_source_key("name"), "name", "tilt")), "source"
        )
        for source, *result in sorted(
            joined.groupBy("name", "tilt").agg(*sums).collect(),
            key=lambda row: row.tilt,
        ):
            searches[source].learn(*result)
    saturated_tilts = {
        source: _MAX_TILT if target else -_MAX_TILT
        for source, target in targets.items()
    }
    return saturated_tilts | {
        source: search.tilt for source, search in searches.items()
    }


def _sampling_priority(rate: Column, hash_value: Column) -> Column:
    """Return a row's priority bucket for an extra copy, as in Pareto sampling, or null if its rate is an integer.

    The probability of falling in the lower half of the buckets equals the fractional part of the rate.
    """
    fraction = rate - F.floor(rate)
    uniform = (F.pmod(hash_value, F.lit(_HASH_RANGE)) + 0.5) / _HASH_RANGE
    reject_weight = uniform * (1 - fraction)
    accept_weight = (1 - uniform) * fraction
    return F.when(
        fraction > 0,
        F.floor(_PRIORITY_BUCKETS * reject_weight / (reject_weight + accept_weight)),
    )


def _select_cells_to_round_up(cells: DataFrame) -> DataFrame:
    """Select the (source, priority bucket) cells whose rows get an extra copy.

    Runs first-fit over each source's cells in priority order. This can undershoot the target if only large
    cells remain, so a second pass starts with the smallest skipped cell, and the closer result is used.
    """
    candidate = F.when(
        F.col("cell.ticket").isNotNull(), F.struct("cell.ticket", "tokens")
    )
    queues = cells.groupBy("cell.source").agg(
        (F.max("target") - F.sum("certain")).alias("room"),
        F.sort_array(F.collect_list(candidate)).alias("queue"),
    )
    queue = F.col("queue")
    capacity = F.col("room")
    smallest_skipped = F.col("first.spare")
    other_cells = F.filter(queue, lambda cell: cell != smallest_skipped)
    packings = queues.withColumn(
        "first", _first_fit(queue, capacity, F.array().cast("array<bigint>"))
    )
    packings = packings.withColumn(
        "second",
        _first_fit(
            other_cells,
            capacity - smallest_skipped["tokens"],
            F.array(smallest_skipped["ticket"]),
        ),
    )
    selected = F.when(
        F.abs("second.room") < F.abs("first.room"), F.col("second.taken")
    ).otherwise(F.col("first.taken"))
    return packings.select("source", F.explode(selected).alias("ticket")).select(
        F.struct("source", "ticket"), F.lit(1)
    )


def _first_fit(queue: Column, capacity: Column, selected: Column) -> Column:
    """Greedily select each cell in ``queue`` that fits the remaining capacity.

    Returns the unused capacity (``room``), selected buckets (``taken``) and smallest skipped cell (``spare``).
    """

    def make_state(
        capacity: Column, selected: Column, smallest_skipped: Column
    ) -> Column:
        return F.struct(
            capacity.alias("room"),
            selected.alias("taken"),
            smallest_skipped.alias("spare"),
        )

    def update_state(acc: Column, cell: Column) -> Column:
        capacity = acc["room"]
        selected = acc["taken"]
        smallest_skipped = acc["spare"]
        if_selected = make_state(
            capacity - cell["tokens"],
            F.array_append(selected, cell["ticket"]),
            smallest_skipped,
        )
        if_skipped = make_state(
            capacity,
            selected,
            F.when(
                smallest_skipped["tokens"] <= cell["tokens"], smallest_skipped
            ).otherwise(cell),
        )
        return F.when(cell["tokens"] <= capacity, if_selected).otherwise(if_skipped)

    return F.aggregate(
        queue,
        make_state(
            capacity, selected, F.lit(None).cast("struct<ticket bigint, tokens bigint>")
        ),
        update_state,
    )
