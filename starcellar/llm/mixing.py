"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), in DataFrame operations only.

Finds the per-document sampling rates r that meet each source's token target while minimising the relative entropy to
the original corpus, sum(q (r log r - r + 1)) with q = size^(1 - tilt). The solution is r = exp(lambda size^tilt), capped
at the copy limit. Each source's lambda minimises a convex dual whose gradient is the sampled tokens minus the target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.llm.documents import (
    DOCUMENT_KEY,
    join_selected_documents,
    key_columns,
    text_or_empty,
)
from starcellar.llm.storage import CheckpointManager
from starcellar.operators.joins import skew_join
from starcellar.operators.windows import (
    with_running_columns_by_range,
    running_count,
    running_sum,
)

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame of every ``source`` and its ``source_size``, for example by a join."""

_MAX_NEWTON_STEPS = 100
# Rates are summed in fixed point at this scale, so results don't depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(weights_by_source)), F.lit(list(weights_by_source.values()))
        ).cast("map<string, double>")
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
            F.try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", weight)

    return add_weights


def cycling_weights(weights: Sequence[float] = (1, 2, 3)) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.isnull("source"))
        numbered = with_running_columns_by_range(
            with_null_flag, [], ["unnamed", "source"], place=running_count()
        )
        return numbered.withColumn(
            "weight",
            F.lit(list(weights))[((F.col("place") - 1) % len(weights)).cast("int")],
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    tilt: float = 0.25,
) -> DataFrame:
    """Return each row's key, ``source``, ``size``, ``source_size``, source ``target``, ``rate`` and ``copies``.

    Sizes are counts of whitespace-separated words. The token budget is ``share`` of the corpus, allocated to sources
    by weight. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed. With
    ``tilt`` 1, documents are weighted equally in the entropy, and long ones absorb most of the change. With 0, tokens
    are weighted equally, and each source has a single rate.

    Rates are rounded by systematic sampling, longest document first, so the result is deterministic and each source
    misses its target by at most half its longest document. No source is ever collected into a single task.

    Null is treated as a regular source. Sources without a positive weight are excluded. A text with no words uses no
    budget, so it has rate 1 unless ``tilt`` is 0. Duplicate rows are counted separately, and ids may be null.
    """
    size = F.regexp_count(text_or_empty(), F.lit(r"[^ \t-\r]+")).cast("bigint")
    with CheckpointManager() as checkpoints:
        doc_sizes = checkpoints.table(
            docs.select(
                *key_columns(), _source_column().alias("source"), size.alias("size")
            )
        )
        size_histogram = checkpoints.table(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
        )
        sources = checkpoints.table(
            _compute_source_targets(
                size_histogram, weigh, share, max_copies, checkpoints
            )
        )
        rates = skew_join(
            doc_sizes,
            _solve_multipliers(size_histogram, sources, max_copies, tilt, checkpoints),
            ["source"],
            "inner",
        )
        rates = rates.select(
            *doc_sizes.columns,
            "source_size",
            "target",
            _sampling_rate(max_copies, tilt).alias("rate"),
        )
        return _round_rates_to_copies(checkpoints.table(rates))


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    tilt: float = 0.25,
) -> DataFrame:
    """Return the documents sampled by ``plan_mix``, one row per copy, with a 1-based ``copy_no``."""
    plan = plan_mix(docs, weigh, share, max_copies, tilt).filter("copies > 0")
    copy_counts = plan.groupBy(*DOCUMENT_KEY, "source").agg(
        F.sum("copies").alias("copy_no")
    )
    sampled_docs = join_selected_documents(docs, copy_counts, source=_source_column())
    return sampled_docs.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copy_no"))
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _compute_source_targets(
    size_histogram: DataFrame,
    weigh: WeightFunction,
    share: float,
    max_copies: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its token limit."""
    sources = weigh(
        size_histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    )
    weight = F.greatest(F.col("weight").cast("decimal(27,12)"), F.lit(0))
    sources = checkpoints.table(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Sort sources by the level at which they reach their limit. Each row computes a candidate level assuming only the
    # preceding sources are capped. No candidate exceeds the true level, so the maximum is the solution.
    limit = max_copies * F.col("source_size")
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", limit / F.col("weight").cast("double")
    )
    total_weight = weighted.agg(F.sum("weight")).first()[0]
    running_totals = with_running_columns_by_range(
        weighted,
        [],
        ["full_at", "source"],
        limits=running_sum(limit),
        weights=running_sum(F.col("weight")),
    )
    uncapped_weight = (F.lit(total_weight) - F.col("weights") + F.col("weight")).cast(
        "double"
    )
    level = (
        running_totals.agg(
            F.max((budget - F.col("limits") + limit) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source", "source_size", F.least(limit, F.col("weight") * level).alias("target")
    )


def _sampling_rate(max_copies: int, tilt: float) -> Column:
    """Return a document's sampling rate given its source's ``multiplier``.

    Targets of zero or at the copy limit are special-cased because they would require an infinite multiplier.
    """
    tilted_rate = F.least(
        F.exp(F.col("multiplier") * F.pow("size", tilt)), F.lit(float(max_copies))
    )
    at_limit = F.col("target") >= max_copies * F.col("source_size")
    return (
        F.when(F.col("size") == 0, tilted_rate)
        .when(F.col("target") == 0, 0)
        .when(at_limit, max_copies)
        .otherwise(tilted_rate)
    )


def _solve_multipliers(
    size_histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    tilt: float,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Solve for each source's ``multiplier`` by Newton's method, with one aggregation over the histogram per step."""
    rate = _sampling_rate(max_copies, tilt)
    derivatives = [
        (_token_sum(rate) - F.col("target")).alias("gradient"),
        _token_sum(
            F.when(rate < max_copies, rate * F.pow("size", tilt)).otherwise(0)
        ).alias("curvature"),
    ]
    unconverged = F.abs("gradient") > F.col("source_size") / _FIXED_POINT_SCALE
    # As every size is at least 1, the root lies between 0 and the logarithm of the mean rate.
    outer_bound = 2 * F.coalesce(
        F.ln(F.try_divide("target", "source_size")), F.lit(0.0)
    )
    zero = F.lit(0.0)
    state = sources.withColumns(
        {
            "multiplier": zero,
            "low": F.least(outer_bound, zero),
            "high": F.greatest(outer_bound, zero),
        }
    )
    for _ in range(_MAX_NEWTON_STEPS):
        estimates = checkpoints.table(
            skew_join(size_histogram, state, ["source"], "inner")
            .groupBy(*state.columns)
            .agg(*derivatives)
        )
        if estimates.filter(unconverged).isEmpty():
            return estimates
        state = _newton_step(estimates, unconverged).select(*state.columns)
    raise ArithmeticError(f"The mix was not balanced after {_MAX_NEWTON_STEPS} steps")


def _newton_step(estimates: DataFrame, unconverged: Column) -> DataFrame:
    """Take one Newton step on the log of the sampled token count, which is almost linear in the multiplier.

    The copy limit makes the function non-smooth, so a step that leaves the root's bracket falls back to bisection.
    """
    multiplier, gradient, low, high = map(
        F.col, ("multiplier", "gradient", "low", "high")
    )
    bracket = {
        "low": F.when(gradient < 0, multiplier).otherwise(low),
        "high": F.when(gradient > 0, multiplier).otherwise(high),
    }
    sampled_tokens = gradient + F.col("target")
    candidate = multiplier - F.try_divide(
        sampled_tokens * F.ln(F.try_divide(sampled_tokens, "target")), "curvature"
    )
    next_multiplier = (
        F.when(~unconverged, multiplier)
        .when((low < candidate) & (candidate < high), candidate)
        .otherwise((low + high) / 2)
    )
    return estimates.withColumns(bracket).withColumn("multiplier", next_multiplier)


def _token_sum(per_token: Column) -> Column:
    scaled_value = F.round(per_token * _FIXED_POINT_SCALE).cast("decimal(18,0)")
    return (
        F.sum(F.col("tokens").cast("decimal(19,0)") * scaled_value).cast("double")
        / _FIXED_POINT_SCALE
    )


def _round_rates_to_copies(rates: DataFrame) -> DataFrame:
    """Convert rates to integer ``copies`` by differencing the rounded running sum of each source's rates."""

    def round_fixed_point(scaled_value: Column) -> Column:
        return F.call_function(
            "div", scaled_value + _FIXED_POINT_SCALE // 2, F.lit(_FIXED_POINT_SCALE)
        )

    scaled_rate = F.round(F.col("rate") * _FIXED_POINT_SCALE).cast("bigint")
    with_sort_keys = rates.withColumns(
        {"longest_first": -F.col("size"), "draw": F.xxhash64(*DOCUMENT_KEY)}
    )
    running_totals = with_running_columns_by_range(
        with_sort_keys,
        ["source"],
        ["longest_first", "draw", *DOCUMENT_KEY],
        through=running_sum(scaled_rate),
    )
    return running_totals.select(
        *rates.columns,
        (
            round_fixed_point(F.col("through"))
            - round_fixed_point(F.col("through") - scaled_rate)
        ).alias("copies"),
    )
