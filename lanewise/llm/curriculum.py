"""Mix sources into a single training order whose proportions change over the course of training.

A *schedule* has one row per ``source``, with ``weights`` at evenly spaced points from the start of training to the
end, linearly interpolated in between. A weight is the rate at which training consumes that source's words.

1. Integrate each schedule to get the source's share of the budget, and from that its target word count.
2. Repeat each source's documents in a seeded shuffle order, epoch after epoch, until the target is met.
3. Position each occurrence of a document where the source's cumulative demand reaches the document's midpoint.
4. Range-sort by position to interleave the sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.distributed.ordering import running_total
from lanewise.llm.text import doc_id, text_hash, word_count
from lanewise.session import get_parallelism


@dataclass(frozen=True)
class MixConfig:
    """The budget as a multiple of the corpus word count, the maximum epochs per document, and the shuffle seed."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(f"impossible settings: {self}")


def sharpening_schedule(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign time-averaged weights to the sources round-robin, in code point order with nulls last.

    Each source starts halfway between its own weight and the minimum weight, and ends equally far above its own. The
    mix therefore starts out more uniform and shifts toward the higher-weighted sources.
    """
    sources = materialize_to_parquet(docs.select("source").distinct())
    numbered = running_total(sources, [], [F.asc_nulls_last("source")], F.lit(1))
    weight_index = ((F.col("running_total") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit(list(map(float, weights))), weight_index)
    delta = (weight - min(weights)) / 2
    return numbered.select(
        "source", F.array(weight - delta, weight + delta).alias("weights")
    )


def plan_mix(
    docs: DataFrame, schedule: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``positions`` for each row.

    Sizes are word counts. ``positions`` holds the training progress, from 0 to 1, of each occurrence. A target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources by weight.
    Documents are never split, so a source is within half a document of its target. Documents without words are never
    selected, and duplicate rows count as separate documents. Null is treated as a regular source. Missing schedules and
    null or negative weights count as zero weight. If a source has several schedules, the maximum is used.
    """
    return _assign_positions(docs, F.struct("doc_id"), schedule, config).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) as taken",
        "origin.source",
        "positions",
    )


def mix_sources(
    docs: DataFrame, schedule: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return documents in training order: one row per :func:`plan_mix` occurrence, with ``epoch`` and ``position``."""
    input_docs = docs.drop("epoch", "position")
    occurrences = _assign_positions(input_docs, F.struct("*"), schedule, config).select(
        "doc", "lot", F.posexplode("positions").alias("epoch", "position")
    )
    return occurrences.orderBy("position", "lot").select("doc.*", "epoch", "position")


def _assign_positions(
    docs: DataFrame, payload: Column, schedule: DataFrame, config: MixConfig
) -> DataFrame:
    # Bucket each source by sort key range, so a task only sorts a small part of even the largest source.
    bucket_bits = (8 * get_parallelism(docs.sparkSession)).bit_length()
    sort_key = F.xxhash64(F.lit(config.seed), doc_id(), text_hash())
    bucketed_docs = docs.select(
        payload.alias("doc"),
        _null_safe_source_key(),
        F.shiftright(sort_key, 64 - bucket_bits).alias("slice"),
        sort_key.alias("lot"),
        word_count("text").alias("size"),
    )
    buckets = materialize_to_parquet(
        bucketed_docs.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"))
    )
    targets = _with_source_targets(
        buckets.groupBy("origin").agg(F.sum("slice_size").alias("source_size")),
        schedule,
        config,
    )
    buckets = buckets.withColumn(
        "slice_start", _exclusive_running_sum("slice_size", ["origin"], "slice")
    )
    buckets = materialize_to_parquet(skew_join(buckets, targets, "origin"))

    midpoint = (
        F.col("slice_start")
        + _exclusive_running_sum("size", ["origin", "slice"], "lot")
        + F.col("size") / 2
    )
    joined = bucketed_docs.join(buckets, ["origin", "slice"]).withColumn(
        "middle", midpoint
    )
    word_offsets = F.expr(
        f"transform(sequence(0, {config.max_epochs - 1}), epoch -> epoch * source_size + middle)"
    )
    selected_offsets = F.filter(
        word_offsets, lambda x: (x < F.col("target")) & (F.col("size") > 0)
    )
    return joined.withColumn(
        "positions",
        F.transform(
            selected_offsets, lambda x: _invert_cumulative_demand(x / F.col("target"))
        ),
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _exclusive_running_sum(
    value_col: str, keys: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _with_source_targets(
    sources: DataFrame, schedule: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``rates``, ``demand`` (their cumulative integral at each schedule point) and ``target``."""
    source_weights = schedule.groupBy(_null_safe_source_key()).agg(
        F.max(F.col("weights").cast("array<double>")).alias("weights")
    )
    last_idx = "greatest(coalesce(size(weights), 0) - 1, 0)"
    rates = f"transform(sequence(0, greatest({last_idx}, 1)), k -> greatest(get(weights, least(k, {last_idx})), 0d))"
    area = "aggregate(slice(rates, 1, k + 1), 0d, (sum, rate) -> sum + rate) - (rates[0] + rates[k]) / 2"
    weighted = materialize_to_parquet(
        sources.join(source_weights, "origin", "left")
        .selectExpr(
            "origin",
            "source_size",
            f"{rates} as rates",
            f"{config.max_epochs} * source_size as room",
        )
        .withColumn(
            "demand",
            F.expr(f"transform(rates, (rate, k) -> ({area}) / (size(rates) - 1))"),
        )
        .withColumn("weight", F.element_at("demand", -1))
    )
    target = F.least(
        F.col("room").cast("double"),
        F.col("weight") * _solve_words_per_weight(weighted, config.budget),
    )
    return weighted.select(
        "origin", "source_size", "rates", "demand", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight by redistributing the remaining budget until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("room") <= F.col("weight") * words_per_weight
        )
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, F.col("room")).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position where a source's piecewise quadratic cumulative demand reaches ``fraction`` of its total."""
    target_demand = fraction * F.element_at("demand", -1)
    n_segments = F.size("rates") - 1
    segment = F.greatest(
        F.size(F.filter("demand", lambda demand: demand < target_demand)) - 1, F.lit(0)
    )
    residual = target_demand - F.get("demand", segment)
    rate = F.get("rates", segment)
    slope = (F.get("rates", segment + 1) - rate) * n_segments
    return segment / n_segments + F.try_divide(
        2 * residual,
        rate + F.sqrt(F.greatest(rate * rate + 2 * slope * residual, F.lit(0.0))),
    )
