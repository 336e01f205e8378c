"""Mix sources to target weights using Pareto order sampling.

A source with a sampling rate of 1.4 contributes one guaranteed copy of every document. The remaining
0.4 is sampled without replacement: documents are ranked by the ratio of random odds to inclusion
odds, then selected in rank order until the sample reaches its target size. Size is measured in
words, so a source misses its target by at most half a document. See Rosén, "On sampling with
probability proportional to size" (1997).

Ranks are deterministic per document, so a single cutoff rank defines each source's sample. Finding
it shuffles only a narrow table; the texts are then replicated or dropped within their partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.selection import document_key
from tallyguard.llm.words import WORD_PATTERN, text_or_empty
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.ordering import (
    SLICE,
    with_row_number,
    with_cumulative_counts,
    slice_by_range,
)
from tallyguard.session import get_shuffle_partitions
from tallyguard.sources.scratch import ScratchSpace, materialize, scratch_space

_MIN_ROWS_PER_SLICE = 50


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a source mix. The same config selects the same documents on every run.

    Attributes:
        weights: Either a ``source, weight`` table, where missing sources get weight 0, or a
            sequence of weights assigned round-robin to sources in code point order, nulls last.
        total_share: The size of the mix, as a multiple of the corpus size.
        max_copies: The maximum number of passes over a source. Any shortfall is redistributed to
            the other sources.
        priority: A deterministic expression. Within a source, the probability of an extra copy is
            proportional to it. Values that are not finite and positive fall back to 1. By default
            it grows with the log of the document size, favoring full articles over fragments.
    """

    weights: DataFrame | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    priority: Column | None = None
    seed: int = 0


def _add_sampling_columns(
    documents: DataFrame, config: MixConfig, passthrough: Column | str
) -> DataFrame:
    """Select ``passthrough`` with each row's ``source``, ``size``, ``priority`` and uniform ``draw``."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), document_key()), 12)
    doc_stats = documents.select(
        passthrough,
        "source",
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.lit(config.priority).cast("double").alias("priority"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    )
    priority = (
        F.log(F.col("size") + 2) if config.priority is None else F.col("priority")
    )
    valid_priority = F.when(
        (priority > 0) & (priority < float("inf")), priority
    ).otherwise(1.0)
    return doc_stats.withColumn("priority", valid_priority)


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float], scratch: ScratchSpace
) -> DataFrame:
    if isinstance(weights, DataFrame):
        totals = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(
            totals, sources.source.eqNullSafe(totals.source), "left"
        ).select(sources["*"], F.greatest("weight", F.lit(0.0)).alias("weight"))
    # Prefix the sort key so that the null source sorts last.
    keyed = sources.withColumn(
        "name", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    )
    numbered = with_row_number(
        slice_by_range(keyed, "name", scratch), ["name"], "place"
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered.select(
        *sources.columns, weight_array[F.col("place") % len(weights)].alias("weight")
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling allocation.

    ``level``, the words per unit of weight, increases until the shortfall from capped sources has
    been redistributed.
    """
    capacity = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * level)
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_share * corpus_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(capacity, weight * level))
        level = next_level


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _pareto_order(draw: Column, inclusion: Column, fraction: Column) -> Column:
    """Return the Pareto rank, mapped monotonically to an even distribution between 0 and 1.

    Documents with inclusion probability 1 sort first, with values between -1 and 0.
    """
    rank = _odds(draw) / _odds(inclusion) * _odds(fraction)
    return (
        F.when(inclusion >= 1, draw - 1)
        .when(inclusion > 0, rank / (1 + rank))
        .otherwise(draw)
    )


def _with_sampling_order(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source and add its ``inclusion`` probability and sampling ``order``."""
    fraction = F.col("fraction")
    inclusion = fraction * F.col("priority") / F.coalesce("mean_priority", F.lit(1.0))
    return (
        lookup_join(doc_stats, sources, "source", salt_by="draw", null_safe=True)
        .withColumn("inclusion", F.least(inclusion, F.lit(1.0)))
        .withColumn("order", _pareto_order(F.col("draw"), F.col("inclusion"), fraction))
    )


def _allocate_source_targets(
    doc_stats: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Compute each source's ``target``, split into ``certain`` full copies and a sampled ``fraction``."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("source_rows"),
        F.try_divide(F.sum(F.col("size") * F.col("priority")), F.sum("size"))
        .cast("float")
        .alias("mean_priority"),
    )
    sources = scratch.keep(_with_weights(scratch.keep(totals), config.weights, scratch))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return _with_targets(sources, config.total_share, config.max_copies).withColumns(
        {"certain": F.floor(rate).cast("int"), "fraction": rate - F.floor(rate)}
    )


def _sample(
    doc_stats: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each source's allocation and ``cut_off``, its highest sampled ``order`` (null if none)."""
    sources = _allocate_source_targets(doc_stats, config, scratch)
    max_slices = F.lit(4 * get_shuffle_partitions(doc_stats.sparkSession))
    n_slices = F.least(F.ceil(F.col("source_rows") / _MIN_ROWS_PER_SLICE), max_slices)
    rank_groups = _with_sampling_order(doc_stats, sources).groupBy(
        F.array("source").alias("stratum"),
        (F.col("fraction") * F.col("source_size")).alias("wanted"),
        F.floor(F.col("order") * n_slices).alias(SLICE),
        "order",
    )
    rank_sizes = rank_groups.agg(F.sum("size").alias("size"))
    cutoffs = (
        with_cumulative_counts(rank_sizes, ["order"], ["size"], group_by=["stratum"])
        .filter(F.col("size_so_far") - F.col("size") / 2 < F.col("wanted"))
        .groupBy("stratum")
        .agg(F.max("order").alias("cut_off"))
    )
    return sources.withColumn("stratum", F.array("source")).join(
        cutoffs, "stratum", "left"
    )


def _with_copies(doc_stats: DataFrame, allocations: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("order") <= F.col("cut_off"), 1).otherwise(0)
    return _with_sampling_order(doc_stats, allocations).withColumn(
        "copies", F.col("certain") + extra_copy
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, inclusion, copies, taken`` for every row.

    Sizes are word counts, with 0 for null or empty text. Null is treated as a separate source. Rows
    with a null ID are sampled by a hash of their text. Rows with tied ranks, such as duplicates,
    are sampled as one document. Empty input returns no rows. Neither the sources nor any one
    source's documents are collected on a single node.
    """
    with scratch_space(documents.sparkSession, "mix") as scratch:
        doc_stats = scratch.keep(_add_sampling_columns(documents, config, "doc_id"))
        plan = _with_copies(
            doc_stats, scratch.keep(_sample(doc_stats, config, scratch))
        ).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "inclusion",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
        return materialize(plan, "mix-plan")


def apply_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``copies`` count from :func:`plan_mix`, preserving all columns.

    The texts are shuffled only if there are too many sources to broadcast.
    """
    with scratch_space(documents.sparkSession, "mix") as scratch:
        doc_stats = scratch.keep(_add_sampling_columns(documents, config, "doc_id"))
        allocations = materialize(_sample(doc_stats, config, scratch), "mix-samples")
    planned = _with_copies(
        _add_sampling_columns(documents, config, F.struct("*").alias("row")),
        allocations,
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
