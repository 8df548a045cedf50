"""Curriculum sampling: mix data sources using weights that vary over the course of training.

Training time is normalized to [0, 1]. Each source has a piecewise-linear schedule, defined by its
weights at evenly spaced times. The integral of the schedule is the source's cumulative demand: the
number of its words that should have been consumed by a given time. A source's documents are
shuffled once and repeated in that order each epoch. A document is scheduled at the time when the
demand reaches its word offset, and the total demand of all sources at that time is its position
in the training order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sqrt,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from seqframe.cluster import temporary_checkpoints
from seqframe.llm.frames import (
    SaveFn,
    join_documents,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    save_result,
    scratch_tables,
    unpack_rows,
)
from seqframe.llm.texts import WORD_PATTERN
from seqframe.operators.ordering import with_prefix_sum


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize `doc_id`, `source` and `size`, the word count of the full text.

    Null and empty texts have size 0. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored.
    """
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    return save_result(
        deduplicate_by_id(docs).select("doc_id", "source", size), "sizes", heavy=True
    )


def plan_curriculum(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times each document is sampled and where it appears in the training order.

    Returns `sizes` with the source's total and target word counts (`source_size`, `target`), the
    number of words sampled from the document (`taken`) and the document's `positions`.

    `schedules` has one row per `source`. Its `weights` arrays must have the same length, with at
    least two values and none negative. `budget` times the total word count is allocated to sources
    in proportion to the integrals of their schedules. Each target is capped at `max_epochs` times
    the source size, and the excess is redistributed to the other sources. Documents are never
    split, so a source deviates from its target by at most half a document.

    Null is treated as a regular source. Documents of size 0 and sources without a schedule are not
    sampled. The same `seed` gives the same plan on any cluster. Empty input gives empty output.
    """
    source_key = to_json(array("source")).alias("key")
    sort_key = xxhash64("doc_id", lit(seed)).alias("lot")
    keyed_docs = sizes.select("doc_id", "source", "size", source_key, sort_key)
    with scratch_tables(
        sizes.sparkSession, "curriculum"
    ) as save, temporary_checkpoints():
        source_stats = keyed_docs.groupBy("key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
        integrals = save(
            _integrate_schedules(
                schedules.select(source_key, col("weights").cast("array<double>"))
            )
        )
        _validate_schedules(integrals)
        sources = _allocate_budget(
            save(source_stats.join(integrals, "key", "left")), budget, max_epochs, save
        )
        compute_position = _build_cumulative_demand(sources)

        keyed_docs = with_prefix_sum(
            keyed_docs, "size", "ahead", ["lot", "doc_id"], ["key"], save
        )
        midpoint = col("ahead") + col("size") / 2
        sampled_offsets = F.filter(
            array(
                *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
            ),
            lambda offset: (offset < col("target")) & (col("size") > 0),
        )
        times = transform(
            sampled_offsets,
            lambda offset: _invert_schedule_integral(
                offset / col("target") * col("weight")
            ),
        )
        plan = salted_join(keyed_docs, sources, ["key"], ["doc_id"]).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (col("size") * F.size(sampled_offsets)).alias("taken"),
            transform(times, compute_position).alias("positions"),
        )
        return save_result(plan, "curriculum")


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return `docs` in training order, with one row for each `position` in the plan.

    Rows are range-partitioned and sorted by position, then id, so output files are globally
    ordered by file name. Other columns pass through; an existing `position` column is replaced.
    """
    scheduled = join_documents(
        pack_rows(deduplicate_by_id(docs)), plan.select("doc_id", "positions")
    )
    scheduled = scheduled.withColumn("position", explode("positions"))
    return unpack_rows(scheduled, docs.columns, position=col("position")).sort(
        "position", "doc_id"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `areas`, the cumulative integral at each schedule point, and `weight`, the total."""
    weights = col("weights")

    def accumulate_area(acc: Column, weight: Column) -> Column:
        trapezoid_area = (weights[F.size(acc) - 1] + weight) / 2 / (F.size(weights) - 1)
        return array_append(acc, element_at(acc, -1) + trapezoid_area)

    areas = aggregate(
        F.slice(weights, 2, F.size(weights)), array(lit(0.0)), accumulate_area
    )
    return schedules.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1)
    )


def _validate_schedules(schedules: DataFrame) -> None:
    is_valid = (
        "size(weights) > 1 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    invalid_flag_df = schedules.selectExpr(
        f"bool_or(({is_valid}) IS NOT TRUE) OR min(size(weights)) < max(size(weights)) "
        "OR count(DISTINCT key) < count(*)"
    )
    if invalid_flag_df.first()[0]:
        raise ValueError(
            "each source needs one schedule of equally many finite weights from 0 up"
        )


def _allocate_budget(
    sources: DataFrame, budget: float, max_epochs: int, save: SaveFn
) -> DataFrame:
    """Add each source's `target` by water-filling, so the capped targets sum to the budget.

    Sources reach their caps in order of cap / weight. Capping either too few or too many of them
    underestimates the words per unit weight, so take the maximum over all prefixes of that order.
    """
    cap = col("source_size") * max_epochs
    n_words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    weighted = sources.filter("weight > 0").select("key", "weight", cap.alias("cap"))
    order_by = [col("cap") / col("weight"), "key"]
    prefix_sums = with_prefix_sum(
        with_prefix_sum(weighted, "cap", "capped", order_by),
        "weight",
        "spent",
        order_by,
    )
    remaining_weight = greatest(lit(total_weight) - col("spent"), "weight")
    words_per_weight = prefix_sums.agg(
        F.max((budget * (n_words or 0) - col("capped")) / remaining_weight)
    ).first()[0]
    uncapped_target = zeroifnull(col("weight") * (words_per_weight or 0.0))
    return save(sources.withColumn("target", least(cap, uncapped_target)))


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time at which the row's schedule integral reaches `area` by solving a quadratic."""
    weights, areas = col("weights"), col("areas")
    n_segments = F.size(weights) - 1
    segment = (
        F.size(
            F.filter(
                F.slice(areas, 1, n_segments), lambda start_area: start_area < area
            )
        )
        - 1
    )
    start_weight = weights[segment]
    residual = (area - areas[segment]) * n_segments
    sqrt_discriminant = sqrt(
        greatest(
            start_weight**2 + 2 * (weights[segment + 1] - start_weight) * residual,
            lit(0.0),
        )
    )
    return (segment + 2 * residual / (start_weight + sqrt_discriminant)) / n_segments


def _build_cumulative_demand(sources: DataFrame) -> Callable[[Column], Column]:
    """Return a function mapping a training time to the cumulative word count of all sources."""
    # Decimal sums do not depend on summation order, which keeps positions reproducible.
    rate = (col("col") * col("target") / col("weight")).cast("decimal(38, 6)")
    exploded = sources.filter("weight > 0").select(
        "target", "weight", posexplode("weights")
    )
    rates = [
        float(r) for _, r in sorted(exploded.groupBy("pos").agg(F.sum(rate)).collect())
    ]
    rates = rates or [0.0, 0.0]
    n_segments = len(rates) - 1
    areas = [
        sum(rates[:k] + rates[1 : k + 1]) / 2 / n_segments for k in range(n_segments)
    ]

    def compute_position(time: Column) -> Column:
        segment = least(floor(time * n_segments), lit(n_segments - 1)).cast("int")
        fraction = time * n_segments - segment
        start_rate = lit(rates)[segment]
        end_rate = lit(rates)[segment + 1]
        return floor(
            lit(areas)[segment]
            + fraction
            * (start_rate + fraction * (end_rate - start_rate) / 2)
            / n_segments
        )

    return compute_position
