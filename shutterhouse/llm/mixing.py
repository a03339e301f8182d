"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, randomly reordered on every pass. A document's virtual finish
time is its source's inclusive running word count divided by the source's target. Sorting by finish
time interleaves the queues proportionally (Demers, Keshav and Shenker, SIGCOMM 1989), so every
prefix of the mix follows the same weights and the budget is applied by truncation.

Only ids and sizes are sorted, and range partitioning spreads a source of any size over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from shutterhouse.llm.corpus import deduplicate_by_key, null_to_empty, stored_result
from shutterhouse.llm.words import WORD_PATTERN
from shutterhouse.operators.keys import assign_sequential_keys
from shutterhouse.workspace import materialize


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    ranked = assign_sequential_keys(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    weight_index = ((F.col("id") - 1) % len(weight_cycle)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


@stored_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each row of `docs` (`doc_id`, `text`, `source`) appears in a mix.

    The budget is `budget_share` times the total word count, split by `weights` (`source`,
    `weight`). Targets are capped at `max_passes` times the source size, with the excess
    redistributed by weight. Documents are not split, so a target can be off by about one document.

    Returns one row per document: `doc_id`, `source`, `size`, `source_size`, the source's `target`,
    `taken` (words used, including repeats) and `offsets` (each occurrence's word offset in the mix).

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and multiple weights for a source are summed. Null or blank texts have size 0 and no
    offsets. Ties in finish time go to the smaller id, so the result is deterministic. Other columns
    are ignored. Null and duplicate ids are handled as in `deduplicate_by_key`.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError("The budget must not be negative, and there must be a pass.")
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    # Encode the source as JSON to get a null-safe join key.
    queue = F.to_json(F.array("source")).alias("queue")
    doc_sizes = deduplicate_by_key(docs).select(
        "doc_id", "source", queue, word_count.alias("size")
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    queue_weights = (
        weights.filter("weight > 0").groupBy(queue).agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(queue_weights, "queue", "left").fillna(0, "weight"), "sources"
    )

    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    queued = materialize(
        doc_sizes.join(_allocate_word_budget(sources, budget, max_passes), "queue"),
        "queued",
    )
    scheduled = _with_finish_times(
        queued.filter("size > 0 AND target > 0"), max_passes, seed
    )
    selected = _with_running_total(scheduled, ["finish", "doc_id", "pass"]).filter(
        F.col("total") <= budget
    )
    doc_offsets = selected.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.expr("sort_array(collect_list(total - size)) AS offsets"),
    )
    return queued.join(doc_offsets, "doc_id", "left").selectExpr(
        *("doc_id", "source", "size", "source_size", "target"),
        "coalesce(taken, 0) AS taken",
        "coalesce(offsets, array()) AS offsets",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents in plan order, one row per occurrence, with its `mix_offset`."""
    selected = plan.filter(F.size("offsets") > 0).select(
        "doc_id", F.col("offsets").alias("mix_offset")
    )
    joined = deduplicate_by_key(docs).drop("mix_offset").join(selected, "doc_id")
    return joined.withColumn("mix_offset", F.explode("mix_offset")).orderBy(
        "mix_offset"
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute per-source targets by water-filling until the budget or every source is exhausted."""
    capacity = F.col("source_size") * float(max_passes)
    weight = F.col("weight").cast("double")
    level = 0.0
    while True:
        is_exhausted = capacity <= weight * level
        allocated, remaining_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0)) / remaining_weight
            if remaining_weight
            else level
        )
        if next_level <= level:
            target = F.least(capacity, weight * level).alias("target")
            return sources.select("queue", "source_size", target)
        level = next_level


def _with_finish_times(queued: DataFrame, max_passes: int, seed: int) -> DataFrame:
    """Compute the virtual `finish` time per document and pass, and merge all queues into one."""
    passes = F.explode(F.sequence(F.lit(1), F.lit(max_passes))).alias("pass")
    doc_passes = queued.select("doc_id", "queue", "size", "target", passes).withColumn(
        "draw", F.xxhash64(F.lit(seed), "pass", "doc_id")
    )
    totals = _with_running_total(doc_passes, ["pass", "draw", "doc_id"])
    return totals.selectExpr(
        "doc_id", "pass", "size", "total / target AS finish", "'' AS queue"
    )


def _with_running_total(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add `total`, the running sum of `size` per `queue`. `order_cols` must order rows uniquely.

    Each range partition is summed independently. Only a partition's last queue can continue into
    the next, so one row per partition is collected and broadcast to carry the totals over.
    """
    partitioned = df.repartitionByRange("queue", *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    subtotals = partitioned.groupBy("range", "queue").agg(F.sum("size").alias("size"))
    last_queue_totals = (
        subtotals.groupBy("range").agg(F.max(F.struct("queue", "size"))).collect()
    )
    carry_rows, prev_queue, carry = [], "", 0
    for partition_id, (queue, size) in sorted(last_queue_totals):
        carry_rows.append((partition_id, prev_queue, carry))
        prev_queue, carry = queue, size + (carry if queue == prev_queue else 0)
    carry_df = create_local_df(
        df.sparkSession, carry_rows, "range int, queue string, carry bigint"
    )
    window_spec = Window.partitionBy("range", "queue").orderBy(*order_cols)
    total = F.sum("size").over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
    return partitioned.join(F.broadcast(carry_df), ["range", "queue"], "left").select(
        *df.columns, (total + F.coalesce("carry", F.lit(0))).alias("total")
    )
