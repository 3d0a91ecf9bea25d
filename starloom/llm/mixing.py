"""Interleave sources into one training stream at target weights using Pfair scheduling (Baruah et al., 1996).

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest deadline meets all
deadlines, so each source is always less than one block away from its target.

With integer weights the schedule is periodic. The period length is independent of the data size, and
a single period is enough for any task to look up the block for any slot.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import select_unique_records
from starloom.llm.expressions import deterministic_rand, deterministic_randint
from starloom.operators.frames import create_literal_df

# Weights are rounded to multiples of 1 / WEIGHT_PARTS. Percentages, thirds, sevenths, eighths and ninths stay exact.
WEIGHT_PARTS = 25_200
MAX_SOURCES = 10_000
DOCUMENTS_PER_SHARD = 500_000


class ScheduleSlot(NamedTuple):
    """The source block assigned to one slot of the schedule period."""

    source_number: int
    block: int
    release: int
    deadline: int


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = 0.7,
    block_size: int = 8,
    n_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a training order that keeps each source at its target weight throughout the stream.

    ``weights`` are relative document proportions; sources with a missing or zero weight are excluded.
    By default, a source's weight is its document count raised to ``size_exponent``, which upsamples
    small sources. Each source is shuffled once and read in blocks of ``block_size`` documents,
    wrapping around when exhausted. The stream has ``n_slots`` blocks, defaulting to the minimum
    needed to cover every document in the included sources.

    Returns one row per zero-based ``position``, with ``doc_id``, ``source``, ``epoch`` (0 on first
    use), the source's rounded ``weight``, and the source's ``block`` with its ``release``,
    ``deadline`` and ``slot``. Deadline ties are broken by source name.

    Null is treated as a separate source, keyed by ``None`` in ``weights``. Text is ignored. Rows with
    a null ID are dropped, and the rest are deduplicated by ID, keeping the maximum source value.
    """
    if block_size < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "Blocks need at least one document, and weights must be finite and not negative"
        )
    spark = documents.sparkSession
    doc_sources = select_unique_records(documents, "source")
    sizes = _count_documents_by_source(doc_sources)
    target_weights = {
        name: size ** size_exponent if weights is None else weights.get(name, 0)
        for name, size in sizes.items()
    }
    names = [name for name in sizes if target_weights[name] > 0]
    shares = to_integer_shares([target_weights[name] for name in names])
    period = build_pfair_period(shares)
    if n_slots is None:
        n_slots = _min_slots_required(
            period, shares, [math.ceil(sizes[name] / block_size) for name in names]
        )

    # Both tables are safe to broadcast: their sizes are bounded by MAX_SOURCES and WEIGHT_PARTS.
    sources = create_literal_df(
        spark,
        (
            (source_number, name, sizes[name], shares[source_number])
            for source_number, name in enumerate(names)
        ),
        "source_number long, source string, n_documents long, share long",
    )
    schedule = create_literal_df(
        spark,
        ((phase, *entry) for phase, entry in enumerate(period)),
        "phase long, source_number long, block long, release long, deadline long",
    )
    period_length = max(len(period), 1)
    stream = (
        spark.range(n_slots * block_size)
        .selectExpr("id AS position", f"id DIV {block_size} AS slot")
        .selectExpr(
            "*",
            f"slot DIV {period_length} AS cycle",
            f"slot % {period_length} AS phase",
        )
        .join(F.broadcast(schedule), "phase")
        .join(F.broadcast(sources), "source_number")
        .withColumns(
            {
                column: F.col(column) + F.col("cycle") * period_length
                for column in ("release", "deadline")
            }
        )
        .withColumns(
            {
                "block": F.expr("cycle * share + block"),
                "weight": F.col("share") / period_length,
            }
        )
        .withColumn("n_read", F.expr(f"block * {block_size} + position % {block_size}"))
        .selectExpr(
            "*", "n_read DIV n_documents AS epoch", "n_read % n_documents AS place"
        )
    )
    included_docs = doc_sources.join(
        F.broadcast(sources), doc_sources["source"].eqNullSafe(sources["source"])
    )
    shuffled = _shuffle_sources(
        included_docs.select("doc_id", "source_number"), sum(sizes.values()), seed
    )
    return stream.join(shuffled, ["source_number", "place"]).select(
        "position",
        "doc_id",
        "source",
        "epoch",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with approximately the same proportions."""
    total = sum(weights)
    parts = [max(1, round(weight / total * WEIGHT_PARTS)) for weight in weights]
    divisor = math.gcd(*parts)
    return [part // divisor for part in parts]


def build_pfair_period(shares: Sequence[int]) -> list[ScheduleSlot]:
    """Build one period of the earliest-deadline-first schedule, giving each source one slot per share."""
    period_length = sum(shares)
    released_at: list[list[ScheduleSlot]] = [[] for _ in range(period_length)]
    for source_number, share in enumerate(shares):
        for block in range(share):
            entry = ScheduleSlot(
                source_number,
                block,
                block * period_length // share,
                -(-(block + 1) * period_length // share),
            )
            released_at[entry.release].append(entry)
    ready_queue: list[tuple[int, ScheduleSlot]] = []
    period = []
    for released in released_at:
        for entry in released:
            heapq.heappush(ready_queue, (entry.deadline, entry))
        period.append(heapq.heappop(ready_queue)[1])
    return period


def _count_documents_by_source(doc_sources: DataFrame) -> dict[str | None, int]:
    sizes = (
        doc_sources.groupBy("source")
        .count()
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mixture has at most {MAX_SOURCES} sources; combine the small ones first"
        )
    return dict(sizes)


def _min_slots_required(
    period: Sequence[ScheduleSlot], shares: Sequence[int], n_blocks: Sequence[int]
) -> int:
    """Return the minimum number of slots needed to schedule each source's ``n_blocks`` blocks."""
    phases = {
        (entry.source_number, entry.block): phase for phase, entry in enumerate(period)
    }
    last_blocks = (
        divmod(count - 1, share) for count, share in zip(n_blocks, shares, strict=True)
    )
    last_slots = (
        cycle * len(period) + phases[source_number, block]
        for source_number, (cycle, block) in enumerate(last_blocks)
    )
    return max(last_slots, default=-1) + 1


def _shuffle_sources(doc_sources: DataFrame, n_documents: int, seed: int) -> DataFrame:
    """Index each source's documents from 0 in random order, sharding so that no task sorts an entire source."""
    n_partitions = int(
        doc_sources.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(n_partitions, math.ceil(n_documents / DOCUMENTS_PER_SHARD))
    hash_keys = ("doc_id", F.lit(seed))
    sharded = doc_sources.withColumn(
        "shard", deterministic_randint(n_shards, *hash_keys)
    )
    offset_window = (
        Window.partitionBy("source_number")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shards = sharded.groupBy("source_number", "shard").count()
    shards = shards.withColumn(
        "n_before", F.zeroifnull(F.sum("count").over(offset_window))
    )
    shard_window = Window.partitionBy("source_number", "shard").orderBy(
        deterministic_rand(*hash_keys), "doc_id"
    )
    return (
        sharded.withColumn("number", F.row_number().over(shard_window))
        .join(shards, ["source_number", "shard"])
        .selectExpr("doc_id", "source_number", "n_before + number - 1 AS place")
    )
