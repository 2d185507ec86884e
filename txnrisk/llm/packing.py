"""Pack token chunks into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so planning only needs a length histogram: at most ``capacity`` counts,
regardless of corpus size. One global plan covers all chunks, and Spark assigns them to its slots by ranking the
chunks within each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from txnrisk.llm.corpus import materialize
from txnrisk.session import create_local_df, get_min_parallelism

SEQUENCE_TOKENS = 2048

_SLOT_SCHEMA = "length long, first_rank long, ranks long, per_sequence long, first_sequence long, first_offset long"


def find_min_slack_combination(
    available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the chunk counts by length that best fill ``capacity``, preferring lengths earlier in ``available``.

    Solves subset sum with a bitset: bit s of ``reachable_sums`` is set if a subset of the chunks so far sums to s.
    Chunks of one length are added in batches of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((reachable_sums, length, batch_size))
            reachable_sums |= reachable_sums << length * batch_size & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable_sums >> capacity:
            break
    combination = Counter()
    total = reachable_sums.bit_length() - 1
    for previous_sums, length, batch_size in reversed(steps):
        if not previous_sums >> total & 1:
            combination[length] += batch_size
            total -= length * batch_size
    return combination


def minimum_slack_plan(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Greedily fill each sequence with minimum slack, yielding each length combination and its sequence count.

    Every sequence starts with the longest remaining chunk, so that short chunks stay available to fill the gaps left
    by long ones. A combination remains optimal as long as enough of its chunks remain.
    """
    available = dict(
        sorted(
            ((length, count) for length, count in length_counts.items() if count),
            reverse=True,
        )
    )
    while available:
        max_length = next(iter(available))
        remaining = available | {max_length: available[max_length] - 1}
        combination = Counter([max_length]) + find_min_slack_combination(
            remaining, capacity - max_length
        )
        num_sequences = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= num_sequences * count
            if not available[length]:
                del available[length]
        yield combination, num_sequences


def pack(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences hold at most ``capacity`` tokens and have no gaps. Existing columns with those two names are replaced;
    all others are preserved. Duplicate rows are packed separately. Both columns are null if the length is null or
    outside 1 to ``capacity``.
    """
    spark = chunks_df.sparkSession
    chunks_df = chunks_df.drop("sequence_id", "offset")
    # Salt the rows to avoid skew on common lengths. Materialize the salts so that retried tasks see the same values.
    row_id = monotonically_increasing_id()
    rows_df = chunks_df.select(
        struct("*").alias("row"), col("length").cast("long"), row_id.alias("number")
    )
    rows_df = materialize(
        rows_df.withColumn(
            "salt", pmod(xxhash64("number"), lit(get_min_parallelism(spark)))
        )
    )
    length_counts = dict(
        rows_df.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    slots_df = create_local_df(
        spark, _assign_slots(length_counts, capacity), _SLOT_SCHEMA
    )

    base_rank = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - col(
        "count"
    )
    base_ranks_df = (
        rows_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", base_rank.alias("base"))
    )
    rank_in_salt = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("number")) - 1
    )
    ranked_df = rows_df.join(base_ranks_df, ["length", "salt"], "left").withColumn(
        "rank", col("base") + rank_in_salt
    )

    rank_in_slot = col("rank") - col("first_rank")
    join_condition = (ranked_df["length"] == slots_df["length"]) & rank_in_slot.between(
        0, col("ranks") - 1
    )
    # Safe to broadcast: each combination consumes at least half the remaining chunks of some length, so the number
    # of slots is bounded by the capacity alone.
    return ranked_df.join(broadcast(slots_df), join_condition, "left").select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", rank_in_slot, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset")
            + rank_in_slot % col("per_sequence") * slots_df["length"]
        ).alias("offset"),
    )


def _assign_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the plan as ``_SLOT_SCHEMA`` rows, each mapping a rank range of one length to a range of sequences."""
    assigned_counts, sequence_id = Counter(), 0
    for combination, num_sequences in minimum_slack_plan(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], num_sequences * count, count, sequence_id, offset
            assigned_counts[length] += num_sequences * count
            offset += length * count
        sequence_id += num_sequences
