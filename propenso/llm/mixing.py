"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are ordered by a seeded hash and split into equal-sized blocks. With share
w, block i is released at slot floor(i / w) and due before slot ceil((i + 1) / w). Earliest deadline
first scheduling meets every deadline, so after any t slots a source's block count differs from
w * t by less than one. The schedule is periodic, so only one period needs to be computed.

Sources with equal shares can be scheduled round-robin as one group (the `line` column): block i of
member m of n is the group's block i * n + m, whose window lies within the member's own. The period
therefore does not grow with the number of sources, and each source still meets all its deadlines.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    shiftright,
    struct,
    when,
    xxhash64,
)

from propenso.llm.frames import staged
from propenso.runtime import create_local_dataframe

# Upper bound on the sum of the GCD-reduced weights, because one full period is broadcast.
MAX_PERIOD = 1_000_000
_WEIGHT_RESOLUTION = 10_000
# Floating-point weights are quantized in relative steps of 0.1%.
_WEIGHT_STEP = 0.001
# Minimum slots per period for the lowest-weight group, as far as MAX_PERIOD allows.
_MIN_QUOTA = 100
# Approximate number of a source's documents in each window partition.
_DOCS_PER_BUCKET = 256
# Bits resolved in each pass of the radix search for the cutoff slot.
_CUTOFF_RADIX_BITS = 16
# Columns that identify a source in the schedule. Group -1 holds the sources without a weight.
_GROUP_MEMBER_KEYS = ("line", "member")


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, size_col: str = "n_chars"
) -> DataFrame:
    """Return each `source` with a `weight` equal to its total size raised to 1 / `temperature`.

    A temperature of 1 keeps the natural distribution, and higher values flatten it. Null sources
    count as one source.
    """
    total_size = F.sum(greatest(col(size_col).cast("long"), lit(1)))
    return docs.groupBy("source").agg(
        F.pow(total_size, 1 / temperature).alias("weight")
    )


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | DataFrame,
    size_col: str = "n_chars",
    block_size: int = 8_192,
    max_exhausted_share: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream that interleaves sources by weight.

    `weights` is either a mapping from source to integer weight, which is applied exactly, or a
    DataFrame of any number of distinct `source`s with a floating-point `weight`. Floating-point
    shares are rounded by about 0.1%, plus at most one slot per period across all sources with the
    same weight.

    Returns each input row as the struct `document`, with its source's target `share`, its `start`
    offset within the source in units of `size_col`, the `block` in which it starts, and that
    block's `release`, `deadline` and `slot`. The stream is ordered by `slot` and `start`. An
    exhausted source leaves its slots idle, while the others keep their ratios. `in_mix` is true
    until exhausted sources account for more than `max_exhausted_share` of the total weight.

    Null and unlisted sources share the weight of the null source. Sources without a positive weight
    get no slot and are excluded from the mix. A size that is null or below 1 counts as 1, and a
    long document spans several blocks. Deadline ties go to the group whose first source sorts
    first. Duplicate rows and null ids are scheduled normally, and empty input returns no rows.
    """
    spark = docs.sparkSession
    if isinstance(weights, DataFrame):
        assignments, quotas, member_counts = _group_by_weight(weights)
    else:
        assignments, quotas, member_counts = _group_by_source(docs, weights)
    period = sum(quotas)
    group_slots = build_pfair_schedule(quotas)
    groups = [(group, *sizes) for group, sizes in enumerate(zip(quotas, member_counts))]
    groups = broadcast(
        create_local_dataframe(spark, groups, "line int, quota long, members long")
    )
    schedule = [
        (group, *entry)
        for group, slots in enumerate(group_slots)
        for entry in enumerate(slots)
    ]
    schedule = broadcast(
        create_local_dataframe(spark, schedule, "line int, turn long, within long")
    )

    def add_schedule_columns(blocks: DataFrame) -> DataFrame:
        position_expr = "(block * members + member)"
        joined = blocks.join(groups, "line", "left").withColumn(
            "turn", expr(f"{position_expr} % quota")
        )
        return joined.join(schedule, ["line", "turn"], "left").selectExpr(
            "*",
            f"try_divide(quota, members * {period}) AS share",
            f"block * members * {period} div quota AS release",
            f"((block + 1) * members * {period} + quota - 1) div quota AS deadline",
            f"{position_expr} div quota * {period} + within AS slot",
        )

    rows = docs.select(
        struct("*").alias("document"),
        "source",
        greatest(col(size_col).cast("long"), lit(1)).alias("amount"),
        xxhash64("doc_id", size_col, lit(seed)).alias("draw"),
    )
    default_assignment = assignments.filter("source IS NULL").select(
        *_GROUP_MEMBER_KEYS
    ).first() or (-1, 0)
    rows = rows.join(assignments, "source", "left").fillna(
        dict(zip(_GROUP_MEMBER_KEYS, default_assignment))
    )
    totals = rows.groupBy(*_GROUP_MEMBER_KEYS).agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    end_slots = staged(
        add_schedule_columns(
            totals.withColumn("block", expr(f"(amount - 1) div {block_size} + 1"))
        )
    )
    max_source_rows = end_slots.agg(F.max("rows")).first()[0] or 0
    empty_sources = assignments.filter("line >= 0").join(
        end_slots, list(_GROUP_MEMBER_KEYS), "anti"
    )
    empty_sources = add_schedule_columns(empty_sources.withColumn("block", lit(0)))
    cutoff = _find_cutoff_slot(
        end_slots.unionByName(empty_sources, allowMissingColumns=True),
        max_exhausted_share,
    )

    with_offsets = _add_cumulative_offsets(rows, max_source_rows, *_GROUP_MEMBER_KEYS)
    return add_schedule_columns(
        with_offsets.withColumn("block", expr(f"start div {block_size}"))
    ).selectExpr(
        "document",
        "share",
        "start",
        "block",
        "release",
        "deadline",
        "slot",
        f"coalesce(slot < {cutoff}, false) AS in_mix",
    )


def build_pfair_schedule(quotas: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each quota in one period of `sum(quotas)` slots."""
    period = sum(quotas)
    group_slots: list[list[int]] = [[] for _ in quotas]
    waiting = [(0, group) for group in range(len(quotas))]
    ready = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, group = heapq.heappop(waiting)
            deadline = -(-(len(group_slots[group]) + 1) * period // quotas[group])
            heapq.heappush(ready, (deadline, group))
        _, group = heapq.heappop(ready)
        group_slots[group].append(slot)
        heapq.heappush(
            waiting, (len(group_slots[group]) * period // quotas[group], group)
        )
    return group_slots


def _group_by_source(
    docs: DataFrame, weights: Mapping[str | None, int]
) -> tuple[DataFrame, list[int], list[int]]:
    """Return source assignments, group quotas and member counts, with one group per source."""
    sources = sorted(
        (s for s in weights if weights[s] > 0), key=lambda s: (s is None, s)
    )
    divisor = math.gcd(*(weights[source] for source in sources))
    quotas = [weights[source] // divisor for source in sources]
    if sum(quotas) > MAX_PERIOD:
        raise ValueError(
            f"in their lowest terms the weights must add up to at most {MAX_PERIOD}"
        )
    groups = dict.fromkeys(weights, -1) | {
        source: group for group, source in enumerate(sources)
    }
    assignments = [(source, group, 0) for source, group in groups.items()]
    assignments = create_local_dataframe(
        docs.sparkSession, assignments, "source string, line int, member long"
    )
    return broadcast(assignments), quotas, [1] * len(quotas)


def _group_by_weight(weights: DataFrame) -> tuple[DataFrame, list[int], list[int]]:
    """Like `_group_by_source`, but with one group per quantized weight.

    A group's weight is the sum of its members' weights. Only the groups are collected to the
    driver, and their number is bounded by the range of the weights.
    """
    weight_bin = when(
        col("weight") > 0, F.round(log("weight") / _WEIGHT_STEP).cast("long")
    )
    binned = staged(
        weights.select(
            "source", col("weight").cast("double"), weight_bin.alias("grade")
        )
    )
    bins = binned.filter("weight > 0").groupBy("grade")
    bins = bins.agg(
        count("*").alias("members"),
        F.sum("weight").alias("total"),
        F.min("source").alias("head"),
    )
    bins = sorted(bins.collect(), key=lambda row: (row.head is None, row.head))
    member_counts = [row.members for row in bins]
    group_weights = [row.total for row in bins]

    total_weight = math.fsum(group_weights)
    num_slots = min(
        _MIN_QUOTA * total_weight / min(group_weights, default=1),
        MAX_PERIOD - len(group_weights),
    )
    weight_per_slot = total_weight / max(num_slots, _WEIGHT_RESOLUTION)
    quotas = [max(round(weight / weight_per_slot), 1) for weight in group_weights]
    divisor = math.gcd(*quotas)

    groups = [(row.grade, group) for group, row in enumerate(bins)]
    groups = broadcast(
        create_local_dataframe(weights.sparkSession, groups, "grade long, line int")
    )
    sources = binned.join(groups, "grade", "left").selectExpr(
        "source",
        "coalesce(line, -1) AS line",
        "1L AS amount",
        "xxhash64(source) AS draw",
    )
    assignments = _add_cumulative_offsets(
        sources, max(member_counts, default=0), "line"
    )
    assignments = staged(assignments.selectExpr("source", "line", "start AS member"))
    return assignments, [quota // divisor for quota in quotas], member_counts


def _find_cutoff_slot(end_slots: DataFrame, max_exhausted_share: float) -> int:
    """Return the first slot where the share of exhausted sources exceeds `max_exhausted_share`.

    `end_slots` holds each source's `share` and first idle `slot`. A radix search sums shares over
    progressively narrower slot ranges, which avoids collecting or sorting the sources.
    """
    max_slot = end_slots.agg(F.max("slot")).first()[0] or 0
    cutoff, exhausted_share = 0, 0.0
    for shift in reversed(range(0, max_slot.bit_length(), _CUTOFF_RADIX_BITS)):
        prefixes = end_slots.select(shiftright("slot", shift).alias("cell"), "share")
        prefixes = prefixes.filter(shiftright("cell", _CUTOFF_RADIX_BITS) == cutoff)
        *preceding, (cutoff, _) = sorted(
            prefixes.groupBy("cell").agg(F.sum("share")).collect()
        )
        for prefix, share in preceding:
            if round(exhausted_share + share, 12) > max_exhausted_share:
                cutoff = prefix
                break
            exhausted_share += share
    return cutoff


def _add_cumulative_offsets(
    df: DataFrame, max_group_rows: int, *keys: str
) -> DataFrame:
    """Add `start`, the exclusive cumulative sum of `amount` per `keys`, ordered by `draw`.

    Each group is bucketed by the leading bits of `draw`. Buckets are summed independently and then
    offset, so no single task has to process an entire group.
    """
    bucket_bits = min(max((max_group_rows // _DOCS_PER_BUCKET).bit_length(), 1), 20)
    bucketed = df.withColumn("lane", shiftright("draw", 64 - bucket_bits))
    bucket_totals = bucketed.groupBy(*keys, "lane").agg(F.sum("amount").alias("amount"))
    bucket_offset = F.sum("amount").over(
        Window.partitionBy(*keys).orderBy("lane")
    ) - col("amount")
    joined = bucketed.join(
        bucket_totals.select(*keys, "lane", bucket_offset.alias("shift")),
        [*keys, "lane"],
    )
    window = Window.partitionBy(*keys, "lane").orderBy("draw")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(
        "start", F.sum("amount").over(window) + expr("shift - amount")
    )
