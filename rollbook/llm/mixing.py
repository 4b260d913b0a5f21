"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling.

Each source is randomly ordered and split into blocks, and the mixture is a sequence of slots that
hold one block each. Block ``j`` (zero-based) of a source with share ``w`` is released at slot
``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released
block with the earliest deadline. This meets every deadline, so after any number of slots each
source deviates from its target share by less than one block (Baruah, Cohen, Plaxton and Varvel,
Algorithmica 1996).

The schedule can be as large as the corpus, so it is partitioned into spans that are computed in
parallel. A source with too few rows for its share is repeated over additional epochs. The
implementation uses only built-in SQL functions, and only the final step shuffles the text.
"""

from collections.abc import Mapping
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollbook.llm import documents
from rollbook.llm.groups import get_salt_bucket_count
from rollbook.session import materialize, create_small_df

# A mapping's sources are inlined in the query plan, so their number is capped. DataFrames are not.
MAX_NAMED_SOURCES = 10_000

# Fixed-point scale for rounding temperature weights: the base weight of a single-row source.
_WEIGHT_SCALE = 1_000_000

Weights = Mapping[str | None, int] | DataFrame


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, factors: Mapping[str, float] | None = None
) -> DataFrame:
    """Weight each source by its row count to the power of ``exponent``, to downweight large ones.

    Null is treated as a regular source. ``factors`` are multipliers for the weights of named
    sources. Empty input produces no weights.
    """
    counts_df = docs.groupBy(col("source").cast("string").alias("source")).count()
    multipliers = (
        when(col("source") == name, factor) for name, factor in (factors or {}).items()
    )
    weight = F.round(
        F.pow("count", exponent) * coalesce(*multipliers, lit(1)) * _WEIGHT_SCALE
    )
    return materialize(
        counts_df.select("source", weight.cast("long").alias("weight")), "weights"
    )


def build_schedule(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    seed: int = 0,
    slots: int | None = None,
) -> DataFrame:
    """Compute each row's positions in the mixture, given integer ``weights`` per ``source``.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where null is a regular source,
    or a mapping, where the key ``None`` covers all unlisted sources. If ``slots`` is set, the
    mixture has that many slots and sources are repeated as needed to meet their shares. Otherwise
    nothing is repeated, and the mixture ends at the first block that a source cannot fill. In both
    cases it ends on reaching a weighted source with no rows. Positions are contiguous from 0.

    Returns one row per occurrence of an input row, with ``doc_id``, ``source``, its
    ``target_share``, the zero-based ``epoch``, the source's ``block`` of ``block_rows`` rows, that
    block's ``release``, ``deadline`` and ``slot``, the ``position``, and ``in_mix``. Unused rows
    appear once, with null scheduling columns.

    Deadline ties are broken by source sort order. Rows with null ids, rows with null or long texts
    and duplicate rows each get their own positions. Extra columns are allowed, and empty input
    produces empty output.
    """
    return _assign_positions(docs, weights, block_rows, seed, slots).drop("identity")


def mix(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    seed: int = 0,
    slots: int | None = None,
) -> DataFrame:
    """Return the rows selected by :func:`build_schedule`, unchanged and in schedule order.

    Writing to Parquet preserves the order: see :func:`rollbook.llm.documents.with_storage_position`.
    """
    positions_df = _assign_positions(docs, weights, block_rows, seed, slots).filter(
        "in_mix"
    )
    positions_df = materialize(positions_df.select("identity", "position"), "positions")
    rows_df = docs.select(_row_identity(), struct("*").alias("row"))
    row_number = expr("row_number() OVER (PARTITION BY identity ORDER BY identity)")
    deduplicated_df = rows_df.withColumn("copy", row_number).filter("copy = 1")
    return (
        deduplicated_df.join(positions_df, "identity")
        .orderBy("position")
        .select("row.*")
    )


def _assign_positions(
    docs: DataFrame, weights: Weights, block_rows: int, seed: int, slots: int | None
) -> DataFrame:
    lanes_df, lane_key = _build_lanes(docs, weights)
    random_key = xxhash64(lit(seed), "identity")
    rows_df = docs.select("doc_id", "source", lane_key, _row_identity()).withColumn(
        "draw", random_key
    )
    # Rank each source within range buckets of the random key, offset by earlier buckets' counts.
    rows_df = rows_df.withColumn(
        "stretch", shiftright("draw", 64 - get_salt_bucket_count(docs).bit_length())
    )
    rows_df = materialize(rows_df, "draws")
    sizes_df = rows_df.groupBy("lane").agg(count("*").alias("size"))
    lanes_df = materialize(
        lanes_df.join(sizes_df, "lane", "left").fillna(0, "size"), "lanes"
    )
    period, n_lanes = lanes_df.agg(expr("nvl(sum(weight), 1)"), count("*")).first()
    offsets_df = (
        rows_df.groupBy("lane", "stretch")
        .count()
        .join(lanes_df, "lane", "left")
        .selectExpr(
            *("lane", "stretch", f"weight / {period} AS target_share"),
            "sum(count) OVER (PARTITION BY lane ORDER BY stretch) - count AS earlier",
        )
    )
    rank_sql = "earlier + row_number() OVER (PARTITION BY lane, stretch ORDER BY draw, identity) - 1"
    ranked_df = rows_df.join(offsets_df, ["lane", "stretch"]).withColumn(
        "rank", expr(rank_sql)
    )

    blocks_df = _select_filled_blocks(lanes_df, period, n_lanes, block_rows, slots)
    row_index_sql = f"(block * {block_rows} + nth)"
    positions_df = blocks_df.withColumn(
        "nth", expr(f"explode(sequence(0, {block_rows - 1}))")
    ).selectExpr(
        *(
            "lane",
            f"{row_index_sql} % size AS rank",
            f"{row_index_sql} div size AS epoch",
        ),
        *(
            "block",
            "release",
            "deadline",
            "slot",
            f"slot * {block_rows} + nth AS position",
        ),
    )
    return (
        ranked_df.join(positions_df, ["lane", "rank"], "left")
        .select(
            "doc_id", "source", "target_share", *positions_df.columns[2:], "identity"
        )
        .withColumn("in_mix", isnotnull("position"))
    )


def _row_identity() -> Column:
    """Build a key that distinguishes rows unless they are identical in every column."""
    metadata_json = to_json(struct("*").withField("text", isnull("text")))
    return struct(documents.row_key(), xxhash64(metadata_json).alias("rest")).alias(
        "identity"
    )


def _select_filled_blocks(
    lanes_df: DataFrame, period: int, n_lanes: int, block_rows: int, slots: int | None
) -> DataFrame:
    """Return the scheduled blocks and their slots, stopping at the first that cannot be filled."""
    available_blocks = expr(
        f"size div {block_rows}" if slots is None else "if(size = 0, 0, NULL)"
    )
    if slots is None:
        slots = (
            lanes_df.agg(
                F.min(_deadline_slot(available_blocks, col("weight"), period))
            ).first()[0]
            or 0
        )
    schedule_df = materialize(
        _schedule_blocks(lanes_df, period, n_lanes, slots), "timetable"
    )
    end_slot = (
        schedule_df.filter(col("block") >= available_blocks)
        .agg(F.min("slot"))
        .first()[0]
    )
    return schedule_df.filter(col("slot") < (slots if end_slot is None else end_slot))


def _build_lanes(docs: DataFrame, weights: Weights) -> tuple[DataFrame, Column]:
    """Return the lanes with a positive ``weight`` and an expression for each row's ``lane``.

    A lane is a non-null join key derived from the source, with the same sort order.
    """
    source = col("source").cast("string")
    if isinstance(weights, Mapping):
        if not all(
            isinstance(weight, int) and weight >= 0 for weight in weights.values()
        ):
            raise ValueError("weights must be whole numbers, 0 or more")
        divisor = gcd(*weights.values()) or 1
        if len(weights) > MAX_NAMED_SOURCES:
            raise ValueError(
                f"weights for over {MAX_NAMED_SOURCES} sources must be a table"
            )
        source = when(
            source.isin([name for name in weights if name is not None]), source
        )
        weight_rows = (
            {"source": name, "weight": weight // divisor}
            for name, weight in weights.items()
        )
        weights = create_small_df(
            docs.sparkSession, weight_rows, "source string, weight long"
        )
    elif not weights.filter("(weight >= 0 AND weight % 1 = 0) IS NOT TRUE").isEmpty():
        raise ValueError("weights must be whole numbers, 0 or more")
    lane_key = coalesce(concat(lit("="), source), lit("")).alias("lane")
    lanes_df = (
        weights.filter("weight > 0")
        .groupBy(lane_key)
        .agg(expr("bigint(sum(weight)) weight"))
    )
    return lanes_df, lane_key


def _schedule_blocks(
    lanes_df: DataFrame, period: int, n_lanes: int, horizon: int
) -> DataFrame:
    """Assign a ``lane`` and ``block`` to each ``slot`` before the horizon, earliest deadline first.

    This is equivalent to processing blocks in deadline order and giving each the first free slot at
    or after its release. The set of slots occupied this way is independent of the block order, so
    the slots available to the blocks due in one span can be computed without scheduling the others.
    """
    # At most one block per lane crosses a span boundary, so about one row per slot is carried over.
    span_length = isqrt(horizon * max(n_lanes, 1)) + 1
    last_span = max(horizon - 1, 0) // span_length
    n_released = _scale_to_slots(
        col("weight"), lit(period), max(horizon, 1), lit(period - 1)
    )
    starts_df = lanes_df.withColumn("released", n_released).withColumn(
        "start", expr(f"explode(sequence(0L, released - 1, {span_length}L))")
    )
    n_partitions = int(lanes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lane_blocks_df = starts_df.repartition(min(n_partitions, last_span + 1)).withColumn(
        "block",
        expr(f"explode(sequence(start, least(start + {span_length}, released) - 1))"),
    )
    slot_args = col("block"), col("weight"), period
    slot_bounds = _release_slot(*slot_args).alias("release"), _deadline_slot(
        *slot_args
    ).alias("deadline")
    blocks_df = lane_blocks_df.select("lane", "size", "block", *slot_bounds)
    slots = lanes_df.sparkSession.range(horizon).selectExpr(
        "id AS release", "id + 1 AS deadline"
    )
    events_df = blocks_df.unionByName(slots, allowMissingColumns=True).selectExpr(
        "*",
        "lane IS NULL AS is_slot",
        f"least((deadline - 1) div {span_length}, {last_span}) AS span",
    )

    crosses_boundary = expr(f"release div {span_length} < span")
    free_slots_df = (
        _mark_free_slots(events_df.filter(~crosses_boundary), "span")
        .filter("free")
        .drop("free")
    )
    carryover_df = free_slots_df.unionByName(events_df.filter(crosses_boundary)).filter(
        f"span < {last_span}"
    )
    carryover_df = carryover_df.withColumn(
        "span", expr(f"explode(sequence(span + 1, {last_span}L))")
    )
    events_df = events_df.unionByName(
        _mark_free_slots(carryover_df, "span").filter("free").drop("free")
    )

    # Resolve the priority of each slot's block one bit at a time: slots left free by the more
    # urgent half of the blocks go to the other half. Slots left for later spans get all bits set.
    priority_sql = (
        "row_number() OVER (PARTITION BY span ORDER BY is_slot, deadline, lane) - 1"
    )
    events_df = events_df.withColumn(
        "priority", expr(f"if(is_slot, 0L, {priority_sql})")
    )
    for bit in reversed(range((span_length + 2 * n_lanes).bit_length())):
        events_df = events_df.withColumn("peers", shiftright("priority", bit + 1))
        events_df = _mark_free_slots(
            events_df, "span, peers", takes=f"getbit(priority, {bit}) = 0"
        )
        events_df = events_df.withColumn(
            "priority", expr(f"priority + if(free, {1 << bit}, 0)")
        )
    assignments_df = events_df.groupBy("span", "priority").agg(
        *(
            expr(f"max({name}) FILTER (WHERE NOT is_slot) AS {name}")
            for name in blocks_df.columns
        ),
        expr("max(release) FILTER (WHERE is_slot) AS slot"),
    )
    return assignments_df.filter("lane IS NOT NULL AND slot IS NOT NULL").drop(
        "span", "priority"
    )


def _mark_free_slots(
    events_df: DataFrame, partition_by: str, takes: str = "true"
) -> DataFrame:
    """Add a ``free`` flag for slots with no pending block in their partition matching ``takes``."""
    window_sql = f"PARTITION BY {partition_by} ORDER BY release, is_slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    surplus = expr(
        f"sum(if(is_slot, 1, -int({takes}))) OVER ({window_sql} CURRENT ROW)"
    )
    is_new_max = expr(
        f"surplus > greatest(max(surplus) OVER ({window_sql} 1 PRECEDING), 0)"
    )
    return (
        events_df.withColumn("surplus", surplus)
        .withColumn("free", is_new_max)
        .drop("surplus")
    )


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _scale_to_slots(block, weight, period, lit(0))


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _scale_to_slots(block + 1, weight, period, weight - 1)


def _scale_to_slots(
    n_blocks: Column, weight: Column, period: int, rounding: Column
) -> Column:
    """Convert a block count to slots, using slow decimal division only if a long would overflow."""
    long_result, decimal_result = (
        call_function("div", n_blocks.cast(dtype) * period + rounding, weight)
        for dtype in ("long", "decimal(19)")
    )
    return when(n_blocks < 2**62 // period, long_result).otherwise(decimal_result)
