"""Fault detection and minimum-cost repair of conversations into alternating turns.

Conversations are processed in *parts* bounded by row count and byte size; nearly all fit in one.
For longer conversations, each part is reduced to its shortest paths between all pairs of states.
A tree reduction then resolves the boundary states, so each part can be repaired independently
with the same result as repairing the whole conversation. The Python repair logic receives only
one character per row; see :mod:`.edit_paths`.
"""

from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadloom.llm import edit_paths
from loadloom.llm.corpus import WHITE_SPACE, text_or_empty
from loadloom.llm.edit_paths import (
    Transition,
    Step,
    cheapest_repair,
    compose_steps,
    trace_best_path,
    build_steps,
)
from loadloom.llm.packing import batch_udf, iter_rows
from loadloom.plans.ordered import with_row_number, with_preceding_sum
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

PART_ROWS = 1024
# A message counts as one extra row towards the part size for every ROW_BYTES bytes.
ROW_BYTES = 16 << 10
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
SENTENCE_ENDS = ".!?"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_CHAT_KEY = "chat"
_PART_KEY = [_CHAT_KEY, "part"]
_MESSAGE_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "messages": pa.list_(_MESSAGE_TYPE)}
)
_TRANSITION_TYPE = pa.struct(
    {"state": pa.int32(), "cost": pa.int64(), "digits": pa.string()}
)
_STEP_TYPE = pa.list_(pa.list_(_TRANSITION_TYPE))
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))


def repair_conversations(turns: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Return fault counts, edits and repaired ``messages`` for each ``conv_id`` and ``part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Only a row's first matching fault is
    counted: ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (no
    terminal punctuation). ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role
    transitions between adjacent rows, comparing roles by their initials.

    A repaired conversation is either empty or an optional system message followed by user/assistant
    pairs. Keeping a row costs 0, changing its role 2, inserting an empty message 2, and deleting 3.
    Blank and duplicate rows are always deleted, and retaining a truncated row costs 1 extra.
    ``audit`` holds the initial of each edit; cost ties go to the lexicographically smallest audit.
    Summing counts and concatenating audits and messages across parts gives the same result for any
    ``part_rows``.

    Rows are ordered by turn, nulls first, then by role and text. A null text is blank, a null role
    must be changed, and a null id is treated like any other id. Texts are never split or shortened.
    Repeated rows count as duplicates, ``gaps`` is null on 64-bit overflow, other columns are
    ignored, and empty input returns no rows.
    """
    if part_rows < 2:
        raise ValueError("a part needs room for two rows")
    df = turns.select(
        F.struct("conv_id").alias(_CHAT_KEY),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sizes = df.groupBy(_CHAT_KEY).agg(F.sum(_row_weight(part_rows)).alias("size"))
    oversized = materialize(sizes.where(F.col("size") > part_rows))
    parts = _group_into_single_part(
        lookup_join(df, oversized, [_CHAT_KEY], "left_anti")
    )
    if max_size := oversized.agg(F.max("size")).first()[0]:
        multi_part = _split_into_parts(
            lookup_join(df, oversized, [_CHAT_KEY], "inner"), max_size, part_rows
        )
        parts = parts.unionByName(multi_part)
    return _repair_parts(parts)


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired messages into ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
    exploded = F.posexplode("messages").alias("place", "message")
    single_part = (
        parts.where(_is_single_part())
        .select("conv_id", exploded)
        .withColumn("turn", F.col("place"))
    )
    multi_part = parts.where(~_is_single_part()).select(
        F.struct("conv_id").alias(_CHAT_KEY), "part", exploded
    )
    numbered = with_row_number(multi_part, [_CHAT_KEY], ["part", "place"], "number")
    multi_part_turns = numbered.select(
        f"{_CHAT_KEY}.conv_id", (F.col("number") - 1).alias("turn"), "message.*"
    )
    return single_part.select("conv_id", "turn", "message.*").unionByName(
        multi_part_turns
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return each conversation's counts, ``audit`` and ``repaired_sha256``.

    The digest covers the conversation's ``role:text`` lines. SHA-256 must be computed sequentially,
    so all parts of a conversation stream through a single task, one batch at a time.
    """
    lines = F.transform(
        "messages", lambda msg: F.concat(msg["role"], F.lit(":"), msg["text"])
    )
    transcript = F.array_join(lines, "\n").cast("binary")
    report_columns = ["conv_id", *COUNTS, "audit"]
    digest = F.sha2(transcript, 256).alias("repaired_sha256")
    single_part = parts.where(_is_single_part()).select(*report_columns, digest)
    schema = to_arrow_schema(single_part.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_parts in groupby(
            iter_rows(batches), lambda part: part["conv_id"]
        ):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_reports(conv_parts)}], schema
            )

    multi_part = parts.where(~_is_single_part()).select(
        *report_columns, "part", transcript.alias("transcript")
    )
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part.unionByName(
        sorted_parts.mapInArrow(merge_parts, single_part.schema)
    )


def _row_weight(part_rows: int) -> Column:
    """Return a message's weight in rows, capped at ``part_rows`` so that no part is left empty."""
    num_bytes = F.octet_length("role").cast("long") + F.octet_length("text")
    return F.least(F.floor(num_bytes / ROW_BYTES) + 1, F.lit(part_rows))


def _is_single_part() -> Column:
    return (F.col("part") == 0) & F.col("is_last")


def _merge_part_reports(parts: Iterator[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = sha256()
    separator = b""
    for part in parts:
        counts.update(
            {name: 2**63 if part[name] is None else part[name] for name in COUNTS}
        )
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    in_range_counts = {name: count for name, count in counts.items() if count < 2**63}
    return {
        **in_range_counts,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _flag_fault(
    turn: Column, role: Column, text: Column, is_duplicate: Column
) -> Column:
    """Return a row struct with its first matching ``fault``, which is null if none applies."""
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    ends_sentence = F.greatest(*[trimmed.endswith(mark) for mark in SENTENCE_ENDS])
    fault = F.when(trimmed == "", "blank").when(is_duplicate, "duplicate")
    fields = {"turn": turn, "role": role, "text": text}
    fields["fault"] = fault.when(~ends_sentence, "truncated")
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _default_boundary_states() -> dict[str, Column]:
    return {"first": F.lit(edit_paths.START), "last": F.lit(edit_paths.DONE)}


def _group_into_single_part(df: DataFrame) -> DataFrame:
    def flag_row(row: Column, index: Column) -> Column:
        is_duplicate = F.array_position("said", F.col("said")[index]) <= index
        return _flag_fault(row["turn"], row["role"], row["text"], is_duplicate)

    return (
        df.groupBy(_CHAT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
        )
        .withColumn("said", F.transform("rows", lambda row: row.dropFields("turn")))
        .select(_CHAT_KEY, F.transform("rows", flag_row).alias("rows"))
        .withColumns(
            {
                "part": F.lit(0).cast("long"),
                "is_last": F.lit(True),
                **_default_boundary_states(),
            }
        )
        .withColumn("before", F.lit(None).cast("struct<turn: long, role: string>"))
    )


def _split_into_parts(df: DataFrame, max_size: int, part_rows: int) -> DataFrame:
    """Split long conversations into parts with boundary states and the previous row, ``before``."""
    tagged = materialize(df.withColumn("tag", F.monotonically_increasing_id()))
    message_hash = F.sha2(F.concat(F.sha2("role", 256), "text"), 256)
    weight = _row_weight(part_rows)
    numbered = with_preceding_sum(
        tagged, [_CHAT_KEY], ["turn", "role", "text", "tag"], weight, "place"
    )
    numbered = materialize(numbered.withColumn("said", message_hash))
    duplicates = (
        numbered.groupBy(_CHAT_KEY, "said")
        .agg(F.min("place").alias("origin"), F.count("*").alias("times"))
        .where(F.col("times") > 1)
    )
    row = _flag_fault(
        F.col("turn"), F.col("role"), F.col("text"), F.col("place") > F.col("origin")
    )
    parts = materialize(
        lookup_join(numbered, duplicates, [_CHAT_KEY, "said"])
        .groupBy(_CHAT_KEY, F.expr(f"place div {part_rows}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", row.alias("row"))))[
                "row"
            ].alias("rows"),
            F.max(F.col("place") + weight == F.col("size")).alias("is_last"),
        )
    )
    step = batch_udf(lambda shape: compose_steps(build_steps(shape)), _STEP_TYPE)(
        _role_sequence()
    ).alias("step")
    boundaries = _compute_boundary_states(
        parts.select(*_PART_KEY, step), -(-max_size // part_rows), part_rows
    )
    last_row = F.element_at("rows", -1).dropFields("text", "fault").alias("before")
    previous_rows = parts.select(_CHAT_KEY, (F.col("part") + 1).alias("part"), last_row)
    return lookup_join(
        parts, boundaries.join(previous_rows, _PART_KEY, "left"), _PART_KEY
    )


def _compute_boundary_states(
    steps: DataFrame, max_steps: int, fan_in: int
) -> DataFrame:
    """Compute each step's ``first`` and ``last`` state by tree reduction, ``fan_in`` at a time."""
    groups = materialize(
        steps.groupBy(_CHAT_KEY, F.expr(f"part div {fan_in}").alias("group"))
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "step")))["step"].alias(
                "steps"
            )
        )
        .withColumnRenamed("group", "part")
    )
    if max_steps <= fan_in:
        groups = groups.withColumns(_default_boundary_states())
    else:
        step = batch_udf(
            lambda serialized: compose_steps(_deserialize_steps(serialized)), _STEP_TYPE
        )("steps").alias("step")
        group_states = _compute_boundary_states(
            groups.select(*_PART_KEY, step), -(-max_steps // fan_in), fan_in
        )
        groups = lookup_join(groups, group_states, _PART_KEY)

    def trace_boundaries(
        serialized: list, first: int, last: int
    ) -> list[tuple[int, int]]:
        return list(
            pairwise(trace_best_path(_deserialize_steps(serialized), first, last))
        )

    boundaries = batch_udf(trace_boundaries, _BOUNDARY_STATES_TYPE)(
        "steps", "first", "last"
    )
    exploded = groups.select(
        *_PART_KEY, F.posexplode(boundaries).alias("offset", "states")
    )
    return exploded.select(
        _CHAT_KEY, (F.col("part") * fan_in + F.col("offset")).alias("part"), "states.*"
    )


def _deserialize_steps(serialized: list) -> list[Step]:
    return [
        [[Transition(**fields) for fields in transitions] for transitions in step]
        for step in serialized
    ]


def _role_initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _role_sequence() -> Column:
    def encode_row(row: Column) -> Column:
        initial = _role_initial(row["role"])
        fault = row["fault"]
        role_code = F.when(initial.isin(*"sua"), initial).otherwise("o")
        symbol = F.when(fault.isNull(), role_code).when(
            fault == "truncated", F.upper(role_code)
        )
        return symbol.otherwise(edit_paths.UNUSABLE)

    return F.concat_ws(
        "", F.transform("rows", encode_row), F.when(F.col("is_last"), edit_paths.END)
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    @F.arrow_udf(
        "cost long, audit string, messages array<struct<source: int, role: string>>"
    )
    def repair(
        shapes: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        # Memoize repairs, since most conversations share one of a few role sequences.
        arguments = (
            shapes.to_pylist(),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array(map(cache(cheapest_repair), *arguments), _REPAIR_TYPE)

    rows = F.col("rows")

    def build_message(edit: Column) -> Column:
        source = F.get(rows, edit["source"])
        role = F.coalesce(edit["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def count_faults(name: str) -> Column:
        return (
            F.size(F.filter(rows["fault"], lambda fault: fault == name))
            .cast("long")
            .alias(name)
        )

    turns = F.array_distinct(
        F.array_compact(F.array_prepend(rows["turn"], F.col("before.turn")))
    )
    gaps = F.try_subtract(F.array_max(turns), F.array_min(turns)) - F.size(turns) + 1
    previous_roles = F.array_prepend(rows["role"], F.col("before.role"))
    role_pairs = F.zip_with(
        previous_roles,
        rows["role"],
        lambda a, b: F.concat(_role_initial(a), _role_initial(b)),
    )
    invalid_pairs = F.filter(
        role_pairs, lambda pair: ~pair.isin(*VALID_ROLE_TRANSITIONS)
    )
    return parts.withColumn("repair", repair(_role_sequence(), "first", "last")).select(
        f"{_CHAT_KEY}.conv_id",
        "part",
        "is_last",
        F.when(F.size(turns) > 0, gaps).otherwise(0).alias("gaps"),
        *map(count_faults, FAULTS),
        F.size(invalid_pairs).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.messages", build_message).alias("messages"),
    )
