"""Prefix-target expansion: each assistant turn becomes an example, with all earlier turns as its context.

Turns are shuffled once, into parts with a bounded turn count. Nearly all conversations fit in one part and produce
one row per example. Longer ones are numbered with a range-partitioned sort and expanded across multiple tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.chat_template import ChatTemplate
from tableferry.operators.lookup import Lookup, join_lookups, materialize_keys
from tableferry.operators.ordering import ROW_NO, number_rows

TURNS_PER_PART = 512

# Wrap the ID in an array to make the join key null-safe.
_KEY = "array(conv_id)"
_TURN_SORT_KEYS = ("turn IS NULL", "turn", "role", "text")

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 10_000


def expand_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example is keyed by ``conv_id`` and its turn count, ``n_turns``. Its ``text`` has one loss span, the code
    point range ``[loss_start, loss_end)``, covering the escaped text of its last turn. An example longer than
    ``turns_per_part`` turns is split into rows to be concatenated in ``part`` order; only the last has a loss span.
    All rows of a conversation over that limit are flagged ``in_parts``.

    ``is_whole`` flags the example containing the full conversation. If it doesn't end with a reply, this example
    has no loss span and only preserves the unanswered turns; filter it out for training.

    Turns are ordered by ``turn``, nulls last, then by role and text. Null roles and texts become empty strings.
    Duplicate rows count as separate turns, and rows with a null ID form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    normalized_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    turn_counts_df = normalized_df.groupBy(F.expr(f"{_KEY} AS key_0")).count()
    long_conversations_df = materialize_keys(
        turn_counts_df.where(F.col("count") > turns_per_part)
    )
    joined_df = join_lookups(
        normalized_df, {"total": Lookup([_KEY], long_conversations_df, "count")}
    )
    build_examples = partial(
        _build_examples,
        template=template,
        target_role=target_role,
        turns_per_part=turns_per_part,
    )
    single_part_df = (
        joined_df.where("total IS NULL")
        .repartition("conv_id")
        .selectExpr("*", "0L AS part")
    )
    single_part_examples_df = build_examples(
        _render_parts(single_part_df, template)
    ).withColumn("in_parts", F.lit(False))
    if long_conversations_df.isEmpty():
        return single_part_examples_df

    parts = _render_parts(
        _partition_turns(joined_df.where("total IS NOT NULL"), turns_per_part), template
    )
    final_parts_df = build_examples(parts)
    context_keys_df = final_parts_df.where("part > 0").selectExpr(
        "conv_id",
        "n_turns",
        "is_whole",
        f"{_KEY} AS key",
        "explode(sequence(0, part - 1)) AS part",
    )
    part_texts_df = parts.selectExpr(
        f"{_KEY} AS key", "part", "array_join(rendered, '') AS text"
    )
    context_df = context_keys_df.join(part_texts_df, ["key", "part"]).drop("key")
    multipart_examples_df = final_parts_df.unionByName(
        context_df, allowMissingColumns=True
    ).withColumn("in_parts", F.lit(True))
    return single_part_examples_df.unionByName(multipart_examples_df)


def _partition_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    numbered_df, _ = number_rows(turns_df, *map(F.expr, ("conv_id", *_TURN_SORT_KEYS)))
    offsets_df = materialize_keys(
        numbered_df.groupBy(F.expr(f"{_KEY} AS key_0")).agg(
            F.min(ROW_NO).alias("start")
        )
    )
    joined_df = join_lookups(
        numbered_df, {"first_row": Lookup([_KEY], offsets_df, "start")}
    )
    return joined_df.selectExpr(
        "*", f"({ROW_NO} - first_row) DIV {turns_per_part} AS part"
    ).repartition("conv_id", "part")


def _render_parts(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's ordered ``roles`` and ``rendered`` turns, with its conversation's ``total`` turn count.

    Expects repartitioned input. Collecting lists before the shuffle would buffer a partition's texts for no benefit.
    """
    sorted_turns = F.expr(
        f"sort_array(collect_list(struct({', '.join(_TURN_SORT_KEYS)}))) AS turns"
    )
    parts = turns_df.groupBy("conv_id", "part", "total").agg(sorted_turns)
    return parts.select(
        "conv_id",
        "part",
        F.expr("coalesce(total, size(turns)) AS total"),
        F.col("turns.role").alias("roles"),
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("rendered"),
    )


def _build_examples(
    parts: DataFrame, template: ChatTemplate, target_role: str, turns_per_part: int
) -> DataFrame:
    """Build the final row of each example that ends in one of ``parts``."""
    n_turns = F.col("part") * turns_per_part + F.col("place") + 1
    is_reply = F.col("role") == target_role
    is_whole = n_turns == F.col("total")
    final_turns_df = parts.selectExpr("*", "posexplode(roles) AS (place, role)").where(
        is_reply | is_whole
    )
    reply_start = F.expr("length(text) - length(rendered[place])") + F.length(
        template.header(F.lit(target_role))
    )
    return final_turns_df.withColumn(
        "text", F.expr("array_join(slice(rendered, 1, place + 1), '')")
    ).select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_whole.alias("is_whole"),
        "part",
        "text",
        F.when(is_reply, reply_start).alias("loss_start"),
        F.when(is_reply, F.length("text") - len(template.turn_end)).alias("loss_end"),
    )


def digest_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums to verify that nothing was lost or trained on twice.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the ``is_whole`` example, each serialized as role,
    newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped loss spans of all examples in
    order, and ``formatted_chars`` is the total length of all examples.

    Each conversation is hashed incrementally, row by row, because partial SHA-256 digests cannot be merged.
    Every row is read, so the result does not depend on how the examples are split into parts.
    """
    turns = template.parse(F.when(F.col("is_whole"), F.col("text")).otherwise(""))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_text = F.expr(
        "coalesce(substr(text, loss_start + 1, loss_end - loss_start), '')"
    )
    parsed_df = examples_df.withColumns(
        {
            "lines": lines,
            "reply": template.unescape(loss_text),
            "n_chars": F.length("text"),
        }
    )
    # Single-part conversations are already co-located. Process them separately to avoid another shuffle.
    return _compute_digests(parsed_df.where("NOT in_parts")).union(
        _compute_digests(parsed_df.where("in_parts"))
    )


def _compute_digests(parsed_df: DataFrame) -> DataFrame:
    projected_df = parsed_df.select(
        "conv_id", "n_turns", "part", "lines", "reply", "n_chars"
    )
    schema = StructType.fromDDL(
        f"conv_id {projected_df.dtypes[0][1]}, {_DIGEST_SCHEMA}"
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part"
    )
    return sorted_df.mapInArrow(
        partial(_digest_conversations, to_arrow_schema(schema)), schema
    )


def _digest_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 256)
        for row in batch[offset : offset + 256].to_pylist()
    )
    digests = (
        {"conv_id": conv_id} | _digest_conversation(conv_rows)
        for conv_id, conv_rows in groupby(rows, lambda row: row["conv_id"])
    )
    while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(digest_batch, schema)


def _digest_conversation(rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        turns_hash.update("".join(row["lines"]).encode())
        loss_hash.update(row["reply"].encode())
        n_turns += len(row["lines"])
        loss_chars += len(row["reply"])
        formatted_chars += row["n_chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
