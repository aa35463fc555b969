"""Format conversations of typed content parts for training, and audit the result."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from linernotes.llm.batches import (
    rows_to_batches,
    batches_to_rows,
    configure_arrow_batch_size,
)
from linernotes.llm.chat_template import (
    MARKERS_PER_TURN,
    ConversationRenderer,
    TokenCosts,
    parse_turns,
    parse_parts,
    unescape,
)
from linernotes.llm.tokens import TextEncoder
from linernotes.operators.skew import join_lookup

# Content part schema. ``type`` (text, image, audio or document) determines which fields apply.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

MAX_SEGMENT_TURNS = 1024

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT_TYPE = pa.struct(
    {
        "type": pa.string(),
        "uri": pa.string(),
        "offset": pa.int64(),
        "tokens": pa.int64(),
    }
)
_SEGMENT_FIELDS = {"segment": pa.int64(), "is_whole": pa.bool_()}
_FORMATTED_FIELDS = {
    "text": pa.string(),
    "loss_spans": pa.list_(_SPAN_TYPE),
    "attachments": pa.list_(_ATTACHMENT_TYPE),
    "token_count": pa.int64(),
}
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_attachments": pa.int64(),
    "token_count": pa.int64(),
}
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def content_part(part_type: str, **fields: Column | str) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"parts have no {sorted(unknown)}")
    columns = {
        name: F.col(c) if isinstance(c, str) else c for name, c in fields.items()
    }
    columns["type"] = F.lit(part_type)
    return F.struct(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    costs: TokenCosts = TokenCosts(),
    trained_role: str = "assistant",
    segment_turns: int = MAX_SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``content_part``.

    Returns each conversation's ``text``, the ``loss_spans`` covering text from ``trained_role``,
    its ``attachments`` in placeholder order, and its ``token_count`` with placeholders expanded.
    Conversations longer than ``segment_turns`` turns are split across tasks and returned as
    multiple rows with ``is_whole`` false, whose order is given by ``segment``.

    Turns are sorted by number (nulls last), then role and content, and are not deduplicated. Null
    roles, parts and texts are treated as empty, texts are never truncated, and rows with a null
    ``conv_id`` form one conversation. Other columns are dropped. Empty input gives empty output.
    """
    configure_arrow_batch_size(turns.sparkSession)
    encoder = TextEncoder(turns.sparkSession, tokenizer_path)
    schema = _build_output_schema(turns, _SEGMENT_FIELDS | _FORMATTED_FIELDS)

    def render_segment(segment: dict) -> dict:
        renderer = ConversationRenderer(costs, trained_role)
        for turn in segment["turns"]:
            renderer.add_turn(turn["role"], parse_parts(turn["parts"] or ()))
        attachment_tokens = sum(
            attachment["tokens"] for attachment in renderer.attachments
        )
        return segment | {
            "text": renderer.text,
            "loss_spans": renderer.loss_spans,
            "attachments": renderer.attachments,
            "token_count": attachment_tokens + MARKERS_PER_TURN * len(segment["turns"]),
            "prose": renderer.prose,
        }

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered_schema = schema.append(pa.field("prose", pa.list_(pa.string())))
        for batch in rows_to_batches(
            map(render_segment, batches_to_rows(batches)), rendered_schema
        ):
            *columns, token_count, prose = batch.columns
            totals = token_count.to_numpy().copy()
            parent_indices = pc.list_parent_indices(prose).to_numpy()
            np.add.at(totals, parent_indices, encoder.encode(prose.flatten())[1])
            yield pa.record_batch([*columns, totals], schema=schema)

    return _segment_conversations(turns, segment_turns).mapInArrow(
        format_segments, from_arrow_schema(schema)
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and checksum the model inputs and training targets.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` of each turn's role and content, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    mask; ``formatted_chars``, ``n_attachments`` and ``token_count``. Unsplit conversations are
    hashed before the shuffle. Split ones are hashed incrementally in segment order.
    """
    schema = _build_output_schema(formatted, _AUDIT_FIELDS)
    segment_schema = _build_output_schema(formatted, _SEGMENT_FIELDS | _AUDIT_FIELDS)

    def audit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            map(_audit_segment, batches_to_rows(batches)), segment_schema
        )

    def merge_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            batches_to_rows(batches), key=lambda row: row["conv_id"]
        )
        return rows_to_batches(
            (_merge_segment_audits(segments) for _, segments in conversations), schema
        )

    return (
        formatted.mapInArrow(audit_segments, from_arrow_schema(segment_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(merge_audits, from_arrow_schema(schema))
    )


def _build_output_schema(df: DataFrame, fields: dict) -> pa.Schema:
    return pa.schema({"conv_id": to_arrow_type(df.schema["conv_id"].dataType)} | fields)


def _segment_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group ``turns`` into sorted segments of at most ``segment_turns`` turns.

    Long conversations are first bucketed by turn number range, and each bucket sorted separately.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        "parts",
    )
    turn_number = F.col("turn").cast("double")
    long_conversations = (
        turns.groupBy(F.struct("conv_id").alias("key"))
        .agg(
            F.ceil(F.count("*") / segment_turns).alias("stretches"),
            F.min(turn_number).alias("first_turn"),
            (F.max(turn_number) - F.min(turn_number) + 1).alias("turn_span"),
        )
        .where("stretches > 1")
    )
    relative_pos = F.coalesce(
        (turn_number - F.col("first_turn")) / F.col("turn_span"), F.lit(1.0)
    )
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "parts")
    position = (
        F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn"))
        - 1
    )
    return (
        join_lookup(
            turns.withColumn("key", F.struct("conv_id")), long_conversations, ["key"]
        )
        .select(
            "conv_id",
            F.zeroifnull(F.floor(relative_pos * F.col("stretches"))).alias("stretch"),
            F.isnull("stretches").alias("is_whole"),
            turn.alias("turn"),
        )
        .withColumn("piece", F.floor(position / segment_turns))
        .groupBy("conv_id", "stretch", "piece", "is_whole")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .selectExpr(
            "conv_id", "shiftleft(stretch, 32) + piece AS segment", "is_whole", "turns"
        )
    )


def _audit_segment(segment: dict) -> dict:
    """Audit one segment. For split conversations, the digest columns hold text to hash later."""
    text = segment["text"]
    turns = parse_turns(text)
    transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
    loss_text = "".join(
        unescape(text[span["start"] : span["end"]]) for span in segment["loss_spans"]
    )
    digest_values = (
        hashlib.sha256(part.encode()).hexdigest() if segment["is_whole"] else part
        for part in (transcript, loss_text)
    )
    counts = {
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(text),
        "n_attachments": len(segment["attachments"]),
    }
    return segment | counts | dict(zip(_DIGEST_COLUMNS, digest_values))


def _merge_segment_audits(segments: Iterator[dict]) -> dict:
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    totals = {name: 0 for name in _AUDIT_FIELDS if name not in digests}
    for segment in segments:
        if segment["is_whole"]:
            return segment
        for name, digest in digests.items():
            digest.update(segment[name].encode())
        for name in totals:
            totals[name] += segment[name]
    return (
        segment
        | totals
        | {name: digest.hexdigest() for name, digest in digests.items()}
    )
