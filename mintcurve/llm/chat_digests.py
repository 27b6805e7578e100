"""Parse and hash formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from mintcurve.llm.chat import ChatTemplate

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 128


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per ``conv_id`` for conversations formatted with ``template``.

    ``n_turns`` counts the turns parsed from the text, and ``turns_sha256`` hashes the role and the
    text of each, both followed by a line feed. ``loss_chars`` and ``loss_sha256`` are the length
    and hash of all unescaped text in the loss spans, and ``formatted_chars`` is the total length.
    Single-part conversations are hashed map-side. Only split conversations have their parts
    shuffled; these are hashed incrementally, in order, without being collected in memory.
    """
    parts = formatted_df.select(
        "conv_id", "part", "piece", "is_whole", "text", "loss_spans"
    )
    unified_schema = pa.unify_schemas([_DIGEST_SCHEMA, to_arrow_schema(parts.schema)])

    def digest_unsplit(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _compute_digests([row], template) if row["is_whole"] else row
            for row in rows
        )

    def digest_split(rows: Iterator[dict]) -> Iterator[dict]:
        for (_, is_hashed), group in groupby(
            rows, lambda row: (row["conv_id"], row["part"] is None)
        ):
            yield next(group) if is_hashed else _compute_digests(group, template)

    partially_hashed_df = _map_rows(parts, digest_unsplit, unified_schema)
    sorted_df = partially_hashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return _map_rows(sorted_df, digest_split, _DIGEST_SCHEMA)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(batch.to_pylist() for batch in batches))
        for batch_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            turn_count += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, (part["conv_id"], *values)))
