"""Aggregate and join tables that have an entry for almost every token in a corpus.

Stored as Spark rows, these entries would be many times larger than the text. Instead, a table is partitioned by key
range into *shards*, each packed into a single Spark row. The rows that Spark shuffles are *messages*, each holding
the entries that one text block or shard sends to another.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.packed_rows import (
    Rows,
    concatenate,
    sort_by_key,
    pack_rows,
    sum_rows_by_key,
    take,
    unpack_rows,
)
from shelfcast.llm.tasks import stream_groups, stream_rows
from shelfcast.operators.rows import union_by_name

SHARD_SCHEMA = "shard long, rows binary"
_MESSAGE_SCHEMA = "shard long, sender long, rows binary"
# Maximum number of messages a sender splits its rows into, so messages stay large regardless of the shard count.
MAX_FAN_OUT = 1024
_ROW_BATCH_SIZE = 1 << 20
# A request id is the block number times this value, plus the request's index within the block.
_REQUEST_IDS_PER_BLOCK = 1 << 31


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning on the first `width` columns. `first_key` returns a shard's inclusive lower bound.

    Rows reach their shard in `hops` shuffles, each of which narrows their key range to one of `fan_out` subranges.
    """

    width: int
    shards: int
    first_key: Callable[[int], list[int]]
    hops: int

    @classmethod
    def even(cls, n_shards: int, key_limit: int = 2**63) -> ShardLayout:
        """Create a layout with equal-width ranges over a single key column."""
        return cls(
            1,
            n_shards,
            lambda shard: [shard * key_limit // n_shards],
            _count_shuffle_hops(n_shards),
        )

    @classmethod
    def cut_at(cls, bounds: np.ndarray) -> ShardLayout:
        """Create a layout from `bounds`, which has one row per key column and one column per shard after the first."""
        width, n_shards = len(bounds), bounds.shape[1] + 1
        return cls(
            width,
            n_shards,
            lambda shard: bounds[:, shard - 1].tolist(),
            _count_shuffle_hops(n_shards),
        )

    @property
    def fan_out(self) -> int:
        return math.floor(self.shards ** (1 / self.hops)) + 1

    def parcels(
        self, sender: int, rows: Rows, hop: int = 1, first_shard: int = 0
    ) -> Iterator[dict]:
        """Partition rows into messages for one hop, each addressed to the first shard of its key range."""
        rows, indices, stride = (
            sort_by_key(rows, self.width),
            range(len(rows[0])),
            self.fan_out ** (self.hops - hop),
        )
        shards = range(
            first_shard, min(first_shard + stride * self.fan_out, self.shards), stride
        )

        def get_key(index: int) -> list[int]:
            return [column.item(index) for column in rows[: self.width]]

        offsets = [
            0,
            *(
                bisect_left(indices, self.first_key(shard), key=get_key)
                for shard in shards[1:]
            ),
            len(indices),
        ]
        for shard, (start, end) in zip(shards, pairwise(offsets)):
            if end > start:
                yield {
                    "shard": shard,
                    "sender": sender,
                    "rows": pack_rows(take(rows, slice(start, end)), self.width),
                }


def sum_by_key(
    senders: DataFrame,
    get_rows: Callable[[dict], Rows],
    layout: ShardLayout,
    finalize: Callable[[Rows], Rows] = list,
) -> DataFrame:
    """Sum the rows of all `senders` by key into a sharded table. Senders are numbered by their `shard` column."""

    def aggregate_shard(messages: Iterator[dict]) -> Iterator[dict]:
        first, totals = next(messages), []
        for rows in _unpack_messages(chain([first], messages)):
            totals = [sum_rows_by_key(concatenate([*totals, rows]), layout.width)]
        yield {
            "shard": first["shard"],
            "rows": pack_rows(finalize(*totals), layout.width),
        }

    messages_df = stream_rows(
        senders,
        lambda sender: layout.parcels(sender["shard"], get_rows(sender)),
        _MESSAGE_SCHEMA,
    )
    return stream_groups(
        _relay_messages(messages_df, layout),
        ["shard"],
        ["sender"],
        aggregate_shard,
        SHARD_SCHEMA,
    )


def lookup_keys(
    blocks: DataFrame,
    get_keys: Callable[[dict], Rows],
    table: DataFrame,
    layout: ShardLayout,
    answer: Callable[[Rows, Rows], Rows],
) -> DataFrame:
    """Look up each block's keys in `table`. The blocks must be materialized and numbered by their `shard` column.

    `answer` takes a shard and a batch of keys, and returns value columns. Each shard processes its requests in
    bounded batches. Pass the result to `map_with_responses`.
    """
    n_blocks = (blocks.agg(F.max("shard")).first()[0] or 0) + 1
    response_layout = ShardLayout.even(n_blocks, n_blocks * _REQUEST_IDS_PER_BLOCK)

    def build_requests(block: dict) -> Iterator[dict]:
        keys = get_keys(block)
        return layout.parcels(
            block["shard"],
            [*keys, block["shard"] * _REQUEST_IDS_PER_BLOCK + np.arange(len(keys[0]))],
        )

    def build_responses(group: Iterator[dict]) -> Iterator[dict]:
        first = next(group)
        if first["sender"] is None:
            shard = unpack_rows(first["rows"])
            for *keys, request_ids in _unpack_messages(group):
                yield from response_layout.parcels(
                    first["shard"], [request_ids, *answer(shard, keys)]
                )

    combined = union_by_name(
        table,
        _relay_messages(stream_rows(blocks, build_requests, _MESSAGE_SCHEMA), layout),
    )
    return _relay_messages(
        stream_groups(
            combined, ["shard"], ["sender"], build_responses, _MESSAGE_SCHEMA
        ),
        response_layout,
    )


def map_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    transform: Callable[[dict, LookupResponses], Iterable[dict]],
    fields: str,
) -> DataFrame:
    """Apply `transform` to each block and its lookup responses, producing rows with the schema `fields`."""

    def transform_group(group: Iterator[dict]) -> Iterable[dict]:
        return transform(
            next(group),
            LookupResponses(
                concatenate([unpack_rows(message["rows"]) for message in group])
            ),
        )

    return stream_groups(
        union_by_name(blocks, responses), ["shard"], ["sender"], transform_group, fields
    )


@dataclass(frozen=True)
class LookupResponses:
    """Lookup results for one block: request ids followed by value columns."""

    rows: Rows

    def column(self, index: int, n_requests: int, dtype: type = np.int64) -> np.ndarray:
        """Return a value column in request order, with 0 where the table has no shard for the key."""
        values = np.zeros(n_requests, dtype)
        if self.rows:
            values[self.rows[0] % _REQUEST_IDS_PER_BLOCK] = self.rows[index + 1]
        return values


def _count_shuffle_hops(n_shards: int) -> int:
    return max(math.ceil(math.log2(n_shards) / math.log2(MAX_FAN_OUT)), 1)


def _relay_messages(
    messages: DataFrame, layout: ShardLayout, hop: int = 2
) -> DataFrame:
    """Run the intermediate shuffle hops: merge messages from several senders and split them into narrower ranges."""
    if hop > layout.hops:
        return messages

    def repartition_group(group: Iterator[dict]) -> Iterator[dict]:
        first = next(group)
        for rows in _unpack_messages(chain([first], group)):
            yield from layout.parcels(first["relay"], rows, hop, first["shard"])

    routed = messages.withColumn("relay", F.expr(f"sender DIV {layout.fan_out}"))
    return _relay_messages(
        stream_groups(
            routed, ["shard", "relay"], ["sender"], repartition_group, _MESSAGE_SCHEMA
        ),
        layout,
        hop + 1,
    )


def _unpack_messages(messages: Iterable[dict]) -> Iterator[Rows]:
    buffer, n_rows = [], 0
    for message in messages:
        buffer.append(unpack_rows(message["rows"]))
        n_rows += len(buffer[-1][0])
        if n_rows >= _ROW_BATCH_SIZE:
            rows, buffer, n_rows = concatenate(buffer), [], 0
            yield rows
    if buffer:
        rows, buffer = concatenate(buffer), []
        yield rows
