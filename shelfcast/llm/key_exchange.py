"""A distributed lookup that tells each corpus block which of its keys also occur in other blocks.

Keys are partitioned into as many shards as there are blocks. Each block sends one request per shard, and each shard
sends one response per block. That is blocks * shards messages, each with only a key or two in a large corpus.

Large corpora therefore use two-stage routing. Blocks are split into groups and shards into regions, both of size
sqrt(blocks). A *relay* collects one group's requests for one region, about one block's worth of data. It queries the
region's shards for the whole group and routes the responses back. This limits skew: a key present in every block
reaches its shard at most twice per group. Direct and relayed routing give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    opens_run,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)

# Up to this many blocks, direct messages still hold dozens of keys, so relaying would only add shuffle volume.
DIRECT_BLOCKS = 1 << 14
RESPONSE_SCHEMA = "block long, keys binary"
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class KeyQuery:
    """A key query: the dtypes of `keys` and any other packed columns, and a predicate selecting the keys to return.

    A shard needs only the first `copies` occurrences of each key per sender, ordered by the other columns.
    """

    columns: dict[str, type]
    test: Callable[..., np.ndarray]
    copies: int

    def read(
        self, requests: pa.Table
    ) -> tuple[pa.ChunkedArray, np.ndarray, dict[str, np.ndarray]]:
        """Unpack requests into sender ids in ascending order, per-sender offsets and column values."""
        requests = requests.sort_by("block")
        unpacked = {
            name: unpack_binary(requests[name], dtype)
            for name, dtype in self.columns.items()
        }
        return (
            requests["block"],
            unpacked["keys"][1],
            {name: values for name, (values, _) in unpacked.items()},
        )


def duplicate_keys_query(key_type: type) -> KeyQuery:
    """Build a query for keys that are sent more than once, within or across blocks."""
    return KeyQuery(
        {"keys": key_type},
        lambda keys: pd.Series(keys).duplicated(keep=False).to_numpy(),
        2,
    )


def earlier_keys_query() -> KeyQuery:
    """Build a query for keys that have an earlier occurrence, ordered by `ids` and then by block."""

    def has_earlier_occurrence(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.argsort(ids, kind="stable")
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = pd.Series(keys[order]).duplicated()
        return is_duplicate

    return KeyQuery({"keys": np.uint64, "ids": np.int64}, has_earlier_occurrence, 1)


@dataclass(frozen=True)
class Exchange:
    """Routes messages between `blocks` blocks and as many shards. `team` is the group size; 1 means direct routing."""

    blocks: int
    team: int

    @classmethod
    def between(cls, blocks: int) -> Exchange:
        return cls(
            blocks, 1 if blocks <= DIRECT_BLOCKS else math.ceil(math.sqrt(blocks))
        )

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group by block, shard or relay, repartitioning first if the session has too few shuffle partitions."""
        num_partitions = self.blocks // _BLOCKS_PER_TASK
        needs_repartition = num_partitions > int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            rows.repartition(num_partitions, key) if needs_repartition else rows
        ).groupBy(key)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to shards by their high bits, which preserves sort order and leaves the low bits for the key."""
        return ((hashes >> 32) * self.blocks >> 32).astype(np.int64)

    def fields(self, query: KeyQuery) -> str:
        """Return the DDL schema of the tables built by `messages`."""
        return _request_schema(query) + (", places binary" if self.team > 1 else "")

    def messages(
        self, block: pa.Scalar, sorted_shards: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Pack a block's values into one request per shard, or one per region with region-local shard indices."""
        if self.team == 1:
            return _build_requests(block, sorted_shards, columns)
        regions, local_shards = np.divmod(sorted_shards, self.team)
        return _build_requests(
            block, regions, columns | {"places": local_shards.astype(np.uint16)}
        )

    def answers(self, requests: DataFrame, query: KeyQuery) -> DataFrame:
        """Return the `keys` of each `block` that match the query's predicate, in any number of rows per block.

        A relay may treat equal keys from different shards as one key, as a block does when it reads its responses.
        """
        if self.team == 1:
            return self._ask_shards(requests, query)

        def route_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            senders, offsets, values = query.read(relay_requests)
            matched_keys = pa.array(
                unpack_binary(relay_responses["keys"], query.columns["keys"])[0]
            )
            is_shard_match = pc.is_in(values["keys"], matched_keys).to_numpy(
                zero_copy_only=False
            )
            return _build_responses(
                senders, values["keys"], offsets, is_shard_match | query.test(**values)
            )

        responses = self._ask_shards(
            self.relayed(requests, query), query
        ).withColumnRenamed("block", "relay")
        return (
            self._at_relays(requests)
            .cogroup(self.grouped(responses, "relay"))
            .applyInArrow(route_responses, RESPONSE_SCHEMA)
        )

    def relayed(self, requests: DataFrame, query: KeyQuery) -> DataFrame:
        """Build the relay-to-shard requests, with the relay id in the `block` column."""

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            values = {
                name: unpack_binary(relay_requests[name], dtype)[0]
                for name, dtype in query.columns.items()
            }
            shards = relay_requests["shard"][0].as_py() * self.team + unpack_binary(
                relay_requests["places"], np.uint16
            )[0].astype(np.int64)
            order = np.lexsort([*reversed(values.values()), shards])
            starts = np.flatnonzero(
                opens_run(shards[order]) | opens_run(values["keys"][order])
            )
            order = order[
                concat_ranges(
                    starts, np.minimum(np.diff(starts, append=len(order)), query.copies)
                )
            ]
            return _build_requests(
                relay_requests["relay"][0],
                shards[order],
                {name: column[order] for name, column in values.items()},
            )

        return self._at_relays(requests).applyInArrow(
            forward_requests, _request_schema(query)
        )

    def _at_relays(self, requests: DataFrame) -> GroupedData:
        """Group requests by relay. Relay ids increase with the block group, so shards see them in block order."""
        return self.grouped(
            requests.withColumn(
                "relay", F.expr(f"block - block % {self.team} + shard")
            ),
            "relay",
        )

    def _ask_shards(self, requests: DataFrame, query: KeyQuery) -> DataFrame:
        def evaluate_query(shard_requests: pa.Table) -> pa.Table:
            senders, offsets, values = query.read(shard_requests)
            return _build_responses(
                senders, values["keys"], offsets, query.test(**values)
            )

        return self.grouped(requests, "shard").applyInArrow(
            evaluate_query, RESPONSE_SCHEMA
        )


def _request_schema(query: KeyQuery) -> str:
    return ", ".join(
        ["shard long", "block long", *(f"{name} binary" for name in query.columns)]
    )


def _build_requests(
    sender: pa.Scalar, sorted_shards: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    offsets = find_run_offsets(sorted_shards)
    packed = {name: pack_binary(values, offsets) for name, values in columns.items()}
    shards = sorted_shards[offsets[:-1]]
    return pa.table(
        {"shard": shards, "block": pa.repeat(sender, len(shards)), **packed}
    )


def _build_responses(
    senders: pa.ChunkedArray,
    keys: np.ndarray,
    offsets: np.ndarray,
    is_match: np.ndarray,
) -> pa.Table:
    match_idx = np.flatnonzero(is_match)
    offsets = np.searchsorted(match_idx, offsets)
    return pa.table(
        {"block": senders, "keys": pack_binary(keys[match_idx], offsets)}
    ).filter(np.diff(offsets) > 0)
