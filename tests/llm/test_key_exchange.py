"""Tests for how the key exchange's shuffle cost scales with the number of blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfcast.llm.key_exchange import Exchange, duplicate_keys_query


def test_shuffle_bytes_per_key_stay_bounded_up_to_millions_of_blocks():
    hashes = np.sort(
        np.random.default_rng(1).integers(1 << 64, size=1_000_000, dtype=np.uint64)
    )
    for num_blocks in (100, 5_000, 16_384, 500_000, 17_000_000):
        exchange = Exchange.between(num_blocks)
        messages = exchange.messages(
            pa.scalar(0), exchange.shard_of(hashes), keys=hashes.astype(np.uint32)
        )
        assert len(messages) < len(hashes) / 60
        assert messages.nbytes < 6.5 * len(hashes)


def test_hot_key_is_sent_twice_per_relay_group_and_reported_to_all_blocks(spark):
    exchange = Exchange(blocks=34, team=6)
    query = duplicate_keys_query(np.uint32)
    hot_key = np.uint32(99)
    message_tables = [
        exchange.messages(
            pa.scalar(block),
            np.array([block // 2, 33]),
            keys=np.array([block, hot_key], np.uint32),
        )
        for block in range(34)
    ]
    messages = spark.createDataFrame(
        pa.concat_tables(message_tables), exchange.fields(query)
    )
    shard_rows = exchange.relayed(messages, query).where("shard = 33").collect()
    assert [row["keys"] for row in shard_rows] == [2 * hot_key.tobytes()] * 6
    assert sorted(exchange.answers(messages, query).collect()) == [
        (block, hot_key.tobytes()) for block in range(34)
    ]
