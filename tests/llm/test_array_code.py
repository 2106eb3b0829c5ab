"""Tests for the operators' shared array utilities and the helpers that run them in Spark tasks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.tasks import map_groups, bloom_prefilter, aggregate_array_sum
from shelfcast.llm.words import tokenize_normalized, tokenize_whitespace, hash_ngrams
from shelfcast.storage.scratch import working_tables


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("aaaaab \n\x00é ", max_size=60)), st.integers(1, 7))
def test_ngram_hashes_match_iff_tokens_match(texts, length):
    token_lists = [re.findall("[^ \n]+", text or "") for text in texts]
    ngrams = [
        tuple(tokens[start : start + length])
        for tokens in token_lists
        for start in range(len(tokens) - length + 1)
    ]
    tokens = tokenize_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    hashes = hash_ngrams(tokens.hashes, length)[tokens.window_starts(length)].tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_tokenize_normalized_ignores_case_and_punctuation_across_scripts():
    tokens = tokenize_normalized(pa.array(["«Ёлка»—THE  end, 42!", "ёлка the end 42"]))
    assert tokens.hashes[:4].tolist() == tokens.hashes[4:].tolist()


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes_df = map_groups(
        df, "key", lambda group: (group["key"][:1], [len(group)]), "key long, size long"
    )
    assert sorted(sizes_df.collect()) == [(key, 2 * key + 1) for key in range(20)]


def test_aggregate_array_sum_combines_all_partitions(spark):
    def accumulate(acc, batch):
        np.add.at(acc.ravel(), batch["id"].to_numpy() % acc.size, 1)

    assert (
        aggregate_array_sum(
            spark.range(150_000, numPartitions=5), accumulate, (2, 25_000)
        )
        == 3
    ).all()


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(-20_000, 20_000), spark.range(-500, 500), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(-500, 500)) and len(candidate_ids) < 3000


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_of_path_star_and_pairs(spark, links_per_task):
    path_edges = [(node, node + 1) for node in range(-100, 200)]
    star_edges = [(2000, node) for node in range(1000, 1300)]
    pair_edges = [(node + 1, node) for node in range(3000, 3100, 2)]
    with working_tables(spark) as materialize:
        edges_df = materialize(
            spark.createDataFrame(
                path_edges + star_edges + pair_edges, "node long, other long"
            )
        )
        actual = connected_components(edges_df, materialize, links_per_task).collect()
    expected = dict.fromkeys(range(-100, 201), -100) | dict.fromkeys(
        [*range(1000, 1300), 2000], 1000
    )
    assert sorted(actual) == sorted(
        (expected | {node: node // 2 * 2 for node in range(3000, 3100)}).items()
    )
