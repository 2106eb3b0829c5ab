"""Tests for saved tables, published CSV output and the shared scratch directory."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.actions import run_concurrently
from shelfcast.storage import saved_table
from shelfcast.storage.scratch import get_shared_dir, working_tables
from shelfcast.storage.workspace import Workspace
from tests.comparison import values
from tests.stops import stopped_before_saving


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "store_id long, note string"
    )


@pytest.fixture
def notes(spark, out_dir):
    """Return a factory that reopens the notes table, as a new run would."""
    return lambda: Workspace(spark, out_dir).store_table("notes")


def test_partial_replace_preserves_other_partitions_and_old_files(rows, notes):
    notes().replace(rows((1, "a"), (2, "a"), (-3, "a")))
    snapshot_df = notes().read()
    notes().replace(rows((1, "b")), [1, 2])
    notes().append(rows((1, "c")))

    assert values(notes().read(), "store_id", "note") == [(-3, "a"), (1, "b"), (1, "c")]
    assert values(snapshot_df, "note") == ["a", "a", "a"]
    assert sorted(Path(folder).name for folder in notes().superseded_folders()) == [
        "store_id=1",
        "store_id=2",
    ]


def test_read_does_not_require_format_or_partition_column(spark, rows, out_dir):
    Workspace(spark, out_dir).table("notes", "store_id", file_format="csv").replace(
        rows((1, "a"))
    )
    reopened_table = Workspace(spark, out_dir).table("notes")
    assert reopened_table.superseded_folders() == []
    assert values(reopened_table.read(), "store_id", "note") == [(1, "a")]


def test_uncommitted_write_is_not_visible(rows, notes):
    notes().replace(rows((1, "a")))
    with stopped_before_saving("notes"):
        notes().replace(rows((1, "b"), (2, "b")))
    assert values(notes().read(), "store_id", "note") == [(1, "a")]


def test_stale_writer_cannot_overwrite_concurrent_commit(rows, notes):
    stale_writer, concurrent_writer = notes(), notes()
    concurrent_writer.replace(rows((1, "quick")), [1])
    with pytest.raises(FileExistsError):
        stale_writer.replace(rows((2, "slow")), [2])
    assert values(notes().read(), "note") == ["quick"]


def test_replace_rejects_rows_outside_target_partitions(rows, notes):
    with pytest.raises(ValueError, match="not being replaced"):
        notes().replace(rows((1, "a"), (2, "a")), [1])
    with pytest.raises(FileNotFoundError):
        notes().read()


def test_csv_overwrite_replaces_only_partitions_in_input(spark, rows, out_dir):
    csv_table = Workspace(spark, out_dir).table("notes", "store_id", file_format="csv")
    csv_table.overwrite(rows((57, "old"), (57, "older"), (571, "old")))
    for _ in range(2):
        csv_table.overwrite(rows((57, "новая")))
    assert values(csv_table.read(), "store_id", "note") == [(57, "новая"), (571, "old")]
    [csv_path] = Path(*csv_table.current_folders([57])).glob("*.csv")
    assert csv_path.read_text("utf-8") == "note\nновая\n"


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text(' ,;"\\\r\n\t#я😀', max_size=5), min_size=150, max_size=150
    )
)
def test_csv_round_trip_preserves_special_characters(spark, texts):
    df = spark.createDataFrame(
        [(1, *row) for row in enumerate(texts)], "store_id long, seq long, note string"
    )
    csv_table = Workspace(spark).table("notes", "store_id", file_format="csv")
    csv_table.overwrite(df)
    assert values(csv_table.read(), "seq", "note") == [
        (seq, text or None) for seq, text in enumerate(texts)
    ]


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_update_keys_and_compact_without_rewriting_large_initial_load(
    spark, notes, monkeypatch
):
    monkeypatch.setattr(saved_table, "MAX_PIECES", 3)
    items_df = spark.range(50_000).selectExpr(
        "1L AS store_id", "id AS item_id", "xxhash64(id) AS value"
    )
    notes().upsert(items_df, ["item_id"])
    [initial_folder] = notes().current_folders()
    for value in range(5):
        notes().upsert(
            items_df.where("item_id < 2").selectExpr(
                "store_id", "item_id", f"{value}L AS value"
            ),
            ["item_id"],
        )
    assert (
        initial_folder in notes().current_folders()
        and len(notes().current_folders()) <= 3
    )
    assert values(notes().read().where("item_id < 2"), "value") == [4, 4]
    assert notes().read().count() == 50_000


def test_random_upserts_keep_latest_value_per_key(spark, notes, monkeypatch):
    monkeypatch.setattr(saved_table, "MAX_PIECES", 4)
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        updates = {
            (rng.randrange(3), rng.choice([None, *range(6)])): batch_id
            for _ in range(rng.randint(1, 6))
        }
        rows = [(*key, value) for key, value in updates.items()]
        notes().upsert(
            spark.createDataFrame(rows, "store_id long, item_id long, value long"),
            ["store_id", "item_id"],
        )
        expected |= updates
    actual = notes().read().collect()
    assert (
        len(actual) == len(expected)
        and {(store_id, item_id): value for store_id, item_id, value in actual}
        == expected
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        paths = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
