"""End-to-end test of the weekly run: stage ordering and restart after a failure."""

from __future__ import annotations

from shelfcast.plans.state import PromoInbox
from shelfcast.plans.weekly import weekly_planning_run
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace
from tests.comparison import assert_same_rows, get_expected_rows
from tests.stops import stopped_before_saving

CHAIN_TABLES = (
    "item_master",
    "chain_baseline",
    "baseline_by_format",
    "last_promo",
    "promo_level",
    "promo_level_by_format",
    "seasonal_factors",
    "last_promo_by_type",
    "promo_level_by_type",
    "seasonal_factors_by_type",
    "discount_response",
)


def test_weekly_run_produces_same_rows_after_two_failures(
    spark, awkward_chain, out_dir
):
    workspace = Workspace(spark, out_dir)

    def has_pending_documents(store_id: int) -> bool:
        return bool(
            list(
                PromoInbox(Feeds(spark, awkward_chain), workspace, [store_id]).waiting()
            )
        )

    with stopped_before_saving("promo_episodes"):
        weekly_planning_run(spark, awkward_chain, out_dir)
    assert not any(workspace.table(name).exists() for name in CHAIN_TABLES)
    with stopped_before_saving("discount_response"):
        weekly_planning_run(spark, awkward_chain, out_dir)
    assert has_pending_documents(1354)

    summary_df = weekly_planning_run(spark, awkward_chain, out_dir)
    assert_same_rows(
        summary_df, get_expected_rows(awkward_chain, "weekly_planning_run")
    )
    assert all(workspace.table(name).exists() for name in CHAIN_TABLES)
    assert not has_pending_documents(1354)
    assert has_pending_documents(
        561
    ), "a store that is not on the planning list keeps its documents"

    single_store_df = weekly_planning_run(spark, awkward_chain, out_dir, stores=[1354])
    assert_same_rows(
        single_store_df,
        get_expected_rows(awkward_chain, "weekly_planning_run", "store_id = 1354"),
    )
