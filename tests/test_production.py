"""Tests for consumption, write-offs and item link traversal."""

from __future__ import annotations

import pytest

from shelfcast.plans import items
from tests.comparison import values
from tests.tables import day, read_table


def use(
    use_date: str,
    qty: float,
    item_id: int = 1,
    entity_type: int = 1,
    operation_code: int = 1,
) -> dict:
    type_fields = {"entity_type": entity_type, "operation_code": operation_code}
    return {
        "store_id": 1,
        "item_id": item_id,
        "use_date": day(use_date),
        "qty": qty,
    } | type_fields


def link(entity_id: int, item_id: int, coeff: float = 1.0) -> dict:
    catalog_fields = {"link_kind": "catalog", "catalog_type": 1, "store_id": 1}
    return catalog_fields | {
        "entity_id": entity_id,
        "item_id": item_id,
        "replacement_coeff": coeff,
    }


def test_item_root_parents_resolves_deep_hierarchies_and_flags_cycles(spark, chain):
    edges = [(child, child + 1) for child in range(1, 131)]
    edges += [(200, 201), (201, 202), (202, 203), (203, 201), (300, 300)]
    data_dir = chain(
        item_links=[
            {"link_kind": "parent", "entity_id": child, "item_id": parent}
            for child, parent in edges
        ]
    )
    assert values(
        items.item_root_parents(spark, data_dir), "item_id", "root_id", "hops", "cyclic"
    ) == [
        *((child, 131, 131 - child, False) for child in range(1, 131)),
        *((child, None, None, True) for child in (200, 201, 202, 203, 300)),
    ]
