"""Lookup tables for the chain's codes. Keys must match exactly, including case and spaces; unknown keys map to null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offer label in the legacy export -> raw promotion code.
PROMO_CODE_BY_LABEL = {
    "1+1": 12,
    "2+1": 13,
    "3+1": 14,
    "4+1": 22,
    "лучшая цена": 20,
    "по карте": 1,
    "при покупке 2": 4,
    "при покупке 3": 17,
    "при покупке n шт": 16,
    "при покупке от 2-х шт": 18,
    "при покупке от n штук": 19,
    "скидка % на 2-ю шт": 15,
    "скидка 50% на 2-ую бутылк": 7,
    "удар": 2,
    "Хаммер": 5,
}

# Raw promotion code -> promotion type used in planning.
PROMO_TYPE_BY_CODE = {
    1: 6,
    2: 5,
    4: 7,
    7: 9,
    8: 5,
    9: 5,
    11: 6,
    12: 1,
    13: 2,
    14: 3,
    15: 9,
    16: 8,
    17: 8,
    18: 8,
    19: 8,
    20: 5,
    21: 10,
    22: 4,
    23: 23,
    27: 27,
    28: 28,
}

# Store format name in the workbooks -> base format.
BASE_FORMAT_BY_NAME = {
    "MaxiEuro": "MaxiEuro",
    "MaxiEuro Москва": "MaxiEuro",
    "Premium1": "Premium1",
    "Premium1 Москва": "Premium1",
    "Premium2": "Premium2",
    "Premium2 Москва": "Premium2",
    "Гурме": "Гурме",
    "Москва Лубянка": "Москва Лубянка",
    "Формат-1": "Формат-1",
    "Формат-2": "Формат-2",
    "Формат-2 Мини": "Формат-2",
    "Формат-3": "Формат-3",
    "Формат-4": "Формат-4",
    "Формат-4 Москва": "Формат-4",
    "Формат-5": "Формат-5",
    "Формат-5 Москва": "Формат-5",
    "Формат-6": "Формат-6",
    "Формат-6 Москва": "Формат-6",
    "Формат-7": "Формат-7",
}


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in mapping.items() for part in pair)), key
    )


def promo_label_to_code(label: Column | str) -> Column:
    """Map a legacy label to its raw promotion code."""
    return map_lookup(label, PROMO_CODE_BY_LABEL)


def promo_code_to_type(code: Column | str) -> Column:
    """Map a raw code to its promotion type."""
    return map_lookup(code, PROMO_TYPE_BY_CODE)


def canonical_format(name: Column | str) -> Column:
    """Map a store format name to its base format."""
    return map_lookup(name, BASE_FORMAT_BY_NAME)
