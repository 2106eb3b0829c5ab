"""Minimum-cost conversation repair. A valid conversation has an optional leading system turn, followed by
alternating user and assistant turns, and ends with an assistant turn.

Each row is kept (K), reassigned to the user or assistant role (R), or deleted (D); empty turns can be inserted (I)
anywhere. The sequence of edit codes is the *audit* string. Cost ties go to the smallest audit string in ASCII order.

A single shortest-path search over (row, state) minimizes both. Each edge weight is packed into one integer: the cost in
the high bits, and the edit codes, right-padded with zeros, in the row's fixed-width slot in the low bits. The minimum
total weight identifies the cheapest repair with the smallest audit string, which is decoded from its low bits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tasks import stream_groups, stream_sorted_groups, text_column

FAULTS = ("blank", "duplicate", "truncated")

# A state is the previous role's initial. It maps to the allowed next initials and to the role that edits assign.
_START_STATE = ""
_ALLOWED_TRANSITIONS = {_START_STATE: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
_EXPECTED_ROLE = {_START_STATE: "user", "s": "user", "u": "assistant", "a": "user"}
_ACCEPTING_STATES = (_START_STATE, "a")
# The search only needs each row's role initial (None if unrecognized) and its fault.
_TURN_KINDS = [
    (initial, fault) for initial in ("s", "u", "a", None) for fault in (None, *FAULTS)
]
# Slot width in bytes: the row's own edit code plus up to two preceding inserts. A third insert would form a cycle.
_PLACE = 3
# Number of rows whose edit codes are packed into one integer.
WINDOW_ROWS = 64

_EDITS_SCHEMA = "conv_id long, step long, edit string, turn long, old_role string, role string, text string, fault string"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit type. Keeping a row is free, but retaining a truncated row adds the `truncated` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("an insert must cost at least 1, and no edit less than 0")

    def of(self, edit: str, fault: str | None = None) -> int:
        keeps_truncated = fault == "truncated" and edit != "D"
        return {"K": 0, "R": self.rerole, "D": self.delete, "I": self.insert}[
            edit
        ] + keeps_truncated * self.truncated


def plan_repairs(turns: DataFrame, costs: RepairCosts | None = None) -> DataFrame:
    """Return one row per edit, numbered by `step` per conversation, given `conv_id`, `turn`, `role` and `text` columns.

    Each edit has the input row's `turn`, `old_role`, `text` and `fault`, the new `role` (null if deleted), and a `cost`.
    The fault is the first that applies: blank (whitespace only), duplicate (same role and text as an earlier row), or
    truncated (no final '.', '!' or '?'). Blank and duplicate rows are always deleted. Roles match on their first letter.

    Null roles and texts are treated as empty strings. Null turns sort first, and ties on turn are broken by role and
    text. Rows with a null id form one conversation, other columns are ignored, and empty input returns no rows.

    Texts are shuffled once. Spark's sort then streams each conversation to its task twice, once to plan the edits and
    once to emit them, so a task buffers only a few bytes per row and no texts, regardless of conversation length.
    """
    costs = costs or RepairCosts()
    role, text = (
        F.coalesce(text_column(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized_df = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text
    ).repartition("conv_id")
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault_conditions = (
        last_char == "",
        F.col("copy") > 1,
        ~last_char.isin(".", "!", "?"),
    )
    two_pass_df = (
        normalized_df.withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy("conv_id", "role", "text").orderBy("turn")
            ),
        )
        .withColumn("fault", F.coalesce(*map(F.when, fault_conditions, FAULTS)))
        .withColumn("is_edited", F.explode(F.lit([False, True])))
        .sortWithinPartitions("conv_id", "is_edited", "turn", "role", "text", "copy")
        .selectExpr(
            "conv_id",
            "is_edited",
            "turn",
            "role",
            "IF(is_edited, text, NULL) AS text",
            "fault",
        )
    )
    search = EditPathSearch(costs)

    def repair_conversation(conversation: Iterator[dict]) -> Iterator[dict]:
        passes = (
            pass_rows for _, pass_rows in groupby(conversation, itemgetter("is_edited"))
        )
        audit = search.least_audit(
            bytes(encode_turn_kind(row["role"], row["fault"]) for row in next(passes))
        )
        return _generate_edit_rows(next(passes), audit, costs)

    return stream_sorted_groups(
        two_pass_df, ["conv_id"], repair_conversation, f"{_EDITS_SCHEMA}, cost long"
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations. Turn numbers are ascending, with gaps where rows were deleted."""
    return edits.where("edit != 'D'").selectExpr(
        "conv_id", "step AS turn", "role", "text"
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, repair `cost`, `audit` string and `repaired_sha256`.

    `gaps` counts missing turn numbers between the minimum and maximum, and `illegal` counts invalid role transitions
    between adjacent rows. The digest covers the repaired `role:text` lines, joined by newlines. Hashing is
    order-dependent, so each conversation streams through a single task, which buffers only the audit string.
    """

    def summarize_conversation(edit_rows: Iterator[dict]) -> Iterator[dict]:
        counts = Counter()
        audit = bytearray()
        digest = hashlib.sha256()
        prev_row, separator = None, ""
        for row in edit_rows:
            audit += row["edit"].encode()
            counts["cost"] += row["cost"]
            if row["edit"] != "D":
                digest.update(f"{separator}{row['role']}:{row['text']}".encode())
                separator = "\n"
            if row["edit"] != "I":
                counts[row["fault"]] += 1
                if prev_row is not None:
                    counts["illegal"] += prev_row["old_role"][:1] + row["old_role"][
                        :1
                    ] not in ("su", "ua", "au")
                    counts["gaps"] += prev_row["turn"] is not None and max(
                        row["turn"] - prev_row["turn"] - 1, 0
                    )
                prev_row = row
        totals = {name: counts[name] for name in _COUNT_COLUMNS}
        yield totals | {
            "conv_id": row["conv_id"],
            "audit": audit.decode(),
            "repaired_sha256": digest.hexdigest(),
        }

    fields = ", ".join(f"{name} long" for name in ("conv_id", *_COUNT_COLUMNS))
    return stream_groups(
        edits,
        ["conv_id"],
        ["step"],
        summarize_conversation,
        f"{fields}, audit string, repaired_sha256 string",
    )


def encode_turn_kind(role: str, fault: str | None) -> int:
    """Encode a row's role and fault as an index into `_TURN_KINDS` for the search."""
    return _TURN_KINDS.index(
        (role[0] if role.startswith(("s", "u", "a")) else None, fault)
    )


class EditPathSearch:
    """Shortest-path search for the optimal edit sequence under the given costs.

    From a given state, the edit codes determine the path, so paths with the same codes over a range of rows coincide.
    Later rows therefore affect earlier ones only through their cost. The search runs backwards and drops the low bits
    every `WINDOW_ROWS` rows, which keeps the integers small and the runtime linear in the number of rows.
    """

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        self._edges = [
            {
                state: list(self._edges_from(state, *kind))
                for state in _ALLOWED_TRANSITIONS
            }
            for kind in _TURN_KINDS
        ]

    def least_audit(self, kinds: Sequence[int]) -> str:
        trailing_inserts = {
            state: next(
                inserts
                for inserts, next_state in _insertion_options(state)
                if next_state in _ACCEPTING_STATES
            )
            for state in _ALLOWED_TRANSITIONS
        }
        remaining_costs, windows = {
            state: len(inserts) * self._costs.insert
            for state, inserts in trailing_inserts.items()
        }, []
        for end in range(len(kinds), 0, -WINDOW_ROWS):
            window = kinds[max(end - WINDOW_ROWS, 0) : end]
            low_bits = 8 * _PLACE * len(window)
            weights = self._least_weights(
                window,
                {state: cost << low_bits for state, cost in remaining_costs.items()},
            )
            remaining_costs = {
                state: weight >> low_bits for state, weight in weights.items()
            }
            windows.append((window, weights))

        audit, state = bytearray(), _START_STATE
        for window, weights in reversed(windows):
            padded_codes = (weights[state] % 256 ** (_PLACE * len(window))).to_bytes(
                _PLACE * len(window)
            )
            edit_codes = padded_codes.replace(b"\0", b"")
            initials = (_TURN_KINDS[kind][0] for kind in window)
            for edit in edit_codes.decode():
                state = (
                    _role_after_edit(
                        edit, state, None if edit == "I" else next(initials)
                    )
                    or state
                )[:1]
            audit += edit_codes
        return audit.decode() + trailing_inserts[state]

    def _least_weights(
        self, kinds: Sequence[int], weights: dict[str, int]
    ) -> dict[str, int]:
        """Return the minimum path weight from each state before these rows, given the weights after them."""
        low_bits = 8 * _PLACE * len(kinds)
        for shift, kind in zip(range(0, low_bits, 8 * _PLACE), reversed(kinds)):
            weights = {
                state: min(
                    [
                        (cost << low_bits) + (edit_codes << shift) + weights[next_state]
                        for cost, edit_codes, next_state in edges
                    ]
                )
                for state, edges in self._edges[kind].items()
            }
        return weights

    def _edges_from(
        self, state: str, initial: str | None, fault: str | None
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (cost, packed edit codes, next state) for each valid way to edit one row."""
        for inserts, state_after_inserts in _insertion_options(state):
            can_retain = fault not in ("blank", "duplicate")
            for edit in (
                "D"
                + "R" * can_retain
                + "K"
                * (can_retain and initial in _ALLOWED_TRANSITIONS[state_after_inserts])
            ):
                edit_codes = int.from_bytes(
                    (inserts + edit).encode().ljust(_PLACE, b"\0")
                )
                cost = len(inserts) * self._costs.insert + self._costs.of(edit, fault)
                yield cost, edit_codes, (
                    _role_after_edit(edit, state_after_inserts, initial)
                    or state_after_inserts
                )[:1]


def _insertion_options(state: str) -> Iterator[tuple[str, str]]:
    """Yield (edit codes, resulting state) for zero, one and two inserts."""
    for count in range(_PLACE):
        yield "I" * count, state
        state = _EXPECTED_ROLE[state][0]


def _role_after_edit(edit: str, state: str, role: str | None) -> str | None:
    return {"K": role, "D": None}.get(edit, _EXPECTED_ROLE[state])


def _generate_edit_rows(
    rows: Iterator[dict], audit: str, costs: RepairCosts
) -> Iterator[dict]:
    row, state = next(rows), _START_STATE
    empty_turn = {
        "conv_id": row["conv_id"],
        "turn": None,
        "role": None,
        "text": "",
        "fault": None,
    }
    for step, edit in enumerate(audit):
        source_row, row = (empty_turn, row) if edit == "I" else (row, next(rows, None))
        role = _role_after_edit(edit, state, source_row["role"])
        cost = costs.of(edit, source_row["fault"])
        yield source_row | {
            "step": step,
            "edit": edit,
            "old_role": source_row["role"],
            "role": role,
            "cost": cost,
        }
        state = (role or state)[:1]
