"""Synthetic conversation helpers and reference implementations of the conversation operators."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import SCHEMAS

Turns = list[tuple[str, str]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_conversations_df(
    spark: SparkSession, conversations: dict[int, Turns]
) -> DataFrame:
    rows = [
        (conv_id, *indexed_turn)
        for conv_id, turns in conversations.items()
        for indexed_turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        [(conv_id, turn, *message) for conv_id, turn, message in rows],
        SCHEMAS["conversations"],
    )


def build_reference_trie(conversations: dict[int, Turns]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the minimum conversation ID, depth, parent's minimum ID, conversation count, child count,
    leaf count, tokens saved and a hash of the IDs of conversations ending at the node.
    """
    nodes = []
    stack = [(None, 0, sorted(conversations))] if conversations else []
    while stack:
        parent, depth, conv_ids = stack.pop()
        branches = defaultdict(list)
        for conv_id in conv_ids:
            branches[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_digest = sha256(",".join(map(str, branches.pop((), []))))
        saved_tokens = (
            (len(conv_ids) - 1) * len(conversations[conv_ids[0]][depth - 1][1])
            if depth
            else 0
        )
        node = [
            conv_ids[0],
            depth,
            parent and parent[0],
            len(conv_ids),
            len(branches),
            int(not branches),
            saved_tokens,
            terminal_digest,
        ]
        nodes.append((node, parent))
        stack += [(node, depth + 1, branch) for branch in branches.values()]
    for node, parent in nodes[:0:-1]:
        parent[5:7] = parent[5] + node[5], parent[6] + node[6]
    return sorted(tuple(node) for node, _ in nodes)


def find_violations(turns: Turns) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_space_chars or (role, text) in seen:
            violations.append("duplicate" if non_space_chars else "blank")
        else:
            violations.append(None if non_space_chars[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def compute_reference_repair(turns: Turns) -> tuple[int, str, Turns]:
    """Search edit scripts in (cost, audit) order and return the cost, audit and turns of the first complete repair."""
    violations = find_violations(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, result = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in result)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, list(result)
        # Edit scripts reaching the same state share their best continuation, unless one audit is a prefix of the other.
        state = (position, role_initials[-1:], len(audit) - len(audit.rstrip("I")))
        if state in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(state)
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((4, "D", 1, []))
            if violations[position] in (None, "truncated"):
                penalty = 3 * (violations[position] == "truncated")
                edits += [
                    (3 + penalty, "R", 1, [(role, turns[position][1])])
                    for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, [turns[position]]))
        for edit_cost, opcode, step, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + opcode,
                    position + step,
                    (*result, *new_turns),
                ),
            )


def compute_reference_summary(turn_numbers: list[int | None], turns: Turns) -> tuple:
    """Return the gap count, the three violation counts, the illegal role transition count, cost, audit and digest."""
    distinct_numbers = set(turn_numbers) - {None}
    violations = find_violations(turns)
    cost, audit, result = compute_reference_repair(turns)
    return (
        (
            max(distinct_numbers) - min(distinct_numbers) + 1 - len(distinct_numbers)
            if distinct_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (prev_role, _), (next_role, _) in pairwise(turns)
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in result)),
    )
