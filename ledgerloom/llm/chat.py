"""Repair the order of roles in conversations at the lowest cost and render them.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, beginning with the user.  Each given turn
may be kept, merged into the turn before it, relabelled, or preceded by an
inserted empty turn, each at a price; dynamic programming over the last role
finds the cheapest legal sequence.

Conversations may have any length.  Rows are range-partitioned by conversation
and turn, so a long one spans several tasks.  Each task first states, for the
conversations at its two edges, the cheapest cost between any two roles; those
few tables fix the role at which each task enters and leaves them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
#: The roles that may follow each last role.
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
NEVER = 1 << 60
BATCH_ROWS = 2000


class Costs(NamedTuple):
    """Prices of one repair; a turn without a known role is relabelled for less."""

    merge: int = 1
    relabel: int = 2
    name_unknown: int = 1
    insert: int = 3


class Step(NamedTuple):
    cost: int
    role: str
    action: str
    inserted: tuple[str, ...]


def steps(last: str, role: str | None, costs: Costs) -> list[Step]:
    """The ways to place a turn of a role after the last role, one per role it can end as."""
    found = []
    for target in ROLES:
        name = [] if target == role else ["relabel"]
        price = 0 if target == role else costs.relabel if role in ROLES else costs.name_unknown
        ways = []
        if target in NEXT[last]:
            ways.append(Step(price, target, "+".join(name) or "keep", ()))
        if target == last:
            ways.append(Step(price + costs.merge, target, "+".join([*name, "merge"]), ()))
        between = next((r for r in ("user", "assistant") if r in NEXT[last] and target in NEXT[r]), None)
        if between and target not in NEXT[last]:
            ways.append(Step(price + costs.insert, target, "+".join([*name, "insert"]), (between,)))
        if ways:
            found.append(min(ways))
    return found


class Automaton:
    """Cheapest legal role sequences for given turns."""

    def __init__(self, costs: Costs = Costs()):
        self.table = {(last, role): steps(last, role, costs) for last in STATES for role in (*ROLES, None)}

    def forward(self, roles: list[str | None], start: str) -> tuple[dict[str, int], list[dict[str, tuple[str, Step]]]]:
        """The cheapest cost to end in each role, and the way back from it."""
        cost, back = {start: 0}, []
        for role in roles:
            best: dict[str, int] = {}
            ways: dict[str, tuple[str, Step]] = {}
            for last, so_far in cost.items():
                for step in self.table[last, role if role in ROLES else None]:
                    if so_far + step.cost < best.get(step.role, NEVER):
                        best[step.role] = so_far + step.cost
                        ways[step.role] = last, step
            cost = best
            back.append(ways)
        return cost, back

    def path(self, roles: list[str | None], start: str = START, end: str | None = None) -> list[Step]:
        """One step for each turn, ending in the given role or in the cheapest."""
        cost, back = self.forward(roles, start)
        at = end or min(cost, key=lambda r: (cost[r], STATES.index(r)))
        out = []
        for ways in reversed(back):
            at, step = ways[at]
            out.append(step)
        return out[::-1]


def conversations_in(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str, list[tuple]]]:
    """(task, conversation, rows after those two columns), from batches that may cut conversations."""
    rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
    for (part, key), own in groupby(rows, key=lambda row: row[:2]):
        yield part, key, [row[2:] for row in own]


def crossings(edges: list[tuple[int, str, dict[str, dict[str, int]]]]) -> dict[tuple[int, str], tuple[str, str]]:
    """The roles at which each task enters and leaves each conversation at its edges."""
    out: dict[tuple[int, str], tuple[str, str]] = {}
    spans: dict[str, list] = {}
    for part, key, table in sorted(edges, key=lambda e: e[0]):
        spans.setdefault(key, []).append((part, table))
    for key, parts in spans.items():
        cost, back = {START: 0}, []
        for _, table in parts:
            ways = {end: min((cost[a] + table[a][end], STATES.index(a)) for a in cost if end in table[a]) for end in ROLES if any(end in table[a] for a in cost)}
            cost = {end: way[0] for end, way in ways.items()}
            back.append({end: STATES[way[1]] for end, way in ways.items()})
        at = min(cost, key=lambda r: (cost[r], STATES.index(r)))
        for (part, _), ways in zip(reversed(parts), reversed(back)):
            out[part, key] = ways[at], at
            at = ways[at]
    return out


def repaired_turns(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Per given turn: conv_id, turn, role, new_role, action, inserted, rendered.

    ``action`` is keep, merge, relabel, insert or a combination such as
    relabel+merge; ``inserted`` lists empty turns put before this one.  The
    ``rendered`` pieces of a conversation, in order, are its whole text, with
    each turn headed by its role; a merged piece continues the turn before it.

    Turns are ordered by number, then role, then text hash, nulls last.  A row
    that repeats another entirely counts once.  Unknown and null roles are
    relabelled, a null text is empty, and rows without a conv_id form one
    conversation.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    order = [F.col("key"), F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text_hash")]
    ordered = (
        turns.select("conv_id", "turn", "role", "text").distinct()
        .withColumn("key", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    automaton = Automaton(costs)

    def edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for part, key, rows in conversations_in(frames):
            last = part, key, [role for role, in rows]
            first = first or last
        out = []
        for part, key, roles in [] if last is None else [first] if first is last else [first, last]:
            out += [(part, key, a, b, cost) for a in STATES for b, cost in automaton.forward(roles, a)[0].items()]
        yield pd.DataFrame(out, columns=["part", "key", "enter", "leave", "cost"])

    found: dict[tuple[int, str], dict[str, dict[str, int]]] = {}
    # At most two conversations of each task: its first and its last.
    narrow = ordered.select("part", "key", "role")
    for row in narrow.mapInPandas(edges, "part int, key string, enter string, leave string, cost long").collect():
        found.setdefault((row.part, row.key), {}).setdefault(row.enter, {})[row.leave] = row.cost
    fixed = crossings([(part, key, table) for (part, key), table in found.items()])

    columns = ["key", "turn", "role", "new_role", "action", "inserted", "rendered"]

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for part, key, rows in conversations_in(frames):
            enter, leave = fixed.get((part, key), (START, None))
            path = automaton.path([role for _, role, _ in rows], enter, leave)
            for step, (turn, role, text) in zip(path, rows):
                out.append((key, turn, role, step.role, step.action, list(step.inserted), rendered(step, text or "")))
                if len(out) == BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        yield pd.DataFrame(out, columns=columns)

    schema = "key string, turn string, role string, new_role string, action string, inserted array<string>, rendered string"
    kinds = dict(turns.dtypes)
    texts = ordered.select("part", "key", F.col("turn").cast("string").alias("turn"), "role", "text")
    out = texts.mapInPandas(repair, schema)
    conv_id = F.when(F.col("key") != "", F.col("key")).cast(kinds["conv_id"]).alias("conv_id")
    return out.select(conv_id, F.col("turn").cast(kinds["turn"]).alias("turn"), "role", "new_role", "action", "inserted", "rendered")


def rendered(step: Step, text: str) -> str:
    """A turn's part of the conversation's text."""
    heads = "".join(f"<|{role}|>\n\n" for role in step.inserted)
    return f"{text}\n" if step.action.endswith("merge") else f"{heads}<|{step.role}|>\n{text}\n"


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation in a legal role order, rendered for training."""
    return repaired_turns(read_table(spark, root, "conversations"))
