"""Repair the roles of conversations at the least cost, and render them.

A legal conversation is one that an automaton accepts: perhaps a system turn, then user and assistant in
turn. Each given turn is kept, given another role or merged into the turn before it, and empty
turns may be put in between; each of these has a cost. Dynamic programming finds the cheapest choice.

The state after a turn is the role of the last turn, so what a stretch of turns costs is a small
table from the state before it to the state after it, and tables of neighbouring stretches combine. A
conversation of any length is therefore cut into stretches of a fixed number of turns: each is costed by itself, the tables
decide where each stretch begins and ends, and each stretch is then repaired by itself. The tables of a very
long conversation combine in levels. No task holds more than one stretch of turns, or as many tables, of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapframe.llm.common import broadcast_if_small
from lapframe.warehouse.storage import freeze

ROLES = ["system", "user", "assistant"]
#: States: the role of the last turn, or the start.
START = len(ROLES)
#: Roles that may follow each state, and the states in which a conversation may end.
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
ENDS = (1, 2, START)
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
#: Turns in one stretch.
STRETCH = 1_000
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}


def _insertions(state: int, role: int) -> tuple[int, ...]:
    """Roles of the fewest empty turns that let ``role`` follow ``state``."""
    paths = [(state, ())]
    for at, path in paths:
        if role in FOLLOWS[at]:
            return path
        if len(path) < len(ROLES):
            paths += [(r, (*path, r)) for r in FOLLOWS[at]]
    return (-1,)


def _options(role: int) -> tuple[np.ndarray, dict[tuple[int, int], tuple[bool, tuple[int, ...]]]]:
    """For a turn of a role (-1: unknown): cost from state to state, and how (merged?, inserted roles)."""
    costs, how = np.full((START + 1, START + 1), np.inf), {}
    for state in range(START + 1):
        for new in range(START):
            inserted = _insertions(state, new)
            ways = [(MERGE, True, ())] if state == new else []
            if inserted != (-1,):
                ways.append((INSERT * len(inserted), False, inserted))
            if ways:
                cost, merged, inserted = min(ways)
                costs[state, new] = cost + (RELABEL if role != new else 0)
                how[state, new] = (merged, inserted)
    return costs, how


#: The above for every role, so that no turn computes it again.
OPTIONS = {role: _options(role) for role in range(-1, START)}


def _after(before: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Combine two cost tables: the cheapest way through any state in between."""
    return (before[:, :, None] + step[None, :, :]).min(axis=1)


NOTHING = np.where(np.eye(START + 1, dtype=bool), 0.0, np.inf)


def stretch_costs(roles: list[int]) -> np.ndarray:
    """Cost table of a stretch of turns."""
    return reduce(_after, (OPTIONS[r][0] for r in roles), NOTHING)


def _cheapest(steps: list[np.ndarray], first: int, lasts: tuple[int, ...]) -> list[int]:
    """States between the steps on the cheapest way from ``first`` to one of ``lasts``; ties to the smaller."""
    costs = [NOTHING[first]]
    for step in steps:
        costs.append((costs[-1][:, None] + step).min(axis=0))
    states = [min(lasts, key=lambda s: (costs[-1][s], s))]
    for cost, step in zip(costs[-2::-1], steps[::-1]):
        states.append(int(np.argmin(cost + step[:, states[-1]])))
    return states[::-1]


def repair_stretch(roles: list[int], first: int, last: int) -> list[tuple[int, bool, tuple[int, ...]]]:
    """Per turn: its new role, whether it is merged into the one before, and the roles inserted before it.

    A negative ``last`` stands for any state in which a conversation may end.
    """
    states = _cheapest([OPTIONS[r][0] for r in roles], first, ENDS if last < 0 else (last,))
    return [(new, *OPTIONS[r][1][state, new]) for r, state, new in zip(roles, states, states[1:])]


def cut_stretches(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``chat``, ``stretch`` (number, from 0) and ``given``: its turns in order, at most ``stretch`` different ones.

    ``turns`` has ``chat`` and ``given``. They are sorted across tasks, and a turn's rank is its place in its task's
    part plus the turns in the parts before.
    """
    in_order = freeze(turns.distinct().orderBy("chat", "given")).withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    parts = in_order.groupBy("chat", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("chat").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("chat", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    ranked = in_order.join(broadcast_if_small(shifts), ["chat", "part"]).select(
        "chat", "given", F.floor((F.col("at") + F.col("shift")) / stretch).alias("stretch")
    )
    return ranked.groupBy("chat", "stretch").agg(F.sort_array(F.collect_list("given")).alias("given"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _combined(tables: pd.Series) -> pd.Series:
    """One cost table for neighbouring stretches."""
    return tables.map(lambda held: reduce(_after, (np.reshape(t, NOTHING.shape) for t in held), NOTHING).ravel())


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states(tables: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """States between neighbouring stretches on the cheapest way; a negative last one stands for any end."""
    rows = zip(tables, first, last)
    return pd.Series([_cheapest([np.reshape(t, NOTHING.shape) for t in held], a, ENDS if b < 0 else (b,)) for held, a, b in rows], dtype=object)


def stretch_borders(tables: DataFrame, most: int = STRETCH) -> DataFrame:
    """``chat``, ``stretch`` and the states ``first`` and ``last`` that it lies between on the cheapest way.

    ``tables`` has ``chat``, ``stretch`` (numbered from 0) and ``costs``. Up to ``most`` neighbouring tables combine
    into one of a higher level; the borders found there bound those within.
    """
    held = F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("held")
    blocks = tables.groupBy("chat", F.floor(F.col("stretch") / most).alias("block")).agg(held)
    if (tables.agg(F.max("stretch")).first()[0] or 0) < most:
        bounded = blocks.withColumns({"from": F.lit(START), "to": F.lit(-1)})
    else:
        blocks = freeze(blocks)
        above = stretch_borders(freeze(blocks.select("chat", F.col("block").alias("stretch"), _combined("held.costs").alias("costs"))), most)
        bounded = blocks.join(above.select("chat", F.col("stretch").alias("block"), F.col("first").alias("from"), F.col("last").alias("to")), ["chat", "block"])
    states = bounded.select("chat", "held", _states("held.costs", "from", "to").alias("states"))
    return states.select("chat", "states", F.posexplode("held.stretch").alias("i", "stretch")).select(
        "chat", "stretch", F.get("states", F.col("i")).alias("first"), F.get("states", F.col("i") + 1).alias("last")
    )


def repair_conversations(conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per turn of the repaired conversations, inserted ones included, and its rendered ``piece``.

    Columns: ``conv_id``, ``turn`` (given number), ``part`` (order among the rows of one number), ``given_role``
    (NULL if inserted), ``role``, ``action`` (keep, relabel, merge or insert; a merged turn may have a new
    role too) and ``piece``. The pieces of a conversation, joined in order, are its text, in which each turn reads
    ``<|role|>``, a line break, its text and a line break; merged texts stand on lines of their own.

    Turns are ordered by number, then role and text; exact repeats count once. NULL numbers come
    first, a NULL text is empty, and a NULL or unknown role costs as much as a relabel. Rows with a
    NULL ``conv_id`` form one conversation.
    """
    name = F.lower(F.trim("role"))
    aliases = F.create_map(*(F.lit(x) for pair in ALIASES.items() for x in pair))
    known = F.array_position(F.array(*map(F.lit, ROLES)), F.coalesce(aliases[name], name))
    turn = F.struct("turn", F.coalesce(known, F.lit(0)).cast("int").alias("number"), F.coalesce("text", F.lit("")).alias("text"), "role")
    chat = F.struct(F.col("conv_id")).alias("chat")
    turns = conversations.select(chat, turn.alias("given"))
    sizes = turns.groupBy("chat").agg(F.count("*").alias("n"))
    long = broadcast_if_small(sizes.filter(F.col("n") > stretch).select("chat"))
    # Most conversations fit in one stretch. It begins at the start and ends anywhere legal, so it needs no cost table.
    short = turns.join(long, "chat", "left_anti").groupBy("chat").agg(F.sort_array(F.collect_set("given")).alias("given"))
    bounded = short.select("chat", "given", F.lit(START).alias("first"), F.lit(-1).alias("last"), F.lit(0).cast("long").alias("part"))
    if not long.isEmpty():
        bounded = bounded.unionByName(_bounded_stretches(turns.join(long, "chat", "left_semi"), stretch))
    schema = "array<struct<turn:bigint,part:int,given_role:string,role:string,action:string,piece:string>>"

    @F.pandas_udf(schema)
    def repaired(given: pd.Series, first: pd.Series, last: pd.Series, part: pd.Series) -> pd.Series:
        return pd.Series([list(rendered(*row)) for row in zip(given, first, last, part)])

    rows = bounded.select("chat.conv_id", F.explode(repaired(_as_json(), "first", "last", "part")).alias("turn"))
    return rows.select("conv_id", "turn.*")


def _as_json() -> Column:
    """The turns of a stretch as text, the form in which workers take them."""
    return F.to_json("given", {"ignoreNullFields": "false"})


def _bounded_stretches(turns: DataFrame, stretch: int) -> DataFrame:
    """The stretches of long conversations with the states ``first`` and ``last`` they lie between and the first row's ``part``."""
    stretches = freeze(cut_stretches(turns, stretch))

    @F.pandas_udf("array<double>")
    def costs(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda given: stretch_costs([n - 1 for n in given]).ravel())

    @F.pandas_udf("long")
    def last_part(given: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([list(rendered(*row))[-1]["part"] for row in zip(given, first, last)], dtype="int64")

    entered = freeze(stretch_borders(freeze(stretches.select("chat", "stretch", costs("given.number").alias("costs"))), stretch))
    joined = stretches.join(entered, ["chat", "stretch"])
    # Where a stretch ends amid turns of one number, the next one counts their parts on.
    ends = stretches.select("chat", "stretch", F.get("given.turn", F.lit(0)).alias("head"), F.element_at("given.turn", -1).alias("number"))
    following = Window.partitionBy("chat").orderBy("stretch")
    goes_on = F.lead("stretch").over(following).isNotNull() & F.lead("head").over(following).eqNullSafe(F.col("number"))
    open_ends = ends.withColumn("goes_on", goes_on).filter("goes_on").select("chat", "stretch", "number")
    counted = joined.join(open_ends, ["chat", "stretch"]).select("chat", "stretch", "number", (last_part(_as_json(), "first", "last") + 1).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("chat", "number").orderBy("stretch"))
    parts = counted.select("chat", (F.col("stretch") + 1).alias("stretch"), so_far.alias("part"))
    return joined.join(parts, ["chat", "stretch"], "left").select("chat", "given", "first", "last", F.coalesce("part", F.lit(0)).alias("part"))


def rendered(given: str, first: int, last: int, part: int = 0) -> Iterator[dict]:
    """Rows of a stretch, from its turns as JSON, the states before and after it and its first row's part."""
    import json

    turns = json.loads(given)
    number = turns[0]["turn"]
    for turn, (role, merged, inserted) in zip(turns, repair_stretch([t["number"] - 1 for t in turns], first, last)):
        part, number = (part if turn["turn"] == number else 0), turn["turn"]
        for empty in inserted:
            yield {"turn": number, "part": part, "given_role": None, "role": ROLES[empty], "action": "insert", "piece": f"<|{ROLES[empty]}|>\n\n"}
            part += 1
        action = "merge" if merged else "keep" if role == turn["number"] - 1 else "relabel"
        head = "" if merged else f"<|{ROLES[role]}|>\n"
        yield {"turn": number, "part": part, "given_role": turn["role"], "role": ROLES[role], "action": action, "piece": f"{head}{turn['text']}\n"}
        part += 1
