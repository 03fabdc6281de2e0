"""Repairing the structure of chat conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn. Its rows may be blank, repeated, cut off, missing or under the
wrong role. Four edits mend it: Delete a row, Insert an empty one, Keep one,
or Rerole one, each written as its initial. The cheapest edits are found by
iterative-deepening A*: a depth-first search tries the edits in ASCII order
within a cost bound, which grows until a path is accepted. States that failed
are remembered with what they cost at least, so none is searched twice for
the same money, and the first accepted path is the answer.

Faults are found, and repaired conversations put together, by DataFrame
expressions. The search itself sees one character per row.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; a truncated row that stays adds its own

# What the repaired turns so far end with, and the role initials that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
STATES = len(FOLLOWING)

# One character per row: its role's initial, x for any other role, in capitals if it is truncated; d if it has to go.
MUST_GO, OTHER = "d", "x"
STRETCH = 8

PLAN = "cost bigint, audit string, places array<int>, roles array<string>"


def _edits(row: str, state: int) -> list[tuple[str, int, int, int]]:
    """(initial, cost, rows used up, next state) of the possible edits in ASCII order; ``row`` is empty at the end."""
    made = ASSISTANT if state == USER else USER
    insert = ("I", INSERT, 0, made)
    if not row:
        return [insert]
    if row == MUST_GO:
        return [("D", DELETE, 1, state), insert]
    extra = TRUNCATED if row.isupper() else 0
    kept = FOLLOWING[state].get(row.lower())
    keep = [("K", extra, 1, kept)] if kept is not None else []
    return [("D", DELETE, 1, state), insert, *keep, ("R", REROLE + extra, 1, made)]


EDITS = {(row, state): _edits(row, state) for row in ["", MUST_GO, *"suaxSUAX"] for state in FOLLOWING}


def _search(rows: str, start: int, least: list[int], settled: set[int]) -> str | None:
    """Initials of the first path from ``start`` that costs no more than ``least`` says, or None.

    A node is a row number times ``STATES`` plus a state. ``least`` holds what
    finishing from each node costs at least, and rises where a node fails. A
    path also ends at a ``settled`` node, whose cost is exact.
    """
    path: list[str] = []
    frames = [[start, least[start], 0, None]]
    while frames:
        frame = frames[-1]
        node, money, tried, lowest = frame
        at, state = divmod(node, STATES)
        if node in settled or (at == len(rows) and state in (NOTHING, ASSISTANT)):
            return "".join(path)
        edits = EDITS[rows[at : at + 1], state]
        if tried == len(edits):
            least[node] = max(least[node], lowest)
            frames.pop()
            if path:
                path.pop()
            continue
        initial, cost, used, after = edits[tried]
        following = (at + used) * STATES + after
        needed = cost + least[following]
        if needed <= money:
            path.append(initial)
            frames.append([following, money - cost, 0, None])
        else:  # also reached after the search below ``following`` has failed and raised its bound
            frame[2] = tried + 1
            frame[3] = needed if lowest is None else min(lowest, needed)
    return None


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Least cost of a repair and its edits' initials, the ASCII-least of equal cost; ``rows`` has a character per row.

    Costs are settled from the end in stretches, each starting from the exact
    costs behind it, so that the time grows with the number of rows and not
    with its square.
    """
    least = [0] * (len(rows) + 1) * STATES
    settled: set[int] = set()
    for begin in range((len(rows) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        end = min(begin + STRETCH, len(rows))
        bound = min(least[end * STATES : (end + 1) * STATES])
        for at in range(end - 1, begin - 1, -1):
            bound += DELETE if rows[at] == MUST_GO else TRUNCATED if rows[at].isupper() else 0
            least[at * STATES : (at + 1) * STATES] = [bound] * STATES
        nodes = range(begin * STATES, (begin + 1) * STATES)
        for node in nodes:
            while _search(rows, node, least, settled) is None:
                pass
        settled = set(nodes)
    return least[0], _search(rows, 0, least, set())


@lru_cache(100_000)
def repair_plan(rows: str) -> tuple[int, str, list[int | None], list[str | None]]:
    """Cost and initials of the edits; for each repaired turn its row (None: inserted) and new role (None: kept)."""
    cost, audit = cheapest_edits(rows)
    places, roles, at, state = [], [], 0, NOTHING
    for initial in audit:
        edit = next(e for e in EDITS[rows[at : at + 1], state] if e[0] == initial)
        if initial != "D":
            places.append(at if edit[2] else None)
            roles.append(None if initial == "K" else "assistant" if edit[3] == ASSISTANT else "user")
        at, state = at + edit[2], edit[3]
    return cost, audit, places, roles


def _plans(rows: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair_plan(r) for r in rows], columns=["cost", "audit", "places", "roles"])


def _row_code(role: Column, text: Column, seen: Column) -> Column:
    """The character that stands for a row in the search."""
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    sound = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise(OTHER)
    return F.when(blank | (seen > 1), MUST_GO).when(sound, initial).otherwise(F.upper(initial))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, their cost and the repaired turns.

    Rows go by ``turn``, missing ones first; ties by role, then text. A null
    role or text counts as one space. A row's first fault counts: blank (no
    visible character), duplicate (role and text stood before) or truncated
    (the last visible character ends no sentence). gaps are turn numbers
    missing between the first and the last; illegal are neighbours whose
    roles may not follow each other. cost and audit are those of the cheapest
    edits, repaired the turns (role, text) that they leave, none for a
    conversation of which nothing can stay. Other columns are left out.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    # Dealt by conversation first, so that the window and the grouping share one shuffle.
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    row = F.struct(
        "turn", "role", "text", "seen", _row_code(F.col("role"), F.col("text"), F.col("seen")).alias("code"), F.substring("role", 1, 1).alias("initial")
    )
    gathered = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & (F.col("seen") > 1)).alias("duplicate"),
        (F.max("turn") - F.min("turn") + 1).alias("_span"),
    )
    codes = F.array_join("rows.code", "")
    numbers = F.size(F.array_distinct(F.filter("rows.turn", lambda turn: turn.isNotNull())))
    # One character per row, also for an empty role, which may follow nothing.
    roles = F.array_join(F.transform("rows.initial", lambda i: F.when(i.isin("s", "u", "a"), i).otherwise(OTHER)), "")
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    planned = gathered.select(
        "conv_id",
        "rows",
        F.coalesce(F.col("_span") - numbers, F.lit(0)).cast("bigint").alias("gaps"),
        "blank",
        "duplicate",
        F.length(F.regexp_replace(codes, "[^A-Z]", "")).cast("bigint").alias("truncated"),
        (F.size("rows") - 1 - legal).cast("bigint").alias("illegal"),
        F.pandas_udf(_plans, PLAN)(codes).alias("plan"),
    )
    repaired = F.transform(
        F.arrays_zip("plan.places", "plan.roles"),
        lambda t: F.struct(
            F.coalesce(t["roles"], F.get("rows", t["places"])["role"]).alias("role"),
            F.coalesce(F.get("rows", t["places"])["text"], F.lit("")).alias("text"),
        ),
    )
    return planned.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit", repaired.alias("repaired")
    )
