"""Repair conversations so that users and assistants take turns, by the cheapest edits.

A sound conversation is an optional system message and then pairs of a user and an
assistant message.  A row is kept for free, given another role for 1, deleted for 2,
or preceded by a new empty message for 5.  Blank and repeated rows have to go, and a text
that breaks off costs 5 more unless it goes too.  Of equally cheap repairs, the one
whose edits (``D``, ``I``, ``K``, ``R`` for delete, insert, keep, re-role) come first in
ASCII order is taken.

The rows of all conversations lie in one order that is cut into chunks, so a very long
conversation spans many tasks.  Each chunk is solved from its end backwards: what the rest
costs from each state.  A chunk whose conversation goes on in the next one starts with a
guess, as if it ended there.  It is solved again while the next chunk reports costs that
differ from the guess by more than a constant, which changes no decision.  Then every
chunk is traced forwards from each state it may be entered in, and these traces are joined.

A null role or text is an empty one.  Rows of one turn follow each other by role and text,
and rows without a turn come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirengrid.operators.joins import freeze

CHUNK_ROWS = 100_000
DELETE, INSERT, RE_ROLE, BREAKS_OFF = 2, 5, 1, 5

# States: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user or assistant message leads to, and its role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = ("user", "user", "assistant", "user")

Costs = tuple[int, int, int, int]
Step = tuple[str, str]  # the first letter of a row's role, and its fault


def with_inserts(costs: Iterable[int]) -> Costs:
    """The costs from each state if new messages may come first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


END = with_inserts((0, 1000, 1000, 0))


def keep_or_re_role(state: int, step: Step) -> tuple[int, str, int]:
    """What a row costs if it stays after ``state``: the cost, the edit, and the next state."""
    initial, fault = step
    extra = BREAKS_OFF if fault == "truncated" else 0
    if state == START and initial == "s":
        return extra, "K", SYSTEM
    if initial == ROLE[state][0]:
        return extra, "K", NEXT[state]
    return extra + RE_ROLE, "R", NEXT[state]


def costs_before(after: Costs, step: Step) -> Costs:
    """The costs from each state before a row, given those after it."""
    found = [DELETE + cost for cost in after]
    if step[1] not in ("blank", "duplicate"):
        for state in range(4):
            cost, _, following = keep_or_re_role(state, step)
            found[state] = min(found[state], cost + after[following])
            if state == START and following == SYSTEM:
                found[state] = min(found[state], cost + RE_ROLE + after[USER])
    return with_inserts(found)


def relative(costs: Iterable[int]) -> Costs:
    """Costs without their common part."""
    costs = tuple(int(cost) for cost in costs)
    return tuple(cost - min(costs) for cost in costs)


def solve(steps: list[Step], end: Costs) -> list[Costs]:
    """The relative costs before each row, and last those after all rows."""
    found = [end]
    for step in reversed(steps):
        found.append(relative(costs_before(found[-1], step)))
    return found[::-1]


def trace(steps: list[Step], costs: list[Costs], state: int, ends: bool) -> tuple[list[tuple[str, list[str]]], int]:
    """The cheapest edits of each row from ``state`` on, first in ASCII order, with the roles of what is
    inserted or re-roled; also the last state.  If the conversation ``ends`` here, the last row also has what follows it."""
    found = []
    for step, after in zip(steps, costs[1:]):
        edits, roles, before = "", [], costs_before(after, step)
        while True:
            rest = before[state]
            if rest == DELETE + after[state]:
                edits += "D"
                break
            if rest == INSERT + before[NEXT[state]]:
                edits += "I"
                roles.append(ROLE[state])
                state = NEXT[state]
                continue
            cost, edit, following = keep_or_re_role(state, step)
            if rest != cost + after[following]:  # a system message that becomes a user's
                cost, edit, following = cost + RE_ROLE, "R", USER
            edits += edit
            if edit == "R":
                roles.append(ROLE[state])
            state = following
            break
        found.append((edits, roles))
    while ends and found and END[state]:
        found[-1] = (found[-1][0] + "I", [*found[-1][1], ROLE[state]])
        state = NEXT[state]
    return found, state


def _conversations(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[int, list[int], list[Step], bool]]:
    """The rows of each conversation in a chunk: chunk, places, steps, and whether it is the chunk's first."""
    key, chunk, places, steps, first = None, 0, [], [], True
    for frame in frames:
        for new, chunk, at, initial, fault in zip(frame["conversation"], frame["chunk"], frame["at"], frame["initial"], frame["fault"]):
            if places and new != key:
                yield chunk, places, steps, first
                places, steps, first = [], [], False
            key = new
            places.append(at)
            steps.append((initial, fault))
    if places:
        yield chunk, places, steps, first


def find_edits(steps: DataFrame) -> DataFrame:
    """(``at``, ``edits``, ``roles``) for rows (``conversation``, ``at``, ``initial``, ``fault``) that are ordered by ``at``."""
    chunks = 1 + steps.count() // CHUNK_ROWS
    dealt = steps.repartitionByRange(chunks, "at").sortWithinPartitions("at").withColumn("chunk", F.spark_partition_id())
    dealt = freeze(dealt.select("conversation", "chunk", "at", "initial", "fault"))
    choice = F.max((~F.col("fault").isin("blank", "duplicate")).cast("int"))
    ends_of = dealt.groupBy("chunk").agg(
        F.min_by("conversation", "at").alias("first"), F.max_by("conversation", "at").alias("last"), choice.alias("choice")
    )
    edges = ends_of.orderBy("chunk").collect()  # a row for each chunk
    # Chunks whose last conversation goes on, with the next chunk; those that have no other conversation; those with choices.
    following = {a["chunk"]: b["chunk"] for a, b in zip(edges, edges[1:]) if a["last"] == b["first"]}
    single = {e["chunk"] for e in edges if e["first"] == e["last"]}
    choices = {e["chunk"] for e in edges if e["choice"]}

    def run(chunks: Iterable[int], work, schema: str) -> list:
        return dealt.where(F.col("chunk").isin(list(chunks))).mapInPandas(work, schema).collect()

    guesses: dict[int, Costs] = {chunk: END for chunk in following}

    def first_costs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, _, steps, first in _conversations(frames):
            if first:
                end = guesses.get(chunk, END) if chunk in single else END
                yield pd.DataFrame([(chunk, solve(steps, end)[0])], columns=["chunk", "costs"])

    entered: dict[int, Costs] = {}
    changed = set(following.values())
    while changed:
        entered |= {row["chunk"]: relative(row["costs"]) for row in run(changed, first_costs, "chunk int, costs array<long>")}
        changed = set()
        for chunk, after in sorted(following.items(), reverse=True):
            if guesses[chunk] != entered[after]:
                guesses[chunk] = entered[after]
                if chunk in single and chunk in entered:
                    if chunk in choices:
                        changed.add(chunk)
                    else:  # nothing to decide, so the costs pass through
                        entered[chunk] = guesses[chunk]

    def last_states(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for found in _conversations(frames):
            pass
        if found:
            chunk, _, steps, _ = found
            costs = solve(steps, guesses[chunk])
            yield pd.DataFrame([(chunk, [trace(steps, costs, state, False)[1] for state in range(4)])], columns=["chunk", "states"])

    leaves = {row["chunk"]: row["states"] for row in run(following, last_states, "chunk int, states array<int>")} if following else {}
    states: dict[int, int] = {}
    for chunk, after in sorted(following.items()):
        states[after] = leaves[chunk][states.get(chunk, START) if chunk in single else START]

    def edit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def rows(own, ends: bool) -> pd.DataFrame:
            chunk, places, steps, first = own
            state = states.get(chunk, START) if first else START
            found, _ = trace(steps, solve(steps, END if ends else guesses[chunk]), state, ends)
            return pd.DataFrame({"at": places, "edits": [e for e, _ in found], "roles": [r for _, r in found]})

        last = None
        for own in _conversations(frames):
            if last:
                held.append(rows(last, True))
                size += len(held[-1])
                if size > 10_000:
                    yield pd.concat(held)
                    held, size = [], 0
            last = own
        if last:
            yield pd.concat([*held, rows(last, last[0] not in following)])

    return dealt.mapInPandas(edit, "at long, edits string, roles array<string>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) in order of ``at``, with their ``fault`` and ``edits``.

    ``roles`` has the role of each inserted message, and last the new role of the row itself if its edit is ``R``.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")}
    keyed = turns.select("conv_id", "turn", *(c.alias(name) for name, c in text.items())).withColumn("row", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "text", "row"]  # equal rows differ by their number, so many copies spread over tasks
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    ordered = freeze(ordered.withColumn("at", F.monotonically_increasing_id()))
    said = F.md5(F.concat_ws("\n", F.sha2("role", 256), "text").cast("binary"))
    firsts = ordered.groupBy("conv_id", said.alias("said")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    plain = ordered.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "at", F.substring("role", 1, 1).alias("initial"), last.alias("end")
    )
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    steps = plain.join(firsts, "at", "left").select("conversation", "at", "initial", F.coalesce(fault, F.lit("")).alias("fault"))
    steps = freeze(steps)
    return ordered.join(steps.select("at", "fault"), "at").join(find_edits(steps), "at")


def repaired_rows(role: str, text: str, edits: str, roles: Iterable[str]) -> list[tuple[str, str]]:
    """The (role, text) messages that a row and what is inserted beside it become."""
    new = iter(roles)
    found = []
    for edit in edits:
        if edit == "I":
            found.append((next(new), ""))
        elif edit != "D":
            found.append((role if edit == "K" else next(new), text))
    return found


def repair_report(repairs: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and the list of its edits, and a digest of the repaired messages.

    A digest has to see a conversation in order, so its rows stream through one task.
    """
    columns = ["conv_id", "turn", "role", "text", "fault", "edits", "roles"]
    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "at").select(columns)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None

        def result() -> tuple:
            turns = state["turns"]
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            counts = [state[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
            return (key, gaps, *counts, "".join(state["audit"]), state["digest"].hexdigest())

        for frame in frames:
            found = []
            frame = frame.astype({"conv_id": object, "turn": object})
            for new, turn, role, text, fault, edits, roles in zip(*(frame[c] for c in columns)):
                new, turn = (None if pd.isna(x) else int(x) if isinstance(x, float) else x for x in (new, turn))
                if state is None or new != key:
                    if state:
                        found.append(result())
                    key, state = new, dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
                    state |= {"turns": None, "before": None, "audit": [], "digest": hashlib.sha256(), "joint": ""}
                if turn is not None:
                    low, last, distinct = state["turns"] or (turn, None, 0)
                    state["turns"] = (low, turn, distinct + (turn != last))
                if fault:
                    state[fault] += 1
                if state["before"] is not None and state["before"] + role[:1] not in ("su", "ua", "au"):
                    state["illegal"] += 1
                state["before"] = role[:1]
                price = {"D": DELETE, "I": INSERT, "R": RE_ROLE, "K": 0}
                state["cost"] += sum(price[edit] for edit in edits) + (BREAKS_OFF if fault == "truncated" and "D" not in edits else 0)
                state["audit"].append(edits)
                for message in repaired_rows(role, text, edits, roles):
                    state["digest"].update((state["joint"] + ":".join(message)).encode())
                    state["joint"] = "\n"
            if found:
                yield pd.DataFrame(found, columns=names)
        if state:
            yield pd.DataFrame([result()], columns=names)

    kind = repairs.schema["conv_id"].dataType.simpleString()
    counts = "".join(f"{name} long, " for name in names[1:7])
    return ordered.mapInPandas(report, f"conv_id {kind}, {counts}audit string, repaired_sha256 string")
