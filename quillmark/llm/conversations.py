"""Repairing chats so that user and assistant take turns, at the least cost.

A chat may open with a system turn and goes on with pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty ones
inserted. Which edits are cheapest follows from four states: nothing yet, or the
role that spoke last. Instead of a table of all turns and states, the search
splits a chat in half, finds the cheapest state to cross the middle in from a
cost vector for either side, and goes on with both halves. A chat of many turns
is spread over tasks in blocks; the blocks are first joined by the same search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.storage import saved

#: Turns of a block: 2 to this power.
BLOCK_BITS = 16
BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

SOUND, DOOMED, TRUNCATED = range(3)
ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)

#: What a step can do: (state before, state after, cost, what tells choices with equal cost apart).
Step = list[tuple[int, int, int, str | int]]


def _next_role(state: int) -> int:
    """The state after the only user or assistant turn that may follow."""
    return ASSISTANT if state == USER else USER


@cache
def turn_step(kind: int) -> Step:
    """All that can happen to a turn, with the insertions before it. ``kind`` is 4 * fault + role (3: no known role)."""
    fault, role = divmod(kind, 4)
    extra, best = CUT_OFF if fault == TRUNCATED else 0, {}  # by the states before and after
    for before in range(4):
        state, inserted = before, ""
        while len(inserted) < 3:
            cost = INSERT * len(inserted)
            found = [(state, cost + DELETE, "D")]
            if fault != DOOMED:
                found.append((_next_role(state), cost + REROLE + extra, "R"))
                if role + 1 == (SYSTEM if role == 0 and state == START else _next_role(state)):
                    found.append((role + 1, cost + KEEP + extra, "K"))
            for after, total, edit in found:
                best.setdefault((before, after), []).append((total, inserted + edit))
            state, inserted = _next_role(state), inserted + "I"
    return [(*ends, *min(choices)) for ends, choices in best.items()]


#: After the last turn a chat must be empty or end with the assistant; insertions bring it there.
CLOSING: Step = [(START, START, 0, ""), (ASSISTANT, START, 0, ""), (USER, START, INSERT, "I"), (SYSTEM, START, 2 * INSERT, "II")]


def forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state after ``steps``: the least cost, and the alphabetical rank of its edits among all states'.

    Edits up to the same turn never begin with one another, so ranks decide whatever follows.
    """
    costs = {start: (0, 0)}
    for step in steps:
        best = {}
        for before, after, cost, choice in step:
            if before in costs:
                so_far, rank = costs[before]
                found = (so_far + cost, rank, choice)
                if after not in best or found < best[after]:
                    best[after] = found
        order = sorted(x[1:] for x in best.values())
        costs = {state: (x[0], order.index(x[1:])) for state, x in best.items()}
    return costs


def backward(steps: list[Step], end: int) -> dict[int, int]:
    """For each state before ``steps``: the least cost to reach ``end``."""
    costs = {end: 0}
    for step in reversed(steps):
        best: dict[int, int] = {}
        for before, after, cost, _ in step:
            if after in costs:
                best[before] = min(best.get(before, cost + costs[after]), cost + costs[after])
        costs = best
    return costs


def crossings(steps: list[Step], start: int, end: int) -> Iterator[int]:
    """The state after each step of the cheapest way from ``start`` to ``end``; of equals, the one whose edits come first."""
    if len(steps) < 2:
        yield from [end] * len(steps)
        return
    middle = len(steps) // 2
    ahead, behind = forward(steps[:middle], start), backward(steps[middle:], end)
    state = min((cost + behind[s], rank, s) for s, (cost, rank) in ahead.items() if s in behind)[2]
    yield from crossings(steps[:middle], start, state)
    yield from crossings(steps[middle:], state, end)


def chosen(step: Step, before: int, after: int) -> tuple[int, str | int]:
    """Cost and edits of a step between two states."""
    return next((cost, choice) for a, b, cost, choice in step if (a, b) == (before, after))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block as one step, and how many neighbours in it can't follow each other."""
    for batch in batches:
        rows = []
        for chat, block, kinds in zip(*(batch[c].to_pylist() for c in ("conv_id", "block", "kinds")), strict=True):
            steps = [turn_step(k) for k in kinds]
            step = [{"a": a, "b": b, "cost": cost, "rank": rank} for a in range(4) for b, (cost, rank) in forward(steps, a).items()]
            rows.append({"conv_id": chat, "block": block, "step": step, "illegal": _illegal(kinds), "first": kinds[0], "last": kinds[-1]})
        yield pa.RecordBatch.from_pylist(rows, SUMMARY)


def _illegal(kinds: list[int]) -> int:
    """Neighbours other than system and user, user and assistant, assistant and user."""
    return sum((a % 4, b % 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(kinds, kinds[1:], strict=False))


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a chat the states around it, and the insertions after the last one."""
    for batch in batches:
        rows = []
        for chat, blocks in zip(batch["conv_id"].to_pylist(), batch["blocks"].to_pylist(), strict=True):
            steps = [[(x["a"], x["b"], x["cost"], x["rank"]) for x in block["step"]] for block in blocks] + [CLOSING]
            states = [START, *crossings(steps, START, START)]
            cost = sum(chosen(*x)[0] for x in zip(steps, states, states[1:], strict=False))
            illegal = sum(b["illegal"] for b in blocks) + sum(_illegal([a["last"], b["first"]]) for a, b in zip(blocks, blocks[1:], strict=False))
            for i, block in enumerate(blocks):
                last = i == len(blocks) - 1
                rows.append({"conv_id": chat, "block": block["block"], "start": states[i], "end": states[i + 1], "closing": chosen(CLOSING, states[-2], START)[1] if last else "",
                             "cost": cost if last else 0, "illegal": illegal if last else 0})
        yield pa.RecordBatch.from_pylist(rows, ROUTE)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block in order. Insertions bear the place of the turn that they precede, or follow at the end."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            steps = [turn_step(k) for k in row["kinds"]]
            states, edits = [row["start"], *crossings(steps, row["start"], row["end"])], []
            choices = [chosen(*x)[1] for x in zip(steps, states, states[1:], strict=False)]
            state = row["start"]
            for place, kind, letters in [*zip(row["places"], row["kinds"], choices, strict=True), (row["places"][-1], 3, row["closing"])]:
                for edit in letters:
                    if edit != "D":
                        state = kind % 4 + 1 if edit == "K" else _next_role(state)
                    edits.append({"place": place, "number": len(edits), "edit": edit, "role": ROLES[state - 1] if edit in "RI" else None})
            rows.append({"conv_id": row["conv_id"], "block": row["block"], "edits": edits, "audit": "".join(e["edit"] for e in edits), "cost": row["cost"], "illegal": row["illegal"]})
        yield pa.RecordBatch.from_pylist(rows, EDITS)


_STEP = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32())]))
SUMMARY = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("step", _STEP), ("illegal", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
ROUTE = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("closing", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])
EDITS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("edits", pa.list_(pa.struct([("place", pa.int64()), ("number", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))),
                   ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired chats, turn by turn, and a report with one row per chat.

    ``turns`` has (conv_id, turn, role, text); other columns are ignored, as are
    rows with a null conv_id. A null role or text counts as one space. Turns
    come in the order of ``turn`` (nulls first), equals by role and text.
    Blank turns and those whose role and text came before are deleted (cost 2);
    a turn that does not end a sentence costs 5 to keep; a new role costs 1, an
    inserted empty turn 5. Of equally cheap repairs, the one whose edit
    letters sort first is made.

    Turns: (conv_id, place, number, turn, edit, role, text), ordered by place and
    number, with edit K, R, I or, for turns to leave out, D. Report: (conv_id,
    gaps, blank, duplicate, truncated, illegal, cost, audit): missing turn
    numbers, turns by their first fault, neighbours whose roles can't follow each
    other, the cost, and all edit letters. No turns give two empty tables.
    """
    held = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = saved(held.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text").withColumn("place", F.monotonically_increasing_id()))

    same = ["conv_id", "role", "digest"]
    facts = placed.select("conv_id", "turn", "place", "role", F.md5("text").alias("digest"), F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("ending"))
    repeated = facts.groupBy(same).agg(F.min("place").alias("first"), F.count("*").alias("often")).where("often > 1").drop("often")
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise("none"))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    judged = saved(facts.join(saved(repeated), same, "left").select("conv_id", "turn", "place", fault.alias("fault"), role.alias("role")))

    kind = F.col("role") + 4 * F.when(F.col("fault") == "none", SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(DOOMED)
    entries = F.sort_array(F.collect_list(F.struct("place", kind.alias("kind"))))
    blocks = saved(judged.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(entries.alias("x")).select("conv_id", "block", F.col("x.place").alias("places"), F.col("x.kind").alias("kinds")))
    summaries = blocks.mapInArrow(_summaries, "conv_id long, block long, step array<struct<a:int,b:int,cost:long,rank:int>>, illegal long, first int, last int")
    chats = summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "step", "illegal", "first", "last"))).alias("blocks"))  # a row per 65,536 turns
    routes = chats.mapInArrow(_routes, "conv_id long, block long, start int, end int, closing string, cost long, illegal long")
    scripts = saved(blocks.join(routes, ["conv_id", "block"]).mapInArrow(_edits, "conv_id long, block long, edits array<struct<place:long,number:int,edit:string,role:string>>, audit string, cost long, illegal long"))

    edits = scripts.select("conv_id", F.explode("edits").alias("e")).select("conv_id", "e.*")
    inserted = F.col("edit") == "I"
    repaired = edits.withColumnRenamed("role", "new").join(placed.drop("conv_id"), "place").select(
        "conv_id", "place", "number", F.when(~inserted, F.col("turn")).alias("turn"), "edit", F.coalesce("new", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    audits = scripts.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    return repaired, faults.join(audits, "conv_id")


def chat_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each repaired chat, written as lines of ``role:text`` without a last line end.

    A digest needs its text in order, so one task reads each chat; it keeps one turn in memory at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, digest = None, None
        for batch in batches:
            done = []
            for own, role, text in zip(batch["conv_id"].to_pylist(), batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if own == chat:
                    digest.update(b"\n")
                else:
                    done += [(chat, digest.hexdigest())] if digest else []
                    chat, digest = own, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield _digests(done)
        yield _digests([(chat, digest.hexdigest())] if digest else [])

    def _digests(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])

    lines = repaired.where("edit <> 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "place", "number")
    return lines.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
