"""Repair conversations so that their roles alternate, with the cheapest edits.

A repaired conversation is empty, or holds user and assistant turns in pairs
after at most one system turn. Every turn is kept, given another role or
deleted, and empty turns may be inserted. The best repair is a shortest path:
from each turn on, a vector of four costs tells how much the rest takes after
each state that the turns before may have left.

A conversation may be far longer than a task should hold, so it is cut where the
sorted table is. Each part first works back from a guessed vector, as if the
conversation ended there. Fix-up passes run the parts again from the vectors that
others arrived at, until all new vectors differ from known ones only by a
constant, which changes no decision. There are few such vectors, so there are few
passes, however long a conversation is. The stitched vectors then lead a forward
trace that picks, of all cheapest repairs, the one whose edits come first in the
alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litlake.llm.frames import column, stored

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The one user or assistant turn that may follow each state.
FOLLOWS = (USER, USER, ASSISTANT, USER)
# What it takes to end a conversation in each state: the turns still to insert.
ENDING = (0, 4, 2, 0)
ROLES = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
# A turn's kind is the state it leads to, or OTHER for any other role.
OTHER = 0
# Turns are coded as twice their kind, plus one if truncated; MUST_GO marks those to delete.
MUST_GO = 8


def _choices(after: tuple[int, ...], code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost of it and of all that follows, next state) for a turn met in ``state``."""
    found = [(DELETE, COSTS[DELETE] + after[state], state)]
    if code != MUST_GO:
        kind, truncated = divmod(code, 2)
        extra = truncated * TRUNCATED_COST
        if kind and (kind == FOLLOWS[state] or (kind, state) == (SYSTEM, START)):
            found.append((KEEP, COSTS[KEEP] + extra + after[kind], kind))
        found.append((REROLE, COSTS[REROLE] + extra + after[FOLLOWS[state]], FOLLOWS[state]))
    return found


def _before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """The costs in front of a turn, from those after it."""
    costs = [min(cost for _, cost, _ in _choices(after, code, state)) for state in STATES]
    # Two inserted turns lead back to the same state, so two steps reach all that is worth inserting.
    for _ in range(2):
        costs = [min(costs[state], COSTS[INSERT] + costs[FOLLOWS[state]]) for state in STATES]
    return tuple(costs)


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


def _move(after: tuple[int, ...], code: int, state: int) -> tuple[str, str, int]:
    """(edits, roles, next state) for a turn: inserted turns first, then the turn itself."""
    costs, edits, roles = _before(after, code), "", ""
    while True:
        inserted = (INSERT, COSTS[INSERT] + costs[FOLLOWS[state]], FOLLOWS[state])
        best = [c for c in (*_choices(after, code, state), inserted) if c[1] == costs[state]]
        edit, _, state = min(best)
        edits += edit
        roles += "-" if edit == DELETE else ROLES[state]
        if edit != INSERT:
            return edits, roles, state


def _tables() -> tuple[list[list[int]], list[list[list[tuple[str, str, int]]]]]:
    """For every relative cost vector that can arise: the vector before each code, and the moves."""
    vectors = [_relative(ENDING)]
    steps, moves = [], []
    for after in vectors:
        steps.append([])
        moves.append([[_move(after, code, state) for state in STATES] for code in range(MUST_GO + 1)])
        for code in range(MUST_GO + 1):
            costs = _relative(_before(after, code))
            if costs not in vectors:
                vectors.append(costs)
            steps[-1].append(vectors.index(costs))
    return steps, moves


STEPS, MOVES = _tables()
# The vector of a conversation's end, also the first guess for every cut.
END_VECTOR = 0


def _vectors_after(codes: list[int], vector: int) -> tuple[list[int], int]:
    """The cost vector after each turn, and the one before the first."""
    after = []
    for code in reversed(codes):
        after.append(vector)
        vector = STEPS[vector][code]
    return after[::-1], vector


def _trace(codes: list[int], vector: int, state: int) -> tuple[list[str], list[str], int]:
    edits, roles = [], []
    for code, after in zip(codes, _vectors_after(codes, vector)[0]):
        more_edits, more_roles, state = MOVES[after][code][state]
        edits.append(more_edits)
        roles.append(more_roles)
    return edits, roles, state


def _conversations(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A part's turns in order, and where its conversations begin, with the end as last entry."""
    table = table.sort_by("place").combine_chunks()
    number = table.column("conv_id").combine_chunks().dictionary_encode("encode")
    number = number.indices.to_numpy() if isinstance(number, pa.DictionaryArray) else number.chunk(0).indices.to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1, [len(number)]])


class Cut(NamedTuple):
    """What a part of the sorted turns has to know of the parts beside it."""

    state: int = START
    # The last turn's kind in the part before, if the conversation began there.
    kind_before: int | None = None
    vector_after: int = END_VECTOR
    goes_on: bool = False


EDGE_RUNS = "part long, last boolean, vector int, before int, exits array<int>"


def _edge_runs(vectors: list[int]):
    """(part, last, codes) rows, each run from all ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [("part", pa.int64()), ("last", pa.bool_()), ("vector", pa.int32()), ("before", pa.int32()), ("exits", pa.list_(pa.int32()))]
        for batch in batches:
            for row in batch.to_pylist():
                found = [
                    {"part": row["part"], "last": row["last"], "vector": vector, "before": _vectors_after(row["codes"], vector)[1],
                     "exits": [_trace(row["codes"], vector, state)[2] for state in STATES]}
                    for vector in vectors
                ]
                yield pa.RecordBatch.from_pylist(found, pa.schema(types))

    return run


def _cuts(turns: DataFrame) -> dict[int, Cut]:
    """What each part has to know; only one small row per part and vector reaches the driver."""
    edge = lambda pick, name: pick(F.struct(F.col("conv_id").alias("id"), "kind"), F.col("place")).alias(name)
    edges = stored(turns.groupBy("part").agg(edge(F.min_by, "first"), edge(F.max_by, "last")), "part-edges")
    parts = sorted(edges.collect(), key=lambda row: row["part"])
    joined = {a["part"]: b["part"] for a, b in zip(parts, parts[1:]) if a["last"]["id"] == b["first"]["id"]}
    if not joined:
        return {row["part"]: Cut() for row in parts}
    # The codes of a part's first and last conversation, in one array each.
    ends = edges.select("part", F.explode(F.array(
        F.struct(F.lit(False).alias("last"), F.col("first.id").alias("id")), F.struct(F.lit(True).alias("last"), F.col("last.id").alias("id")),
    )).alias("end")).select(F.col("part").alias("end_part"), "end.last", "end.id")
    rows = turns.join(ends, (F.col("part") == F.col("end_part")) & F.col("conv_id").eqNullSafe(F.col("id")))
    codes = F.array_sort(F.collect_list(F.struct("place", "code")))["code"]
    rows = stored(rows.groupBy("part", "last").agg(codes.alias("codes")), "cut-conversations")
    runs, known, new = {}, {END_VECTOR}, {END_VECTOR}
    while new:
        for row in rows.mapInArrow(_edge_runs(sorted(new)), EDGE_RUNS).collect():
            runs[row["part"], row["last"], row["vector"]] = row["before"], row["exits"]
        new = {before for before, _ in runs.values()} - known
        known |= new
    whole = {row["part"]: row["first"]["id"] == row["last"]["id"] for row in parts}
    after = {row["part"]: END_VECTOR for row in parts}
    for part, later in reversed(joined.items()):
        after[part] = runs[later, False, after[later] if whole[later] else END_VECTOR][0]
    state = {row["part"]: START for row in parts}
    for part, later in joined.items():
        state[later] = runs[part, True, after[part]][1][state[part] if whole[part] else START]
    kinds = {joined[row["part"]]: row["last"]["kind"] for row in parts if row["part"] in joined}
    return {part: Cut(state[part], kinds.get(part), after[part], part in joined) for part in after}


TRACED = "place long, fault string, edits string, roles string, out_of_turn boolean"
IN_TURN = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _tracer(cuts):
    """The edits of every turn of a part."""

    def trace(table: pa.Table) -> pa.Table:
        table, starts = _conversations(table)
        cut = cuts.value[table.column("part")[0].as_py()]
        codes, kinds = table.column("code").to_pylist(), table.column("kind").to_pylist()
        edits, roles, out_of_turn = [], [], []
        for at, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            last = at == len(starts) - 2
            more, more_roles, state = _trace(codes[a:b], cut.vector_after if last else END_VECTOR, START if at else cut.state)
            if not (last and cut.goes_on):
                while ENDING[state]:
                    state = FOLLOWS[state]
                    more[-1] += INSERT
                    more_roles[-1] += ROLES[state]
            edits += more
            roles += more_roles
            previous = [None if at else cut.kind_before, *kinds[a:b - 1]]
            out_of_turn += [p is not None and (p, k) not in IN_TURN for p, k in zip(previous, kinds[a:b])]
        return pa.table({"place": table.column("place"), "fault": table.column("fault"), "edits": edits, "roles": roles, "out_of_turn": out_of_turn})

    return trace


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of the cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text. Returns conv_id; place and step,
    which order the edits; edit (D, I, K or R); turn; fault (blank, duplicate,
    truncated or null) and out_of_turn of the edited turn; role and text after the
    edit; and cost. Inserted turns have empty text and null turn, and neither
    fault nor out_of_turn. Deleted turns keep their role and text.

    Turns go by their number, a null one first, and those of the same number by
    role and text. A null text is blank. A null role is an unknown one. Turns with a null
    conv_id form one conversation. Only the first of equal turns stays. An empty
    table gives no rows. Other columns are ignored.
    """
    ordered = turns.select(*[column(c).alias(c) for c in ("conv_id", "turn", "role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ordered.columns]
    # The drawn number deals turns that are equal in everything over several parts.
    ordered = ordered.withColumn("draw", F.rand(1)).repartitionByRange(*order, "draw").sortWithinPartitions(*order)
    ordered = stored(ordered.drop("draw").withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    kind = F.coalesce(*[F.when(initial == letter, k) for k, letter in ROLES.items()], F.lit(OTHER))
    facts = ordered.select(
        "conv_id", "place", F.shiftright("place", 33).alias("part"), kind.alias("kind"), (visible == "").alias("blank"),
        (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("truncated"), "role", F.md5("text").alias("digest"),
    )
    firsts = facts.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    facts = facts.join(firsts.select("place", F.lit(True).alias("is_first")), "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    code = F.when(fault.isin("blank", "duplicate"), MUST_GO).otherwise(F.col("kind") * 2 + F.col("truncated").cast("int"))
    facts = stored(facts.select("conv_id", "place", "part", "kind", fault.alias("fault"), code.alias("code")), "turn-faults")

    cuts = turns.sparkSession.sparkContext.broadcast(_cuts(facts))
    traced = facts.groupBy("part").applyInArrow(_tracer(cuts), TRACED)
    edited = ordered.join(traced, "place")
    edited = edited.withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edits"))))
    edit, role = F.substring("edits", F.col("step"), F.lit(1)), F.substring("roles", F.col("step"), F.lit(1))
    edited = edited.withColumns({"edit": edit, "new_role": F.when(role == "u", "user").when(role == "a", "assistant")})
    inserted = F.col("edit") == INSERT
    costs = F.coalesce(*[F.when(F.col("edit") == e, cost) for e, cost in COSTS.items()])
    fault_cost = F.when((F.col("fault") == "truncated") & F.col("edit").isin(KEEP, REROLE), TRUNCATED_COST).otherwise(0)
    return edited.select(
        "conv_id", "place", "step", "edit", F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("fault")).alias("fault"), (~inserted & F.col("out_of_turn")).alias("out_of_turn"),
        F.when(F.col("edit").isin(INSERT, REROLE), F.col("new_role")).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), (costs + fault_cost).cast("long").alias("cost"),
    )


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _digested(schema: pa.Schema):
    """(conv_id, edit, line) rows in order to one audit and text digest per conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, lines, any_line = None, [], hashlib.sha256(), False
        done: list[tuple] = []
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
        for batch in batches:
            for conv_id, edit, line in zip(*[c.to_pylist() for c in batch.columns]):
                if current != (conv_id,):
                    if current:
                        done.append((*current, "".join(audit), lines.hexdigest()))
                    current, audit, lines, any_line = (conv_id,), [], hashlib.sha256(), False
                audit.append(edit)
                if edit != DELETE:
                    lines.update((b"\n" if any_line else b"") + line.encode())
                    any_line = True
            if done:
                yield rows()
                done = []
        if current:
            done.append((*current, "".join(audit), lines.hexdigest()))
            yield rows()

    return digest


def summarise_repairs(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What ``repair_conversations`` found and did, one row per distinct ``conv_id`` of ``conv_ids``.

    gaps counts the numbers missing between the first and the last turn; blank,
    duplicate and truncated count faults; illegal counts turns whose role can't
    follow the one before. audit joins the edits. repaired_sha256 is the SHA-256
    of the repaired ``role:text`` lines. A digest reads its conversation in one go, so
    one task streams each conversation, holding only its audit. A conversation
    without turns has zeros, an empty audit and the digest of no text.
    """
    repaired = stored(repaired, "conversation-edits")
    present = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(present, F.lit(0)).cast("long").alias("gaps"), fault("blank"), fault("duplicate"), fault("truncated"),
        F.count_if("out_of_turn").alias("illegal"), F.sum("cost").alias("cost"),
    )
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = repaired.select("conv_id", "place", "step", "edit", line.alias("line")).repartition("conv_id")
    lines = lines.sortWithinPartitions("conv_id", "place", "step").select("conv_id", "edit", "line")
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string"
    arrow = repaired.sparkSession.createDataFrame([], schema).toArrow().schema
    digests = lines.mapInArrow(_digested(arrow), schema).withColumnRenamed("conv_id", "digest_id")
    found = counts.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id"))).drop("digest_id").withColumnRenamed("conv_id", "found_id")
    listed = conv_ids.select(column("conv_id").alias("conv_id")).distinct()
    listed = listed.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    return listed.fillna(0, COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
