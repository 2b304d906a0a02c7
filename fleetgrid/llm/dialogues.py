"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn.  Which edits are cheapest follows from a
table of costs with a row for each turn: what the rest costs from each state of
the conversation.  The table is filled backwards but read forwards.  So the
backward walk keeps its rows only at checkpoints, with some turns' kinds between
them, and the forward walk fills each block again when it gets there.  Blocks
grow towards the start: both their number and the longest one grow as the square
root of the conversation.

Turns reach both walks in order as a stream, and a walk holds one block of
kinds, never a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm.common import saved

WHITE = " \t\n\v\f\r"

# What each edit costs; a turn that is kept or gets another role costs TRUNCATED more if its text breaks off.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# States: nothing yet, after a system's, a user's, an assistant's turn.  From each, the role that an inserted
# turn or a turn with a new role takes, the state that it leads to, and the state that each kept role leads to.
ROLE = ("user", "user", "assistant", "user")
NEXT = (2, 2, 3, 2)
KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})  # by place in INITIALS
INITIALS = "sua"
END = (0, 2 * INSERT, INSERT, 0)  # costs after the last turn


def _choices(kind: int, state: int, after: tuple) -> list[tuple[int, str, int]]:
    """Cost of the rest, edit and next state, for each way to use a turn; edits in ASCII order."""
    initial, fault = divmod(kind, 3)
    found = [(DELETE + after[state], "D", state)]
    if fault < 2:
        if (kept := KEPT[state].get(initial)) is not None:
            found.append((fault * TRUNCATED + after[kept], "K", kept))
        found.append((fault * TRUNCATED + REROLE + after[NEXT[state]], "R", NEXT[state]))
    return found


def costs_before(kind: int, after: tuple) -> tuple:
    """Costs from each state with this turn still to come, from the costs after it."""
    costs = [min(_choices(kind, state, after))[0] for state in range(4)]
    for _ in range(2):  # up to two turns inserted before it
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def walk(kinds: bytes, after: tuple, state: int) -> tuple[list[str], int]:
    """The ASCII-least cheapest edits of a block, those of each turn in one text, and the state after it."""
    costs = [after]
    for kind in reversed(kinds):
        costs.append(costs_before(kind, costs[-1]))
    costs.reverse()
    edits = []
    for kind, before, later in zip(kinds, costs, costs[1:]):
        done = ""
        while not done or done[-1] == "I":
            choices = _choices(kind, state, later) + [(INSERT + before[NEXT[state]], "I", NEXT[state])]
            _, edit, state = min((c for c in choices if c[0] == before[state]), key=lambda c: c[1])
            done += edit
        edits.append(done)
    return edits, state


def _checkpoints(first_block: int):
    """The backward walk: turns come last first; a row for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks, kinds, after, costs, place = object(), 0, bytearray(), END, END, 0
        for batch in batches:
            found = []
            for conversation, at, kind in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "kind"))):
                if conversation != current or len(kinds) == first_block * blocks:
                    if kinds:
                        found.append((current, place, bytes(reversed(kinds)), after))
                    blocks, costs = (blocks + 1, costs) if conversation == current else (1, END)
                    current, after, kinds = conversation, costs, bytearray()
                kinds.append(kind)
                costs, place = costs_before(kind, costs), at
            yield _block_rows(found, batch)
        if kinds:
            yield _block_rows([(current, place, bytes(reversed(kinds)), after)], batch)
    return run


def _block_rows(found: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    kinds = (like.schema.field("conv_id").type, pa.int64(), pa.binary(), pa.list_(pa.int64()))
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "kinds", "after"])


EDIT_COLUMNS = ("conv_id", "turn", "was", "fault", "edit", "role", "text")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forward walk: each block's kinds come just before its turns."""
    current, state, edits, ends = object(), 0, iter(()), False
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            conversation, turn, text = row["conv_id"], row["turn"], row["text"]
            if row["kinds"] is not None:
                if conversation != current:
                    current, state = conversation, 0
                start = state
                block, state = walk(row["kinds"], tuple(row["after"]), state)
                edits, at = iter(block), start
                continue
            for edit in next(edits):
                if edit == "I":
                    rows.append((conversation, None, None, None, edit, ROLE[at], ""))
                    at = NEXT[at]
                elif edit == "D":
                    rows.append((conversation, turn, row["role"], row["fault"], edit, None, None))
                else:
                    role = row["role"] if edit == "K" else ROLE[at]
                    at = KEPT[at][INITIALS.index(role[0])]
                    rows.append((conversation, turn, row["role"], row["fault"], edit, role, text))
            if row["last"] and at in (1, 2):  # what is missing at the end
                while at != 3:
                    rows.append((conversation, None, None, None, "I", ROLE[at], ""))
                    at = NEXT[at]
        columns = list(zip(*rows)) or [()] * len(EDIT_COLUMNS)
        types = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], list(EDIT_COLUMNS))


def repair_turns(conversations: DataFrame, first_block: int = 64) -> DataFrame:
    """The cheapest edits that give each conversation a proper structure, and the turns they lead to.

    Takes conv_id, turn, role and text; other columns are left out, null roles
    and texts count as empty.  Turns stand in the order of ``turn`` (nulls
    first), then role and text.  The first fault of a turn counts: ``blank``
    (only white space), ``duplicate`` (role and text came before) or
    ``truncated`` (the last character is none of ``.!?``).

    Returns a row for each edit: conv_id; the turn, its role (``was``) and its
    fault, null for an inserted turn; edit: K (kept), R (other role), D (deleted)
    or I (inserted); and the repaired role and text, null if deleted.  Blank turns
    and duplicates are always deleted.  Of equally cheap edits the ASCII-least
    are taken.  Rows of a conversation stand together and in order within one
    partition.
    """
    rows = conversations.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    said = F.rtrim("text", F.lit(WHITE))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    initial = F.left("role", F.lit(1))
    turns = saved(
        rows.repartition("conv_id")
        .withColumns({"place": F.row_number().over(in_order).cast("bigint"), "last": F.lead(F.lit(False), 1, True).over(in_order)})
        .withColumn("fault", F.when(said == "", "blank").when(again, "duplicate")
                    .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")))
    kind = (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3) * 3
            + F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2))
    key = f"conv_id {turns.select('conv_id').dtypes[0][1]}"
    blocks = (turns.select("conv_id", "place", kind.alias("kind")).repartition("conv_id")
              .sortWithinPartitions("conv_id", F.desc("place"))
              .mapInArrow(_checkpoints(first_block), f"{key}, place bigint, kinds binary, after array<bigint>"))
    return (turns.unionByName(blocks, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "place", F.col("kinds").isNull())
            .mapInArrow(_apply, f"{key}, turn bigint, was string, fault string, edit string, role string, text string"))


SUMMARY = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
           "cost": "bigint", "audit": "string", "repaired_sha256": "string"}


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, now = object(), None

    def done() -> pa.RecordBatch:
        turns = now["highest"] - now["lowest"] + 1 - now["turns"] if now["turns"] else 0
        values = [current, turns, *(now[k] for k in ("blank", "duplicate", "truncated", "illegal", "cost")),
                  "".join(now["audit"]), now["digest"].hexdigest()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, [kind, *[pa.int64()] * 6, pa.string(), pa.string()])],
                               ["conv_id", *SUMMARY])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conversation, turn, was, fault, edit, role, text in zip(*(batch.column(c).to_pylist() for c in EDIT_COLUMNS)):
            if conversation != current:
                if now:
                    yield done()
                current = conversation
                now = {"highest": None, "lowest": None, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
                       "cost": 0, "audit": [], "digest": hashlib.sha256(), "before": None, "lines": 0}
            now["audit"].append(edit)
            now["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "I":
                if fault:
                    now[fault] += 1
                if fault == "truncated" and edit != "D":
                    now["cost"] += TRUNCATED
                if now["before"] is not None and now["before"] + was[:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                now["before"] = was[:1]
                if turn is not None and turn != now["highest"]:
                    now["lowest"] = turn if now["lowest"] is None else now["lowest"]
                    now["highest"] = turn
                    now["turns"] += 1
            if edit != "D":
                now["digest"].update(f"{chr(10) * (now['lines'] > 0)}{role}:{text}".encode())
                now["lines"] += 1
    if now:
        yield done()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair_turns``, taken as it is.

    ``gaps`` are turn numbers missing between the lowest and the highest; blank,
    duplicate and truncated count turns by fault; ``illegal`` counts neighbours
    whose roles may not follow each other; ``cost`` is that of all edits,
    ``audit`` lists them; ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines.
    """
    key = f"conv_id {edits.select('conv_id').dtypes[0][1]}"
    return edits.mapInArrow(_summarise, ", ".join([key, *(f"{name} {kind}" for name, kind in SUMMARY.items())]))
