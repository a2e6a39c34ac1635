"""Conversations repaired at the least cost, so that user and assistant take turns.

Every turn becomes a symbol of its role's initial and its fault, and equal
symbols that follow one another become a run.  What a turn costs from one
state of the repaired conversation to another is a 4 x 4 table; tables of
consecutive turns are joined by adding costs and taking the least, so a run of
any length is passed in a few steps through stored powers of its table.  The
edits are read off afterwards from the start, with the costs of what follows.

Rows are dealt out by ranges of conversation and turn, so a conversation with
very many turns is spread over several tasks.  Its pieces are joined through
the same tables: there are at most two cut conversations for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise, repeat
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table

#: States of a repaired conversation: no turn yet, or the initial of its last one.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn leads to, by the state before it; other turns may not follow.
NEXT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: What an inserted or renamed turn becomes after each state.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Symbol of a turn that must go.
GONE = "-"
LAWFUL = {"su", "ua", "au"}

Costs = tuple[float, ...]
Table = tuple[Costs, ...]


def _through(table: Table, ahead: Costs) -> Costs:
    """Costs before what ``table`` stands for, from the costs after it."""
    return tuple(min(a + b for a, b in zip(row, ahead, strict=True)) for row in table)


def _joined(first: Table, second: Table) -> Table:
    columns = tuple(zip(*second, strict=True))
    return tuple(tuple(min(a + b for a, b in zip(row, column, strict=True)) for column in columns) for row in first)


def _row(costs: dict[int, float]) -> Costs:
    return tuple(costs.get(state, inf) for state in range(4))


NO_TURN: Table = tuple(_row({state: 0}) for state in range(4))
#: Any number of insertions; more than two in a row lead to no new state.
INSERTED: Table = _joined(*[tuple(_row({state: 0, DUE[state]: INSERT}) for state in range(4))] * 2)
#: Costs after the last turn: a conversation ends with an assistant or is empty.
END: Costs = _through(INSERTED, (0, inf, inf, 0))


def edits(symbol: str, state: int) -> dict[str, tuple[int, int]]:
    """The edits open to a turn after ``state``, in the order of their letters, with cost and next state."""
    found = {"D": (DELETE, state)}
    if symbol != GONE:
        extra = CUT_OFF if symbol.isupper() else 0
        kept = NEXT.get(symbol.lower(), {}).get(state)
        if kept is not None:
            found["K"] = (extra, kept)
        found["R"] = (RENAME + extra, DUE[state])
    return found


@lru_cache(maxsize=None)
def run_table(symbol: str, power: int) -> Table:
    """Costs of ``2 ** power`` turns of one symbol, insertions before each of them included."""
    if power:
        return _joined(run_table(symbol, power - 1), run_table(symbol, power - 1))
    rows = []
    for state in range(4):
        least: dict[int, float] = {}
        for cost, after in edits(symbol, state).values():
            least[after] = min(cost, least.get(after, inf))
        rows.append(_row(least))
    return _joined(INSERTED, tuple(rows))


def before_run(symbol: str, size: int, ahead: Costs) -> Costs:
    """Costs before a run of ``size`` turns, from the costs after it."""
    for power in range(size.bit_length()):
        if size >> power & 1:
            ahead = _through(run_table(symbol, power), ahead)
    return ahead


@lru_cache(maxsize=1 << 14)
def run_edits(symbol: str, size: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The first of the cheapest edits of a run in the order of letters, and the state after it."""
    if size > 1:
        later = 1 << (size - 1).bit_length() - 1
        first, state = run_edits(symbol, size - later, state, before_run(symbol, later, ahead))
        second, state = run_edits(symbol, later, state, ahead)
        return first + second, state
    letters, before = "", before_run(symbol, 1, ahead)
    while True:
        options = edits(symbol, state) | {"I": (INSERT, DUE[state])}
        for letter in sorted(options):
            cost, after = options[letter]
            if cost + (before if letter == "I" else ahead)[after] == before[state]:
                break
        letters, state = letters + letter, after
        if letter != "I":
            return letters, state


@lru_cache(maxsize=1 << 14)
def cheapest_edits(runs: tuple[tuple[str, int], ...], state: int, ahead: Costs) -> tuple[str, int]:
    """The edits of all runs, one after the other, and the state after them."""
    after = [ahead]
    for symbol, size in reversed(runs):
        after.append(before_run(symbol, size, after[-1]))
    letters = []
    for (symbol, size), costs in zip(runs, reversed(after[:-1]), strict=True):
        least = min(costs)
        found, state = run_edits(symbol, size, state, tuple(c - least for c in costs))
        letters.append(found)
    return "".join(letters), state


def closing_edits(state: int) -> str:
    """Insertions after the last turn."""
    return "I" * (END[state] // INSERT)


class Turn(NamedTuple):
    """A turn and the number of its equal copies, of which a repair keeps one at most."""

    conv_id: object
    turn: int | None
    role: str
    fault: str | None
    copies: int
    text: str | None = None


def runs_of(turns: list[Turn]) -> tuple[tuple[str, int], ...]:
    """Runs of equal symbols; a capital stands for a text that is cut off."""
    symbols = []
    for t in turns:
        if t.fault in ("blank", "duplicate"):
            symbols.append((GONE, t.copies))
        elif t.copies:
            initial = t.role[:1] if t.role[:1] in NEXT else "x"
            symbols += [(initial.upper() if t.fault else initial, 1), (GONE, t.copies - 1)]
    runs = groupby((s for s in symbols if s[1]), key=lambda s: s[0])
    return tuple((symbol, sum(size for _, size in run)) for symbol, run in runs)


class Join(NamedTuple):
    """What a piece of a cut conversation must know of the others."""

    state: int = NOTHING
    ahead: Costs = END
    last_piece: bool = True
    role: str | None = None
    turn: int | None = None


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, list[Turn]]]:
    """The task's part number, and each conversation's turns in it."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    for (part, conv_id), found in groupby(rows, key=lambda r: r[:2]):
        yield part, conv_id, [Turn(*r[1:]) for r in found]


def _cut_conversations(ordered: DataFrame) -> dict[tuple[int, object], Join]:
    """A ``Join`` for each piece of the conversations that several tasks have.

    Two rows of bounded size come from each task: for its first and its last
    conversation.  A second pass finds the state after each piece, which
    depends on the costs of what follows.
    """
    thin = ordered.select("part", "conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault", "copies")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, list[Turn]]]:
        last = None
        for k, segment in enumerate(_segments(batches)):
            if k == 0:
                yield segment
            last = segment if k else None
        if last:
            yield last

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, conv_id, turns in edges(batches):
            costs = NO_TURN
            for symbol, size in runs_of(turns):
                for power in range(size.bit_length()):
                    if size >> power & 1:
                        costs = _joined(costs, run_table(symbol, power))
            real = [t for t in turns if t.copies]
            row = {
                "part": part, "conv_id": conv_id, "costs": [float(c) for row in costs for c in row],
                "role": real[-1].role if real else None, "turn": real[-1].turn if real else None,
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    kind = ordered.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([
        ("part", pa.int64()), ("conv_id", _arrow(ordered, "conv_id")), ("costs", pa.list_(pa.float64())), ("role", pa.string()), ("turn", pa.int64())
    ])
    found = thin.mapInArrow(tables, f"part bigint, conv_id {kind}, costs array<double>, role string, turn bigint").collect()
    found.sort(key=lambda r: r["part"])
    pieces: dict[object, list] = {}
    for row in found:
        pieces.setdefault(row["conv_id"], []).append(row)
    pieces = {conv_id: rows for conv_id, rows in pieces.items() if len(rows) > 1}
    ahead = {}
    for conv_id, rows in pieces.items():
        costs = END
        for row in reversed(rows):
            ahead[row["part"], conv_id] = costs
            costs = _through([row["costs"][k : k + 4] for k in range(0, 16, 4)], costs)
    if not ahead:
        return {}

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, conv_id, turns in edges(batches):
            if (part, conv_id) in ahead:
                after = [cheapest_edits(runs_of(turns), state, ahead[part, conv_id])[1] for state in range(4)]
                yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conv_id, "after": after}], after_schema)

    after_schema = pa.schema([schema.field("part"), schema.field("conv_id"), ("after", pa.list_(pa.int64()))])
    after = {(r["part"], r["conv_id"]): r["after"] for r in thin.mapInArrow(states, f"part bigint, conv_id {kind}, after array<bigint>").collect()}
    joins = {}
    for conv_id, rows in pieces.items():
        state, role, turn = NOTHING, None, None
        for row in rows:
            place = row["part"], conv_id
            joins[place] = Join(state, ahead[place], row is rows[-1], role, turn)
            state = after[place][state]
            role, turn = role if row["role"] is None else row["role"], turn if row["turn"] is None else row["turn"]
    return joins


def _arrow(df: DataFrame, column: str) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32()}.get(df.schema[column].dataType.simpleString(), pa.int64())


COUNTS = ("turns", "blank", "duplicate", "truncated", "illegal", "cost")


def _repaired(turns: list[Turn], join: Join) -> tuple[dict[str, object], Iterator[tuple[str, str, str]]]:
    """Counts of one piece, and (edit, role, text) of each of its edits, deleted turns without the latter two."""
    real = [t for t in turns if t.copies]
    numbers = [t.turn for t in real if t.turn is not None]
    roles = [join.role, *(t.role[:1] for t in real)] if join.role is not None else [t.role[:1] for t in real]
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for t in real:
        if t.fault in ("blank", "duplicate"):
            faults[t.fault] += t.copies
        else:
            faults["duplicate"] += t.copies - 1
            faults["truncated"] += t.fault is not None
    letters, state = cheapest_edits(runs_of(turns), join.state, join.ahead)
    if join.last_piece:
        letters += closing_edits(state)
    counts = {
        "low": min(numbers, default=None),
        "high": max(numbers, default=None),
        "turns": len(set(numbers)) - (join.turn in numbers if join.turn is not None else 0),
        **faults,
        # Copies follow one another with the same role.
        "illegal": sum(t.copies - 1 for t in real) + sum(a + b not in LAWFUL for a, b in pairwise(roles)),
    }

    def edited() -> Iterator[tuple[str, str, str]]:
        state = join.state
        rows = chain.from_iterable(repeat(t, t.copies) for t in real)
        for letter in letters:
            turn = None if letter == "I" else next(rows)
            if letter == "D":
                yield letter, "", ""
                continue
            state = NEXT[turn.role[:1]][state] if letter == "K" else DUE[state]
            yield letter, turn.role if letter == "K" else ROLES[state], turn.text if turn else ""

    cut_off = chain.from_iterable(repeat(t.fault == "truncated", t.copies) for t in real)
    kept_cut_off = sum(1 for letter, cut in zip(letters.replace("I", ""), cut_off, strict=True) if cut and letter != "D")
    price = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}
    counts["cost"] = sum(price[k] * letters.count(k) for k in price) + CUT_OFF * kept_cut_off
    return counts, edited()


def with_faults(rows: DataFrame) -> DataFrame:
    """Equal turns of a conversation as one row with its ``copies``, and the turn's first ``fault``.

    ``blank``: nothing but white space; ``duplicate``: an earlier turn has the
    same role and text; ``truncated``: the text does not end with a full stop,
    exclamation or question mark.
    """
    lines = rows.groupBy("conv_id", "turn", "role", "text").agg(F.sum("copies").alias("copies"))
    keyed = lines.withColumns({"_key": F.md5(F.concat("role", F.lit("\n"), "text")), "_place": _place(F.col("turn"))})
    again = (
        keyed.where("copies > 0").groupBy("conv_id", "_key")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select("conv_id", "_key", "_first")
    )
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("_place") > F.col("_first"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    joined = attach_by_key(keyed, again, ["conv_id", "_key"], null_safe=True)
    return joined.select("conv_id", "turn", "role", fault.alias("fault"), "copies", "text")


def _place(turn: Column) -> Column:
    """Orders turns as numbers, those without one first."""
    return F.coalesce(turn, F.lit(-(2**63)))


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None, most_chars: int = 1 << 22) -> DataFrame:
    """Repairs the conversations of (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Turns stand in the order of ``turn``, those without one first, then of role
    and text.  A missing role or text counts as one space, and rows without
    ``conv_id`` are one conversation.  Conversations of ``ids`` without rows
    get an empty repair.  Other columns are left out.

    Returns one row per conversation, and several for one that is long or was
    cut between tasks: ``part`` and ``piece`` order them, ``whole`` tells a
    single one.  ``audit`` has a letter per edit (Keep, Rename the role, Delete,
    Insert) and ``repaired`` the turns that result.  The other columns are
    counts to be added up; ``low`` and ``high`` are the smallest and largest turn.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled, F.lit(1).alias("copies"))
    if ids is not None:
        blank = [F.lit(None).cast("bigint").alias("turn"), F.lit(" ").alias("role"), F.lit(" ").alias("text"), F.lit(0).alias("copies")]
        turns = turns.unionByName(ids.select("conv_id").distinct().select("conv_id", *blank))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are chosen from a sample on the driver, which gets the beginning of a text alone.
    ranged = with_faults(turns).repartitionByRange(tasks, "conv_id", "turn", "role", F.substring("text", 1, 40))
    ordered = checkpoint_table(
        ranged.sortWithinPartitions("conv_id", "turn", "role", "text").select(
            F.spark_partition_id().cast("bigint").alias("part"), "conv_id", "turn", "role", "fault", "copies", "text"
        )
    )
    joins = _cut_conversations(ordered)
    schema = pa.schema([
        ("conv_id", _arrow(ordered, "conv_id")), ("part", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()),
        ("low", pa.int64()), ("high", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ])

    def pieces(part: int, conv_id: object, turns: list[Turn]) -> Iterator[dict[str, object]]:
        counts, edited = _repaired(turns, joins.get((part, conv_id), Join()))
        number, size, letters, kept = 0, 0, [], []
        for letter, role, text in edited:
            if size > most_chars:
                yield {"conv_id": conv_id, "part": part, "piece": number, "whole": False, **counts, "audit": "".join(letters), "repaired": kept}
                counts, number, size, letters, kept = dict.fromkeys(COUNTS, 0), number + 1, 0, [], []
            letters.append(letter)
            size += len(text) + 1
            if letter != "D":
                kept.append({"role": role, "text": text})
        whole = number == 0 and (part, conv_id) not in joins
        yield {"conv_id": conv_id, "part": part, "piece": number, "whole": whole, **counts, "audit": "".join(letters), "repaired": kept}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for segment in _segments(batches):
            for row in pieces(*segment):
                ready.append(row)
                size += sum(len(t["text"]) for t in row["repaired"]) + 100
                if size > most_chars:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(
        run,
        f"conv_id {kind}, part bigint, piece bigint, whole boolean, low bigint, high bigint, "
        + ", ".join(f"{c} bigint" for c in COUNTS)
        + ", audit string, repaired array<struct<role: string, text: string>>",
    )


def repair_report(pieces: DataFrame) -> DataFrame:
    """One row per conversation: missing turns, faults, cost, edits, and a digest of the repaired text.

    The pieces of a long conversation pass one task in order, since a digest
    and the list of edits need all of them, but never stand in memory together.
    """
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    text = F.array_join(lines, "\n").alias("repaired")
    pieces = checkpoint_table(pieces.select("conv_id", "part", "piece", "whole", "low", "high", *COUNTS, "audit", (F.size("repaired") > 0).alias("any"), text))
    one = pieces.where("whole").select("conv_id", "low", "high", *COUNTS, "audit", F.sha2("repaired", 256).alias("repaired_sha256"))
    kind = pieces.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "low", "high", *COUNTS, "audit", "repaired_sha256"]
    columns = f"conv_id {kind}, low bigint, high bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"
    schema = pa.schema([(n, pa.string() if n in names[-2:] else pa.int64()) for n in names]).set(0, pa.field("conv_id", _arrow(pieces, "conv_id")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable((b.slice(k, 1).to_pylist()[0] for k in range(b.num_rows)) for b in batches)
        for conv_id, found in groupby(rows, key=lambda r: r["conv_id"]):
            digest, begun, audit = hashlib.sha256(), False, []
            total = {"conv_id": conv_id, "low": None, "high": None, **dict.fromkeys(COUNTS, 0)}
            for row in found:
                for name, pick in (("low", min), ("high", max)):
                    total[name] = pick((v for v in (total[name], row[name]) if v is not None), default=None)
                for name in COUNTS:
                    total[name] += row[name]
                audit.append(row["audit"])
                if row["any"]:
                    digest.update(("\n" * begun + row["repaired"]).encode())
                    begun = True
            yield pa.RecordBatch.from_pylist([{**total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)

    several = pieces.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    both = one.unionByName(several.mapInArrow(merge, columns))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0).cast("bigint"))
    return both.select("conv_id", gaps.alias("gaps"), *COUNTS[1:], "audit", "repaired_sha256")
