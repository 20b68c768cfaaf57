"""Least-cost repair of damaged conversations.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation.  Rows can be kept, given another role or deleted, and
empty turns inserted; each edit has a cost, and of the cheapest repairs the one
whose edits, written as letters, come first in ASCII order is taken.

Only the role expected next matters, so four states describe everything before a
row.  Hirschberg's method finds the repair without a table of all rows: costs
from the front and from the back, one number for each state, meet in the middle,
the state where they are least together splits the problem, and both halves are
solved in the same way.  Of equally good states, the one reached by the earliest
letters wins; edits before it end with a row, so no such text is the beginning
of another, and the first difference decides.

The same holds between tasks.  Rows are sorted over the cluster by range, so a
huge conversation is spread over many tasks.  Each of them reports its costs from
every state to every other, the meeting states between tasks are found from
these few numbers, and then every task repairs its own part.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from curbside.sources.stages import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What is wrong with a row; only the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
OTHER, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States are named by the last role put out; OTHER stands for none.
EXPECTED = {OTHER: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Role that an inserted or changed turn takes after each state.
TAKES = {OTHER: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 2, 3, 2, 1
#: Repaired turns put out in one row.
ROW_TURNS = 10_000
STATES = range(4)
Step = dict[tuple[int, int], tuple[int, object]]


def _row_step(code: int) -> Step:
    """(cost, letters) of the best way from state to state over a row with this fault and role."""
    fault, role = divmod(code, 4)
    ways = [(state, state, DELETE, "D") for state in STATES]
    if fault in (SOUND, TRUNCATED):
        extra = STAYS_TRUNCATED if fault == TRUNCATED else 0
        for begin in STATES:
            state = begin
            for inserted in range(3):
                if role in EXPECTED[state]:
                    ways.append((begin, role, INSERT * inserted + extra, "I" * inserted + "K"))
                ways.append((begin, TAKES[state], INSERT * inserted + extra + REROLE, "I" * inserted + "R"))
                state = TAKES[state]
    best: Step = {}
    for begin, end, cost, letters in ways:
        best[begin, end] = min(best.get((begin, end), (cost, letters)), (cost, letters))
    return best


#: The end of a conversation, reached by completing the last pair; it leads back to the state OTHER.
END = 16
END_STEP: Step = {(OTHER, OTHER): (0, ""), (SYSTEM, OTHER): (2 * INSERT, "II"), (USER, OTHER): (INSERT, "I"), (ASSISTANT, OTHER): (0, "")}


class Chain:
    """Cheapest, first-lettered ways through a chain of steps between four states."""

    def __init__(self, steps: list[Step]):
        self.steps = steps
        self.after = functools.lru_cache(maxsize=100_000)(self._after)
        self.before = functools.lru_cache(maxsize=100_000)(self._before)

    def _after(self, reached: tuple, number: int) -> tuple[int, tuple]:
        """States reached as (cost, rank of the letters) after one more step, and what all costs were lowered by."""
        best = [
            min(((reached[b][0] + cost, reached[b][1], letters) for (b, e), (cost, letters) in self.steps[number].items() if e == end and reached[b]), default=None)
            for end in STATES
        ]
        ranks = sorted(way[1:] for way in best if way)
        least = min(way[0] for way in best if way)
        return least, tuple((way[0] - least, ranks.index(way[1:])) if way else None for way in best)

    def _before(self, left: tuple, number: int) -> tuple:
        """Costs to the end from each state before a step, the least being 0."""
        ways = self.steps[number].items()
        costs = [min((cost + left[e] for (b, e), (cost, _) in ways if b == begin and left[e] is not None), default=None) for begin in STATES]
        least = min(c for c in costs if c is not None)
        return tuple(None if c is None else c - least for c in costs)

    def reach(self, chain, begin: int) -> tuple[int, tuple]:
        """(offset, (cost, rank) by state) after the whole chain."""
        total, reached = 0, tuple((0, 0) if state == begin else None for state in STATES)
        for number in chain:
            least, reached = self.after(reached, number)
            total += least
        return total, reached

    def states(self, chain, begin: int, end: int) -> list[int]:
        """State after each step of the best way from ``begin`` to ``end``."""
        out = []
        open_parts = [(0, len(chain), begin, end)]
        while open_parts:
            low, high, begin, end = open_parts.pop()
            if high - low == 1:
                out.append(end)
            if high - low <= 1:
                continue
            middle = (low + high) // 2
            _, reached = self.reach(chain[low:middle], begin)
            left = tuple(0 if state == end else None for state in STATES)
            for number in reversed(chain[middle:high]):
                left = self.before(left, number)
            _, _, crossing = min((r[0] + left[s], r[1], s) for s, r in enumerate(reached) if r and left[s] is not None)
            open_parts += [(middle, high, crossing, end), (low, middle, begin, crossing)]
        return out


ROWS = Chain([*map(_row_step, range(16)), END_STEP])


def repair_codes(codes: bytes, begin: int = OTHER, end: int = OTHER) -> tuple[int, list[str]]:
    """(cost, letters for each row or end) of the best repair; a code is four times the row's fault plus its role."""
    states = [begin, *ROWS.states(codes, begin, end)]
    ways = [ROWS.steps[code][a, b] for code, a, b in zip(codes, states, states[1:])]
    return sum(cost for cost, _ in ways), [letters for _, letters in ways]


@functools.lru_cache(maxsize=100_000)
def repair_short(codes: bytes, begin: int, end: int) -> tuple[int, list[str]]:
    """As ``repair_codes``, remembering its answers."""
    return repair_codes(codes, begin, end)


def costs_between(codes: bytes) -> list[int]:
    """For each state at the beginning and each at the end: cost and rank of the letters, -1 if there is no way."""
    ways = []
    for begin in STATES:
        total, reached = ROWS.reach(codes, begin)
        ways += [v for way in reached for v in ((total + way[0], way[1]) if way else (-1, -1))]
    return ways


def sorted_rows(rows: DataFrame) -> DataFrame:
    """The rows with their codes, sorted over the cluster by conversation, turn (nulls first), role and text."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64("text", "role")).orderBy(F.col("turn").asc_nulls_first())
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(end == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    role = F.when(F.col("role") == "", OTHER).otherwise(initial)
    rows = rows.select("*", (4 * fault + role).cast("int").alias("code"))
    # Keys of bounded length, as some of them are sampled.
    keys = ["conv_id", F.col("turn").asc_nulls_first(), F.left("role", F.lit(50)), F.left("text", F.lit(50))]
    return rows.repartitionByRange(*keys).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").checkpoint()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a sorted partition, one table for each conversation."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.array(batch.column(0).to_pylist(), object)
        if held and held[-1].column(0)[-1].as_py() != ids[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(ids):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _meeting_states(rows: DataFrame) -> dict:
    """For parts of conversations at the edges of tasks: states at both ends, whether it is the last, and what comes before.

    A task has two edges, so this holds at most two entries for each.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, last = [], None
        for last in _conversations(batches):
            if not edges:
                edges.append(last)
        if last is not None and last is not edges[0]:
            edges.append(last)
        for table in edges:
            codes = table.column("code").to_numpy().astype(np.uint8).tobytes()
            turns = table.column("turn")
            yield pa.RecordBatch.from_arrays(
                [table.column("conv_id").combine_chunks()[:1], pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([costs_between(codes)], pa.list_(pa.int64())),
                 turns.combine_chunks()[-1:].cast(pa.int64()), pa.array([codes[-1] % 4], pa.int32())],
                ["conv_id", "part", "ways", "turn", "role"],
            )

    id_type = rows.schema["conv_id"].dataType.simpleString()
    light = rows.select("conv_id", "turn", "code")
    edges = light.mapInArrow(summarise, f"conv_id {id_type}, part int, ways array<long>, turn long, role int").collect()
    parts: dict = {}
    for edge in sorted(edges, key=lambda e: e["part"]):
        parts.setdefault(edge["conv_id"], []).append(edge)
    found = {}
    for conv_id, own in parts.items():
        steps = [{(b, e): tuple(p["ways"][8 * b + 2 * e :][:2]) for b in STATES for e in STATES if p["ways"][8 * b + 2 * e] >= 0} for p in own]
        # Letters of different states never tie, so their ranks stand for them; the end's letters come last and decide nothing.
        end = {way: (cost, 0) for way, (cost, _) in END_STEP.items()}
        states = Chain([*steps, end]).states(range(len(own) + 1), OTHER, OTHER)
        for i, part in enumerate(own):
            before = own[i - 1] if i else None
            is_last = i == len(own) - 1
            found[part["part"], conv_id] = (
                states[i - 1] if i else OTHER, OTHER if is_last else states[i], is_last, len(own) == 1, before and (before["turn"], before["role"]),
            )
    return found


def repair(rows: DataFrame) -> DataFrame:
    """Repaired turns and an account of the faults, one row for each conversation or part of one.

    ``rows`` has conv_id, turn (a whole number), role and text; other columns are
    ignored.  Columns: conv_id; part, the order of its parts; whole, whether there
    is just one; gaps (turn numbers missing between others), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other) and
    cost, all of which add up over parts; audit, the edits' letters (Keep,
    Rerole, Delete, Insert); turns, the repaired (role, text) pairs.  Null roles and texts
    count as empty, null turns come first, repeated rows are duplicates, and an
    empty table gives no rows.
    """
    rows = sorted_rows(rows)
    shared = rows.sparkSession.sparkContext.broadcast(_meeting_states(rows))
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    names = ["conv_id", "part", "whole", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        out: list[tuple] = []
        held = 0

        def packed() -> pa.RecordBatch:
            columns = list(zip(*out))
            kinds = [ids.type, pa.int64(), pa.bool_(), *[pa.int64()] * 6, pa.string(), turn_type]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for table in _conversations(batches):
            ids = table.column("conv_id")
            conv_id = ids[0].as_py()
            begin, end, is_last, whole, before = shared.value.get((number, conv_id), (OTHER, OTHER, True, True, None))
            codes = table.column("code").to_numpy().astype(np.uint8)
            chain = codes.tobytes() + bytes([END] * is_last)
            cost, letters = (repair_short if len(chain) < 50 else repair_codes)(chain, begin, end)
            faults = np.bincount(codes // 4, minlength=4).tolist()
            turns = [t for t in table.column("turn").to_pylist() if t is not None]
            roles = (codes % 4).tolist()
            if before:
                turns, roles = [t for t in before[:1] if t is not None] + turns, [before[1], *roles]
            gaps = sum(max(b - a - 1, 0) for a, b in zip(turns, turns[1:]))
            illegal = sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(roles, roles[1:]))
            repaired = _apply(letters, begin, codes, table.column("role").to_pylist(), table.column("text").to_pylist())
            account = (gaps, *faults[1:], illegal, cost, "".join(letters))
            for i in range(0, max(len(repaired), 1), ROW_TURNS):
                single = whole and len(repaired) <= ROW_TURNS
                out.append((conv_id, (number << 32) + i, single, *(account if i == 0 else (0,) * 6 + ("",)), repaired[i : i + ROW_TURNS]))
            held += len(repaired) + 1
            if held >= ROW_TURNS:
                yield packed()
                out, held = [], 0
        if out:
            yield packed()

    id_type = rows.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in names[3:9])
    schema = f"conv_id {id_type}, part long, whole boolean, {counts}, audit string, turns array<struct<role:string,text:string>>"
    return rows.select("conv_id", "turn", "role", "text", "code").mapInArrow(run, schema)


def _apply(letters: list[str], state: int, codes: np.ndarray, roles: list[str], texts: list[str]) -> list[dict]:
    """The turns that the edits leave."""
    out = []
    for i, edits in enumerate(letters):
        for edit in edits:
            if edit == "D":
                continue
            state = int(codes[i]) % 4 if edit == "K" else TAKES[state]
            out.append({"role": roles[i] if edit == "K" else ROLES[state], "text": "" if edit == "I" else texts[i]})
    return out


def digest(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its account, and the SHA-256 of its ``role:text`` lines.

    A digest reads its input in order, so the lines of a conversation that has several parts
    pass through one task, as a stream; those of all others stay where they are.
    """
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    single = repaired.select(
        "conv_id", "part", *counts, "audit", F.when(F.col("whole"), F.sha2(lines, 256)).alias("sha256"),
        F.when(~F.col("whole") & (F.size("turns") > 0), lines).alias("lines"),
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*batch), kinds)], names)

    def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        now, totals, audits, sha, any_lines = None, [0] * 6, [], None, False
        out: list[tuple] = []

        def close() -> tuple:
            return (now[0], *totals, "".join(audits), sha if isinstance(sha, str) else sha.hexdigest())

        for batch in batches:
            for conv_id, _, *account, audit, known, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (conv_id,):
                    if now:
                        out.append(close())
                    now, totals, audits, sha, any_lines = (conv_id,), [0] * 6, [], known or hashlib.sha256(), False
                totals = [a + b for a, b in zip(totals, account)]
                audits.append(audit)
                if text is not None:
                    sha.update((("\n" if any_lines else "") + text).encode())
                    any_lines = True
            if out:
                yield out
                out = []
        if now:
            yield [close()]

    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    id_type = repaired.schema["conv_id"].dataType
    kinds = [to_arrow_type(id_type), *[pa.int64()] * 6, pa.string(), pa.string()]
    schema = f"conv_id {id_type.simpleString()}, {', '.join(c + ' long' for c in counts)}, audit string, repaired_sha256 string"
    return single.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(join, schema)
