"""Repair of broken conversations with the least change.

A repaired conversation has an optional system turn and then pairs of user and assistant
turns. Each turn can be kept (K, free), given the role user or assistant (R, 1) or deleted
(D, 2), and empty turns can be inserted (I, 5). Blank turns and turns that repeat an
earlier one must go; a turn that breaks off before its sentence ends costs 5 unless it
goes. The edits are a cheapest path through a lattice of (turns read, last role written),
found by searches from both ends that meet; of equally cheap ones the first in ASCII
order of their letters is taken.

Only a short code of each conversation (one letter a turn) goes to Python; texts stay in
the JVM. A conversation of more than ``piece_turns`` turns is cut into pieces that are
searched in parallel for every role they can begin and end with; one small row a piece
then decides how the pieces fit together.

Turns are taken in order of (turn, role, text), nulls first. A null role or text is empty.
A conversation may lose all its turns; tables without rows give none. Other columns of the
input are ignored, whatever their names. Turns without a conv_id are one conversation,
which is never cut.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root

#: Turns of one conversation that one search reads at most.
PIECE_TURNS = 1024
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: (last role written, initial of the next one, last role then).
TURNS = ((NOTHING, "s", SYSTEM), (NOTHING, "u", USER), (SYSTEM, "u", USER), (ASSISTANT, "u", USER),
         (USER, "a", ASSISTANT))
#: What it costs to end a conversation after each role.
ENDINGS = {NOTHING: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\x0c\r"


def _edits(letter: str) -> Iterator[tuple[int, int, int, str]]:
    """(role before, role after, cost, edit) of everything that can be done with one turn."""
    for state in range(4):
        yield state, state, DELETE, "D"
    if letter == "-":
        return
    extra = BROKEN if letter.isupper() else 0
    for before, initial, after in TURNS:
        if initial == letter.lower():
            yield before, after, KEEP + extra, "K"
        elif initial in ROLES:
            yield before, after, REROLE + extra, "R"


def _steps(letter: str, backward: bool) -> list[list[tuple[int, int, str]]]:
    """Per role: (role reached, cost, edit) of the edits of one turn, in either direction."""
    steps = [[] for _ in range(4)]
    for before, after, cost, edit in _edits(letter):
        here, there = (after, before) if backward else (before, after)
        steps[here].append((there, cost, edit))
    return steps


def _insertions(backward: bool) -> tuple[tuple[int, ...], ...]:
    return tuple(tuple((before if backward else after) for before, initial, after in TURNS
                       if initial in ROLES and (after if backward else before) == state) for state in range(4))


INSERTIONS = (_insertions(False), _insertions(True))
#: Edits of each letter of a code, forward and backward.
STEPS = {letter: (_steps(letter, False), _steps(letter, True)) for letter in "uasxUASX-"}


def cheapest_edits(code: str, start: int, ends: tuple[tuple[int, tuple[int, str]], ...]
                   ) -> tuple[int, str] | None:
    """Least cost, and the first audit that has it, from role ``start`` to one of ``ends``.

    ``code`` has a letter for each turn: the initial of its role or x, upper case if the
    turn breaks off, and - if it must go. Nothing is inserted after the last turn, except
    by the cost and audit that ``ends`` gives for each role. None if no path leads there.
    """
    n = len(code)
    labels = ({(0, start): (0, "")}, {(n, state): label for state, label in ends})
    heaps = ([(0, 0, start)], [(cost, -n, state) for state, (cost, _) in ends])
    heapq.heapify(heaps[1])
    settled = (set(), set())
    best = float("inf")
    # Beyond this sum no path of the least cost is left: all its crossings are labelled.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, place, state = heapq.heappop(heaps[side])
        place = abs(place)
        if (place, state) in settled[side]:
            continue
        settled[side].add((place, state))
        audit = labels[side][place, state][1]
        moves = [(place, after, INSERT, "I") for after in INSERTIONS[side][state]] if place < n else []
        turn = place - side
        if 0 <= turn < n:
            moves += [(place + 1 - 2 * side, *step) for step in STEPS[code[turn]][side][state]]
        for there, after, price, edit in moves:
            node, label = (there, after), (cost + price, edit + audit if side else audit + edit)
            known = labels[side].get(node)
            if known is None or label < known:
                labels[side][node] = label
                if known is None or label[0] < known[0]:
                    heapq.heappush(heaps[side], (label[0], -there if side else there, after))
            other = labels[1 - side].get(node)
            if other:
                best = min(best, label[0] + other[0])
    meetings = [(label[0] + labels[1][node][0], label[1] + labels[1][node][1])
                for node, label in labels[0].items() if node in labels[1]]
    return min(meetings) if meetings else None


def written_turns(code: str, state: int, audit: str) -> list[int]:
    """What an audit writes: 4 * place of the turn taken (from 1, 0 if inserted) + new role.

    The new role is 0 if the turn keeps its own, else USER or ASSISTANT.
    """
    written, place = [], 0
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        initial = code[place - 1].lower() if edit == "K" else "a" if state == USER else "u"
        state = next(after for before, role, after in TURNS if (before, role) == (state, initial))
        written.append(4 * place * (edit != "I") + (0 if edit == "K" else state))
    return written


def _pieces(turns: DataFrame, by: list[str]) -> DataFrame:
    """Turns gathered by ``by``, in order, with their code and counts."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("u", "a", "s"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
        F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = turns.select(*by, "fault", F.struct("turn", "role", "text", (letter == "-").alias("gone"),
                                                     letter.alias("letter")).alias("row"))
    found = rows.groupBy(*by).agg(
        F.sort_array(F.collect_list("row")).alias("rows"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    return found.withColumn("code", F.array_join("rows.letter", "")).withColumn(
        "initials", F.transform("rows.role", lambda role: F.substring(role, 1, 1)))


def _illegal(initials: Column) -> Column:
    """Neighbouring turns whose roles may not follow each other."""
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.greatest(F.size(initials) - 1, F.lit(0))),
                       F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")


def _lines() -> Column:
    """The repaired turns as structs of role and text, from ``rows`` and ``written``."""
    def turn(value: Column) -> Column:
        place, role = F.floor(value / 4).cast("int"), value % 4
        own = F.get("rows", place - 1)
        return F.struct(F.when(role == USER, "user").when(role == ASSISTANT, "assistant")
                        .otherwise(own["role"]).alias("role"),
                        F.coalesce(own["text"], F.lit("")).alias("text"))
    return F.transform("written", turn)


def _repair_whole(codes: pd.Series) -> pd.DataFrame:
    rows, search = [], functools.lru_cache(None)(cheapest_edits)      # few codes are different
    for code in codes:
        cost, audit = search(code, NOTHING, tuple(ENDINGS.items()))
        rows.append((cost, audit, written_turns(code, NOTHING, audit)))
    return pd.DataFrame(rows, columns=["cost", "audit", "written"])


def _repair_any(codes: pd.Series) -> pd.DataFrame:
    """Cost and audit for each role before a piece (slow index) and after it."""
    rows = []
    for code in codes:
        ways = [cheapest_edits(code, start, ((end, (0, "")),)) or (None, None)
                for start in range(4) for end in range(4)]
        rows.append(tuple(map(list, zip(*ways))))
    return pd.DataFrame(rows, columns=["costs", "audits"])


def _written(codes: pd.Series, starts: pd.Series, audits: pd.Series) -> pd.Series:
    return pd.Series([written_turns(*row) for row in zip(codes, starts, audits)])


def join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """Choose the role between each two pieces of one conversation (one row a piece)."""
    pieces = pieces.sort_values("piece")
    reached, back = {NOTHING: (0, 0)}, []         # role -> cost, rank of the audit so far
    for costs, audits in zip(pieces["costs"], pieces["audits"]):
        found = {}
        for end in range(4):
            ways = [(cost + int(costs[4 * start + end]), rank, audits[4 * start + end], start)
                    for start, (cost, rank) in reached.items() if audits[4 * start + end] is not None]
            if ways:
                found[end] = min(ways)
        order = sorted({way[1:3] for way in found.values()})
        reached = {end: (way[0], order.index(way[1:3])) for end, way in found.items()}
        back.append({end: way[3] for end, way in found.items()})
    cost, _, ending, state = min((reached[end][0] + extra, reached[end][1], letters, end)
                                 for end, (extra, letters) in ENDINGS.items() if end in reached)
    chosen = []
    for starts in reversed(back):
        chosen.append((starts[state], state))
        state = starts[state]
    chosen.reverse()
    firsts, lasts = list(pieces["first"]), list(pieces["last"])
    meeting = [0] + [int(a + b not in ("su", "ua", "au")) for a, b in zip(lasts, firsts[1:])]
    return pd.DataFrame({
        "conv_id": pieces["conv_id"], "piece": pieces["piece"], "start": [s for s, _ in chosen],
        "end": [e for _, e in chosen], "meeting": meeting, "ending": [""] * (len(chosen) - 1) + [ending],
        "total": [cost] * len(chosen)})


def _hash_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, which come in order and may span batches."""
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch["conv_id"], batch["line"]):
            if digest is None or conv_id != conversation:
                if digest is not None:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_conversations(rows: DataFrame, piece_turns: int = PIECE_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of (conv_id, turn, role, text).

    Returns a report with a row per conversation and the repaired turns. The report has
    ``gaps`` (turn numbers missing between the least and the greatest), the ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the ``cost`` and
    ``audit`` of the edits, and the SHA-256 of the repaired ``role:text`` lines. The
    repaired turns are (conv_id, piece, turns), with an array of (role, text) per piece.
    """
    work_root(rows.sparkSession)
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    long = turns.groupBy("conv_id").agg(F.count("*").alias("n")).where(F.col("n") > piece_turns).select("conv_id")
    long = long.checkpoint()

    whole = _faults(turns.join(long, "conv_id", "left_anti").repartition("conv_id"))
    whole = _pieces(whole, ["conv_id"]).withColumn("edits", F.pandas_udf(
        _repair_whole, "cost long, audit string, written array<int>")("code"))
    whole = whole.select("*", "edits.*").withColumn("turns", _lines())
    numbers = F.array_distinct(F.filter("rows.turn", lambda turn: turn.isNotNull()))
    whole_report = whole.select(
        "conv_id", _gaps(F.array_min(numbers), F.array_max(numbers), F.size(numbers)).alias("gaps"),
        "blank", "duplicate", "truncated", _illegal(F.col("initials")).alias("illegal"), "cost", "audit",
        F.sha2(F.array_join(F.transform("turns", _line), "\n").cast("binary"), 256).alias("repaired_sha256"))
    whole_turns = whole.select("conv_id", F.lit(0).cast("long").alias("piece"), "turns")

    if long.isEmpty():
        return whole_report, whole_turns
    report, repaired = _repair_long(turns.join(long, "conv_id", "left_semi"), piece_turns)
    return whole_report.unionByName(report), whole_turns.unionByName(repaired)


def _line(turn: Column) -> Column:
    return F.concat(turn["role"], F.lit(":"), turn["text"])


def _gaps(least: Column, greatest: Column, distinct: Column) -> Column:
    return F.coalesce(greatest - least + 1 - distinct, F.lit(0)).cast("long")


def _faults(turns: DataFrame) -> DataFrame:
    """Name each turn's first fault: blank, duplicate or truncated."""
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    body = F.rtrim("text", F.lit(SPACES))
    return turns.withColumn("seen", seen).withColumn("fault", F.when(body == "", "blank").when(
        F.col("seen") > 1, "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")).drop("seen")


def _repair_long(turns: DataFrame, piece_turns: int) -> tuple[DataFrame, DataFrame]:
    """Repair conversations in pieces of ``piece_turns`` turns at most."""
    order = ["conv_id", "turn", "role", "text", F.col("fault").isin("blank", "duplicate")]
    # Ids rise by one within a partition, and partitions start at multiples of 2 ** 33.
    cut = _faults(turns).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "piece", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("piece", 33)
    within = F.floor(F.col("piece").bitwiseAND(F.lit((1 << 33) - 1)) / piece_turns)
    pieces = _pieces(cut.withColumn("piece", part * (1 << 33) + within), ["conv_id", "piece"])
    pieces = pieces.withColumn("ways", F.pandas_udf(
        _repair_any, "costs array<long>, audits array<string>")("code")).select("*", "ways.*").drop("ways").checkpoint()
    chosen = pieces.select("conv_id", "piece", "costs", "audits", F.get("initials", F.lit(0)).alias("first"),
                           F.element_at("initials", -1).alias("last")).groupBy("conv_id").applyInPandas(
        join_pieces, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, piece long, start int, end int, "
                     "meeting long, ending string, total long")
    edited = pieces.join(chosen, ["conv_id", "piece"]).withColumn(
        "audit", F.get("audits", 4 * F.col("start") + F.col("end")))
    written = F.pandas_udf(_written, "array<int>")("code", "start", "audit")
    edited = edited.withColumn("written", F.concat(written, F.when(
        F.col("ending") == "", F.array().cast("array<int>")).when(
        F.col("ending") == "I", F.array(F.lit(ASSISTANT))).otherwise(F.array(F.lit(USER), F.lit(ASSISTANT)))))
    edited = edited.withColumn("turns", _lines()).withColumn("audit", F.concat("audit", "ending")).checkpoint()

    numbers = turns.groupBy("conv_id").agg(_gaps(
        F.min("turn"), F.max("turn"), F.count_distinct("turn")).alias("gaps"))
    counts = edited.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sum(_illegal(F.col("initials")) + F.col("meeting")).alias("illegal"), F.max("total").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))),
                                 lambda x: x["audit"]), "").alias("audit"))
    lines = edited.select("conv_id", "piece", F.posexplode("turns").alias("place", "turn"))
    hashes = (lines.select("conv_id", "piece", "place", _line(F.col("turn")).alias("line"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place").select("conv_id", "line")
              .mapInPandas(_hash_lines, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, "
                                        "repaired_sha256 string"))
    report = (numbers.join(counts, "conv_id").join(hashes, "conv_id", "left")
              .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256))))
    return report.select(*REPORT), edited.select("conv_id", "piece", "turns")
