"""Cheapest repair of conversations whose turns are damaged.

A sound conversation is an optional system message and then pairs of a user's and an assistant's message. Every row
may be kept, deleted or given another role, and empty messages may be inserted, each at a cost. Among all repairs that
lead to a sound conversation the cheapest counts, at equal cost the one whose list of edits comes first in the alphabet.

That is a lightest derivation, found by Knuth's generalisation of Dijkstra's algorithm. An item says: the first k rows
are repaired, and the last role so far is q. An edit derives one item from another, and adds to its cost and its list of
edits, so (cost, edits) never falls. An agenda gives out the lightest item first, which is then final.

Rows are sorted by conversation and turn in ranges, so a conversation may lie in several tasks. Most lie in one and are
repaired there. The others are cut into blocks. Each block derives its lightest edits from every role to every role, a
block's table being an item of the same kind, and the tables of a conversation are joined in order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from learnscale.llm.text import bound_arrow_batches
from learnscale.session import work_path

#: By the last role so far (its initial): the roles that may follow. Only after "" and "a" may a conversation end.
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What an unfinished message costs if it stays.
UNFINISHED = 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
#: A block ends after so many rows or characters.
BLOCK_ROWS = 400
BLOCK_CHARS = 1 << 20

_PARTITION_BITS = 33
_BATCH = 500
_ROWS = "array<struct<turn:long,role:string,text:string>>"
_TABLE = "array<struct<before:string,last:string,cost:long,edits:string>>"
PAIRS = ("su", "ua", "au")
COUNTS = ("n_turns", "blank", "duplicate", "truncated", "illegal", "cost")
_PART = ("first_turn long, last_turn long, n_turns long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "edits string, messages array<struct<role:string,text:string>>")

Row = tuple[int | None, str, str]


def _digest(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()


def find_faults(rows: Iterable[Row], seen: Iterable[bytes] = ()) -> str:
    """The first fault of each row: blank, a duplicate of an earlier one (or one in ``seen``), or cut off before its end."""
    seen, faults = set(seen), []
    for _, role, text in rows:
        key, known = _digest(role, text), len(seen)
        seen.add(key)
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append(BLANK if not end else DUPLICATE if len(seen) == known else TRUNCATED if end not in ".!?" else SOUND)
    return "".join(faults)


def lightest_edits(initials: str, faults: str, start: str = "", whole: bool = True) -> dict[str, tuple[int, str]]:
    """By the last role: cost and edits of the lightest repair of some rows that follow a message of role ``start``.

    With ``whole`` the conversation ends with these rows, and only its one lightest repair is returned. Otherwise nothing
    is inserted after the last row, as the rows to come may do that.
    """
    agenda, done, found = [(0, "", 0, start, False)], set(), {}
    while agenda:
        cost, edits, k, last, inserted = heapq.heappop(agenda)
        if (k, last, inserted) in done:
            continue
        done.add((k, last, inserted))
        if k == len(initials):
            if not whole:
                if not inserted:
                    found.setdefault(last, (cost, edits))
                continue
            if last in ENDS:
                return {last: (cost, edits)}
        else:
            heapq.heappush(agenda, (cost + COSTS[DELETE], edits + DELETE, k + 1, last, False))
            if faults[k] not in (BLANK, DUPLICATE):
                stay = cost + UNFINISHED * (faults[k] == TRUNCATED)
                if initials[k] in FOLLOWS[last]:
                    heapq.heappush(agenda, (stay + COSTS[KEEP], edits + KEEP, k + 1, initials[k], False))
                for role in FOLLOWS[last]:
                    if role in ROLES:
                        heapq.heappush(agenda, (stay + COSTS[REROLE], edits + REROLE, k + 1, role, False))
        for role in FOLLOWS[last]:
            if role in ROLES:
                heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, k, role, True))
    return found


def join_tables(tables: list[dict[str, dict[str, tuple[int, str]]]]) -> list[tuple[str, int, str]]:
    """For each block of a conversation its role before, cost and edits in the lightest repair of the whole.

    A block's edits end with a row's own edit, so of two repairs of the same rows neither begins with the other. Their
    order in the alphabet is thus settled by the blocks so far, and only its rank is carried on.
    """
    best, steps = {"": (0, 0)}, []
    for table in [*tables, {last: lightest_edits("", "", last) for last in FOLLOWS}]:
        found: dict[str, tuple[int, int, str, str]] = {}
        for before, (cost, rank) in best.items():
            for last, (more, edits) in table[before].items():
                found[last] = min(found.get(last, (cost + more, rank, edits, before)), (cost + more, rank, edits, before))
        order = sorted({x[1:3] for x in found.values()})
        best = {last: (x[0], order.index(x[1:3])) for last, x in found.items()}
        steps.append({last: (x[3], table[x[3]][last]) for last, x in found.items()})
    last, out = min(ENDS, key=lambda e: best.get(e, (float("inf"), 0))), []
    for step in reversed(steps):
        last, (cost, edits) = step[last]
        out.append((last, cost, edits))
    return out[::-1]


def repaired_messages(rows: Iterable[Row], edits: str, last: str = "") -> Iterator[tuple[str, str]]:
    """Role and text of the messages after the edits."""
    rows = iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)[1:]
        if edit != DELETE:
            if edit != KEEP:
                role = ROLES[next(r for r in FOLLOWS[last] if r in ROLES)]
            last = role[:1]
            yield role, text


def _initials(rows: list[Row]) -> str:
    return "".join(role[:1] or " " for _, role, _ in rows)


def _part(rows: list[Row], faults: str, before: str, cost: int, edits: str) -> dict:
    """What the result says about some consecutive rows of a conversation."""
    turns, initials = [t for t, _, _ in rows if t is not None], _initials(rows)
    return {
        "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "n_turns": len(set(turns)),
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in PAIRS for a, b in zip(initials, initials[1:])), "cost": cost, "edits": edits,
        "messages": [{"role": r, "text": t} for r, t in repaired_messages(rows, edits, before)]}


def _conversations(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[dict]:
    """Repair the conversations that begin and end among a task's sorted rows; give out the others in blocks."""
    at = TaskContext.get().partitionId() << _PARTITION_BITS
    key, rows, chars, whole, start = None, [], 0, False, True

    def block() -> dict:
        return {"key": key, "at": at, "rows": [{"turn": t, "role": r, "text": x} for t, r, x in rows],
                "digests": list({_digest(r, x) for _, r, x in rows})}

    for batch in batches:
        for own, *row in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if start or own != key:
                if rows and whole:
                    faults = find_faults(rows)
                    (cost, edits), = lightest_edits(_initials(rows), faults).values()
                    yield {"key": key, "at": at, "part": _part(rows, faults, "", cost, edits)}
                elif rows:
                    yield block()
                at, key, rows, chars, whole, start = at + 1, own, [], 0, not start, False
            elif len(rows) == block_rows or chars > BLOCK_CHARS:
                yield block()
                at, rows, chars, whole = at + 1, [], 0, False
            rows.append(tuple(row))
            chars += len(row[2])
    if rows:
        yield block()


def _map(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply a function from a task's batches to rows; the rows go back in batches of bounded size."""
    kind = to_arrow_schema(T.StructType.fromDDL(schema))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in function(found):
            rows.append(row)
            chars += sum(len(m["text"]) for m in row.get("rows") or (row.get("part") or row).get("messages") or ())
            if len(rows) == _BATCH or chars > BLOCK_CHARS:
                yield pa.RecordBatch.from_pylist(rows, kind)
                rows, chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, kind)

    return df.mapInArrow(batches, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for i in range(0, len(batch), _BATCH) for row in batch.slice(i, _BATCH).to_pylist())


def _tuples(rows: list[dict]) -> list[Row]:
    return [(r["turn"], r["role"], r["text"]) for r in rows]


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The faults of each block's rows, and its lightest edits from every role to every role."""
    for b in _rows(batches):
        rows = _tuples(b["rows"])
        faults, initials = find_faults(rows, b["seen"] or ()), _initials(rows)
        turns = [t for t, _, _ in rows if t is not None] or [None]
        table = [{"before": p, "last": q, "cost": c, "edits": e} for p in FOLLOWS for q, (c, e) in lightest_edits(initials, faults, p, False).items()]
        yield {"key": b["key"], "at": b["at"], "faults": faults, "ends": initials[0] + initials[-1], "turns": [turns[0], turns[-1]], "table": table}


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """What the lightest repair of a conversation does in each of its blocks, and what the border before it adds."""
    for conversation in _rows(batches):
        blocks, tables = conversation["blocks"], []
        for b in blocks:
            tables.append({p: {x["last"]: (x["cost"], x["edits"]) for x in b["table"] if x["before"] == p} for p in FOLLOWS})
        *steps, (_, cost, edits) = join_tables(tables)
        steps[-1] = (steps[-1][0], steps[-1][1] + cost, steps[-1][2] + edits)
        for i, (a, b, (before, cost, edits)) in enumerate(zip([None, *blocks], blocks, steps)):
            yield {"at": b["at"], "number": i, "n_parts": len(blocks), "before": before, "faults": b["faults"], "cost": cost, "edits": edits,
                   "illegal": int(i > 0 and a["ends"][1] + b["ends"][0] not in PAIRS),
                   "known_turns": int(i > 0 and b["turns"][0] is not None and a["turns"][1] == b["turns"][0])}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in _rows(batches):
        part = _part(_tuples(b["rows"]), b["faults"], b["before"], b["cost"], b["edits"])
        yield b | part | {"illegal": part["illegal"] + b["illegal"], "n_turns": part["n_turns"] - b["known_turns"]}


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Join the parts of each conversation, which come in order. Only one part is held at a time."""
    for key, parts in groupby(_rows(batches), lambda p: p["key"]):
        total, text, begun, turns, edits = dict.fromkeys(COUNTS, 0), hashlib.sha256(), False, [], []
        for p in parts:
            total = {c: total[c] + p[c] for c in COUNTS}
            turns += [t for t in (p["first_turn"], p["last_turn"]) if t is not None]
            turns = turns and [turns[0], turns[-1]]
            edits.append(p["edits"])
            if p["messages"]:
                text.update(("\n" * begun + "\n".join(f"{m['role']}:{m['text']}" for m in p["messages"])).encode())
                begun = True
        yield {"key": key, "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, **total,
               "edits": "".join(edits), "sha256": text.hexdigest()}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The repaired conversations, most of them in one row, very long ones in several parts.

    Columns: the conversation's key, number (of the part, from 0), n_parts, first_turn, last_turn and n_turns (different ones,
    without those of earlier parts), blank, duplicate, truncated and illegal (faults before the repair), cost, edits (an
    initial for each: delete, insert, keep, rerole) and messages, an array of role and text.

    Rows count in the order of their turn, nulls first, and rows with equal turns in that of role and text. A null role
    or text counts as one space, so such rows are blank or need another role. Repeated rows are duplicates. Rows with a null key make one
    conversation. An empty table gives no rows.
    """
    spark = rows.sparkSession
    bound_arrow_batches(spark)
    own = rows.select(F.col(conversation).alias("key"), F.col(turn).cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    own = own.select("*", F.left("text", F.lit(40)).alias("_begin"), F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_row"))
    order = [F.asc_nulls_first(c) for c in own.columns if c != "text"]
    key = f"key {own.schema['key'].dataType.simpleString()}"
    found = _stored(_map(own.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "turn", "role", "text"), partial(_conversations, block_rows=block_rows),
                         f"{key}, at long, rows {_ROWS}, digests array<binary>, part struct<{_PART}>"), "conversations")

    blocks = found.where("part is null").select("key", "at", "rows", "digests")
    earlier = F.row_number().over(Window.partitionBy("key", "digest").orderBy("at")) > 1
    seen = (blocks.select("key", "at", F.explode("digests").alias("digest")).select("at", "digest", earlier.alias("earlier"))
            .where("earlier").groupBy("at").agg(F.collect_list("digest").alias("seen")))
    tables = _map(blocks.join(seen, "at", "left").select("key", "at", "rows", "seen"), _tables,
                  f"{key}, at long, faults string, ends string, turns array<long>, table {_TABLE}")
    ordered = tables.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "faults", "ends", "turns", "table"))).alias("blocks"))
    choices = _map(ordered, _choices, "at long, number long, n_parts long, before string, faults string, cost long, edits string, illegal long, known_turns long")
    parts = _map(blocks.join(choices, "at").drop("digests"), _parts, f"{key}, number long, n_parts long, {_PART}")
    whole = found.where("part is not null").select("key", F.lit(0).cast("long").alias("number"), F.lit(1).cast("long").alias("n_parts"), "part.*")
    return whole.union(_stored(parts, "long_conversations")).withColumnRenamed("key", conversation)


def summary(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its counts, first_turn, last_turn, cost, edits and the text's sha256.

    The text is that of all messages, as role, colon and text, a line feed between them. A digest needs the whole text
    in order, so one task reads a conversation's parts, one after the other.
    """
    key = repaired.columns[0]
    rows = repaired.withColumnRenamed(key, "key")
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    columns = ["key", "first_turn", "last_turn", *COUNTS, "edits"]
    one = rows.where("n_parts = 1").select(*columns, F.sha2(lines, 256).alias("sha256"))
    kind = rows.schema["key"].dataType.simpleString()
    many = _map(rows.where("n_parts > 1").repartition("key").sortWithinPartitions("key", "number"), _summaries,
                f"key {kind}, first_turn long, last_turn long, {', '.join(f'{c} long' for c in COUNTS)}, edits string, sha256 string")
    return one.union(many).withColumnRenamed("key", key)
