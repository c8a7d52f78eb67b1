"""Cheapest repair of conversations whose turns do not alternate as they should.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. A turn can be kept, given another role or deleted,
and an empty turn can be inserted. These edits span a lattice: a node is a number
of turns read and the role last written. Two searches by least cost run towards
each other, from the start and from the end, until no undiscovered meeting point
can be as cheap as the best one. Of all cheapest paths the one whose letters come
first is taken.

A conversation is cut into blocks of bounded size. Paths are searched within each
block for every pair of roles at its borders, and joined by their costs, so even a
conversation that holds a large part of all turns is repaired in many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import saved
from starling.operators.joins import lookup_join

# The role last written, by its initial; "-" is the start. What may be kept after it, and what can be written.
KEPT_AFTER = {"-": "su", "s": "u", "u": "a", "a": "u"}
WRITTEN_AFTER = {"-": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
DELETE, WRITE, UNFINISHED = 3, 2, 1
# Faults of a turn: none, cut off before its end, blank, repeated. The last two have to go.
SOUND, CUT, BLANK, REPEATED = ".tbd"
BLOCK_TURNS = 4096

Node = tuple[int, str]


class Lattice:
    """The edits of a row of turns, given by the initials of their roles and by their faults.

    ``entry`` is the role written before them. Without ``leave`` the conversation
    must end properly; with it, the last turn must leave that role last written.
    """

    def __init__(self, initials: str, faults: str, entry: str, leave: str | None):
        self.initials, self.faults, self.whole = initials, faults, leave is None
        n = len(initials)
        self.start, self.goals = (0, entry), [(n, "-"), (n, "a")] if leave is None else [(n, leave)]

    def after(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """Letter, cost and end of every edit that can follow a node."""
        i, last = node
        if i < len(self.initials):
            yield "D", DELETE, (i + 1, last)
            if self.faults[i] in SOUND + CUT:
                extra = UNFINISHED * (self.faults[i] == CUT)
                if self.initials[i] in KEPT_AFTER[last]:
                    yield "K", extra, (i + 1, self.initials[i])
                yield "R", WRITE + extra, (i + 1, WRITTEN_AFTER[last])
        # What is inserted between two blocks belongs to the second.
        if i < len(self.initials) or self.whole:
            yield "I", WRITE, (i, WRITTEN_AFTER[last])

    def before(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """Letter, cost and start of every edit that can lead to a node."""
        i, last = node
        writers = [s for s, w in WRITTEN_AFTER.items() if w == last]
        if i:
            yield "D", DELETE, (i - 1, last)
            if self.faults[i - 1] in SOUND + CUT:
                extra = UNFINISHED * (self.faults[i - 1] == CUT)
                if self.initials[i - 1] == last:
                    yield from (("K", extra, (i - 1, s)) for s, kept in KEPT_AFTER.items() if last in kept)
                yield from (("R", WRITE + extra, (i - 1, s)) for s in writers)
        if i < len(self.initials) or self.whole:
            yield from (("I", WRITE, (i, s)) for s in writers)

    def search(self) -> tuple[int, list[dict[Node, int]]] | None:
        """Least cost from start to goal, and the costs of the nodes seen from either side."""
        seen = [{self.start: 0}, dict.fromkeys(self.goals, 0)]
        heaps = [[(0, node) for node in side] for side in seen]
        best = 0 if self.start in self.goals else None
        while heaps[0] and heaps[1]:
            # Ends only when no other crossing can be as cheap as the best one.
            if best is not None and heaps[0][0][0] + heaps[1][0][0] > best:
                break
            side = int(heaps[1][0] < heaps[0][0])
            cost, node = heapq.heappop(heaps[side])
            if cost > seen[side][node]:
                continue
            for _, more, other in (self.before if side else self.after)(node):
                total = cost + more
                if total < seen[side].get(other, total + 1):
                    seen[side][other] = total
                    heapq.heappush(heaps[side], (total, other))
                if other in seen[1 - side]:
                    met = total + seen[1 - side][other]
                    best = met if best is None else min(best, met)
        return None if best is None else (best, seen)

    def least_path(self, best: int, seen: list[dict[Node, int]]) -> str:
        """The first of all cheapest paths in order of their letters."""
        there, back = seen

        def crosses(paid: int, end: Node) -> bool:
            return end in back and paid + back[end] == best

        # Nodes on the near side from which a cheapest path leads across.
        ways = {n for n, paid in there.items() if any(crosses(paid + cost, end) for _, cost, end in self.after(n))}
        queue = list(ways)
        while queue:
            node = queue.pop()
            for _, cost, start in self.before(node):
                if start in there and start not in ways and there[start] + cost == there[node]:
                    ways.add(start)
                    queue.append(start)
        letters, node, paid = [], self.start, 0
        while node not in self.goals or paid < best:
            letter, cost, node = min(
                (letter, cost, end)
                for letter, cost, end in self.after(node)
                if crosses(paid + cost, end) or (end in ways and paid + cost == there[end])
            )
            letters.append(letter)
            paid += cost
        return "".join(letters)


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str, entry: str = "-", leave: str | None = None) -> tuple[int, str] | None:
    """Least cost and letters (D, I, K, R) of the edits that repair some turns, or None if nothing does."""
    lattice = Lattice(initials, faults, entry, leave)
    found = lattice.search()
    return found and (found[0], lattice.least_path(*found))


def block_paths(initials: pd.Series, faults: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """For each block, the cheapest edits between every two roles at its borders, by entry and letters."""

    def paths(row: tuple[str, str, bool, bool]) -> list[dict]:
        turns, marks, is_first, is_last = row
        ends = [(e, x) for e in ("-" if is_first else KEPT_AFTER) for x in ([None] if is_last else KEPT_AFTER)]
        found = [(e, edits[1], x, edits[0]) for e, x in ends if (edits := cheapest_edits(turns, marks, e, x))]
        return [dict(zip(("entry", "letters", "leave", "cost"), f)) for f in sorted(found, key=lambda f: f[:2])]

    return pd.Series([paths(row) for row in zip(initials, faults, first, last)])


def joined_paths(blocks: pd.Series) -> pd.Series:
    """For each conversation, the place of the chosen path in each of its blocks.

    Paths from one entry never begin with one another, so of equal costs the first
    in the order of their letters is right, whatever follows.
    """

    def choose(parts: list[dict]) -> list[int]:
        costs, steps = {None: 0}, []
        for paths in (part["paths"] for part in reversed(parts)):
            best: dict[str, tuple[int, int]] = {}
            for i, p in enumerate(paths):
                if p["leave"] in costs:
                    best[p["entry"]] = min(best.get(p["entry"], (1 << 62, 0)), (p["cost"] + costs[p["leave"]], i))
            steps.append((best, paths))
            costs = {entry: cost for entry, (cost, _) in best.items()}
        role, chosen = "-", []
        for best, paths in reversed(steps):
            chosen.append(best[role][1])
            role = paths[best[role][1]]["leave"]
        return chosen

    return blocks.map(choose)


def written_turns(entry: pd.Series, letters: pd.Series, initials: pd.Series) -> pd.Series:
    """The turns that remain of each block: number of the turn in it, if any, and the role if it is new."""

    def turns(last: str, edits: str, roles: str) -> list[dict]:
        out, at = [], 0
        for edit in edits:
            if edit != "D":
                last = roles[at] if edit == "K" else WRITTEN_AFTER[last]
                out.append({"turn": None if edit == "I" else at, "role": None if edit == "K" else ROLES[last]})
            at += edit != "I"
        return out

    return pd.Series([turns(*row) for row in zip(entry, letters, initials)])


def _digest(*columns: str) -> Column:
    """Equal for equal values only, nulls included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order, without their texts: number, initial of the role, fault and key of the text."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    ordered = saved(
        turns.select(
            F.struct("conv_id").alias("conv"),
            "turn",
            F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"),
            F.when(text == "", BLANK).when(~F.right(text, F.lit(1)).isin(*".!?"), CUT).otherwise(SOUND).alias("fault"),
            _digest("conv_id", "role", "text").alias("said"),
            _digest("conv_id", "turn", "role", "text").alias("key"),
        )
        .repartitionByRange("conv", "turn", "initial", "key")
        .sortWithinPartitions("conv", "turn", "initial", "key")
        .withColumn("row", F.monotonically_increasing_id()),
        "conversation-turns",
    )
    first = ordered.groupBy("said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    repeated = F.col("is_first").isNull() & (F.col("fault") != BLANK)
    return ordered.join(first, "row", "left").withColumn("fault", F.when(repeated, REPEATED).otherwise(F.col("fault")))


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and one row per conversation on its faults and edits.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are taken
    by number, null first, then by role and a hash of the text. A null text is blank, an unknown or null
    role must be replaced, and turns without a conv_id are one conversation. Equal
    rows are repetitions.

    The first result has conv_id, place (orders the turns of a conversation), role
    and text. The second has conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles do not follow each other), cost and
    audit, the letters of the edits: Delete, Insert, Keep, Rerole.
    """
    marked = saved(_marked(turns), "conversation-marks")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    block = F.floor(F.col("row") / block_turns)
    counts = saved(
        marked.groupBy("conv").agg(
            F.coalesce(span, F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(n) for f, n in ((BLANK, "blank"), (REPEATED, "duplicate"), (CUT, "truncated"))],
            F.min(block).alias("first_block"),
            F.max(block).alias("last_block"),
        ),
        "conversation-counts",
    )
    one = F.array_sort(F.collect_list(F.struct("row", "initial", "fault", "key")))
    blocks = marked.groupBy("conv", block.alias("block")).agg(one.alias("turns")).select(
        "conv",
        "block",
        *[F.array_join(F.col(f"turns.{c}"), "").alias(f"{c}s") for c in ("initial", "fault")],
        F.col("turns.key").alias("keys"),
    )
    path = "array<struct<entry:string,letters:string,leave:string,cost:long>>"
    ends = [F.col("block") == F.col(c) for c in ("first_block", "last_block")]
    searched = saved(
        lookup_join(blocks, counts.select("conv", "first_block", "last_block"), "conv", "block").select(
            "conv", "block", "initials", "keys", F.pandas_udf(block_paths, path)("initials", "faults", *ends).alias("paths")
        ),
        "conversation-paths",
    )
    # Costs only: the letters stay with their block.
    options = F.transform("paths", lambda p: F.struct(p["entry"].alias("entry"), p["leave"].alias("leave"), p["cost"].alias("cost")))
    places = searched.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", options.alias("paths")))).alias("blocks"))
    chosen = places.select(
        "conv",
        F.arrays_zip(
            F.col("blocks.block").alias("block"), F.pandas_udf(joined_paths, "array<int>")("blocks").alias("place")
        ).alias("steps"),
    ).select("conv", F.inline("steps"))
    edited = saved(
        searched.join(chosen, ["conv", "block"]).select("conv", "block", "initials", "keys", F.get("paths", "place").alias("path")),
        "conversation-edits",
    )
    return _repaired(turns, edited), _summary(counts, edited)


def _repaired(turns: DataFrame, edited: DataFrame) -> DataFrame:
    turn = "array<struct<turn:int,role:string>>"
    written = F.pandas_udf(written_turns, turn)("path.entry", "path.letters", "initials")
    kept = edited.select("conv", "block", "keys", F.posexplode(written).alias("at", "new")).select(
        "conv", F.struct("block", "at").alias("place"), F.col("new.role").alias("new_role"), F.get("keys", "new.turn").alias("key")
    )
    # Inserted turns have no text to look up; keys of their own spread them over the tasks.
    kept = kept.withColumn("key", F.coalesce("key", _digest("conv", "place")))
    texts = turns.select(_digest("conv_id", "turn", "role", "text").alias("key"), "role", "text").dropDuplicates(["key"])
    return kept.join(texts, "key", "left").select(
        "conv.conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _summary(counts: DataFrame, edited: DataFrame) -> DataFrame:
    # Of "uaua" the pairs are "ua", "au" and "ua"; blocks meet at their borders.
    legal = F.expr("size(filter(sequence(1, length(initials)), i -> substring(initials, i, 2) in ('su', 'ua', 'au')))")
    by_block = F.array_sort(
        F.collect_list(
            F.struct(
                "block",
                F.struct(F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("last")).alias("ends"),
                F.col("path.letters").alias("letters"),
            )
        )
    )
    sums = edited.groupBy("conv").agg(
        by_block.alias("blocks"),
        F.sum(F.length("initials") - legal).alias("unlike"),
        F.sum("path.cost").alias("cost"),
    )
    borders = F.expr("size(filter(sequence(1, size(blocks)), i -> concat(get(blocks, i - 1).ends.last, get(blocks, i).ends.first) in ('su', 'ua', 'au')))")
    return sums.join(counts, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.col("unlike") - borders - 1).alias("illegal"), "cost", F.array_join("blocks.letters", "").alias("audit"),
    )
