"""Even shards of a corpus that keep linked documents together.

Documents of one group are all linked to each other; the group stands for those
links, so they are never listed. Linked documents start in shards drawn by hash
and move by balanced label propagation: in every round each moves towards the
shard that holds most of its neighbours, as far as that shard has room. Seats
that are given up in the same round count as room, so full shards can exchange
documents. Rounds go on while they bring documents together.

What is left is settled from counts alone: groups in one piece keep their
shard, largest first, while it has room for them, and groups that are cut or
lost their seat go whole where most room is left. Documents without links fill
the free slots, which makes the shards' counts differ by one at most.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.llm.tables import stored
from goldmart.operators.keys import dense_key

#: Rounds end when fewer than this share of the cut documents found their group in the last one.
WORTHWHILE = 0.01


def _draw(*cols: str | Column) -> Column:
    """A number from 0 to 1 that only depends on ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)


def _per_shard(counts: DataFrame, shards: int) -> list[int]:
    """Sum of ``n`` for each shard."""
    found = dict(counts.groupBy("shard").agg(F.sum("n")).collect())
    return [found.get(s) or 0 for s in range(shards)]


def _at(values: list, index: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), index)


def admitted_shares(flows: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """Which share of those who want to enter each shard can, for ``flows`` of documents ``(from, to)``.

    A shard takes as many as it has ``room`` for and as leave it, and who
    leaves depends on what the other shards take.
    """
    asked = [sum(n for (_, to), n in flows.items() if to == s) for s in range(len(room))]
    shares = [1.0] * len(room)
    for _ in range(100):
        left = [sum(n * shares[to] for (home, to), n in flows.items() if home == s) for s in range(len(room))]
        shares = [min(1.0, (r + out) / a) if a else 1.0 for r, out, a in zip(room, left, asked)]
    return shares


def _move(linked: DataFrame, quotas: list[int], round_no: int) -> tuple[DataFrame, int]:
    """``linked`` after one round of moves towards neighbours, and how many documents wanted to move."""
    members = stored(linked.groupBy("group", "shard", "members").agg(F.count(F.lit(1)).alias("n")), "shards")
    room = [max(q - n, 0) for q, n in zip(quotas, _per_shard(members, len(quotas)))]
    # The larger part of a group draws the smaller ones, and between equal parts a hash decides. A group that no shard
    # can hold gathers where there still is room.
    can_draw = (F.col("members") <= min(quotas)) | (_at(room, F.col("shard")) > 0)
    pull = F.struct("n", F.xxhash64("group", "shard").alias("tie"), F.col("shard").alias("home"))
    best = members.where(can_draw).groupBy("group").agg(F.max(pull).alias("best"))
    wanted = stored(members.join(best, "group").where(F.col("best") > pull).select("group", "shard", "n", "best.home"), "shards")
    flows = {(r[0], r[1]): r[2] for r in wanted.groupBy("shard", "home").agg(F.sum("n")).collect()}
    if not flows:
        return linked, 0
    moves = _draw("row", F.lit(round_no)) < _at(admitted_shares(flows, room), F.col("home"))
    moved = linked.join(wanted.drop("n"), ["group", "shard"], "left").withColumn(
        "shard", F.when(F.col("home").isNotNull() & moves, F.col("home")).otherwise(F.col("shard"))
    )
    return stored(moved.drop("home"), "shards"), sum(flows.values())


def propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """``linked (row, group, members, shard)`` after as many rounds of moves as bring documents together."""
    round_no, before, asked = 0, None, None
    while asked != 0 and (before is None or asked < (1 - WORTHWHILE) * before):
        before, round_no = asked, round_no + 1
        linked, asked = _move(linked, quotas, round_no)
    return linked


def plan_groups(sizes: dict[int, list[int]], room: list[int]) -> dict[int, tuple[list[int], list[int]]]:
    """How many groups of each size stay in every shard, and how many others it takes.

    ``sizes`` has, for each number of members, how many groups are whole in
    each shard, and last how many are in none. The largest come first, and
    groups of one size go where most room is left. Groups are missing from the
    plan only when no shard has room for one more.
    """
    room, plan = list(room), {}
    for members, homes in sorted(sizes.items(), reverse=True):
        stay = [min(n, r // members) for n, r in zip(homes, room)]
        room = [r - n * members for r, n in zip(room, stay)]
        groups = sum(homes) - sum(stay)
        # The highest level of room at which the shards can stop and still take all groups.
        low, high = 0, max(room) + 1
        while high - low > 1:
            level = (low + high) // 2
            low, high = (level, high) if sum(max(r - level, 0) // members for r in room) >= groups else (low, level)
        taken = [max(r - low, 0) // members for r in room]
        surplus = max(sum(taken) - groups, 0)
        for s, n in enumerate(taken):
            taken[s] -= min(n, surplus)
            surplus -= n - taken[s]
            room[s] -= taken[s] * members
        plan[members] = stay, taken
    return plan


def _place(groups: DataFrame, room: list[int]) -> DataFrame:
    """``(group, shard)`` for ``groups (group, members, home)``; null where no shard has room for the whole group."""
    numbered = dense_key(groups, ["members", "home", "group"], "number")
    counts = numbered.groupBy("members", "home").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    sizes: dict[int, list[int]] = {}
    for r in counts:
        sizes.setdefault(r["members"], [0] * (len(room) + 1))[-1 if r["home"] is None else r["home"]] = r["n"]
    plan, rows, moving = plan_groups(sizes, room), [], dict.fromkeys(sizes, 0)
    for r in counts:
        stay, taken = plan[r["members"]]
        staying = 0 if r["home"] is None else stay[r["home"]]
        # Groups without a seat are numbered on within their size and take the shards' places in turn.
        rows.append((r["first"], r["first"] + staying, moving[r["members"]], list(accumulate(taken)), r["members"], r["home"]))
        moving[r["members"]] += r["n"] - staying
    columns = "first long, moves_from long, moved_before long, ends array<long>, _members long, _home int"
    seats = groups.sparkSession.createDataFrame(rows, columns)
    same = (F.col("members") == F.col("_members")) & F.col("home").eqNullSafe(F.col("_home"))
    turn = F.col("number") - F.col("moves_from") + F.col("moved_before")
    taker = F.size(F.filter("ends", lambda end: end <= turn))
    shard = F.when(F.col("number") < F.col("moves_from"), F.col("home")).when(taker < len(room), taker)
    return numbered.join(F.broadcast(seats), same).select("group", shard.alias("shard"))


def balanced_shards(docs: DataFrame, group_cols: list[str], shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, each row's place in its shard, without gaps from 0.

    Rows equal in ``group_cols`` (nulls are equal) are linked. Counts of rows
    differ by one at most between shards; a group is cut only where no shard
    has room for it beside the larger ones. Columns of ``docs`` named like a result are
    replaced. ``docs`` should be narrow: join the texts
    afterwards. Repeated rows are rows of their own.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    keyed = docs.select(F.struct(*kept).alias("doc"), F.xxhash64(*group_cols).alias("group"))
    keyed = stored(keyed.withColumn("row", F.xxhash64("doc", F.monotonically_increasing_id())), "shards")
    total = keyed.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    groups = stored(keyed.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shards")
    drawn = F.pmod("row", F.lit(shards)).cast("int").alias("shard")
    grouped = stored(keyed.join(groups, "group", "left").select("*", F.when(F.col("members") > 1, drawn).alias("shard")), "shards")
    linked = propagate(grouped.where("members > 1").select("row", "group", "members", "shard"), quotas)

    fits = F.col("members") <= min(quotas)
    held = _per_shard(linked.where(~fits).withColumn("n", F.lit(1)), shards)
    ends = linked.where(fits).groupBy("group", "members").agg(F.min("shard").alias("home"), F.max("shard").alias("other"))
    homes = ends.select("group", "members", F.when(F.col("home") == F.col("other"), F.col("home")).alias("home"))
    placed = _place(homes, [max(q - h, 0) for q, h in zip(quotas, held)])
    whole = grouped.where(F.col("members").isNull() | fits).drop("shard").join(placed, "group", "left")
    spread = grouped.where(~fits).drop("shard").join(linked.where(~fits).select("row", "shard"), "row")
    return _fill(whole.unionByName(spread), quotas).select("doc.*", "shard", "slot")


def _fill(nodes: DataFrame, quotas: list[int]) -> DataFrame:
    """Final ``shard`` and ``slot``: rows beyond a shard's quota and rows without a shard take the free slots."""
    # Rows without a shard come first; in each shard the largest groups come last and are cut first.
    numbered = dense_key(nodes, ["shard", "members", "group", "row"], "number")
    counts = dict(numbered.groupBy("shard").count().collect())
    held = [counts.get(s, 0) for s in range(len(quotas))]
    stay = [min(h, q) for h, q in zip(held, quotas)]
    loose = counts.get(None, 0)
    starts, spilled, free = [loose], [loose], [0]
    for h, s, q in zip(held, stay, quotas):
        starts.append(starts[-1] + h)
        spilled.append(spilled[-1] + h - s)
        free.append(free[-1] + q - s)

    shard = F.col("shard")
    rank = F.col("number") - 1 - F.coalesce(_at(starts, shard), F.lit(0))
    stays = shard.isNotNull() & (rank < _at(stay, shard))
    order = F.when(shard.isNull(), rank).otherwise(rank - _at(stay, shard) + _at(spilled, shard))
    placed = numbered.withColumn("rank", rank).withColumn("order", F.when(~stays, order))
    filled = reduce(add, ((F.col("order") >= n).cast("int") for n in free[1:-1]), F.lit(0))
    placed = placed.withColumn("filled", filled)
    slot = F.col("order") - _at(free, F.col("filled")) + _at(stay, F.col("filled"))
    return placed.withColumn("slot", F.coalesce(slot, F.col("rank")).cast("long")).withColumn(
        "shard", F.when(F.col("order").isNull(), shard).otherwise(F.col("filled")).cast("int")
    )
