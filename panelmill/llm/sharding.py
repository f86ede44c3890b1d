"""Even shards that keep linked documents together, by balanced label propagation in SQL functions alone.

Linked documents start in shards drawn by hash. In each pass, joins count every document's neighbours per shard, and
those who would have more of them elsewhere ask to move. Requests are granted, best first, as far as equal weight
wants to come the other way or the shard has room (Ugander and Backstrom, 2013). Last, documents without links fill
every shard up to its even share.
"""

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from panelmill.functions.expressions import column, typed_literal
from panelmill.llm.support.offsets import with_offsets
from panelmill.llm.support.rows import KeyedTable
from panelmill.operators.lookup import Lookup, rows_per_task
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.sizes import hide_from_optimizer

# A document's label is copied once for every so many neighbours, so that a hub's links spread over many tasks.
_LINKS_PER_REPLICA = 64
# Requests of equal merit between two shards are granted in this many lots.
_N_MOVE_BUCKETS = 64
_MOVE_BUCKET_KEYS = ["shard", "target", "merit", "lot"]
_START_SEED = 101
_FILL_SEED = 102
_SLOT_SEED = 103


def build_group_links(
    docs: DataFrame, groups: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Links ``(a, b)`` from each document to the first of every group that it is in: a star, not all pairs.

    `groups` is an array of values that name a row's groups. Null values and null ids link nothing.
    """
    members = pin(
        docs.select(
            column(id_column).alias("a"), explode(groups).alias("group")
        ).dropna()
    )
    firsts = (
        members.groupBy("group")
        .agg(F.min("a").alias("b"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return (
        Lookup(firsts.drop("size"))
        .join(members, ["group"], row_key="a")
        .where("a != b")
        .select("a", "b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    weight: Column | str | None = None,
    id_column: str = "doc_id",
    max_passes: int | None = None,
) -> DataFrame:
    """Every row with its ``shard``, from 0, and its ``slot`` there, gapless from 0 in a repeatable random order.

    `links` has two columns of ids. A shard's total `weight`, a whole number per row, differs from the even share
    by at most the heaviest row's. Without a weight, the shards' row counts are at most one apart. Balance comes
    first: a group of linked rows that no shard can hold is split.

    Null weights and those below 1 count as 1. Links are undirected; repeated ones count once, and those to the row
    itself, to null or to an unknown id are ignored. Every row gets a slot of its own, also if its id is null or
    repeats; links to a repeated id concern its first row. A document whose best shards tie stays where it is, if
    that is one of them, and otherwise draws one.

    Passes go on until no document wishes to move, or the moves that can still be granted join no more links.
    `max_passes` ends them earlier, at the price of more links between shards.
    """
    if n_shards < 1:
        raise ValueError(f"Cannot make {n_shards} shards")
    keyed = KeyedTable(docs, id_column)
    mass = lit(1) if weight is None else greatest(column(weight), lit(1))
    nodes, measures = checkpoint_and_measure(
        keyed.select(id=column(id_column), weight=mass.cast("long")),
        total=zeroifnull(F.sum("weight")),
    )
    even, spare = divmod(measures["total"], n_shards)
    capacities = [even + (shard < spare) for shard in range(n_shards)]

    edges, state = _build_graph(nodes, links, n_shards)
    state, room = _propagate_labels(
        state, edges, _compute_remaining_capacity(state, capacities), max_passes
    )
    shards = pin(
        _fill_remaining_capacity(
            nodes,
            pin(state.select("key", "weight", "shard", "hold")),
            capacities,
            room,
            keyed.n_rows,
        )
    )
    slots = with_offsets(shards, ["shard"], lit(1), keyed.n_rows, _SLOT_SEED)
    return keyed.attach(slots.withColumnRenamed("offset", "slot"))


def _build_graph(
    nodes: DataFrame, links: DataFrame, n_shards: int
) -> tuple[DataFrame, DataFrame]:
    """The edges in both directions, each assigned to a ``copy`` of its neighbour, and the linked nodes' first state."""
    ends = links.toDF("a", "b").where("a != b")
    both_ways = pin(ends.selectExpr("stack(2, a, b, b, a) AS (id, other)").distinct())
    degrees = both_ways.groupBy("id").agg(
        ceil(F.count("*") / _LINKS_PER_REPLICA).alias("n_copies")
    )
    firsts = nodes.groupBy("id").agg(
        F.min("key").alias("key"), min_by("weight", "key").alias("weight")
    )
    start = pmod(xxhash64("key", lit(_START_SEED)), lit(n_shards)).cast("int")
    state = pin(
        firsts.join(degrees, "id").withColumns({"shard": start, "hold": lit(0)})
    )
    hubs = Lookup(state.where("n_copies > 1").selectExpr("id AS other", "n_copies"))
    edges = hubs.join(both_ways, ["other"], "left", row_key="id")
    return (
        pin(
            edges.selectExpr(
                "id", "other", "pmod(xxhash64(id), coalesce(n_copies, 1)) AS copy"
            )
        ),
        state,
    )


def _propagate_labels(
    state: DataFrame, edges: DataFrame, room: list[int], max_passes: int | None
) -> tuple[DataFrame, list[int]]:
    """The state with most links inside shards that propagation reaches, and the room that it leaves.

    Neighbours can trade places for ever, so progress is measured in links and not in moves. When an even and an odd
    pass have joined none, every node with a wish asks at once. If that joins none either, the labels have settled.
    """
    best = (state, room)
    most_inside = -1
    last_gain = 0
    for number in count():
        state, measures = checkpoint_and_measure(
            _with_target_shards(state, edges, number),
            n_wishes=F.count("target"),
            n_asking=expr("count_if(asks AND target IS NOT NULL)"),
            n_inside=zeroifnull(F.sum("at_home")),
        )
        # Joins multiply size estimates, whose digits would grow with the passes until planning outlasts the work.
        state = hide_from_optimizer(state)
        if measures["n_inside"] > most_inside:
            best = (state, room)
            most_inside = measures["n_inside"]
            last_gain = number
        if not measures["n_wishes"] or number - last_gain > 2 or number == max_passes:
            return best
        if number - last_gain == 2 or not measures["n_asking"]:
            state = state.withColumn("asks", lit(True))
        grants = _approve_moves(state, room, measures["n_wishes"])
        room = _compute_remaining_capacity(
            grants.frame.selectExpr(
                "stack(2, shard, -moved, target, moved) AS (shard, weight)"
            ),
            room,
        )
        state = grants.join(state, _MOVE_BUCKET_KEYS, "left", row_key="key").selectExpr(
            "id",
            "key",
            "weight",
            "n_copies",
            "hold",
            "if(asks AND moved > 0, target, shard) AS shard",
        )


def _with_target_shards(state: DataFrame, edges: DataFrame, pass_no: int) -> DataFrame:
    """The state with the ``target`` in which a node would have most neighbours, if that is more than it has.

    Two neighbours that both moved would only trade places. So a node ``asks`` in even passes if it follows a
    smaller id, which gathers stars at once, and in odd passes by the toss of a coin. Its ``hold`` is higher the more
    neighbours it has, and the fewer they have. Among equal gains it favours groups that can still be made whole.
    """
    labels = state.selectExpr(
        "id AS other",
        "explode(sequence(0L, n_copies - 1)) AS copy",
        "shard AS target",
        "1 + 3 div n_copies AS pull",
    )
    votes = (
        edges.join(labels, ["other", "copy"])
        .groupBy("id", "target")
        .agg(
            expr("count(*) AS n_votes"),
            expr("bool_or(other < id) AS follows"),
            expr("sum(pull) AS pull"),
        )
    )
    own = ["id", "key", "weight", "n_copies", "shard"]
    tallies = (
        state.join(votes, "id", "left")
        .groupBy(*own)
        .agg(
            expr(
                f"max(struct(n_votes, xxhash64(target, {pass_no}), target, follows)) AS best"
            ),
            expr("sum(if(target = shard, n_votes, 0)) AS at_home"),
            expr("int(log2(greatest(sum(pull), 1))) AS hold"),
        )
    )
    return tallies.selectExpr(
        *own,
        "hold",
        "at_home",
        "if(best.n_votes > at_home, best.target, null) AS target",
        (
            f"pmod(xxhash64(key, 'coin', {pass_no}), 2) = 0 AS asks"
            if pass_no % 2
            else "best.follows AS asks"
        ),
        "4 * int(log2(greatest(best.n_votes - at_home, 1))) + least(hold, 3) AS merit",
        f"pmod(xxhash64(key, 'lot', {pass_no}), {_N_MOVE_BUCKETS}) AS lot",
    )


def _compute_remaining_capacity(state: DataFrame, capacities: list[int]) -> list[int]:
    loads = dict(state.groupBy("shard").agg(F.sum("weight")).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _approve_moves(state: DataFrame, room: list[int], n_wishes: int) -> Lookup:
    """The lots that go, and the weight ``moved``: as swaps while opposite demand covers them, then as far as room."""
    asking = state.where("asks AND target IS NOT NULL").groupBy(*_MOVE_BUCKET_KEYS)
    # There are no more lots than wishes. A task's worth of lots is decided without further shuffles.
    lots = asking.agg(F.sum("weight").alias("weight")).coalesce(
        -(-n_wishes // rows_per_task(state.sparkSession))
    )
    pair = Window.partitionBy(least("shard", "target"), greatest("shard", "target"))
    upward = col("shard") < col("target")

    def flow(window: Window, is_upward: Column) -> Column:
        up, down = (
            F.sum(when(way, col("weight")).otherwise(0)).over(window)
            for way in (upward, ~upward)
        )
        return when(is_upward, up).otherwise(down)

    swaps = lots.withColumn(
        "is_swap",
        flow(pair.orderBy(desc("merit"), "lot"), upward) <= flow(pair, ~upward),
    )
    queued = F.sum(F.sum("weight")).over(
        Window.partitionBy("target").orderBy(desc("merit"), "lot")
    )
    has_room = queued <= typed_literal(room, "array<bigint>")[col("target")]
    admissions = Lookup(
        swaps.where("NOT is_swap")
        .groupBy(*_MOVE_BUCKET_KEYS[1:])
        .agg(has_room.alias("has_room"))
    )
    decided = swaps.join(admissions.hinted, _MOVE_BUCKET_KEYS[1:], "left").where(
        "is_swap OR has_room"
    )
    return Lookup(decided.selectExpr(*_MOVE_BUCKET_KEYS, "weight AS moved"))


def _fill_remaining_capacity(
    nodes: DataFrame,
    placed: DataFrame,
    capacities: list[int],
    room: list[int],
    n_rows: int,
) -> DataFrame:
    """Every ``key`` with its ``shard``. Unlinked nodes, and the loosest ones of overfull shards, take up the room."""
    if min(room) < 0:
        firmest_first = Window.partitionBy("shard").orderBy(desc("hold"))
        total = F.sum("weight")
        firmer = placed.groupBy("shard", "hold").agg(
            (F.sum(total).over(firmest_first) - total).alias("firmer")
        )
        lined_up = with_offsets(
            placed, ["shard", "hold"], col("weight"), n_rows, _FILL_SEED
        )
        fits = (
            expr("firmer + offset + weight")
            <= typed_literal(capacities, "array<bigint>")[col("shard")]
        )
        placed = pin(
            Lookup(firmer).join(lined_up, ["shard", "hold"], row_key="key").where(fits)
        )
        room = _compute_remaining_capacity(placed, capacities)
    free = pin(nodes.select("key", "weight").join(placed, "key", "left_anti"))
    fillers = with_offsets(free, [], col("weight"), n_rows, _FILL_SEED)
    shard = _bisect_right(list(accumulate(room)), expr("offset + weight div 2"))
    return placed.select("key", "shard").union(fillers.select("key", shard))


def _bisect_right(ascending: list[int], value: Column) -> Column:
    """How many of the numbers don't exceed the value, by binary search."""

    def advance(count: Column, stride: Column) -> Column:
        is_passed = (
            get(typed_literal(ascending, "array<bigint>"), count + stride - 1) <= value
        )
        return when(is_passed, count + stride).otherwise(count)

    strides = [1 << level for level in reversed(range(len(ascending).bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
