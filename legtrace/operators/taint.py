"""Where could stolen funds flow, and which share of an address's funds do they make up?

Addresses labelled as theft addresses (type ``TA``) are seeds. Funds follow the edges
of the stored flow graph (see ``flow_graph``), within their chain.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from legtrace.operators.common import BROADCAST_ROW_LIMIT, union_all

MOST_PARTS = 8
"""Rounds whose finds are kept apart before they are merged into one table."""

STILL = 1e-10
"""Shares are settled once no equation is off by more. Their error is then below 0.000001, unless funds
go through over 10,000 addresses on average before they leave a circle."""

PART_ROWS = 500_000
"""Rows of a part of the equations where these are few: smaller parts take longer to start than to work out."""

Store = Callable[[DataFrame, str], DataFrame]


def taint_seeds(base: DataFrame) -> DataFrame:
    """(chain, address) of every leg side whose cleaned label is typed as a theft address."""
    f = base.filter(F.col("from_is_ta") & F.col("from_address").isNotNull()).select("chain", F.col("from_address").alias("address"))
    t = base.filter(F.col("to_is_ta") & F.col("to_address").isNotNull()).select("chain", F.col("to_address").alias("address"))
    return f.unionByName(t).distinct()


def _reached(edges: DataFrame, start: DataFrame, store: Store, name: str) -> DataFrame:
    """(chain, address, hops) of every address that ``edges`` lead to from any address of ``start``, itself included."""
    new = store(start.select("chain", "address", F.lit(0).alias("hops")), f"{name}_0")
    seen = [new]
    for k in count(1):
        arrived = new.join(edges, ["chain", "address"]).select("chain", F.col("next").alias("address")).distinct()
        new = store(arrived.join(union_all(seen), ["chain", "address"], "left_anti").withColumn("hops", F.lit(k)), f"{name}_{k}")
        if new.isEmpty():
            return union_all(seen)
        seen.append(new)
        if len(seen) > MOST_PARTS:
            seen = [store(union_all(seen), f"{name}_merged_{k}")]


def _hubs(edges: DataFrame) -> DataFrame:
    """Per chain, the address that most others pay and are paid by."""
    sides = edges.select("chain", "address", F.lit(1).alias("paid"), F.lit(0).alias("got")).unionByName(
        edges.select("chain", F.col("next").alias("address"), F.lit(0).alias("paid"), F.lit(1).alias("got"))
    )
    sums = sides.groupBy("chain", "address").agg(F.least(F.sum("paid"), F.sum("got")).alias("both"))
    return sums.groupBy("chain").agg(F.max(F.struct("both", "address"))["address"].alias("address"))


def taint_hop_reachability(edges: DataFrame, seeds: DataFrame, store: Store) -> DataFrame:
    """Every (chain, address) that a theft address of its chain reaches, with the fewest hops and the number of such seeds.

    Most funds circle through a few exchanges. Every seed that reaches a chain's hub
    reaches all that the hub does, so these pairs of seed and address are counted, not
    listed. Only the others are followed one by one: which seeds reach an address is
    kept as bits, 64 seeds to a row, and each round passes on only the bits that are new.
    """
    key = ["chain", "address"]
    edges = edges.where("chain IS NOT NULL").select("chain", F.col("from_address").alias("address"), F.col("to_address").alias("next")).distinct()
    edges = edges.repartition("chain", "address").persist()  # every round joins them; they are moved once
    hubs = store(_hubs(edges), "taint_hubs")
    back = edges.select("chain", F.col("next").alias("address"), F.col("address").alias("next")).repartition("chain", "address").persist()
    to_hub = _reached(back, hubs, store, "taint_to_hub")
    back.unpersist()
    from_hub = _reached(edges, hubs, store, "taint_from_hub").select(*key, F.lit(True).alias("behind"))
    hops = _reached(edges, seeds.where("chain IS NOT NULL"), store, "taint_hops")

    numbered = seeds.join(to_hub.select(*key, F.lit(True).alias("counted")), key, "left").withColumn("counted", F.coalesce("counted", F.lit(False)))
    numbered = store(numbered.repartition("counted").withColumn("n", F.monotonically_increasing_id()), "taint_seeds")
    # Row ids of a stored table are dense within a file; blocks without any seed don't exist. Counted seeds have blocks of their own.
    block = F.shiftleft(F.shiftright("n", 6), 1) + F.col("counted").cast("long")
    new = numbered.select(*key, block.alias("block"), F.expr("shiftleft(1L, cast(n % 64 as int))").alias("seeds"))

    def listed(rows: DataFrame) -> DataFrame:
        """``rows`` without the pairs that are counted: those of counted seeds behind the hub."""
        return rows.join(from_hub, key, "left").where("block % 2 = 0 OR behind IS NULL").drop("behind")

    new = store(listed(new), "taint_round_0")
    seen = [new]
    for k in count(1):
        arrived = new.join(edges, key).groupBy("chain", F.col("next").alias("address"), "block").agg(F.bit_or("seeds").alias("arrived"))
        known = union_all(seen).groupBy(*key, "block").agg(F.bit_or("seeds").alias("seeds"))
        fresh = F.col("arrived").bitwiseAND(F.bitwise_not(F.coalesce("seeds", F.lit(0))))
        new = listed(arrived).join(known, [*key, "block"], "left").select(*key, "block", fresh.alias("seeds")).where("seeds != 0")
        new = store(new, f"taint_round_{k}")
        if new.isEmpty():
            break
        seen.append(new)
        if len(seen) > MOST_PARTS:
            seen = [store(union_all(seen).groupBy(*key, "block").agg(F.bit_or("seeds").alias("seeds")), f"taint_merged_{k}")]
    one_by_one = union_all(seen).groupBy(*key, "block").agg(F.bit_or("seeds").alias("seeds")).groupBy(*key).agg(F.sum(F.bit_count("seeds")).alias("listed"))
    at_once = from_hub.join(numbered.where("counted").groupBy("chain").agg(F.count("*").alias("all")), "chain").select(*key, "all")
    found = hops.join(one_by_one, key, "left").join(at_once, key, "left")
    total = F.coalesce("listed", F.lit(0)) + F.coalesce("all", F.lit(0))
    found = found.select(*key, F.col("hops").cast("int"), total.cast("long").alias("seed_count"))
    alone = seeds.where("chain IS NULL").select(*key, F.lit(0).alias("hops"), F.lit(1).cast("long").alias("seed_count"))  # no edge leaves them
    found = store(found.unionByName(alone), "taint_reachability")
    edges.unpersist()
    return found


def _settled(inner: DataFrame, rows: DataFrame, store: Store) -> DataFrame:
    """(id, x) that solve x = stolen + the sum of part * the sender's x, by the stabilized biconjugate gradient method.

    ``inner``: sender, id, part; ``rows``: id, stolen. Each step is one job, which keeps
    the products of its columns, from which the lengths of the next step follow.
    """
    itself = rows.select(F.col("id").alias("sender"), "id", F.lit(1.0).alias("times"), F.lit(True).alias("own"))
    matrix = itself.unionByName(inner.select("sender", "id", (-F.col("part")).alias("times"), F.lit(False).alias("own")))
    few = rows.count() <= BROADCAST_ROW_LIMIT
    # Every step joins the matrix, which is moved once. Few rows are sent to it whole.
    matrix = (matrix.repartition(1 + matrix.count() // PART_ROWS, "sender") if few else matrix.repartition("sender")).persist()

    def less_received(of: dict[str, str], kept: list[str]) -> list[Column]:
        """Columns ``kept``, and for each of ``of`` a new one: its value less what the senders' values give."""
        return [F.expr(f"sum(if(own, {c}, null)) AS {c}") for c in kept] + [F.expr(f"sum(times * {a}) AS {b}") for a, b in of.items()]

    def applied(rows: DataFrame, columns: list[Column]) -> DataFrame:
        sent = rows.withColumnRenamed("id", "sender")
        return matrix.join(F.broadcast(sent) if few else sent, "sender").groupBy("id").agg(*columns)

    # x: the shares so far; r: what is missing in each equation; p: the direction of the next step.
    once, twice = less_received({"p": "v", "r": "w"}, ["x", "r", "first", "p"]), less_received({"v": "q"}, ["x", "r", "first", "p", "v", "w"])
    products = ["first.r", "first.v", "first.w", "first.q", "r.w", "r.q", "v.w", "v.q", "w.w", "w.q", "q.q"]
    measured = [F.expr("max(abs(r)) AS missing")] + [F.expr(f"sum({ab.replace('.', ' * ')}) AS `{ab}`") for ab in products]
    rows = rows.selectExpr("id", "0D AS x", "stolen AS r", "stolen AS first", "stolen AS p")
    for k in count(1):
        seen = Observation()
        rows = store(applied(applied(rows, once), twice).observe(seen, *measured), f"share_{k}")
        d = seen.get
        if d["missing"] <= STILL:
            matrix.unpersist()
            return rows.select("id", "x")
        alpha = d["first.r"] / d["first.v"] if d["first.v"] else 0.0
        tt = d["w.w"] - 2 * alpha * d["w.q"] + alpha ** 2 * d["q.q"]
        ts = d["r.w"] - alpha * (d["v.w"] + d["r.q"]) + alpha ** 2 * d["v.q"]
        omega = ts / tt if alpha and tt > 0 else 1.0
        rho = -omega * (d["first.w"] - alpha * d["first.q"])
        beta = rho / d["first.r"] * alpha / omega if alpha and omega and abs(rho) > 1e-30 else 0.0
        s = f"(r - {alpha}D * v)"
        rest = f"({s} - {omega}D * (w - {alpha}D * q))"
        # Without beta the directions are used up: start again from the shares so far.
        rows = rows.selectExpr("id", f"x + {alpha}D * p + {omega}D * {s} AS x", f"{rest} AS r", f"{'first' if beta else rest} AS first", f"{rest} + {beta}D * (p - {omega}D * v) AS p")


def address_taint_share(edges: DataFrame, seeds: DataFrame, store: Store) -> DataFrame:
    """Which share of an address's incoming USD stems from theft addresses, through any number of hops.

    A theft address has share 1, any other the mean of its senders' shares, weighted by
    what they sent. These linear equations are solved for the addresses that pass funds
    on, by number instead of name: funds that circle through exchanges would take
    thousands of plain averaging steps. All shares start from 0 and change only where
    stolen funds arrive, so funds that circle among clean addresses stay clean.
    """
    key = ["chain", "address"]
    usd = edges.groupBy("chain", "from_address", "to_address").agg(F.sum("amount_usd_value").alias("usd")).where("usd > 0 AND chain IS NOT NULL")
    usd = store(usd.select("chain", F.col("from_address").alias("sender"), F.col("to_address").alias("address"), "usd"), "share_usd")
    incoming = store(usd.groupBy(*key).agg(F.sum("usd").alias("incoming_usd")), "share_incoming")
    open_ = incoming.join(seeds, key, "left_anti")
    part = store(usd.join(open_, key).select(*key, "sender", (F.col("usd") / F.col("incoming_usd")).alias("part")), "share_parts")
    thieves = seeds.select("chain", F.col("address").alias("sender"))
    stolen = part.join(thieves, ["chain", "sender"], "left_semi").groupBy(*key).agg(F.sum("part").alias("stolen"))
    passing = open_.select(*key).join(part.select("chain", F.col("sender").alias("address")), key, "left_semi").join(stolen, key, "left")
    passing = store(passing.select(*key, F.coalesce("stolen", F.lit(0.0)).alias("stolen"), F.monotonically_increasing_id().alias("id")), "share_passing")
    senders = passing.select("chain", F.col("address").alias("sender"), F.col("id").alias("from"))
    inner = part.join(senders, ["chain", "sender"]).join(passing, key).select(F.col("from").alias("sender"), "id", "part")
    numbered = passing.select("id", "stolen")
    shares = passing.select(*key, "id").join(_settled(inner, numbered, store), "id") if not numbered.where("stolen > 0").isEmpty() else passing.select(*key, F.lit(0.0).alias("x"))

    sent = shares.select("chain", F.col("address").alias("sender"), "x").unionByName(thieves.withColumn("x", F.lit(1.0)))
    solved = part.join(sent, ["chain", "sender"]).groupBy(*key).agg(F.least(F.lit(1.0), F.sum(F.col("part") * F.col("x"))).alias("taint_share")).where("taint_share > 1e-9")
    every = solved.unionByName(seeds.select(*key, F.lit(1.0).alias("taint_share")))
    found = every.join(incoming, key, "left").withColumn("incoming_usd", F.coalesce("incoming_usd", F.lit(0.0)))
    return store(found.withColumn("tainted_usd", F.col("taint_share") * F.col("incoming_usd")), "taint_shares")
