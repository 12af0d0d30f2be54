"""Dealing documents to shards of equal size that keep linked documents together.

Documents with a link key in common are neighbours.  They start in shards cut from
the order of their keys.  Then, in rounds of balanced label propagation, every
document learns in which shard most neighbours of each of its keys are, and moves to
the best of them as far as that shard's quota allows.  At last, shards over their
exact size give away documents without links first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators.ranks import add_rank
from wellspark.llm.storage import stored


@dataclass(frozen=True)
class ShardingRules:
    """``slack`` is how far over its even share a shard may grow between rounds;
    ``bucket_rows`` is about how many rows one task ranks."""

    shards: int = 40
    rounds: int = 2
    slack: float = 0.05
    bucket_rows: int = 2000


def _sizes(placed: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}  # one row per shard
    return [found.get(s, 0) for s in range(shards)]


def _first_shards(rows: DataFrame, links: DataFrame, total: int, rules: ShardingRules) -> DataFrame:
    """Equal ranges of the documents in the order of their most common link key."""
    width = max(1, total // rules.bucket_rows)
    lead = links.join(links.groupBy("link").count(), "link").groupBy("row_id").agg(
        F.max(F.struct("count", "link")).alias("lead"), F.count(F.lit(1)).alias("links")
    )
    keyed = rows.join(lead, "row_id", "left").select(
        "row_id",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("lead.link", F.xxhash64("row_id")).alias("link"),
        # The documents of a very common link are ranked in parts, all others side by side.
        F.floor(F.coalesce("lead.count", F.lit(1)) / rules.bucket_rows).alias("_parts"),
    )
    keyed = keyed.select(
        "row_id", "links", "link", F.pmod(F.xxhash64("link"), F.lit(width)).alias("_key"),
        F.when(F.col("_parts") > 0, F.col("link")).otherwise(0).alias("_common"),
        F.pmod(F.xxhash64("row_id"), F.greatest("_parts", F.lit(1))).alias("_part"),
    )
    ranked = add_rank(stored(keyed, "shard-order"), "rank", [], ["_key", "_common", "_part"], ["link", "row_id"])
    return ranked.select("row_id", "links", "link", "_part", F.floor(F.col("rank") * rules.shards / total).cast("int").alias("shard"))


def _propagate(placed: DataFrame, links: DataFrame, total: int, rules: ShardingRules) -> DataFrame:
    """One round: documents move to the shard of most neighbours, within the quotas."""
    sizes = _sizes(placed, rules.shards)
    here = links.join(placed.select("row_id", "shard"), "row_id")
    votes = here.groupBy("link", "shard").count()
    best = votes.groupBy("link").agg(
        F.max_by("shard", F.struct("count", -F.col("shard"))).alias("to"), F.max("count").alias("near"), F.count(F.lit(1)).alias("spread")
    )
    wishes = here.join(best.where("spread > 1"), "link").groupBy("row_id", "shard").agg(
        F.max_by(F.struct("to", "link", "near"), F.struct("near", "link")).alias("wish")
    )
    wishes = wishes.where("wish.to != shard").select("row_id", "wish.*").withColumn("gain", F.length(F.bin("near")))
    wishes = stored(wishes, "shard-wishes")
    # Quotas: per shard, classes of falling gain fill the free room; the class that does
    # not fit gets a share of its links.  The table has a row per shard and power of two.
    room = [max(0, int(total / rules.shards * (1 + rules.slack)) - n) for n in sizes]
    shares, used = {}, dict(enumerate([0] * rules.shards))
    for r in wishes.groupBy("to", "gain").count().orderBy("to", F.desc("gain")).collect():
        shares[r.to, r.gain] = min(1.0, max(0, room[r.to] - used[r.to]) / r["count"])
        used[r.to] += r["count"]
    if not any(shares.values()):
        return placed
    share = F.create_map(*[F.lit(x) for (to, gain), s in shares.items() for x in (f"{to}:{gain}", float(s))])
    accepted = wishes.where(
        F.pmod(F.xxhash64("link", F.lit(1)), F.lit(1 << 20)) < share[F.concat_ws(":", "to", "gain")] * (1 << 20)
    )
    moved = placed.join(accepted.select("row_id", "to"), "row_id", "left")
    return stored(moved.select("row_id", "links", "link", "_part", F.coalesce("to", "shard").alias("shard")), "shard-round")


def _level(placed: DataFrame, total: int, rules: ShardingRules) -> DataFrame:
    """Counts at most one apart: shards over their size give documents
    without links first, then whole groups of linked ones."""
    n = rules.shards
    sizes = _sizes(placed, n)
    target = [total // n + (s < total % n) for s in range(n)]
    surplus = [max(0, have - want) for have, want in zip(sizes, target)]
    missing = [max(0, want - have) for have, want in zip(sizes, target)]
    running = lambda values: [sum(values[: k + 1]) for k in range(len(values))]
    if not any(surplus):
        return placed
    array = lambda values: F.array(*[F.lit(int(v)) for v in values])
    width = max(1, total // n // rules.bucket_rows)
    order = placed.withColumn("_linked", F.least("links", F.lit(1)).cast("int")).withColumn("_part", F.pmod(F.xxhash64("link", "_part"), F.lit(width)))
    ranked = add_rank(order, "rank", ["shard"], ["_linked", "_part"], ["link", "row_id"])
    before = array([0, *running(surplus)[:-1]])
    place = F.when(F.col("rank") < array(surplus)[F.col("shard")], before[F.col("shard")] + F.col("rank"))
    taker = F.size(F.filter(array(running(missing)), lambda end: end <= F.col("_place")))
    ranked = ranked.withColumn("_place", place)
    return ranked.select("row_id", "links", F.when(F.col("_place").isNull(), F.col("shard")).otherwise(taker).cast("int").alias("shard"))


def shard_rows(rows: DataFrame, links: DataFrame, rules: ShardingRules = ShardingRules()) -> DataFrame:
    """Rows with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    ``rows`` has a unique ``row_id``; ``links`` has ``row_id`` and a long ``link`` key
    for every document that shares it with others.  Shard sizes differ by one row at
    most.  Links shared by more rows than a shard holds are spread over several.
    Both tables are read several times: store them first.
    """
    total = rows.count()
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    placed = stored(_first_shards(rows, links, total, rules), "shard-start")
    for _ in range(rules.rounds):
        placed = _propagate(placed, links, total, rules)
    placed = stored(_level(placed, total, rules), "shard-level")
    width = max(1, total // rules.shards // rules.bucket_rows)
    slots = placed.withColumn("_part", F.pmod(F.xxhash64("row_id", F.lit(2)), F.lit(width)))
    slots = add_rank(slots, "slot", ["shard"], ["_part"], ["row_id"]).select("row_id", "shard", "slot")
    return rows.join(slots, "row_id")


def shard_documents(docs: DataFrame, rules: ShardingRules = ShardingRules()) -> DataFrame:
    """Every document's size, text checksum, shard and slot; equal texts are linked.

    The size is the text's UTF-8 bytes plus 16 for its row.  A null text has no bytes
    and is linked like an empty one.  Repeated rows and null ids are rows of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        ),
        "shard-rows",
    )
    shared = rows.groupBy("link").count().where("count > 1").select("link")
    links = stored(rows.select("row_id", "link").join(shared, "link"), "shard-links")
    return shard_rows(rows.drop("link"), links, rules)
