"""Choosing documents so that sources get target shares of the training tokens.

Sources are the leaves of a tree (domain, language, source).  A token budget is split
from the root down in proportion to weights: wanted shares of the tokens where they are
given, else what follows from the sizes.  A node takes at most what the documents
below it can give in the allowed epochs; what it can't take goes to its siblings.
Since no node is given more than its own children can take, only a shortage that the
siblings can't fill reaches the level above.

Each leaf then reads its documents in seeded random orders, one per epoch, until its
budget is used up: whole epochs first, then a prefix of the next order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.rows import numbered, text_of
from wellspark.llm.storage import stored

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixingRules:
    """``budget`` is the tokens to choose, as a share of all tokens there are.
    ``shares`` lists wanted shares of the budget as (level, name, share), such as
    ``("source", "web", 0.3)``; what a level doesn't list divides the rest.
    ``temper`` sets the target weight of other nodes: their tokens to this power, so
    that small languages and sources get more than their share.  Each order of a leaf is
    cut at about ``parts`` places first, then inside one part."""

    budget: float = 1.0
    shares: tuple[tuple[str, str | None, float], ...] = ()
    temper: float = 0.8
    epochs: int = 3
    seed: int = 17
    parts: int = 1024


def form_of(text: Column) -> Column:
    """The domain of a text by its form: ``table`` if bars separate its cells, ``list``
    if most lines are short, else ``prose``."""
    bars, lines = F.regexp_count(text, F.lit(r"[|\t]")), F.regexp_count(text, F.lit("\n")) + 1
    size = F.length(text)
    return F.when(bars * 40 > size, "table").when((lines >= 5) & (lines * 40 > size), "list").otherwise("prose")


def _name(column: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def wanted_weights(leaves: DataFrame, rules: MixingRules) -> DataFrame:
    """``leaves`` with the ``weight`` of each: its share of a budget that any leaf could fill.

    Starting from the tempered sizes, the leaves are scaled to the wanted shares of one
    level after the other, in turns if several levels have some.
    """
    weight, above = F.lit(1.0), []
    for level in LEVELS:
        node, size = Window.partitionBy(*above, level), f"_{level}"
        leaves = leaves.withColumn(size, F.pow(F.sum("tokens").over(node), F.lit(rules.temper)))
        leaves = leaves.withColumn(size + "_part", F.col(size) / F.count(F.lit(1)).over(node))
        weight *= F.col(size) / F.sum(size + "_part").over(Window.partitionBy(*above))
        above.append(level)
    leaves = leaves.select(*LEVELS, "tokens", weight.alias("weight"))
    levels = [level for level in LEVELS if any(row[0] == level for row in rules.shares)]
    for _ in range(10 if len(levels) > 1 else 1):
        for level in levels:
            rows = [(name, float(share)) for at, name, share in rules.shares if at == level]
            rest = 1 - sum(share for _, share in rows)
            if rest < -1e-9 or min(share for _, share in rows) < 0:
                raise ValueError(f"the shares of level {level} must be positive and add up to 1 at most")
            wanted = leaves.sparkSession.createDataFrame(rows, "name string, share double")
            wanted = wanted.select((F.col("name") if level == "domain" else _name(F.col("name"))).alias(level), "share")
            group = Window.partitionBy(F.when(F.col("share").isNotNull(), F.col(level)))
            scaled = F.col("weight") * F.coalesce("share", F.lit(max(rest, 0.0))) / F.sum("weight").over(group)
            leaves = leaves.join(F.broadcast(wanted), level, "left").select(*LEVELS, "tokens", scaled.alias("weight")).where("weight > 0")
        leaves = stored(leaves, "leaf-weights")
    return leaves


def split_budget(leaves: DataFrame, rules: MixingRules) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the ``budget`` of each leaf."""
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    sized = F.pow(F.sum("tokens"), F.lit(rules.temper))
    if rules.shares:
        leaves, sized = wanted_weights(leaves, rules), F.sum("weight")
    nodes, above = None, []
    for level in LEVELS:
        children = leaves.groupBy(*above, level).agg(F.sum("tokens").cast("double").alias("tokens"), sized.alias("weight"))
        children = children.join(nodes, above) if nodes else children.withColumn("budget", F.lit(total * rules.budget))
        children = children.withColumn("most", F.col("tokens") * rules.epochs)
        # Water level: siblings are full in the order of most / weight; the rest share what is left, at the level of the first that is not full.
        order = Window.partitionBy(*above).orderBy(F.expr("most / weight"), level)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*above)
        children = children.withColumns({
            "used": F.coalesce(F.sum("most").over(earlier), F.lit(0.0)),
            "open": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        })
        children = children.withColumn("level", (F.col("budget") - F.col("used")) / F.col("open"))
        children = children.withColumn("full", F.col("most") <= F.col("weight") * F.col("level"))
        children = children.withColumn("share", F.max(F.when(~F.col("full"), F.col("level"))).over(whole))
        nodes = children.select(*above, level, F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * F.col("share")).alias("budget"))
        above = [*above, level]
    return leaves.drop("weight").join(nodes, above)


def choose(rows: DataFrame, rules: MixingRules = MixingRules()) -> DataFrame:
    """``row_id`` and ``epoch`` of the chosen documents, with their leaf and ``tokens``.

    ``rows`` has a unique ``row_id``, ``lang``, ``source`` and ``text``, and usually
    ``doc_id``.  Tokens are counted as words.  Null names are a name of their own.  A
    document without words is in no epoch.  A leaf ends with the document that reaches
    its budget.

    The seeded orders follow from ``doc_id`` and text, so the same documents are chosen
    however their files are split.  Rows equal in both are next to each other in an
    order; which of them is taken first makes no difference to the mixture.
    """
    text = text_of(rows)
    content = [text, *[rows[c].cast("long") for c in rows.columns if c == "doc_id"]]
    docs = stored(
        rows.select(
            "row_id", form_of(text).alias("domain"), _name(F.col("lang")).alias("lang"), _name(F.col("source")).alias("source"),
            F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long").alias("tokens"), F.xxhash64(*content).alias("content"),
        ).where("tokens > 0"),
        "mixture-rows",
    )
    leaves = docs.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    plan = stored(split_budget(stored(leaves, "leaves"), rules).withColumnRenamed("tokens", "supply"), "leaf-budgets")
    # One row per document and epoch that its leaf at least begins.
    begun = F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("supply")).cast("int") - 1)
    read = docs.join(plan, LEVELS).withColumn("epoch", F.explode(begun))
    read = read.withColumn("left", F.col("budget") - F.col("epoch") * F.col("supply"))
    whole = read.where("left >= supply")
    order = F.xxhash64("content", F.lit(rules.seed), "epoch")
    cut = read.where("left < supply").withColumns({"order": order, "part": F.pmod(order, F.lit(rules.parts))})
    # Only the part in which the budget ends has to be sorted by document.
    sums = cut.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("in_part"))
    before = F.coalesce(F.sum("in_part").over(Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = cut.join(sums.withColumn("before", before), [*LEVELS, "part"])
    inner = Window.partitionBy(*LEVELS, "part").orderBy("order", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["row_id", "epoch", *LEVELS, "tokens"]
    covered = cut.where("before + in_part <= left").select(*columns)
    last = cut.where("before < left AND before + in_part > left")
    last = last.withColumn("earlier", F.coalesce(F.sum("tokens").over(inner), F.lit(0))).where("before + earlier < left")
    return whole.select(*columns).union(covered).union(last.select(*columns))


def mix_documents(docs: DataFrame, rules: MixingRules = MixingRules()) -> DataFrame:
    """The chosen documents, one row for each epoch in which one is read; all columns stay."""
    rows = numbered(docs)
    known = ["doc_id"] if "doc_id" in docs.columns else []
    picked = choose(rows.select("row_id", *[f"document.{c}" for c in ("lang", "source", "text", *known)]), rules)
    return rows.join(picked.select("row_id").hint("merge"), "row_id").select("document.*")
