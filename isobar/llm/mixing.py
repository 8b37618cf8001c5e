"""Mix sources to target weights under a token budget.

The documents hang on a tree, by default domain, language, source.  The budget
flows from the root to the leaves: the children of a node share it by weight,
and a child that cannot use its share hands the rest to its siblings.  Only
what the whole family cannot use goes back to the level above, because a
node's capacity is that of all its leaves.  Each leaf then takes documents in a
seeded order until its budget is spent; a leaf that may repeat its documents
takes whole passes (epochs) first, and each pass has its own order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.text import stored

#: Finer than any leaf needs: a hot leaf's order is cut into so many stretches, and only one of them is sorted.
STRETCH_BITS = 12

DOMAIN_WEIGHTS = {"prose": 0.9, "markup": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
WEIGHTS = {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS}


def text_domain(text: Column) -> Column:
    """``markup`` for a text in which at least one of 25 characters is a markup sign, else ``prose``."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.regexp_count(text, F.lit(r"[|#*&$%<>{}\\=_~^]")) * 25 > F.length(text), "markup").otherwise("prose")


def token_count(text: Column) -> Column:
    """Words of the text, and one for its end."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("bigint")


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each family's ``budget`` over its children by ``weight``, none above its ``capacity``.

    Children run full in order of their capacity per weight as the level (the
    budget per unit of weight) rises.  The level after the last one that runs
    full is the highest of those found when taking the children one by one.
    """
    family = Window.partitionBy(*parent)
    turn = family.orderBy(F.col("capacity") / F.col("weight"), "name")
    full_before = F.coalesce(F.sum("capacity").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(turn.rowsBetween(0, Window.unboundedFollowing))
    leveled = nodes.withColumn("level", (F.col("budget") - full_before) / weight_left)
    return leveled.withColumn("given", F.least(F.col("capacity").cast("double"), F.col("weight") * F.max("level").over(family))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """``budget`` in tokens for each leaf of the tree.

    ``leaves`` has the columns ``levels`` and ``capacity``.  ``weights`` maps a
    level to the weights of its names; a name not listed weighs as much as the
    lightest listed one, and all names weigh the same on a level without weights.
    """
    nodes = leaves.withColumn("budget", budget.cast("double"))
    for depth, level in enumerate(levels):
        path, parent = list(levels[: depth + 1]), list(levels[:depth])
        own = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
        known = weights.get(level, {})
        weight = F.lit(float(min(known.values(), default=1.0)))
        for name, value in known.items():
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
        own = share_out(own.withColumn("weight", weight).withColumn("name", F.col(level)), parent)
        nodes = nodes.drop("budget").join(own.select(*path, F.col("given").alias("budget")), path)
    return nodes.drop("capacity")


def _order(epoch: Column, row: Column, seed: int) -> Column:
    """Place of a document in an epoch's order: a number from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, row), 2)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    token_share: float = 0.8,
    epochs: int = 1,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The chosen documents as ``doc`` (all their columns) with ``epoch``, ``domain``, ``tokens`` and the leaf's ``budget``.

    The budget is ``token_share`` of the corpus's tokens.  A document is chosen
    up to ``epochs`` times.  A leaf takes documents in seeded order while they
    fit in its budget and stops at the first that does not.  Rows that repeat
    a document share one place in the order and are taken or left together.
    NULL languages and sources are leaves of their own, named by an empty text;
    a NULL text counts one token.  An empty table gives an empty result.
    """
    doc = F.struct("*")
    described = docs.select(
        text_domain(F.col(text_column)).alias("domain"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        token_count(F.col(text_column)).alias("tokens"),
        F.xxhash64(id_column, text_column).alias("row"),
        doc.alias("doc"),
    )
    leaf = ["domain", "lang", "source"]
    slim = stored(described.drop("doc"), "tokens")
    supply = slim.groupBy(*leaf).agg(F.sum("tokens").alias("supply"))
    total = slim.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(supply.withColumn("capacity", F.col("supply") * epochs), leaf, weights, F.lit(total * token_share))
    whole = F.least(F.floor(F.col("budget") / F.col("supply") + 1e-9), F.lit(epochs)).cast("int")
    budgets = stored(budgets.withColumn("whole", whole).withColumn("rest", F.col("budget") - whole * F.col("supply")), "budgets")

    # The last epoch of a leaf is a prefix of that epoch's order. Stretches of the order are
    # totalled, and only the stretch in which the budget runs out is sorted.
    placed = slim.join(budgets, leaf).where("whole < %d" % epochs).withColumn("place", _order(F.col("whole"), F.col("row"), seed))
    placed = placed.withColumn("stretch", F.shiftrightunsigned("place", 62 - STRETCH_BITS))
    so_far = Window.partitionBy(*leaf).orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    stretches = placed.groupBy(*leaf, "stretch", "rest").agg(F.sum("tokens").alias("held")).withColumn("end", F.sum("held").over(so_far))
    breaks = stretches.where("end > rest").groupBy(*leaf).agg(F.min(F.struct("stretch", (F.col("end") - F.col("held")).alias("before"))).alias("at"))
    last = placed.join(breaks.select(*leaf, "at.stretch", "at.before"), [*leaf, "stretch"])
    # Rows in one place share the running total, so that they are taken or left together.
    inside = Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    over = last.withColumn("end", F.col("before") + F.sum("tokens").over(inside)).where("end > rest").groupBy(*leaf).agg(F.min("place").alias("stop"))
    plan = stored(budgets.join(over, leaf, "left").select(*leaf, "budget", "whole", F.coalesce("stop", F.lit(2**62)).alias("stop")), "plan")

    drawn = described.join(plan, leaf).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    taken = (F.col("epoch") < F.col("whole")) | ((F.col("epoch") == F.col("whole")) & (_order(F.col("epoch"), F.col("row"), seed) < F.col("stop")))
    return drawn.where(taken).select("doc", "epoch", "domain", "tokens", "budget")
