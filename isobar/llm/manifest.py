"""A Merkle manifest: one root digest vouches for every row of a dataset.

Every row is a leaf.  The leaves of a source, in id order, are hashed in runs
of 16, the results again, until one digest stands for the source; the sources'
digests are hashed alike into the root.  What is stored is content-addressed:
a record per node from its digest to its children.

A row proves that it belongs by the digests beside its path.  To collect them,
requests descend from the root: the digits of a leaf's rank, in base 16, say
which child to follow, and the children not followed become one segment of the
path.  Requests that go the same way travel as one row, so no node meets more
requests than it has children.  Read from the end, the segments lead from the
leaf back to the root.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.text import stored

WIDTH = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _field(value: Column) -> Column:
    """The value with its length in bytes before it, so that no two rows read alike; NULL is a dash."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values."""
    return F.sha2(F.concat(*[_field(v) for v in values]).cast("binary"), 256)


def _ranked(rows: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Add ``rank``, the row's place among the rows of its group, and ``left``, the group's size.

    The rows are sorted in ranges over all tasks.  Only the number of rows of
    each group in each range is added up to place the ranges, so a group of any
    size is ranked in parallel.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(placed.withColumn("at", F.monotonically_increasing_id()), label)
    placed = placed.withColumn("range", F.shiftright("at", 33))
    pieces = placed.groupBy(group, "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select(group, "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("left"))
    return placed.join(pieces, [group, "range"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _above(nodes: DataFrame) -> DataFrame:
    """The parents of all nodes that are not alone in their group, with their ``children``."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
    runs = nodes.where("left > 1").groupBy("group", F.expr(f"rank div {WIDTH}").alias("rank"))
    made = runs.agg(children.alias("children"), F.expr(f"first(left + {WIDTH - 1}) div {WIDTH}").alias("left"))
    return made.withColumn("digest", F.sha2(F.array_join("children", "").cast("binary"), 256))


@dataclass
class Forest:
    """One tree of digests per group."""

    records: list[DataFrame]
    """``digest`` and ``children`` of the nodes at height 1, 2, and so on."""
    tops: DataFrame
    """``group``, ``digest`` and ``height`` of each tree's top."""

    @staticmethod
    def grow(nodes: DataFrame) -> Forest:
        """Trees over ``group``, ``rank``, ``digest`` and ``left`` (the group's size)."""
        top = F.lit(0).alias("height")
        records, tops = [], nodes.where("left = 1").select("group", "digest", top)
        while True:
            nodes = stored(_above(nodes), "nodes")
            if nodes.isEmpty():
                return Forest(records, tops)
            records.append(nodes.select("digest", "children"))
            tops = tops.union(nodes.where("left = 1").select("group", "digest", F.lit(len(records))))

    def paths(self, requests: DataFrame, starts: DataFrame) -> DataFrame:
        """Add to each request (``group``, ``rank``) its ``path``: segments from the root down to the leaf.

        ``starts`` gives each group's top with the path that leads there.
        """
        here = None
        for height in range(len(self.records), 0, -1):
            begin = starts.where(F.col("height") == height).select("group", F.lit(0).cast("bigint").alias("run"), "digest", "path")
            here = begin if here is None else here.union(begin)
            here = here.join(self.records[height - 1].dropDuplicates(["digest"]), "digest").drop("digest")
            if height > 1:
                step = WIDTH ** (height - 1)
                asked = requests.select("group", F.expr(f"rank div {step}").alias("rank")).distinct()
                here = self._followed(asked, here).withColumnRenamed("rank", "run")
                here = stored(here.select("group", "run", "digest", "path"), "paths")
        alone = starts.where("height = 0").select("group", F.lit(0).cast("bigint").alias("run"), "path", F.lit(None).cast("array<string>").alias("children"))
        here = alone if here is None else here.unionByName(alone)
        return self._followed(requests, here)

    @staticmethod
    def _followed(asked: DataFrame, here: DataFrame) -> DataFrame:
        """Follow each request to the child its digit names; the other children join its path."""
        asked = asked.withColumn("run", F.expr(f"rank div {WIDTH}"))
        digit = (F.col("rank") % WIDTH).cast("int")
        beside = F.struct(
            F.array_join(F.slice("children", 1, digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, WIDTH), "").alias("after"),
        )
        path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(beside)))
        kept = [c for c in asked.columns if c != "run"]
        found = asked.join(here, ["group", "run"]).withColumn("path", path)
        if "digest" not in kept:
            found = found.withColumn("digest", F.get("children", digit))
        return found.select(*kept, *[c for c in ("digest", "path") if c not in kept])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    up = F.reverse(path)
    return F.aggregate(up, leaf, lambda now, beside: F.sha2(F.concat(beside["before"], now, beside["after"]).cast("binary"), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf's neighbours up, left to right."""
    return F.array_join(F.transform(F.reverse(path), lambda beside: F.concat(beside["before"], beside["after"])), "")


def manifest(docs: DataFrame, received: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` and ``folded_root``.

    ``path`` holds the digests beside the way from the root to the leaf.
    ``received`` gives, for columns that may have changed since, their values
    as received; ``folded_root`` is the root that the row as received leads to,
    and equals ``root`` when nothing changed.

    NULLs are values of their own, also as a source or an id, and come first.
    Rows with equal source and id are ordered by their digests, so the root
    does not depend on how the rows are stored.  Repeated rows are leaves of
    their own.  Columns other than the five of ``FIELDS`` take no part, and an
    empty table gives an empty result.
    """
    own = {c: F.col(c) for c in FIELDS}
    leaf = row_digest(list(own.values()))
    now = row_digest(list({**own, **(received or {})}.values()))
    leaves = docs.select("doc_id", "source", _field(F.col("source")).alias("named"), leaf.alias("leaf"), now.alias("received"), F.monotonically_increasing_id().alias("row"))
    leaves = _ranked(stored(leaves, "leaves"), "named", ["doc_id", "leaf", "row"], "leaves-in-order")
    leaves = leaves.withColumnRenamed("named", "group")
    trees = Forest.grow(leaves.withColumnRenamed("leaf", "digest"))

    names = leaves.select("group", "source").distinct().withColumnRenamed("group", "named")
    sources = trees.tops.withColumnsRenamed({"group": "named", "height": "tree_height"}).join(names, "named").withColumn("group", F.lit("all"))
    sources = _ranked(sources, "group", ["source"], "sources")
    crown = Forest.grow(sources)
    root = crown.tops.select("group", F.col("digest").alias("root"))
    none = F.array().cast("array<struct<before:string,after:string>>")
    starts = crown.paths(sources, crown.tops.withColumn("path", none)).join(root, "group")
    starts = stored(starts.select(F.col("named").alias("group"), F.col("tree_height").alias("height"), "digest", "path", "root"), "sources-found")

    proven = trees.paths(leaves.select("group", "rank", "doc_id", "leaf", "received"), starts).drop("digest")
    proven = proven.join(starts.select("group", F.col("digest").alias("subroot"), "root"), "group")
    return proven.select("doc_id", "leaf", "subroot", "root", "path", folded(F.col("received"), F.col("path")).alias("folded_root"))
