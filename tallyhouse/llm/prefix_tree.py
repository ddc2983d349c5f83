"""The tree of common beginnings of conversations, with totals of what lies below each node.

A node is a distinct sequence of first turns; every conversation that starts with it is a member. A prefix is known by two
hashes over its turns and their places, so a running window gives the nodes of a conversation in one pass and no
prefix is ever put together as text.

Totals of subtrees go up in bands of a fixed number of levels. Each node first adds its values to its ancestors inside its band only. The
totals of the band's topmost nodes are then complete but for deeper bands, so these few are added up from the deepest band on and
given once to the levels above them. A chain of any length thus costs each node at most one band of rows, and the number of
rounds is the depth divided by the band's height.

Turns are ordered by their number, nulls first; equal numbers follow in a fixed order by content. Null roles and texts count as empty.
Conversations without turns are members of the root alone. A table without conversations has no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyhouse.llm.files import work_folder

BAND = 16
CHUNK_BITS = 12  # ids whose decimal forms are joined in one step


def _key(a: str, b: str) -> Column:
    return F.when(F.col(a).isNotNull(), F.struct(F.col(a).alias("a"), F.col(b).alias("b")))


def memberships(turns: DataFrame, band: int) -> DataFrame:
    """One row for each turn: the conversation's node at this depth, and the nodes up to one band above it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("p"), F.xxhash64(text, F.lit(1), role).alias("q"),
                        F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("turn", "p", "q")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    rows = rows.withColumn("a", F.bit_xor(F.xxhash64("depth", "p", "q")).over(upto)).withColumn("b", F.bit_xor(F.xxhash64("q", "depth", "p")).over(upto))
    return rows.withColumn("key", _key("a", "b")).select(
        "conv_id", "depth", "chars", "key", F.lag("key").over(order).alias("parent"), F.lead("depth").over(order).isNull().alias("last"),
        F.collect_list("key").over(order.rowsBetween(-band, 0)).alias("path"))


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")])


def _from_deeper_bands(tops: DataFrame, band: int, folder: str) -> DataFrame:
    """What the topmost nodes of all bands but the first add to each node above them.

    ``tops`` has depth, key, path, n_leaves and saved_tokens, the latter two within the node's own band.
    """
    spark = tops.sparkSession
    deepest, complete = tops.agg(F.max("depth")).first()[0], []
    above = None
    for depth in range(deepest, 1, -band):
        level = tops.where(F.col("depth") == depth)
        if above is not None:
            more = above.groupBy(F.col("path")[0].alias("key")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
            level = level.join(more, "key", "left").select(
                "depth", "key", "path", (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("s", F.lit(0))).alias("saved_tokens"))
        level.write.parquet(f"{folder}/band-{depth}")
        above = spark.read.parquet(f"{folder}/band-{depth}")
        complete.append(f"{folder}/band-{depth}")
    rows = spark.read.parquet(*complete)
    return rows.select(F.explode(F.slice("path", 1, band)).alias("key"), "n_leaves", "saved_tokens", F.lit(0).alias("n_children"))


def _ends(members: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    Ids are joined in ranges first, so that a node where very many conversations end is no single large group.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    parts = members.groupBy("key", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(ids.alias("ids"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"]), ",")
    return parts.groupBy("key").agg(F.sha2(joined, 256).alias("ends_sha256"))


def build(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each node of the tree over ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id), n_convs (members), n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (over the subtree, each node's members but one times the code points of its last text) and ends_sha256 (see
    ``_ends``). ``conversations`` (conv_id) lists all conversations, where some have no turns.
    """
    spark, folder = turns.sparkSession, work_folder(turns.sparkSession, "prefix-tree")

    def settled(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = settled(memberships(turns, band), "members")
    nodes = settled(members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.any_value("chars").alias("chars"), F.bool_and("last").alias("leaf"), F.any_value("path").alias("path")), "nodes")
    level = (F.col("depth") - 1) % band  # 0 for the topmost nodes of a band
    own = nodes.select("depth", "key", "path", F.col("leaf").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    within = own.select(F.explode(F.slice("path", -(level + 1).cast("int"), (level + 1).cast("int"))).alias("key"), "n_leaves", "saved_tokens", F.lit(0).alias("n_children"))
    children = nodes.where("parent is not null").select(F.col("parent").alias("key"), F.lit(0), F.lit(0), F.lit(1))
    totals = settled(_totals(within.union(children)), "totals")
    tops = nodes.where((level == 0) & (F.col("depth") > 1)).select("depth", "key", "path").join(totals, "key")
    if not tops.isEmpty():
        totals = settled(_totals(totals.union(_from_deeper_bands(tops, band, folder).select(*totals.columns))), "whole-totals")

    nothing = F.sha2(F.lit(""), 256)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    everyone = (conversations if conversations is not None else turns).select("conv_id").distinct()
    first = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).first()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = (nodes.join(totals, "key").join(_ends(members.where("last")), "key", "left").join(parents, "parent", "left")
             .withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(first.conv_id)).otherwise(F.col("parent_conv_id")))
             .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(*columns))
    silent = everyone.join(members.select("conv_id").distinct(), "conv_id", "left_anti").select(F.lit(0).alias("key"), "conv_id")
    top = nodes.where("depth = 1").select("key").join(totals, "key").agg(
        F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    root = top.withColumn("key", F.lit(0)).join(_ends(silent), "key", "left").select(
        F.lit(first.conv_id).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(first.n).cast("long"),
        *columns[4:7], F.coalesce("ends_sha256", nothing).alias("ends_sha256")).where(F.lit(first.n > 0))
    return below.union(root)
