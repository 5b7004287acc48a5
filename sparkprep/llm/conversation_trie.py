"""A trie of conversations: which beginnings they share, and what is saved by holding each beginning once.

A node is a distinct sequence of first turns.  Turns are told apart by 128 bits of hashes, and so are the sequences
they make, so texts never leave the first stage.  Conversations are cut into blocks of a few turns, and first grouped
block by block: all that begin alike and have the same next block fall into one.  Where every conversation of a group
goes on with the same block, its turns are nodes as they stand; only where siblings diverge inside a block are they
grouped turn by turn, once for each different block.

No sum over a subtree walks the trie.  Of the nodes that a conversation runs through, it owns those where it has the
smallest id, and these are its last ones.  So a node's leaves and texts are sums over the conversations below it.

Turns are ordered by turn number, nulls first, and those with equal numbers by their hashes.  A null role or text is
empty.  Repeated rows are turns of their own.  Rows without a conversation id can't be told apart into conversations
and are left out.  An empty table gives an empty trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.hot_keys import lookup
from sparkprep.operators.ranking import with_position

#: Turns in a block, and in a stretch of a conversation within which hashes are combined by one window.
BLOCK_TURNS, STRETCH_TURNS = 4, 4096
#: Conversation ids are joined to text in ranges of 2 to the power of this.
ID_RANGE_BITS = 14

KEY, PARENT = ["key1", "key2"], ["parent1", "parent2"]


def hashed_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, with the textless root as depth 0: conv_id, depth, hash1, hash2, chars."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(i), *said).alias(f"hash{i}") for i in (1, 2)],
        F.char_length(said[1]).cast("long").alias("chars"))
    numbered = with_position(short, ["conv_id"], [("turn", False), ("hash1", False), ("hash2", False)], name="depth")
    # The depth in a turn's hash keeps apart sequences of the same turns in another order.
    placed = numbered.select("conv_id", "depth", *[F.xxhash64("depth", h).alias(h) for h in ("hash1", "hash2")], "chars")
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    zero = F.lit(0).cast("long")
    return placed.unionByName(ids.distinct().select("conv_id", *[zero.alias(c) for c in placed.columns[1:]]))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation, their turns keyed by all turns up to them: conv_id, block, turns."""
    stretch = F.floor(F.col("depth") / STRETCH_TURNS)
    rows = turns.withColumn("stretch", stretch)
    sums = {"key1": F.bit_xor("hash1"), "key2": F.bit_xor("hash2"), "upto": F.sum("chars")}
    # What earlier stretches add; short conversations have none.
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = {"key1": F.bit_xor("key1"), "key2": F.bit_xor("key2"), "upto": F.sum("upto")}
    earlier = (rows.groupBy("conv_id", "stretch").agg(*[v.alias(k) for k, v in sums.items()])
               .select("conv_id", "stretch", *[v.over(before).alias(f"earlier_{k}") for k, v in whole.items()])
               .where("stretch > 0"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    keyed = rows.withColumns({k: v.over(so_far) for k, v in sums.items()}).join(earlier, ["conv_id", "stretch"], "left")
    zero = F.lit(0).cast("long")
    keyed = keyed.withColumns({k: F.col(k).bitwiseXOR(F.coalesce(f"earlier_{k}", zero)) for k in KEY}
                              | {"upto": F.col("upto") + F.coalesce("earlier_upto", zero)})
    turn = F.struct("depth", *KEY, F.col("key1").bitwiseXOR(F.col("hash1")).alias("parent1"),
                    F.col("key2").bitwiseXOR(F.col("hash2")).alias("parent2"), (F.col("upto") - F.col("chars")).alias("before"), "upto")
    blocks = keyed.groupBy("conv_id", "stretch", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"))
    return blocks.agg(F.array_sort(F.collect_list(turn)).alias("turns")).drop("stretch").checkpoint()


def group_blocks(blocks: DataFrame, sums: list[str], least: str) -> DataFrame:
    """The trie's nodes with ``sums`` and the least ``least`` over the conversations below each.

    ``blocks`` has these columns for each conversation's block.
    """
    totals = [*[F.sum(c).alias(c) for c in sums], F.min(least).alias(least)]
    first, last = F.col("turns")[0], F.element_at("turns", -1)
    distinct = (blocks.groupBy(*[first[c].alias(f"from_{c}") for c in PARENT], *[last[c].alias(f"to_{c}") for c in KEY])
                .agg(F.first("turns").alias("turns"), *totals).checkpoint())
    start = [f"from_{c}" for c in PARENT]
    siblings = distinct.groupBy(*start).agg(F.count("*").alias("siblings")).checkpoint()
    marked = lookup(distinct, siblings, start, "siblings").select("siblings", *sums, least, F.inline("turns"))
    node = ["depth", *KEY, *PARENT, "before", "upto"]
    alone = marked.where("siblings = 1").select(*node, *sums, least)
    return alone.unionByName(marked.where("siblings > 1").groupBy(*node).agg(*totals))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each group of ``ends`` (key1, key2, conv_id), ascending and joined by commas.

    A digest can only be made from start to end, so ids are joined in ranges first and then read as a stream.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, told = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *new, ids in batch[[*KEY, "ids"]].itertuples(index=False):
                if new == key:
                    told.update(b",")
                else:
                    if key:
                        done.append((*key, told.hexdigest()))
                    key, told = new, hashlib.sha256()
                told.update(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, told.hexdigest())], columns=[*KEY, "ends_sha256"])

    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.groupBy(*KEY, F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range").mapInPandas(digest, "key1 long, key2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names further conversations, which have no turns.  Returns for each node: conv_id, the
    smallest conversation that begins with it, and depth, which together name the node and find its texts;
    parent_conv_id; n_convs, the conversations that begin with it; n_children; n_leaves, the childless nodes in its
    subtree; saved_chars, the characters its subtree saves by holding each node's last text once; ends_sha256, a
    digest of the ids of conversations that end with it.
    """
    blocks = turn_blocks(hashed_turns(turns, conversations))
    last = F.element_at("turns", -1)
    ended = (blocks.groupBy("conv_id").agg(F.max_by(last, "block").alias("end"), F.count("*").alias("blocks"))
             .select("conv_id", F.col("end.key1").alias("key1"), F.col("end.key2").alias("key2"), F.col("end.upto").alias("total"), "blocks")
             .checkpoint())

    # What a conversation owns begins where no smaller one shares its turns any more.
    one = F.lit(1).cast("long")
    nodes = group_blocks(blocks.withColumn("n_convs", one), ["n_convs"], "conv_id")
    ends = ended.groupBy(*KEY).agg(F.count("*").alias("n_ends"))
    childless = F.coalesce("n_ends", F.lit(0)) == F.col("n_convs")
    owners = nodes.join(ends, KEY, "left").groupBy("conv_id").agg(
        F.min("before").alias("start"), F.max_by(childless, "depth").cast("long").alias("n_leaves"))
    owned = (ended.join(owners, "conv_id", "left")
             .select("conv_id", "blocks", "total", F.coalesce(F.col("total") - F.col("start"), F.lit(0)).alias("own"),
                     F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), F.struct("conv_id", "start").alias("owner")).checkpoint())

    nodes = group_blocks(lookup(blocks, owned, ["conv_id"], "blocks").withColumn("n_convs", one),
                         ["n_convs", "total", "own", "n_leaves"], "owner")
    # All texts below a node, once for each conversation, less each node's text once.
    saved: Column = (F.col("total") - F.col("n_convs") * F.col("before")
                     - (F.col("own") - (F.col("before") - F.col("owner.start"))))
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, KEY)]).agg(F.count("*").alias("n_children"))
    whole = (nodes.withColumn("saved_chars", saved).join(children, KEY, "left").join(id_digests(ended), KEY, "left")
             .select(*KEY, *PARENT, F.col("owner.conv_id").alias("conv_id"), "depth", "n_convs",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_chars",
                     F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint())
    parents = whole.where("n_children > 0").select(
        *[F.col(k).alias(p) for p, k in zip(PARENT, KEY)], F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    found = lookup(whole.where("depth > 0"), parents, PARENT, "rows").unionByName(
        whole.where("depth = 0"), allowMissingColumns=True)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")
