"""Sharding documents so that linked ones sit together and shards stay even.

Balanced label propagation: every document starts in a shard picked by hash.
In each round, documents that share a link (here: equal texts) move towards
the shard that holds most of their neighbours, as far as its quota allows.
Documents are joined to their link, never to each other. A link with more
documents than a shard may hold moves towards as many shards as it needs.

At the end the shards' row counts are made equal, to within one: what is
above a shard's share goes to shards below theirs, documents without a
neighbour first, since moving them cuts no link.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.texts import column, table
from consentlake.operators.joins import keyed_join
from consentlake.session import ensure_checkpoint_dir

SHARDS = 40
ROUNDS = 3
ROW_OVERHEAD = 16

# Groups per shard in which rows are ranked, so that no task ranks a whole shard.
CHUNKS = 256
PARTS = 1_000_000


def _lot(*columns: Column) -> Column:
    """A number from 0 to ``PARTS`` - 1 that the columns decide."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS))


def _pick(values: list[int], index: Column) -> Column:
    """The entry of a list at a 0-based index."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), (index + 1).cast("int"))


def _wishes(placed: DataFrame, share: int) -> DataFrame:
    """Adds ``wish``, the shard in which most of a row's neighbours are."""
    held = placed.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("n"), _lot("link", "shard").alias("lot"), "shard")
    best = (
        held.groupBy(F.col("link").alias("_link"))
        .agg(F.sum("n").alias("_n"), F.array_sort(F.collect_list(order)).alias("_best"))  # an entry per shard at most
        .select("_link", F.least(F.ceil(F.col("_n") / share), F.size("_best")).alias("_wanted"), F.col("_best.shard").alias("_best"))
    )
    joined = keyed_join(placed, best, [F.col("link")], [F.col("_link")], "inner")
    nth = F.pmod(F.xxhash64("_row"), F.col("_wanted")).cast("int") + 1
    return joined.select(
        *placed.columns, F.element_at("_best", nth).alias("wish"), F.when(F.col("_wanted") == 1, F.col("link")).otherwise(F.col("_row")).alias("mover")
    )


def propagate(linked: DataFrame, total: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Moves rows (``_row``, ``link``, ``shard``) towards their neighbours' shards.

    ``total`` counts all rows to be sharded. In each round a shard takes only
    as many newcomers as it has room beside the linked rows that stay.
    """
    share = max(1, total // shards)
    for number in range(rounds):
        wishing = _wishes(linked, share).checkpoint()
        counts = wishing.groupBy("shard", "wish").count().collect()  # shards * shards rows at most
        staying, coming = [0] * shards, [0] * shards
        for row in counts:
            (staying if row["shard"] == row["wish"] else coming)[row["wish"]] += row["count"]
        quota = [PARTS * max(0, share - s) // c if c else 0 for s, c in zip(staying, coming, strict=True)]
        moves = _lot("mover", F.lit(number)) < _pick(quota, F.col("wish"))
        linked = wishing.select("_row", "link", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        if not any(coming):
            break
    return linked


def even_out(placed: DataFrame, total: int, shards: int = SHARDS) -> DataFrame:
    """Gives every row its final ``shard`` and ``slot``; row counts differ by one at most.

    ``placed`` has ``_row``, ``shard`` and ``single`` (no neighbours).
    """
    chunked = placed.withColumn("_chunk", F.pmod(F.xxhash64("_row"), F.lit(CHUNKS)).cast("int")).checkpoint()
    sizes = chunked.groupBy("shard", "single", "_chunk").count().collect()  # 2 * shards * CHUNKS rows at most
    held = [0] * shards
    first = [0] * (2 * shards * CHUNKS)
    for row in sorted(sizes):
        first[(row["shard"] * 2 + row["single"]) * CHUNKS + row["_chunk"]] = held[row["shard"]]
        held[row["shard"]] += row["count"]
    share = [total // shards + (s < total % shards) for s in range(shards)]
    above = [max(0, h - s) for h, s in zip(held, share, strict=True)]
    below = [max(0, s - h) for h, s in zip(held, share, strict=True)]
    above_before = [0, *accumulate(above)]
    below_before = [0, *accumulate(below)]

    starts = placed.sparkSession.createDataFrame(list(enumerate(first)), "_cell int, _first long")
    cell = ((F.col("shard") * 2 + F.col("single").cast("int")) * CHUNKS + F.col("_chunk")).cast("int")
    rank = F.row_number().over(Window.partitionBy("shard", "single", "_chunk").orderBy("_row")) - 1
    ranked = (
        chunked.withColumn("_nth", rank)
        .withColumn("_cell", cell)
        .join(F.broadcast(starts), "_cell")
        .withColumn("_rank", F.col("_nth") + F.col("_first"))
    )
    over = F.col("_rank") - _pick(share, F.col("shard"))
    spare = over + _pick(above_before, F.col("shard"))  # number among all rows that must move
    target = sum((F.when(spare >= b, 1).otherwise(0) for b in below_before[1:]), F.lit(0))
    return (
        ranked.withColumn("_to", F.when(over >= 0, target))
        .withColumn("_spare", spare)
        .select(
            "_row",
            F.coalesce("_to", "shard").cast("int").alias("shard"),
            F.when(F.col("_to").isNull(), F.col("_rank"))
            .otherwise(_pick(held, F.col("_to")) + F.col("_spare") - _pick(below_before, F.col("_to")))
            .cast("long")
            .alias("slot"),
        )
    )


def shard_rows(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` to rows with a ``link`` (long, never NULL) that linked rows share.

    Repeated rows are sharded each; an empty table gives none.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    packed = rows.select(F.struct("*").alias("row"), "link", F.monotonically_increasing_id().alias("_row")).checkpoint()
    total = packed.count()
    several = packed.groupBy(F.col("link").alias("_several")).count().where("count > 1").select("_several")
    start = packed.select("_row", "link", F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int").alias("shard"))
    linked = propagate(keyed_join(start, several, [F.col("link")], [F.col("_several")], "left_semi"), total, shards)
    alone = keyed_join(start, several, [F.col("link")], [F.col("_several")], "left_anti")
    placed = linked.select("_row", "shard", F.lit(False).alias("single")).unionByName(
        alone.select("_row", "shard", F.lit(True).alias("single"))
    )
    return packed.join(even_out(placed, total, shards), "_row").select("row", "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Documents with equal texts are linked; NULL counts as an empty text.
    """
    content = F.coalesce(column(text), F.lit(""))
    slim = docs.select(
        column(doc_id).alias("doc_id"),
        (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("link"),
    )
    return shard_rows(slim, shards).select("row.doc_id", "row.size", "row.text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, with equal numbers of rows per shard."""
    return shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
