"""Deal documents out to new shards of given capacities while moving as few bytes as possible.

The old shards are cut into blocks by a hash of the document id.  A minimum-cost flow from the old
shards' sizes to the new shards' capacities says how many bytes each old shard keeps and where the rest
goes; whole blocks then follow that flow.  Only the blocks' sizes reach the driver: their number is a
parameter and does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import landed
from marketlens.workspace import new_run_dir

#: Bytes of a new shard that one task sorts and writes as one file.
PART_BYTES = 256 << 20


def cheapest_flow(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The cheapest amounts to send from each supply to each demand, both adding up to the same total.

    Sends along one cheapest path of the residual network after the other.
    """
    left, open_, flow = supply.astype(float), demand.astype(float), np.zeros(cost.shape)
    least = 1e-9 * max(1.0, supply.sum())
    while left.max(initial=0) > least and open_.max(initial=0) > least:
        # The cheapest way to reach each old and each new shard, and where it comes from.
        row, col = np.where(left > least, 0.0, np.inf), np.full(cost.shape[1], np.inf)
        back, came = np.full(len(row), -1), np.full(len(col), -1)
        while True:
            via = row[:, None] + cost
            nearer = via.min(0) < col - 1e-9
            came[nearer], col[nearer] = via.argmin(0)[nearer], via.min(0)[nearer]
            undo = np.where(flow > least, col[None, :] - cost, np.inf)
            better = undo.min(1) < row - 1e-9
            back[better], row[better] = undo.argmin(1)[better], undo.min(1)[better]
            if not better.any():
                break
        j = int(np.where(open_ > least, col, np.inf).argmin())
        path, i = [(int(came[j]), j, 1)], int(came[j])
        while back[i] >= 0:
            path.append((i, int(back[i]), -1))
            i = int(came[back[i]])
            path.append((i, path[-1][1], 1))
        amount = min([left[i], open_[j], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[i] -= amount
        open_[j] -= amount
    return flow


def place_blocks(old: np.ndarray, size: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The new shard of each block, from its old shard and size.

    ``cost[i, j]`` is the price of moving a byte from old shard i to new shard j.  Blocks follow the
    cheapest flow, the largest first, each to the shard that still expects most from its old one.  As
    blocks are not cut, single blocks then go from the fullest to the emptiest shard as long as that
    brings the two closer to their capacities.
    """
    supply = np.bincount(old, size, minlength=cost.shape[0])
    due = cheapest_flow(supply, capacity * (supply.sum() / capacity.sum()), cost)
    new = np.zeros(len(old), int)
    for b in np.argsort(-size, kind="stable"):
        new[b] = due[old[b]].argmax()
        due[old[b], new[b]] -= size[b]
    load = np.bincount(new, size, minlength=len(capacity)) - capacity * (supply.sum() / capacity.sum())
    for _ in range(len(old)):
        full, empty = int(load.argmax()), int(load.argmin())
        movable = np.flatnonzero((new == full) & (size > 0) & (size < load[full] - load[empty]))
        if not len(movable):
            break
        b = movable[np.abs(size[movable] - (load[full] - load[empty]) / 2).argmin()]
        new[b] = empty
        load[full] -= size[b]
        load[empty] += size[b]
    return new


def deal_parts(new: np.ndarray, size: np.ndarray, part_bytes: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each block its first part and the number of parts it is cut into, then the number of all parts.

    A part belongs to one new shard and takes blocks up to ``part_bytes``; a larger block has parts of its own.
    """
    cuts = np.maximum(1, -(-size // part_bytes))
    first, parts, room, shard = np.zeros(len(new), int), 0, 0, -1
    for b in np.argsort(new, kind="stable"):
        if new[b] != shard or size[b] > room:
            parts, room, shard = parts + int(cuts[b]), max(part_bytes, size[b]), new[b]
        first[b] = parts - cuts[b]
        room -= size[b]
    return first, cuts, parts


def reshard(
    rows: DataFrame,
    old_shards: int,
    capacity: Sequence[float],
    blocks_per_shard: int = 256,
    part_bytes: int = PART_BYTES,
    cost: np.ndarray | None = None,
) -> DataFrame:
    """Every row with its new ``shard`` and its place ``slot`` in it, from 0 without gaps.

    ``rows`` holds ``doc_id``, ``size`` in bytes and ``old_shard`` from 0 to ``old_shards`` - 1 (null
    counts as 0).  ``capacity`` gives the relative sizes of the new shards; shard i keeps what it can of
    old shard i.  ``cost`` may set prices for moving bytes between shards; by default every move costs
    the same.  Rows with the same ``doc_id`` and old shard stay together.  An empty table stays empty.
    ``shard`` and ``slot`` replace columns of the same name.  Each partition of the result holds about
    ``part_bytes`` of one shard, however large the shard is.
    """
    share = np.asarray(capacity, float)
    if cost is None:
        cost = 1.0 - np.eye(old_shards, len(share))
    cut = rows.drop("shard", "slot").withColumns(
        {
            "_old": F.coalesce(F.col("old_shard"), F.lit(0)).cast("int"),
            "_block": F.pmod(F.xxhash64("doc_id"), F.lit(blocks_per_shard)).cast("int"),
        }
    )
    sums = cut.groupBy("_old", "_block").agg(F.sum("size").alias("bytes"))
    blocks = sorted(sums.collect())  # at most old_shards * blocks_per_shard rows
    old, block, size = np.array(blocks, dtype="int64").reshape(-1, 3).T
    new = place_blocks(old, size, share, cost)
    first, cuts, parts = deal_parts(new, size, part_bytes)
    plan = rows.sparkSession.createDataFrame(
        list(zip(*(column.tolist() for column in (old, block, new, first, cuts)), strict=True)),
        "_old int, _block int, shard int, _first int, _cuts int",
    )
    part = F.col("_first") + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("_cuts")).cast("int")
    dealt = cut.join(F.broadcast(plan), ["_old", "_block"]).withColumn("_part", part)
    # A part's slots follow those of the shard's earlier parts; counting them reads no texts.
    earlier = F.sum("_rows").over(W.partitionBy("shard").orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    counts = dealt.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    starts = landed(counts.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start")), "shard_parts")
    inside = F.row_number().over(W.partitionBy("_part").orderBy("doc_id", "size"))
    return (
        dealt.repartitionById(max(1, parts), "_part")
        .withColumn("slot", inside - 1)
        .join(starts, "_part")
        .withColumn("slot", F.col("slot") + F.col("_start"))
        .drop("_old", "_block", "_first", "_cuts", "_part", "_start")
    )


def rewrite_shards(placed: DataFrame, old_shards: int, path: str) -> list[int]:
    """Write the new shards that differ from the old ones to ``path``, as folders ``shard=<n>``.

    Returns the shards that neither gained nor lost a row: their old files stay valid.
    """
    changed = {
        shard
        for row in placed.groupBy("old_shard", "shard").count().collect()
        if row.old_shard != row.shard
        for shard in (row.old_shard or 0, row.shard)
    }
    affected = placed.where(F.col("shard").isin(sorted(changed)) if changed else F.lit(False))
    affected.write.partitionBy("shard").parquet(path)
    return sorted(set(range(old_shards)) - changed)


def reshard_documents(docs: DataFrame, old_shards: int, shards: int) -> DataFrame:
    """Write documents with an ``old_shard`` to ``shards`` shards of equal size, and list what these hold.

    The shards that change are written, with all columns, to the work folder and read back; the others are
    read where they are.  ``size`` is the UTF-8 bytes of the stored text, plus 16 for the row; a null text
    has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    whole = F.struct(*docs.drop("shard", "slot").columns).alias("row")
    placed = reshard(docs.select("doc_id", "old_shard", size.alias("size"), whole), old_shards, [1.0] * shards)
    placed = placed.select("row.*", "shard", "slot")
    path = new_run_dir(docs.sparkSession, "shards")
    kept = rewrite_shards(placed, old_shards, path)
    stored = docs.sparkSession.read.schema(placed.schema).parquet(path)
    if kept:
        stored = stored.unionByName(placed.where(F.col("shard").isin(kept)))
    return stored.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )
