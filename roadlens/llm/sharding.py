"""A uniform shuffle of documents into shards of exactly equal row counts.

The rows fall into blocks. How many rows of each block go to each shard is
drawn first, as a matrix of hypergeometric counts whose columns add up to the
shard sizes; that is how a full shuffle would split every block. Each block
then permutes its rows and cuts them by its line of the matrix, the rows move
to their shards, and a second permutation mixes the blocks inside each shard.
Only the matrix passes through the driver: it has a number per block and shard.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A block is permuted by one task. It has about so many rows and bytes of text at most.
BLOCK_ROWS = 1_000_000
BLOCK_BYTES = 512 << 20
LEAST_BLOCKS = 64
#: Rounds of the second permutation.
SWAP_ROUNDS = 40


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of `draws` balls taken without return from `good` and `bad` ones are good.

    Walks outwards from the most likely count until the drawn probability is
    used up, which takes a few standard deviations and has no size limit.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    top = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - top
    down = up = mode
    p_down = p_up = top
    while left > 0 and (down > low or up < high):
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
    return mode


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng, total = random.Random(seed), sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        line, others = [], sum(room)
        for s in range(shards):
            others -= room[s]
            line.append(hypergeometric(rng, room[s], others, rows) if rows else 0)
            rows -= line[-1]
        room = [r - n for r, n in zip(room, line)]
        matrix.append(line)
    return matrix


def shard_documents(docs: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, a gapless place from 0 in the shard.

    Rows move so that each partition holds a run of slots of one shard or of
    neighbouring ones. The result depends on the rows and the seed, not on
    partitions, so lost tasks can be run again. Rows that repeat a doc_id or
    have none are rows like any other. Columns named ``shard`` or ``slot``
    are replaced.
    """
    rows = docs.drop("shard", "slot")
    n_rows, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    n_blocks = max(LEAST_BLOCKS, math.ceil(n_rows / BLOCK_ROWS), math.ceil(size / BLOCK_BYTES))
    # Maps have no hash of their own.
    hashable = [F.to_json(F.struct(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in rows.schema]
    key = F.xxhash64(*hashable, F.lit(seed))
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks))
    counts = dict(rows.groupBy(block.alias("block")).count().collect())
    matrix = communication_matrix([counts.get(b, 0) for b in range(n_blocks)], shards, seed)

    order = Window.partitionBy("block").orderBy("key")
    placed = (
        rows.select(F.struct("*").alias("row"), block.alias("block"), key.alias("key"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .join(_cuts(docs.sparkSession, matrix), "block")
        .withColumn("cut", F.filter("cuts", lambda c: F.col("rank") < c["until"])[0])
        .withColumn("slot", _swapped(F.col("rank") + F.col("cut.shift"), F.col("cut.size"), F.col("cut.shard"), seed))
    )
    return placed.select("row.*", "cut.shard", "slot").repartitionByRange("shard", "slot")


def _cuts(spark: SparkSession, matrix: list[list[int]]) -> DataFrame:
    """For each block where its permuted rows are cut, and what takes a rank to a place in the shard."""
    sizes, filled, lines = [sum(c) for c in zip(*matrix)], [0] * len(matrix[0]), []
    for block, line in enumerate(matrix):
        cuts, until = [], 0
        for shard, n in enumerate(line):
            cuts.append({"until": until + n, "shard": shard, "shift": filled[shard] - until, "size": sizes[shard]})
            until += n
            filled[shard] += n
        lines.append({"block": block, "cuts": cuts})
    schema = "array<struct<block:bigint,cuts:array<struct<until:bigint,shard:int,shift:bigint,size:bigint>>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(lines)), schema)))


def _swapped(place: Column, size: Column, shard: Column, seed: int) -> Column:
    """A keyed permutation of 0 .. size - 1 for any size (the swap-or-not shuffle of Hoang, Morris and Rogaway).

    Each round pairs every place with another one and swaps the pair or not,
    by a hash of the pair, so no place is ever taken twice.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(turn, shard, F.lit(seed)) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), turn, shard, F.lit(seed)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAP_ROUNDS)), place.cast("bigint"), swap)
