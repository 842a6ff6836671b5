"""Balanced shards: contiguous ranges of atomic groups with the smallest largest shard.

Rows that must stay together (equal texts) form a group.  Groups are ordered by hash
and gathered into at most ``SLICES`` atoms by the hash's leading bits, so the table of
atom sizes is bounded whatever the number of rows.  The smallest shard capacity for
which a greedy pass over the atoms needs no more shards than asked is found by binary
search.  Cuts are then placed within that capacity, as near to equal shares as it
allows.

Rows are numbered within their shard from 0 without gaps.  Each atom is counted in
cells of bounded size, and a cell's rows are numbered on from the cells before it, so
no task sorts a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstar.llm.columns import saved

SLICE_BITS = 13
SLICES = 1 << SLICE_BITS
CELL_ROWS = 100_000

#: Of (atoms: sizes in order): the smallest capacity that ``shards`` shards can keep to.
_CAPACITY = """
aggregate(
  sequence(1, 64),
  named_struct('low', greatest(array_max(atoms), CAST(ceil(total / {shards}) AS BIGINT)),
               'high', CAST(ceil(total / {shards}) AS BIGINT) + array_max(atoms)),
  (range, step) -> CASE
    WHEN range.low >= range.high THEN range
    WHEN aggregate(atoms, named_struct('used', 1, 'fill', 0L),
                   (shard, atom) -> IF(shard.fill + atom > (range.low + range.high) div 2,
                                       named_struct('used', shard.used + 1, 'fill', atom),
                                       named_struct('used', shard.used, 'fill', shard.fill + atom)),
                   shard -> shard.used <= {shards})
    THEN named_struct('low', range.low, 'high', (range.low + range.high) div 2)
    ELSE named_struct('low', (range.low + range.high) div 2 + 1, 'high', range.high)
  END,
  range -> range.low)
"""

#: Of (ends: running sums): the earliest cuts after which the rest still fits, last first.
_EARLIEST = """
aggregate(sequence(1, {shards} - 1), array(total),
          (cuts, k) -> array_append(cuts, coalesce(array_min(filter(ends, e -> e >= element_at(cuts, -1) - capacity)), 0L)))
"""

#: Cuts as near to equal shares as the capacity and the earliest cuts allow.
_CUTS = """
aggregate(sequence(1, {shards} - 1), array(0L),
          (cuts, k) -> array_append(cuts, greatest(
            element_at(earliest, {shards} - k + 1),
            array_max(filter(ends, e -> e <= least(element_at(cuts, -1) + capacity, total * k div {shards}))))))
"""


def slice_bounds(sizes: DataFrame, shards: int) -> list[int]:
    """Of rows (slice, size), the first slice of every shard but the first.

    The answer has ``shards - 1`` numbers; the table of slices never leaves Spark.
    """
    if shards == 1:
        return []
    row = (sizes.agg(F.sort_array(F.collect_list(F.struct("slice", "size"))).alias("rows"), F.sum("size").alias("total"))
           .where("total > 0")
           .select("total", F.col("rows.slice").alias("slices"), F.col("rows.size").alias("atoms"))
           .withColumn("ends", F.expr("array_prepend(transform(aggregate(atoms, array(0L), (run, atom) -> "
                                      "array_append(run, element_at(run, -1) + atom)), e -> e), 0L)"))
           .withColumn("capacity", F.expr(_CAPACITY.format(shards=shards)))
           .withColumn("earliest", F.expr(_EARLIEST.format(shards=shards)))
           .withColumn("cuts", F.expr(_CUTS.format(shards=shards)))
           .select(F.expr("transform(slice(cuts, 2, size(cuts) - 1), cut -> "
                          f"coalesce(element_at(slices, CAST(size(filter(ends, e -> e <= cut)) - 1 AS INT)), {SLICES}))").alias("bounds"))
           .first())
    return row["bounds"] if row else []


def balanced_shards(df: DataFrame, shards: int, group: Column, size: Column, order: list[str]) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0, gapless in a shard).

    Rows with equal ``group`` share a shard; a null group is one like any other.  Sizes
    must not be negative.  ``order`` ranks rows within a cell; rows equal in all of it are
    interchangeable.  An empty table stays empty.  Columns of ``df`` named shard or slot
    are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = df.select(F.struct(*kept).alias("row"), F.xxhash64(*order).alias("_mix"), F.shiftrightunsigned(F.xxhash64(group), 64 - SLICE_BITS).alias("_slice"), size.alias("_size"))
    sizes = rows.groupBy("_slice").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("rows"))
    sizes = saved(sizes.withColumnRenamed("_slice", "slice"), "slice-sizes")
    bounds = slice_bounds(sizes.select("slice", "size"), shards)
    first = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<bigint>")

    def shard_of(at: Column) -> Column:
        return F.size(F.filter(first, lambda bound: bound <= at)).cast("int")

    cells = sizes.select(F.col("slice").alias("_slice"), F.ceil(F.col("rows") / CELL_ROWS).alias("_cells"))
    placed = rows.join(cells, "_slice").withColumn("_cell", F.pmod("_mix", F.col("_cells"))).drop("_cells")
    before = Window.partitionBy("_shard").orderBy("_slice", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_slice", "_cell").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_shard", shard_of(F.col("_slice")))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_slice", "_cell", "_before"))
    rank = F.row_number().over(Window.partitionBy("_slice", "_cell").orderBy(*[F.col(f"row.`{c}`") for c in order]))
    return (placed.withColumn("_rank", rank).join(offsets, ["_slice", "_cell"])
            .select("row.*", shard_of(F.col("_slice")).alias("shard"),
                    (F.col("_before") + F.col("_rank") - 1).cast("long").alias("slot")))
