"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is its weight's share of all words, capped at a number of repeats
of the source; what the caps leave over is shared by weight among the others.  A text
is then due ``target / source size`` copies.  The whole part is certain.  The
fractions are settled in pairs: one text hands words to the other until one of the two
has all of its words or none, the direction drawn so that each keeps its expectation.
Words only change hands, so a source misses its target by less than one text.

The pairing runs as a reduction tree: small blocks of texts settle all but one of
theirs, long texts first so that a short one is left, and those form the blocks of
the next level.  Every draw is a
hash of the text's id, source, size and number, so a rerun takes the same copies.

Null texts have no words.  Texts without words hold nothing to hand over: they get
the whole part of their copies.  A null source is a source of its own.  Rows equal in
id, source and size are numbered and take part one by one, so sources of repeated rows or
null ids meet their targets too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstar.llm.columns import WORD, saved

BLOCK = 32

#: One step along a block: the text in hand meets the next one.  ``due`` is the number
#: of words a text is still to be taken with, between 0 and its size.
_MEET = """
aggregate(
  members,
  CAST(NULL AS STRUCT<hand: STRUCT<size: BIGINT, id: STRUCT<key: BIGINT, row: BIGINT>, due: DOUBLE, draw: DOUBLE>,
                      settled: ARRAY<STRUCT<id: STRUCT<key: BIGINT, row: BIGINT>, size: BIGINT, extra: INT>>>),
  (state, next) -> CASE
    WHEN state IS NULL THEN named_struct('hand', next, 'settled', array())
    WHEN next.draw * (least(state.hand.due, next.size - next.due) + least(next.due, state.hand.size - state.hand.due))
         < least(next.due, state.hand.size - state.hand.due) THEN
      IF(state.hand.due <= next.size - next.due,
         named_struct('hand', named_struct('size', next.size, 'id', next.id, 'due', next.due + state.hand.due, 'draw', next.draw),
                      'settled', array_append(state.settled, named_struct('id', state.hand.id, 'size', state.hand.size, 'extra', 0))),
         named_struct('hand', named_struct('size', state.hand.size, 'id', state.hand.id, 'due', state.hand.due + next.due - next.size, 'draw', state.hand.draw),
                      'settled', array_append(state.settled, named_struct('id', next.id, 'size', next.size, 'extra', 1))))
    ELSE
      IF(next.due <= state.hand.size - state.hand.due,
         named_struct('hand', named_struct('size', state.hand.size, 'id', state.hand.id, 'due', state.hand.due + next.due, 'draw', state.hand.draw),
                      'settled', array_append(state.settled, named_struct('id', next.id, 'size', next.size, 'extra', 0))),
         named_struct('hand', named_struct('size', next.size, 'id', next.id, 'due', next.due + state.hand.due - state.hand.size, 'draw', next.draw),
                      'settled', array_append(state.settled, named_struct('id', state.hand.id, 'size', state.hand.size, 'extra', 1))))
  END)
"""


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    All sizes together are shared by weight.  A source stops at ``max_repeats`` times
    its size, and the excess is shared again by weight until none is above: sources
    that stop first (least size per weight) are settled first, and the level of the
    first one that does not stop holds for the rest.
    """
    reach = F.lit(float(max_repeats)) * F.col("source_size")
    by_reach = Window.orderBy("_reach", "source")
    before, onward = by_reach.rowsBetween(Window.unboundedPreceding, -1), by_reach.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    return (sources.withColumn("_most", reach).withColumn("_reach", F.col("_most") / F.col("weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_reach"), F.col("_level"))).over(everything))
            .withColumn("target", F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("weight"), F.col("_most"))))
            .drop("_most", "_reach", "_level"))


def _uniform(*parts) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _keyed(texts: DataFrame) -> DataFrame:
    """Add ``at``: a hash to draw by, which no two texts share, and the text's ``row``.

    Texts alike in id, source and size are numbered part by part of the table, each part
    going on where the ones before it end, so a large group of them is no single task's work.
    """
    alike = texts.withColumn("_like", F.xxhash64("id", "source", "size")).withColumn("_part", F.shiftright("row", 33))
    earlier = Window.partitionBy("_like").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (alike.groupBy("_like", "_part").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where("_before > 0").drop("_n"))
    number = F.row_number().over(Window.partitionBy("_like", "_part").orderBy("row")) + F.coalesce("_before", F.lit(0))
    return (alike.join(parts, ["_like", "_part"], "left").withColumn("_number", number.cast("long"))
            .withColumn("at", F.struct(F.xxhash64("_like", "_number").alias("key"), "row"))
            .drop("_like", "_part", "_before", "_number"))


def _copies(texts: DataFrame, weights, max_repeats: float, seed: int) -> DataFrame:
    """``texts`` (row, id, source, size) with source_size, target and copies."""
    totals = texts.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("_texts"))
    targets = saved(source_targets(weights(totals), max_repeats), "mix-targets")
    rate = F.least(F.lit(float(max_repeats)), F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0)))

    def with_rate(rows: DataFrame) -> DataFrame:
        return (rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
                .withColumn("_rate", rate))

    member = F.struct("size", "id", "due", _uniform(F.lit(seed), "id.key").alias("draw"))
    open_texts = (with_rate(_keyed(texts)).where("size > 0 AND _rate > floor(_rate)")
                  .select("source", F.col("at").alias("id"), "size",
                          ((F.col("_rate") - F.floor("_rate")) * F.col("size")).alias("due"), "_texts"))
    most = texts.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled = None
    level = 0
    while True:
        blocks = F.greatest(F.lit(1), F.ceil(F.col("_texts") / F.lit(BLOCK ** (level + 1))))
        reduced = saved(open_texts.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + level), "id.key"), blocks))
                        .groupBy("source", "_block", "_texts")
                        .agg(F.sort_array(F.collect_list(member), asc=False).alias("members"))
                        .select("source", "_texts", F.expr(_MEET).alias("met")), "mix-level")
        done = reduced.select(F.inline("met.settled")).where("extra = 1").select("id.row")
        settled = done if settled is None else settled.union(done)
        level += 1
        open_texts = reduced.select("source", "met.hand.id", "met.hand.size", "met.hand.due", "_texts")
        if most <= BLOCK ** level:
            break
    last = open_texts.where(_uniform(F.lit(~seed), "id.key") * F.col("size") < F.col("due")).select("id.row")
    extras = settled.union(last).withColumn("_extra", F.lit(1))
    return with_rate(texts).join(extras, "row", "left").select(
        "row", "id", "source", "size", "source_size", "target",
        (F.floor("_rate") + F.coalesce("_extra", F.lit(0))).cast("int").alias("copies"))


def mix_sources(df: DataFrame, ident: str, source: str, size: Column, weights,
                max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """One row per row of ``df``: ident, source, size, source_size, target and copies.

    ``weights`` maps the table of (source, source_size) to the same rows with a positive
    ``weight``.  ``copies`` is how often the mix takes the text, at most ``max_repeats``.
    """
    texts = saved(df.select(F.monotonically_increasing_id().alias("row"), F.col(ident).alias("id"),
                            F.col(source).alias("source"), size.alias("size")), "mix-sizes")
    return _copies(texts, weights, max_repeats, seed).select(
        F.col("id").alias(ident), F.col("source").alias(source), "size", "source_size", "target", "copies")


def repeating_weights(cycle: tuple[float, ...] = (1, 2, 3)):
    """Weights for ``mix_sources``: sources in code point order, null last, take the cycle in turn."""

    def weigh(totals: DataFrame) -> DataFrame:
        turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
        return totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), turn + 1))

    return weigh


def mixed_texts(df: DataFrame, ident: str, source: str, text: str, weights, max_repeats: float = 3.0,
                seed: int = 7) -> DataFrame:
    """The rows of ``df``, each as often as the mix takes it."""
    rows = saved(df.select(F.monotonically_increasing_id().alias("row"), F.col(ident).alias("id"), F.col(source).alias("source"),
                           word_count(text).alias("size"), F.struct(*df.columns).alias("text")), "mix-texts")
    taken = _copies(rows.drop("text"), weights, max_repeats, seed).where("copies > 0").select("row", "copies")
    return (rows.select("row", "text").join(taken, "row")
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("text.*"))
