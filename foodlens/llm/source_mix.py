"""Interleave sources so that every stretch of the corpus has the target mix.

Each source is shuffled by a hash of its keys and cut into blocks of equal text.
Blocks are scheduled as a Pfair processor schedules tasks: block ``j`` of a source
with ``a`` of a cycle's ``n`` slots may start at ``floor(j * n / a)`` and is due by
``ceil((j + 1) * n / a)``, and of the blocks that may start, the one due first takes
the slot.  At no slot is a source a whole block ahead of its weight or behind it.

Weights are whole slots a cycle, so the schedule repeats and one cycle is worked
out instead of the corpus.  A source that runs low spreads what it has left over
its last cycle; from then on the others share the slots by their weights.  There
are thus at most two kinds of cycle for each source, whatever the size.  No row is
dropped or repeated.

A null source is a source of its own; null and empty texts take no room.  Sources
without a weight, or with one that isn't above 0, get one slot a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.llm.staging import staged

BLOCK_CHARS = 1 << 15
SLOTS_EACH = 25  # slots a cycle for each source, if the smallest shares need them
BUCKETS = 4096  # parts of a source that are put in order on their own


def _name(source: str) -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def tempered_weights(docs: DataFrame, exponent: float = 0.5, slots: int = 500,
                     source: str = "source", text: str = "text") -> DataFrame:
    """``(source, weight)``: each source's share of the text raised to ``exponent``
    (1 keeps the shares, 0 makes them equal), in slots of a cycle.

    A cycle has about ``slots`` slots, or with many sources as many as give the smallest
    share one, up to ``SLOTS_EACH`` for each source.  Still smaller shares are raised to
    one slot, which takes at most a 25th of the cycle from the others."""
    size = F.sum(F.length(F.coalesce(F.col(text).cast("string"), F.lit(""))) + 1.0)
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.pow(size, F.lit(exponent)).alias("size"))
    every = sizes.agg(F.collect_list(F.struct("source", "size")).alias("all"), F.sum("size").alias("total"),
                      F.min("size").alias("least"), F.count("*").alias("n"))
    return every.withColumn("slots", F.expr(f"greatest({slots}, least(ceil(total / least), {SLOTS_EACH} * n))")).selectExpr("""
        inline(transform(all, s -> named_struct('source', s.source, 'weight', greatest(1L, cast(round(
            slots * s.size / total) as bigint)))))""")


# From the list of all sources (name, blocks, weight): the cycles at which the mix
# changes, and for each the slots before it, its own slots and every source's count.
CYCLES = """
select first_cycle, starts, base, shares, aggregate(shares, 0L, (n, s) -> n + s.count) as cycle_slots from (
  select first_cycle, starts, aggregate(all, 0L, (n, s) -> n + least(s.blocks, first_cycle * s.weight)) as base,
         filter(transform(all, s -> named_struct('name', s.name, 'count',
                least(s.weight, s.blocks - first_cycle * s.weight))), s -> s.count > 0) as shares
  from (select all, starts, explode(starts) as first_cycle from (
    select all, array_sort(array_distinct(flatten(transform(all, s ->
      array(0L, s.blocks div s.weight, s.blocks div s.weight + 1))))) as starts from {sources})))
where size(shares) > 0
"""

# Shares of equal count have the same deadlines and take turns, so a cycle of many small
# sources has few kinds of share.
KINDS = """
transform(array_sort(array_distinct(transform(shares, s -> s.count))), n -> named_struct(
  'count', n, 'members', filter(transform(shares, (s, i) -> if(s.count = n, i, null)), i -> i is not null)))
"""

# Earliest deadline first over one cycle.  The state holds how many blocks of each
# kind have run, and the share that took each slot.
SCHEDULE = """
aggregate(sequence(0L, cycle_slots - 1),
  named_struct('ran', transform(kinds, k -> 0L), 'slots', cast(array() as array<int>)),
  (state, t) -> transform(array(
    array_min(transform(kinds, (k, i) ->
      if(state.ran[i] < k.count * size(k.members) and (state.ran[i] div size(k.members) * cycle_slots) div k.count <= t,
         named_struct('due', ((state.ran[i] div size(k.members) + 1) * cycle_slots + k.count - 1) div k.count, 'kind', i), null))).kind),
    pick -> named_struct('ran', transform(state.ran, (n, i) -> if(i = pick, n + 1, n)),
                         'slots', concat(state.slots, array(
                            kinds[pick].members[cast(state.ran[pick] % size(kinds[pick].members) as int)]))))[0]).slots
"""


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source",
                text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place every row in the mix: doc_id, source, slot (of its block in the corpus)
    and place (characters of its source before it).

    Reading rows by slot, then place gives the mixed corpus.  ``weights`` has a
    ``source`` and the ``weight`` it gets, in slots a cycle.  The sources' names are
    held in one row, the documents never are.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(
        F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"), _name(source).alias("name"),
        F.length(F.coalesce(F.col(text).cast("string"), F.lit(""))).cast("long").alias("size"),
        F.xxhash64(F.col(key)).alias("order")).withColumn("bucket", F.expr(f"pmod(order, {BUCKETS})")))
    buckets = rows.groupBy("name", "bucket").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = staged(buckets.withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0))))
    given = weights.groupBy(_name("source").alias("name")).agg(F.max("weight").cast("long").alias("weight"))
    sources = (buckets.groupBy("name").agg((F.expr(f"sum(size) div {block_chars}") + 1).alias("blocks"))
               .join(given, "name", "left")
               .withColumn("weight", F.greatest(F.lit(1).cast("long"), F.coalesce("weight", F.lit(1)))))
    every = sources.agg(F.collect_list(F.struct("name", "blocks", "weight")).alias("all"))
    cycles = staged(spark.sql(CYCLES, sources=every).withColumn("kinds", F.expr(KINDS)))
    # Names take the shares' places first, or each slot would carry the list of all sources.
    named = cycles.withColumn("picks", F.expr(SCHEDULE)).withColumn("names", F.expr("transform(picks, i -> shares[i].name)"))
    slots = named.select("first_cycle", "base", "cycle_slots", F.posexplode("names").alias("at", "name"))
    nth = Window.partitionBy("first_cycle", "name").orderBy("at")
    slots = slots.select("name", "first_cycle", "base", "cycle_slots", "at", (F.row_number().over(nth) - 1).alias("nth"))
    # Each source's weight and the cycles at which the mix changes go along with its buckets.
    starts = cycles.select(F.explode("shares").alias("s"), "starts").groupBy("s.name").agg(F.first("starts").alias("starts"))
    buckets = buckets.select("name", "bucket", "ahead").join(sources.select("name", "weight"), "name").join(starts, "name")
    within = Window.partitionBy("name", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (rows.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(buckets, ["name", "bucket"])
              .withColumn("place", F.col("ahead") + F.col("earlier"))
              .withColumn("cycle", F.expr(f"place div {block_chars} div weight"))
              .withColumn("nth", F.expr(f"place div {block_chars} % weight"))
              .withColumn("first_cycle", F.expr("array_max(filter(starts, c -> c <= cycle))")))
    slot = F.col("base") + (F.col("cycle") - F.col("first_cycle")) * F.col("cycle_slots") + F.col("at")
    return placed.join(slots, ["name", "first_cycle", "nth"]).select("doc_id", "source", slot.alias("slot"), "place")


def _placed(docs: DataFrame, mix: DataFrame, key: str) -> DataFrame:
    places = mix.groupBy(F.col("doc_id").alias("_mixed_key")).agg(F.min(F.struct("slot", "place")).alias("_mixed_place"))
    return docs.join(places, F.col(key).eqNullSafe(F.col("_mixed_key")))


def mixed_order(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` sorted into the mix; rows with equal keys stay together."""
    return _placed(docs, mix, key).orderBy("_mixed_place").select(*[docs[f"`{c}`"] for c in docs.columns])


def with_places(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with their ``slot`` and ``place`` in the mix.

    Files don't keep an order of rows; sorting by these columns restores it."""
    return _placed(docs, mix, key).select(*[docs[f"`{c}`"] for c in docs.columns], "_mixed_place.*")
