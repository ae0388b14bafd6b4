"""Mix sources to target weights along a training run, with DataFrame functions only.

Each source has a weight that may change during the run. Its integral says how many words the source
gives by any moment; inverting it turns the place of a document in its source into its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import materialize

#: Weights of the sources in code point order, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: How a source's weight changes over the run: from (1 - r) to (1 + r) times its mean, in a straight line.
RAMPS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
#: The greatest number below 1, for documents without words behind all that is read.
LAST_POSITION = 1 - 2**-53
#: Documents summed in order within one window.
WINDOW_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _cycle(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, ramps: tuple[float, ...] = RAMPS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, weight, ramp, target): shares by weight, none above ``max_repeats`` times its source.

    What a full source can't take is shared by weight among the others until none is above its limit.
    With sources sorted by the level at which they fill up, each suffix of the order gives a level for
    those not yet full, and the highest of these is the final one. One row per source, so one window
    holds them all.
    """
    everything = Window.partitionBy()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("rank", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = sources.select("source", "source_size", _cycle(weights, F.col("rank")).alias("weight"), _cycle(ramps, F.col("rank")).alias("ramp"))
    limit = F.col("source_size") * float(max_repeats)
    filling = everything.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    used = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    level = F.max("level").over(everything)
    return sources.withColumn("level", (total - used) / rest).withColumn("target", F.least(limit, level * F.col("weight"))).drop("level")


def curriculum(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: tuple[float, ...] = WEIGHTS, ramps: tuple[float, ...] = RAMPS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How much of each document a training run takes, and when; sorted by first position.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``
    words of its source, ``taken`` words with repeats, and ``positions``, one in [0, 1) for each pass in
    which it is read. Every source is read in hash order, over and over until its target is met, so a
    source's taken words equal its target rounded; the last document read may be taken in part.

    A null text has size 0; documents of size 0 take nothing and are placed once. A null source is a
    source of its own. Rows repeated with their id count each. An empty table gives an empty result.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(7)).alias("order"),
    ), "sizes")
    parts = max(1, -(-sized.count() // WINDOW_ROWS))
    sized = sized.withColumn("part", F.shiftright(F.shiftrightunsigned("order", 33) * F.lit(parts), 31))
    by_part = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = F.coalesce(
        F.sum("part_size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    plan = source_targets(sized, weights, ramps, max_repeats).withColumnRenamed("source", "of")
    offsets = by_part.withColumn("before", before).join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of", "part_size")
    offsets = offsets.withColumnsRenamed({"source": "of", "part": "of_part"})
    rows = sized.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    # Rows meet again by source and part: bounded groups, however large the source.
    order = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size")
    start = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    demand = F.round("target").cast("long")
    passes = F.array(*[F.lit(k) for k in range(max_repeats)])
    at = lambda k: F.col("start") + k * F.col("source_size")
    taken = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), F.col("demand") - at(k)))
    read = lambda k: F.when(F.col("size") > 0, taken(k) > 0).otherwise(k == 0)
    share = lambda k: F.least(at(k) / F.greatest(F.col("demand"), F.lit(1)), F.lit(1.0))
    # Solves (1 - r) t + r t² = share of the source's words read before.
    when = lambda k: 2 * share(k) / (1 - F.col("ramp") + F.sqrt((1 - F.col("ramp")) * (1 - F.col("ramp")) + 4 * F.col("ramp") * share(k)))
    placed = rows.withColumns({"start": start, "demand": demand}).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate(F.transform(passes, taken), F.lit(0).cast("long"), lambda a, b: a + b).alias("taken"),
        F.transform(F.filter(passes, read), lambda k: F.least(F.coalesce(when(k), F.lit(0.0)), F.lit(LAST_POSITION))).alias("positions"), "order",
    )
    return placed.orderBy(F.try_element_at("positions", F.lit(1)), "order").drop("order")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it, rounded to whole documents.

    Documents of which less than half is taken are left out; those without words are placed once. Rows
    that share id and source are read equally often. All columns stay as they are.
    """
    plan = curriculum(docs, id_col, text_col, source_col, **options)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")).cast("int"))
    spots = plan.groupBy("doc_id", "source").agg(F.max(F.slice("positions", F.lit(1), copies)).alias("spots"))
    spots = spots.select("doc_id", "source", F.explode("spots").alias("spot"))
    own = docs[id_col].eqNullSafe(spots["doc_id"]) & docs[source_col].cast("string").eqNullSafe(spots["source"])
    place = [spots["spot"], F.xxhash64(spots["doc_id"])]
    mixed = docs.join(spots, own)
    return mixed.repartitionByRange(*place).sortWithinPartitions(*place).select(*[docs[f"`{c}`"] for c in docs.columns])
