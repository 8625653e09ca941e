"""Mixing the sources of a corpus to target weights.

Systematic sampling: each document has an expected number of copies, its source's
target over its source's size.  The expected copies are summed up along the
documents of a source, from one random start, and a document is taken once for
every whole number that the sum passes on it.  The documents are lined up by size,
so the words taken differ from the target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.storage import Steps
from barline.llm.tables import read_table
from barline.operators.ranks import numbered

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 13
# Expected copies are whole multiples of 2**-24, so that sums are exact in any order.
_BITS = 24


def word_count(text: Column) -> Column:
    """Runs of anything but space and tab to carriage return; 0 for null."""
    words = F.regexp_replace(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.length(words), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source`` and ``weight``: the given weights in turn, sources by code point, null last."""
    place = F.pmod("place", F.lit(len(weights))).cast("int") + 1
    return (numbered(sources.select("source").distinct(), [F.col("source").asc_nulls_last()])
            .select("source", F.element_at(F.array(*map(F.lit, weights)), place).alias("weight")))


def source_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Share the size of all sources by weight, no source getting more than ``most`` times its own.

    ``sources`` has ``source``, ``source_size`` and ``weight`` and is read several
    times.  What a source cannot take is shared again among the others by weight.
    """
    total, capped, level = sources.agg(F.sum("source_size")).first()[0] or 0, None, 0.0
    full = F.col("source_size") * most
    while True:
        is_full = full <= F.lit(level) * F.col("weight")
        now, weight = sources.agg(F.sum(F.when(is_full, full).otherwise(0)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if now == capped or not weight:
            break
        capped, level = now, (total - now) / weight
    return sources.withColumn("target", F.least(full.cast("double"), F.lit(level) * F.col("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often a mix takes each document, such that sources come near their targets.

    ``weights`` has ``source`` and ``weight``, one row each; by default the weights
    5, 2 and 1 in turn.  A source that it does not name has the target 0.  Returns
    one row per row of ``docs``: ``doc_id``, ``size`` in words, its source's
    ``source_size`` and ``target``, ``copies`` and ``taken``, the words of all copies,
    and ``content``, a hash of id and text that ``draw_copies`` uses.

    Documents without a source form one of their own.  Null and empty texts have size
    0.  Rows without ``doc_id`` and repeated rows are mixed like all others.  The same
    documents give the same mix in any order and on any cluster.

    No task holds a whole source: its documents are summed in cells, by size and a
    hash, whose number and length grow with the square root of the table.
    """
    steps = Steps(docs.sparkSession, "source-mixing")
    sized = steps.write(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("content")), "sizes")
    sources = steps.write(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "sources")
    weights = weights if weights is not None else cyclic_weights(sources)
    named = sources.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
    shared = steps.write(named.select("source", "source_size", "documents", F.coalesce("weight", F.lit(0)).alias("weight")), "weights")
    expected = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * (1 << _BITS))
    targets = source_targets(shared, most).select(
        F.col("source").alias("named"), "source_size", "target", expected.alias("expected"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << _BITS)).alias("start"))
    cells = int((shared.agg(F.sum("documents")).first()[0] or 0) ** 0.5) + 1

    # Sizes in one band differ by a thirty-second at most.
    band = F.expr("shiftleft(shiftright(size, greatest(length(bin(size)) - 6, 0)), greatest(length(bin(size)) - 6, 0))")
    line = (sized.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named")
            .withColumns({"band": band, "cell": F.pmod("content", F.lit(cells))}))
    place = ["source", "band", "cell"]
    by_cell = line.groupBy(*place).agg(F.sum("expected").alias("within"))
    by_band = by_cell.groupBy("source", "band").agg(F.sum("within").alias("all"))
    bands = by_band.select(F.col("source").alias("s"), F.col("band").alias("b"), (
        F.sum("all").over(Window.partitionBy("source").orderBy(F.desc("band"))) - F.col("all")).alias("bands_before"))
    starts = (by_cell.withColumn("cells_before", F.sum("within").over(
        Window.partitionBy("source", "band").orderBy("cell")) - F.col("within"))
        .join(bands, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
        .select(F.col("source").alias("s"), F.col("band").alias("b"), F.col("cell").alias("c"),
                (F.col("bands_before") + F.col("cells_before")).alias("before")))
    in_cell = Window.partitionBy(*place).orderBy(F.desc("size"), "doc_id", "content").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("start") + F.col("before") + F.col("sum")
    copies = F.shiftright(reached, _BITS) - F.shiftright(reached - F.col("expected"), _BITS)
    return (line.withColumn("sum", F.sum("expected").over(in_cell))
            .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")) & (F.col("cell") == F.col("c")))
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "content"))


def draw_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it; equal ids and texts are taken from one of their rows."""
    taken = mix.groupBy("content").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    one_each = docs.withColumn("content", F.xxhash64("doc_id", "text")).dropDuplicates(["content"])
    return (one_each.join(taken, "content").withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select([F.col(f"`{c}`") for c in docs.columns]))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources of ``documents`` takes of each document."""
    return mix_sources(read_table(spark, folder, "documents"))
