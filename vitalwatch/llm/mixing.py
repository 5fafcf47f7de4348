"""Mixing sources to target weights, as a fair queue serves flows.

Each source's documents are put in a fixed shuffled order and may be repeated.  A document's virtual
finish time is its source's running number of words divided by the source's target.  Documents are
served by finish time until the budget is spent, so every source ends within a document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts in which a source's order, and the order of finish times, are summed up; a part is the most that one task sorts.
PARTS = 4096


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """``totals (source, source_size)`` with each source's ``target`` number of words.

    Sources in code point order, null last, take ``weights`` in turn and share the sum of all sizes in
    proportion.  No target exceeds ``repeats`` times its source's size; what is over goes to the others by
    weight.  That is one price for all: each source gets the lesser of its limit and weight x price, where
    the price is found among the sources sorted by the price at which they reach their limit.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * repeats
    by_price = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = by_price.rowsBetween(Window.unboundedPreceding, -1), by_price.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    priced = totals.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight")).withColumn("price", left / F.sum("weight").over(onward))
    # Sources that are full below the price raise it for the rest; the highest of these prices is the one that holds.
    price = F.max("price").over(Window.partitionBy())
    return priced.withColumn("price", price).select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.col("price")).alias("target"))


def mixed(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``(row, size, source_size, target, taken)`` for each row of ``documents (doc_id, text, source, ...)``.

    ``row`` holds the document's own columns, or those in ``keep``, whatever their names; ``size`` is its number of words;
    ``taken`` the words that the mix takes from it: 0 to ``repeats`` times its size.  The order depends on
    doc_id and text alone, so reruns agree; rows that repeat are interchangeable.  Null is a source of its
    own.  Blank texts take no words; no rows give no rows.
    """
    order = F.xxhash64("doc_id", "text")
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # the source as a key that is never null
    sized = documents.select(F.struct(*keep).alias("row"), "source", queue.alias("queue"), word_count("text").alias("size"), order.alias("order"), F.shiftrightunsigned(order, 52).alias("part"))
    parts = sized.groupBy("queue", "source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, repeats)
    before = F.sum("part_size").over(Window.partitionBy("queue").orderBy("part")) - F.col("part_size")
    placed = sized.join(parts.select("queue", "part", before.alias("before")), ["queue", "part"])
    running = F.sum("size").over(Window.partitionBy("queue", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("running", F.col("before") + running)
    targets = targets.withColumnRenamed("source", "s")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")

    def finish(turn: int) -> Column:
        """When the document's ``turn``-th copy (from 0) is served; ties go to the source that comes first."""
        return F.struct(F.try_divide(F.col("source_size") * turn + F.col("running"), F.col("target")).alias("time"), F.col("source").isNull().alias("last"), F.col("source").alias("source"))

    turns = placed.where("size > 0").select("size", F.explode(F.array(*[finish(k) for k in range(repeats)])).alias("finish"))
    turns = turns.withColumn("part", F.least(F.floor(F.col("finish.time") * PARTS), F.lit(4 * PARTS)))
    sums = turns.groupBy("part").agg(F.sum("size").alias("part_size"))
    served = F.sum("part_size").over(Window.orderBy("part"))
    budget = F.sum("part_size").over(Window.partitionBy()) / repeats
    last = sums.select("part", (served - F.col("part_size")).alias("before"), served.alias("served"), budget.alias("budget")).where("served >= budget and before < budget")
    spent = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("finish").rowsBetween(Window.unboundedPreceding, 0))
    end = turns.join(F.broadcast(last), "part").withColumn("spent", spent)
    end = end.agg(F.max(F.when(F.col("spent") <= F.col("budget"), F.col("finish"))).alias("end"), F.max("part").alias("end_part"))
    served_in_time = [F.coalesce(finish(k) <= F.col("end"), F.lit(False)) | (F.floor(finish(k)["time"] * PARTS) < F.col("end_part")) for k in range(repeats)]
    copies = sum((F.when(x, 1).otherwise(0) for x in served_in_time), F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("size") * copies).otherwise(0).cast("long")
    return placed.crossJoin(F.broadcast(end)).select("row", "size", "source_size", "target", taken.alias("taken"))


def repeated(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as :func:`mixed` takes it."""
    taken = mixed(documents, weights, repeats).where("taken > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))).select("row.*")
