"""Mix the sources of a corpus to target sizes by entropy balancing.

Every document of a source gets a rate, the number of times the mix takes it.
Among all rates that bring the source to its target, entropy balancing picks the
ones closest to 1 in relative entropy. They have the form
``min(cap, exp(tilt * size / mean))`` with one ``tilt`` for each source: the dual
variable of the source's word constraint. Newton steps find the tilts of all
sources at once from the counts of documents by source and size. The rates are
then rounded to whole copies.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.ranks import ranked
from lakeprep.session import shared_root

#: ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"
MAX_STEPS = 60
TOLERANCE = 1e-7


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[int], cap: int) -> DataFrame:
    """Add ``target`` to a table of sources (``key``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn. They
    share the size of the whole corpus by weight, but none gets more than ``cap``
    times its own size; what it can't take goes to the others, by weight again.
    The windows run over one row for each source, not over documents.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("key.source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * cap
    full_first = Window.orderBy(F.col("fills_at"), F.col("key.source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sources.withColumn("weight", weight)
        .withColumn("fills_at", most / F.col("weight"))
        .withColumn("level", level)
        # The sources that don't fill up all get the level at which the first of them stands.
        .withColumn("level", F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.least(most.cast("double"), F.coalesce(F.col("weight") * F.col("level"), most.cast("double"))),
        )
        .select("key", "source_size", "target")
    )


def _rate(cap: int) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(700.0))))


def tilts(sizes: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Solve the dual: the ``tilt`` of each source that brings it to its target.

    ``sizes`` counts documents (``n``) by ``key`` and ``size`` > 0. A step needs
    one aggregation over it. Steps that leave the interval known to hold the
    solution are replaced by halving it, so every source converges.
    """
    words = F.col("n") * F.col("size")
    reach = F.col("mean") / F.col("least")
    state = (
        sizes.groupBy("key")
        .agg((F.sum(words * F.col("size")) / F.sum(words)).alias("mean"), F.min("size").alias("least"))
        .join(targets, "key")
        .withColumn("asked", F.log(F.col("target") / F.col("source_size")))
        .withColumn("low", F.least(F.col("asked"), F.lit(0.0)) * reach)
        .withColumn("high", F.when(F.col("asked") > 0, F.log(F.lit(float(cap))) * reach).otherwise(0.0))
        # A source that needs all its documents cap times is solved by the upper end.
        .withColumn("tilt", F.when(F.col("target") >= cap * F.col("source_size"), F.col("high")).otherwise(0.0))
        .select("key", "mean", "target", "low", "high", "tilt")
        .checkpoint()
    )
    for _ in range(MAX_STEPS):
        rate = _rate(cap)
        slope = F.when(rate < cap, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
        state = (
            sizes.join(state, "key")
            .groupBy("key", "mean", "target", "low", "high", "tilt")
            .agg(F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
            .withColumn("off", F.log(F.col("taken") / F.col("target")))
            .withColumn("low", F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", F.col("tilt") - F.try_divide(F.col("off") * F.col("taken"), F.col("slope")))
            .withColumn(
                "tilt",
                F.when(F.abs("off") < TOLERANCE, F.col("tilt"))
                .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .select("key", "mean", "target", "low", "high", "tilt", "off")
            .checkpoint()
        )
        worst = state.agg(F.max(F.abs("off"))).first()[0]
        state = state.drop("off")
        if worst is None or worst < TOLERANCE:
            break
    return state


def class_copies(sizes: DataFrame, solved: DataFrame, cap: int) -> DataFrame:
    """Round the rates: ``copies`` in all for the ``n`` documents of each source and size.

    Running sums of the rates, from the largest size down, are rounded, so the
    total of copies is off by at most one. What is left in words is then settled
    twice on the one size that brings the source nearest to its target.
    """
    downwards = Window.partitionBy("key").orderBy(F.col("size").desc())
    total = F.floor(F.sum(F.col("n") * F.col("rate")).over(downwards) + 0.5)
    plan = (
        sizes.join(solved, "key")
        .withColumn("rate", _rate(cap))
        .withColumn("total", total)
        .withColumn("copies", F.col("total") - F.coalesce(F.lag("total").over(downwards), F.lit(0)))
        .select("key", "size", "n", "target", "copies")
    )
    for _ in range(2):
        left = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("key"))
        more = F.least(
            F.greatest(F.round(F.col("left") / F.col("size")), -F.col("copies")), cap * F.col("n") - F.col("copies")
        ).cast("long")
        best = F.min(F.struct(F.abs(F.col("left") - F.col("more") * F.col("size")), F.abs("more"), F.col("size")))
        plan = (
            plan.withColumn("left", left)
            .withColumn("more", more)
            .withColumn("best", best.over(Window.partitionBy("key"))["size"])
            .withColumn("copies", F.col("copies") + F.when(F.col("size") == F.col("best"), F.col("more")).otherwise(0))
            .select("key", "size", "n", "target", "copies")
        )
    return plan.select("key", "size", "n", "copies")


def mix_sources(docs: DataFrame, weights: list[int] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words, ``source_size`` and ``target`` belong to the source,
    ``copies`` is a whole number from 0 to ``cap`` and ``taken = copies * size``.
    A null source is a source of its own. Documents without words (null or empty
    texts among them) get no copies. Repeated rows count and are taken as separate
    documents. An empty table gives an empty result. Other columns are ignored.
    Equal input gives equal output: ties are broken by the hash of ``doc_id``.
    """
    shared_root(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").alias("doc_id"), F.struct("source").alias("key"), n_words(F.col("text")).alias("size")
    ).checkpoint()
    sizes = sized.groupBy("key", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = sizes.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, list(weights), cap).checkpoint()
    filled = sizes.where("size > 0")
    copies = class_copies(filled, tilts(filled, targets, cap).select("key", "mean", "target", "tilt"), cap)
    classes = (
        sizes.join(targets, "key")
        .join(copies.select("key", "size", "copies"), ["key", "size"], "left")
        .select("key", "size", "n", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("total"))
    )
    own = F.floor(F.col("total") / F.col("n")) + (F.col("rank") < F.col("total") % F.col("n")).cast("long")
    return (
        ranked(sized, ["key", "size"], ["doc_id"], classes)
        .withColumn("copies", own)
        .select(
            "doc_id",
            F.col("key.source").alias("source"),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights: list[int] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, with its own columns.

    Rows that share a ``doc_id`` are taken alike.
    """
    copies = (
        mix_sources(docs, weights, cap)
        .groupBy(F.struct("doc_id").alias("_id"))
        .agg(F.max("copies").alias("_copies"))
        .where("_copies > 0")
    )
    rows = docs.select(F.struct("doc_id").alias("_id"), F.struct("*").alias("_row"))
    return (
        rows.join(copies, "_id")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select("_row.*")
    )
