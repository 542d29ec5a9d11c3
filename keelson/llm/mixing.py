"""Mix sources to target weights by dependent rounding of document copies.

A source that should give ``target`` words out of the ``source_size`` it has
takes each document ``target / source_size`` times.  The whole part is taken
outright; the fractions are rounded together by the pivotal method.  Two
documents with fractional copies meet, and words move at random from one to
the other until one of them is taken whole or not at all.  The chances are
such that every document keeps its expected share, and the words of the pair
do not change, so a source misses its target by less than one document.

The meetings form a tree.  Documents are dealt into small groups by a hash;
each group settles all but one of its members, and the ones left meet in the
next level, until one per source is left.  Groups stay small at any size of
source, every level is a hundredth or less of the one before, and the draws
are hashes, so a rerun takes the same documents.  Everything is DataFrame
functions: no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.texts import free_name
from keelson.operators.stage import Stager

#: A word: a run of characters other than space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Shares of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)

#: No source, and no document, is taken more often than this.
MOST_COPIES = 3

#: log2 of the groups that meet in one group of the next level, and of the documents of a first group.
FAN_IN_BITS = 5


def word_count(text: str) -> Column:
    """Words of a whole text (NULL: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target words per source: ``(source, source_size, n_documents, target)``.

    ``sizes`` has ``(source, source_size, n_documents)``, one row per source.
    Sources in code-point order, NULL last, weigh ``weights`` in turn, and
    together get as many words as there are.  A source stops at ``most`` times
    its size; the rest goes to the others by weight.  The level at which the
    shares settle comes from running sums over the sources by the order in
    which they fill up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = by_filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # Of the sources that would not fill up, the first gives the highest level, which is the right one for all after it.
    leveled = weighed.withColumn("level", level)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everyone)
    return leveled.select(
        "source", "source_size", "n_documents",
        F.least(F.col("most"), F.coalesce(settled * F.col("weight"), F.col("most"))).alias("target"),
    )


def _draw(*parts: Column | str) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` only."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _meet(state: Column, b: Column) -> Column:
    """One meeting: ``state`` is the document left over so far and those settled; ``b`` is the next one."""
    a = state["left"]
    a_room, b_room = a["size"] - a["words"], b["size"] - b["words"]
    to_a, to_b = F.least(a_room, b["words"]), F.least(a["words"], b_room)
    a_gains = b["draw"] * (to_a + to_b) < to_b
    a_done = F.when(a_gains, a_room <= b["words"]).otherwise(a["words"] <= b_room)
    b_done = F.when(a_gains, b["words"] <= a_room).otherwise(b_room <= a["words"])
    left = F.when(~a_done, a.withField("words", F.when(a_gains, a["words"] + b["words"]).otherwise(a["words"] - b_room))).when(
        ~b_done, b.withField("words", F.when(a_gains, b["words"] - a_room).otherwise(b["words"] + a["words"])))
    none = F.filter(state["done"], lambda _: F.lit(False))
    settled = lambda unit, done, whole: F.when(
        done, F.array(F.struct(unit["id"].alias("id"), whole.alias("whole")))).otherwise(none)
    met = F.struct(left.alias("left"), F.concat(
        state["done"], settled(a, a_done, a_gains), settled(b, b_done, ~a_gains)).alias("done"))
    return F.when(a.isNull(), F.struct(b.alias("left"), state["done"].alias("done"))).otherwise(met)


def round_fractions(units: DataFrame, stage: Stager) -> DataFrame:
    """Settle fractional documents: ``(id, whole)`` with ``whole`` true if one more copy is taken.

    ``units`` has ``(source, id, size, words, groups)``: a document of ``size``
    words of which ``words`` are due, and the number of first groups of its
    source.  ``id`` is unique and may be a struct.  The last document of a
    source goes to the nearer side.
    """
    level = units.select("source", "id", "size", "words",
                         F.floor(_draw("id", F.lit("group")) * F.col("groups")).cast("long").alias("group"))
    kind = units.schema["id"].dataType.simpleString()
    unit, settled = f"struct<first:double,draw:double,id:{kind},size:double,words:double>", f"array<struct<id:{kind},whole:boolean>>"
    depth, done = 0, []
    while True:
        # Long documents meet first, so that the one left over is short and its rounding costs few words.
        member = F.struct((-F.col("size")).alias("first"), _draw("id", F.lit(depth)).alias("draw"), "id", "size", "words").cast(unit)
        start = F.struct(F.lit(None).cast(unit).alias("left"), F.array().cast(settled).alias("done"))
        met = stage(
            level.groupBy("source", "group").agg(F.array_sort(F.collect_list(member)).alias("members"))
            .select("source", "group", F.aggregate("members", start, _meet).alias("met"))
            .select("source", "group", "met.left", "met.done"), "level")
        done.append(met.select(F.inline("done")))
        left = met.where(F.col("left").isNotNull())
        if left.where(F.col("group") > 0).isEmpty():
            done.append(left.select("left.id", (F.col("left.words") * 2 >= F.col("left.size")).alias("whole")))
            return reduce(DataFrame.unionByName, done)
        level = left.select("source", F.shiftright("group", FAN_IN_BITS).alias("group"), "left.id", "left.size", "left.words")
        depth += 1


def plan_copies(docs: DataFrame, stage: Stager, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often each document is taken.

    ``docs`` has ``(key, source, size)``; rows equal in all three are planned
    together.  Returns ``(id, n_rows, copies, source_size, target)`` with
    ``id`` the struct of the three and ``copies`` the total over all
    ``n_rows``.  Documents without words are taken once.
    """
    folded = stage(docs.groupBy(F.struct("key", "source", "size").alias("id")).agg(F.count(F.lit(1)).alias("n_rows")), "folded")
    sizes = folded.groupBy(F.col("id.source").alias("source")).agg(
        F.sum(F.col("id.size") * F.col("n_rows")).alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    targets = stage(source_targets(sizes, weights, most), "targets")
    per_source = targets.select(F.col("source").alias("of"), "source_size", "target",
                                F.ceil(F.col("n_documents") / (1 << FAN_IN_BITS)).alias("groups"))
    due = folded.join(per_source, F.col("id.source").eqNullSafe(F.col("of"))).withColumn(
        "due", F.when(F.col("id.size") == 0, F.col("n_rows").cast("double")).otherwise(
            F.col("n_rows") * F.col("target") / F.col("source_size"))
    ).withColumn("whole_copies", F.floor("due"))
    due = stage(due, "due")
    fractions = due.where(F.col("due") > F.col("whole_copies")).select(
        F.col("of").alias("source"), "id", F.col("id.size").cast("double").alias("size"),
        ((F.col("due") - F.col("whole_copies")) * F.col("id.size")).alias("words"), "groups")
    extra = round_fractions(fractions, stage).where("whole").select(F.col("id").alias("extra_id"))
    return due.join(extra, F.col("id") == F.col("extra_id"), "left").select(
        "id", "n_rows", (F.col("whole_copies") + F.col("extra_id").isNotNull().cast("long")).alias("copies"),
        "source_size", "target")


def mix_report(docs: DataFrame, stage: Stager, key: str = "doc_id", source: str = "source", text: str = "text",
               weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes of it.

    NULL texts have size 0 and NULL is a source of its own.  Repeated rows
    each get a row; their copies are spread evenly over them.
    """
    plan = plan_copies(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")),
                       stage, weights)
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
    copies = F.floor(F.col("copies") / F.col("n_rows")) + (F.col("row") <= F.col("copies") % F.col("n_rows")).cast("long")
    return rows.select(F.col("id.key").alias(key), F.col("id.size").alias("size"), "source_size", "target",
                       (copies * F.col("id.size")).cast("long").alias("taken"))


def mix(docs: DataFrame, stage: Stager, source: str = "source", text: str = "text",
        weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed documents: the rows of ``docs``, each as often as the plan takes it, with the same columns.

    Rows equal in every column are interchangeable, so their copies are made
    from one of them.  An empty table stays empty.
    """
    digest, copies, same = (free_name(docs, n) for n in ("row_digest", "row_copies", "same_rows"))
    every = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns])), 256)
    marked = docs.withColumn(digest, every)
    plan = plan_copies(marked.select(F.col(digest).alias("key"), F.col(f"`{source}`").alias("source"), word_count(text).alias("size")),
                       stage, weights)
    plan = plan.select(F.col("id.key").alias(digest), F.col("copies").cast("int").alias(copies), F.col("n_rows").alias(same))
    taken = marked.join(plan.where(F.col(copies) > 0), digest)
    single = taken.where(F.col(same) == 1)
    repeated = taken.where(F.col(same) > 1).dropDuplicates([digest])
    return single.unionByName(repeated).withColumn(
        copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*[F.col(f"`{c}`") for c in docs.columns])
