"""Hierarchies and transitive inference over edge lists.

Everything is a frontier loop: join the current frontier to the cached edge
list, drop what is already known, write the new frontier, stop when it is
empty.  The loop runs once per level of the hierarchy (its depth), never
once per row; each level is materialized by a :class:`Stager` so the plan and
the recovery work stay short.  Joins are keyed on the node being expanded;
nodes near the top of a hierarchy are hot keys on the frontier side only (the
edge side has a handful of rows per node), which adaptive skew-join handling
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.stage import Stager


def clean_edges(lines: DataFrame, child: str = "employee_id", parent: str = "supervisor_id") -> DataFrame:
    """Distinct ``(child, parent)`` edges with a non-NULL parent."""
    return (
        lines.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
        .select(F.col(child).alias("child"), F.col(parent).alias("parent"))
        .distinct()
    )


def looping_edges(edges: DataFrame, stage: Stager) -> DataFrame:
    """``edges`` without those that can't lie on a loop.

    Each round drops the edges whose child leads nobody or whose parent
    reports to nobody, until none is left to drop; loops and the chains
    between them stay.
    """
    left = stage(edges.select("child", "parent"), "edges")
    size = left.count()
    while size:
        inner = left.join(left.select(F.col("parent").alias("child")), "child", "left_semi").join(
            left.select(F.col("child").alias("parent")), "parent", "left_semi")
        left, before = stage(inner.select("child", "parent"), "edges"), size
        size = left.count()
        if size == before:
            break
    return left


def transitive_closure(edges: DataFrame, stage: Stager, start: DataFrame | None = None) -> DataFrame:
    """Every ``(child_id, ancestor_id)`` reachable by one or more edges, with the fewest edges.

    ``start`` (one column ``node``) restricts the children.

    Breadth-first: level ``d + 1`` extends level ``d`` by one edge and keeps
    only pairs not seen before, so each pair appears once at its least depth
    and cycles end.  Each level is written once into a folder partitioned by
    depth, which is also the set of known pairs.
    """
    e = stage(edges.select("child", "parent"), "edges")
    begin = e if start is None else e.join(start.select(F.col("node").alias("child")), "child", "left_semi")
    first = begin.select(F.col("child").alias("child_id"), F.col("parent").alias("ancestor_id"))
    level = stage.add_level(first, "closure", "depth", 1)
    depth = 1
    while True:
        known = stage.levels(level, "closure", "depth").select("child_id", "ancestor_id")
        nxt = (
            level.join(e, level.ancestor_id == e.child)
            .select("child_id", F.col("parent").alias("ancestor_id"))
            .distinct()
            .join(known, ["child_id", "ancestor_id"], "left_anti")
        )
        nxt = stage.add_level(nxt, "closure", "depth", depth + 1)
        if nxt.isEmpty():
            break
        depth += 1
        level = nxt
    out = stage.levels(level, "closure", "depth")
    return out.select("child_id", "ancestor_id", F.col("depth").cast("int").alias("depth"))


def simple_paths(edges: DataFrame, stage: Stager, start: DataFrame | None = None, downward: bool = False,
                 max_hops: int | None = None) -> DataFrame:
    """All walks of one or more edges that never visit a node twice.

    Upward walks follow child -> parent; ``downward=True`` follows
    parent -> child.  ``start`` (one column ``node``) restricts the first node;
    ``max_hops`` stops the walk at that length.  Rows: ``(first, last, hops,
    nodes)`` with ``nodes`` the array of ids.
    Each length is written once into a folder partitioned by hop count.
    """
    src, dst = ("parent", "child") if downward else ("child", "parent")
    e = stage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")), "edges")
    first = e
    if start is not None:
        first = e.join(start.select(F.col("node").alias("src")), "src", "left_semi")
    level = first.where(F.col("src") != F.col("dst")).select(
        F.col("src").alias("first"), F.col("dst").alias("last"), F.array("src", "dst").alias("nodes")
    )
    hops = 1
    level = stage.add_level(level, "paths", "hops", hops)
    while max_hops is None or hops < max_hops:
        nxt = level.join(e, level["last"] == e["src"]).where(~F.array_contains("nodes", F.col("dst"))).select(
            "first", F.col("dst").alias("last"), F.concat("nodes", F.array("dst")).alias("nodes")
        )
        nxt = stage.add_level(nxt, "paths", "hops", hops + 1)
        if nxt.isEmpty():
            break
        hops += 1
        level = nxt
    out = stage.levels(level, "paths", "hops")
    return out.select("first", "last", F.col("hops").cast("int").alias("hops"), "nodes")


def path_text(nodes: str = "nodes", sep: str = ">"):
    """Decimal ids joined by ``sep`` with no spaces."""
    return F.array_join(F.transform(F.col(nodes), lambda x: x.cast("string")), sep)


def farthest(paths: DataFrame) -> DataFrame:
    """Per first node, the distinct last nodes of its longest paths, ties kept."""
    best = paths.groupBy("first").agg(F.max("hops").alias("hops"))
    return paths.join(best, ["first", "hops"], "left_semi").select("first", "last", "hops").distinct()


def farthest_supervisors(edges: DataFrame, stage: Stager) -> DataFrame:
    """``(first, last, hops)``: where the longest chains from each node end, ties kept.

    A chain never visits a node twice.  Only loops make that hard: chains
    inside them are listed (:func:`simple_paths`) and become single jumps out
    of the loop.  Jumps and plain edges then form a hierarchy without loops,
    where chains grow from the top down, one jump a round.  Of the chains with
    equally many jumps a node keeps only the ends of the longest, so parallel
    chains aren't listed one by one.
    """
    lines = stage(edges.where("child <> parent").select("child", "parent"), "lines")
    part = stage(loop_groups(lines, stage), "parts")
    child, parent = (part.select(F.col("node").alias(side), F.col("part").alias(f"{side}_part")) for side in ("child", "parent"))
    tagged = stage(lines.join(child, "child", "left").join(parent, "parent", "left").withColumn(
        "inside", F.coalesce(F.col("child_part") == F.col("parent_part"), F.lit(False))), "tagged")

    # Inside loops: the longest way between any two nodes; every node also reaches itself, in no steps.
    inner = simple_paths(tagged.where("inside"), stage).groupBy("first", "last").agg(F.max("hops").alias("hops"))
    members = tagged.where("inside").select(F.col("child").alias("first"), F.col("child").alias("last"), F.lit(0).alias("hops")).distinct()
    within = stage(inner.unionByName(members), "within")
    leaving = tagged.where("NOT inside").select("child", "parent")
    jumps = leaving.join(within, leaving["child"] == within["last"], "left").groupBy(
        F.coalesce("first", "child").alias("src"), F.col("parent").alias("dst")).agg((F.coalesce(F.max("hops"), F.lit(0)) + 1).alias("steps"))
    jumps = stage(jumps, "jumps")

    # Round n holds the ends of the longest chains of n jumps; a node's last round isn't always its longest chain.
    tops = lines.select(F.col("parent").alias("first")).distinct().join(lines.select(F.col("child").alias("first")), "first", "left_anti")
    ends = within.unionByName(tops.select("first", F.col("first").alias("last"), F.lit(0).alias("hops")))
    level = 0
    found = stage.add_level(farthest(ends), "chains", "round", level)
    while not found.isEmpty():
        level += 1
        longer = found.withColumnRenamed("first", "dst").join(jumps, "dst").select(
            F.col("src").alias("first"), "last", (F.col("hops") + F.col("steps")).alias("hops"))
        found = stage.add_level(farthest(longer), "chains", "round", level)
    return farthest(stage.levels(found, "chains", "round")).where("hops > 0")


def chart_heads(lines: DataFrame, stage: Stager) -> DataFrame:
    """``(node, head, level)``: the last node up from each one, and the steps to it.

    ``lines`` has one row ``(node, parent)`` per node, a NULL parent at the
    top, and no loops.  Every round doubles the steps that a node looks ahead,
    so their number grows with the logarithm of the levels.
    """
    top = F.col("parent").isNull()
    state = stage(lines.select("node", F.coalesce("parent", "node").alias("head"), F.when(top, 0).otherwise(1).alias("level"), top.alias("top")), "heads")
    tops = state.where("top").select(F.col("node").alias("head"), F.lit(True).alias("done"))
    state, round_ = state.drop("top"), 0
    while True:
        marked = state.join(tops, "head", "left")
        marked = stage.add_level(marked.select("node", "head", "level", F.coalesce("done", F.lit(False)).alias("done")), "charted", "round", round_)
        rest = marked.where("NOT done")
        if rest.isEmpty():
            return stage.levels(marked, "charted", "round").where("done").select("node", "head", "level")
        known = stage.levels(marked, "charted", "round").where(F.col("done") | (F.col("round") == round_)).select(
            F.col("node").alias("head"), F.col("head").alias("next"), F.col("level").alias("more"))
        state = rest.drop("done").join(known, "head").select("node", F.col("next").alias("head"), (F.col("level") + F.col("more")).alias("level"))
        round_ += 1


def organisation_chart(lines: DataFrame, staff: DataFrame, stage: Stager) -> tuple[DataFrame, DataFrame]:
    """The chart ``(staff_id, supervisor_id, head_id, level)``, one row per staff member, and the lines set aside with a ``reason``.

    Of each person's usable lines the latest counts (on equal dates, that to
    the smallest supervisor id; reporting to nobody comes last).  Where these
    lines form a loop, the latest one among them is cut, on equal dates that
    of the highest id.
    """
    known = staff.select("staff_id").distinct()
    employee, boss = (known.select(F.col("staff_id").alias(c), F.lit(True).alias(f"{c}_known")) for c in ("employee_id", "supervisor_id"))
    judged = lines.join(employee, "employee_id", "left").join(boss, "supervisor_id", "left").select(
        *lines.columns, F.when(F.col("employee_id_known").isNull(), F.lit("unknown_employee"))
        .when(F.col("supervisor_id") == F.col("employee_id"), F.lit("own_supervisor"))
        .when(F.col("supervisor_id").isNotNull() & F.col("supervisor_id_known").isNull(), F.lit("unknown_supervisor")).alias("reason"))
    judged = stage(judged, "judged")
    rank = F.struct((-F.unix_date("since")).alias("age"), F.col("supervisor_id").isNull().alias("nobody"), "supervisor_id", "since")
    current = stage(judged.where("reason IS NULL").groupBy(F.col("employee_id").alias("child")).agg(F.min(rank).alias("line")).select(
        "child", F.col("line.supervisor_id").alias("parent"), F.col("line.since").alias("since")), "current")
    loops = loop_groups(current.where("parent IS NOT NULL"), stage)
    cut = stage(current.join(loops, F.col("child") == F.col("node")).groupBy("part").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.struct("since", "child", "parent")).alias("line")).where("members > 1").select(
            F.col("line.child").alias("employee_id"), F.col("line.parent").alias("supervisor_id"), F.col("line.since").alias("since")), "cut")
    kept = current.join(cut.select(F.col("employee_id").alias("child")), "child", "left_anti")
    chart = stage(known.join(kept.select(F.col("child").alias("staff_id"), "parent"), "staff_id", "left").withColumnRenamed("staff_id", "node"), "chart")
    heads = chart_heads(chart, stage)
    out = chart.join(heads, "node").select(F.col("node").alias("staff_id"), F.col("parent").alias("supervisor_id"), F.col("head").alias("head_id"), "level")
    return out, judged.where("reason IS NOT NULL").unionByName(cut.withColumn("reason", F.lit("closes_loop")))


def connected_components(edges: DataFrame, nodes: DataFrame, stage: Stager) -> DataFrame:
    """``(node, component)`` with the component's smallest node id.

    Each round first links a node's larger neighbours to its smallest one, and
    then its smaller neighbours likewise.  That shortens every path by a
    constant factor, so the rounds grow with the logarithm of the diameter,
    and ends when every node links to the smallest of its component.  No
    neighbour list is ever gathered: both steps are a minimum per node and a
    join.
    """

    def link(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link the larger (or smaller) neighbours ``v`` of each ``u`` to the smallest node around ``u``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).select(
            F.col("u").alias("around"), F.least("u", "least").alias("least"))
        joined = pairs.join(least, pairs.u == least.around)
        far = joined.where(F.col("v") > F.col("u")) if larger else joined.unionByName(
            least.select(F.col("around").alias("u"), F.col("around").alias("v"), "around", "least"))
        return far.where(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()

    links = edges.where(F.col("child") != F.col("parent")).select(
        F.greatest("child", "parent").alias("u"), F.least("child", "parent").alias("v")).distinct()
    links, before = stage(links, "links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = stage(link(stage(link(both, larger=True), "links"), larger=False), "links")
    roots = links.select(F.col("u").alias("member"), F.col("v").alias("root"))
    return nodes.join(roots, nodes["node"] == roots["member"], "left").select(
        "node", F.coalesce("root", "node").alias("component"))


def loop_groups(edges: DataFrame, stage: Stager) -> DataFrame:
    """``(node, part)`` for nodes on loops: nodes that reach each other share ``part``, their smallest id.

    Among the edges that can lie on a loop, every node learns the smallest id
    that reaches it and the smallest it reaches.  Where both are the same, the
    node is on loops with it; other loops lie between nodes that agree on both
    ids, so only edges between such nodes go on to the next round.
    """
    left = looping_edges(edges.where(F.col("child") != F.col("parent")), stage)
    found = None
    while not left.isEmpty():
        up = left.select(F.lit(True).alias("up"), F.col("child").alias("src"), F.col("parent").alias("dst"))
        arcs = stage(up.unionByName(left.select(F.lit(False).alias("up"), F.col("parent").alias("src"), F.col("child").alias("dst"))), "arcs")
        least, before = arcs.select("up", F.col("src").alias("node"), F.col("src").alias("low")).distinct(), None
        while True:
            sent = least.withColumnRenamed("node", "src").join(arcs, ["up", "src"]).select("up", F.col("dst").alias("node"), "low")
            least = stage(least.unionByName(sent).groupBy("up", "node").agg(F.min("low").alias("low")), "least")
            now = least.agg(F.sum(F.col("low").cast("decimal(38,0)"))).first()[0]
            if now == before:
                break
            before = now
        marks = stage(least.groupBy("node").agg(F.max(F.when(F.col("up"), F.col("low"))).alias("below"),
                                                F.max(F.when(~F.col("up"), F.col("low"))).alias("above")), "marks")
        done = marks.where(F.col("below").eqNullSafe(F.col("above"))).select("node", F.col("below").alias("part"))
        found = done if found is None else found.unionByName(done)
        rest = marks.where(~F.col("below").eqNullSafe(F.col("above")))
        child, parent = (rest.select(F.col("node").alias(side), "below", "above") for side in ("child", "parent"))
        left = looping_edges(left.join(child, "child").join(parent, ["parent", "below", "above"]), stage)
    if found is None:
        return edges.limit(0).select(F.col("child").alias("node"), F.col("child").alias("part"))
    return found


def sum_trees(nodes: DataFrame, values: list[str], stage: Stager) -> DataFrame:
    """``(node, *values)`` summed over each node's subtree; ``nodes`` has ``(node, parent, *values)``, with no loops.

    Each round settles the nodes without open children and adds their sums to
    their parents, so every node is passed on once and the rounds are the
    levels of the trees.
    """
    def settled(rows: DataFrame) -> DataFrame:
        heads = rows.select(F.col("parent").alias("node")).distinct().withColumn("waits", F.lit(True))
        return rows.join(heads, "node", "left").withColumn("done", F.col("waits").isNull()).drop("waits")

    level = 0
    rows = stage.add_level(settled(nodes.select("node", "parent", *values)), "sums", "round", level)
    while True:
        wait = rows.where(~F.col("done")).drop("done")
        if wait.isEmpty():
            break
        up = rows.where("done AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(v).alias(f"add_{v}") for v in values])
        grown = wait.join(up, "node", "left").select("node", "parent", *[
            (F.col(v) + F.coalesce(F.col(f"add_{v}"), F.lit(0))).cast(nodes.schema[v].dataType).alias(v) for v in values])
        level += 1
        rows = stage.add_level(settled(grown), "sums", "round", level)
    return stage.levels(rows, "sums", "round").where("done").select("node", *values)


def organisation_sums(edges: DataFrame, people: DataFrame, values: list[str], stage: Stager) -> DataFrame:
    """Per supervisor, ``values`` summed over itself and everyone below, each person once.

    ``people`` has ``(node, *values)`` for some nodes; others count 0.  People
    who reach each other by loops are folded into one node.  Nodes with several
    supervisors would be counted once per chain, so the hierarchy is cut above
    them: what remains are trees, which are summed upwards level by level, and
    the total of each cut-off tree then goes once to every node above its top.
    """
    edges = stage(edges, "edges")
    part = stage(loop_groups(edges, stage), "parts")

    def folded(df: DataFrame, column: str) -> DataFrame:
        p = part.select(F.col("node").alias("__node"), F.col("part").alias("__part"))
        return df.join(p, df[column] == p["__node"], "left").withColumn(
            column, F.coalesce("__part", column)).drop("__node", "__part")

    members = edges.select(F.col("child").alias("node")).union(edges.select("parent")).distinct()
    own = folded(members.join(people, "node", "left"), "node").groupBy("node").agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast(people.schema[v].dataType).alias(v) for v in values])
    lines = stage(folded(folded(edges, "child"), "parent").where("child <> parent").distinct(), "lines")
    above = lines.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("parent"), F.count(F.lit(1)).alias("parents"))
    cut = stage(above.where("parents > 1").select("node"), "cut")
    trees = sum_trees(own.join(above.where("parents = 1"), "node", "left"), values, stage)
    far = transitive_closure(lines, stage, start=cut).join(trees, F.col("child_id") == F.col("node")).select(
        F.col("ancestor_id").alias("node"), *values)
    total = trees.unionByName(far).groupBy("node").agg(*[F.sum(v).cast(people.schema[v].dataType).alias(v) for v in values])
    heads = edges.where("child <> parent").select(F.col("parent").alias("supervisor_id"), F.col("parent").alias("node")).distinct()
    return folded(heads, "node").join(total, "node").select("supervisor_id", *values)
