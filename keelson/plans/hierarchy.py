"""Reporting-line hierarchy jobs and is-a inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import hierarchy as H
from keelson.operators.stage import Stager
from keelson.plans._io import Tables, new_run
from keelson.sources import write_version

# Ancestors by breadth-first search with distinct pairs (least depth); ends on cycles.
ANCESTOR_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(child_id, ancestor_id, depth) AS (
  SELECT c, p, 1 FROM e
  UNION
  SELECT r.child_id, e.p, r.depth + 1 FROM r JOIN e ON r.ancestor_id = e.c WHERE r.depth < 64)
SELECT child_id, ancestor_id, min(depth)::INT AS depth FROM r GROUP BY 1, 2
"""

SUPERVISION_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(employee_id, supervisor_id, nodes) AS (
  SELECT c, p, [c, p] FROM e WHERE c <> p
  UNION ALL
  SELECT r.employee_id, e.p, list_append(r.nodes, e.p) FROM r JOIN e ON r.supervisor_id = e.c
  WHERE NOT list_contains(r.nodes, e.p))
SELECT employee_id, supervisor_id, (len(nodes) - 1)::INT AS hops, array_to_string(nodes, '>') AS path FROM r
"""

TOP_SUPERVISOR_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(employee_id, supervisor_id, nodes) AS (
  SELECT c, p, [c, p] FROM e WHERE c <> p
  UNION ALL
  SELECT r.employee_id, e.p, list_append(r.nodes, e.p) FROM r JOIN e ON r.supervisor_id = e.c
  WHERE NOT list_contains(r.nodes, e.p)),
h AS (SELECT employee_id, supervisor_id, len(nodes) - 1 AS hops FROM r)
SELECT DISTINCT employee_id, supervisor_id, hops::INT AS hops FROM h
WHERE hops = (SELECT max(hops) FROM h h2 WHERE h2.employee_id = h.employee_id)
"""

DESCENDANTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(descendant_id, nodes) AS (
  SELECT c, [p, c] FROM e WHERE p = 100002 AND c <> p
  UNION ALL
  SELECT e.c, list_append(r.nodes, e.c) FROM r JOIN e ON e.p = r.descendant_id WHERE NOT list_contains(r.nodes, e.c))
SELECT descendant_id, (len(nodes) - 1)::INT AS level, array_to_string(nodes, '>') AS path FROM r
"""

REPORTING_CYCLES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(child_id, ancestor_id, depth) AS (
  SELECT c, p, 1 FROM e
  UNION
  SELECT r.child_id, e.p, r.depth + 1 FROM r JOIN e ON r.ancestor_id = e.c WHERE r.depth < 64)
SELECT child_id AS employee_id, min(depth)::INT AS cycle_length FROM r WHERE child_id = ancestor_id GROUP BY 1
"""

SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(child_id, ancestor_id) AS (SELECT c, p FROM e UNION SELECT r.child_id, e.p FROM r JOIN e ON r.ancestor_id = e.c)
SELECT s.p AS supervisor_id,
  (SELECT count(DISTINCT c) FROM e WHERE e.p = s.p AND e.c <> e.p) AS direct_reports,
  (SELECT count(DISTINCT child_id) FROM r WHERE r.ancestor_id = s.p AND r.child_id <> s.p) AS total_reports
FROM (SELECT DISTINCT p FROM e WHERE c <> p) s
"""

# Every pair of a supervisor and someone below, then the distinct people of each.
ORGANISATION_PAYROLL_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id AS c, supervisor_id AS p FROM reporting_lines WHERE supervisor_id IS NOT NULL),
r(child_id, ancestor_id) AS (SELECT c, p FROM e UNION SELECT r.child_id, e.p FROM r JOIN e ON r.ancestor_id = e.c),
o AS (SELECT ancestor_id AS supervisor_id, child_id AS person FROM r UNION SELECT p, p FROM e),
g AS (SELECT staff_id, sum(base_pay + allowances) AS gross FROM salaries GROUP BY staff_id)
SELECT o.supervisor_id, count(*) AS people, coalesce(sum(g.gross), 0) AS gross_pay
FROM o LEFT JOIN g ON g.staff_id = o.person
WHERE o.supervisor_id IN (SELECT p FROM e WHERE c <> p) GROUP BY o.supervisor_id
"""

# Loops are followed for at most 64 steps; the member with the latest line leaves its loop.
ORG_CHART_SQL = """
WITH RECURSIVE u AS (
  SELECT DISTINCT employee_id AS c, supervisor_id AS p, since FROM reporting_lines
  WHERE employee_id IN (SELECT staff_id FROM staff) AND (supervisor_id IS NULL OR (supervisor_id <> employee_id
    AND supervisor_id IN (SELECT staff_id FROM staff)))),
k AS (SELECT c, p, since FROM (SELECT *, row_number() OVER (PARTITION BY c ORDER BY since DESC, p NULLS LAST) AS n FROM u) WHERE n = 1),
w(start, node, steps) AS (SELECT c, p, 1 FROM k WHERE p IS NOT NULL
  UNION ALL SELECT w.start, k.p, w.steps + 1 FROM w JOIN k ON k.c = w.node WHERE k.p IS NOT NULL AND w.node <> w.start AND w.steps < 64),
l AS (SELECT w.start AS c, k.since, w.steps AS size FROM w JOIN k ON k.c = w.start WHERE w.node = w.start),
m(start, node, steps) AS (SELECT c, c, 0 FROM l UNION ALL SELECT m.start, k.p, m.steps + 1 FROM m JOIN k ON k.c = m.node JOIN l ON l.c = m.start
  WHERE m.steps + 1 < l.size),
cut AS (SELECT a.c FROM l a WHERE NOT EXISTS (
  SELECT 1 FROM m JOIN l b ON b.c = m.node WHERE m.start = a.c AND (b.since, b.c) > (a.since, a.c))),
o AS (SELECT s.staff_id, CASE WHEN s.staff_id IN (SELECT c FROM cut) THEN NULL ELSE k.p END AS supervisor_id
      FROM staff s LEFT JOIN k ON k.c = s.staff_id),
h(staff_id, head_id, level) AS (SELECT staff_id, staff_id, 0 FROM o WHERE supervisor_id IS NULL
  UNION ALL SELECT o.staff_id, h.head_id, h.level + 1 FROM o JOIN h ON h.staff_id = o.supervisor_id)
SELECT o.staff_id, o.supervisor_id, h.head_id, h.level FROM o JOIN h ON h.staff_id = o.staff_id
"""

INFER_TRANSITIVE_SQL = """
WITH RECURSIVE f AS (
  SELECT CAST(staff_id AS VARCHAR) AS s, role AS o FROM staff WHERE role IS NOT NULL
  UNION SELECT DISTINCT role, 'Employee' FROM staff WHERE role IS NOT NULL
  UNION SELECT 'Employee', 'Person'),
r(s, o) AS (SELECT s, o FROM f UNION SELECT r.s, f.o FROM r JOIN f ON r.o = f.s)
SELECT s, o FROM r
"""

ORG_COMPONENTS_SQL = """
WITH RECURSIVE n AS (SELECT employee_id AS node FROM reporting_lines
                     UNION SELECT supervisor_id FROM reporting_lines WHERE supervisor_id IS NOT NULL),
u AS (SELECT employee_id AS a, supervisor_id AS b FROM reporting_lines WHERE supervisor_id IS NOT NULL
      UNION SELECT supervisor_id, employee_id FROM reporting_lines WHERE supervisor_id IS NOT NULL),
reach(node, other) AS (SELECT node, node FROM n UNION SELECT reach.node, u.b FROM reach JOIN u ON reach.other = u.a),
c AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT node AS node_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return H.clean_edges(Tables(spark, base).reporting_lines)


def ancestor_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every direct and indirect supervisor of every employee, at the fewest reporting steps."""
    stage = Stager(new_run(spark, "ancestor_closure"))
    return H.transitive_closure(_edges(spark, base), stage)


def reporting_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose reporting lines lead back to themselves, with the shortest loop."""
    stage = Stager(new_run(spark, "reporting_cycles"))
    closure = H.transitive_closure(H.looping_edges(_edges(spark, base), stage), stage)
    return closure.where(F.col("child_id") == F.col("ancestor_id")).select(
        F.col("child_id").alias("employee_id"), F.col("depth").alias("cycle_length")
    )


def span_of_control(spark: SparkSession, base: str) -> DataFrame:
    """Per supervisor: distinct direct reports and all direct and indirect reports (itself excluded)."""
    stage = Stager(new_run(spark, "span_of_control"))
    edges = stage(_edges(spark, base), "edges")
    closure = H.transitive_closure(edges, stage)
    direct = edges.groupBy(F.col("parent").alias("supervisor_id")).agg(
        F.count_distinct(F.when(F.col("child") != F.col("parent"), F.col("child"))).alias("direct_reports")
    )
    total = (
        closure.where(F.col("child_id") != F.col("ancestor_id"))
        .groupBy(F.col("ancestor_id").alias("supervisor_id"))
        .agg(F.count_distinct("child_id").alias("total_reports"))
    )
    return direct.where("direct_reports >= 1").join(total, "supervisor_id", "left").select(
        "supervisor_id", "direct_reports", F.coalesce(F.col("total_reports"), F.lit(0).cast("bigint")).alias("total_reports")
    )


def organisation_payroll(spark: SparkSession, base: str) -> DataFrame:
    """People and gross pay of each supervisor's whole organisation, everyone counted once."""
    stage = Stager(new_run(spark, "organisation_payroll"))
    edges = _edges(spark, base)
    gross = Tables(spark, base).salaries.groupBy(F.col("staff_id").alias("node")).agg(
        F.sum(F.col("base_pay") + F.col("allowances")).cast("decimal(21,2)").alias("gross_pay"))
    nodes = edges.select(F.col("child").alias("node")).union(edges.select("parent")).distinct()
    people = nodes.join(gross, "node", "left").withColumn("people", F.lit(1).cast("long"))
    return H.organisation_sums(edges, people, ["people", "gross_pay"], stage)


def org_chart(spark: SparkSession, base: str) -> DataFrame:
    """The reporting lines as a chart without loops, one supervisor each; lines set aside go to the run's quarantine."""
    t, root = Tables(spark, base), new_run(spark, "org_chart")
    chart, aside = H.organisation_chart(t.reporting_lines, t.staff, Stager(root))
    aside.write.parquet(f"{root}/quarantine")
    return write_version(chart, f"{root}/org_chart")


def supervision_paths(spark: SparkSession, base: str) -> DataFrame:
    """Every upward reporting chain that never revisits a node, with its path of ids."""
    stage = Stager(new_run(spark, "supervision_paths"))
    paths = H.simple_paths(_edges(spark, base), stage)
    return paths.select(
        F.col("first").alias("employee_id"), F.col("last").alias("supervisor_id"), "hops", H.path_text().alias("path")
    )


def top_supervisor(spark: SparkSession, base: str) -> DataFrame:
    """Per employee, the farthest supervisors up its chains and the number of steps, ties kept."""
    stage = Stager(new_run(spark, "top_supervisor"))
    chains = H.farthest_supervisors(_edges(spark, base), stage)
    return chains.select(F.col("first").alias("employee_id"), F.col("last").alias("supervisor_id"), "hops")


def descendants(spark: SparkSession, base: str, root: int = 100002, max_depth: int | None = None) -> DataFrame:
    """Everyone below ``root`` along downward paths, with level and the path from ``root``.

    All levels by default; ``max_depth`` keeps paths of at most that many steps.
    """
    stage = Stager(new_run(spark, "descendants"))
    start = spark.range(1).select(F.lit(root).cast("bigint").alias("node"))
    paths = H.simple_paths(_edges(spark, base), stage, start=start, downward=True, max_hops=max_depth)
    return paths.select(F.col("last").alias("descendant_id"), F.col("hops").alias("level"), H.path_text().alias("path"))


def role_facts(staff: DataFrame) -> DataFrame:
    """Subject-predicate-object facts about staff: role membership, department and role hierarchy."""
    spark = staff.sparkSession
    with_role = staff.where(F.col("role").isNotNull())
    member = with_role.select(F.col("staff_id").cast("string").alias("s"), F.lit("isA").alias("p"), F.col("role").alias("o"))
    works = staff.where(F.col("role").isNotNull() & F.col("dept_id").isNotNull()).select(
        F.col("staff_id").cast("string").alias("s"), F.lit("worksIn").alias("p"), F.col("dept_id").cast("string").alias("o")
    )
    roles = with_role.select(F.col("role").alias("s")).distinct().select("s", F.lit("isA").alias("p"), F.lit("Employee").alias("o"))
    top = spark.createDataFrame([("Employee", "isA", "Person")], "s string, p string, o string")
    return member.unionByName(works).unionByName(roles).unionByName(top)


def infer_transitive(spark: SparkSession, base: str, predicate: str = "isA") -> DataFrame:
    """All stated and implied ``(s, o)`` pairs of a transitive predicate over the staff facts."""
    stage = Stager(new_run(spark, "infer_transitive"))
    facts = role_facts(Tables(spark, base).staff)
    edges = facts.where(F.col("p") == F.lit(predicate)).select(F.col("s").alias("child"), F.col("o").alias("parent")).distinct()
    closure = H.transitive_closure(edges, stage)
    return closure.select(F.col("child_id").alias("s"), F.col("ancestor_id").alias("o"))


def org_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected organisation units: each node's component (smallest id) and its size."""
    stage = Stager(new_run(spark, "org_components"))
    lines = Tables(spark, base).reporting_lines
    nodes = (
        lines.select(F.col("employee_id").alias("node"))
        .unionByName(lines.where(F.col("supervisor_id").isNotNull()).select(F.col("supervisor_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    comp = H.connected_components(H.clean_edges(lines), nodes, stage)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("node_id"), F.col("component").alias("component_id"), "component_size"
    )
