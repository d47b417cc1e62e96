"""Warehouse-migration jobs over the workflow sheet and the exported workflow documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.operators import aggregates as agg
from stonefly.operators import graphs, joins, sequences
from stonefly.operators import workflows as wf
from stonefly.operators.relational import blank_to_null
from stonefly.plans.common import table
from stonefly.session import cut_lineage, work_dir


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "wf_sheet_rows")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "wf_xml_docs")


def filled_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows in row order with the workflow name carried down and the target trimmed."""
    s = _sheet(spark, root).select("row_no", blank_to_null("workflow_name").alias("workflow_name"),
                                   blank_to_null("target_table").alias("target"))
    return sequences.forward_fill(s, ["workflow_name"], "row_no")


_FILLED_SHEET_SQL = """
WITH s AS (SELECT row_no, nullif(trim(workflow_name), '') AS wf, nullif(trim(target_table), '') AS target
           FROM wf_sheet_rows),
     f AS (SELECT row_no, target, last_value(wf IGNORE NULLS) OVER (
             ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS workflow_name FROM s)
"""

FORWARD_FILL_SQL = _FILLED_SHEET_SQL + """
SELECT workflow_name, list(target ORDER BY row_no) AS targets FROM f
WHERE target IS NOT NULL AND workflow_name IS NOT NULL GROUP BY 1
"""

WORKFLOW_TARGETS_SQL = _FILLED_SHEET_SQL + """
SELECT workflow_name, list(target ORDER BY row_no) AS targets, CAST(count(*) AS INTEGER) AS n_targets,
       CAST(count(DISTINCT target) AS INTEGER) AS n_distinct
FROM f WHERE target IS NOT NULL AND workflow_name IS NOT NULL AND NOT contains(target, '/') GROUP BY 1
"""


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each workflow's targets (parameter-file paths included) in row order, repeats kept."""
    s = filled_sheet(spark, root).filter(F.col("target").isNotNull() & F.col("workflow_name").isNotNull())
    return agg.collect_values(s, ["workflow_name"], "target", "row_no", "targets")


def workflow_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each workflow's table targets in row order, with their count and distinct count."""
    s = filled_sheet(spark, root).filter(
        F.col("target").isNotNull() & F.col("workflow_name").isNotNull() & ~F.col("target").contains("/")
    )
    t = agg.collect_values(s, ["workflow_name"], "target", "row_no", "targets")
    return t.select("workflow_name", "targets", F.size("targets").cast("int").alias("n_targets"),
                    F.size(F.array_distinct("targets")).cast("int").alias("n_distinct"))


PARSE_QUALIFIED_NAME_SQL = """
WITH r AS (SELECT row_no, list_filter(string_split(trim(target_table), '.'), lambda x: x <> '') AS p FROM wf_sheet_rows
           WHERE trim(target_table) <> '' AND NOT contains(target_table, '/'))
SELECT row_no, CASE WHEN len(p) = 3 THEN p[1] END AS project, CASE WHEN len(p) = 3 THEN p[2] WHEN len(p) = 2 THEN p[1] END AS dataset,
  CASE WHEN len(p) = 3 THEN p[3] WHEN len(p) = 2 THEN p[2] END AS table_name, len(p) IN (2, 3) AS valid FROM r
"""


def parse_qualified_name(spark: SparkSession, root: str) -> DataFrame:
    """Sheet targets split into project, dataset and table; other part counts are invalid."""
    s = _sheet(spark, root).select("row_no", F.trim("target_table").alias("t"))
    s = s.filter((F.col("t") != "") & ~F.col("t").contains("/"))
    parts = F.filter(F.split("t", r"\.", -1), lambda x: x != "")
    n = F.size(parts)
    return s.select(
        "row_no",
        F.when(n == 3, F.get(parts, 0)).alias("project"),
        F.when(n == 3, F.get(parts, 1)).when(n == 2, F.get(parts, 0)).alias("dataset"),
        F.when(n == 3, F.get(parts, 2)).when(n == 2, F.get(parts, 1)).alias("table_name"),
        n.isin(2, 3).alias("valid"),
    )


PATH_TO_URL_SQL = r"""
WITH s AS (SELECT row_no, replace(trim(target_table), '\', '/') AS p FROM wf_sheet_rows WHERE contains(trim(target_table), '/')),
     a AS (SELECT row_no, CASE WHEN starts_with(p, '/') THEN substr(p, 2) ELSE p END AS p FROM s),
     b AS (SELECT row_no, CASE WHEN regexp_matches(p, '(^|/)archive(/|$)') THEN 'archive/README' ELSE p END AS p FROM a),
     c AS (SELECT row_no, CASE WHEN ends_with(p, '.dat') THEN p ELSE p || '.dat' END AS p FROM b)
SELECT row_no, 'https://git.example.com/etl/blob/main/' || regexp_replace(p, '^/+', '') AS url FROM c
"""


def path_to_url(spark: SparkSession, root: str, base: str = "https://git.example.com/etl/blob/main",
                prefix: str = "/", extension: str = ".dat",
                aliases: Sequence[tuple[str, str]] = (("archive", "archive/README"),)) -> DataFrame:
    """Parameter-file paths of the sheet as repository URLs."""
    s = _sheet(spark, root).select("row_no", F.trim("target_table").alias("t")).filter(F.col("t").contains("/"))
    p = F.replace(F.col("t"), F.lit("\\"), F.lit("/"))
    p = F.when(p.startswith(prefix), F.substr(p, F.lit(len(prefix) + 1))).otherwise(p) if prefix else p
    alias = None
    for directory, replacement in aliases:
        hit = p.rlike(r"(^|/)" + directory.replace(".", r"\.") + r"(/|$)")
        alias = F.when(hit, F.lit(replacement)) if alias is None else alias.when(hit, F.lit(replacement))
    if alias is not None:
        p = alias.otherwise(p)
    p = F.when(p.endswith(extension), p).otherwise(F.concat(p, F.lit(extension)))
    url = F.concat(F.lit(base.rstrip("/")), F.lit("/"), F.regexp_replace(p, "^/+", ""))
    return s.select("row_no", url.alias("url"))


def _stems(docs: DataFrame) -> DataFrame:
    base = F.element_at(F.split(F.col("file_name"), "/"), -1)
    return docs.select("doc_id", "file_name", F.regexp_extract(base, r"^(.+?)(\.[^.]*)?$", 1).alias("stem"))


LOOKUP_WITH_FALLBACK_SQL = r"""
WITH n AS (SELECT DISTINCT trim(workflow_name) AS name FROM wf_sheet_rows WHERE trim(workflow_name) <> ''),
     d AS (SELECT doc_id, file_name, regexp_extract(string_split(file_name, '/')[-1], '^(.+?)(\.[^.]*)?$', 1) AS stem
           FROM wf_xml_docs),
     e AS (SELECT n.name, d.doc_id FROM n JOIN d ON d.stem = n.name)
SELECT name, doc_id, 'exact' AS matched_by FROM e
UNION ALL
SELECT n.name, d.doc_id, 'contains' FROM n JOIN d ON contains(d.file_name, regexp_extract(n.name, '[^.]*$', 0))
WHERE n.name NOT IN (SELECT name FROM e)
"""


def lookup_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Sheet workflow names resolved to documents: exact stem, else file names containing the last dotted part."""
    names = _sheet(spark, root).select(blank_to_null("workflow_name").alias("name")).filter(F.col("name").isNotNull())
    return joins.lookup_with_fallback(names, _stems(_docs(spark, root)), "name", "stem", "file_name", "doc_id")


def parsed_docs(spark: SparkSession, root: str) -> DataFrame:
    """The exports parsed once and written as Parquet under the checkpoint folder.

    Every node and edge table of a job (sources, instances, connectors, tasks,
    links, sessions) is a projection of the parsed documents, and graph walks
    read some of them in every round; reading the written parse, with only the
    nested fields each table needs, replaces parsing every document again.
    """
    return cut_lineage(wf.parse_documents(_docs(spark, root)), "parsed-exports")


def xml_sources(spark: SparkSession, root: str, unparsed_path: str | None = None) -> DataFrame:
    """The resolved readers of every session. Documents that don't parse are listed in
    ``unparsed_path``, by default a new work folder."""
    parsed = parsed_docs(spark, root)
    wf.unparseable(parsed).write.mode("errorifexists").parquet(unparsed_path or work_dir(spark, "unparsed-exports"))
    return wf.xml_sources(parsed)


def unparseable_docs(spark: SparkSession, root: str) -> DataFrame:
    return wf.unparseable(parsed_docs(spark, root))


def xml_targets(spark: SparkSession, root: str) -> DataFrame:
    return wf.xml_targets(parsed_docs(spark, root))


def source_target_lineage(spark: SparkSession, root: str) -> DataFrame:
    return wf.source_target_lineage(parsed_docs(spark, root))


def execution_paths(spark: SparkSession, root: str) -> DataFrame:
    return wf.execution_paths(parsed_docs(spark, root))


def session_status(spark: SparkSession, root: str) -> DataFrame:
    return wf.session_status(parsed_docs(spark, root))


def export_audit(spark: SparkSession, root: str) -> DataFrame:
    """The faults of all exports, to be mended before they are migrated."""
    names = _docs(spark, root).select("doc_id", "file_name")
    return wf.faults(parsed_docs(spark, root)).join(names, "doc_id").select("doc_id", "file_name", "fault", "subject")


def _last_part(name: str) -> Column:
    """The text after the last dot in lower case, or all of it where nothing follows a dot."""
    whole = F.lower(F.trim(name))
    part = F.trim(F.substring_index(whole, ".", -1))
    return F.when(part == "", whole).otherwise(part)


def sheet_vs_exports(spark: SparkSession, root: str) -> DataFrame:
    """Where the sheet and the exports disagree: workflows that only one of them has, and targets of the others.

    The targets of a workflow without an export that parses are unknown and not compared.
    """
    sheet = filled_sheet(spark, root).filter("workflow_name IS NOT NULL").select(
        _last_part("workflow_name").alias("workflow"), "target")
    exports = _stems(_docs(spark, root)).select("doc_id", F.lower(F.trim("stem")).alias("workflow"))
    parsed = parsed_docs(spark, root)
    good = exports.join(parsed.filter("x IS NOT NULL").select("doc_id"), "doc_id")
    planned = sheet.filter(~F.col("target").contains("/")).select("workflow", _last_part("target").alias("target"))
    exported = good.join(wf.target_definitions(parsed), "doc_id").select("workflow", _last_part("target").alias("target"))
    nothing = F.lit(None).cast("string").alias("target")
    differences = [
        ("no_export", sheet.join(exports, "workflow", "left_anti").select("workflow", nothing)),
        ("not_in_sheet", exports.join(sheet, "workflow", "left_anti").select("workflow", nothing)),
        ("target_only_in_sheet", planned.join(good, "workflow", "left_semi").join(exported, ["workflow", "target"], "left_anti")),
        ("target_only_in_export", exported.join(sheet, "workflow", "left_semi").join(planned, ["workflow", "target"], "left_anti")),
    ]
    return reduce(DataFrame.union, [
        rows.select(F.lit(kind).alias("kind"), "workflow", "target") for kind, rows in differences]).distinct()


def workflow_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per sheet workflow: when it runs, how grave a failure is, where its data
    comes from, and its targets and parameter files in order of first appearance.

    A workflow without a row in the schedule table counts as of low severity.
    Sources are those of all exports found for the name; its kind is 'Table' as
    soon as one of them is not a flat file.
    """
    sheet = filled_sheet(spark, root).filter(F.col("workflow_name").isNotNull())
    first = sheet.groupBy("workflow_name", "target").agg(F.min("row_no").alias("row_no"))
    item = F.struct("row_no", "target")
    listed = lambda chosen: F.transform(F.array_sort(F.collect_list(F.when(chosen, item))), lambda x: x["target"])
    path = F.col("target").contains("/")
    per_workflow = first.groupBy("workflow_name").agg(listed(~path).alias("targets"), listed(path).alias("config_paths"))

    found = lookup_with_fallback(spark, root).select(F.col("name").alias("workflow_name"), "doc_id").distinct()
    kinds = wf.source_definitions(parsed_docs(spark, root))
    sources = found.join(kinds, "doc_id").groupBy("workflow_name").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.bool_or(F.col("db_type") != "Flat File").alias("tables"))
    schedules = table(spark, root, "wf_schedules").select(
        "workflow_name", F.coalesce("schedule", F.lit("N/A")).alias("schedule"), "severity")
    out = per_workflow.join(schedules, "workflow_name", "left").join(sources, "workflow_name", "left")
    return out.select(
        "workflow_name", F.coalesce("schedule", F.lit("Not found in schedule file")).alias("schedule"),
        F.coalesce("severity", F.lit("Low")).alias("severity"),
        F.when(F.col("tables"), "Table").when(F.col("sources").isNotNull(), "File").otherwise("Unknown").alias("source_kind"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"), "targets", "config_paths",
    )


def work_queue(spark: SparkSession, root: str) -> DataFrame:
    """Pending conversion work: distinct dotted sheet targets split at the first dot."""
    t = _sheet(spark, root).select(F.trim("target_table").alias("t")).filter(
        (F.col("t") != "") & F.col("t").contains(".") & ~F.col("t").contains("/")
    ).distinct()
    return t.select(F.substring_index("t", ".", 1).alias("dataset_id"),
                    F.substr(F.col("t"), F.instr(F.col("t"), ".") + F.lit(1)).alias("table_name"),
                    F.lit(False).alias("is_converted"))


MIGRATION_GROUPS_SQL = _FILLED_SHEET_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, p AS (SELECT DISTINCT workflow_name AS w, target AS t FROM f WHERE workflow_name IS NOT NULL AND target IS NOT NULL AND NOT contains(target, '/')),
n AS (SELECT DISTINCT a.w, b.w AS other FROM p a JOIN p b ON a.t = b.t),
g AS (SELECT w, other FROM n UNION SELECT g.w, n.other FROM g JOIN n ON n.w = g.other),
m AS (SELECT w, min(other) AS group_name FROM g GROUP BY 1),
k AS (SELECT group_name, count(DISTINCT m.w) AS workflows, count(DISTINCT t) AS targets FROM m JOIN p ON p.w = m.w GROUP BY 1)
SELECT w AS workflow_name, group_name, workflows, targets FROM m JOIN k USING (group_name)
"""


def migration_groups(spark: SparkSession, root: str) -> DataFrame:
    """Workflows that share target tables, directly or through others, and so move together.

    Workflows and targets are linked with each other, one link for each target of a
    workflow, so a target that very many workflows share makes no pairs of workflows.
    """
    links = filled_sheet(spark, root).filter(
        F.col("workflow_name").isNotNull() & F.col("target").isNotNull() & ~F.col("target").contains("/")
    ).select(F.concat(F.lit("w"), "workflow_name").alias("a"), F.concat(F.lit("t"), "target").alias("b")).distinct()
    nodes = cut_lineage(graphs.connected_components(links), "groups")
    name = F.when(F.col("node").startswith("w"), F.substring("node", F.lit(2), F.length("node")))
    groups = nodes.groupBy("component").agg(
        F.min(name).alias("group_name"), F.count(name).alias("workflows"), F.count_if(name.isNull()).alias("targets"))
    return nodes.filter(name.isNotNull()).join(groups, "component").select(name.alias("workflow_name"), "group_name", "workflows", "targets")


_SEVERITIES = ("Low", "Medium", "High", "Critical")


def migration_readiness(spark: SparkSession, root: str) -> DataFrame:
    """For each group of workflows that move together, how grave a failure is and how many lack a sound export."""
    groups = cut_lineage(migration_groups(spark, root), "groups")
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in _SEVERITIES]), F.col("severity")).cast("int"), F.lit(0))
    graded = table(spark, root, "wf_schedules").groupBy("workflow_name").agg(F.max(rank).alias("grade"))
    faulty = export_audit(spark, root).select("doc_id").distinct().withColumn("faulty", F.lit(True))
    exports = lookup_with_fallback(spark, root).join(faulty, "doc_id", "left").groupBy(F.col("name").alias("workflow_name")).agg(
        F.coalesce(F.bool_or("faulty"), F.lit(False)).alias("faulty"))
    rows = groups.join(graded, "workflow_name", "left").join(exports, "workflow_name", "left")
    found = rows.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("workflows"), F.greatest(F.coalesce(F.max("grade"), F.lit(1)), F.lit(1)).alias("grade"),
        F.count_if(F.col("faulty").isNull()).alias("without_export"), F.count_if("faulty").alias("faulty"))
    return found.select("group_name", "workflows", F.element_at(F.array(*[F.lit(s) for s in _SEVERITIES]), F.col("grade")).alias("severity"),
                        "without_export", "faulty", (F.col("without_export") + F.col("faulty") == 0).alias("ready"))


MISSPELT_WORKFLOWS_SQL = r"""
WITH f AS (SELECT DISTINCT lower(trim(workflow_name)) AS n FROM wf_sheet_rows WHERE trim(workflow_name) <> ''),
w AS (SELECT DISTINCT CASE WHEN trim(string_split(n, '.')[-1]) = '' THEN n ELSE trim(string_split(n, '.')[-1]) END AS workflow FROM f),
x AS (SELECT DISTINCT lower(trim(regexp_extract(string_split(file_name, '/')[-1], '^(.+?)(\.[^.]*)?$', 1))) AS export FROM wf_xml_docs)
SELECT workflow, export, CAST(levenshtein(workflow, export) AS INTEGER) AS edits FROM w, x
WHERE workflow NOT IN (SELECT export FROM x) AND levenshtein(workflow, export) <= 2
"""


def misspelt_workflows(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """For sheet workflows without an export, the exported workflows whose names differ by a few characters."""
    sheet = filled_sheet(spark, root).filter("workflow_name IS NOT NULL").select(_last_part("workflow_name").alias("name")).distinct()
    exports = _stems(_docs(spark, root)).select(F.lower(F.trim("stem")).alias("name")).distinct()
    return joins.near_names(sheet.join(exports, "name", "left_anti"), exports, max_edits).select(
        F.col("left").alias("workflow"), F.col("right").alias("export"), "edits")
