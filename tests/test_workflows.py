"""Workflow-export lineage checked against a brute-force walk of each document in Python."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest
from stonefly.plans import migration
from stonefly.session import read_table


def _docs(spark, root):
    return read_table(spark, root, "wf_xml_docs")


def _parse(text):
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def _paths(doc):
    enabled = {}
    for t in doc.iter("TASKINSTANCE"):
        on = (t.get("ISENABLED") or "YES").strip().upper() != "NO"
        enabled[t.get("NAME")] = enabled.get(t.get("NAME"), True) and on
    links = {(l.get("FROMTASK"), l.get("TOTASK")) for l in doc.iter("WORKFLOWLINK")}
    links = {(s, d) for s, d in links if s in enabled and d in enabled}
    if "Start" in enabled:
        roots = ["Start"]
    else:
        roots = [t for t in enabled if not any(d == t for _, d in links)]
    out = set()

    def walk(path):
        nxt = [d for s, d in links if s == path[-1] and d not in path]
        if not nxt:
            out.add(tuple(path))
        for d in nxt:
            walk(path + [d])

    for r in roots:
        walk([r])
    return {p for p in out if all(enabled[t] for t in p)}


def _lineage(doc):
    out = set()
    for m in doc.iter("MAPPING"):
        inst = [(i.get("NAME"), i.get("TYPE"), i.get("TRANSFORMATION_NAME")) for i in m.findall("INSTANCE")]
        edges = {(c.get("FROMINSTANCE"), c.get("TOINSTANCE")) for c in m.findall("CONNECTOR")}
        targets = {n for n, t, _ in inst if t == "TARGET"}
        for name, typ, definition in inst:
            if typ != "SOURCE":
                continue
            seen, todo = set(), [name]
            while todo:
                node = todo.pop()
                for s, d in edges:
                    if s == node and d not in seen:
                        seen.add(d)
                        todo.append(d)
            out |= {(m.get("NAME"), definition, t) for t in seen & targets}
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _min_of(values):
    present = [v for v in values if v is not None]
    return min(present) if present else None


def _first_attr(ext, name):
    for a in ext.findall("ATTRIBUTE"):
        if a.get("NAME") == name:
            return a.get("VALUE")
    return None


def _sources(doc):
    """(session, source) -> (db_type, file_path, delimiter, n_fields, sql_query), resolved by hand."""
    folder = doc.find("FOLDER")
    defs = {}
    for s in folder.findall("SOURCE"):
        defs.setdefault(s.get("NAME"), []).append(s)
    maps = {}
    for m in folder.findall("MAPPING"):
        maps.setdefault(m.get("NAME"), []).append(m)
    found = {}
    for sess in doc.iter("SESSION"):
        for m in maps.get(sess.get("MAPPINGNAME"), []):
            inst = {}
            for i in m.findall("INSTANCE"):
                inst.setdefault(i.get("NAME"), []).append(i)
            queries = {}
            for t in m.findall("TRANSFORMATION"):
                for a in t.findall("TABLEATTRIBUTE"):
                    if a.get("NAME") == "Sql Query" and a.get("VALUE"):
                        queries.setdefault(t.get("NAME"), []).append(a.get("VALUE"))
            for ext in sess.findall("SESSIONEXTENSION"):
                if ext.get("TYPE") != "READER":
                    continue
                for reader in inst.get(ext.get("SINSTANCENAME"), []):
                    is_sq = reader.get("TRANSFORMATION_TYPE") == "Source Qualifier"
                    if is_sq:
                        cands = [a.get("NAME") for a in reader.findall("ASSOCIATED_SOURCE_INSTANCE")]
                    elif reader.get("TYPE") == "SOURCE":
                        cands = [reader.get("NAME")]
                    else:
                        cands = []
                    for c in cands:
                        for si in inst.get(c, []):
                            if si.get("TYPE") != "SOURCE":
                                continue
                            for src in defs.get(si.get("TRANSFORMATION_NAME"), []):
                                flat = src.get("DATABASETYPE") == "Flat File"
                                d, f = _first_attr(ext, "Source file directory"), _first_attr(ext, "Source filename")
                                path = "/".join(x for x in (d, f) if x is not None) if flat else None
                                ff = src.find("FLATFILE")
                                row = (
                                    src.get("DATABASETYPE"), path,
                                    ff.get("DELIMITERS") if flat and ff is not None else None,
                                    len(src.findall("SOURCEFIELD")) if flat else None,
                                    _min_of(queries.get(reader.get("TRANSFORMATION_NAME"), [])) if is_sq else None,
                                )
                                found.setdefault((sess.get("NAME"), src.get("NAME")), []).append(row)
    return {k: tuple(_min_of(col) for col in zip(*rows)) for k, rows in found.items()}


def _targets(doc):
    """target -> (session, connection, db_type) of the last writer in document order."""
    folder = doc.find("FOLDER")
    types = {}
    for t in folder.findall("TARGET"):
        types.setdefault(t.get("NAME"), []).append(t.get("DATABASETYPE"))
    last = {}
    for sess in doc.iter("SESSION"):
        for ext in sess.findall("SESSIONEXTENSION"):
            name = ext.get("SINSTANCENAME")
            if ext.get("TYPE") == "WRITER" and name in types:
                ref = ext.find("CONNECTIONREFERENCE")
                last[name] = (sess.get("NAME"), ref.get("VARIABLE") if ref is not None else None)
    return {t: (s, c, _min_of(types[t]) if len(set(types[t])) > 1 else types[t][0]) for t, (s, c) in last.items()}


def _status(doc):
    enabled = {}
    for t in doc.iter("TASKINSTANCE"):
        on = (t.get("ISENABLED") or "YES").strip().upper() != "NO"
        enabled[t.get("NAME")] = enabled.get(t.get("NAME"), True) and on
    links = {(l.get("FROMTASK"), l.get("TOTASK")) for l in doc.iter("WORKFLOWLINK")}
    linked = {x for s, d in links if s in enabled and d in enabled for x in (s, d)}
    on_path = {t for p in _paths(doc) for t in p}
    mapping_names = {m.get("NAME") for m in doc.find("FOLDER").findall("MAPPING")}
    out = set()
    for sess in doc.iter("SESSION"):
        name, mapping = sess.get("NAME"), sess.get("MAPPINGNAME")
        if mapping not in mapping_names:
            continue
        if name in on_path:
            status = "active"
        elif enabled.get(name, False) and name not in linked:
            status = "unlinked"
        else:
            status = "inactive"
        out.add((name, mapping, status))
    return out


def _expect(spark, root, fn):
    out = set()
    for r in _docs(spark, root).collect():
        doc = _parse(r["xml"])
        if doc is not None:
            out |= fn(r["doc_id"], doc)
    return out


# An invented export with two workflows, both writing the same target.
TWO_WORKFLOWS = """<REPOSITORY NAME="r"><FOLDER NAME="f">
<TARGET NAME="T1" DATABASETYPE="Oracle"/>
<MAPPING NAME="m1"><INSTANCE NAME="T1" TYPE="TARGET" TRANSFORMATION_NAME="T1" TRANSFORMATION_TYPE="Target Definition"/></MAPPING>
<WORKFLOW NAME="w1">
<SESSION NAME="s_a" MAPPINGNAME="m1"><SESSIONEXTENSION TYPE="WRITER" SINSTANCENAME="T1"><CONNECTIONREFERENCE VARIABLE="$c_a"/></SESSIONEXTENSION></SESSION>
<SESSION NAME="s_b" MAPPINGNAME="m1"><SESSIONEXTENSION TYPE="WRITER" SINSTANCENAME="T1"><CONNECTIONREFERENCE VARIABLE="$c_b"/></SESSIONEXTENSION></SESSION>
</WORKFLOW>
<WORKFLOW NAME="w2">
<SESSION NAME="s_c" MAPPINGNAME="m1"><SESSIONEXTENSION TYPE="WRITER" SINSTANCENAME="T1"><CONNECTIONREFERENCE VARIABLE="$c_c"/></SESSIONEXTENSION></SESSION>
</WORKFLOW>
</FOLDER></REPOSITORY>"""


def test_differences_of_sheet_and_exports(spark, root):
    def part(name):
        name = name.strip(" ").lower()
        return name.rpartition(".")[2].strip(" ") or name

    sheet, name = {}, None
    for row in sorted(read_table(spark, root, "wf_sheet_rows").collect(), key=lambda r: r.row_no):
        name = (row.workflow_name or "").strip(" ") or name
        if name:
            targets, target = sheet.setdefault(part(name), set()), (row.target_table or "").strip(" ")
            targets |= {part(target)} if target and "/" not in target else set()
    exports, known = {}, set()
    for row in _docs(spark, root).collect():
        stem, doc = row.file_name.rpartition("/")[2].rpartition(".")[0].strip(" ").lower(), _parse(row.xml)
        exports.setdefault(stem, set())
        if doc is not None:
            known.add(stem)
            exports[stem] |= {part(t.get("NAME")) for t in doc.iter("TARGET")}
    expect = {("no_export", w, None) for w in sheet.keys() - exports.keys()}
    expect |= {("not_in_sheet", w, None) for w in exports.keys() - sheet.keys()}
    for w in known & sheet.keys():
        expect |= {("target_only_in_sheet", w, t) for t in sheet[w] - exports[w]}
        expect |= {("target_only_in_export", w, t) for t in exports[w] - sheet[w]}
    found = [tuple(r) for r in migration.sheet_vs_exports(spark, root).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expect
