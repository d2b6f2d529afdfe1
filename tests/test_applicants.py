"""Repeated applicants against a comparison of all pairs, on names made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from fennec.operators.components import components
from fennec.plans import applicants

SCHEMA = "request_id long, credit_score int, applicant_name string, submitted_at timestamp, channel string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    rows = list({r[0]: r for r in rows}.values())
    names = [" ".join((r[2] or "").lower().split()) for r in rows]
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            known = None not in (*a[1:4], *b[1:4])
            if known and a[1] == b[1] and abs(a[3] - b[3]) <= dt.timedelta(days=30) and edits(names[i], names[j]) <= 2:
                x, y = sorted((group[a[0]], group[b[0]]))
                group = {k: x if g == y else g for k, g in group.items()}
    held = list(group.values())
    return {k: (g, held.count(g)) for k, g in group.items()}


def test_matches_all_pairs(spark, scratch):
    draw, start = random.Random(7), dt.datetime(2024, 1, 1)
    names = ["Ann Lee", "Bo", "", "José  Ñandú", "Maximilian Featherstone-Haugh", "Li", "ann lea", "x" * 320]
    rows = []
    for i in range(420):
        name = draw.choice(names)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(name))
            name = name[:at] + draw.choice(["", "e", " ", "É", " "]) + name[at + draw.randint(0, 1) :]
        rows.append((i, draw.choice([700, 701, 702]), draw.choice([name, name.upper(), f"  {name}\t"]), start + dt.timedelta(hours=draw.randint(0, 24 * 400)), "web"))
    day = dt.timedelta(days=30)
    rows += [(900, 800, "Kim Roe", start, "web"), (901, 800, "Kim Rowe", start + day, "web"), (902, 800, "Kim Rowes", start + 2 * day + dt.timedelta(microseconds=1), "web")]
    rows += [(903, None, "Kim Roe", start, "web"), (904, 800, None, start, "web"), (905, 800, "Kim Roe", None, "web"), rows[0], rows[5]]
    requests = spark.createDataFrame(rows, SCHEMA)
    runs = applicants.request_runs(requests)
    found = applicants.repeat_applicants(requests, runs, f"{scratch}/rounds").collect()
    wanted = plain_groups(rows)
    assert len(found) == len(wanted)
    assert {r.request_id: (r.applicant_id, r.requests) for r in found} == wanted
    assert wanted[900] == wanted[901] == (900, 2) and wanted[902] == (902, 1)


def test_components_with_a_third_of_all_links_at_one_node(spark, scratch):
    links = [(0, i) for i in range(1, 1200)] + [(2000 + i, 2001 + i) for i in range(40)] + [(7, 2040), (5000, 5001), (6, 6), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert found == dict.fromkeys([*range(1200), *range(2000, 2041)], 0) | {5000: 5000, 5001: 5000}


def test_keys_of_names_are_made_by_compiled_code_and_not_broadcast(spark):
    """Runs made up for the test; a lambda would evaluate all keys of a name row by row."""
    runs = spark.createDataFrame([(1, 700, "kim roe", 0, 0), (2, 700, "kim rowe", 0, 0)], "run long, score int, name string, first long, last long")
    found = applicants.similar_runs(runs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan and "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert list(map(tuple, found.collect())) == [(2, 1)]
