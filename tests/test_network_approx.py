"""Network and approximate analyses against brute-force Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from grantlake import queries
from grantlake.plans import analytics, load
from tests.compare import duck_rows


def _links(feeds_dir: str, sql: str) -> list[tuple[str, str]]:
    return duck_rows(feeds_dir, sql)[1]


def _groups(links):
    by_hub = defaultdict(set)
    for hub, item in links:
        by_hub[hub].add(item)
    return by_hub


def _components(links):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, item in links:
        parent.setdefault(item, item)
    for items in _groups(links).values():
        items = sorted(items)
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for item in parent:
        members[find(item)].append(item)
    out = {}
    for group in members.values():
        label = min(group)
        for item in group:
            out[item] = (label, len(group))
    return out


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_approximations_within_bounds(spark, request, which):
    feeds_dir = request.getfixturevalue(which)
    exact = dict(
        duck_rows(
            feeds_dir,
            load.with_model(
                "SELECT p.year, count(DISTINCT pi.inventor_id) FROM patent_inventors pi "
                "JOIN patents p USING (patent_id) WHERE p.year > 0 GROUP BY p.year"
            ),
        )[1]
    )
    est = {r["year"]: r["est_inventors"] for r in queries.approx_distinct_inventors_per_year(spark, feeds_dir).collect()}
    assert set(est) == set(exact)
    for year, count in exact.items():
        if count <= 100:
            assert est[year] == count
        assert abs(est[year] - count) <= 0.05 * count

    counts = dict(duck_rows(feeds_dir, load.with_model("SELECT company_id, count(*) FROM patent_companies GROUP BY 1"))[1])
    total = sum(counts.values())
    heavy = [(r["company_id"], r["est_patent_count"]) for r in queries.approx_top_companies(spark, feeds_dir).collect()]
    ids = {c for c, _ in heavy}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= ids
    assert all(counts[c] >= 0.005 * total and abs(counts[c] - n) <= 0.005 * total for c, n in heavy)
    assert [n for _, n in heavy] == sorted((n for _, n in heavy), reverse=True)

    sizes = sorted(
        r[0]
        for r in duck_rows(feeds_dir, load.with_model("SELECT count(*) FROM patent_inventors GROUP BY patent_id"))[1]
    )
    m = len(sizes)
    for row in queries.approx_team_size_quantiles(spark, feeds_dir).collect():
        target = math.ceil(row["quantile"] * m)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == row["team_size"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m


def test_sample_counts_and_values(spark, sf_small):
    patents = {r[0]: (r[4], r[1]) for r in duck_rows(sf_small, load.LOAD_PATENTS_SQL)[1]}
    per_year = defaultdict(int)
    for _, (year, _) in patents.items():
        if year > 0:
            per_year[year] += 1
    rows = queries.sample_patents_by_year(spark, sf_small, n=100, seed=7).collect()
    again = queries.sample_patents_by_year(spark, sf_small, n=100, seed=7).collect()
    assert sorted(r["patent_id"] for r in rows) == sorted(r["patent_id"] for r in again)
    got = defaultdict(int)
    for r in rows:
        assert patents[r["patent_id"]] == (r["year"], r["title"])
        got[r["year"]] += 1
    assert dict(got) == {y: min(100, c) for y, c in per_year.items()}
    assert len({r["patent_id"] for r in rows}) == len(rows)


def test_forecast_is_least_squares(spark, sf_small):
    counts = sorted(
        duck_rows(sf_small, load.with_model("SELECT year, count(*) FROM patents WHERE year > 0 GROUP BY 1"))[1]
    )
    latest = counts[-1][0]
    train = counts[:-1][-10:]
    xs = [float(y) for y, _ in train]
    ys = [float(c) for _, c in train]
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    a = my - b * mx
    got = sorted((r["year"], r["predicted_count"]) for r in queries.patent_count_forecast(spark, sf_small).collect())
    assert [y for y, _ in got] == [latest + 1, latest + 2, latest + 3]
    for y, p in got:
        assert math.isclose(p, a + b * y, rel_tol=1e-9)
