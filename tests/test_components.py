"""Connected components of long chains, odd rows and repeated edges."""

from __future__ import annotations

from grantlake.functions.dates import strict_iso_date
from grantlake.operators.components import _large_star, connected_components
from grantlake.plans.organizations import name_key


def test_long_chain_and_loners(spark):
    edges = [(k, k + 1) for k in range(10, 310)] + [(5, 5), (1, 2), (2, 1), (1, 2), (None, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert found == {k: 10 for k in range(10, 311)} | {5: 5, 1: 1, 2: 1}


def test_names_of_any_script_stay_apart(spark):
    names = [("東芝株式会社",), ("Газпром",), ("日立 Inc",), ("三菱 Inc",), ("Société Réelle SA",), ("SOCIETE REELLE",), ("***",)]
    keys = [r[0] for r in spark.createDataFrame(names, "n string").select(name_key("n")).collect()]
    assert keys[4] == keys[5] and len(set(keys)) == 6 and "" not in keys


def test_marks_tell_names_apart_outside_accented_scripts(spark):
    # Made-up pairs that differ in a voicing mark or a vowel sign only, then one that differs in accents.
    pairs = [("ハート", "バード"), ("कमल", "कमला"), ("กิน", "กีน"), ("Société Réelle SA", "SOCIETE REELLE")]
    keys = spark.createDataFrame(pairs, "a string, b string").select((name_key("a") == name_key("b")).alias("same"))
    assert [r["same"] for r in keys.collect()] == [False, False, False, True]


def test_dates_with_a_final_line_break_are_not_dates(spark):
    rows = spark.createDataFrame([("2019-01-02",), ("2019-01-02\n",)], "d string").select(strict_iso_date("d").alias("d"))
    assert [r["d"] is None for r in rows.collect()] == [False, True]


def test_edges_of_a_frequent_node_are_spread(spark):
    """All nodes hang on one: the search must not bring the node's edges together in one task."""
    star = spark.range(1, 20001).selectExpr("id AS v", "0L AS m").repartition(4).checkpoint()
    often = star.stat.freqItems(["v", "m"], 0.01).first()
    hung = _large_star(star, often[1])
    assert hung.count() == 20000
    joined = hung._jdf.queryExecution().optimizedPlan().toString()
    assert often[1] == [0] and "_number" in joined
