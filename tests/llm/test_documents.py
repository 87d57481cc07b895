"""Shards, quality, fingerprints, near-duplicates and page texts."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest

from grantlake.llm import fingerprints, html_content, quality_classifier, quality_rules, shards, simhash
from grantlake.llm.html_samples import sample_pages
from grantlake.llm.html_tree import parse

SPACE = re.compile("[\x20\x09-\x0d]+")


def words_of(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w]


def test_shards_hold_near_equal_bytes(odd_docs, no_docs, small_docs):
    rows = shards.shard_by_bytes(small_docs, 8).collect()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shards.shard_by_bytes(odd_docs, 3).count() == 10 and shards.shard_by_bytes(no_docs, 3).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(512)}
    first = shards.balanced_map(sizes, 8, 512)
    more = shards.rebalance(first, sizes, 9)
    moved = sum(a != b for a, b in zip(first.shards, more.shards))
    loads = [sum(sizes[s] for s, shard in enumerate(more.shards) if shard == k) for k in range(9)]
    assert more.version == 2 and moved < 70 and max(loads) - min(loads) <= 110
    assert set(shards.rebalance(more, sizes, 4).shards) == set(range(4))


def test_a_kept_map_holds_most_rows_in_place(small_docs, tmp_path):
    path = str(tmp_path / "map")
    place = lambda docs: {r["doc_id"]: r for r in shards.shard_by_bytes(docs, 8, map_path=path).collect()}
    some = small_docs.filter("doc_id % 10 > 0")
    first, same, grown = place(some), place(some), place(small_docs)
    assert same == first and {r["map_version"] for r in first.values()} == {1}
    assert {r["map_version"] for r in grown.values()} == {2}
    assert np.mean([grown[k]["shard"] == r["shard"] for k, r in first.items()]) > 0.9
    sizes = Counter()
    for r in grown.values():
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * min(sizes.values())


def test_classifier_on_held_out_labels(spark, sf_small, small_docs, odd_docs, no_docs):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    model = quality_classifier.train(small_docs, labels.filter("doc_id % 3 > 0"))
    held = quality_classifier.with_quality(small_docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in held]) > 0.95
    scored = quality_classifier.with_quality(odd_docs, model)
    assert scored.filter("score BETWEEN 0 AND 1").count() == 10
    assert quality_classifier.keep_good_documents(odd_docs, model).columns == odd_docs.columns
    assert quality_classifier.with_quality(no_docs, model).count() == 0
    blank = quality_classifier.train(no_docs, labels)
    assert quality_classifier.with_quality(odd_docs, blank).filter("score = 0.5").count() == 10


def plain_counts(text: str) -> tuple[int, ...]:
    words = words_of(text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_plain_python(odd_docs, no_docs, small_docs):
    for docs in (odd_docs, small_docs):
        judged = quality_rules.with_rules(docs, quality_rules.language_references(docs))
        for r in judged.collect():
            found, expected = r["rules"], plain_counts(r["text"] or "")
            assert tuple(found[:5]) == expected
            assert found["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
            assert not (found["kept"] and found["base_failed"])
    kept = quality_rules.keep_by_rules(odd_docs)
    assert kept.columns == odd_docs.columns and quality_rules.keep_by_rules(no_docs).count() == 0


def test_rules_keep_clean_and_reject_junk(spark, sf_small, small_docs):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    quality = {r["doc_id"]: r["quality"] for r in labels.collect()}
    judged = quality_rules.with_rules(small_docs, quality_rules.language_references(small_docs)).collect()
    kept = {0: [], 1: []}
    for row in judged:
        if row["doc_id"] in quality and not row["rules"]["base_failed"]:
            kept[quality[row["doc_id"]]].append(row["rules"]["kept"])
    assert np.mean(kept[1]) > 0.97 and np.mean(kept[0]) < 0.2


def test_copies_of_one_junk_text_do_not_move_the_references(spark, sf_small, small_docs):
    good = spark.read.parquet(os.path.join(sf_small, "labels.parquet")).filter("quality = 1").select("doc_id")
    clean = small_docs.filter("lang = 'de'").join(good, "doc_id", "left_semi").select("doc_id", "lang", "text")
    # Made up: one text of symbols and numbers, on a third of the rows, and texts that repeat one word.
    junk = " ".join(f"{n}%#{n * 7}|X" for n in range(80))
    copies = spark.range(clean.count() // 2).selectExpr("-1 - id", "'de'", f"'{junk}'")
    repeats = spark.range(20).selectExpr("-1000000 - id", "'de'", "repeat(concat('|', id, ' '), 90)")
    rows = quality_rules.verdicts(clean.union(copies).union(repeats)).collect()
    kept = [r["rules"]["kept"] for r in rows if r["doc_id"] >= 0 and not r["rules"]["base_failed"]]
    assert len(kept) > 20 and np.mean(kept) > 0.97
    assert not any(r["rules"]["kept"] for r in rows if r["doc_id"] < 0)


def test_languages_without_a_reference_are_not_judged_by_distance(spark, small_docs):
    # Made up: a plain Polish text, and symbols said to be English.
    polish = (
        "Rano nad rzeką unosiła się mgła, a rybacy wracali do wsi z pełnymi sieciami. Dzieci biegły im naprzeciw, bo"
        " każde chciało pierwsze zobaczyć połów. Stary młynarz siedział przed domem i opowiadał sąsiadom, jak dawniej"
        " wyglądały zimy, kiedy lód trzymał aż do kwietnia. Wieczorem wszyscy spotykali się przy ogniu, śpiewali"
        " piosenki oraz planowali pracę na następny dzień."
    )
    symbols = " ".join(f"{n}%#{n * 7}|X" for n in range(80))
    rows = [(1, "pl", polish), (2, None, polish), (3, "en", symbols)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    references = quality_rules.language_references(small_docs.limit(400))
    assert "en" in references and "pl" not in references
    kept = {r["doc_id"]: r["rules"]["kept"] for r in quality_rules.with_rules(docs, references).collect()}
    assert kept == {1: True, 2: True, 3: False}


def test_digests_and_next_documents(odd_docs, no_docs, small_docs):
    assert fingerprints.digest("abc") == fingerprints.digest("abc") != fingerprints.digest("abd")
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(small_docs).collect()}
    docs = sorted(((r["doc_id"], r["text"]) for r in small_docs.collect()), reverse=True)
    for k, (doc_id, text) in enumerate(docs):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + docs[(k + 1) % len(docs)][1][:cut]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id]["fingerprint"] == fingerprints.digest(text)
        assert rows[doc_id]["edited_fingerprint"] == fingerprints.digest(edited)
    assert np.median([r["near_edited"] for r in rows.values()]) > 0.55
    assert np.median([r["near_next"] for r in rows.values()]) < 0.25
    assert fingerprints.compare_with_edits(odd_docs).count() == 10
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def plain_groups(prints: dict) -> dict:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicate_groups_equal_brute_force(spark):
    # Made up: families of texts that differ in a word or two.
    draw = np.random.default_rng(8)
    texts = []
    for family in range(12):
        words = [f"w{n}" for n in draw.integers(0, 5000, 400)]
        for member in range(8):
            texts.append(" ".join(words))
            words[int(draw.integers(0, 400))] = f"x{family}{member}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = plain_groups({k: simhash.fingerprint(t) for k, t in enumerate(texts)})
    assert len(set(expected.values())) < len(texts)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_anchors_meet_for_any_two_flipped_bits():
    draw = np.random.default_rng(9)
    values = draw.integers(0, 1 << 32, 300)
    near = lambda v: set(np.concatenate([a[a >= 0] for a in simhash._anchors(np.array([v]))]).tolist())
    for value in values.tolist():
        i, j = draw.integers(0, 32, 2).tolist()
        assert near(value) & near(value ^ (1 << i) ^ (1 << j if i != j else 0)) and len(near(value)) <= 17


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r["text"] for r in kept.collect()]
    # Three texts without words share fingerprint zero; two pairs are copies.
    assert len(texts) == 6 and len({t or "" for t in texts}) == 6
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_main_text_of_held_out_layouts():
    model = html_content.default_model()
    pages = sample_pages(150, seed=77)
    assert np.mean([html_content.main_text(page, model) == text for page, text in pages]) > 0.98


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<article><p>a  b<br>c<p><b>d</b>e &lt;i&gt;</article><footer>f</footer>", "a b c\nde <i>"),
        ("<nav><a href=x>menu</a></nav><main><h1>Title</h1><p>Text.</p><div class=ad>Buy", "Title\nText."),
        ("<article><p>cut off in a <em cla", "cut off in a"),
        ("<article><script>var a = '<p>no</p>';</script><!-- <p>no</p> --><p>yes", "yes"),
        ("<article><p>One</p><svg class=\"i\"/><p>Two</p></article>", "One\nTwo"),
        ("<article><p>One</p><svg a='>'><text>no</text></svg><svg/><p>Two</p></article>", "One\nTwo"),
        ("<article><title-bar></title-bar><p>One</p><select-box></select-box><p>Two</p></article>", "One\nTwo"),
    ],
)
def test_main_text_of_broken_pages(page, text):
    assert html_content.main_text(page, html_content.default_model()) == text


@pytest.mark.parametrize("tag", ["p", "div"])
@pytest.mark.parametrize("count", [2, 3, 12])
def test_short_articles_in_nameless_blocks_are_kept(tag, count):
    # Made up: plain blocks without names, alone and among a menu and a footer.
    lines = [f"{k}. The river rose over night, and the village carried its things up the hill by first light." for k in range(count)]
    blocks = "".join(f"<{tag}>{line}</{tag}>" for line in lines)
    model, text = html_content.default_model(), "\n".join(["The flood", *lines])
    assert html_content.main_text(f"<body><div><h1>The flood</h1>{blocks}</div></body>", model) == text
    page = f"<nav><a href=/>Home</a></nav><div><h1>The flood</h1>{blocks}</div><footer>Imprint</footer>"
    assert html_content.main_text(page, model) == text


@pytest.mark.parametrize("part", ['<svg a="', '<a "x ', "<div>", '<a "x >', "<p><button><div>", "<div></x>", "<a \"'x' <b '\" >", "<"])
def test_broken_markup_takes_linear_time(part):
    started = time.process_time()
    parse(part * ((1 << 20) // len(part)))
    assert time.process_time() - started < 20


def test_page_table(spark):
    pages = spark.createDataFrame(
        [(1, "u", None), (1, "u", None), (None, None, "<main><p>x</p></main>")], "page_id long, url string, html string"
    )
    found = html_content.extract_main_text(pages).collect()
    assert sorted((r["text"], r["n_chars"]) for r in found) == [("", 0), ("", 0), ("x", 1)]


def test_fingerprints_meet_without_passing_through_the_driver(spark):
    found = simhash.link_fingerprints(spark.createDataFrame([(0,), (15,), (31,)], "fp long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [anchor" in plan and "BroadcastHashJoin" not in plan
    assert sorted(tuple(r) for r in found.collect()) == [(0, 15), (15, 31)]
