"""Postings and searches against a brute-force pass in Python."""

import random
import re
from collections import defaultdict

from taskweave.config import Settings
from taskweave.functions.stem import porter_stem
from taskweave.operators import search

FACT = ("todo_id string, todo_status string, todo_title string, todo_content string, todo_tags string, "
        "list_name string, folder_name string, todo_projectid string, todo_duedate timestamp_ntz")
SETTINGS = Settings(salt_buckets=3, scan_blocks=3)
STOP = set(SETTINGS.stop_words)
WEIGHT = {"A": 1.0, "B": 0.4, "C": 0.2}

# Made-up tasks: mixed case, accents, CJK, a stop word, repeated words and 'default' fields.
ROWS = [
    ("t1", "0", "Water the Gardens", "garden review\nthe garden", "['@home']", "Home", "🏠 home", "l1", None),
    ("t2", "0", "Review café plans", None, "default", "default", "default", "l2", None),
    ("t3", "2", "garden review", "done already", "['clarified']", "Home", "🏠 home", "l1", None),
    ("t4", "0", "日程 review", "gardening or gardens", "['someday', 'review']", "Work", "💼 work", "l3", None),
    ("t5", "0", "nothing here", "", "[]", "Work", "💼 work", "l3", None),
    (None, None, None, None, None, None, None, None, None),
]


def _tok(text):
    if text is None or text == "default":
        return []
    return re.findall(r"[^\W_]+", text.lower())


def _brute_postings():
    out = {}
    for r in ROWS:
        if r[0] is None:
            continue
        t, c, g, l, f = _tok(r[2]), _tok(r[3]), _tok(r[4]), _tok(r[5]), _tok(r[6])
        per = defaultdict(list)
        for i, w in enumerate(t + c):
            if w not in STOP:
                per[("A", porter_stem(w))].append(i + 1)
        for i, w in enumerate(t + c + l + f):
            per[("B", w)].append(i + 1)
        for i, w in enumerate(g):
            per[("C", w)].append(i + 1)
        for (weight, lex), pos in per.items():
            out[(r[0], weight, lex)] = (len(pos), pos)
    return out


def test_postings_match_brute_force(spark):
    fact = spark.createDataFrame(ROWS, FACT)
    got = {(r["todo_id"], r["weight"], r["lexeme"]): (r["frequency"], list(r["positions"]))
           for r in search.search_postings(fact, SETTINGS).collect()}
    assert got == _brute_postings()


def test_postings_are_built_without_a_shuffle(spark):
    plan = search.search_postings(spark.createDataFrame(ROWS, FACT), SETTINGS)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def _brute_search(words, excluded=()):
    postings = _brute_postings()
    results = {}
    for r in ROWS:
        if r[0] is None or r[1] != "0":
            continue

        def hits(w):
            keys = [("B", w), ("C", w)] + ([] if w in STOP else [("A", porter_stem(w))])
            return {k for k in keys if (r[0],) + k in postings}

        if all(hits(w) for w in words) and not any(hits(w) for w in excluded):
            matched = set().union(*[hits(w) for w in words]) if words else set()
            results[r[0]] = round(sum(WEIGHT[k[0]] * postings[(r[0],) + k][0] for k in matched), 6)
    return results


def test_search_tasks_match_brute_force(spark):
    fact = spark.createDataFrame(ROWS, FACT)
    postings = search.search_postings(fact, SETTINGS)
    got = {r["todo_id"]: round(r["rank"], 6) for r in search.search_tasks(fact, postings, "GARDEN review",
                                                                          SETTINGS).collect()}
    assert got == _brute_search(["garden", "review"])
    assert set(got) == {"t1", "t4"}


def test_postings_of_a_term_answer_it_alike(spark):
    fact = spark.createDataFrame(ROWS, FACT)
    for term in ("GARDEN review", "the gardens", "café", "✅", "nothing here"):
        every, few = search.search_postings(fact, SETTINGS), search.search_postings(fact, SETTINGS, term)
        found = [sorted(map(tuple, search.search_tasks(fact, p, term, SETTINGS).collect())) for p in (every, few)]
        assert found[0] == found[1]
        assert few.exceptAll(every).isEmpty() and few.count() < every.count()


def test_pages_skip_tasks_that_are_left_out(spark):
    rng = random.Random(2)
    asked, excluded, expected = [], [], set()
    for request in range(40):
        low, first = rng.randint(1, 9), rng.randint(1, 12)
        high, last = low + rng.randint(-1, 25), first + rng.randint(0, 6)
        out = rng.sample(range(1, 41), rng.choice([0, 1, 12, 40]))
        asked.append((request, f"k{request % 3}", low, high, first, last))
        excluded += [(request, at) for at in out]
        left = [at for at in range(low, high + 1) if at not in out]
        expected |= {(request, f"k{request % 3}", at, place) for place, at in enumerate(left, 1) if first <= place <= last}
    found = search.pages_without(
        spark.createDataFrame(asked, "request_id long, _key string, _lo long, _hi long, _first int, _last int"),
        spark.createDataFrame(excluded, "request_id long, _pos int"), SETTINGS)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_batch_search_pages_and_exclusions(spark):
    fact = spark.createDataFrame(ROWS, FACT)
    postings = search.search_postings(fact, SETTINGS)
    requests = spark.createDataFrame([
        (1, "review", None, 2), (2, "review", 2, 1), (3, "review -café", None, None),
        (4, "✅ -garden", None, None), (5, '"the garden"', None, None), (6, "   ", None, None),
    ], "request_id bigint, query string, page int, page_size int")
    got = defaultdict(list)
    for r in search.batch_search(fact, postings, requests, SETTINGS).collect():
        got[r["request_id"]].append((r["position"], r["todo_id"], round(r["rank"], 6)))

    def ordered(res):
        return sorted(res.items(), key=lambda kv: (-kv[1], kv[0]))

    review = ordered(_brute_search(["review"]))
    assert sorted(got[1]) == [(i + 1, t, s) for i, (t, s) in enumerate(review[:2])]
    assert sorted(got[2]) == [(2, review[1][0], review[1][1])]
    assert sorted(got[3]) == [(i + 1, t, s) for i, (t, s) in enumerate(ordered(_brute_search(["review"], ["café"])))]
    only_excl = sorted(t for t in _brute_search([], ["garden"]))
    assert sorted(got[4]) == [(i + 1, t, 0.0) for i, t in enumerate(only_excl)]
    assert sorted(got[5]) == [(i + 1, t, s) for i, (t, s) in enumerate(ordered(_brute_search(["the", "garden"])))]
    assert 6 not in got


def test_phrase_search_matches_brute_force(spark):
    fact = spark.createDataFrame(ROWS, FACT)
    postings = search.search_postings(fact, SETTINGS)
    requests = spark.createDataFrame([
        (1, '"the garden"'), (2, '"garden review"'), (3, '"review garden"'), (4, 'plain words'),
        (5, '"water the" "gardens"'), (6, '"café plans" "nothing"'),
    ], "request_id bigint, query string")
    got = {(r["request_id"], r["todo_id"]) for r in search.phrase_search(fact, postings, requests, SETTINGS).collect()}
    expected = set()
    for rid, query in [(1, '"the garden"'), (2, '"garden review"'), (3, '"review garden"'), (4, 'plain words'),
                       (5, '"water the" "gardens"'), (6, '"café plans" "nothing"')]:
        phrases = [_tok(p) for p in re.findall(r'"([^"]*)"', query)]
        if not phrases:
            continue
        for r in ROWS:
            if r[0] is None or r[1] != "0":
                continue
            seq = _tok(r[2]) + _tok(r[3]) + _tok(r[5]) + _tok(r[6])
            if all(any(seq[i:i + len(p)] == p for i in range(len(seq))) for p in phrases):
                expected.add((rid, r[0]))
    assert got == expected
    assert (1, "t1") in got
