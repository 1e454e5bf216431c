"""Lists and records in text form."""

import pytest
from pyspark.sql import functions as F

from taskweave.functions.nested import parsed_list, read_list

RECORD = {"title": str, "status": int}


@pytest.mark.parametrize("text, want", [
    ("[]", []), ("['a', \"b\"]", ["a", "b"]), (" [ 'It\\'s', \"x, 'y' ]\" , None, null ] ", ["It's", "x, 'y' ]", None, None]),
    (r'["tab\t", "éé", "🎉", "\\n", "\/"]', ["tab\t", "éé", "🎉", "\\n", "/"]), ("['A ', 'A ']", ["A ", "A "]), ("['a',]", ["a"]),
])
def test_lists_of_texts(text, want):
    assert read_list(text) == want


@pytest.mark.parametrize("text, want", [
    ("[{'title': 'step', 'status': 0}]", [{"title": "step", "status": 0}]),
    ('[{"status": null, "more": {"x": [1, 2.5, {"y": true}], "title": "inner"}}, null]', [{"title": None, "status": None}, None]),
    ("[{}]", [{"title": None, "status": None}]),
])
def test_lists_of_records(text, want):
    assert read_list(text, RECORD) == want


@pytest.mark.parametrize("text", ["", "a", "'a'", "['a'", "['a']]", "['a'] x", "['a' 'b']", "[,]", "['a',,'b']", "[1]", "[['a']]", "[True]", "['a\"]",
                                  "{'a': 'b'}", "[{'a'}]", "[nonsense]", "[Nonee]", "['a'}", "[:]", "[" * 5000, "[]" * 2])
def test_malformed_lists(text):
    with pytest.raises(ValueError):
        read_list(text)


@pytest.mark.parametrize("text", ["[{'title': 1}]", "[{'status': '0'}]", "[{'status': 0.0}]", "[{'status': True}]", "['step']", "[{'title'}]",
                                  "[{'title': }]", "[{'title': 'a' 'status': 0}]", "[{1: 'a'}]", "[{'title': 'a',, 'status': 1}]"])
def test_malformed_records(text):
    with pytest.raises(ValueError):
        read_list(text, RECORD)


def test_columns_keep_nulls_and_name_malformed_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, "[{'title': 'a', 'status': 2}]"), (3, "oops"), (4, "[]"), (5, "oops")], "id int, text string")
    found = rows.select("id", parsed_list(F.col("text"), RECORD).alias("p")).orderBy("id").select("p.*").collect()
    assert [r["malformed"] for r in found] == [False, False, True, False, True]
    assert [r["value"] and [tuple(x) for x in r["value"]] for r in found] == [None, [("a", 2)], None, [], None]
