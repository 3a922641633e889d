"""Which reply bodies count as good.  The replies are made up for the test."""

from __future__ import annotations

import pytest
from coursepulse.sources import api

SCHEMA = ("call_id long, run_id long, course_id long, function string, params map<string,string>,"
          " body string, error string, fetched_at timestamp")


def replies(spark, bodies):
    return spark.createDataFrame([(i, 1, None, "f", {"id": str(i)}, body, None, None)
                                  for i, body in enumerate(bodies)], SCHEMA)


def test_only_one_whole_json_value_is_good(spark):
    bodies = ['{"a":1} junk', '{"a":1,"a":2}', "[1,2]", '{"a":1},{"b":2}', "1", "<html>",
              '{"exception":"x"}', None, '[1],[2]', '{"exception":null}']
    found = {r.call_id: r.ok for r in api.classify_replies(replies(spark, bodies)).collect()}
    assert [i for i, ok in sorted(found.items()) if ok] == [1, 2, 4, 9]


def test_large_bodies_fail_unless_they_look_like_json(spark, monkeypatch):
    monkeypatch.setattr(api, "LARGE_BODY", 1000)
    page, cut = "<html>" + "x" * 1000 + "</html>", ' {"a":"' + "x" * 1000 + "}\n"
    found = api.classify_replies(replies(spark, [page, '{"a":"' + "x" * 1000 + '"}'])).select("ok")
    assert [r.ok for r in found.collect()] == [False, True]
    with pytest.raises(Exception, match="too large to parse"):
        api.classify_replies(replies(spark, [cut])).select("ok").collect()


def test_bodies_keep_their_leaves(spark):
    bodies = ["[" * 70 + "5" + "]" * 70, '"alone"',
              '{"a":[{"id":10.0,"on":true},null,[],{}],"b":{"c":1e5,"d":"\\u00e9 1"},"b2":-0.50,"b2":7}']
    rows = {}
    for r in api.flatten_bodies(replies(spark, bodies)).collect():
        rows.setdefault(r.call_id, {})[r.path] = r.value
    assert rows == {0: {"[0]" * 70: "5"}, 1: {"": "alone"},
                    2: {"a[0][id]": "10.0", "a[0][on]": "true", "a[1]": None, "b[c]": "1e5",
                        "b[d]": "é 1", "b2": "7"}}
