"""Latest prize-pool row and the fold of pools and entry lists."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shardmerge.functions.expressions import leading_integer
from shardmerge.functions.jsonarray import is_json_array
from shardmerge.plans import audits, groups, pairs
from tests.fixtures import build_location


def _pool(rows):
    return [{"shard_id": s, "id": i, "pool": p, "info": info} for s, i, p, info in rows]


def _latest_of(spark, scratch, a_rows, b_rows):
    loc = build_location(spark, scratch, {"money_tree_reward": _pool(a_rows + b_rows)})
    out = {r["id"]: (r["pool"], r["info"]) for r in pairs.fold_prize_pool(spark, loc).collect()}
    return loc, out


def test_leading_integer(spark):
    cases = {" 12": 12, "12x": 12, "007": 7, "x": 0, "-5": -5, "+7": 7, "": 0, "  ": 0, "1 2": 1}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["n"] for r in df.select("t", leading_integer("t").alias("n")).collect()}
    assert got == cases


def test_latest_row_ties_and_numbers(spark, scratch):
    rows = _pool([(1, "9", 1.0, "[]"), (1, "10", 2.0, "[]"), (3, "057", 1.0, "[]"), (3, "57", 2.0, "[]"), (3, " 56", 3.0, "[]"), (3, "x", 9.0, "[]")])
    loc = build_location(spark, scratch, {"money_tree_reward": rows})
    got = {r["shard_id"]: r["id"] for r in audits.latest_prize_row(spark, loc).collect()}
    assert got == {1: "10", 3: "57"}


def test_both_non_zero(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 10.9, '[{"a":1}]'), (1, "1", 3.0, '[{"old":1}]')], [(3, "5", 5.9, '[{"b":2}]')])
    assert out["2"][0] == 15.0
    assert json.loads(out["2"][1]) == [{"a": 1}, {"b": 2}]
    assert out["1"] == (3.0, '[{"old":1}]')
    assert set(out) == {"1", "2"}


def test_b_truncates_to_zero(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 10.9, '[{"a":1}]')], [(3, "5", 0.7, '[{"b":2}]')])
    assert out["2"] == (10.9, '[{"a":1}]')


def test_a_truncates_to_zero(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 0.4, '[{"a":1}]')], [(3, "5", 5.0, '[{"b":2}]')])
    assert out["2"][0] == 5.0 and json.loads(out["2"][1]) == [{"b": 2}]


def test_elements_kept_whole(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 1.0, '[{"num":1, "a":[1,2]}]')], [(3, "5", 1.0, "[]")])
    assert json.loads(out["2"][1]) == [{"num": 1, "a": [1, 2]}]
    assert out["2"][1] == '[{"num":1, "a":[1,2]}]'


def test_empty_and_null_entries(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 1.0, "[]")], [(3, "5", 1.0, None)])
    assert out["2"] == (2.0, "[]")


def test_empty_secondary_leaves_primary(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 1.5, '[{"a":1}]')], [])
    assert out["2"] == (1.5, '[{"a":1}]')


def test_invalid_entries_reported(spark, scratch):
    loc, out = _latest_of(spark, scratch, [(1, "2", 1.0, '[{"a":1}]')], [(3, "5", 2.0, '[{"b":')])
    assert out["2"] == (1.0, '[{"a":1}]')
    report = [(r["shard_id"], r["reason"]) for r in pairs.unfolded_prize_pools(spark, loc).collect()]
    assert report == [(3, "invalid_info")]


def test_group_fold_in_order(spark, scratch):
    rows = _pool([(1, "1", 1.0, '[{"a":1}]'), (2, "1", 2.0, '[{"b":2}]'), (3, "1", 0.5, '[{"c":3}]'), (4, "1", 4.0, "[{bad")])
    loc = build_location(spark, scratch, {"money_tree_reward": rows}, plan=((2, 1), (3, 1), (4, 2)))
    got = groups.group_prize_pool_fold(spark, loc).collect()
    assert len(got) == 1 and got[0]["pool"] == 3.0
    assert json.loads(got[0]["info"]) == [{"a": 1}, {"b": 2}]
    skips = [(r["shard_id"], r["reason"]) for r in groups.group_prize_pool_skips(spark, loc).collect()]
    assert skips == [(4, "invalid_info")]


def test_info_states_agree_with_python_json(spark):
    from shardmerge.functions.jsonarray import element_count, info_state

    # Made-up entry lists, valid and deliberately broken.
    cases = ['[1,2]', ' [ {"a":[1]} , 2 ] ', '[]', '[1] x', "['a']", '[1,]', '{"a":1}', '"x"', '[1',
             '', '  ', '[NaN]', '[1,2]]', '[01]', '[1 2]', 'null', '[true, null, "u"]', '[1] [2]', None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: (r["st"], r["n"]) for r in df.select("s", info_state("s").alias("st"), element_count("s").alias("n")).collect()}
    for c in cases:
        if c is None:
            expect = ("null", None)
        elif c.strip() == "":
            expect = ("blank", None)
        else:
            try:
                v = json.loads(c, parse_constant=lambda x: (_ for _ in ()).throw(ValueError(x)))
                expect = ("array", len(v)) if isinstance(v, list) else ("invalid", None)
            except ValueError:
                expect = ("invalid", None)
        assert got[c] == expect, c


def test_repeated_keys_fold_with_their_text(spark, scratch):
    _, out = _latest_of(spark, scratch, [(1, "2", 1.0, '[{"a":1,"a":2}]')], [(3, "5", 2.0, '[{"b":1, "b":[3]}]')])
    assert out["2"] == (3.0, '[{"a":1,"a":2}, {"b":1, "b":[3]}]')


def test_array_test_agrees_with_a_json_parser(spark):
    texts = ["[]", " [1] ", "[1] x", "[1],[2]", "[1],2", '{"a":1}', "['a']", "[NaN]", "[1,]", '[{"a":1,"a":2}]', "[01]", "[1", "[tru]", '"[1]"', "[1 2]", "[1]]", "", '[{"a"}]']

    def is_array(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), list)
        except ValueError:
            return False

    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_array("t")).collect()
    assert dict(tuple(r) for r in got) == {t: is_array(t) for t in texts}


@pytest.mark.parametrize(
    ("a", "b", "want"),
    [
        ([], [(3, "1", 5.0, "[]")], [(3, "no_rows", 1)]),
        ([(1, "1", 5.0, "[broken")], [(3, "1", 5.0, "[]")], [(3, "invalid_info", 1)]),
        ([(1, "1", 5.0, "[]")], [(3, "1", 5.0, "[broken")], [(3, "invalid_info", 3)]),
        ([(1, "1", 5.0, "[]")], [], [(3, "no_rows", 3)]),
        ([], [(3, "1", 0.5, "[]")], []),
    ],
)
def test_every_lost_pool_is_reported_with_the_server_at_fault(spark, scratch, a, b, want):
    loc, out = _latest_of(spark, scratch, a, b)
    assert [(r["shard_id"], r["reason"], r["at_fault"]) for r in pairs.unfolded_prize_pools(spark, loc).collect()] == want
    assert out == {i: (pool, info) for _, i, pool, info in a}
