"""The vector join against all pairs, and tool calls against a worked example."""

import json

import numpy as np
import pytest

from postpulse.llm import vectors
from postpulse.llm.tool_calls import link_tool_calls
from postpulse.llm.vectors import similar_vectors


@pytest.mark.parametrize("block_size", [1_024, 7])
def test_links_and_groups_equal_all_pairs(spark, block_size):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(k, (centres[k % 12] + rng.normal(scale=0.12, size=8)).tolist(), k % 3) for k in range(150)]
    rows += [(200 + k, rows[5][1], rows[5][2]) for k in range(6)]
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [1.0, None] * 4, 1), (303, [float("nan")] * 8, 1), (304, rows[5][1], None),
           (305, [float("inf")] * 8, 1), (306, [], 1), (307, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = linked.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    ids = np.array([r[0] for r in rows])
    want = {int(i): (int(linked[k].sum()) - 1, int(ids[reach[k]].min())) for k, i in enumerate(ids)}
    want |= {r[0]: (0, r[0]) for r in odd}
    got = similar_vectors(table, block_size=block_size).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert similar_vectors(table.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Calls made up for the test: a chain, a cycle and broken arguments."""
    schema = json.dumps({"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}})
    calls = spark.createDataFrame([
        (1, 5, "a", "find", '{"q":"$result:b"}'), (1, 3, "b", "find", '{ "q": "é" , "n": 1}'),
        (1, 7, "c", "find", '{"q":"$result:d"}'), (1, 8, "d", "find", '{"q":"$result:c"}'),
        (1, 9, "e", "find", '{"q":5}'), (1, 9, "f", "none", "{"), (None, 1, None, "find", '{"q":"$result:zz"}')],
        "conv_id bigint, turn bigint, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 4, "b", "second"), (1, 2, "b", "first"), (1, 6, "lost", "?")],
                                    "conv_id bigint, turn bigint, call_id string, content string")
    tools = spark.createDataFrame([("find", schema)], "name string, schema string")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert len(rows) == 8
    assert {k: r.level for k, r in rows.items()} == {"a": 1, "b": 0, "c": None, "d": None, "e": 0, "f": 0, None: 0, "lost": None}
    assert rows["b"].message == '{"arguments":{"n":1,"q":"é"},"id":"b","name":"find","result":"first"}'
    assert rows["b"].errors == [] and rows["a"].errors == ["no result"] and "cycle" in rows["c"].errors
    assert rows["e"].errors == ["$.q: not string", "no result"]
    assert rows["f"].errors == ["arguments are not JSON", "unknown tool", "no result"]
    assert rows["lost"].errors == ["no call"]


def test_vectors_longer_than_the_sampled_ones(spark, monkeypatch):
    monkeypatch.setattr(vectors, "leading_directions", lambda units, dims: np.eye(3)[:, :2])  # as if all sampled ones had 3 numbers
    table = spark.createDataFrame([(k, [1.0, 2.0, 3.0 + k / 50] + [1.0] * (k % 2 * 4), 1) for k in range(8)],
                                  "vec_id bigint, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()} == {k: (3, k % 2) for k in range(8)}


def test_deep_arguments_and_tools_with_two_schemas(spark):
    deep = "[" * 100_000 + "]" * 100_000
    calls = spark.createDataFrame([(1, 1, "a", "find", deep), (1, 2, "b", "find", "{}")],
                                  "conv_id bigint, turn bigint, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id bigint, turn bigint, call_id string, content string")
    tools = spark.createDataFrame([("find", '{"type": "string"}'), ("find", '{"type": "object"}')], "name string, schema string")
    rows = {r.call_id: r.errors for r in link_tool_calls(calls, results, tools).collect()}
    assert rows == {"a": ["arguments are nested too deeply", "no result"], "b": ["no result"]}
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0
