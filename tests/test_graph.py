import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgergraph.operators.graph import ConvergenceError, connected_components, star_forest


def union_find(vertices, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in set(vertices) | {x for e in edges for x in e}:
        members.setdefault(find(v), []).append(v)
    label = {v: min(ms) for ms in members.values() for v in ms}
    return {v: label[v] for v in vertices}


def run(spark, vertices, edges, **kw):
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    return {r["id"]: r["component"] for r in connected_components(vdf, edf, **kw).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_equals_union_find(spark, pairs):
    vertices = sorted({f"v{a:02d}" for a, _ in pairs} | {"v99"})
    edges = [(f"v{a:02d}", f"v{b:02d}") for a, b in pairs]
    assert run(spark, vertices, edges) == union_find(vertices, edges)


def test_long_path_in_shuffled_order_converges(spark):
    ids = [f"p{i:05d}" for i in range(2000)]
    order = ids[:]
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = run(spark, ids, edges)
    assert set(got.values()) == {"p00000"}


def test_hub_uses_bounded_broadcast_path(spark):
    leaves = [f"leaf{i:05d}" for i in range(3000)]
    edges = [("hub", x) for x in leaves] + [("leaf00007", "zz")]
    got = run(spark, leaves + ["hub", "zz"], edges, hot_degree=10)
    assert set(got.values()) == {"hub"}
    assert len(got) == 3002


def test_repeats_reversed_and_self_edges_do_not_matter(spark):
    cycle = [("c1", "c2"), ("c2", "c3"), ("c3", "c1")]
    noisy = cycle + [("c2", "c1"), ("c3", "c3"), ("c1", "c2"), ("c4", None)]
    assert run(spark, ["c1", "c2", "c3", "c4"], noisy) == {"c1": "c1", "c2": "c1", "c3": "c1", "c4": "c4"}


def test_edge_ends_outside_vertices_still_connect(spark):
    assert run(spark, ["b", "c"], [("b", "a"), ("a", "c")]) == {"b": "a", "c": "a"}


def test_empty_input_gives_empty_result_with_schema(spark):
    vdf = spark.createDataFrame([], "id string")
    edf = spark.createDataFrame([], "src string, dst string")
    out = connected_components(vdf, edf)
    assert out.columns == ["id", "component"] and out.count() == 0


def test_iteration_cap_raises(spark):
    ids = [f"q{i:04d}" for i in range(200)]
    order = ids[:]
    random.Random(5).shuffle(order)
    edf = spark.createDataFrame(list(zip(order, order[1:])), "src string, dst string")
    with pytest.raises(ConvergenceError):
        star_forest(edf, max_rounds=1).count()


def test_resumes_from_work_dir(spark, scratch_dir):
    edges = [("n3", "n2"), ("n2", "n1"), ("n5", "n4"), ("n4", "n3")]
    edf = spark.createDataFrame(edges, "src string, dst string")
    work = f"{scratch_dir}/cc"
    first = sorted(map(tuple, star_forest(edf, work_dir=work).collect()))
    again = sorted(map(tuple, star_forest(edf, work_dir=work).collect()))
    assert first == again == [("n2", "n1"), ("n3", "n1"), ("n4", "n1"), ("n5", "n1")]


def test_changed_edges_in_a_reused_work_dir_start_afresh(spark, scratch_dir):
    def forest(edges):
        edf = spark.createDataFrame(edges, "src string, dst string")
        return sorted(map(tuple, star_forest(edf, work_dir=f"{scratch_dir}/cc").collect()))

    assert forest([("b", "a")]) == [("b", "a")]
    assert forest([("b", "a"), ("c", "b")]) == [("b", "a"), ("c", "a")]


def test_numeric_ids_compare_by_value(spark):
    vdf = spark.createDataFrame([(9,), (10,), (100,)], "id bigint")
    edf = spark.createDataFrame([(10, 9), (100, 10)], "src bigint, dst bigint")
    assert {r["component"] for r in connected_components(vdf, edf).collect()} == {9}
