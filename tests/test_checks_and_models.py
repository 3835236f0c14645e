import json

from pyspark.sql import functions as F

from ledgergraph.plans import landing, ledger
from ledgergraph.plans.clustering import cluster_addresses
from ledgergraph.sources.landing import classify_landings
from ledgergraph.sources.tables import read_table
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def test_quarantine_plus_valid_is_every_landing(spark):
    files = read_table(spark, FOLDER, "block_files")
    bad = landing.corrupt_block_quarantine(spark, FOLDER)
    valid = classify_landings(files).where("valid")
    assert bad.count() + valid.count() == files.count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"empty", "multiple_documents", "malformed"}


def test_latest_landing_per_path(spark):
    files = read_table(spark, FOLDER, "block_files")
    latest = landing.latest_block_files(spark, FOLDER)
    assert latest.count() == files.select("path").distinct().count()
    assert latest.agg(F.sum("n_landings")).first()[0] == files.count()


def test_height_coverage_lists_every_gap(spark):
    # Made-up blocks: 3 landed twice, 7 has two rivals, 4 and 6 never came.
    keys = spark.createDataFrame([(3, "a"), (3, "a"), (5, "b"), (7, "c"), (7, "d"), (8, "e")], "height bigint, hash string")
    assert sorted(map(tuple, landing.height_coverage(keys).collect())) == [
        (4, "missing", 0), (6, "missing", 0), (7, "conflict", 2),
    ]


def test_inferred_schema_covers_declared_fields(spark):
    inferred = {r["field_path"]: r for r in landing.infer_block_schema(spark, FOLDER).collect()}
    assert inferred["tx.vin.txinwitness"]["declared"] is True
    assert inferred["height"]["inferred_type"] == "bigint"
    assert inferred["tx.vout.value"]["inferred_type"] == "double"


def test_schema_tells_nulls_mixed_kinds_and_odd_names_apart(spark):
    # Made-up documents.
    bodies = ['{"a":1,"n":null,"m":1,"e":1e2,"x":[{"y":1},{"y":0.5,"OBJECT<":[]}]}', '{"a":2,"n":null,"m":"t","b":true,"A":{"k, v":"s"}}']
    schema = landing.inferred_schema(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert landing._field_paths(schema) == {
        "A": "struct", "A.k, v": "string", "a": "bigint", "b": "boolean", "e": "double", "m": "string", "n": None,
        "x": "array", "x.OBJECT<": "array", "x.y": "double",
    }
    assert landing.inferred_schema(spark.createDataFrame([], "body string")).fields == []


def test_approximations_within_bounds(spark):
    exact = ledger.address_vertices(spark, FOLDER).count()
    approx = ledger.approx_vertex_count(spark, FOLDER).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_plans_stay_in_the_jvm_and_never_pair_everything(spark):
    plan = cluster_addresses(spark, FOLDER)
    for df in (ledger.resolve_inputs(spark, FOLDER), ledger.cospend_edges(spark, FOLDER), plan):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    scan = ledger.explode_inputs(spark, FOLDER)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan and "scriptSig" not in scan.split("ReadSchema")[1].split("\n")[0]
