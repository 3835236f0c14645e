"""Money in motion: what clusters received and spent, who paid whom, how far
coins are from a mixer, and chains of payments that split off small sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgergraph.operators.clusters import transaction_anchors
from ledgergraph.operators.joins import attach_per_key, broadcast_if_small
from ledgergraph.operators.paths import paths_to_root
from ledgergraph.session import new_work_dir

#: Transactions reached in one round up to which their earlier distances are looked up by broadcast.
MOST_REACHED = 100_000


def spent_outpoints(inputs: DataFrame) -> DataFrame:
    """The outputs that inputs point to, each once (``txid``, ``n``)."""
    return (
        inputs.where(F.col("coinbase").isNull() & F.col("prev_txid").isNotNull())
        .select(F.col("prev_txid").alias("txid"), F.col("prev_n").alias("n"))
        .distinct()
    )


def with_spent_flag(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Outputs with ``is_spent``: whether any input points to them."""
    spent = spent_outpoints(inputs).withColumn("is_spent", F.lit(True))
    return outputs.join(spent, ["txid", "n"], "left").withColumn("is_spent", F.coalesce("is_spent", F.lit(False)))


def cluster_balances(outputs: DataFrame, inputs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: addresses, satoshis received, spent and still held.

    An output counts as spent once, however many inputs list it.  Values are
    summed per address first, so a busy address is one row in the join."""
    value = F.coalesce("value_sat", F.lit(0))
    per_address = (
        with_spent_flag(outputs.where(F.col("address").isNotNull()), inputs)
        .groupBy("address")
        .agg(F.sum(value).alias("received"), F.sum(F.when(F.col("is_spent"), value).otherwise(0)).alias("spent"))
    )
    return (
        clusters.join(per_address, clusters["id"] == per_address["address"], "left")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("n_addresses"),
            F.coalesce(F.sum("received"), F.lit(0)).alias("received_sat"),
            F.coalesce(F.sum("spent"), F.lit(0)).alias("spent_sat"),
        )
        .withColumn("balance_sat", F.col("received_sat") - F.col("spent_sat"))
    )


def entity_statements(
    transactions: DataFrame, resolved_inputs: DataFrame, outputs: DataFrame, clusters: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Each cluster's account: every payment it took part in, with money in,
    money out and the balance after it.

    An output is spent once, by the first transaction in chain order that
    points to it.  A cluster may take part in a large share of all payments.
    Its balance is therefore summed up within each height first, and then over
    the heights, so that no task sorts all its payments."""
    spark = transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "statements")
    order = transactions.select("txid", "height", "tx_index", "time")
    none, value = F.lit(0).cast("bigint"), F.coalesce("value_sat", F.lit(0)).cast("bigint")
    named = F.col("address").isNotNull()
    received = outputs.where(named).select("txid", "address", value.alias("received"), none.alias("spent"))
    # Every input counts as taking part, but only the first spend of an output moves money.
    spends = resolved_inputs.where((F.col("status") == "resolved") & named).join(order.select("txid", "tx_index"), "txid")
    first = F.row_number().over(Window.partitionBy("prev_txid", "prev_n").orderBy("height", "tx_index", "input_index")) == 1
    spends = spends.select("txid", "address", none.alias("received"), F.when(first, value).otherwise(none).alias("spent"))
    moves = received.unionByName(spends).groupBy("txid", "address").agg(
        F.sum("received").alias("received"), F.sum("spent").alias("spent")
    )
    moves.write.parquet(f"{work_dir}/moves")
    owned = attach_per_key(spark.read.parquet(f"{work_dir}/moves"), "address", clusters.select("id", "component"), "id")
    lines = owned.where(F.col("component").isNotNull()).groupBy("component", "txid").agg(
        F.sum("received").alias("received_sat"), F.sum("spent").alias("spent_sat")
    )
    lines.join(order, "txid").write.parquet(f"{work_dir}/lines")
    lines = spark.read.parquet(f"{work_dir}/lines")
    change = F.col("received_sat") - F.col("spent_sat")
    so_far = Window.partitionBy("component").orderBy("height").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("component", "height").agg(F.sum(change).alias("change")).select(
        "component", "height", F.coalesce(F.sum("change").over(so_far), none).alias("before")
    )
    here = Window.partitionBy("component", "height").orderBy("tx_index").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("here", F.sum(change).over(here)).join(before, ["component", "height"]).select(
        "component", "txid", "height", "time", "received_sat", "spent_sat",
        (F.col("before") + F.col("here")).alias("balance_sat"),
    )


def payment_flows(outputs: DataFrame, resolved_inputs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Money that moved from each cluster (``payer``) to every other cluster
    or never-spent address (``payee``); change back to the payer is left out.

    One address may pay or receive a large share of all outputs, so clusters
    are attached to addresses with hot ones split off."""
    component = clusters.select("id", "component")
    payers = attach_per_key(transaction_anchors(resolved_inputs), "anchor", component, "id").select(
        "txid", F.col("component").alias("payer")
    )
    paid = outputs.where(F.col("address").isNotNull()).join(payers, "txid")
    paid = attach_per_key(paid, "address", component, "id").withColumn("payee", F.coalesce("component", "address"))
    return (
        paid.where(F.col("payer") != F.col("payee"))
        .groupBy("payer", "payee")
        .agg(
            F.countDistinct("txid").alias("n_transactions"),
            F.count(F.lit(1)).alias("n_outputs"),
            F.coalesce(F.sum("value_sat"), F.lit(0)).alias("paid_sat"),
            F.min("height").alias("first_height"),
            F.max("height").alias("last_height"),
        )
    )


def transaction_hops(
    transactions: DataFrame, parents: DataFrame, sources: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Fewest payments between each transaction and one of ``sources``
    (``txid``, ``hops``); transactions that no source reaches are left out.

    ``parents`` links each transaction to those whose outputs it spends
    (``txid``, ``parent``).  Stretches where every transaction has one parent
    are skipped in a logarithmic number of steps; only the transactions that
    join several parents are then visited in order of distance."""
    spark = transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "hops")
    # What a source itself spends doesn't matter: its distance is zero.
    links = parents.join(sources.select("txid"), "txid", "left_anti")
    single = links.groupBy("txid").agg(F.count(F.lit(1)).alias("n"), F.min("parent").alias("up")).where("n = 1")
    nodes = transactions.select("txid").join(single, "txid", "left").select(
        F.col("txid").alias("id"), "up", F.lit(0).cast("bigint").alias("amount")
    )
    paths = paths_to_root(nodes, f"{work_dir}/paths").select(
        F.col("id").alias("__id"), "root", (F.col("n_nodes") - 1).alias("distance")
    )
    several = links.join(single.select("txid"), "txid", "left_anti")
    attach_per_key(several, "parent", paths, "__id").where(F.col("root").isNotNull()).groupBy("root", "txid").agg(
        (F.min("distance") + 1).alias("length")
    ).write.parquet(f"{work_dir}/joins")
    joins = spark.read.parquet(f"{work_dir}/joins")

    sources.select("txid", F.lit(0).cast("bigint").alias("hops")).distinct().write.parquet(f"{work_dir}/reached-0")
    found = frontier = spark.read.parquet(f"{work_dir}/reached-0")
    round_ = 0
    while not frontier.isEmpty():
        round_ += 1
        reached = (
            joins.join(frontier.withColumnRenamed("txid", "root"), "root")
            .groupBy("txid")
            .agg(F.min(F.col("hops") + F.col("length")).alias("hops"))
        )
        reached.write.parquet(f"{work_dir}/candidates-{round_}")
        reached = spark.read.parquet(f"{work_dir}/candidates-{round_}")
        # Only what is known about these is grouped, not all that was ever reached.
        known = found.join(broadcast_if_small(reached.select("txid"), MOST_REACHED), "txid", "left_semi")
        known = known.groupBy("txid").agg(F.min("hops").alias("known"))
        reached.join(known, "txid", "left").where("known IS NULL OR hops < known").select("txid", "hops").write.parquet(
            f"{work_dir}/reached-{round_}"
        )
        frontier = spark.read.parquet(f"{work_dir}/reached-{round_}")
        found = spark.read.parquet(*[f"{work_dir}/reached-{r}" for r in range(round_ + 1)])
    best = found.groupBy("txid").agg(F.min("hops").alias("hops"))
    reached = attach_per_key(paths, "root", best, "txid").where(F.col("hops").isNotNull())
    return reached.select(F.col("__id").alias("txid"), (F.col("hops") + F.col("distance")).alias("hops"))


def trace_outputs(
    transactions: DataFrame, inputs: DataFrame, outputs: DataFrame, sources: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Every output that coins of the ``sources`` transactions flowed into,
    with its distance: 0 for their own outputs, one more per payment.

    Transactions are numbered once, and who spends from whom is stored by
    number: the many steps that follow don't carry long txids along."""
    spark = transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "trace")
    transactions.select("txid").distinct().withColumn("number", F.monotonically_increasing_id()).write.parquet(
        f"{work_dir}/numbers"
    )
    numbers = spark.read.parquet(f"{work_dir}/numbers")
    spending = inputs.where(F.col("coinbase").isNull()).select("txid", "prev_txid", F.col("prev_n").alias("n"))
    existing = outputs.select(F.col("txid").alias("parent"), "n")
    parents = (
        spending.join(existing, (spending["prev_txid"] == existing["parent"]) & (spending["n"] == existing["n"]))
        .select("txid", "parent")
        .distinct()
    )
    child, parent = numbers.withColumnRenamed("number", "child"), numbers.toDF("parent", "number")
    parents.join(child, "txid").join(parent, "parent").select(
        F.col("child").alias("txid"), F.col("number").alias("parent")
    ).write.parquet(f"{work_dir}/parents")
    numbered = numbers.select(F.col("number").alias("txid"))
    first = numbers.join(sources.select("txid"), "txid", "left_semi").select(F.col("number").alias("txid"))
    hops = transaction_hops(numbered, spark.read.parquet(f"{work_dir}/parents"), first, work_dir)
    hops = numbers.join(hops.withColumnRenamed("txid", "number"), "number").select("txid", "hops")
    return with_spent_flag(outputs.join(hops, "txid"), inputs).select(
        "txid", "n", "address", "value_sat", "hops", "is_spent"
    )


def peels(transactions: DataFrame) -> DataFrame:
    """Payments of one input and two outputs, with the output of larger value
    carried on (``carried_n``, ``carried_sat``) and the other peeled off."""
    spend, a, b = F.col("vin")[0], F.col("vout")[0], F.col("vout")[1]
    first = (a["value_sat"] > b["value_sat"]) | ((a["value_sat"] == b["value_sat"]) & (a["n"] < b["n"]))
    return (
        transactions.where((F.size("vin") == 1) & (F.size("vout") == 2))
        .where(spend["coinbase"].isNull() & spend["txid"].isNotNull())
        .select(
            "txid", "height",
            spend["txid"].alias("prev_txid"),
            spend["vout"].alias("prev_n"),
            F.when(first, a["n"]).otherwise(b["n"]).alias("carried_n"),
            F.when(first, a["value_sat"]).otherwise(b["value_sat"]).alias("carried_sat"),
            F.when(first, b["value_sat"]).otherwise(a["value_sat"]).alias("peeled_sat"),
        )
    )


def peel_chains(transactions: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Runs of two or more peels, each spending what the one before carried
    on.  Where several spend it, the smallest txid follows."""
    spark = transactions.sparkSession
    work_dir = work_dir or new_work_dir(spark, "peel-chains")
    peels(transactions).write.parquet(f"{work_dir}/peels")
    found = spark.read.parquet(f"{work_dir}/peels")
    carried = found.select(F.col("txid").alias("up"), F.col("carried_n").alias("n"))
    follows = (
        found.join(carried, (F.col("prev_txid") == F.col("up")) & (F.col("prev_n") == F.col("n")))
        .groupBy("up")
        .agg(F.min("txid").alias("txid"))
    )
    nodes = found.join(follows, "txid", "left").select(
        F.col("txid").alias("id"), "up", F.col("peeled_sat").alias("amount")
    )
    ends = (
        paths_to_root(nodes, f"{work_dir}/paths")
        .where(F.col("n_nodes") > 1)
        .join(follows.select(F.col("up").alias("id")), "id", "left_anti")
    )
    last = found.select(F.col("txid").alias("id"), F.col("height").alias("last_height"), "carried_sat")
    first = found.select(F.col("txid").alias("root"), F.col("height").alias("first_height"))
    return ends.join(last, "id").join(first, "root").select(
        F.col("root").alias("first_txid"), F.col("id").alias("last_txid"), F.col("n_nodes").alias("n_peels"),
        "first_height", "last_height", F.col("total").alias("peeled_sat"), "carried_sat",
    )
