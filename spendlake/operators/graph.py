"""Connected components of supplier identities.

Tax ids and supplier names form a bipartite graph: each fact row with both
parts links its tax id to its name. Components are found by min-label
propagation on DataFrames: every round, each name takes the smallest label
of its tax ids, each tax id the smallest label of its names, and then the
label of its label (pointer jumping), so long chains collapse in a
logarithmic number of rounds. Rounds stop when no label changes (one small
count per round). Labels are one row per
tax id and are checkpointed every round to keep the plan short; grouping
by name combines map-side, so a name shared by a huge number of tax ids is
no hotter than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.session import checkpoint_dir


def supplier_identity_groups(fact: DataFrame) -> DataFrame:
    """One row per tax id: the smallest tax id of its component and the component's sizes."""
    spark = fact.sparkSession
    checkpoint_dir(spark)
    tax = "cnpj_cpf_fornecedor"
    name = "nome_fornecedor"
    nodes = fact.select(tax).where(F.col(tax).isNotNull()).distinct()
    edges = (
        fact.select(tax, name).where(F.col(tax).isNotNull() & F.col(name).isNotNull()).distinct().checkpoint()
    )
    labels = nodes.select(tax, F.col(tax).alias("label")).checkpoint()
    while True:
        # One hop through the names: each tax id takes the smallest label of its names.
        name_labels = edges.join(labels, tax).groupBy(name).agg(F.min("label").alias("label"))
        proposed = edges.join(name_labels, name).groupBy(tax).agg(F.min("label").alias("_new"))
        hopped = labels.join(proposed, tax, "left").select(
            tax, F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a label is itself a tax id, so take its label too. Chains
        # of tax ids shrink geometrically instead of by one hop per round.
        jumps = hopped.select(F.col(tax).alias("_via"), F.col("label").alias("_jump"))
        updated = (
            hopped.join(jumps, hopped["label"] == jumps["_via"], "left")
            .select(tax, F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"))
            .join(labels.withColumnRenamed("label", "_old"), tax)
            .select(tax, "label", (F.col("label") < F.col("_old")).alias("_changed"))
            .checkpoint()
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    name_groups = edges.join(labels, tax).groupBy(name).agg(F.min("label").alias("group_id"))
    tax_counts = labels.groupBy(F.col("label").alias("group_id")).agg(F.count(F.lit(1)).alias("tax_ids"))
    name_counts = name_groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("names"))
    return (
        labels.withColumnRenamed("label", "group_id")
        .join(tax_counts, "group_id")
        .join(name_counts, "group_id", "left")
        .select(tax, "group_id", "tax_ids", F.coalesce(F.col("names"), F.lit(0)).alias("names"))
    )
