"""Identity clusters: e-mails and phone numbers seen together in records.

Connected components of the bipartite e-mail / phone graph, found by
min-label propagation: every node repeatedly takes the smallest e-mail
label among its neighbours until no label changes.  Each round is two
joins and two grouped minimums over the links, then a pointer jump (an
e-mail adopts its label's own label), which shortens a chain of length d
to about log d rounds.  Labels are checkpointed every round so the plan
does not grow with the number of rounds.

Nodes with more than ``max_links`` distinct partners (a shared test
account, a call-centre phone) link nothing, which also bounds the size
of every join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import email_key, phone_digits
from strata.session import ensure_checkpoint_dir


def links(landing: DataFrame, max_links: int = 50) -> tuple[DataFrame, DataFrame]:
    """(e-mail nodes, kept e-mail-phone links)."""
    rows = landing.select(
        email_key(F.col("email")).alias("email"), phone_digits(F.col("telefone")).alias("phone")
    ).where(F.col("email").isNotNull())
    emails = rows.select("email").distinct()
    # The links feed both degree counts and both filters: compute them once.
    ensure_checkpoint_dir(landing.sparkSession)
    pairs = rows.where(F.col("phone").isNotNull()).distinct().checkpoint()
    heavy_emails = (
        pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_links)
    ).select("email")
    heavy_phones = (
        pairs.groupBy("phone").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_links)
    ).select("phone")
    kept = pairs.join(heavy_emails, "email", "left_anti")
    kept = kept.join(heavy_phones, "phone", "left_anti")
    return emails, kept


def components(emails: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every e-mail and linked phone with the smallest e-mail of its
    component.  Returns (email, label) and (phone, label)."""
    ensure_checkpoint_dir(emails.sparkSession)
    edges = edges.checkpoint()
    labels = emails.select("email", F.col("email").alias("label")).checkpoint()
    while True:
        phone_labels = (
            edges.join(labels, "email").groupBy("phone").agg(F.min("label").alias("label"))
        )
        offered = edges.join(phone_labels, "phone").groupBy("email").agg(
            F.min("label").alias("offer")
        )
        stepped = labels.join(offered, "email", "left").select(
            "email",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        parents = stepped.select(F.col("email").alias("_parent"), F.col("label").alias("_up"))
        new = (
            stepped.join(parents, F.col("label") == F.col("_parent"), "left")
            .select(
                "email",
                F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label"),
                "_old",
            )
            .withColumn("_moved", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint()
        )
        moved = new.where("_moved").limit(1).count()
        labels = new.select("email", "label")
        if moved == 0:
            break
    phone_labels = edges.join(labels, "email").groupBy("phone").agg(F.min("label").alias("label"))
    return labels, phone_labels


def identity_clusters(landing: DataFrame, max_links: int = 50) -> DataFrame:
    """One row per e-mail: its cluster key (smallest e-mail of the
    component) and the e-mails and phones in the component."""
    emails, edges = links(landing, max_links)
    email_labels, phone_labels = components(emails, edges)
    e_count = email_labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_emails"))
    p_count = phone_labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_phones"))
    return (
        email_labels.join(e_count, "label")
        .join(p_count, "label", "left")
        .select(
            "email",
            F.col("label").alias("cluster_key"),
            "cluster_emails",
            F.coalesce(F.col("cluster_phones"), F.lit(0)).cast("bigint").alias("cluster_phones"),
        )
    )
