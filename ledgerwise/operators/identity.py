"""Customer identity resolution: ids linked by shared email addresses, transitively.

Each id is linked to the smallest id that has the same email key, so a key shared
by many ids costs one link per id and no pairs are formed. The clusters are the
connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.components import connected_components
from ledgerwise.operators.joins import skew_safe_join

_UNICODE_TRIM = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def email_key(email: Column) -> Column:
    """Email trimmed of surrounding white space and lower-cased; NULL unless it contains '@'."""
    key = F.lower(F.regexp_replace(email, _UNICODE_TRIM, ""))
    return F.when(F.instr(key, "@") > 0, key)


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Cluster customer ids whose records share an email key; cluster id is the smallest id in it."""
    nodes = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    keyed = (
        customers.select("customer_id", email_key(F.col("email")).alias("key"))
        .where(F.col("key").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    owners = keyed.groupBy("key").agg(F.min("customer_id").alias("owner"))
    links = skew_safe_join(keyed, owners, "key", "inner").where("customer_id <> owner")
    found = connected_components(links, "customer_id", "owner")
    clusters = nodes.join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return skew_safe_join(clusters, sizes, "cluster_id", "inner").select(
        "customer_id", "cluster_id", "cluster_size"
    )
