"""Identity resolution for accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import clean_text, null_if_empty
from martflow.operators.components import connected_components
from martflow.operators.revisions import is_live, latest_revision
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.sources.scratch import materialize

PLACEHOLDER_PHONE_ENDING = "0000000"


def get_active_customer_contacts(raw_customers: DataFrame) -> DataFrame:
    """Return each non-deleted customer with the normalized ``contacts`` used to link accounts."""
    digits = null_if_empty(F.regexp_replace("phone", "[^0-9]", ""))
    phone = F.when(
        ~digits.endswith(PLACEHOLDER_PHONE_ENDING), F.concat(F.lit("phone:"), digits)
    )
    email = F.concat(F.lit("email:"), F.lower(clean_text("email")))
    customers = latest_revision(raw_customers, "customer_id").filter(is_live())
    return customers.select(
        "customer_id", F.array_compact(F.array(email, phone)).alias("contacts")
    )


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster accounts transitively linked by email or phone, using the lowest ID as cluster ID.

    Each account gets an edge to the lowest account ID for each shared contact, so n accounts with
    the same contact produce n edges, not n squared. Unlinked accounts are left out of the graph.
    """
    customers = materialize(get_active_customer_contacts(raw_customers))
    contacts = customers.select(
        F.col("customer_id").alias("a"), F.explode("contacts").alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    edges = lookup_join(
        contacts, shared_contacts, find_hot_keys(contacts, "contact"), ["a"], "inner"
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_assignments = lookup_join(
        members, clusters, find_hot_keys(members, "component"), ["customer_id"]
    )
    return customers.join(cluster_assignments, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
