"""Connected groups of customers that share an email address or a phone number.

The links form a bipartite graph: customers on one side, contact values (a
cleaned email with an '@', or the last ten digits of a phone) on the other.
Its connected components are the groups; no pairs of customers are formed, and
the number of rounds grows with the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import phone_key
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import join_splitting_hot_keys
from ledgerlake.sources.tables import checkpoint


def contact_links(customers: DataFrame) -> DataFrame:
    """(customer_id, contact) rows for contact values shared by two or more customers."""
    email = F.when(F.col("email").contains("@"), F.concat(F.lit("e:"), F.col("email")))
    phone = F.concat(F.lit("p:"), phone_key("phone"))
    links = (
        customers.select("customer_id", F.explode(F.array(email, phone)).alias("contact"))
        .filter(F.col("contact").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    shared = links.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    return checkpoint(
        join_splitting_hot_keys(links, shared.select("contact"), "contact", "left_semi", ["customer_id"])
    )


def connected_labels(links: DataFrame) -> DataFrame:
    """(customer_id, label): the smallest customer id reachable through shared contacts.

    Every contact is led by its smallest customer, and a customer takes the smallest
    of its leaders. That settles all groups around one contact; only leaders that
    share a customer are left to connect. The smallest customer of a group leads all
    of its own contacts, so the smallest leader of a group is its smallest customer.
    """
    leaders = links.groupBy("contact").agg(F.min("customer_id").alias("leader"))
    led = join_splitting_hot_keys(links, leaders, "contact", "inner", ["customer_id"])
    # A customer has one leader per contact value, so at most two.
    customers = checkpoint(led.groupBy("customer_id").agg(F.array_sort(F.collect_set("leader")).alias("leaders")))
    labels = customers.select("customer_id", F.col("leaders")[0].alias("label"))
    shared = customers.filter(F.size("leaders") > 1)
    if shared.isEmpty():
        return labels
    edges = shared.select(F.col("leaders")[0].alias("src"), F.explode(F.slice("leaders", 2, F.size("leaders"))).alias("dst"))
    groups = connected_components(edges.distinct()).toDF("label", "component")
    joined = join_splitting_hot_keys(labels, groups, "label", "left", ["customer_id"])
    return joined.select("customer_id", F.coalesce("component", "label").alias("label"))


def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer in a group of two or more: customer_id, cluster_id, cluster_size."""
    labels = connected_labels(contact_links(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_splitting_hot_keys(labels, sizes, "label", "inner", ["customer_id"]).select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


IDENTITY = ("first_name", "last_name", "email", "phone", "city", "country")


def customer_persons(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """(customer_id, person_id): the smallest customer_id of each customer's cluster, or its own."""
    return customers.select("customer_id").join(clusters, "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("person_id")
    )


def merge_customers(view: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person from the customer 360 view and ``customer_persons``.

    Each identity column is chosen on its own: the value of the most recent member
    that has one. Totals add up over all members. Only aggregates with a partial
    step are used, so a person with very many ids is reduced before the shuffle.
    """
    age = F.date_diff(F.lit("2000-01-01").cast("date"), "process_date")
    time = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz") - F.col("updated_at")

    def latest(column: str) -> Column:
        value = F.struct(age.alias("age"), F.col("updated_at").isNull(), time.alias("time"), "customer_id", F.col(column).alias("value"))
        return F.min(F.when(F.col(column).isNotNull(), value))["value"].alias(column)

    def total(column: str) -> Column:
        return F.sum(column).cast(view.schema[column].dataType).alias(column)

    return (
        view.join(persons, "customer_id")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[latest(c) for c in IDENTITY],
            *[total(c) for c in ("total_accounts", "total_balance", "total_transactions", "total_transaction_amount")],
        )
    )
