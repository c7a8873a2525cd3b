"""Networks between customers: shared identifiers, referral chains and transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numbers import tagged_number_of
from growthlens.operators.graph import connected_components, follow_pointers, pagerank, shuffled_join
from growthlens.session import checkpoint_root


def _non_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def identifier_links(customers: DataFrame) -> DataFrame:
    """(u_id, link) for each identifier a document carries: phone without spaces,
    email trimmed and lower-cased, card holder id. Empty values never link."""
    phone = _non_empty(F.regexp_replace(F.col("phone_number"), " ", ""))
    email = _non_empty(F.lower(F.trim(F.col("email"))))
    holder = _non_empty(F.col("bank_account.card_holder_id"))
    tagged = F.array(
        F.when(phone.isNotNull(), F.concat(F.lit("phone:"), phone)),
        F.when(email.isNotNull(), F.concat(F.lit("email:"), email)),
        F.when(holder.isNotNull(), F.concat(F.lit("holder:"), holder)),
    )
    return customers.select("u_id", F.explode(tagged).alias("link")).where(F.col("link").isNotNull())


def shared_identifier_clusters(customers: DataFrame) -> DataFrame:
    """Documents linked, transitively, by a shared phone, email or card holder id; clusters of two or more."""
    comps = connected_components(identifier_links(customers), node="u_id", link="link")
    sizes = comps.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        shuffled_join(comps, sizes, comps["component"] == sizes["_c"])
        .where(F.col("cluster_size") >= 2)
        .select("u_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def referral_chains(customers: DataFrame) -> DataFrame:
    """Each document's original referrer (root) and the number of referral links followed (depth)."""
    chains = follow_pointers(
        customers.select(F.col("u_id").alias("node"), F.col("referring_customer").alias("parent"))
    )
    return chains.select(F.col("node").alias("u_id"), "root", "depth")


#: Ledger types that move money from one account to another.
TRANSFER_TYPES = ("peer_to_peer", "bank_eft")


def transfer_network_rank(cleared: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts as receivers in the transfer network, with incoming transfer counts."""
    transfers = cleared.where(
        F.col("transaction_type").isin(*TRANSFER_TYPES)
        & F.col("sender_id").isNotNull()
        & F.col("receiver_id").isNotNull()
        & (F.col("sender_id") != F.col("receiver_id"))
    )
    edges = transfers.groupBy(F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    ranks = pagerank(edges, damping=damping)
    incoming = edges.groupBy(F.col("dst").alias("_n")).agg(F.sum("weight").alias("in_transfers"))
    return shuffled_join(ranks, incoming, ranks["node"] == incoming["_n"], "left").select(
        F.col("node").alias("account_id"),
        "rank",
        F.coalesce(F.col("in_transfers"), F.lit(0)).cast("bigint").alias("in_transfers"),
    )


def money_trail(customers: DataFrame, cleared: DataFrame) -> DataFrame:
    """Accounts that money from high-risk customers may have reached through successive transfers.

    A transfer is on the trail when its sender is flagged, or had received a
    trail transfer at a strictly earlier time. Round k finds the earliest
    time at which each account can be reached by k transfers; only accounts
    reached earlier than before pass money on in the next round, so the search
    ends when no time improves. The round that first reaches an account is its
    fewest hops. Returns one row per unflagged account, with the sum of all
    trail transfers that it received; exact copies of an entry count once.
    """
    checkpoint_root(cleared.sparkSession)
    holder = F.col("bank_account.card_holder_id")
    flagged = customers.where((F.col("fraud_risk.status_level") == "high") & holder.isNotNull()).select(holder.alias("account")).distinct().checkpoint()
    moves = (
        cleared.where(F.col("transaction_type").isin(*TRANSFER_TYPES) & F.col("date").isNotNull() & (F.col("sender_id") != F.col("receiver_id")))
        .distinct().select("sender_id", "receiver_id", "date", F.coalesce(tagged_number_of(cleared, "debit"), F.lit(0.0)).alias("amount"))
    )
    transfers = shuffled_join(moves, flagged.withColumnRenamed("account", "receiver_id"), "receiver_id", "left_anti").checkpoint()
    first = shuffled_join(transfers, flagged.withColumnRenamed("account", "sender_id"), "sender_id", "left_semi")
    steps = transfers.groupBy("sender_id", "receiver_id", "date").agg(F.sum("amount").alias("amount"))
    reached = first.groupBy(F.col("receiver_id").alias("account")).agg(F.min("date").alias("at")).select("*", F.lit(1).alias("hops"), F.lit(1).alias("round")).checkpoint()
    hops = 1
    while not reached.where(F.col("round") == hops).isEmpty():
        moving = reached.where(F.col("round") == hops).select(F.col("account").alias("sender_id"), "at")
        hops += 1
        found = shuffled_join(steps, moving, "sender_id").where("date > at").groupBy(F.col("receiver_id").alias("account")).agg(F.min("date").alias("found"))
        sooner = F.col("at").isNull() | (F.col("found") < F.col("at"))
        reached = shuffled_join(reached, found, "account", "full").select(
            "account", F.least("at", "found").alias("at"), F.coalesce("hops", F.lit(hops)).alias("hops"), F.when(sooner, hops).otherwise(F.col("round")).alias("round")
        ).checkpoint()
    later = shuffled_join(transfers, reached.select(F.col("account").alias("sender_id"), "at"), "sender_id").where("date > at").select(*first.columns)
    received = first.unionByName(later).groupBy(F.col("receiver_id").alias("account_id")).agg(F.min("date").alias("first_reached"), F.sum("amount").alias("received"))
    return shuffled_join(received, reached.select(F.col("account").alias("account_id"), "hops"), "account_id").select("account_id", "first_reached", "hops", "received")
