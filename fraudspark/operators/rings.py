"""How closely cards and merchants are tied to fraud through shared payments.

A party's risk is partly its own share of fraud and partly the mean risk of
those it shares payments with, so risk travels through rings of cards and
merchants.  The payments of each card and merchant are summed up first; what is
passed on in every round are these edges, however many payments there are.

Over a connected group of parties the mean risk is known beforehand: it is the
group's share of fraud.  Starting there leaves only differences within a group
to even out, which takes few rounds, and a group without fraud stays at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudspark.operators.hotspots import smallest_reachable
from fraudspark.session import materialize

#: Share of a party's risk that comes from those it shares payments with.
SHARED = 0.85
#: Largest relative change in a round at which the rounds end.  What is left to
#: change is at most SHARED^2 / (1 - SHARED^2) = 2.6 times as much.
TOLERANCE = 1e-5


def fraud_ring_risk(payments: DataFrame, shared: float = SHARED,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """``kind``, ``name``, ``payments``, ``fraud_cases`` and ``risk`` of cards and merchants.

    risk = (1 - shared) x own fraud share / overall fraud share
           + shared x mean, over its payments, of the other party's risk.

    So 1 is average.  It is NULL if there is no fraud at all.  Rows that repeat
    a ``txn_id`` count once; payments without a merchant are ignored.
    """
    rows = payments.where(F.col("merchant").isNotNull()).select(
        "txn_id", "cc_num", "merchant", "is_fraud").dropDuplicates(["txn_id"])
    edges = materialize(rows.groupBy(F.col("cc_num").cast("string").alias("card"), "merchant").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("cases")),
        "ring_edges")
    total, cases = edges.agg(F.sum("n"), F.sum("cases")).first()

    def parties(kind: str) -> DataFrame:
        return edges.groupBy(F.col(kind).alias("name")).agg(
            F.sum("n").alias("payments"), F.sum("cases").alias("fraud_cases"))

    if not cases:
        return parties("card").select(F.lit("card").alias("kind"), "*").unionByName(
            parties("merchant").select(F.lit("merchant").alias("kind"), "*")) \
            .withColumn("risk", F.lit(None).cast("double"))

    overall = cases / total
    own = (1 - shared) * F.col("fraud_cases") / F.col("payments") / overall
    # Each party's edges, with the share of its payments that they are.
    groups = smallest_reachable(edges.select(F.concat(F.lit("c"), "card").alias("a"),
                                             F.concat(F.lit("m"), "merchant").alias("b")))
    in_group = edges.join(groups, F.concat(F.lit("c"), "card") == F.col("node")) \
        .groupBy("least").agg((F.sum("cases") / F.sum("n") / overall).alias("mean"))
    start = groups.where("node LIKE 'm%'").join(in_group, "least").select(
        F.expr("substring(node, 2)").alias("name"), F.col("mean").alias("risk"))
    bases = {kind: materialize(parties(kind).withColumn("own", own), f"ring_{kind}s")
             for kind in ("card", "merchant")}

    def passed_on(risk: DataFrame, giver: str, taker: str) -> DataFrame:
        """The takers' risks that follow from the givers'."""
        given = edges.join(risk.select(F.col("name").alias(giver), "risk"), giver) \
            .groupBy(F.col(taker).alias("name")).agg(F.sum(F.col("n") * F.col("risk")).alias("sum"))
        return bases[taker].join(given, "name").select(
            "name", "payments", "fraud_cases",
            (F.col("own") + shared * F.col("sum") / F.col("payments")).alias("risk"))

    merchants = materialize(start, "ring_risks")
    while True:
        cards = passed_on(merchants, "merchant", "card")
        new = materialize(passed_on(cards, "card", "merchant").join(
            merchants.select("name", F.col("risk").alias("before")), "name"), "ring_risks")
        moved = new.agg(F.max(F.try_divide(F.abs(F.col("risk") - F.col("before")),
                                           F.col("risk")))).first()[0]
        merchants = new.drop("before")
        if (moved or 0) <= tolerance:
            break
    cards = passed_on(merchants, "merchant", "card")
    return cards.select(F.lit("card").alias("kind"), "*").unionByName(
        merchants.select(F.lit("merchant").alias("kind"), "*"))
