"""Labels proposed for records by the records they resemble, without building their edges.

Records with one domain set resemble the same others, so they share one
*profile*, and votes are counted per profile.  An id whose rows hold several
sets has a profile of its own, because a voter reached through two of them
still votes once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simgraph.operators.similarity import SetLinks
from simgraph.session import checkpointed


class Votes(NamedTuple):
    """``members``: ``id, profile``.  ``tallies``: ``profile, label, votes, best_weight``."""

    members: DataFrame
    tallies: DataFrame


def _sets_per_id(rows: DataFrame) -> DataFrame:
    """Distinct ``id, key`` with ``several``: whether the id's rows hold more than one set."""
    held = rows.select("id", "key").distinct()
    several = held.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("several"))
    return held.join(several, "id")


def label_votes(links: SetLinks, labels: DataFrame) -> Votes:
    """Every linked right id votes once for each of its labels.

    ``links`` joins two tables, ``labels`` holds distinct ``id, label`` of the
    right one.  An id in both tables votes for itself.  ``best_weight`` is the
    highest similarity among the voters.
    """
    voted = _sets_per_id(links.left)
    profile = F.when(F.col("several"), F.concat(F.lit("id "), "id")).otherwise(F.concat(F.lit("set "), F.col("key").cast("string")))
    held = voted.select("id", "key", profile.alias("profile"))
    linked = (
        held.select("profile", F.col("key").alias("set_a")).distinct()
        .join(links.pairs.select("set_a", "set_b", "weight"), "set_a")
        .groupBy("profile", F.col("set_b").alias("key")).agg(F.max("weight").alias("weight"))
    )
    voters = _sets_per_id(links.right)
    per_set = voters.where(~F.col("several")).join(labels, "id").groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    plain = linked.join(per_set, "key").select("profile", "label", "n", "weight")
    mixed = (
        linked.join(voters.where("several").select("id", "key"), "key")
        .groupBy("profile", "id").agg(F.max("weight").alias("weight"))
        .join(labels, "id").select("profile", "label", F.lit(1).cast("bigint").alias("n"), "weight")
    )
    tallies = plain.unionByName(mixed).groupBy("profile", "label").agg(
        F.sum("n").alias("votes"), F.max("weight").alias("best_weight")
    )
    return Votes(held.select("id", "profile").distinct(), tallies)


def proposals(votes: Votes, own: DataFrame) -> DataFrame:
    """The label with most votes of other records for each id: ``id, label, votes, all_votes``.

    Ties go to the smaller label; ids without votes are absent.  ``own`` holds
    distinct ``id, label`` of the ids that voted, each of which voted for
    itself too; those votes are taken off.  An id with ``k`` labels needs only
    the ``k + 1`` strongest labels of its profile and its own ones, so a
    family whose members all differ costs its rows, not their square.
    """
    ranks = Window.partitionBy("profile").orderBy(F.desc("votes"), "label")
    tallies = checkpointed(votes.tallies.select("profile", "label", "votes", F.row_number().over(ranks).alias("place")))
    totals = tallies.groupBy("profile").agg(F.sum("votes").alias("all_votes"))
    labelled = own.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    ids = votes.members.join(labelled, "id", "left").select("id", "profile", F.coalesce("k", F.lit(0)).alias("k"))
    strongest = ids.select("id", "profile", F.explode(F.sequence(F.lit(1), (F.col("k") + 1).cast("int"))).alias("place")).join(
        tallies, ["profile", "place"]
    ).select("id", "label", "votes").join(own, ["id", "label"], "left_anti")
    reduced = own.join(votes.members, "id").join(tallies, ["profile", "label"]).select(
        "id", "label", (F.col("votes") - 1).alias("votes")
    )
    best = strongest.unionByName(reduced).where("votes > 0").groupBy("id").agg(
        F.min(F.struct((-F.col("votes")).alias("less"), "label")).alias("top")
    )
    return best.join(ids.join(totals, "profile"), "id").select(
        "id", F.col("top.label").alias("label"), (-F.col("top.less")).alias("votes"), (F.col("all_votes") - F.col("k")).alias("all_votes")
    )
