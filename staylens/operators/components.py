"""Connected components of a bipartite graph, in rounds that grow with the logarithm of its size.

Items (say markets) are linked when some member (say a host) touches both. Instead of
expanding each member into all pairs of its items, which grows with the square of the
member's degree, labels flow through the members: each member takes the least label of
its items, then each item takes the least label of its members. A label is an item
itself, so an item that finds a lesser label passes it to the item its old label names,
and then takes the label of its new one. Each round thus about doubles how far a label
has come, and a long chain needs few rounds.

Every step aggregates or joins the distinct (member, item) links, which merge map-side,
so a member touching every item costs no more than others. Lineage is cut each round with
a reliable checkpoint in the session's shared checkpoint folder, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import cut_lineage


def connected_components(edges: DataFrame, member: str, item: str) -> DataFrame:
    """(item, component) for every item of ``edges``; the component is the least
    item of its connected set. ``edges`` holds (member, item) rows, repeats allowed;
    rows with a null count for nothing."""
    links = edges.select(F.col(member).alias("member"), F.col(item).alias("item")).dropna().distinct()
    links = cut_lineage(links)
    labels = links.select("item", F.col("item").alias("label")).distinct()
    moved = True
    while moved:
        seen = links.join(labels, "item").groupBy("member").agg(F.min("label").alias("offer"))
        offers = links.join(seen, "member").groupBy("item").agg(F.min("offer").alias("offer"))
        # No offer exceeds the item's own label.
        found = cut_lineage(labels.join(offers, "item"))
        moved = not found.where("offer < label").isEmpty()
        if moved:
            told = found.select("item", "offer").unionByName(found.where("offer < label").select(F.col("label").alias("item"), "offer"))
            least = cut_lineage(told.groupBy("item").agg(F.min("offer").alias("label")))
            ahead = least.select(F.col("item").alias("label"), F.col("label").alias("next"))
            labels = least.join(ahead, "label").select("item", F.col("next").alias("label"))
    return found.select(F.col("item").alias(item), F.col("label").alias("component"))
