"""Groups of similar items from the buckets that they share.

All pairs of a bucket are never formed as long as its items can be grouped by
comparing them with a few of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """`item, team` for each item of the links `a, b`: the smallest item it is connected to.

    Every item takes the smallest team among its neighbours, then its team's
    own team, until nothing changes.
    """
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    teams = stored(edges.groupBy(F.col("a").alias("item")).agg(F.least(F.min("b"), F.min("a")).alias("team")), "teams")
    while True:
        near = (
            edges.join(teams.select(F.col("item").alias("b"), "team"), "b").groupBy(F.col("a").alias("item")).agg(F.min("team").alias("near"))
        )
        merged = teams.join(near, "item").select("item", F.col("team").alias("old"), F.least("team", "near").alias("team"))
        above = merged.select(F.col("item").alias("team"), F.col("team").alias("top"))
        merged = stored(merged.join(above, "team").select("item", "old", F.least("team", "top").alias("team")), "teams")
        moved = merged.where(F.col("old") != F.col("team")).limit(1).count()
        teams = merged.select("item", "team")
        if not moved:
            return teams


def _merged(teams: DataFrame, links: DataFrame) -> DataFrame:
    """`teams` after joining those that the new links `a, b` connect.

    Only the linked teams take part in the search, not all earlier links.
    """
    for end in ("a", "b"):
        links = links.join(teams.select(F.col("item").alias(end), F.col("team").alias(f"team_{end}")), end, "left")
    between = links.select(F.coalesce("team_a", "a").alias("a"), F.coalesce("team_b", "b").alias("b"))
    tops = components(between)
    added = tops.select("item").join(teams.select("item"), "item", "left_anti").select("item", F.col("item").alias("team"))
    renamed = tops.select(F.col("item").alias("team"), F.col("team").alias("top"))
    return stored(teams.unionByName(added).join(renamed, "team", "left").select("item", F.coalesce("top", "team").alias("team")), "teams")


def _mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several teams."""
    mixed = members.groupBy("bucket").agg(F.min("team").alias("low"), F.max("team").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
    return members.drop("size").join(mixed.select((F.col("bucket") + 0).alias("bucket"), "size"), "bucket")


def linked_groups(
    buckets: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    finer: Callable[[DataFrame], DataFrame] | None = None,
    fits: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """`item, team` for every item with a similar one in a shared bucket.

    `buckets` holds `bucket, item`; `similar` keeps those of the pairs `a, b`
    that are alike.  First each bucket's items are compared with its item in
    most buckets, which joins a family of copies at once.  Where a bucket still
    holds several teams, ever more of its items are compared with those of
    other teams, at last all of them; so no link between teams is missed.
    `finer` may give these items (`item`) new, smaller buckets first, in which
    all similar ones among them still meet.  Where buckets have a column
    `about`, `fits` tells from it whether two items can be alike at all.
    """
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # Computed keys give the aggregated side its own exchange, so a large bucket can be split.
    members = stored(buckets.join(shared.select((F.col("bucket") + 0).alias("bucket"), "size"), "bucket"), "bucket-members")
    fame = members.groupBy("item").agg(F.sum(F.log("size")).alias("fame"))
    members = stored(members.join(fame, "item").withColumn("team", F.col("item")), "bucket-members")
    largest = members.agg(F.max("size")).first()[0]
    teams, compared, before = None, 0, 0
    while largest and compared < largest:
        about = [name for name in members.columns if name == "about"]
        if compared == 0:
            hubs = members.groupBy("bucket").agg(F.max(F.struct("fame", "item", "team", *about)).alias("hub")).select(
                (F.col("bucket") + 0).alias("bucket"), F.col("hub.item").alias("hub"), F.col("hub.team").alias("hub_team"), *[F.col("hub.about").alias("hub_about") for _ in about]
            )
            compared = 1
        else:
            # Items below `before` have met their whole buckets in an earlier turn.
            before, compared = compared if compared > 1 else 0, compared * 8
            place = F.abs(F.xxhash64("bucket", "item") % 1_000_003) / 1_000_003 * F.col("size")
            hubs = members.where((place >= before) & ((place < compared) | F.lit(compared >= largest))).select(
                "bucket", F.col("item").alias("hub"), F.col("team").alias("hub_team"), *[F.col("about").alias("hub_about") for _ in about]
            )
        apart = F.col("team") != F.col("hub_team")
        if about:
            apart &= fits(F.col("about"), F.col("hub_about"))
        pairs = (
            members.join(hubs, "bucket")
            .where(apart)
            .select(F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b"))
            .distinct()
        )
        found = stored(similar(pairs).select("a", "b"), "similar-pairs")
        # Without new links the teams stay as they are.
        if teams is None or not found.isEmpty():
            teams = components(found) if teams is None else _merged(teams, found)
            renamed = members.drop("team").join(teams, "item", "left").withColumn("team", F.coalesce("team", "item"))
            members = stored(_mixed(renamed), "bucket-members")
        if finer and compared == 1:
            rest = members.select("item", "team").distinct()
            members = stored(_mixed(finer(rest.select("item")).join(rest, "item")), "bucket-members")
        largest = members.agg(F.max("size")).first()[0]
    return teams if teams is not None else members.select("item", "team")
