"""Identity resolution for ids and display names. Silver keys assets by id and gold by name, and they often disagree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.times import epoch_hour
from tickloom.operators.selection import filter_priced, filter_timestamped
from tickloom.operators.series import SEGMENT_COLUMN, SegmentedSeries
from tickloom.sources.scratch import materialize


def build_name_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each id's name and symbol, with one numbered version per validity period.

    Runs of ticks with the same name and symbol are detected within each segment. A run that continues from the
    previous segment is assigned the same version, which merges the two.
    """
    series = SegmentedSeries(
        filter_timestamped(silver)
        .filter(col("name").isNotNull())
        .select("id", "last_updated", "name", "symbol")
    )
    label = struct("name", "symbol")
    event_time = col("last_updated")
    runs = materialize(
        series.rows.withColumn("renamed", label != lag(label).over(series.within))
        .withColumn("next_tick", lead(event_time).over(series.within))
        .withColumn("run", count_if("renamed").over(series.within))
        .groupBy(*series.segment_key, "run", "name", "symbol")
        .agg(
            F.min(event_time).alias("valid_from"),
            max_by("next_tick", event_time).alias("next_tick"),
            count("*").alias("ticks"),
        )
    )
    segments = runs.groupBy(series.segment_key).agg(
        F.max("run").alias("renames"),
        min_by(label, "run").alias("opens_as"),
        max_by(label, "run").alias("closes_as"),
        F.min("valid_from").alias("opens_at"),
    )
    starts_new_version = ~col("opens_as").eqNullSafe(
        lag("closes_as").over(series.across)
    )
    segment_versions = segments.withColumn(
        "new_versions", col("renames") + starts_new_version.cast("long")
    ).select(
        "id",
        SEGMENT_COLUMN,
        (F.sum("new_versions").over(series.across) - col("renames")).alias(
            "first_version"
        ),
        lead("opens_at").over(series.across).alias("next_segment_at"),
    )
    return (
        runs.join(segment_versions, series.segment_key)
        .groupBy(
            "id", (col("first_version") + col("run")).alias("version"), "name", "symbol"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("next_tick", "next_segment_at"), SEGMENT_COLUMN).alias(
                "valid_to"
            ),
            F.sum("ticks").alias("ticks"),
        )
    )


def find_shared_names(silver: DataFrame) -> DataFrame:
    """Return names used by more than one id, with the number of hours whose mean combines multiple ids."""
    ticks = filter_priced(silver).filter(col("name").isNotNull())
    hourly_counts = ticks.groupBy(
        "name", "id", epoch_hour("last_updated").alias("hour")
    ).agg(count("*").alias("ticks"))
    shared_names = (
        hourly_counts.groupBy("name", "id")
        .agg(F.sum("ticks").alias("ticks"))
        .groupBy("name")
        .agg(sort_array(collect_list("id")).alias("ids"), F.sum("ticks").alias("ticks"))
        .filter(size("ids") > 1)
    )
    # Count via the ticks column so both branches need the same input and Spark can reuse one scan and shuffle.
    overlap_stats = (
        hourly_counts.groupBy("name", "hour")
        .agg(count_if(col("ticks") > 0).alias("ids_in_hour"))
        .groupBy("name")
        .agg(
            count("*").alias("hour_count"),
            count_if(col("ids_in_hour") > 1).alias("mixed_hours"),
        )
    )
    return shared_names.join(overlap_stats, "name")


def resolve_identity_groups(silver: DataFrame) -> DataFrame:
    """Assign each id to the group of ids linked to it by shared names, directly or transitively."""
    id_name_pairs = materialize(
        silver.filter((col("id") != "") & (col("name") != ""))
        .select("id", "name")
        .distinct()
    )

    # Linking each id to the minimum id of each of its names yields the same components as linking all pairs.
    name_owners = materialize(
        id_name_pairs.groupBy("name").agg(F.min("id").alias("owner"))
    )
    pairs_with_owner = id_name_pairs.join(name_owners, "name")
    roots = find_connected_components(pairs_with_owner.select("id", "owner")).toDF(
        "id", "root"
    )

    members = (
        pairs_with_owner.groupBy("id")
        .agg(count_if(col("id") == col("owner")).alias("names_owned"))
        .join(roots, "id", "left")
        .select("id", coalesce("root", "id").alias("group_id"), "names_owned")
    )
    members = materialize(members)
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_ids"), F.sum("names_owned").alias("group_names")
    )
    return members.join(materialize(group_sizes), "group_id").select(
        "id", "group_id", "group_ids", "group_names"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, pair every non-root node with its component's root (the minimum node).

    In each iteration, a node's *parent* is its minimum neighbor. The edge to the parent is redirected to the
    grandparent, which halves long paths, and every other edge is redirected to the parents of its endpoints. The edge
    count never grows. (See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019.)

    Parents are materialized before the join so that Spark can split the skewed partitions of high-degree nodes.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered_pairs = pairs.select(
            greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
        )
        return ordered_pairs.filter(col("high") != col("low")).distinct()

    edges = materialize(normalize_edges(edges))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low")))
        edges_with_parents = edges.join(parents.toDF("high", "high_parent"), "high")
        edges_with_parents = edges_with_parents.join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("high_parent")
        if edges_with_parents.filter(
            ~is_parent_edge | col("low_parent").isNotNull()
        ).isEmpty():
            return edges
        redirected_edges = edges_with_parents.select(
            when(is_parent_edge, col("high"))
            .otherwise(col("high_parent"))
            .alias("one"),
            coalesce("low_parent", "low").alias("other"),
        )
        edges = materialize(normalize_edges(redirected_edges))
