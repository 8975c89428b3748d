"""Street-network profile tables over deduplicated ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.numbers import percent, round_half_even

OVERVIEW_METRICS = [
    "raw_records_before_deduplication", "records_after_deduplication", "duplicated_ids_removed",
    "unique_highway_types", "named_roads_percent", "maxspeed_available_percent",
    "lanes_available_percent", "oneway_roads_percent", "avg_node_count_per_way",
    "avg_estimated_speed_kmh", "avg_lanes",
]


def _share(flag: str):
    return round_half_even(F.avg(F.col(flag).cast("double")) * F.lit(100.0), 2)


def network_overview(raw_ways: DataFrame, ways: DataFrame) -> DataFrame:
    """Eleven metrics as ``(metric, value)`` rows; ``ways`` carry text-based flags."""
    raw = raw_ways.agg(F.count(F.lit(1)).cast("double").alias("raw_records_before_deduplication"))
    stats = ways.agg(
        F.count(F.lit(1)).cast("double").alias("records_after_deduplication"),
        F.count_distinct("highway").cast("double").alias("unique_highway_types"),
        _share("has_name").alias("named_roads_percent"),
        _share("has_maxspeed").alias("maxspeed_available_percent"),
        _share("has_lanes").alias("lanes_available_percent"),
        _share("oneway").alias("oneway_roads_percent"),
        round_half_even(F.avg("node_count"), 2).alias("avg_node_count_per_way"),
        round_half_even(F.avg("estimated_speed_kmh"), 2).alias("avg_estimated_speed_kmh"),
        round_half_even(F.avg("lanes"), 2).alias("avg_lanes"),
    )
    wide = raw.crossJoin(stats).withColumn(
        "duplicated_ids_removed",
        F.col("raw_records_before_deduplication") - F.col("records_after_deduplication"))
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(i).alias("i"))
        for i, m in enumerate(OVERVIEW_METRICS)])).alias("r")).select("r.*")
    return stacked.drop("i")


def highway_class_counts(ways: DataFrame) -> DataFrame:
    """Ways per class, NULL class kept."""
    return ways.groupBy("highway").agg(F.count(F.lit(1)).alias("count"))


def completeness_patterns(ways: DataFrame) -> DataFrame:
    return ways.groupBy("has_name", "has_maxspeed", "has_lanes").agg(F.count(F.lit(1)).alias("count"))


def _by_class_order(count_col: str):
    return [F.col(count_col).desc(), F.col("highway").asc()]


def highway_distribution(ways: DataFrame) -> DataFrame:
    """Ways per non-NULL class with their share of all ways (NULL class in the denominator)."""
    total = ways.agg(F.count(F.lit(1)).alias("_total"))
    counts = ways.where(F.col("highway").isNotNull()).groupBy("highway").agg(F.count(F.lit(1)).alias("count"))
    return (counts.crossJoin(F.broadcast(total))
            .select("highway", "count", percent(F.col("count"), F.col("_total")).alias("percent"))
            .orderBy(*_by_class_order("count")))


def attribute_completeness(ways: DataFrame) -> DataFrame:
    """Available and missing counts and share for name, maxspeed, lanes; oneway always complete."""
    agg = ways.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if("has_name").alias("name"), F.count_if("has_maxspeed").alias("maxspeed"),
                   F.count_if("has_lanes").alias("lanes"))
    rows = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("available_count"),
                     (F.col("n") - F.col(a)).alias("missing_count"),
                     percent(F.col(a), F.col("n")).alias("available_percent"), F.lit(i).alias("i"))
            for i, a in enumerate(["name", "maxspeed", "lanes"])]
    rows.append(F.struct(F.lit("oneway").alias("attribute"), F.col("n").alias("available_count"),
                         F.lit(0).cast("long").alias("missing_count"),
                         F.lit(100.0).alias("available_percent"), F.lit(3).alias("i")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*").drop("i")


def _stats_by_class(ways: DataFrame, column: str) -> DataFrame:
    return (ways.where(F.col("highway").isNotNull()).groupBy("highway").agg(
        F.count(F.lit(1)).alias("count"), round_half_even(F.avg(column), 2).alias("mean"),
        F.min(column).alias("min"), F.max(column).alias("max"))
        .orderBy(*_by_class_order("count")))


def speed_by_highway(ways: DataFrame) -> DataFrame:
    return _stats_by_class(ways, "estimated_speed_kmh")


def lanes_by_highway(ways: DataFrame) -> DataFrame:
    return _stats_by_class(ways, "lanes")


def oneway_by_highway(ways: DataFrame) -> DataFrame:
    return (ways.where(F.col("highway").isNotNull()).groupBy("highway").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("oneway").alias("oneway_count"))
        .withColumn("oneway_percent", percent(F.col("oneway_count"), F.col("total")))
        .orderBy(*_by_class_order("total")))


def missing_attribute_examples(ways: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` smallest-id ways lacking a name, maxspeed or lanes."""
    missing = ways.where(~(F.col("has_name") & F.col("has_maxspeed") & F.col("has_lanes")))
    return missing.orderBy("id").limit(n).select(
        "id", "highway", "name", "maxspeed_raw", "lanes_raw", "estimated_speed_kmh", "lanes",
        "oneway", "node_count")
