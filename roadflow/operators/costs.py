"""Street-name matching of graph edges to the road lookups, and the adjusted edge cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.factors import speed_factor
from roadflow.functions.text import road_key, split_names

COST_SOURCES = ["zdm_apr_and_speed", "zdm_apr", "zdm_speed", "osmnx_base"]


def _substrings(df: DataFrame, text: str, lengths: DataFrame) -> DataFrame:
    """Every substring of ``text`` whose length is one of ``lengths.l``, as column ``sub``."""
    pairs = df.join(F.broadcast(lengths), F.length(F.col(text)) >= F.col("l"))
    return pairs.select("*", F.explode(F.sequence(F.lit(1), F.length(F.col(text)) - F.col("l") + 1)).alias("i")) \
        .withColumn("sub", F.substring(F.col(text), F.col("i"), F.col("l"))).drop("i", "l")


def name_hits(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Candidate lookup rows per distinct normalised name ``nkey``.

    ``kind`` 0 is an exact hit (the name equals the stored key); 1 a substring
    hit (the normalised key inside the name, or the name inside it). Substring
    tests run as equi-joins on the substrings of the lengths that occur, so no
    pair of names and keys is ever enumerated.
    """
    keys = lookup.select("road_key", "value", "ord", road_key(F.col("road_key"), "route").alias("norm"))
    exact = names.join(keys, names["nkey"] == keys["road_key"]).select(
        "nkey", F.lit(0).alias("kind"), "ord", "road_key", "value")
    usable_names = names.where(F.col("nkey") != "")
    usable_keys = keys.where(F.col("norm") != "")
    key_lengths = usable_keys.select(F.length("norm").alias("l")).distinct()
    name_lengths = usable_names.select(F.length("nkey").alias("l")).distinct()
    key_in_name = _substrings(usable_names, "nkey", key_lengths).join(
        usable_keys, F.col("sub") == F.col("norm")).select("nkey", "ord", "road_key", "value")
    name_in_key = _substrings(usable_keys, "norm", name_lengths).join(
        usable_names, F.col("sub") == F.col("nkey")).select("nkey", "ord", "road_key", "value")
    partial = key_in_name.unionByName(name_in_key).distinct().withColumn("kind", F.lit(1))
    return exact.unionByName(partial.select("nkey", "kind", "ord", "road_key", "value"))


def match_names(edges: DataFrame, lookup: DataFrame, prefix: str) -> DataFrame:
    """Per distinct edge name array: the matched ``{prefix}_road_key`` and ``{prefix}_value``.

    Priority: first name position with a hit, exact before substring, then the
    lookup's ``ord`` in code-point order.
    """
    signatures = edges.select("name").where(F.col("name").isNotNull()).distinct()
    names = signatures.select("name", F.posexplode(split_names(F.col("name"))).alias("pos", "raw")) \
        .withColumn("nkey", road_key(F.col("raw"), "route"))
    hits = name_hits(names.select("nkey").distinct(), lookup)
    ranked = names.join(hits, "nkey").groupBy("name").agg(
        F.min_by(F.struct("road_key", "value"), F.struct("pos", "kind", "ord", "road_key")).alias("m"))
    return ranked.select("name", F.col("m.road_key").alias(f"{prefix}_road_key"),
                         F.col("m.value").alias(f"{prefix}_value"))


MATCHES = ["traffic_road_key", "traffic_value", "speed_road_key", "speed_value"]


def matched_edges(edges: DataFrame, traffic_lookup: DataFrame, speed_lookup: DataFrame) -> DataFrame:
    """The edges with their matched traffic and speed keys and values (NULL when unmatched)."""
    t = match_names(edges, traffic_lookup, "traffic")
    s = match_names(edges, speed_lookup, "speed")
    columns = edges.columns + MATCHES
    named = edges.where(F.col("name").isNotNull()).join(t, "name", "left").join(s, "name", "left").select(*columns)
    # Edges without a name match nothing; in the joins they would all be one key.
    types = dict(named.dtypes)
    unnamed = edges.where(F.col("name").isNull()).select("*", *(F.lit(None).cast(types[c]).alias(c) for c in MATCHES))
    return named.unionByName(unnamed)


def edge_name_matching(edges: DataFrame, traffic_lookup: DataFrame, speed_lookup: DataFrame) -> DataFrame:
    """Matched traffic and speed keys and values of every edge (NULL when unmatched)."""
    return matched_edges(edges, traffic_lookup, speed_lookup).select("u", "v", "key", *MATCHES)


def edge_costs(matched: DataFrame, weather: DataFrame) -> DataFrame:
    """Adjusted travel time per matched edge: ``travel_time * weather * max(traffic, speed factor)``.

    ``weather`` is the one-row worst-weather frame; ``cost_source`` names which
    lookups matched, even when the matched factor is 1.0.
    """
    joined = matched.crossJoin(F.broadcast(weather))
    speed_ok = F.col("speed_value").isNotNull() & (F.col("speed_value") > 0)
    measured = F.when(speed_ok, F.col("speed_value"))
    speed_key = F.when(speed_ok, F.col("speed_road_key"))
    out = joined.select(
        "u", "v", "key", "name", "highway", "length", "speed_kph", "travel_time", "weather_factor",
        F.coalesce("traffic_value", F.lit(1.0)).alias("traffic_factor"),
        speed_factor(F.col("speed_kph"), measured).alias("speed_factor"),
        measured.alias("measured_avg_speed_kmh"),
        F.col("traffic_road_key"), speed_key.alias("speed_road_key"))
    out = out.withColumn("traffic_speed_factor", F.greatest("traffic_factor", "speed_factor"))
    source = (F.when(F.col("traffic_road_key").isNotNull() & F.col("speed_road_key").isNotNull(), F.lit(COST_SOURCES[0]))
              .when(F.col("traffic_road_key").isNotNull(), F.lit(COST_SOURCES[1]))
              .when(F.col("speed_road_key").isNotNull(), F.lit(COST_SOURCES[2]))
              .otherwise(F.lit(COST_SOURCES[3])))
    return out.select(
        "u", "v", "key", "name", "highway", "length", "speed_kph", "travel_time", "weather_factor",
        "traffic_factor", "speed_factor", "traffic_speed_factor", "measured_avg_speed_kmh",
        "traffic_road_key", "speed_road_key", source.alias("cost_source"),
        (F.col("travel_time") * F.col("weather_factor") * F.col("traffic_speed_factor")).alias("cost_time_s"))
