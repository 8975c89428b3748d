"""Way attribute rules and the profile's recomputed presence flags."""

from roadflow.operators import osm, profile

SCHEMA = ("response_id long, element_type string, element_id long, lat double, lon double, "
          "nodes array<long>, tags map<string,string>")


def _way(i, tags, resp=1, nodes=(1, 2)):
    return (resp, "way", i, None, None, list(nodes), tags)


def test_way_attribute_rules(spark):
    rows = [_way(1, {"highway": "primary", "maxspeed": "50;70", "lanes": "2;3", "oneway": "YES"}),
            _way(2, {"highway": "primary", "maxspeed": "PL:urban", "oneway": "-1"}),
            _way(3, {"highway": "tertiary", "maxspeed": "30 mph", "lanes": "many", "oneway": " 1 "}),
            _way(4, {"highway": "motorway", "lanes": "4", "oneway": "no"}),
            _way(5, {"highway": "primary_link"}),
            _way(6, None, nodes=(1 << 40, (1 << 40) + 1)),
            _way(7, {"highway": "residential", "maxspeed": "", "name": "  "})]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r for r in osm.way_attributes(df).collect()}
    assert [(got[i].estimated_speed_kmh, got[i].lanes, got[i].oneway) for i in range(1, 6)] == [
        (50.0, 2, True), (60.0, 1, False), (30.0, 1, True), (100.0, 4, False), (30.0, 1, False)]
    assert got[6].highway is None and got[6].nodes == [1 << 40, (1 << 40) + 1] and got[6].node_count == 2
    assert got[7].has_maxspeed is True and got[7].has_name is False
    flagged = {r.id: r for r in osm.ways_with_text_flags(osm.way_attributes(df)).collect()}
    assert flagged[7].has_maxspeed is False


def test_dedup_keeps_newest_response(spark):
    rows = [_way(1, {"highway": "primary"}, resp=1), _way(1, {"highway": "secondary"}, resp=2),
            _way(1, {"highway": "secondary"}, resp=2)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = osm.dedup_ways(osm.way_attributes(df, keep_response=True)).collect()
    assert [(r.id, r.highway) for r in out] == [(1, "secondary")]


def test_distribution_counts_null_class_in_denominator(spark):
    rows = [_way(1, {"highway": "primary"}), _way(2, {"highway": "primary"}), _way(3, {"name": "x"})]
    ways = osm.ways_with_text_flags(osm.dedup_ways(osm.way_attributes(spark.createDataFrame(rows, SCHEMA), True)))
    dist = profile.highway_distribution(ways).collect()
    assert [(r["highway"], r["count"], r["percent"]) for r in dist] == [("primary", 2, 66.67)]
    comp = {r.attribute: r for r in profile.attribute_completeness(ways).collect()}
    assert comp["oneway"].available_percent == 100.0 and comp["name"].available_count == 1
