"""Graph export: components against a union-find brute force, edges and triples on small data."""

import glob
import hashlib
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from veiled_orders.operators import graph
from veiled_orders.sources.raw import RawLayer, from_rows
from tests.support import most_counted


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(members, key=lambda s: s.encode()) for members in groups.values() for n in members}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("hub", f"leaf{i}") for i in range(30)]
    other = [("z", "y"), ("y", "x"), ("é", "z")]
    edges = chain + star + other + [("n005", "n005")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == union_find_components(edges)


def test_size_estimates_stay_those_of_the_files(spark, capsys):
    """Joins multiply estimates, so rounds that built on each other's would end in endless numbers."""
    chain = spark.range(3000).selectExpr("id as src", "id + 1 as dst")
    components = graph.connected_components(chain)
    components.explain("cost")
    printed = capsys.readouterr().out
    assert "sizeInBytes" in printed and "E+" not in printed
    assert [tuple(r) for r in components.groupBy("component").count().collect()] == [(0, 3001)]


def test_entity_components_match_brute_force(spark, sf001):
    raw = RawLayer(spark, sf001)
    edges = graph.relationship_edges(raw, "s", include_locations=False)
    pairs = [(r.src, r.dst) for r in edges.collect()]
    got = {r.node: r.component for r in graph.entity_graph_components(raw, "s").collect()}
    assert got == union_find_components(pairs)


def test_edges_use_only_pseudonyms(spark, sf001):
    raw = RawLayer(spark, sf001)
    edges = graph.relationship_edges(raw, "s").unionByName(graph.storefront_edges(raw, "s"))
    raw_ids = {r[0] for r in raw["shop_orders"].select("order_id").where("order_id is not null").collect()}
    nodes = {n for r in edges.collect() for n in (r.src, r.dst)}
    assert not any(part in raw_ids for n in nodes for part in n.split("/"))
    predicates = {r.predicate for r in edges.select("predicate").distinct().collect()}
    assert predicates == {
        "eco:placedBy", "eco:contains", "eco:includes", "eco:soldBy", "eco:paidWith", "eco:hasReview",
        "eco:belongsToCategory", "eco:locatedIn", "eco:operatesIn", "shop:buys", "shop:contains", "shop:reviews",
    }


def test_triples_cover_the_nine_classes(spark, sf001):
    triples = graph.entity_triples(RawLayer(spark, sf001), "s")
    classes = {r.object for r in triples.where("predicate = 'rdf:type'").select("object").distinct().collect()}
    assert classes == {f"eco:{c}" for c in (
        "Customer", "Seller", "Product", "ProductCategory", "Order", "OrderItem", "Payment", "Review", "Geolocation")}
    assert triples.where("object is null").count() == 0
    assert triples.count() == triples.distinct().count()


def test_places_share_the_node_of_their_zip(spark):
    points = [(7, Decimal("-23.59"), Decimal("-0.04"), "São ", "SP"), (7, Decimal("-23.51"), Decimal("4"), "São ", None), (None, None, None, None, "RJ")]
    found = {tuple(r) for r in graph.geolocation_triples(from_rows(spark, points * 2, "geolocation"), "salt").collect()}
    seven, none = ("Geolocation/" + hashlib.sha256(f"{z}salt".encode()).hexdigest() for z in ("7", ""))
    assert found == {
        (seven, "rdf:type", "eco:Geolocation", None), (seven, "eco:geoLat", "-23.5", "xsd:decimal"), (seven, "eco:geoLng", "0.0", "xsd:decimal"),
        (seven, "eco:geoLng", "4.0", "xsd:decimal"), (seven, "eco:geoCity", "São ", "xsd:string"), (seven, "eco:geoState", "SP", "xsd:string"),
        (none, "rdf:type", "eco:Geolocation", None), (none, "eco:geoState", "RJ", "xsd:string"),
    }


def test_components_shuffle_and_store_numbers_instead_of_names(spark, monkeypatch, scratch):
    """Long names are written once per node, not with every edge and round."""
    monkeypatch.setattr(graph, "checkpoint_root", lambda _: scratch)
    named = F.concat(F.lit("Order/"), F.sha2(F.col("id").cast("string"), 256))
    edges = spark.range(2000).select(named.alias("src"), F.lead(named).over(Window.orderBy("id")).alias("dst"))
    assert graph.connected_components(edges).select("component").distinct().count() == 1
    stored = [spark.read.parquet(path) for path in glob.glob(f"{scratch}/components-*/*")]
    texts = [rows for rows in stored if "string" in dict(rows.dtypes).values()]
    assert len(stored) > 5 and sum(rows.count() for rows in texts) == 2001  # each node, and the one component


def test_components_are_right_when_two_nodes_get_the_same_number(spark, monkeypatch):
    """The hash is replaced by one that can't tell some nodes apart with the first seed."""
    whole = F.xxhash64

    def weak(node, *seed):
        return F.when(seed[0] == 0, F.length(node).cast("long")).otherwise(whole(node, *seed))

    monkeypatch.setattr(graph.F, "xxhash64", weak)
    edges = [("a", "bb"), ("c", "ddd"), ("eeee", "eeee")]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"a": "a", "bb": "a", "c": "c", "ddd": "c", "eeee": "eeee"}


def test_only_repeated_nodes_have_their_triples_shuffled(spark, sf001):
    raw = RawLayer(spark, sf001)
    triples = graph.entity_triples(raw, "s", include_locations=False)
    assert triples.count() == triples.distinct().count()
    assert most_counted(triples, "shuffleRecordsWritten") < triples.count() / 3


def test_packed_nodes_are_short_and_keep_names_and_order(spark):
    """Components are found on packed nodes, so these must stand for the names and sort as they do."""
    ids = spark.createDataFrame([(i, str(i), "" if i % 3 else "1") for i in range(40)], "id long, text string, seq string")
    digest = F.sha2("text", 256)
    rows = []
    for cls in graph._CLASSES:
        parts = [F.concat(F.lit("é"), "text")] if cls == "ProductCategory" else [digest, F.col("seq")] if cls in graph._NUMBERED else [digest]
        packed = ids.select(graph._node(cls, *parts).alias("name"), graph._packed_node(cls, *parts).alias("packed"))
        rows += packed.select("name", "packed", graph._unpacked("packed").alias("unpacked")).collect()
    assert all(r.unpacked == r.name for r in rows)
    assert [r.name for r in sorted(rows, key=lambda r: bytes(r.packed))] == sorted((r.name for r in rows), key=str.encode)
    assert 2 * sum(len(r.packed) for r in rows) < sum(len(r.name.encode()) for r in rows)
