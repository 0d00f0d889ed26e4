"""Export of de-identified entities and relationships as graph tables.

Nodes are named ``Class/<pseudonym>``: an order item or a payment appends its sequence number to
its order's pseudonym, a category uses its (non-personal) name, and a geolocation uses the hash
of its zip prefix. Only de-identified values appear.

Two relationship vocabularies are supported: the marketplace ontology (``eco:`` predicates,
nine relationships) and the coarser storefront model (``shop:`` predicates, three).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veiled_orders.functions import hash_id, id_key
from veiled_orders.operators.deidentify import deidentified_views, deidentify_geolocation
from veiled_orders.operators.joins import broadcast_if_small
from veiled_orders.storage import COMPRESSION, checkpoint_root


def _node(cls: str, *parts: Column) -> Column:
    """``cls/part1/part2...``"""
    pieces = [F.lit(cls)]
    for part in parts:
        pieces += [F.lit("/"), part]
    return F.concat(*pieces)


#: Classes whose nodes end in a sequence number, and all classes in the order of their names.
_NUMBERED = ("OrderItem", "Payment")
_CLASSES = ("Customer", "Order", "OrderItem", "Payment", "Product", "ProductCategory", "Review", "Seller")


def _packed_node(cls: str, *parts: Column) -> Column:
    """The node that :func:`_node` names, in less than half the bytes, which have the same order.

    A byte stands for the class and 32 bytes for the pseudonym's hex digits; the rest follows as text.
    """
    first = parts[0].cast("binary") if cls == "ProductCategory" else F.unhex(parts[0])
    return F.concat(F.lit(bytes([_CLASSES.index(cls)])), first, *[part.cast("binary") for part in parts[1:]])


def _unpacked(node: str) -> Column:
    """The name of a node from :func:`_packed_node`."""

    def name(cls: str) -> Column:
        if cls == "ProductCategory":
            return _node(cls, F.expr(f"substring({node}, 2)").cast("string"))
        digest = F.lower(F.hex(F.substring(node, 2, 32)))
        return _node(cls, digest, F.expr(f"substring({node}, 34)").cast("string")) if cls in _NUMBERED else _node(cls, digest)

    of_class = [F.when(F.substring(node, 1, 1) == F.lit(bytes([i])), name(cls)) for i, cls in enumerate(_CLASSES)]
    return F.coalesce(*of_class)


def _seq(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _edges(df: DataFrame, src: Column, predicate: str, dst: Column) -> DataFrame:
    return df.select(src.alias("src"), F.lit(predicate).alias("predicate"), dst.alias("dst"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def relationship_edges(raw: Mapping[str, DataFrame], salt: str, include_locations: bool = True) -> DataFrame:
    """The nine ontology relationships as distinct (src, predicate, dst) rows.

    The two location edges link a customer or seller to the Geolocation node of its zip prefix
    when that prefix occurs in the geolocation table. They reveal who shares a prefix, so they
    can be left out with ``include_locations=False``.
    """
    return _relationships(raw, salt, include_locations).distinct()


def _relationships(
    raw: Mapping[str, DataFrame], salt: str, include_locations: bool, node: Callable[..., Column] = _node
) -> DataFrame:
    """The rows of :func:`relationship_edges`, some of them more than once, with ends made by ``node``.

    The three relationships of an item come from one row, so that its node meets itself before a shuffle.
    """
    def h(c: str) -> Column:
        return hash_id(c, salt)

    orders, items = raw["shop_orders"], raw["order_items"]
    order = node("Order", h("order_id"))
    item = node("OrderItem", h("order_id"), _seq("order_item_id"))
    of_item = [
        (order, "eco:contains", item),
        (item, "eco:includes", node("Product", h("product_id"))),
        (item, "eco:soldBy", node("Seller", h("seller_id"))),
    ]
    frames = [
        _edges(orders, order, "eco:placedBy", node("Customer", h("customer_id"))),
        items.select(F.inline(F.array(*[F.struct(a.alias("src"), F.lit(p).alias("predicate"), b.alias("dst")) for a, p, b in of_item]))),
        _edges(raw["order_payments"], order, "eco:paidWith", node("Payment", h("order_id"), _seq("payment_sequential"))),
        _edges(raw["order_reviews"], order, "eco:hasReview", node("Review", h("review_id"))),
        _edges(
            raw["products"].where(F.col("product_category_name").isNotNull()),
            node("Product", h("product_id")),
            "eco:belongsToCategory",
            node("ProductCategory", F.col("product_category_name")),
        ),
    ]
    if include_locations:
        zips = raw["geolocation"].select(F.col("geolocation_zip_code_prefix").alias("zip")).where(
            F.col("zip").isNotNull()
        ).distinct()

        def geo(c: str) -> Column:
            return _node("Geolocation", hash_id(F.col(c).cast("string"), salt))

        for table, id_col, zip_col, predicate, cls in (
            ("customers", "customer_id", "customer_zip_code_prefix", "eco:locatedIn", "Customer"),
            ("sellers", "seller_id", "seller_zip_code_prefix", "eco:operatesIn", "Seller"),
        ):
            located = raw[table].select(id_col, F.col(zip_col).alias("zip")).join(zips, "zip", "left_semi")
            frames.append(_edges(located, _node(cls, h(id_col)), predicate, geo("zip")))
    return _union(frames)


def storefront_edges(raw: Mapping[str, DataFrame], salt: str) -> DataFrame:
    """The three storefront relationships as distinct (src, predicate, dst) rows.

    ``shop:reviews`` links the customer of an order row to every review of that order; both
    sides are reduced to distinct (order key, node) pairs before they meet.
    """
    def h(c: str) -> Column:
        return hash_id(c, salt)

    orders, items, reviews = raw["shop_orders"], raw["order_items"], raw["order_reviews"]
    buyers = orders.select(id_key("order_id").alias("order_key"), _node("Customer", h("customer_id")).alias("src")).distinct()
    reviewed = reviews.select(id_key("order_id").alias("order_key"), _node("Review", h("review_id")).alias("dst")).distinct()
    return _union(
        [
            _edges(orders, _node("Customer", h("customer_id")), "shop:buys", _node("Order", h("order_id"))),
            _edges(items, _node("Order", h("order_id")), "shop:contains", _node("Product", h("product_id"))),
            buyers.join(reviewed, "order_key").select("src", F.lit("shop:reviews").alias("predicate"), "dst"),
        ]
    ).distinct()


_XSD = {
    T.StringType: "xsd:string",
    T.IntegerType: "xsd:integer",
    T.LongType: "xsd:integer",
    T.BooleanType: "xsd:boolean",
    T.DateType: "xsd:date",
    T.DecimalType: "xsd:decimal",
    T.DoubleType: "xsd:double",
}


#: Places by which rows of repeated nodes are told from the others; more nodes than places cost time only.
REPEATED_PLACES = 1 << 22


def _triples(df: DataFrame, subject: Column, cls: str, attributes: list[str]) -> DataFrame:
    """One rdf:type triple per row and one triple per non-NULL attribute, via one unpivot."""
    types = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(
        subject.alias("subject"),
        F.explode(
            F.array(
                F.struct(F.lit("rdf:type").alias("predicate"), F.lit("eco:" + cls).alias("object"), F.lit("rdfs:Class").alias("datatype")),
                *[
                    F.struct(
                        F.lit("eco:" + a).alias("predicate"),
                        F.col(a).cast("string").alias("object"),
                        F.lit(_XSD.get(type(types[a]), "xsd:string")).alias("datatype"),
                    )
                    for a in attributes
                ],
            )
        ).alias("t"),
    )
    return stacked.select("subject", "t.predicate", "t.object", "t.datatype").where(F.col("object").isNotNull())


def entity_triples(raw: Mapping[str, DataFrame], salt: str, include_locations: bool = True) -> DataFrame:
    """Instances of the nine ontology classes as distinct (subject, predicate, object, datatype).

    Attributes are the de-identified view columns (hashes, bands, months, flags); the node
    names follow the same rules as :func:`relationship_edges`.

    Only rows that may share their node with another row can repeat a triple, so only theirs are shuffled
    and made distinct. They are found by hashes of the nodes.
    """
    v = deidentified_views(raw, salt)
    item_node = _node("OrderItem", F.col("order_id_hash"), _seq("order_item_id"))
    pay_node = _node("Payment", F.col("order_id_hash"), _seq("payment_sequential"))

    def attrs(df: DataFrame, drop: tuple[str, ...]) -> list[str]:
        return [c for c in df.columns if c not in drop]

    entities = [
        (v["customers"], _node("Customer", F.col("customer_id_hash")), "Customer", attrs(v["customers"], ("customer_id_hash",))),
        (v["sellers"], _node("Seller", F.col("seller_id_hash")), "Seller", attrs(v["sellers"], ("seller_id_hash",))),
        (v["products"], _node("Product", F.col("product_id_hash")), "Product", attrs(v["products"], ("product_id_hash",))),
        (
            v["product_category_translation"].where(F.col("product_category_name").isNotNull()),
            _node("ProductCategory", F.col("product_category_name")),
            "ProductCategory",
            ["product_category_name", "product_category_name_english"],
        ),
        (v["orders"], _node("Order", F.col("order_id_hash")), "Order", attrs(v["orders"], ("order_id_hash",))),
        (v["order_items"], item_node, "OrderItem", attrs(v["order_items"], ("order_id_hash",))),
        (v["order_payments"], pay_node, "Payment", attrs(v["order_payments"], ("order_id_hash",))),
        (v["order_reviews"], _node("Review", F.col("review_id_hash")), "Review", attrs(v["order_reviews"], ("review_id_hash",))),
    ]
    if include_locations:
        geo = raw["geolocation"].where(F.col("geolocation_zip_code_prefix").isNotNull())
        node = _node("Geolocation", hash_id(F.col("geolocation_zip_code_prefix").cast("string"), salt))
        located = deidentify_geolocation(geo.withColumn("_node", node), keep=("_node",))
        entities.append(
            (located, F.col("_node"), "Geolocation", ["geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"])
        )
    marks = _union([rows.select(F.xxhash64(subject).alias("mark")) for rows, subject, _, _ in entities])
    repeated = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = F.broadcast(repeated.select(F.pmod("mark", F.lit(REPEATED_PLACES)).alias("place")).distinct())  # REPEATED_PLACES rows at most

    def triples(how: str) -> DataFrame:
        def picked(rows: DataFrame, subject: Column) -> DataFrame:
            return rows.join(places, F.pmod(F.xxhash64(subject), F.lit(REPEATED_PLACES)) == F.col("place"), how)

        return _union([_triples(picked(rows, subject), subject, cls, attributes) for rows, subject, cls, attributes in entities])

    return triples("left_anti").unionByName(triples("left_semi").distinct())


def geolocation_triples(geolocation: DataFrame, salt: str) -> DataFrame:
    """Geolocation rows as distinct triples of the ontology's Geolocation class, one node per zip prefix.

    Prefixes are hashed (NULL as '') and coordinates truncated toward zero to one decimal. The points
    of a prefix share its node, which shows who lives close together, so this export is a job of
    its own, for callers that choose it.
    """
    node = _node("Geolocation", hash_id(F.col("geolocation_zip_code_prefix").cast("string"), salt))
    points = deidentify_geolocation(geolocation.withColumn("node", node), keep=("node",)).distinct()

    def triple(predicate: str, value: Column, datatype: str | None) -> Column:
        return F.struct(F.lit(predicate).alias("predicate"), value.alias("object"), F.lit(datatype).cast("string").alias("datatype"))

    triples = F.array(
        triple("rdf:type", F.lit("eco:Geolocation"), None),
        triple("eco:geoLat", F.col("geolocation_lat").cast("string"), "xsd:decimal"),
        triple("eco:geoLng", F.col("geolocation_lng").cast("string"), "xsd:decimal"),
        triple("eco:geoCity", F.col("geolocation_city"), "xsd:string"),
        triple("eco:geoState", F.col("geolocation_state"), "xsd:string"),
    )
    exploded = points.select(F.col("node").alias("subject"), F.explode(triples).alias("t"))
    return exploded.select("subject", "t.predicate", "t.object", "t.datatype").where(F.col("object").isNotNull()).distinct()


def _flip(turn: int) -> Column:
    """Bits to flip in the numbers of nodes for another order each turn: multiples of the golden ratio lie far apart."""
    return F.lit((turn * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63))


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) rows of any one type.

    Output: one row per node with ``component``, the smallest node of its component (for
    strings, in UTF-8 byte order). Rows with a NULL end are no edges; a node may link to itself.
    ``edges`` is read twice and must give the same rows each time.

    Nodes that aren't longs are numbered by a hash with ``seed``, so that only numbers are shuffled
    and stored until the end. Should two nodes get the same number, all is done again with the next
    seed.

    The graph is contracted round by round. Every node joins the first of its neighbours in the
    round's order, or stays if it comes first itself; edges are then redrawn between what remains,
    and edges inside a merged node vanish. Each round has another order, so chains shrink by a constant
    factor as stars do, and the loop ends when no edge is left. Then the merges are followed
    back, last round first. A hub's neighbours are reduced before the shuffle.

    What a round finds is stored in the shared folder and read again, so that executors may be lost
    and Spark plans each round by the size of its files. Rounds shrink, so all of them together take
    a small multiple of the numbered edges.
    """
    spark = edges.sparkSession
    base = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", COMPRESSION).parquet(f"{base}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{base}/{name}")

    def number(node: str) -> Column:
        return F.col(node) if isinstance(edges.schema["src"].dataType, T.LongType) else F.xxhash64(node, F.lit(seed))

    given = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = given.select(number("src").alias("a"), number("dst").alias("b")).where("a != b")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merges: list[DataFrame] = []
    while links.take(1):
        flip = _flip(len(merges))
        ends = [F.struct(F.col(id).alias("id"), F.col(other).bitwiseXOR(flip).alias("place")) for id, other in ("ab", "ba")]
        nearest = links.select(F.inline(F.array(*ends))).groupBy("id").agg(F.min("place").alias("first"))
        merged = nearest.select("id", F.least("first", F.col("id").bitwiseXOR(flip)).bitwiseXOR(flip).alias("into"))
        merged = stored(merged, f"merged-{len(merges)}")
        merges.append(merged)
        redrawn = links.join(merged.select(F.col("id").alias("a"), F.col("into").alias("x")), "a")
        redrawn = redrawn.join(merged.select(F.col("id").alias("b"), F.col("into").alias("y")), "b").where("x != y")
        links = stored(redrawn.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), f"links-{len(merges)}")

    found = spark.createDataFrame([], "id long, root long")
    for turn, merged in reversed(list(enumerate(merges))):
        # What remained after the round: part of a later merge, or a whole component.
        after = merged.join(found.withColumnRenamed("id", "into"), "into", "left") if turn < len(merges) - 1 else merged.withColumn("root", F.col("into"))
        found = stored(after.select("id", F.coalesce("root", "into").alias("root")), f"found-{turn}")

    nodes = given.select(F.explode(F.array("src", "dst")).alias("node")).select(number("node").alias("id"), "node")
    nodes = nodes.groupBy("id").agg(F.min("node").alias("node"), (F.min("node") != F.max("node")).alias("mixed"))
    nodes = stored(nodes.join(found, "id", "left").select("node", F.coalesce("root", "id").alias("root"), "mixed"), "nodes")
    if nodes.where("mixed").take(1):
        return connected_components(edges, seed + 1)
    smallest = stored(nodes.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return nodes.join(broadcast_if_small(smallest), "root").select("node", "component")


def entity_graph_components(raw: Mapping[str, DataFrame], salt: str) -> DataFrame:
    """Components of the relationship graph without the two location edges."""
    found = connected_components(_relationships(raw, salt, include_locations=False, node=_packed_node))
    return found.select(_unpacked("node").alias("node"), _unpacked("component").alias("component"))
