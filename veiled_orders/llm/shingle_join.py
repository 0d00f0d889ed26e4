"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Texts are compared as sets of hashed five-word shingles. Two sets with at least 3/4 of their
union in common share a shingle among the first few of each, in any order that all sets use;
these few are a set's anchors. Sets that share an anchor and lie in the same or the next size
band form a tile. Within a tile, hashed bitmaps bound from above how much two sets can have in
common, and only pairs within the bound have their sorted arrays intersected. Shingles that many
documents share come last in the order, so they seldom become anchors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiled_orders.llm.batches import texts, worker_table
from veiled_orders.llm.leaders import first_groups, is_first, leader_pairs, shared_groups, with_leaders
from veiled_orders.operators.graph import connected_components
from veiled_orders.storage import checkpoint_root

WORDS = 5
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 8
#: Documents, chosen by a hash of their ids, that show which shingles are common. This only sets
#: the order of shingles: any order gives the same links.
SAMPLED_DOCUMENTS = 10_000
COMMON_SHINGLES = 200_000
#: Places of the filter that picks the texts to read again; more documents than places cost time only.
FILTER_PLACES = 1 << 26
REMEMBERED_WORDS = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BITS = [f"bits{i}" for i in range(BITMAP_WORDS)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's five-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words
    is one shingle; a text without words has none.
    """
    hashes = worker_table("hashes of words", _WordHashes)
    words = np.array(list(map(hashes.__getitem__, text.encode().lower().split())), np.uint64)
    if not len(words):
        return words
    if len(words) < WORDS:
        words = np.concatenate([np.full(WORDS - len(words), len(words), np.uint64), words])
    count = len(words) - WORDS + 1
    value = words[:count].copy()
    for k in range(1, WORDS):
        value = value * _MIX + words[k : k + count]
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    return np.unique(value)


def bitmap(values: np.ndarray) -> np.ndarray:
    """A set's bitmap: each member sets one bit."""
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[values % np.uint64(64 * BITMAP_WORDS)] = 1
    return np.packbits(bits).view(np.int64)


def wide_bitmap(values: np.ndarray) -> bytes:
    """A bitmap with at least as many bits as the set has members, a power of two, so that no set fills its own."""
    bits = max(64, 1 << (len(values) - 1).bit_length())
    marks = np.zeros(bits, np.uint8)
    marks[values % np.uint64(bits)] = 1
    return np.packbits(marks).tobytes()


def most_common_members(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """The most members that two sets can share, by their wide bitmaps; the longer one is folded to the other's length."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    short = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(bits.reshape(-1, short), axis=0) for bits in (x, y))
    alone_a, alone_b = int(np.bitwise_count(x & ~y).sum()), int(np.bitwise_count(y & ~x).sum())
    return min(size_a - alone_a, size_b - alone_b)


def anchors(values: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's anchors, and how many of them also serve against larger sets."""
    if len(common):
        place = np.minimum(np.searchsorted(common, values), len(common) - 1)
        late = common[place] == values
        values = np.concatenate([values[~late], values[late]])
    size = len(values)
    return values[: size - (3 * size + 3) // 4 + 1], size - (6 * size + 6) // 7 + 1


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that at least two sampled texts share, sorted; the most frequent if there are too many."""
    total = documents.count()
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(max(1, total // SAMPLED_DOCUMENTS))) == 0

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text).view(np.int64))], names=["shingle"])

    counted = texts(documents).where(share).select("text").distinct().mapInArrow(members, "shingle long").groupBy("shingle").count()
    kept = counted.where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(kept.toArrow()["shingle"].to_numpy().view(np.uint64))


def _profiles(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """Per document its set's key, size and bitmap, and the anchors where a task first meets the set."""
    shipped = documents.sparkSession.sparkContext.broadcast(common)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    bits = ", ".join(f"{b} long" for b in _BITS)
    names = ["doc_id", "node", "size", *_BITS, "wide", "anchors", "homes"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, maps, wide, first, homes = [], [], [], [], [], []
            for text in batch.column(1):
                values = shingles(text.as_py())
                sizes.append(len(values))
                maps.append(bitmap(values))
                node = xxhash.xxh3_64_intdigest(values.tobytes()) - (1 << 63) if len(values) else None
                nodes.append(node)
                wide.append(wide_bitmap(values) if node is not None else None)
                if node is None or node in seen:
                    first.append(None)
                    homes.append(0)
                    continue
                if len(seen) < 200_000:
                    seen.add(node)
                own, home = anchors(values, shipped.value)
                first.append(own.view(np.int64))
                homes.append(home)
            columns = [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array(column) for column in np.array(maps, np.int64).reshape(-1, BITMAP_WORDS).T]
            columns += [pa.array(wide, pa.binary()), pa.array(first, pa.list_(pa.int64())), pa.array(homes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {id_type}, node long, size long, {bits}, wide binary, anchors array<long>, homes long"
    return texts(documents).select("doc_id", "text").mapInArrow(profile, schema)


def _may_link(a: str, b: str) -> Column:
    """Whether bit counts leave room for enough common members: a bit set on one side only is a member of that side only."""

    def most(x: str, y: str) -> Column:
        alone = sum(F.bit_count(F.col(f"{x}.{w}").bitwiseAND(F.bitwise_not(F.col(f"{y}.{w}")))) for w in _BITS)
        return F.col(f"{x}.size") - alone

    overlap = F.least(most(a, b), most(b, a))
    return 175 * overlap >= 75 * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _possible(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of nodes, with whether their wide bitmaps leave it ``possible`` that they link.

    The short bitmaps are full for long texts, whose sets would be the largest to fetch and compare.
    """

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns[2:]])
            possible = [175 * most_common_members(x, y, n, m) >= 75 * (n + m) for x, y, n, m in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(possible, pa.bool_())], names=["a", "b", "possible"])

    sided = pairs
    for side, bits, size in (("a", "x", "n"), ("b", "y", "m")):
        sided = sided.join(nodes.select(F.col("node").alias(side), F.col("wide").alias(bits), F.col("size").alias(size)), side)
    return sided.select("a", "b", "x", "y", "n", "m").mapInArrow(bounded, "a long, b long, possible boolean")


def _verified(documents: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of stored ``pairs`` (a, b) of nodes, those that link by the exact intersection of their sets."""
    spark = documents.sparkSession
    pairs = pairs.where("possible")
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_PLACES)) + 1  # blocks of places start at 1
    marks = nodes.join(wanted, "node", "left_semi").select(place.alias("place"))
    blocks = marks.groupBy(F.expr("bitmap_bucket_number(place)").alias("block")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
    chosen = np.zeros(FILTER_PLACES // 8 + 8192, np.uint8)
    for block, bits in blocks.collect():  # 4 KB for each 32,768 places
        chosen[(block - 1) * 4096 : (block - 1) * 4096 + len(bits)] |= np.frombuffer(bits, np.uint8)
    shipped = spark.sparkContext.broadcast(chosen)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy() - 1
            keep = np.flatnonzero(shipped.value[at // 8] >> (at % 8).astype(np.uint8) & 1)
            found = [shingles(text.as_py()) for text in batch.column(1).take(pa.array(keep))]
            found = [values for values in found if len(values)]
            keys = [xxhash.xxh3_64_intdigest(values.tobytes()) - (1 << 63) for values in found]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([v.tobytes() for v in found], pa.binary())], names=["node", "members"])

    members = texts(documents).select(place.alias("place"), "text").mapInArrow(sets, "node long, members binary")
    members = members.join(wanted, "node", "left_semi")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                link.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(link, pa.bool_()))

    sided = pairs.join(members.select(F.col("node").alias("a"), F.col("members").alias("x")), "a")
    sided = sided.join(members.select(F.col("node").alias("b"), F.col("members").alias("y")), "b")
    return sided.select("a", "b", "x", "y").mapInArrow(exact, "a long, b long").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Every document with its number of shingles and its near-duplicate class.

    Output, one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included. Two documents link when their sets have at
    least 3/4 of their union in common. NULL and empty texts have an empty set and link to
    nothing. Equal sets are one node from the start, however many documents have them.

    First each set is compared with a few leaders of the sets that share an anchor with it, which
    joins most of a large group of near copies; then all pairs in a tile that aren't joined yet.
    """
    spark = documents.sparkSession
    base = f"{checkpoint_root(spark)}/shingle-join-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    profiles = stored(_profiles(documents, _common_shingles(documents)), "profiles")
    nodes = profiles.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("size", *_BITS, "wide")])
    nodes = stored(nodes, "nodes")

    anchored = profiles.where("anchors IS NOT NULL").select("node", "homes", F.posexplode("anchors").alias("place", "anchor"))
    anchored = anchored.select("anchor", "node", "place", (F.col("place") < F.col("homes")).alias("home"))
    shared = stored(shared_groups(anchored, "anchor", "node"), "shared")  # most anchors are in one set only
    tiles = stored(with_leaders(shared, "anchor", "node", "place"), "tiles")

    a, b = (nodes.select(F.col("node").alias(side), F.struct("size", *_BITS).alias(f"of_{side}")) for side in "ab")
    first = leader_pairs(tiles, "node").join(a, "a").join(b, "b").where(_may_link("of_a", "of_b")).select("a", "b")
    links = stored(_verified(documents, nodes, stored(_possible(nodes, first), "first")), "links")
    joined = stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "joined")

    open_tiles = tiles.join(joined, "node", "left").select("anchor", "node", "place", "home", F.coalesce("component", "node").alias("component"))
    ends = [F.min("component").alias("low"), F.max("component").alias("high"), F.floor(F.log2(F.count("*"))).alias("scale")]
    mixed = open_tiles.groupBy("anchor").agg(*ends).where("low != high").select("anchor", "scale")
    open_tiles = stored(open_tiles.join(mixed, "anchor"), "open_tiles")
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(4 / 3))).cast("int").alias("band")
    profile = nodes.select("node", band, F.struct("size", *_BITS).alias("of"))
    firsts = first_groups(open_tiles, "anchor", "node", "place", "scale")
    open_tiles = open_tiles.join(profile, "node").join(firsts, ["node", "scale"])
    columns = ("node", "of", "place", "component", "firsts")
    small = open_tiles.where("home").select("anchor", F.explode(F.array("band", F.col("band") + 1)).alias("band"), *[F.col(c).alias(f"{c}_a") for c in columns])
    large = open_tiles.select("anchor", "band", *[F.col(c).alias(f"{c}_b") for c in columns])
    by_size = "component_a != component_b AND (of_a.size < of_b.size OR of_a.size = of_b.size AND node_a < node_b) AND 4 * of_a.size >= 3 * of_b.size"
    # A pair's first common anchor is in a tile, and before it in their order the sets have nothing in common.
    after = "175 * least(of_a.size - place_a, of_b.size - place_b) >= 75 * (of_a.size + of_b.size)"
    rest = small.join(large, ["anchor", "band"]).where(by_size).where(after).where(_may_link("of_a", "of_b")).where(is_first("anchor", "firsts_a", "firsts_b"))
    rest = rest.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    more = _verified(documents, nodes, stored(_possible(nodes, rest), "rest"))

    # What is joined already is one node for the links found last.
    for side, end in (("a", "src"), ("b", "dst")):
        more = more.join(joined.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
        more = more.withColumn(end, F.coalesce(f"of_{side}", side))
    last = connected_components(stored(more.select("src", "dst"), "last_links")).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    classes = nodes.select("node", "doc_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = classes.join(last, "component", "left").select("node", "doc_id", F.coalesce("whole", "component").alias("component"))
    smallest_id = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(smallest_id, "component").select("node", "component_id")
    return profiles.select("doc_id", "node", F.col("size").alias("n_shingles")).join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )

