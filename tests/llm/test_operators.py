"""Corpus operators on small rows made up for these tests, against brute force and the tokenizer libraries."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from veiled_orders.llm import (
    byte_tokens, exact_dedup, leaders, packing, pieces, queries, sharding, shingle_join, simple8b,
    token_counts, token_files, toxicity,
)

PROSE = "the quick brown fox jumps over a lazy dog and then runs far away from all of the other animals in the wood "
ROWS = [
    (1, PROSE * 3 + "today"),
    (2, PROSE * 3 + "tonight"),  # one word in 64 differs
    (3, PROSE * 3 + "today"),
    (3, PROSE * 3 + "today"),
    (None, "no id here"),
    (5, None),
    (6, ""),
    (7, "  two  spaces,\n a line\r\n\tand   odd\x1cones   "),
    (8, "<|endoftext|> don't <|startoftext|>x ▁mark ΣΑΣ İ é ﬁ 漢字 🎉 \x00"),
    (9, "word " * 30_000),
    (10, "short"),
    (11, "a b"),
]


@pytest.fixture(scope="module")
def documents(spark):
    """With extra columns named like those that the operators make."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    clashing = ("size", "row", "part", "group", "key", "bits", "node", "digest", "document", "place", "range", "line", "ids", "length")
    return rows.select("*", *[F.lit("x").alias(name) for name in clashing])


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("doc_id < 0")


def text_of(row):
    return row[1] or ""


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_ids(end):
    tokenizer = Tokenizer.from_file(model("byte_bpe_50k.json"))
    return sorted((r[0] or 0, pack_ids([*tokenizer.encode(text_of(r), add_special_tokens=False).ids, end])) for r in ROWS)


def test_byte_tokens_equal_the_library(documents, empty):
    encoded = byte_tokens.encode(documents, model("byte_bpe_50k.json"), end_id=1)
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in encoded.collect()) == expected_ids(1)
    assert byte_tokens.encode(empty, model("byte_bpe_50k.json"), end_id=1).count() == 0


def test_token_files_round_trip(spark, documents, empty, scratch):
    token_files.write_ids(documents, model("byte_bpe_50k.json"), 0, scratch + "/ids")
    rows = token_files.read_ids(spark, scratch + "/ids").collect()
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in rows) == expected_ids(0)
    start = 0
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == start and row.n_tokens * 4 == len(row.ids)
        start += row.n_tokens
    ids = [r.doc_id or 0 for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids)
    token_files.write_ids(empty, model("byte_bpe_50k.json"), 0, scratch + "/none")
    assert token_files.read_ids(spark, scratch + "/none").count() == 0


def test_simple8b_round_trip():
    random = np.random.RandomState(3)
    some = [random.randint(0, 2**width, random.randint(0, 900), dtype=np.uint64) for width in (1, 3, 9, 16, 31, 59, 63) for _ in range(5)]
    some += [np.array([2**63, 5, 2**60, 2**60 - 1], np.uint64), np.zeros(1000, np.uint64)]
    some = [s for s in some if len(s)]
    words, counts, escapes = simple8b.encode(np.concatenate(some), np.array([len(s) for s in some]))
    for ids, own in zip(some, np.split(words, np.cumsum(counts)[:-1])):
        lengths = simple8b.block_lengths(np.array([len(own)]))
        assert (simple8b.decode(own, lengths, simple8b.block_starts(own), escapes) == ids).all()
    assert counts[-1] == 18  # sixteen words of sixty zeros, one of 30 and one of 10


def test_packing(documents, empty):
    encoded = byte_tokens.encode(documents, model("byte_bpe_50k.json"), end_id=1)
    cut = packing.cut_into_pieces(encoded, 64)
    packed = packing.pack(cut.drop("ids"), 64, group_pieces=200)
    rows = packed.collect()
    assert sum(r.length for r in rows) == sum(len(ids) // 4 for _, ids in expected_ids(1))
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(sequences) == set(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(packing.cut_into_pieces(encoded.limit(0), 64), 64).count() == 0


def test_first_fit_decreasing_against_a_plain_search():
    lengths = np.random.RandomState(1).randint(1, 101, 500)
    room, expected = [], {}
    for item in np.argsort(-lengths, kind="stable"):
        place = next((i for i, left in enumerate(room) if left >= lengths[item]), len(room))
        if place == len(room):
            room.append(100)
        expected[item] = (place, 100 - room[place])
        room[place] -= lengths[item]
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    assert {i: (b, o) for i, (b, o) in enumerate(zip(bins, offsets))} == expected


def test_pieces_equal_the_library(documents, empty):
    path = model("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode(pieces.encode(documents, path), path).collect()
    expected = [(r[0] or 0, [*library.encode(text_of(r)), library.eos_id()]) for r in ROWS]
    assert sorted((r.doc_id or 0, list(r.ids)) for r in rows) == sorted(expected)
    assert all(r.decoded == library.decode(list(r.ids)) for r in rows)
    assert pieces.encode(empty, path).count() == 0


def test_token_counts_equal_the_library(documents, empty):
    path = model("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents, path).collect()
    expected = [(r[0] or 0, len(text_of(r).encode()), len(library.encode(text_of(r), add_special_tokens=False).ids)) for r in ROWS]
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == sorted(expected)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_shards(documents, empty):
    rows = sharding.shard_documents(documents, 3).collect()
    assert Counter((r.size, r.text_crc32) for r in rows) == Counter((len(text_of(r).encode()) + 1, zlib.crc32(text_of(r).encode())) for r in ROWS)
    slots, groups = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        groups[row.text_crc32].add(row.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in groups.values())
    assert sharding.shard_documents(empty, 3).count() == 0
    assert sharding.least_loaded([2, 9, 4, 4, 3], 2) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_copies(documents, empty, digest):
    """The second digest has one character, so different texts share it."""
    rows = exact_dedup.mark_copies(documents, digest).select("document.doc_id", "document.text", "keep_id", "group_size", "kept").collect()
    groups = defaultdict(list)
    for row in ROWS:
        groups[text_of(row)].append(row[0])
    assert len(rows) == len(ROWS)
    for row in rows:
        ids = groups[row.text or ""]
        assert (row.keep_id, row.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert Counter(row.text or "" for row in rows if row.kept) == Counter(groups.keys())
    assert exact_dedup.mark_copies(empty, digest).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(spark, empty):
    random = np.random.RandomState(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [words[i] for i in random.randint(0, 400, random.randint(4, 90))]
        for _ in range(9):
            own = [words[random.randint(400)] if random.rand() < 0.03 else w for w in base]
            rows.append((len(rows), " ".join(own)))
    rows += [(500, None), (501, ""), (502, "one two"), (503, "ONE  two"), (503, "ONE  two"), (504, " \n")]
    sets = [shingle_set(text or "") for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    expected = Counter((i, len(s), rows[g][0]) for (i, _), s, g in zip(rows, sets, group))
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert shingle_join.near_duplicates(empty).count() == 0


def test_pairs_that_share_many_groups_are_made_once(spark):
    """Members 0 to 9 share 30 groups, which would pair them 30 times; 10 and 11 share a single late one."""
    rows = [(member, group, group, 0) for member in range(10) for group in range(member % 3, 30 + member % 3)]
    rows += [(member, place, place if place == 50 else 1000 * member + place, 0) for member in (10, 11) for place in range(20, 51)]
    members = spark.createDataFrame(rows, "member long, place int, tile long, scale int")
    sided = members.join(leaders.first_groups(members, "tile", "member", "place", "scale"), ["member", "scale"])
    a, b = (sided.select("tile", F.col("member").alias(side), F.col("firsts").alias(f"firsts_{side}")) for side in "ab")
    pairs = a.join(b, "tile").where("a < b").where(leaders.is_first("tile", "firsts_a", "firsts_b"))
    expected = Counter({(i, j): 1 for i in range(10) for j in range(i + 1, 10)} | {(10, 11): 1})
    assert Counter(pairs.select("a", "b").collect()) == expected


def test_toxicity_on_held_out_texts(spark, documents, empty):
    """The offensive words are made up."""
    random = np.random.RandomState(2)
    plain = [f"{a}{b}{c}" for a in ("ba", "ro", "ti") for b in ("ne", "lu", "mo") for c in ("s", "ka", "ri")]
    rows = []
    for i in range(600):
        words = [plain[k] for k in random.randint(0, len(plain), 60)]
        if i % 4 == 0:
            words[random.randint(60)] = f"zxgrk{plain[random.randint(len(plain))]}"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = toxicity.fit(table, table.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, fitted).collect()}
    right = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in toxicity.score(documents, fitted).collect())
    assert toxicity.score(empty, fitted).count() == 0
    unlabelled = toxicity.fit(documents, table.where("toxic = 0"))
    assert {r.score for r in toxicity.score(documents, unlabelled).collect()} == {0.0}


def test_pipeline_stages(spark, sf001, scratch):
    docs = queries.documents(spark, sf001)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert kept.columns == docs.columns and 0.8 * before <= kept.count() <= docs.count()
        docs = kept
    assert docs.where("length < 1 OR length > 2048").count() == 0
    assert docs.count() > 0 and docs.where("ids IS NULL OR octet_length(ids) != 4 * length").count() == 0


def test_pieces_hold_every_documents_ids_once(documents):
    """Each document's pieces, in order, are its ids; each sequence is filled without gaps."""
    packed = queries.pack_documents(documents.where("doc_id IS NOT NULL AND doc_id != 3")).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        of_document[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length
    rebuilt = []
    for doc_id, some in of_document.items():
        some.sort(key=lambda r: r.start)
        assert [r.start for r in some] == list(np.cumsum([0] + [r.length for r in some])[:-1])
        assert {r.doc_tokens for r in some} == {sum(r.length for r in some)}
        rebuilt.append((doc_id, b"".join(bytes(r.ids) for r in some)))
    assert sorted(rebuilt) == [x for x in expected_ids(1) if x[0] not in (0, 3)]
    assert sorted(of_sequence) == list(range(len(of_sequence)))
    for some in of_sequence.values():
        some.sort(key=lambda r: r.offset)
        assert [r.offset for r in some] == list(np.cumsum([0] + [r.length for r in some])[:-1]) and some[-1].offset + some[-1].length <= 2048


def test_ids_are_widened_in_place(spark):
    rows = [(1, struct.pack("<3H", 1, 2, 65535), "a"), (2, None, "b"), (3, b"", None), (4, struct.pack("<H", 7), "d")]
    table = spark.createDataFrame(rows, "n int, ids binary, x string").coalesce(1)
    wide = [tuple(r) for r in byte_tokens.widened(table).orderBy("n").collect()]
    assert wide == [(1, pack_ids([1, 2, 65535]), "a"), (2, None, "b"), (3, b"", None), (4, pack_ids([7]), "d")]
    assert byte_tokens.widened(table.where("n > 9")).count() == 0


def test_shared_counts_cover_the_whole_corpus(spark):
    """What scoring asks for, against a count of all strings by hand."""
    rows = spark.createDataFrame([(1, "anna hanna"), (2, "Nan an"), (3, None)], "doc_id long, text string").repartition(3)
    words = {"^anna$", "^hanna$", "^nan$", "^an$"}
    parts = {w[i : i + n] for w in words for n in range(2, toxicity.ORDER + 1) for i in range(len(w) - n + 1)}
    counts = Counter(p[1:] for p in parts)
    found = toxicity.shared_counts(rows, ["hanna$", "zan"])
    asked = {"anna$", "nna$", "na$", "a$", "$", "an", "n"}
    assert found.strings == {s: counts[s] for s in asked if s in counts}
    for context in {s[:-1] for s in asked}:
        following = {s: n for s, n in counts.items() if s[:-1] == context}
        assert found.totals.get(context, 0) == sum(following.values()) and found.kinds.get(context, 0) == len(following)


def test_bitmaps_never_underestimate_what_sets_share():
    draw = np.random.default_rng(6)
    for _ in range(300):
        n, m = draw.integers(1, 3000, 2)
        both = draw.integers(0, min(n, m) + 1)
        values = np.unique(draw.integers(0, 1 << 63, n + m, dtype=np.uint64))
        x, y = np.sort(values[:n]), np.sort(np.concatenate([values[:both], values[n : n + m - both]]))
        bound = shingle_join.most_common_members(shingle_join.wide_bitmap(x), shingle_join.wide_bitmap(y), len(x), len(y))
        assert len(np.intersect1d(x, y)) <= bound
        if not both and n > 100 and 0.75 < n / m < 1.33:
            assert 175 * bound < 75 * (n + m)
