"""Secrets, moved middles and repeated runs on small rows made up for these tests, against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from veiled_orders.llm import credentials, middle_spans, queries, word_runs

HEX = "0123456789abcdef"
# The credentials below are invented.
ROWS = [
    (1, f'token = "{HEX * 2}" and AKIA{"Z" * 16} here'),
    (2, "user=alice\nhttps://db.example.com/x\nnothing secret"),
    (3, "user=alice\npassword: correct-horse-staple\nhttps://db.example.com/x"),
    (4, "user=alice\n\npassword: correct-horse-staple"),
    (5, "user=alice" + " word" * 200 + " password: correct-horse-staple"),
    (5, "user=alice" + " word" * 200 + " password: correct-horse-staple"),
    (6, "password=secret: abcdefghijklmn paſſword=abcdefghijklmnop"),
    (7, "AKIA" + "Q7" * 2000 + "\nq1W2e3R4t5Y6u7I8o9P0a"),
    (8, "q1W2e3R4t5Y6u7I8o9P0a alone"),
    (9, None),
    (None, ""),
    (10, "é🎉 " * 5000 + "漢"),
    (11, "holds <S> itself"),
    (12, "<<P" * 4 + "S>" * 3),
    (13, "a b " * 4 + "a"),
    (14, "x " * 20_000),
    (15, "\x1cword\x1c " * 7 + "\r\n\x0bend"),
]


@pytest.fixture(scope="module")
def documents(spark):
    """With extra columns named like those that the operators make."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    clashing = ("spans", "row", "parts", "kept", "weak", "runs", "collapsed", "n", "form", "output", "drawn", "first", "longest")
    return rows.select("*", *[F.lit("x").alias(name) for name in clashing])


def spans_of(documents):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_secrets(documents).collect()}


def test_parts_of_credentials_count_only_together(documents):
    found = spans_of(documents)
    token = 9 + 32
    assert found[1] == [("assign", 0, token), ("hex", 9, token), ("access", 47, 67)]
    assert found[2] == []  # no secret
    assert [kind for kind, *_ in found[3]] == ["login", "assign", "endpoint"]
    assert [kind for kind, *_ in found[4]] == ["assign"]  # another scope
    assert [kind for kind, *_ in found[5]] == ["assign"]  # too far away
    assert [kind for kind, *_ in found[7]] == ["access", "random"]  # near the end of a long part
    assert found[8] == found[9] == found[None] == []


def test_a_short_match_hides_what_it_covers_and_letters_are_ascii(documents):
    assert spans_of(documents)[6] == []


def test_every_row_stays_in_every_operator(documents):
    ids = sorted((r[0] or 0) for r in ROWS)
    for result in (credentials.find_secrets(documents), middle_spans.move_middles(documents), word_runs.collapse_runs(documents)):
        assert sorted((r.doc_id or 0) for r in result.collect()) == ids
    none = documents.where("doc_id < 0")
    for result in (credentials.find_secrets(none), middle_spans.move_middles(none), word_runs.collapse_runs(none)):
        assert result.count() == 0


def test_linked_parts_equal_all_pairs(spark):
    """One text with many parts, some of them long, against a comparison of all pairs."""
    draw = random.Random(5)
    parts, position = [], 0
    for _ in range(400):
        start = position + draw.randrange(400)
        position = start + draw.choice([5, 20, 900])
        parts.append((0, draw.randrange(6), start, position, start // 9000))
    frame = spark.createDataFrame(parts, "row long, kind int, start int, end int, scope int")
    linked = {tuple(r) for r in credentials.linked_parts(frame).collect()}
    kinds = credentials.KINDS
    expected = set()
    for row, kind, start, end, scope in parts:
        needs = credentials.NEEDS.get(kinds[kind], 0)
        near = 0
        for _, other, a, b, block in parts:
            if scope == block and max(a, start) - min(b, end) <= credentials.REACH:
                near |= credentials.ROLES[kinds[other]]
        if needs and near & needs == needs:
            expected.add((row, kind, start, end))
    assert linked == expected and expected


def test_moved_middles_follow_the_draws_and_can_be_undone(documents):
    moved = middle_spans.move_middles(documents, keep=("doc_id", "text"))
    forms = set()
    for r in moved.withColumn("restored", middle_spans.restored(F.col("output"), F.col("form"))).collect():
        text = r.text or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        first, second, *_ = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        before, middle, after = text[:low], text[low:high], text[high:]
        assert r.output == {"plain": text, "psm": f"<P>{before}<S>{after}<M>{middle}", "spm": f"<S>{after}<P>{before}<M>{middle}"}[r.form]
        assert r.restored == text and r.n == len(text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if r.form == "plain" else (low, high - low))
        assert r.form == "plain" or text and not re.search("<[PSM]>", text)
        forms.add(r.form)
    assert {"plain", "psm"} <= forms


def test_chunks_are_shared_and_locate_every_character():
    passage = np.random.default_rng(3).integers(97, 123, 60_000, dtype=np.uint8).tobytes().decode()
    texts = ["é" * 31 + passage, "漢字🎉" + passage + "ü", passage, "", "é", "é" * 40]
    counts = middle_spans.ChunkCounts()
    for text in texts:
        data = text.encode()
        chunks = middle_spans.Chunks(data, counts)
        assert chunks.characters == len(text)
        for k in {0, len(text), len(text) // 2, len(text) // 3, min(1, len(text)), max(0, len(text) - 1)}:
            assert chunks.byte_of(k) == len(text[:k].encode())
    assert len(counts) < 1.3 * len(middle_spans.Chunks(passage.encode(), counts).edges)


def test_borders_don_t_depend_on_slices(monkeypatch):
    data = np.random.default_rng(4).integers(0, 256, 100_000, dtype=np.uint8)
    whole = middle_spans.borders(data).tolist()
    monkeypatch.setattr(middle_spans, "SLICE", 777)
    assert middle_spans.borders(data).tolist() == whole and whole


def all_runs(words):
    """Every run by comparing words at all distances."""
    runs = {}
    for period in range(1, len(words) // word_runs.MIN_PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            within = any(a <= start and a + n >= start + length and period % q == 0 for a, n, q in runs)
            if length >= max(word_runs.MIN_WORDS, word_runs.MIN_PERIODS * period) and not within:
                runs[start, length, period] = True
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_all_distances():
    draw = random.Random(2)
    some = 0
    for _ in range(3000):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(50))]
        if len(words) > 4 and draw.random() < 0.6:
            start, period = draw.randrange(len(words)), draw.randint(1, 7)
            for k in range(start + period, len(words)):
                words[k] = words[k - period]
        expected = all_runs(words)
        some += bool(expected)
        assert word_runs.runs_of(np.array(words, np.int64)) == expected
    assert some > 500


def test_collapsed_texts_keep_the_first_period(documents):
    found = {r.doc_id: r for r in word_runs.collapse_runs(documents).collect()}
    assert [tuple(r) for r in found[13].runs] == [(0, 9, 2)] and found[13].collapsed == "a b"
    assert [tuple(r) for r in found[14].runs] == [(0, 20_000, 1)] and found[14].collapsed == "x"
    assert found[15].collapsed == "\x1cword\x1c end"
    assert found[1].collapsed == ROWS[0][1] and found[9].collapsed == found[None].collapsed == ""


def test_report_of_repeated_runs(documents):
    found = {r.doc_id: r for r in queries.repeated_runs(documents).collect()}
    assert tuple(found[13])[1:6] == (1, 0, 9, 2, 4500)
    assert found[13].runs_sha256 == hashlib.sha256(b"0,9,2\n").hexdigest()
    assert tuple(found[1])[1:6] == (0, None, None, None, None)
    assert found[9].runs_sha256 == found[9].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
