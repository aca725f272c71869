"""Source targets, packing and WARC round trips on small made-up rows."""

import os

import numpy as np
import pytest

from wordtally.llm.mixing import mix_sources, mixed_blocks, resample_documents
from wordtally.llm.packing import encoder, fewest_fillings, fewest_sequences, pack_pieces, plan_sequences, read_tokenizer, tokenize_pieces
from wordtally.llm.warc import read_pages, read_records, write_archives
from wordtally.session import materialize, new_work_dir


def test_every_source_meets_its_target(spark):
    rows = [(i, "w " * (i % 50), "big") for i in range(600)] + [(i, "w " * 20, "c") for i in range(600, 640)]
    rows += [(900, "one two three", None), (901, None, "big"), (7, "w " * 7, "big"), (7, "w " * 7, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    taken = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(taken.taken - taken.target) <= 0.5).all()
    assert taken.target.sum() == pytest.approx(got["size"].sum()) and taken.target[3] == 9
    again = mix_sources(docs.repartition(7)).toPandas()
    order = list(got.columns)
    assert got.sort_values(order).values.tolist() == again.sort_values(order).values.tolist()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_holds_the_drawn_words_of_long_documents(spark):
    long = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 20000), ("b", 9000), ("c", 3000))]
    rows = [(1, long[0], "a"), (2, long[1], "b"), (3, " " + long[2] + "\n", None), (4, None, "a"), (5, "x  y", "b"), (5, "x  y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source_size: r.target for r in mix_sources(docs).collect()}
    targets = {"a": targets[20000], "b": targets[9004], None: targets[3000]}
    for mix in (mixed_blocks(docs), resample_documents(spark, docs)):
        words = {source: [] for source in targets}
        for r in mix.collect():
            words[r.source] += r.text.split()
        for source, target in targets.items():
            given = {w for _, text, s in rows if s == source for w in (text or "").split()}
            assert abs(len(words[source]) - target) <= 0.5 and set(words[source]) <= given
            assert target < len(given) or set(words[source]) == given


def test_plan_places_every_piece_once_without_overflow():
    draw = np.random.default_rng(6)
    counts = draw.integers(0, 40, 101) * (draw.random(101) < 0.5)
    counts[0] = 0
    fill = {}
    for length, first, repeats, each, sequence, offset in plan_sequences(counts, 100).to_numpy():
        for r in range(repeats):
            fill.setdefault(sequence + r, []).extend((offset + k * length, length) for k in range(each))
    assert sum(map(len, fill.values())) == counts.sum()
    for pieces in fill.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(fill) <= 1.05 * (counts * np.arange(101)).sum() / 100 + 1


def fewest_by_trying_all(pieces, room):
    """Place every piece in turn in each open sequence or a new one."""
    fewest = len(pieces)

    def place(at, spaces):
        nonlocal fewest
        if len(spaces) >= fewest:
            return
        if at == len(pieces):
            fewest = len(spaces)
            return
        for space in sorted(set(spaces)):
            if space >= pieces[at]:
                rest = list(spaces)
                rest[rest.index(space)] -= pieces[at]
                place(at + 1, rest)
        place(at + 1, [*spaces, room - pieces[at]])
    place(0, [])
    return fewest


def test_search_finds_the_fewest_sequences():
    draw = np.random.default_rng(12)
    for _ in range(300):
        room = int(draw.integers(5, 40))
        pieces = sorted(draw.integers(1, room + 1, int(draw.integers(0, 10))).tolist(), reverse=True)
        counts = np.bincount(pieces, minlength=room + 1)
        found = fewest_fillings(counts, room)
        assert (sum((n * np.bincount(f, minlength=room + 1) for f, n in found), np.zeros(room + 1, int)) == counts).all()
        assert all(sum(f) <= room for f, _ in found)
        assert sum(n for _, n in found) == fewest_by_trying_all(pieces, room) >= fewest_sequences(counts, room)


def test_search_returns_from_a_filling_that_fits_at_first():
    counts = np.zeros(101, dtype=np.int64)
    counts[[51, 41, 27, 22, 19]], counts[[40, 30]] = 100, 200
    assert sum(n for _, n in fewest_fillings(counts, 100)) == 300


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_packed_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    texts = ["It's  a\n\n test  ", None, "", "naïve 123 l'été <|endoftext|> 'll", "word " * 3000, "a", "a"]
    vocabulary = read_tokenizer()
    known = Tokenizer.from_str(vocabulary)
    for text in filter(None, texts):
        assert encoder(vocabulary)(text) == known.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack_pieces(materialize(tokenize_pieces(docs, vocabulary), "pieces")).toPandas().sort_values(["id", "piece"])
    for i, text in enumerate(texts):
        ids = [n for part in packed[packed.id == i].ids for n in part]
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [2]
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_pages_survive_archiving_in_segments(spark):
    rows = [(1, "http://a/ b", "é" * 900), (2, None, None), (3, "u", "é" * 900), (4, "u", ""), (None, "u", "x\r\n\r\nWARC/1.1\r\n"),
            (3, "u", "é" * 900)]
    path = new_work_dir(spark, "archives") + "/warc"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=500)
    records = read_records(spark, path)
    got = sorted((r.record_id.split(":")[2], r.record_type, r.payload_bytes, (r.refers_to or ":::").split(":")[2], r.problem)
                 for r in read_pages(records).collect())
    assert got == [("", "response", 15, "", None), ("1", "response", 1800, "", None), ("2", "response", 0, "", None),
                   ("3", "revisit", 1800, "1", None), ("3", "revisit", 1800, "1", None), ("4", "revisit", 0, "2", None)]
    # Deliberately incomplete: one continuation record is left out.
    cut = read_pages(records.where("segment IS NULL OR segment != 2")).where("problem IS NOT NULL").collect()
    assert len(cut) == 1 and cut[0].payload is None
