"""Packed token ids: exact round trips, and ids equal to those of the tokenizer."""

import os
import zlib

import numpy as np
import pytest

from wordtally.llm.token_files import pack_ids, read_token_files, read_vocabulary, unpack_ids, write_token_files
from wordtally.session import new_work_dir


@pytest.mark.parametrize("largest", [1, 2, 50, 3000, 32766, 32768, 49408, 2 ** 32 - 1])
def test_any_part_of_packed_ids_comes_back(largest):
    draw = np.random.default_rng(largest)
    for n in (1, 2, 59, 60, 61, 30000):
        ids = draw.integers(0, largest + 1, n).astype(np.uint32)
        ids[draw.random(n) < 0.3] = 0
        packed = pack_ids(ids)
        assert (unpack_ids(*packed, 0, n) == ids).all() and len(packed[0]) <= n // 4 + 1
        for low, high in [(0, 0), (n // 2, n), (n // 3, n // 3 + 1), (n - 1, n)]:
            assert (unpack_ids(*packed, low, high) == ids[low:high]).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_files_hold_the_ids_of_the_tokenizer_in_order(spark):
    from tokenizers import Tokenizer
    vocabulary = read_vocabulary()
    known = Tokenizer.from_str(vocabulary)
    # Made-up texts: odd blanks, combining marks, special strings, other scripts, a very long text.
    texts = ["It's  a\n\n test's end x\x1cy\x85z ", None, "", "e ́é ΣΣ <|endoftext|>a <|start oftext|>", "wort " * 90000,
             "中文 \U0001f600‍️ 123 4a5", "x" * 5000, "'ll ' ll", "End, of. Text., (so), É, x.\ny <|STARTOFTEXT|>", "End, of. Text., (so), É, x.\ny A\u0301, I\u0307. ", "a", "a",
             "straße größe$$$ año.*** ÿ÷ø ª µ_^`a don't wörter's (x) a\u0308b ¿qué?"]
    rows = [(i * 37 % 13 - 4, text, "extra") for i, text in enumerate(texts)] + [(None, "no id", "extra"), (3, "again", None), (3, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, partition string").repartition(5)
    path = new_work_dir(spark, "tokens") + "/ids"
    write_token_files(docs, path, vocabulary)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for row, (name, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.id, row.start, row.n_tokens, row.ids) == (name, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    empty = new_work_dir(spark, "tokens") + "/ids"
    write_token_files(docs.limit(0), empty, vocabulary)
    assert read_token_files(spark, empty).count() == 0
