import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterflow.llm import token_files, word_tokens

#: Made-up texts with every kind of white space, marks, digits and letters.
ODD = ["", " ", "  ", "a", " a  b   c ", "a\nb\n\nc\n\n\nd", "a \n b\t c\r\nd", "it's I'll 'tis, x'y 12,3.5 ...", "Σίσυφος ΟΔΟΣ É é ﬁ",
       "a\x1cb \x1f c  d  e \x85f", "x\0y z\0", "tail  ", "tail\n", "tail \n", "\n\nhead", "日本語 のテキスト。 ok",
       "👩‍👩‍👧 🇫🇷 ", "a.b, c., d,. e,", "́a ́b"]


def _texts():
    rng = random.Random(4)
    parts = ["the", "The", "of,", "end.", "x", " ", "  ", "\n", "\t", "é", "12", "'s", "!", "　", "ß"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]


@pytest.mark.parametrize("file, parts", [("byte_bpe_50k.json", word_tokens.spaced_words),
                                         ("word_bpe_49k.json", word_tokens.spaceless_words)])
def test_joined_words_equal_whole_texts(file, parts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    want = Tokenizer.from_file(path).encode_batch(_texts(), add_special_tokens=False)
    words = word_tokens.WordTokens(path, parts, parts is word_tokens.spaceless_words, max_words=50)
    for text, w in zip(_texts(), want, strict=True):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == w.ids, repr(text)


def test_any_token_can_be_read():
    rng = np.random.default_rng(1)
    for top in (2, 200, 70_000, 2**32 - 1):
        ids = rng.integers(0, top, 5000).astype("<u4")
        file = token_files.TokenFile(token_files.file_content(3, 7, [5, None], [ids[:40].tobytes(), ids[40:].tobytes()]))
        for places in (np.arange(5000), rng.integers(0, 5000, 3), rng.permutation(5000)[:900], np.array([4999])):
            assert (file.tokens(places) == ids[places]).all()
        assert (file.document(1) == ids[40:]).all() and file.before == 7
        assert file.checksums(30) == [zlib.crc32(ids[:40].tobytes()), zlib.crc32(ids[40:].tobytes())]
    assert len(token_files.TokenFile(token_files.file_content(0, 0, [], [])).ends) == 0


@pytest.mark.parametrize("file_tokens", [40, 10**6])
def test_files_hold_all_documents_in_order(spark, tmp_path, file_tokens):
    texts = [None] + _texts()[:80]
    rows = [(i * 7 % 83, t) for i, t in enumerate(texts)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, 2, str(tmp_path / "out"), file_tokens)
    (tmp_path / "out/tokens/000000-left-by-a-lost-task.dac").write_bytes(token_files.file_content(0, 0, [1], [b"1234"]))
    got = {tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "out")).collect()}
    library, at, want = Tokenizer.from_file(path), 0, set()
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.add((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == want


def test_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, 2, str(tmp_path))
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
