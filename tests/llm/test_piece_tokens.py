import hashlib
import os
import random
import shutil

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rosterflow.llm import piece_tokens

#: Made-up texts: white space of all kinds, the space mark itself, names of special pieces, rare characters.
ODD = ["", " ", "   ", "a", " a  b   c ", "\n", "a\n\nb \n c", "▁", "a▁▁b", "<s> </s><unk> <0x41>", "x\0y \0", "\0", "é É ①ﬁ Å é",
       "日本語のテキスト 👩‍👧", "don't, won't; ((x)) ...!?", "aaaaaaaaaaaaaaaaaaaaaaa", "\t tab\r\n", "．．", "ñandú" * 50]


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    rng = random.Random(8)
    letters = "aeinorst  \nTH.,é1▁日"
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(600)]


def test_agenda_gives_the_library_ids_and_texts():
    library, own = SentencePieceProcessor(model_file=_path()), piece_tokens.PieceTokens(_path(), max_parts=100)
    for text in _texts():
        want = library.encode(text)
        ids, decoded = own.encode_text(text)
        assert ids == " ".join(map(str, want)), repr(text)
        assert decoded == library.decode(want), repr(text)


def test_digests_and_ids(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, ODD[3]), (99, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string").repartition(3)
    library, want, lists = SentencePieceProcessor(model_file=_path()), [], []
    for doc, text in rows:
        ids = library.encode(text or "") + [2]
        lists.append((doc, ids))
        want.append((doc, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, piece_tokens.piece_digests(df, _path()).collect()))) == sorted(map(str, want))
    assert sorted(str((r[0], list(r[1]))) for r in piece_tokens.encode_pieces(df, _path()).collect()) == sorted(map(str, lists))
    assert piece_tokens.piece_digests(df.limit(0), _path()).collect() == []


def _own_copy(folder):
    """A model file that no worker has met."""
    return shutil.copy(_path(), folder)


def test_a_difference_from_the_library_ends_the_job(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(piece_tokens.PieceTokens, "merge", lambda self, text: [5])
    with pytest.raises(Exception, match="differ from the library"):
        piece_tokens.piece_digests(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), _own_copy(tmp_path)).collect()


def test_every_document_is_compared_with_the_library(spark, monkeypatch, tmp_path):
    merge = piece_tokens.PieceTokens.merge
    monkeypatch.setattr(piece_tokens.PieceTokens, "merge", lambda self, text: [5] if "q" in text else merge(self, text))
    docs = spark.createDataFrame([(1, "a b"), (2, "q")], "doc_id long, text string").coalesce(1)
    with pytest.raises(Exception, match="document 2: ids differ"):
        piece_tokens.piece_digests(docs, _own_copy(tmp_path)).collect()


def _many_words():
    """Made-up texts of many different words, some of them long or with rare characters."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinorstTH.,é1日㍿👩", [9] * 10 + [2] * 7, k=rng.randrange(1, 16))) for _ in range(3000)]
    return [" ".join(rng.choices(words, k=50)) for _ in range(200)], ["ab" * 40, "日㍿" * 30, "x" * 48, "y" * 49, "a.b/c-d_1," * 20 + "é日"]


def test_many_words_are_encoded_side_by_side(monkeypatch):
    library, own = SentencePieceProcessor(model_file=_path()), piece_tokens.PieceTokens(_path(), max_parts=1000)
    short, long = _many_words()
    merge, single = piece_tokens.PieceTokens.merge, []
    monkeypatch.setattr(piece_tokens.PieceTokens, "merge", lambda self, text: single.append(text) or merge(self, text))
    texts = [*short, *long, *ODD, *_texts()]
    found = list(own.encode_texts(texts))
    assert len(found) == len(texts)
    for text, (ids, decimals, decoded) in zip(texts, found):
        want = library.encode(text)
        assert ids.tolist() == want, repr(text)
        assert decimals.decode() == " ".join(map(str, want)), repr(text)
        assert decoded.decode() == library.decode(want), repr(text)
    assert len(single) < piece_tokens.FEW_PARTS + 20


def test_texts_handled_together_are_bounded_and_whole(monkeypatch):
    monkeypatch.setattr(piece_tokens, "TOGETHER", 5)
    texts = ["abc", None, "de", "f", "a text longer than that", "", "g"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts, pa.string())], ["doc_id", "text"])
    found = [(docs.to_pylist(), some) for docs, some in piece_tokens._together(batch)]
    assert found == [([0, 1, 2], ["abc", "", "de"]), ([3], ["f"]), ([4], [texts[4]]), ([5, 6], ["", "g"])]
