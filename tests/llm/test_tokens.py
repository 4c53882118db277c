"""Token ids: encoding, files and packing are exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import token_files
from ledgerline.llm.packing import pack
from ledgerline.llm.tables import shared_folder
from ledgerline.llm.tokens import LOWER, SPACED, Encoder
from tests.llm.samples import documents, text_rows

FILES = {"byte_bpe_50k.json": SPACED, "word_bpe_49k.json": LOWER}


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    encoder, whole, r = Encoder(_path(name), FILES[name]), Tokenizer.from_file(_path(name)), random.Random(2)
    texts = ["", "İstanbul Σας é", "DON'T we'll 12 ½", "<|endoftext|> a", "日本語 text", "a b\x1cc\x85d", "  a  \n\n b\t"]
    texts += ["".join(r.choice("abÉ' çZ9\n\t.,!-_ıİ½ ") for _ in range(r.randrange(80))) for _ in range(500)]
    texts.append(" ".join(texts) * 3)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_any_stretch_of_a_file_can_be_read(tmp_path):
    r = np.random.default_rng(1)
    ids = [r.choice([3, 200, 300, 70_000, 2**31], n).astype("<u4") for n in (0, 1, 5000, 700)]
    with token_files.TokenFile(token_files.write_file(str(tmp_path), [4, 5, 6, 7], [x.tobytes() for x in ids])) as stored:
        joined = np.concatenate(ids)
        assert stored.starts.tolist() == [0, 0, 1, 5001, 5701] and stored.doc_ids.tolist() == [4, 5, 6, 7]
        for start, end in [(0, 5701), (17, 18), (511, 1025), (5700, 5701), (9, 9)]:
            assert stored.tokens(start, end).tolist() == joined[start:end].tolist()


def _ids(name, end):
    whole = Tokenizer.from_file(_path(name))
    return {k: np.array(whole.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for k, t, *_ in text_rows()}


def test_stored_documents_follow_each_other(spark):
    at, expected = 0, []
    for doc_id, ids in sorted(_ids("byte_bpe_50k.json", 0).items()):
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    files = token_files.write_tokens(documents(spark), shared_folder(spark, "test"), _path("byte_bpe_50k.json"))
    assert sorted(map(tuple, token_files.read_documents(files).collect())) == expected


def test_every_token_is_packed_once(spark):
    expected = _ids("word_bpe_49k.json", 2)
    rows = pack(documents(spark), _path("word_bpe_49k.json"), length=512).orderBy("doc_id", "start").collect()
    found, ends, filled = {}, {}, {}
    for r in rows:
        assert r.start == len(found.get(r.doc_id, [])) and r.doc_tokens == len(expected[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert found == {k: v.tolist() for k, v in expected.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 512 and n & (n - 1) == 0 for n in filled.values())


def test_empty_tables(spark):
    none = documents(spark, [])
    files = token_files.write_tokens(none, shared_folder(spark, "test"), _path("byte_bpe_50k.json"))
    assert token_files.read_documents(files).count() == 0
    assert pack(none, _path("word_bpe_49k.json")).count() == 0
