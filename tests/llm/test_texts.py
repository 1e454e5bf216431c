"""Token ids, packing, id files and pieces against the tokenizer libraries themselves."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taskweave.llm import idfiles, packing, pieces
from taskweave.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, token_ids string"
#: Made up for the test: odd spacing, marks, contractions, special-token strings, rare letters.
TEXTS = ["The cat sat on the mat.", "", None, " ", "  two  spaces \n and\n\n lines\t ", "it's 'S l'été 12 345½²",
         "<|endoftext|> foo_bar $$$", "éa ́x İstanbul aİb", "日本語 テスト   ﬁ ①", "a  ▁b▁▁ c", "word " * 900]


def documents(spark, texts=TEXTS):
    """Rows with an extra column whose name clashes with one that the operators add."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)


def whole(name: str, end: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    found = TextEncoder(tokenizer_file(name)).encode(pa.array(TEXTS))
    assert [[*found.row(i).tolist(), 7] for i in range(len(TEXTS))] == whole(name, 7)


def test_pieces_hold_every_id_once_and_fill_sequences(spark):
    docs = documents(spark).unionByName(documents(spark))
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=64, open_windows=2).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(r["token_ids"]) == 4 * r["length"]
        parts.setdefault(r["doc_id"], []).extend(np.frombuffer(r["token_ids"], np.uint32).tolist())
    for i, ids in enumerate(whole("word_bpe_49k.json", 1)):  # each document was given twice
        assert sorted(parts[i]) == sorted(ids * 2)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    lengths = []
    for runs in sequences.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) <= 1


@pytest.mark.parametrize("ids", [[], [5], list(range(300)), [7] * 129, [0, 2 ** 32 - 1] * 70, [3] * 127 + [2 ** 31] + [4] * 5])
def test_segments_give_their_ids_back(ids):
    ids = np.array(ids, np.uint32)
    payload = idfiles.pack_ids(ids)
    assert idfiles.unpack_ids(payload).tolist() == ids.tolist()
    assert idfiles.unpack_ids(payload, 1, 2).tolist() == ids[128:256].tolist()


def test_id_files_read_back_in_order(spark, tmp_path):
    idfiles.write_ids(documents(spark).repartition(3), f"{tmp_path}/ids", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    rows = sorted(idfiles.read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == list(range(len(TEXTS)))
    assert [np.frombuffer(r["token_ids"], np.uint32).tolist() for r in rows] == whole("byte_bpe_50k.json", 2)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()


def test_pieces_equal_the_library_and_decode(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = pieces.decode(pieces.encode(documents(spark), model), model).orderBy("doc_id").collect()
    assert [np.frombuffer(r["piece_ids"], np.uint32).tolist() for r in rows] == library.encode([t or "" for t in TEXTS])
    assert [r["decoded"] for r in rows] == [(t or "").replace("▁", " ") for t in TEXTS]


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    assert packing.pack(none, tokenizer_file("word_bpe_49k.json"), end_id=1).count() == 0
    idfiles.write_ids(none, f"{tmp_path}/none", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert idfiles.read_ids(spark, f"{tmp_path}/none").count() == 0
    assert pieces.encode(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
