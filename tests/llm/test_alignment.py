"""Token alignment against a plain walk over the bytes of whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from taskweave.llm import alignment
from taskweave.llm.alignment import Alignment, product
from taskweave.llm.tokens import tokenizer_file
from taskweave.llm.units import Ragged

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
# Made-up texts with odd places.
TEXTS = ["A plain sentence, with words.", "A plain sentence, with words.", "two  spaces and\n a line\n\nand tabs\t\t end ", " lead",
         "naïve café 東京 🎉🎉 zzzzqqqq", "a mark ▁ inside", "<|endoftext|> as text <s>", "", None, "\n", "x" * 3000,
         "many words again " * 2000, "é combining"]


def by_hand(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment._byte_letters()
    read, documents = [], Counter()
    for text in texts:
        if not text:
            read.append(None)
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        names = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if any(b"".join(n) != (" " + text).encode() for n in names):
            read.append(None)
            continue
        owner = [[i for i, name in enumerate(n) for _ in name] for n in names]
        links = sorted(set(zip(*owner, strict=True)))
        groups, begin = [], (0, 0)
        for at in range(1, len(owner[0]) + 1):
            if at == len(owner[0]) or all(o[at] != o[at - 1] for o in owner):
                end = owner[0][at - 1] + 1, owner[1][at - 1] + 1
                groups.append((a[begin[0]:end[0]], b[begin[1]:end[1]]))
                begin = end
        pairs = [(a[i], b[j]) for i, j in links]
        documents.update(set(pairs))
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        read.append((len(a), len(b), len(groups), pairs, sum(len(x) * len(y) for x, y in groups), hashlib.sha256(text.encode()).hexdigest()))
    most = {i: max(n for (j, _), n in documents.items() if j == i) for i, _ in documents}
    return [(0, 0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), r[4], sum(documents[p] == most[p[0]] for p in r[3]), sum(documents[p] for p in r[3]), r[5]) for r in read]


def test_alignment_equals_a_walk_over_bytes(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, n_a int")
    found = alignment.align(docs.repartition(3), *FILES).orderBy("doc_id").select(
        "n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum", "groups_sha256").collect()
    assert [tuple(r) for r in found] == by_hand(TEXTS)


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_product_and_links_equal_dense_matrices(monkeypatch):
    monkeypatch.setattr(alignment, "ENTRIES", 7)  # several steps
    rng = np.random.default_rng(2)
    left, right = rng.random((9, 6)) < 0.4, rng.random((6, 8)) < 0.5
    rows = [Ragged(np.nonzero(m)[1], np.append(0, np.cumsum(m.sum(axis=1)))) for m in (left, right)]
    found, times = product(*rows)
    dense = np.zeros((9, 8), int)
    dense[np.repeat(np.arange(9), found.lengths), found.values] = times
    assert (dense == left.astype(int) @ right.astype(int)).all()

    both = Alignment(np.array([2, 3, 1, 4]), np.array([1, 4, 1, 2, 2]))
    links, shared_bytes = both.overlaps()
    assert [links.row(i).tolist() for i in range(4)] == [[0, 1], [1], [2], [3, 4]]
    assert shared_bytes.tolist() == [1, 1, 3, 1, 2, 2]
    assert both.ends().tolist() == [5, 6, 10]
    shared = both.shared_groups()
    assert [shared.row(i).tolist() for i in range(4)] == [[0, 1], [0, 1], [2], [3, 4]]
