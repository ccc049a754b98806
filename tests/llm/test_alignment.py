"""The alignment of two tokenizers against a plain one, text by text and pair by pair."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from catalogflow.llm.inputs import tokenizer_json
from catalogflow.llm.token_alignment import align_tokenizers, byte_level_bytes, model_bytes

COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def plain_alignment(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_a = byte_level_bytes(tokenizer.get_vocab())

    def piece(i: int) -> bytes:
        return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    found, counts = [], Counter()
    for key, text in rows:
        sides = [], []
        if text:
            a = [(i, bytes_a[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, piece(i)) for i in pieces.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                sides = a, b
        spans = []
        for side in sides:
            at, of_side = 0, []
            for i, x in side:
                of_side.append((at, at + len(x), i))
                at += len(x)
            spans.append(of_side)
        links = [(i, j) for s, e, i in spans[0] for s2, e2, j in spans[1] if max(s, s2) < min(e, e2)]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
            start = end
        found.append((key, len(spans[0]), len(spans[1]), groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (key, a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
        for key, a, b, groups, links in found
    ]


@pytest.mark.parametrize("block_chars", [1, 2_000_000])
def test_equals_a_plain_alignment(spark, odd_rows, block_chars):
    rows = [(r[0], r[1] and r[1][:3000]) for r in odd_rows]
    rows += [(20, "  two  spaces\n \n\t tab "), (21, " "), (22, "mark ▁ of spaces"), (23, "½ ² \U0001f600 漢字 é"), (24, "<s> </s> <unk>")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_a long, digest string")
    found = align_tokenizers(docs, tokenizer_json("byte_bpe_50k.json"), model_bytes("piece_bpe_32k.model"), block_chars=block_chars)
    order = lambda r: str(r)
    assert sorted((tuple(r) for r in found.select(*COLUMNS).collect()), key=order) == sorted(plain_alignment(rows), key=order)


def test_no_documents(spark, no_docs):
    assert align_tokenizers(no_docs, tokenizer_json("byte_bpe_50k.json"), model_bytes("piece_bpe_32k.model")).count() == 0
