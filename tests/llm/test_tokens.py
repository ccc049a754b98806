"""Token ids against the tokenizers library, and round trips through files and packed sequences."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalogflow.llm import bpe, packing, token_files
from catalogflow.llm.inputs import tokenizer_json
from catalogflow.llm.token_units import library_encoder


@pytest.fixture(scope="module")
def word_tokenizer():
    return tokenizer_json("word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokenizer_json("byte_bpe_50k.json")


def ids_of(value: bytes) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


def test_bpe_encodes_and_decodes_as_the_library(odd_docs, odd_rows, no_docs, word_tokenizer):
    library = Tokenizer.from_str(word_tokenizer)
    got = bpe.encode_and_decode(odd_docs, word_tokenizer).collect()
    for r, row in zip(got, odd_rows, strict=True):
        want = library.encode(row[1] or "", add_special_tokens=False).ids
        assert (r.doc_id, r.n_tokens, ids_of(r.ids)) == (row[0], len(want), want)
        assert r.decoded.decode() == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_and_decode(no_docs, word_tokenizer).count() == 0


@pytest.mark.parametrize("text", ["ΑΣ ΣΑΣ σ", "İstanbul ß ﬁ", "a\x1cb\x85c", "it's I'LL we’re 12½", "e\u0301 \u0301a", "<|endoftext|><|startoftext|> <|endoftext", "日本語 👩‍👩"])
def test_bpe_on_unusual_characters(text, word_tokenizer):
    want = Tokenizer.from_str(word_tokenizer).encode(text, add_special_tokens=False).ids
    units = bpe.cut_at_spaces(text)
    assert [i for ids in bpe.WordBpe(word_tokenizer).encode_units(units) for i in ids] == want


@pytest.mark.parametrize("text", ["a.\nB c,\n\nd e\n f\n", "\na\nb", "x,\n<|endoftext|>\ny", "a\n1\n2b, İ. \nσΣ, é\n", "ß, ΑΣ, İ, (a) b's", "", " ", "  a ", "12,5\n,\n."])
def test_words_split_here_get_the_ids_of_the_library(text, word_tokenizer, byte_tokenizer):
    for tokenizer, keeps_spaces in ((word_tokenizer, False), (byte_tokenizer, True)):
        want = Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
        assert library_encoder(tokenizer, keeps_spaces).encode([text])[0].tolist() == want


def test_packed_pieces_hold_every_token_once_without_padding(odd_docs, odd_rows, no_docs, word_tokenizer):
    library = Tokenizer.from_str(word_tokenizer)
    pieces = packing.pack(odd_docs, word_tokenizer, end_id=1).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, ids_of(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.ids) // 4
    for row in odd_rows:
        if row[0] is not None and row[0] != 11:  # ids that stand for one row
            want = [*library.encode(row[1] or "", add_special_tokens=False).ids, 1]
            assert [i for _, ids in sorted(documents[row[0]]) for i in ids] == want
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert packing.pack(no_docs, word_tokenizer, end_id=1).count() == 0


def test_most_documents_are_packed_whole_or_cut_once():
    lengths = np.random.default_rng(3).lognormal(6, 1, 3000).astype(int).clip(1, 2048)
    packer, pieces = packing.HarmonicPacker(2048, 0), defaultdict(int)
    for key, n in enumerate(lengths):
        for found in packer.add(packing.Piece(key, 0, np.zeros(n, "<u4"), n)):
            pieces[found[0]] += 1
    for found in packer.finish():
        pieces[found[0]] += 1
    counts = np.array(list(pieces.values()))
    assert len(counts) == 3000 and (counts <= 2).mean() > 0.95 and counts.mean() < 1.5


def test_token_files_give_back_all_ids_in_order(odd_docs, odd_rows, no_docs, byte_tokenizer, tmp_path, spark):
    library = Tokenizer.from_str(byte_tokenizer)
    token_files.write_token_files(odd_docs, f"{tmp_path}/odd", byte_tokenizer, end_id=0)
    got = token_files.read_token_files(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i or 0))
    texts, start = defaultdict(list), 0
    for r in odd_rows:
        texts[r[0]].append([*library.encode(r[1] or "", add_special_tokens=False).ids, 0])
    for r in got:
        ids = ids_of(r.tokens)
        assert (r.start, r.n_tokens) == (start, len(ids))
        texts[r.doc_id].remove(ids)
        start += len(ids)
    token_files.write_token_files(no_docs, f"{tmp_path}/none", byte_tokenizer, end_id=0)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_grammar_expands_to_what_it_compressed():
    rng = np.random.default_rng(0)
    for _ in range(200):
        ids = rng.integers(0, rng.integers(1, 6), rng.integers(0, 300)).astype(np.uint32)
        grammar = token_files.compress(ids, base=10, least=2, most_pairs=8, rounds=20)
        assert token_files.expand(grammar).tolist() == ids.tolist()
        start = int(rng.integers(0, 200))
        assert token_files.expand(grammar, start, 40).tolist() == ids[start : start + 40].tolist()
    repeated = np.tile(np.arange(50, dtype=np.uint32), 200)
    assert len(token_files.compress(repeated, base=50).symbols) < len(repeated) / 8


def test_no_frequent_pair_stays():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 5000, 900)
    ids = np.concatenate([np.concatenate([passage, rng.zipf(1.3, 700) % 5000]) for _ in range(40)]).astype(np.uint32)
    grammar = token_files.compress(ids, base=5000)
    assert token_files.expand(grammar).tolist() == ids.tolist()
    pairs = np.stack([grammar.symbols[:-1], grammar.symbols[1:]], axis=1)
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < 16
    assert grammar.rule_lengths.max() > 32
