"""Token files: grammar and file round trips against direct encoding."""

from __future__ import annotations

import os
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginkit.llm import pair_grammar, token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=60), min_size=1, max_size=6), st.integers(2, 4))
def test_a_grammar_gives_back_every_part(parts, least_uses):
    sizes = np.array([len(part) for part in parts])
    ids = np.array([i for part in parts for i in part], dtype=np.int64)
    grammar = pair_grammar.compress(ids, sizes, least_uses)
    found, counts = pair_grammar.decode(grammar)
    assert found.tolist() == ids.tolist() and counts.tolist() == sizes.tolist()
    for i, part in enumerate(parts):
        assert pair_grammar.decode(grammar, i, i + 1)[0].tolist() == part


def test_repeated_passages_become_rules():
    ids = np.tile(np.arange(50), 200)
    grammar = pair_grammar.compress(ids, np.array([len(ids)]))
    assert len(grammar.symbols) + 2 * len(grammar.rules) < len(ids) / 10


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def directly_encoded(rows: list[tuple], end_id: int) -> list[tuple]:
    tokenizer, start, found = Tokenizer.from_file(tokenizer_file()), 0, []
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        found.append((key, start, struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    return found


def test_files_hold_every_document_in_order(spark, tmp_path):
    # Made-up texts: odd white space, marks that join letters, special tokens, emoji, one long text.
    texts = [
        None, "", " \n\t ", "Hello  WORLD, it's\x0bfine\xa0here now", "é ́ \x1c x\x85y",
        "<|endoftext|> <|startoftext|>a ΣΣ İ", "\U0001f600‍\U0001f525 12345 \x00", "word " * 5000,
    ]
    rows = [(2**60 + i, text) for i, text in enumerate(texts)] + [(None, "no id"), (2**60, None)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, ids string")
    expected = directly_encoded(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), 7)
    for by_words in (True, False):
        path = str(tmp_path / str(by_words))
        token_files.write(token_files.encoded(docs, tokenizer_file(), 7, by_words, shard_ids=50), path)
        stored = [(r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_documents(spark, path).collect()]
        assert sorted(stored, key=lambda r: r[1]) == expected
        some = token_files.read_documents(spark, path, [2**60 + 3, 5]).collect()
        assert [(r.doc_id, r.start, bytes(r.ids)) for r in some] == [r for r in expected if r[0] == 2**60 + 3]


def test_no_documents_give_no_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write(token_files.encoded(docs, tokenizer_file(), 1), str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0
