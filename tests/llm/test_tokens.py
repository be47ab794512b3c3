"""Counting, encoding, packing and storing token ids, held against the tokenizer libraries."""

import os
import time

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lethe.llm.bpe import encode_texts
from lethe.llm.packing import binary_lengths, pack_documents, write_sequences
from lethe.llm.pair_merges import pair_merger
from lethe.llm.token_counts import count_tokens, tokenizer_version
from tests.llm.conftest import texts_of


def by_key(rows, *columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=str)


def library(tokenizers_dir, name):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_reuse_of_the_cache(spark, odd_docs, no_docs, tokenizers_dir, scratch, name):
    path = os.path.join(tokenizers_dir, name)
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        encode = library(tokenizers_dir, name)
    counted = count_tokens(odd_docs, path, scratch)
    assert counted.columns == [*odd_docs.columns, "n_tokens"]
    assert by_key(counted.collect(), "doc_id", "n_tokens") == sorted(((i, len(encode(t))) for i, t in texts_of(odd_docs)), key=str)
    cache = spark.read.parquet(f"{scratch}/{tokenizer_version(path)}")
    distinct = len({t for _, t in texts_of(odd_docs)})
    assert cache.count() == distinct
    count_tokens(odd_docs, path, scratch)
    assert spark.read.parquet(f"{scratch}/{tokenizer_version(path)}").count() == distinct
    assert count_tokens(no_docs, path, scratch).count() == 0


def test_pair_merges_give_the_librarys_ids_and_the_text_again(odd_docs, no_docs, tokenizers_dir):
    encode = library(tokenizers_dir, "byte_bpe_50k.json")
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in encode_texts(odd_docs, path).collect()]
    assert sorted(got, key=str) == sorted(((i, encode(t), t) for i, t in texts_of(odd_docs)), key=str)
    assert encode_texts(no_docs, path).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab ha'sréll0 1\n\t-=.,", max_size=60))
def test_pair_merges_on_any_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    merger, _ = pair_merger(path)
    assert merger.encode_whole([text])[0] == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids if text else True


def test_packed_pieces_hold_each_document_once(odd_docs, no_docs, tokenizers_dir):
    encode = library(tokenizers_dir, "word_bpe_49k.json")
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = pack_documents(odd_docs, path, end_id=2, context=256).orderBy("doc_id", "start").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] in {1 << i for i in range(9)} and r["offset"] == 0 for r in rows)
    joined = {}
    for r in rows:
        assert len(joined.setdefault(r["doc_id"], [])) == r["start"]
        joined[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] * 4 == len(r["ids"])
    assert joined == {i: [*encode(t), 2] for i, t in texts_of(odd_docs)}
    assert pack_documents(no_docs, path, 2).count() == 0
    with pytest.raises(ValueError):
        pack_documents(odd_docs, path, 2, context=1000)


def test_sequences_are_stored_by_length(odd_docs, no_docs, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    packed = pack_documents(odd_docs, path, end_id=2, context=256)
    stored = write_sequences(packed, f"{scratch}/some")
    assert stored.schema.names == packed.schema.names
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, packed.collect()), key=str)
    lengths = {int(name.split("=")[1]) for name in os.listdir(f"{scratch}/some") if "=" in name}
    assert lengths == {r["length"] for r in packed.select("length").collect()}
    assert write_sequences(pack_documents(no_docs, path, 2), f"{scratch}/none").count() == 0


def test_binary_lengths():
    for n in range(1, 2000):
        lengths = binary_lengths(n, 256)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
