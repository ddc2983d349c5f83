import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import packing, rans, token_store
from tallyhouse.llm.queries import tokenizer_file
from tallyhouse.llm.subwords import TextEncoder

# Made up to hold every kind of white space run, special tokens and empty texts.
TEXTS = ["", "a", " ", "  ", "a  b", "x\n y", "x \n y", "x\n \n y", "<|endoftext|> foo <|startoftext|>", " lead", "trail ", "Σας ΑΣ", "a   b \n\n c",
         "é ́x", "don't 's it's", "\n", "\t a", None, "word " * 5000, "a"]
ROWS = [(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_text_ids(name):
    encoder = TextEncoder(tokenizer_file(name), capacity=20)
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        ids, sizes = encoder.encode(texts)
        for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            assert found.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 1024, 300_000])
def test_blocks_decode_whole_and_by_segment(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint32)
    table = rans.FrequencyTable(np.bincount(ids, minlength=1))
    data = rans.encode_block(ids, table)
    assert (rans.decode_block(data, table) == ids).all()
    if n > rans.STRIDE * rans.LANES:
        assert (rans.decode_block(data, table, range(1, 2)) == ids[rans.STRIDE * rans.LANES:]).all()
        with pytest.raises(ValueError):
            rans.decode_block(data[:-4] + b"zzzz", table)


def test_store_returns_all_ids_in_order(spark, docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    token_store.write_store(docs, f"{scratch}/store", path, block_tokens=100)
    rows = token_store.read_store(spark, f"{scratch}/store").orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    for (doc_id, text, _), row in zip(sorted(ROWS, key=lambda r: (r[0] is not None, r[0])), rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_store_of_an_empty_table(spark, docs, scratch):
    token_store.write_store(docs.limit(0), f"{scratch}/store", tokenizer_file("byte_bpe_50k.json"))
    assert token_store.read_store(spark, f"{scratch}/store").count() == 0


def test_histogram_packing_places_every_length_once():
    histogram = {10: 3, 7: 5, 4: 1, 3: 9, 1: 2}
    patterns = packing.pack_histogram(histogram, 10)
    assert all(sum(p) <= 10 for _, p in patterns)
    assert {k: sum(n * p.count(k) for n, p in patterns) for k in histogram} == histogram
    assert sum(n for n, _ in patterns) == 10
    assert packing.pack_histogram({100: 1000}, 2048) == [(50, [100] * 20)]


def test_packed_sequences_hold_every_id_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=64).withColumn("crc", F.crc32("ids")).toPandas()
    filled = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert filled.sum().max() <= 64 and (filled.cumsum() - rows.length == rows.offset).all()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _ in ROWS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = rows[rows.doc_id.isna() if doc_id is None else rows.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        assert all(crc32(ids[r.start:r.start + r.length].tobytes()) == r.crc for r in own.itertuples())
    assert packing.pack(docs.limit(0), path).count() == 0


def test_the_tokenizer_folder_is_named_by_the_environment():
    assert tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
