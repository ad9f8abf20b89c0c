"""Token files and packing against direct encoding, and codes against the values they hold."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import pyarrow as pa
from aulamart.llm import direct_codes, tokens
from aulamart.llm.retrieval_packing import ShardIndex, pack_documents, pack_shard
from aulamart.llm.token_files import read_token_index, segment_levels, write_token_files
from aulamart.llm.tokens import encode_texts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=300), st.data())
def test_codes_give_any_value(values, data):
    levels = direct_codes.encode(np.array(values, np.uint32))
    positions = data.draw(st.lists(st.integers(0, len(values) - 1), max_size=20)) if values else []
    assert direct_codes.read(levels, np.array(positions, np.int64)).tolist() == [values[k] for k in positions]


def test_codes_of_many_values():
    values = np.random.default_rng(1).integers(0, 1 << 20, 200_000).astype(np.uint32)
    assert (direct_codes.read(direct_codes.encode(values), np.arange(len(values))[::-1]) == values[::-1]).all()


def test_words_encode_as_their_text(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet=" \n\t \x1cab'1.é中", max_size=30))
    def check(text):
        (found,) = encode_texts(pa.array([text]), tokenizer_path, 0)
        assert found.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]

    check()
    for text in ("Ġ Ġa ĠĠ b", "a <|endoftext|> b <|endoftext|>c", "a\u00a0 \u00a0b c", "a\u3000 \u2028b  c", "it's a's, x.\ny 's"):
        (found,) = encode_texts(pa.array([text]), tokenizer_path, 0)
        assert found.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_new_words_are_encoded_many_at_a_time(tokenizer_path, monkeypatch):
    words, encoded = tokens._load(tokenizer_path), []
    plain = words.ids
    monkeypatch.setattr(words, "ids", lambda texts: encoded.extend(texts) or plain(texts))
    text = " ".join(f"manyatatime{i}" for i in range(3000))
    (found,) = encode_texts(pa.array([text]), tokenizer_path, 0)
    assert found.tolist() == [*Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids, 0]
    assert len(encoded) < 100


def direct(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [(row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id]) for row in rows]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_all_documents_in_order(spark, odd, odd_rows, empty, tokenizer_path, tmp_path):
    folder = f"{tmp_path}/tokens"
    write_token_files(odd, folder, tokenizer_path, segment_bytes=500)
    found = sorted(read_token_index(spark, folder).collect(), key=lambda r: r["start"])
    documents = direct(odd_rows, tokenizer_path, 0)
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["ids_crc32"]) for r in found) == sorted(
        (i or -1, len(ids), crc(ids)) for i, ids in documents
    )
    assert [r["doc_id"] or -1 for r in found] == sorted(i or -1 for i, _ in documents)
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1]]
    segment = spark.read.parquet(folder).where("n > 20").first()
    assert direct_codes.read(segment_levels([x.asDict() for x in segment["levels"]]), np.array([segment["n"] - 1])).tolist() == [0]
    write_token_files(empty, f"{folder}-empty", tokenizer_path)
    assert read_token_index(spark, f"{folder}-empty").count() == 0


def test_pieces_hold_every_token_once(odd, odd_rows, empty, tokenizer_path):
    found = pack_documents(odd, tokenizer_path, window=64).collect()
    documents = direct(odd_rows, tokenizer_path, 1)
    assert sum(r["length"] for r in found) == sum(len(ids) for _, ids in documents)
    by_id = dict(documents)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] is not None:
            assert r["ids_crc32"] == crc(by_id[r["doc_id"]][r["start"] : r["start"] + r["length"]])
            assert r["doc_tokens"] == len(by_id[r["doc_id"]])
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack_documents(empty, tokenizer_path).count() == 0


def test_a_seed_takes_its_nearest_documents():
    about = [np.array([10 * topic + k for k in range(5)] * 4, np.uint16) for topic in (1, 2, 3, 4, 1, 2, 3, 4)]
    pieces = list(pack_shard(about, window=40))
    together = {}
    for row, _, _, sequence, _ in pieces:
        together.setdefault(sequence, set()).add(row % 4)
    assert all(len(topics) == 1 for topics in together.values())


def test_an_index_takes_few_bytes_a_posting():
    random = np.random.default_rng(1)
    documents = [random.integers(0, 50_000, 400).astype(np.uint16) for _ in range(2000)]
    tracemalloc.start()
    index = ShardIndex(documents)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(index.rows)
