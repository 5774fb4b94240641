import json
import os
from collections import Counter
from itertools import accumulate, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skerry.llm import perfect_hash, token_counts
from skerry.llm.piece_cache import PieceCache
from skerry.llm.pretokens import PieceEncoder, read_tokenizer
from skerry.llm.token_counts import LengthTable, count_tokens
from skerry.llm.token_files import StoreFiles, TokenFiles
from skerry.llm.token_store import TokenStore, write_token_store
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

EDGE_CASE_CHARS = [
    *"aZ9 \n\t\r.'|<_é©ß字🙂\x00\x1c\x85\xa0\u1680\u2003\u2028\u2029\u205f\u3000\u180e\u0301"
]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "<|endoftext|>", "text|>"]
HASHES = st.integers(0, 2**64 - 1)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_encoder_with_small_cache_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = PieceEncoder(tokenizer_json, cached_pieces=20)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_matches_reference()


def test_uncached_words_are_batched_and_tokenized_once(library_ids):
    encoder = PieceEncoder(read_tokenizer())
    text = "".join(f" word{i}" for i in range(5000))
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    for _ in range(2):
        assert encoder.encode([text.encode()])[0].tolist() == library_ids(text)
    tokenizer_inputs = [
        string
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for string in call.args[0]
    ]
    assert len(tokenizer_inputs) < 250
    assert len(text) <= sum(map(len, tokenizer_inputs)) < 1.01 * len(text)


def test_invalid_utf8_does_not_misalign_adjacent_token_ids(library_ids):
    # Synthetic texts containing invalid UTF-8.
    texts = [
        b"one \xff two",
        b" cut\xe2\x82 short \x80\x80 three",
        b" \xed\xa0\x80 four",
        b"",
        b" five",
    ]
    ids, offsets = PieceEncoder(read_tokenizer()).encode(texts)
    expected = [library_ids(text.decode(errors="replace")) for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encodes_added_token_with_multibyte_characters():
    config = json.loads(read_tokenizer())
    config["added_tokens"].append(
        {**config["added_tokens"][0], "id": 50257, "content": "«字»"}
    )
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = [" a «字» b c", " d«字»«字» e", " f"]
    ids, offsets = PieceEncoder(json.dumps(config)).encode(
        [text.encode() for text in texts]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.integers(0, 6),
    st.lists(
        st.lists(st.binary(max_size=1) | st.binary(max_size=70), max_size=12),
        max_size=12,
    ),
)
def test_piece_cache_is_bounded_and_hits_return_correct_values(capacity, batches):
    cache = PieceCache(capacity)
    for batch in batches * 2:
        pieces, values = pa.array(batch, pa.large_binary()), [
            piece[::-1] + b"!" for piece in batch
        ]
        assert all(
            cached in (None, value)
            for cached, value in zip(cache.get(pieces).to_pylist(), values, strict=True)
        )
        cache.add(pieces, pa.array(values, pa.large_binary()))
        assert len(cache) <= 2 * capacity


@given(
    st.dictionaries(
        HASHES | st.integers(0, 9).map(lambda n: n << 40), st.integers(1, 255)
    ),
    st.lists(HASHES),
)
def test_length_table_matches_dict_lookup(entries, extra_keys):
    table = LengthTable(
        np.array(list(entries), np.uint64), np.array(list(entries.values()))
    )
    lookup_keys = [*extra_keys, *entries]
    assert table.lengths(np.array(lookup_keys, np.uint64)).tolist() == [
        entries.get(key, 0) for key in lookup_keys
    ]


@pytest.mark.parametrize("table_entries", [0, 30, 250_000])
def test_token_counts_match_reference_tokenizer_regardless_of_table_size(
    spark, library_ids, table_entries
):
    rows = [
        *make_edge_case_rows(),
        *((seed, generate_text(seed, 90, "east")) for seed in range(20)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_tokens", F.lit("mine")
    )
    result = count_tokens(docs, table_entries=table_entries)
    assert_same_rows(
        result.select("doc_id", "n_tokens"),
        [(row[0], len(library_ids(row[1]))) for row in rows],
    )
    assert_conflicting_columns_preserved(result)
    assert "Exchange" not in physical_plan(result)


def test_length_table_is_built_from_every_document_in_large_corpus(spark, monkeypatch):
    captured_hashes = set()

    def spy_length_table(hashes, lengths):
        captured_hashes.update(hashes.tolist())
        return LengthTable(hashes, lengths)

    monkeypatch.setattr(token_counts, "LengthTable", spy_length_table)
    count_tokens(
        spark.range(400).selectExpr(
            "repeat(concat(' karitomuselanopi', id), 3000) AS text"
        )
    )
    assert captured_hashes == {
        xxhash.xxh3_64_intdigest(f" karitomuselanopi{i}".encode()) for i in range(400)
    }


@pytest.mark.parametrize("counters", [0, 30, 10_000])
def test_frequency_summary_has_bounded_size_and_error(counters):
    encoder = PieceEncoder(read_tokenizer())
    batches = [
        encoder.cut([generate_text(seed, 20 * seed).encode()]) for seed in range(20)
    ]
    exact_counts = Counter(
        piece for batch in batches for piece in batch.distinct[batch.uses]
    )
    approx_counts = Counter(
        dict(
            zip(
                *token_counts._build_frequency_summary(batches, counters)
                .to_pydict()
                .values()
            )
        )
    )
    assert len(approx_counts) <= counters and approx_counts <= exact_counts
    assert all(
        undercount <= exact_counts.total() / (counters + 1)
        for undercount in (exact_counts - approx_counts).values()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 50_000])
def test_hash_function_is_perfect_and_minimal(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.compute_slots(
        hashes, pilots[perfect_hash.compute_buckets(hashes, size)], size
    )
    assert sorted(slots.tolist()) == list(range(size))


def test_edge_case_rows_round_trip_by_key_and_shards_have_no_extra_tokens(
    spark, library_ids, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((key * 7 % 60, generate_text(key, 20)) for key in range(60)),
    ]
    store_dir = tmp_path / "a store 100%"
    store = write_token_store(
        with_conflicting_columns(documents(spark, rows)), str(store_dir)
    )
    fetched = sorted(store.fetch(store.keys()).collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.key, row.ids) for row in fetched],
        [(row[0], [*library_ids(row[1]), 0]) for row in rows],
    )
    assert [row.key for row in fetched] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in fetched] == [
        0,
        *accumulate(row.n_tokens for row in fetched),
    ][:-1]
    assert [row.copy for row in fetched if row.key in (904, None)] == [0, 1, 0, 1, 2]

    shards = sorted(store_dir.glob("tokens/*"))
    assert len(shards) > 1
    assert np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist() == [
        token_id for row in fetched for token_id in row.ids
    ]
    files = TokenFiles.open(str(store_dir))
    assert all(files.get(row.key, row.copy).tolist() == row.ids for row in fetched)
    assert (
        all(files.get(key) is None for key in range(100, 900))
        and files.get(0, copy=1) is None
    )
    lookup_keys = literal_table(
        spark, [(3, 0), (3, 0), (3, 1), (777, 0)], "key bigint, copy int"
    )
    assert collect_rows(
        TokenStore(spark, str(store_dir)).fetch(lookup_keys), "key", "copy"
    ) == [(3, 0), (3, 0)]


def test_skewed_string_key_is_spread_across_shards(spark, tmp_path):
    docs = spark.range(900, numPartitions=30).selectExpr(
        "concat('é', greatest(id, 300)) AS name", "'a text' AS text"
    )
    store = write_token_store(docs, f"{tmp_path}/store", end_id=2**16, key="name")
    assert max(store.files.shard_tokens) < sum(store.files.shard_tokens) / 4
    assert (
        store.files.get("é300", copy=300)[-1] == 2**16
        and store.files.get("é300", copy=301) is None
    )


def test_shard_write_is_atomic_and_safe_to_retry(tmp_path):
    files = StoreFiles(str(tmp_path))
    with pytest.raises(RuntimeError), files.create("tokens/0.bin") as shard:
        shard.write(b"half")
        raise RuntimeError("executor lost")
    assert not (tmp_path / "tokens/0.bin").exists()
    for _ in range(2):
        with files.create("tokens/0.bin") as shard:
            shard.write(b"whole")
    assert (tmp_path / "tokens/0.bin").read_bytes() == b"whole"


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, [(1, "text")]), str(tmp_path))
