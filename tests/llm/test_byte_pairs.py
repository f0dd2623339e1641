"""Tests for byte-level BPE against tiktoken and a naive merge loop. All texts are synthetic."""

import hashlib
import os
import random
import sys
import tracemalloc
from itertools import islice, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.byte_pairs import _Codec, decode, encode, read_ranks
from milepost.llm.merging import BytePairMerger
from milepost.llm.pretokens import SPLIT_PATTERN, chunk_texts, pretokenize
from milepost.llm.queries import RANKS_FILE, byte_pair_round_trip
from tests.llm.corpus import make_documents, generate_text, collect_sorted

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


def reference_bpe_encode(pretoken: bytes, ranks: dict) -> list[int]:
    tokens = [bytes([byte]) for byte in pretoken]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return [ranks[token] for token in tokens]


@given(
    st.lists(
        st.text("  \n\t\xa0\x1c\x00'''stremvldSé語1½.!🙂", max_size=14), max_size=30
    )
)
def test_pretokenize_matches_split_pattern(texts):
    pretokens, counts = pretokenize(pa.array(texts, pa.string()))
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert pretokens.to_pylist() == [
        match.encode() for text_matches in matches for match in text_matches
    ]
    assert counts.tolist() == list(map(len, matches))


@given(
    st.lists(st.none() | st.text("  \n\xa0''slré語1.🙂", max_size=30)),
    st.integers(1, 9),
)
def test_chunking_preserves_pretokens(texts, chunk_bytes):
    chunks, counts = chunk_texts(pa.array(texts, pa.string()), chunk_bytes)
    remaining = iter(chunks.to_pylist())
    for text, count in zip(texts, counts, strict=True):
        pretokens = [
            regex.findall(SPLIT_PATTERN, chunk) for chunk in islice(remaining, count)
        ]
        assert sum(pretokens, []) == regex.findall(SPLIT_PATTERN, text or "")


def test_peak_memory_grows_sublinearly_with_text_length(ranks, library):
    codec = _Codec(ranks)
    text = generate_text(random.Random(2), 400_000)
    peaks = []
    assert codec.encode(pa.array([text])).to_pylist() == [library(text)]
    for texts in (pa.array([text]), pa.array([text * 6])):
        tracemalloc.start()
        codec.encode(texts)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2.2 * peaks[0]


@given(
    st.lists(
        st.text("abc", min_size=2, max_size=4).map(str.encode), unique=True, max_size=25
    ),
    st.lists(st.text("aabc", min_size=1, max_size=60).map(str.encode), max_size=8),
    st.sampled_from([1, 3, 8, 512]),
)
def test_merge_matches_reference_for_any_ranks_and_width(tokens, pretokens, width):
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    merged = BytePairMerger(ranks, width).merge(pa.array(pretokens, pa.binary()))
    assert merged.to_pylist() == [
        reference_bpe_encode(pretoken, ranks) for pretoken in pretokens
    ]


def test_ties_merge_leftmost_and_exact_vocabulary_matches_are_not_split(spark):
    ranks = BYTE_RANKS | {b"aa": 300, b"xyz": 301}
    encoded = encode(
        make_documents(spark, [(1, "aaa"), (2, "xyz"), (3, "xyzz")]), ranks
    )
    assert collect_sorted(encoded) == [
        (1, [300, 97]),
        (2, [301]),
        (3, [120, 121, 122, 122]),
    ]


def test_edge_cases_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(1)
    long_pretokens = [
        "a" * 30_001,
        " " * 9_000 + "x",
        "".join(rng.choices("etaoin語", k=20_000)),
    ]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "We'll  see\r\n\n 12 ¾ 🙂",
        generate_text(rng, 400_000),
    ]
    rows = [*enumerate(texts + long_pretokens), (4, texts[4]), (None, "no id")]
    result = decode(encode(make_documents(spark, rows), ranks), ranks)
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_sorted(result) == sorted(
        expected, key=lambda row: (row[0] is None, row[0])
    )


def test_unicode_character_classes_match_tiktoken(spark, ranks, library):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point >> 11 != 0x1B
    ]
    texts = ["".join(f"{c}'s" for c in characters[n::16]) for n in range(16)]
    encoded = (
        encode(make_documents(spark, enumerate(texts)), ranks)
        .toArrow()
        .sort_by("doc_id")
    )
    assert encoded["ids"].equals(
        pa.chunked_array([map(library, texts)], encoded["ids"].type)
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 300], [], None, [104, None], [299], [301], [-1], [0xC3]]
    rows = [(n, ids, "extra") for n, ids in enumerate(id_lists)]
    encoded = spark.createDataFrame(
        rows, "n int, ids array<int>, decoded string"
    ).coalesce(1)
    decoded = decode(encoded, BYTE_RANKS | {b"ey": 300}).select("n", "decoded")
    assert [row[1] for row in collect_sorted(decoded)] == [
        b"hey",
        b"",
        *[None] * 5,
        b"\xc3",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(encode(make_documents(spark, []), BYTE_RANKS), BYTE_RANKS).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(str(tmp_path / "ranks"))


def test_query_matches_tiktoken(spark, fleet, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{fleet}/documents.parquet").to_pylist()
    encoded = ((doc["doc_id"], doc["text"], library(doc["text"])) for doc in docs)
    assert collect_sorted(byte_pair_round_trip(spark, fleet)) == sorted(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    )
