"""Tests the BPE encoder and decoder against the `tokenizers` library as a reference."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from idloom.functions.frames import create_local_df
from idloom.llm import jobs
from idloom.llm.bpe import BpeTokenizer, decode_tokens, encode_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    make_documents_df,
    read_sample_column,
)

FRAGMENTS = [
    *"aeinst'AS 019.,!\t\n\r\x00\x1c\x1f\x85\xa0\xadΣςİıẞǅ½Ⅷ²漢한😀",
    # Uncommon whitespace, combining marks, and letters that compose under Unicode normalization.
    *map(
        chr,
        [
            0x180E,
            0x2003,
            0x2028,
            0x200B,
            0x3000,
            0xFEFF,
            0x301,
            0x323,
            0x212B,
            0x1112,
            0x1161,
        ],
    ),
    *[
        "'s",
        "'LL",
        "'re",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]


def load_reference_tokenizer(name=jobs.TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference(name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, "ha" * 50_000, *random_texts]
    tokenizer = BpeTokenizer.from_file(name)
    reference = load_reference_tokenizer(name)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_unicode_code_points_match_reference(name):
    """Encode each code point next to a letter, a digit and combining marks. From U+20000 on, test only a sample."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 251),
    ]
    texts = [f"a{char}1{char} q\u0301{char}\u0323" for char in map(chr, code_points)]
    expected = load_reference_tokenizer(name).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = BpeTokenizer.from_file(name).encode(pa.array(texts)).to_pylist()
    assert [
        hex(code)
        for code, actual, reference in zip(code_points, encoded, expected)
        if actual != reference.ids
    ] == []


def test_encodes_recent_unicode_characters_on_executors(spark):
    texts = ["a\U00010d50b \u0c5cc", "q\u0301\u1dfa <|endoftext|> \U000323b0x"]
    rows = collect_by_id(
        encode_texts(
            make_documents_df(spark, texts), BpeTokenizer.from_file(jobs.TOKENIZER_FILE)
        )
    )
    expected = load_reference_tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [rows[doc_id].token_ids for doc_id in range(2)] == [
        encoding.ids for encoding in expected
    ]


def test_byte_level_round_trip_preserves_text(spark):
    tokenizer = BpeTokenizer.from_file("byte_bpe_50k.json")
    rows = decode_tokens(
        encode_texts(make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        row.decoded == (row.text or "") for row in rows
    )


def test_unknown_ids_are_skipped(spark):
    df = create_local_df(
        spark,
        [(0, None), (1, []), (2, [0, None, -5, 10**6, 1])],
        "doc_id long, token_ids array<int>",
    )
    decoded = collect_by_id(
        decode_tokens(df, BpeTokenizer.from_file(jobs.TOKENIZER_FILE))
    )
    assert [decoded[doc_id].decoded for doc_id in range(3)] == ["", "", '! "']


def test_token_round_trip_on_sample_data(spark, sample_dir):
    reference = load_reference_tokenizer()
    expected = {}
    for doc_id, text in read_sample_column(sample_dir, "documents", "text").items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected[doc_id] = len(ids), digest(" ".join(map(str, ids))), digest(decoded)
    assert {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(
            jobs.token_round_trip(spark, sample_dir)
        ).items()
    } == expected
