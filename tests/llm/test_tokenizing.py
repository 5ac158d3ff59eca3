import hashlib
import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketry.llm import queries
from docketry.llm.bpe import BacktrackingEncoder
from docketry.llm.tokenizing import TextEncoder, decode, encode, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aesd'’ \n\t\r\x0b\x1c\x85\xa0 　́‍\x00.!1²ΣİßǅÅ한😀",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'ll",
        "the",
        "ing",
        "  ",
    ),
]


@cache
def both(name: str) -> tuple[Tokenizer, TextEncoder]:
    definition = read_tokenizer(tokenizer_path(name))
    return Tokenizer.from_str(definition), TextEncoder(json.loads(definition))


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    parts = list(word)
    while candidates := [
        (merges.index(p), index)
        for index, p in enumerate(pairwise(parts))
        if p in merges
    ]:
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@pytest.mark.parametrize("seed", range(25))
def test_backtracking_encoder_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 40:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    merge_ids = [tuple(map(tokens.index, (a, b, a + b))) for a, b in merges]
    encoder = BacktrackingEncoder(
        {ord(letter): tokens.index(letter) for letter in "abc"}, merge_ids
    )
    words = ["".join(rng.choices(tokens, k=size)) for size in [*range(10)] * 15 + [120]]
    symbols = np.frombuffer("".join(words).encode(), np.uint8)
    ids, offsets = encoder.encode(symbols, np.cumsum([0, *map(len, words)]))
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert [tokens[token_id] for token_id in ids[start:end]] == reference_bpe_merge(
            word, merges
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=600, deadline=None)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
    ).map("".join)
)
def test_token_ids_match_reference_tokenizer_on_arbitrary_text(name, text):
    reference_tokenizer, encoder = both(name)
    (ids,) = encoder.encode([text.encode()]).to_pylist()
    assert ids == reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer_on_edge_case_rows(spark, name):
    reference_tokenizer, _ = both(name)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "".join(EDGE_CASE_FRAGMENTS))]),
        "ids decoded other",
    )
    rows = decode(encode(docs, tokenizer_path(name)), tokenizer_path(name)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert (
            row.ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference_tokenizer.decode(
            row.ids, skip_special_tokens=False
        )
        assert row.other == "extra"
        assert name != "byte_bpe_50k.json" or row.decoded == (row.text or "")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_skips_invalid_token_ids(spark, name):
    reference_tokenizer, _ = both(name)
    id_lists = [None, [], [70_000], [5, None, -3, 70_000, 600], [127], [7]]
    rows = decode(
        table(spark, zip(id_lists), "ids array<int>"), tokenizer_path(name)
    ).collect()
    expected = [[], [], [], [5, 600], [127], [7]]
    assert [row.decoded for row in rows] == [
        reference_tokenizer.decode(ids) for ids in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(
            encode(documents(spark, []), tokenizer_path()), tokenizer_path()
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(Path(tokenizer_path()).read_text())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer(str(tmp_path / "dropout.json"))


def test_job_hashes_match_reference_tokenizer_on_sample(spark, sample_dir):
    reference_tokenizer, _ = both(TOKENIZER_FILES[0])
    expected = set()
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.add(
            (doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
        )
    assert (
        set(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
        == expected
    )
