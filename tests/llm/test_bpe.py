import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seqframe.llm import bpe
from seqframe.llm.bpe import Vocabulary, decode_tokens, encode_documents
from seqframe.llm.pretokenize import Pretokenizer
from seqframe.llm.texts import unflatten_bytes, flatten_bytes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashes,
)
from tests.samples import collect_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "''''   \n\t\xa0\x85sStrevmld1²!é中😀\N{COMBINING ACUTE ACCENT}", max_size=14
)


def load_tokenizer(name="byte_bpe_50k.tiktoken"):
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    options = {
        "pat_str": PRETOKENIZER_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return vocabulary, tiktoken.Encoding(name, **options)


@pytest.fixture(scope="module")
def splitter():
    return Pretokenizer()


@settings(max_examples=1500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_pretokenizer_matches_reference_regex(splitter, texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = unflatten_bytes(data, splitter.piece_offsets(data, offsets)).to_pylist()
    assert pieces == [
        match.encode()
        for text in texts
        for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_across_code_points_with_small_cache(
    name, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 2000)
    (vocabulary, reference), rng = load_tokenizer(name), random.Random(0)
    snippets = [
        f"a{chr(code_point)}1 "
        for code_point in [*range(0xD800), *range(0xE000, 0x32400)]
    ]
    texts = ["".join(snippets[n : n + 5000]) for n in range(0, len(snippets), 5000)]
    alphabets = ["ab", "=-", "the ", "é中0"]
    texts += ["".join(rng.choices(rng.choice(alphabets), k=n)) for n in range(120)]
    texts += [generate_text(rng, 200), "".join(rng.choices("abcdefgh", k=20_000))]
    texts += [" " * 999 + "<|endoftext|>"]
    encoder = bpe._Encoder(vocabulary)
    for start in range(0, len(texts), 9):
        batch = texts[start : start + 9]
        ids = encoder.encode(pa.array(batch)).field("ids")
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in batch]


def test_edge_case_rows_round_trip_with_correct_offsets(spark):
    vocabulary, reference = load_tokenizer()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "It's long. " * 200_000]),
        *[(1, "twice")] * 2,
        (None, "x"),
    ]
    encoded = encode_documents(
        with_clashes(documents(spark, rows), "tokens"), vocabulary
    )
    actual = collect_rows(
        encoded.select("text", "tokens.*", decode_tokens("tokens.ids", vocabulary))
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(
        encoded.drop("tokens")
    )
    for text, ids, offsets, decoded in actual:
        assert (
            ids == reference.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
        assert (
            np.diff([*offsets, len(decoded)]).tolist()
            == vocabulary.lengths[ids].tolist()
        )


def test_invalid_utf8_is_read_as_the_replacement_character(spark):
    vocabulary, reference = load_tokenizer()
    # The 0xFF byte is intentionally invalid UTF-8.
    encoded = encode_documents(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary
    )
    assert encoded.select("tokens.ids").first().ids == reference.encode_ordinary("a�b")


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Vocabulary(ranks | {b"ab": 257}).decode(pa.array([[256]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
