"""Test token counts against exhaustive segmentation and the SentencePiece unigram encoder."""

import math
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm import token_counts
from starloom.llm.arrays import run_sums
from starloom.llm.queries import TOKENIZER_FILE
from starloom.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    piece_log_probabilities,
)
from tests.llm.samples import (
    LONG_DOC_WORD_COUNT,
    collect_by_id,
    make_corpus_df,
    generate_text,
)

TEXTS = {
    doc_id: generate_text(doc_id, 30, ("aa", "bb", "cc")[doc_id % 3])
    for doc_id in range(60)
}
TEXTS |= {
    60: "",
    61: "   two  spaces\tand\nlines ",
    62: "数字 12345 😀🦩 <s>",
    63: "The quick brown fox, again.",
}


@pytest.fixture(scope="module")
def bpe_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_unigram_model(pieces):
    """Return a serialized SentencePiece unigram model with byte fallback and no text normalization."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    unknown_type, normal_type, byte_type = 2, 1, 6
    entries = [
        ("<unk>", 0, unknown_type),
        *((f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    entries += [(piece, score, normal_type) for piece, score in pieces.items()]
    encoded_entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in entries
    )
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return (
        b"".join(encode_field(1, entry) for entry in encoded_entries)
        + byte_fallback
        + keep_spaces
    )


@pytest.mark.parametrize("trie_depth", [2, 100])
def test_forward_scores_match_exhaustive_segmentation(monkeypatch, trie_depth):
    monkeypatch.setattr(token_counts, "MAX_TRIE_DEPTH", trie_depth)
    rng = random.Random(1)
    pieces = {
        piece: -rng.uniform(1, 9)
        for piece in ["a", "b", "ab", "ba", "abab", "bbb", "éa", "aé😀"]
    }
    vocabulary = UnigramVocabulary.of(pieces)

    def score_segmentations(text):
        prefixes = [
            (len(piece), score, 1)
            for piece, score in pieces.items()
            if text.startswith(piece)
        ]
        if text and text[0] not in pieces:
            prefixes.append((1, vocabulary.unknown_score, len(text[0].encode())))
        results = [
            (score + suffix_score, count + suffix_count)
            for size, score, count in prefixes
            for suffix_score, suffix_count in score_segmentations(text[size:])
        ]
        return results or [(0.0, 0)]

    texts = ["".join(rng.choices("aaabbbé😀", k=rng.randrange(10))) for _ in range(500)]
    pretokens, offsets = vocabulary.pretokens(pa.array(texts))
    sums = (
        run_sums(values, offsets) for values in vocabulary.forward_scores(pretokens)
    )
    for text, *actual in zip(texts, *sums, strict=True):
        best_score, n_tokens = max(score_segmentations(text))
        marginal = math.log(
            sum(math.exp(score) for score, _ in score_segmentations(text))
        )
        assert actual == pytest.approx([n_tokens, best_score, marginal])


def test_counts_match_unigram_encoder(spark, bpe_file, tmp_path):
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        build_unigram_model(
            piece_log_probabilities(SentencePieceProcessor(str(bpe_file)))
        )
    )
    encode = SentencePieceProcessor(str(model_file)).encode
    expected = {doc_id: len(encode(text)) for doc_id, text in TEXTS.items()}
    texts = TEXTS | {
        70: None,
        71: " ".join([TEXTS[63]] * LONG_DOC_WORD_COUNT),
        72: "ab" * 1500,
    }
    expected |= {
        70: 0,
        71: expected[63] * LONG_DOC_WORD_COUNT,
        72: len(encode(texts[72])),
    }
    assert (
        collect_by_id(
            count_tokens(make_corpus_df(spark, texts), model_file), "n_tokens"
        )
        == expected
    )


def test_counts_approximate_bpe_encoder(spark, bpe_file):
    expected_total = sum(
        map(len, SentencePieceProcessor(str(bpe_file)).encode(list(TEXTS.values())))
    )
    counts_by_id = collect_by_id(
        count_tokens(make_corpus_df(spark, TEXTS), bpe_file), "n_tokens"
    )
    assert sum(counts_by_id.values()) == pytest.approx(expected_total, rel=0.1)
    assert count_tokens(make_corpus_df(spark, {}), bpe_file).isEmpty()
