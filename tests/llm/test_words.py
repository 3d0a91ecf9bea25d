"""Property-based tests comparing NumPy tokenization and hashing with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.buckets import distinct_postings
from starloom.llm.words import TokenizedTexts
from tests.llm.samples import words

PIECES = ["a", "b", "é", "😀", "\0", "eight888", " ", "\n", "\t", "\x1c", " "]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex(texts):
    tokenized = TokenizedTexts.split(
        pa.array(["sliced away", *texts], pa.string()).slice(1)
    )
    expected = [word for text in texts for word in words(text)]
    distinct, indices = tokenized.distinct()
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert distinct.take(indices).to_pylist() == expected
    assert tokenized.single_spaced().data.tobytes().decode() == "".join(
        f"{word} " for word in expected
    )


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_unique_and_consistent_across_batches(texts, size):
    pairs = set()
    for batch in (texts, texts[::-2]):
        tokenized = TokenizedTexts.split(pa.array(batch, pa.string()))
        ngrams = [
            tuple(tokens[start : start + size])
            for tokens in map(words, batch)
            for start in range(len(tokens) - size + 1)
        ]
        pairs |= set(
            zip(
                ngrams,
                tokenized.ngram_hashes(tokenized.windows(size)[0], size).tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


@given(st.lists(st.lists(st.integers(-3, 3), max_size=8), max_size=5))
@settings(deadline=None, database=None)
def test_distinct_postings_removes_duplicates_and_preserves_order(hashes_by_row):
    postings = [
        (value, row) for row, values in enumerate(hashes_by_row) for value in values
    ]
    hashes, rows = np.array(postings, np.int64).reshape(-1, 2).T
    assert list(zip(*distinct_postings(hashes, rows), strict=True)) == list(
        dict.fromkeys(postings)
    )
