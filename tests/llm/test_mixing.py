"""Test source mixing against a sequential reference scheduler and check the per-source deviation bound."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from starloom.llm.mixing import mix_sources, build_pfair_period, to_integer_shares
from tests.comparison import to_sorted_rows
from tests.llm.samples import LONG_DOC_WORD_COUNT, make_documents_df, generate_text

SOURCE_SIZES = {None: 7, "books": 20, "unused": 5, "web": 90}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    (doc_id, [None, "", "text"][doc_id % 3], None, source)
    for doc_id, source in enumerate(SOURCES)
]
EDGE_CASE_ROWS = [
    (None, "no id", None, "web"),
    ROWS[30],
    (31, generate_text(1, LONG_DOC_WORD_COUNT), None, "books"),
]


def allocate_slots_sequentially(weights, n_slots):
    slot_counts, schedule = Counter(), []
    for slot in range(n_slots):
        eligible_sources = [
            source
            for source, weight in weights.items()
            if math.floor(slot_counts[source] / weight) <= slot
        ]
        schedule.append(
            min(
                eligible_sources,
                key=lambda source: math.ceil(
                    (slot_counts[source] + 1) / weights[source]
                ),
            )
        )
        slot_counts[schedule[-1]] += 1
    return schedule


def test_source_deviation_stays_below_one_block():
    rng = random.Random(1)
    for _ in range(100):
        shares = [
            rng.choice([1, 2, rng.randrange(1, 60)]) for _ in range(rng.randrange(1, 9))
        ]
        slot_counts = Counter()
        for elapsed, slot in enumerate(build_pfair_period(shares), 1):
            slot_counts[slot.source_number] += 1
            assert all(
                abs(slot_counts[source_number] - elapsed * share / sum(shares)) < 1
                for source_number, share in enumerate(shares)
            )


def test_integer_shares_are_exact_for_simple_weights_and_nonzero_for_tiny_weights():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1 / 3, 2 / 3]) == [1, 2]
    assert to_integer_shares([1, 1e-9])[1] == 1


def test_stream_matches_schedule_and_includes_every_document(spark):
    weights = {None: Fraction(1, 7), "books": Fraction(2, 7), "web": Fraction(4, 7)}
    mixed_df = mix_sources(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        {**weights, "absent": 5},
        block_size=4,
    )
    stream = mixed_df.orderBy("position").collect()
    assert [row.position for row in stream] == list(range(len(stream)))
    assert [row.source for row in stream] == [
        source
        for source in allocate_slots_sequentially(weights, len(stream) // 4)
        for _ in range(4)
    ]
    assert all(row.release <= row.slot < row.deadline for row in stream)
    assert (stream[-1].source, stream[-1].block) == ("web", 22)
    for source in weights:
        source_rows, size = [
            row for row in stream if row.source == source
        ], SOURCE_SIZES[source]
        assert sorted(row.doc_id for row in source_rows[:size]) == [
            row[0] for row in ROWS if row[3] == source
        ]
        assert all(
            (row.doc_id, row.epoch) == (source_rows[i % size].doc_id, i // size)
            for i, row in enumerate(source_rows)
        )


def test_default_weights_upsample_small_sources_regardless_of_row_order(spark):
    mixed_dfs = (
        mix_sources(make_documents_df(spark, rows), n_slots=50)
        for rows in (ROWS, ROWS[::-1])
    )
    forward, backward = (
        to_sorted_rows(df, ["position", "doc_id", "source", "weight"])
        for df in mixed_dfs
    )
    total = sum(size**0.7 for size in SOURCE_SIZES.values())
    expected = {source: size**0.7 / total for source, size in SOURCE_SIZES.items()}
    assert forward == backward and len(forward) == 400
    assert {source: weight for _, _, source, weight in forward} == pytest.approx(
        expected, abs=1e-4
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_documents_df(spark, ROWS), {"web": -1})
