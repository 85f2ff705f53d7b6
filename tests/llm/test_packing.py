"""Tests for sequence packing: token ID round trips and efficiency against best-fit decreasing."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from recordflow.llm import queries, subwords
from recordflow.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from recordflow.llm.subwords import Encoder, resolve_tokenizer_path
from recordflow.sources.literals import literal_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    generate_text,
    sample_rows,
)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_best_fit_bins(lengths, capacity):
    bins_by_free_space = np.zeros(capacity + 1, int)
    bins_by_free_space[capacity] = len(lengths)
    for length in sorted(lengths, reverse=True):
        free_space = length + np.argmax(bins_by_free_space[length:] > 0)
        bins_by_free_space[free_space] -= 1
        bins_by_free_space[free_space - length] += 1
    return len(lengths) - bins_by_free_space[capacity]


def count_valid_sequences(packed_chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_sample_documents_match_reference_packing(spark, data_root):
    packed_chunks = queries.packed_sequences(spark, str(data_root / "sf0.01")).collect()
    expected_chunks = reference_chunks(
        sample_rows(data_root, "documents", "doc_id", "text"), 4096
    )
    assert_same_rows(
        [row[:5] for row in packed_chunks],
        [(*fields, crc32(ids)) for *fields, ids in expected_chunks],
    )
    best_fit_count = count_best_fit_bins([row.length for row in packed_chunks], 4096)
    assert count_valid_sequences(packed_chunks, 4096) == best_fit_count


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, []], ids=len)
def test_edge_case_rows_round_trip_through_sequences(spark, rows):
    packed_df = pack_chunks(
        tokenize_and_chunk(
            documents(spark, rows), resolve_tokenizer_path(), 301, end_id=1
        ),
        301,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_chunks = packed_df.collect()
    assert count_valid_sequences(packed_chunks, 301) == len(sequences)
    unpacked_chunks = [
        (
            *chunk[:4],
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in packed_chunks
    ]
    assert_same_rows(unpacked_chunks, reference_chunks(rows, 301))


LENGTH_DISTRIBUTIONS = {
    "log-normal": lambda rng: min(int(rng.lognormvariate(4, 1)) + 1, 512),
    "uniform": lambda rng: rng.randint(1, 512),
    "a third alike": lambda rng: rng.choice(
        [1, rng.randint(1, 300), rng.randint(200, 300)]
    ),
}


@pytest.mark.parametrize(
    "length", LENGTH_DISTRIBUTIONS.values(), ids=LENGTH_DISTRIBUTIONS
)
def test_multi_range_packing_efficiency_is_close_to_sequential_best_fit(spark, length):
    rng = Random(0)
    lengths = [length(rng) for _ in range(12_000)]
    chunks_df = literal_rows(spark, "id bigint, length int", enumerate(lengths))
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["row", "size", "kind", "offset"], lit("mine"))
    )
    packed_chunks = pack_chunks(chunks_df, 512, range_rows=1_000).collect()
    assert sorted((row.id, row.length) for row in packed_chunks) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(packed_chunks, 512) <= 1.005 * count_best_fit_bins(
        lengths, 512
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(literal_rows(spark, "length int", [(5,), (length,)]), 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    edge_cases = [
        "",
        " ",
        "It's ΟΔΟΣ \u0301x a<|endoftext|>b \u00a0 J\u030c",
        EDGE_CASE_TEXT_DOCS[5][1],
    ]
    for seed in range(6):
        texts = [generate_text(seed, 80, vocabulary=200), *edge_cases]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected
