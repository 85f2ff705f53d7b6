"""Test corpus-wide aggregation over blocks and buckets against an in-memory count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recordflow.llm import ragged
from recordflow.llm.blocks import Blocks, Tally
from recordflow.llm.documents import select_texts
from recordflow.llm.words import split_words, hash_strings
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


@pytest.mark.usefixtures("many_blocks")
def test_totals_are_exact_and_blocks_are_balanced_under_skew(spark):
    rows = [(n, generate_text(n, 50, 300)) for n in range(600)] + [
        (None, generate_text(0, 50, 300))
    ] * 300
    blocks = Blocks(select_texts(documents(spark, rows)))
    num_buckets = np.uint64(blocks.count)

    def count_words(block):
        words = split_words(block["text"])
        bucket_ids = hash_strings(words.vocabulary) % num_buckets
        return Tally(
            words.vocabulary,
            bucket_ids,
            np.bincount(words.codes),
            words.codes,
            words.bounds,
        )

    def sum_word_frequencies(block, block_tally, totals):
        sums = ragged.segment_sums(totals.counts[block_tally.codes], block_tally.bounds)
        return pa.table(
            [block["doc_id"], sums, np.full(len(block), len(block))], list("abc")
        )

    actual = blocks.with_totals(
        count_words, pa.string(), sum_word_frequencies, "a bigint, b bigint, c bigint"
    ).collect()
    counts = Counter(word for _, text in rows for word in text.split())
    expected = [(doc_id, sum(map(counts.get, text.split()))) for doc_id, text in rows]
    assert_same_rows([row[:2] for row in actual], expected)
    assert blocks.count > 16 and max(block_rows for *_, block_rows in actual) < 70
