"""Document scoring using language models trained on the corpus itself.

The attention model is trained for one epoch, split into phases. In each phase, every task trains
a model replica on its partition, and Spark averages the replicas' weights (McDonald et al.,
"Distributed training strategies for the structured perceptron", 2010). Phases double in size, so
averaging is most frequent early in training, when the replicas diverge fastest.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from recordflow.llm import ragged
from recordflow.llm.attention import Adam, Architecture, AttentionModel
from recordflow.llm.blocks import Blocks, Tally, Totals
from recordflow.llm.documents import select_texts
from recordflow.llm.subwords import Subwords, gather_token_ids, append_end_token
from recordflow.llm.words import Words, split_words, hash_strings
from recordflow.sources.scratch import save_scratch_table

_SMOOTHING = 0.1
_COUNTS_SCHEMA = (
    "doc_id bigint, held_out boolean, n_words bigint, known_words bigint, new_words bigint, "
    "log_counts double, ids binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Architecture and training hyperparameters for the attention model."""

    shape: Architecture = field(default_factory=Architecture)
    phases: int = 4
    rate: float = 0.02
    windows_per_step: int = 128
    # A replica learns little from only a few steps, so small phases use fewer tasks.
    least_tokens_per_task: int = 1_000_000


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str,
    training: TrainingConfig | None = None,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows. ASCII letters are lowercased.

    Returns `doc_id`, `held_out` and two log10 probabilities for each row. `score` comes from the
    attention model, over `n_subwords` tokens. `base_score` comes from a word unigram model with
    additive smoothing of 0.1, over `n_tokens` words, of which `n_known` occur among the
    `train_tokens` training tokens. Both models count the end of a text as an extra token.

    Null text is treated as empty. Rows where `held_out` is null are used for training. All rows
    count, including duplicates and rows with a null ID. With no training data, the model is uniform
    and the base score is 0. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    subwords = Subwords.from_file(docs.sparkSession, tokenizer_path)
    blocks = Blocks(
        select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    )
    count_fn = partial(_count_words, blocks.count)
    finalize_fn = partial(_count_and_encode, subwords.size)
    encode_fn = partial(_encode_words, subwords)
    counts_df = save_scratch_table(
        blocks.with_totals(
            count_fn, pa.string(), finalize_fn, _COUNTS_SCHEMA, encode_fn
        )
    )

    train_df = counts_df.filter(~col("held_out")).select("ids")
    model = train(train_df, subwords.size, training or TrainingConfig())
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    id_type = _token_id_dtype(subwords.size)

    @arrow_udf("double")
    def log_probability(ids: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.log_probabilities(
                *ragged.from_binary_array(ids, id_type)
            )
        )

    return counts_df.select(
        "doc_id",
        "held_out",
        *_unigram_columns(counts_df),
        (log_probability("ids") / math.log(10)).alias("score"),
        (octet_length("ids") / id_type.itemsize).cast("bigint").alias("n_subwords"),
    )


def train(train_df: DataFrame, end_id: int, training: TrainingConfig) -> AttentionModel:
    """Train for one epoch on `ids`: token IDs up to `end_id`, in the smallest dtype that fits."""
    id_type = _token_id_dtype(end_id)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        id_arrays = (
            ragged.from_binary_array(batch["ids"], id_type)[0] for batch in batches
        )
        return sum(
            (np.bincount(ids, minlength=end_id + 1) for ids in id_arrays),
            np.zeros(end_id + 1),
        )

    counts = _sum_over_tasks(train_df, count_tokens, end_id + 1)
    model = AttentionModel.initial(counts, training.shape)
    n_buckets = 2**training.phases - 1
    bucket = pmod(xxhash64("ids"), lit(n_buckets)) + 1
    for phase in range(training.phases):
        n_tasks = int(
            counts.sum() * 2**phase / n_buckets / training.least_tokens_per_task
        )
        phase_df = train_df.filter(shiftright(bucket, phase) == 1).coalesce(n_tasks + 1)
        train_fn = partial(
            _train_replica,
            model,
            id_type,
            training,
            training.rate / math.sqrt(2**phase),
        )
        *weighted_sums, n_windows = _sum_over_tasks(
            phase_df, train_fn, len(model.weights) + 1
        )
        if n_windows:
            model = replace(
                model, weights=(np.array(weighted_sums) / n_windows).astype(np.float32)
            )
    return model


def _train_replica(
    model: AttentionModel,
    id_type: np.dtype,
    training: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train a replica and return its weights scaled by the window count, followed by that count."""
    model = replace(model, weights=model.weights.copy())
    optimiser = Adam(model.weights, rate)
    rng = np.random.default_rng(0)
    n_windows = 0
    for batch in batches:
        windows = model.windows(*ragged.from_binary_array(batch["ids"], id_type))
        order = rng.permutation(len(windows.ids))
        for minibatch in windows.batches(training.windows_per_step, order):
            optimiser.step(model.gradient(minibatch))
        n_windows += len(order)
    return np.append(model.weights, 1.0) * n_windows


def _sum_over_tasks(df: DataFrame, reduce_fn: Callable, size: int) -> np.ndarray:
    """Reduce each partition to a fixed-size vector, then sum the vectors in Spark."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = reduce_fn(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    sums = (
        df.mapInArrow(reduce_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.bincount(*(column.to_numpy() for column in sums.toArrow().columns), size)


def _token_id_dtype(end_id: int) -> np.dtype:
    return np.min_scalar_type(end_id)


def _count_words(buckets: int, block: pa.RecordBatch) -> Tally:
    words = split_words(pc.ascii_lower(block["text"]))
    is_held_out = np.repeat(
        block["held_out"].to_numpy(zero_copy_only=False), words.lengths
    )
    counts = np.bincount(words.codes[~is_held_out], minlength=len(words.vocabulary))
    bucket_ids = hash_strings(words.vocabulary) % np.uint64(buckets)
    return Tally(words.vocabulary, bucket_ids, counts, words.codes, words.bounds)


def _encode_words(subwords: Subwords, words: pa.Array) -> pa.BinaryArray:
    ids, bounds = subwords.encoder().encode_words(words)
    return ragged.to_binary_array(ids.astype(_token_id_dtype(subwords.size)), bounds)


def _count_and_encode(
    end_id: int, block: pa.RecordBatch, tally: Tally, totals: Totals
) -> pa.Table:
    """Compute unigram statistics and token IDs for each document.

    `new_words` sums to the vocabulary size. Each block's contribution is stored in its first row.
    """
    words = Words(tally.keys, tally.codes, tally.bounds)
    is_known = totals.counts > 0
    new_words = np.zeros(len(block), np.int64)
    new_words[0] = np.count_nonzero(is_known & totals.is_first)
    log_counts = np.log10(totals.counts + _SMOOTHING)
    subword_ids, offsets = ragged.from_binary_array(
        totals.notes, _token_id_dtype(end_id)
    )
    ids, bounds = append_end_token(
        *gather_token_ids(words, subword_ids, offsets[:-1], offsets[1:]), end_id
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_words": words.lengths,
            "known_words": ragged.segment_sums(is_known[words.codes], words.bounds),
            "new_words": new_words,
            "log_counts": ragged.segment_sums(log_counts[words.codes], words.bounds),
            "ids": ragged.to_binary_array(ids, bounds),
        }
    )


def _unigram_columns(counts_df: DataFrame) -> list[Column]:
    is_train = (~col("held_out")).cast("bigint")
    sums = counts_df.agg(
        F.sum(is_train), F.sum(is_train * col("n_words")), F.sum("new_words")
    )
    n_end_tokens, n_words, vocab_size = (total or 0 for total in sums.first())
    end_is_known = min(n_end_tokens, 1)
    denominator = n_words + n_end_tokens + _SMOOTHING * (vocab_size + end_is_known + 1)
    n_tokens = col("n_words") + 1
    score = (
        col("log_counts")
        + math.log10(n_end_tokens + _SMOOTHING)
        - n_tokens * math.log10(denominator)
    )
    return [
        n_tokens.alias("n_tokens"),
        (col("known_words") + end_is_known).alias("n_known"),
        lit(n_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        score.alias("base_score"),
    ]
