"""Detect credentials in text using known patterns and statistical randomness tests."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log10,
    log2,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.documents import select_texts
from recordflow.llm.randomness import infer_encoding, randomness_p_value
from recordflow.sources.scratch import save_scratch_table

RANDOM_KIND = "random"
# Maps each kind to (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_TEST_RESULT_FIELDS = {"encoding": pa.string(), "p_value": pa.float64()}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "matches": pa.list_(pa.struct(_SPAN_FIELDS)),
        "candidates": pa.list_(pa.struct(_SPAN_FIELDS | _TEST_RESULT_FIELDS)),
    }
)
_MIN_KEY_BITS = 80
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame,
    min_length: int = 20,
    error_rate: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`: (kind, start, end) in code points, end exclusive.

    The kind is a key of `PATTERNS` or "random". To detect random secrets, the `randomness` tests
    run on every string of at least `min_length` key characters that can encode at least 80 bits.
    Candidates for which randomness is rejected are dropped, and the rest are reported. Rejections
    use the Benjamini-Hochberg procedure over the whole corpus, stratified by encoding and
    power-of-two length bucket because the tests gain power with length. `error_rate` bounds the
    false discovery rate: the expected fraction of dropped candidates that are actually random.

    An assignment's span covers its value, which is the part to mask. With `whole_matches` it
    starts at the keyword instead. The minimum length applies to the value either way.

    Spans are sorted by start, then kind, and spans of different kinds may overlap. Null text is
    treated as empty. Ids are passed through, so null and duplicate ids are allowed. Other columns
    are ignored, and empty input gives empty output.
    """
    candidate_pattern = re.compile(
        rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            candidates = [
                list(_test_candidates(text, candidate_pattern)) for text in texts
            ]
            matches = _match_patterns(batch["text"], texts, whole_matches)
            yield pa.record_batch(
                [batch["doc_id"], matches, candidates], schema=_SCAN_SCHEMA
            )

    scanned = save_scratch_table(
        select_texts(docs).mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    )
    cutoffs = _compute_p_value_cutoffs(scanned, error_rate)

    def is_random(candidate: Column) -> Column:
        cutoff = coalesce(try_element_at(cutoffs, _stratum(candidate)), lit(0.0))
        return candidate["p_value"] > cutoff

    random_spans = transform(
        F.filter("candidates", is_random),
        lambda span: span.dropFields(*_TEST_RESULT_FIELDS),
    )
    return scanned.select(
        "doc_id", _sort_spans(concat("matches", random_spans)).alias("secrets")
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret in the text with `mask`. Overlapping spans are merged into one mask."""

    def redact_text(raw_text: str | None, spans: list[dict] | None) -> str | None:
        parts, offset = [], 0
        for span in spans or ():
            if span["start"] >= offset:
                parts += [raw_text[offset : span["start"]], mask]
            offset = max(offset, span["end"])
        return raw_text and "".join(parts) + raw_text[offset:]

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return redact_batch(make_valid_utf8(text), secrets)


def _match_patterns(
    text_array: pa.Array, texts: list[str], whole_matches: bool
) -> list[list[tuple]]:
    """Return the spans that match `PATTERNS` in each text.

    Arrow's faster regex engine prefilters the texts, so Python only scans the few that match.
    """
    group = 0 if whole_matches else 1
    spans: list[list[tuple]] = [[] for _ in texts]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row], re.ASCII)
            spans[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans


def _test_candidates(text: str, candidate_pattern: re.Pattern) -> Iterator[tuple]:
    for match in candidate_pattern.finditer(text):
        encoding = infer_encoding(match[0])
        if len(match[0]) * encoding.bits >= _MIN_KEY_BITS:
            yield RANDOM_KIND, *match.span(), encoding.name, randomness_p_value(
                match[0], encoding
            )


def _stratum(candidate: Column) -> Column:
    return concat_ws(
        ":", candidate["encoding"], floor(log2(candidate["end"] - candidate["start"]))
    )


def _compute_p_value_cutoffs(scanned: DataFrame, error_rate: float) -> Column:
    """Build a map from each stratum to the largest p-value at which randomness is rejected.

    P-values are rounded up to a logarithmic grid, which errs on the side of reporting a candidate
    and leaves a few hundred rows per stratum, regardless of corpus size.
    """
    candidate = col("string")
    log_p_value = log10(greatest(candidate["p_value"], lit(_MIN_P_VALUE)))
    bucket = ceil(log_p_value * _STEPS_PER_DECADE)
    histogram = (
        scanned.select(explode("candidates").alias("string"))
        .groupBy(
            _stratum(candidate).alias("stratum"),
            F.pow(10, bucket / _STEPS_PER_DECADE).alias("p"),
        )
        .count()
    )
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy("p")) / F.sum(
        "count"
    ).over(window)
    significant = histogram.withColumn("limit", error_rate * cumulative_fraction).where(
        "p <= limit"
    )
    cutoffs = significant.groupBy("stratum").agg(F.max("p")).collect()
    return create_map(*(lit(value) for row in cutoffs for value in row)).cast(
        "map<string, double>"
    )


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit([*PATTERNS, RANDOM_KIND]), span["kind"])
        return struct(
            span["start"].alias("start"), kind_rank.alias("kind"), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]
