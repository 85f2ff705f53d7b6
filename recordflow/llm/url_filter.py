"""URL filtering with allow/block rules, falling back to a classifier when no rule matches.

The model is a logistic regression on hashed character n-grams of host and path (Baykan et al.,
"Purely URL-based topic classification", 2009), so it also catches sites not yet on a blocklist.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from recordflow.llm import ragged
from recordflow.llm.documents import sanitize_text
from recordflow.llm.logistic import LogisticModel, SparseMatrix, fit_logistic, sigmoid
from recordflow.llm.words import scramble, hash_windows
from recordflow.llm.workers import configure_workers

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_NUM_FEATURES = 1 << 17
_L2_PENALTY = 0.1
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a pattern like `example.org/es/`: a host, its subdomains, and a path prefix."""

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def precedence(self) -> tuple[int, bool]:
        return len(self.pattern), self.verdict == BLOCK


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`.

    Only ASCII letters are lowercased. Returns an empty string if the URL has no `://`.
    """
    return translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def train_url_model(
    labelled_df: DataFrame, max_per_class: int = 5_000
) -> LogisticModel:
    """Train a classifier on `url` and the boolean label `blocked`, with balanced class weights.

    Samples up to `max_per_class` distinct URLs per class by hash. Rows with a null label are
    excluded. A model trained on empty input blocks nothing.
    """
    url = sanitize_text("url")
    parsed_df = labelled_df.select(
        extract_host(url).alias("host"), extract_path(url).alias("path"), "blocked"
    )

    def sample_class(blocked: bool) -> pa.Table:
        urls = (
            parsed_df.filter(col("blocked") == blocked)
            .select("host", "path")
            .distinct()
        )
        return urls.orderBy(xxhash64("host", "path")).limit(max_per_class).toArrow()

    class_samples = [sample_class(False), sample_class(True)]
    class_sizes = np.array([len(sample) for sample in class_samples])
    urls = pa.concat_tables(class_samples)
    labels = ragged.parent_indices(class_sizes)
    features = extract_url_features(urls["host"].to_pylist(), urls["path"].to_pylist())
    return fit_logistic(
        features, labels, _L2_PENALTY, class_sizes.mean() / class_sizes[labels]
    )


def classify_urls(
    pages: DataFrame, model: LogisticModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` to rows with a `url`.

    The longest matching rule applies, and block rules win ties. If no rule matches, `rule` is null
    and the URL is blocked when the predicted probability exceeds 0.5. Null URLs are treated as
    empty. Rows are classified independently. Existing columns with any of the five output names
    are overwritten; all others are preserved.
    """
    configure_workers(pages.sparkSession)
    broadcast_state = pages.sparkSession.sparkContext.broadcast(
        (model, _RuleIndex(rules))
    )

    @arrow_udf("rule string, verdict string, block_probability double")
    def classify_batch(host_column: pa.Array, path_column: pa.Array) -> pa.Array:
        classifier, rule_index = broadcast_state.value
        hosts = host_column.to_pylist()
        paths = path_column.to_pylist()
        probabilities = sigmoid(classifier.log_odds(extract_url_features(hosts, paths)))
        matched_rules = list(map(rule_index.longest_fit, hosts, paths))
        verdicts = [
            rule.verdict if rule else BLOCK if probability > 0.5 else ALLOW
            for rule, probability in zip(matched_rules, probabilities, strict=True)
        ]
        patterns = pa.array(
            [rule and rule.pattern for rule in matched_rules], pa.string()
        )
        columns = [patterns, pa.array(verdicts, pa.string()), pa.array(probabilities)]
        return pa.StructArray.from_arrays(columns, _ADDED_COLUMNS[2:])

    url = sanitize_text("row.url")
    df = pages.drop(*_ADDED_COLUMNS).select(struct("*").alias("row"))
    df = df.withColumns({"host": extract_host(url), "path": extract_path(url)})
    df = df.withColumn("judged", classify_batch("host", "path"))
    return df.select("row.*", "host", "path", "judged.*")


def extract_url_features(hosts: Sequence[str], paths: Sequence[str]) -> SparseMatrix:
    """Hash and scale host and path n-grams separately, so a long path can't outweigh the host."""
    entries = []
    for seed, strings in enumerate((hosts, paths)):
        anchored = [f"^{string}$" for string in strings]
        lengths = np.fromiter(map(len, anchored), np.int64, len(anchored))
        char_hashes = scramble(
            np.frombuffer("".join(anchored).encode("utf-32-le"), np.uint32)
        )
        for width in _NGRAM_LENGTHS:
            counts = np.maximum(lengths - width + 1, 0)
            starts = ragged.concat_ranges(
                ragged.lengths_to_bounds(lengths)[:-1], counts
            )
            columns = scramble(
                hash_windows(char_hashes, width)[starts], seed
            ) % np.uint64(_NUM_FEATURES)
            rows = ragged.parent_indices(counts)
            entries.append(
                (
                    rows,
                    columns.astype(int),
                    (len(_NGRAM_LENGTHS) * lengths[rows]) ** -0.5,
                )
            )
    return SparseMatrix(
        *map(np.concatenate, zip(*entries, strict=True)), (len(hosts), _NUM_FEATURES)
    )


class _RuleIndex:
    """Rules indexed by host. Matching takes one lookup per host label, regardless of rule count."""

    def __init__(self, rules: Sequence[UrlRule]):
        self._by_host: dict[str, list[tuple[str, UrlRule]]] = {}
        for rule in rules:
            host, slash, path = rule.pattern.partition("/")
            self._by_host.setdefault(host.lower(), []).append((slash + path, rule))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def longest_fit(self, host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", self._most_labels)
        matching_rules = (
            rule
            for start in range(len(labels))
            for prefix, rule in self._by_host.get(".".join(labels[start:]), ())
            if path.startswith(prefix)
        )
        return max(matching_rules, key=UrlRule.precedence, default=None)
