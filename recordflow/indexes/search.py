"""Batch keyword search over the indexed plots, ranked by Okapi BM25."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    log1p,
    size,
)

from recordflow.functions.text import terms
from recordflow.indexes.film_index import get_latest_documents
from recordflow.operators.groups import top_per_group
from recordflow.operators.projection import with_columns_once
from recordflow.schemas import FILM_KEY
from recordflow.sources.literals import literal_rows
from recordflow.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Scores that are equal when rounded to this many decimals are ranked as ties.
_RANK_DECIMALS = 6


def search_plots(
    documents: DataFrame, queries: Sequence[str], top_k: int = 10
) -> DataFrame:
    """Return the `top_k` matches for each query among the films' latest documents.

    Each plot is reduced to its length and matching query terms, and the broadcast side of the
    join has only one row per query term.
    """
    query_terms = literal_rows(
        documents.sparkSession, "search string", [(q,) for q in set(queries)]
    )
    query_terms = query_terms.withColumn(
        "term", explode(array_distinct(terms(col("search"))))
    )
    corpus = materialize(
        _build_corpus(documents, query_terms.agg(collect_set("term")).first()[0])
    )
    num_docs, avg_doc_length = corpus.agg(count("*"), avg("length")).first()

    postings = corpus.withColumn("term", explode(array_distinct("hits")))
    doc_freq = count("*")
    idf = postings.groupBy("term").agg(
        log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    term_freq = size("hits") - size(array_remove("hits", col("term")))
    length_norm = _K1 * (1 - _B + _B * col("length") / lit(avg_doc_length))
    score = F.sum(col("rarity") * (_K1 + 1) * term_freq / (term_freq + length_norm))
    matches = (
        postings.join(broadcast(query_terms.join(idf, "term")), "term")
        .groupBy("search", *FILM_KEY, "doc_id")
        .agg(score.alias("score"))
    )
    order_by = [F.round("score", _RANK_DECIMALS).desc(), *FILM_KEY]
    top_matches = top_per_group(matches, ["search"], order_by, top_k)
    return top_matches.select("search", "rank", *FILM_KEY, "doc_id", "score")


def _build_corpus(documents: DataFrame, query_terms: list[str]) -> DataFrame:
    films = get_latest_documents(documents, "title string, year int, plot string")
    return (
        with_columns_once(films, terms=terms(col("plot")))
        .filter(array_size("terms") > 0)
        .select(
            *FILM_KEY,
            "doc_id",
            array_size("terms").alias("length"),
            F.filter("terms", lambda term: term.isin(query_terms)).alias("hits"),
        )
    )
