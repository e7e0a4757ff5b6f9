"""An inverted trigram index, searched with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is case-folded,
and a query requires only what every match must contain, so there are no false negatives.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import row_key, text_or_empty
from tvmeasure.llm.expressions import let, positions

# A subpattern is expanded into exact strings as long as it matches at most this many.
_MAX_EXACT_STRINGS = 16

# Texts are chunked first so that the exploded per-trigram rows do not each carry the full text.
_CHUNK_BYTES = 128

# Character class intersections, nested classes and octal escapes differ between Java and Python.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"&&|\\0|\[\^?\]?(?:[^\]\\]|\\.)*\[")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every document."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())

# Analysis result for a subpattern: either the exact set of strings it matches or a trigram query.
_MatchInfo = set[str] | TrigramQuery


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = set(queries) - {MATCH_ALL}
    return terms.pop() if len(terms) == 1 else TrigramQuery(True, frozenset(terms))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = set(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms.pop() if len(terms) == 1 else TrigramQuery(False, frozenset(terms))


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal_strings = (
        text for text in known if not any(other in text for other in known - {text})
    )
    trigram_sets = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in minimal_strings
    )
    return _or_queries(
        TrigramQuery(True, frozenset(trigrams)) for trigrams in trigram_sets
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _or_queries(map(_to_query, branches))


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, exact_set = [], {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            conjuncts, exact_set = [*conjuncts, exact_set, match_info], {""}
        elif len(exact_set) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts, exact_set = [*conjuncts, exact_set], match_info
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in match_info
            }
    return (
        _and_queries(map(_to_query, [*conjuncts, exact_set]))
        if conjuncts
        else exact_set
    )


def _analyze_node(opcode: int, value: int | tuple | list) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if 0x20 <= value < 0x7F:
            return {chr(value).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            prefix_info = _analyze_sequence(list(body) * min(min_count, 3))
            return (
                prefix_info if min_count == max_count <= 3 else _to_query(prefix_info)
            )
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def posting_id() -> Column:
    """Return a document's id in the posting lists. A hash collision only adds a candidate."""
    return F.xxhash64(row_key())


def _hash_trigram(trigram: str) -> int:
    return zlib.crc32(trigram.encode()) - (1 << 31)


def build_index(docs: DataFrame, segment_docs: int = 1024) -> DataFrame:
    """Build the ``postings`` list for each ``segment`` and ``trigram`` of the lowercased texts.

    A trigram is three bytes, stored as their CRC-32, which is collision-free at that length.
    Segments of about ``segment_docs`` documents bound the posting list size, even for common
    trigrams. The index can be stored and reused across scans. If it is queried directly, Spark
    pushes down the trigram filter and builds only the posting lists that the query needs.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = positions(F.length(data) - 2, _CHUNK_BYTES)
        return F.transform(
            starts, lambda start: F.substring(data, start, _CHUNK_BYTES + 2)
        )

    num_segments = max(math.ceil(docs.count() / segment_docs), 1)
    lowercased = F.lower(text_or_empty()).cast("binary")
    trigram_hash = F.crc32(F.substring("stretch", F.col("start"), 3)) - (1 << 31)
    return (
        docs.select(
            posting_id().alias("posting"),
            let(lowercased, split_into_chunks).alias("stretches"),
        )
        .select("posting", F.explode_outer("stretches").alias("stretch"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("stretch") - 2)))
        .select(trigram_hash.cast("int").alias("trigram"), "posting")
        .distinct()
        .withColumn("segment", F.pmod("posting", F.lit(num_segments)))
        .repartition("segment")
        .groupBy("segment", "trigram")
        .agg(F.collect_list("posting").alias("postings"))
    )


def _evaluate_query(query: str | TrigramQuery, posting_lists: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(
            posting_lists[_hash_trigram(query)], F.array().cast("array<long>")
        )
    term_postings = [_evaluate_query(term, posting_lists) for term in query.terms]
    return reduce(
        F.array_intersect if query.needs_all else F.array_union, term_postings
    )


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``posting`` that matches any query, with the ``names`` of the matching queries.

    Requires at least one query, and each query must contain at least one trigram.
    """
    trigram_hashes = {
        _hash_trigram(trigram)
        for query in queries.values()
        for trigram in query.trigrams()
    }
    query_results = [
        F.struct(
            F.lit(name).alias("name"),
            _evaluate_query(query, F.col("lists")).alias("found"),
        )
        for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(sorted(trigram_hashes)))
        .groupBy("segment")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
                "lists"
            )
        )
        .select("segment", F.inline(F.array(*query_results)))
        .select("segment", "name", F.explode("found").alias("posting"))
        .groupBy("segment", "posting")
        .agg(F.collect_set("name").alias("names"))
        .drop("segment")
    )
