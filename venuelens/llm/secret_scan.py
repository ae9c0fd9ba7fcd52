"""Find credentials in documents using a trigram inverted index.

Each rule's pattern implies a Boolean query over trigrams. Intersecting the postings of those
trigrams gives the rule's candidate documents, and the regex runs only on those candidates. A rule
with no required trigram runs on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from venuelens.llm.columns import (
    index_range,
    let,
    null_to_empty,
    running_sums,
    unique_column_name,
)
from venuelens.llm.lookups import with_lookup
from venuelens.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_of,
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret, using leftmost, non-overlapping, non-empty matches.

    A match is dropped if its capture `group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", f"(?i){ASSIGNMENT}", group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# Other publicly documented credential formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("bearer", r"(?i)\bbearer +[A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start` and `end` of each secret in the full `text`.

    Spans are zero-based, end-exclusive code point offsets, ordered by start and then by rule. Spans
    from different rules may overlap. `index` may be a precomputed `trigram_index` of these
    documents; otherwise only the postings that the rules need are built.

    Null text yields no secrets. Every row is kept and matched against its own text, even if its id
    is null or duplicated. Other columns pass through; an existing `secrets` column is overwritten.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    candidate_col = unique_column_name(docs, "_candidate")
    if any(query != MATCH_ALL for query in queries):
        postings = _trigram_occurrences(docs) if index is None else index
        docs = with_lookup(
            docs, candidate_col, _posting_key(), candidates(postings, queries)
        )

    def apply_rule(rule_idx: int) -> Column:
        spans = _match_spans(null_to_empty("text"), rules[rule_idx], rule_idx)
        if queries[rule_idx] == MATCH_ALL:
            return spans
        return when(
            array_contains(col(candidate_col).rules, rule_idx), spans
        ).otherwise(array())

    def label_span(span: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[span.rule]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = sort_array(concat(*map(apply_rule, range(len(rules)))))
    return docs.withColumn("secrets", transform(spans, label_span)).drop(candidate_col)


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index from each byte `trigram` of lower-cased text to its document `key`.

    Storing it sorted by trigram lets later scans with new rules read only the postings they need.
    """
    return _trigram_occurrences(docs).distinct()


def candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each document `key` that satisfies a query, with the matching indices in `rules`.

    Postings are grouped by document, so a common trigram does not become a hot key.
    """
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    by_document = postings.filter(col("trigram").isin(query_trigrams)).groupBy("key")
    matched_rules = [
        when(_query_predicate(q), rule_idx)
        for rule_idx, q in enumerate(queries)
        if q != MATCH_ALL
    ]
    return (
        by_document.agg(collect_set("trigram").alias("trigrams"))
        .select("key", array_compact(array(*matched_rules)).alias("rules"))
        .filter(size("rules") > 0)
    )


def _posting_key() -> Column:
    """Hash `doc_id` into a join key. Duplicate ids share postings, which only adds candidates."""
    return xxhash64("doc_id")


def _trigram_occurrences(docs: DataFrame) -> DataFrame:
    # Bytes, unlike characters, can be sliced at any offset in constant time.
    bytes_df = docs.select(
        _posting_key().alias("key"), lower("text").cast("binary").alias("bytes")
    )
    offsets_df = bytes_df.withColumn("start", explode(index_range(length("bytes") - 2)))
    trigram = substring("bytes", col("start") + 1, lit(3)).cast("string")
    return offsets_df.select(trigram.alias("trigram"), "key")


def _query_predicate(query: Query) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    combine = operator.and_ if isinstance(query, AllOf) else operator.or_
    return reduce(combine, map(_query_predicate, query.terms))


def _match_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return the spans of the rule's matches in `text`.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """
    pattern = lit(rule.pattern)

    def build_span(end: Column, match: Column) -> Column:
        start = end - length(match)
        return struct(
            start.alias("start"), lit(rule_idx).alias("rule"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = running_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        valid_spans = zip_with(
            zip_with(ends, matches, build_span),
            regexp_extract_all(text, pattern, rule.group),
            lambda span, group: when(length(group) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans)).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
