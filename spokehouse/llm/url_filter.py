"""URL filtering by a host and path allowlist/blocklist, falling back to association rules mined from labelled URLs.

Each URL is a set of tokens such as ``host:casino`` and ``path:en``. FP-growth finds the frequent itemsets among
blocked URLs. Those that meet the support and confidence thresholds on all labelled URLs become rules. Rules are stored
in an inverted index keyed by their rarest token, so each URL is checked against only a few candidate rules.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

from spokehouse.llm.runtime import prepare_workers, temporary_workspace


@dataclass(frozen=True)
class ListedRule:
    """A rule to ``allow`` or ``block`` URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MinedRule:
    """An association rule matching URLs that contain all ``tokens``.

    ``support`` is the number of matching URLs labelled as blocked, and ``confidence`` is their fraction of all matches.
    """

    tokens: frozenset[str]
    support: int
    confidence: float


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_tokens(url: Column) -> Column:
    """Extract a URL's distinct tokens, prefixed with ``host:`` or ``path:``. Purely numeric tokens are skipped."""

    def tokenize(prefix: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_union(
        tokenize("host", extract_host(url)), tokenize("path", extract_path(url))
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_count: int = 3,
    max_tokens: int = 3,
    basket_tokens: int = 8,
) -> list[MinedRule]:
    """Mine rules from rows with a ``url`` and a boolean ``blocked`` label, sorted by descending confidence.

    A rule has at most ``max_tokens`` tokens and matches at least ``min_count`` blocked URLs and a ``min_support``
    fraction of them. The search is exhaustive, and only redundant rules are pruned: supersets of a shorter rule, and
    itemsets with a token that occurs in exactly the same URLs as a lexicographically smaller one. ``basket_tokens``
    affects performance only. Regardless of the number of URLs, the candidate count is bounded by twice the average
    number of token combinations per URL divided by ``min_support``.
    """
    spark = labelled_df.sparkSession
    prepare_workers(spark)
    examples = labelled_df.filter("blocked IS NOT NULL").select(
        extract_tokens(col("url")).alias("tokens"), "blocked"
    )
    with temporary_workspace(spark) as workspace:
        examples = examples.withColumn("example", monotonically_increasing_id())
        examples, totals = workspace.measure(examples, blocked="count_if(blocked)")
        min_support_count = max(
            1, min_count, math.ceil(min_support * totals["blocked"])
        )
        baskets = _build_baskets(examples, min_support_count, min_confidence)
        itemset_dfs = _mine_frequent_itemsets(
            baskets, min_support_count, max_tokens, basket_tokens, workspace
        )
        candidates = list(
            {
                frozenset(row["items"])
                for itemset_df in itemset_dfs
                for row in itemset_df.collect()
            }
        )
        stats_df = (
            examples.groupBy("tokens")
            .agg(count_if("blocked").alias("blocked"), count("*").alias("urls"))
            .select(
                "blocked",
                "urls",
                explode(_match_mined_rules(col("tokens"), candidates)).alias(
                    "candidate"
                ),
            )
            .groupBy("candidate")
            .agg(
                expr("sum(blocked) AS support"),
                expr("sum(blocked) / sum(urls) AS confidence"),
            )
            .filter(
                (col("support") >= min_support_count)
                & (col("confidence") >= min_confidence)
            )
        )
        rules = [
            MinedRule(candidates[index], support, confidence)
            for index, support, confidence in stats_df.collect()
        ]
    rule_itemsets = {rule.tokens for rule in rules}
    minimal_rules = [
        rule for rule in rules if rule_itemsets.isdisjoint(_proper_subsets(rule.tokens))
    ]
    return sorted(
        minimal_rules,
        key=lambda rule: (-rule.confidence, -rule.support, sorted(rule.tokens)),
    )


def classify_urls(
    pages: DataFrame, listed: Sequence[ListedRule] = (), mined: Sequence[MinedRule] = ()
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` columns.

    ``rule`` is the longest listed rule matching the ``url`` and takes precedence. Without one, the verdict is ``block``
    if a mined rule matches and ``allow`` otherwise. A null URL, or one without ``://``, has an empty host and path and
    is allowed. Rows are classified independently, without a shuffle, and listed rules are looked up by host.
    """
    prepare_workers(pages.sparkSession)
    pages = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    listed_match = _match_longest_listed_rule(col("host"), col("path"), listed)
    names = split(
        lit("\n".join(" & ".join(sorted(rule.tokens)) for rule in mined)), "\n"
    )
    mined_match = get(
        names,
        array_min(
            _match_mined_rules(
                extract_tokens(col("url")), [rule.tokens for rule in mined]
            )
        ),
    )
    verdict = coalesce(
        listed_match[1], expr("if(mined_rule IS NULL, 'allow', 'block')")
    )
    return pages.withColumn("mined_rule", mined_match).withColumns(
        {"rule": listed_match[0], "verdict": verdict}
    )


def _build_baskets(
    examples: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Return the frequent tokens of each blocked URL as a sorted ``items`` array.

    A token that qualifies as a rule by itself needs no combinations and gets a single-item basket. Other tokens that
    occur in exactly the same URLs are represented by the lexicographically smallest one.
    """
    tokens = examples.selectExpr("example", "blocked", "explode(tokens) AS token")
    frequent_tokens = (
        tokens.groupBy("token")
        .agg(
            expr("count_if(blocked) AS support"),
            expr("count_if(blocked) / count(*) AS confidence"),
            expr("bit_xor(xxhash64(example)) AS holders"),
        )
        .filter(col("support") >= min_support_count)
        .groupBy(
            "holders",
            "support",
            when(col("confidence") >= min_confidence, col("token")).alias("alone"),
        )
        .agg(F.min("token").alias("token"))
    )
    blocked_tokens = tokens.filter("blocked").join(frequent_tokens, "token")
    return (
        blocked_tokens.groupBy("example", "alone")
        .agg(expr("sort_array(collect_list(token)) AS items"))
        .select("items")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame,
    min_support_count: int,
    max_tokens: int,
    basket_tokens: int,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate ``items``, including every frequent itemset of up to ``max_tokens`` tokens.

    FP-growth enumerates every subset of a frequent basket, so baskets wider than ``basket_tokens`` are counted
    separately, only up to size ``max_tokens``. ``min_support_count`` is split between wide and narrow baskets so that
    an itemset below both thresholds cannot be frequent overall.
    """
    is_wide = f"size(items) > {basket_tokens}"
    baskets, counts = workspace.measure(
        baskets, wide=f"count_if({is_wide})", narrow=f"count_if(NOT {is_wide})"
    )
    min_wide_count = min(counts["wide"] + 1, math.ceil(min_support_count / 2))
    min_narrow_count = min_support_count + 1 - min_wide_count
    if counts["narrow"] >= min_narrow_count:
        num_partitions = int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        fp_growth = FPGrowth(
            minSupport=(min_narrow_count - 0.5) / counts["narrow"],
            numPartitions=num_partitions,
        )
        yield fp_growth.fit(baskets.filter(f"NOT {is_wide}")).freqItemsets.filter(
            F.size("items") <= max_tokens
        )
    if counts["wide"] >= min_wide_count:
        itemsets = (
            baskets.filter(is_wide)
            .groupBy(col("items").alias("rest"))
            .count()
            .withColumn("items", array())
        )
        for _ in range(max_tokens):
            itemsets = itemsets.selectExpr(
                "*", "posexplode(rest) AS (place, token)"
            ).selectExpr(
                "array_append(items, token) AS items",
                "slice(rest, place + 2, size(rest)) AS rest",
                "count",
            )
            yield itemsets.groupBy("items").agg(F.sum("count").alias("freq")).filter(
                col("freq") >= min_wide_count
            )


def _match_longest_listed_rule(
    host: Column, path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches. Ties go to the first rule."""
    by_host = defaultdict(list)
    for precedence, rule in enumerate(
        sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ):
        by_host[rule.host].append(
            (precedence, rule.path, [rule.host + rule.path, rule.verdict])
        )
    max_labels = max((name.count(".") for name in by_host), default=0) + 1

    def find_longest_match(url_host: str, url_path: str) -> list[str] | None:
        labels = url_host.split(".")[-max_labels:]
        entries = (
            entry
            for start in range(len(labels))
            for entry in by_host.get(".".join(labels[start:]), ())
        )
        matches = [
            (precedence, result)
            for precedence, prefix, result in entries
            if url_path.startswith(prefix)
        ]
        return min(matches)[1] if matches else None

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(find_longest_match, hosts.to_pylist(), paths.to_pylist()),
            pa.list_(pa.string()),
        )

    return arrow_udf(match_batch, "array<string>")(host, path)


def _match_mined_rules(tokens: Column, rules: Sequence[frozenset[str]]) -> Column:
    """Return the indices of the rules that are subsets of ``tokens``."""
    token_counts = Counter(token for rule in rules for token in rule)
    inverted_index = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        inverted_index[min(sorted(rule), key=token_counts.get)].append((rule_idx, rule))

    def match_batch(token_lists: pa.Array) -> pa.Array:
        matches = [
            [
                rule_idx
                for token in url_tokens
                for rule_idx, rule in inverted_index.get(token, ())
                if rule <= url_tokens
            ]
            for url_tokens in map(set, token_lists.to_pylist())
        ]
        return pa.array(matches, pa.list_(pa.int32()))

    return arrow_udf(match_batch, "array<int>")(tokens)


def _proper_subsets(tokens: frozenset[str]) -> Iterator[frozenset[str]]:
    return (
        frozenset(subset)
        for size in range(1, len(tokens))
        for subset in combinations(tokens, size)
    )
