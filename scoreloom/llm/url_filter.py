"""URL filtering with association rules mined from labelled examples, overridden by a list of fixed rules.

Uses only DataFrame functions and MLlib's FP-growth; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.expressions import literal
from scoreloom.llm.groups import get_shuffle_partitions
from scoreloom.llm.urls import extract_host, extract_path, tokenize_url
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket, so larger token sets are split into multiple baskets.
_BASKET_TOKENS = 12
# Splitting preserves itemsets up to this size. Larger itemsets are generated from these seeds.
_SEED_TOKENS = 3


class FixedRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset of any size must meet to become a blocking rule.

    A rule must match at least ``min_count`` unwanted examples. These must make up at least ``min_support`` of all
    examples and at least ``min_confidence`` of the examples that the rule matches.
    """

    min_support: float = 0.0005
    min_count: int = 5
    min_confidence: float = 0.6


def mine_url_rules(
    examples: DataFrame,
    url_column: str = "url",
    label_column: str = "unwanted",
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine association rules ``tokens`` => unwanted, with their ``support``, ``confidence`` and ``rarest`` token.

    FP-growth finds small itemsets that are frequent among unwanted URLs, and each is then counted over all examples.
    Low-confidence itemsets are extended one token at a time until no candidates remain. A rule is pruned if a proper
    subset is also a rule. Tokens that always co-occur are mined as one item, then expanded into separate rules.
    Examples with a null label are ignored, duplicates are counted individually, and the result is empty if there are
    no unwanted examples.
    """
    labelled = examples.select(
        tokenize_url(url_column), F.col(label_column).cast("boolean")
    ).toDF("url_tokens", "bad")
    labelled = materialize_to_scratch(labelled.filter("bad IS NOT NULL"))
    n_examples = labelled.count()
    min_count = max(1, mining.min_count, math.ceil(mining.min_support * n_examples))
    token_sets = labelled.groupBy("url_tokens").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad")
    )
    token_sets = materialize_to_scratch(
        token_sets.withColumn("set_hash", F.xxhash64("url_tokens"))
    )

    def aggregate_frequent(
        matches: DataFrame, key: str, *extra_aggs: Column
    ) -> DataFrame:
        counts = matches.groupBy(key).agg(
            F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), *extra_aggs
        )
        return counts.filter(F.col("n_bad") >= min_count).withColumn(
            "confidence", F.col("n_bad") / F.col("n")
        )

    exploded = token_sets.withColumn("token", F.explode("url_tokens"))
    token_stats = materialize_to_scratch(
        aggregate_frequent(
            exploded, "token", F.bit_xor("set_hash").alias("occurrences")
        )
    )
    baskets = materialize_to_scratch(
        _build_baskets(
            labelled.filter("bad"), exploded.filter("n_bad > 0"), token_stats, mining
        )
    )
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=min(1.0, (min_count - 0.5) / max(1, baskets.count())),
        numPartitions=get_shuffle_partitions(examples.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        F.size("items") <= _SEED_TOKENS
    )

    def evaluate_candidates(candidates: DataFrame) -> DataFrame:
        counts = aggregate_frequent(
            _match_rules(token_sets, _with_rarest_token(candidates, token_stats)),
            "rule",
        )
        return materialize_to_scratch(
            counts.select(
                "rule.*",
                "n",
                (F.col("n_bad") / max(1, n_examples)).alias("support"),
                "confidence",
            )
        )

    is_rule = F.col("confidence") >= mining.min_confidence
    size = _SEED_TOKENS
    seeds = evaluate_candidates(
        materialize_to_scratch(itemsets.select(F.sort_array("items").alias("tokens")))
    )
    rules = seeds.filter(is_rule)
    frontier = seeds.filter(F.size("tokens") == size)
    while not (
        candidates := materialize_to_scratch(
            _generate_candidate_itemsets(frontier.filter(~is_rule), size)
        )
    ).isEmpty():
        # An itemset that matches the same examples as one of its subsets is redundant, as are all its supersets.
        frontier = evaluate_candidates(candidates).filter("n < least_n").drop("least_n")
        size = size + 1
        rules = rules.unionByName(frontier.filter(is_rule))
    redundant = _match_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    ).filter("url_tokens != rule.tokens")
    rules = materialize_to_scratch(
        rules.join(redundant, F.col("tokens") == F.col("url_tokens"), "left_anti")
    )
    rules = _with_rarest_token(
        _expand_equivalent_tokens(rules, token_stats.filter(~is_rule), size),
        token_stats,
    )
    return materialize_to_scratch(
        rules.select("tokens", "rarest", "support", "confidence")
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    fixed_rules: Sequence[FixedRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching fixed ``rule`` and ``mined_rule``, its ``confidence``, and ``verdict``.

    The longest matching fixed rule takes precedence, with ties broken by list order. Otherwise, a URL is blocked if a
    mined rule matches; the highest-confidence rule is reported, with ties broken alphabetically. A URL that is null or
    has no ``://`` gets an empty host and path and is allowed. Each distinct token set is matched once, regardless of
    URL length or frequency. Duplicate rows get identical results, and empty input gives empty output.
    """
    parsed = pages.select(
        tokenize_url(url_column),
        extract_host(url_column),
        extract_path(url_column),
        F.struct("*"),
    )
    parsed = parsed.toDF("url_tokens", "host", "path", "row")
    best_rule = F.min_by(
        "rule", F.struct(-F.col("rule.confidence"), "rule.tokens")
    ).alias("mined")
    blocked = (
        _match_rules(
            materialize_to_scratch(parsed.select("url_tokens").distinct()), mined_rules
        )
        .groupBy("url_tokens")
        .agg(best_rule)
    )
    joined = lookup_join(
        parsed, materialize_to_scratch(blocked), ["url_tokens"]
    ).withColumn("fixed", _longest_fixed_rule(fixed_rules))

    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat("fixed.host", "fixed.path"),
        "mined_rule": F.col("mined.tokens"),
        "confidence": F.col("mined.confidence"),
        "verdict": F.coalesce(
            "fixed.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row for each ``rule`` whose tokens are a subset of ``url_tokens``.

    The inverted index keys each rule by its rarest token only, so common tokens produce few candidate matches.
    """
    index = materialize_to_scratch(
        rules.groupBy(F.col("rarest").alias("token")).agg(
            F.collect_list(F.struct("*")).alias("rules")
        )
    )
    probes = lookup_join(
        token_sets.withColumn("token", F.explode("url_tokens")), index, ["token"]
    )
    candidates = probes.filter("rules IS NOT NULL").select(
        *token_sets.columns, F.explode("rules").alias("rule")
    )
    return candidates.filter(
        F.forall("rule.tokens", lambda token: F.array_contains("url_tokens", token))
    )


def _build_baskets(
    unwanted: DataFrame,
    exploded: DataFrame,
    token_stats: DataFrame,
    mining: MiningConfig,
) -> DataFrame:
    """Build size-limited baskets so that every potential seed itemset of an unwanted URL appears in at least one.

    A token that is a rule by itself gets a singleton basket. The rest are split into groups, and each combination of
    ``_SEED_TOKENS`` groups forms a basket. Most URLs have at most that many groups, so they produce one such basket.
    """
    is_singleton_rule = F.col("confidence") >= mining.min_confidence
    canonical_tokens = token_stats.groupBy(
        "occurrences", F.when(is_singleton_rule, F.col("token"))
    ).agg(F.min("token").alias("token"), F.max(is_singleton_rule).alias("alone"))
    flagged = lookup_join(
        exploded.select("url_tokens", "token"),
        materialize_to_scratch(canonical_tokens.select("token", "alone")),
        ["token"],
    )
    basket_items = (
        flagged.filter("alone IS NOT NULL")
        .groupBy("url_tokens")
        .agg(
            F.collect_list(F.when(F.col("alone"), F.array("token"))).alias("singles"),
            F.sort_array(F.collect_list(F.when(~F.col("alone"), F.col("token")))).alias(
                "others"
            ),
        )
    )
    urls = lookup_join(unwanted, materialize_to_scratch(basket_items), ["url_tokens"])

    group_size = _BASKET_TOKENS // _SEED_TOKENS
    n_groups = F.greatest(
        F.ceil(F.size("others") / group_size).cast("int"), F.lit(_SEED_TOKENS)
    )
    baskets = urls.filter(F.size("others") > 0).select(
        "others", F.lit(-1).alias("group"), F.array().alias("basket")
    )
    for remaining in range(_SEED_TOKENS, 0, -1):
        baskets = baskets.withColumn(
            "group", F.explode(F.sequence(F.col("group") + 1, n_groups - remaining))
        )
        baskets = baskets.withColumn(
            "basket",
            F.concat(
                "basket", F.slice("others", F.col("group") * group_size + 1, group_size)
            ),
        )
    return baskets.select("basket").union(urls.select(F.explode("singles")))


def _generate_candidate_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates of length ``size + 1`` whose subsets of length ``size`` are all in ``itemsets``.

    Returns each candidate's ``tokens`` and ``least_n``, the minimum match count among those subsets.
    """
    prefixes = itemsets.select(
        F.slice("tokens", 1, size - 1).alias("stem"),
        F.element_at("tokens", -1).alias("one"),
    )
    pairs = prefixes.join(prefixes.toDF("stem", "other"), "stem").filter("one < other")
    candidates = pairs.select(F.concat("stem", F.array("one", "other")).alias("tokens"))
    subsets = candidates.withColumn(
        "part",
        F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token))),
    )
    matched_subsets = subsets.join(
        itemsets.select(F.col("tokens").alias("part"), "n"), "part"
    )
    counts = matched_subsets.groupBy("tokens").agg(
        F.count("*").alias("n_parts"), F.min("n").alias("least_n")
    )
    return counts.filter(F.col("n_parts") == size + 1).drop("n_parts")


def _expand_equivalent_tokens(
    rules: DataFrame, token_stats: DataFrame, max_size: int
) -> DataFrame:
    """Expand each rule into all combinations of equivalent tokens, meaning those with identical occurrences."""
    token_groups = token_stats.groupBy("occurrences").agg(
        F.min("token").alias("token"), F.collect_list("token").alias("kind")
    )
    exploded = lookup_join(
        rules.withColumn("token", F.explode("tokens")),
        materialize_to_scratch(token_groups.drop("occurrences")),
        ["token"],
    )
    choices = F.collect_list(F.coalesce("kind", F.array("token"))).alias("choices")
    expanded = (
        exploded.groupBy("tokens", "support", "confidence")
        .agg(choices)
        .withColumn("tokens", F.array())
    )
    for i in range(max_size):
        expanded = expanded.withColumn("token", F.explode_outer(F.get("choices", i)))
        expanded = expanded.withColumn("tokens", F.concat("tokens", F.array("token")))
    return expanded.select(
        F.sort_array(F.array_compact("tokens")).alias("tokens"), "support", "confidence"
    )


def _with_rarest_token(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    exploded = lookup_join(
        itemsets.withColumn("token", F.explode("tokens")),
        token_stats.select("token", "n"),
        ["token"],
    )
    return exploded.groupBy(*itemsets.columns).agg(
        F.min_by("token", F.struct("n", "token")).alias("rarest")
    )


def _longest_fixed_rule(rules: Sequence[FixedRule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {', '.join(sorted(unknown))}")
    by_length = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")

    def matches_url(rule: Column) -> Column:
        return dotted_host.endswith(
            F.concat(F.lit("."), rule["host"])
        ) & path.startswith(rule["path"])

    return F.get(
        F.filter(
            literal(
                by_length, "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )
