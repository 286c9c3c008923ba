"""Classify URLs using an allow/block list, falling back to rules mined from labelled URLs.

1. Each URL is tokenized into the set of words in its host, path and query.
2. FP-growth finds the itemsets that frequently co-occur with a verdict. It has no limit on itemset
   length, so itemsets in URLs with many tokens are mined level by level instead.
3. An itemset becomes a rule if it meets the support and confidence thresholds, and has higher
   confidence than any rule formed from a subset of its tokens.
4. An inverted index keys each rule by its rarest token, so a URL is checked only against candidate
   rules. Classification is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tablecraft.llm.frames import append_columns, uses_columns
from tablecraft.operators.joins import join_lookup
from tablecraft.scratch import Materializer, workspace

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens. It must correctly classify at least ``min_urls`` URLs,
    a ``min_support`` fraction of all labelled URLs, and a ``min_confidence`` fraction of the URLs
    it matches.

    FP-growth handles URLs with up to ``basket_tokens`` frequent tokens, and produces fewer than
    ``2 ** (basket_tokens + 1) / min_support`` itemsets. That setting affects cost, not results.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.8
    max_tokens: int = 4
    basket_tokens: int = 12

    def __post_init__(self) -> None:
        if not (
            0 < self.min_support <= 1
            and 0.5 < self.min_confidence <= 1 <= self.max_tokens
        ):
            raise ValueError(f"Impossible settings: {self}")


class MinedRule(NamedTuple):
    """An association rule from ``tokens`` to a ``verdict``.

    ``fitting`` counts the labelled URLs with all the tokens; ``agreeing``, those with the verdict too.
    """

    tokens: tuple[str, ...]
    verdict: str
    agreeing: int
    fitting: int

    @property
    def confidence(self) -> float:
        """The fraction of matching URLs that the rule classifies correctly."""
        return self.agreeing / self.fitting


def url_parts() -> dict[str, Column]:
    """Parse ``url`` into ``host`` (with ASCII letters lowercased), ``path`` and ``query``.

    The host follows the first ``://``. If the URL is null or has no ``://``, all parts are empty.
    """
    url = coalesce("url", lit(""))
    host, path, query = (regexp_extract(url, _URL, group) for group in (1, 2, 3))
    return dict(
        host=translate(host, ascii_uppercase, ascii_lowercase), path=path, query=query
    )


def url_tokens() -> Column:
    """Return the distinct words of ``url``, each prefixed with its part, e.g. ``host:casino``."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(_WORD), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(*(tokenize_part(name, part) for name, part in url_parts().items()))
    )


def mine_rules(
    labelled: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine rules from rows with a ``url`` and a boolean ``blocked``, and return them ranked.

    Rules are sorted by descending confidence and support, then by ascending length and tokens.
    Rows with a null label are ignored, a null URL has no tokens, and duplicate rows each count.
    URLs are never truncated. Returns no rules if there are too few rows.
    """
    verdict = when(col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict")
    valid_rows = labelled.filter(col("blocked").isNotNull())
    row_id = monotonically_increasing_id().alias("row")
    with workspace(labelled.sparkSession) as materializer:
        urls = materializer(
            valid_rows.select(row_id, "url", url_tokens().alias("tokens"), verdict)
        )
        min_count = max(
            config.min_urls, math.ceil(config.min_support * urls.count()), 1
        )
        baskets = materializer(_build_baskets(urls, min_count, materializer))
        itemsets = _mine_short_baskets(baskets, min_count, config, materializer)
        # FP-growth saw only some of the URLs matching these itemsets, so override its statistics.
        for level in _mine_long_baskets(baskets, min_count, config, materializer):
            itemsets = itemsets.join(level, "tokens", "left_anti").unionByName(level)
        candidates = _select_candidate_rules(itemsets, config.min_confidence).collect()
        rules = _evaluate_candidate_rules(
            [(tuple(tokens), verdict) for tokens, verdict in candidates], urls
        )
    ranked = sorted(
        (rule for rule in rules if rule.confidence >= config.min_confidence),
        key=lambda rule: (
            -rule.confidence,
            -rule.agreeing,
            len(rule.tokens),
            rule.tokens,
        ),
    )
    index = _InvertedIndex([rule.tokens for rule in ranked])
    return [
        rule
        for rank, rule in enumerate(ranked)
        if min(index.fitting(rule.tokens)) == rank
    ]


@uses_columns("url")
def judge_urls(
    pages: DataFrame, listed: Mapping[str, str], mined: Sequence[MinedRule] = ()
) -> DataFrame:
    """Add each URL's ``host``, ``path`` and ``verdict``, and the rule that matched.

    ``listed`` maps a host and path prefix, e.g. ``example.com/en/``, to ``allow`` or ``block``.
    An entry matches URLs on its host or any subdomain whose path starts with its prefix. The
    longest match is reported as ``rule``, with ties going to the longer host. Otherwise, the first
    ``mined`` rule whose tokens all occur in the URL is reported as ``mined_rule``, along with its
    ``confidence``. A URL that matches neither is allowed.

    A URL that is null, empty or has no ``://`` gets an empty host and path and is also allowed.
    URLs are never truncated, and duplicate rows get the same result.
    """
    host_index = _HostIndex(listed)
    rule_index = _InvertedIndex([rule.tokens for rule in mined])

    def classify_url(host: str, path: str, tokens: list[str]) -> tuple:
        if (entry := host_index.longest_fit(host, path)) is not None:
            return entry, listed[entry], None, None
        if (rank := min(rule_index.fitting(tokens), default=None)) is not None:
            rule = mined[rank]
            return None, rule.verdict, " ".join(rule.tokens), rule.confidence
        return None, ALLOW, None, None

    def classify_batch(_urls: pa.Array, *columns: pa.Array) -> Iterator[tuple]:
        return zip(*map(classify_url, *(column.to_pylist() for column in columns)))

    return append_columns(
        pages.withColumns({**url_parts(), "tokens": url_tokens()}).drop("query"),
        ["url", "host", "path", "tokens"],
        classify_batch,
        "rule string, verdict string, mined_rule string, confidence double",
    ).drop("tokens")


class _HostIndex:
    """Allow/block list entries indexed by host, so lookups do not scan the whole list."""

    def __init__(self, listed: Mapping[str, str]) -> None:
        self.paths: dict[str, list[str]] = defaultdict(list)
        for entry, verdict in listed.items():
            host, slash, rest = entry.partition("/")
            if (
                verdict not in (ALLOW, BLOCK)
                or not host
                or set(host) & set(ascii_uppercase)
            ):
                raise ValueError(
                    f"Cannot {verdict} {entry!r}: allow or block a lower-case host"
                )
            self.paths[host].append(slash + rest)
        self.most_labels = max((host.count(".") + 1 for host in self.paths), default=0)

    def longest_fit(self, host: str, path: str) -> str | None:
        labels = host.rsplit(".", self.most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            domain + prefix
            for domain in domains
            for prefix in self.paths.get(domain, ())
            if path.startswith(prefix)
        )
        return max(matches, key=len, default=None)


class _InvertedIndex:
    """An inverted index of token sets, each posted under its least frequent token."""

    def __init__(self, token_sets: Sequence[Sequence[str]]) -> None:
        token_counts = Counter(token for tokens in token_sets for token in tokens)
        self.postings: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            self.postings[min(tokens, key=token_counts.get)].append(
                (set_id, frozenset(tokens))
            )

    def fitting(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the sets that are subsets of ``tokens``."""
        query_tokens = set(tokens)
        candidates = (
            posting
            for token in query_tokens
            for posting in self.postings.get(token, ())
        )
        return [set_id for set_id, token_set in candidates if token_set <= query_tokens]


def _build_baskets(
    urls: DataFrame, min_count: int, materializer: Materializer
) -> DataFrame:
    """Return each URL's sorted frequent ``tokens`` and ``verdict``, dropping URLs with none."""
    exploded = urls.select("row", "verdict", explode("tokens").alias("token"))
    frequent_tokens = materializer(
        exploded.groupBy("token").count().filter(col("count") >= min_count)
    )
    by_url = join_lookup(exploded, frequent_tokens, ["token"], "left_semi").groupBy(
        "row", "verdict"
    )
    return by_url.agg(sort_array(collect_list("token")).alias("tokens")).drop("row")


def _mine_short_baskets(
    baskets: DataFrame, min_count: int, config: MiningConfig, materializer: Materializer
) -> DataFrame:
    """Return the ``tokens``, ``verdict`` and ``confidence`` of frequent itemsets in short baskets."""
    is_short = F.size("tokens") <= config.basket_tokens
    short_baskets = (
        baskets.filter(is_short)
        .select(array_append("tokens", col("verdict")))
        .toDF("items")
    )
    if (basket_count := short_baskets.count()) < min_count:
        return baskets.limit(0).selectExpr("tokens", "verdict", "1D AS confidence")
    # Subtract 0.5 so that floating-point rounding cannot raise the minimum count by one.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(short_baskets)
    items = sort_array("items")
    verdicts = lit([ALLOW, BLOCK])
    itemsets = model.freqItemsets.select(
        array_except(items, verdicts).alias("tokens"),
        get(array_intersect(items, verdicts), 0).alias("verdict"),
        "freq",
    )
    verdict_freq = when(col("verdict").isNotNull(), col("freq"))
    return materializer(
        itemsets.filter(F.size("tokens").between(1, config.max_tokens))
        .groupBy("tokens")
        .agg(max_by("verdict", verdict_freq), F.max(verdict_freq) / F.max("freq"))
        .toDF("tokens", "verdict", "confidence")
    )


def _mine_long_baskets(
    baskets: DataFrame, min_count: int, config: MiningConfig, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield, level by level, the frequent itemsets found in long baskets, counted over all baskets.

    An itemset is not extended if it has 100% confidence or matches the same URLs as one of its
    subsets, since any superset would be a redundant rule. This pruning ends the search early for
    tokens that always co-occur.
    """
    is_long = F.size("tokens") > config.basket_tokens
    if baskets.filter(is_long).isEmpty():
        return
    distinct_baskets = baskets.groupBy("tokens", "verdict").agg(
        F.count("*").alias("urls")
    )
    occurrences = materializer(
        distinct_baskets.withColumn("basket", monotonically_increasing_id())
    ).select(
        struct("basket", "verdict", "urls", is_long.alias("is_long")).alias("holder"),
        explode(transform("tokens", lambda token: array(token))).alias("tokens"),
        lit(None).cast("long").alias("fitting_before"),
    )
    n_matching = F.sum("holder.urls")
    n_blocked = F.sum(
        when(col("holder.verdict") == BLOCK, col("holder.urls")).otherwise(0)
    )
    aggregates = (
        n_matching.alias("fitting"),
        greatest(n_blocked, n_matching - n_blocked).alias("agreeing"),
        when(2 * n_blocked > n_matching, BLOCK).otherwise(ALLOW).alias("verdict"),
        (
            bool_or("holder.is_long") & ~n_matching.eqNullSafe(F.min("fitting_before"))
        ).alias("open"),
    )
    for size in range(1, config.max_tokens + 1):
        level = materializer(
            occurrences.groupBy("tokens")
            .agg(*aggregates)
            .filter(f"open AND agreeing >= {min_count}")
        )
        yield level.selectExpr("tokens", "verdict", "agreeing / fitting AS confidence")
        extendable = level.filter("agreeing < fitting").select("tokens", "fitting")
        if size == config.max_tokens or extendable.isEmpty():
            return
        occurrences = _extend_itemsets(
            materializer(join_lookup(occurrences, extendable, ["tokens"], "inner")),
            size,
        )


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Merge, within each basket, itemsets that differ only in their last token (Apriori join)."""
    prefix = F.slice("tokens", 1, size - 1)
    last_token = element_at("tokens", size)
    left = occurrences.select("holder", prefix, last_token, "fitting").toDF(
        "holder", "stem", "last", "fitting"
    )
    right = left.toDF("holder", "stem", "other_last", "other_fitting")
    return (
        left.join(right, ["holder", "stem"])
        .filter(col("last") < col("other_last"))
        .select(
            "holder",
            concat("stem", array("last", "other_last")).alias("tokens"),
            least("fitting", "other_fitting").alias("fitting_before"),
        )
    )


def _select_candidate_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return the ``tokens`` and ``verdict`` of high-confidence itemsets with no redundant token."""
    rules = itemsets.filter(col("confidence") >= min_confidence)
    immediate_subsets = transform(
        "tokens", lambda token: array_except("tokens", array(token))
    )
    subset_rules = rules.toDF("shorter", "verdict", "shorter_confidence")
    return (
        rules.withColumn("shorter", explode(immediate_subsets))
        .join(subset_rules, ["shorter", "verdict"], "left")
        .groupBy("tokens", "verdict")
        .agg(
            count_if(col("shorter_confidence") >= col("confidence")).alias(
                "idle_tokens"
            )
        )
        .filter("idle_tokens = 0")
        .select("tokens", "verdict")
    )


def _evaluate_candidate_rules(
    candidates: list[tuple[tuple[str, ...], str]], urls: DataFrame
) -> list[MinedRule]:
    """Count the URLs each candidate matches and classifies correctly, using all their tokens."""
    index = _InvertedIndex([tokens for tokens, _ in candidates])

    def match_rules(_urls: pa.Array, tokens: pa.Array) -> list[list]:
        return [[index.fitting(row_tokens) for row_tokens in tokens.to_pylist()]]

    matched = append_columns(urls, ["url", "tokens"], match_rules, "rules array<int>")
    grouped = matched.select(explode("rules").alias("rule"), "verdict").groupBy(
        "rule", "verdict"
    )
    counts = Counter(
        {
            (rule_id, verdict): count
            for rule_id, verdict, count in grouped.count().collect()
        }
    )
    return [
        MinedRule(
            tokens,
            verdict,
            counts[rule_id, verdict],
            counts[rule_id, ALLOW] + counts[rule_id, BLOCK],
        )
        for rule_id, (tokens, verdict) in enumerate(candidates)
    ]
