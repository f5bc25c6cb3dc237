"""URL filtering with a curated allow/block list and association rules mined from labelled URLs.

FP-growth finds the frequent itemsets of tokens in blocked URLs; itemsets in long URLs are counted
level-wise instead. Itemsets that reach the minimum confidence over all labelled URLs become rules.
Rules are matched through an inverted index, so each URL is only checked against rules indexed by
one of its own tokens. Everything runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from candlemill.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    pack_passthrough,
    column,
    unpack_passthrough,
)
from candlemill.llm.scratch import Store, scratch, stored

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
URL_PARTS = ("host", "path", "query")


class ListRule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for mining association rules of at most `max_rule_tokens` tokens.

    An itemset must occur in at least a `min_support` fraction of the blocked URLs that have tokens,
    and in at least `min_count` of them. Of all labelled URLs that contain it, at least a
    `min_confidence` fraction must be blocked. FP-growth is exponential in basket size, so itemsets
    in URLs with more than `basket_tokens` frequent tokens are counted with aggregations instead.
    `basket_tokens` does not affect the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.9
    max_rule_tokens: int = 3
    basket_tokens: int = 12


def url_part(url: Column, part: str) -> Column:
    """Extract the host (ASCII-lowercased), path or query after the first `://`; empty if absent."""
    value = regexp_extract(
        coalesce(url, lit("")), URL_PATTERN, URL_PARTS.index(part) + 1
    )
    return ascii_lower(value) if part == "host" else value


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct alphabetic tokens prefixed by URL part, such as `host:casino`."""

    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(lower(url_part(url, part)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return sort_array(array_distinct(concat(*map(tokenize_part, URL_PARTS))))


def match_list_rule(host: Column, path: Column, rules: Sequence[ListRule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null. Block wins ties."""
    match_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        in_domain = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        match_expr = match_expr.when(in_domain & path.startswith(rule.path), result)
    return match_expr


def mine_rules(
    labelled_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    url_col: str = "url",
    label_col: str = "blocked",
) -> DataFrame:
    """Mine blocking rules with columns `tokens`, `token` (the rarest), `n_blocked`, `confidence`.

    All labelled rows are used. Rows with a null label are ignored, null URLs have no tokens, and
    duplicate rows each count. The result is empty if there are no blocked URLs.
    """
    label = column(label_col).cast("boolean")
    urls = labelled_df.filter(label.isNotNull())
    urls = urls.select(
        url_tokens(column(url_col)).alias("url_tokens"), label.alias("blocked")
    )
    with scratch(labelled_df.sparkSession, "url-mining") as materialize:
        urls = materialize(urls.withColumn("serial", monotonically_increasing_id()))
        candidates = materialize(
            _find_frequent_itemsets(urls.filter("blocked"), config, materialize)
        )
        token_set_counts = urls.groupBy("url_tokens").agg(
            count("*").alias("n_urls"), count_if("blocked").alias("n_blocked")
        )
        rules = _match_rules(token_set_counts, candidates).groupBy("token", "tokens")
        rules = rules.agg(
            F.sum("n_blocked").alias("n_blocked"),
            (F.sum("n_blocked") / F.sum("n_urls")).alias("confidence"),
        )
        return stored(
            rules.filter(col("confidence") >= config.min_confidence), "url-rules"
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    list_rules: Sequence[ListRule] = (),
    url_col: str = "url",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    Returns the `keep` columns plus `host`, `path`, the matching list `rule`, `verdict`,
    `mined_rule` and its `confidence`.

    List rules take precedence. Any other URL is blocked if it contains all tokens of a mined rule.
    If several mined rules match, the one reported is chosen by highest confidence, then highest
    support, then fewest tokens, then alphabetical order.

    A null or empty URL, or one without `://`, has an empty host and path and is allowed. Long URLs
    are matched on all their tokens. Duplicate rows get the same verdict, input columns not in
    `keep` are dropped, and empty input returns no rows.
    """
    url = column(url_col).cast("string")
    urls = pages.select(
        monotonically_increasing_id().alias("serial"),
        pack_passthrough(keep),
        url_part(url, "host").alias("host"),
        url_part(url, "path").alias("path"),
        url_tokens(url).alias("url_tokens"),
    )
    urls = stored(urls, "url-tokens")
    sort_key = struct(-col("confidence"), -col("n_blocked"), F.size("tokens"), "tokens")
    best_matches = _match_rules(
        urls.select("serial", "url_tokens"), mined_rules
    ).groupBy("serial")
    best_matches = best_matches.agg(
        array_join(F.min(sort_key)["tokens"], " ").alias("mined_rule"),
        F.max("confidence").alias("confidence"),
    )
    list_match = match_list_rule(col("host"), col("path"), list_rules)
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    urls = urls.join(best_matches, "serial", "left").withColumns(
        {
            "rule": list_match["rule"],
            "verdict": coalesce(list_match["verdict"], mined_verdict),
        }
    )
    return unpack_passthrough(
        urls, ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    )


def _find_frequent_itemsets(
    urls: DataFrame, config: MiningConfig, materialize: Store
) -> DataFrame:
    """Return each frequent itemset in `urls` as `tokens`, with its rarest token as `token`."""
    n_urls = urls.filter(F.size("url_tokens") > 0).count()
    min_count = max(math.ceil(config.min_support * n_urls), config.min_count, 1)
    postings = urls.select("serial", explode("url_tokens").alias("token"))
    token_counts = postings.groupBy("token").agg(count("*").alias("freq"))
    token_counts = broadcast_if_small(
        materialize(token_counts.filter(col("freq") >= min_count))
    )
    baskets = postings.join(token_counts, "token", "left_semi").groupBy("serial")
    baskets = baskets.agg(sort_array(collect_list("token")).alias("items"))
    baskets = materialize(
        baskets.select("items", (F.size("items") > config.basket_tokens).alias("long"))
    )

    itemsets = _fp_growth_itemsets(baskets.filter(~col("long")), min_count)
    for level_itemsets in _levelwise_itemsets(
        baskets, min_count, config.max_rule_tokens, materialize
    ):
        itemsets = itemsets.union(level_itemsets)
    itemsets = itemsets.filter(F.size("tokens") <= config.max_rule_tokens)
    items = itemsets.select("tokens", explode("tokens").alias("token")).join(
        token_counts, "token"
    )
    return items.groupBy("tokens").agg(
        F.min(struct("freq", "token"))["token"].alias("token")
    )


def _fp_growth_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth to find the itemsets that occur in at least `min_count` baskets."""
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.select(col("items").alias("tokens")).limit(0)
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # FP-growth rounds minSupport * n_baskets up; subtracting 0.5 makes that exactly `min_count`.
    model = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions
    ).fit(baskets)
    return model.freqItemsets.select(sort_array("items").alias("tokens"))


def _levelwise_itemsets(
    baskets: DataFrame, min_count: int, max_size: int, materialize: Store
) -> Iterator[DataFrame]:
    """Yield, for each size, the itemsets in a long basket and in at least `min_count` baskets.

    Each row holds a frequent itemset as `prefix` and the remaining `items` of a basket that
    contains it. Items that do not form a frequent itemset with the prefix are pruned before the
    next level.
    """
    if baskets.filter("long").isEmpty():
        return
    df = materialize(baskets.groupBy("items", "long").agg(count("*").alias("n_urls")))
    df = df.withColumn("prefix", array().cast("array<string>"))
    extended_prefix = array_append("prefix", col("token"))
    for size in range(1, max_size + 1):
        counts = df.withColumn("token", explode("items")).groupBy("prefix", "token")
        counts = counts.agg(
            F.sum("n_urls").alias("freq"), bool_or("long").alias("long")
        )
        frequent_df = materialize(
            counts.filter(col("long") & (col("freq") >= min_count))
        )
        yield frequent_df.select(extended_prefix.alias("tokens"))
        if size == max_size:
            return
        extensions = frequent_df.groupBy("prefix").agg(
            collect_list("token").alias("followers")
        )
        df = df.join(broadcast_if_small(extensions), "prefix")
        df = df.withColumn("items", sort_array(array_intersect("items", "followers")))
        df = df.select("*", posexplode("items").alias("at", "token"))
        suffix = F.slice("items", col("at") + 2, F.size("items"))
        df = df.select(
            extended_prefix.alias("prefix"), suffix.alias("items"), "long", "n_urls"
        )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose tokens it contains, keyed on each rule's rarest token."""
    postings = urls.withColumn("token", explode("url_tokens"))
    candidates = postings.join(broadcast_if_small(rules), "token")
    return candidates.filter(F.size(array_except("tokens", "url_tokens")) == 0)
