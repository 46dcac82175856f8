"""Classify pages by URL, applying site lists first and then mined association rules.

FP-growth finds frequent token itemsets in blocked URLs. Itemsets with enough support and confidence
across all labelled URLs become rules. Each rule uses its rarest token as the join key, so a URL is
checked against only a few candidate rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.fp_growth import grow_rules
from barlake.llm.frames import join_lookup, unique_column_name
from barlake.llm.spans import let
from barlake.operators.joins import broadcast_if_small
from barlake.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must match at least ``min_count`` blocked URLs and a ``min_support`` fraction of them,
    and at least a ``min_confidence`` fraction of its labelled matches must be blocked. Every token
    of every URL is used, regardless of URL length.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.6


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return distinct lowercase host, path and query tokens, prefixed as in ``host:word``."""

    def tokenize_part(prefix: str, group_idx: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_idx)), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def classify_urls(
    pages: DataFrame,
    site_list: DataFrame,
    labelled: DataFrame | None = None,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` for each page's ``url``.

    A ``site_list`` entry (``host``, ``path``, ``verdict``) matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match is applied and recorded in ``rule``;
    ties go to the longer host, then to ``block``. Entries containing a null are ignored. An
    unlisted page is blocked if it matches a mined rule. ``mined_rule`` holds the tokens of the
    matching rule with the highest confidence.

    Rules are mined from ``labelled`` (``url``, ``blocked``). Labels default to the site list's
    verdicts, with unlisted pages treated as not blocked, which generalises the list to pages that
    closely resemble blocked ones.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows
    are preserved, other columns pass through, and empty input produces empty output.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    urls = materialize(pages.select(url.alias("url")).distinct())
    list_verdicts = materialize(
        urls.join(_match_site_list(urls, site_list), "url", "left")
    )
    if labelled is None:
        labelled = list_verdicts.select(
            "url", F.col("verdict").eqNullSafe(BLOCK).alias("blocked")
        )
    rule_matches = match_rules(urls, mine_rules(labelled, settings))
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    outcome = F.struct(
        "rule", "mined_rule", F.coalesce("verdict", mined_verdict).alias("verdict")
    )
    outcomes = list_verdicts.join(rule_matches, "url", "left").select(
        "url", outcome.alias("outcome")
    )
    temp_col = unique_column_name(pages, "outcome")
    new_columns = {"host": extract_host(url), "path": extract_path(url)}
    new_columns |= {
        field: F.col(temp_col)[field] for field in ("rule", "mined_rule", "verdict")
    }
    return (
        join_lookup(pages, url, materialize(outcomes), temp_col)
        .withColumns(new_columns)
        .drop(temp_col)
    )


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules (``items``, ``key``, ``support``, ``confidence``) from ``url`` and ``blocked``.

    ``key`` is the rule's rarest item. Rules that are supersets of another rule are pruned. URLs are
    deduplicated and count as blocked if any of their rows is. Rows containing a null are ignored.
    """
    with Scratch(labelled.sparkSession) as scratch:
        examples = labelled.select("url", "blocked").dropna().groupBy("url")
        examples = examples.agg(F.max("blocked").alias("blocked"))
        examples = scratch.materialize(
            examples.withColumn("tokens", tokenize_url(F.col("url")))
        )
        n_blocked = examples.filter("blocked").count()
        min_hits = max(1, settings.min_count, settings.min_support * n_blocked)
        groups = scratch.materialize(_group_equivalent_tokens(examples, min_hits))

        confidence = F.col("hits") / (F.col("hits") + F.col("misses"))
        is_rule = confidence >= settings.min_confidence
        singleton_rules = groups.filter(is_rule).select(
            F.array("item").alias("items"), "hits", "misses"
        )
        transactions = _build_transactions(examples, groups.filter(~is_rule), scratch)
        rules = scratch.materialize(
            singleton_rules.union(
                grow_rules(transactions, min_hits, settings.min_confidence)
            )
        )
        keyed_rules = rules.withColumn("key", F.array_max("items"))
        subset_pairs = _join_matching_rules(
            rules.select(F.col("items").alias("tokens")), keyed_rules
        )
        supersets = (
            subset_pairs.filter(F.size("tokens") > F.size("items"))
            .select("tokens")
            .toDF("items")
        )
        minimal_rules = rules.join(supersets, "items", "anti").select(
            "items",
            (F.col("hits") / max(1, n_blocked)).alias("support"),
            confidence.alias("confidence"),
        )
        return materialize(_expand_rules(scratch.materialize(minimal_rules), groups))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``url`` with its highest-confidence rule's items as ``mined_rule``."""
    matches = _join_matching_rules(
        urls.select("url", tokenize_url(F.col("url")).alias("tokens")), rules
    )
    best_rule = F.max(F.struct("confidence", "support", "items"))
    return matches.groupBy("url").agg(best_rule["items"].alias("mined_rule"))


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_idx)


def _match_site_list(urls: DataFrame, site_list: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each ``url`` that matches the site list."""
    domain = F.translate("host", _UPPER, _UPPER.lower()).alias("domain")
    entries = site_list.select(
        domain, F.col("path").alias("prefix"), "verdict"
    ).dropna()
    entries = materialize(entries.filter(F.col("domain") != "").distinct())
    max_depth = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = let(
        extract_host(F.col("url")),
        lambda host: F.array(
            [F.substring_index(host, ".", -n) for n in range(1, max_depth + 1)]
        ),
    )
    url_domains = urls.select(
        "url", F.explode(F.array_distinct(host_suffixes)).alias("domain")
    )
    matches = url_domains.join(broadcast_if_small(entries), "domain")
    matches = matches.filter(extract_path(F.col("url")).startswith(F.col("prefix")))
    rule = F.concat("domain", "prefix")
    best = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(best.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _group_equivalent_tokens(examples: DataFrame, min_hits: float) -> DataFrame:
    """Group tokens found in at least ``min_hits`` blocked URLs into one ``item`` per URL set.

    A group's ``members`` are interchangeable in any rule, so no rule needs two of them. URL sets
    are compared by a 128-bit fingerprint. Item ids are assigned in descending order of frequency.
    """
    hash_cols = {f"mark{salt}": F.xxhash64(F.lit(salt), "url") for salt in range(2)}
    url_tokens = examples.withColumns(hash_cols).withColumn(
        "token", F.explode("tokens")
    )
    counts = url_tokens.groupBy("token").agg(
        F.count("*").alias("n"),
        F.count_if("blocked").alias("hits"),
        *(F.bit_xor(name).alias(name) for name in hash_cols),
    )
    groups = counts.filter(F.col("hits") >= min_hits).groupBy("n", "hits", *hash_cols)
    groups = groups.agg(F.collect_list(F.struct("n", "token")).alias("members"))
    return groups.orderBy(F.desc("n"), *hash_cols).select(
        F.monotonically_increasing_id().alias("item"),
        "members",
        "hits",
        (F.col("n") - F.col("hits")).alias("misses"),
    )


def _build_transactions(
    examples: DataFrame, groups: DataFrame, scratch: Scratch
) -> DataFrame:
    """Encode each URL as its sorted ``items`` from ``groups``: a hit if blocked, else a miss."""
    item_lookup = scratch.materialize(
        groups.select("item", F.explode("members.token").alias("token"))
    )
    url_tokens = examples.select("url", "blocked", F.explode("tokens").alias("token"))
    transactions = url_tokens.join(broadcast_if_small(item_lookup), "token").groupBy(
        "url", "blocked"
    )
    transactions = transactions.agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = F.col("blocked").cast("long")
    return transactions.select("items", hits.alias("hits"), (1 - hits).alias("misses"))


def _expand_rules(rules: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand rules over ``groups`` into token rules via the Cartesian product of group members."""
    max_items = rules.agg(F.max(F.size("items"))).first()[0] or 1
    rule_items = rules.withColumn("item", F.explode("items")).join(groups, "item")
    rules = rule_items.groupBy(rules.columns).agg(
        F.collect_list("members").alias("choices")
    )
    choice_cols = [f"choice{i}" for i in range(max_items)]
    for i, name in enumerate(choice_cols):
        rules = rules.withColumn(name, F.explode_outer(F.get("choices", i)))
    combination = F.array_compact(F.array(*choice_cols))
    items = F.sort_array(combination["token"])
    key = F.array_min(combination)["token"]
    return rules.select(items.alias("items"), key.alias("key"), "support", "confidence")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of the row's ``tokens``."""
    candidates = df.withColumn("key", F.explode("tokens")).join(
        broadcast_if_small(rules), "key"
    )
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)
