"""Apply URL allowlists and blocklists without joining or shuffling the pages.

A rule's key is its host concatenated with its path. Each URL generates the few candidate keys that a matching rule
could have. The candidate keys of the whole corpus form the universe over which a Bloom filter cascade gives an exact
membership test for rules. A second cascade separates block rules from allow rules. Only built-in SQL functions are used.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.errors import InvalidInput
from wattmend.llm.bloom_cascade import BloomCascade
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    url: str = "url",
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path; null if none) and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host and then by
    block over allow. URLs that match no rule get ``default``.

    The host is the text from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. A null URL,
    or one without ``://``, has an empty host and path and matches no rule. Duplicate pages are kept. Rules with no
    host or verdict are ignored, and a rule with no path matches every path.

    The Bloom filters are embedded in the query plan, so more than ``rules_per_pass`` rules are applied in passes of
    about that size, with the same result. ``pages`` is evaluated more than once and must be deterministic.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    keyed_rules = _add_rule_keys(rules)
    rule_stats = keyed_rules.agg(
        F.expr("count(*) AS rules"),
        F.count_if(~F.col("verdict").isin(ALLOW, BLOCK)).alias("unknown"),
        F.expr("collect_set(depth) AS depths"),
        F.expr("collect_set(path_length) AS lengths"),
    ).first()
    if rule_stats.unknown:
        raise InvalidInput(
            [f"{rule_stats.unknown} rules have a verdict other than {ALLOW} or {BLOCK}"]
        )

    url_text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    best_col = f"_{uuid4().hex}"
    host, path = (
        F.regexp_extract(url_text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    no_match = F.lit(None).cast(
        "struct<fit:struct<length:int,depth:int,key:string>,blocks:boolean>"
    )
    result_df = pages.withColumns(
        {"host": _lowercase_host(host), "path": path, best_col: no_match}
    )

    candidates = _build_candidate_keys(rule_stats.depths, rule_stats.lengths)
    universe = result_df.select(F.explode(candidates["key"]).alias("key"))
    universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
    num_passes = ceil(rule_stats.rules / rules_per_pass)
    for pass_index in range(num_passes):
        best_match = _select_best_rule(
            candidates,
            keyed_rules.where(F.pmod(F.xxhash64("key"), num_passes) == pass_index),
            universe,
            universe_size,
        )
        result_df = (
            stage(result_df, "judged-pages") if pass_index else result_df
        ).withColumn(best_col, F.greatest(best_col, best_match))

    verdict = (
        F.when(F.col(best_col).isNull(), default)
        .when(F.col(best_col)["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    return result_df.withColumns(
        {"rule": F.col(best_col)["fit"]["key"], "verdict": verdict}
    ).drop(best_col)


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _add_rule_keys(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and add a lookup key to the rest. The first slash in a key marks the start of its path."""
    host = _lowercase_host(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where(
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & F.col("verdict").isNotNull()
    )
    depth = F.size(F.split(host, r"\.")).alias("depth")
    return valid_rules.select(
        F.concat(host, path).alias("key"),
        depth,
        F.length(path).alias("path_length"),
        "verdict",
    )


def _build_candidate_keys(depths: list[int], lengths: list[int]) -> Column:
    """Build a page's candidate rule keys from the host label counts and path lengths that occur in the rules.

    Each key is wrapped in a struct that sorts by precedence.
    """
    label_count = F.size(F.split("host", r"\."))
    valid_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= label_count
    )
    valid_lengths = F.filter(
        F.lit(lengths).cast("array<int>"), lambda length: length <= F.length("path")
    )

    def build_candidate(depth: Column, length: Column) -> Column:
        key = F.concat(
            F.call_function("substring_index", "host", F.lit("."), -depth),
            F.left("path", length),
        )
        return F.struct(
            F.length(key).alias("length"), depth.alias("depth"), key.alias("key")
        )

    return F.flatten(
        F.transform(
            valid_depths,
            lambda depth: F.transform(
                valid_lengths, lambda n: build_candidate(depth, n)
            ),
        )
    )


def _select_best_rule(
    candidates: Column, rules: DataFrame, universe: DataFrame, universe_size: int
) -> Column:
    """Return the highest-precedence candidate found in ``rules`` and whether it blocks, or null if none matches."""
    rule_filter, block_filter = run_in_parallel(
        rules.sparkSession,
        lambda: BloomCascade.build(rules, universe, universe_size),
        lambda: BloomCascade.build(
            rules.where(F.col("verdict") == BLOCK), rules, rules.count()
        ),
    )
    matches = F.filter(
        candidates, lambda candidate: rule_filter.holds(candidate["key"])
    )
    flagged_matches = F.transform(
        matches,
        lambda match: F.struct(
            match.alias("fit"), block_filter.holds(match["key"]).alias("blocks")
        ),
    )
    return F.array_max(flagged_matches)
