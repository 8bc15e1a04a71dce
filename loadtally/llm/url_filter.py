"""Classify URLs by rule, falling back to trust and distrust scores propagated over the host graph.

Hosts with allowed pages seed trust, which propagates along links: good sites link to good sites (Gyöngyi et al., 2004).
Hosts with blocked pages seed distrust, which propagates along reversed links: a site linking to a bad site is suspect
(Krishnan and Raj, 2006). Both are personalised PageRank. Lower-weight edges also connect each host to its
parent domain, so that a new subdomain inherits some of its reputation. Implemented entirely with the DataFrame API.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from loadtally.operators.skew import DimensionTable, lookup_join
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint, checkpoint_and_measure

ALLOW, BLOCK = "allow", "block"

EXAMPLE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?+(?:https?:)?//([^/?#"'\s<>]++)"""
)
# Maximum number of labels in a DNS name.
_MAX_DOMAIN_LABELS = 127


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Convert in-memory rules to the DataFrame expected by `classify_urls`."""
    return create_dataframe(
        spark, list(rules), "host string, path string, verdict string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    margin: float = 0.25,
    damping: float = 0.85,
    tolerance: float = 0.01,
    parent_weight: float = 0.2,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest match wins, and block takes precedence on ties. An unmatched page is blocked if its
    host's ``distrust`` exceeds its ``trust`` by at least ``margin``; both scores are returned. They are seeded with
    the fractions of the host's pages blocked and allowed by rules, so a fully blocked host has a distrust of at
    least 1. Parent domain edges have weight ``parent_weight`` in each direction, compared with 1 for a link.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML yields no links. Rules
    without a host or a known verdict are ignored. All rows are returned, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    host = _ascii_lower(_extract_url_part(1)).alias("host")
    path = _extract_url_part(2).alias("path")
    rule_matches = checkpoint(_match_rules(pages.select("page_id", host, path), rules))
    verdict_rates = [
        avg(col("verdict").eqNullSafe(verdict).cast("double"))
        for verdict in (ALLOW, BLOCK)
    ]
    seeds = checkpoint(
        rule_matches.groupBy("host")
        .agg(*verdict_rates)
        .toDF("host", "trust", "distrust")
    )
    links = extract_host_links(pages)
    parent_edges = build_parent_domain_edges(seeds)
    edges = links.withColumn("weight", lit(1.0)).union(
        parent_edges.withColumn("weight", lit(parent_weight))
    )
    scores = propagate_trust(edges, seeds, damping, tolerance)

    scored = (
        DimensionTable(scores, "host")
        .onto(rule_matches)
        .fillna(0, ["trust", "distrust"])
    )
    graph_verdict = when(col("distrust") - col("trust") >= margin, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", graph_verdict))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct host-to-host links (``src``, ``dst``) from anchor tags, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(
        _ascii_lower(_extract_url_part(1)).alias("src"), explode(targets).alias("dst")
    )
    return (
        links.withColumn("dst", _ascii_lower(col("dst")))
        .filter("src != '' AND src != dst")
        .distinct()
    )


def build_parent_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges (``src``, ``dst``) along each host's parent domain chain, excluding TLDs and IPs."""
    hostnames = hosts.filter(col("host").rlike(r"[a-z]\z"))
    subdomains = _explode_domains(hostnames.select("host")).filter("depth > 2")
    pairs = subdomains.selectExpr(
        "domain", "substring_index(domain, '.', 1 - depth) AS parent"
    ).distinct()
    return pairs.selectExpr("stack(2, domain, parent, parent, domain) AS (src, dst)")


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Score each ``host`` by propagating seed ``trust`` forward along ``edges`` and seed ``distrust`` backward.

    Each host accumulates incoming mass and propagates it scaled by ``damping``, split by edge ``weight``. Outgoing
    weights that sum to less than one are not normalised, so less mass propagates. Iteration stops once the residual
    of each score is at most ``tolerance`` times its seed mass. Each iteration is checkpointed to shared storage.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    forward = col("forward")
    node_keys = ["forward", "host"]
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, host, next)", "weight"
    )
    out_weights = arcs.groupBy(*node_keys).agg(
        greatest(F.sum("weight"), lit(1)).alias("total")
    )
    share = (damping * col("weight") / col("total")).alias("share")
    arcs = checkpoint(
        lookup_join(arcs, out_weights, node_keys).select(*node_keys, "next", share)
    )

    residual_agg = array(
        *(
            coalesce(F.sum(when(direction, col("fresh"))), lit(0.0))
            for direction in (forward, ~forward)
        )
    )
    seed_scores = seeds.selectExpr(
        "stack(2, true, host, trust, false, host, distrust) AS (forward, host, score)"
    )
    state, seed_mass = checkpoint_and_measure(
        seed_scores.filter("score > 0").withColumn("fresh", col("score")), residual_agg
    )
    residual_mass = seed_mass
    while any(
        mass > tolerance * total for mass, total in zip(residual_mass, seed_mass)
    ):
        contribution = (col("fresh") * col("share")).alias("fresh")
        messages = lookup_join(
            arcs, state.filter("fresh > 0"), node_keys, "inner"
        ).select(forward, "next", contribution, contribution)
        grouped = (
            state.withColumn("fresh", lit(0.0)).union(messages).groupBy(*node_keys)
        )
        next_state = grouped.agg(
            F.sum("score").alias("score"), F.sum("fresh").alias("fresh")
        )
        state, residual_mass = checkpoint_and_measure(next_state, residual_agg)
    scores = [
        F.sum(when(direction, col("score")).otherwise(0))
        for direction in (forward, ~forward)
    ]
    return state.groupBy("host").agg(*scores).toDF("host", "trust", "distrust")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict``, or nulls. Hosts are matched once each, and paths per URL."""
    domain = _ascii_lower(col("host"))
    prefix = coalesce("path", lit(""))
    name = concat(domain, prefix)
    rule = struct(
        length(name).alias("length"),
        "verdict",
        name.alias("name"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (domain != ""))
    rules = valid_rules.select(domain.alias("domain"), rule.alias("rule"))

    domain_matches = _explode_domains(urls.select("host").distinct()).join(
        rules, "domain"
    )
    rules_by_host = DimensionTable(
        domain_matches.groupBy("host").agg(collect_set("rule").alias("rules")), "host"
    )

    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"]))
    )
    rule_matches = rules_by_host.onto(urls).select(
        *urls.columns, best_rule.alias("best")
    )
    return rule_matches.select(
        *urls.columns, col("best.name").alias("rule"), "best.verdict"
    )


def _explode_domains(hosts: DataFrame) -> DataFrame:
    """Explode each ``host`` into one row per ``domain`` suffix, including itself, with its label count as ``depth``."""
    depths = sequence(
        lit(1), least(size(split("host", r"\.")), lit(_MAX_DOMAIN_LABELS))
    )
    exploded = hosts.withColumn("depth", explode(depths))
    return exploded.withColumn("domain", expr("substring_index(host, '.', -depth)"))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def query_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `EXAMPLE_RULES`, falling back to its host's reputation."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, EXAMPLE_RULES)
    )


URL_RULES_SQL = """
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
