"""URL filtering based on rules and the link graph, implemented entirely with DataFrame functions.

Pages that match no rule are classified by host reputation. Trust propagates along links from trusted hosts (TrustRank;
Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from blocked hosts, because a host
controls its outbound links but not its inbound ones (Anti-TrustRank; Krishnan and Raj, 2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import bucketed, checkpoint_to_storage
from matchframe.operators.skew import join_lookup
from matchframe.sources.workspace import create_scratch_workspace, scratch_scope

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-3
LINKS_PER_CHUNK = 100_000
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return _lower_ascii(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    ), F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``. Block wins ties."""
    host, path = _extract_host_and_path()
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source`` to ``target`` host links from the pages' anchor tags, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(
            F.col("html").cast("string"), F.lit(_LINKED_HOST_PATTERN), 1
        )
    )
    source, _ = _extract_host_and_path()
    links = pages.select(
        source.alias("source"),
        F.explode(F.transform(targets, _lower_ascii)).alias("target"),
    )
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    links_per_piece: int = LINKS_PER_CHUNK,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds`` (``host``, ``verdict``).

    Both are personalised PageRank scores, scaled so that each seed starts at 1. In each iteration a host splits
    ``damping`` times the mass it last received evenly among its neighbours, until none receives more than ``tolerance``.

    Edges are bucketed once by sending host, with high-degree hosts salted into chunks of about ``links_per_piece``.
    After that only the masses are shuffled, and each iteration checkpoints them to one table.
    """
    if not (0 <= damping < 1 and tolerance > 0 and links_per_piece > 0):
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance and the size of a piece above 0"
        )
    node_keys = ["verdict", "host"]
    output_workspace = create_scratch_workspace(links.sparkSession)
    bidirectional_expr = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (verdict, host, receiver)"
    salted_keys = [*node_keys, "piece"]
    n_salts = F.ceil(F.col("degree") / links_per_piece)
    deltas = []

    def checkpoint_delta(masses: DataFrame) -> float:
        deltas.append(checkpoint_to_storage(masses))
        # An Observation would avoid this scan, but MLlib classifiers can't score in a session that has used one.
        return deltas[-1].agg(F.max("mass")).first()[0] or 0.0

    with scratch_scope():
        edges = checkpoint_to_storage(links).selectExpr(bidirectional_expr)
        degrees = checkpoint_to_storage(
            edges.groupBy(node_keys).agg(F.count("*").alias("degree"))
        )
        hubs = checkpoint_to_storage(
            degrees.filter(n_salts > 1).withColumn("pieces", n_salts).drop("degree")
        )
        salted_edges = join_lookup(
            edges, degrees, ["host", "verdict"], ["receiver"]
        ).select(
            *node_keys,
            F.pmod(F.xxhash64("receiver"), n_salts).alias("piece"),
            "receiver",
            "degree",
        )
        with bucketed(salted_edges, salted_keys) as bucketed_edges:
            max_delta = checkpoint_delta(
                seeds.select(node_keys)
                .dropna()
                .distinct()
                .withColumn("mass", F.lit(1.0))
            )
            while max_delta > tolerance:
                salts = F.expr("explode(sequence(0L, coalesce(pieces, 1) - 1))")
                messages = bucketed_edges.join(
                    deltas[-1].join(hubs, node_keys, "left").withColumn("piece", salts),
                    salted_keys,
                )
                by_receiver = messages.groupBy(
                    "verdict", F.col("receiver").alias("host")
                )
                max_delta = checkpoint_delta(
                    by_receiver.agg(
                        F.sum(damping * F.col("mass") / F.col("degree")).alias("mass")
                    )
                )
        totals = [
            F.sum(
                F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)
            ).alias(name)
            for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
        ]
        return checkpoint_to_storage(
            reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*totals),
            output_workspace,
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the :func:`apply_rules` rows, each with a non-null ``verdict`` and its host's ``trust`` and ``distrust``.

    A host is a seed if the rules allow, or block, more than half of its pages; ``seeds`` adds others. A page that
    matches no rule is blocked if its host's distrust is at least ``threshold`` and greater than its trust.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML has no links,
    and long HTML is not truncated. Duplicate rows and rows with a null id are classified normally. Other columns
    are ignored, so their names cannot collide. Empty input returns no rows.
    """
    rule_results = checkpoint_to_storage(apply_rules(pages, rules))
    majority_verdicts = [
        F.when(2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    all_seeds = rule_results.groupBy("host").agg(
        F.coalesce(*majority_verdicts).alias("verdict")
    )
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "verdict"))
    host_scores = propagate_trust(
        extract_host_links(pages), all_seeds, damping, tolerance
    )
    scored_pages = join_lookup(
        rule_results, host_scores, ["host"], ["page_id", "path"]
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    return scored_pages.withColumn(
        "verdict", F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    )
