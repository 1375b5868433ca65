"""Graph-measure jobs over the archive's weighted network.

Each job builds the archive's edges once (stored, so the iterations start
from files rather than from the archive scan) and runs one algorithm of
:mod:`mailnet.operators.graph` on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet.functions import columns as C
from mailnet.functions.bounds import check_range
from mailnet.operators import degrees as D
from mailnet.operators import graph as G
from mailnet.operators import roles
from mailnet.operators.aliases import alias_groups
from mailnet.plans.archive import DOMAIN, REVIEW_END, REVIEW_START, build_archive_network
from mailnet.sources import read_time_ranges

# Address whose reach is measured by default: the archive's busiest sender.
DEFAULT_SOURCE = "kira.morvel@example.com"


def _edges(spark: SparkSession, tables_dir: str, domain: str) -> DataFrame:
    return build_archive_network(spark, tables_dir, None, domain).edges()


def weakly_connected_components(spark, tables_dir, domain: str = DOMAIN):
    """``node, component``: weak components named by their smallest address."""
    return G.weakly_connected_components(_edges(spark, tables_dir, domain))


def strongly_connected_components(spark, tables_dir, domain: str = DOMAIN):
    """``node, component``: strong components named by their smallest address."""
    return G.strongly_connected_components(_edges(spark, tables_dir, domain))


def weighted_pagerank(spark, tables_dir, damping: float = 0.85, domain: str = DOMAIN):
    """``node, rank``: weighted PageRank with the given damping."""
    return G.weighted_pagerank(_edges(spark, tables_dir, domain), damping)


def hop_distance_from_address(spark, tables_dir, source: str = DEFAULT_SOURCE, domain: str = DOMAIN):
    """``node, hops``: directed hop distance from ``source`` to each node it reaches."""
    return G.hop_distances(_edges(spark, tables_dir, domain), source)


def approx_hop_distribution(spark, tables_dir, domain: str = DOMAIN):
    """``hops, n_pairs_est``: estimated pairs of addresses within each number of hops."""
    return G.hop_distribution(_edges(spark, tables_dir, domain))


def earliest_arrival_from_address(
    spark, tables_dir, source: str = DEFAULT_SOURCE, start=REVIEW_START, end=REVIEW_END, domain: str = DOMAIN
):
    """``node, arrived_at``: whom information held by ``source`` can have reached by mail, and when."""
    check_range(start, end)
    net = build_archive_network(spark, tables_dir, None, domain)
    return G.earliest_arrivals(net.transmissions(), source, C.instant(start), C.instant(end))


def degree_power_law_fit(spark, tables_dir, domain: str = DOMAIN):
    """``direction, xmin, alpha, ks, n_tail``: power laws fitted to the out- and in-degrees."""
    net = build_archive_network(spark, tables_dir, None, domain)
    fits = [D.power_law_fit(net.distribution(f"{side}_degree")).select(F.lit(side).alias("direction"), "*") for side in ("out", "in")]
    return fits[0].unionByName(fits[1])


def k_core_numbers(spark, tables_dir, domain: str = DOMAIN):
    """``node, core``: core number in the undirected contact graph."""
    return G.core_numbers(_edges(spark, tables_dir, domain))


def hits_scores(spark, tables_dir, domain: str = DOMAIN):
    """``node, hub, authority``: weighted HITS scores."""
    return G.hits_scores(_edges(spark, tables_dir, domain))


def triangle_counts(spark, tables_dir, domain: str = DOMAIN):
    """``node, triangles``: contact triangles at each node."""
    return G.triangle_counts(_edges(spark, tables_dir, domain))


def community_labels(spark, tables_dir, domain: str = DOMAIN):
    """``node, community, size``: communities of dense mutual contact."""
    labels = G.label_propagation(_edges(spark, tables_dir, domain))
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select("node", "community", "size")


def address_role_clusters(spark, tables_dir, k: int = 4, domain: str = DOMAIN):
    """``node, cluster, role`` and the features behind them."""
    net = build_archive_network(spark, tables_dir, None, domain)
    return roles.role_clusters(net.transmissions(), net.edges(), k)


def future_contact_scores(
    spark, tables_dir, period: str = "q3_2001", next_period: str = "q4_2001", domain: str = DOMAIN
):
    """``a, b, score, wrote_next``: pairs without mail in one period, scored.

    See :func:`mailnet.operators.roles.silent_pairs`; ``wrote_next`` looks
    ahead to the end of ``next_period``. Both periods need their bounds.
    """
    named = read_time_ranges(spark, tables_dir).where(F.col("label").isin(period, next_period))
    bounds = {r["label"]: r for r in named.collect()}  # two rows
    first = bounds[period]
    net = build_archive_network(spark, tables_dir, None, domain)
    return roles.silent_pairs(net.transmissions(), first["start_at"], first["end_at"], bounds[next_period]["end_at"])


def approx_betweenness(spark, tables_dir, domain: str = DOMAIN):
    """``node, score_est``: which addresses sit between groups."""
    return G.approx_betweenness(_edges(spark, tables_dir, domain))


def contact_backbone(spark, tables_dir, domain: str = DOMAIN):
    """``a, b, weight``: the strongest ties that still connect everyone who is connected."""
    return G.contact_backbone(_edges(spark, tables_dir, domain))


def address_alias_groups(spark, tables_dir, domain: str = DOMAIN):
    """``node, alias_group``: addresses that probably belong to one person."""
    return alias_groups(G.nodes_of(_edges(spark, tables_dir, domain)))


def joint_degree_table(spark, tables_dir, domain: str = DOMAIN) -> DataFrame:
    """``node, out_degree, in_degree`` of the archive's network."""
    return D.node_degrees(_edges(spark, tables_dir, domain))


__all__ = [
    "address_alias_groups", "address_role_clusters", "approx_betweenness", "approx_hop_distribution", "community_labels",
    "contact_backbone", "degree_power_law_fit",
    "earliest_arrival_from_address", "future_contact_scores", "hits_scores",
    "hop_distance_from_address", "joint_degree_table", "k_core_numbers",
    "strongly_connected_components", "triangle_counts", "weakly_connected_components",
    "weighted_pagerank",
]
