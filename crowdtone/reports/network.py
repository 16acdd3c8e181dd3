"""Reports on the entity co-occurrence graph.

The reports take one row per comment with its ``sentiment_score`` and ``entities`` list.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct

from crowdtone.operators.co_mentions import CoMentions
from crowdtone.operators.components import connected_components
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.memberships import PASSES_PER_WRITE, group_sums
from crowdtone.schemas import ENTITY_KEY
from crowdtone.storage.workspace import materialize, scratch_folder


def entity_pairs(comments: DataFrame, min_comments: int = 2) -> DataFrame:
    """Return the Jaccard index and mean score of entity pairs in ``min_comments``+ comments."""
    columns = (
        col("a.entity_name").alias("name_a"),
        col("a.entity_type").alias("type_a"),
        col("b.entity_name").alias("name_b"),
        col("b.entity_type").alias("type_b"),
        "comments",
        (col("comments") / col("either")).alias("overlap"),
        (col("score_sum") / col("comments")).alias("mean_score"),
    )
    with scratch_folder(comments.sparkSession) as scratch:
        return materialize(
            CoMentions.of(comments, scratch).pairs(min_comments).select(*columns)
        )


def entity_groups(
    comments: DataFrame, min_comments: int = 2, min_overlap: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Cluster entities into connected components, using pairs that meet both thresholds as edges.

    Each cluster is named after its smallest entity key. Isolated entities form singleton clusters.
    """
    with scratch_folder(comments.sparkSession) as scratch:
        graph = CoMentions.of(comments, scratch)
        roots = connected_components(graph.links(min_comments, min_overlap), scratch)
        nodes = graph.entities.withColumn("node", struct(*ENTITY_KEY))
        labeled_nodes = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        non_root_counts = roots.groupBy("root").count()
        nodes_with_counts = SkewAwareLookup(non_root_counts).join(
            labeled_nodes, non_root_counts, ["root"], split_by=["node"], how="left"
        )
        return materialize(
            nodes_with_counts.select(
                *ENTITY_KEY,
                col("root.entity_name").alias("group_name"),
                col("root.entity_type").alias("group_type"),
                (coalesce("count", lit(0)) + 1).alias("group_size"),
            )
        )


def entity_pagerank(
    comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute entity PageRank, weighting each edge by the number of comments its entities share.

    The iterations never build an edge list. Each entity contributes its rank divided by its
    weighted degree to its groups, then receives each group's total minus its own contribution.
    """
    with scratch_folder(comments.sparkSession) as scratch:
        graph = CoMentions.of(comments.filter(size("entities") > 1), scratch)
        linked_entities = graph.entities.filter(col("link_weight") > 0)
        memberships = graph.memberships.filter(col("size") > 1).select(
            "group", "entity", "comments", "link_weight"
        )
        uniform_rank = 1 / max(linked_entities.count(), 1)
        ranks = linked_entities.select(
            "entity", "link_weight", lit(uniform_rank).alias("centrality")
        )
        incoming_rank = F.sum(col("comments") * (col("total") - col("value")))
        with group_sums(memberships, linked_entities, ["entity"]) as add_group_totals:
            for iteration in range(1, iterations + 1):
                ranks = (
                    add_group_totals(
                        ranks.withColumn(
                            "value", col("centrality") / col("link_weight")
                        )
                    )
                    .groupBy("entity", "link_weight")
                    .agg(
                        ((1 - damping) * uniform_rank + damping * incoming_rank).alias(
                            "centrality"
                        )
                    )
                )
                if iteration % PASSES_PER_WRITE == 0:
                    ranks = materialize(ranks, scratch)
            ranked = linked_entities.join(graph.neighbours(), list(ENTITY_KEY)).join(
                ranks, "entity"
            )
            return materialize(ranked.select(*ENTITY_KEY, "neighbours", "centrality"))
