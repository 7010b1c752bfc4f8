"""Vertex classification from vertex attributes and neighbour labels."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from edgewise.plans.broadcast import get_broadcast_threshold
from edgewise.plans.frames import union_all
from edgewise.plans.network import to_bidirectional_arcs, gather
from edgewise.plans.scratch import save, stage

# Pseudo-count that smooths each attribute value's class distribution towards the class prior.
_SMOOTHING = 5
# Estimated broadcast size per class, excluding its name.
_CLASS_BYTES = 32


def classify_vertices(
    vertices: DataFrame, pairs: DataFrame, numeric_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Return a ``predicted`` class and ``confidence`` for each ``id`` whose ``known`` is null.

    A single logistic regression, shared across all classes, scores (vertex, candidate class) pairs.
    Features measure the class frequency among the vertex's neighbours and among other vertices that
    share each of its attributes: ``group_col``, rounded ``numeric_cols`` and bucketed degree.
    Every known class is a candidate for every vertex, so the cost is O(vertices * classes).
    Confidence is the top score normalised over all classes. A vertex's own label is excluded from
    its features. If no vertex is labelled, both outputs are null.
    """
    labels = vertices.where("known IS NOT NULL").selectExpr(
        "id AS src", "known AS candidate"
    )
    messages = to_bidirectional_arcs(pairs).join(labels, "src")
    neighbour_counts = stage(
        messages.groupBy(col("dst").alias("id"), "candidate").agg(
            F.expr("count(1) near")
        )
    )
    attr_exprs = [
        f"string({group_col})",
        *(f"format_string('%.1e', double({name}))" for name in numeric_cols),
        "string(floor(log2(around)))",
    ]
    vertex_attrs = stage(
        vertices.join(
            gather(neighbour_counts, around="sum(near)"), "id", "left"
        ).selectExpr(
            "id",
            "known",
            "coalesce(around, 0) AS around",
            f"array({', '.join(f'xxhash64({i}, {expr})' for i, expr in enumerate(attr_exprs))}) AS traits",
        )
    )
    features_df, class_count = _with_candidates(
        vertex_attrs, neighbour_counts, len(attr_exprs)
    )
    probability_expr = "exp(c.features[0])"
    if class_count > 1:
        examples = features_df.where("known IS NOT NULL").select(
            "known", inline("candidates")
        )
        train_df = stage(
            examples.selectExpr("int(known = candidate) AS label", "features")
        )
        estimator = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        terms = [
            f"{float(w)!r}D * c.features[{i}]" for i, w in enumerate(model.coefficients)
        ]
        probability_expr = f"1 / (1 + exp(-greatest({model.intercept!r}D + {' + '.join(terms)}, -700)))"
    scores_expr = f"transform(candidates, c -> struct({probability_expr} AS chance, c.candidate)) AS chances"
    scored_df = features_df.where("known IS NULL").selectExpr("id", scores_expr)
    total_expr = "aggregate(chances, 0D, (total, c) -> total + c.chance) AS total"
    return gather(
        scored_df.selectExpr("id", "array_max(chances) AS best", total_expr),
        predicted="max(best).candidate",
        confidence="try_divide(max(best.chance), sum(total))",
    )


def _with_candidates(
    vertices: DataFrame, neighbour_counts: DataFrame, attr_count: int
) -> tuple[DataFrame, int]:
    """Return the vertices with per-class features in ``candidates``, and the number of classes.

    Neighbour and attribute statistics are joined onto each vertex row and combined with a broadcast
    list of classes. If the list exceeds the broadcast threshold, it is split into blocks that fit
    and each vertex gets one row per block.
    """
    labelled_df = vertices.where("known IS NOT NULL").withColumnRenamed(
        "known", "candidate"
    )
    classes = save(
        labelled_df.groupBy("candidate").count(),
        classes="count(1)",
        labelled="greatest(sum(count), 1)",
        size=f"coalesce(sum({_CLASS_BYTES} + octet_length(string(candidate))), 0)",
    )
    class_attrs = labelled_df.selectExpr("candidate", "explode(traits) AS trait")
    attr_class_counts = stage(
        class_attrs.groupBy("trait", "candidate").agg(count("*").alias("alike"))
    )

    def log_lift_sql(attr_index: int) -> str:
        same_class_count = (
            f"coalesce(alike{attr_index}[n], 0) - int(known <=> c.candidate)"
        )
        peer_count = f"coalesce(peers{attr_index}, 0) - int(known IS NOT NULL)"
        return f"ln((({same_class_count}) / c.prior + {_SMOOTHING}) / ({peer_count} + {_SMOOTHING}))"

    neighbour_count_expr = "coalesce(near[c.candidate], 0)"
    features = [
        "ln(c.prior)",
        f"log1p({neighbour_count_expr})",
        f"({neighbour_count_expr} + c.prior) / (around + 1)",
    ]
    features += map(log_lift_sql, range(attr_count))
    candidate_struct = f"struct(c.candidate, array({', '.join(features)}) AS features)"

    required_blocks = ceil(
        classes.metrics["size"] / max(get_broadcast_threshold(vertices.sparkSession), 1)
    )
    block_count = max(min(required_blocks, classes.metrics["classes"]), 1)
    blocks = []
    for block in range(block_count):

        def collect_block_sql(value: str) -> str:
            in_block = f"pmod(hash(candidate), {block_count}) = {block}"
            return f"collect_list(if({in_block}, struct(candidate, {value}), NULL))"

        prior_expr = f"count / {classes.metrics['labelled']} AS prior"
        block_classes = classes.rows.selectExpr(
            f"sort_array({collect_block_sql(prior_expr)})"
        ).scalar()
        attr_stats = attr_class_counts.groupBy("trait").agg(
            F.sum("alike").alias("peers"),
            F.expr(f"map_from_entries({collect_block_sql('alike')}) AS alike"),
        )
        ordered_counts_expr = "transform(classes, c -> alike[c.candidate]) AS alike"
        attr_stats = stage(
            attr_stats.withColumn("classes", block_classes).selectExpr(
                "trait", "peers", ordered_counts_expr
            )
        )
        joined_df = vertices.join(
            gather(
                neighbour_counts, near=f"map_from_entries({collect_block_sql('near')})"
            ),
            "id",
            "left",
        )
        for attr_index in range(attr_count):
            suffixed_stats = attr_stats.toDF(
                *(f"{name}{attr_index}" for name in attr_stats.columns)
            )
            joined_df = joined_df.join(
                suffixed_stats,
                F.expr(f"traits[{attr_index}] = trait{attr_index}"),
                "left",
            )
        candidates_expr = (
            f"transform(classes, (c, n) -> {candidate_struct}) AS candidates"
        )
        blocks.append(
            joined_df.withColumn("classes", block_classes).selectExpr(
                "id", "known", candidates_expr
            )
        )
    return union_all(blocks), classes.metrics["classes"]
