"""Link prediction for vertex pairs that are two hops apart."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from edgewise.plans.frames import union_all
from edgewise.plans.network import gather
from edgewise.plans.scratch import save, stage
from edgewise.plans.skew import grid_join

# Features have low cardinality, so any number of candidates aggregates to a small weighted table.
_FEATURES = (
    "floor(2 * log2(middles))",
    "floor(log2(allocation))",
    "int(answered)",
    "int(same_group)",
    "floor(log2(src_degree))",
    "floor(log2(dst_degree))",
)


def score_candidates(
    vertices: DataFrame, arcs: DataFrame, group_col: str, held_out: str
) -> DataFrame:
    """Return a ``score`` for each held-out pair that is exactly two hops apart over ``old`` arcs.

    Arcs have the flags ``old`` and ``later``; ``held_out`` is a SQL predicate on ``src`` and
    ``dst``. A logistic regression is trained on the remaining candidates to predict ``later``.
    Its features are the common neighbour count, the resource allocation index, whether an old
    reverse arc exists, whether ``group_col`` matches, and both endpoint degrees.
    """
    # Candidates aren't materialised: each use pushes its train/test filter down to the wedges.
    candidates = _build_candidates(vertices, stage(arcs), group_col)
    grouped = candidates.where(f"NOT ({held_out})").groupBy(
        "later", *(expr(f"{feature} AS f{i}") for i, feature in enumerate(_FEATURES))
    )
    examples = save(grouped.count(), rate="sum(if(later, count, 0)) / sum(count)")
    score_expr = f"{examples.metrics['rate'] or 0.0!r}D"
    if 0 < (examples.metrics["rate"] or 0) < 1:
        features = array_to_vector(array(*(f"f{i}" for i in range(len(_FEATURES)))))
        train_df = examples.rows.withColumns(
            {"label": expr("int(later)"), "features": features}
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-5, maxIter=25, tol=1e-5
        )
        model = estimator.fit(train_df)
        terms = [
            f"{float(w)!r}D * {feature}"
            for w, feature in zip(model.coefficients, _FEATURES)
        ]
        score_expr = f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"
    return candidates.where(held_out).selectExpr(
        "src", "dst", "later", f"{score_expr} AS score"
    )


def _build_candidates(
    vertices: DataFrame, arcs: DataFrame, group_col: str
) -> DataFrame:
    """Build the two-hop candidate pairs and their features.

    Vertex attributes are joined onto the arcs first and arc flags are added by union, so the pairs
    are shuffled only once.
    """
    old_arcs = arcs.where("old")
    endpoints = old_arcs.selectExpr("stack(2, src, true, dst, false) AS (id, leaving)")
    degrees = gather(endpoints, outs="count_if(leaving)", ins="count_if(NOT leaving)")
    group_hash_expr = f"if({group_col} IS NULL, NULL, xxhash64({group_col})) AS code"
    vertex_attrs = stage(degrees.join(vertices.selectExpr("id", group_hash_expr), "id"))
    first_hop = old_arcs.join(
        vertex_attrs.selectExpr("id AS src", "outs AS src_degree", "code AS src_code"),
        "src",
    )
    second_hop = old_arcs.join(
        vertex_attrs.selectExpr("id AS dst", "ins AS dst_degree", "code AS dst_code"),
        "dst",
    )
    second_hop = second_hop.join(
        vertex_attrs.selectExpr("id AS src", "1 / (ins + outs) AS share"), "src"
    )
    first_hop = first_hop.selectExpr("src", "dst AS middle", "src_degree", "src_code")
    wedges = (
        grid_join(
            stage(first_hop),
            stage(second_hop.withColumnRenamed("src", "middle")),
            "middle",
        )
        .where("src != dst")
        .withColumn("same", expr("src_code = dst_code"))
        .select("src", "dst", "src_degree", "dst_degree", "share", "same")
    )
    reverse_arcs = old_arcs.selectExpr("dst AS src", "src AS dst", "true AS back")
    return (
        union_all([wedges, arcs, reverse_arcs])
        .groupBy("src", "dst")
        .agg(
            expr("count(share) AS middles"),
            expr("sum(share) AS allocation"),
            expr("max(src_degree) AS src_degree"),
            expr("max(dst_degree) AS dst_degree"),
            expr("count_if(same) > 0 AS same_group"),
            expr("count_if(back) > 0 AS answered"),
            expr("count_if(old) > 0 AS old"),
            expr("count_if(later) > 0 AS later"),
        )
        .where("middles > 0 AND NOT old")
        .drop("old")
    )
