"""Regression of a numeric vertex property on the vertex's group memberships."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, nanvl

from edgewise.plans.frames import union_all
from edgewise.plans.network import gather
from edgewise.plans.scratch import stage
from edgewise.plans.skew import skew_safe_join

# Pseudo-count that shrinks each group's mean towards the global mean.
_SHRINKAGE = 2


def predict_numeric_values(
    vertices: DataFrame,
    memberships: Mapping[str, DataFrame],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return a ``predicted`` value for each ``id`` whose ``known`` value is null.

    Each kind of membership is a DataFrame of ``id`` and ``member``, such as a movie's actors.
    Members are leave-one-out target encoded as deviations from the global mean, and a ridge
    regression is fitted on those encodings and the vertex's own ``numeric_cols``. Predictions are
    clipped to the range of the known values, and are null if there are none.
    """
    mean, min_value, max_value = vertices.selectExpr(
        "avg(known)", "min(known)", "max(known)"
    ).first()
    if min_value == max_value:
        constant = lit(min_value).cast("double")
        return vertices.where("known IS NULL").select("id", constant.alias("predicted"))

    deviations = vertices.select("id", (col("known") - mean).alias("deviation"))
    effects = _compute_member_effects(deviations, memberships)
    features = [
        *(
            f"coalesce(double({name}), 0)"
            for name in (*numeric_cols, *effects.columns[1:])
        ),
        *(f"double({name} IS NULL)" for name in numeric_cols),
    ]
    joined_df = vertices.join(effects, "id", "left")
    examples = stage(
        joined_df.selectExpr("id", "known", f"array({', '.join(features)}) AS features")
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    estimator = LinearRegression(labelCol="known", regParam=0.01, solver="normal")
    model = estimator.fit(examples.where("known IS NOT NULL"))
    clipped_prediction = least(
        greatest(nanvl("prediction", lit(mean)), lit(min_value)), lit(max_value)
    )
    predictions = model.transform(examples.where("known IS NULL"))
    return predictions.select("id", clipped_prediction.alias("predicted"))


def _compute_member_effects(
    deviations: DataFrame, memberships: Mapping[str, DataFrame]
) -> DataFrame:
    vertex_members = union_all(
        df.dropna().selectExpr("id", f"'{kind}' AS kind", "xxhash64(member) AS member")
        for kind, df in memberships.items()
    )
    vertex_members = stage(vertex_members.distinct().join(deviations, "id"))
    member_stats = vertex_members.groupBy("kind", "member").agg(
        expr("coalesce(sum(deviation), 0) AS total"), expr("count(deviation) AS known")
    )
    leave_one_out_count = "known - int(deviation IS NOT NULL)"
    effects = skew_safe_join(
        vertex_members, member_stats, ["kind", "member"]
    ).selectExpr(
        "id",
        "kind",
        f"(total - coalesce(deviation, 0)) / ({leave_one_out_count} + {_SHRINKAGE}) AS effect",
    )
    agg_exprs = {}
    for kind in memberships:
        kind_filter = f"FILTER (WHERE kind = '{kind}')"
        agg_exprs[f"{kind}_effect"] = f"avg(effect) {kind_filter}"
        agg_exprs[f"{kind}_size"] = f"log1p(count(1) {kind_filter})"
    return gather(effects, **agg_exprs)
