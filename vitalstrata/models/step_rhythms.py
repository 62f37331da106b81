"""Cluster subjects by the time-of-day distribution of their steps."""

from pyspark.sql import DataFrame

from vitalstrata.functions import named_exprs
from vitalstrata.functions.times import DAY, local_seconds
from vitalstrata.operators import kmeans
from vitalstrata.operators.frames import create_local_df
from vitalstrata.session import materialize

BLOCKS_PER_DAY = 8
NUM_CLUSTERS = 4


def build_step_profiles(steps: DataFrame) -> DataFrame:
    """Return each subject's `profile`: the fraction of their steps that start in each block of the local day."""
    block_sql = f"pmod({local_seconds('start_time', 'start_utc_offset_s')}, {DAY}) DIV {DAY // BLOCKS_PER_DAY}"
    fractions_sql = ", ".join(
        f"sum(IF(block = {block_index}, steps, 0)) / sum(steps)"
        for block_index in range(BLOCKS_PER_DAY)
    )
    return (
        steps.selectExpr(
            "subject_id", f"{block_sql} AS block", "double(count) AS steps"
        )
        .filter("block IS NOT NULL AND steps > 0")
        .groupBy("subject_id")
        .agg(*named_exprs(profile=f"array({fractions_sql})"))
    )


def cluster_subjects(
    steps: DataFrame, model_folder: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each subject's profile, cluster and distance to the cluster mean, and save the centres as Parquet."""
    profiles = materialize(build_step_profiles(steps))
    if profiles.isEmpty():
        return profiles.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    centres, means = kmeans.fit(profiles, "profile", BLOCKS_PER_DAY, num_clusters)
    means_df = create_local_df(
        steps.sparkSession,
        enumerate(means.tolist()),
        "cluster_no int, centre array<double>",
    )
    means_df.coalesce(1).write.parquet(f"{model_folder}/centres")
    cluster_sql = f"{kmeans.nearest_centre_sql('profile', 'centres', centres.shape)}.n"
    return (
        profiles.select(
            "*",
            *named_exprs(
                centres=kmeans.array_literal(centres), means=kmeans.array_literal(means)
            ),
        )
        .select("*", *named_exprs(cluster_no=cluster_sql))
        .select(
            "*",
            *named_exprs(
                distance=kmeans.distance("profile", "means[cluster_no]", BLOCKS_PER_DAY)
            ),
        )
        .drop("centres", "means")
    )
