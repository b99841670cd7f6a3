"""Select which candidate sites to open and assign every point to one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.limits import require_valid_budget
from farreach.models.suppliers import choose_sites
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import is_outlier
from farreach.operators.planning import center_weights
from farreach.operators.points import valid_points
from farreach.operators.skew import lookup_join
from farreach.sources.fingerprint import compute_fingerprint
from farreach.sources.store import JobFolder


def select_sites(
    df: DataFrame,
    candidates_df: DataFrame,
    output_path: str,
    k: int,
    z: int,
    dimension: int,
) -> DataFrame:
    """Open up to ``k`` candidates (``site_id``, ``features``), within four times the optimum with ``z`` outliers.

    Writes the ``plan`` table, with one row per site that serves any point, and returns the stored ``assignments``:
    ``point_id``, the nearest ``site_id``, ``distance``, ``is_outlier`` and the plan's ``objective``.
    """
    require_valid_budget(k, z)
    points_df = valid_points(df, dimension).select("point_id", "features")
    sites_df = valid_points(candidates_df, dimension).select("site_id", "features")
    store = JobFolder(
        df.sparkSession,
        output_path,
        job="sites",
        k=k,
        z=z,
        points=compute_fingerprint(points_df),
        sites=compute_fingerprint(sites_df),
    )

    def build_plan() -> DataFrame:
        centers_df, objective, lower_bound = choose_sites(
            points_df, sites_df, k, z, dimension
        )
        used_centers_df = lookup_join(
            center_weights(points_df, centers_df, dimension).filter("weight > 0"),
            centers_df,
            ["center_id"],
        )
        metric_columns = {
            "objective": F.lit(objective).cast("double"),
            "lower_bound": F.lit(lower_bound),
        }
        plan_df = used_centers_df.selectExpr(
            "center_id AS site_id",
            "features",
            "weight AS n_points",
            f"{k} AS k",
            f"{z}L AS z",
        )
        return plan_df.withColumns(metric_columns)

    def build_assignments() -> DataFrame:
        plan_df = store.table("plan", build_plan)
        assigned_df = nearest_center(
            points_df, plan_df.withColumnRenamed("site_id", "center_id"), dimension
        )
        labelled_df = assigned_df.select(
            "point_id",
            F.col("center_id").alias("site_id"),
            "distance",
            is_outlier(assigned_df, z).alias("is_outlier"),
        )
        return lookup_join(
            labelled_df, plan_df.agg(F.max("objective").alias("objective")), (), "left"
        )

    return store.table("assignments", build_assignments)
