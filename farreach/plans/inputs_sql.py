"""DuckDB SQL fragments for the validated inputs, used to build the plans' reference queries."""


def valid_points_sql(table: str, dimension: int) -> str:
    """Build a subquery for the rows whose features are exactly ``dimension`` finite numbers."""
    finite_count = "len(list_filter(features, lambda x: isfinite(x)))"
    return f"(SELECT * FROM {table} WHERE len(features) = {dimension} AND {finite_count} = {dimension})"


def center_plan_sql(plan_name: str, dimension: int) -> str:
    """Build a subquery for the valid centers of a center plan."""
    return f"(SELECT center_id, features FROM {valid_points_sql('center_plans', dimension)} WHERE plan_name = '{plan_name}')"


def distance(left: str, right: str, dimension: int) -> str:
    """Build an expression for the Euclidean distance between two rows' features, summing in coordinate order."""
    diffs = [
        f"({left}.features[{axis}] - {right}.features[{axis}])"
        for axis in range(1, dimension + 1)
    ]
    return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def within_radius_sql(left: str, right: str, radius: float, dimension: int) -> str:
    """Build a join condition for rows at most ``radius`` apart.

    The range filter on the first axis speeds up the join without changing the result.
    """
    range_filter = f"{right}.features[1] BETWEEN {left}.features[1] - {2 * radius} AND {left}.features[1] + {2 * radius}"
    return (
        f"{range_filter} AND {distance(left, right, dimension)} <= '{radius!r}'::DOUBLE"
    )


def assigned(points: str, centers: str, dimension: int) -> str:
    """Build a subquery that adds the ID of each point's nearest center and the distance to it."""
    return f"""(
        SELECT p.*, c.center_id, {distance("p", "c", dimension)} AS distance FROM {points} p, {centers} c
        QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY distance, c.center_id) = 1)"""


PURCHASES = "(SELECT * FROM invoice_lines WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL)"
PICKUPS = valid_points_sql("pickups", 2)
SITES = valid_points_sql("sites", 2)
MEASUREMENTS = valid_points_sql("feature_points", 8)
WEIGHTED_SETS = (
    f"(SELECT * FROM {valid_points_sql('weighted_points', 2)} WHERE weight >= 0)"
)

PICKUPS_BY_DEPOT = assigned(PICKUPS, center_plan_sql("depots_now", 2), 2)
MEASUREMENTS_BY_PROFILE = assigned(MEASUREMENTS, center_plan_sql("profiles_now", 8), 8)

INVOICE_FIELDS = """(
    SELECT *,
           CASE WHEN regexp_full_match(field[4], '[+-]?[0-9]+') THEN try_cast(field[4] AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(field[7], '[+-]?[0-9]+') THEN try_cast(field[7] AS BIGINT) END AS customer_id
    FROM (SELECT *, string_split(line, ',') AS field FROM invoice_text))"""

LOGGED_PURCHASES = f"""(
    SELECT field[2] AS product_id, customer_id, lower(field[8]) AS country
    FROM {INVOICE_FIELDS} WHERE quantity > 0 AND customer_id IS NOT NULL)"""

POINT_LINES = r"""(
    SELECT *, len(list_filter(features, lambda x: isfinite(x))) = len(features) AS good
    FROM (
        SELECT line_id, file_name, list_transform(string_split(rtrim(line, ','), ','), lambda token: try_cast(
            regexp_extract(token, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
            AS DOUBLE)) AS features
        FROM point_text))"""
