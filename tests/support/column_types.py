"""Expected data types of result columns, by column name. Unlisted columns default to bigint."""

from pyspark.sql import DataFrame

COLUMN_NAMES_BY_TYPE = {
    "int": "axis bucket dimension guess guesses k n_centers n_neighbors outlier_permille pick previous_rank quantity"
    " rank segment step",
    "double": "added_distance coordinate diameter distance drift fallback_radius final_radius first_radius gap"
    " mean_distance mean_new_distance mean_old_distance median_distance objective objective_before objective_estimate"
    " lower_bound objective_without radius reach share threshold",
    "string": "country description file_name input_name line plan_name predicted_label product_a product_b product_id"
    " reason scope source split status transaction_id",
    "date": "as_of first_gain_on invoice_date last_gain_on loaded_on month_start quarter_start seen_date week_start"
    " window_end",
    "boolean": "feasible is_clean is_novel is_outlier is_training",
    "timestamp_ntz": "invoice_ts seen_at",
    "decimal(12,2)": "unit_price",
    "array<double>": "features",
    "array<bigint>": "center_point_ids point_ids weights",
}

# center_id is an int when it is a selection index. The outlier budget z is an int when it does not grow with the table.
TYPES_BY_COLUMN = {
    name: {dtype}
    for dtype, names in COLUMN_NAMES_BY_TYPE.items()
    for name in names.split()
}
TYPES_BY_COLUMN |= dict.fromkeys(["center_id", "z"], {"int", "bigint"})


def assert_documented_types(df: DataFrame) -> None:
    mismatches = [
        (name, dtype)
        for name, dtype in df.dtypes
        if dtype not in TYPES_BY_COLUMN.get(name, {"bigint"})
    ]
    assert not mismatches, mismatches
