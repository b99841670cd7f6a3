"""End-to-end tests for every CLI command, from argument parsing to output tables. All input lines are synthetic."""

import pytest

from farreach import cli
from farreach.sources.tables import SCHEMAS, table_path
from tests.support.data import write_text_files
from tests.support.rows import collect_sorted_rows

PURCHASE_LOG = "T,9,,1,,,1,Here\nT,9,,1,,,01,here\nT,9,,2,,,2,There\nT,10,,1,,,2,HERE\nT,10,,-1,,,3,Here\nid,product,name\n"
POINTS_TEXT = "0,0\n1,0\n5,0\n100,0\n101,0\n1000,0\n"


def test_popularity_command_writes_report_from_text_files(spark, tmp_path, output):
    cli.main(
        [
            "report-popularity",
            "3",
            "0",
            "here",
            write_text_files(tmp_path, log=PURCHASE_LOG),
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/report")) == [
        ("10", 1, 1),
        ("9", 2, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/counts")) == [(6, 2)]


def test_clustering_commands_write_reports_from_text_files(
    spark, tmp_path, output, capsys
):
    source = write_text_files(tmp_path, one=POINTS_TEXT, other="7,7\n1,2,3\n")
    cli.main(["cluster-each-file", source, "2", "1", f"{output}/each"])
    expected = [
        ("one", 6, 2, 0.5, 2.0, 3, 5.0, 2, 2, 1, 0),
        ("other", 1, 1, 0.0, 0.0, 1, None, 2, 2, 1, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/each/report")) == expected
    cli.main(["cluster-all-files", source, "2", "1", "1", f"{output}/all"])
    report = spark.read.parquet(f"{output}/all/report").first()
    assert (
        report.n_points,
        report.k,
        report.z,
        report.n_buckets,
        report.objective,
    ) == (7, 2, 1, 1, 98**0.5)
    assert (
        min(report.read_ms, report.coreset_ms, report.solve_ms, report.objective_ms) > 0
    )
    assert "final_radius" in capsys.readouterr().out


def test_strict_mode_exits_with_error_on_malformed_lines(
    spark, tmp_path, output, capsys
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "load-points",
                write_text_files(tmp_path, points="1,2\nx,y"),
                output,
                "--strict",
            ]
        )
    assert "'x,y' in points (bad_number)" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "cluster-each-file in 3",
        "cluster-each-file in 0 1 out",
        "report-popularity 1 -1 all in out",
        "run-plan unknown in out",
    ],
)
def test_commands_reject_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_watch_command_reads_only_new_files(spark, tmp_path, output):
    for name, lines in {
        "first": "T,a,,1,,,1,X\nbad",
        "second": "T,a,,1,,,1,X\nT,b,,1,,,1,X\nT,b,,1,,,2,x",
    }.items():
        cli.main(
            [
                "watch-top-products",
                "2",
                "x",
                write_text_files(tmp_path, **{name: lines}),
                output,
            ]
        )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/report/batch=1")) == [
        (1, "b", 2),
        (2, "a", 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine"), "line") == [
        ("bad",)
    ]


@pytest.mark.parametrize(
    "arguments, stored_table, column",
    [
        (
            "answer-popularity-requests {popularity_runs} {invoice_lines}",
            "results",
            "status",
        ),
        ("merge-delivery 1 {invoice_lines}", "popularity", "first_gain_on"),
        (
            "answer-cluster-requests {cluster_runs} {feature_points} 8",
            "runs",
            "objective",
        ),
        ("label-points {feature_points} 8 3 2 4", "labels", "is_outlier"),
        ("load-invoices --line-format parquet {invoice_text}", "lines", "reason"),
        ("audit-points --line-format parquet {point_text}", "", "n_ragged"),
        ("watch-centers {feature_points} 8 3 2", "centers", "n_points"),
        ("watch-centers --days 7 {feature_points} 8 3 2", "centers", "n_points"),
        ("watch-outliers {feature_points} 8 {center_plans} 2.5", "alerts", "distance"),
        ("run-plan top_products {data_dir}", "result", "popularity"),
        ("run-plan popularity_top_job {data_dir}", "job/counts", "n_pairs"),
        ("cluster-each-set {weighted_points} 2 1", "report", "n_rejected"),
        ("select-sites {pickups} {sites} 2 3 50", "assignments", "objective"),
    ],
)
def test_table_commands_write_and_print_results(
    spark, odd_data, output, capsys, arguments, stored_table, column
):
    paths = {name: table_path(odd_data.folder, name) for name in SCHEMAS} | {
        "data_dir": odd_data.folder
    }
    cli.main([*(argument.format(**paths) for argument in arguments.split()), output])
    assert (
        spark.read.parquet(f"{output}/{stored_table}").dropna(subset=column).count() > 0
    )
    assert column in capsys.readouterr().out
