import corpus_pipeline
from farreach.llm import plans
from farreach.llm.tables import read_table
from farreach.llm.tokenization import decode, load_vocabulary
from tests.llm.corpus import make_near_duplicate, generate_text, write_tables
from tests.support.data import stopped_before
from tests.support.rows import collect_sorted_rows


def test_pipeline_removes_each_defect_type_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_texts = {n: generate_text(n, 120) for n in range(30)}
    # Synthetic low-quality documents: ordinary words separated by symbols.
    low_quality_texts = {
        n: generate_text(n, 120).replace(" ", " ## ") for n in range(30, 42)
    }
    benchmark_text = generate_text(99, 30)
    texts = {
        n: text + "\nAccept all cookies" * (n > 10) for n, text in clean_texts.items()
    } | low_quality_texts
    texts |= {
        50: "too short",
        51: None,
        52: clean_texts[1],
        53: make_near_duplicate(clean_texts[2], 0, 1),
        54: f"{generate_text(54, 90)} {benchmark_text}",
    }
    texts |= {n: clean_texts[3] for n in range(60, 70)}
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(n, text, "xx", f"site{n % 7}", None) for n, text in texts.items()],
        labels=[(n, int(n in clean_texts), 0) for n in range(5, 39)],
        benchmark=[(1, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert dict(
        collect_sorted_rows(decode(result, load_vocabulary()), "doc_id", "text")
    ) == clean_texts | {11: texts[11]}
    assert dict(collect_sorted_rows(result, "doc_id", "n_chars"))[12] == len(
        clean_texts[12]
    )
    assert set(collect_sorted_rows(result, "round_trip")) == {(True,)}


def test_quality_filter_stage_matches_rule_verdicts(spark, sample_dir):
    filtered_df = corpus_pipeline.filter_quality(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        plans.rule_verdicts(spark, sample_dir).filter("kept"), "doc_id"
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, capsys
):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        "too short",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(n, text, "xx", "site", None) for n, text in enumerate(texts)],
    )
    with stopped_before("line_dedup"):
        corpus_pipeline.run(spark, data_dir, output)
    first_stage_files = spark.read.parquet(f"{output}/quality_rules").inputFiles()
    corpus_pipeline.main([data_dir, output])
    assert (
        spark.read.parquet(f"{output}/quality_rules").inputFiles() == first_stage_files
    )
    assert [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()] == [
        3,
        3,
        2,
        2,
        2,
    ]
