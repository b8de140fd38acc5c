"""Test the five pipeline stages on injected bad documents, edge-case rows and an empty table."""

import corpus_pipeline
from grantlens.llm.corpus import read_table
from tests.llm.corpora import CLASHING_COLUMNS, frame, edge_case_rows, generate_prose


def run(spark, folder, rows):
    """Run the pipeline and return the output rows of each stage."""
    frame(spark, rows, CLASHING_COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, generate_prose(900, 40)), (None, None)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/stages")
    return [
        read_table(spark, f"{folder}/stages", name).collect()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_its_injected_cases(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 120)) for doc_id in range(100, 160)
    ] + [(160, generate_prose(160, 2000, line_words=2000))]
    injected_rows = [
        (201, "### ".join(generate_prose(201, 120).split())),
        (202, generate_prose(100, 120)),
        (203, generate_prose(203, 120) + "\n" + generate_prose(101, 48)),
        (204, generate_prose(160, 2000, line_words=2000) + " again"),
        (
            205,
            generate_prose(205, 100)
            + " "
            + generate_prose(900, 40).upper().replace("\n", " "),
        ),
    ]
    stage_outputs = run(spark, tmp_path, clean_rows + injected_rows + edge_case_rows())
    ids_by_stage = [{row.doc_id for row in rows} for rows in stage_outputs]
    assert [
        sorted(doc_ids & set(dict(injected_rows))) for doc_ids in ids_by_stage[:4]
    ] == [[202, 203, 204, 205], [203, 204, 205], [203, 205], [203]]
    assert (
        set(dict(clean_rows)) <= ids_by_stage[3] and not {10, 11, 12} & ids_by_stage[0]
    )
    assert [
        (row.text, row.n_chars) for row in stage_outputs[3] if row.doc_id == 203
    ] == [(generate_prose(203, 120), len(generate_prose(203, 120)))]
    assert all(
        list(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in stage_outputs[:4]
    )
    assert set() < ids_by_stage[4] < ids_by_stage[3]


def test_line_deduplication_removes_single_short_line(spark):
    rows = [(1, "first\nmenu"), (2, "menu\nsecond"), (3, "menu")]
    result = corpus_pipeline.deduplicate_lines(spark, frame(spark, rows), "").collect()
    assert sorted((row.doc_id, row.text, row.n_chars) for row in result) == [
        (1, "first\nmenu", 10),
        (2, "second", 6),
    ]


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[]] * 5
