from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from holdback.llm.tables import SCHEMAS
from holdback.sources.small import create_small_df
from tests.llm.support import (
    make_corpus_df,
    to_sorted_tuples,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
    prose,
)


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(200)} | {
        200: prose(200, 3000)
    }
    low_quality_texts = {
        doc_id: prose(doc_id).replace(" ", "$$$ ") for doc_id in range(300, 330)
    }
    benchmark_text = prose(900, 25)
    # The password is a dummy value for this test.
    other_texts = {
        400: None,
        401: "",
        402: clean_texts[1],
        403: f"{clean_texts[2]} again",
        404: f"{prose(404)} {benchmark_text}",
    }
    other_texts[405] = f"{prose(405)} password: made-up-1234"
    documents = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *(clean_texts | low_quality_texts | other_texts).items(),
            (7, clean_texts[7]),
        ]
    ]
    labels = [
        (doc_id, int(doc_id in clean_texts), 0)
        for doc_id in [*clean_texts, *range(300, 320)]
    ]
    write_tables(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(
        corpus_pipeline.run(spark, str(tmp_path)).collect(),
        key=lambda chunk: chunk.start,
    ):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    decoded_texts = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {405: f"{prose(405)} password: [REDACTED]"}


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        (
            "quality_rules",
            [
                (doc_id, text)
                for doc_id, text in make_edge_case_rows()
                if text in map(prose, range(1, 7))
            ],
        ),
        (
            "near_duplicates",
            set(make_edge_case_rows())
            - {(23, prose(4)), (21, min(prose(2), prose(3)))},
        ),
        (
            "decontamination",
            [row for row in make_edge_case_rows() if row[1] != prose(2)],
        ),
        ("secret_scan", make_edge_case_rows()),
    ],
)
def test_filter_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, staying
):
    write_tables(
        spark,
        tmp_path,
        labels=[(None, 1, 0), (20, None, None)],
        benchmark=[(None, None), (1, prose(2, 30))],
    )
    conflicting_cols = {
        column: lit(1)
        for column in (
            "row",
            "found",
            "queries",
            "text_digest",
            "sieve_word",
            "good",
            "key",
        )
    }
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark,
        make_corpus_df(spark, make_edge_case_rows()).withColumns(conflicting_cols),
        str(tmp_path),
    )
    expected_df = make_corpus_df(spark, staying).withColumns(conflicting_cols)
    assert (result_df.dtypes, to_sorted_tuples(result_df.collect())) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df.collect()),
    )


def test_packing_stage_packs_all_edge_case_rows(spark, tmp_path):
    actual, expected = Counter(), Counter()
    for chunk in corpus_pipeline.pack_into_sequences(
        spark, make_corpus_df(spark, make_edge_case_rows()), str(tmp_path)
    ).collect():
        actual[chunk.doc_id] += chunk.length
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len(library_ids(text)) + 1
    assert actual == expected


def test_updates_n_chars_only_for_redacted_texts(spark, tmp_path):
    # The password is a dummy value for this test.
    rows = [
        (1, "password=made-up-1234-5678", None, None, 99),
        (2, "was [REDACTED] before", None, None, 99),
    ]
    redacted_df = corpus_pipeline.redact_credentials(
        spark, make_corpus_df(spark, rows), str(tmp_path)
    )
    assert to_sorted_tuples(redacted_df.select("text", "n_chars").collect()) == [
        ("password=[REDACTED]", 19),
        (rows[1][1], 99),
    ]


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, labels=[], benchmark=[])
    docs_df = create_small_df(spark, [], SCHEMAS["documents"])
    result_dfs = [
        stage(spark, docs_df, str(tmp_path))
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert [df.collect() for df in result_dfs] == [[]] * 5
    assert [df.dtypes for df in result_dfs[:-1]] == [docs_df.dtypes] * 4
