"""Tests for exact deduplication, using reference SQL and rows that differ at each refinement stage."""

from lanewise.llm import queries, statements
from lanewise.llm.exact_duplicates import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_candidates,
)
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_corpus_views, create_documents_df

LONG_TEXT = "word " * 400_000
EDGE_CASE_ROWS = [
    *[
        (7, "a  b"),
        (3, "a\r\nb"),
        (3, "a\r\nb"),
        (None, "a b"),
        (8, "A b"),
        (9, " a b"),
    ],
    *[
        (10, None),
        (11, ""),
        (12, " "),
        (13, "\t\n"),
        (None, "alone"),
        (7, "same id, other text"),
    ],
    *[(20, LONG_TEXT + "x"), (21, LONG_TEXT + "y"), (22, LONG_TEXT + "x")],
]


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    result_df = queries.exact_duplicates(spark, corpus_dir)
    expected = create_corpus_views(corpus_dir).sql(statements.EXACT_DUPLICATES)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_candidates_require_matching_length_and_prefix(spark):
    docs_df = create_documents_df(
        spark, [(1, "abcd x"), (2, "abcd\n\ny"), (3, "abce x"), (4, "abcd xx")]
    )
    assert collect_sorted_rows(find_duplicate_candidates(docs_df, prefix_chars=4)) == [
        (1,),
        (2,),
    ]


def test_keeps_one_row_per_group_with_nulls_and_duplicate_ids(spark):
    assert collect_sorted_rows(
        mark_exact_duplicates(create_documents_df(spark, EDGE_CASE_ROWS, clashing=True))
    ) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (3, 3, 4, False),
        (3, 3, 4, True),
        (7, 3, 4, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 2, True),
        (13, 12, 2, False),
        (20, 20, 2, True),
        (21, 21, 1, True),
        (22, 20, 2, False),
    ]


def test_deduplication_preserves_schema_and_retained_rows(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:12], clashing=True)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_df.collect()) < set(
        docs_df.collect()
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        3,
        7,
        8,
        9,
        10,
        12,
    ]


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()
