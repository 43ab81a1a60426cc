"""Tests for each corpus pipeline stage, using the sample documents with injected synthetic cases."""

import corpus_pipeline
from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.building import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_views,
    replace_random_words,
)


def test_each_stage_removes_only_its_expected_injected_row(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    views = create_corpus_views(corpus_dir)
    ((benchmark_item,),) = views.sql("SELECT max(text) FROM benchmark").fetchall()
    clean_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE toxic = 0 AND n_chars > 2000 ORDER BY doc_id"
    first, second, third = (
        " ".join(reversed(text.split()))
        for (text,) in views.sql(f"{clean_sql} LIMIT 3").fetchall()
    )
    removed_by_stage = {
        "toxicity": (
            -1,
            "you stupid 1d10t and pathetic l0ser, what a worthless m o r o n",
        ),
        "exact_dedup": (-2, first.replace(" ", "\n")),
        "near_dedup": (-3, replace_random_words(second, 0, 2)),
        "decontamination": (-4, f"{third} {benchmark_item}"),
    }
    retained_rows = [
        (-20, first),
        (-30, second),
        (-40, None),
        (None, "a text without an id"),
    ]
    injected_df = create_df(
        spark, CORPUS_SCHEMAS["documents"], [*removed_by_stage.values(), *retained_rows]
    )
    docs_df = read_corpus_table(spark, corpus_dir, "documents").union(injected_df)
    docs_df = docs_df.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS)
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(removed_by_stage)
    for name, stage in filter_stages:
        before, docs_df = set(docs_df.collect()), materialize_to_parquet(
            stage(spark, docs_df, corpus_dir)
        )
        after = docs_df.collect()
        assert (
            len(after) == len(set(after)) > 0.85 * len(before) and set(after) < before
        )
        assert {row[:2] for row in before - set(after) if row.source is None} == {
            removed_by_stage[name]
        }

    mixed_rows = mix_stage(spark, docs_df, corpus_dir).collect()
    assert {row[:-2] for row in mixed_rows} < set(after) and max(
        row.epoch for row in mixed_rows
    ) > 0
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        create_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "position",
    ]
