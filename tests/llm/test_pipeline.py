"""Test that each stage processes the previous stage's output. The secret token is fake."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from liftgauge.runtime import stored
from liftgauge.sources.tables import read_table, create_small_df
from tests.helpers import store
from tests.llm.corpora import (
    collect_by_id,
    with_extra_columns,
    apply_random_edits,
    create_docs_df,
    prose,
)

BENCHMARK_ITEM = prose(900, 30)


@pytest.fixture
def tables(spark):
    low_quality = [
        (doc_id, prose(doc_id).upper().replace(" ", "!! "))
        for doc_id in range(100, 126)
    ]
    low_quality += [(doc_id, "") for doc_id in range(126, 130)]
    records = [
        (doc_id, prose(doc_id, 100 + 20 * doc_id)) for doc_id in range(60)
    ] + low_quality
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in records]
    records += [
        (200, records[50][1]),
        (201, apply_random_edits(records[51][1], 3, 0)),
        records[52],
    ]
    records += [
        (202, f"{prose(202)} {apply_random_edits(BENCHMARK_ITEM, 2, 0)}"),
        (203, None),
        (204, ""),
    ]
    records += [
        (205, f'{prose(205, 600)} token = "{"5e" * 20}"'),
        (206, prose(206, 50_000)),
    ]
    docs = create_docs_df(spark, records).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("web"),
            "n_chars": length("text").cast("bigint"),
        }
    )
    return {
        "documents": with_extra_columns(
            docs, "row", "leaks", "quality_score", "secrets"
        ),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }


def test_each_stage_removes_only_targeted_content(spark, tmp_path, tables):
    input_dir = store(tmp_path, tables)
    docs = read_table(spark, input_dir, "documents")
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, input_dir), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(collect_by_id(docs).keys() - collect_by_id(output_df).keys())
        )
        docs = output_df
    assert dropped_ids == [[*range(100, 130), 203, 204], [200, 201], [202], []]
    assert docs.count() == 62

    before = collect_by_id(tables["documents"])
    after = collect_by_id(docs)
    assert [doc_id for doc_id in after if after[doc_id] != before[doc_id]] == [205]
    assert after[205].text.endswith('token = "[SECRET]"')
    assert after[205].n_chars == len(after[205].text)
    assert collect_by_id(corpus_pipeline.run(spark, input_dir)).keys() == after.keys()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_each_downstream_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name
):
    question = "Who painted Guernica? Picasso"
    items = create_small_df(spark, [(0, question)], "item_id bigint, text string")
    records = [
        (0, None),
        (1, ""),
        (2, prose(2, 30_000)),
        *[(3, prose(3))] * 2,
        (4, question),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    input_dir = store(tmp_path, {"benchmark": items})
    output_df = stage(
        spark,
        with_extra_columns(create_docs_df(spark, records), "leaks", "start"),
        input_dir,
    )
    per_doc_df = output_df.filter("start = 0") if name == "packing" else output_df
    dropped_index = {"near_duplicates": 3, "decontamination": 5}.get(name)
    expected = [
        doc_id for index, (doc_id, _) in enumerate(records) if index != dropped_index
    ]
    assert sorted(row.doc_id for row in per_doc_df.collect()) == expected


def test_empty_input_returns_no_rows(spark, tmp_path, tables):
    input_dir = store(
        tmp_path, {name: table.limit(0) for name, table in tables.items()}
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
