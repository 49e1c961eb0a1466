import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from tests.llm.corpora import documents, generate_text, collect_tuples


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    long_text = generate_text(0, 4000)
    # The low-quality text and the password are synthetic.
    special_cases = [
        long_text,
        long_text.replace(" ", "  "),
        long_text + " more",
        generate_text(1, 99).upper().replace(" ", "$$$ "),
        "too short",
    ]
    special_cases.append(generate_text(2, 99) + " password=opensesame1")
    rows = list(
        enumerate(special_cases + [generate_text(seed, 99) for seed in range(10, 30)])
    )
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    dropped_ids = []
    for name, stage in STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        input_df = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                set(collect_tuples(input_df, "doc_id"))
                - set(collect_tuples(docs, "doc_id"))
            )
        )
    assert dropped_ids == [[(3,), (4,)], [(1,)], [(2,)], []]
    expected = {
        doc_id: text.replace("opensesame1", "[SECRET]")
        for doc_id, text in rows
        if doc_id not in (1, 2, 3, 4)
    }
    assert sorted(collect_tuples(docs)) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]

    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {row.doc_id for row in run(spark, str(tmp_path)).collect()} == set(expected)


@pytest.mark.parametrize(
    ("stage", "odd_rows_left"),
    list(zip(dict(STAGES).values(), [7, 9, 8, 14, None])),
    ids=dict(STAGES),
)
def test_each_stage_handles_edge_case_rows(spark, awkward, stage, odd_rows_left):
    rows, docs = awkward
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    result_df = stage(spark, docs, "")
    if odd_rows_left is None:
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs.dtypes and len(result_df.collect()) == (
            odd_rows_left if rows else 0
        )
