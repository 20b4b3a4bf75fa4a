import pytest

import corpus_pipeline
from lotlens.session import create_local_dataframe, materialize
from tests.llm.support import documents, junk, generate_text
from tests.support import values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(seed, int(seed % 3 > 0)) for seed in range(120)]
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    texts = {
        seed: generate_text(seed, 60 + 40 * seed) if seed % 3 else junk(seed // 3)
        for seed in range(120)
    }
    texts |= {
        200: None,
        201: "",
        202: "12345 678",
        203: "ξένος λόγος",
        204: junk(500),
        205: texts[1],
    }
    texts |= {206: texts[119] + " ka", None: generate_text(600)}
    rows = [
        (doc_id, text, "aa" if doc_id in range(120) else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    dropped_ids_by_stage = [
        {200, 201, 202, 203},
        {204, *range(0, 120, 3)},
        {1, None},
        {206},
    ]
    remaining_ids, filtered_df = set(texts), docs_df
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df, remaining_ids = (
            materialize(stage(spark, filtered_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and set(values(filtered_df, "doc_id")) == remaining_ids
        )
    assert values(filtered_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in sorted(remaining_ids)
    ]
    assert values(
        corpus_pipeline.run(spark, data_dir).where("start = 0"), "doc_id"
    ) == sorted(remaining_ids)


@pytest.mark.parametrize(
    ("position", "survivors"),
    [*enumerate([[None, 1, 1, 2], [], [2], [1], [None, 1, 1, 2]])],
)
def test_each_stage_handles_empty_input_and_null_values(
    spark, data_dir, position, survivors
):
    _, stage = corpus_pipeline.STAGES[position]
    assert stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), data_dir).isEmpty()
    rows = [(doc_id, None, None, None, None) for doc_id in (None, 1, 1, 2)]
    assert (
        values(
            stage(spark, documents(spark, rows, DOCUMENTS_SCHEMA), data_dir), "doc_id"
        )
        == survivors
    )
