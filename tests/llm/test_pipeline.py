import pytest

import corpus_pipeline
from matchframe.llm.frames import checkpoint_to_storage
from tests.llm.corpus import LONG_TEXT, documents, generate_text

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80), "aa") for doc_id in range(10, 60)]
VALID_EDGE_CASE_DOCS = [
    (60, generate_text(60, 80), None),
    (61, LONG_TEXT, "aa"),
    (None, generate_text(62, 80), "aa"),
]
DROPPED_DOCS_BY_STAGE = {
    "quality_rules": [
        (1, None, "aa"),
        (2, "", None),
        (3, generate_text(10, 80).upper(), "aa"),
    ],
    "language_id": [(4, generate_text(4, 80, "zyx qwj при вет fhp uuq"), None)],
    "near_duplicates": [
        CLEAN_DOCS[0],
        (70, generate_text(11, 80), "aa"),
        (71, generate_text(12, 78), "aa"),
    ],
    "packing": [],
}


def collect_doc_ids(docs):
    return sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)


def test_each_filter_drops_expected_rows_and_leaves_others_unchanged(spark):
    rows = [
        *CLEAN_DOCS,
        *VALID_EDGE_CASE_DOCS,
        *[row for dropped in DROPPED_DOCS_BY_STAGE.values() for row in dropped],
    ]
    docs = documents(spark, rows, "lang string")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(DROPPED_DOCS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, "unused"))
        for row in DROPPED_DOCS_BY_STAGE[name]:
            rows.remove(row)
        expected = documents(spark, rows, "lang string")
        assert collect_doc_ids(docs) == collect_doc_ids(expected), name
        assert docs.dtypes == expected.dtypes and docs.exceptAll(expected).isEmpty()


@pytest.mark.parametrize(
    "kept, dropped",
    [
        ([*CLEAN_DOCS, *VALID_EDGE_CASE_DOCS], sum(DROPPED_DOCS_BY_STAGE.values(), [])),
        ([], []),
    ],
)
def test_pipeline_packs_documents_that_pass_filters(spark, tmp_path, kept, dropped):
    documents(spark, kept + dropped, "lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_doc_ids(pieces.filter("start = 0")) == sorted(
        (doc_id for doc_id, _, _ in kept), key=str
    )
