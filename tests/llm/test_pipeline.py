"""Test pipeline stages on hand-crafted cases, and every query on empty tables. All PII is synthetic."""

import inspect

import pytest

import corpus_pipeline
from changelake.llm import queries
from changelake.llm.bpe import decode
from changelake.session import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus
from tests.support import rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("read_")
]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_queries_handle_empty_tables_and_null_rows(spark, tmp_path_factory, query):
    assert query(spark, write_corpus(tmp_path_factory.mktemp("empty"))).collect() == []
    null_tables = dict.fromkeys(
        ("documents", "benchmark", "labels", "pages", "embeddings"), [(), (), (0,)]
    )
    assert (
        len(
            query(
                spark, write_corpus(tmp_path_factory.mktemp("nulls"), **null_tables)
            ).collect()
        )
        <= 3
    )


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    original = generate_text(1, 3000)
    benchmark_text = generate_text(2, 30)
    texts = [
        None,
        "",
        "12 ?!",
        "αβγ δεζ",
        f"{original} abc",
        f"{generate_text(3, 40)} {benchmark_text}",
        f"{generate_text(4, 40)} a@b.de",
    ]
    texts = [
        original,
        *texts,
        generate_text(5, 200_000),
        *(generate_text(seed, 60) for seed in range(6, 30)),
    ]
    docs = [
        (doc_id, text, "aa", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*docs, docs[-1]], benchmark=[(1, benchmark_text)]
    )

    expected, current_df = dict(enumerate(docs)), queries.read_documents(
        spark, data_dir
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([1, 2, 3, 4], [5], [6], []), strict=False
    ):
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "pii_redaction":
            expected[7] = (
                7,
                f"{generate_text(4, 40)} <EMAIL>",
                "aa",
                None,
                len(texts[7]) + 1,
            )
        current_df = materialize(
            stage(spark, with_conflicting_columns(current_df), data_dir)
        )
        assert rows(current_df) == [
            *expected.values(),
            *[docs[-1]] * (name == "language_id"),
        ]

    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert rows(decode(tokens_df), "doc_id", "decoded", "lossless") == [
        (*row[:2], True) for row in expected.values()
    ]


@pytest.mark.parametrize(("number", "kept"), list(enumerate([2, 2, 4, 4, 4])))
def test_each_stage_handles_nulls_and_duplicate_rows(spark, tmp_path, number, kept):
    _, stage = corpus_pipeline.STAGES[number]
    data_dir = write_corpus(
        tmp_path, documents=[(), (1, ""), (2, "some words"), (2, "some words")]
    )
    assert (
        stage(
            spark,
            with_conflicting_columns(queries.read_documents(spark, data_dir)),
            data_dir,
        ).count()
        == kept
    )
