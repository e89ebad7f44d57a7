from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from flowtrace.llm.queries import read_documents
from flowtrace.operators.materialise import stored
from tests.llm.corpus import (
    SCHEMA,
    replace_words,
    make_documents_table,
    random_words,
    write_documents,
)
from tests.support.compare import bag


def test_pipeline_applies_every_stage(spark, tmp_path, vocabulary):
    passage = random_words(60, 0)
    # The credential is a dummy value for this test.
    texts = {
        1: random_words(100, 1),
        2: random_words(100, 1),
        3: replace_words(random_words(100, 1), [50], "x"),
        4: random_words(5, 4),
        5: ["spam"] * 100,
        6: random_words(100, 6) + passage,
        7: passage + random_words(100, 7),
        8: passage,
        9: [*random_words(100, 9), "password=hunter22"],
    }
    rows = [(doc_id, " ".join(text), "en", "site") for doc_id, text in texts.items()]
    pieces = corpus_pipeline.run(
        spark, write_documents(tmp_path, make_documents_table(rows))
    ).collect()

    expected = {
        1: random_words(100, 1),
        6: random_words(100, 6),
        7: random_words(100, 7),
        9: [*random_words(100, 9), "password=[SECRET]"],
    }
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in pieces
    ) == [
        (doc_id, [*tokenizer.encode(" ".join(text)).ids, 1])
        for doc_id, text in expected.items()
    ]


def test_stages_preserve_input_columns(spark, odd_dir):
    colliding_columns = [
        "kept",
        "n_words",
        "n_redacted",
        "rest",
        "_identity",
        "_rank",
        "digest",
    ]
    input_docs = docs = read_documents(spark, odd_dir).withColumns(
        dict.fromkeys([*colliding_columns, "a.b"], lit("mine"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir))
        assert docs.dtypes == input_docs.dtypes
    assert set(bag(docs, *colliding_columns)) == {("mine",) * len(colliding_columns)}
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert bag(docs, "doc_id")[40,] == 1 and bag(docs, "doc_id")[42,] == 2


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_documents(tmp_path, SCHEMA.empty_table())
        ).collect()
        == []
    )
