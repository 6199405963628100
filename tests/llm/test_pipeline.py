"""Test each corpus pipeline stage with targeted cases. All texts are synthetic."""

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from pickmetrics.llm.queries import TOKENIZER, read_table
from pickmetrics.llm.tokens import ID_TYPE, resolve_tokenizer_path
from pickmetrics.workspace import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
    words,
)

PASSAGE, ITEM = prose(1_000, 60), prose(1_001, 30)
CLEAN = {n: prose(n, 200) for n in range(60)}
LOW_QUALITY = {n: prose(n, 200).upper().replace(" ", "!! ") for n in range(60, 90)} | {
    90: None,
    91: "",
}
DUPLICATES = {100: CLEAN[1], 101: CLEAN[2].replace(". ", ".  ")}
OVERLAPPING = {
    110: f"{prose(110, 150)} {PASSAGE}",
    111: f"{PASSAGE}\n{prose(111, 150)}",
    112: PASSAGE,
}
CONTAMINATED = {120: f"{prose(120, 90)} {ITEM} {prose(121, 90)}"}
TEXTS = CLEAN | LOW_QUALITY | DUPLICATES | OVERLAPPING | CONTAMINATED


def write_folder(spark, data_dir, texts):
    docs = make_documents(spark, texts.values(), texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = with_colliding_columns(
        docs.union(docs.filter("doc_id = 5")), "score", "leaks", "kept_text"
    )
    tables = {
        "documents": docs,
        "labels": docs.filter("doc_id < 90").selectExpr(
            "doc_id", "int(doc_id < 60) AS quality"
        ),
        "benchmark": spark.createDataFrame([(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path, TEXTS)
    docs = read_table(spark, data_dir, "documents")
    remaining_ids = set(TEXTS)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [LOW_QUALITY, DUPLICATES, [112], CONTAMINATED], strict=True
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        remaining_ids -= set(dropped_ids)
        rows = docs.collect()
        assert {row.doc_id for row in rows} == remaining_ids
        assert docs.dtypes == input_docs.dtypes
        assert_colliding_columns_preserved(rows)

    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(texts)
    assert all(row.n_chars == len(row.text) and row.score == "mine" for row in rows)
    assert {n: texts[n] for n in CLEAN} == CLEAN
    assert [words(texts[n]) for n in (110, 111)] == [
        words(prose(n, 150)) for n in (110, 111)
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    pieces = pack(spark, docs, data_dir).collect()
    tokens_by_doc = {
        piece.doc_id: np.frombuffer(piece.ids, ID_TYPE)[:-1].tolist()
        for piece in pieces
    }
    assert {
        doc_id: tokenizer.decode(tokens) for doc_id, tokens in tokens_by_doc.items()
    } == texts


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, {}))
    assert packed_df.collect() == []
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
