"""Tests for the pipeline from raw documents to packed sequences. The password is synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm.corpus import read_table, store
from landfall.llm.tokens import default_tokenizer_file
from tests.comparison import assert_rows, collect_sorted_rows
from tests.faults import simulate_executor_loss
from tests.llm.samples import PROSE, generate_prose

QUESTION = generate_prose(1, 30)
ARTICLE = generate_prose(2, 200)
ROWS = [
    (1, None),
    (2, "buy now " * 50),
    (3, ARTICLE),
    (3, ARTICLE),
    (4, ARTICLE + " and one more thing"),
    (5, f"{generate_prose(3, 100)} {QUESTION}"),
    (6, f"{PROSE} password: not-a-real-one"),
    (7, generate_prose(4, 30_000)),
    (None, generate_prose(5, 50)),
]
EXPECTED_CLEANED_TEXTS = {
    3: ARTICLE,
    6: f"{PROSE} password: [SECRET]",
    7: dict(ROWS)[7],
    None: dict(ROWS)[None],
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": i, "text": text, "n_chars": text and len(text)} for i, text in ROWS
    ]
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_stages_clean_documents_and_preserve_colliding_columns(spark, corpus):
    colliding_columns = dict.fromkeys(
        ["kept", "n_words", "secrets", "document"], lit("mine")
    )
    docs_df = read_table(spark, corpus, "documents").withColumns(colliding_columns)
    input_dtypes = docs_df.dtypes
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_dtypes
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert doc_ids_per_stage == [
        [None, 3, 3, 4, 5, 6, 7],
        [None, 3, 5, 6, 7],
        *[[None, 3, 6, 7]] * 2,
    ]
    assert_rows(
        docs_df,
        [
            (i, text, len(text), *["mine"] * 4)
            for i, text in EXPECTED_CLEANED_TEXTS.items()
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_text_and_empty_input(spark, corpus, name, stage):
    docs_df = read_table(spark, corpus, "documents")
    output_rows = stage(spark, docs_df.filter("text IS NULL"), corpus).collect()
    assert len(output_rows) == (0 if name == "quality_rules" else 1)
    assert not stage(spark, docs_df.filter("doc_id < 0"), corpus).collect()


def test_tokens_decode_to_cleaned_texts_after_executor_loss(spark, corpus, monkeypatch):
    original_save = DataFrameWriter.save
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def save_after_executor_loss(writer: DataFrameWriter, path: str) -> None:
        simulate_executor_loss(spark)
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_after_executor_loss)
    checkpoints_before = set(checkpoint_dir.rglob("step-*"))
    packed_df = corpus_pipeline.run(spark, corpus)
    simulate_executor_loss(spark)

    token_ids_by_doc = {}
    for doc_id, _, piece in collect_sorted_rows(
        packed_df.select("doc_id", "piece", "ids")
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece, "<u4").tolist()
        )
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in token_ids_by_doc.items()
    } == EXPECTED_CLEANED_TEXTS
    assert len(set(checkpoint_dir.rglob("step-*")) - checkpoints_before) == 1


def test_cli_writes_sequences_and_cleans_up_checkpoints(spark, corpus, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.rglob("step-*"))
    corpus_pipeline.main([corpus, str(tmp_path / "sequences")])
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert all(len(row["ids"]) == 4 * sum(row["lengths"]) <= 4096 for row in sequences)
    assert {
        doc_id for row in sequences for doc_id in row["doc_ids"]
    } == EXPECTED_CLEANED_TEXTS.keys()
    assert set(checkpoint_dir.rglob("step-*")) == checkpoints_before
