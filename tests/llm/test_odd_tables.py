"""Tests common to all operators: empty input, duplicate rows, column collisions and query plans."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from landfall.llm.batches import map_text_batches
from landfall.llm.compression_bands import judge_compression
from landfall.llm.corpus import bounded_sample, join_summary, store
from landfall.llm.cotraining import CoTrainingConfig, score_quality
from landfall.llm.decontamination import find_contamination
from landfall.llm.examples.credentials import generate_labelled_tokens
from landfall.llm.examples.personal_data import generate_labelled_sentences
from landfall.llm.examples.urls import generate_labelled_urls
from landfall.llm.language_id import identify_languages, train_language_model
from landfall.llm.near_duplicates import group_near_duplicates
from landfall.llm.packing import split_into_pieces, assign_pieces_to_sequences
from landfall.llm.pii import find_personal_data, train_span_model
from landfall.llm.repeated_passages import remove_repeated_passages
from landfall.llm.secret_scan import infer_formats, scan_secrets
from landfall.llm.url_filter import SITE_RULES, judge_urls, train_url_model
from landfall.storage import files
from tests.comparison import assert_rows, get_query_plan, collect_sorted_rows
from tests.llm.samples import PROSE
from tests.raw_data import create_df

SCHEMA = "doc_id bigint, text string, url string"
ROWS = [(1, PROSE, "http://example.com/")] * 2
ROWS += [(2, None, None), (3, "", ""), (None, "lost", "x"), (4, "damaged", "://")]
# Intermediate column names used by the operators, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "words",
        "label",
        "features",
        "probability",
        "prediction",
        "grams",
        "page",
        "row",
        "rank",
    ),
    *(
        "single",
        "span",
        "count",
        "content",
        "metadata",
        "block",
        "place",
        "value",
        "total",
        "a.b",
    ),
    *("key", "node", "owner", "checksum"),
)
NATIVE_OPERATORS = ("decontamination", "pii")
SHUFFLE_FREE_OPERATORS = ("compression", "secrets", "pii", "urls", "language")

OPERATORS = {
    "quality": lambda spark: partial(
        score_quality,
        metadata=create_df(
            spark, "doc_id bigint, label double", [(1, float("nan")), (1, -2.0)]
        ),
        labels=create_df(spark, "doc_id bigint, quality int", [(1, 1), (2, 0)]),
        training=CoTrainingConfig(rounds=1),
    ),
    "secrets": lambda spark: partial(
        scan_secrets, formats=infer_formats(generate_labelled_tokens(spark, 30))
    ),
    "decontamination": lambda spark: partial(
        find_contamination,
        benchmark=create_df(spark, "item_id int, text string", [(1, PROSE[:99])]),
    ),
    "passages": lambda spark: remove_repeated_passages,
    "compression": lambda spark: judge_compression,
    "packing": lambda spark: lambda docs_df: assign_pieces_to_sequences(
        split_into_pieces(docs_df)
    ),
    "near_duplicates": lambda spark: group_near_duplicates,
    "pii": lambda spark: partial(
        find_personal_data,
        model=train_span_model(generate_labelled_sentences(spark, 100)),
    ),
    "urls": lambda spark: partial(
        judge_urls,
        rules=SITE_RULES,
        model=train_url_model(generate_labelled_urls(spark, 30)),
    ),
    "language": lambda spark: partial(
        identify_languages,
        model=train_language_model(
            create_df(spark, "lang string, text string", [("en", PROSE)])
        ),
    ),
}


def to_hex_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*(F.hex(col(name).cast("string")) for name in columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_tables(spark, monkeypatch, name):
    plans, original_writer = [], files.parquet_writer

    def spy_writer(df: DataFrame, *options: object):
        plans.append(get_query_plan(df))
        return original_writer(df, *options)

    monkeypatch.setattr(files, "parquet_writer", spy_writer)
    # Append synthetic invalid UTF-8 bytes to the last text.
    corrupted_text = expr("if(doc_id = 4, concat(text, string(x'ff20e282')), text)")
    operator = OPERATORS[name](spark)
    docs_df = create_df(spark, SCHEMA, ROWS).withColumn("text", corrupted_text)
    result_df = operator(docs_df)
    assert_rows(result_df.select("doc_id"), [row[:1] for row in ROWS])

    empty_result_df = operator(create_df(spark, SCHEMA, []))
    assert empty_result_df.dtypes == result_df.dtypes and not empty_result_df.collect()

    added_columns = [
        column for column in result_df.columns if column not in docs_df.columns
    ]
    collision_df = operator(
        docs_df.withColumns(
            dict.fromkeys([*INTERNAL_COLUMN_NAMES, *added_columns], lit("mine"))
        )
    )
    assert_rows(
        to_hex_strings(collision_df, result_df.columns),
        collect_sorted_rows(to_hex_strings(result_df, result_df.columns)),
    )
    if "text" in result_df.columns:
        passthrough_df = collision_df.select(
            *(f"`{column}`" for column in INTERNAL_COLUMN_NAMES)
        )
        assert set(passthrough_df.first()) == {"mine"}

    plan = "".join([*plans, get_query_plan(result_df)])
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "BatchEvalPython" not in plan
    if name in NATIVE_OPERATORS:
        assert not [
            node for node in ("Python", "InArrow", "InPandas", "RDD") if node in plan
        ]
    if name in SHUFFLE_FREE_OPERATORS:
        assert "Exchange" not in get_query_plan(result_df)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, 7), 100, "id"))
    assert len(sample) == 100
    assert_rows(bounded_sample(spark.range(0, 5000, 1, 2), 100, "id"), sample)
    assert bounded_sample(spark.range(60), 100, "id").count() == 60


def test_python_batch_size_is_bounded_for_long_texts(spark):
    texts_df = spark.range(0, 40, 1, 1).selectExpr(
        "rpad(string(id), 1000000, 'x') AS text"
    )
    batches_df = map_text_batches(
        texts_df, lambda batch: {"n": [len(batch)]}, "n long", slice_bytes=1 << 30
    )
    batch_sizes = [batch.n for batch in store(batches_df).collect()]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 5


def test_join_summary_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    skewed_df = session.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert (
        sorted(row["count"] for row in joined_df.collect())
        == [1] * 15_000 + [15_000] * 15_000
    )
    assert "skew=true" in get_query_plan(joined_df)
