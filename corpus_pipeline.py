"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Results are checkpointed to Parquet, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns, and
all stages accept empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from landfall.llm.compression_bands import judge_compression
from landfall.llm.corpus import read_table, store, materialize_result
from landfall.llm.decontamination import find_contamination
from landfall.llm.near_duplicates import keep_one_per_group
from landfall.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from landfall.llm.secret_scan import scan_secrets
from landfall.session import create_session, local_settings
from landfall.storage.scratch import temporary_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the compression filter, including null, empty or very short ones."""
    return (
        judge_compression(_pack_rows_as_struct(docs))
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (five-word shingles, 0.8 similarity threshold).

    Rows with the same id and text are deduplicated. Texts with no words are kept. Rows with null or
    duplicate ids are still compared by text, but a non-null id is preferred within a group.
    """
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the corpus benchmark, regardless of id. Null texts are kept."""
    flagged = find_contamination(
        _pack_rows_as_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    redacted = col("document").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted_text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", n_chars)
    document = when(size("secrets") > 0, redacted).otherwise(col("document"))
    return (
        scan_secrets(_pack_rows_as_struct(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and position in a 1,024-token sequence.

    A null or empty text produces a single-token piece. Duplicate rows are packed separately.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final result stays in storage."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, final_stage = (stage for _, stage in STAGES)
        for stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and write it as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = create_session(local_settings(args.local) if args.local else None)
    with temporary_steps(spark):
        assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that operators cannot overwrite its original columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
