"""Pipeline that turns raw documents into a packing layout for training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables. All stages except the last preserve their input columns.

Every stage treats null text as empty, never truncates long texts, accepts null and duplicate IDs,
and returns an empty result for empty input. Deduplication keeps the document with the smallest ID.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tvmeasure.llm.corpus import read_table
from tvmeasure.llm.corpus_build import build_corpus
from tvmeasure.llm.decontamination import drop_contaminated
from tvmeasure.llm.quality_rules import drop_low_quality
from tvmeasure.llm.queries import packing_layout
from tvmeasure.llm.secret_scan import redact_secrets
from tvmeasure.llm.simhash import drop_near_duplicates
from tvmeasure.session import build_session
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update ``n_chars``; no document is dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to an offset in a sequence of at most 1024 tokens."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Store each stage's documents and the packed token sequences; a rerun resumes."""
    parser = argparse.ArgumentParser(
        description=main.__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "--source", required=True, help="folder of the documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for the tables")
    parser.add_argument(
        "--tokenizer-path", help="tokenizer file; by default one in TOKENIZER_DIR"
    )
    parser.add_argument("--capacity", type=int, help="tokens per sequence")
    parser.add_argument("--end-id", type=int, help="token that ends each document")
    options = vars(parser.parse_args(arguments))
    output = Output(build_session("corpus pipeline"), options.pop("output"))
    funnel_df = build_corpus(output=output, filters=STAGES[:-1], **options)
    for _, stage_name, doc_count in sorted(
        funnel_df.groupBy("step", "stage").sum("documents").collect()
    ):
        print(f"{stage_name}: {doc_count} documents")
    print(*output.table("sequences").folders())


if __name__ == "__main__":
    main()
