"""Build training sequences from a corpus, checkpointing each step so runs can be resumed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import read_table, text_or_empty
from tvmeasure.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from tvmeasure.llm.tokens import read_tokenizer
from tvmeasure.sources.scratch import temporary_stages
from tvmeasure.sources.storage import Output, Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _source_fingerprint(spark: SparkSession, source: str) -> str:
    """Fingerprint the document and benchmark files to detect additions, changes and deletions."""
    path_glob = f"{source}/{{documents,benchmark}}.parquet"
    files = spark.read.load(path_glob, "binaryFile", recursiveFileLookup=True)
    (metadata_hash,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{source} {metadata_hash}"


def _write_if_stale(
    table: Table, fingerprint: str, build_df: Callable[[], DataFrame]
) -> None:
    """Write the table unless its stored input fingerprint matches ``fingerprint``."""
    if table.notes().get("made_from") != fingerprint:
        with temporary_stages(table.spark):
            table.write(build_df(), notes={"made_from": fingerprint})


def _build_funnel(steps: dict[str, DataFrame]) -> DataFrame:
    step_counts = (
        docs.groupBy("lang", "source")
        .agg(
            F.count("*").alias("documents"),
            F.sum(F.length(text_or_empty())).alias("characters"),
        )
        .select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "*")
        for step, (name, docs) in enumerate(steps.items())
    )
    return reduce(DataFrame.union, step_counts)


def build_corpus(
    source: str,
    output: Output,
    filters: Sequence[tuple[str, Stage]],
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Filter the documents in ``source``, pack them into sequences, and return funnel metrics.

    Writes the following tables to ``output``:

    - One table per named filter, containing the documents that passed it.
    - ``sequences``: the result of :func:`packing.assemble_sequences`.
    - ``funnel``: ``documents`` and ``characters`` counts by ``step``, ``stage``, ``lang`` and
      ``source``, where step 0 is the input.

    A rerun rebuilds only tables that are missing or whose inputs changed: the source files, the
    upstream table or, for ``sequences``, the tokenizer, ``capacity`` and ``end_id``. Filters are
    identified by name only, so rename a filter when its logic changes.

    Null text counts as zero characters, null ``lang`` and ``source`` values form their own groups,
    and empty input produces no rows.
    """
    spark = output.spark
    tokenizer_hash = hashlib.sha256(read_tokenizer(tokenizer_path).encode()).hexdigest()
    docs, fingerprint = read_table(spark, source, "documents"), _source_fingerprint(
        spark, source
    )
    steps = {"input": docs}
    for name, apply_filter in filters:
        table = output.table(name)
        _write_if_stale(table, fingerprint, partial(apply_filter, spark, docs, source))
        steps[name] = docs = table.read()
        (fingerprint,) = table.folders()

    def build_sequences() -> DataFrame:
        chunks = tokenize_and_chunk(docs, tokenizer_path, capacity, end_id)
        return assemble_sequences(assign_chunks_to_sequences(chunks, capacity))

    _write_if_stale(
        output.table("sequences"),
        f"{fingerprint} {tokenizer_hash} {capacity} {end_id}",
        build_sequences,
    )
    _write_if_stale(output.table("funnel"), fingerprint, partial(_build_funnel, steps))
    return output.table("funnel").read()
