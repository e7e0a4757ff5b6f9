"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm.chain_crf import (
    CHAIN_SCHEMA,
    ChainCrf,
    build_chain_batch,
    fit_chains,
)
from tvmeasure.llm.corpus import text_or_empty
from tvmeasure.llm.html_blocks import FEATURE_COUNT, compute_block_features, leaf_blocks
from tvmeasure.llm.words import split_batches


def _featurize_pages(
    batch: pa.RecordBatch,
) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """Return the block texts per page, the stacked block features, and the block count per page."""
    texts, features = [], []
    for blocks in map(leaf_blocks, batch["html"].to_pylist()):
        texts.append([block.text for block in blocks])
        features.append(compute_block_features(blocks))
    return texts, np.vstack(features), np.fromiter(map(len, texts), np.int64)


def _align_labels(blocks: list[str], main_text: str) -> np.ndarray:
    """Align blocks with the lines of ``main_text``, labelling matched blocks 1 and the rest 0."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = np.zeros(len(blocks), np.int8)
    for start, _, size in SequenceMatcher(None, blocks, lines).get_matching_blocks():
        labels[start : start + size] = 1
    return labels


def _build_labelled_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        texts, features, lengths = _featurize_pages(batch)
        labels = list(map(_align_labels, texts, batch["main_text"].to_pylist()))
        yield build_chain_batch(features, np.concatenate(labels), lengths)


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 3000, max_blocks: int = 150_000
) -> ChainCrf:
    """Train the extractor on pages with ``html`` and ``main_text`` (one line per block) columns.

    Training uses a hash-based sample of at most ``max_pages`` whole pages with at most
    ``max_blocks`` blocks in total. Duplicates count once, and pages with a null ``main_text`` are
    ignored. Raises ``ValueError`` if no remaining page has a block.
    """
    pages = labelled_pages.filter(F.col("main_text").isNotNull()).select(
        *[
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("html", "main_text")
        ],
        F.xxhash64("html", "main_text").alias("draw"),
    )
    sample_keys = pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    chains = pages.join(F.broadcast(sample_keys), "draw").mapInArrow(
        _build_labelled_chains, CHAIN_SCHEMA
    )
    model = fit_chains(chains, FEATURE_COUNT, max_blocks)
    if not model.bias and not model.weights.any():
        raise ValueError("there are no labelled blocks to learn from")
    return model


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` selected by Viterbi decoding for each row.

    Character references are decoded, whitespace and ``<br>`` within a block collapse to one space,
    and content blocks are joined with newlines in page order. Scripts, styles and hidden elements
    are excluded. Malformed markup is parsed on a best-effort basis; a null or empty page yields
    empty text. Rows are processed independently, regardless of id or URL. Long pages are not
    truncated, other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts, features, lengths = _featurize_pages(batch)
            content_masks = np.split(
                model.viterbi(features, lengths), np.cumsum(lengths)[:-1]
            )
            main_texts = pa.array(
                "\n".join(compress(*page)) for page in zip(texts, content_masks)
            )
            yield batch.drop_columns("html").append_column("text", main_texts)

    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    return input_df.mapInArrow(extract_batches, "page_id long, url string, text string")
