"""A quality classifier that labels every line good or bad with a conditional random field.

Each line's feature vector combines its own features with those of the previous and next lines. A
document's score is the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm.chain_crf import (
    CHAIN_SCHEMA,
    UNKNOWN,
    ChainCrf,
    build_chain_batch,
    fit_chains,
)
from tvmeasure.llm.corpus import doc_id, text_bytes
from tvmeasure.llm.words import (
    WordBuffer,
    mix_hash,
    counts_to_offsets,
    parent_indices,
    split_batches,
)

_PUNCTUATION = ".,;:'\"()-"

# Byte classes whose frequency in a line is a feature. The last holds the UTF-8 lead bytes of
# non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PUNCTUATION.encode(),
    bytes(ord(char) for char in string.punctuation if char not in _PUNCTUATION),
    bytes(range(0xC0, 0x100)),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LINE_FEATURE_COUNT = 14
_FEATURE_COUNT = 3 * _LINE_FEATURE_COUNT

# Lines with fewer words carry too little signal to inherit a bad document's label.
_MIN_INFORMATIVE_WORDS = 12


def _count_duplicate_hashes(
    hashes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the hashes in each group that duplicate an earlier hash in the same group."""
    keys = np.sort(group_ids << 40 | (hashes >> np.uint64(24)).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=num_groups)


class _LineFeatures:
    """``features`` and ``chars`` and ``words`` counts for each non-blank line in a text batch."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        lines_by_text = [
            list(filter(None, map(bytes.strip, text.split(b"\n")))) for text in texts
        ]
        self.per_text = np.fromiter(map(len, lines_by_text), np.int64)
        self.text = parent_indices(self.per_text)
        self._lines = list(chain.from_iterable(lines_by_text))
        self._words = WordBuffer(self._lines)
        self._bytes = np.fromiter(map(len, self._lines), np.int64)
        self.words = self._words.counts
        self.chars = np.maximum(self._bytes - self._count(_CONTINUATION_BYTES), 1)
        self.features = self._with_neighbours(self._own_features())

    def _count(self, byte_class: bytes) -> np.ndarray:
        remaining_lengths = (
            len(line.translate(None, byte_class)) for line in self._lines
        )
        return self._bytes - np.fromiter(remaining_lengths, np.int64)

    def _own_features(self) -> np.ndarray:
        num_lines = len(self._lines)
        line_idx = parent_indices(self.words)
        hashes = self._words.rough_hashes()
        same_line = line_idx[1:] == line_idx[:-1]
        bigrams = mix_hash(hashes[1:] ^ hashes[:-1] >> np.uint64(1))
        bigram_line_idx = line_idx[1:]
        adjacent_repeats = np.bincount(
            bigram_line_idx[same_line & (hashes[1:] == hashes[:-1])],
            minlength=num_lines,
        )
        doc_duplicate_bigrams = _count_duplicate_hashes(
            bigrams[same_line],
            self.text[bigram_line_idx[same_line]],
            len(self.per_text),
        )
        # Smooth the ratios towards zero so that one unusual character cannot skew a short line.
        ratios = [
            *(
                self._count(byte_class) / (self.chars + 10)
                for byte_class in _BYTE_CLASSES
            ),
            _count_duplicate_hashes(hashes, line_idx, num_lines) / (self.words + 2),
            _count_duplicate_hashes(
                bigrams[same_line], bigram_line_idx[same_line], num_lines
            )
            / (self.words + 2),
            adjacent_repeats / (self.words + 2),
            doc_duplicate_bigrams[self.text]
            / (np.bincount(self.text, self.words)[self.text] + 2),
        ]
        shape_features = [
            np.log(self.words) / 2,
            2 * np.log((self.chars + 12) / (self.words + 2)),
            self.words < _MIN_INFORMATIVE_WORDS,
            [line.endswith((b".", b"?", b'"')) for line in self._lines],
            [line[:1].islower() for line in self._lines],
        ]
        return np.column_stack([*(4 * np.sqrt(ratios)), *shape_features])

    def _with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the adjacent lines' features, using the line itself at document boundaries."""
        line_idx = np.arange(len(features))
        offsets = counts_to_offsets(self.per_text)
        prev_idx = np.maximum(line_idx - 1, offsets[self.text])
        next_idx = np.minimum(line_idx + 1, offsets[self.text + 1] - 1)
        return np.hstack([features, features[prev_idx] / 2, features[next_idx] / 2])


def _build_labelled_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = _LineFeatures(batch["text"].to_pylist())
        labels = batch["quality"].to_numpy()[lines.text]
        max_words = np.zeros(batch.num_rows, np.int64)
        np.maximum.at(max_words, lines.text, lines.words)
        is_informative = lines.words >= np.minimum(
            max_words[lines.text], _MIN_INFORMATIVE_WORDS
        )
        labels = np.where(is_informative | (labels == 1), labels, UNKNOWN)
        yield build_chain_batch(lines.features, labels, lines.per_text)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
) -> ChainCrf:
    """Train the classifier from ``labels``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    All lines of a good document are labelled good. The longer lines of a bad document are labelled
    bad, and its short lines are left unlabelled. Training uses a hash-based sample of at most
    ``max_documents`` whole documents with at most ``max_lines`` lines in total.

    Labels that are null, conflict or have no matching document are ignored, and duplicates count
    once. With no usable labels, the model scores every line 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select(doc_id()).distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_docs = docs.select(doc_id(), text_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return fit_chains(
        labelled_docs.mapInArrow(_build_labelled_chains, CHAIN_SCHEMA),
        _FEATURE_COUNT,
        max_lines,
    )


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``line_scores`` for its non-blank lines.

    A line's score is its marginal probability of being good, and the document score is their
    length-weighted mean. Scores depend only on the text, so duplicates score the same regardless of
    id. Null or blank text scores 0. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = _LineFeatures(batch["text"].to_pylist())
            line_scores = model.marginals(lines.features, lines.per_text)
            good_chars, total_chars = (
                np.bincount(lines.text, weights, batch.num_rows)
                for weights in (line_scores * lines.chars, lines.chars)
            )
            # Round to remove floating-point noise that depends on which documents share a batch.
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.round(good_chars / np.maximum(total_chars, 1), 8),
                    "line_scores": pa.ListArray.from_arrays(
                        counts_to_offsets(lines.per_text), line_scores
                    ),
                }
            )

    schema = "doc_id long, score double, line_scores array<double>"
    return docs.select(doc_id(), text_bytes()).mapInArrow(score_batches, schema)
