"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line such as "Yes." carries little signal on its own, so the CRF also uses the features and labels
of neighbouring lines. A document's score is the expected fraction of its text in good lines.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    to_list_array,
    bytes_of,
    offsets_to_segment_ids,
    flatten_lists,
)
from smeltery.llm.crf import ChainModel, fit_crf
from smeltery.llm.hashing import find_words, mix64, hash_spans
from smeltery.llm.labelled import sample_labelled_docs
from smeltery.llm.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    make_text_udf,
    sanitize_text,
)

MIN_SCORE = 0.7
# Size limits for the CRF training sample.
MAX_DOCUMENTS, MAX_BYTES = 4_000, 24 << 20

# Character classes. Unlisted ASCII bytes are symbols; non-ASCII bytes count as lowercase letters.
_BLANK, _SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SHOUT, _SYMBOL = range(8)
_CHAR_CLASS_MEMBERS = {
    _BLANK: string.whitespace,
    _SMALL: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".?",
    _PAUSE: ",;:'\"()-",
    _SHOUT: "!",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, members in _CHAR_CLASS_MEMBERS.items()
            if chr(byte) in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)
_NUM_FEATURES = 21
_TRAINING_CHAIN, _RUN_ON_SHARE = 32, 0.1


class LineFeatures(NamedTuple):
    """Per-line features and non-whitespace byte counts, with each text's line offsets."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features standardised by `mean` and `spread`."""

    field: ChainModel
    mean: np.ndarray
    spread: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and the probability that each of its lines is good."""
        lines = extract_line_features(texts)
        line_probs = self.field.marginals(
            (lines.features - self.mean) / self.spread, lines.offsets
        )
        good_bytes, total_bytes = (
            np.add.reduceat(values, lines.offsets[:-1])
            for values in (line_probs * lines.lengths, lines.lengths)
        )
        return np.minimum(good_bytes / np.maximum(total_bytes, 1), 1), to_list_array(
            line_probs, lines.offsets
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Fit the CRF on a `sample_labelled_docs` sample of `docs` and `labels` (`doc_id`, `quality`).

    Lines inherit their document's label. Most training chains end at a document boundary, as they
    do at inference. Some span documents, so that the CRF also sees label transitions and can detect
    a bad section in a good text. With no labels, every line is good with probability 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, "quality", max_documents, max_bytes, 8 * _NUM_FEATURES
    )
    featurized = map_texts(
        sample, _build_training_rows, "draw long, label int, features array<float>"
    )
    rows = featurized.toArrow().sort_by("draw")
    values, offsets = flatten_lists(rows["features"].combine_chunks())
    features = values.reshape(-1, _NUM_FEATURES).astype(np.float64)
    line_labels = np.repeat(rows["label"].to_numpy(), np.diff(offsets) // _NUM_FEATURES)

    num_lines = max(len(features), 1)
    mean = features.sum(0) / num_lines
    scale = np.sqrt(np.square(features - mean).sum(0) / num_lines) + 0.1
    doc_boundaries = offsets[: int((1 - _RUN_ON_SHARE) * len(offsets))] // _NUM_FEATURES
    chain_offsets = np.union1d(
        doc_boundaries, [*range(0, len(features), _TRAINING_CHAIN), len(features)]
    )
    return QualityModel(
        fit_crf((features - mean) / scale, line_labels, chain_offsets), mean, scale
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and `line_scores` for each document.

    Scores depend only on the text, which is never truncated. Null, empty or blank text has no good
    bytes and scores 0. Rows are scored independently, so duplicates and null ids are allowed.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *model.judge(batch["text"])

    return map_texts(
        select_id_and_text(docs),
        score_batch,
        "doc_id long, score double, line_scores array<float>",
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the `docs` whose `score_quality` score is at least `min_score`, with all columns."""
    score_udf = make_text_udf(lambda texts: model.judge(texts)[0], "double")
    return docs.filter(score_udf(sanitize_text()) >= min_score)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    lines = pc.split_pattern(texts, "\n")
    data, byte_offsets = bytes_of(lines.flatten())
    offsets = lines.offsets.to_numpy().astype(np.int64)
    num_lines = len(byte_offsets) - 1
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    bin_offsets = np.repeat(8 * np.arange(num_lines), np.diff(byte_offsets))
    class_counts = np.bincount(
        bin_offsets + char_classes, minlength=8 * num_lines
    ).reshape(num_lines, 8)[:, _BLANK + 1 :]
    lengths = class_counts.sum(1)

    words = find_words(char_classes != _BLANK, byte_offsets)
    line_ids = offsets_to_segment_ids(words.offsets)
    text_ids = offsets_to_segment_ids(offsets)
    word_counts = np.maximum(np.diff(words.offsets), 1)
    hashes = hash_spans(data, words.starts, words.ends)
    word_lengths = words.ends - words.starts
    is_first_word = np.diff(line_ids, prepend=-1) > 0
    is_last_word = np.diff(line_ids, append=num_lines) > 0
    prev_hashes = np.where(is_first_word, 0, np.roll(hashes, 1))

    def count_per_line(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids[word_mask], minlength=num_lines)

    line_hashes = hash_spans(data, byte_offsets[:-1], byte_offsets[1:]) + mix64(
        text_ids.view(np.uint64)
    )
    _, inverse_idx, occurrences = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    word_feature_counts = [
        count_per_line(word_lengths <= 3),
        count_per_line(word_lengths > 20),
        count_per_line(char_classes[words.starts] > _CAPITAL),
        count_per_line(char_classes[words.ends - 1] >= _SHOUT),
        count_per_line(hashes == prev_hashes),
        _count_repeats_per_line(hashes, line_ids, num_lines),
        _count_repeats_per_line(mix64(prev_hashes) + hashes, line_ids, num_lines),
    ]
    features = [
        *np.sqrt(class_counts.T / np.maximum(lengths, 1)),
        *(counts / word_counts for counts in word_feature_counts),
        np.log1p(lengths),
        np.log1p(lengths / word_counts),
        word_counts == 1,
        lengths == 0,
        count_per_line(is_first_word & (char_classes[words.starts] == _CAPITAL)),
        count_per_line(is_last_word & (char_classes[words.ends - 1] == _STOP)),
        np.log(occurrences[inverse_idx]) * (lengths > 0),
    ]
    return LineFeatures(np.column_stack(features), lengths, offsets)


def _count_repeats_per_line(
    hashes: np.ndarray, line_ids: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the `hashes` in each line that duplicate an earlier hash in that line."""
    keys = np.sort(line_ids << 32 | (hashes >> np.uint64(32)).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_lines)


def _build_training_rows(batch: pa.RecordBatch) -> Columns:
    lines = extract_line_features(batch["text"])
    features = to_list_array(
        lines.features.astype(np.float32).ravel(), lines.offsets * _NUM_FEATURES
    )
    return batch["draw"], batch["label"], features
