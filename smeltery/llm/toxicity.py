"""Toxicity scoring with a factorization machine over hashed text terms.

A linear model gives a word the same weight in every context. Pairwise interactions can also learn
that a harsh word is toxic when it co-occurs with the name of a group of people, but not otherwise.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, log, when

from smeltery.llm.arrays import (
    to_list_array,
    bytes_of,
    distinct,
    offsets_to_segment_ids,
    flatten_lists,
)
from smeltery.llm.crf import sigmoid
from smeltery.llm.factorization import (
    FACTOR_PRIOR,
    RANK,
    FactorizationMachine,
    fit_factorization_machine,
)
from smeltery.llm.hashing import find_words, is_between, hash_spans
from smeltery.llm.labelled import sample_labelled_docs
from smeltery.llm.tasks import Columns, select_id_and_text, map_batches, map_texts
from smeltery.scratch import materialize_with_metrics, short_lived_tables

MIN_SCORE = 0.5
# Size limits for the training sample.
MAX_DOCUMENTS, MAX_BYTES = 30_000, 96 << 20
# The most individually predictive terms and the most frequent terms each get a dedicated feature.
TELLING_TERMS, COMMON_TERMS = 2_000, 2_000
# All other terms are hashed into this many shared features.
NUM_HASH_BUCKETS = 1 << 16
# Word prefixes of these byte lengths are also terms, so that rare inflections are recognised.
STEM_BYTES = (4, 6, 8)

_FILTER_SIZE = 1 << 18
# With this many buckets, wider priors would overfit the training texts.
_BUCKET_WEIGHT_PRIOR = 0.02
_BUCKET_FACTOR_PRIOR = 0.03
# A text counts as mispredicted if its score differs from its label by more than this.
_MAX_ERROR = 0.25


@dataclass(frozen=True)
class TermVocabulary:
    """Sorted `hashes` of the selected terms; a term's position is its feature index.

    Higher feature indices are hash buckets for out-of-vocabulary terms.
    """

    hashes: np.ndarray

    @cached_property
    def _may_be_known(self) -> np.ndarray:
        return np.bincount(self.hashes % _FILTER_SIZE, minlength=_FILTER_SIZE) > 0

    def feature_sets(
        self, hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map term `hashes` to each text's distinct features; return the features and offsets."""
        candidates = np.flatnonzero(self._may_be_known[hashes & (_FILTER_SIZE - 1)])
        positions = np.searchsorted(self.hashes[:-1], hashes[candidates])
        in_vocabulary = self.hashes[positions] == hashes[candidates]
        features = len(self.hashes) + (hashes & (NUM_HASH_BUCKETS - 1))
        features[candidates[in_vocabulary]] = positions[in_vocabulary]
        return _deduplicate_per_text(features, text_ids, num_texts)


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermVocabulary
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, offsets = self.terms.feature_sets(*hash_terms(texts), len(texts))
        return sigmoid(self.machine.log_odds(features, offsets))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    rank: int = RANK,
) -> ToxicityModel:
    """Fit a factorization machine on a sample of `docs`, using `labels` (`doc_id`, `toxic`).

    The sample comes from `sample_labelled_docs`. A `rank` of 0 gives a linear model. With only one
    class present, every text scores about the toxic base rate; with no labels at all, one third.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_documents, max_bytes)
    with short_lived_tables():
        term_sets, metrics = materialize_with_metrics(
            map_texts(
                sample, _extract_term_sets, "draw long, label int, terms array<long>"
            ),
            toxic=count_if(col("label") == 1),
        )
        vocabulary, term_priors = _select_terms(
            term_sets, metrics["rows"], metrics["toxic"]
        )

        def to_features(batch: pa.RecordBatch) -> Columns:
            hashes, offsets = flatten_lists(batch["terms"])
            feature_sets = vocabulary.feature_sets(
                hashes, offsets_to_segment_ids(offsets), len(batch)
            )
            return batch["draw"], batch["label"], to_list_array(*feature_sets)

        train_data = map_batches(
            term_sets, to_features, "draw long, label int, features array<int>"
        )
        train_data = train_data.toArrow().sort_by("draw")
    examples = (
        *flatten_lists(train_data["features"].combine_chunks()),
        train_data["label"].to_numpy(),
    )
    weight_priors = np.append(
        term_priors, np.full(NUM_HASH_BUCKETS, _BUCKET_WEIGHT_PRIOR)
    )
    machine = fit_factorization_machine(*examples, weight_priors, rank=0)
    if rank:
        factor_priors = _estimate_factor_priors(train_data, machine)
        machine = fit_factorization_machine(
            *examples, weight_priors, rank, factor_priors=factor_priors
        )
    return ToxicityModel(vocabulary, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the toxicity probability, as `score`, for each row of `docs`.

    The score depends only on the full text, with each term counted once regardless of text length.
    A null or empty text is scored as having no terms. Rows are scored independently, so duplicate
    rows and null ids are allowed.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], model.scores(batch["text"])

    return map_texts(select_id_and_text(docs), score_batch, "doc_id long, score double")


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 40-bit hash and text index of every lower-cased word and word stem."""
    data, offsets = bytes_of(pc.utf8_lower(texts))
    in_word = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    # UTF-8 lead bytes of Latin-1 symbols (from U+0080) and dashes, quotes and symbols (from U+2000).
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = (
            False
        )
    starts, ends, word_offsets = find_words(in_word, offsets)
    hashes = [hash_spans(data, starts, ends)]
    text_ids = [offsets_to_segment_ids(word_offsets)]
    for num_bytes in STEM_BYTES:
        long_words = np.flatnonzero(ends - starts >= num_bytes)
        hashes.append(
            ~hash_spans(data, starts[long_words], starts[long_words] + num_bytes)
        )
        text_ids.append(text_ids[0][long_words])
    return (np.concatenate(hashes) >> np.uint64(24)).view(np.int64), np.concatenate(
        text_ids
    )


def _deduplicate_per_text(
    values: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = distinct(text_ids << 40 | values)
    return keys & ((1 << 40) - 1), np.searchsorted(keys, np.arange(num_texts + 1) << 40)


def _extract_term_sets(batch: pa.RecordBatch) -> Columns:
    term_sets = _deduplicate_per_text(*hash_terms(batch["text"]), len(batch))
    return batch["draw"], batch["label"], to_list_array(*term_sets)


def _select_terms(
    term_sets: DataFrame, num_docs: int, num_toxic: int
) -> tuple[TermVocabulary, np.ndarray]:
    """Select the terms that get a dedicated feature, and return them with their weight priors.

    Among many thousands of terms, some correlate with a label by chance. To correct for multiple
    testing, a prior widens only as far as the term's log-likelihood ratio exceeds the maximum
    expected by chance.
    """
    toxic_rate = (num_toxic + 0.5) / (num_docs + 1)
    doc_count = count("*")
    toxic_count = F.sum("label")
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / (doc_count * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (toxic_count, toxic_rate),
            (doc_count - toxic_count, 1 - toxic_rate),
        )
    )
    by_term = term_sets.select("label", explode("terms").alias("term")).groupBy("term")
    term_stats, metrics = materialize_with_metrics(
        by_term.agg(
            log_likelihood_ratio.alias("evidence"), doc_count.alias("texts")
        ).filter("texts > 1")
    )
    ratio_by_term = {
        term: ratio
        for sort_col, limit in (("evidence", TELLING_TERMS), ("texts", COMMON_TERMS))
        for term, ratio, _ in term_stats.orderBy(desc(sort_col), "term").take(limit)
    }
    hashes = sorted(ratio_by_term)
    signal_prob = sigmoid(
        np.array([ratio_by_term[term] for term in hashes]) - np.log1p(metrics["rows"])
    )
    return TermVocabulary(np.array(hashes, np.int64)), 0.1 + 8 * signal_prob


def _estimate_factor_priors(
    train_data: pa.Table, linear_model: FactorizationMachine
) -> np.ndarray:
    """Estimate the prior scale of each feature's latent factors.

    A term that matters only in interactions is overrepresented in texts that `linear_model`
    mispredicts. A bucket's prior widens as far as its overrepresentation exceeds the maximum
    expected by chance across all buckets.
    """
    num_features = len(linear_model.weights)
    doc_counts, error_counts = np.zeros((2, num_features))
    for batch in train_data.to_batches(1024):
        features, offsets = flatten_lists(batch["features"])
        errors = np.abs(
            sigmoid(linear_model.log_odds(features, offsets))
            - batch["label"].to_numpy()
        )
        doc_counts += np.bincount(features, minlength=num_features)
        error_counts += np.bincount(
            features,
            (errors > _MAX_ERROR)[offsets_to_segment_ids(offsets)],
            num_features,
        )
    doc_counts = doc_counts[-NUM_HASH_BUCKETS:]
    error_counts = error_counts[-NUM_HASH_BUCKETS:]
    expected = (doc_counts + 0.5) * (error_counts.sum() + 0.5) / (doc_counts.sum() + 1)
    observed = np.maximum(error_counts, expected)
    signal_prob = sigmoid(
        observed * np.log(observed / expected)
        - (observed - expected)
        - np.log(NUM_HASH_BUCKETS)
    )
    return np.append(
        np.full(num_features - NUM_HASH_BUCKETS, FACTOR_PRIOR),
        _BUCKET_FACTOR_PRIOR + signal_prob,
    )
