"""Detect and mask credentials using known patterns and a random-token classifier.

A token is classified as random if its likelihood under some Markov chain trained on keys is much
higher than under every chain trained on ordinary identifiers and words.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from smeltery.llm.arrays import bytes_of, merge_ranges
from smeltery.llm.hashing import find_words
from smeltery.llm.markov import (
    WORD_TRANSITIONS,
    max_log_likelihood,
    bytes_to_states,
    get_token_transitions,
    train_markov_chains,
)
from smeltery.llm.secret_samples import generate_synthetic_samples
from smeltery.llm.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    make_text_udf,
    sanitize_text,
)

# Secret kind -> (regex, minimum secret length). The last capture group holds the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_TOKEN_KIND = "random"
MASK = "[SECRET]"

Span = tuple[str, int, int]

_COMBINED_PATTERN = "|".join(
    f"(?:{pattern})" for pattern, _ in SECRET_PATTERNS.values()
)
_BASE64_PADDING_RE = re.compile("={0,2}")


@dataclass(frozen=True)
class RandomnessModel:
    """Stacked Markov chains for `secret` and `ordinary` tokens, with detection thresholds."""

    secret: np.ndarray
    ordinary: np.ndarray
    min_length: int = 16
    min_log_ratio: float = 9.0

    def random_spans(self, texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
        """Return the code point ranges of random tokens, keyed by row index."""
        data, offsets = bytes_of(texts)
        states = bytes_to_states(data)
        starts, ends, _ = find_words(states > 0, offsets)
        is_long_enough = ends - starts >= self.min_length
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        token_indices, transitions = get_token_transitions(states, starts, ends)
        secret_scores, ordinary_scores = (
            max_log_likelihood(chains, token_indices, transitions)
            for chains in (self.secret, self.ordinary)
        )
        has_enough_transitions = 2 * np.bincount(token_indices) > self.min_length
        is_random = has_enough_transitions & (
            secret_scores - ordinary_scores >= self.min_log_ratio
        )
        starts, ends = starts[is_random], ends[is_random]

        row_indices = np.searchsorted(offsets, starts, "right") - 1
        continuation_positions = np.flatnonzero(data >> 6 == 2)
        continuation_counts = np.searchsorted(
            continuation_positions, [offsets[row_indices], starts]
        )
        shift = offsets[row_indices] + continuation_counts[1] - continuation_counts[0]
        spans = defaultdict(list)
        for row_idx, start, end in np.column_stack(
            [row_indices, starts - shift, ends - shift]
        ).tolist():
            spans[row_idx].append((start, end))
        return spans


def train_randomness_model(
    docs: DataFrame, samples: DataFrame | None = None
) -> RandomnessModel:
    """Train one Markov chain per `label` in `samples`, plus one on all the words in `docs`.

    Each sample has a `text` of one or more tokens and an `is_secret` flag, and at least one must be
    a secret. `samples` defaults to the output of `generate_synthetic_samples`. Training on `docs`
    adapts the model to the corpus's languages, so that long words are not misclassified as keys.
    `docs` may be empty.
    """
    samples = (
        generate_synthetic_samples(docs.sparkSession) if samples is None else samples
    )
    label_prefix = when(col("is_secret"), "secret ").when(
        ~col("is_secret"), "ordinary "
    )
    chains = train_markov_chains(
        samples.select(concat(label_prefix, "label").alias("label"), "text")
    )
    corpus_df = docs.select(lit("ordinary corpus words").alias("label"), "text")
    chains |= train_markov_chains(corpus_df, WORD_TRANSITIONS)
    secret_chains = [
        chain for label, chain in chains.items() if label.startswith("secret ")
    ]
    ordinary_chains = [
        chain for label, chain in chains.items() if label.startswith("ordinary ")
    ]
    if not secret_chains or not ordinary_chains:
        raise ValueError("samples of both secrets and ordinary tokens are needed")
    return RandomnessModel(np.array(secret_chains), np.array(ordinary_chains))


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and the `spans` (`kind`, `start`, `end`) of its secrets.

    Spans are end-exclusive code point ranges, sorted by start and then in `SECRET_PATTERNS` order.
    Spans of different kinds may overlap. A `random` span is added unless pattern matches already
    cover it. An assignment's span covers its value or, with `whole_matches`, starts at its keyword.

    A null or empty text has no spans, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows and null ids are allowed. Other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], find_secrets(batch["text"], model, whole_matches)

    spans_ddl = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(select_id_and_text(docs), scan_batch, f"doc_id long, {spans_ddl}")


def mask_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = MASK
) -> DataFrame:
    """Replace each range that `scan_secrets` detects in `docs` with `mask`.

    Everything else is preserved, including nulls.
    """
    mask_udf = make_text_udf(partial(_mask_texts, model=model, mask=mask), "string")
    return docs.withColumn("text", coalesce(mask_udf(sanitize_text()), col("text")))


def find_secrets(
    texts: pa.Array, model: RandomnessModel, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    # Prefilter with Arrow's regex engine, which rules out clean texts much faster than `re`.
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _COMBINED_PATTERN)
    ).to_pylist():
        spans_by_row[row_idx] = _match_secret_patterns(
            texts[row_idx].as_py(), whole_matches
        )
    for text_idx, spans in model.random_spans(texts).items():
        text = texts[text_idx].as_py()
        covered_ranges = merge_ranges(span[1:] for span in spans_by_row[text_idx])
        for start, end in spans:
            num_preceding = bisect_right(
                covered_ranges, start, key=lambda span: span[0]
            )
            if not num_preceding or covered_ranges[num_preceding - 1][1] < end:
                spans_by_row[text_idx].append(
                    (
                        RANDOM_TOKEN_KIND,
                        start,
                        _BASE64_PADDING_RE.match(text, end).end(),
                    )
                )
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _match_secret_patterns(text: str, whole_matches: bool) -> list[Span]:
    return [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]


def _mask_texts(texts: pa.Array, model: RandomnessModel, mask: str) -> list[str | None]:
    """Return the masked texts, with None for clean ones to avoid sending them back to Spark."""
    results = [None] * len(texts)
    for row_idx, spans in enumerate(find_secrets(texts, model)):
        if spans:
            text, secret_ranges = texts[row_idx].as_py(), merge_ranges(
                span[1:] for span in spans
            )
            bounds = [
                0,
                *(bound for span in secret_ranges for bound in span),
                len(text),
            ]
            results[row_idx] = mask.join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
    return results
