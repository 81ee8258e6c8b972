"""First-order character-level Markov chains for tokens, trained on labelled samples."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm.arrays import (
    bytes_of,
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from smeltery.llm.tasks import Columns, map_texts, sanitize_text

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/+",
)
TOKEN_CHARACTERS = "".join(CHARACTER_CLASSES)
# State 0 is "outside a token"; the others are the characters above.
NUM_STATES = len(TOKEN_CHARACTERS) + 1
# Interpolation weight of the character-class model, which lets a chain generalize to unseen words.
CLASS_SMOOTHING_WEIGHT = 0.25

_STATE_TO_CLASS = np.repeat(np.arange(5), [1, *map(len, CHARACTER_CLASSES)])
_BYTE_TO_STATE = bytes(TOKEN_CHARACTERS.find(chr(byte)) + 1 for byte in range(256))

# Mask of the transitions in words: to lowercase from the start or any letter, and to uppercase from
# the start or an uppercase letter.
WORD_TRANSITIONS = np.outer(_STATE_TO_CLASS <= 2, _STATE_TO_CLASS == 1) | np.outer(
    np.isin(_STATE_TO_CLASS, (0, 2)), _STATE_TO_CLASS == 2
)


def bytes_to_states(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_TO_STATE), np.uint8)


def train_markov_chains(
    samples: DataFrame, transition_mask: np.ndarray | bool = True
) -> dict[str, np.ndarray]:
    """Return a matrix of transition log-probabilities per `label`, fitted on the tokens in `text`.

    Only the transitions selected by `transition_mask` contribute. All samples are counted, but only
    a few thousand counts per label are collected to the driver. Samples without a label or text
    are ignored.
    """
    labelled = samples.select(col("label").cast("string"), sanitize_text()).dropna()
    schema = "label string, step long, count long"
    partial_counts = map_texts(
        labelled, _count_transitions, schema, slice_bytes=1 << 21
    )
    counts: dict[str, np.ndarray] = {}
    for label, transition, count in (
        partial_counts.groupBy("label", "step").sum("count").collect()
    ):
        counts.setdefault(label, np.zeros((NUM_STATES, NUM_STATES))).flat[
            transition
        ] = count
    return {
        label: _to_smoothed_log_probs(counts[label] * transition_mask)
        for label in sorted(counts)
    }


def get_token_transitions(
    states: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of token indices and the transitions within those tokens.

    Transitions are deduplicated per token; otherwise the evidence from a token like "xxxx" would
    grow with its length.
    """
    offsets = lengths_to_offsets(ends - starts)
    to_states = states[ranges(starts, ends - starts)]
    from_states = np.roll(to_states, 1)
    from_states[offsets[:-1]] = 0
    keys = distinct(
        (offsets_to_segment_ids(offsets) * NUM_STATES + from_states) * NUM_STATES
        + to_states
    )
    return np.divmod(keys, NUM_STATES**2)


def max_log_likelihood(
    chains: np.ndarray, token_ids: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's maximum log-likelihood across the stacked `chains`."""
    return np.max(
        [np.bincount(token_ids, chain.flat[transitions]) for chain in chains], 0
    )


def _count_transitions(batch: pa.RecordBatch) -> Columns:
    labels, histograms = batch["label"].unique(), []
    for label in labels:
        data, offsets = bytes_of(batch["text"].filter(pc.equal(batch["label"], label)))
        to_states = bytes_to_states(data)
        from_states = np.concatenate([np.zeros(1, np.uint16), to_states])
        from_states[offsets] = 0
        histograms.append(
            np.bincount(
                from_states[:-1] * NUM_STATES + to_states, minlength=NUM_STATES**2
            )
        )
    counts = np.array(histograms)
    # Token boundaries are already known, so transitions out of a token carry no information.
    counts[:, ::NUM_STATES] = 0
    label, transition = np.nonzero(counts)
    return labels.take(label), transition, counts[label, transition]


def _to_smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    class_one_hot = np.eye(5)[_STATE_TO_CLASS]
    class_matrix = class_one_hot.T @ counts @ class_one_hot + 1e-3
    class_matrix /= class_matrix.sum(1, keepdims=True) * class_one_hot.sum(0)
    class_probs = class_one_hot @ class_matrix @ class_one_hot.T
    char_probs = (counts + class_probs) / (counts.sum(1, keepdims=True) + 1)
    return np.log(
        (1 - CLASS_SMOOTHING_WEIGHT) * char_probs + CLASS_SMOOTHING_WEIGHT * class_probs
    )
