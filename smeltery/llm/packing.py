"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions.
Documents are sorted along a Hilbert curve in that space, concatenated and split into sequences, so
only the last sequence of the corpus needs padding.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from smeltery.llm.arrays import to_binary_array, bytes_of, lengths_to_offsets, ranges
from smeltery.llm.hilbert import compute_hilbert_keys
from smeltery.llm.steps import stepwise
from smeltery.llm.tasks import Columns, select_id_and_text, map_texts
from smeltery.llm.tokens import vocabulary
from smeltery.operators.ordering import rank_with_running_total

SEQUENCE_LENGTH = 2048
END_ID = 1
FEATURE_BITS = 9
CURVE_DIMENSIONS, CURVE_BITS = 6, 10

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize `docs`, append `end_id` to each, and split them into pieces at sequence boundaries.

    Returns one row per piece: `doc_id`, its `start` within the document's `doc_tokens`, its
    `length`, the token `ids` as little-endian 32-bit integers, the 0-based `sequence_id`, its
    `offset` in that sequence, and the document's rank on the curve (`place`). `vocabulary_path`
    must be readable from every executor. Set `by_word` if the vocabulary is compatible with
    `Vocabulary.encode_by_word`, so that each word is tokenized only once.

    Null or empty text yields only `end_id`, and long text spans multiple sequences. Ties on the
    curve are broken by `doc_id`. Duplicate rows, duplicate ids and null ids are packed as separate
    documents, distinguished by `place`. Other columns are ignored, and empty input returns no rows.
    """
    encoded = map_texts(
        select_id_and_text(docs),
        partial(_tokenize_batch, path=vocabulary_path, by_word=by_word),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
        slice_bytes=1 << 21,
    )
    with stepwise(docs.sparkSession) as persist:
        tiebreakers = {"row": monotonically_increasing_id(), "content": xxhash64("ids")}
        encoded = persist(encoded.withColumns(tiebreakers))
        # Range-sort only the keys, so the tokens are shuffled just once, by the join.
        sort_keys = ["curve_key", "doc_id", "content", "row"]
        ranked = rank_with_running_total(encoded.drop("ids"), sort_keys, "doc_tokens")
        doc_start = (col("running_total") - col("doc_tokens")).alias("first")
        positions = persist(ranked.select("row", col("rank").alias("place"), doc_start))
    return map_texts(
        encoded.join(positions, "row").select(
            "doc_id", "doc_tokens", "ids", "place", "first"
        ),
        partial(_split_into_pieces, sequence_length=sequence_length, end_id=end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, place long",
        column="ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into `sequence_id`, `ids` and piece `lengths`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("used"),
    )
    pad_length = when(bit_count("used") == 1, 0).otherwise(
        sequence_length - col("used")
    )
    pad_hex = lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = concat(ids, unhex(repeat(pad_hex, pad_length.cast("int"))))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def compute_document_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token counts."""
    num_docs = len(offsets) - 1
    num_features = 1 << FEATURE_BITS
    features = ids * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
    flat_idx = (
        np.repeat(np.arange(num_docs) * num_features, np.diff(offsets)) + features
    )
    counts = np.bincount(flat_idx, minlength=num_docs * num_features).reshape(
        num_docs, num_features
    )
    # Square roots of term frequencies form a unit vector that frequent tokens do not dominate.
    # Rounding to integers keeps the sums exact, so keys do not depend on how rows are batched.
    vectors = np.rint(4096 * np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None]))
    # The projections are roughly normal, and this sigmoid approximates their CDF.
    quantiles = 1 / (1 + np.exp(-1.7 * (vectors @ _build_projection_matrix()) / 4096))
    return compute_hilbert_keys(
        (quantiles * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS
    )


@cache
def _build_projection_matrix() -> np.ndarray:
    return np.random.RandomState(0).choice(
        [-1.0, 1.0], (1 << FEATURE_BITS, CURVE_DIMENSIONS)
    )


def _tokenize_batch(batch: pa.RecordBatch, path: str, by_word: bool) -> Columns:
    encode = vocabulary(path).encode_by_word if by_word else vocabulary(path).encode
    ids, offsets = encode(batch["text"])
    keys = compute_document_hilbert_keys(ids, offsets)
    return batch["doc_id"], keys, np.diff(offsets) + 1, to_binary_array(ids, offsets)


def _split_into_pieces(
    batch: pa.RecordBatch, sequence_length: int, end_id: int
) -> Columns:
    data, byte_offsets = bytes_of(batch["ids"])
    doc_starts = batch["first"].to_numpy()
    doc_lengths = batch["doc_tokens"].to_numpy()
    # Ids are stored in the narrowest integer type that fits the vocabulary, without the end id.
    id_width = len(data) // max(doc_lengths.sum() - len(doc_lengths), 1) or _ID_BYTES
    ids = np.insert(
        data.view(f"<u{id_width}").astype("<u4"), byte_offsets[1:] // id_width, end_id
    )

    piece_counts = (
        (doc_starts + doc_lengths - 1) // sequence_length
        - doc_starts // sequence_length
        + 1
    )
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = ranges(doc_starts // sequence_length, piece_counts)
    piece_starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_idx])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length, (doc_starts + doc_lengths)[doc_idx]
        )
        - piece_starts
    )
    return (
        batch["doc_id"].take(doc_idx),
        piece_starts - doc_starts[doc_idx],
        lengths,
        to_binary_array(ids, lengths_to_offsets(lengths)),
        doc_lengths[doc_idx],
        sequence_ids,
        piece_starts % sequence_length,
        batch["place"].take(doc_idx),
    )
