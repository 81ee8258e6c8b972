"""Round-trip tests for sequence packing: sequences must contain exactly the tokenizer's ids."""

import os
import random
import zlib
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from smeltery.llm.hilbert import compute_hilbert_keys
from smeltery.llm.packing import assemble_sequences


def decode_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
