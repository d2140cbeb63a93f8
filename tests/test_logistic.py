from __future__ import annotations

import numpy as np
import pyarrow as pa

from afterward.ml import logistic


def test_sparse_block_encoding_is_compact_and_lossless():
    rng = np.random.default_rng(7)
    x = rng.choice(rng.random(300), (1_000, 50)) * (rng.random((1_000, 50)) < 0.2)
    labels = rng.integers(0, 2, 1_000).astype(float)
    entries = {
        "slots": [np.flatnonzero(row) for row in x],
        "values": [row[row != 0] for row in x],
    }
    (packed,) = logistic._to_blocks(
        50,
        [pa.record_batch({**entries, "label": labels, "class_weight": labels + 0.5})],
    )
    (block,) = packed.drop_columns("slots").to_pylist()
    assert packed.nbytes < 40 * 1_000
    assert np.array_equal(
        logistic._from_block(**block),
        np.vstack([x.T, np.ones(1_000), labels, labels + 0.5]),
    )
