"""Int8 quantization of vector directions, with a guaranteed bound on the angular error.

Each vector is scaled so that its largest absolute component is 127, then rounded. The rounding
error is at most 0.5 per component, so the scaled vector lies in a ball of radius sqrt(dimension) / 2
around its sketch. The angle between the two is at most the ball's angular radius from the origin.
"""

import math

import numpy as np
import pyarrow as pa


def sketch_vectors(embeddings: pa.Array) -> pa.Array:
    """Quantize vectors to int8 sketches. All must be finite and nonzero; dimensions may differ."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy()
    lengths = embeddings.value_lengths().to_numpy()
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
    quantized = np.rint(values / max_abs.repeat(lengths) * 127).astype(np.int8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(quantized)]
    return pa.Array.from_buffers(pa.binary(), len(embeddings), buffers)


def decode_sketches(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length sketches into unit vectors and their angular error bounds."""
    quantized = (
        np.frombuffer(b"".join(sketches), np.int8)
        .reshape(len(sketches), -1)
        .astype(float)
    )
    norms = np.linalg.norm(quantized, axis=1)
    # Rounding never flips a sign, so the error is at most pi / 2 even if the ball contains the origin.
    error_bounds = np.arcsin(np.minimum(math.sqrt(quantized.shape[1]) / 2 / norms, 1))
    return quantized / norms[:, None], error_bounds
