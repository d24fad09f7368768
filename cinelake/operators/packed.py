"""Serialize NumPy arrays into one binary value, which is far smaller than one row per element."""

import pickle

import numpy as np
import pyarrow as pa


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays losslessly, using a byte shuffle followed by zstd compression."""

    def compress_array(array: np.ndarray) -> bytes:
        byte_planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        return pa.compress(
            np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
        )

    return pickle.dumps(
        [(a.dtype.str, a.shape, a.nbytes, compress_array(a)) for a in arrays]
    )


def unpack(data: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`pack`."""

    def decompress_array(
        dtype: str, shape: tuple[int, ...], n_bytes: int, payload: bytes
    ) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(payload, n_bytes, "zstd", asbytes=True), np.uint8
        )
        item_bytes = np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        return item_bytes.view(dtype).reshape(shape)

    return [decompress_array(*packed_array) for packed_array in pickle.loads(data)]
