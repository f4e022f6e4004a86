"""Pack runs of 64-bit integers into binary values, so that one row can carry many integers through a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wattmend.llm.texts import to_binary_array, to_utf8_bytes

# Shorter runs are left uncompressed, which keeps compressor calls per integer low regardless of the number of runs.
_MIN_COMPRESSION_LENGTH = 64


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each run delimited by ``offsets`` as one binary value."""
    uncompressed = to_binary_array(values.astype("<u8"), offsets).cast(pa.binary())
    should_compress = np.diff(offsets) >= _MIN_COMPRESSION_LENGTH
    return pc.replace_with_mask(
        uncompressed,
        should_compress,
        pa.array(map(_compress, uncompressed.filter(should_compress)), pa.binary()),
    )


def unpack(packed: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    """Decode packed runs into one flat array of signed integers. ``offsets`` delimits the runs in the result."""
    packed = packed.combine_chunks().cast(pa.binary())
    is_compressed = np.diff(offsets) >= _MIN_COMPRESSION_LENGTH
    uncompressed = pc.replace_with_mask(
        packed,
        is_compressed,
        pa.array(map(_decompress, packed.filter(is_compressed)), pa.binary()),
    )
    return np.frombuffer(to_utf8_bytes(uncompressed)[0], "<i8")


def _compress(run: pa.BinaryScalar) -> bytes:
    """Compress each byte plane separately, so the high bytes of small integers take almost no space."""
    planes = np.frombuffer(run.as_buffer(), np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, stream.flush()])


def _decompress(run: pa.BinaryScalar) -> bytes:
    planes = np.frombuffer(zstandard.decompress(run.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).tobytes()
