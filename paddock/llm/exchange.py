"""Packed exchange: send many small (key, owner, place) entries to buckets of keys as a few large rows.

An entry costs 8 to 12 bytes on disk instead of the 40 of a row. Owners and
places change slowly within a row, so they are stored byte plane by byte
plane, which the shuffle's own compression shrinks to little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKED = "bucket int, kind int, slice string, keys binary, owners binary, places binary"
SCHEMA = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("slice", pa.string()),
                    ("keys", pa.binary()), ("owners", pa.binary()), ("places", pa.binary())])


def planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(held: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(keys: np.ndarray, owners: np.ndarray, places: np.ndarray, buckets: int, kind: int = 0, part: str = "",
         wide: bool = False) -> pa.RecordBatch:
    """One row per bucket that has entries.

    The top bits of a key choose its bucket. Of the rest 32 bits travel, or all
    64 with ``wide``; where equal short keys may differ, the caller confirms.
    """
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    held, first = np.unique(bucket[order], return_index=True)
    edges = [*first.tolist(), len(order)]
    keys = keys[order] if wide else keys[order].astype(np.uint32)
    owners, places = owners[order].astype(np.int64), places[order].astype(np.uint32)
    spans = list(zip(edges, edges[1:], strict=False))
    return pa.RecordBatch.from_arrays([
        pa.array(held.astype(np.int32)), pa.array([kind] * len(held), pa.int32()), pa.array([part] * len(held), pa.string()),
        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        pa.array([planes(owners[a:b]) for a, b in spans], pa.binary()),
        pa.array([planes(places[a:b]) for a, b in spans], pa.binary())], schema=SCHEMA)


def unpack(table: pa.Table | pa.RecordBatch, row: int, wide: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(table.column("keys")[row].as_py(), np.uint64 if wide else np.uint32),
            from_planes(table.column("owners")[row].as_py(), np.int64), from_planes(table.column("places")[row].as_py(), np.uint32))
