"""Binary packets for shuffling per-word records without the overhead of one Spark row per record.

All records in a batch with the same target are serialized into one row. They are stored as byte
planes, so shuffle compression can remove the high bytes that adjacent records share.
"""

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays

PACKET_SCHEMA = "target long, records binary"


def to_packets(records: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Serialize a structured array into one row per distinct target."""
    order = np.argsort(targets, kind="stable")
    targets = targets[order].astype(np.int64)
    rows = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    offsets = arrays.run_offsets(targets)
    payloads = [
        rows[start:end].T.copy().tobytes() for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {"target": targets[offsets[:-1]], "records": pa.array(payloads, pa.binary())}
    )


def from_packets(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize packets into a single structured array."""
    data, offsets = arrays.flatten_bytes(packets["records"])
    record_size = dtype.itemsize
    rows = np.empty((len(data) // record_size, record_size), np.uint8)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        rows[start // record_size : end // record_size] = (
            data[start:end].reshape(record_size, -1).T
        )
    return rows.ravel().view(dtype)


def make_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from fields in ``dtype`` order. The first field sets the length."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
