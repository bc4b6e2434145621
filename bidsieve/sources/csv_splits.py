"""Speculatively parse a task's CSV input splits before their record boundaries are known.

A task that starts mid-file cannot tell whether it is inside quotes, so it parses its split for both
initial states. The two parses usually converge at the first quoted field and share all later rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from bidsieve.functions import csv_text

_RECORD = re.compile(csv_text.RECORD_PATTERN)
_OPEN_RECORD = re.compile(csv_text.UNTERMINATED_RECORD_PATTERN)

# A segment's record number within its split, assuming the split starts outside or inside quotes.
# It is 0 if the segment continues an earlier split's record, and null if that state does not produce it.
QUOTE_STATES = ("if_outside", "if_inside")

_SUMMARY_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "digest": pa.list_(pa.int64()),
        "left_open": pa.list_(pa.bool_()),
        "started": pa.list_(pa.int64()),
    }
)

# Each row is a complete ``record``, a ``fragment`` (a possibly partial record), or a split's ``summary``.
FRAGMENT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "offset": pa.int64(),
        "block": pa.int64(),
        **dict.fromkeys(QUOTE_STATES, pa.int64()),
        "record": pa.string(),
        "fragment": pa.string(),
        "continues": pa.bool_(),
        "summary": _SUMMARY_TYPE,
    }
)


def cut_into_pieces(
    lines: Iterator[pa.RecordBatch], line_end: str
) -> Iterator[pa.RecordBatch]:
    """Parse batches of lines into ``FRAGMENT_SCHEMA`` batches.

    The input columns are ``file_id``, ``offset``, ``file_name``, ``file_size`` and binary ``line``.
    """
    for (file_id, offset, name, size), blocks in groupby(
        _iter_blocks(lines, line_end.encode()), itemgetter(0)
    ):
        in_quotes, record_counts = dict(
            zip(QUOTE_STATES, (False, offset > 0))
        ), dict.fromkeys(QUOTE_STATES, 0)
        digest = hashlib.sha256(f"{offset} of {size}:".encode())
        for block, (_, data) in enumerate(blocks):
            digest.update(data)
            by_state = {
                state: [case for case in QUOTE_STATES if in_quotes[case] == state]
                for state in in_quotes.values()
            }
            for is_continuation, cases in by_state.items():
                segments = _RECORD.findall(
                    '"' * is_continuation + data.decode(errors="replace")
                )
                if not segments:
                    continue
                indices = np.arange(len(segments))
                columns = {
                    case: record_counts[case] + indices + (not is_continuation)
                    for case in cases
                }
                record_counts |= {
                    case: int(record_numbers[-1])
                    for case, record_numbers in columns.items()
                }
                in_quotes |= dict.fromkeys(
                    cases, bool(_OPEN_RECORD.fullmatch(segments[-1]))
                )
                segments[0] = segments[0][is_continuation:]
                is_boundary = np.isin(indices, [0, len(segments) - 1])
                columns["record"] = pa.array(segments, mask=is_boundary)
                columns["fragment"] = pa.array(segments, mask=~is_boundary)
                columns["continues"] = (indices == 0) & is_continuation
                yield _rows(
                    len(segments), columns, file_id=file_id, offset=offset, block=block
                )
        checksum = np.frombuffer(digest.digest(), np.int64, 2).tolist()
        summary = (
            name,
            checksum,
            list(in_quotes.values()),
            list(record_counts.values()),
        )
        yield _rows(1, {"summary": [summary]}, file_id=file_id, offset=offset)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], line_end: bytes
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the split key and rejoined bytes for each run of lines from the same split in a batch."""
    for batch in batches:
        file_ids = batch["file_id"].to_numpy()
        offsets = batch["offset"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (offsets[1:] != offsets[:-1])
            )
            + 1
        )
        lines = batch["line"].to_numpy(zero_copy_only=False)
        for start, end in pairwise([0, *boundaries, len(batch)]):
            split_key = tuple(
                column[start].as_py() for column in batch.drop_columns("line").columns
            )
            yield split_key, line_end.join(lines[start:end]) + line_end


def _rows(num_rows: int, columns: dict, **constants: int) -> pa.RecordBatch:
    columns = columns | {
        name: np.full(num_rows, value) for name, value in constants.items()
    }
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in FRAGMENT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=FRAGMENT_SCHEMA)
