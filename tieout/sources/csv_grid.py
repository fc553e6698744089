"""CSV exports as ordered rows of cells.

Records follow RFC 4180: double-quote quoting with doubled quotes inside; a
quoted field may hold commas and line breaks; CRLF, LF and CR end a record.
``row_idx`` counts records from 0, blank records included, and a final line
break does not start a record.  A blank record is one empty string.

Spark deals the files over its tasks.  Within a task separators are found for a whole file at
once; the standard ``csv`` module reads files whose quotes do not follow the rules.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tieout.functions.text import WHITE_SPACE

_GRID_FIELDS = [
    T.StructField("row_idx", T.IntegerType(), False),
    T.StructField("cells", T.ArrayType(T.StringType(), False), False),
]
_SECTION = T.StructField("section", T.StringType(), True)
_BATCH_ROWS = 8192
_COMMA, _QUOTE, _LF, _CR = b',"\n\r'
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[_COMMA, _LF, _CR]] = True


def _well_quoted(data: np.ndarray, quotes: np.ndarray) -> bool:
    """Whether quotes only enclose whole fields or are doubled inside them."""
    if len(quotes) % 2:
        return False
    opening, closing = quotes[::2], quotes[1::2]
    doubled = closing[:-1] + 1 == opening[1:]
    before = (opening == 0) | _SEPARATOR[data[opening - 1]]
    after = (closing == len(data) - 1) | _SEPARATOR[data[np.minimum(closing + 1, len(data) - 1)]]
    return bool(before[:1].all() and after[-1:].all() and (doubled | (before[1:] & after[:-1])).all())


def _split(data: np.ndarray) -> pa.ListArray | None:
    """The records of a file from its UTF-8 bytes; None if its quotes do not follow the rules."""
    quotes = np.flatnonzero(data == _QUOTE)
    if not _well_quoted(data, quotes):
        return None
    stops = np.flatnonzero(_SEPARATOR[data])
    stops = stops[np.searchsorted(quotes, stops) % 2 == 0]  # not those inside quotes
    kept = np.ones(len(data), bool)
    kept[quotes] = kept[stops] = False
    kept[quotes[2::2][quotes[1:-1:2] + 1 == quotes[2::2]]] = True  # one of two doubled quotes
    stops = stops[~((data[stops] == _LF) & (stops > 0) & (data[stops - 1] == _CR))]  # CRLF ends a record once
    line_ends = data[stops] != _COMMA
    if len(data) and data[-1] not in (_LF, _CR):
        stops, line_ends = np.append(stops, len(data)), np.append(line_ends, True)
    ends = np.concatenate([[0], stops - np.searchsorted(np.flatnonzero(~kept), stops)]).astype(np.int32)
    cells = pa.StringArray.from_buffers(len(stops), pa.py_buffer(ends), pa.py_buffer(data[kept]))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.flatnonzero(line_ends) + 1]), pa.int32()), cells)


def _read(text: str) -> pa.ListArray:
    """The records of a file as the standard reader sees them."""
    csv.field_size_limit(max(131_072, len(text)))  # an unclosed quote makes one field of the rest
    rows = [row or [""] for row in csv.reader(io.StringIO(text, newline=""))]
    ends = pa.array(accumulate(map(len, rows), initial=0), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(rows), pa.string()))


def _stripped(records: pa.ListArray, idx: int) -> pa.Array:
    """The stripped text of cell ``idx`` of every record, '' where a record is shorter."""
    ends = records.offsets.to_numpy()
    at = ends[:-1] + idx
    return pc.utf8_trim(pc.fill_null(records.values.take(pa.array(at, mask=at >= ends[1:])), ""), characters=WHITE_SPACE)


def _records(batches, heading=None):
    """The records of each file of ``batches``; its columns other than ``text`` go onto every record."""
    for batch in batches:
        kept = [name for name in batch.schema.names if name != "text"]
        for i, text in enumerate(batch.column("text")):
            records = _split(np.frombuffer(text.as_buffer(), np.uint8))
            if records is None:
                records = _read(text.as_py())
            sections = pc.fill_null_forward(heading(partial(_stripped, records))) if heading else None
            for start in range(0, len(records), _BATCH_ROWS):
                cells = records.slice(start, _BATCH_ROWS)
                same = [pa.repeat(batch.column(name)[i], len(cells)) for name in kept]
                numbers = pa.array(np.arange(start, start + len(cells), dtype=np.int32))
                columns = dict(zip(kept, same)) | {"row_idx": numbers, "cells": cells}
                if heading:
                    columns["section"] = sections.slice(start, _BATCH_ROWS)
                yield pa.RecordBatch.from_pydict(columns)


def csv_cell_grid(decoded: DataFrame, keep: list[str] | None = None, heading: Callable[[Callable[[int], pa.Array]], pa.Array] | None = None) -> DataFrame:
    """Rows of cells of decoded CSV files (refused files give no rows).

    ``decoded`` needs ``path`` and ``text``; columns named in ``keep`` are
    carried from the file onto each of its rows.  ``heading`` gets a function from
    a column's number to the stripped texts of that column, and names the section that each
    row opens, or null.  Every row then has the ``section`` it stands in, filled down while
    its file is read, so no later sort by file is needed.
    """
    files = decoded.filter("text IS NOT NULL").select("path", *(keep or []), "text")
    fields = files.schema.fields[:-1] + _GRID_FIELDS + ([_SECTION] if heading else [])
    return files.mapInArrow(partial(_records, heading=heading), T.StructType(fields))
