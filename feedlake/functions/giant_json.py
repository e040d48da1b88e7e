"""JSON bodies too large for one VARIANT value, cut into their records before parsing.

One pass over the bytes finds the brackets, commas and colons outside strings and the depth of each. From them
follow where the record array begins and where its elements end. What remains of the body around the array
is small and is parsed like any other body, and so is each record.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 22  # bytes looked at together
_QUOTE, _BACKSLASH = 34, 92
_OPENS, _CLOSES = np.isin(np.arange(256), np.frombuffer(b"[{", np.uint8)), np.isin(np.arange(256), np.frombuffer(b"]}", np.uint8))
_PARTS = np.isin(np.arange(256), np.frombuffer(b",:", np.uint8))


def shallow_marks(data: np.ndarray, deepest: int) -> tuple[np.ndarray, np.ndarray] | None:
    """``(places, depths)`` of the brackets, commas and colons outside strings that stand at most ``deepest``
    brackets deep; a bracket counts as outside itself. None if brackets or quotes don't pair up."""
    places, depths, depth, quoted, slashes = [], [], 0, 0, 0
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        here = np.arange(len(block))
        plain = np.maximum.accumulate(np.where(block != _BACKSLASH, here, -1))
        # Backslashes right before each byte, those at the end of the last block included.
        before = np.concatenate([[-1], plain[:-1]])
        run = here - 1 - before + np.where(before < 0, slashes, 0)
        quotes = (block == _QUOTE) & (run % 2 == 0)
        inside = (np.cumsum(quotes) + quoted) % 2 == 1
        opens, closes = _OPENS[block] & ~inside, _CLOSES[block] & ~inside
        after = depth + np.cumsum(opens.astype(np.int64) - closes)
        outer = after - opens
        found = np.flatnonzero((opens | closes | _PARTS[block] & ~inside) & (outer <= deepest))
        places.append(found + at)
        depths.append(outer[found])
        if after.min() < 0:
            return None
        depth, quoted = int(after[-1]), int(inside[-1])
        slashes = int(len(block) - 1 - plain[-1]) + (slashes if plain[-1] < 0 else 0)
    return None if depth or quoted else (np.concatenate(places), np.concatenate(depths))


def cut_records(body: bytes, path: list[str]) -> tuple[str | None, list[bytes]]:
    """``(rest, records)``: the array at ``path`` as the text of each element, and the body with ``[]`` in its
    place. Without an array there, the rest is null; a body whose brackets don't pair up gives ``[``."""
    data = np.frombuffer(body, np.uint8)
    marks = shallow_marks(data, len(path) + 1)
    if marks is None:
        return "[", []
    places, depths = marks
    matched, due = 0, True  # keys of the path found so far, and whether the value of the last one comes next
    for k, (place, depth) in enumerate(zip(places.tolist(), depths.tolist())):
        mark = body[place : place + 1]
        if mark == b"[" and due and matched == len(path):
            end = k + 1 + int(np.flatnonzero((depths[k + 1 :] == matched) & _CLOSES[data[places[k + 1 :]]])[0])
            inner = places[k + 1 : end]
            cuts = [place, *inner[(depths[k + 1 : end] == matched + 1) & (data[inner] == ord(","))].tolist(), int(places[end])]
            records = [body[a + 1 : b] for a, b in zip(cuts, cuts[1:])]
            rest = body[:place] + b"[]" + body[cuts[-1] + 1 :]
            return rest.decode(), [] if len(records) == 1 and not records[0].strip() else records
        if mark == b"{" and due and matched < len(path):
            due = False
        elif mark == b":" and not due and depth == matched + 1:
            start = body.rindex(b'"', 0, body.rindex(b'"', 0, place))
            while body[start - 1 : start] == b"\\":
                start = body.rindex(b'"', 0, start)
            if json.loads(body[start:place]) == path[matched]:
                matched, due = matched + 1, True
        elif due or mark == b"}" and depth == matched:
            break  # another kind of value, or the end of the object that lacks the key
    return None, []


def cut_bodies(batches: Iterator[pa.RecordBatch], paths: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    """Adds ``_rest`` and ``_pieces`` (:func:`cut_records`) to rows with ``feed`` and ``body``, one row at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            feed = row.column("feed")[0].as_py()
            rest, records = cut_records(row.column("body")[0].as_py().encode(), paths[feed]) if feed in paths else (None, [])
            pieces = pa.ListArray.from_arrays(pa.array([0, len(records)], pa.int32()), pa.array(records, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array([rest], pa.string()), pieces], [*row.schema.names, "_rest", "_pieces"])
