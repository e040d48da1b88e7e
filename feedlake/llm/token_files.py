"""Token-id files: ORC stripes of encoded documents in ascending id order, and readers for them.

ORC run-length encodes the integers, keeps row indexes, and holds a Bloom filter on the document id per
row group. Readers split by stripe, and a lookup by id skips the stripes and row groups that cannot hold it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.words import flat, slices

CACHED_BYTES = 8 << 20  # distinct pieces that a worker process keeps encoded; beyond it, it starts afresh
ENCODED_BYTES = 1 << 21  # text that is cut at once
_PLAIN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_SOLID = np.array([not chr(b).isspace() for b in range(128)] + [True] * 128)
_WIDE_BLANKS = [int.from_bytes(chr(c).encode().ljust(3, b"\0")) for c in range(128, 1 << 16) if chr(c).isspace()]
_WIDE = np.isin(np.arange(256), [b >> 16 for b in _WIDE_BLANKS])
_MARK = np.isin(np.arange(256), list(b".,;:!?'\"()#$%&*"))
_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)
# Byte-level vocabularies write bytes that do not print as the letters from U+0100 on. Line ends part words here.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_SPELT = np.arange(256, dtype="<u2")
_SPELT[_UNPRINTED] = 256 + np.arange(len(_UNPRINTED))
_SPELT[10] = 10


def _gather(ids: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, lengths)`` of the stretches at ``places``, in a row."""
    lengths = bounds[places + 1] - bounds[places]
    ends = np.cumsum(lengths)
    at = np.repeat((bounds[places] - ends + lengths).astype(np.int32), lengths)
    at += np.arange(len(at), dtype=np.int32)
    return ids[at], lengths


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks each byte where a piece begins, other than at the beginning of a text: at a single space between two
    other characters, at and behind such a line end, and between Latin letters and marks (an apostrophe may belong to the
    letters behind it)."""
    padded = np.zeros(len(data) + 5, np.uint8)
    padded[2:-3] = data
    solid = _SOLID[padded]
    wide = np.flatnonzero(_WIDE[padded])
    three = padded[wide].astype(np.int64) << 16 | padded[wide + 1].astype(np.int64) << 8
    two = np.isin(three, _WIDE_BLANKS)
    blanks = wide[two | np.isin(three | padded[wide + 2], _WIDE_BLANKS)]
    for k in range(3):
        solid[blanks + k] = False
    starts = np.zeros(len(padded), bool)
    for sign in (32, 10):
        at = np.flatnonzero(padded == sign)
        at = at[solid[at - 1] & solid[at + 1]]
        starts[at] = True
        if sign == 10:
            starts[at + 1] = True
    at = np.flatnonzero(_MARK[padded])
    last, lead = padded[at - 1], padded[at - 2]
    accented = (lead >= 0xC3) & (lead <= 0xC8) & (last >= 0x80) & (last < 0xC0) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    starts[at[_LETTER[last] | accented]] = True
    starts[at[_LETTER[padded[at + 1]] & (padded[at] != ord("'"))] + 1] = True
    return starts[2:-2]


class PieceEncoder:
    """Encodes whole texts, running the tokenizer once for each distinct piece.

    A byte-level tokenizer that splits words before merging treats a single space between two other
    characters as the beginning of the next word, and a single line end as a word, and it parts letters from
    most marks beside them, so a text can be cut there without changing any id. Pieces of letters go to its merges
    without its splitter. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer, made = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        splitter, model = made.get("pre_tokenizer") or {}, made["model"]
        self.direct = (
            (splitter.get("type"), splitter.get("use_regex", True), splitter.get("add_prefix_space")) == ("ByteLevel", True, False)
            and model.get("type") == "BPE" and not any(v for k, v in model.items() if k not in ("type", "vocab", "merges")) and not made.get("normalizer") and not made.get("truncation") and not made.get("padding")
            and all(chr(c) in model["vocab"] for c in _SPELT if c > 32)
            and all(re.search(r"\W", t["content"]) and not re.search(r"[\s.,;:!?'\"()#$%&*]", t["content"]) and not t.get("lstrip") and not t.get("rstrip") for t in made.get("added_tokens", []))
        )
        if self.direct:
            # Each distinct word is merged once, so a cache within the model would only cost time.
            merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
            self.merger = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, cache_capacity=0))
            self.id_bytes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
            self.id_bytes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
            self.merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> tuple[list[int], list[int]]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return list(chain.from_iterable(found)), list(map(len, found))

    def _merged(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)`` of words of letters, which go to the merges as lines of one text."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_buffer()
        found = self.merger.encode_batch_fast([_SPELT[np.frombuffer(lines, np.uint8)].tobytes().decode("utf-16-le")], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.int32)
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(pc.binary_length(words).to_numpy()))
        return ids, np.diff(ends, prepend=-1)

    def _learn(self, pieces: pa.StringArray) -> np.ndarray:
        """Encodes new pieces and gives their places."""
        plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False) & self.direct
        order = np.argsort(~plain, kind="stable")
        pieces, n, found = pieces.take(pa.array(order)), int(plain.sum()), []
        for at in range(0, n, 20_000):
            found.append(self._merged(pieces.slice(at, min(20_000, n - at))))
        for at in range(n, len(pieces), 10_000):
            found.append(self._whole(pieces.slice(at, 10_000).to_pylist()))
        ids, lengths = zip(*found)
        places = np.empty(len(pieces), np.int64)
        places[order] = np.arange(len(self.known), len(self.known) + len(pieces))
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate([self.ids, *(np.array(i, np.int32) for i in ids)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(lengths), dtype=np.int64)])
        return places

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)``: the ids of all texts in a row, and how many each has."""
        if self.known.nbytes > CACHED_BYTES:
            self.forget()
        data, offsets = flat(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        starts = _piece_starts(data, offsets) if self.direct else np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        bounds = np.flatnonzero(starts)
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        places = pc.fill_null(pc.index_in(pieces.dictionary, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = self._learn(pieces.dictionary.take(pa.array(new)))
        ids, lengths = _gather(self.ids, self.bounds, places[pieces.indices.to_numpy()])
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(bounds, offsets)])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, with the pieces it has seen."""
    return PieceEncoder(tokenizer_json)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, position = _encoder(tokenizer_json.value), TaskContext.get().partitionId(), 0
    for rows, _, _ in slices(batches, limit=ENCODED_BYTES):
        ids, lengths = encoder.encode(rows.column(1))
        lengths += 1
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        closed = np.full(bounds[-1], end_id, np.int32)
        inside = np.ones(len(closed), bool)
        inside[bounds[1:] - 1] = False
        closed[inside] = ids
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(closed))
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.full(rows.num_rows, part, np.int32)), pa.array(position + bounds[:-1]), lists], ["doc_id", "part", "position", "ids"])
        position += int(bounds[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Encodes every text and writes ``doc_id, part, position, ids`` as ORC files under ``path``.

    Rows lie in ascending id order over the files; ``part`` numbers the range of ids a row is in and
    ``position`` counts the ids before it in that range. ``end_id`` closes each document. Null texts
    are empty ones; null ids come first; rows that repeat an id all stay. Fails when ``path`` exists.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(partial(_encode, tokenizer_json=tokenizer, end_id=end_id), "doc_id long, part int, position long, ids array<int>")
    options = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true", "orc.row.index.stride": "1000", "compression": "zstd"}
    encoded.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document; ``start`` counts the ids of all documents before it."""
    schema = "doc_id long, part int, position long, ids array<int>"
    rows = spark.read.schema(schema).orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("position") + F.size("ids")).alias("size"))  # one row a part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(sizes), "part").select("doc_id", (F.col("base") + F.col("position")).alias("start"), "ids")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        ids = rows.column(2)
        bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        crc = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(np.diff(bounds).astype(np.int64)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents that :func:`read_token_files` gives."""
    return tokens.select("doc_id", "start", "ids").mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
