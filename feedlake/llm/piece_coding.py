"""SentencePiece encoding and decoding of whole texts, with giant documents shared by many tasks.

A merge vocabulary's encoding can be told by its neighbours: a row of pieces is the encoding of its text
exactly when each two neighbours are the encoding of theirs. So the best segmentation is a max-plus search
whose state is the last piece, where an allowed neighbour scores 0 and any other minus infinity. Documents
of ordinary length are encoded whole. Giant ones are cut into chunks: each chunk gives a transfer matrix
between the pieces that may lie across its two borders, the matrices are combined in order, and each chunk
is then encoded on its own between the two pieces that the whole segmentation has there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import slices

SPACE = "▁"  # stands for a space in pieces
CHUNK = 32_768  # characters; longer documents are cut
_SWAP = str.maketrans({" ": SPACE, SPACE: " "})
_GUARD = "\n"  # put before a text, it keeps the space that the library adds away from the first piece
_START = (0, 0)


class PieceCoder:
    """Encodes and decodes with one merge vocabulary with byte fallback."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.pieces = {self.model.id_to_piece(i) for i in plain}
        self.reach = max(map(len, self.pieces))
        if any(self.model.get_score(i) % 1 for i in plain) or any(_GUARD in p or SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the vocabulary must rank merges, and no piece may hold a line break or a space after another character")
        self.mark_bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in SPACE.encode()]
        self.guard = len(self.model.encode(_GUARD))
        self.known: dict[tuple[str, str], bool] = {}

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts. The mark that stands for a space in pieces is encoded as its bytes, so it comes back."""
        ids = self.model.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            if SPACE in text:
                ids[k] = self.encode_marked(mark(text))
        return ids

    def encode_marked(self, text: str) -> list[int]:
        """Ids of a stretch of marked text, nothing added in front."""
        ids: list[int] = []
        for k, part in enumerate(text.split(" ")):
            ids += (self.mark_bytes if k else []) + self.model.encode(_GUARD + part)[self.guard :]
        return ids

    def allowed(self, left: str, right: str) -> bool:
        """Whether two pieces may be neighbours; an empty left one stands for the beginning of a word."""
        if (left, right) not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            apart = [i for piece in (left, right) if piece for i in self._alone(piece)]
            self.known[left, right] = self.encode_marked(left + right) == apart
        return self.known[left, right]

    def _alone(self, piece: str) -> list[int]:
        return [self.model.piece_to_id(piece)] if piece in self.pieces else self.encode_marked(piece)

    def across(self, text: str, border: int) -> list[tuple[int, int]]:
        """``(start, end)`` of each piece that may hold the character before a border."""
        found = [
            (start, end)
            for start in range(max(border - self.reach, 0), border)
            for end in range(border, min(start + self.reach, len(text)) + 1)
            if text[start:end] in self.pieces
        ]
        return found if (border - 1, border) in found else [*found, (border - 1, border)]  # or its bytes

    def _ways(self, text: str, entries: list[tuple[int, int]], start: int, border: int) -> dict[tuple[int, int], np.ndarray]:
        """The score of each entry's way to each piece that holds the character before ``border``."""
        ending: dict[int, dict[int, np.ndarray]] = defaultdict(dict)  # by end, then start of the last piece
        for k, (a, b) in enumerate(entries):
            ending[b][a] = np.where(np.arange(len(entries)) == k, 0.0, -np.inf)
        for at in range(start, border):
            lasts = ending.pop(at, None)
            if not lasts:
                continue
            ends = [e for e in range(at + 1, min(at + self.reach, len(text)) + 1) if text[at:e] in self.pieces]
            for end in ends if at + 1 in ends else [at + 1, *ends]:
                scores = [s for a, s in lasts.items() if self.allowed(text[a:at], text[at:end])]
                if scores:
                    ending[end][at] = np.maximum.reduce(scores)
        return {(a, end): score for end, lasts in ending.items() for a, score in lasts.items()}

    def transfer(self, text: str, start: int, end: int, first: bool) -> np.ndarray:
        """The matrix of the chunk ``text[start:end]`` from each piece across its beginning to each across its end.

        ``text`` goes on by the longest piece on both sides. No piece lies across the beginning of a word, where each
        way is open again, so only what precedes the first such place and follows the last one has to be searched.
        """
        entries, exits = [(start, start)] if first else self.across(text, start), self.across(text, end)
        begin = next((k for k in range(max(start, 1), end) if _begins(text, k)), None)
        if begin is None:
            ways = self._ways(text, entries, start, end)
            none = np.full(len(entries), -np.inf)
            return np.stack([ways.get(e, none) for e in exits], 1)
        last = next(k for k in range(end - 1, -1, -1) if _begins(text, k))
        head = np.maximum.reduce(list(self._ways(text[:begin], entries, start, begin).values()))
        tail = self._ways(text, [(last, last)], last, end)
        return head[:, None] + np.array([tail[e][0] if e in tail else -np.inf for e in exits])


def _begins(text: str, at: int) -> bool:
    return text[at] == SPACE and text[at - 1] != SPACE


def mark(text: str) -> str:
    """Spaces as pieces have them, with one in front; the mark itself changes places with the space."""
    return SPACE + text.translate(_SWAP) if text else ""


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring chunks."""
    return (left[:, :, None] + right[None]).max(1)


@lru_cache(maxsize=1)
def _coder(model) -> PieceCoder:
    """One coder for all tasks of a worker process."""
    return PieceCoder(model.value)


def _encode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    coder = _coder(model)
    for rows, _, _ in slices(batches):
        texts = [t or "" for t in rows.column(1).to_pylist()]
        ids = coder.encode_all(texts)
        same = [a == b for a, b in zip(coder.model.decode(ids, num_threads=1), texts)]
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(same)], ["id", "ids", "round_trip"])


def _cut(batches: Iterator[pa.RecordBatch], reach: int, chunk: int) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in slices(batches):
        for key, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            text = mark(text)
            for k, at in enumerate(range(0, len(text), chunk)):
                end, before = min(at + chunk, len(text)), min(at, reach)
                row = key, k, before, before + end - at, text[at - before : end + reach]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["key", "chunk", "start", "end", "text"])


def _transfers(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    coder = _coder(model)
    for rows in batches:
        found = [coder.transfer(text, start, end, k == 0) for k, start, end, text in zip(*(rows.column(c).to_pylist() for c in ("chunk", "start", "end", "text")))]
        scores = pa.array([m.ravel() for m in found], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([len(m) for m in found]), scores], ["key", "chunk", "entries", "scores"])


def _borders(rows):
    """Which of the pieces across its borders the segmentation of a whole document has at each chunk."""
    rows = rows.sort_values("chunk")
    steps = [np.asarray(s).reshape(n, -1) for n, s in zip(rows.entries, rows.scores)]
    after = [np.zeros((steps[-1].shape[1], 1))]
    for step in reversed(steps):
        after.append(combine(step, after[-1]))
    entries = [0]
    for step, rest in zip(steps, after[-2::-1]):
        entries.append(int(np.argmax(step[entries[-1]] + rest[:, 0])))
    return rows[["key", "chunk"]].assign(enter=entries[:-1], leave=entries[1:])


def _trace(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    coder = _coder(model)
    for rows in batches:
        ids = []
        for k, start, end, text, enter, leave in zip(*(rows.column(c).to_pylist() for c in ("chunk", "start", "end", "text", "enter", "leave"))):
            a, b = coder.across(text, start)[enter] if k else _START
            found = coder.encode_marked(text[a : coder.across(text, end)[leave][1]])
            ids.append(found[len(coder._alone(text[a:b])) if k else 0 :])  # the piece across the beginning belongs to the chunk before
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(ids, pa.list_(pa.int32()))], ["key", "chunk", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    coder = _coder(model)
    for rows in batches:
        for part in (rows.slice(k, 100) for k in range(0, rows.num_rows, 100)):
            texts = [None if i is None else coder.model.decode(i) for i in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])


def _model(spark, model_file: str):
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", giant: int = 2 * CHUNK, chunk: int = CHUNK) -> DataFrame:
    """``(<id_col>, ids, round_trip)``: each text's piece ids, and whether they decode to the same text.

    The ids are those that the SentencePiece library gives, but for the mark ``▁`` in a text: it is encoded as its
    bytes, as it would come back as a space. Null and empty texts have no ids. Texts of more than ``giant`` characters
    are encoded in chunks of ``chunk`` characters by several tasks, with the same result. Each row is encoded on its
    own, so repeated ids stay apart; a null id is kept.
    """
    model = _model(docs.sparkSession, model_file)
    reach = PieceCoder(model.value).reach
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    large = F.coalesce(F.length("text"), F.lit(0)) > giant
    small = texts.where(~large).mapInArrow(partial(_encode, model=model), "id long, ids array<int>, round_trip boolean")

    giants = texts.where(large).withColumn("key", F.struct("id", F.monotonically_increasing_id().alias("row")))
    giants = giants.select(F.to_json("key", {"ignoreNullFields": "false"}).alias("key"), "text")
    chunks = giants.mapInArrow(partial(_cut, reach=reach, chunk=chunk), "key string, chunk long, start long, end long, text string").repartition("key", "chunk").checkpoint()
    borders = chunks.mapInArrow(partial(_transfers, model=model), "key string, chunk long, entries long, scores array<double>")
    borders = borders.groupBy("key").applyInPandas(_borders, "key string, chunk long, enter long, leave long")
    traced = chunks.join(borders, ["key", "chunk"]).select("key", "chunk", "start", "end", "text", "enter", "leave")
    traced = traced.mapInArrow(partial(_trace, model=model), "key string, chunk long, ids array<int>")
    whole = traced.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))
    whole = whole.mapInArrow(partial(_decode_giant, model=model), "key string, ids array<int>, digest string")
    parts = F.array_sort(F.collect_list(F.struct("chunk", F.col("text").substr((F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")).alias("text"))))
    originals = chunks.groupBy("key").agg(F.sha2(F.array_join(F.transform(parts, lambda c: c["text"]), ""), 256).alias("original"))
    whole = whole.join(originals, "key").select(F.get_json_object("key", "$.id").cast("long").alias("id"), "ids", (F.col("digest") == F.col("original")).alias("round_trip"))
    return small.unionByName(whole).withColumnRenamed("id", id_col)


def _decode_giant(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    import hashlib

    coder = _coder(model)
    for rows in batches:
        digests = [hashlib.sha256(mark(coder.model.decode(i)).encode()).hexdigest() for i in rows.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(digests)], ["key", "ids", "digest"])


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(<id_col>, text)``: the texts of piece ids; null ids give a null text, none an empty one."""
    model = _model(encoded.sparkSession, model_file)
    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(partial(_decode, model=model), "id long, text string").withColumnRenamed("id", id_col)
