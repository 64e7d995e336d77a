"""Pack tokenized documents into training sequences of several lengths.

Every document becomes token ids and an end id.  Its full windows are sequences
of their own; the rest is routed to the shortest context length that holds it.
Each length is then packed: a rest opens a window of its length, and the gap
behind it is filled from the rests of shorter lengths, the longest that fit
first, cutting the last one where needed.  Windows are therefore full, but for
the last one of a task.  Windows of one length are dealt to step groups that
all hold the same number of tokens.

Packing runs inside the task that tokenizes, so documents are never shuffled and
a task keeps only the tokens of one batch and less than one window of leftovers.

Defined results: a null text counts as an empty one, which is a document of the
end id alone; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridlake.llm.batches import text_chunks
from gridlake.llm.tokens import word_tokenizer

CONTEXT_LENGTHS = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536  # tokens of one step group
TASK_BITS = 36  # sequences and step groups of one task

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context_length int, step_group long, token_bytes binary"
)


class Packer:
    """Places pieces of documents into windows; ``rows`` gathers the placed pieces."""

    def __init__(self, lengths: tuple[int, ...], step_tokens: int, task: int):
        self.lengths = sorted(lengths)
        self.waiting: dict[int, deque] = {w: deque() for w in self.lengths}
        self.held = 0
        self.step_tokens = step_tokens
        self.next_id = task << TASK_BITS
        self.filled = {w: 0 for w in self.lengths}
        self.groups: dict[int, int] = {}
        self.next_group = task << TASK_BITS
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Give full windows their own sequences and let the rest wait."""
        top, start = self.lengths[-1], 0
        while len(ids) - start >= top:
            self._place(top, [(doc_id, start, ids[start : start + top], len(ids))])
            start += top
        if start < len(ids):
            self._wait((doc_id, start, ids[start:], len(ids)))

    def _wait(self, piece: tuple, first: bool = False) -> None:
        line = self.waiting[next(w for w in self.lengths if len(piece[2]) <= w)]
        (line.appendleft if first else line.append)(piece)
        self.held += len(piece[2])

    def _take(self, room: int) -> tuple | None:
        """The next waiting piece for a gap: of the longest length that fits, else a longer one."""
        fitting = [w for w in self.lengths if w <= room][::-1]
        for w in [*fitting, *(w for w in self.lengths if w > room)]:
            if self.waiting[w]:
                piece = self.waiting[w].popleft()
                self.held -= len(piece[2])
                return piece
        return None

    def pack(self, finish: bool = False) -> None:
        """Fill windows from what waits, longest first; ``finish`` places the leftovers too."""
        for window in self.lengths[::-1]:
            while self.waiting[window] and (self.held >= window or finish):
                piece = self.waiting[window].popleft()
                self.held -= len(piece[2])
                pieces, room = [piece], window - len(piece[2])
                while room and (piece := self._take(room)):
                    doc_id, start, ids, total = piece
                    if len(ids) > room:
                        self._wait((doc_id, start + room, ids[room:], total), first=True)
                    pieces.append((doc_id, start, ids[:room], total))
                    room -= len(pieces[-1][2])
                self._place(window, pieces)

    def _place(self, window: int, pieces: list[tuple]) -> None:
        if self.filled[window] % max(1, self.step_tokens // window) == 0:
            self.groups[window] = self.next_group
            self.next_group += 1
        self.filled[window] += 1
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_id, offset, window, self.groups[window], ids.tobytes()))
            offset += len(ids)
        self.next_id += 1


def _packing(definition: str, end_id: int, lengths: tuple[int, ...], step_tokens: int) -> Callable:
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context_length", pa.int32()),
        ("step_group", pa.int64()), ("token_bytes", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        packer = Packer(lengths, step_tokens, TaskContext.get().partitionId())

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[] for _ in schema]
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for chunk in text_chunks(batches, column=1):
            ids, bounds = tokenizer.encode(chunk.column(1), end_id)
            for doc_id, a, b in zip(chunk.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                packer.add(doc_id, ids[a:b])
            packer.pack()
            yield placed()
        packer.pack(finish=True)
        yield placed()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    lengths: tuple[int, ...] = CONTEXT_LENGTHS,
    step_tokens: int = STEP_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces into which documents are cut, with their places and tokens.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space.  Of
    each piece: start and length in its document's tokens, doc_tokens (with the end
    id), sequence_id and offset there, the sequence's context_length and step_group,
    and token_bytes, the ids as little-endian unsigned 32-bit numbers.
    """
    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        _packing(tokenizer, end_id, tuple(lengths), step_tokens), PIECES
    )
