"""Packing of tokenized documents into training sequences of one length.

Documents are dealt to windows by Karmarkar-Karp multiway differencing: partial
partitions with opposing imbalances are merged until one is left, whose windows
are nearly equal.  A window over capacity raises the number of windows.  Held
back long documents are then cut to fill what the windows have left.

Packing takes place within each input partition, on a bounded number of tokens
at a time, so nothing is shuffled and memory doesn't grow with the corpus.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow import slices

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: Tokens that are packed together.
GROUP_TOKENS = 500_000
#: Share of a group that is held back to fill gaps.
FILLER_SHARE = 0.15


# Splits a text the way the byte-level tokenizers do before they merge bytes.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextTokenizer:
    """Token ids of texts under a byte-level BPE file.

    In these files a token's id is also its merge rank, so the fast encoder gives
    the same ids as the file's own; texts that name a special token go to the
    latter.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The file writes a byte as a printable character: itself, or the next
        # free one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(shown[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.fast = tiktoken.Encoding("words", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, np.dtype("<u4")).tobytes()


@lru_cache(maxsize=1)
def text_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer for each Python worker, which keeps it from task to task."""
    return TextTokenizer(path)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Item numbers of each window after multiway differencing."""
    heap, members = [], {}
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        members[i] = [[i], *([[]] * (windows - 1))]
        heap.append((-size, i, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        # The fullest windows of one side meet the emptiest of the other.
        loads = left + right[::-1]
        order = np.argsort(-loads, kind="stable")
        mine, other = members.pop(a), members.pop(b)
        members[a] = [mine[k] + other[windows - 1 - k] for k in order]
        loads = loads[order]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), a, loads))
    return members[heap[0][1]] if heap else [[] for _ in range(windows)]


def pack_sizes(sizes: list[int], capacity: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full windows as lists of pieces (item, start, length), and the pieces
    that are left over.  With ``last``, what is left is dealt to windows whose
    lengths are powers of two, and nothing is left over."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    total, held, cut = sum(sizes), 0, 0
    while cut < len(order) and (sizes[order[cut]] > capacity or held < FILLER_SHARE * total):
        held += sizes[order[cut]]
        cut += 1
    filler = deque((i, 0, sizes[i]) for i in order[:cut])
    whole = order[cut:]
    count = 1 + int(1.04 * sum(sizes[i] for i in whole) / capacity)
    dealt: list[list[int]] = []
    while whole:
        dealt = balance([sizes[i] for i in whole], count)
        over = max(sum(sizes[whole[k]] for k in w) for w in dealt)
        if over <= capacity:
            break
        count += max(1, count * (over - capacity) // (4 * capacity))
    open_windows = deque([(whole[k], 0, sizes[whole[k]]) for k in w] for w in dealt)
    full = []
    while open_windows or filler:
        pieces = open_windows.popleft() if open_windows else []
        room = capacity - sum(p[2] for p in pieces)
        while room and (filler or open_windows):
            if not filler:  # a window is given up to fill the others
                filler.extend(open_windows.pop())
                continue
            item, start, length = filler.popleft()
            take = min(room, length)
            pieces.append((item, start, take))
            if take < length:
                filler.appendleft((item, start + take, length - take))
            room -= take
        if room:
            if not last:
                return full, pieces
            return full + _powers_of_two(pieces), []
        full.append(pieces)
    return full, []


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    rest, out = deque(pieces), []
    left = sum(p[2] for p in pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            item, start, length = rest.popleft()
            take = min(room, length)
            out[-1].append((item, start, take))
            if take < length:
                rest.appendleft((item, start + take, length - take))
            room -= take
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    A document's ids are those of its text (null: empty) and then ``end_id``.
    Columns: doc_id, start (its ids before the piece), length, ids (binary,
    little-endian unsigned 32 bits), doc_tokens, sequence_id and offset in the
    sequence.  Sequences hold ``capacity`` tokens, but for a few at the end of
    each partition, whose lengths are powers of two.  Repeated rows are packed
    as often as they occur; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(tokenizer_file)
        end = np.array([end_id], np.dtype("<u4")).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        # Each entry is one piece to pack: id, start, all tokens of its document, ids.
        held: list[tuple] = []
        tokens = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal held, tokens, sequence
            windows, left = pack_sizes([len(h[3]) // 4 for h in held], capacity, last)
            rows = []
            for pieces in windows:
                offset = 0
                for item, start, length in pieces:
                    d, before, all_tokens, ids = held[item]
                    rows.append((d, before + start, length, ids[4 * start : 4 * (start + length)], all_tokens, sequence, offset))
                    offset += length
                sequence += 1
            held = [(held[i][0], held[i][1] + s, held[i][2], held[i][3][4 * s : 4 * (s + n)]) for i, s, n in left]
            tokens = sum(n for _, _, n in left)
            columns = list(zip(*rows)) or [[]] * 7
            kinds = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for part, begin, n in slices(batch.column(1), 1 << 20):
                ids = batch.column(0).slice(begin, n).to_pylist()
                for d, text_ in zip(ids, part.to_pylist()):
                    encoded = tokenizer.encode(text_ or "") + end
                    held.append((d, 0, len(encoded) // 4, encoded))
                    tokens += len(encoded) // 4
                    if tokens >= GROUP_TOKENS:
                        yield flush(False)
        if held:
            yield flush(True)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
