"""Packs tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and one shorter
first piece; everything else stays in one piece.  Packing the pieces is bin
packing, done by the linear grouping scheme: long pieces are sorted and cut
into groups of equal size, each group is rounded up to its longest piece, and
with so few distinct lengths good fillings can be searched for and used many
times over.  Actual pieces then take the places of the rounded ones, and
short pieces go where they fit best.

Each task packs a batch of pieces of its own, lengths only.  A batch wastes
at most a few sequences, so batches of some ten thousand pieces cost next to
nothing against one packing of everything and can be spread over any number
of executors.
"""

from __future__ import annotations

import functools
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage

# White space and what follows it up to the next white space.  U+001C to U+001F are none to the tokenizer.
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
LONGEST_KEPT = 40


@functools.cache
def text_encoder(path: str) -> Callable[[str], list[int]]:
    """Function from a text to its ids, for a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file.

    The text of a special token, such as an end mark, gets that token's id.
    Byte-level tokens never run on from other characters into white space, so
    texts are encoded stretch by stretch, and the ids of short stretches are
    kept for when they come again.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(stretch: str) -> list[int]:
        return tokenizer.encode(stretch, add_special_tokens=False).ids

    kept = functools.lru_cache(maxsize=250_000)(encode)

    def encode_text(text: str) -> list[int]:
        ids: list[int] = []
        for stretch in STRETCH.findall(text):
            ids += kept(stretch) if len(stretch) <= LONGEST_KEPT else encode(stretch)
        return ids

    return encode_text


def token_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the pieces of every document.

    A document's ids end with ``end_id``; a null or empty text has only that.
    ``start`` is the number of the document's ids before the piece, and
    ``ids_crc32`` the CRC-32 of its ids as little-endian 32-bit numbers.
    ``with_ids`` adds the ids themselves.  The tokenizer file must be
    readable on every executor.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    own = ids[start:end]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), *([own.astype("i4")] if with_ids else [])))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, columns)


def _fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """Counts of each size, within what is left of them, whose sum comes closest to ``room``."""
    used_at: list[np.ndarray] = []
    reach = np.zeros(room + 1, dtype=bool)
    reach[0] = True
    for size, count in zip(sizes, counts, strict=True):
        used = np.where(reach, 0, -1).astype("i4")
        for n in range(1, min(count, room // size) + 1):
            new = np.flatnonzero(used[: room + 1 - size] == n - 1) + size
            new = new[used[new] < 0]
            if not len(new):
                break
            used[new] = n
        used_at.append(used)
        reach = used >= 0
    at = int(np.flatnonzero(reach)[-1])
    taken = [0] * len(sizes)
    for k in range(len(sizes) - 1, -1, -1):
        taken[k] = int(used_at[k][at])
        at -= taken[k] * sizes[k]
    return taken


def pack_lengths(lengths: np.ndarray, capacity: int, groups: int = 192, short: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; pieces up to ``short`` of the capacity are fitted last."""
    order = np.argsort(-lengths, kind="stable")
    n_long = int((lengths > short * capacity).sum())
    starts = np.unique(np.linspace(0, n_long, min(groups, n_long) + 1).astype(int))
    members = [list(order[a:b][::-1]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    sizes = [int(lengths[m[-1]]) for m in members]
    sequences: list[list[int]] = []
    first = 0
    while first < len(members):
        if not members[first]:
            first += 1
            continue
        # The longest piece left is the hardest to place: fill up around it.
        left = [len(m) for m in members[first:]]
        left[0] -= 1
        filling = _fullest(sizes[first:], left, capacity - sizes[first])
        filling[0] += 1
        left[0] += 1
        times = min(n // k for n, k in zip(left, filling, strict=True) if k)
        for _ in range(times):
            sequences.append([members[first + g].pop() for g, k in enumerate(filling) for _ in range(k)])
    room = sorted((capacity - int(lengths[s].sum()), k) for k, s in enumerate(sequences))
    for piece in order[n_long:]:
        size = int(lengths[piece])
        at = bisect_left(room, (size, -1))
        if at == len(room):
            sequences.append([])
            space, k = capacity, len(sequences) - 1
        else:
            space, k = room.pop(at)
        sequences[k].append(piece)
        insort(room, (space - size, k))
    sequence, offset = np.empty(len(lengths), dtype="i8"), np.empty(len(lengths), dtype="i8")
    for k, pieces in enumerate(sequences):
        sequence[pieces] = k
        offset[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, pieces_per_batch: int = 50_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie side by side from offset 0.  Rows are dealt
    over batches by their place in the input, so copies of one document
    spread like any others.
    """
    dealt = cut_lineage(pieces).withColumn("_row", F.monotonically_increasing_id())
    batches = max(1, round(dealt.count() / pieces_per_batch))
    dealt = dealt.withColumn("_batch", F.pmod(F.xxhash64("_row"), F.lit(batches)))

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("_row")
        sequence, offset = pack_lengths(batch["length"].to_numpy(), capacity)
        return batch.assign(sequence_id=sequence * batches + batch["_batch"], offset=offset).drop(columns=["_row", "_batch"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return dealt.groupBy("_batch").applyInPandas(pack, ", ".join([*columns, "sequence_id long", "offset long"]))
