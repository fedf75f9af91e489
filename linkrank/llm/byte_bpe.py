"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut into words by the split pattern that byte-level vocabularies of
this kind are made for. All distinct words of a block of texts form one small
corpus: an inverted index from token pair to word positions is built once,
then every merge is replayed in rank order over all its positions at once and
only the touched neighbours are looked up again. The texts' ids are read off
the merged words. Blocks hold a bounded number of bytes, so memory does not
grow with the table, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.word_hashes import _offsets, _powers, mix, text_slices

#: The split that :func:`word_starts` computes, as a pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 0
_NONE = np.int32(2**31 - 1)
#: Bytes of text whose distinct words are merged together.
BLOCK = 2 << 20


class Merges:
    """A rank file as arrays: the pair of tokens that makes each token, by rank.

    A token can be the union of several pairs; all of them count, since merging
    looks at the bytes that a pair spells.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        ids = {token: i for i, token in enumerate(tokens)}
        self.ids = ids
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ids[t[:i]] << 32 | ids[t[i:]], n)
            for n, t in enumerate(tokens)
            for i in range(1, len(t))
            if t[:i] in ids and t[i:] in ids
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys, self.ranks = np.ascontiguousarray(table[:, 0]), table[:, 1].astype(np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's union, or the largest integer where it is no token."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` rank file in order of rank."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"ranks in {path} have gaps")
    return [token for _, token in pairs]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    kind = np.zeros(0x110000, np.uint8)
    for value, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, every):
            kind[points[match.start()] : points[match.end() - 1] + 1] = value
    kind[0xD800:0xE000] = _OTHER
    return kind


def word_starts(raw: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte positions at which :data:`SPLIT` starts a match, in texts laid end to end.

    ``rows`` holds where each non-empty text starts. White space before
    another character gives its last character away: a plain space to the
    word that follows, any other one as a word of its own.
    """
    kinds = _classes()
    kind = kinds[:128][np.minimum(raw, 127)]
    lead = np.flatnonzero(raw >= 0xC0)
    head = np.ones(len(raw), bool)
    if len(lead):
        size = 2 + (raw[lead] >= 0xE0) + (raw[lead] >= 0xF0)
        point = (raw[lead] & (0x7F >> size)).astype(np.int32)
        for j in (1, 2, 3):
            more = size > j
            point[more] = point[more] << 6 | (raw[lead[more] + j] & 0x3F)
        for j in (0, 1, 2, 3):
            more = size > j
            kind[lead[more] + j] = kinds[point[more]]
            if j:
                head[lead[more] + j] = False
    first = np.zeros(len(raw) + 1, bool)
    first[rows] = True
    first[-1] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # White space right before another character of the same text.
    gap = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:-1])
    after = gap + 1
    while not head[gap].all():
        gap = np.where(head[gap], gap, gap - 1)
    start[gap] = True
    start[after[raw[gap] == 0x20]] = False
    # Contractions count only where an apostrophe begins a word.
    mark = np.flatnonzero((raw == 0x27) & start)
    room = np.append(rows, len(raw))
    room = room[np.searchsorted(room, mark, "right")] - mark
    one, two = (np.where(room > j, raw[np.minimum(mark + j, len(raw) - 1)], 0) for j in (1, 2))
    short = np.isin(one, list(b"stmd"))
    long = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e"))
    long |= (one == ord("l")) & (two == ord("l"))
    for chosen, length in ((short, 2), (long, 3)):
        at = mark[chosen]
        start[at + 1] = False
        start[(at + length)[at + length < len(raw)]] = True
    return np.flatnonzero(start)


def replay(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words together; returns their ids end to end and each word's bounds."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    token = merges.single[np.frombuffer(b"".join(words), np.uint8)]
    n = len(token)
    ends = np.cumsum(length)
    word = np.repeat(np.arange(len(words)), length)
    right, left = np.arange(1, n + 1), np.arange(-1, n - 1)
    right[ends - 1], left[ends - length] = -1, -1
    rank = np.full(n, _NONE, np.int32)
    open_ = np.flatnonzero(right >= 0)
    rank[open_] = merges.lookup(token[open_], token[open_ + 1])
    found = np.flatnonzero(rank != _NONE)
    order = found[np.argsort(rank[found], kind="stable")]
    ranks, cuts = np.unique(rank[order], return_index=True)
    index: dict[int, list[int]] = defaultdict(list)
    built = dict(zip(ranks.tolist(), np.split(order, cuts[1:]), strict=True)) if len(ranks) else {}
    heap = ranks.tolist()
    while heap:
        now = heapq.heappop(heap)
        at = built.pop(now, None)
        if more := index.pop(now, None):
            more = np.array(more)
            at = np.unique(more if at is None else np.concatenate([at, more]))
        if at is None:
            continue
        at = at[rank[at] == now]
        if len(at) > 1:
            # In one word the leftmost pair merges first; it may change the next.
            same = word[at[1:]] == word[at[:-1]]
            if same.any():
                index[now].extend(at[1:][same].tolist())
                heapq.heappush(heap, now)
                at = at[np.concatenate([[True], ~same])]
        gone = right[at]
        after, before = right[gone], left[at]
        token[at], token[gone], rank[gone] = now, -1, _NONE
        right[at] = after
        rank[at] = _NONE
        here = after >= 0
        left[after[here]] = at[here]
        rank[at[here]] = merges.lookup(token[at[here]], token[after[here]])
        there = before >= 0
        rank[before[there]] = merges.lookup(token[before[there]], token[at[there]])
        touched = np.concatenate([at[here], before[there]])
        fresh = rank[touched]
        real = fresh != _NONE
        for r, position in zip(fresh[real].tolist(), touched[real].tolist(), strict=True):
            if r not in index and r not in built:
                heapq.heappush(heap, r)
            index[r].append(position)
    kept = token >= 0
    return token[kept], np.concatenate([[0], np.cumsum(np.bincount(word[kept], minlength=len(words)))])


_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def encode_column(column: pa.Array, merges: Merges) -> pa.Array:
    """Token ids of every text as little-endian unsigned 32-bit integers."""
    offsets = _offsets(column)
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([b""] * len(column), pa.large_binary())
    raw = np.frombuffer(column.buffers()[2], np.uint8)[base : base + size]
    rows = offsets[:-1][offsets[1:] > offsets[:-1]] - base
    starts = word_starts(raw, rows)
    lengths = np.diff(starts, append=size)
    hashes = _hash_spans(raw, starts)
    _, first, which = np.unique(hashes ^ mix(lengths.astype(np.uint64)), return_index=True, return_inverse=True)
    data = raw.tobytes()
    words = [data[s : s + n] for s, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)]
    ids, bounds = replay(words, merges)
    # A word that is a token as a whole stays one, whatever merging makes of it.
    counts = np.diff(bounds)
    for w in np.flatnonzero((counts > 1) & (lengths[first] <= max(map(len, merges.tokens)))).tolist():
        if (whole := merges.ids.get(words[w])) is not None:
            ids[bounds[w]], counts[w] = whole, 1
    per_word = counts[which]
    ends = np.cumsum(per_word)
    source = np.repeat(bounds[which] - (ends - per_word), per_word)
    source += np.arange(len(source))
    out = ids[source].astype("<u4")
    text_ends = np.concatenate([[0], ends])[np.searchsorted(starts, offsets - base)] * 4
    return pa.Array.from_buffers(
        pa.large_binary(), len(column), [None, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(out)]
    )


def _hash_spans(raw: np.ndarray, starts: np.ndarray, piece: int = 1 << 20) -> np.ndarray:
    """Hash of each span between neighbouring starts, in pieces of bounded size."""
    out, at = [], 0
    while at < len(starts):
        stop = max(int(np.searchsorted(starts, starts[at] + piece)), at + 1)
        begin, end = starts[at], starts[stop] if stop < len(starts) else len(raw)
        powers, inverse = _powers(max(piece, 1 << (int(end - begin) - 1).bit_length()))
        where = starts[at:stop] - begin
        out.append(np.add.reduceat(_VALUES[raw[begin:end]] * powers[: end - begin], where) * inverse[where])
        at = stop
    return mix(np.concatenate(out))


def decode_column(column: pa.Array, tokens: np.ndarray) -> pa.Array:
    """The bytes that each row's ids spell."""
    texts = [b"".join(tokens[np.frombuffer(x, "<u4")].tolist()) if x else b"" for x in column.to_pylist()]
    return pa.array(texts, pa.binary())


def encode(
    docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Add the token ids of each whole text as a binary column.

    With ``decoded``, a column of that name holds the bytes that the ids spell,
    as :func:`decode` gives them, from the same pass over the texts.

    The ids are little-endian unsigned 32-bit integers, four bytes each, equal
    to what the vocabulary's own library gives without special tokens. A null
    or empty text has no ids. All other columns are kept; one already named
    ``ids`` or ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    new = [c for c in (ids, decoded) if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(shared)
        tokens = np.array(merges.tokens, object)
        for batch in batches:
            rest = batch.drop_columns(new)
            for start, part in text_slices(batch.column(text), BLOCK):
                coded = encode_column(part, merges).cast(pa.binary())
                rows = rest.slice(start, len(part)).append_column(ids, coded)
                yield rows.append_column(decoded, decode_column(coded, tokens)) if decoded else rows

    plain = docs.select(*[c for c in docs.columns if c not in new], *[F.lit(None).cast("binary").alias(c) for c in new])
    return plain.mapInArrow(run, plain.schema)


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids spell; null ids give no bytes.

    The bytes of one whole text are its UTF-8 form; ``cast`` them to a string
    to read them. A column already named ``data`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array(shared.value, object)
        for batch in batches:
            yield batch.drop_columns([data]).append_column(data, decode_column(batch.column(ids), tokens))

    plain = docs.withColumn(data, F.lit(None).cast("binary"))
    plain = plain.select(*[c for c in plain.columns if c != data], data)
    return plain.mapInArrow(run, plain.schema)


_PREPARED: dict[int, Merges] = {}


def _merges(shared) -> Merges:
    """The merge table of a broadcast vocabulary, built once in a Python worker."""
    key = hash(tuple(shared.value))
    if key not in _PREPARED:
        _PREPARED.clear()
        _PREPARED[key] = Merges(shared.value)
    return _PREPARED[key]
