"""Adaptive context-mixing range coder for token ids.

A stream is cut into blocks that are coded independently. Each id is predicted
by the id that last followed the two before it in the block, by the one that
most often follows the one before it in the stream, and by how often ids occur
in the stream. How often each prediction was right in the same situation
decides its share of the code range; shares are set anew every few ids. What is
known of the whole stream comes after the blocks. All blocks of a stream are
decoded together, one id at a time, as numpy arrays. The encoder knows all ids,
so it finds the predictions by sorting and only narrows the ranges id by id.
Ranges are whole numbers below 2**53, which doubles hold exactly, so every
machine decodes the same ids.
"""

from __future__ import annotations

import zlib

import numpy as np

#: The code range of one id is divided into 2**26 parts.
PARTS = 1 << 26
#: Ids must be smaller, so that each one of a stream has a part of the range.
MOST_IDS = 1 << 20
#: Blocks can't be longer, so that positions in a group of them fit the keys they are sorted by.
MOST_BLOCK_IDS = 1 << 14
#: Shares are set anew after so many ids, and more often in the first ones.
CHUNK = 128
#: Blocks whose predictions the encoder finds at a time, so that they fit the processor's cache.
GROUP = 64
#: Situations of a block: how sure the two predicted ids are (0 to 3 each), and whether they are the same.
CASES = 32
#: The code's first 48 bits lie in the first range; one that is narrower than the least takes in a word of 16 bits more.
_FIRST, _LEAST, _WORD, _KEPT = 2.0**48, 2.0**36, 2.0**16, 2.0**32
_MIX = 2654435761


def _bounds(size: int) -> list[int]:
    """The steps at which shares are set anew, from 0 to ``size``."""
    return [*(s for s in (0, 16, 32, 64) if s < size), *range(CHUNK, size, CHUNK), size]


class _Stream:
    """What is known of a whole stream: each id's slots by how often it occurs, and its most common follower."""

    def __init__(self, slots: np.ndarray, followers: np.ndarray):
        self.size, self.followers = slots.astype(np.float64), followers
        ends = np.cumsum(slots, dtype=np.int64)
        self.first, self.total = (ends - slots).astype(np.float64), int(ends[-1])
        self.ids = np.repeat(np.arange(len(slots), dtype=np.int32), slots)

    @classmethod
    def of(cls, ids: np.ndarray, vocabulary: int) -> _Stream:
        n = np.bincount(ids, minlength=vocabulary)
        some = np.flatnonzero(n)
        total = min(MOST_IDS, 1 << max(16, int(2 * len(some) - 1).bit_length()))
        slots = np.zeros(vocabulary, np.int32)
        slots[some] = np.diff(np.cumsum(n[some]) * (total - len(some)) // len(ids), prepend=0) + 1
        pairs = np.sort((ids[:-1].astype(np.int64) << 20) | ids[1:])
        # A follower is stored as id * 4 + how sure it is (0 to 3); the id after the vocabulary's last stands for none.
        followers = np.full(vocabulary + 1, vocabulary * 4, np.int32)
        if len(pairs):
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            times, pairs = np.diff(first, append=len(pairs)), pairs[first]
            before = pairs >> 20
            begin = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
            most = np.maximum.reduceat((times << 20) | (pairs & (MOST_IDS - 1)), begin)
            before, times = before[begin], most >> 20
            often = times > 1
            sure = np.minimum(4 * times // n[before], 3)
            followers[before[often]] = ((most & (MOST_IDS - 1)) * 4 + sure)[often]
        return cls(slots, followers)

    def stored(self) -> bytes:
        """Both tables, after their CRC-32."""
        data = zlib.compress(self.size.astype("<i4").tobytes() + self.followers.astype("<i4").tobytes(), 1)
        return zlib.crc32(data).to_bytes(4, "big") + data

    @classmethod
    def read(cls, stored: bytes, vocabulary: int) -> _Stream:
        if zlib.crc32(stored[4:]) != int.from_bytes(stored[:4], "big"):
            raise ValueError("what is known of the whole stream is damaged")
        known = np.frombuffer(zlib.decompress(stored[4:]), "<i4").astype(np.int32)
        return cls(known[:vocabulary], known[vocabulary:])


class _Shares:
    """What each predictor gets of the range, by predictor, block and situation."""

    def __init__(self, blocks: int, slots: int):
        self.cases, self.slots = blocks * CASES, slots
        # How often each predictor was right: two ids, one id, frequency.
        self.right = np.repeat(np.array([1.0, 1.0, 4.0]), self.cases).reshape(3, -1)
        # Where its share begins, and how long it is; for frequency, the length of one slot.
        self.start, self.length = np.zeros((2, 3, self.cases))

    def set(self) -> None:
        two, one, often = self.right
        total = two + one + often
        unit = np.floor(PARTS / (total * (33 / 32) + 1))  # leaves frequency a 33rd at least, so that every slot has a part
        np.multiply(two, unit, out=self.length[0])
        np.multiply(one, unit, out=self.length[1])
        self.start[1] = self.length[0]
        np.add(self.length[0], self.length[1], out=self.start[2])
        np.floor((PARTS - self.start[2]) * (1 / self.slots), out=self.length[2])

    def learn(self, shares: np.ndarray) -> None:
        self.right += 2 * np.bincount(shares.ravel(), minlength=self.right.size).reshape(3, -1)


def _room(size: int) -> int:
    """How many followers of two ids a block remembers: about one for two ids, so that those of all blocks fit the cache."""
    return 1 << max(4, min(12, int(size - 1).bit_length() - 1))


def _followers(place: np.ndarray, ids: np.ndarray, room: int, unknown: int) -> np.ndarray:
    """What stands at each id's place when it comes; all arrays are blocks by steps.

    That is the id that came there last, times 4, plus how often it came in a row (up to 3).
    """
    each = np.arange(ids.size)
    keys = ((np.arange(len(ids))[:, None] * room + place) << 32).ravel() + each
    keys.sort()
    order = keys & (2**32 - 1)
    keys >>= 32
    came = ids.ravel()[order]
    other = keys[1:] != keys[:-1]
    run = np.append(True, other | (came[1:] != came[:-1]))
    first = np.flatnonzero(run)
    times = each - np.repeat(first, np.diff(first, append=len(each)))
    held = came * 4 + np.minimum(times + 1, 3)
    held[:-1][other] = unknown
    found = np.empty(ids.size, np.int64)
    found[order[1:]] = held[:-1]
    found[order[0]] = unknown
    return found.reshape(ids.shape)


def _ranges(ids: np.ndarray, stream: _Stream, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every id's part of the range; all arrays are blocks by steps."""
    blocks, size = ids.shape
    room = _room(size)
    past = np.concatenate([np.full((blocks, 2), vocabulary), ids[:, :-1]], axis=1)
    mixed = past * _MIX
    two = _followers(((mixed[:, 1:] ^ (mixed[:, :-1] >> 3)) >> 19) & (room - 1), ids, room, vocabulary * 4)
    one = stream.followers.take(past[:, 1:])
    share = np.arange(blocks)[:, None] * CASES + (two & 3) * 4 + (one & 3)
    two >>= 2
    one >>= 2
    share += (one == two) * 16
    wrong = two != ids
    shares = _Shares(blocks, stream.total)
    share += wrong * (1 + (one != ids)) * shares.cases
    starts, lengths = np.empty(ids.shape), np.empty(ids.shape)
    bounds = _bounds(size)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        shares.set()
        now = share[:, begin:end]
        starts[:, begin:end], lengths[:, begin:end] = shares.start.ravel().take(now), shares.length.ravel().take(now)
        shares.learn(now)
    some = np.flatnonzero(share >= 2 * shares.cases)
    starts, lengths, now = starts.ravel(), lengths.ravel(), ids.ravel()[some]
    slot = lengths[some]
    starts[some] += stream.first[now] * slot
    lengths[some] = stream.size[now] * slot
    return starts.reshape(ids.shape), lengths.reshape(ids.shape)


def encode(ids: np.ndarray, vocabulary: int, block_ids: int = 2048) -> list[bytes]:
    """The ids as coded blocks of ``block_ids`` ids, and what is known of the whole stream.

    The last block may hold fewer ids. Each begins with its CRC-32.
    """
    if not 0 < vocabulary <= MOST_IDS or (len(ids) and int(ids.max()) >= vocabulary):
        raise ValueError("ids must lie below the vocabulary's size, and that at or below 2**20")
    if block_ids > MOST_BLOCK_IDS:
        raise ValueError("a block can hold 2**14 ids at most")
    size = min(block_ids, len(ids))
    if not size:
        return []
    stream = _Stream.of(ids, vocabulary)
    blocks = -(-len(ids) // size)
    table = np.zeros(blocks * size, np.int64)
    table[: len(ids)] = ids
    table[len(ids) :] = ids[-1]
    table = table.reshape(blocks, size)
    starts, lengths = np.empty((2, size, blocks), np.int32)
    for first in range(0, blocks, GROUP):
        some = slice(first, first + GROUP)
        start, length = _ranges(table[some], stream, vocabulary)
        starts[:, some], lengths[:, some] = start.T, length.T
    low, width = np.zeros(blocks), np.full(blocks, _FIRST)
    # A word's upper half counts what is carried from it into the one before.
    # Words are kept side by side, those of all blocks at the same place.
    row = np.arange(blocks)
    words, used = np.zeros((2 * size + 4) * blocks, np.uint32), row.copy()
    for start, length in zip(starts, lengths):
        part = np.floor(width * (1 / PARTS))
        low += part * start
        np.multiply(part, length, out=width)
        while True:
            narrow = width < _LEAST
            if not narrow.any():
                break
            top = np.floor(low * (1 / _KEPT))
            words[used] = top  # where the range isn't narrow, the next word is written over it
            used += narrow * blocks
            low -= top * (narrow * _KEPT)
            wider = narrow * (_WORD - 1) + 1
            low *= wider
            width *= wider
    for _ in range(3):
        top = np.floor(low * (1 / _KEPT))
        words[used] = top
        low = (low - top * _KEPT) * _WORD
        used += blocks
    words = words[: used.max()]
    while len(over := np.flatnonzero(words >> 16)):
        carried = words[over] >> 16
        words[over] &= 65535
        words[over - blocks] += carried
    words = np.append(words, np.zeros(-len(words) % blocks, np.uint32)).reshape(-1, blocks)
    coded, words, used = [], words.T.astype(">u2", order="C"), used // blocks
    for block in range(blocks):
        check = zlib.crc32(ids[block * size : (block + 1) * size].astype("<u4").tobytes())
        coded.append(check.to_bytes(4, "big") + words[block, : used[block]].tobytes())
    return [*coded, stream.stored()]


def decode(coded: list[bytes], count: int, vocabulary: int, block_ids: int = 2048) -> np.ndarray:
    """The ``count`` ids of a stream; raises ValueError for a damaged block."""
    size, blocks = min(block_ids, count), max(0, len(coded) - 1)
    if blocks != (-(-count // size) if size else 0):
        raise ValueError("the number of blocks doesn't fit the number of ids")
    if not size:
        return np.zeros(0, np.uint32)
    stream = _Stream.read(coded[-1], vocabulary)
    words = np.zeros((blocks, max(map(len, coded[:-1])) // 2 + 2))
    for block, data in enumerate(coded[:-1]):
        body = np.frombuffer(data, ">u2", offset=4)
        words[block, : len(body)] = body
    words = words.T.ravel()  # side by side, those of all blocks at the same place
    row, room = np.arange(blocks), _room(size)
    ahead, width, used = (words[row] * _WORD + words[row + blocks]) * _WORD + words[row + 2 * blocks], np.full(blocks, _FIRST), row + 3 * blocks
    base, cases = row * room, row * CASES
    after = np.full(blocks * room, vocabulary * 4, np.int32)
    last = np.full(blocks, vocabulary)
    before = last * _MIX
    ids, shared = np.empty((size, blocks), np.int32), np.empty((CHUNK, blocks), np.int64)
    shares, bounds = _Shares(blocks, stream.total), _bounds(size)
    starts, lengths, all_cases = shares.start.reshape(-1), shares.length.reshape(-1), shares.cases
    for begin, end in zip(bounds[:-1], bounds[1:]):
        shares.set()
        for step in range(end - begin):
            mixed = last * _MIX
            place = (((mixed ^ (before >> 3)) >> 19) & (room - 1)) + base
            before = mixed
            two, one = after.take(place), stream.followers.take(last)
            sure = two & 3
            share = cases + (sure * 4 + (one & 3))
            two >>= 2
            one >>= 2
            share += (two == one) * 16
            part = np.floor(width * (1 / PARTS))
            at = np.minimum(np.floor(ahead / part), PARTS - 1)
            second = at >= starts[all_cases:].take(share)
            rare = at >= starts[2 * all_cases :].take(share)
            share += np.add(second, rare, dtype=np.int64) * all_cases
            shared[step] = share
            now = two + (one - two) * second
            start, length = starts.take(share), lengths.take(share)
            some = np.flatnonzero(rare)
            if len(some):
                origin, slot = start[some], length[some]
                which = np.minimum((at[some] - origin) / slot, stream.total - 1).astype(np.int64)
                new = stream.ids.take(which)
                now[some] = new
                start[some] = origin + stream.first.take(new) * slot
                length[some] = stream.size.take(new) * slot
            ahead -= part * start
            np.multiply(part, length, out=width)
            while True:
                narrow = np.flatnonzero(width < _LEAST)
                if not len(narrow):
                    break
                next_word = used[narrow]
                width[narrow] *= _WORD
                ahead[narrow] = ahead[narrow] * _WORD + words.take(next_word, mode="clip")
                used[narrow] = next_word + blocks
            ids[begin + step] = now
            after[place] = now * 4 + (np.minimum(sure, 2) * (two == now) + 1)
            last = now.astype(np.int64)
        shares.learn(shared[: end - begin])
    found = ids.T.reshape(-1)[:count].astype("<u4")
    for block, data in enumerate(coded[:-1]):
        if zlib.crc32(found[block * size : (block + 1) * size].tobytes()) != int.from_bytes(data[:4], "big"):
            raise ValueError(f"block {block} is damaged")
    return found
