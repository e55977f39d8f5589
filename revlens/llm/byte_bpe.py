"""Byte-level BPE as a transducer, and streaming decoding.

Texts are cut into pieces as array operations over all characters of a batch,
and only pieces that are new to the process are encoded.

The merges decide which two tokens may stand next to each other: those whose
boundary no merge would cross before both are complete.  A piece
of text has one split into tokens in which all neighbours may stand together,
and that split is its encoding.

That rule is a finite-state transducer.  It reads a byte at a time; its state
is the set of boundaries from which a token may still grow, and each step
names the one token that would end the encoding there.  New pieces of a batch
of texts go through it side by side, one byte of all of them per step, as
array operations on two fixed tables: how tokens are spelt and which pairs
merge.  Very long pieces go alone: tokens on which all open boundaries agree
are certain and are emitted, so the transducer lags behind its input by a
bounded stretch.  There the deterministic machine is built
only as far as texts need it: a state's successor is worked out the first
time a byte leads there.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm import wordhash

#: How text is cut into pieces before encoding; contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Deterministic states kept per Python process, and remembered pieces; beyond that, both start afresh.
MOST_STATES = 50_000
MOST_PIECES = 300_000
#: Pieces of more bytes are encoded alone; after each such stretch the tokens that are certain by then are emitted.
STRETCH = 512

_NEVER = 1 << 62
_WHITE = 3
#: The start of a piece: no token before it, no byte since.
_START = ((None, b""),)
_BYTES = [bytes((value,)) for value in range(256)]


class _States(dict):
    """Successor of each state (``state << 8 | byte``), worked out when it is first asked for.

    State 0 has read nothing, so a token can only start there.
    """

    def __init__(self, advance: Callable[[tuple, int], tuple]) -> None:
        self.advance = advance
        self.forget_all_but(None)

    def forget_all_but(self, state: int | None) -> int:
        """Start afresh with state 0 and ``state``; returns the latter's new number."""
        kept = self.boundaries[state] if state else _START
        self.clear()
        self.numbers: dict[tuple, int] = {}
        self.boundaries: list[tuple] = []
        #: The token that ends where the state is reached.
        self.last: list[int | None] = []
        self._number(_START)
        return self._number(kept)

    def _number(self, boundaries: tuple) -> int:
        number = self.numbers.setdefault(boundaries, len(self.boundaries))
        if number == len(self.boundaries):
            self.boundaries.append(boundaries)
            self.last.append(boundaries[-1][0])
        return number

    def __missing__(self, key: int) -> int:
        number = self[key] = self._number(self.advance(self.boundaries[key >> 8], key & 255))
        return number


class _Pieces:
    """Numbers distinct pieces in the order they come, and holds the token ids of those encoded so far."""

    def __init__(self) -> None:
        self.clear()

    def __len__(self) -> int:
        return len(self.spelt)

    def clear(self) -> None:
        self.spelt = pa.array([], pa.large_binary())
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def number(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece; new ones get the next numbers."""
        coded = pa.concat_arrays([self.spelt, pieces]).dictionary_encode()
        held, self.spelt = len(self.spelt), coded.dictionary
        return coded.indices.to_numpy()[held:]

    def add(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Token ids of the next pieces without any, and how many each of them has."""
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        self.tokens = np.concatenate([self.tokens, tokens])


class _Table:
    """Looks up many whole numbers at once; -1 for those it does not hold."""

    def __init__(self, entries: dict[int, int]) -> None:
        bits = max(4, (4 * len(entries)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int32)
        keys, values = np.array(list(entries), np.int64), np.array(list(entries.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        there = self.keys[slots]
        values = self.values[slots]
        todo = np.flatnonzero((there != keys) & (there >= 0))
        while len(todo):
            slots[todo] = at = (slots[todo] + 1) & self.last
            there = self.keys[at]
            values[todo] = self.values[at]
            todo = todo[(there != keys[todo]) & (there >= 0)]
        return values


class BytePairTransducer:
    """Encodes pieces of bytes by merge ranks (bytes of a token to its id)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {token: piece for piece, token in ranks.items()}
        self.unfinished = {piece[:end] for piece in ranks for end in range(1, len(piece))}
        size = max(self.bytes_of) + 1
        self.lengths = np.zeros(size, np.int64)
        #: The two tokens whose merge completes each token, and its rank; -1 for single bytes, which no merge makes.
        self.left, self.right, self.made = (np.full(size, -1, np.int64) for _ in range(3))
        #: Tokens that merging their bytes gives; others only stand for a whole piece.
        self.reached = np.zeros(size, bool)
        for token, piece in sorted(self.bytes_of.items()):
            self.lengths[token] = len(piece)
            parts = self._last_merge(token) if len(piece) > 1 else ()
            self.reached[token] = parts is not None and all(part < token and self.reached[part] for part in parts)
            if parts:
                self.left[token], self.right[token], self.made[token] = *parts, token
        self.merges = _Table({
            self.ranks[piece[:cut]] << 32 | self.ranks[piece[cut:]]: token
            for piece, token in ranks.items() for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks
        })
        self.spellings, self.spelling_ids = pa.array(list(ranks), pa.large_binary()), np.array(list(ranks.values()), np.int64)
        self._spell()
        self.may_follow = functools.lru_cache(MOST_STATES)(self._may_follow)
        self.states = _States(self._advance)
        self.pieces = _Pieces()

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``token``; None if merging its bytes never gives it."""
        piece = self.bytes_of[token]
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], token), i) for i in range(len(parts) - 1))
            if rank >= token:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _spell(self) -> None:
        """The machine that spells tokens: from a node and a byte to the next node, and the token complete there."""
        nodes = {b"": 0}
        for piece, token in self.ranks.items():
            if self.reached[token]:
                for end in range(1, len(piece) + 1):
                    nodes.setdefault(piece[:end], len(nodes))
        self.next_node = _Table({nodes[path[:-1]] << 8 | path[-1]: node for path, node in nodes.items() if path})
        self.first_node = np.array([nodes.get(byte, -1) for byte in _BYTES])
        self.grows = np.zeros(len(nodes), bool)
        self.grows[[nodes[path[:-1]] for path in nodes if path]] = True
        complete = (self.ranks.get(path, -1) for path in nodes)
        self.complete = np.fromiter((token if token >= 0 and self.reached[token] else -1 for token in complete), np.int64, len(nodes))

    def _neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge across the boundary comes before those that build the two tokens, for many pairs.

        Goes back in time: the merge made last is undone first, and what then
        meets at the boundary must not merge before it.  Of equal merges the left one comes first.
        """
        fine, todo, before = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), _NEVER)
        while len(todo):
            rank = self.merges[left << 32 | right]
            crossed = (rank >= 0) & (rank < before)
            fine[todo[crossed]] = False
            left_made, right_made = self.made[left], self.made[right]
            more = np.flatnonzero(~crossed & ((left_made >= 0) | (right_made >= 0)))
            todo, left, right, left_made, right_made = todo[more], left[more], right[more], left_made[more], right_made[more]
            undo_right = right_made >= left_made
            before = np.where(undo_right, right_made + 1, left_made)
            left, right = np.where(undo_right, left, self.right[left]), np.where(undo_right, self.left[right], right)
        return fine

    def _may_follow(self, left: int | None, right: int) -> bool:
        """The same for one pair; any token that merging gives may start a piece."""
        if left is None or not self.reached[right]:
            return bool(self.reached[right])
        return bool(self._neighbours(np.array([left]), np.array([right]))[0])

    def _side_by_side(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and how many each piece has."""
        data, offsets = wordhash.text_buffer(pieces)
        sizes, ends = np.diff(offsets), offsets[1:]
        offset = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
        left_over = np.repeat(sizes, sizes) - offset
        # All tokens that the bytes spell, wherever they start.
        starts, tokens = [], []
        at, node, length = np.arange(len(data)), self.first_node[data], 1
        while len(at):
            token = self.complete[node]
            done = np.flatnonzero(token >= 0)
            starts.append(at[done])
            tokens.append(token[done])
            more = np.flatnonzero(self.grows[node] & (left_over[at] > length))
            at = at[more]
            node = self.next_node[node[more] << 8 | data[at + length]].astype(np.int64)
            length += 1
            spelt = np.flatnonzero(node >= 0)
            at, node = at[spelt], node[spelt]
        start, token = np.concatenate([at, *starts]), np.concatenate([node, *tokens])
        # The token that ends the encoding after each byte, for the first bytes of all pieces, then the second ones.
        last = np.full(len(data), -1, np.int64)
        end = start + self.lengths[token] - 1
        step = offset[end].astype(np.int16)
        order = np.argsort(step, kind="stable")
        start, token, end = start[order], token[order], end[order]
        cuts = np.searchsorted(step[order], np.arange(sizes.max(initial=0) + 1))
        for a, b in zip(cuts, cuts[1:]):
            first = offset[start[a:b]] == 0
            last[end[a:b][first]] = token[a:b][first]
            inner = np.flatnonzero(~first) + a
            inner = inner[self._neighbours(last[start[inner] - 1], token[inner])]
            last[end[inner]] = token[inner]
        whole = self._whole(pieces)
        last[ends[whole >= 0] - 1] = whole[whole >= 0]
        # Read backwards from the token that ends each piece.
        used, at, begin = np.zeros(len(data), bool), ends - 1, ends - sizes
        while len(at):
            used[at] = True
            at = at - self.lengths[last[at]]
            at, begin = at[at >= begin], begin[at >= begin]
        return last[used].astype(np.int32), np.diff(np.concatenate([[0], np.cumsum(used)[ends - 1]]))

    def _whole(self, pieces: pa.Array) -> np.ndarray:
        """The token that stands for each whole piece; -1 where there is none."""
        at = pc.index_in(pieces, self.spellings).fill_null(-1).to_numpy()
        return np.where(at >= 0, self.spelling_ids[at], -1)

    def _advance(self, boundaries: tuple, byte: int) -> tuple:
        """Read one more byte: the boundaries from which a token may still grow, the newest being here.

        Each comes with the token that ends there and the bytes since.  Only one token
        can end the encoding of what has been read, so the search stops at the first.
        """
        rank_of, unfinished, last = self.ranks.get, self.unfinished, None
        alive = []
        for before, since in boundaries:
            since += _BYTES[byte]
            if since in unfinished:
                alive.append((before, since))
            if last is None:
                token = rank_of(since)
                if token is not None and self.may_follow(before, token):
                    last = token
        alive.append((last, b""))
        return tuple(alive)

    def encode(self, pieces: Iterable[str]) -> np.ndarray:
        """Token ids of the pieces of a text, one after another."""
        return self.encode_texts([pieces])[0]

    def encode_texts(self, texts: Iterable[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts that are given in pieces, one after another, and how many each text has."""
        rows = [list(pieces) for pieces in texts]
        pieces = pa.array(chain.from_iterable(rows), pa.large_string()).cast(pa.large_binary())
        return self.encode_pieces(pieces, np.cumsum([0, *map(len, rows)]))

    def encode_pieces(self, pieces: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for the pieces of all texts in one array; text i has those from ``first[i]`` to ``first[i + 1]``."""
        known = self.pieces
        if len(known) > MOST_PIECES or len(known.tokens) > 16 * MOST_PIECES:
            known.clear()
        numbers = known.number(pieces)
        self._learn(known.spelt[len(known.ends) - 1 :])
        begin = known.ends[numbers]
        counts = known.ends[numbers + 1] - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        tokens = known.tokens[np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])]
        return tokens, np.diff(ends[first])

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces: long ones alone, those between them side by side."""
        alone = np.flatnonzero(np.diff(wordhash.text_buffer(pieces)[1]) > STRETCH).tolist()
        for a, b in zip([-1, *alone], [*alone, len(pieces)]):
            if b - a > 1:
                self.pieces.add(*self._side_by_side(pieces[a + 1 : b]))
            if b < len(pieces):
                piece = pieces[b].as_py()
                token = self.ranks.get(piece)
                tokens = np.array(self._run(piece) if token is None else [token], np.int32)
                self.pieces.add(tokens, np.array([len(tokens)]))

    def _run(self, piece: bytes) -> tuple[int, ...]:
        steps, tokens, ends, state = self.states, [], [], 0
        for start in range(0, len(piece), STRETCH):
            if start:
                self._emit_certain(steps.boundaries[state], ends, tokens)
            if len(steps.boundaries) > MOST_STATES:
                state = steps.forget_all_but(state)
            for byte in piece[start : start + STRETCH]:
                state = steps[state << 8 | byte]
                ends.append(steps.last[state])
        return (*tokens, *self._path(ends, len(ends)))

    def _path(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to position ``at``, read backwards from the one that ends there."""
        path = []
        while at:
            path.append(ends[at - 1])
            at -= len(self.bytes_of[path[-1]])
        return path[::-1]

    def _emit_certain(self, boundaries: tuple, ends: list[int], tokens: list[int]) -> None:
        """Move the tokens on which all open boundaries agree from ``ends`` to ``tokens``."""
        paths = [self._path(ends, len(ends) - len(since)) for _, since in boundaries]
        certain = os.path.commonprefix(paths)
        tokens += certain
        del ends[: sum(len(self.bytes_of[token]) for token in certain)]


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of every code point: letters, numbers, ``_WHITE`` space, and 0 for the rest."""
    kinds, every = np.zeros(sys.maxunicode + 1, np.uint8), "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, members in enumerate([r"\p{L}+", r"\p{N}+", r"\s+"], 1):
        for run in regex.finditer(members, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces that ``SPLIT_PATTERN`` finds in all texts, and the first piece of each text.

    A piece starts wherever the kind of character changes.  The last character
    of white space before something else is cut off the rest; if it is a space,
    it goes with what follows.
    """
    raw, offsets = wordhash.text_buffer(texts)
    at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    chars = np.frombuffer(str(raw, "utf-8").encode("utf-32-le"), np.uint32)
    kinds = _kinds()[chars]
    opens = np.zeros(len(at), bool)
    opens[np.searchsorted(at, offsets)] = True
    starts = opens.copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]
    before = (kinds[:-1] == _WHITE) & (kinds[1:] != _WHITE) & ~opens[1:-1]
    starts[:-2] |= before
    starts[1:-1] &= ~(before & (chars[:-1] == ord(" ")))
    # Contractions: an apostrophe that starts a piece takes the letters of its ending and no more.
    marks = np.flatnonzero(starts[:-1] & (chars == ord("'")))
    for ending in ["s", "t", "m", "d", "re", "ve", "ll"]:
        found = marks
        for k, letter in enumerate(ending, 1):
            found = found[~opens[found + k]]
            found = found[chars[found + k] == ord(letter)]
        starts[found + 1] = False
        starts[found + len(ending) + 1] = True
    bounds = at[starts]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    return pieces, np.searchsorted(bounds, offsets)


def decoded(tokens: np.ndarray, pieces: np.ndarray, chunk: int = 8192) -> Iterator[str]:
    """Text of a token stream, chunk by chunk; a character cut by a chunk's end comes with the next.

    ``pieces`` holds each token's bytes by id.  Bytes that are no UTF-8 become
    U+FFFD.
    """
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(tokens), chunk):
        yield utf8.decode(b"".join(pieces[tokens[start : start + chunk]]))
    yield utf8.decode(b"", final=True)


def read_ranks(path: str) -> bytes:
    """A rank file (base64 token and id per line); its size is fixed by the vocabulary."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(2)
def _transducer(rank_file: bytes) -> BytePairTransducer:
    """One transducer per vocabulary and Python process, so that what it has learnt is used again."""
    transducer = BytePairTransducer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})
    # The tables hold no reference cycles, so the garbage collector need not walk them again and again.
    gc.freeze()
    gc.set_threshold(500_000, 50, 50)
    return transducer


@functools.lru_cache(2)
def _pieces(rank_file: bytes) -> np.ndarray:
    bytes_of = _transducer(rank_file).bytes_of
    out = np.full(max(bytes_of) + 1, b"", object)
    out[list(bytes_of)] = list(bytes_of.values())
    return out


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text, without special tokens; null and empty texts have none.

    Another ``pattern`` than the usual one is searched for piece by piece, which takes longer.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        transducer, find = _transducer(rank_file), regex.compile(pattern).findall
        # No text has more tokens than bytes; the system gives no memory for the part that is never written.
        tokens, counts, end = np.empty(len(wordhash.text_buffer(texts)[0]), np.int32), [np.zeros(1, np.int64)], 0
        for rows in wordhash.slices(texts):
            if pattern == SPLIT_PATTERN:
                found, each = transducer.encode_pieces(*split(texts[rows]))
            else:
                found, each = transducer.encode_texts(find(value or "") for value in texts[rows].to_pylist())
            tokens[end : end + len(found)] = found
            end += len(found)
            counts.append(each)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(tokens[:end]))

    return encoded(text)


def decode(tokens: Column, rank_file: bytes) -> Column:
    """Text of each row's token ids; null for null."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        pieces = _pieces(rank_file)
        return pa.array([None if ids.values is None else "".join(decoded(ids.values.to_numpy(), pieces)) for ids in lists], pa.string())

    return text(tokens)
