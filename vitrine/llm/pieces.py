"""Encoding text with SentencePiece models, as shortest paths through a transducer.

The transducer reads normalised text and writes pieces; characters without a
piece are written as bytes. Each piece costs one. Byte-pair models merge
neighbours in a fixed order, so that only some pieces can stand side by side:
two can if merging their joined text gives the same two again. All other steps
cost infinity, and the path of least cost is the model's own segmentation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from vitrine.llm.words import small_batches

BLANK = "▁"                         # stands for a space in pieces
# Words are remembered up to this many characters in all, then from anew.
_REMEMBERED_CHARS = 1_500_000
# Runs of up to this many characters are searched side by side, longer ones each by itself.
_SHORT_RUN = 64
# Numbers from here on stand for longer beginnings of pieces, those below for single characters.
_LONGER = 0x110000
# Numbers fit into so many bits; the largest of them ends a run.
_BITS = 21
_END = (1 << _BITS) - 1
# So many pairs of pieces are remembered, as a power of two.
_PAIR_BITS = 20
# A run of letters, of digits or of other characters, with the blanks before it.
_RUN = regex.compile(rf"{BLANK}*(?:\p{{L}}+|\p{{Nd}}+|[^\p{{L}}\p{{Nd}}{BLANK}]+)|{BLANK}+")


def check_kind(model: bytes) -> None:
    """Raise unless a model merges pairs, falls back to bytes, and leaves text as it is but for a blank in front."""
    spec = ModelProto.FromString(model)
    trained, text = spec.trainer_spec, spec.normalizer_spec
    if trained.model_type != trained.BPE or not trained.byte_fallback:
        raise ValueError("only byte-pair models with byte fallback can be compiled")
    if (text.precompiled_charsmap or text.remove_extra_whitespaces or not text.add_dummy_prefix
            or not text.escape_whitespaces or trained.treat_whitespace_as_suffix):
        raise ValueError("models that normalise text cannot be compiled")


class PieceTransducer:
    """A byte-pair model with byte fallback, compiled from its file.

    Models that choose pieces in another way, or change characters first, are refused.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        check_kind(model.serialized_model_proto())
        ids = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        self.pieces = {model.id_to_piece(i): i for i in ids if not special[i]}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.texts = [b"" if special[i] else model.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        # Text may be cut between runs only if no piece crosses from one to the next.
        self.runs = all(_RUN.fullmatch(piece) for piece in self.pieces)
        self.longest = max(map(len, self.pieces))
        # Pieces that merging makes from their own text; others are never written.
        self.written = {piece for piece in self.pieces if self._merged(piece) == [piece]}
        # Length of the longest piece that begins with two given characters.
        self.reach = defaultdict(int)
        for piece in self.written:
            self.reach[piece[:2]] = max(self.reach[piece[:2]], len(piece))
        self.adjacent = lru_cache(1 << 14)(self._adjacent)
        self._number_states()
        # Ids already computed: of text behind a blank, under that text, and of other runs.
        self.words: dict[str, bytes] = {}
        self.inner_runs: dict[str, bytes] = {}
        self.remembered = 0

    def _number_states(self) -> None:
        """Lay the transducer out in arrays, so that many runs can pass through it at once.

        A state is what has been read of a piece: a beginning of one or more characters.
        """
        self.names = sorted({piece[:n] for piece in self.written for n in range(2, len(piece) + 1)}, key=len)
        numbers = {name: _LONGER + k for k, name in enumerate(self.names)}
        states = _LONGER + len(self.names)
        self.length = np.ones(states, np.int64)
        self.piece = np.arange(states)                       # the longest piece that a state begins with
        self.shorter = np.full(states, -1)                   # the next shorter one
        self.id = np.full(states, -1, np.int32)
        steps = []
        for name, state in numbers.items():
            begun = numbers.get(name[:-1], ord(name[0]))
            steps.append((begun << _BITS | ord(name[-1]), state))
            self.length[state] = len(name)
            self.shorter[state] = self.piece[begun]
            if name not in self.written:
                self.piece[state] = self.piece[begun]
        self.steps, self.reached = np.array(sorted(steps), np.int64).reshape(-1, 2).T.copy()
        for piece, i in self.pieces.items():
            if len(piece) == 1 or piece in numbers:
                self.id[numbers.get(piece, ord(piece[0]))] = i
        self.pairs = np.full(1 << _PAIR_BITS, -1)            # each with its answer as the last bit

    def _merged(self, text: str) -> list[str]:
        """Merge characters pair by pair, the best score first, then the leftmost."""
        parts = list(text)
        scores = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -math.inf:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            for i in range(max(k - 1, 0), min(k + 1, len(scores))):
                scores[i] = self.scores.get(parts[i] + parts[i + 1], -math.inf)
        return parts

    def _adjacent(self, left: str, right: str) -> bool:
        return self._merged(left + right) == [left, right]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces of least cost for normalised text; single characters need not be pieces.

        Only one path has a finite cost, so that the search may go forward along
        the longest pieces first and stop at the end of the text. A state is a
        position and the piece before it; none is entered twice.
        """
        path, ends, entered = [], [0], set()
        tried = [self.longest]                                 # length of the next piece to try, at each state
        while ends[-1] < len(text):
            start = ends[-1]
            longest = min(tried[-1], self.reach.get(text[start:start + 2], 1), len(text) - start)
            for length in range(longest, 0, -1):
                piece = text[start:start + length]
                if (length == 1 or piece in self.written) and (not path or self.adjacent(path[-1], piece)) \
                        and (start, piece) not in entered:
                    entered.add((start, piece))
                    tried[-1] = length - 1
                    path.append(piece)
                    ends.append(start + length)
                    tried.append(self.longest)
                    break
            else:
                path.pop(), ends.pop(), tried.pop()
        return path

    def _name(self, state: int) -> str:
        return chr(state) if state < _LONGER else self.names[state - _LONGER]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pieces can stand side by side; all can at the start of a run, where ``left`` is -1."""
        pairs = left << _BITS | right
        slots = (pairs * 0x1E3779B97F4A7C15 >> 64 - _PAIR_BITS) & (1 << _PAIR_BITS) - 1
        seen = self.pairs[slots]
        fit = (seen & 1 > 0) | (left < 0)
        new = np.flatnonzero((seen >> 1 != pairs) & (left >= 0))
        if len(new):
            distinct, places = np.unique(pairs[new], return_inverse=True)
            answers = np.array([self._adjacent(self._name(pair >> _BITS), self._name(pair & _END))
                                for pair in distinct.tolist()])
            fit[new] = answers[places]
            self.pairs[slots[new]] = pairs[new] << 1 | fit[new]
        return fit

    def _longest_pieces(self, codes: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each character."""
        states = np.where(codes == _END, 0, codes)
        reading, read = np.flatnonzero(codes != _END), 1
        while len(reading):
            step = states[reading] << _BITS | codes[reading + read]
            k = np.searchsorted(self.steps[:-1], step)
            goes_on = self.steps[k] == step
            reading, read = reading[goes_on], read + 1
            states[reading] = self.reached[k[goes_on]]
        return self.piece[states]

    def shortest_paths(self, runs: list[str]) -> list[bytes]:
        """The ids of many runs, by the search of ``shortest_path`` for all of them side by side.

        Every round tries one piece in each run that has not come to its end.
        """
        lengths = np.array([len(run) for run in runs], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        codes = np.frombuffer("\n".join([*runs, ""]).encode("utf-32-le"), np.int32).astype(np.int64)
        codes[ends] = _END
        longest = self._longest_pieces(codes)
        path = np.full(len(codes), -1)                         # the piece that ends before each character
        at, end = ends - lengths, ends
        piece = longest[at]
        while len(at):
            while len(stuck := np.flatnonzero(piece < 0)):     # no piece is left to try: take the last one back
                here = at[stuck]
                last = path[here]
                path[here] = -1
                at[stuck] = here - self.length[last]
                piece[stuck] = self.shorter[last]
            fit = self._fit(path[at], piece)
            at = at + self.length[piece] * fit
            path[at[fit]] = piece[fit]
            piece = np.where(fit, longest[at], self.shorter[piece])
            going = at < end
            if not going.all():
                at, end, piece = at[going], end[going], piece[going]
        places = np.flatnonzero(path >= 0)
        found = path[places]
        bounds = [0, *np.searchsorted(places, ends, "right").tolist()]
        ids = self.id[found]
        packed = ids.tobytes()
        out = [packed[4 * a:4 * b] for a, b in pairwise(bounds)]
        for k in set((np.searchsorted(bounds, np.flatnonzero(ids < 0), "right") - 1).tolist()):
            out[k] = self._ids([self._name(state) for state in found[bounds[k]:bounds[k + 1]].tolist()])
        return out

    def _ids(self, path: list[str]) -> bytes:
        """The ids of pieces as 32-bit integers; characters without a piece as bytes."""
        ids = []
        for piece in path:
            ids += [self.pieces[piece]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def _memory(self, run: str) -> tuple[dict[str, bytes], str]:
        """Where the ids of a run are remembered, and under which key."""
        return (self.words, run[1:]) if run[0] == BLANK else (self.inner_runs, run)

    def _run(self, run: str) -> bytes:
        """The ids of a run, computed once."""
        known, key = self._memory(run)
        if key not in known:
            known[key] = self._ids(self.shortest_path(run))
            self.remembered += len(run)
        return known[key]

    def _text(self, text: str) -> bytes:
        """The ids of normalised text."""
        return b"".join(map(self._run, _RUN.findall(text))) if self.runs else self._ids(self.shortest_path(text))

    def _learn(self, words: set[str], texts: list[str]) -> None:
        """Remember the ids of all words, and of the short runs of other normalised texts."""
        new = [word for word in words if word not in self.words]
        short = [word for word in new if len(word) < _SHORT_RUN]
        self.words.update(zip(short, self.shortest_paths([BLANK + word for word in short])))
        self.remembered += sum(map(len, short))
        for word in new:
            if len(word) >= _SHORT_RUN:
                self.words[word] = self._text(BLANK + word)
                self.remembered += len(word)
        runs = []
        for run in {run for text in texts for run in _RUN.findall(text)}:
            known, key = self._memory(run)
            if len(run) <= _SHORT_RUN and key not in known:
                runs.append(run)
        for run, ids in zip(runs, self.shortest_paths(runs)):
            known, key = self._memory(run)
            known[key] = ids
            self.remembered += len(run)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of texts, each of which gets a blank in front."""
        if self.remembered > _REMEMBERED_CHARS:
            self.words, self.inner_runs, self.remembered = {}, {}, 0
        # Texts are cut at single blanks where that is enough, others into runs.
        cut = [text.split(" ") if self.runs and text and BLANK not in text else [""] for text in texts]
        cut = [[] if "" in words else words for words in cut]
        whole = [BLANK + text.replace(" ", BLANK) if text and not words else "" for text, words in zip(texts, cut)]
        if self.runs:
            self._learn(set().union(*cut), [text for text in whole if text])
        return [np.frombuffer(b"".join([self.words[word] for word in words]) if words else self._text(text) if text
                              else b"", np.int32) for words, text in zip(cut, whole)]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, which gets a blank in front."""
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the blank in front."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@cache
def transducer(path: str) -> PieceTransducer:
    return PieceTransducer(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Piece ids of a text column by the model file ``model``; none for a null or empty text.

    Spaces are kept as they are, and the text is not normalised otherwise.
    """
    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_all = transducer(model).encode_all
        for texts in small_batches(batches):
            found = encode_all([text or "" for text in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    return encoded(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Texts of a column of piece ids; empty for null. The inverse of ``encode_pieces``.

    Only U+2581, which stands for a space in pieces, comes back as a space.
    """
    @F.arrow_udf(StringType())
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = transducer(model).decode
        for lists in small_batches(batches):
            yield pa.array([decode(x.as_py() or []) for x in lists], pa.string())

    return decoded(ids)
