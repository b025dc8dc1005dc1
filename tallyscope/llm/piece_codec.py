"""Byte-pair encoding and decoding with a sentencepiece model, as vectorised merge rounds.

A text is cut where no piece can reach across (before spaces, around line breaks). All new cuts of
a block of text then merge together: their characters lie in one flat symbol array, and a round
finds each cut's best-ranked pair, joins its occurrences from the left, and drops what is done.
Rounds end when no pair is left. Known cuts are kept for later texts of the same task.

Ids are those of the model's own library, byte fallback included, without begin or end ids. NULL
and empty texts have no ids and decode to an empty text. Repeated rows are encoded alike; columns
other than the id and the text are not read.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyscope.llm.cuts import CutCache
from tallyscope.llm.text import map_documents

MARK = "\u2581"
NO_PAIR = 1 << 40
#: Cuts kept for later texts; with four times as many, a worker takes 100 MB more and a tenth less time.
KEPT_CUTS = 250_000

# Pieces begin with spaces at most, and hold either Latin letters and digits or other characters.
_CUTS = re.compile(r" *(?:[0-9A-Za-zÀ-ɏ]+|[^0-9A-Za-zÀ-ɏ \n]+)|\n| +")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


class PieceCodec:
    """Encoder and decoder for a byte-pair model with byte fallback whose normaliser only marks
    spaces and puts one in front of the text.

    A symbol is a piece's id or, for a character without a piece, its code point plus the number
    of pieces.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = {}
        self.surface: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.surface.append(b"")
            elif model.is_unknown(i):
                self.surface.append(" \u2047 ".encode())
            else:
                if len(_CUTS.findall(piece.replace(MARK, " "))) != 1:
                    raise ValueError(f"a piece reaches across a cut: {piece!r}")
                ids[piece] = i
                self.surface.append(piece.replace(MARK, " ").encode())
        self.names = [str(i) for i in range(self.size)]
        self.spaced = {i for piece, i in ids.items() if piece[0] == MARK}

        def symbol(part: str) -> int | None:
            return ids.get(part, self.size + ord(part) if len(part) == 1 else None)

        self.of_char = np.arange(0x110000) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        scores = sorted({model.get_score(i) for i in ids.values()}, reverse=True)
        place = {score: rank for rank, score in enumerate(scores)}
        pairs = sorted(
            (left << 21 | right, place[model.get_score(i)], i)
            for piece, i in ids.items() for k in range(1, len(piece))
            if (left := symbol(piece[:k])) is not None and (right := symbol(piece[k:])) is not None
        )
        self.pairs, self.ranks, self.joined = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # Occurrences of a pair may join at once unless the joined piece, or an equal score, can
        # come before the next occurrence.
        best = np.full(self.size, NO_PAIR)
        for side in (self.pairs >> 21, self.pairs & (1 << 21) - 1):
            known = side < self.size
            np.minimum.at(best, side[known], self.ranks[known])
        kinds = np.bincount([place[model.get_score(i)] for i in ids.values()])
        self.at_once = np.ones(len(scores) + 1, bool)
        self.at_once[: len(kinds)] = kinds <= 1
        self.at_once[self.ranks[best[self.joined] <= self.ranks]] = False
        self.cache = CutCache(self._merge, KEPT_CUTS)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 21 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, at, NO_PAIR)

    def _merge(self, cuts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all cuts, one after another, and each cut's number of ids."""
        chars = np.frombuffer("".join(cuts).replace(" ", MARK).encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars]
        result, at = symbols.copy(), np.arange(len(symbols))  # where each symbol begins in the text
        result_used = np.ones(len(symbols), bool)
        cut = np.repeat(np.arange(len(cuts)), np.fromiter(map(len, cuts), np.int64, len(cuts)))
        owner = cut
        # The pair that begins at each symbol; the last symbol of a cut has none.
        pair = np.full(len(symbols), NO_PAIR)
        inner = np.flatnonzero(cut[1:] == cut[:-1])
        pair[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], cut[1:] != cut[:-1]]))
            sizes = np.diff(np.append(starts, len(cut)))
            rank = np.where(pair < NO_PAIR, self.ranks[np.minimum(pair, len(self.ranks) - 1)], NO_PAIR)
            least = np.minimum.reduceat(rank, starts)
            open_ = least < NO_PAIR
            hits = np.flatnonzero((rank == np.repeat(least, sizes)) & np.repeat(open_, sizes))
            # Overlapping occurrences: every second one of a row of neighbours, from the left.
            first = np.concatenate([[True], np.diff(hits) > 1]) if len(hits) else np.empty(0, bool)
            run = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
            chosen = (np.arange(len(hits)) - run) % 2 == 0
            alone = np.concatenate([[True], np.diff(cut[hits]) != 0]) if len(hits) else first
            hits = hits[chosen & (self.at_once[rank[hits]] | alone)]
            symbols[hits] = self.joined[pair[hits]]
            result[at[hits]] = symbols[hits]
            result_used[at[hits + 1]] = False
            pair[hits] = pair[hits + 1]  # only tells whether the cut goes on
            keep = np.repeat(open_, sizes)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            changed = place[hits]
            symbols, pair, cut, at = symbols[keep], pair[keep], cut[keep], at[keep]
            near = np.zeros(len(cut) + 1, bool)
            near[changed] = near[changed - 1] = True
            changed = np.flatnonzero(near[:-1])
            last = np.append(cut[1:] != cut[:-1], True)[changed] if len(cut) else np.empty(0, bool)
            pair[changed[last]] = NO_PAIR
            changed = changed[~last]
            pair[changed] = self._rank(symbols[changed], symbols[changed + 1])
        symbols, owner = result[result_used], owner[result_used]
        # Characters without a piece become their bytes.
        odd = np.flatnonzero(symbols >= self.size)
        spelled = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
        width = np.ones(len(symbols), np.int64)
        width[odd] = [len(b) for b in spelled]
        ids = np.repeat(symbols, width)
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.bincount(owner, weights=width, minlength=len(cuts)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin (and end)."""
        return self.cache.ids_of(_CUTS.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join([self.surface[i] for i in ids])
        lead = next((i for i in ids if self.surface[i]), 0)
        if lead in self.spaced:
            text = text[1:]
        return text.decode("utf-8", "each_byte")


@lru_cache(1)
def load_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept by each Python worker."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the ids of each row's text, and the text that they decode to.

    ``model_path`` is read by every task.
    """

    def run(texts: list[bytes]) -> dict:
        codec = load_codec(model_path)
        ids, offsets = codec.encode([t.decode() for t in texts])
        values, bounds = ids.tolist(), offsets.tolist()
        decoded = [codec.decode(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        return {"ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids), "decoded": decoded}

    return map_documents(docs, run, "ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the ids (decimal, comma-joined) and of the
    decoded text, to compare corpora or encoders without keeping their ids."""

    def run(texts: list[bytes]) -> dict:
        codec = load_codec(model_path)
        ids, offsets = codec.encode([t.decode() for t in texts])
        values, bounds = ids.tolist(), offsets.tolist()
        made: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for begin, end in zip(bounds, bounds[1:]):
            own = values[begin:end]
            made["n_tokens"].append(end - begin)
            made["ids_sha256"].append(hashlib.sha256(",".join([codec.names[i] for i in own]).encode()).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(codec.decode(own).encode()).hexdigest())
        return made

    return map_documents(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
