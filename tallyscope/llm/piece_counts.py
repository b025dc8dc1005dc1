"""Word-piece counts by a linear longest-match automaton.

A word is cut greedily: the longest vocabulary entry that starts the word, then the longest
continuation, and so on. The automaton is a trie of the vocabulary in which every node also has a
failure link (where matching goes on once the current entry cannot grow) and the number of pieces
that are finished by following it. Reading a word's bytes once thus gives its number of pieces
without building them. All distinct words of a block of text walk the trie together.

A word that cannot be cut is one unknown piece. NULL and empty texts have none. Repeated rows are
counted alike; columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tallyscope.llm.text import Words, map_documents

#: Start nodes: of a word, and of what follows its first piece.
WORD, REST = 0, 1
STUCK = -1


class PieceAutomaton:
    """``starts`` are the entries that may begin a word, ``rests`` those that may go on."""

    def __init__(self, starts: Iterable[bytes], rests: Iterable[bytes]):
        children: list[dict[int, int]] = [{}, {}]
        final = [False, False]
        for root, entries in ((WORD, starts), (REST, rests)):
            for entry in entries:
                node = root
                for byte in entry:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        final.append(False)
                    node = children[node][byte]
                final[node] = node > REST
        link, popped = [STUCK] * len(children), [0] * len(children)
        layer = [WORD, REST]
        while layer:
            below = []
            for node in layer:
                for byte, child in children[node].items():
                    below.append(child)
                    if final[child]:
                        link[child], popped[child] = REST, 1
                        continue
                    back, count = link[node], popped[node]
                    while back != STUCK and byte not in children[back]:
                        back, count = link[back], count + popped[back]
                    if back != STUCK:
                        link[child], popped[child] = children[back][byte], count
            layer = below
        self.link, self.popped = np.array(link), np.array(popped)
        edges = sorted((node << 8 | byte, child) for node, x in enumerate(children) for byte, child in x.items())
        self.keys, self.targets = (np.array(x, np.int64) for x in zip(*edges, strict=True)) if edges else (
            np.full(1, -1), np.full(1, STUCK))

    def _step(self, nodes: np.ndarray, byte: np.ndarray) -> np.ndarray:
        keys = nodes << 8 | byte
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.targets[at], STUCK)

    def counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of pieces of each word ``data[start:end]``."""
        node, pieces = np.full(len(start), WORD), np.zeros(len(start), np.int64)
        order = np.argsort(start - end, kind="stable")  # longest first: the words still read are a prefix
        lengths = (end - start)[order]
        for k in range(lengths[0] if len(lengths) else 0):
            todo = order[: np.searchsorted(-lengths, -k, side="left")]
            todo = todo[node[todo] != STUCK]
            while len(todo):
                to = self._step(node[todo], data[start[todo] + k].astype(np.int64))
                found = to != STUCK
                node[todo[found]] = to[found]
                todo = todo[~found]
                pieces[todo] += self.popped[node[todo]]
                node[todo] = self.link[node[todo]]
                todo = todo[node[todo] != STUCK]
        todo = np.flatnonzero((node != STUCK) & (node != REST) & (end > start))
        while len(todo):
            pieces[todo] += self.popped[node[todo]]
            node[todo] = self.link[node[todo]]
            todo = todo[(node[todo] != STUCK) & (node[todo] != REST)]
        pieces[node == STUCK] = 1
        return pieces


def sentencepiece_vocabulary(path: str) -> tuple[list[bytes], list[bytes]]:
    """Entries of a sentencepiece model that begin a word (without their mark), and the others."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    mark = "▁"
    return ([p[1:].encode() for p in pieces if p[0] == mark and p[1:].strip(mark)],
            [p.encode() for p in pieces if mark not in p])


def piece_counts(docs: DataFrame, starts: list[bytes], rests: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of each row's whitespace-separated words.

    An entry of ``rests`` may begin a word too if no entry of ``starts`` does better.
    """
    automaton = PieceAutomaton([*starts, *rests], rests)

    def count(texts: list[bytes]) -> dict[str, np.ndarray]:
        words = Words(texts)
        _, first, where = np.unique(words.hashes(), return_index=True, return_inverse=True)
        pieces = automaton.counts(words.data, words.start[first], words.end[first])[where]
        return {"n_words": words.counts,
                "n_pieces": np.bincount(words.doc, weights=pieces, minlength=len(texts)).astype(np.int64)}

    return map_documents(docs, count, "n_words long, n_pieces long")
