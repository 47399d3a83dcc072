"""Token counts of whole texts by greedy longest match, in time linear in the text.

A vocabulary of byte strings becomes a trie. A node that can't be extended by the next
byte hands over to its *failure link*: the node of what is left once the longest
tokens at its front have been taken off. How many tokens that takes is stored with the
link, so counting needs neither the pieces nor any step back in the text.

Defined results: null and empty texts have 0 tokens; repeated rows are counted each;
other columns of the input play no part.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from crashsift.llm.texts import distinct_words, map_texts, split_words, sum_by_text


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass(frozen=True)
class TokenCounter:
    """The automaton as arrays; node 0 is the root.

    ``edges`` holds ``node * 256 + byte`` in order and ``targets`` the nodes they lead to.
    ``drained`` counts the tokens of all that is pending at a node when a word ends.
    """

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    drained: np.ndarray

    @classmethod
    def build(cls, vocabulary: list[bytes]) -> TokenCounter:
        """Single bytes that the vocabulary lacks are added, so every text can be matched."""
        children: list[dict[int, int]] = [{}]
        tokens = {t for t in vocabulary if t} | {bytes([b]) for b in range(256)}
        ends = set()
        for token in sorted(tokens):
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends.add(node)
        failure, popped, drained = ([0] * len(children) for _ in range(3))
        level = [0]
        while level:  # a node's links lead to shallower nodes, which are complete by then
            below = []
            for node in level:
                for byte, child in children[node].items():
                    below.append(child)
                    if child in ends:
                        failure[child], popped[child] = 0, 1
                    else:
                        at, taken = failure[node], popped[node]
                        while byte not in children[at]:
                            taken, at = taken + popped[at], failure[at]
                        failure[child], popped[child] = children[at][byte], taken
                    drained[child] = popped[child] + drained[failure[child]]
            level = below
        edges = sorted((node * 256 + byte, child) for node, below in enumerate(children) for byte, child in below.items())
        keys, targets = (np.array(x, dtype=np.int64) for x in zip(*edges, strict=True))
        return cls(keys, targets, *(np.array(x, dtype=np.int64) for x in (failure, popped, drained)))

    def _child(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The node that each edge leads to, -1 where there is none."""
        wanted = nodes * 256 + letters
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return np.where(self.edges[at] == wanted, self.targets[at], -1)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; all words advance together, byte by byte."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        active = len(words) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        nodes, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for step, n in enumerate(active):
            letters, rows = data[starts[:n] + step], np.arange(n)
            while len(rows):
                found = self._child(nodes[rows], letters[rows])
                nodes[rows[found >= 0]] = found[found >= 0]
                rows = rows[found < 0]
                counts[rows] += self.popped[nodes[rows]]
                nodes[rows] = self.failure[nodes[rows]]
        out = np.empty_like(counts)
        out[order] = counts + self.drained[nodes]
        return out

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(words, tokens) of each text. Each distinct word, led by a space, is matched once."""
        starts, words = split_words(texts)
        codes, vocabulary = distinct_words(words)
        each = self.count([b" " + w.encode() for w in vocabulary])
        return np.diff(starts), sum_by_text(each[codes], starts)


def count_tokens(docs: DataFrame, counter: TokenCounter, text_col: str = "text") -> DataFrame:
    """(row, found): the rows of ``docs`` with ``found.n_words`` and ``found.n_tokens``."""
    found = StructType().add("n_words", LongType()).add("n_tokens", LongType())
    return map_texts(docs, text_col, found, lambda texts: [pa.array(x) for x in counter.count_texts(texts)])
