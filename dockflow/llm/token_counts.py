"""Word-piece counts by greedy longest match, without building the pieces."""

from __future__ import annotations

import functools
import json
import unicodedata
from collections import deque
from collections.abc import Iterable

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.memo import Memo

SYMBOLS = 256


class LongestMatch:
    """A trie of pieces with failure links that counts greedy word pieces in one pass.

    ``pieces`` are pairs (bytes, whether the piece ends its word; otherwise
    more of the word must follow).  The longest piece that fits is taken again
    and again from the left.  When a node has no edge for the next byte, its
    failure link leads to the node reached after popping the pieces that are
    certain by then, and ``popped`` says how many those are; so each byte is
    read once.  What is left at the word's end is looked up by its node.
    """

    def __init__(self, pieces: Iterable[tuple[bytes, bool]]):
        self.edges: dict[int, int] = {}
        self.spelled = [b""]
        self.inner: set[bytes] = set()
        self.last: set[bytes] = set()
        children: list[list[int]] = [[]]
        for piece, ends_word in pieces:
            if not piece:
                continue
            (self.last if ends_word else self.inner).add(piece)
            node = 0
            for symbol in piece:
                key = node * SYMBOLS + symbol
                if key not in self.edges:
                    self.edges[key] = len(children)
                    children[node].append(len(children))
                    children.append([])
                    self.spelled.append(self.spelled[node] + bytes([symbol]))
                node = self.edges[key]
        self.failure = [-1] * len(children)
        self.popped = [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for node in children[parent]:
                queue.append(node)
                if self.spelled[node] in self.inner:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                symbol, state, popped = self.spelled[node][-1], self.failure[parent], self.popped[parent]
                while state >= 0 and state * SYMBOLS + symbol not in self.edges:
                    popped += self.popped[state]
                    state = self.failure[state]
                if state >= 0:
                    self.failure[node] = self.edges[state * SYMBOLS + symbol]
                    self.popped[node] = popped
        self.ending = Memo(self._at_end, limit=len(children))

    def _at_end(self, node: int) -> int:
        """Pieces of a node's own bytes as the end of a word; 0 if the pieces cannot spell them."""
        left = self.spelled[node]
        if left in self.last:
            return 1
        cut = next((n for n in range(len(left) - 1, 0, -1) if left[:n] in self.inner), 0)
        rest = self._pieces(left[cut:]) if cut else 0
        return rest and rest + 1

    def _pieces(self, word: bytes) -> int:
        edges, failure, popped = self.edges, self.failure, self.popped
        node = total = 0
        for symbol in word:
            while (key := node * SYMBOLS + symbol) not in edges:
                if failure[node] < 0:
                    return 0
                total += popped[node]
                node = failure[node]
            node = edges[key]
        ending = self.ending[node]
        return ending and total + ending

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the pieces cannot spell counts as one unknown token."""
        return self._pieces(word) or (1 if word else 0)


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_word_pieces(tokenizer_file: str) -> tuple[list[tuple[bytes, bool]], str]:
    """Pieces and word pattern of a byte-level tokenizer file with word-end marks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    suffix, byte_of = spec["model"]["end_of_word_suffix"], printable_bytes()
    special = {token["content"] for token in spec["added_tokens"]}
    pieces = [(bytes(byte_of[c] for c in piece.removesuffix(suffix)), piece.endswith(suffix))
              for piece in spec["model"]["vocab"] if piece not in special]
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return pieces, split["pattern"]["Regex"]


@functools.cache
def _counter(tokenizer_file: str) -> Memo:
    """Per worker: counts of white-space separated runs of text."""
    pieces, pattern = read_word_pieces(tokenizer_file)
    matcher, words = LongestMatch(pieces), regex.compile(pattern)

    def count(run: bytes) -> int:
        text = unicodedata.normalize("NFC", run.decode()).lower()
        return sum(matcher.count(word.encode()) for word in words.findall(text))

    return Memo(count)


def n_word_pieces(text: Column, tokenizer_file: str) -> Column:
    """Greedy word pieces of a text column (NULL and blank texts: 0).

    Texts are lower-cased and cut into words by the tokenizer file's own
    pattern.  Every worker opens ``tokenizer_file`` under that path.
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        memo = _counter(tokenizer_file)
        return pd.Series([sum(map(memo.__getitem__, t.encode().split())) for t in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``n_tokens``) per input row; repeated rows stay, other columns are left out."""
    return docs.select(F.col(key), n_word_pieces(F.col(text), tokenizer_file).alias("n_tokens"))
