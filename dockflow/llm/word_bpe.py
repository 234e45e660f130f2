"""Token ids of whole texts under a byte-level tokenizer file with word ends, word by word."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm.memo import Memo, keep_latest, released_when_idle
from dockflow.llm.token_counts import printable_bytes

# ASCII and the Latin letters up to U+024F except the dotted capital I: lower-casing these changes each by itself.
PLAIN = re.compile(r"[!-~\u00c0-\u012f\u0131-\u024f]+")
ID = np.dtype("<u4")


@keep_latest
def _encoder(tokenizer_file: str) -> Memo:
    """Per worker: ids, as little-endian 32-bit numbers, of runs of text between ASCII white space.

    The tokenizer drops white space and never joins text across it, so the
    ids of a text are those of its runs.  For plain runs its model is asked
    word by word; any other run takes the tokenizer's whole chain.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    with open(tokenizer_file, encoding="utf-8") as f:
        steps = json.load(f)["pre_tokenizer"]["pretokenizers"]
    words = regex.compile(next(p for p in steps if p["type"] == "Split")["pattern"]["Regex"])
    shown = {byte: char for char, byte in printable_bytes().items()}
    model = tokenizer.model

    def of_word(word: str) -> bytes:
        found = model.tokenize("".join(map(shown.__getitem__, word.encode())))
        return array("I", [t.id for t in found]).tobytes()

    known = Memo(of_word, limit=1 << 19)

    def encode(run: bytes) -> bytes:
        text = run.decode("utf-8", "replace")
        if run.isascii() or PLAIN.fullmatch(text) and unicodedata.is_normalized("NFC", text):
            text = text.lower()
            return known[text] if text.isalpha() else b"".join(map(known.__getitem__, words.findall(text)))
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    return Memo(encode, limit=1 << 20)


def narrowest_ids(tokenizer_file: str) -> np.dtype:
    """The smallest little-endian type for every id of the vocabulary."""
    return np.dtype("<u2") if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else ID


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int,
                 key: str = "doc_id", text: str = "text", id_type: np.dtype = ID) -> DataFrame:
    """Every text's ids and ``end_id``, cut into pieces of at most ``longest`` ids.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (numbers of ``id_type``).  A NULL or blank text is its end alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], ID).tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with released_when_idle():
            yield from cut_with(_encoder(tokenizer_file), frames)

    def cut_with(encoder: Memo, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = []
                for name, body in frame.iloc[at:at + 1000].itertuples(index=False):
                    ids = b"".join(map(encoder.__getitem__, (body or "").encode("utf-8", "replace").split())) + end
                    ids = np.frombuffer(ids, ID).astype(id_type, copy=False)
                    rows += [(name, i // longest, i, len(part), part.tobytes())
                             for i in range(0, len(ids), longest) for part in [ids[i:i + longest]]]
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key))
