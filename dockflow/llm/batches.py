"""Batches of bounded length, for work whose memory grows with the text it holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def by_length(frame: pd.DataFrame, text: str = "text", characters: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """The frame in parts of at most ``characters`` of text, apart from the last text of each part."""
    if len(frame):
        ends = frame[text].str.len().fillna(0).to_numpy().cumsum() // characters
        for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(ends)) + 1):
            yield frame.iloc[rows[0]:rows[-1] + 1]
