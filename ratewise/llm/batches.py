"""Cuts batches of rows into parts whose texts have a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# Characters of text handled in one go.
CHARACTERS = 2_000_000


def by_text_size(batches: Iterable[pd.DataFrame], text_col: str, most: int = CHARACTERS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, in parts that begin a new one after ``most``
    characters of text. A longer text is a part of its own. Empty parts are left out."""
    for batch in batches:
        sizes = batch[text_col].str.len().fillna(0).to_numpy(np.int64)
        part = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.iloc[begin:end]
