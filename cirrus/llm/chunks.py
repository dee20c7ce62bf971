"""Cut texts at places that no token of a byte-level BPE tokenizer spans.

A token never reaches over the boundary in front of a space that a visible
character follows. Texts repeat the chunks between those boundaries so often
that a task tokenizes each distinct chunk once.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cirrus.llm.texts import Numbering, spans

# A space that white space or the end follows may belong to a longer run, which is one token.
_RUN = re.compile(r" (?=\s|\Z)")
_BOUNDARY = re.compile(r" (?=\S)")


class ChunkNumbers:
    """Numbers the distinct chunks of texts. A text that holds a ``special`` string is one chunk."""

    def __init__(self, special: list[str]):
        self.special = special
        self.numbers = Numbering()

    def of(self, texts: list[str], end: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers of all texts one after another and how many each has; ``end`` closes each with the chunk None.

        A text's first chunk is named by itself behind a space, each other one by what follows its space.
        """
        counts = np.zeros(len(texts), np.int64)
        plain: list[int] = []
        others: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                others[i] = [" " + text]
            elif _RUN.search(text):
                first, *rest = _BOUNDARY.split(text)
                others[i] = [" " + first, *rest]
            elif text:
                plain.append(i)
        # Most texts are cut at every space, which needs no Python object per chunk.
        cut = pc.split_pattern(pa.array([texts[i] for i in plain], pa.large_string()), " ")
        counts[plain] = cut.value_lengths().to_numpy()
        for i, names in others.items():
            counts[i] = len(names)
        starts = np.cumsum(counts + end) - counts - end
        found = np.empty(int(counts.sum()) + end * len(texts), np.int64)

        pieces, leads = cut.flatten(), cut.offsets.to_numpy()[:-1]
        found[starts[plain]] = [self.numbers[" " + first] for first in pieces.take(pa.array(leads)).to_pylist()]
        follows = np.ones(len(pieces), bool)
        follows[leads] = False
        rest = pieces.filter(pa.array(follows)).dictionary_encode()
        numbers = self.numbers.of_distinct(rest.dictionary.to_pylist())
        found[spans(starts[plain] + 1, counts[plain] - 1)] = numbers[rest.indices.to_numpy()]
        for i, names in others.items():
            found[starts[i] : starts[i] + counts[i]] = [self.numbers[n] for n in names]
        if end:
            found[starts + counts] = self.numbers[None]
        return found, counts + end

    def texts_from(self, number: int) -> list[str]:
        """The text of the chunks from ``number`` on; that of None is empty."""
        # No chunk starts with a space: a name that does is text as it stands, the others follow a space.
        return ["" if n is None else n[1:] if n[:1] == " " else " " + n for n in self.numbers.names[number:]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
