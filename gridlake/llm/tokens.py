"""Tokenize large batches of text, each distinct word once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_BYTES = 64 << 20  # memory of the words that stay known
WORD_BYTES = 160  # of a known word besides its letters and ids
WORD_END = "</w>"
JOINED = 64  # words encoded in one call
TAIL = ".,;:!?|%#$&*()-"  # punctuation that never joins the letters before it


class WordTokenizer:
    """Ids of texts for tokenizers that lower-case, drop white space and mark word ends.

    The ids of a text are then those of its words in order, so a text is encoded by
    looking its words up.  Words already seen stay known, up to KNOWN_BYTES.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = json.loads(definition)["model"]["vocab"]
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._bytes = 0
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._bytes += sum(map(len, words)) + len(words) * WORD_BYTES + ids.nbytes
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _learn_letters(self, words: list[str]) -> None:
        """Learn words of letters alone, many in a call; the marked word ends part their ids."""
        ids, _ = self._encode_all([" ".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(words):
            self._add(words, ids, np.diff(ends, prepend=0))
        else:  # a letter that the tokenizer takes for something else
            self._add(words, *self._encode_all(words))

    def _gather(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in the given order, and the end of each word's."""
        each = self._lengths[order]
        after = np.cumsum(each)
        return self._ids[np.repeat(self._starts[order] - after + each, each) + np.arange(each.sum())], after

    def _keep(self, words: list[str]) -> None:
        """Forget all known words but these, which are in use."""
        ids, after = self._gather(np.fromiter(map(self._known.__getitem__, words), np.int64, len(words)))
        self._forget()
        self._add(words, ids, np.diff(after, prepend=0))

    def _learn(self, words: list[str]) -> None:
        known = self._known
        parts = {w: stem for w in words if w not in known and (stem := w.rstrip(TAIL)).lower().isalpha()}
        self._learn_letters([s for s in dict.fromkeys(parts.values()) if s not in known])
        tailed = [w for w in parts if w not in known]
        rest = [w for w in words if w not in known and w not in parts]
        rest += dict.fromkeys(tail for w in tailed if (tail := w[len(parts[w]) :]) not in known)
        self._add(rest := list(dict.fromkeys(rest)), *self._encode_all(rest))
        if tailed:
            pairs = np.array([(known[parts[w]], known[w[len(parts[w]) :]]) for w in tailed]).ravel()
            ids, after = self._gather(pairs)
            self._add(tailed, ids, np.diff(after[1::2], prepend=0))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each text closed by ``end_id``, and the texts' bounds in them.

        Null texts count as empty.
        """
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        distinct = words.dictionary.to_pylist()
        if self._bytes > KNOWN_BYTES:
            self._keep([w for w in distinct if w in self._known])
        self._learn(distinct)
        places = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        ids, after = self._gather(places[words.indices.to_numpy()])
        ends = np.concatenate([[0], after])[bounds]
        closed = np.insert(ids, ends[1:], end_id)
        return closed, ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that words stay known from task to task."""
    return WordTokenizer(definition)
