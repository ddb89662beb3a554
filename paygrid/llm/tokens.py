"""Token ids of whole batches of texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import sys
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paygrid.llm.words import text_bytes, word_hashes

# Distinct words whose ids a worker remembers; beyond it, it starts to collect anew.
REMEMBERED_WORDS = 1_000_000
# Words that the tokenizer encodes at a time; its results take far more memory than the ids.
_ENCODED_WORDS = 8192


def tokenizer_path(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_FOLD_CASE = np.arange(256, dtype=np.uint8)
_FOLD_CASE[ord("A"):ord("Z") + 1] += 32


def _fewer_words(texts: pa.Array) -> pa.Array:
    """The texts with the same ids and fewer distinct words; null becomes empty.

    The tokenizer folds case and always ends a word between a letter and a
    punctuation mark.  Its special tokens are lower-case and start with "<|",
    so texts with that mark keep their case.
    """
    data, at = text_bytes(texts)
    if b"<|" not in data.tobytes():
        data = _FOLD_CASE[data]
    folded = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
    return pc.replace_substring_regex(folded, r"(\pL)([.,;:!?$%&*#])", r"\1 \2")


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    The tokenizer drops white space and treats what stands between as separate
    words, so a text's ids are its words' ids in order.  Most words of a corpus
    repeat, and looking them up is several times faster than encoding them.
    Known words are held as 64-bit hashes, so a million take about 40 MB.
    """

    def __init__(self, path: str):
        # Spark runs a task per core; threads of the tokenizer would only add memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        ids, sizes = [self._ids], []
        for lo in range(0, len(words), _ENCODED_WORDS):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(words.slice(lo, _ENCODED_WORDS).to_pylist(), add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes += map(len, found)
        numbers = np.append(self._numbers, len(self._at) - 1 + np.arange(len(words)))
        both = np.append(self._hashes, hashes)
        order = np.argsort(both, kind="stable")
        self._hashes, self._numbers = both[order], numbers[order]
        self._ids, self._at = np.concatenate(ids), np.append(self._at, self._at[-1] + np.cumsum(sizes, dtype=np.int64))

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self._hashes, hashes)
        return np.append(self._hashes, np.uint64(0))[place] == hashes if len(self._hashes) else np.zeros(len(hashes), bool)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """The numbers of distinct words, after new ones are learnt."""
        found, at = word_hashes(words)
        hashes = np.ones(len(words), np.uint64)  # of the empty word
        hashes[np.diff(at) > 0] = found
        new = np.flatnonzero(~self._known(hashes))
        if len(self._hashes) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = np.arange(len(words))
        if len(new):
            self._learn(hashes[new], words.take(pa.array(new)))
        return self._numbers[np.searchsorted(self._hashes, hashes)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's offsets in them; null has none."""
        split = pc.ascii_split_whitespace(_fewer_words(texts))
        words = split.flatten().dictionary_encode()
        which = self._numbers_of(words.dictionary)[words.indices.to_numpy()]
        sizes = np.diff(self._at)[which]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._at[which] - ends + sizes, sizes) + np.arange(sizes.sum())]
        text_words = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return ids, np.concatenate([[0], ends])[text_words]


def worker_encoder(path: str) -> WordEncoder:
    """This Python process's encoder for a vocabulary file; Spark reuses its processes for many tasks."""
    state = sys.modules.setdefault("_paygrid_worker_state", SimpleNamespace(encoders={}))
    if path not in state.encoders:
        state.encoders[path] = WordEncoder(path)
    return state.encoders[path]
