"""Token ids of whole texts from a vocabulary that drops white space and marks word ends.

Such a tokenizer treats each word alone, so a text's ids are those of its words in a row.
Texts are split and their distinct words found in Arrow; the tokenizers library encodes
each word once per worker, and the ids are put together with array operations.
"""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Ends each document.
END_ID = 1
#: Words that a worker remembers before it forgets those not in use; bounds its memory.
MEMORY_WORDS = 500_000
#: Bytes of text handled at once, and new words given to the library at once.
CHUNK_BYTES = 8_000_000
CALL_WORDS = 4096
_MARKS = ".,;:!?"


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_letters(word: str) -> bool:
    """Whether the tokenizer sees only letters. It first splits some letters into a letter and
    a mark, and such a mark joins the punctuation after it."""
    # only the dotted capital I gains a mark in lower case
    return word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word) and "İ" not in word)


class WordEncoder:
    """Ids of texts, with the ids of words seen before kept in memory."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> None:
        """Remember the ids of letter-only ``words``, which are one piece each."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else ids
        if len(ends) != len(words):  # some word is more than one piece after all
            self._encode_alone(words)
            return
        data, at = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self.known[word] = data[at:end]
            at = end

    def _encode_alone(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember ``words``. Punctuation after letters is a piece of its own, and plain
        ASCII letters have the ids of their lower case."""
        letters, others, joined = {}, {}, []
        for word in words:
            core = word if word.isalpha() else word.rstrip(_MARKS)
            if not _is_letters(core):
                others[word] = None
                continue
            tail = word[len(core) :]
            core = core.lower() if core.isascii() else core
            if core not in self.known:
                letters[core] = None
            if tail and tail not in self.known:
                others[tail] = None
            if core != word:
                joined.append((word, core, tail))
        for new, encode in ((list(letters), self._encode_words), (list(others), self._encode_alone)):
            for at in range(0, len(new), CALL_WORDS):
                encode(new[at : at + CALL_WORDS])
        for word, core, tail in joined:
            self.known[word] = self.known[core] + (self.known[tail] if tail else b"")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and where each text's ids start and end.

        ``END_ID`` closes every text. A null text is an empty one.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > MEMORY_WORDS:  # words that come up again are likely the common ones
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        self.known[""] = b""
        missing = [w for w in distinct if w not in self.known]
        if missing:
            self._learn(missing)
        end = np.array([END_ID], "<u4").tobytes()
        table = pa.array([*map(self.known.__getitem__, distinct), end], pa.large_binary())
        # the end mark counts as one more word after each text
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        which = np.insert(words.indices.to_numpy(), bounds[1:], len(distinct))
        _, places, flat = table.take(pa.array(which)).buffers()
        ends = np.frombuffer(places, np.int64, len(which) + 1) // 4
        return np.frombuffer(flat, "<u4", ends[-1]), np.append(0, ends[1:][bounds[1:] + np.arange(len(texts))])


@functools.cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(vocabulary)


def encoded_texts(texts: pa.Array, vocabulary: str):
    """Yield the ids of each text in order (uint32 arrays), a few megabytes at a time."""
    encoder, at = word_encoder(vocabulary), 0
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
        flat, bounds = encoder.encode(texts.slice(at, to - at))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield flat[a:b]
        at = to
