"""Subword ids with merge dropout, for a byte-pair vocabulary in SentencePiece format.

Encoding works through an agenda of candidate merges, best score first and leftmost of
equals. With dropout, a keyed hash is drawn for each candidate that comes up, and says
whether to skip it. A longer candidate across the same place has a draw of its own, so words
can grow back over a skipped merge. The same text then has several segmentations, each made
of valid merges, each repeatable, and each decoding to the exact text.

The hash is keyed by the document's id and numbers the candidates of its whole text, so each
occurrence of a word has draws of its own. Workers remember what a word becomes when certain
of its candidates are skipped, which holds in every document. They forget those that were not
used lately. New words without a skip are merged by tiktoken.
"""

from __future__ import annotations

import functools
import gc
import heapq
import re
from array import array
from collections.abc import Container, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tablelens.llm.token_ids import vocabulary_path
from tablelens.sources.feeds import read_table

SPACE = "▁"  # how pieces write a space
DROPOUT = 0.1
SEED = 17
#: Segmentations that a worker remembers; bounds its memory.
MEMORY_WORDS = 1_000_000
#: Words under this length are remembered, and merged without a heap.
SHORT = 64
#: Spaces lead the word after them, and no piece holds a line break.
_WORD = re.compile(r" *[^ \n]+| +|\n")
#: Above the number of any candidate.
_END = 1 << 60
#: Stands for a segmentation that is not known, though one with more skips is.
_UNKNOWN = (1 << 61, b"")
#: Rank of a pair that is not merged.
_NEVER = float("inf")


class PlainMerges:
    """Merges words without skips, by tiktoken."""

    def __init__(self, ids: dict[str, int], ranks: dict[str, float]):
        import tiktoken

        order = {bytes([b]): b for b in range(256)}
        for piece in ids:
            if len(piece) == 1:  # characters come together before any merge
                data = piece.encode()
                for n in range(2, len(data) + 1):
                    order.setdefault(data[:n], len(order))
        longer = sorted((piece for piece in ids if len(piece) > 1), key=ranks.get)
        # pieces of equal score would have to be merged from the left
        tied = {p for pair in pairwise(longer) if ranks[pair[0]] == ranks[pair[1]] for p in pair}
        least = [p for p in tied if p[1:] not in tied and p[:-1] not in tied]
        self.tied = re.compile("|".join(map(re.escape, least)) or "(?!)").search
        for piece in longer:
            order[piece.encode()] = len(order)
        self.ids = {order[piece.encode()]: i for piece, i in ids.items()}
        self.encoding = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=order, special_tokens={})

    def merge(self, word: str) -> list[int] | None:
        """Ids of a word; none where tiktoken may differ."""
        if self.tied(word):
            return None
        tokens = self.encoding.encode_ordinary(word)
        if len(tokens) == 1:
            return None  # tiktoken doesn't ask whether merges lead to a whole piece
        try:
            return [self.ids[token] for token in tokens]
        except KeyError:  # a character has no piece
            return None


class SubwordEncoder:
    """Encodes and decodes texts with one vocabulary, seed and dropout."""

    def __init__(self, vocabulary: str, dropout: float = DROPOUT, seed: int = SEED):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        self.byte_ids, self.ids, self.ranks = [0] * 256, {}, {}
        self.content: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.content.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.content.append(b"")
            else:
                self.ids[piece.replace(SPACE, " ")] = i
                self.ranks[piece.replace(SPACE, " ")] = -model.get_score(i)
                self.content.append(piece.replace(SPACE, " ").encode())
        self.limit = round(dropout * (1 << 32))
        self.seed = seed
        # How many candidates came up, and the ids as bytes. Skips are written after the word.
        self.known: dict[str, tuple[int, bytes]] = {}
        self.older: dict[str, tuple[int, bytes]] = {}
        self.plain = PlainMerges(self.ids, self.ranks)

    def skips(self, key: int, most: int) -> list[int]:
        """Which of the first ``most`` candidates to skip, by a hash of ``key`` and number."""
        if not self.limit:
            return []
        draws = np.arange(1, most // 2 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
        draws = (draws ^ draws >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        draws = (draws ^ draws >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        draws ^= draws >> np.uint64(31)
        return (draws.view(np.uint32)[:most] < self.limit).nonzero()[0].tolist()

    def merge(self, word: str, skipped: Container[int] = ()) -> tuple[list[int], int]:
        """Ids of a word, and how many candidates came up; those numbered in ``skipped`` are skipped.

        At most three candidates a character come up: one for each pair of neighbours, and
        two for each merge.
        """
        symbols, drawn = (self._merge_short if len(word) < SHORT else self._merge_long)(word, skipped)
        try:
            return [self.ids[symbol] for symbol in symbols], drawn
        except KeyError:  # characters without a piece are spelt in bytes
            spelt = ([self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()] for s in symbols)
            return [i for ids in spelt for i in ids], drawn

    def _merge_short(self, word: str, skipped: Container[int]) -> tuple[list[str], int]:
        """Look through all pairs for each merge, which is quickest for few of them."""
        rank, symbols, drawn = self.ranks.get, list(word), 0
        waiting = [rank(a + b, _NEVER) for a, b in pairwise(symbols)]
        while waiting and (best := min(waiting)) != _NEVER:
            i = waiting.index(best)
            drawn += 1
            if drawn - 1 in skipped:
                waiting[i] = _NEVER
                continue
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del waiting[i]
            if i < len(waiting):
                waiting[i] = rank(pair + symbols[i + 1], _NEVER)
            if i:
                waiting[i - 1] = rank(symbols[i - 1] + pair, _NEVER)
        return symbols, drawn

    def _merge_long(self, word: str, skipped: Container[int]) -> tuple[list[str], int]:
        """Keep the pairs in a heap, so the time hardly grows faster than the word."""
        ranks, symbols, n = self.ranks, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in ranks:
                agenda.append((ranks[pair], i, pair))
        heapq.heapify(agenda)
        drawn = 0
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue  # one side has been merged since
            drawn += 1
            if drawn - 1 in skipped:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                longer = pair + symbols[k]
                if longer in ranks:
                    heapq.heappush(agenda, (ranks[longer], i, longer))
            h = before[i]
            if h >= 0:
                longer = symbols[h] + pair
                if longer in ranks:
                    heapq.heappush(agenda, (ranks[longer], h, longer))
        return [symbol for symbol in symbols if symbol], drawn

    def _segment(self, word: str, skips: list[int], k: int, at: int) -> tuple[int, bytes]:
        """Segment a word whose first candidate has number ``at``, and remember the result.

        ``skips[k]`` is the first skip from there on.
        """
        ahead, end = [], at + 3 * len(word)
        while skips[k] < end:
            ahead.append(skips[k] - at)
            k += 1
        ids = None
        if len(word) < SHORT and (not ahead or 2 * ahead[0] >= len(word)):
            ids = self.plain.merge(word)
        # each merge leaves one piece less
        if ids is None or (drawn := len(word) - len(ids)) > (ahead[0] if ahead else _END):
            ids, drawn = self.merge(word, ahead)
        found = drawn, array("i", ids).tobytes()
        if len(word) < SHORT:
            for skip in ahead:
                if skip >= drawn:
                    break
                self.known.setdefault(word, _UNKNOWN)
                word = f"{word}\n{skip}"  # words hold no line break
            self.known[word] = found
        return found

    def _recall(self, name: str) -> tuple[int, bytes] | None:
        """Look among the older segmentations, and keep what is found with the newer ones."""
        found = self.older.get(name)
        if found is not None:
            self.known[name] = found
        return found

    def encode_array(self, text: str | None, key: str = "") -> np.ndarray:
        """Ids of a text; a null text is an empty one, and an empty text has none.

        Texts with different keys are split differently.
        """
        if not text:
            return np.zeros(0, np.int32)
        if 2 * len(self.known) > MEMORY_WORDS:  # forget what was not used lately
            self.older, self.known = self.known, {}
        skips = [*self.skips(xxhash.xxh64_intdigest(key, self.seed), 3 * len(text) + 3), _END]
        known, out = self.known.get, []
        at = k = 0  # candidates so far, and skips among them
        skip = skips[0]
        for word in _WORD.findall(" " + text):
            found = known(word)
            if found is None or at + found[0] > skip:
                name, first = word, k
                found = found or self._recall(word)
                while found is not None and at + found[0] > skips[k]:
                    name = f"{name}\n{skips[k] - at}"
                    found = known(name) or self._recall(name)
                    k += 1
                if found is None:
                    found, k = self._segment(word, skips, first, at), first
                    while skips[k] < at + found[0]:
                        k += 1
                skip = skips[k]
            drawn, ids = found
            at += drawn
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def encode(self, text: str | None, key: str = "") -> list[int]:
        """``encode_array`` as a list."""
        return self.encode_array(text, key).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return b"".join(map(self.content.__getitem__, ids))[1:].decode()


@functools.cache
def subword_encoder(vocabulary: str, dropout: float, seed: int) -> SubwordEncoder:
    """One encoder per worker and setting."""
    return SubwordEncoder(vocabulary, dropout, seed)


def _encode_rows(
    batches: Iterator[pa.RecordBatch], vocabulary: str, dropout: float, seed: int
) -> Iterator[pa.RecordBatch]:
    encoder = subword_encoder(vocabulary, dropout, seed)
    for batch in batches:
        flat, sizes, exact = [], [0], []
        # nothing here refers to itself, and each collection would go through all remembered words
        collecting = gc.isenabled()
        gc.disable()
        try:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode_array(text, str(key))
                flat.append(ids)
                sizes.append(len(ids))
                exact.append(encoder.decode(ids.tolist()) == (text or ""))
        finally:
            if collecting:
                gc.enable()
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *flat])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), lists, pa.array(sizes[1:], pa.int64()), pa.array(exact, pa.bool_())],
            names=["id", "ids", "n_ids", "restored"],
        )


def encode_subwords(
    docs: DataFrame, id_col: str, text_col: str, vocabulary: str, dropout: float = DROPOUT, seed: int = SEED
) -> DataFrame:
    """``id``, ``ids``, ``n_ids`` and ``restored`` for every row of ``docs``.

    ``restored`` says that the ids were decoded again and gave the text; a null text counts
    as empty. Repeated rows have equal ids. Other columns of ``docs`` are ignored.
    """
    out = StructType(
        [StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL("ids array<int>, n_ids long, restored boolean")]
    )
    encode = partial(_encode_rows, vocabulary=vocabulary, dropout=dropout, seed=seed)
    return docs.select(id_col, text_col).mapInArrow(encode, out)


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document, with merge dropout."""
    docs = read_table(spark, data_dir, "documents")
    return encode_subwords(docs, "doc_id", "text", vocabulary_path("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")
