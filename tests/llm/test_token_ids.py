"""Token ids of whole texts, word by word."""

from __future__ import annotations

import pyarrow as pa

from tablelens.llm import token_ids


def test_full_memory_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_WORDS", 2)
    encoder = token_ids.WordEncoder(token_ids.vocabulary_path())
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    first, _ = encoder.encode(pa.array(["the old cat sat"]))
    encoder.encode(pa.array(["the cat ran"]))
    assert learned == ["the", "old", "cat", "sat", "ran"]
    assert "old" not in encoder.known
    again, _ = encoder.encode(pa.array(["the old cat sat"]))
    assert again.tolist() == first.tolist()
