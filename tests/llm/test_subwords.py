"""Subword ids: the library's own without dropout, varied and lossless with it."""

import random

import sentencepiece

from tablelens.llm import subwords
from tablelens.llm.subwords import SubwordEncoder, document_subwords, encode_subwords
from tablelens.llm.token_ids import vocabulary_path

MODEL = "piece_bpe_32k.model"
ODD = ["Hello  world", " lead", "a\nb  \n c", "trail   ", "\n", " ", "ＡＢ ﬁ é é", "x\ty\r\n\x00", "漢字 😀", "aaaaaaaaaaaaaaaaaaaa", "http://a.b/c?d=1234567890"]


def texts():
    pick = random.Random(3)
    words = ["the", "internationalisation", "of", "Straße,", "naïve", "  ", "\n", "x1y2", "(see", "above).", "unbelievably"]
    return ODD + [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(300)]


def test_without_dropout_ids_are_those_of_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(MODEL))
    encoder = SubwordEncoder(vocabulary_path(MODEL), dropout=0.0)
    for text in texts():
        assert encoder.encode(text) == library.encode(text), repr(text)


def test_dropout_varies_repeats_and_decodes():
    one, again = (SubwordEncoder(vocabulary_path(MODEL), dropout=0.2, seed=5) for _ in range(2))
    other = SubwordEncoder(vocabulary_path(MODEL), dropout=0.2, seed=6)
    plain = SubwordEncoder(vocabulary_path(MODEL), dropout=0.0)
    text = " ".join(t for t in texts() if len(t) > 50)
    seen = [one.encode(text, str(v)) for v in range(20)]
    assert len({tuple(ids) for ids in [*seen, other.encode(text), plain.encode(text)]}) == 20 + 2
    assert seen == [again.encode(text, str(v)) for v in range(20)]
    assert 1.02 * len(plain.encode(text)) < len(seen[0]) < 2 * len(plain.encode(text))
    for t in [*texts(), "▁ a▁"]:
        assert one.decode(one.encode(t, "1")) == t


def test_each_occurrence_of_a_word_is_split_by_itself():
    encoder = SubwordEncoder(vocabulary_path(MODEL))
    whole, ends = encoder.merge(" internationalisation")[0], encoder.merge("\n")[0]
    ids, seen, one = encoder.encode("\n".join([" internationalisation"] * 500)), set(), []
    for i in [*ids, *ends]:
        if [i] == ends:
            seen.add(tuple(one))
            one = []
        else:
            one.append(i)
    assert len(seen) > 20 and tuple(whole) in seen


def test_remembered_segmentations_are_those_of_a_fresh_encoder():
    used = SubwordEncoder(vocabulary_path(MODEL), dropout=0.3)
    for k, text in enumerate(texts() * 2):
        fresh = SubwordEncoder(vocabulary_path(MODEL), dropout=0.3) if k % 60 == 0 else None
        ids = used.encode(text, str(k))
        assert fresh is None or ids == fresh.encode(text, str(k))


def test_common_words_stay_remembered_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(subwords, "MEMORY_WORDS", 100)
    encoder, merged = SubwordEncoder(vocabulary_path(MODEL), dropout=0.0), []
    segment = encoder._segment
    monkeypatch.setattr(encoder, "_segment", lambda word, *rest: merged.append(word) or segment(word, *rest))
    for k in range(400):
        encoder.encode(f"common words {k}")
        assert len(encoder.known) + len(encoder.older) <= 110
    assert merged.count(" common") == merged.count(" words") == 1


def test_a_full_memory_does_not_change_ids(monkeypatch):
    roomy = SubwordEncoder(vocabulary_path(MODEL), dropout=0.3)
    expected = [roomy.encode(text, str(k)) for k, text in enumerate(texts())]
    monkeypatch.setattr(subwords, "MEMORY_WORDS", 50)
    narrow = SubwordEncoder(vocabulary_path(MODEL), dropout=0.3)
    assert [narrow.encode(text, str(k)) for k, text in enumerate(texts())] == expected


def test_words_without_skips_merge_alike_in_tiktoken():
    encoder = SubwordEncoder(vocabulary_path(MODEL))
    words = {w for t in texts() for w in subwords._WORD.findall(" " + t) if len(w) < subwords.SHORT}
    plain = {w: encoder.plain.merge(w) for w in words}
    assert sum(ids is not None for ids in plain.values()) > 5
    assert all(ids is None or ids == encoder.merge(w)[0] for w, ids in plain.items())


def test_short_and_long_words_merge_alike():
    encoder, pick = SubwordEncoder(vocabulary_path(MODEL)), random.Random(4)
    for word in {" " + w for t in texts() for w in t.split()}:
        for share in (0, 0.1, 0.5):
            skipped = {k for k in range(3 * len(word)) if pick.random() < share}
            assert encoder._merge_short(word, skipped) == encoder._merge_long(word, skipped)


def test_words_grow_back_over_a_skipped_merge():
    encoder = SubwordEncoder(vocabulary_path(MODEL), dropout=0.3)
    plain, drawn = encoder.merge(" the")
    first = next(k for k in range(drawn) if encoder.merge(" the", {k})[0] == plain)
    assert encoder.merge(" the", {first})[1] > drawn  # another way led to the whole word
    assert encoder.merge(" the", range(100))[0] == [encoder.ids[c] for c in " the"]


def test_rows(spark, sf0001):
    rows = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, "no id"), (4, "long " * 40_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    got = encode_subwords(docs, "doc_id", "text", vocabulary_path(MODEL)).collect()
    assert len(got) == len(rows) and all(r["restored"] and len(r["ids"]) == r["n_ids"] for r in got)
    assert len({tuple(r["ids"]) for r in got if r["id"] == 3}) == 1
    assert encode_subwords(docs.where("false"), "doc_id", "text", vocabulary_path(MODEL)).count() == 0
    out = document_subwords(spark, sf0001)
    assert out.where("NOT restored").count() == 0 and out.count() == 200
