"""Token ids found word by word against the tokenizer's own on whole texts."""

import sys

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from domainsift.llm.queries import tokenizer_path
from domainsift.llm.textarrays import text_slices
from domainsift.llm.tokenizing import WordEncoder

# Made-up texts: capitals, marks, punctuation inside and after words, special tokens, odd white space, nothing.
TEXTS = ["One, two.\nTHREE (four)", "MİLLİ, İ. naïve! été? ½³", None, "", " \t ", "it's THEY'LL x.y 12,5 ...", "a\x1cb\xa0c d  ",
         "hi<|endoftext|>there <|ENDOFTEXT|>, <|startoftext|>. <| |>", "你好, мир; 😀#$%"]


def encoded(encoder, texts):
    found = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        ids, firsts = encoder.encode(data, offsets)
        found += [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:], strict=False)]
    return found


def test_ids_are_those_of_whole_texts():
    whole = Tokenizer.from_file(tokenizer_path())
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    encoder = WordEncoder(tokenizer_path())
    assert encoded(encoder, TEXTS) == expected
    assert encoded(encoder, TEXTS[::-1]) == expected[::-1]


def test_a_tokenizer_that_tells_capitals_apart(tmp_path):
    vocabulary = {w: i for i, w in enumerate(["?", "one", "One", "two", "three", "THREE", ","])}
    cased = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    cased.pre_tokenizer = pre_tokenizers.Whitespace()
    cased.save(str(tmp_path / "cased.json"))
    assert encoded(WordEncoder(str(tmp_path / "cased.json")), ["One, one", None, "THREE three"]) == [[2, 6, 1], [], [5, 4]]


def test_repeated_words_take_no_steps_of_their_own():
    def steps(texts):
        encoder, taken = WordEncoder(tokenizer_path()), []
        sys.setprofile(lambda frame, event, _: taken.append(event))
        try:
            for _, data, offsets in text_slices(pa.array(texts)):
                encoder.encode(data, offsets)
        finally:
            sys.setprofile(None)
        return len(taken)

    assert steps(["some words, again"] * 5_000) == steps(["some words, again"] * 5)
