"""Pieces of texts get the ids that the tokenizer gives whole texts, without running its splitter on plain words."""

from __future__ import annotations

import random

from feedlake.llm.corpus_jobs import tokenizer_file
from feedlake.llm.token_files import PieceEncoder

# Made-up texts from bits that a tokenizer may join or part.
BITS = ["a", "The", "é", "ÿ", "É", "ª", "×", "Ā", "ſ", " ", "  ", "\n", " \n", "\n\n", "\t", "\xa0", "\x85", ".", ",", "!?", "'s", "'", "1", "²", "漢", "<|endoftext|>", "\x00", "\xad", "\r\n", "…", '"', "(", ")*", "\u2003", "\u3000", "\x1c", "ñ", "ж", "'ll"]


def test_pieces_have_the_tokenizers_ids():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice(BITS) + " " * (rng.random() < 0.4) for _ in range(rng.randrange(14))) for _ in range(5000)]
    ids, lengths = encoder.encode(texts)
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == list(map(len, want)) and ids.tolist() == [i for found in want for i in found]

    split, whole = [], encoder._whole
    encoder._whole = lambda some: split.extend(some) or whole(some)
    encoder.encode(["Start of plain words, with marks.\nAnother line été!"])
    assert set(split) <= {"Start", "", "\n", ",", ".", "!"}


def test_words_beside_any_mark_are_merged_once():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    split, whole = [], encoder._whole
    encoder._whole = lambda some: split.extend(some) or whole(some)
    text = 'Some signs*** and "quoted words" stand (here) in lines.\n\nThe next: lines, words; signs!'
    ids, _ = encoder.encode([text])
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert not {w for piece in split for w in ("signs", "quoted", "words", "here", "lines", "next") if w in piece}
