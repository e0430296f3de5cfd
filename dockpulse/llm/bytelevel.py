"""Texts to ids with a byte-level vocabulary of the tokenizers library.

The library encodes each distinct word once per worker.  A byte-level
vocabulary splits a text before every space that stands between other
characters, after a letter that no letter follows, and between a line's end
and a letter, so a text's ids are the ids of these parts in a row.  Texts with
longer runs of white space around spaces, or with special tokens, are encoded
whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dockpulse.llm.words import CUT, Encoded, WordCodes, gathered, laid_out, worker_cached

#: A space with white space (or the text's end) on both sides; the classes
#: cover every character that some version of the pattern takes as white space.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
IRREGULAR = rf"{_WHITE} (?:{_WHITE}|$)"

#: Latin letters in every version of Unicode.
_LETTER = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}"
#: ASCII punctuation but for brackets and the like.
_POINT = r"!-/:-@"

#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"
#: New words that the library gets as one text.
JOINED_WORDS = 512


def split_words(texts: pa.Array) -> pa.Array:
    """Texts cut where the vocabulary's pattern splits them for certain, so that
    words are the same with and without punctuation."""
    texts = pc.replace_substring_regex(texts, f"([{_LETTER}])([{_POINT}\\n])", rf"\1{CUT}\2")
    texts = pc.replace_substring_regex(texts, f"([{_POINT}{CUT}]\\n)([{_LETTER}])", rf"\1{CUT}\2")
    return pc.replace_substring(texts, " ", CUT + " ")


def joinable(words: pa.Array) -> np.ndarray:
    """Which words keep their ids between others: they begin with their only
    space, and no white space touches their neighbours' spaces."""
    apart = pc.match_substring_regex(words, f"^ {_WHITE}|{_WHITE}$")
    return pc.and_not(pc.starts_with(words, " "), apart).to_numpy(zero_copy_only=False)


def _make(path: str) -> WordCodes:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    vocabulary = tokenizer.get_vocab()
    begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    begins_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode_all(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(new: list[str]) -> Encoded:
        """Words in joined texts cost the library less than one by one; each
        begins where an id begins with a space."""
        together = joinable(pa.array(new, pa.string()))
        joined = [new[i] for i in np.flatnonzero(together).tolist()]
        single, single_sizes = laid_out(encode_all([new[i] for i in np.flatnonzero(~together).tolist()]))
        ids = laid_out(encode_all(["".join(joined[i : i + JOINED_WORDS]) for i in range(0, len(joined), JOINED_WORDS)]))[0]
        sizes = np.diff(np.flatnonzero(begins_word[ids]), append=len(ids))
        if len(sizes) != len(joined):
            raise ValueError(f"{path} does not keep the spaces before words apart")
        # back in the order of the words
        order = np.argsort(np.argsort(~together, kind="stable"))
        sizes = np.concatenate([sizes, single_sizes])
        starts = np.cumsum(sizes) - sizes
        return gathered(np.concatenate([ids, single]), starts[order], sizes[order]), sizes[order]

    special = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return WordCodes(split_words, words, whole, "|".join([IRREGULAR, *special]))


def byte_level_codes(path: str) -> WordCodes:
    """The worker's encoder for a vocabulary file."""
    return worker_cached(_make, path)
