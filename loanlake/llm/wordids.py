"""Token ids of whole texts, encoding every distinct word only once per worker.

The word-end BPE vocabulary never joins text across white space, so the ids of a text are the
ids of its words in order.  Corpora repeat their words, which makes a lookup per word many times
faster than encoding each text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"
# Control characters that str.split() takes for white space and the tokenizer does not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
# Letters between ASCII punctuation.  No apostrophe or bar stands before them: those may begin
# a contraction or a control token, which the tokenizer keeps in one piece.
_MARKED = re.compile(r"([!-&(-/:-@\[-`{}~]*)([^\W\d_]+)([!-/:-@\[-`{-~]*)")
# Cached words per worker; about 150 bytes each.
CACHE_WORDS = 600_000


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The word vocabulary below ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, the same as ``Tokenizer.encode``."""

    def __init__(self, path: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # For words that are lower-case letters already: the same model without the text clean-up.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words
        self.marks = {"": b""}

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add words to the cache, the plain letter sequences among them in one call."""
        if len(self.cache) + len(words) > self.cache_words:
            self.cache.clear()
        cache, marks, plain, marked = self.cache, self.marks, {}, []
        for word in words:
            match = _MARKED.fullmatch(word)
            lower = match[2].lower() if match else ""
            if lower.isalpha() and "Σ" not in word and is_normalized("NFC", word):
                before, after = match[1], match[3]
                for mark in (before, after):
                    if mark not in marks:
                        if len(marks) > 10_000:
                            marks.clear()
                        marks.update({"": b"", before: self._direct(before), after: self._direct(after)})
                marked.append((word, lower, marks[before], marks[after]))
                if lower not in cache:
                    plain[lower] = None
            else:
                cache[word] = self._direct(word)
        if plain:
            ids = np.array(self.letters.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(plain):
                data, start = ids.tobytes(), 0
                for lower, end in zip(plain, (ends * 4).tolist()):
                    cache[lower] = data[start:end]
                    start = end
            else:
                cache.update((lower, self._direct(lower)) for lower in plain)
        for word, lower, before, after in marked:
            cache[word] = before + cache[lower] + after

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _ODD_SPACE.search(text):
            return self._direct(text)
        if "<|" not in text and "Σ" not in text and "İ" not in text:
            text = text.lower()  # fewer spellings to keep; the tokenizer would do the same
        words = text.split()
        try:
            return b"".join(map(self.cache.__getitem__, words))
        except KeyError:
            pass
        parts = []
        for at in range(0, len(words), 100_000):
            part = words[at:at + 100_000]
            missing = set(part).difference(self.cache)
            if missing and len(self.cache) + len(missing) > self.cache_words:
                missing = set(part)
            if missing:
                self._learn(missing)
            parts += map(self.cache.__getitem__, part)
        return b"".join(parts)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so its vocabulary is read and its words are learnt once."""
    return WordEncoder(path)
