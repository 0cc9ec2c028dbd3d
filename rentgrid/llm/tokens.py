"""Token ids of whole texts by a public tokenizer file, encoding each distinct word once.

Encoding goes word by word: the tokenizers used here never join characters across a space, so the ids of a
text are the ids of its words in a row, and a bounded cache of words saves most of the work.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

CACHED_WORDS = 300_000
ID_TYPE = np.dtype("<u4")
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_LINE_START = re.compile(r"\n(?=\S)")


class _Forms(dict):
    """What the model sees for each character code, worked out on first use; a space where there is no such form."""

    def __init__(self, form: Callable[[str], str | None]):
        self.form = form

    def __missing__(self, code: int) -> str:
        self[code] = self.form(chr(code)) or " "
        return self[code]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    `spaces` says what the tokenizer does with a space between words: "leading" joins it to the word after it
    (byte-level vocabularies), "dropped" discards it.  Texts in which a space follows other white space are
    encoded whole in the first case, since such runs are split by rules of their own.  A line end before a visible
    character starts a word of its own there, without a space, where the tokenizer splits texts in the same way;
    otherwise the last word of a line and the first of the next would count as one, which hardly ever occurs again.

    New words made of letters only go straight to the tokenizer's model, in the form that its normalizer and
    its byte-level step give them character by character; others go through the whole tokenizer.  So do words with a
    letter that the normalizer turns into more than letters, such as a dotted capital I.
    """

    def __init__(self, path: str, spaces: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        if spaces not in ("leading", "dropped"):
            raise ValueError(f"spaces must be 'leading' or 'dropped', not {spaces!r}")
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.forms = _Forms(self._form)
        self.cached_words = cached_words
        self.prefix = " " if spaces == "leading" else ""
        self.prefix_form = self._form(self.prefix) if self.prefix else ""
        self.marks = {mark: self._whole([mark])[0] for mark in ".,"}
        self.known: dict[str, bytes] = {"": self._whole([self.prefix])[0]}
        a_line_end, a_space = self._whole(["a.\nb", "a. b"])
        self.line_ends_are_spaces = not self.prefix and a_line_end == a_space
        lines = self._whole(["a.", "\nb", "a.\nb", "a \n", "a \n\nb"])
        self.lines_start_words = bool(self.prefix) and lines[0] + lines[1] == lines[2] and lines[3] + lines[1] == lines[4]

    def _form(self, character: str) -> str | None:
        """What the model sees for a character; None for a letter that is not a letter any more."""
        plain = self.normalizer.normalize_str(character) if self.normalizer else character
        if character.isalpha() and not plain.isalpha():
            return None
        return "".join(part for part, _ in self.byte_level.pre_tokenize_str(plain))

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, ID_TYPE).tobytes() for x in found]

    def _letters(self, word: str, prefix: str) -> bytes | None:
        form = word.translate(self.forms)
        if " " in form:
            return None
        return array("I", [token.id for token in self.model.tokenize(prefix + form)]).tobytes()

    def _starts_line(self, word: str) -> bool:
        return self.lines_start_words and word[0] == "\n" and len(word) > 1 and not word[1].isspace()

    def _new_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words, each with its leading space where the vocabulary has one."""
        out, rest, known, marks, prefix = {}, [], self.known, self.marks, self.prefix_form
        for word in words:
            stem = word[:-1] if word[-1] in marks else word
            if stem.isalpha() and (stem.isascii() or is_normalized("NFC", stem)):
                ids = known.get(stem) or out.get(stem)
                if ids is None:
                    ids = self._letters(stem, prefix)
                    if ids is None:
                        rest.append(word)
                        continue
                    out[stem] = ids
                if stem is not word:
                    out[word] = ids + marks[word[-1]]
            else:
                rest.append(word)
        out.update(zip(rest, self._whole([word if self._starts_line(word) else self.prefix + word for word in rest]), strict=True))
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        parts: list[list[str] | None] = []
        whole: list[str] = []
        for text in texts:
            if text and self.line_ends_are_spaces:
                text = text.replace("\n", " ")
            if self.prefix and text and _SPACE_AFTER_SPACE.search(text):
                parts.append(None)
                whole.append(text)
            else:
                if text and self.lines_start_words:
                    text = _LINE_START.sub(" \n", text)
                parts.append(text.split(" ") if text else [])
        known = self.known
        fresh = self._new_words(set().union(*filter(None, parts)).difference(known))
        known.update(fresh)
        starts = [words[0] for words in parts if words] if self.prefix else []
        first = dict(zip(starts, self._whole(starts), strict=True)) if starts else {}
        whole_ids = iter(self._whole(whole))
        look = known.__getitem__
        out = []
        for words in parts:
            if words is None:
                out.append(next(whole_ids))
            elif not words:
                out.append(b"")
            elif self.prefix:
                out.append(first[words[0]] + b"".join(map(look, words[1:])))
            else:
                out.append(b"".join(map(look, words)))
        if len(known) > self.cached_words:  # full: the words of this call leave again
            for word in fresh:
                known.pop(word, None)
        return out


@lru_cache(maxsize=4)
def encoder(path: str, spaces: str, cached_words: int = CACHED_WORDS) -> TextEncoder:
    """One encoder for each file and Python worker, kept with its cache from task to task."""
    return TextEncoder(path, spaces, cached_words)


def encoded(batches: Iterable, path: str, spaces: str, end_id: int, rows: int = 512, cached_words: int = CACHED_WORDS) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids with the end id) of each row of Arrow batches with the columns doc_id and text."""
    encode, end = encoder(path, spaces, cached_words).encode, np.array([end_id], ID_TYPE).tobytes()
    for batch in batches:
        for begin in range(0, len(batch), rows):
            part = batch.slice(begin, rows)
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist()), strict=True):
                yield doc_id, np.frombuffer(ids + end, ID_TYPE)
