"""Turning texts into token ids by encoding each distinct piece of text once.

Both tokenizers used here never let a token span certain places next to white space. A text is cut
there into units, a task encodes only units it has not met, and the ids of a batch of texts are
gathered with numpy. The ids are those of encoding each whole text.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Hashable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

# A space after white space can stand inside a token; any other space starts a new one.
_INNER_SPACE = re.compile(r"\s ")
_TOKEN_SPACE = re.compile(r"(?<!\s) ")


def cut_before_spaces(text: str) -> list[Hashable]:
    """Units for tokenizers that keep white space. The first unit is marked by a tuple, as it is the
    only one without a space before it."""
    units: list[Hashable] = _TOKEN_SPACE.split(text) if _INNER_SPACE.search(text) else text.split(" ")
    units[0] = (units[0],)
    return units


def cut_at_spaces(text: str) -> list[Hashable]:
    """Units for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class UnitEncoder:
    """Encodes batches of texts, remembering up to ``limit`` distinct units.

    ``encode_new`` gives the ids of new units. When the memory is full it starts afresh, so a task's
    memory stays bounded however many distinct words its texts hold.
    """

    def __init__(
        self,
        cut: Callable[[str], list[Hashable]],
        encode_new: Callable[[list[Hashable]], list[Sequence[int]]],
        limit: int = 500_000,
    ):
        self.cut, self.encode_new, self.limit = cut, encode_new, limit
        self._forget()

    def _forget(self) -> None:
        new: list[Hashable] = []

        class Places(dict):
            def __missing__(self, unit: Hashable) -> int:
                self[unit] = place = len(self)
                new.append(unit)
                return place

        self.places, self.new = Places(), new
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self) -> None:
        if not self.new:
            return
        encoded = self.encode_new(self.new)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.new.clear()

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text. A null text has none."""
        if len(self.places) > self.limit:
            self._forget()
        per_text = [np.fromiter(map(self.places.__getitem__, u), np.int64, len(u)) for u in (self.cut(t or "") for t in texts)]
        self._learn()
        if not per_text:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        units = np.concatenate(per_text)
        lengths = self.lengths[units]
        ends = np.cumsum(lengths)
        total = int(ends[-1])
        ids = self.ids[np.arange(total) + np.repeat(self.starts[units] - (ends - lengths), lengths)]
        text_ends = ends[np.cumsum([len(u) for u in per_text]) - 1]
        return ids, np.diff(text_ends, prepend=0)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for characters from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


# In a unit of these characters alone, both tokenizers split words, numbers and signs alike.
_PLAIN = regex.compile(r"[\p{L}\p{N}!-&(-;=-~]*")
_RUNS = regex.compile(r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+")
_RUNS_AND_DIGITS = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str, keeps_spaces: bool, plain_specials: bool = False) -> UnitEncoder:
    """A unit encoder on the tokenizers library. ``plain_specials`` reads the special tokens' names as text.

    Most time in the library goes into splitting texts into words. Units of letters, digits and plain
    signs are split here, and the library's model encodes each distinct word once. All other units go
    through the whole library. The encoder stays in the worker, so that its next task knows the words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    model, characters = tokenizer.model, dict(enumerate(byte_characters()))
    # Tuples of numbers, unlike lists, cost the garbage collector nothing.
    words: dict[str, tuple[int, ...]] = {}

    def encode_word(word: str) -> tuple[int, ...]:
        ids = words.get(word)
        if ids is None:
            if len(words) >= 500_000:
                words.clear()
            plain = word.isascii() and word.isalpha()  # letters stand for themselves
            in_bytes = word if plain else word.encode().decode("latin-1").translate(characters)
            ids = words[word] = tuple([t.id for t in model.tokenize(in_bytes)])
        return ids

    def encode_new(units: list[Hashable]) -> list[Sequence[int]]:
        found: list[Sequence[int]] = []
        others: dict[int, str] = {}
        for place, unit in enumerate(units):
            first = isinstance(unit, tuple)
            text = unit[0] if first else unit
            if not text or not (text.isalpha() or _PLAIN.fullmatch(text)):
                others[place] = text if first or not keeps_spaces else " " + text
                found.append(())
                continue
            if keeps_spaces:
                pieces = [text] if text.isalpha() else _RUNS.findall(text)
                if not first:
                    pieces[0] = " " + pieces[0]
            else:
                if not text.isascii():
                    text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
                text = text.lower()
                pieces = [text] if text.isalpha() else _RUNS_AND_DIGITS.findall(text)
            found.append(encode_word(pieces[0]) if len(pieces) == 1 else [i for p in pieces for i in encode_word(p)])
        encoded = tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False)
        for place, result in zip(others, encoded, strict=True):
            found[place] = result.ids
        return found

    return UnitEncoder(cut_before_spaces if keeps_spaces else cut_at_spaces, encode_new)


def batches_by_size(texts: Sequence[str | None], most_chars: int = 4_000_000) -> list[slice]:
    """Slices of ``texts`` of about ``most_chars`` characters; a longer text is alone in its slice."""
    slices, start, size = [], 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > most_chars:
            slices.append(slice(start, i))
            start, size = i, 0
        size += n
    return [*slices, slice(start, len(texts))] if len(texts) else []
