"""Byte-level BPE vocabularies: merges, special tokens and the split of a text
into the pieces that are encoded on their own."""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

#: Code points below this are matched by short character classes.
LATIN_END = 0x250
ALL_END = 0x110000


def _classes(end: int) -> tuple[str, str]:
    """Regular-expression ranges of the letters and of the numbers up to `end`."""
    ranges: dict[str, list[str]] = {"L": [], "N": []}
    start, kind = 0, "C"
    for code in range(end + 1):
        now = unicodedata.category(chr(code))[0] if code < end else ""
        if now != kind:
            if kind in ranges:
                ranges[kind].append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start, kind = code, now
    return "".join(ranges["L"]), "".join(ranges["N"])


@functools.lru_cache
def _pieces_pattern(end: int) -> re.Pattern:
    letters, numbers = _classes(end)
    # White space as Unicode has it; Python's \s also takes U+001C to U+001F.
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+"
        f"| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+")


_BEYOND_LATIN = re.compile(f"[^\\0-{chr(LATIN_END - 1)}]")


def split_pieces(text: str) -> list[str]:
    """Words with their leading space, contractions, numbers, runs of other
    signs and runs of white space, in order and without gaps."""
    end = ALL_END if _BEYOND_LATIN.search(text) else LATIN_END
    return _pieces_pattern(end).findall(text)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    itself where printable, else the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i)
                                         for i, b in enumerate(hidden)}


class Vocabulary:
    """Token ids, merges by rank and special tokens of one vocabulary file."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        self.ids: dict[str, int] = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        #: (left id, right id) -> (rank, merged id), and back.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(parsed["model"]["merges"]):
            pair, merged = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.merges[pair] = rank, merged
            self.parts.setdefault(merged, (*pair, rank))
        letters = byte_letters()
        self.letters = {chr(b): letter for b, letter in letters.items()}
        self.byte_ids = [self.ids[letters[b]] for b in range(256)]
        to_byte = {letter: b for b, letter in letters.items()}
        self.bytes_of = {i: bytes(to_byte[x] for x in token)
                         for token, i in self.ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self._special = re.compile("(" + "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def sections(self, text: str) -> Iterator[str | int]:
        """Stretches of ordinary text, and the ids of special tokens between
        them."""
        if not self.special or not self._special.search(text):
            yield text
            return
        for section in self._special.split(text):
            if section:
                yield self.special.get(section, section)


@functools.lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """Parsed once per process."""
    return Vocabulary(spec)


def read_spec(path: str) -> str:
    """The vocabulary file as text; it travels to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
