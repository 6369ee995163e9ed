"""Weighted lexicon matching for text that may contain obfuscated words."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tradeloom.llm.batches import WordCache, DictionaryEncodedWords

STEM_WILDCARD = "*"

# Map Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPHS = {
    **str.maketrans(
        "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјһӏԁԛԝ", "ABEKMHOPCTYXSIJabekmhopctyxsijhldqw"
    ),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "ABEZHIKMNOPTYXaeikvoptux"),
}
# Map leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("01345789!$@|", "oieastbgisal")

_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)[.,]?")
_INVISIBLE = regex.compile(r"\p{Cf}")
_ACCENT = re.compile(r"[\u0300-\u036f]")
# "!" and "|" count as letters only inside a word, and "$" and "@" only in runs of at most two.
_WORD = regex.compile(
    r"(?:[\p{L}\p{M}\p{N}]+|(?<=\w)[!|](?=\w)|(?<![$@])[$@]{1,2}(?![$@]))+"
)
_LETTER = regex.compile(r"\p{L}")


def fold(text: str) -> str:
    """Normalise text to case-folded, deobfuscated words, each followed by a space. Numbers are preserved."""
    if plain_match := _PLAIN_WORD.fullmatch(text):
        return plain_match[1].casefold() + " "
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text)).translate(
            _HOMOGLYPHS
        )
    words = _WORD.findall(text.casefold())
    return "".join(
        (word.translate(_LEET_SUBSTITUTIONS) if _LETTER.search(word) else word) + " "
        for word in words
    )


class LexiconMatcher:
    """Matches weighted terms and exception phrases with an Aho-Corasick automaton.

    Both match whole words, and a trailing ``*`` enables prefix matching. Terms inside an exception phrase are
    ignored. If several terms start at the same word, only the one with the highest weight counts.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *sorted(weights.items(), key=lambda term: term[1]),
            *dict.fromkeys(exceptions).items(),
        ]:
            if words := fold(phrase):
                pattern = " " + (
                    words[:-1] if phrase.endswith(STEM_WILDCARD) else words
                )
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()
        self._folded = WordCache(self._fold_chunks)

    def fold_texts(self, texts: pa.Array) -> pa.Array:
        """Normalise each text in the array with ``fold``."""
        chunks = DictionaryEncodedWords.split(texts)
        folded = self._folded(chunks.distinct).take(chunks.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(chunks.offsets.astype(np.int32), folded), ""
        )

    def match_texts(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with the number of ``words`` and ``matches`` and the total matched ``weight``."""
        folded = self.fold_texts(texts).to_pylist()
        weights = list(map(self._weights, folded))
        columns = [
            [text.count(" ") for text in folded],
            list(map(len, weights)),
            [sum(row, 0.0) for row in weights],
        ]
        return pa.StructArray.from_arrays(columns, ["words", "matches", "weight"])

    def _weights(self, folded: str) -> list[float]:
        if not len(self._automaton):
            return []
        matches = [
            (end - length, end, weight)
            for end, (length, weight) in self._automaton.iter(" " + folded)
        ]
        max_weight_by_start: dict[int, float] = {}
        exception_end = -1
        for start, end, weight in sorted(
            matches, key=lambda match: (match[0], match[2] is not None)
        ):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, weight)
                )
        return list(max_weight_by_start.values())

    def _fold_chunks(self, chunks: pa.Array) -> pa.Array:
        normalize = self._likeliest_reading if len(self._automaton) else fold
        return pa.array(
            list(map(normalize, chunks.to_numpy(zero_copy_only=False))), pa.string()
        )

    def _likeliest_reading(self, chunk: str) -> str:
        """Normalise a chunk, replacing "1" with "l" or stripping accents if that is needed for a lexicon match."""
        folded = fold(chunk)
        if chunk.isascii() and "1" not in chunk:
            return folded
        l_variant = (
            fold(chunk.replace("1", "l"))
            if "1" in chunk and _LETTER.search(chunk)
            else folded
        )
        variants = dict.fromkeys(
            [folded, l_variant, _ACCENT.sub("", unicodedata.normalize("NFD", folded))]
        )
        return next(
            (
                variant
                for variant in variants
                if any(self._automaton.iter(" " + variant))
            ),
            folded,
        )
