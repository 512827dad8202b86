"""Turning batches of texts into token ids with a ``tokenizers`` vocabulary, inside tasks."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seatcast.llm.arrays import counts_to_offsets

# An encoder forgets the words that it knows once they take about this many bytes, of which each
# word needs some beside its letters and ids.
_REMEMBERED_BYTES = 192 << 20
_BYTES_PER_WORD = 120
# The Latin, Greek and Cyrillic letters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
# An apostrophe may open a token such as 's, and a bracket or bar may be part of an added token.
_PUNCTUATION = '.,;:!?"#$%&()*+/=@-'
_PUNCTUATION_AFTER_LETTER = f"([A-Za-zÀ-ÖØ-öø-ÿ])([{_PUNCTUATION}])"
# A made-up text with every kind of cut and change that encoding by words makes.
_PROBE_TEXT = "Two  words,\tTHEN\na\r\nline:\x0bit's\x0c42? No!) e.g. a;b who?'s zqxjkv Ére ΟΔΟΣ \u0301"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels to the tasks, and the id that ends a document.

    ``by_words`` is for tokenizers that drop white space, fold case and part letters from
    punctuation. Each distinct word is then encoded once, and one of plain letters goes straight to
    the tokenizer's model, which gives the same ids many times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def load(
        cls, path: str | Path, end_id: int, by_words: bool = False
    ) -> "Vocabulary":
        """Read a ``tokenizer.json``; ``by_words`` is refused if a probe shows it to change ids."""
        vocabulary = cls(Path(path).read_text(encoding="utf-8"), end_id, by_words)
        if by_words and not Encoder(vocabulary).passes_probe():
            raise ValueError(
                f"{path} heeds case or white space, so it cannot be applied by words"
            )
        return vocabulary


class Encoder:
    """A tokenizer at work. It adds no special tokens and neither cuts nor pads a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = dict(self._letter_spellings()) if vocabulary.by_words else {}
        self._plain_letters = frozenset(map(chr, self._spellings))
        self._forget()

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """How each letter reaches the model, if the steps before that leave it inside its word."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        for letter in _LETTERS if normalizer and splitter else ():
            (piece, _), *others = splitter.pre_tokenize_str(
                normalizer.normalize_str(f"x{letter}x")
            )
            if not others and piece[0] == piece[-1] == "x":
                yield ord(letter), piece[1:-1]

    def _forget(self) -> None:
        # A word gets the next number when it is first looked up; its ids lie at that place.
        self._numbers, self._word_ids = defaultdict(count().__next__), pa.array(
            [], _TOKEN_IDS_TYPE
        )
        self._held_bytes = 0

    def each(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text, straight from the tokenizer."""
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array([tokens.ids for tokens in encoded], _TOKEN_IDS_TYPE)

    def passes_probe(self) -> bool:
        """Whether a text that also holds all added tokens gets the ids that it gets as a whole."""
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        text = " ".join(
            [_PROBE_TEXT, *(f"{token} x{token}x {token.upper()}" for token in added)]
        )
        text += "".join(f" ab{mark}cé{mark}{mark}" for mark in _PUNCTUATION)
        return (
            self.documents(pa.array([text]))[1][:-1].tolist()
            == self.each([text])[0].as_py()
        )

    def _word(self, word: str) -> list[int]:
        if not self._plain_letters.issuperset(word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        spelt = word if word.isascii() else word.translate(self._spellings)
        return [token.id for token in self._model.tokenize(spelt)]

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if self._held_bytes > _REMEMBERED_BYTES:
            self._forget()
        words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(
            map(self._numbers.__getitem__, distinct), np.int64, len(distinct)
        )
        new = distinct[numbers >= len(self._word_ids)]
        ids = pa.array(list(map(self._word, new)), _TOKEN_IDS_TYPE)
        self._word_ids = pa.concat_arrays([self._word_ids, ids])
        self._held_bytes += _BYTES_PER_WORD * len(new) + sum(map(len, new)) + ids.nbytes
        return self._word_ids.take(numbers).take(numbered.indices)

    def _ids_of_runs(self, runs: pa.Array) -> pa.ListArray:
        """The ids of runs without white space. Each distinct one is cut into words just once."""
        numbered = runs.dictionary_encode()
        spaced = pc.replace_substring_regex(
            numbered.dictionary, _PUNCTUATION_AFTER_LETTER, r"\1 \2"
        )
        words = pc.ascii_split_whitespace(spaced)
        return _concat_token_ids(words, self._ids_of_words(words.flatten())).take(
            numbered.indices
        )

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of ids and all ids in a row, end ids included; null is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.vocabulary.by_words:
            runs = pc.ascii_split_whitespace(texts)
            encoded = _concat_token_ids(runs, self._ids_of_runs(runs.flatten()))
        else:
            encoded = self.each(texts.to_pylist())
        starts = counts_to_offsets(encoded.value_lengths().to_numpy())
        ids = np.insert(
            encoded.flatten().to_numpy(), starts[1:], self.vocabulary.end_id
        )
        return np.diff(starts) + 1, ids


def _concat_token_ids(parts: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """The ids of each list of ``parts``, given the ``ids`` of all parts in a row."""
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)
