"""Token ids of texts, with the ids of words seen before looked up instead of computed."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# tasks already share a machine's cores
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
#: Mixed case, digits, marks and runs of blanks: shows whether a tokenizer treats words one by one.
PROBE = "It's  42 WORDS,\n\tnée Été—done! don't\r\n x"
#: From here on come combining marks and scripts whose case rules depend on the place in a word.
BEYOND_LATIN = re.compile("[\u0300-\U0010ffff]")
#: Texts are split into words in groups of this many characters, to bound memory.
GROUP_CHARS = 4_000_000


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str | None = None, max_words: int = 400_000, group_chars: int = GROUP_CHARS) -> TextEncoder:
    """One encoder per worker process, so that its words serve all tasks."""
    return TextEncoder(tokenizer_file(path), max_words, group_chars)


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    Many vocabularies never merge across blanks; then a text's ids are those of its words in a
    row. ``PROBE`` tests this, and a tokenizer that fails it gets whole texts instead.
    """

    def __init__(self, path: str, max_words: int = 400_000, group_chars: int = GROUP_CHARS):
        self.group_chars = group_chars
        self.tokenizer = Tokenizer.from_file(path)
        self.unnormalized = Tokenizer.from_file(path)
        if self.tokenizer.normalizer is not None:
            self.unnormalized.normalizer = normalizers.Sequence([])
        self.max_words = max_words
        # words seen lately, and those of the time before: frequent words move on, rare ones go
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.by_word = self._ids(PROBE) == [i for w in PROBE.encode().split() for i in self._ids(w.decode())]
        self.folds_case = self._ids("AaÉ") == self._ids("aaé")
        self.splits_marks = all(self._ids(w + m) == self._ids(w) + self._ids(m) for w in ("done", "x", "7") for m in ",.")

        # byte-level vocabularies split no run of letters, so their model can take it directly
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = ["done", "x", "été", "straße"]
        direct = list(self._model_ids([*letters[:2], *self._mapped(letters[2:])]))
        self.takes_letters = direct == [np.array(self._ids(w), "<u4").tobytes() for w in letters]

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, words: Iterable[str]) -> Iterator[bytes]:
        # ids leave as bytes at once: many small lists would keep the garbage collector busy
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            yield array("I", [token.id for token in tokenize(word)]).tobytes()

    def _mapped(self, words: list[str]) -> list[str]:
        """Words in the characters by which byte-level vocabularies write bytes; ASCII letters stay."""
        blank = self.as_bytes.pre_tokenize_str(" ")[0][0]
        return self.as_bytes.pre_tokenize_str(" ".join(words))[0][0].split(blank) if words else []

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= self.group_chars:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_word:
            for text in texts:
                yield np.array(self._ids(text), "<u4").tobytes()
            return
        words = pc.ascii_split_whitespace(pa.array(map(self._folded, texts), pa.large_string()))
        coded = words.values.dictionary_encode()
        ids = self._lookup(coded.dictionary.cast(pa.large_binary()).to_pylist())
        # each word's ids are a slice of all distinct words' ids; gather the slices in text order
        joined, sizes = np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids], np.int64)
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.cumsum(lengths)
        slices = np.repeat((np.cumsum(sizes) - sizes)[at] - (ends - lengths), lengths)
        found = joined[slices + np.arange(len(slices))]
        bounds = np.append(0, ends)[words.offsets.to_numpy()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield found[start:end].tobytes()

    def _folded(self, text: str) -> str:
        # lower case first where that cannot change the ids: no combining marks, no special token
        if self.folds_case and "<" not in text and (text.isascii() or not BEYOND_LATIN.search(text)):
            return text.lower()
        return text

    def _lookup(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > self.max_words:
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, words))
        missing = [word for word, ids in zip(words, found) if ids is None]
        if not missing:
            return found
        recalled = list(map(self.older.get, missing))
        self.known.update((word, ids) for word, ids in zip(missing, recalled) if ids is not None)
        self._learn([word for word, ids in zip(missing, recalled) if ids is None])
        return list(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        if not self.splits_marks:
            self._encode_words(words)
            return
        marked = [w for w in words if w.endswith((b",", b".")) and w[-2:-1].isalnum()]
        unmarked = set(words).difference(marked)
        unmarked.update(word[:-1] for word in marked)
        unmarked.update((b",", b"."))
        self._encode_words([word for word in unmarked if word not in self.known])
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in marked)

    def _encode_words(self, words: list[bytes]) -> None:
        if self.takes_letters:
            # lower-case ASCII letters are normal already and written as they are
            plain = [w for w in words if w.isalpha() and w.islower()]
            self.known.update(zip(plain, self._model_ids(map(bytes.decode, plain))))
            words = [w for w in words if w not in self.known]
        texts = [w.decode() for w in words]
        joined = " ".join(texts)
        normalizer = self.tokenizer.normalizer
        normal = normalizer is None or normalizer.normalize_str(joined) == joined
        if normal and self.takes_letters:
            letters = [t for t in texts if t.isalpha()]
            self.known.update(zip(map(str.encode, letters), self._model_ids(self._mapped(letters))))
            texts = [t for t in texts if not t.isalpha()]
            words = [t.encode() for t in texts]
        encoder = self.unnormalized if normal else self.tokenizer
        found = encoder.encode(texts, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        bounds = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(texts) + 1)).tolist()
        for word, start, end in zip(words, bounds, bounds[1:]):
            self.known[word] = ids[start:end].tobytes()
