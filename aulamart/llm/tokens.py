"""Token ids of whole texts from a tokenizers file, with the ids of repeated words kept."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space, also where RE2 knows it by its code only.
GAP = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space between white space on both sides, where cutting a text could change its tokens.
WITHIN_GAP = f"{GAP} {GAP}"
#: Letters and then punctuation, between which such a tokenizer always splits.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]+)")
#: So many words are encoded as one text, which costs less than a text for each.
AT_ONCE = 100


class _Words(dict):
    """The ids of words that follow a space, as bytes; the first ``limit`` words met are kept."""

    def __init__(self, tokenizer, limit: int = 250_000) -> None:
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit
        size = tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
        # Byte-level vocabularies write a space as Ġ.
        self.spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])

    def ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, self.dtype).tobytes() for one in encoded]

    def spaced_ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word after a space. Words in one text are told apart by the spaces that begin them."""
        alone = [word for word in words if not word or word[0].isspace() or word[-1].isspace()]
        found = dict(zip(alone, self.ids([f" {word}" for word in alone]), strict=True))
        # A word with a space in it is none of those that a text was cut into.
        joined = [word for word in words if word not in found] if alone else words
        if joined:
            texts = [" " + " ".join(joined[i : i + AT_ONCE]) for i in range(0, len(joined), AT_ONCE)]
            ids = b"".join(self.ids(texts))
            starts = np.flatnonzero(self.spaced[np.frombuffer(ids, self.dtype)]) * self.dtype.itemsize
            found.update(zip(joined, [ids[a:b] for a, b in pairwise([*starts.tolist(), len(ids)])], strict=True))
        return found

    def learn(self, new: list[str]) -> list[bytes]:
        """The ids of distinct words that are not kept yet; letters and marks after them are encoded apart."""
        split = {word: parts.groups() for word in new if (parts := LETTERS_THEN_MARKS.fullmatch(word))}
        marks = list({mark for _, mark in split.values()})
        of_mark = dict(zip(marks, self.ids(marks), strict=True))
        whole = {word for word in new if word not in split} | {letters for letters, _ in split.values() if letters not in self}
        found = self.spaced_ids(list(whole))
        for word, (letters, mark) in split.items():
            found[word] = (found.get(letters) or self[letters]) + of_mark[mark]
        if len(self) < self.limit:
            self.update(found)
        return [found[word] for word in new]

    def find(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        found = list(map(self.get, words))
        if new := [word for word, ids in zip(words, found, strict=True) if ids is None]:
            learned = iter(self.learn(new))
            found = [next(learned) if ids is None else ids for ids in found]
        return found


@lru_cache(maxsize=1)
def _load(path: str) -> _Words:
    """One tokenizer for each Python worker; tasks that follow on the same worker reuse it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return _Words(Tokenizer.from_file(path))


def encode_texts(column: pa.Array, path: str, end_id: int) -> list[np.ndarray]:
    """The ids of each text, then ``end_id``; a null text has the end alone.

    The tokenizer must be a byte-level one, which splits text before a space that follows other
    text: each distinct word is then looked up or encoded once, and its ids are put wherever it stands.
    """
    if not len(column):
        return []
    words, column = _load(path), pc.fill_null(column, "")
    # A text with a gap is encoded whole; of any other, the first word has no space before it.
    whole = pc.match_substring_regex(column, WITHIN_GAP)
    parts = pc.split_pattern(pc.if_else(whole, "", column), " ")
    bounds, parts = parts.offsets.to_numpy().astype(np.int64), parts.flatten()
    starts = words.ids(pc.if_else(whole, column, parts.take(pa.array(bounds[:-1]))).to_pylist())
    parts = parts.dictionary_encode()
    found = words.find(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
    # All ids that occur: those of words, of the texts' starts, and the end.
    pieces = [*found, *starts, np.array([end_id], words.dtype).tobytes()]
    ids = np.frombuffer(b"".join(pieces), words.dtype)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // words.dtype.itemsize
    order = parts.indices.to_numpy().astype(np.int64)
    order[bounds[:-1]] = len(found) + np.arange(len(starts))
    order = np.insert(order, bounds[1:], len(pieces) - 1)
    lengths = sizes[order]
    ends = np.cumsum(lengths)
    shift = (np.cumsum(sizes) - sizes)[order] - (ends - lengths)
    tokens = ids[np.repeat(shift, lengths) + np.arange(ends[-1])]
    return np.split(tokens, ends[bounds[1:] + np.arange(len(starts))][:-1])
