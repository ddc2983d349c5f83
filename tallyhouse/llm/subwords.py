"""Token ids of whole texts, encoded piece by piece with the ``tokenizers`` library.

Invented, inflected and misspelt words aside, a corpus repeats its words. A worker therefore
encodes each distinct piece (a space and what follows up to the next space) once, remembers its ids, and
puts texts together from them. Byte-level and word-level BPE both start a new word at a space that follows
other text, so the ids equal those of the whole text; where white space runs could be split differently, the
whole text is encoded at once. Both also end a word where ASCII punctuation follows a letter, so most pieces with punctuation
take the ids of their word and add those of the rest.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import compress, islice

import numpy as np

# White space on both sides of a space: cutting there could change the ids.
AMBIGUOUS = re.compile(r"\s \s|\s $")
# Only a text with one of these can match; looking for them is much faster.
PAIRS = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
# Letters up to ASCII punctuation; no combining mark can follow them.
STEM = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+(?=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])")


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs with the given starts and sizes, one after the other."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes)


class _Known(dict):
    """Numbers pieces from 0 in the order in which they are first looked up."""

    def __missing__(self, piece):
        self[piece] = n = len(self)
        return n


class TextEncoder:
    """``capacity`` bounds the pieces that are remembered; beyond it only the more frequent half stays."""

    def __init__(self, path: str, capacity: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.capacity = capacity
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        added = self.tokenizer.get_added_tokens_decoder()
        plain = {t.content: i for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word)}
        # A special token's text separates pieces that are encoded in one call.
        self.mark, self.mark_id = next(iter(plain.items()), (None, None))
        self.added = [t.content for t in added.values()]
        self.known, self.rests = _Known(), _Known()
        self.ids, self.ends, self.uses = np.zeros(1 << 16, np.uint32), np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.rest_ids, self.rest_ends = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of known pieces start, and how many they are."""
        starts = np.where(numbers > 0, self.ends[numbers - 1], 0)
        return starts, self.ends[numbers] - starts

    def _forget(self) -> None:
        """Keep the pieces that were used more than once, at most half of the capacity."""
        uses = self.uses[:len(self.known)]
        often = np.argsort(-uses, kind="stable")[:self.capacity // 2]
        keep = np.sort(often[uses[often] > 1])
        starts, sizes = self._places(keep)
        self.ids = self.ids[spread(starts, sizes)]
        self.ends = np.cumsum(sizes)
        self.uses = uses[keep] // 2
        chosen = np.zeros(len(self.known), bool)
        chosen[keep] = True
        self.known = _Known(zip(compress(self.known, chosen), range(len(keep))))
        self.rests, self.rest_ids, self.rest_ends = _Known(), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of some pieces, encoded in one call with the special token between them."""
        joined = self.mark.join(texts) if self.mark else ""
        if self.mark and sum(map(joined.count, self.added)) == len(texts) - 1:
            ids = self._direct([joined])[0]
            cuts = np.flatnonzero(ids == self.mark_id)
            if len(cuts) != len(texts) - 1:
                raise ValueError("the tokenizer does not keep its special token apart")
            return np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        found = self._direct(texts)
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def _all_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._joined(texts[at:at + 256]) for at in range(0, len(texts), 256)]
        return (np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in found)]),
                np.concatenate([np.zeros(0, np.int64), *(sizes for _, sizes in found)]))

    def _learn(self, first: int) -> None:
        """Find the ids of all pieces from number ``first`` on; those of piece n end at ``ends[n]``."""
        whole, texts, joined, stems, rests = [], [], [], [], []
        known_rests = len(self.rests)
        for n, piece in enumerate(_last(self.known, len(self.known) - first), first):
            if not isinstance(piece, tuple) and (stem := STEM.match(piece)):
                joined.append(n)
                stems.append(self.known[stem[0]])
                rests.append(self.rests[piece[stem.end():]])
            else:
                whole.append(n)
                texts.append(piece[0] if isinstance(piece, tuple) else " " + piece)
        # Words that had only occurred with punctuation.
        for n, piece in enumerate(_last(self.known, len(self.known) - first - len(whole) - len(joined)), first + len(whole) + len(joined)):
            whole.append(n)
            texts.append(" " + piece)
        found, sizes = self._all_joined(texts)
        more, more_sizes = self._all_joined(_last(self.rests, len(self.rests) - known_rests))
        self.rest_ends = np.append(self.rest_ends, len(self.rest_ids) + np.cumsum(more_sizes))
        self.rest_ids = np.append(self.rest_ids, more)

        whole, joined, stems, rests = (np.array(x, np.int64) for x in (whole, joined, stems, rests))
        size = np.zeros(len(self.known) - first, np.int64)
        size[whole - first] = sizes
        stem_sizes = np.where(stems < first, self._places(np.minimum(stems, first - 1))[1] if first else 0, size[np.maximum(stems - first, 0)])
        rest_starts = np.where(rests > 0, self.rest_ends[rests - 1], 0) if len(rests) else rests
        rest_sizes = self.rest_ends[rests] - rest_starts
        size[joined - first] = stem_sizes + rest_sizes

        n, filled = len(self.known), int(self.ends[first - 1]) if first else 0
        if n > len(self.ends):
            self.ends = np.resize(self.ends, 2 * n)
        self.ends[first:n] = filled + np.cumsum(size)
        if self.ends[n - 1] > len(self.ids):
            self.ids = np.resize(self.ids, 2 * int(self.ends[n - 1]))
        self.ids[spread(self._places(whole)[0], sizes)] = found
        starts = self._places(joined)[0]
        self.ids[spread(starts, stem_sizes)] = self.ids[spread(self._places(stems)[0], stem_sizes)]
        self.ids[spread(starts + stem_sizes, rest_sizes)] = self.rest_ids[spread(rest_starts, rest_sizes)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        out, sizes = [], []
        for at in range(0, len(texts), 256):
            flat, n = self._encode(texts[at:at + 256])
            out.append(flat)
            sizes.append(n)
        return (np.concatenate(out), np.concatenate(sizes)) if out else (np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.capacity:
            self._forget()
        before, number = len(self.known), self.known.__getitem__
        whole, numbers = {}, []
        for i, text in enumerate(texts):
            if any(p in text for p in PAIRS) and AMBIGUOUS.search(text):
                whole[i] = self._direct([text])[0]
                numbers.append(np.zeros(0, np.int64))
                continue
            pieces = text.split(" ")
            pieces[0] = (pieces[0],)
            numbers.append(np.fromiter(map(number, pieces), np.int64, len(pieces)))
        if len(self.known) > before:
            self._learn(before)
        words = np.concatenate(numbers)
        if len(self.known) > len(self.uses):
            self.uses = np.append(self.uses, np.zeros(len(self.known), np.int64))
        self.uses += np.bincount(words, minlength=len(self.uses))
        starts, sizes = self._places(words)
        stops = np.cumsum(sizes)
        flat = self.ids[spread(starts, sizes)]
        cuts = np.cumsum([len(x) for x in numbers])
        upto = np.concatenate([[0], stops])[cuts]
        n = np.diff(upto, prepend=0)
        if whole:
            parts = np.split(flat, upto[:-1])
            for i, ids in whole.items():
                parts[i], n[i] = ids, len(ids)
            flat = np.concatenate(parts)
        return flat, n


def _last(known: dict, n: int) -> list:
    return list(islice(reversed(known), n))[::-1]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer file."""
    return TextEncoder(path)
