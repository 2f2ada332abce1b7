"""Fast, exact token ids of whole texts.

Where a tokenizer drops white space and never merges across it, a text's ids are the ids of its
white-space separated words in a row.  ``TextEncoder`` then encodes each distinct word once,
many words per call, and puts texts together from the results.  Words and ids stay in Arrow and
NumPy arrays throughout, which takes a few bytes per id and no Python loop over words.  For any
other tokenizer it encodes whole texts.  Either way the ids are those that the tokenizers library
gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, punctuation
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: A vocabulary file in the folder that TOKENIZER_DIR names in every Python process.
DEFAULT_TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
#: Bytes of text encoded at once.
RUN_BYTES = 4 << 20
#: Words and parts of words kept with their ids before the store starts afresh; a worker keeps them after its task.
STORE_WORDS = 600_000
#: Words encoded in one call.
CALL_WORDS = 500
#: A character that no ordinary word holds; it marks where one word ends and the next begins.
MARK = "\x1e"
#: Texts that show whether white space is dropped and never merged across.
_PROBES = ("a b", "ab \n cd", "don't stop", "x  1 2\t!? y")


class TextEncoder:
    """Encodes Arrow arrays of texts with one tokenizer file; tasks get theirs from ``encoder_for``."""

    def __init__(self, path: str = DEFAULT_TOKENIZER) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        mark = self._direct([MARK])[0]
        self._mark = int(mark[0]) if len(mark) == 1 else None
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = None
        if suffix:
            self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
            self._ends[[i for word, i in self._tokenizer.get_vocab().items() if word.endswith(suffix)]] = True
        self._look_at_letters()
        self.by_word = self._mark is not None and all(
            np.array_equal(self._direct([p])[0], np.concatenate(self._direct(p.split()))) for p in _PROBES
        )

    @property
    def id_type(self) -> str:
        """The smallest little-endian unsigned type that holds every id."""
        return "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def _direct(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        found = (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _forget(self) -> None:
        """Start the store afresh: words, their ids end to end, and where each word's ids begin and end."""
        self._known = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Store ``words`` with their ids and tell in which order.

        A word of letters alone ends at its only end-of-word id, so such words need no mark
        between them; that halves the work for most words.
        """
        kinds = [(pc.invert(pc.match_substring(words, MARK)), f" {MARK} ", self._tokenizer)]
        if self._ends is not None:
            kinds.insert(0, (pc.utf8_is_alpha(words), " ", self._tokenizer))
        if self._plain is not None:
            kinds.insert(0, (_ascii_letters(words), " ", self._plain))
        left, order, found = np.ones(len(words), bool), [], []
        for fitting, between, tokenizer in kinds:
            taken = np.flatnonzero(left & fitting.to_numpy(zero_copy_only=False))
            left[taken] = False
            order.append(taken)
            group = words.take(pa.array(taken))
            found += [self._joined_ids(group.slice(i, CALL_WORDS), between, tokenizer) for i in range(0, len(group), CALL_WORDS)]
        order.append(np.flatnonzero(left))
        found.append(self._each_ids(words.take(pa.array(order[-1]))))
        order = np.concatenate(order)
        self._known = pa.concat_arrays([self._known, words.take(pa.array(order))])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in found)])
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum(np.concatenate([sizes for _, sizes in found])))
        return order

    def _joined_ids(self, words: pa.Array, between: str, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` end to end and how many each has, from one call."""
        ids = self._direct([between.join(words.to_pylist())], tokenizer)[0]
        if between == " ":
            sizes = np.diff(np.flatnonzero(self._ends[ids]), prepend=-1)
        else:
            marks = ids == self._mark
            sizes = np.diff(np.flatnonzero(np.append(marks, True)), prepend=-1) - 1
            ids = ids[~marks]
        return (ids, sizes) if len(sizes) == len(words) else self._each_ids(words)  # some word holds such an id itself

    def _each_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._direct(words.to_pylist())
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)

    def _look_at_letters(self) -> None:
        """Find out what the tokenizer does to ASCII letters before its model sees them.

        If that is at most lower-casing, words of such letters go to the model without the other
        steps.  If letters are always parted from symbols behind them, each part is encoded alone.
        """
        from tokenizers import Tokenizer, pre_tokenizers

        whole = self._tokenizer
        self._plain, self._lowers, self._parts_symbols = None, False, False
        added = [t.content for t in whole.get_added_tokens_decoder().values()]
        if whole.pre_tokenizer is None or any(t.rstrip(punctuation).isalpha() or not t.strip(punctuation) for t in added):
            return  # an added token could be part of such a word

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in whole.pre_tokenizer.pre_tokenize_str(text)]

        seen = whole.normalizer.normalize_str(ascii_letters) if whole.normalizer else ascii_letters
        self._parts_symbols = all(pieces(f"ab{c}") == ["ab", c] for c in punctuation)
        if self._ends is not None and seen in (ascii_letters, ascii_letters.lower()) and pieces(seen) == [seen]:
            self._lowers = seen != ascii_letters
            self._plain = Tokenizer(whole.model)
            self._plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """What of each word is encoded alone: letters and the symbols behind them, or the whole word and nothing."""
        tails = pa.repeat(pa.scalar("", words.type), len(words))
        if self._parts_symbols:
            # Both parts are often known, or needed for other words too.
            stems, symbols = pc.ascii_rtrim(words, punctuation), pc.ascii_ltrim(words, ascii_letters)
            whole = pc.equal(pc.add(pc.binary_length(stems), pc.binary_length(symbols)), pc.binary_length(words))
            parted = pc.and_(whole, _ascii_letters(stems))
            words, tails = pc.if_else(parted, stems, words), pc.if_else(parted, symbols, tails)
        if self._plain is not None and self._lowers:
            words = pc.if_else(_ascii_letters(words), pc.ascii_lower(words), words)
        return words, tails

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text where its words start, per word the number of its distinct form, and the forms' ids
        end to end with their bounds."""
        flat = texts
        for space in "\n\t\r":
            flat = pc.replace_substring(flat, space, " ")
        split = pc.split_pattern(flat, " ")
        offsets = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        if len(self._known) > STORE_WORDS:
            self._forget()
        parts = pa.concat_arrays(self._parts(coded.dictionary)).dictionary_encode()
        place = pc.fill_null(pc.index_in(parts.dictionary, value_set=self._known), -1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        if len(new):
            known = len(self._known)
            place[new[self._learn(parts.dictionary.take(pa.array(new)))]] = np.arange(known, known + len(new))
        both = place[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        ids, bounds = _picked(self._ids, self._bounds, both)
        return offsets - offsets[0], coded.indices.to_numpy(), ids, bounds[::2]

    def _runs(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Texts in runs of even bytes, each with its first row.

        A text longer than a run comes in pieces, cut at white space, under the same row.
        """
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(texts):
            before = int(ends[row - 1]) if row else 0
            end = int(np.searchsorted(ends, before + RUN_BYTES, side="right"))
            if end > row:
                yield row, texts.slice(row, end - row)
                row = end
                continue
            text, at = texts[row].as_py(), 0
            while at < len(text):
                cut = len(text) if not self.by_word or at + RUN_BYTES >= len(text) else text.find(" ", at + RUN_BYTES)
                cut = len(text) if cut < 0 else cut
                yield row, pa.array([text[at:cut]])
                at = cut
            row += 1
        pa.default_memory_pool().release_unused()  # a worker process stays after its task

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        out = np.zeros(len(texts), dtype=np.int64)
        for row, run in self._runs(texts):
            if self.by_word:
                offsets, codes, _, bounds = self._words(run)
                ends = np.append(0, np.cumsum(np.diff(bounds)[codes]))
                out[row : row + len(run)] += ends[offsets[1:]] - ends[offsets[:-1]]
            else:
                found = self._tokenizer.encode_batch_fast(run.to_pylist(), add_special_tokens=False)
                out[row : row + len(run)] += [len(x) for x in found]
        return out

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        held: list[np.ndarray] = []
        held_row = 0
        for row, run in self._runs(texts):
            if held and row != held_row:
                yield np.concatenate(held)
                held = []
            parts = self._run_ids(run)
            if len(parts) > 1:
                yield from parts
            else:  # perhaps one piece of a long text
                held.append(parts[0])
                held_row = row
        if held:
            yield np.concatenate(held)

    def _run_ids(self, run: pa.Array) -> list[np.ndarray]:
        if not self.by_word:
            return self._direct(run.to_pylist())
        offsets, codes, ids, bounds = self._words(run)
        ids, ends = _picked(ids, bounds, codes)
        bounds = ends[offsets]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _ascii_letters(words: pa.Array) -> pa.Array:
    """Whether each word is made of ASCII letters alone."""
    return pc.and_(pc.string_is_ascii(words), pc.ascii_is_alpha(words))


def _picked(ids: np.ndarray, bounds: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the given entries end to end, and their bounds; entry i has ids[bounds[i]:bounds[i+1]]."""
    sizes = np.diff(bounds)[entries]
    ends = np.append(0, np.cumsum(sizes))
    return ids[np.repeat(bounds[entries] - ends[:-1], sizes) + np.arange(ends[-1])], ends


@lru_cache(maxsize=2)
def encoder_for(path: str) -> TextEncoder:
    """The process's encoder for a file.  A worker's later tasks find the words of its earlier ones."""
    return TextEncoder(path)
