"""Text to token ids in bulk, with any tokenizer file of the ``tokenizers`` library.

Corpora repeat their words. Where a tokenizer never joins text across a space, the
ids of a text are those of its space-separated chunks in a row, so each distinct
chunk of a batch is encoded once and the ids are gathered from there. Other
tokenizers, and the few texts whose runs of white space make a chunk depend on its
neighbours, are encoded whole. Both ways give the same ids.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARK = "\0"
STOPS = ",."
#: Plain words: Latin letters that keep their number of characters in lower case.
LATIN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"
RUN_CHUNKS = 50
SLICE_BYTES = 4_000_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def strings(values: pa.Array) -> list[str]:
    """Like ``to_pylist`` for text without nulls, but several times as fast."""
    return values.to_numpy(zero_copy_only=False).tolist()


def splits_at_spaces(config: dict) -> bool:
    """Whether no token of this tokenizer can reach over a space into the chunk before."""
    steps = config.get("normalizer") or {"type": "Sequence", "normalizers": []}
    steps = steps.get("normalizers", [steps])
    if any(step["type"] not in ("NFC", "Lowercase", "Replace") for step in steps):
        return False
    if any(step["type"] == "Replace" and step["pattern"] != {"Regex": r"\s+"} for step in steps):
        return False
    first = config.get("pre_tokenizer") or {"type": None}
    first = first.get("pretokenizers", [first])[0]
    if first["type"] == "ByteLevel":
        return first["use_regex"] and not first["add_prefix_space"]
    return first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"] \
        and r"\s" not in str(first["pattern"]).replace(r"[^\\s", "")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level models write for each byte: itself if printable, else the next from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def encoder(config: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer."""
    return TextEncoder(config)


class TextEncoder:
    def __init__(self, config: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(config)
        config = json.loads(config)
        self.by_chunk = splits_at_spaces(config)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.space = self.letters[32] if "ByteLevel" == (config.get("pre_tokenizer") or {}).get("type") else ""
        self.loose = not self.space  # such tokenizers drop white space, so any kind will do
        self.lower = '"Lowercase"' in json.dumps(config.get("normalizer"))
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.mark = self.tokenizer.encode(" " + MARK, add_special_tokens=False).ids

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype=np.uint32) for one in found]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, without special tokens."""
        if not self.by_chunk or not texts:
            return self.encode_whole(texts)
        joined = pa.array(texts, pa.large_string())
        chunks = pc.split_pattern(pc.replace_substring(joined, "\n", " ") if self.loose else joined, " ")
        starts = chunks.offsets.to_numpy()
        coded = chunks.values.dictionary_encode()
        index, words = coded.indices.to_numpy(), coded.dictionary
        first = np.zeros(len(index), bool)
        first[starts[:-1]] = True
        bare = np.unique(index[first])
        spaced = np.unique(index[~first])
        # A chunk has its place in the pool: first chunks have no space before them.
        place = np.empty(len(words), np.int64)
        place[bare] = np.arange(len(bare))
        where = np.where(first, place[index], 0)
        place[spaced] = np.arange(len(spaced)) + len(bare)
        where = np.where(first, where, place[index])
        pool = [ids.tolist() for ids in self.encode_whole(strings(words.take(bare)))]
        pool += self.encode_words(words.take(spaced))
        sizes = np.fromiter(map(len, pool), np.int64, len(pool))
        begins = np.cumsum(sizes) - sizes
        pool = np.fromiter(itertools.chain.from_iterable(pool), np.uint32, int(sizes.sum()))
        counts = sizes[where]
        ends = np.cumsum(counts)
        ids = pool[np.repeat(begins[where] - ends + counts, counts) + np.arange(counts.sum())]
        cuts = np.concatenate(([0], ends))[starts]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        apart = self.dependent(words, index, first, starts)
        for i, found in zip(apart, self.encode_whole([texts[i] for i in apart])):
            out[i] = found
        return out

    def encode_words(self, words: pa.Array) -> list[list[int]]:
        """Ids of each word with a space before it.

        A plain Latin word, perhaps with stops after it, is one unit of the model, which
        is asked directly, once per unit; that spares the library's bookkeeping of offsets.
        """
        stems = pc.utf8_rtrim(words, STOPS)
        plain = pc.match_substring_regex(stems, LATIN)
        units = stems.filter(plain).dictionary_encode()
        found = [self.unit(unit, self.space) for unit in strings(units.dictionary)]
        out: list[list[int]] = [[]] * len(words)
        for i, unit in zip(np.flatnonzero(plain).tolist(), units.indices.to_numpy().tolist()):
            out[i] = found[unit]
        ends = pc.and_(plain, pc.not_equal(stems, words))
        tails = [word[len(word.rstrip(STOPS)):] for word in strings(words.filter(ends))]
        known = {tail: self.tail(tail) for tail in {*tails, ""}}
        for i, tail in zip(np.flatnonzero(ends).tolist(), tails):
            out[i] = out[i] + known[tail]
        rest = np.flatnonzero(pc.invert(plain))
        other = []
        for i, word in zip(rest.tolist(), strings(words.take(rest))):
            lines = word.split("\n")
            cores = [line.rstrip(STOPS) for line in lines]
            if len(lines) == 1 or not all(core.isascii() and core.isalpha() for core in cores):
                other.append((i, word))
                continue
            ids: list[int] = []
            for line, core in zip(lines, cores):
                ids += self.unit(core, "" if ids else self.space)
                if len(core) < len(line):
                    ids += known.get(line[len(core):]) or known.setdefault(line[len(core):], self.tail(line[len(core):]))
                ids += self.line_end
            out[i] = ids[:-len(self.line_end)]
        for (i, _), ids in zip(other, self.encode_spaced([word for _, word in other])):
            out[i] = ids.tolist()
        return out

    def unit(self, word: str, space: str) -> list[int]:
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(space + word)]

    def tail(self, stops: str) -> list[int]:
        """Ids of stops that follow a word."""
        return self.tokenizer.encode("a" + stops, add_special_tokens=False).ids[1:]

    def encode_spaced(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word with a space before it, many words to a call, apart by a mark."""
        runs = [words[i:i + RUN_CHUNKS] for i in range(0, len(words), RUN_CHUNKS)]
        texts = ["".join(f" {word} {MARK}" for word in run) for run in runs]
        out: list[np.ndarray] = []
        for run, ids in zip(runs, self.encode_whole(texts)):
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            if len(ends) != len(run):  # a word holds the mark itself; its text is encoded whole
                out += self.encode_whole([" " + word for word in run])
                continue
            begins = np.concatenate(([0], ends[:-1]))
            out += [ids[a:b - len(self.mark)] for a, b in zip(begins, ends)]
        return out

    def dependent(self, words: pa.Array, index: np.ndarray, first: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Texts with white space on both sides of a splitting space, or with the mark in them."""
        opens, closes, marked = np.zeros((3, len(words)), bool)
        unusual = np.flatnonzero(pc.invert(pc.match_substring_regex(words, r"^[A-Za-z,.]+$")))
        for i, word in zip(unusual.tolist(), strings(words.take(unusual))):
            opens[i], closes[i] = not word or word[0].isspace(), not word or word[-1].isspace()
            marked[i] = MARK in word
        bad = marked[index]
        if not self.loose:
            bad[1:] |= opens[index[1:]] & closes[index[:-1]] & ~first[1:]
        return np.unique(np.searchsorted(starts, np.flatnonzero(bad), side="right") - 1)


def encoded_batches(batches: Iterator[pa.RecordBatch], config: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids column and token arrays of ``(id, text)`` batches, in slices of bounded size."""
    encode = encoder(config).encode
    for batch in batches:
        keys, texts = batch.column(0), pc.fill_null(batch.column(1), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(keys):
            base = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, base + SLICE_BYTES)))
            yield keys[at:to].to_pylist(), encode(strings(texts[at:to]))
            at = to
