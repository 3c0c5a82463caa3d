"""BPE encoding by proposing tokens first and merging only where the proposal fails.

Greedy longest match proposes tokens for all new words of a batch at once. A
proposal is the true BPE result exactly when every adjacent pair of tokens
could have stayed apart during merging, which is checked for all pairs at once
by undoing merges along both sides of the border. Only words with a failing
pair are merged step by step. Words repeat, so results are remembered.

The tokenizer is read from a ``tokenizers`` JSON file whose words end in a
suffix, whose text is normalised (NFC, white space, lower case) and split by a
pattern, and whose symbols are UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the end of a word; stands for the tokenizer's suffix in byte strings.
WORD_END = "Ā"
NEVER = np.int64(1 << 40)
#: Words remembered per task before the memory is emptied.
REMEMBERED_WORDS = 600_000
#: Bytes up to which failing words are merged side by side; longer ones use a heap of their own.
SHORT_WORD = 64
OUTPUT_ROWS = 512

_SPACE_LIKE = regex.compile(r"[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"[^\p{White_Space}]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class BpeTokenizer:
    """Encodes and decodes texts as the tokenizer file says, without adding special tokens."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        to_byte = {c: chr(b) for b, c in enumerate(byte_symbols())}

        def as_bytes(token: str) -> str:
            ends = token.endswith(suffix)
            return "".join(to_byte[c] for c in (token[: -len(suffix)] if ends else token)) + WORD_END * ends

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.token_ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        n = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.tokens = np.full(n, "", object)
        for token, i in {**model["vocab"], **self.special}.items():
            self.tokens[i] = token

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = {t: i for t, i in model["vocab"].items()}
        left = np.array([ids[a] for a, _ in merges], np.int64)
        right = np.array([ids[b] for _, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        order = np.argsort(left << 32 | right, kind="stable")
        self.pair_keys, self.pair_ranks = (left << 32 | right)[order], order
        self.rank, self.left, self.right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right

        # A token can be proposed if merging its own bytes makes it, in one way only.
        self.usable = self.stay_apart(left, right, np.arange(len(made)))
        usable = np.bincount(made, minlength=n) <= 1
        for ok, a, b, c in zip(self.usable.tolist(), left.tolist(), right.tolist(), made.tolist()):
            usable[c] &= ok and usable[a] and usable[b]
        self.usable = usable

        self.made = made
        self.first_symbols = np.array([[self.token_ids.get(chr(b) + end, -1) for b in range(256)] for end in ("", WORD_END)])
        self.longest = ahocorasick.Automaton()
        self.lengths = np.zeros(n, np.int64)
        for token, i in self.token_ids.items():
            self.longest.add_word(token, i)
            self.lengths[i] = len(token)
        self.longest.make_automaton()
        self.known: dict[str, bytes] = {}

    def due(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NEVER where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging never crosses the border between two adjacent tokens.

        Goes back in time from the finished tokens: the younger of the two at
        the border is taken apart, and the pair then at the border must not
        have had a merge due before the one just undone. Of equal merges the
        leftmost comes first. ``limit`` bounds the merges that count.
        """
        x, y = left.copy(), right.copy()
        limit = np.full(len(x), NEVER) if limit is None else limit.astype(np.int64)
        apart, open_ = np.ones(len(x), bool), np.arange(len(x))
        while len(open_):
            crossed = self.due(x[open_], y[open_]) < limit[open_]
            apart[open_[crossed]] = False
            open_ = open_[~crossed]
            rank_x, rank_y = self.rank[x[open_]], self.rank[y[open_]]
            more = np.maximum(rank_x, rank_y) >= 0
            open_, rank_x, rank_y = open_[more], rank_x[more], rank_y[more]
            undo_right = rank_y >= rank_x
            r, l = open_[undo_right], open_[~undo_right]
            limit[r], limit[l] = rank_y[undo_right] + 1, rank_x[~undo_right]
            y[r], x[l] = self.left[y[r]], self.right[x[l]]
        return apart

    def merge(self, word: str) -> list[int]:
        """Exact BPE of one word (as bytes, with its end mark): lowest-ranked, leftmost merges first."""
        parts = [self.token_ids[c] for c in word[:-2]] + [self.token_ids[word[-2:]]]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        due = [(self.merges[pair][0], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
        heapq.heapify(due)
        while due:
            _, i, a, b = heapq.heappop(due)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (pair := (parts[k], parts[after[k]])) in self.merges:
                    heapq.heappush(due, (self.merges[pair][0], k, *pair))
        return [p for p in parts if p >= 0]

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Exact BPE of many short words: each round makes the next merge of every unfinished word."""
        codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2").astype(np.int64)
        letters = np.flatnonzero(codes != ord(WORD_END))
        ends = (codes[letters + 1] == ord(WORD_END)).astype(np.int64)
        parts = self.first_symbols[ends, codes[letters]]
        word = np.cumsum(ends) - ends
        due = np.append(np.where(word[1:] == word[:-1], self.due(parts[:-1], parts[1:]), NEVER), NEVER)
        finished = []
        while len(parts):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(parts))
            lowest = np.repeat(np.minimum.reduceat(due, first), length)
            over = lowest == NEVER
            finished.append((word[over], parts[over]))
            parts, word, due, lowest = parts[~over], word[~over], due[~over], lowest[~over]
            at = np.flatnonzero(due == lowest)
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost in each word
            parts[at] = self.made[due[at]]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            parts, word, due = parts[keep], word[keep], due[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            pairs = changed[changed + 1 < len(parts)]
            due[changed] = NEVER
            pairs = pairs[word[pairs] == word[pairs + 1]]
            due[pairs] = self.due(parts[pairs], parts[pairs + 1])
        word, parts = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(word, kind="stable")
        bounds = (np.searchsorted(word[order], np.arange(len(words) + 1)) * 4).tolist()
        raw = parts[order].astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip(bounds, bounds[1:])]

    def _pieces(self, word: str) -> Iterator[str | int]:
        """Pieces of a white-space separated word as byte strings; special tokens as ids."""
        parts = self.special_pattern.split(word) if self.special_pattern and "<" in word else [word]
        for part in parts:
            if part in self.special:
                yield self.special[part]
                continue
            if part.isascii():
                part = part.lower()
            else:
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for piece in self.pattern.findall(part):
                yield (piece if piece.isascii() else piece.encode().decode("latin-1")) + WORD_END

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not met before and remember their ids (little-endian 32-bit)."""
        words = list(words)
        pieces = [list(self._pieces(w)) for w in words]
        distinct = list({p for ps in pieces for p in ps if isinstance(p, str)})
        encoded = dict(zip(distinct, self._encode_pieces(distinct)))
        for word, ps in zip(words, pieces):
            self.known[word] = b"".join(encoded[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in ps)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        ends = np.cumsum([len(p) for p in pieces])
        found = np.array(list(self.longest.iter_long("".join(pieces))), np.int64)
        last, ids = found[:, 0], found[:, 1]
        piece = np.searchsorted(ends, last, "right")
        covered = np.bincount(piece, self.lengths[ids], len(pieces)) == np.diff(ends, prepend=0)
        covered &= np.bincount(piece, ~self.usable[ids], len(pieces)) == 0
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        pairs, which = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        apart = self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        covered[piece[inner[~apart]]] = False
        raw = ids.astype("<u4").tobytes()
        first = np.searchsorted(piece, np.arange(len(pieces) + 1)) * 4
        bounds = first.tolist()
        encoded = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        failed = np.flatnonzero(~covered).tolist()
        short = [i for i in failed if len(pieces[i]) <= SHORT_WORD]
        for i, ids in zip(short, self.merge_together([pieces[i] for i in short]) if short else []):
            encoded[i] = ids
        for i in failed:
            if len(pieces[i]) > SHORT_WORD:
                encoded[i] = np.array(self.merge(pieces[i]), "<u4").tobytes()
        return encoded

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        words = text.split() if not _SPACE_LIKE.search(text) else _WHITE_SPACE.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn({w for w in words if w not in self.known})
            return b"".join(map(self.known.__getitem__, words))

    def prepare(self, texts: Iterable[str]) -> None:
        """Encode the new words of many texts together."""
        new: set[str] = set()
        for text in texts:
            new.update(text.split())
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn(w for w in new if w not in self.known)

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids joined by spaces, special ones included."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


_loaded: dict[str, BpeTokenizer] = {}


def _tokenizer(definition: bytes) -> BpeTokenizer:
    """The tokenizer of this process; tables are built once per worker."""
    key = hashlib.sha1(definition).hexdigest()
    if key not in _loaded:
        _loaded[key] = BpeTokenizer(definition)
    return _loaded[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``token_ids`` (binary,
    little-endian unsigned 32-bit integers) and ``decoded``. Null and blank
    texts have no tokens and decode to an empty string. Other columns are
    ignored. The tokenizer file, whose size does not depend on the data, is
    read on the driver and sent to the executors.
    """
    with open(tokenizer_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for whole in batches:
            for start in range(0, len(whole), OUTPUT_ROWS):
                batch = whole.slice(start, OUTPUT_ROWS)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                tokenizer.prepare(texts)
                ids = [tokenizer.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array([tokenizer.decode(i) for i in ids], pa.string())],
                    ["doc_id", "token_ids", "decoded"],
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, token_ids binary, decoded string"
    )
