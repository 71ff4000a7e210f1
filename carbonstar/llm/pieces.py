"""Sampled SentencePiece encoding, and decoding without loss.

A text is cut before every space; the vocabulary's pieces that match inside a
word form its lattice. Forward filtering sums the weights of all paths to each
position, backward sampling then draws one path in proportion to its weight.
All words of a slice of texts take each step together. The random numbers
depend only on the seed, the row's key and the place in the text, so a row gets
the same pieces on every run and machine.

Characters without a piece become byte pieces, so decoding returns every text
exactly. Null and empty texts have one piece for the leading space that
SentencePiece adds. Repeated rows get equal pieces.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from carbonstar.llm.texts import add_from_text, read_table

SPACE = "▁"
COMMON = 256
_STEP, _WORD = 0x9E3779B97F4A7C15, np.uint64(0xD1B54A32D192ED03)


class Vocabulary:
    """The pieces of a SentencePiece model as a trie in arrays."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        self.as_bytes: list[bytes] = []
        usable: dict[str, int] = {}
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.as_bytes.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.as_bytes.append(b"")
            else:
                usable[piece] = i
                self.as_bytes.append(piece.replace(SPACE, " ").encode())
        scores = np.array([sp.get_score(i) for i in range(size)])
        # Merge vocabularies hold ranks, not log-probabilities; Zipf's law turns one into the other.
        self.weights = -np.log(10 - scores) if (scores == np.round(scores)).all() else scores
        self.unknown = float(self.weights[list(usable.values())].min()) - 10
        characters = sorted({c for p in usable for c in p})
        number = {c: n for n, c in enumerate(characters)}
        self.n_characters = len(characters)
        self.number = np.full(0x110000, -1, np.int32)
        self.number[[ord(c) for c in characters]] = np.arange(len(characters))
        steps: dict[tuple[int, int], int] = {}
        ends = {0: -1}
        for piece, i in usable.items():
            state = 0
            for c in piece:
                state = steps.setdefault((state, number[c]), len(steps) + 1)
                ends.setdefault(state, -1)
            ends[state] = i
        keys = np.array([s * self.n_characters + c for s, c in steps], np.int64)
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], np.fromiter(steps.values(), np.int64, len(steps))[order]
        self.ends = np.array([ends[s] for s in range(len(ends))], np.int64)
        # Steps on the first characters, which most texts consist of, have a table of their own.
        self.common = np.full((len(ends), min(COMMON, self.n_characters)), -1, np.int32)
        for (state, c), target in steps.items():
            if c < COMMON:
                self.common[state, c] = target
        self.longest = max(map(len, usable))

    def step(self, state: np.ndarray, c: np.ndarray) -> np.ndarray:
        """The next state of each, or -1."""
        out = np.full(len(c), -1, np.int64)
        usual = np.flatnonzero((c >= 0) & (c < COMMON))
        out[usual] = self.common[state[usual], c[usual]]
        if len(rare := np.flatnonzero(c >= COMMON)):
            key = state[rare] * self.n_characters + c[rare]
            hit = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            out[rare] = np.where(self.keys[hit] == key, self.targets[hit], -1)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.as_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Lattice:
    """The filtered lattices of different words, side by side.

    Words are ordered by falling length, and nodes by position first: all words
    that reach a position have neighbouring nodes there.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str], sharpness: float):
        v = vocabulary
        # The leading space is the vocabulary's space mark; a mark in the text itself has no piece.
        size = np.array([len(w) + 1 for w in words])
        order = np.argsort(-size, kind="stable")
        self.rank = np.empty(len(words), np.int64)
        self.rank[order] = np.arange(len(words))
        self.size = size[order]
        codes = np.frombuffer("".join("\0" + words[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        first = np.cumsum(self.size) - self.size
        place = np.arange(len(codes)) - np.repeat(first, self.size)
        word = np.repeat(np.arange(len(words)), self.size)
        reaching = np.bincount(self.size, minlength=self.size[0] + 1)[::-1].cumsum()[::-1]  # words of at least n characters
        reaching[0] = len(words)
        self.base = np.concatenate([[0], np.cumsum(reaching)])  # first node of each position
        number = np.where(codes == ord(SPACE), -1, v.number[codes])
        number[place == 0] = v.number[ord(SPACE)]

        left = self.size[word] - place  # characters from here to the word's end
        live, state = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        found: list[tuple[np.ndarray, int, np.ndarray]] = []
        single = np.zeros(len(codes), bool)
        for n in range(1, v.longest + 1):
            state = v.step(state, number[live + n - 1])
            good = state >= 0
            live, state = live[good], state[good]
            piece = v.ends[state]
            found.append((live[piece >= 0], n, piece[piece >= 0]))
            if n == 1:
                single[found[0][0]] = True
            more = left[live] > n
            live, state = live[more], state[more]
            if not len(live):
                break
        bare = np.flatnonzero(~single)
        spelled = np.where(place[bare] == 0, ord(" "), codes[bare])
        found.append((bare, 1, -1 - spelled))
        start = np.concatenate([f[0] for f in found])
        length = np.concatenate([np.full(len(f[0]), f[1]) for f in found])
        piece = np.concatenate([f[2] for f in found])

        end = place[start] + length
        node = self.base[end] + word[start]
        by_node = np.lexsort((length, node))
        node, self.length, self.piece = node[by_node], length[by_node], piece[by_node]
        source = (self.base[end - length] + word[start])[by_node]
        weight = sharpness * np.where(self.piece >= 0, v.weights[np.maximum(self.piece, 0)], v.unknown)
        opens = np.flatnonzero(np.diff(node, prepend=-1))  # first edge of each node
        edges = np.searchsorted(node, self.base)  # first edge of each position
        nodes = np.searchsorted(opens, edges)
        total = np.zeros(self.base[-1])
        for p in range(1, len(self.base) - 1):
            a, b = edges[p], edges[p + 1]
            sums = total[source[a:b]] + weight[a:b]
            total[self.base[p] : self.base[p + 1]] = np.logaddexp.reduceat(sums, opens[nodes[p] : nodes[p + 1]] - a)
        share = np.exp(total[source] + weight - total[node])
        nth = np.arange(len(node)) - np.repeat(opens, np.diff(opens, append=len(node)))
        for n in range(1, int(nth.max(initial=0)) + 1):
            here = np.flatnonzero(nth == n)
            share[here] += share[here - 1]
        # A node and the upper bound of an edge's share in one integer, to look edges up at once.
        bound = np.minimum((share * 2**32).astype(np.uint64), np.uint64(2**32 - 1))
        bound[np.append(opens[1:], len(node)) - 1] = 2**32 - 1
        self.bounds = (node.astype(np.uint64) << np.uint64(32)) | bound

    def sample(self, word: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A path for each occurrence: its number of pieces, and all pieces in order."""
        at, live = self.size[word], np.arange(len(word))
        count, steps = np.zeros(len(word), np.int64), []
        while len(live):
            chance = _mixed(seeds[live] + np.uint64((len(steps) + 1) * _STEP % 2**64)) >> np.uint64(32)
            node = (self.base[at[live]] + word[live]).astype(np.uint64)
            edge = np.searchsorted(self.bounds, (node << np.uint64(32)) | chance)
            steps.append((live, self.piece[edge]))
            count[live] += 1
            at[live] -= self.length[edge]
            live = live[at[live] > 0]
        pieces, end = np.empty(count.sum(), np.int64), np.cumsum(count)
        for n, (which, piece) in enumerate(steps):
            pieces[end[which] - 1 - n] = piece
        return count, pieces


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from counters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def encode(vocabulary: Vocabulary, texts: list[str], keys: list, seed: int = 0, sharpness: float = 1.0) -> list[np.ndarray]:
    """Sampled piece ids of each text."""
    number: dict[str, int] = {}
    split = [t.split(" ") for t in texts]
    numbered = [[number.setdefault(w, len(number)) for w in words] for words in split]
    if not number:
        return []
    lattice = Lattice(vocabulary, list(number), sharpness)
    sizes = np.array([len(n) for n in numbered])
    words = lattice.rank[np.concatenate([np.array(n, np.int64) for n in numbered])]
    rows = np.array([int.from_bytes(hashlib.blake2b(f"{seed}|{k}".encode(), digest_size=8).digest()) for k in keys], np.uint64)
    nth = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    count, pieces = lattice.sample(words, _mixed(np.repeat(rows, sizes) + nth.astype(np.uint64) * _WORD))
    ends = np.cumsum(count)[np.cumsum(sizes) - 1]
    return [_spelled(vocabulary, part) for part in np.split(pieces, ends[:-1])]


def _spelled(vocabulary: Vocabulary, pieces: np.ndarray) -> np.ndarray:
    """Negative numbers stand for characters without a piece; they become bytes."""
    bare = np.flatnonzero(pieces < 0)
    if not len(bare):
        return pieces
    one = bare[pieces[bare] >= -128]
    pieces[one] = vocabulary.byte_ids[-1 - pieces[one]]
    many = np.flatnonzero(pieces < 0)
    if not len(many):
        return pieces
    data = [chr(-1 - p).encode("utf-8", "surrogatepass") for p in pieces[many].tolist()]
    widths = np.ones(len(pieces), np.int64)
    widths[many] = [len(d) for d in data]
    out = np.repeat(pieces, widths)
    out[out < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
    return out


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_documents(
    docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0, key: str = "doc_id", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add piece_ids, n_pieces and lossless (whether decoding gives the text back).

    `model` is the content of a SentencePiece model file. A higher `sharpness`
    draws likelier segmentations; `key` names the column that seeds each row.
    """

    def start():
        vocabulary = _vocabulary(model)

        def work(texts, keys):
            ids = encode(vocabulary, texts, keys, seed, sharpness)
            same = [vocabulary.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            return [lists, np.diff(offsets).astype(np.int32), same]

        return work

    fields = {"piece_ids": "array<int>", "n_pieces": "int", "lossless": "boolean"}
    return add_from_text(docs, fields, start, keep=keep, text=text, key=key, slice_bytes=2_000_000)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default, the piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def pieces_report(spark: SparkSession, root: str) -> DataFrame:
    """Sampled pieces of every document of the folder's `documents`."""
    return encode_documents(read_table(spark, root, "documents"), read_model(), keep=["doc_id"])
