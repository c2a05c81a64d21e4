"""Token counts under a unigram model, computed on a trie of distinct pre-tokens.

A pre-token is a run of characters other than ASCII white space, with the
word-start mark in front. Each task puts the distinct pre-tokens of a slice of
texts into a trie. The best segmentation of a prefix ends in some piece and
continues the best segmentation of a shorter prefix, so its score is computed
once for all pre-tokens that share it, for all prefixes of one length at a
time. The count at a pre-token's last node is its number of tokens. Pre-tokens
of more than ``LONG_BYTES`` bytes, such as encoded data or text without spaces,
hardly share prefixes; they are scored one by one, in time that grows with
their length only.

The vocabulary file gives the pieces in order of rank. Piece ``r`` gets the
probability of a Zipf law, proportional to ``1 / (r + 2.7)``. A character
that no segmentation into pieces covers counts as its UTF-8 bytes.

Defined results: a null or blank text has no tokens. Equal texts have equal
counts. Segmentations of equal score keep the longer last piece.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.llm.words import row_slices, span_hashes, split_runs, text_bytes

WORD_START = "▁".encode()
SLICE_BYTES = 4 << 20
LONG_BYTES = 200

_BASE = np.uint64(0xA24BAED4963EE407)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LONG_BLOCK = 1 << 16
_SPREAD = np.uint64(0x9FB21C651E98DF25)
_BITS = 22
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CHARACTER_BYTES = np.array([1] * 128 + [0] * 64 + [2] * 32 + [3] * 16 + [4] * 16)
_CHARACTER_SIZES = _CHARACTER_BYTES.tolist()


def read_pieces(path: str | None = None) -> list[str]:
    """Pieces of a sentencepiece model in order of rank, without control and byte pieces.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


def zipf_scores(count: int) -> np.ndarray:
    """Log-probabilities of ``count`` ranks."""
    weight = 1 / (np.arange(count) + 2.7)
    return np.log(weight / weight.sum())


def _hash_word(word: bytes) -> int:
    value = 0
    for byte in word:
        value = (value * int(_BASE) + byte + 1) % (1 << 64)
    return value


class UnigramModel:
    """Pieces with scores, found by the hash of their bytes."""

    def __init__(self, pieces: list[str]) -> None:
        scores = zipf_scores(len(pieces))
        self.fallback = float(scores.min()) - 10 if len(pieces) else -10.0
        by_length: dict[int, list[tuple[int, float]]] = {}
        for piece, score in zip(pieces, scores, strict=True):
            by_length.setdefault(len(piece.encode()), []).append((_hash_word(piece.encode()), float(score)))
        self.lengths = []
        for length, entries in sorted(by_length.items(), reverse=True):
            entries.sort()
            self.lengths.append(
                (length, np.array([h for h, _ in entries], np.uint64), np.array([s for _, s in entries]))
            )
        every = np.concatenate([h for _, h, _ in self.lengths]) if self.lengths else np.zeros(0, np.uint64)
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[(every * _SPREAD) >> np.uint64(64 - _BITS)] = True

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each of ``words``, which are distinct and sorted."""
        long = np.array([len(w) > LONG_BYTES for w in words], bool)
        tokens = np.zeros(len(words), np.int64)
        tokens[~long] = self._count_together([w for w in words if len(w) <= LONG_BYTES])
        tokens[long] = [self._count_alone(w) for w in words if len(w) > LONG_BYTES]
        return tokens

    def _endings(self, word: bytes) -> Iterator[tuple[int, list[list[tuple[int, float]]]]]:
        """Length and score of the pieces that end at each place of a word, longest first, block by block."""
        up, down = (np.full(_LONG_BLOCK + 512, base, np.uint64) for base in (_BASE, _BASE_INVERSE))
        up[0] = down[0] = 1
        up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        longest = max([length for length, _, _ in self.lengths], default=0)
        for first in range(0, len(word), _LONG_BLOCK):
            begin = max(first - longest, 0)
            data = np.frombuffer(word[begin : first + _LONG_BLOCK], np.uint8).astype(np.uint64) + np.uint64(1)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * down[: len(data)], dtype=np.uint64)])
            found: list[list[tuple[int, float]]] = [[] for _ in range(len(data) - (first - begin))]
            for length, hashes, scores in self.lengths:
                end = np.arange(max(length, first - begin + 1), len(data) + 1)
                value = (total[end] - total[end - length]) * up[end - 1]
                maybe = np.flatnonzero(self.seen[(value * _SPREAD) >> np.uint64(64 - _BITS)])
                at = np.minimum(np.searchsorted(hashes, value[maybe]), len(hashes) - 1)
                hit = hashes[at] == value[maybe]
                for place, score in zip((end[maybe[hit]] - 1 - (first - begin)).tolist(), scores[at[hit]].tolist(), strict=True):
                    found[place].append((length, score))
            yield first, found

    def _count_alone(self, word: bytes) -> int:
        best, count = [0.0], [0]
        for first, found in self._endings(word):
            for end, pieces in enumerate(found, first + 1):
                top, steps = -math.inf, 0
                for length, score in pieces:
                    total = best[end - length] + score
                    if total > top:
                        top, steps = total, count[end - length] + 1
                for length in range(1, min(4, end) + 1):
                    if _CHARACTER_SIZES[word[end - length]] == length:
                        total = best[end - length] + self.fallback
                        if total > top:
                            top, steps = total, count[end - length] + length
                best.append(top)
                count.append(steps)
        return count[-1]

    def _count_together(self, words: list[bytes]) -> np.ndarray:
        size = np.array([len(w) for w in words])
        start = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words), np.uint8)
        tokens = np.zeros(len(words), np.int64)
        longest = max([length for length, _, _ in self.lengths] + [4])
        # Per depth: each word's node, and the nodes' hashes, best scores and counts.
        levels = {0: (np.zeros(len(words), np.int32), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))}
        value, active = np.zeros(len(words), np.uint64), np.arange(len(words))
        for depth in range(1, int(size.max(initial=0)) + 1):
            active = active[size[active] >= depth]
            value[active] = value[active] * _BASE + data[start[active] + depth - 1] + np.uint64(1)
            here = value[active]
            new = np.ones(len(active), bool)
            new[1:] = here[1:] != here[:-1]
            node = np.zeros(len(words), np.int32)
            node[active] = np.cumsum(new) - 1
            first, here = active[new], here[new]
            best, count = np.full(len(first), -np.inf), np.zeros(len(first), np.int64)
            for length, hashes, scores in self.lengths:
                if length > depth:
                    continue
                nodes, before, score, steps = levels[depth - length]
                above = nodes[first]
                piece = here - before[above] * np.uint64(pow(int(_BASE), length, 1 << 64))
                maybe = np.flatnonzero(self.seen[(piece * _SPREAD) >> np.uint64(64 - _BITS)])
                at = np.minimum(np.searchsorted(hashes, piece[maybe]), len(hashes) - 1)
                hit = hashes[at] == piece[maybe]
                maybe, at = maybe[hit], at[hit]
                total = score[above[maybe]] + scores[at]
                better = total > best[maybe]
                best[maybe[better]] = total[better]
                count[maybe[better]] = steps[above[maybe[better]]] + 1
            for length in range(1, min(4, depth) + 1):
                nodes, _, score, steps = levels[depth - length]
                whole = np.flatnonzero(_CHARACTER_BYTES[data[start[first] + depth - length]] == length)
                above = nodes[first[whole]]
                total = score[above] + self.fallback
                better = total > best[whole]
                best[whole[better]] = total[better]
                count[whole[better]] = steps[above[better]] + length
            levels[depth] = node, here, best, count
            levels.pop(depth - longest, None)
            done = active[size[active] == depth]
            tokens[done] = count[node[done]]
        return tokens


def token_count(text: str | Column, model: UnigramModel) -> Column:
    """Struct of ``n_pretokens`` and ``n_tokens`` for a text column."""

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = [np.zeros((0, 2), np.int64)]
        for first, last in row_slices(offsets, SLICE_BYTES):
            at = offsets[first : last + 1] - offsets[first]
            raw = data[offsets[first] : offsets[last]]
            starts, ends = split_runs(~_IS_SPACE[raw], at)
            _, one, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
            words = [WORD_START + raw[a:b].tobytes() for a, b in zip(starts[one], ends[one], strict=True)]
            order = sorted(range(len(words)), key=words.__getitem__)
            counts = np.zeros(len(words), np.int64)
            counts[order] = model.count([words[i] for i in order])
            total = np.concatenate([[0], np.cumsum(counts[which])])
            cut = np.searchsorted(starts, at)
            found.append(np.column_stack([np.diff(cut), total[cut[1:]] - total[cut[:-1]]]))
        both = np.concatenate(found)
        return pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["n_pretokens", "n_tokens"])

    return F.arrow_udf(run, "struct<n_pretokens: long, n_tokens: long>")(text)
