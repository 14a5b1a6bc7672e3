"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the same
byte, the text falls into groups that each hold the same bytes in both. These common
ends are found by galloping: the shorter list of ends drives. Each end is sought in the
longer list from the place of a nearby one, first by steps that double, then by
halving. The places are ranks, and the differences between neighbouring ranks tell
which tokens of the longer list overlap each token of the shorter one.

No token of either vocabulary reaches across a single space between two words. So a
block of texts is cut there, each distinct word is encoded and aligned once, end to end
with all others, and a text's results are sums over its words.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import os
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kesan.session import materialize

#: Texts are handled in blocks of about this many characters; a longer one makes its own.
BLOCK_CHARS = 2_000_000
#: Id pairs counted at once in a task, before they are handed over.
PAIRS_AT_ONCE = 1 << 20
#: Most id pairs that are sent to the workers at once. More pairs take several passes.
MOST_PAIRS = 4_000_000

#: How byte-level vocabularies cut texts before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two words, which only begins tokens.
CUT = re.compile(r"(?<=\S) (?=\S)")


class ByteLevel:
    """A byte-level BPE vocabulary whose ids follow its merges, from a tokenizer's JSON.

    Its tokens always give a text back. Names of special tokens are plain text.
    """

    def __init__(self, data: bytes):
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        tokenizer = json.loads(data)
        special = {t["content"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): k for token, k in tokenizer["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.bytes[k] = token
        self.sizes = np.array([len(x) for x in self.bytes])
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of a space with each word."""
        plain = [w for w in words if w and w == w.strip()]
        ids = self.encoding.encode_ordinary(" " + " ".join(plain)) if plain else []
        ends = np.cumsum(self.sizes[ids])
        at = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in plain])) + 1
        found = dict(zip(plain, (ids[a:b] for a, b in zip([0, *at], at))))
        return [found[w] if w in found else self.encoding.encode_ordinary(" " + w) for w in words]


class Pieces:
    """A SentencePiece vocabulary that puts a space before a text."""

    def __init__(self, data: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.bytes = [bytes([int(p.id_to_piece(k)[3:5], 16)]) if p.is_byte(k) else p.id_to_piece(k).replace("▁", " ").encode()
                      for k in range(p.vocab_size())]
        if any(b" " in x.lstrip(b" ") for x in self.bytes):
            raise ValueError("a piece holds a space after another character")
        self.sizes = np.array([len(x) for x in self.bytes])

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.processor.encode(words, num_threads=1)


def vocabulary_files(byte_level_path: str | None = None, pieces_path: str | None = None) -> tuple[bytes, bytes]:
    """Contents of both files, by default byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), pieces_path or os.path.join(folder, "piece_bpe_32k.model")
    return tuple(Path(p).read_bytes() for p in paths)


@functools.lru_cache(maxsize=1)
def _tokenizers(files: tuple[bytes, bytes]) -> tuple[ByteLevel, Pieces]:
    """A worker builds both once."""
    return ByteLevel(files[0]), Pieces(files[1])


def gallop(sought: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each sought value the number of smaller ends. Both ascend.

    Every second value starts from the place of its neighbour, of these every second
    one from the place of theirs, and so on; each such level is sought at once.
    """
    place = np.zeros(len(sought), np.int64)
    stride = 1 << max(0, len(sought) - 1).bit_length()
    level = np.zeros(min(1, len(sought)), np.int64)
    while stride:
        value, low = sought[level], place[np.maximum(level - stride, 0)]
        # Steps double until an end is not smaller.
        high, going, step = low.copy(), np.arange(len(level)), 1
        while len(going):
            going = going[high[going] < len(ends)]
            going = going[ends[high[going]] < value[going]]
            low[going] = high[going] + 1
            high[going] = np.minimum(high[going] + step, len(ends))
            step *= 2
        # The answer lies between the last two steps.
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            smaller = ends[middle] < value[going]
            low[going] = np.where(smaller, middle + 1, low[going])
            high[going] = np.where(smaller, high[going], middle)
            going = going[low[going] < high[going]]
        place[level] = low
        stride //= 2
        level = np.arange(stride, len(sought), 2 * stride) if stride else level
    return place


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two ascending lists of token ends with the same last end.

    Returns where each group ends in a and in b (exclusive ranks), and the ranks in a
    and in b of all pairs of tokens that share bytes.
    """
    if len(a) > len(b):
        b_ends, a_ends, of_b, of_a = overlaps(b, a)
        return a_ends, b_ends, of_a, of_b
    last = gallop(a, b)
    common = b[last] == a if len(a) else np.zeros(0, bool)
    first = np.concatenate([[0], (last + common)[:-1]]) if len(a) else last
    shared = last + 1 - first
    of_a = np.repeat(np.arange(len(a)), shared)
    of_b = np.arange(len(of_a)) + np.repeat(first - (np.cumsum(shared) - shared), shared)
    at = np.flatnonzero(common)
    return at + 1, last[at] + 1, of_a, of_b


def _starts(lists: list) -> np.ndarray:
    return np.cumsum([0, *map(len, lists)])


class Block:
    """Some texts as numbers of distinct words, and the alignment of these words."""

    def __init__(self, texts: list[str], first: ByteLevel, second: Pieces):
        words = [CUT.split(t) for t in texts]
        number = defaultdict(count().__next__)
        self.texts_from = _starts(words)
        self.words = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, self.texts_from[-1])
        distinct = list(number)
        a, b = first.encode(distinct), second.encode(distinct)
        # An empty text is one empty word, which the second vocabulary doesn't give back either.
        lost = np.array([b"".join(map(second.bytes.__getitem__, ids)) != (" " + w).encode() for w, ids in zip(distinct, b)], bool)
        if lost.any():
            for k in np.flatnonzero(lost):
                a[k], b[k] = [], []
            whole = self.per_text(lost) == 0
            sizes = np.diff(self.texts_from)
            self.words = self.words[np.repeat(whole, sizes)]
            self.texts_from = np.concatenate([[0], np.cumsum(sizes * whole)])
        self.a_from, self.b_from = _starts(a), _starts(b)
        self.a, self.b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        self.a_ends, self.b_ends, self.of_a, self.of_b = overlaps(np.cumsum(first.sizes[self.a]), np.cumsum(second.sizes[self.b]))
        self.links_from = np.searchsorted(self.of_a, self.a_from)

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        return _per_text(of_word, self.words, self.texts_from)

    def sizes(self) -> list[np.ndarray]:
        """Each text's tokens in both vocabularies, its groups and its links."""
        groups = np.searchsorted(self.a_ends, self.a_from, side="right")
        return [self.per_text(np.diff(x)) for x in (self.a_from, self.b_from, groups, self.links_from)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's links as places among distinct pairs of ids, these pairs, and how many links of all texts join them."""
        link, pairs = pd.factorize(self.a[self.of_a] << 32 | self.b[self.of_b])
        times = np.repeat(np.bincount(self.words, minlength=len(self.links_from) - 1), np.diff(self.links_from))
        return link, pairs, np.bincount(link, times, len(pairs)).astype(np.int64)

    def written(self) -> Iterator[str]:
        """Each text's groups as decimal ids, such as 1,2|7;3|8,9."""
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[self.a_ends - 1], b_last[self.b_ends - 1] = 1, 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        ids = np.empty(len(self.a) + len(self.b), object)
        ids[np.arange(len(self.a)) + np.concatenate([[0], self.b_ends])[a_group]] = _decimals(",|")[self.a * 2 + a_last]
        ids[np.arange(len(self.b)) + self.a_ends[b_group]] = _decimals(",;")[self.b * 2 + b_last]
        ids, starts = ids.tolist(), (self.a_from + self.b_from).tolist()
        words = np.array(["".join(ids[a:b]) for a, b in zip(starts, starts[1:])], object)[self.words].tolist()
        for a, b in zip(self.texts_from, self.texts_from[1:]):
            yield "".join(words[a:b])[:-1]


def _per_text(of_word: np.ndarray, words: np.ndarray, texts_from: np.ndarray) -> np.ndarray:
    """Sums over each text's words, from a number for each distinct word."""
    return np.diff(np.concatenate([[0], np.cumsum(of_word.astype(np.int64)[words])])[texts_from])


@functools.lru_cache(maxsize=2)
def _decimals(marks: str) -> np.ndarray:
    """Every id below 2^17 in decimal digits, followed by each of the two marks."""
    return np.array([f"{k}{m}" for k in range(1 << 17) for m in marks], object)


def _blocks(lengths: list[int]) -> Iterator[slice]:
    first = size = 0
    for k, length in enumerate(lengths):
        if k > first and size + length > BLOCK_CHARS:
            yield slice(first, k)
            first, size = k, 0
        size += length
    if lengths:
        yield slice(first, len(lengths))


#: A stored block: what is known of each text, and what its links are summed from. The
#: latter is packed, as only the workers look into it.
_TEXTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
_BLOCK = ", ".join(f"{c} array<{'string' if c == 'groups' else 'long'}>" for c in _TEXTS) + ", links binary"


def _row(lists: dict[str, pa.Array], links: bytes, **more: pa.Array) -> pa.RecordBatch:
    """One row with these arrays as its values."""
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    return pa.RecordBatch.from_pydict({k: one(x) for k, x in lists.items()} | {"links": pa.array([links], pa.binary())} | {k: one(x) for k, x in more.items()})


def _aligned(batches: Iterator[pa.RecordBatch], files, checksum: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _blocks(pc.utf8_length(batch.column(1)).fill_null(0).to_pylist()):
            block = Block([x or "" for x in batch.column(1)[part].to_pylist()], *_tokenizers(files.value))
            link, pairs, pair_count = block.pairs()
            groups = [hashlib.sha256(x.encode()).hexdigest() if x and checksum else x for x in block.written()]
            none = np.zeros(len(groups), np.int64)
            links = [x.astype(np.int32) for x in (block.texts_from, block.words, block.links_from, link)]
            texts = [*map(pa.array, [*block.sizes(), none, none]), pa.array(groups, pa.string())]
            yield _row({"id": batch.column(0)[part], **dict(zip(_TEXTS, texts))}, zstandard.compress(pickle.dumps((pairs, *links)), 1),
                       pair=pa.array(pairs), pair_count=pa.array(pair_count))


def _weighed(batches: Iterator[pa.RecordBatch], pairs) -> Iterator[pa.RecordBatch]:
    """Add what these pairs contribute to n_best and count_sum."""
    keys, counts, best = pairs.value
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in ("id", *_TEXTS)}
            packed = batch.column("links")[k].as_py()
            own, texts_from, words, links_from, link = pickle.loads(zstandard.decompress(packed))
            at = np.searchsorted(keys, own)
            found = keys[at] == own
            for name, share in (("n_best", found & best[at]), ("count_sum", np.where(found, counts[at], 0))):
                per_word = np.diff(np.concatenate([[0], np.cumsum(share.astype(np.int64)[link])])[links_from])
                row[name] = pa.array(row[name].to_numpy() + _per_text(per_word, words, texts_from))
            yield _row(row, packed)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(key, n, best): how many links of all documents join each id pair, and whether no pair with the same b has more.

    A key holds the id of a in its upper half and that of b in its lower one.
    """
    pairs = blocks.select(F.inline(F.arrays_zip("pair", "pair_count"))).where("pair_count > 0")
    # A window holds the pairs of one id: at most as many as the other vocabulary has tokens.
    most = F.max("n").over(Window.partitionBy(F.col("key").bitwiseAND(0xFFFFFFFF)))
    return pairs.groupBy(F.col("pair").alias("key")).agg(F.sum("pair_count").alias("n")).withColumn("best", F.col("n") == most)


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", checksum: bool = False, most_pairs: int = MOST_PAIRS,
          byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How each document's tokens in two vocabularies a and b cover each other.

    Columns: the id; n_a, n_b: tokens of a space with the text; n_groups; n_links: pairs
    of tokens that share bytes; n_best: links whose id pair is the most frequent one of
    all documents for its b id, ties included; count_sum: over the links, how often their
    id pair is linked in all documents; groups: the groups' ids, such as 1,2|7;3|8,9 with
    those of a first, or the SHA-256 of this with `checksum`.

    Null and empty texts, and texts that b doesn't give back byte by byte, have zeros
    and an empty string. Every row gives a row, also with null or repeated ids; other
    columns are ignored.

    Texts are read once. What their links are summed from is stored in blocks, and the
    counts of all id pairs then go to the workers in shares of about `most_pairs`.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast(vocabulary_files(byte_level_path, pieces_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = materialize(rows.mapInArrow(
        functools.partial(_aligned, files=files, checksum=checksum),
        f"id array<{rows.schema['id'].dataType.simpleString()}>, {_BLOCK}, pair array<long>, pair_count array<long>"), "aligned")
    pairs = materialize(pair_counts(blocks), "pair-counts")
    blocks = blocks.drop("pair", "pair_count")
    shares = max(1, math.ceil(pairs.count() / most_pairs))
    for k in range(shares):
        key, n, best = (c.to_numpy() for c in pairs.where(F.pmod(F.xxhash64("key"), F.lit(shares)) == k).toArrow().columns)
        order = np.argsort(key)
        # A last key that no pair has ends every search.
        shared = context.broadcast((np.append(key[order], np.iinfo(np.int64).max), np.append(n[order], 0), np.append(best[order], False)))
        blocks = (materialize(blocks, "aligned") if k else blocks).mapInArrow(functools.partial(_weighed, pairs=shared), blocks.schema)
    return blocks.select(F.inline(F.arrays_zip("id", *_TEXTS))).withColumnRenamed("id", id_col)


def alignment_report(docs: DataFrame) -> DataFrame:
    """Each document's alignment, with its groups as a checksum."""
    return align(docs, checksum=True).withColumnRenamed("groups", "groups_sha256")
