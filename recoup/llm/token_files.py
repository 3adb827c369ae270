"""Token ids in compact files, coded with a static range asymmetric numeral system (rANS).

A corpus of token ids is one long sequence in ascending document order. It is cut into
blocks of whole documents, and every block is coded on its own with one frequency table
that all blocks share, so any block can be decoded without the others.

Inside a block the ids are dealt over interleaved lanes, one coder state each, which
numpy advances together. A block's row holds

* ``checkpoint``: the lanes' final states, from which decoding starts,
* ``payload``: the coded stream, 32-bit words in the order in which the decoder needs them,
* ``doc_ids`` and ``lengths``: the documents in the block and their numbers of ids,
* ``first_token``: ids in all blocks before, so a reader finds any position,
* ``crc``: CRC-32 of the decoded ids, checked on reading.

Blocks are rows of a Parquet table, written and committed by Spark: it stores them on any
file system and repeats the work of a lost executor. ``frequencies`` beside them is the
shared table. The coder follows J. Duda's published rANS with 64-bit states.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.llm import text as tx

#: Frequencies add up to 2 ** SCALE, enough for vocabularies of up to about a million ids.
SCALE = 22
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

BLOCK_TYPE = (
    "shard int, block int, first_token bigint, doc_ids binary, lengths binary, n_tokens bigint, lanes int, checkpoint binary, "
    "payload binary, crc bigint"
)
TOKENS_TYPE = "doc_id bigint, n_tokens bigint, ids binary, counts binary"
DOC_TYPE = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integers that add up to ``2 ** SCALE``; every id that occurs gets 1 or more."""
    total, size = int(counts.sum()), 1 << SCALE
    if not total:
        return np.zeros(len(counts), np.uint32)
    used = counts > 0
    scaled = np.where(used, np.maximum(1, (counts / total * (size - used.sum())).astype(np.int64)), 0)
    scaled[np.argmax(scaled)] += size - scaled.sum()
    return scaled.astype(np.uint32)


_KINDS = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
_BLOCK = pa.schema([(name, _KINDS[kind]) for name, kind in (part.split() for part in BLOCK_TYPE.split(", "))])
#: Stands for a null document id in a block.
NO_ID = np.iinfo(np.int64).min


@dataclass
class Coder:
    """Codes and decodes runs of ids with one frequency table."""

    frequencies: np.ndarray

    def __post_init__(self) -> None:
        self.size = self.frequencies.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self._slots: np.ndarray | None = None

    def encode(self, ids: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """The lanes' final states and the stream. Id i goes to lane i mod ``lanes``."""
        state = np.full(lanes, _LOW, np.uint64)
        out: list[np.ndarray] = []
        shift = np.uint64(63 - SCALE)
        for at in range((len(ids) - 1) // lanes * lanes if len(ids) else -1, -1, -lanes):
            row = ids[at : at + lanes]
            x, size = state[: len(row)], self.size[row]
            full = (x >> shift) >= size
            if full.any():
                out.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
                x = np.where(full, x >> _WORD, x)
            whole = x // size
            state[: len(row)] = (whole << np.uint64(SCALE)) + (x - whole * size) + self.start[row]
        return state, np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)

    def decode(self, n: int, state: np.ndarray, stream: np.ndarray) -> np.ndarray:
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.size), dtype=np.uint32), self.frequencies)
        state, lanes, read = state.copy(), len(state), 0
        ids = np.empty(n, np.uint32)
        mask = np.uint64((1 << SCALE) - 1)
        for at in range(0, n, lanes):
            x = state[: min(lanes, n - at)]
            slot = x & mask
            row = self._slots[slot]
            ids[at : at + len(x)] = row
            x = self.size[row] * (x >> np.uint64(SCALE)) + slot - self.start[row]
            short = x < _LOW
            some = int(short.sum())
            x[short] = (x[short] << _WORD) | stream[read : read + some]
            read += some
            state[: len(x)] = x
        return ids


def _strings(words: pa.Array) -> list[str | None]:
    return words.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist


def _joined(ids: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ids, one after another, and where each begins and the last ends. Run i is ``ids[ends[i]:ends[i + 1]]``."""
    sizes = ends[which + 1] - ends[which]
    total = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.arange(total[-1]) + np.repeat(ends[which] - total[:-1], sizes)], total


class WordwiseTokenizer:
    """Encodes texts with a byte-level BPE of the tokenizers library, each distinct word once.

    Such a tokenizer first cuts a text into pieces, and no piece runs from a visible
    character into white space. So a text may be cut before any space that follows a
    visible character, and its ids are those of the parts, one after another. Words
    repeat, which saves most of the work, the more so without the punctuation marks after
    them: a piece holds letters, digits or marks, so a word's marks are pieces of their
    own. About ``keep`` words are kept at most.

    An added token such as an end mark that a text spells out gets its own id, as the
    library does by default; with ``special_as_text`` its characters are ordinary text.
    Added tokens must hold no white space.

    Most parts are a space and a word and are named by the word; any other part by a
    tuple of its text.
    """

    _CUT = re.compile(r"(?<=\S)(?= )")
    #: White space of any kind, in the notation of Arrow's regular expressions.
    _SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"

    _MARKS = string.punctuation

    def __init__(self, tokenizer_json: str, keep: int = 1_200_000, special_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, for which the library's threads would only compete
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]  # one character stands for each byte
        added = {i: x.content for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes[list(added)] = [len(x.encode()) for x in added.values()]
        self.added = re.compile("|".join(map(re.escape, added.values())) or r"(?!)")
        self.keep = keep
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str | tuple[str], int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(2, np.int64)  # word 0 has no ids

    def _learn(self, names: list[str | tuple[str]]) -> None:
        words = pa.array([x for x in names if isinstance(x, str)], pa.string())
        alike = pc.invert(pc.match_substring_regex(words, f"^$|{self._SPACE}$"))
        sizes = pc.binary_length(words.filter(alike)).to_numpy().astype(np.int64)
        plain = _strings(words.filter(alike))
        other = [x for x in names if isinstance(x, tuple)] + _strings(words.filter(pc.invert(alike)))
        batch = self.tokenizer.encode_batch_fast
        # Words that end in a visible character are encoded many at a time and told apart by their bytes.
        runs = [" " + " ".join(plain[i : i + 256]) for i in range(0, len(plain), 256)]
        ids = [np.array(x.ids, np.uint32) for x in batch(runs, add_special_tokens=False)]
        joined = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        sizes = np.diff(np.searchsorted(np.cumsum(self.bytes[joined]), np.cumsum(sizes + 1)), prepend=-1)
        alone = [x.ids for x in batch([x[0] if isinstance(x, tuple) else f" {x}" for x in other], add_special_tokens=False)]
        new = np.concatenate([joined, np.array([i for x in alone for i in x], np.uint32)])
        ends = np.cumsum(np.concatenate([sizes, [len(x) for x in alone]]).astype(np.int64)) + self.ends[-1]
        self.known.update(zip([*plain, *other], range(len(self.ends) - 1, len(self.ends) - 1 + len(ends)), strict=True))
        used = int(self.ends[-1])
        if used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(new)), np.uint32)])
        self.ids[used : used + len(new)] = new
        self.ends = np.concatenate([self.ends, ends])

    def _parts(self, texts: pa.Array) -> tuple[list[str | tuple[str]], np.ndarray, np.ndarray]:
        """Names of the texts' parts, which of them each part in turn has, and the number of parts of each text."""
        # Where white space comes before a space, a cut at every space would be wrong.
        odd = pc.fill_null(pc.match_substring_regex(texts, f"{self._SPACE} "), False).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        counts = np.zeros(len(texts), np.int64)
        counts[~odd] = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        found = split.flatten().dictionary_encode()
        names, which = _strings(found.dictionary), found.indices.to_numpy().astype(np.int64)
        first = (np.cumsum(counts) - counts)[counts > 0]  # no space comes before a text's first word
        start = [(names[i],) for i in which[first]]
        which[first] = len(names) + np.arange(len(first))
        cut = [[(x,) for x in self._CUT.split(t)] for t in texts.filter(pa.array(odd)).to_pylist()]
        counts[odd] = [len(x) for x in cut]
        names += start
        order = np.empty(int(counts.sum()), np.int64)
        of_odd = np.repeat(odd, counts)
        order[~of_odd] = which
        order[of_odd] = len(names) + np.arange(int(of_odd.sum()))
        return names + list(chain.from_iterable(cut)), order, counts

    def _without_marks(self, names: list[str | tuple[str]]) -> tuple[list[str | tuple[str]], list[int], list[tuple[str]]]:
        """The names without punctuation marks at the end, which of them had any, and those marks.

        A name with an added token stays whole, as the marks may belong to the token.
        """
        words = [x.rstrip(self._MARKS) if isinstance(x, str) else x for x in names]
        cut, marks = [], []
        for i in [i for i, (x, word) in enumerate(zip(names, words, strict=True)) if len(x) > len(word)]:
            if words[i][-1:].isalnum() and not self.added.search(names[i]):
                cut.append(i)
                marks.append((names[i][len(words[i]) :],))
            else:
                words[i] = names[i]
        return words, cut, marks

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end_id`` after each text, and the number of ids of each text."""
        if len(self.known) > self.keep:
            self._clear()
        names, order, counts = self._parts(texts)
        words, cut, marks = self._without_marks(names)
        pieces = words + marks
        known = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        if len(missing := np.flatnonzero(known < 0)):
            new = [pieces[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            known[missing] = [self.known[x] for x in new]
        pairs = np.zeros((len(words), 2), np.int64)
        pairs[:, 0] = known[: len(words)]
        pairs[cut, 1] = known[len(words) :]
        ids, ends = _joined(self.ids, self.ends, pairs.ravel())
        ids, total = _joined(ids, ends[::2], order)
        stops = total[np.cumsum(counts)]
        return np.insert(ids, stops, end_id), np.diff(stops, prepend=0) + 1


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str, special_as_text: bool = False) -> WordwiseTokenizer:
    """One tokenizer for a Python worker, which runs many tasks and so keeps the words it knows."""
    return WordwiseTokenizer(tokenizer_json, special_as_text=special_as_text)


def tokenized(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", special_as_text: bool = False
) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids``, compressed 32-bit integers.

    One row of each slice of documents has ``counts``: how often the slice holds each id,
    compressed in the same way. Counting all ids then needs no second pass over them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_json, special_as_text)
        for batch in batches:
            for at, part in tx.slices(batch.column(1), 8_000_000):
                ids, sizes = tokenizer.encode(part, end_id)
                rows = [pack(x) for x in np.split(ids, np.cumsum(sizes)[:-1])]
                counts = [pack(np.bincount(ids)), *repeat(None, len(part) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(sizes), pa.array(rows, pa.binary()), pa.array(counts, pa.binary())],
                    ["doc_id", "n_tokens", "ids", "counts"],
                )

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, TOKENS_TYPE)


def pack(ids: np.ndarray) -> bytes:
    """Ids as bytes, those of equal significance together, which compress well."""
    return zstandard.compress(b"".join((ids >> k).astype(np.uint8) for k in (0, 8, 16, 24)), 1)


def unpack(data: bytes) -> np.ndarray:
    parts = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).astype(np.uint32)
    return parts[0] | parts[1] << 8 | parts[2] << 16 | parts[3] << 24


def token_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one small table per task is summed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for part in batch.column(0):
                more = unpack(part.as_py())
                if len(more) > len(counts):
                    counts, more = more.astype(np.int64), counts
                counts[: len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    found = tokens.select("counts").where("counts is not null").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    return counts


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, block_tokens: int = 1 << 21, lanes: int = 4096,
    special_as_text: bool = False,
) -> None:
    """Tokenise all documents and write them below ``path``, which must not exist.

    ``path/tokens`` is an intermediate table, ``path/frequencies`` the shared table and
    ``path/blocks`` the coded blocks, of ``block_tokens`` ids or one longer document
    each. A null or empty text has the end id alone. Documents come in ascending order
    of ``doc_id``, a null one first; rows that repeat an id stay, in any order.
    ``special_as_text``: see ``WordwiseTokenizer``.
    """
    spark = docs.sparkSession
    tokenized(docs, tokenizer_json, end_id, special_as_text=special_as_text).write.option("compression", "uncompressed").parquet(f"{path}/tokens")
    tokens = spark.read.schema(TOKENS_TYPE).parquet(f"{path}/tokens")
    frequencies = frequency_table(token_counts(tokens))
    table = spark.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary")
    table.coalesce(1).write.parquet(f"{path}/frequencies")

    tokens, starts = _in_shards(tokens, block_tokens * 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        shard, block, first, size = -1, 0, 0, 0
        names: list[int | None] = []
        rows: list[np.ndarray] = []

        def done() -> pa.RecordBatch:
            ids = np.concatenate(rows)
            own = int(np.clip(len(ids) // 64, 1, lanes))  # few lanes for few ids: each costs eight bytes
            states, stream = coder.encode(ids, own)
            values = {
                "shard": shard, "block": block, "first_token": first,
                "doc_ids": np.array([NO_ID if x is None else x for x in names], "<i8").tobytes(),
                "lengths": np.array([len(x) for x in rows], "<i8").tobytes(),
                "n_tokens": len(ids), "lanes": own, "checkpoint": states.astype("<u8").tobytes(),
                "payload": stream.astype("<u4").tobytes(), "crc": zlib.crc32(ids.astype("<u4").tobytes()),
            }
            return pa.RecordBatch.from_pylist([values], _BLOCK)

        for batch in batches:
            for to, name, data in zip(*batch.columns, strict=True):
                ids = unpack(data.as_py())
                if rows and (size + len(ids) > block_tokens or to.as_py() != shard):
                    yield done()
                    block, first, names, rows, size = block + 1, first + size, [], [], 0
                if to.as_py() != shard:
                    shard, block = to.as_py(), 0
                    first = starts[shard]
                names.append(name.as_py())
                rows.append(ids)
                size += len(ids)
        if rows:
            yield done()

    ordered = tokens.select("shard", "doc_id", "ids").repartition(len(starts), "shard").sortWithinPartitions("shard", "doc_id")
    ordered.mapInArrow(run, BLOCK_TYPE).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _in_shards(tokens: DataFrame, shard_tokens: int) -> tuple[DataFrame, list[int]]:
    """Add ``shard``, a range of ids with about ``shard_tokens`` tokens, and return the ids before each shard."""
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    parts = max(1, -(-total // shard_tokens))
    cuts = [k / parts for k in range(1, parts)]
    found = tokens.agg(F.percentile_approx("doc_id", cuts, 100 * parts)).first()[0] if cuts else None
    bounds = np.unique(np.array(found or [], np.int64))

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)), pa.int32())

    tokens = tokens.withColumn("shard", shard("doc_id"))
    sizes = np.zeros(len(bounds) + 1, np.int64)
    for row in tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect():
        sizes[row["shard"]] = row["n"]
    return tokens, [int(x) for x in np.cumsum(sizes) - sizes]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: its id, its first token's position, its length and its ids.

    Blocks are decoded in parallel; a block whose ids don't match its checksum fails the read.
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/frequencies").first()
    frequencies = np.frombuffer(stored["frequencies"], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = coder.decode(row["n_tokens"], np.frombuffer(row["checkpoint"], "<u8"), np.frombuffer(row["payload"], "<u4"))
            if zlib.crc32(ids.astype("<u4").tobytes()) != row["crc"]:
                raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
            lengths, names = np.frombuffer(row["lengths"], "<i8"), np.frombuffer(row["doc_ids"], "<i8")
            at = np.cumsum(lengths) - lengths
            parts = [x.astype("<u4").tobytes() for x in np.split(ids, at[1:])]
            arrays = [pa.array(names, mask=names == NO_ID), pa.array(at + row["first_token"]), pa.array(lengths), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, DOC_TYPE)
