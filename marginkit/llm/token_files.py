"""Corpora as token ids in compressed files that can be read at random.

Documents are range-partitioned and sorted by id. Each task encodes its documents as
they stream past and closes a shard every ``SHARD_IDS`` ids, always after a whole
document, so it holds one shard (or one longer document) at a time. A shard is one
row of a Parquet table: the Re-Pair grammar of its ids with the length of every
rule's expansion, its document ids, and its place in the id stream. A document is
read by decoding its own symbols only.

Spark writes the files, so a repeated task replaces its own shards and none else.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marginkit.llm import pair_grammar
from marginkit.llm.pair_grammar import Grammar

SHARD_IDS = 1 << 18
# Texts are encoded in groups of about so many characters.
GROUP_CHARS = 1 << 20
# Pieces, parts of pieces and their ids remembered before that memory starts anew.
MOST_PIECES = 500_000
MOST_PARTS = 1_000_000
MOST_IDS = 1 << 24
# Signs that often follow a word, and words encoded in one text.
SIGNS = ".,;:!?)"
WORDS_AT_ONCE = 4096

# A shard's columns beside its document ids. Numbers are little-endian, 2 or (if wide) 4 bytes each.
SHARD_COLUMNS = {
    "part": "int",
    "part_start": "long",
    "n_ids": "long",
    "doc_sizes": "array<long>",
    "first_rule": "long",
    "wide": "boolean",
    "rules": "binary",
    "rule_lengths": "binary",
    "symbols": "binary",
    "doc_symbols": "array<long>",
}


class _Numbers(dict):
    """Number of each text; one not seen before gets the next number and waits in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        self.new.append(text)
        return number


class _Growing:
    """Numbers in one array that doubles when it is full."""

    def __init__(self, kind: type) -> None:
        self.items, self.size = np.empty(1 << 16, dtype=kind), 0

    def add(self, more: np.ndarray) -> None:
        size = self.size + len(more)
        if size > len(self.items):
            self.items = np.concatenate([self.items, np.empty(size, dtype=self.items.dtype)])
        self.items[self.size : size] = more
        self.size = size


class _IdLists:
    """Lists of ids, one after the other, that can be joined in any order."""

    def __init__(self) -> None:
        self.ids, self.stops = _Growing(np.int32), _Growing(np.int64)
        self.stops.add(np.zeros(1, dtype=np.int64))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.stops.add(self.ids.size + np.cumsum(sizes))
        self.ids.add(ids)

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of lists ``numbers``, and the size of each."""
        starts = self.stops.items[numbers]
        sizes = self.stops.items[numbers + 1] - starts
        shifts = starts - np.cumsum(sizes) + sizes
        places = np.repeat(shifts, sizes)
        places += np.arange(len(places))
        return self.ids.items[places], sizes


class TextEncoder:
    """Ids of texts.

    With ``by_words``, every distinct piece between spaces is looked up once. Most
    pieces are a word with a sign behind it; their words are encoded many at a time and
    told apart by the ids that end a word.
    """

    def __init__(self, definition: str, by_words: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_words = by_words
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.pieces, self.piece_ids = _Numbers(), _IdLists()
        self.parts, self.part_ids = _Numbers(), _IdLists()

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [text.ids for text in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum())), sizes

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_words:
            ids, sizes = self._encoded(texts)
            return np.split(ids, np.cumsum(sizes)[:-1])
        if len(self.pieces) > MOST_PIECES or self.piece_ids.ids.size > MOST_IDS:
            self.pieces, self.piece_ids = _Numbers(), _IdLists()
        if len(self.parts) > MOST_PARTS or self.part_ids.ids.size > MOST_IDS:
            self.parts, self.part_ids = _Numbers(), _IdLists()
        split = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in texts]
        counts = [len(pieces) for pieces in split]
        numbers = np.fromiter(
            map(self.pieces.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=sum(counts)
        )
        self._learn()
        ids, sizes = self.piece_ids.joined(numbers)
        stops = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return np.split(ids, stops[:-1])

    def _learn(self) -> None:
        """Find the ids of new pieces: a word and the signs behind it, or the piece as it is."""
        part, numbers = self.parts.__getitem__, []
        for piece in self.pieces.new:
            word = piece.rstrip(SIGNS)
            if word.isalpha():
                numbers.append(part(word.lower() if self.lowers and word.isascii() else word))
                numbers.append(part(piece[len(word) :]))
            else:
                numbers.append(part(piece))
                numbers.append(part(""))
        self.pieces.new.clear()
        new = self.parts.new
        for start in range(0, len(new), WORDS_AT_ONCE):
            self.part_ids.add(*self._parts(new[start : start + WORDS_AT_ONCE]))
        self.parts.new = []
        ids, sizes = self.part_ids.joined(np.array(numbers, dtype=np.int64))
        self.piece_ids.add(ids, sizes.reshape(-1, 2).sum(axis=1))

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.fromiter(map(str.isalpha, parts), dtype=bool, count=len(parts))
        words = [part for part in parts if part.isalpha()]
        ids, _ = self._encoded([" ".join(words)])
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) != len(words):
            return self._encoded(parts)
        others, other_sizes = self._encoded([part for part in parts if not part.isalpha()])
        # Put words and other parts back in their common order.
        sizes = np.empty(len(parts), dtype=np.int64)
        sizes[is_word], sizes[~is_word] = np.diff(ends, prepend=-1), other_sizes
        of_word = np.repeat(is_word, sizes)
        mixed = np.empty(len(of_word), dtype=np.int32)
        mixed[of_word], mixed[~of_word] = ids, others
        return mixed, sizes


@cache
def _encoder(definition: str, by_words: bool) -> TextEncoder:
    """One encoder a Python process, so the tasks that it runs share the words it has seen."""
    return TextEncoder(definition, by_words)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Document ids and texts in groups of bounded size."""
    for batch in batches:
        keys, texts, held = [], [], 0
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            keys.append(key)
            texts.append(text)
            held += len(text)
            if held >= GROUP_CHARS:
                yield keys, texts
                keys, texts, held = [], [], 0
        if keys:
            yield keys, texts


def _shard(part: int, start: int, keys: pa.Array, parts: list[np.ndarray]) -> pa.RecordBatch:
    """One row that holds the documents ``keys`` with the ids ``parts``."""
    sizes = np.array([len(ids) for ids in parts], dtype=np.int64)
    grammar = pair_grammar.compress(np.concatenate(parts), sizes)
    wide = grammar.first_rule + len(grammar.rules) > 1 << 16
    kind = "<u4" if wide else "<u2"
    row = {
        "doc_ids": pa.array([keys], pa.list_(keys.type)),
        "part": pa.array([part], pa.int32()),
        "part_start": [start],
        "n_ids": [int(sizes.sum())],
        "doc_sizes": [sizes],
        "first_rule": [grammar.first_rule],
        "wide": [wide],
        "rules": [grammar.rules.astype(kind).tobytes()],
        "rule_lengths": [grammar.lengths.astype("<u4").tobytes()],
        "symbols": [grammar.symbols.astype(kind).tobytes()],
        "doc_symbols": [grammar.counts],
    }
    return pa.RecordBatch.from_pydict(row)


def encoded(
    docs: DataFrame, tokenizer_file: str, end_id: int, by_words: bool = False, shard_ids: int = SHARD_IDS
) -> DataFrame:
    """Shards of the ids of all documents in ascending order of ``doc_id``, ``end_id`` after each.

    ``tokenizer_file`` is a definition of the tokenizers library, read where the job
    starts. ``by_words`` says that it drops white space, takes a run of letters apart from other
    signs and ends it with its own token, so every distinct word is encoded only once.

    Null and empty texts give the end id alone; texts of any length are encoded whole.
    Repeated ids stay separate documents, next to each other and in an order fixed by
    their texts; null ids come first. Other columns are ignored, an empty table gives
    no shards.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition, by_words)
        part, start = TaskContext.get().partitionId(), 0
        keys, parts, held = [], [], 0
        for new_keys, texts in _groups(batches):
            for key, ids in zip(new_keys, encode(texts)):
                keys.append(key)
                parts.append(np.append(ids, end_id))
                held += len(ids) + 1
                if held >= shard_ids:
                    yield _shard(part, start, pa.array(keys, key_type), parts)
                    keys, parts, start, held = [], [], start + held, 0
        if keys:
            yield _shard(part, start, pa.array(keys, key_type), parts)

    kind = docs.schema["doc_id"].dataType
    key_type = to_arrow_type(kind)
    columns = ", ".join(f"{name} {spark_type}" for name, spark_type in SHARD_COLUMNS.items())
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("hash"))
    # The text's hash spreads an id that many rows share over several tasks.
    ordered = texts.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash", "text")
    return ordered.select("doc_id", "text").mapInArrow(shards, f"doc_ids array<{kind.simpleString()}>, {columns}")


def write(shards: DataFrame, path: str) -> None:
    """Store shards as Parquet files under ``path``, which must not hold anything yet."""
    shards.write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str, wanted: list | None = None) -> DataFrame:
    """(doc_id, start, ids) of every stored document, or of those whose id is in ``wanted``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the document's
    ids, the end id included, as little-endian unsigned 32-bit integers. Only shards
    with a wanted document are opened, and only its own symbols are decoded.
    """
    shards = spark.read.parquet(path)
    # One number for each task that wrote the files.
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = accumulate((row["n"] for row in sizes), initial=0)
    starts = spark.createDataFrame([(row["part"], n) for row, n in zip(sizes, before)], "part int, before long")
    if wanted is not None:
        keys = F.lit(wanted) if wanted else F.array().cast(shards.schema["doc_ids"].dataType)
        shards = shards.filter(F.arrays_overlap("doc_ids", keys))
    placed = shards.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("part_start"))
    chosen = None if wanted is None else set(wanted)

    kind = shards.schema["doc_ids"].dataType.elementType
    key_type = to_arrow_type(kind)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield _documents(shard, chosen, key_type)

    fields = [("doc_id", kind), ("start", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([T.StructField(name, field) for name, field in fields])
    return placed.select("start", "doc_ids", *list(SHARD_COLUMNS)[3:]).mapInArrow(documents, schema)


def _documents(shard: dict, chosen: set | None, key_type: pa.DataType) -> pa.RecordBatch:
    kind = "<u4" if shard["wide"] else "<u2"
    grammar = Grammar(
        shard["first_rule"],
        np.frombuffer(shard["rules"], dtype=kind).astype(np.int64).reshape(-1, 2),
        np.frombuffer(shard["rule_lengths"], dtype="<u4").astype(np.int64),
        np.frombuffer(shard["symbols"], dtype=kind),
        np.array(shard["doc_symbols"], dtype=np.int64),
    )
    keys, sizes = shard["doc_ids"], np.array(shard["doc_sizes"], dtype=np.int64)
    starts = shard["start"] + np.cumsum(sizes) - sizes
    if chosen is None:
        data, stops = pair_grammar.decode(grammar)[0].astype("<u4").tobytes(), 4 * np.cumsum(sizes)
        found = [data[stop - 4 * size : stop] for stop, size in zip(stops.tolist(), sizes.tolist())]
    else:
        places = [i for i, key in enumerate(keys) if key in chosen]
        keys, starts = [keys[i] for i in places], starts[places]
        found = [pair_grammar.decode(grammar, i, i + 1)[0].astype("<u4").tobytes() for i in places]
    columns = [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array(found, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])
