"""Token-ID files: flat unsigned integers plus 64-bit document offsets.

Each part of the output has three flat little-endian files: the token ids (two
bytes each while the vocabulary allows, else four), the offsets of its documents
in tokens (64-bit, one more than documents), and the document ids (64-bit).  A
small ``index`` table names the files and holds each part's base: the number of
tokens in all earlier parts, a prefix sum over the parts.  Parts follow one
another in ascending document id.  Readers memory-map the files.

Tasks write under names of their own and report them when they finish, so a
repeated or lost attempt leaves at most files that no index names.

Defined results for odd rows: a null text is an empty one; rows without a
document id come first; rows that share an id all stay, in the order of their
text's hash; an empty table gives an empty index; other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NO_ID = np.iinfo(np.int64).min
#: Characters of distinct words whose ids a worker keeps at hand.
CACHED_CHARACTERS = 8_000_000
#: Bytes of ids that a reading task hands over at a time.
READ_BYTES = 8_000_000


# The printable stand-ins of byte-level vocabularies: visible Latin-1 characters stand for
# themselves, the other bytes for the characters from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
STAND_INS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class WordIds(dict):
    """The ids of each word, encoded when it is first asked for.

    For tokenizers that lower-case and whose tokens cross neither a space nor the end
    of a run of letters.
    """

    def __init__(self, definition: str, dtype: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokens_of = self.tokenizer.model.tokenize
        self.width = np.dtype(dtype).itemsize
        self.characters = 0

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".,;:!?" and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and is_normalized("NFC", word) and "Σ" not in word:
            lower = word.lower()  # sigma aside, whose small form depends on its place
            if lower != word:
                ids = self[lower]
            else:  # nothing to normalise or split: the vocabulary alone decides
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(STAND_INS)
                ids = b"".join([token.id.to_bytes(self.width, "little") for token in self.tokens_of(letters)])
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = b"".join([i.to_bytes(self.width, "little") for i in found])
        self[word] = ids
        self.characters += len(word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; words are forgotten between texts when they fill their room."""
        if self.characters > CACHED_CHARACTERS:
            self.clear()
            self[""], self.characters = b"", 0
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


#: One for each Python worker, which keeps it from task to task.
_word_ids = lru_cache(maxsize=1)(WordIds)


def _write_part(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, dtype: str, folder: str):
    store, path = fs.FileSystem.from_uri(folder)
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}"
    encode, end = _word_ids(definition, dtype).encode, np.array([end_id], dtype).tobytes()
    offsets, doc_ids, at = [0], [], 0
    with store.open_output_stream(f"{path}/{name}.ids") as out:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                out.write(ids)
                at += len(ids) // len(end)
                offsets.append(at)
                doc_ids.append(NO_ID if doc_id is None else doc_id)
    if doc_ids:
        for kind, values, to in (("offsets", offsets, "<u8"), ("docs", doc_ids, "<i8")):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(np.array(values, to).tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "name": name, "n_docs": len(doc_ids), "n_tokens": at}]
        )


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` to each document, and write the files.

    ``folder`` is a new folder, named by a URI, in storage that all executors
    reach.  Returns the index: ``part``, ``name``, ``n_docs``, ``n_tokens``,
    ``base`` and ``dtype``.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    largest = max(end_id, Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1)
    dtype = "<u2" if largest < 2**16 else "<u4"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    parts = ordered.mapInArrow(
        lambda batches: _write_part(batches, definition, end_id, dtype, folder),
        "part long, name string, n_docs long, n_tokens long",
    )
    parts.write.parquet(f"{folder}/parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = docs.sparkSession.read.parquet(f"{folder}/parts").select(
        "*", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"), F.lit(dtype).alias("dtype")
    )
    index.write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of token files in a folder."""
    return spark.read.parquet(f"{folder}/index")


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        store = fs.LocalFileSystem(use_mmap=True)
    for part in (row for batch in batches for row in batch.to_pylist()):
        ids = _mapped(store, f"{path}/{part['name']}.ids", part["dtype"])
        offsets = _mapped(store, f"{path}/{part['name']}.offsets", "<u8").astype(np.int64)
        doc_ids = _mapped(store, f"{path}/{part['name']}.docs", "<i8")
        first = 0
        while first < len(doc_ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_BYTES // 4, "right")) - 1)
            values = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids[first:last], mask=doc_ids[first:last] == NO_ID),
                    pa.array(offsets[first:last] + part["base"]),
                    pa.array(values, pa.binary()),
                ],
                ["doc_id", "start", "ids"],
            )
            first = last


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.  Where the folder is a mounted
    one, the files are memory-mapped.
    """
    index = read_index(spark, folder).select("name", "base", "dtype")
    spread = index.repartition(max(1, spark.sparkContext.defaultParallelism * 4), "name")
    return spread.mapInArrow(
        lambda batches: _read_parts(batches, folder), "doc_id long, start long, ids binary"
    )
