"""Token ids in Arrow files of equal-length sequences, for random access without copying.

A file holds record batches of ``SEQUENCES`` sequences (the last may have fewer):
``ids`` and ``mask`` are lists of fixed length, the mask being false where a
file's last sequence is filled up. ``doc_ids`` and ``doc_ends`` name the documents
that end in a sequence and the place of their last id. Sequence i of a mapped file
is thus row ``i % SEQUENCES`` of batch ``i // SEQUENCES``.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window as W, functions as F

from steelyard.llm.codepoints import BLANK, LETTER, WHITE_SPACE, classes, distinct_pieces, in_order, joined, slices
from steelyard.session import materialize

LENGTH, SEQUENCES = 1024, 256
END = 1
CACHED_WORDS, CACHED_BYTES = 500_000, 64
#: A character that is a token of its own between blanks, and the words between such marks in one text.
MARK, TOGETHER = "\x01", 1000
#: Marks that the tokenizer always parts from a letter before them, unless that letter's lower case ends in a combining dot, which joins them.
AFTER_LETTERS = [ord(c) for c in ".,;:!?)-$%#\""]
DOTTED = ord("İ")
SCHEMA = pa.schema([("ids", pa.list_(pa.uint16(), LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH)),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
def cut(words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> Iterator[tuple[str, bytes]]:
    """Each word with its part of the ids, as bytes."""
    raw, width = ids.tobytes(), ids.itemsize
    return ((word, raw[a * width:b * width]) for word, a, b in zip(words, starts, ends))


class WordTokenizer:
    """Encodes texts with a lower-casing tokenizer that never joins characters across white space, each new word once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}  # ids of pieces met so far: a word with the blanks after it
        last, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if last and token.endswith(last)]] = True

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def new_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, as bytes; many words go through the tokenizer as one text.

        A word of letters only is one word to the tokenizer too, so its last id tells
        its end. Between other words stands a mark.
        """
        found = {w: self.ids_of(w).tobytes() for w in words if MARK in w}
        letters, others = [], []
        for word in words:
            if word not in found:
                (letters if word.isalpha() and chr(DOTTED) not in word else others).append(word)
        for i in range(0, len(letters), TOGETHER):
            some = letters[i:i + TOGETHER]
            ids = self.ids_of(" ".join(some))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                found.update(cut(some, ids, [0, *ends[:-1].tolist()], ends.tolist()))
            else:
                others += some
        mark = self.ids_of(MARK)[0]
        for i in range(0, len(others), TOGETHER):
            some = others[i:i + TOGETHER]
            ids = self.ids_of(f" {MARK} ".join([*some, ""]))
            ends = np.flatnonzero(ids == mark).tolist()
            found.update(cut(some, ids, [0, *(e + 1 for e in ends)], ends))
        return found

    def new_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, as bytes."""
        words = [piece.decode("utf-8", "surrogatepass").strip(f" {WHITE_SPACE}") for piece in pieces]
        words = [w.lower() if w.isascii() and "|" not in w else w for w in words]  # as the tokenizer does, but for its special tokens
        found = self.new_words(list(set(words)))
        return {piece: found[word] for piece, word in zip(pieces, words)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id after them."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        whole, points, bounds = joined(texts)
        kind = classes()[points]
        letter = kind > BLANK
        starts = letter & ~np.concatenate(([False], letter[:-1]))
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        marks = np.flatnonzero((points[1:] < 64) & letter[1:]) + 1  # few, so the costly tests are left to them
        marks = marks[np.isin(points[marks], AFTER_LETTERS)]
        starts[marks[(kind[marks - 1] == LETTER) & (points[marks - 1] != DOTTED)]] = True
        starts = np.flatnonzero(starts)
        pieces, index = distinct_pieces(whole, points, starts)
        found = self.new_pieces([piece for piece in pieces if piece not in self.known])
        self.known.update(found)
        ids, counts = in_order(list(map(self.known.__getitem__, pieces)), index, np.uint16)
        for piece in [piece for piece in found if len(piece) > CACHED_BYTES]:
            del self.known[piece]
        ends = counts[np.searchsorted(starts, bounds)].tolist()
        return [np.append(ids[a:b], np.uint16(END)) for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, made once for each process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


class SequenceFile:
    """Packs documents into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile):
        self.writer, self.ids, self.held, self.docs = pa.ipc.new_file(sink, SCHEMA), [], 0, []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.held += len(ids)
        self.docs.append((doc_id, self.held - 1))
        if self.held >= LENGTH * SEQUENCES:
            self.write(self.held // (LENGTH * SEQUENCES) * SEQUENCES)

    def write(self, rows: int) -> None:
        """Write so many sequences; fill up the last one if there is too little."""
        flat, size = np.concatenate([np.zeros(0, np.uint16), *self.ids]), rows * LENGTH
        ids, mask = np.zeros(size, np.uint16), np.arange(size) < len(flat)
        ids[:min(size, len(flat))] = flat[:size]
        done = [d for d in self.docs if d[1] < size]
        ends = np.array([at for _, at in done], np.int64)
        bounds = pa.array(np.searchsorted(ends, np.arange(rows + 1) * LENGTH), pa.int32())
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(ids), LENGTH), pa.FixedSizeListArray.from_arrays(pa.array(mask), LENGTH),
                   pa.ListArray.from_arrays(bounds, pa.array([d for d, _ in done], pa.int64())),
                   pa.ListArray.from_arrays(bounds, pa.array(ends % LENGTH, pa.int32()))]
        self.writer.write_table(pa.table(columns, schema=SCHEMA), max_chunksize=SEQUENCES)
        self.ids, self.held = [flat[size:]], max(0, len(flat) - size)
        self.docs = [(d, at - size) for d, at in self.docs[len(done):]]

    def close(self) -> None:
        if self.held:
            self.write(-(-self.held // LENGTH))
        self.writer.close()


def write_tokens(documents: DataFrame, definition: str, folder: str) -> DataFrame:
    """Write the ids of all documents, in ascending ``doc_id`` order, to files in ``folder``.

    Every task writes one range of ids to a file under a name of its own and then
    renames it, so a task that runs twice leaves one whole file. Returns a row per
    file: ``place`` (files in this order hold ascending ids), ``path``, ``n_ids``.
    Null texts are empty and have only the end id; a null ``doc_id`` comes first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, place = word_tokenizer(definition), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, total = f"{root}/{place:06d}.arrow", 0
        own = f"{path}.{uuid.uuid4().hex}"
        with store.open_output_stream(own) as sink:
            file = SequenceFile(sink)
            for batch in batches:
                encoded = (ids for texts in slices(batch.column("text")) for ids in tokenizer.encode(texts))
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                    file.add(doc_id, ids)
                    total += len(ids)
            file.close()
        store.move(own, path)
        yield pa.RecordBatch.from_pydict({"place": [place], "path": [f"{folder}/{place:06d}.arrow"], "n_ids": [total]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "place long, path string, n_ids long"))


def read_documents(files: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids_crc32``."""
    before = F.sum("n_ids").over(W.orderBy("place").rowsBetween(W.unboundedPreceding, -1))
    placed = files.withColumn("start", F.coalesce(before, F.lit(0))).repartition(F.col("place"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            start, held = row["start"], np.zeros(0, "<u4")
            with store.open_input_file(path) as source:
                file = pa.ipc.open_file(source)
                for i in range(file.num_record_batches):
                    batch = file.get_batch(i)
                    ids = batch.column("ids").flatten().to_numpy().astype("<u4")[batch.column("mask").flatten().to_numpy(zero_copy_only=False)]
                    rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("doc_ends").offsets.to_numpy()))
                    ends = rows * LENGTH + batch.column("doc_ends").flatten().to_numpy() + 1 + len(held)
                    held = np.concatenate((held, ids))
                    cuts = np.concatenate(([0], ends))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_ids").flatten(), "start": pa.array(start + cuts[:-1], pa.int64()),
                        "n_tokens": pa.array(np.diff(cuts), pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(held[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])], pa.int64())})
                    start, held = start + int(cuts[-1]), held[cuts[-1]:]

    return placed.select("path", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
