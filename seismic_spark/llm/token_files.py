"""Tokenized texts as flat binary files that training jobs can map into memory.

Each Spark partition writes two files:

* ``tokens-*.bin``: the ids of all its documents, one after another, as unsigned
  integers (16 bits if the vocabulary fits, else 32, little-endian), each document
  followed by the end id;
* ``tokens-*.idx``: as 64-bit integers the documents' ids, then the offsets at which
  they start in the ``.bin`` file, in tokens, and the partition's total.

Partitions hold consecutive ranges of document ids in ascending order. A manifest with
one row per partition lists the files; the running sum of its token counts gives the
position of every partition in the whole. Each attempt at a task writes files of its
own and only those of the successful one are in the manifest, so a repeated task does no harm.

Null and empty texts consist of the end id alone. Rows with a null id come first.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismic_spark.llm.arrow_text import SLICE_BYTES, slices
from seismic_spark.llm.chunks import ChunkEncoder, TokenLists
from seismic_spark.session import fresh_dir, work_dir

_NO_ID = np.iinfo(np.int64).min
MANIFEST = "first_id bigint, path string, item_bytes int, n_docs bigint, n_tokens bigint"
READ_TOKENS = 1 << 18


@lru_cache(2)
def _encoder(tokenizer_json: str) -> tuple[ChunkEncoder, int]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(chunks: list[str]) -> TokenLists:
        ids = [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for of_chunk in ids for i in of_chunk), np.int32, int(lengths.sum())), lengths

    return ChunkEncoder(encode, max_known=800_000), tokenizer.get_vocab_size()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; local files are mapped into memory."""
    system, inner = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), inner


def write_token_files(
    documents: DataFrame, tokenizer_json: str, end_id: int, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Write the files to a new folder under the shared working folder and return the manifest.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file; ids of special
    tokens are never given to ordinary text.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "tokens")
    system, inner = _open(folder)
    system.create_dir(inner, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def write(batches):
        encoder, size = _encoder(tokenizer_json)
        kind = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        path, ids, counts = f"{folder}/tokens-{uuid.uuid4().hex}", [], []
        system, inner = _open(path)
        with system.open_output_stream(f"{inner}.bin") as out:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    tokens, lengths = encoder(part.column("text"))
                    out.write(np.insert(tokens, np.cumsum(lengths), end_id).astype(kind).tobytes())
                    ids.append(part.column("id").fill_null(_NO_ID).to_numpy())
                    counts.append(lengths + 1)
        if not ids:
            system.delete_file(f"{inner}.bin")
            return
        ids, offsets = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        with system.open_output_stream(f"{inner}.idx") as out:
            out.write(np.concatenate([ids, offsets]).astype("<i8").tobytes())
        row = {"first_id": int(ids[0]), "path": path, "item_bytes": kind.itemsize, "n_docs": len(ids), "n_tokens": int(offsets[-1])}
        yield pa.RecordBatch.from_pylist([row]).cast(_MANIFEST_ARROW)

    work_dir(spark)
    return ordered.mapInArrow(write, MANIFEST).checkpoint()


_MANIFEST_ARROW = pa.schema(
    [("first_id", pa.int64()), ("path", pa.string()), ("item_bytes", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document from the files: ``doc_id``, ``start`` (tokens before it in the whole), ``n_tokens``
    and ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    sizes = sorted((row.first_id, row.path, row.n_tokens) for row in manifest.select("first_id", "path", "n_tokens").collect())
    base, before = {}, 0  # one entry per file
    for _, path, n_tokens in sizes:
        base[path], before = before, before + n_tokens

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, inner = _open(row["path"])
                with system.open_input_file(f"{inner}.idx") as f:
                    index = np.frombuffer(f.read_buffer(), "<i8")
                ids, offsets = index[: row["n_docs"]], index[row["n_docs"] :]
                with system.open_input_file(f"{inner}.bin") as f:
                    doc = 0
                    while doc < len(ids):
                        stop = max(doc + 1, int(np.searchsorted(offsets, offsets[doc] + READ_TOKENS, "right")) - 1)
                        f.seek(int(offsets[doc]) * row["item_bytes"])
                        data = f.read_buffer(int(offsets[stop] - offsets[doc]) * row["item_bytes"])
                        tokens = np.frombuffer(data, f"<u{row['item_bytes']}").astype("<u4")
                        cuts = ((offsets[doc : stop + 1] - offsets[doc]) * 4).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids[doc:stop], mask=ids[doc:stop] == _NO_ID),
                                pa.array(offsets[doc:stop] + base[row["path"]]),
                                pa.array(np.diff(offsets[doc : stop + 1])),
                                pa.Array.from_buffers(pa.binary(), stop - doc, [None, pa.py_buffer(cuts), pa.py_buffer(tokens)]),
                            ],
                            names=["doc_id", "start", "n_tokens", "tokens"],
                        )
                        doc = stop

    return manifest.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")
