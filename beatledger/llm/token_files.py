"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a directory of parts. Each part covers a range of document ids and has three little-endian files:

- ``<name>.tokens``: the concatenated token ids of its documents, as 2- or 4-byte unsigned integers;
- ``<name>.offsets``: uint64 start offset of each document in that file, plus the end offset of the last one;
- ``<name>.docs``: int64 document ids.

The Parquet table ``manifest`` lists each part with ``base``, the total token count of all preceding parts. Each
task attempt writes under a unique name and the manifest is written last, so files from failed or
speculative attempts are never read.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatledger.llm import arrays
from beatledger.llm.batches import Batches, byte_slices, map_batches
from beatledger.llm.numbering import range_bucket
from beatledger.llm.tokens import SharedTokenizer
from beatledger.session import get_parallelism
from beatledger.sources.folders import qualify_path

# Sentinel value stored for a null document id.
NO_ID = -(2**63)

_PART_SCHEMA = (
    "part bigint, name string, id_bytes bigint, documents bigint, tokens bigint"
)
_TOKENS_PER_BATCH = 1 << 20


def _write_part(batches: Batches, uri: str, id_bytes: int) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, directory = fs.FileSystem.from_uri(uri)
    file_system.create_dir(directory)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    num_documents = num_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{directory}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            data, offsets = arrays.flatten_bytes(batch["ids"])
            token_file.write(data)
            offset_file.write((num_tokens + offsets[1:] // id_bytes).astype("<u8"))
            doc_id_file.write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8"))
            num_documents += len(batch)
            num_tokens += len(data) // id_bytes
    entry = {
        "part": partition_id,
        "name": name,
        "id_bytes": id_bytes,
        "documents": num_documents,
        "tokens": num_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    *,
    end_id: int,
    parts: int | None = None,
) -> DataFrame:
    """Tokenize all documents, append ``end_id`` to each, write them in id order and return the manifest.

    ``path`` must be accessible to executors through PyArrow and must not already contain a dataset. Writes up to
    ``parts`` parts, by default one per shuffle partition. A null or empty text is encoded as just ``end_id``.
    All rows are written: null ids sort first, and ties are ordered by their packed tokens. Other columns are
    dropped, and empty input produces a dataset with no parts.
    """
    tokenizer.check_id(end_id)
    spark = documents.sparkSession
    parts = parts or get_parallelism(spark)
    encoded_df = documents.select(
        col("doc_id").cast("bigint"), tokenizer.packed_ids("text", end_id).alias("ids")
    )
    sorted_df = encoded_df.repartitionById(
        parts, range_bucket(documents, "doc_id", parts)
    ).sortWithinPartitions("doc_id", "ids")
    manifest = map_batches(
        sorted_df,
        partial(
            _write_part, uri=qualify_path(spark, path), id_bytes=tokenizer.id_bytes
        ),
        _PART_SCHEMA,
    )
    base_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    manifest.withColumn("base", base_offset).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per part with ``part``, ``name``, ``id_bytes``, ``documents``, ``tokens`` and ``base``."""
    return spark.read.parquet(f"{path}/manifest")


class TokenPart:
    """Random-access reader for one part. Uses memory mapping on a local file system and range reads otherwise."""

    def __init__(self, uri: str, name: str, id_bytes: int):
        file_system, directory = fs.FileSystem.from_uri(uri)
        open_file = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        with open_file(f"{directory}/{name}.offsets") as offset_file, open_file(
            f"{directory}/{name}.docs"
        ) as doc_id_file:
            self.offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            self.doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        self._tokens = open_file(f"{directory}/{name}.tokens")
        self._id_bytes = id_bytes
        if (
            len(self.offsets) != len(self.doc_ids) + 1
            or self._tokens.size() != self.offsets[-1] * id_bytes
        ):
            raise OSError(f"The files of {directory}/{name} do not agree in size.")

    def ids(self, start_index: int, end_index: int) -> np.ndarray:
        """Read the token ids of the documents at indices ``[start_index, end_index)`` in this part."""
        start_byte, end_byte = (
            int(self.offsets[index]) * self._id_bytes
            for index in (start_index, end_index)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), f"<u{self._id_bytes}"
        )


def _read_parts(manifest: Batches, uri: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        part = TokenPart(uri, entry["name"], entry["id_bytes"])
        for doc_slice in byte_slices(part.offsets, _TOKENS_PER_BATCH):
            doc_ids = part.doc_ids[doc_slice]
            offsets = part.offsets[doc_slice.start : doc_slice.stop + 1]
            packed_ids = arrays.binary_array(
                part.ids(doc_slice.start, doc_slice.stop).astype("<u4"),
                offsets - offsets[0],
            )
            columns = [
                pa.array(doc_ids, mask=doc_ids == NO_ID),
                entry["base"] + offsets[:-1],
                np.diff(offsets),
                packed_ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and packed four-byte ``ids``."""
    manifest = read_manifest(spark, path).repartitionById(
        get_parallelism(spark), col("part").cast("int")
    )
    read_parts = partial(_read_parts, uri=qualify_path(spark, path))
    return map_batches(
        manifest, read_parts, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
