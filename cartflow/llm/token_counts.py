"""Count the tokens of each document in flat token files that have no index.

Such a file is a run of token ids in which an end-of-document id closes each
document. Files in the order of their names are one stream, so a document may
go on in the next file, or through several. Files are cut into blocks that
tasks read and search on their own; what a block leaves open is added to the
next document by running sums over one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

#: Bytes that a task reads at once; a multiple of every token's size.
BLOCK_BYTES = 32 << 20


def document_lengths(tokens: np.ndarray, separator: int) -> tuple[np.ndarray, int]:
    """Tokens before each separator since the last one, and how many follow the final separator."""
    ends = np.concatenate(([-1], np.flatnonzero(tokens == separator))).astype(np.int64)
    return np.diff(ends) - 1, len(tokens) - int(ends[-1]) - 1


def read_block(path: str, offset: int, size: int) -> bytes:
    """Some bytes of a file in the shared file system."""
    store, name = fs.FileSystem.from_uri(path) if not path.startswith("file:") else (fs.LocalFileSystem(), "/" + path[5:].lstrip("/"))
    with store.open_input_file(name) as file:
        return file.read_at(size, offset)


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2") -> DataFrame:
    """(document, file, n_tokens, closed) for each document of the token files in ``path``.

    ``document`` numbers them from 0 through all files, ``file`` is where the
    document ends, and separators are not counted. Tokens after the last
    separator are a last document that is not ``closed``. Empty files and an
    empty folder hold no documents. Files may be of any size, in a file system
    that all tasks reach; bytes that do not fill a token are an error.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                content = read_block(block["file"], block["offset"], block["size"])
                lengths, rest = document_lengths(np.frombuffer(content, dtype), separator)
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["file"]] * (n + 1), pa.string()), pa.array(np.full(n + 1, block["offset"])), pa.array(np.arange(n + 1)),
                     pa.array(np.append(lengths, rest)), pa.array(np.append(np.ones(n, bool), False))],
                    names=["file", "offset", "place", "n", "closed"])

    step = BLOCK_BYTES
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    blocks = (files.select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("offset"))
              .select("file", "offset", F.least(F.lit(step), F.col("length") - F.col("offset")).alias("size"))
              .repartition("file", "offset"))
    found = blocks.mapInArrow(scan, "file string, offset long, place long, n long, closed boolean").checkpoint()
    # The open row of a block comes after all its documents, so its place is their number.
    each = found.where(~F.col("closed")).select("file", "offset", F.col("place").alias("documents"), F.col("n").alias("rest"))
    in_order = Window.orderBy("file", "offset")
    earlier, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    sums = each.select("*", F.sum("rest").over(so_far).alias("through"),
                       F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"))
    since = sums.withColumn("closed_at", F.when(F.col("documents") > 0, F.col("through") - F.col("rest")))
    carried = since.select("file", "offset", "before", (F.coalesce(F.lag("through").over(in_order), F.lit(0)) - F.coalesce(
        F.max("closed_at").over(earlier), F.lit(0))).alias("carried"), F.lead("file").over(in_order).isNull().alias("final"))
    first = F.when(F.col("place") == 0, F.col("carried")).otherwise(0)
    return (found.join(carried, ["file", "offset"])
            .select((F.col("before") + F.col("place")).alias("document"), "file", (F.col("n") + first).alias("n_tokens"), "closed", "final")
            .where(F.col("closed") | (F.col("final") & (F.col("n_tokens") > 0))).drop("final"))
