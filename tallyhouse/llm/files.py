"""Binary files in the folder that the whole cluster shares, written and read inside tasks.

A task that is retried or run twice writes a new file each time, and only the file named in the rows
that Spark commits is ever read. So a lost executor leaves an unused file at worst.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhouse.session import new_run_dir

BATCH_BYTES = 4 << 20


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of an operator on texts.

    Rows go to Python in batches of a number of rows. As texts can be very long, the session also limits the bytes of a batch,
    which every worker holds several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return new_run_dir(spark, label)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI or local path."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, stem: str, suffix: str) -> tuple[str, object]:
    """The URI of a new file in ``folder`` and an open stream to write it."""
    uri = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable reader."""
    system, path = locate(uri)
    return system.open_input_file(path)
