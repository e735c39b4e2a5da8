"""File trees read as tables: one row per file with its path and whole content.

Tasks list the folders and read the files themselves, because Spark's own file
scan skips names that start with ``_`` or ``.`` as well as empty files.  ``root``
is a URI (``s3://...``, ``hdfs://...``) or a plain path that every executor mounts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from strata.sources.store import materialize


def opener(root: str) -> Callable[[], tuple[Any, str]]:
    """A function for tasks that opens the store of ``root`` and gives the folder in it.

    It refers to nothing in this package, so executors need pyarrow only.
    """

    def opened():
        from pyarrow import fs

        if "://" in root and not root.startswith("file:"):
            store, base = fs.FileSystem.from_uri(root)
        else:
            store, base = fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
        return store, base.rstrip("/")

    return opened


def _tasks(root: str, descend: Callable[[str], bool] | None = None, wide: int = 64, batch_bytes: int = 32 << 20) -> tuple[Callable, Callable]:
    """Functions over Arrow batches that list folders and read files below ``root``."""
    import pyarrow as pa
    from pyarrow import fs

    opened = opener(root)

    def children(batches):
        store, base = opened()
        for batch in batches:
            folders = batch["path"].to_pylist()
            while folders:
                below = []
                for folder in folders:
                    found = [(f"{folder}/{x.base_name}".lstrip("/"), x.type == fs.FileType.Directory) for x in store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))]
                    below += [path for path, is_folder in found if is_folder and (descend is None or descend(path))]
                    files = pa.array([path for path, is_folder in found if not is_folder], pa.string())
                    yield pa.RecordBatch.from_arrays([files, pa.array([False] * len(files), pa.bool_())], ["path", "folder"])
                if len(below) >= wide:
                    yield pa.RecordBatch.from_arrays([pa.array(below), pa.array([True] * len(below))], ["path", "folder"])
                    break
                folders = below

    def read(batches):
        store, base = opened()
        paths, contents, size = [], [], 0

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.string())], ["path", "content"])

        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(f"{base}/{path}", compression=None) as file:
                    data = file.read()
                try:
                    contents.append(data.decode("utf-8"))
                except UnicodeDecodeError:
                    contents.append(None)
                paths.append(path)
                size += len(data)
                if size >= batch_bytes:
                    yield rows()
                    paths, contents, size = [], [], 0
        yield rows()

    return children, read


def spread(df: DataFrame) -> DataFrame:
    """Deal paths over all shuffle partitions; a given number isn't merged again for being small."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def list_files(spark: SparkSession, root: str, descend: Callable[[str], bool] | None = None, wide: int = 64) -> DataFrame:
    """``path`` (relative to ``root``) of every file at any depth, whatever its name.

    A task goes down level by level and hands the folders of a level back as soon as
    there are ``wide`` of them.  These are dealt over all tasks anew, so a tree whose
    files lie below a single entry is listed by many tasks too.  Folders whose path
    ``descend`` refuses aren't opened.
    """
    children, _ = _tasks(root, descend, wide)
    folders, files = spark.createDataFrame([("",)], "path string").coalesce(1), None
    while True:
        level = materialize(folders.mapInArrow(children, "path string, folder boolean"), "tree_level")
        found = level.where("not folder").select("path")
        files = found if files is None else files.unionByName(found)
        below = level.where("folder").select("path")
        if below.isEmpty():
            return files
        folders = spread(below)


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``path`` and ``content`` of the listed ``files``: the text as it is, NULL if it isn't UTF-8."""
    return spread(files.select("path")).mapInArrow(_tasks(root)[1], "path string, content string")


def scan_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``content`` of every file below ``root``."""
    return read_files(list_files(spark, root), root)
