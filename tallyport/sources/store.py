"""Read and write files by name from within tasks, on any file system that Spark is configured for.

Spark's writers generate their own file names, and its readers accept only whole files or globs. Operations
that need exact names or byte ranges use Arrow's file systems instead. Arrow does not read the Hadoop
configuration, so ``Store`` forwards the session's endpoints and credentials.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as arrow_fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyport.sources.folders import resolve_hadoop_path

# Maps Arrow's S3 arguments to the corresponding Hadoop config keys, without the "fs.s3a." prefix.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class Store:
    """A file store rooted at one folder. Keys are literal relative paths with no globbing or escaping."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        hadoop_path = resolve_hadoop_path(spark, folder)[1]
        uri = hadoop_path.toUri()
        scheme = uri.getScheme()
        authority = uri.getAuthority() or ""
        settings = {} if scheme == "file" else _get_hadoop_settings(spark)
        self.folder = hadoop_path.toString().rstrip("/")
        self._kind, self._arguments, container = to_arrow_settings(
            scheme, authority, settings
        )
        self._base = container + uri.getPath().rstrip("/")
        self._opened: arrow_fs.FileSystem | None = None

    @classmethod
    def writable(cls, spark: SparkSession, folder: str) -> Store:
        """Return a store for ``folder``, raising ``OSError`` if it is not writable so that jobs fail fast."""
        try:
            store = cls(spark, folder)
            with store._draft(store._base or "/") as temp_path:
                store._files.open_output_stream(temp_path).close()
                store._files.delete_file(temp_path)
        except (OSError, pa.ArrowException, Py4JJavaError) as error:
            raise OSError(f"Cannot write to {folder}: {error}") from error
        return store

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_opened": None}

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._path(key))

    def read(self, key: str) -> bytes:
        with self.open(key) as file:
            return file.read()

    def describe(self, keys: Sequence[str]) -> list[arrow_fs.FileInfo]:
        """Return the file type, size and modification time of each key, without listing folders."""
        return self._files.get_file_info([self._path(key) for key in keys])

    def children(self, key: str) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        """Yield the name and metadata of a folder's direct children. Non-UTF-8 names cannot be keys and are skipped."""
        selector = arrow_fs.FileSelector(
            self._path(key).rstrip("/") or "/", allow_not_found=True
        )
        for info in self._files.get_file_info(selector):
            try:
                name = info.base_name
            except UnicodeDecodeError:
                continue
            yield name, info

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file, then rename it, so readers never see a partial file and retries overwrite it."""
        with self._draft(posixpath.dirname(self._path(key))) as temp_path:
            with self._files.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self._files.move(temp_path, self._path(key))

    def write(self, key: str, content: bytes | bytearray | pa.Buffer) -> None:
        with self.create(key) as stream:
            stream.write(content)

    @contextmanager
    def _draft(self, folder: str) -> Iterator[str]:
        self._files.create_dir(folder)
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
        try:
            yield temp_path
        except BaseException:
            if self._files.get_file_info(temp_path).is_file:
                self._files.delete_file(temp_path)
            raise

    def _path(self, key: str) -> str:
        return f"{self._base}/{key}"

    @property
    def _files(self) -> arrow_fs.FileSystem:
        if self._opened is None:
            self._opened = getattr(arrow_fs, self._kind)(**self._arguments)
        return self._opened


def to_arrow_settings(
    scheme: str, authority: str, hadoop_conf: Mapping[str, str]
) -> tuple[str, dict, str]:
    """Return the Arrow file system class name, constructor arguments and path prefix for a Hadoop URI."""
    if scheme == "file":
        return "LocalFileSystem", {}, ""
    if scheme in ("s3", "s3a", "s3n"):
        s3_options = {
            argument: hadoop_conf.get(f"fs.s3a.bucket.{authority}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            for argument, name in _S3_SETTINGS.items()
        }
        return (
            "S3FileSystem",
            {argument: value for argument, value in s3_options.items() if value},
            authority,
        )
    if scheme in ("abfs", "abfss", "wasb", "wasbs"):
        container, _, host = authority.partition("@")
        account = {
            "account_name": host.partition(".")[0],
            "account_key": hadoop_conf.get(f"fs.azure.account.key.{host}"),
        }
        return "AzureFileSystem", account, container
    if scheme == "gs":
        return (
            "GcsFileSystem",
            {"project_id": hadoop_conf.get("fs.gs.project.id")},
            authority,
        )
    return (
        "HadoopFileSystem",
        {"host": f"{scheme}://{authority}", "port": 0, "extra_conf": dict(hadoop_conf)},
        "",
    )


def _get_hadoop_settings(spark: SparkSession) -> dict[str, str]:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return {
        prefix + name: value
        for prefix in ("fs.", "dfs.")
        for name, value in hadoop_conf.getPropsWithPrefix(prefix).items()
    }
