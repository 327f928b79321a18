"""Access Hadoop paths from Python workers using the session's object store configuration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from pitchlake.workspace import hadoop_path

_S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps Hadoop fs.s3a.* config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class Location:
    """A fully qualified URI and its connection options, serialized and sent to executors."""

    address: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve a path as Spark does, so files and tables share an endpoint and credentials."""
        file_system, jvm_path = hadoop_path(spark, path)
        uri = file_system.makeQualified(jvm_path).toString()
        return cls.configured(uri, spark._jsc.hadoopConfiguration().get)

    @classmethod
    def configured(cls, uri: str, get_conf: Callable[[str], str | None]) -> Location:
        """Build a location from a URI and Hadoop config; bucket settings override global ones."""
        scheme, _, path = uri.partition("://")
        if scheme not in _S3_SCHEMES:
            return cls(uri)
        bucket = path.partition("/")[0]

        def get_s3_conf(key: str) -> str | None:
            return get_conf(f"fs.s3a.bucket.{bucket}.{key}") or get_conf(
                f"fs.s3a.{key}"
            )

        options = {
            arrow_key: get_s3_conf(key)
            for key, arrow_key in _S3_OPTIONS.items()
            if get_s3_conf(key)
        }
        if get_s3_conf("connection.ssl.enabled") == "false":
            options["scheme"] = "http"
        return cls(uri, options)

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and this location's path within it."""
        if self.address.startswith("file:"):
            return fs.LocalFileSystem(), self.address.removeprefix("file:")
        scheme, _, path = self.address.partition("://")
        if scheme in _S3_SCHEMES:
            return fs.S3FileSystem(**self.options), path
        return fs.FileSystem.from_uri(quote(self.address, safe=":/@"))
