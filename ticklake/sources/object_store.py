"""Access to S3-compatible stores through Hadoop's S3A connector (the `hadoop-aws` package)."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from ticklake.sources.arrow_files import BUCKET_SCHEMES
from ticklake.sources.lake import LAYERS, Lake

log = logging.getLogger(__name__)

# `ObjectStoreConfig` fields that can be set from the command line or the session config.
TUNING_OPTIONS = (
    "connect_timeout_ms",
    "request_timeout_ms",
    "retries",
    "retry_interval_ms",
)

_STATIC_CREDENTIALS_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"

# Request signing always requires a region; stores without regions expect this one.
_DEFAULT_REGION = "us-east-1"


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Connection settings for an object store. Credentials are excluded from the repr."""

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    region: str = _DEFAULT_REGION
    path_style_access: bool = True
    connect_timeout_ms: int = 5_000
    request_timeout_ms: int = 60_000
    retries: int = 7
    retry_interval_ms: int = 1_000

    def __post_init__(self) -> None:
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError(
                f"the endpoint must be an http or https URL, got {self.endpoint!r}"
            )
        if not (self.access_key and self.secret_key):
            raise ValueError("an object store needs an access key and a secret key")
        if any(getattr(self, name) < 0 for name in TUNING_OPTIONS):
            raise ValueError("timeouts and retries cannot be negative")

    @classmethod
    def from_environment(
        cls, endpoint: str, env: Mapping[str, str] = os.environ, **tuning: int
    ) -> ObjectStoreConfig:
        """Read `AWS_ACCESS_KEY_ID`, `AWS_SECRET_ACCESS_KEY` and, if it is set, `AWS_REGION`."""
        return cls(
            endpoint,
            access_key=env.get("AWS_ACCESS_KEY_ID", ""),
            secret_key=env.get("AWS_SECRET_ACCESS_KEY", ""),
            region=env.get("AWS_REGION", _DEFAULT_REGION),
            **tuning,
        )

    def settings(self, bucket: str) -> dict[str, str]:
        """Return per-bucket Hadoop settings. Other buckets keep their endpoint and credentials."""
        options = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "aws.credentials.provider": _STATIC_CREDENTIALS_PROVIDER,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style_access).lower(),
            "connection.ssl.enabled": str(
                urlsplit(self.endpoint).scheme == "https"
            ).lower(),
            "connection.establish.timeout": str(self.connect_timeout_ms),
            "connection.timeout": str(self.request_timeout_ms),
            "connection.request.timeout": str(self.request_timeout_ms),
            "retry.limit": str(self.retries),
            "retry.interval": f"{self.retry_interval_ms}ms",
        }
        return {
            f"fs.s3a.bucket.{bucket}.{name}": value for name, value in options.items()
        }

    def connect(self, spark: SparkSession, uri: str) -> str:
        """Configure access to the bucket of an `s3a`, `s3` or `s3n` URI; return the `s3a` URI."""
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme not in BUCKET_SCHEMES or not parsed_uri.netloc:
            raise ValueError(f"expected a URI such as s3a://bucket/folder, got {uri!r}")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        for name, value in self.settings(parsed_uri.netloc).items():
            hadoop_conf.set(name, value)
        return parsed_uri._replace(scheme="s3a").geturl()

    def resolve(self, spark: SparkSession, uri: str) -> str:
        """Resolve a bucket URI through `connect`; return any other path or URI unchanged."""
        return (
            self.connect(spark, uri) if urlsplit(uri).scheme in BUCKET_SCHEMES else uri
        )

    def lake(self, spark: SparkSession, bronze: str, silver: str, gold: str) -> Lake:
        """Return a lake backed by the three given URIs in this object store."""
        return Lake(
            spark, *(self.connect(spark, uri) for uri in (bronze, silver, gold))
        )


def get_configured_lake(spark: SparkSession) -> Lake | None:
    """The lake in the store that `spark.ticklake.endpoint` names, if the session sets that.

    The layers' URIs are the settings `spark.ticklake.bronze`, `.silver` and `.gold`. Those named
    after `TUNING`, such as `spark.ticklake.retries`, are optional.
    """
    endpoint = spark.conf.get("spark.ticklake.endpoint", None)
    if not endpoint:
        return None
    layer_uris = [spark.conf.get(f"spark.ticklake.{layer}") for layer in LAYERS]
    raw_options = {
        name: spark.conf.get(f"spark.ticklake.{name}", None) for name in TUNING_OPTIONS
    }
    tuning = {name: int(value) for name, value in raw_options.items() if value}
    return ObjectStoreConfig.from_environment(endpoint, **tuning).lake(
        spark, *layer_uris
    )


def get_configured_or_temporary_lake(spark: SparkSession) -> Lake:
    """Return the configured lake, falling back to an empty one in the shared directory."""
    if lake := get_configured_lake(spark):
        return lake
    log.warning("the session names no object store; using the shared folder")
    return Lake.temporary(spark)
