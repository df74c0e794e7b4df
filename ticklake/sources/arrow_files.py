"""PyArrow filesystem access for tasks that write files with custom names."""

from urllib.parse import unquote, urlsplit

from pyarrow.fs import AwsStandardS3RetryStrategy, FileSystem, S3FileSystem

from ticklake.sources.storage import Location

BUCKET_SCHEMES = ("s3a", "s3", "s3n")


def get_arrow_filesystem(directory: Location) -> tuple[FileSystem, str]:
    """Return a serialisable filesystem for use in tasks, and the directory's path within it.

    S3 buckets use the endpoint, credentials, timeouts and retries from Spark's S3A configuration.
    """
    uri = urlsplit(directory.qualified_uri())
    if uri.scheme not in BUCKET_SCHEMES:
        return FileSystem.from_uri(uri.geturl())
    hadoop_conf = directory.spark._jsc.hadoopConfiguration()
    milliseconds = getattr(
        directory.spark._jvm, "java.util.concurrent.TimeUnit"
    ).MILLISECONDS

    def resolve_key(name: str) -> str:
        bucket_key = f"fs.s3a.bucket.{uri.netloc}.{name}"
        return bucket_key if hadoop_conf.get(bucket_key) else f"fs.s3a.{name}"

    def get_string(name: str) -> str | None:
        return hadoop_conf.get(resolve_key(name)) or None

    def get_seconds(name: str) -> float | None:
        return (
            hadoop_conf.getTimeDuration(resolve_key(name), 0, milliseconds) / 1000
            or None
        )

    filesystem = S3FileSystem(
        endpoint_override=get_string("endpoint"),
        region=get_string("endpoint.region"),
        access_key=get_string("access.key"),
        secret_key=get_string("secret.key"),
        session_token=get_string("session.token"),
        scheme="http" if get_string("connection.ssl.enabled") == "false" else "https",
        force_virtual_addressing=get_string("path.style.access") != "true",
        connect_timeout=get_seconds("connection.establish.timeout"),
        request_timeout=get_seconds("connection.timeout"),
        retry_strategy=AwsStandardS3RetryStrategy(
            hadoop_conf.getInt(resolve_key("retry.limit"), 7) + 1
        ),
    )
    return filesystem, uri.netloc + unquote(uri.path).rstrip("/")
