"""Tests for S3-compatible object store configuration and lake access through bucket URIs."""

from urllib.parse import urlsplit
from uuid import uuid4

import pytest

from tests.builders import (
    DAY_1,
    time_at,
    data_files,
    write_snapshot_file,
    as_snapshot_rows,
    feed,
    make_feed_bar,
    record,
)
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from ticklake.cli import main
from ticklake.plans.refresh import object_store_refresh, rebuild
from ticklake.plans.sql import GOLD_FROM_TICKS
from ticklake.sources.arrow_files import get_arrow_filesystem
from ticklake.sources.object_store import ObjectStoreConfig, get_configured_lake

# Dummy endpoint and credentials for these tests.
ENDPOINT = "http://store.invalid:9000"
CREDENTIALS = {
    "AWS_ACCESS_KEY_ID": "made-up-id",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
}


def test_settings_apply_to_one_bucket_only():
    settings = ObjectStoreConfig.from_environment(ENDPOINT, CREDENTIALS).settings("raw")
    assert all(name.startswith("fs.s3a.bucket.raw.") for name in settings)
    options = {
        name.removeprefix("fs.s3a.bucket.raw."): value
        for name, value in settings.items()
    }
    expected = {
        "endpoint": ENDPOINT,
        "endpoint.region": "us-east-1",
        "access.key": "made-up-id",
        "secret.key": "made-up-secret",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
        "connection.establish.timeout": "5000",
        "retry.limit": "7",
        "retry.interval": "1000ms",
    }
    assert expected.items() <= options.items()


def test_repr_omits_credentials():
    assert "made-up" not in repr(
        ObjectStoreConfig.from_environment(ENDPOINT, CREDENTIALS)
    )


@pytest.mark.parametrize(
    ("endpoint", "variables"), [("store.invalid", CREDENTIALS), (ENDPOINT, {})]
)
def test_incomplete_config_is_rejected(endpoint, variables):
    with pytest.raises(ValueError):
        ObjectStoreConfig.from_environment(endpoint, variables)


def test_connect_rejects_local_path(spark):
    with pytest.raises(ValueError, match="s3a://bucket"):
        ObjectStoreConfig.from_environment(ENDPOINT, CREDENTIALS).connect(
            spark, "/data/bronze"
        )


@pytest.fixture
def hadoop(spark):
    return spark._jsc.hadoopConfiguration()


@pytest.fixture
def bucket(hadoop, tmp_path, monkeypatch):
    """Provide a factory that creates a fake bucket and returns its name.

    The bucket's `data` prefix maps to the given subdirectory of `tmp_path`. A Hadoop ViewFs
    mount table replaces the object store, so no network requests are made.
    """
    hadoop.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop.unset("mapreduce.outputcommitter.factory.scheme.s3a")
    for name, value in CREDENTIALS.items():
        monkeypatch.setenv(name, value)

    def mount_bucket(subdir: str) -> str:
        bucket_name = f"{subdir}-{uuid4().hex}"
        hadoop.set(
            f"fs.viewfs.mounttable.{bucket_name}.link./data",
            (tmp_path / subdir).as_uri(),
        )
        return bucket_name

    return mount_bucket


@pytest.fixture
def session(spark, bucket):
    """Return a session configured for an object store, with a different S3 URI scheme per layer."""
    session = spark.newSession()
    assert get_configured_lake(session) is None
    session.conf.set("spark.ticklake.endpoint", ENDPOINT)
    session.conf.set("spark.ticklake.connect_timeout_ms", "1500")
    for scheme, layer in (("s3", "bronze"), ("s3n", "silver"), ("s3a", "gold")):
        session.conf.set(f"spark.ticklake.{layer}", f"{scheme}://{bucket(layer)}/data")
    return session


def test_jobs_use_buckets_from_session_config(session, hadoop, tmp_path):
    write_snapshot_file(
        tmp_path, DAY_1, [record("AAA", time_at(0)), record("AAA", time_at(0))]
    )
    lake = get_configured_lake(session)
    assert rebuild(lake, DAY_1).rows_written == {"silver": 1, "gold": 1}
    assert lake.bronze.root.uri.startswith("s3a://bronze-")
    assert (
        hadoop.get(f"fs.s3a.bucket.{urlsplit(lake.gold.root.uri).netloc}.endpoint")
        == ENDPOINT
    )
    assert to_sorted_tuples(lake.gold.read(), "asset", "day") == [("AAA", "07")]
    assert data_files(tmp_path / "gold", DAY_1)


def test_object_store_refresh_uses_configured_buckets(session, data_root):
    data_dir = str(data_root / "sf0.001")
    gold_df = object_store_refresh(session, data_dir)
    assert {uri.partition("-")[0] for uri in gold_df.inputFiles()} == {"s3a://gold"}
    assert_same_rows(gold_df, run_sql(GOLD_FROM_TICKS, data_dir))


def test_arrow_filesystem_uses_bucket_settings(session):
    root = get_configured_lake(session).bronze.root
    filesystem, path = get_arrow_filesystem(root)
    _, (options,) = filesystem.__reduce__()
    assert f"s3a://{path}" == root.uri
    expected = {
        "endpoint_override": ENDPOINT,
        "access_key": "made-up-id",
        "connect_timeout": 1.5,
    }
    assert expected.items() <= options.items()


def test_cli_settings_apply_to_all_referenced_buckets(spark, hadoop, bucket, tmp_path):
    feed(
        spark, as_snapshot_rows(DAY_1, [make_feed_bar("AAA", time_at(0))])
    ).write.parquet(str(tmp_path / "feed"))
    lake_bucket, feed_bucket, output_bucket = map(bucket, ("lake", "feed", "output"))
    common_args = (
        f"2026-03-07 --lake s3://{lake_bucket}/data --endpoint {ENDPOINT} --retries 3"
    )
    assert (
        main(f"ingest {common_args} --feed s3n://{feed_bucket}/data".split(), spark)
        == 0
    )
    assert (
        main(f"screen {common_args} --output s3://{output_bucket}/data".split(), spark)
        == 0
    )
    for bucket_name in (lake_bucket, feed_bucket, output_bucket):
        assert hadoop.get(f"fs.s3a.bucket.{bucket_name}.retry.limit") == "3"
    assert (
        data_files(tmp_path / "lake/gold", DAY_1)
        and (tmp_path / "output/accepted").exists()
    )
