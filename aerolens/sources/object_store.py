"""Settings for running lake reads, lake writes and report writes on an S3-compatible store.

Pass the returned settings to ``SparkSession.builder.config(map=...)``; then
``s3a://bucket/prefix`` paths work for every reader and writer in this package.
Credentials come from the caller or the default provider chain, never from code.
"""

from __future__ import annotations


def object_store_conf(
    endpoint: str,
    path_style: bool = True,
    access_key: str | None = None,
    secret_key: str | None = None,
    ssl: bool | None = None,
    credentials_provider: str | None = None,
    committer: str | None = "magic",
) -> dict[str, str]:
    """Hadoop S3A settings (as ``spark.hadoop.*`` keys) for an S3-compatible endpoint.

    ``path_style`` addresses buckets as ``endpoint/bucket`` (needed by most
    self-hosted stores). ``committer`` selects an S3A output committer so task
    output is not committed by renames, which object stores do not make atomic;
    this needs Spark's ``spark-hadoop-cloud`` module on the classpath.
    """
    conf = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if ssl is not None:
        conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(ssl).lower()
    if access_key is not None and secret_key is not None:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    if credentials_provider is not None:
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = credentials_provider
    if committer:
        conf["spark.hadoop.fs.s3a.committer.name"] = committer
        if committer == "magic":
            conf["spark.hadoop.fs.s3a.committer.magic.enabled"] = "true"
        # Without these, Spark's own writers go on committing by renames.
        conf["spark.hadoop.mapreduce.outputcommitter.factory.scheme.s3a"] = "org.apache.hadoop.fs.s3a.commit.S3ACommitterFactory"
        conf["spark.sql.sources.commitProtocolClass"] = "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol"
        conf["spark.sql.parquet.output.committer.class"] = "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter"
    return conf


def lake_uri(bucket: str, prefix: str = "") -> str:
    """``s3a://bucket/prefix`` for a lake or report folder."""
    prefix = prefix.strip("/")
    return f"s3a://{bucket}/{prefix}" if prefix else f"s3a://{bucket}"
