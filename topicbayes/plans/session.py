"""Session settings that suit these jobs.

Adaptive execution re-plans joins and coalesces small shuffle partitions at
run time and splits skewed join partitions (frequent terms). On a cluster,
start with many shuffle partitions and let adaptive execution coalesce them
to the advisory size; ``shuffle_partitions_for`` sizes the initial count from
the input volume so no partition has to spill at the target scale.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions: enough for ``ADVISORY_PARTITION_BYTES``
    per partition over the input, and never fewer than the cores."""
    return max(cores, -(-input_bytes // ADVISORY_PARTITION_BYTES))


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of documents."""
    conf = dict(TUNED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
    })
    return conf


def tuned_builder(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "topicbayes") -> SparkSession.Builder:
    """A session builder with the settings above."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in TUNED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
