"""The offset commit log for consumer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_now
from skyledger.schemas import LONG, build_schema
from skyledger.sources.tables import Table, create_local_df
from skyledger.sources.topics import Offsets

LOADER_GROUP = "loader"


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even if it is a rewind."""
    latest_offset = F.max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy("consumer_group", "partition_id").agg(latest_offset)


def get_committed_offsets(commits: DataFrame, group: str = LOADER_GROUP) -> Offsets:
    """Return the per-partition offsets from which a consumer group resumes."""
    latest_df = get_latest_commits(commits.where(F.col("consumer_group") == group))
    return dict(latest_df.select("partition_id", "next_offset").collect())


def commit_offsets(commits: Table, group: str, offsets: Offsets) -> None:
    """Append a consumer group's new offsets to the commit log."""
    if not offsets:
        return
    existing_df = commits.read()
    next_commit_id = existing_df.agg(
        F.coalesce(F.max("commit_id") + 1, F.lit(0))
    ).first()[0]
    new_commits_df = create_local_df(
        existing_df.sparkSession,
        [
            (commit_id, *entry)
            for commit_id, entry in enumerate(sorted(offsets.items()), next_commit_id)
        ],
        build_schema(commit_id=LONG, partition_id=LONG, next_offset=LONG),
    )
    metadata_columns = {"consumer_group": F.lit(group), "committed_at": utc_now()}
    commits.append(new_commits_df.withColumns(metadata_columns).hint("rebalance"))
