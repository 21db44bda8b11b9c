"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Every scratch folder gets a fresh random name here, and only such folders are ever removed: when
the enclosing ``scratch_scope`` ends, or else when the application does.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared scratch storage and return its path."""
    path = f"{get_shared_dir(spark)}/skyledger-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    scope = _scratch_scope.get()
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(lambda: fs.delete(hadoop_path, True))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so long-running streams do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic
    values, and gives the planner accurate size statistics. It also enables Spark's skew join
    optimization, which does not apply while one side of the join is still being aggregated.
    """
    return _store(df, create_scratch_dir(df.sparkSession))


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = create_scratch_dir(df.sparkSession)
        with scratch_scope():
            return _store(operator(df, *args, **kwargs), result_dir)

    return wrapper


def _store(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
