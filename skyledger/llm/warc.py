"""Write and read indexed web archives (WARC).

The writer stores the file, offset, length, URL and digest of every record in a Parquet index.
Readers select records from the index with ordinary filters and joins. The selected records are
then sorted by location, and nearby records are coalesced into a single byte-range read.

Writing the index also commits the archive. Each task attempt writes uniquely named files, and
Spark commits the index rows of only one attempt, so orphaned files from a lost executor are never
read. Tasks access the directory through PyArrow, which supports mounted filesystems, HDFS and the
common object stores.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple, Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm import warc_records
from skyledger.llm.batches import slice_batches_by_size
from skyledger.llm.rows import deduplicate_by_id
from skyledger.llm.warc_records import RESPONSE, REVISIT, WarcRecord
from skyledger.operators.layout import compute_task_count
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import BINARY, LONG, STRING, build_schema
from skyledger.sources import files
from skyledger.sources.scratch import scratch_scope

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 30
# Reading through a gap up to this size is cheaper than seeking past it.
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 4 << 20
MAX_TASK_BYTES = 128 << 20

_PAGE_SCHEMA = build_schema(
    page_id=LONG,
    url=STRING,
    payload_bytes=LONG,
    payload_digest=STRING,
    record_type=STRING,
    refers_to=LONG,
)
RECORD_SCHEMA = build_schema(_PAGE_SCHEMA, payload=BINARY)
INDEX_SCHEMA = build_schema(_PAGE_SCHEMA, file=STRING, offset=LONG, length=LONG)


class RecordLocation(NamedTuple):
    """The file and byte range of a stored record."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end offset of the record."""
        return self.offset + self.length


@dataclass(frozen=True)
class WebArchive:
    """A directory with ``.warc.gz`` files in ``records`` and a Parquet index in ``index``."""

    spark: SparkSession
    folder: str

    @classmethod
    @scratch_scope()
    def write(
        cls,
        pages_df: DataFrame,
        output_dir: str,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> Self:
        """Write one record per row of ``deduplicate_by_id(pages_df, "page_id")`` to a new directory.

        The payload is the full ``html`` in UTF-8, or empty if it is null. Identical payloads of at
        least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a response record
        and the others get revisit records that refer to it. A null or empty ``url`` is read back as
        null. Other columns are ignored. Empty input produces an empty archive.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        payloads_df = deduplicate_by_id(pages_df, "page_id").select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
            F.sha2(payload, 256).alias("payload_digest"),
            payload.alias("payload"),
        )
        large_payloads_df = payloads_df.where(
            F.col("payload_bytes") >= min_revisit_bytes
        )
        id_ranges_df = large_payloads_df.groupBy("payload_digest").agg(
            F.min("page_id").alias("first"), F.max("page_id").alias("last")
        )
        duplicate_digests = LookupTable.of(
            id_ranges_df.where("first < last").drop("last"), ["payload_digest"]
        )
        is_revisit = F.col("first") < F.col("page_id")
        records_df = duplicate_digests.join(payloads_df, "left").withColumns(
            {
                "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
                "refers_to": F.when(is_revisit, F.col("first")),
                "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
            }
        )

        archive = cls(pages_df.sparkSession, output_dir)
        files.make_dirs(pages_df.sparkSession, f"{output_dir}/records")
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_records = partial(
            _store, archive._records_uri(), uuid.uuid4().urn, date, file_bytes
        )
        records_df.select(*RECORD_SCHEMA.names).mapInArrow(
            write_records, INDEX_SCHEMA
        ).write.parquet(f"{output_dir}/index")
        return archive

    def index(self) -> DataFrame:
        """Return the index, with one ``INDEX_SCHEMA`` row per record."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read one ``RECORD_SCHEMA`` row per row of ``index_df``, or all records by default.

        All values are parsed from the WARC files. A revisit record has no payload; to get it,
        select the record identified by ``refers_to``.
        """
        locations_df = (self.index() if index_df is None else index_df).select(
            *RecordLocation._fields
        )
        total_bytes = locations_df.agg(F.zeroifnull(F.sum("length"))).first()[0]
        num_partitions = compute_task_count(
            self.spark, total_bytes, MAX_READ_BYTES, MAX_TASK_BYTES
        )
        sorted_df = locations_df.repartitionByRange(num_partitions, "file", "offset")
        sorted_df = sorted_df.sortWithinPartitions("file", "offset")
        return sorted_df.mapInArrow(
            partial(_fetch_records, self._records_uri()), RECORD_SCHEMA
        )

    def _records_uri(self) -> str:
        fs, path = files.resolve_hadoop_path(self.spark, f"{self.folder}/records")
        return (
            fs.resolvePath(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)
        )


def coalesce_reads(
    locations: Iterable[RecordLocation],
) -> Iterator[list[RecordLocation]]:
    """Group the sorted record locations of one file so that each group needs one range read."""
    group: list[RecordLocation] = []
    for location in locations:
        if group and (
            location.offset - group[-1].end > MAX_GAP_BYTES
            or location.end - group[0].offset > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _store(
    uri: str,
    collection: str,
    date: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, records_dir = FileSystem.from_uri(uri)
    records = (
        WarcRecord(**row)
        for batch in slice_batches_by_size(batches, "payload")
        for row in batch.to_pylist()
    )

    def write_file(first_record: WarcRecord) -> Iterator[tuple]:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{records_dir}/{file_name}", None, MAX_READ_BYTES
        ) as output:
            for record in chain([first_record], records):
                length = output.write(warc_records.encode(record, collection, date))
                yield *record[: len(_PAGE_SCHEMA)], file_name, offset, length
                if (offset := offset + length) >= file_bytes:
                    return

    for index_rows in batched(chain.from_iterable(map(write_file, records)), 10_000):
        yield _to_record_batch(index_rows, INDEX_SCHEMA)


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, records_dir = FileSystem.from_uri(uri)
    locations = (
        RecordLocation(**row) for batch in batches for row in batch.to_pylist()
    )
    for file_name, file_locations in groupby(locations, lambda location: location.file):
        with fs.open_input_file(f"{records_dir}/{file_name}") as source:
            for group in coalesce_reads(file_locations):
                start = group[0].offset
                content = source.read_at(group[-1].end - start, start)
                gzip_members = (
                    content[location.offset - start : location.end - start]
                    for location in group
                )
                yield _to_record_batch(
                    map(warc_records.decode, gzip_members), RECORD_SCHEMA
                )


def _to_record_batch(rows: Iterable[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.record_batch(
        list(zip(*rows, strict=True)), schema=to_arrow_schema(schema)
    )
