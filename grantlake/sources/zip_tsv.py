"""Zipped tab-separated feed files as a Spark data source.

``spark.read.format("zip_tsv")`` reads the first member of each ZIP archive
as tab-separated text with a header line. Fields may be quoted with double
quotes (inner quotes doubled) to hold tabs, quotes or line breaks. Columns are
matched by header name against the declared schema; absent ones read as null.
Every field is a string; empty fields read as null. ``line_no`` is the 1-based
position of the data line in its file.

A deflate stream cannot be split, so each archive is one task: land it once
as Parquet and work from there. Parsing runs on the executors with Arrow's
streaming CSV reader, one record batch at a time, so an archive never has to
fit in memory. Executors must be able to open the archive paths.

Options: ``paths`` (comma-separated archive paths, or give one path to
``load``), ``skipMissing`` ("true" to skip absent archives instead of
raising), ``blockSize`` (bytes per Arrow batch).
"""

from __future__ import annotations

import os
import sys
import zipfile

from pyspark import cloudpickle

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


class ArchivePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class ZipTsvReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = options
        raw = options.get("paths") or options.get("path") or ""
        self.paths = [p for p in raw.split(",") if p]
        self.skip_missing = str(options.get("skipMissing", "false")).lower() == "true"
        self.block_size = int(options.get("blockSize", 1 << 22))

    def partitions(self):
        parts = []
        for path in self.paths:
            if not os.path.exists(path):
                if self.skip_missing:
                    continue
                raise FileNotFoundError(f"archive not found: {path}")
            parts.append(ArchivePartition(path))
        return parts

    def read(self, partition: ArchivePartition):
        import pyarrow as pa
        from pyarrow import csv

        if partition is None:  # no archive to read (all skipped as missing)
            return

        names = [f.name for f in self.schema.fields]
        data_cols = [n for n in names if n != "line_no"]
        with zipfile.ZipFile(partition.path) as archive:
            member = archive.namelist()[0]
            with archive.open(member) as stream:
                reader = csv.open_csv(
                    stream,
                    read_options=csv.ReadOptions(block_size=self.block_size),
                    parse_options=csv.ParseOptions(
                        delimiter="\t", quote_char='"', double_quote=True, newlines_in_values=True
                    ),
                    convert_options=csv.ConvertOptions(
                        column_types={n: pa.string() for n in data_cols},
                        strings_can_be_null=True,
                        null_values=[""],
                        quoted_strings_can_be_null=True,
                        include_missing_columns=True,
                        include_columns=data_cols,
                        auto_dict_encode=False,
                    ),
                )
                seen = 0
                for batch in reader:
                    n = batch.num_rows
                    ordinal = pa.array(range(seen + 1, seen + n + 1), type=pa.int64())
                    seen += n
                    columns = [ordinal if name == "line_no" else batch.column(name).cast(pa.string()) for name in names]
                    yield pa.RecordBatch.from_arrays(columns, names=names)


class ZipTsvDataSource(DataSource):
    """Register with ``spark.dataSource.register(ZipTsvDataSource)``."""

    @classmethod
    def name(cls) -> str:
        return "zip_tsv"

    def schema(self):
        raise ValueError("zip_tsv needs an explicit schema (see grantlake.sources.feeds.feed_schema)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return ZipTsvReader(schema, self.options)


def read_zip_feed(spark, paths: list[str], schema: StructType, skip_missing: bool = False):
    """Read zipped feed archives into a DataFrame of ``schema`` (line_no first).

    The reader classes are shipped to the Python workers by value, so the
    executors need only PyArrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ZipTsvDataSource)
    return (
        spark.read.format("zip_tsv")
        .schema(schema)
        .option("paths", ",".join(paths))
        .option("skipMissing", str(skip_missing).lower())
        .load()
    )
