"""Per-client Avro extracts: run exports and deliveries to the landing zone."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import CAPTURE_DAY_COLUMN
from lapsewatch.operators.joins import GroupValues
from lapsewatch.session import run_concurrently
from lapsewatch.sources import schemas
from lapsewatch.sources.files import Folder, to_safe_filename
from lapsewatch.sources.tables import Table
from lapsewatch.windows import MODES, Capture

# The class name works on every Spark 4 build, whereas the short name needs the optional spark-avro module.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def get_extract_table(folder: Folder, capture: Capture, mode: str) -> Table:
    """Return the Avro extract table for a capture under ``folder``, named after its window and site."""
    window = capture.window(mode)
    name = f"{window.first}_{window.last}_{to_safe_filename(capture.website_url)}.avro"
    return Table(folder / name, schemas.EXTRACT_SCHEMAS[mode], file_format=AVRO_FORMAT)


class Landing:
    """A landing directory for extracts. Deliveries arrive in batches (drops), each with its own manifest:

        <drop>/extracts/run_mode=training/delivery=<name>/*.avro
        <drop>/manifest/*.parquet     delivery, run_mode, day_of_data_capture, website_url, landed_at
        <drop>.complete               completion marker, written last

    Delivery names are hashes, so hostnames of any length and character set are supported.
    """

    _STAMPS = ("run_mode", CAPTURE_DAY_COLUMN, "website_url", "landed_at")
    _MANIFEST = f"delivery string, run_mode string, {CAPTURE_DAY_COLUMN} date, website_url string, landed_at timestamp"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def deliver(self, extracts: DataFrame) -> None:
        """Write a batch of extracts. Rows must include ``run_mode``, capture day, ``website_url`` and ``landed_at``."""
        batch_id = uuid.uuid4().hex
        delivery_key = F.concat_ws(
            "/",
            "run_mode",
            CAPTURE_DAY_COLUMN,
            F.unix_micros("landed_at"),
            "website_url",
        )
        keyed_extracts = extracts.withColumn("delivery", F.sha2(delivery_key, 256))
        df = keyed_extracts.drop(*self._STAMPS[1:]).hint("rebalance", F.col("delivery"))
        manifest = keyed_extracts.select("delivery", *self._STAMPS).distinct()
        run_concurrently(
            self.folder.spark,
            lambda: df.write.format(AVRO_FORMAT)
            .partitionBy("run_mode", "delivery")
            .save(self._path(batch_id, "extracts")),
            lambda: manifest.write.parquet(self._path(batch_id, "manifest")),
        )
        self.folder.touch(f"{batch_id}.complete")

    def drops(self) -> list[str]:
        """List the IDs of the completed batches."""
        return [
            name.removesuffix(".complete") for name in self.folder.names("*.complete")
        ]

    def read(self, batch_ids: Sequence[str]) -> dict[str, tuple[DataFrame, list[date]]]:
        """Return the rows and capture days for each mode in the given batches.

        Rows are read with the schema embedded in the Avro files and enriched with the manifest metadata.
        """
        if not batch_ids:
            return {}
        spark = self.folder.spark
        manifest = spark.read.schema(self._MANIFEST).parquet(
            *(self._path(batch_id, "manifest") for batch_id in batch_ids)
        )
        metadata = GroupValues.of(manifest.distinct(), ["delivery"])
        days_by_mode = (
            metadata.frame.where(F.col("run_mode").isin(*MODES))
            .groupBy("run_mode")
            .agg(F.collect_set(CAPTURE_DAY_COLUMN))
        )

        def read_extracts(mode: str) -> DataFrame:
            subdir = f"extracts/run_mode={mode}"
            paths = [
                self._path(batch_id, subdir)
                for batch_id in batch_ids
                if self.folder.has(f"{batch_id}/{subdir}")
            ]
            df = (
                spark.read.format(AVRO_FORMAT)
                .option("recursiveFileLookup", True)
                .load(paths)
            )
            delivery_id = F.regexp_extract(
                "_metadata.file_path", "/delivery=([^/]+)/[^/]+$", 1
            )
            return metadata.attach(df.withColumn("delivery", delivery_id)).drop(
                "delivery", "run_mode"
            )

        return {
            mode: (read_extracts(mode), sorted(capture_days))
            for mode, capture_days in days_by_mode.collect()
        }

    def _path(self, batch_id: str, subdir: str) -> str:
        return (self.folder / batch_id / subdir).path
