"""Queries over the versioned files in the raw data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandflow.operators.deliveries import parse_price_lines
from demandflow.plans import ingest
from demandflow.schema import CALENDAR_TYPES
from demandflow.session import new_workspace_path
from demandflow.sources.catalog import Catalog
from demandflow.sources.inputs import read_table
from demandflow.sources.raw import ObjectVersions, visible_before

DATABASE = "raw"
FIRST_RUN_AT = datetime(2024, 6, 15, tzinfo=UTC)


def _read_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_objects")


def scan_exclude_globs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each current file with its size and matching exclusion pattern, if any."""
    return ingest.list_files(
        _read_raw_objects(spark, data_dir), new_workspace_path(spark, "listing")
    )


def raw_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the raw files into the catalog and return each CSV table's columns and inferred types."""
    catalog = Catalog(
        ObjectVersions(_read_raw_objects(spark, data_dir)),
        new_workspace_path(spark, "catalog"),
        DATABASE,
    )
    catalog.crawl()
    return catalog.columns()


def catalog_recrawl_merge(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the schema changes between a crawl as of ``first_run_at`` and a recrawl of all files."""
    objects = _read_raw_objects(spark, data_dir)
    catalog_path = new_workspace_path(spark, "catalog")
    Catalog(
        ObjectVersions(visible_before(objects, first_run_at)), catalog_path, DATABASE
    ).crawl()
    return Catalog(ObjectVersions(objects), catalog_path, DATABASE).crawl()


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the raw files and read the typed calendar table from the catalog, or an empty one if it is missing."""
    catalog = Catalog(
        ObjectVersions(_read_raw_objects(spark, data_dir)),
        new_workspace_path(spark, "catalog"),
        DATABASE,
    )
    catalog.crawl()
    calendar = spark.range(0).select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in CALENDAR_TYPES.items())
    )
    if catalog.types_of("calendar"):
        calendar = calendar.unionByName(
            catalog.table("calendar", CALENDAR_TYPES), allowMissingColumns=True
        )
    return calendar.select(*CALENDAR_TYPES)


def schema_evolution_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed rows of all price files into one table, allowing headers to differ between files."""
    return (
        parse_price_lines(_read_raw_objects(spark, data_dir))
        .where("fits")
        .drop("version_id", "fits", "line")
    )


def wide_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sales files to long format, keeping the latest delivered value per series and day."""
    return ingest.land_wide_sales(
        _read_raw_objects(spark, data_dir), new_workspace_path(spark, "wide-sales")
    )


def raw_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return lines whose field count does not match their file's header."""
    return ingest.quarantine_misfits(
        _read_raw_objects(spark, data_dir), new_workspace_path(spark, "misfits")
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the landed price rows after one incremental run as of ``first_run_at`` and two over all files."""
    objects = _read_raw_objects(spark, data_dir)
    output_path = new_workspace_path(spark, "landing")
    ingest.land_new_price_files(visible_before(objects, first_run_at), output_path)
    ingest.land_new_price_files(objects, output_path)
    return ingest.land_new_price_files(objects, output_path)


def price_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw price files into the price table and return the old and new weekly prices."""
    price_table = ingest.PriceTable(spark, new_workspace_path(spark, "prices"))
    price_table.load(read_table(spark, data_dir, "sell_prices"))
    return price_table.merge(_read_raw_objects(spark, data_dir))
