"""Declared schemas of the three company sources and how to bind them.

Each source is described by a :class:`SourceSpec`: its short tag, the file
stem and delimiter its files arrive with, and its columns in declared order.
Every column is a nullable string, exactly as read from delimited text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entitymerge.session import table_path


@dataclass(frozen=True)
class SourceSpec:
    """How one source is named, delivered and shaped."""

    name: str
    tag: str
    file_stem: str
    delimiter: str
    columns: tuple[str, ...]
    # Names of the common concepts in this source; None when absent.
    domain: str
    company_name: str
    country_name: str
    city: str
    country_code: str | None
    region_code: str | None
    region_name: str
    address: str | None
    phone: str
    category: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def file_name(self) -> str:
        return f"{self.file_stem}.csv"


# Listing source: business listings from a maps-style directory (15 columns).
LISTING = SourceSpec(
    name="listing",
    tag="GG",
    file_stem="google_dataset",
    delimiter=",",
    columns=(
        "address", "category", "city", "country_code", "country_name", "name", "phone",
        "phone_country_code", "raw_address", "raw_phone", "region_code", "region_name",
        "text", "zip_code", "domain",
    ),
    domain="domain",
    company_name="name",
    country_name="country_name",
    city="city",
    country_code="country_code",
    region_code="region_code",
    region_name="region_name",
    address="address",
    phone="phone",
    category="category",
)

# Social source: business pages from a social network (16 columns).
SOCIAL = SourceSpec(
    name="social",
    tag="FB",
    file_stem="facebook_dataset",
    delimiter=",",
    columns=(
        "domain", "address", "categories", "city", "country_code", "country_name",
        "description", "email", "link", "name", "page_type", "phone", "phone_country_code",
        "region_code", "region_name", "zip_code",
    ),
    domain="domain",
    company_name="name",
    country_name="country_name",
    city="city",
    country_code="country_code",
    region_code="region_code",
    region_name="region_name",
    address="address",
    phone="phone",
    category="categories",
)

# Website source: facts extracted from company websites (11 columns).
WEBSITE = SourceSpec(
    name="website",
    tag="WB",
    file_stem="website_dataset",
    delimiter=";",
    columns=(
        "root_domain", "domain_suffix", "language", "legal_name", "main_city", "main_country",
        "main_region", "phone", "site_name", "tld", "s_category",
    ),
    domain="root_domain",
    company_name="legal_name",
    country_name="main_country",
    city="main_city",
    country_code=None,
    region_code=None,
    region_name="main_region",
    address=None,
    phone="phone",
    category="s_category",
)

SOURCES: tuple[SourceSpec, ...] = (LISTING, SOCIAL, WEBSITE)


class MissingColumnError(ValueError):
    """A declared source column is absent from the input."""


def bind_schema(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Bind a DataFrame to a source's declared schema by column name.

    Columns come out in declared order and cast to string; extra input
    columns are dropped.  A missing declared column is an error rather than
    a silent NULL column.
    """
    present = set(df.columns)
    missing = [c for c in spec.columns if c not in present]
    if missing:
        raise MissingColumnError(f"{spec.name}: missing declared columns {missing}")
    return df.select([F.col(c).cast(T.StringType()).alias(c) for c in spec.columns])


def read_source(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """Read one source table (Parquet) from a data folder, bound to its schema."""
    return bind_schema(spark.read.parquet(table_path(data_dir, spec.name)), spec)


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read listing, social and website from a data folder."""
    listing, social, website = (read_source(spark, data_dir, s) for s in SOURCES)
    return listing, social, website


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any Parquet table of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))
