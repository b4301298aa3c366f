"""Derive metadata from landing zone object keys of the form ``raw/<table>.<batch>.<extension>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    substr,
    substring_index,
)

from quayload.functions.values import map_lookup

FILE_FORMATS = ("csv", "json", "parquet")
CONTENT_TYPES = {
    "csv": "text/csv",
    "json": "application/x-ndjson",
    "parquet": "application/vnd.apache.parquet",
}
UNKNOWN_CONTENT_TYPE = "unknown"


@dataclass(frozen=True)
class KeyLayout:
    """Key prefixes for landed objects, archived objects and table definitions."""

    landing_prefix: str = "raw/"
    archive_prefix: str = "arc/"
    definition_prefix: str = "ddl/"
    scheme: str = "s3"

    def below_landing(self, key: Column) -> Column:
        """Strip the landing prefix by length, without checking that the key starts with it."""
        return substr(key, lit(len(self.landing_prefix) + 1))

    def table_name(self, key: Column) -> Column:
        """Return the target table name: the part of the key after the landing prefix, up to the first dot."""
        return substring_index(self.below_landing(key), ".", 1)

    def archive_key(self, key: Column) -> Column:
        """Return the key of the object's archived copy."""
        return concat(lit(self.archive_prefix), self.below_landing(key))

    def definition_key(self, key: Column) -> Column:
        """Return the key of the DDL file for the object's target table."""
        return concat(lit(self.definition_prefix), self.table_name(key), lit(".sql"))

    def uri(self, bucket: Column, key: Column) -> Column:
        """Return the object's full URI."""
        return concat(lit(f"{self.scheme}://"), bucket, lit("/"), key)


DEFAULT_LAYOUT = KeyLayout()


def extension(key: Column) -> Column:
    """Return the lowercase extension with its dot, or an empty string. Leading dots of hidden files are ignored."""
    file_name = ltrim(substring_index(key, "/", -1), lit("."))
    return lower(regexp_extract(file_name, r"\.[^.]*+\z", 0))


def file_format(key: Column) -> Column:
    """Return the ``FILE_FORMATS`` entry matching the key's suffix (case-insensitive), or null if there is none."""
    suffix = regexp_extract(key, rf"(?i)\.({'|'.join(FILE_FORMATS)})\z", 1)
    return nullif(lower(suffix), lit(""))


def content_type(key: Column) -> Column:
    """Infer the MIME type from the key's file format, for stores without content type metadata."""
    return coalesce(
        map_lookup(file_format(key), CONTENT_TYPES), lit(UNKNOWN_CONTENT_TYPE)
    )
