"""Parse landed lines into raw records: route by file name, split into fields and detect malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokehouse.domains import DOMAINS, Domain
from spokehouse.functions import csv_fields

# A file belongs to a domain if its path ends in <domain>_<kind>.csv, where kind marks a full or incremental load.
LOAD_KINDS = ("master", "inc")

_IS_RECORD = "line_no != 1 AND trim(line) != ''"


def file_suffixes(domains: Sequence[Domain] = DOMAINS) -> list[str]:
    """Return the file name suffixes for the given domains."""
    return [f"{domain.name}_{kind}.csv" for domain in domains for kind in LOAD_KINDS]


def _matches_domain_sql(domain: Domain) -> str:
    return " OR ".join(
        f"endswith(file_path, '{suffix}')" for suffix in file_suffixes([domain])
    )


def _domain_case_sql(domains: Sequence[Domain], value) -> str:
    return f"CASE {' '.join(f'WHEN {_matches_domain_sql(domain)} THEN {value(domain)}' for domain in domains)} END"


def _domain_name_sql(domains: Sequence[Domain]) -> str:
    return _domain_case_sql(domains, lambda domain: f"'{domain.name}'")


def route_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its domain and load kind. Both are null for an unrecognized file."""
    files = lines.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        expr("count_if(line_no != 1) AS body_lines"),
    )
    return files.withColumn("domain", expr(_domain_name_sql(DOMAINS))).selectExpr(
        "file_path",
        "domain",
        r"if(domain IS NULL, NULL, regexp_extract(file_path, r'_([a-z]+)\.csv\z')) AS load_kind",
        "arrived_at",
        "body_lines",
    )


def parse_lines(lines: DataFrame, domains: Sequence[Domain] = DOMAINS) -> DataFrame:
    """Parse the given domains' lines into ``domain`` and ``fields``, skipping headers and blank lines.

    Lines with invalid quoting have null ``fields``. Those lines, and lines with the wrong field count, get a
    ``reason`` and keep their original text.
    """
    expected_count = _domain_case_sql(domains, lambda domain: len(domain.raw_columns))
    fields_sql = f"if({csv_fields.is_well_formed('line')}, {csv_fields.split_fields('line')}, NULL)"
    reason_sql = (
        f"CASE WHEN fields IS NULL THEN 'BROKEN_QUOTE' WHEN size(fields) < {expected_count} THEN 'TOO_FEW_FIELDS' "
        f"WHEN size(fields) > {expected_count} THEN 'TOO_MANY_FIELDS' END"
    )
    return (
        lines.filter(
            f"({' OR '.join(map(_matches_domain_sql, domains))}) AND {_IS_RECORD}"
        )
        .selectExpr(
            "*", f"{_domain_name_sql(domains)} AS domain", f"{fields_sql} AS fields"
        )
        .selectExpr("*", f"{reason_sql} AS reason")
        .selectExpr("* EXCEPT (line)", "if(reason IS NULL, NULL, line) AS line")
    )


def to_raw_records(parsed: DataFrame, domain: Domain) -> DataFrame:
    """Return the domain's records as string columns with lineage, excluding unparseable lines.

    Fields map to columns by position: missing fields are null and extra fields are dropped.
    """
    lineage = ["_load_id", "_loaded_at", "_source_file"]
    columns = domain.raw_columns
    return (
        parsed.filter(f"domain = '{domain.name}' AND fields IS NOT NULL")
        .selectExpr(
            "upload_id AS _load_id",
            "arrived_at AS _loaded_at",
            "file_path AS _source_file",
            "fields",
        )
        .selectExpr(
            *lineage,
            *[
                f"trim(get(fields, {index})) AS {column}"
                for index, column in enumerate(columns)
            ],
        )
        .selectExpr(
            *lineage,
            *[f"{csv_fields.unquote(column)} AS {column}" for column in columns],
        )
        .selectExpr(
            *lineage,
            *[f"{csv_fields.null_if_token(column)} AS {column}" for column in columns],
        )
    )


def find_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return lines that are unparseable or have the wrong field count. ``loaded`` is false for unparseable lines."""
    diagnostic_exprs = [
        "array_size(fields) AS field_count",
        "fields IS NOT NULL AS loaded",
    ]
    return parsed.filter("reason IS NOT NULL").selectExpr(
        "* EXCEPT (fields, arrived_at)", *diagnostic_exprs
    )
