"""DuckDB reference queries for the address reports."""

from tillflow.functions import duckdb_sql as sql

LABEL_COLUMNS = """
    nullif(left(code_postal, 2), '') AS code_departement,
    CASE code_source_bano WHEN 'OSM' THEN 'OpenStreeMap' WHEN 'OD' THEN 'OpenData'
         WHEN 'O+O' THEN 'OpenData OSM' WHEN 'CAD' THEN 'Cadastre' WHEN 'C+O' THEN 'Cadastre OSM'
    END AS libelle_source
"""

ADDRESS_DEPARTMENTS = """
SELECT left(code_postal, 2) AS code_departement, count(*) AS address_count,
       (SELECT count(*) FROM addresses) AS file_total
FROM addresses
WHERE code_postal <> ''
GROUP BY code_departement
"""

ADDRESS_QUALITY_BY_SOURCE = f"""
SELECT {LABEL_COLUMNS}, count(*) AS address_count, count(DISTINCT id_bano) AS distinct_ids,
       count(*) FILTER (
           {sql.parse_plain_decimal(sql.trim("latitude"), "DOUBLE")} BETWEEN -90 AND 90
           AND {sql.parse_plain_decimal(sql.trim("longitude"), "DOUBLE")} BETWEEN -180 AND 180
       ) AS located_count
FROM addresses
GROUP BY code_departement, libelle_source
"""

# DuckDB uppercases ß to a single letter, whereas full Unicode case mapping gives two.
COMMUNE_NAME_FEATURES = r"""
SELECT commune, address_count,
       length(regexp_replace(commune, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))::INTEGER
           AS trimmed_length,
       CASE WHEN starts_with(commune, 'ß') THEN commune
            ELSE upper(left(commune, 1)) || substr(commune, 2) END AS capitalized,
       ends_with(commune, 'n') AS ends_in_n,
       (SELECT count(*) FROM addresses WHERE ends_with(nom_commume, 'n')) AS suffix_total
FROM (SELECT nom_commume AS commune, count(*) AS address_count FROM addresses GROUP BY commune)
"""
