"""The unexpired journeys query in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

JOURNEY_TTL_UPSERT_JOB = f"""
SELECT journey_id, spacecraft_name, {sql.to_utc("started_at")} AS started_at,
       {sql.to_utc("ended_at")} AS ended_at, active, summary, {sql.to_utc("w.written_at")} AS written_at,
       {sql.to_utc("w.written_at")} + INTERVAL 10000000 SECOND AS expires_at
FROM (
    SELECT * FROM journey_writes
    QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY written_at DESC, write_id DESC) = 1
) w
WHERE expires_at > TIMESTAMP '2020-04-12'
"""
