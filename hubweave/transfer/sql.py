"""DuckDB SQL queries that compute the expected output of each transfer job from its source tables."""

from hubweave.transfer.database import SCHEMAS

_ACCOUNT_VALUE_COLUMNS = (
    "reseller plancode wserver domain acct_status status company fname lname add1 add2 city state"
    " country zip phone fax email"
).split()


def accounts_as_of_sql(timestamp: str) -> str:
    """Return a query that selects the latest record for each account as of `timestamp`."""
    latest_first = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["upd_stamp", *_ACCOUNT_VALUE_COLUMNS]
    )
    return f"""
        SELECT * FROM a_users WHERE upd_stamp <= TIMESTAMP '{timestamp}'
        QUALIFY row_number() OVER (PARTITION BY userid, export_group_id ORDER BY {latest_first}) = 1
    """


def table_stats_sql(schema: str, *tables: str, **queries: str) -> str:
    """Return a query that counts rows, nulls and characters for each of `tables` and `queries`."""
    return " UNION ALL ".join(
        rf"""
        SELECT '{schema}' AS schema_name, '{table}' AS table_name, row_count,
            list_sum([*COLUMNS('^nulls_')])::BIGINT AS null_cells,
            coalesce(list_sum([*COLUMNS('^chars_')]), 0)::BIGINT AS text_chars
        FROM (
            SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "nulls_\0",
                sum(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::TEXT), 0)) AS "chars_\0"
            FROM ({query})
        )
        """
        for table, query in (
            {name: f"FROM {name}" for name in tables} | queries
        ).items()
    )


FULL_EXPORT_AND_IMPORT = " UNION ALL ".join(
    table_stats_sql(name, *SCHEMAS[name]) for name in SCHEMAS
)

IMPORT_SCHEMA_LIST = (
    f"FROM ({FULL_EXPORT_AND_IMPORT}) WHERE schema_name IN ('feed_a', 'lookup')"
)

IMPORT_RESUME_AFTER_STALL = f"""
SELECT table_name, if(table_name = 'hub_links', 2, 1) AS attempt, row_count, null_cells, text_chars
FROM ({table_stats_sql("hub", *SCHEMAS["hub"])})
"""

SCHEMA_EXPORT_WITH_RETENTION = f"""
SELECT unnest(['feed_b_exp_20240122_1300', 'feed_b_exp_20240130_1200']) AS snapshot,
    * EXCLUDE schema_name
FROM ({table_stats_sql("feed_b", *SCHEMAS["feed_b"])})
"""

EXPORT_AS_OF = accounts_as_of_sql("2024-01-15 00:00:00")

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _ACCOUNT_VALUE_COLUMNS
)

SNAPSHOT_DIFF = f"""
SELECT n.userid, n.export_group_id, if(o.upd_stamp IS NULL, 'added', 'changed') AS change,
    if(o.upd_stamp IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMN_EXPRS})) AS changed_columns,
    o.upd_stamp AS old_stamp, n.upd_stamp AS new_stamp
FROM ({accounts_as_of_sql("2024-01-30 12:00:00")}) n
LEFT JOIN ({accounts_as_of_sql("2023-12-31 00:00:00")}) o
    ON o.userid IS NOT DISTINCT FROM n.userid
    AND o.export_group_id IS NOT DISTINCT FROM n.export_group_id
WHERE changed_columns IS DISTINCT FROM ''
"""

CLONE_EMPTY_TABLE = """
SELECT row_number() OVER ()::INT AS ordinal, column_name,
    replace(lower(column_type), 'varchar', 'string') AS data_type, 0::BIGINT AS row_count
FROM (DESCRIBE partners)
"""
