"""DuckDB reference queries for the output of the load jobs.

Each step is defined once as a template, with a placeholder for every table it reads. A load is a
chain of common table expressions (CTEs) in which each step reads the previous step's hub state.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from hubweave.functions import sql as columns
from hubweave.sources.sql import CLEAN_TABLES


class _StepSpec(NamedTuple):
    """A step's target, source query (aliased `r`), legacy new-row predicate and deduplication flag."""

    target: str
    rows: str
    is_new: str
    distinct: bool = True


def _no_possible_match_sql(table: str, **values: str) -> str:
    """Build a NOT EXISTS predicate on `table` that treats null as a possible match for any value."""
    match_condition = " AND ".join(
        f"({value} = h.{column}) IS NOT FALSE" for column, value in values.items()
    )
    return f"NOT EXISTS (FROM {{{table}}} h WHERE {match_condition})"


def _link_exists_sql(table: str, *join_keys: str) -> str:
    return f"EXISTS (FROM {{{table}}} h WHERE {' AND '.join(f'h.{key} = r.{key}' for key in join_keys)})"


_PRODUCTS = """
    SELECT 'null' AS prod_version, lower(acct_code) AS prod_name,
        lower(product_type_desc) AS prod_description, 'null' AS prod_source,
        lower(product_name) AS plan_long_name
    FROM {ledger} WHERE status_rec = 'A'
"""

_CUSTOMER_SOURCES = """
    SELECT lower(u.userid) AS customer_userid, lower(u.export_group_id) AS export_group_id,
        u.acct_status AS status, lower(company) AS company, lower(fname) AS first_name,
        lower(lname) AS last_name, lower(add1) AS address1, lower(add2) AS address2,
        lower(city) AS city, lower(state) AS state, lower(country) AS country, zip,
        left(phone, 20) AS phone, left(fax, 20) AS fax, lower(email) AS email,
        lower(s.id_channel) AS id_channel, lower(s.id_subchannel) AS id_subchannel,
        lower(reseller) AS reseller, upd_stamp
    FROM {users} u
    JOIN {trade} d ON d.kind = 'dealer' AND d.status_rec = 'A'
        AND d.export_group_id = u.export_group_id AND d.dealerid = u.reseller
    JOIN {trade} s ON s.kind = 'subchannel' AND s.status_rec = 'A'
        AND s.export_group_id = u.export_group_id AND s.ppid = d.ppid
    WHERE u.acct_status = 'A' AND u.status = 'A'
"""

_LIVE_HOLDINGS = """(
    SELECT * FROM {holdings} WHERE status IN ('N', 'M', 'I')
        AND customer IN (SELECT customer FROM {clients} WHERE status IN ('A', 'D'))
)"""

# Underscore-prefixed helper columns are used only for filtering or deduplication and are not stored.
_STEPS = {
    "a_load_servers": _StepSpec(
        "server",
        """
        SELECT export_group_id, lower(server) AS server_name, trim(lower(fqdn), ' ') AS host_name,
            0 AS p_function, os, server AS _server, fqdn AS _fqdn
        FROM {machines}
        WHERE feed = 'a' AND status_rec = 'A' AND export_group_id = group_id
            AND trim(fqdn, ' ') <> ''
        """,
        _no_possible_match_sql("server", server_name="r._server")
        + " AND "
        + _no_possible_match_sql(
            "server",
            export_group_id="lower(r.export_group_id)",
            server_name="r.server_name",
            host_name="lower(r._fqdn)",
        ),
    ),
    "a_load_products": _StepSpec(
        "product", _PRODUCTS, _no_possible_match_sql("product", prod_name="r.prod_name")
    ),
    "a_load_addon_domains": _StepSpec(
        "domain",
        """
        SELECT lower(virtkey) AS fqdn
        FROM {addons} a JOIN {ledger} g USING (export_group_id, acct_code)
        WHERE a.status_rec = 'A' AND g.status_rec = 'A' AND product_family_desc = 'Domain Products'
        """,
        "r.fqdn NOT IN (SELECT fqdn FROM {domain})",
    ),
    "a_load_base_domains": _StepSpec(
        "domain",
        "SELECT lower(domain) AS fqdn FROM {users} WHERE acct_status = 'A'",
        "NOT " + _link_exists_sql("domain", "fqdn"),
    ),
    "a_merge_customers": _StepSpec(
        "customer",
        f"SELECT * EXCLUDE upd_stamp FROM ({_CUSTOMER_SOURCES})",
        "NOT " + _link_exists_sql("customer", "customer_userid", "export_group_id"),
        distinct=False,
    ),
    "a_link_products": _StepSpec(
        "cust_prod",
        """
        SELECT customer_id, product_id, server_id, true AS _is_plan
        FROM {users} u
        JOIN {customer} c ON customer_userid = lower(userid)
            AND c.export_group_id = lower(u.export_group_id)
        JOIN {product} ON prod_name = lower(plancode)
        LEFT JOIN {server} ON server_name = lower(wserver)
        WHERE acct_status = 'A'
        UNION ALL
        SELECT customer_id, product_id, server_id, false
        FROM (SELECT DISTINCT * EXCLUDE virtkey FROM {addons} WHERE status_rec = 'A') a
        JOIN {customer} c ON customer_userid = a.userid AND c.export_group_id = a.export_group_id
        JOIN {users} u ON u.userid = a.userid AND u.export_group_id = a.export_group_id
        JOIN {product} ON prod_name = lower(a.acct_code)
        JOIN {trade} t ON t.export_group_id = a.export_group_id AND t.kind = 'tenant'
        JOIN {ledger} g ON g.export_group_id = a.export_group_id AND lower(g.acct_code) = prod_name
            AND lower(product_type_desc) = prod_description
        LEFT JOIN {server} ON server_name = wserver
        WHERE coalesce(acct_status, 'A') = 'A' AND t.status_rec = 'A' AND g.status_rec = 'A'
        """,
        """
        NOT EXISTS (
            FROM {cust_prod} h WHERE h.customer_id = r.customer_id AND h.product_id = r.product_id
                AND (NOT r._is_plan OR h.server_id {same_server} r.server_id)
        )
        """,
    ),
    "a_link_domains": _StepSpec(
        "customer_domain",
        """
        SELECT customer_id, domain_id
        FROM (
            SELECT userid, export_group_id, virtkey FROM {addons} WHERE status_rec = 'A'
            UNION SELECT userid, export_group_id, domain FROM {users} WHERE acct_status = 'A'
        ) claims (customer_userid, export_group_id, fqdn)
        JOIN {customer} USING (customer_userid, export_group_id) JOIN {domain} USING (fqdn)
        """,
        "NOT " + _link_exists_sql("customer_domain", "customer_id", "domain_id"),
    ),
    "a_link_product_domains": _StepSpec(
        "cust_prod_domain",
        """
        SELECT customer_id, domain_id, product_id
        FROM {addons} a
        JOIN {customer} c ON customer_userid = userid AND c.export_group_id = a.export_group_id
        JOIN {domain} ON fqdn = virtkey
        JOIN {product} ON prod_name = lower(acct_code) AND prod_description = 'domain name'
        WHERE status_rec = 'A'
        """,
        _link_exists_sql("cust_prod", "customer_id", "product_id")
        + " AND NOT "
        + _link_exists_sql(
            "cust_prod_domain", "customer_id", "domain_id", "product_id"
        ),
    ),
    "b_load_servers": _StepSpec(
        "server",
        """
        SELECT DISTINCT 'feed_b' AS export_group_id, lower(server) AS server_name,
            coalesce(nullif(nullif(domain, 'shared.example.net'), 'parked.example.net'), server)
                AS host_name,
            1 AS p_function, {os} AS os, ip AS _ip
        FROM {machines} WHERE feed = 'b'
        """,
        _no_possible_match_sql("server", server_name="r.server_name"),
        distinct=False,
    ),
    "b_load_customers": _StepSpec(
        "customer",
        """
        SELECT lower(customer) AS customer_userid, 'feed_b' AS export_group_id, status,
            name AS company, {first_name} AS first_name, {last_name} AS last_name,
            address1, address2, city, state, country, zip, phone, fax, email,
            CASE WHEN customer IN ('000000017', '000000042') THEN 'oem'
                WHEN channel IN ('retail', 'retail2') THEN 'retail'
                WHEN channel IN ('carrier', 'bundle') THEN 'oem'
                WHEN channel SIMILAR TO 'partner[1-6]' THEN 'reseller'
                ELSE 'na' END AS id_channel,
            channel AS id_subchannel, 'n/a' AS reseller
        FROM {clients} WHERE status IN ('A', 'D') AND customer <> 'house'
        """,
        "r.customer_userid NOT IN (SELECT customer_userid FROM {customer})",
        distinct=False,
    ),
    "b_load_products": _StepSpec(
        "product",
        f"SELECT * EXCLUDE plan_long_name FROM ({_PRODUCTS})",
        _no_possible_match_sql("product", prod_name="r.prod_name"),
    ),
    "b_load_domains": _StepSpec(
        "domain",
        f"""
        SELECT lower(name) AS fqdn, name AS _name
        FROM {_LIVE_HOLDINGS} JOIN {{ledger}} ON acct_code = product
        WHERE product IN ('DomReg', 'DomXfer', 'DomPark') AND name IS NOT NULL
            AND status_rec = 'A' AND product_family_desc = 'Domain Products'
        """,
        "r._name NOT IN (SELECT fqdn FROM {domain})",
    ),
    "b_link_products": _StepSpec(
        "cust_prod",
        f"""
        SELECT customer_id, product_id, server_id
        FROM {{holdings}} k
        JOIN {{accounts}} a ON a.account = k.account AND a.status IN ('A', 'D')
        JOIN {{customer}} c ON customer_userid = lower(a.customer) AND c.export_group_id = 'feed_b'
        JOIN {{product}} ON prod_name = lower(product)
        LEFT JOIN {{server}} ON server_name = lower(a.server)
        WHERE kind = 'acctprod' AND list_contains(status_history, 'N') AND {columns.LINKABLE}
            AND EXISTS (
                FROM {{ledger}}
                WHERE lower(acct_code) = lower(product)
                    AND list_contains(prod_versions, k.prod_version)
            )
        """,
        "NOT " + _link_exists_sql("cust_prod", "customer_id", "product_id"),
    ),
    "b_link_domains": _StepSpec(
        "customer_domain",
        f"""
        SELECT customer_id, domain_id
        FROM {_LIVE_HOLDINGS} k
        JOIN {{customer}} ON customer_userid = k.customer AND export_group_id = 'feed_b'
        JOIN {{domain}} ON fqdn = name
        WHERE product IN ('DomReg', 'DomXfer', 'DomPark')
        """,
        "NOT " + _link_exists_sql("customer_domain", "customer_id", "domain_id"),
    ),
    "b_link_product_domains": _StepSpec(
        "cust_prod_domain",
        f"""
        SELECT customer_id, domain_id, product_id
        FROM {_LIVE_HOLDINGS} k
        JOIN {{customer}} ON customer_userid = k.customer AND export_group_id = 'feed_b'
        JOIN {{domain}} ON fqdn = name
        JOIN {{product}} ON prod_name = lower(product)
        WHERE product IN ('DomReg', 'DomXfer', 'DomPark', 'DomRegVps', 'DomRegNew')
        """,
        _link_exists_sql("cust_prod", "customer_id", "product_id")
        + " AND "
        + _link_exists_sql("customer_domain", "customer_id", "domain_id")
        + " AND NOT "
        + _link_exists_sql(
            "cust_prod_domain", "customer_id", "domain_id", "product_id"
        ),
    ),
}
_FEED_A_STEPS = [name for name in _STEPS if name.startswith("a_")]
_FEED_B_STEPS = [name for name in _STEPS if name.startswith("b_")]

_NATURAL_KEYS = {
    "server": ["server_name"],
    "product": ["prod_name"],
    "domain": ["fqdn"],
    "customer": ["customer_userid", "export_group_id"],
}
_FEED_TABLES = (
    "users",
    "addons",
    "clients",
    "accounts",
    "holdings",
    "machines",
    "ledger",
    "trade",
)

_LEGACY_TABLES = {
    **{table: table for table in _FEED_TABLES},
    **{step.target: f"h_{step.target}" for step in _STEPS.values()},
    "os": columns.OS_CLASS,
    "first_name": columns.FIRST_NAME,
    "last_name": columns.LAST_NAME,
    "same_server": "=",
}


def _lowercase_columns_sql(table: str, *column_names: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'lower({name}) AS {name}' for name in column_names)}) FROM {table})"


_CORRECTED_TABLES = _LEGACY_TABLES | {
    "users": _lowercase_columns_sql(
        "users", "userid", "export_group_id", "wserver", "domain"
    ),
    "addons": _lowercase_columns_sql("addons", "userid", "export_group_id", "virtkey"),
    "machines": _lowercase_columns_sql(
        "machines", "export_group_id", "group_id", "server"
    ),
    "ledger": _lowercase_columns_sql("ledger", "export_group_id"),
    "trade": _lowercase_columns_sql("trade", "export_group_id"),
    "clients": _lowercase_columns_sql("clients", "customer"),
    "accounts": _lowercase_columns_sql("accounts", "customer", "server"),
    "holdings": _lowercase_columns_sql("holdings", "customer", "name"),
    "os": columns.OS_CLASS_CORRECTED,
    "first_name": columns.FIRST_NAME_CORRECTED,
    "last_name": columns.LAST_NAME_CORRECTED,
    "same_server": "IS NOT DISTINCT FROM",
}


def _new_rows_sql(
    step_name: str, tables: dict[str, str] = _LEGACY_TABLES, corrected: bool = False
) -> str:
    step = _STEPS[step_name]
    stored_columns = "COLUMNS('^[^_]')"
    natural_key = _NATURAL_KEYS.get(step.target)
    if corrected and natural_key:
        query = f"""
            SELECT DISTINCT ON ({", ".join(natural_key)}) * FROM (SELECT {stored_columns} FROM ({step.rows})) r
            WHERE {" || ".join(natural_key)} IS NOT NULL AND NOT {_link_exists_sql(step.target, *natural_key)}
            ORDER BY ALL NULLS FIRST
        """
    else:
        select = "SELECT DISTINCT" if step.distinct else "SELECT"
        query = f"{select} {stored_columns} FROM ({step.rows}) r WHERE {step.is_new}"
    return query.format_map(tables)


def _build_load_ctes(
    prefix: str, steps: Sequence[str], corrected: bool = False, set_aside: bool = False
) -> str:
    """Build CTEs `<prefix>_audit`, `<prefix>_added_<step_no>` and each final `<prefix>_<hub table>`.

    Updates never change a key, so they are counted but not applied.
    """
    tables = dict(_CORRECTED_TABLES if corrected else _LEGACY_TABLES)
    ctes = []
    audit_queries = []
    for step_no, step_name in enumerate(steps, start=1):
        target = _STEPS[step_name].target
        new_cte, added_cte, after_cte = (
            f"{prefix}_{part}_{step_no}" for part in ("new", "added", "after")
        )
        natural_key = _NATURAL_KEYS.get(target)
        surrogate_key_sql = (
            f", {step_no} * 1e12::BIGINT + row_number() OVER () AS {target}_id"
            if natural_key
            else ""
        )
        row_filter = (
            f"{natural_key[0]} IS NOT NULL" if natural_key and set_aside else "true"
        )
        ctes += [
            f"{new_cte} AS MATERIALIZED ({_new_rows_sql(step_name, tables, corrected)})",
            f"{added_cte} AS MATERIALIZED (SELECT *{surrogate_key_sql} FROM {new_cte} WHERE {row_filter})",
            f"{after_cte} AS MATERIALIZED (FROM {tables[target]} UNION ALL BY NAME FROM {added_cte})",
        ]
        updated_count_sql = (
            _UPDATED_ROW_COUNT.format_map(tables | {"any_day": corrected})
            if "merge" in step_name
            else "0"
        )
        audit_queries.append(f"""
            SELECT {step_no} AS step_no, '{step_name}' AS step, '{target}' AS target,
                (SELECT count(*) FROM {added_cte}) AS rows_inserted,
                ({updated_count_sql})::BIGINT AS rows_updated,
                (SELECT count(*) FROM {new_cte}) - (SELECT count(*) FROM {added_cte}) AS rows_set_aside,
                (SELECT count(*) FROM {after_cte}) AS rows_after
        """)
        tables[target] = after_cte
    ctes += [f"{prefix}_{table} AS (FROM {tables[table]})" for table in _NATURAL_KEYS]
    return ",\n".join(
        ["", *ctes, f"{prefix}_audit AS ({' UNION ALL '.join(audit_queries)})"]
    )


def _rerun_audit_sql(prefix: str, steps: Sequence[str]) -> str:
    return f"""(
        SELECT once.*, again.rows_inserted AS rerun_inserted
        FROM {prefix}_audit once JOIN {prefix}_audit again ON again.step_no = once.step_no + {len(steps)}
    )"""


def _added_links_sql(corrected: bool) -> str:
    links_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{step_name[0]}' AS feed, '{step.target}' AS kind, * FROM run_added_{step_no}"
        for step_no, (step_name, step) in enumerate(_STEPS.items(), start=1)
        if step.target not in _NATURAL_KEYS
    )
    return f"""{CLEAN_TABLES}{_build_load_ctes("run", list(_STEPS), corrected, set_aside=True)}
        SELECT feed, kind, customer_userid, c.export_group_id, prod_name, server_name, fqdn
        FROM ({links_sql})
        LEFT JOIN run_customer c USING (customer_id) LEFT JOIN run_product USING (product_id)
        LEFT JOIN run_server USING (server_id) LEFT JOIN run_domain USING (domain_id)
    """


_UPDATED_ROW_COUNT = f"""
    SELECT count(*) FROM (
        SELECT customer_id
        FROM {{customer}} JOIN ({_CUSTOMER_SOURCES}) USING (customer_userid, export_group_id)
        WHERE upd_stamp > ins_dt AND ({{any_day}} OR upd_stamp::DATE = DATE '2024-01-30')
        GROUP BY ALL HAVING count(*) = 1
    )
"""

CUSTOMER_DETAIL_COLUMNS = (
    "status, company, first_name, last_name, address1, address2, city, state, country, zip, phone,"
    " fax, email, id_channel, id_subchannel, reseller"
)
LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ["upd_stamp", *CUSTOMER_DETAIL_COLUMNS.split(", ")]
)

# Merge CTEs: source rows, matches newer than the hub row, those from the run date, and unmatched rows.
MERGE_TABLES = f"""{CLEAN_TABLES},
sources AS ({_CUSTOMER_SOURCES.format_map(_LEGACY_TABLES)}),
newer AS (
    SELECT customer_id, s.*, ins_dt
    FROM sources s JOIN h_customer USING (customer_userid, export_group_id) WHERE upd_stamp > ins_dt
),
qualifying AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS matches
    FROM newer WHERE upd_stamp::DATE = DATE '2024-01-30'
),
unmatched AS (FROM sources ANTI JOIN h_customer USING (customer_userid, export_group_id))
"""

A_LOAD_SERVERS = CLEAN_TABLES + _new_rows_sql("a_load_servers")
A_LOAD_PRODUCTS = CLEAN_TABLES + _new_rows_sql("a_load_products")
A_LOAD_ADDON_DOMAINS = CLEAN_TABLES + _new_rows_sql("a_load_addon_domains")
A_LOAD_BASE_DOMAINS = CLEAN_TABLES + _new_rows_sql("a_load_base_domains")
A_LINK_PRODUCTS = CLEAN_TABLES + _new_rows_sql("a_link_products")
A_LINK_DOMAINS = CLEAN_TABLES + _new_rows_sql("a_link_domains")
A_LINK_PRODUCT_DOMAINS = CLEAN_TABLES + _new_rows_sql("a_link_product_domains")
B_LOAD_SERVERS = CLEAN_TABLES + _new_rows_sql("b_load_servers")
B_LOAD_CUSTOMERS = CLEAN_TABLES + _new_rows_sql("b_load_customers")
B_LOAD_PRODUCTS = CLEAN_TABLES + _new_rows_sql("b_load_products")
B_LOAD_DOMAINS = CLEAN_TABLES + _new_rows_sql("b_load_domains")
B_LINK_PRODUCTS = CLEAN_TABLES + _new_rows_sql("b_link_products")
B_LINK_DOMAINS = CLEAN_TABLES + _new_rows_sql("b_link_domains")
B_LINK_PRODUCT_DOMAINS = CLEAN_TABLES + _new_rows_sql("b_link_product_domains")

A_MERGE_CUSTOMERS = f"""{MERGE_TABLES}
SELECT *, 'keep' AS action FROM h_customer ANTI JOIN qualifying USING (customer_id)
UNION ALL
SELECT *, 'conflict' FROM h_customer
WHERE customer_id IN (SELECT customer_id FROM qualifying WHERE matches > 1)
UNION ALL
SELECT * EXCLUDE (upd_stamp, matches), 'update' FROM qualifying WHERE matches = 1
UNION ALL
SELECT NULL, * EXCLUDE upd_stamp, TIMESTAMP '2024-01-30 12:00:00', 'insert' FROM unmatched
"""

BACKFILL_MISSED_UPDATES = f"""{MERGE_TABLES}
SELECT * EXCLUDE ins_dt FROM newer
WHERE upd_stamp::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-29'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1
"""

ASSIGN_SURROGATE_KEYS = f"""{CLEAN_TABLES}
SELECT (SELECT coalesce(max(domain_id), 0) FROM h_domain) + row_number() OVER (ORDER BY fqdn)
    AS domain_id, fqdn
FROM (
    SELECT lower(domain) AS fqdn FROM users
    UNION SELECT lower(name) FROM holdings WHERE product IN ('DomReg', 'DomXfer', 'DomPark')
    EXCEPT SELECT fqdn FROM h_domain
)
WHERE fqdn IS NOT NULL
"""

_STEP_COLUMNS = "step_no, step, target"

FEED_A_LOAD = f"""{CLEAN_TABLES}{_build_load_ctes("a", _FEED_A_STEPS)}
SELECT {_STEP_COLUMNS}, rows_inserted, rows_updated, rows_after FROM a_audit
"""

FEED_B_LOAD = f"""{CLEAN_TABLES}{_build_load_ctes("b", _FEED_B_STEPS)}
SELECT {_STEP_COLUMNS}, rows_inserted, rows_after FROM b_audit
"""

FEED_A_LOAD_CORRECTED = f"""{CLEAN_TABLES}{_build_load_ctes("a", _FEED_A_STEPS * 2, corrected=True)}
SELECT {_STEP_COLUMNS}, rows_inserted, rows_updated, rows_after, rerun_inserted FROM {_rerun_audit_sql("a", _FEED_A_STEPS)}
"""

FEED_B_LOAD_CORRECTED = f"""{CLEAN_TABLES}{_build_load_ctes("b", _FEED_B_STEPS * 2, corrected=True)}
SELECT {_STEP_COLUMNS}, rows_inserted, rows_after, rerun_inserted FROM {_rerun_audit_sql("b", _FEED_B_STEPS)}
"""

HUB_RERUN_GROWTH = f"""{CLEAN_TABLES}{_build_load_ctes("a", _FEED_A_STEPS * 2)}{_build_load_ctes("b", _FEED_B_STEPS * 2)}
SELECT step[1] AS feed, step_no, step,
    rows_inserted AS first_inserted, rerun_inserted AS second_inserted
FROM ({_rerun_audit_sql("a", _FEED_A_STEPS)} UNION ALL {_rerun_audit_sql("b", _FEED_B_STEPS)})
"""

HUB_INITIAL_LOAD = f"""
WITH hub_customer AS (FROM main.hub_customer LIMIT 0), hub_domain AS (FROM main.hub_domain LIMIT 0),
    hub_catalog AS (FROM main.hub_catalog LIMIT 0), hub_links AS (FROM main.hub_links LIMIT 0)
FROM (
    {CLEAN_TABLES}{_build_load_ctes("run", _FEED_A_STEPS + _FEED_B_STEPS, set_aside=True)}
    SELECT {_STEP_COLUMNS}, rows_inserted, rows_set_aside, rows_after FROM run_audit
)
"""

HUB_NIGHTLY_REFRESH = _added_links_sql(corrected=False)

HUB_LOAD_FEDERATED = f"""{CLEAN_TABLES}{_build_load_ctes("run", _FEED_A_STEPS + _FEED_B_STEPS, set_aside=True)}
SELECT {_STEP_COLUMNS}, rows_inserted, rows_updated, rows_set_aside, rows_after FROM run_audit
"""

CORRECTED_RULES_IMPACT = f"""
SELECT * EXCLUDE (feed, legacy),
    count(*) FILTER (legacy) AS legacy_rows, count(*) FILTER (NOT legacy) AS corrected_rows
FROM (
    SELECT *, true AS legacy FROM ({HUB_NIGHTLY_REFRESH})
    UNION ALL SELECT *, false FROM ({_added_links_sql(corrected=True)})
)
GROUP BY ALL HAVING legacy_rows <> corrected_rows
"""

HUB_LOAD_RESUME = f"SELECT *, if(step_no <= 6, 1, 2) AS attempt FROM ({FEED_A_LOAD})"

# The simulated failure's error message is free text, so this query covers only the other columns.
LOAD_WITHOUT_CUSTOMERS = f"""{CLEAN_TABLES}{_build_load_ctes("b", _FEED_B_STEPS[:1] + _FEED_B_STEPS[2:])}
SELECT if(step_no = 1, 1, step_no + 1) AS step_no, step, target, true AS ok,
    rows_inserted, rows_after
FROM b_audit
UNION ALL SELECT 2, 'b_load_customers', 'customer', false, 0, count(*) FROM h_customer
"""

HUB_ROLLBACK_AFTER_LOAD = f"""
SELECT target, min(rows_after - rows_inserted) AS rows_before, max(rows_after) AS rows_loaded,
    rows_before AS rows_restored, 0::BIGINT AS rows_different
FROM ({FEED_A_LOAD}) GROUP BY target
"""
