"""DuckDB SQL equivalents of the data quality checks and audits."""

from hubweave.functions.sql import LINKABLE
from hubweave.plans.sql import CUSTOMER_DETAIL_COLUMNS, MERGE_TABLES
from hubweave.sources.sql import CLEAN_TABLES

CHECK_FEEDS_NOT_EMPTY = f"""{CLEAN_TABLES},
expected AS (
    SELECT DISTINCT export_group_id, unnest([
        'a_users', 'a_user_products', 'gl_ref', 'a_servers', 'dealer', 'subchannel', 'price'
    ]) AS source
    FROM trade WHERE kind = 'tenant' AND status_rec = 'A' AND export_group_id IS NOT NULL
),
found (export_group_id, source) AS (
    SELECT export_group_id, 'a_users' FROM users
    UNION ALL SELECT export_group_id, 'a_user_products' FROM addons
    UNION ALL SELECT export_group_id, 'gl_ref' FROM ledger
    UNION ALL SELECT export_group_id, 'a_servers' FROM machines WHERE feed = 'a'
    UNION ALL SELECT export_group_id, kind FROM trade
)
SELECT export_group_id, source, count(found.source) AS row_count, row_count > 0 AS ok,
    CASE WHEN row_count = 0 THEN -20999 END AS code
FROM expected LEFT JOIN found USING (export_group_id, source) GROUP BY export_group_id, source
"""

CHECK_ZERO_PRICES = f"""{CLEAN_TABLES}
SELECT DISTINCT export_group_id, userid, plancode,
    'Plancode ' || plancode || ' has no MRR' AS message
FROM priced WHERE pr_month = 0
"""

CHECK_FORBIDDEN_CHANNEL = f"""{CLEAN_TABLES}
SELECT DISTINCT export_group_id, userid, reseller,
    'Sold through the forbidden channel Enduser' AS message
FROM routed WHERE status = 'A' AND id_channel = 'Enduser'
"""

ACCOUNT_LOAD_REJECTS = f"""{CLEAN_TABLES},
resellers AS (
    SELECT d.export_group_id, d.dealerid AS reseller, bool_or(d.status_rec = 'A') AS active,
        count(s.ppid) FILTER (d.status_rec = 'A') AS routes
    FROM trade d
    LEFT JOIN (FROM trade WHERE kind = 'subchannel' AND status_rec = 'A') s
        ON s.export_group_id = d.export_group_id AND s.ppid = d.ppid
    WHERE d.kind = 'dealer' GROUP BY ALL
)
SELECT userid, export_group_id, reseller,
    CASE WHEN userid IS NULL OR export_group_id IS NULL THEN 'no_key'
        WHEN routes IS NULL THEN 'no_dealer'
        WHEN active IS NOT TRUE THEN 'dealer_inactive'
        WHEN routes = 0 THEN 'no_subchannel'
        WHEN routes > 1 THEN 'several_routes' END AS reason
FROM users LEFT JOIN resellers USING (export_group_id, reseller)
WHERE acct_status = 'A' AND status = 'A' AND reason IS NOT NULL
"""

HOLDING_LOAD_REJECTS = f"""{CLEAN_TABLES},
owners AS (
    SELECT customer_userid AS owner FROM h_customer WHERE export_group_id = 'feed_b'
    UNION ALL
    SELECT lower(customer) FROM clients
    WHERE status IN ('A', 'D') AND customer <> 'house'
        AND lower(customer) NOT IN (SELECT customer_userid FROM h_customer)
),
goods AS (
    SELECT prod_name FROM h_product
    UNION ALL
    SELECT lower(acct_code) FROM ledger
    WHERE status_rec = 'A' AND lower(acct_code) NOT IN (SELECT prod_name FROM h_product)
)
FROM (
    SELECT recno, account, customer, product,
        CASE WHEN list_contains(status_history, 'N') IS NOT TRUE THEN 'not_provisioned'
            WHEN NOT {LINKABLE} THEN 'excluded_segment'
            WHEN NOT EXISTS (
                FROM ledger
                WHERE lower(acct_code) = lower(product)
                    AND list_contains(prod_versions, prod_version)
            ) THEN 'unlisted_version'
            WHEN NOT EXISTS (FROM accounts a WHERE a.account = k.account) THEN 'no_account'
            WHEN NOT EXISTS (FROM accounts a WHERE a.account = k.account AND a.status IN ('A', 'D'))
                THEN 'account_ended'
            WHEN account NOT IN (
                SELECT account FROM accounts SEMI JOIN owners ON lower(customer) = owner
                WHERE status IN ('A', 'D') AND account IS NOT NULL
            ) THEN 'no_customer'
            WHEN NOT EXISTS (FROM goods WHERE prod_name = lower(product)) THEN 'no_product'
        END AS reason
    FROM holdings k WHERE kind = 'acctprod' AND status IN ('N', 'M', 'I')
)
WHERE reason IS NOT NULL
"""

PLAN_PRICING_GAPS = f"""{CLEAN_TABLES}
SELECT export_group_id, reseller, plancode,
    if(count(pr_month) = 0, 'unpriced', 'ambiguous') AS problem,
    count(DISTINCT pr_month) AS prices, count(DISTINCT userid) AS accounts
FROM (
    FROM users WHERE acct_status = 'A' AND status = 'A' AND userid IS NOT NULL
    UNION ALL BY NAME FROM billed
)
GROUP BY export_group_id, reseller, plancode HAVING prices <> 1
"""

ANTI_JOIN_NULL_RULES = f"""{CLEAN_TABLES},
direct AS (FROM holdings WHERE kind = 'custprod')
SELECT DISTINCT customer, product, name, NOT EXISTS (
    FROM direct d
    WHERE d.customer = k.customer AND (d.product = k.product AND d.name = k.name) IS NOT FALSE
) AS surely_absent
FROM holdings k ANTI JOIN direct USING (customer, product, name)
WHERE kind = 'acctprod' AND customer IS NOT NULL
"""

_TEXT_COLUMNS = {
    "a_users": "* EXCLUDE upd_stamp",
    "a_user_products": "*",
    "b_customers": "*",
    "b_accounts": "* EXCLUDE account",
    "b_holdings": "* EXCLUDE (recno, account, prod_version, status_history)",
}

FEED_COLUMN_PROFILE = " UNION ALL ".join(rf"""
    SELECT '{table}' AS table_name, column_name, unnest(profile)
    FROM (
        SELECT struct_pack(
            row_count := count(*),
            null_count := count(*) - count(COLUMNS(*)),
            blank_count := count(if(regexp_full_match(COLUMNS(*), ' *'), 1, NULL)),
            padded_count := count(if(regexp_matches(COLUMNS(*), '^ +[^ ]|[^ ] +$'), 1, NULL)),
            capital_count := count(if(lower(COLUMNS(*)) <> COLUMNS(*), 1, NULL)),
            distinct_count := count(DISTINCT COLUMNS(*)),
            max_length := max(length(COLUMNS(*)))::INT
        ) AS "\0"
        FROM (SELECT {text_columns} FROM {table})
    ) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
    """ for table, text_columns in _TEXT_COLUMNS.items())

HUB_INTEGRITY_AUDIT = f"""{CLEAN_TABLES}
FROM (
    SELECT kind, customer_id, product_id, server_id, domain_id, unnest([
        if(customer_id NOT IN (SELECT customer_id FROM h_customer), 'no_customer', NULL),
        if(product_id NOTNULL AND product_id NOT IN (SELECT product_id FROM h_product),
            'no_product', NULL),
        if(server_id NOTNULL AND server_id NOT IN (SELECT server_id FROM h_server),
            'no_server', NULL),
        if(domain_id NOTNULL AND domain_id NOT IN (SELECT domain_id FROM h_domain),
            'no_domain', NULL),
        if(copies > 1, 'repeated', NULL),
        if(kind = 'cust_prod_domain' AND NOT EXISTS (
            FROM h_cust_prod b WHERE b.customer_id = l.customer_id AND b.product_id = l.product_id
        ), 'no_cust_prod', NULL),
        if(kind = 'cust_prod_domain' AND NOT EXISTS (
            FROM h_customer_domain b
            WHERE b.customer_id = l.customer_id AND b.domain_id = l.domain_id
        ), 'no_customer_domain', NULL)
    ]) AS problem, copies
    FROM (SELECT *, count(*) AS copies FROM hub_links GROUP BY ALL) l
)
WHERE problem IS NOT NULL
"""

HUB_UNUSED_ENTITIES = f"""{CLEAN_TABLES}
SELECT 'customer' AS entity, customer_id AS id, customer_userid AS name
FROM h_customer ANTI JOIN hub_links USING (customer_id)
UNION ALL SELECT 'domain', domain_id, fqdn FROM h_domain ANTI JOIN hub_links USING (domain_id)
UNION ALL
SELECT 'server', server_id, server_name FROM h_server ANTI JOIN hub_links USING (server_id)
UNION ALL
SELECT 'product', product_id, prod_name FROM h_product ANTI JOIN hub_links USING (product_id)
"""

_KEYED_ENTITIES = f"""{CLEAN_TABLES},
keyed (entity, id, name, export_group_id) AS (
    SELECT 'customer', customer_id, customer_userid, export_group_id
    FROM h_customer WHERE customer_userid || export_group_id IS NOT NULL
    UNION ALL SELECT 'domain', domain_id, fqdn, NULL FROM h_domain WHERE fqdn NOTNULL
    UNION ALL SELECT 'server', server_id, server_name, NULL FROM h_server WHERE server_name NOTNULL
    UNION ALL SELECT 'product', product_id, prod_name, NULL FROM h_product WHERE prod_name NOTNULL
)
"""

HUB_DUPLICATE_KEYS = f"""{_KEYED_ENTITIES}
SELECT entity, name, export_group_id, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM keyed GROUP BY ALL HAVING copies > 1
"""

HUB_COMPACT_DUPLICATES = f"""{_KEYED_ENTITIES},
survivors AS (
    SELECT entity, id, min(id) OVER (PARTITION BY entity, name, export_group_id) AS kept FROM keyed
)
SELECT kind, coalesce(c.kept, l.customer_id) AS customer_id,
    coalesce(p.kept, l.product_id) AS product_id, coalesce(s.kept, l.server_id) AS server_id,
    coalesce(d.kept, l.domain_id) AS domain_id, count(*) AS merged_rows
FROM hub_links l
LEFT JOIN survivors c ON c.entity = 'customer' AND c.id = l.customer_id
LEFT JOIN survivors p ON p.entity = 'product' AND p.id = l.product_id
LEFT JOIN survivors s ON s.entity = 'server' AND s.id = l.server_id
LEFT JOIN survivors d ON d.entity = 'domain' AND d.id = l.domain_id
GROUP BY ALL
"""

MERGE_CONFLICT_CHECK = f"""{MERGE_TABLES}
SELECT problem, customer_userid, export_group_id, customer_id,
    count(*) AS source_rows, count(DISTINCT [{CUSTOMER_DETAIL_COLUMNS}]) AS variants
FROM (
    SELECT 'update_conflict' AS problem, * FROM qualifying
    UNION ALL BY NAME
    SELECT 'double_insert' AS problem, * FROM unmatched
    WHERE customer_userid || export_group_id IS NOT NULL
)
GROUP BY ALL HAVING source_rows > 1
"""

HUB_SOURCE_RECONCILIATION = f"""{CLEAN_TABLES},
fed AS (
    SELECT lower(id) AS customer_userid, lower(tenant) AS export_group_id,
        count(*) AS n, bool_or(live IS TRUE) AS live
    FROM (
        SELECT userid, export_group_id, acct_status = 'A' AND status = 'A' FROM users
        UNION ALL
        SELECT customer, 'feed_b', status IN ('A', 'D') FROM clients WHERE customer <> 'house'
    ) feed_rows (id, tenant, live)
    GROUP BY ALL
),
loaded AS (SELECT customer_userid, export_group_id, count(*) AS n FROM h_customer GROUP BY ALL)
SELECT customer_userid, export_group_id,
    CASE WHEN loaded.n IS NULL THEN if(live, 'missing_in_hub', NULL)
        WHEN fed.n IS NULL THEN 'missing_at_source'
        WHEN NOT live THEN 'ended_at_source' END AS finding,
    coalesce(loaded.n, 0) AS hub_rows, coalesce(fed.n, 0) AS feed_rows
FROM fed FULL JOIN loaded USING (customer_userid, export_group_id)
WHERE customer_userid || export_group_id IS NOT NULL AND finding IS NOT NULL
"""

LINKS_LOST_TO_CASE = f"""{CLEAN_TABLES},
spelt (customer_userid, export_group_id, fqdn) AS (
    SELECT userid, export_group_id, virtkey FROM addons WHERE status_rec = 'A'
    UNION SELECT userid, export_group_id, domain FROM users WHERE acct_status = 'A'
),
lowered (customer_userid, export_group_id, fqdn) AS (SELECT lower(COLUMNS(*)) FROM spelt)
SELECT customer_id, domain_id, fqdn FROM lowered NATURAL JOIN h_customer NATURAL JOIN h_domain
EXCEPT SELECT customer_id, domain_id, fqdn FROM spelt NATURAL JOIN h_customer NATURAL JOIN h_domain
EXCEPT SELECT customer_id, domain_id, fqdn FROM h_customer_domain NATURAL JOIN h_domain
"""

STALE_DOMAIN_LINKS = f"""{CLEAN_TABLES},
claims (customer_userid, export_group_id, fqdn) AS (
    SELECT lower(COLUMNS(*)) FROM (
        SELECT userid, export_group_id, virtkey FROM addons WHERE status_rec = 'A'
        UNION SELECT userid, export_group_id, domain FROM users
        WHERE acct_status = 'A' AND status = 'A'
        UNION SELECT customer, 'feed_b', name FROM holdings WHERE status IN ('N', 'M', 'I')
    )
)
SELECT DISTINCT customer_id, domain_id, customer_userid, export_group_id, fqdn
FROM h_customer_domain JOIN h_customer USING (customer_id) JOIN h_domain USING (domain_id)
ANTI JOIN claims USING (customer_userid, export_group_id, fqdn)
"""

HUB_REPAIR_LINKS = f"""{CLEAN_TABLES},
resolved AS (
    SELECT *, server_id NOTNULL AND server_id NOT IN (SELECT server_id FROM h_server) AS repointed
    FROM hub_links SEMI JOIN h_customer USING (customer_id)
    WHERE (product_id ISNULL OR product_id IN (SELECT product_id FROM h_product))
        AND (domain_id ISNULL OR domain_id IN (SELECT domain_id FROM h_domain))
)
SELECT kind, customer_id, product_id, if(repointed, NULL, server_id) AS server_id, domain_id,
    count(*) AS source_rows, count(*) FILTER (repointed) AS repointed_rows
FROM resolved l
WHERE kind <> 'cust_prod_domain' OR EXISTS (
    FROM resolved p JOIN resolved d USING (customer_id)
    WHERE p.customer_id = l.customer_id AND p.kind = 'cust_prod' AND p.product_id = l.product_id
        AND d.kind = 'customer_domain' AND d.domain_id = l.domain_id
)
GROUP BY ALL
"""

HUB_ARCHIVE_ENDED_CUSTOMERS = f"""
WITH ended AS (
    SELECT customer_id
    FROM hub_customer
    SEMI JOIN ({HUB_SOURCE_RECONCILIATION}) USING (customer_userid, export_group_id)
),
links AS (SELECT *, customer_id IN (FROM ended) AS archived FROM hub_links)
SELECT kind AS target, customer_id, product_id, server_id, domain_id FROM links WHERE archived
UNION ALL BY NAME SELECT 'customer' AS target, customer_id FROM ended
UNION ALL BY NAME SELECT 'domain' AS target, domain_id
FROM links SEMI JOIN hub_domain USING (domain_id) GROUP BY ALL HAVING bool_and(archived)
"""
