"""DuckDB reference queries that compute each stream's final result from the full tables."""

from hubweave.plans.sql import CUSTOMER_DETAIL_COLUMNS, LATEST_FIRST, MERGE_TABLES
from hubweave.sources.sql import CLEAN_TABLES

STREAM_CUSTOMER_MERGE = f"""{MERGE_TABLES}
SELECT * EXCLUDE ins_dt, 'keep' AS action FROM h_customer ANTI JOIN newer USING (customer_id)
UNION ALL
SELECT customer_id, customer_userid, export_group_id, {CUSTOMER_DETAIL_COLUMNS}, 'update' FROM newer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1
UNION ALL
SELECT NULL, customer_userid, export_group_id, {CUSTOMER_DETAIL_COLUMNS}, 'insert' FROM unmatched
WHERE customer_userid || export_group_id IS NOT NULL AND upd_stamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_userid, export_group_id ORDER BY {LATEST_FIRST}
) = 1
"""

# The ids of streamed domains depend on arrival order, so this query returns only their names.
STREAMED_DOMAIN_NAMES = f"""{CLEAN_TABLES}
SELECT lower(virtkey) AS fqdn FROM addons a JOIN ledger g USING (export_group_id, acct_code)
WHERE a.status_rec = 'A' AND g.status_rec = 'A' AND product_family_desc = 'Domain Products'
    AND virtkey IS NOT NULL
EXCEPT SELECT fqdn FROM h_domain
"""

STREAM_DOMAIN_LINKS = f"""{CLEAN_TABLES}
SELECT *, NOT EXISTS (FROM h_domain d WHERE d.fqdn = added.fqdn) AS new_domain
FROM (
    SELECT customer_id, lower(k.name) AS fqdn
    FROM holdings k
    JOIN clients b ON b.customer = k.customer AND b.status IN ('A', 'D')
    JOIN h_customer ON customer_userid = lower(k.customer) AND export_group_id = 'feed_b'
    WHERE k.status IN ('N', 'M', 'I') AND product IN ('DomReg', 'DomXfer', 'DomPark')
        AND k.name IS NOT NULL
    EXCEPT SELECT customer_id, fqdn FROM h_customer_domain JOIN h_domain USING (domain_id)
) added
"""

STREAM_HOLDINGS_WITH_ACCOUNTS = f"""{CLEAN_TABLES}
SELECT DISTINCT recno, account, lower(product) AS product, lower(a.customer) AS customer,
    lower(server) AS server
FROM holdings k JOIN accounts a USING (account)
WHERE kind = 'acctprod' AND k.status IN ('N', 'M', 'I') AND a.status IN ('A', 'D')
"""

STREAM_ZERO_PRICE_ALERTS = f"""{CLEAN_TABLES}
SELECT DISTINCT export_group_id, userid, plancode,
    'Plancode ' || plancode || ' has no MRR' AS message
FROM billed WHERE pr_month = 0
"""

STREAM_DAILY_CHANGES = f"""{CLEAN_TABLES}
SELECT lower(export_group_id) AS export_group_id, upd_stamp::DATE AS change_day,
    count(*) AS changes, count(*) FILTER (acct_status = 'D') AS closures,
    max(upd_stamp) AS last_change
FROM users WHERE upd_stamp IS NOT NULL GROUP BY ALL
"""
