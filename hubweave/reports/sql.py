"""DuckDB SQL equivalents of the reports."""

from hubweave.functions import sql as columns
from hubweave.plans.sql import CUSTOMER_DETAIL_COLUMNS, MERGE_TABLES
from hubweave.sources.sql import CLEAN_TABLES

PLAN_PRICE_LISTING = f"""{CLEAN_TABLES}
SELECT export_group_id, userid, plancode, reseller, pr_month,
    concat(export_group_id, ' - ', userid, ',', plancode, ',', pr_month) AS line
FROM priced
"""

PLAN_PRICE_REPORT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY userid, plancode, reseller, pr_month NULLS FIRST) AS n
    FROM ({PLAN_PRICE_LISTING}) WHERE export_group_id = 'group13' AND starts_with(userid, 'w')
)
SELECT * EXCLUDE (line, n), if(pr_month = 0, 'Plancode ' || plancode || ' has no MRR', line) AS line
FROM numbered WHERE n <= ALL (SELECT n FROM numbered WHERE pr_month = 0)
"""

REVENUE_BY_CHANNEL = f"""{CLEAN_TABLES}
SELECT CASE grouping(export_group_id, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'tenant'
        ELSE 'all' END AS level,
    export_group_id, channel, count(*) AS subscriptions,
    count(*) FILTER (price = 0) AS free_subscriptions, sum(price)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT export_group_id, userid, plancode, lower(id_channel) AS channel, max(pr_month) AS price
    FROM billed GROUP BY ALL
)
GROUP BY ROLLUP (export_group_id, channel) HAVING count(*) > 0
"""

TOP_RESELLERS_BY_REVENUE = f"""{CLEAN_TABLES}
SELECT export_group_id,
    row_number() OVER (PARTITION BY export_group_id ORDER BY sum(price) DESC, reseller)::INT
        AS place,
    reseller, count(*) AS subscriptions, sum(price)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT export_group_id, reseller, userid, plancode, max(pr_month) AS price
    FROM billed GROUP BY ALL
)
GROUP BY export_group_id, reseller QUALIFY place <= 10
"""

CHANNEL_REPORT = f"""{CLEAN_TABLES}
SELECT DISTINCT id_channel, TIMESTAMP '2024-01-30 12:00:00' AS run_date
FROM trade WHERE kind = 'subchannel'
"""

CUSTOMER_CHANGE_LOG = f"""{MERGE_TABLES}
SELECT customer_id, column_name, old_value, new_value,
    strftime(upd_stamp, '%m/%d/%Y') AS changed_day
FROM (FROM h_customer UNPIVOT INCLUDE NULLS (old_value FOR column_name IN ({CUSTOMER_DETAIL_COLUMNS})))
JOIN (FROM qualifying UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({CUSTOMER_DETAIL_COLUMNS})))
    USING (customer_id, column_name)
WHERE matches = 1 AND old_value IS DISTINCT FROM new_value
"""

ACCOUNT_HISTORY_PERIODS = f"""{CLEAN_TABLES},
points AS (
    SELECT DISTINCT ON (userid, export_group_id, upd_stamp)
        userid, export_group_id, upd_stamp, plancode, wserver, acct_status
    FROM users WHERE userid || export_group_id IS NOT NULL AND upd_stamp IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
),
changes AS (
    SELECT * FROM points
    QUALIFY [plancode, wserver, acct_status] IS DISTINCT FROM lag([plancode, wserver, acct_status])
        OVER (PARTITION BY userid, export_group_id ORDER BY upd_stamp)
)
SELECT userid, export_group_id, upd_stamp AS valid_from,
    lead(upd_stamp) OVER (PARTITION BY userid, export_group_id ORDER BY upd_stamp) AS valid_to,
    plancode, wserver, acct_status
FROM changes
"""

SPLIT_CONTACT_NAMES = f"""{CLEAN_TABLES}
SELECT customer, contact, {columns.FIRST_NAME} AS first_name, {columns.LAST_NAME} AS last_name,
    {columns.FIRST_NAME_CORRECTED} AS first_corrected,
    {columns.LAST_NAME_CORRECTED} AS last_corrected
FROM clients
"""

CLASSIFY_SEGMENTS = f"""{CLEAN_TABLES}
SELECT segment, count(*) AS holdings, {columns.OS_CLASS} AS os,
    {columns.OS_CLASS_CORRECTED} AS os_corrected, {columns.LINKABLE} AS linkable
FROM holdings WHERE kind = 'acctprod' GROUP BY segment
"""

HUB_CUSTOMER_OVERVIEW = f"""{CLEAN_TABLES},
hosting AS (
    SELECT customer_id, count(DISTINCT prod_name) AS products,
        count(DISTINCT server_name) AS servers,
        string_agg(DISTINCT prod_name, ',' ORDER BY prod_name) AS product_names
    FROM h_cust_prod LEFT JOIN h_product USING (product_id) LEFT JOIN h_server USING (server_id)
    GROUP BY ALL
),
naming AS (
    SELECT customer_id, count(DISTINCT fqdn) AS domains, min(fqdn) AS first_domain
    FROM h_customer_domain JOIN h_domain USING (domain_id) GROUP BY ALL
)
SELECT customer_id, customer_userid, export_group_id, coalesce(products, 0) AS products,
    coalesce(servers, 0) AS servers, coalesce(domains, 0) AS domains, product_names, first_domain
FROM h_customer LEFT JOIN hosting USING (customer_id) LEFT JOIN naming USING (customer_id)
"""

SERVER_OUTAGE_IMPACT = f"""{CLEAN_TABLES}
SELECT server_name, count(DISTINCT c.customer_id) AS customers,
    count(DISTINCT c.customer_id) FILTER (id_channel = 'reseller') AS resellers,
    count(DISTINCT c.export_group_id) AS tenants, count(DISTINCT domain_id) AS domains
FROM h_server
LEFT JOIN (SELECT DISTINCT customer_id, server_id FROM h_cust_prod) hosted USING (server_id)
LEFT JOIN h_customer c ON c.customer_id = hosted.customer_id
LEFT JOIN h_customer_domain d ON d.customer_id = c.customer_id
WHERE server_name IS NOT NULL GROUP BY ALL
"""

SHARED_DOMAINS = f"""{CLEAN_TABLES}
SELECT fqdn, count(DISTINCT customer_id) AS customers, min(customer_id) AS first_customer_id,
    count(DISTINCT export_group_id = 'feed_b') = 2 AS in_both_feeds
FROM h_customer_domain JOIN h_domain USING (domain_id) JOIN h_customer USING (customer_id)
WHERE fqdn IS NOT NULL GROUP BY fqdn HAVING customers > 1
"""

DOMAIN_INVENTORY = f"""{CLEAN_TABLES},
codes AS (
    SELECT acct_code FROM ledger WHERE status_rec = 'A' AND product_family_desc = 'Domain Products'
),
seen (name, place) AS (
    SELECT domain, 'base' FROM users WHERE acct_status = 'A'
    UNION ALL
    SELECT virtkey, 'addons' FROM addons WHERE status_rec = 'A' AND acct_code IN (FROM codes)
    UNION ALL
    SELECT name, 'b' FROM holdings WHERE status IN ('N', 'M', 'I') AND product IN (FROM codes)
    UNION ALL
    SELECT fqdn, 'hub' FROM h_domain
)
SELECT lower(name) AS fqdn,
    bool_or(place = 'base') AS in_base, bool_or(place = 'addons') AS in_addons,
    bool_or(place = 'b') AS in_feed_b, bool_or(place = 'hub') AS in_hub
FROM seen WHERE name IS NOT NULL GROUP BY ALL
"""
