"""DuckDB reference queries that compute the exact values the estimates approximate."""

from hubweave.sources.sql import CLEAN_TABLES

DISTINCT_PER_TENANT = f"""{CLEAN_TABLES}
SELECT lower(export_group_id), count(*),
    count(DISTINCT lower(userid)), count(DISTINCT lower(virtkey))
FROM addons WHERE status_rec = 'A' GROUP BY ALL
"""

NAME_SETS = f"""{CLEAN_TABLES}
SELECT label, list(DISTINCT lower(name)) FILTER (name IS NOT NULL)
FROM (
    SELECT 'a_addons', virtkey FROM addons UNION ALL SELECT 'a_base', domain FROM users
    UNION ALL SELECT 'feed_b', name FROM holdings UNION ALL SELECT 'hub', fqdn FROM h_domain
) names (label, name)
GROUP BY label
"""

PRICES_PER_TENANT = f"""{CLEAN_TABLES}
SELECT export_group_id, list(pr_month) FROM billed GROUP BY ALL
"""

KEY_FREQUENCIES = f"""{CLEAN_TABLES}
SELECT source, value, count(*), sum(count(*)) OVER (PARTITION BY source)
FROM (
    SELECT 'a_user_products.userid', userid FROM addons
    UNION ALL SELECT 'a_user_products.acct_code', acct_code FROM addons
    UNION ALL SELECT 'a_users.reseller', reseller FROM users
    UNION ALL SELECT 'b_holdings.customer', customer FROM holdings
    UNION ALL SELECT 'b_holdings.product', product FROM holdings
) cells (source, value)
WHERE value IS NOT NULL GROUP BY source, value
"""

KNOWN_ADDON_NAMES = f"""{CLEAN_TABLES}
SELECT name, EXISTS (FROM h_domain WHERE fqdn = name)
FROM (SELECT DISTINCT lower(virtkey) AS name FROM addons WHERE status_rec = 'A')
WHERE name IS NOT NULL
"""
