"""DuckDB reference queries for the matching and clustering jobs, using all-pairs comparison."""

from hubweave.functions.sql import EMAIL_KEY, PHONE_KEY
from hubweave.sources.sql import CLEAN_TABLES

_PARTIES = f"""{CLEAN_TABLES},
a AS (
    SELECT userid, export_group_id, zip, {EMAIL_KEY} AS email, {PHONE_KEY} AS phone,
        regexp_replace(lower(company), '[ ,.]', '', 'g') AS label
    FROM users WHERE status = 'A' AND userid || export_group_id IS NOT NULL
),
b AS (
    SELECT customer, zip, {EMAIL_KEY} AS email, {PHONE_KEY} AS phone,
        regexp_replace(lower(name), '[ ,.]', '', 'g') AS label
    FROM clients WHERE customer IS NOT NULL
)
"""

CROSS_FEED_CUSTOMER_MATCHES = f"""{_PARTIES}
SELECT userid, export_group_id, customer,
    bool_or(by_email) AS same_email, bool_or(NOT by_email) AS same_phone
FROM (
    SELECT userid, export_group_id, customer, true AS by_email FROM a JOIN b USING (email)
    UNION ALL SELECT userid, export_group_id, customer, false FROM a JOIN b USING (phone)
)
GROUP BY ALL
"""

# DuckDB measures edit distance in bytes, so this query only returns the candidate label pairs.
COMPANY_LABEL_PAIRS = f"""{_PARTIES}
SELECT DISTINCT userid, export_group_id, customer, a.label, b.label
FROM a JOIN b USING (zip)
WHERE least(length(a.label), length(b.label)) >= 6 AND abs(length(a.label) - length(b.label)) <= 2
"""

_CLUSTERS = f"""{CLEAN_TABLES},
points AS (SELECT customer_id, unnest([{EMAIL_KEY}, {PHONE_KEY}]) AS point FROM h_customer),
neighbours (here, there) AS (
    SELECT DISTINCT p.customer_id, q.customer_id FROM points p JOIN points q USING (point)
),
reach (customer_id, here) AS (
    SELECT customer_id, customer_id FROM h_customer
    UNION SELECT customer_id, there FROM reach JOIN neighbours USING (here)
),
clusters AS (
    SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
)
"""

CUSTOMER_IDENTITY_CLUSTERS = f"{_CLUSTERS} FROM clusters"

_NEWEST_VALUES = ", ".join(
    f"any_value({name} ORDER BY ins_dt DESC NULLS LAST, customer_id DESC) AS {name}"
    for name in ("company", "email", "phone", "country")
)

GOLDEN_CUSTOMER_RECORDS = f"""{_CLUSTERS}
SELECT cluster_id, count(*) AS members, count(DISTINCT export_group_id) AS tenants,
    min(ins_dt) AS first_loaded, {_NEWEST_VALUES}
FROM clusters JOIN h_customer USING (customer_id) WHERE cluster_size > 1 GROUP BY cluster_id
"""

SERVER_MOVE_GROUPS = f"""{CLEAN_TABLES},
hosted AS (SELECT DISTINCT customer_id, server_id FROM h_cust_prod JOIN h_server USING (server_id)),
neighbours (here, there) AS (
    SELECT DISTINCT p.server_id, q.server_id FROM hosted p JOIN hosted q USING (customer_id)
),
reach (server_id, here) AS (
    SELECT server_id, server_id FROM h_server
    UNION SELECT server_id, there FROM reach JOIN neighbours USING (here)
),
grouped AS (
    SELECT server_id, min(here) AS group_id, count(*) AS group_servers FROM reach GROUP BY ALL
)
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers
    FROM grouped LEFT JOIN hosted USING (server_id) GROUP BY ALL
) USING (group_id)
"""

DOMAIN_SHARING_DISTANCE = f"""{CLEAN_TABLES},
owned AS (
    SELECT DISTINCT customer_id, fqdn
    FROM h_customer_domain JOIN h_customer USING (customer_id) JOIN h_domain USING (domain_id)
),
reach (customer_id, hops) USING KEY (customer_id) AS (
    SELECT customer_id, 0 FROM h_customer
    WHERE customer_userid = 'wbulk001' AND export_group_id = 'group13'
    UNION ALL
    SELECT DISTINCT q.customer_id, hops + 1
    FROM reach JOIN owned p USING (customer_id) JOIN owned q USING (fqdn)
    WHERE q.customer_id NOT IN (SELECT customer_id FROM recurring.reach)
)
FROM reach
"""
