"""DuckDB CTEs over the feeds and the hub, shared by the `sql` modules of the other packages.

Those modules define each job's expected output as a reference query, written for clarity rather
than scale. Tests compare job output against these queries; the jobs themselves never run them.
"""

CLEAN_TABLES = r"""
WITH RECURSIVE
users AS (SELECT nullif(COLUMNS(* EXCLUDE upd_stamp), '') AS "\0", upd_stamp FROM a_users),
addons AS (SELECT nullif(COLUMNS(*), '') AS "\0" FROM a_user_products),
clients AS (SELECT nullif(COLUMNS(*), '') AS "\0" FROM b_customers),
accounts AS (SELECT account, nullif(COLUMNS(* EXCLUDE account), '') AS "\0" FROM b_accounts),
holdings AS (
    SELECT recno, account, prod_version, status_history,
        nullif(COLUMNS(* EXCLUDE (recno, account, prod_version, status_history)), '') AS "\0"
    FROM b_holdings
),
machines AS (SELECT nullif(COLUMNS(*), '') AS "\0" FROM feed_servers),
ledger AS (SELECT prod_versions, nullif(COLUMNS(* EXCLUDE prod_versions), '') AS "\0" FROM gl_ref),
trade AS (
    SELECT ppid, pr_month, nullif(COLUMNS(* EXCLUDE (ppid, pr_month)), '') AS "\0" FROM partners
),
entities AS (
    SELECT entity_id, p_function, nullif(COLUMNS(* EXCLUDE (entity_id, p_function)), '') AS "\0"
    FROM hub_catalog
),
h_server AS (
    SELECT entity_id AS server_id, export_group_id, server_name, host_name, p_function, os
    FROM entities WHERE kind = 'server'
),
h_product AS (
    SELECT entity_id AS product_id, prod_name, prod_description FROM entities WHERE kind = 'product'
),
h_domain AS (SELECT domain_id, nullif(fqdn, '') AS fqdn FROM hub_domain),
h_customer AS (
    SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id, ins_dt)), '') AS "\0", ins_dt
    FROM hub_customer
),
h_cust_prod AS (SELECT customer_id, product_id, server_id FROM hub_links WHERE kind = 'cust_prod'),
h_customer_domain AS (SELECT customer_id, domain_id FROM hub_links WHERE kind = 'customer_domain'),
h_cust_prod_domain AS (
    SELECT customer_id, domain_id, product_id FROM hub_links WHERE kind = 'cust_prod_domain'
),
routed AS (
    SELECT u.*, d.ppid, s.pricecode, s.id_channel, s.id_subchannel
    FROM users u
    JOIN trade d ON d.kind = 'dealer' AND d.status_rec = 'A'
        AND d.export_group_id = u.export_group_id AND d.dealerid = u.reseller
    JOIN trade s ON s.kind = 'subchannel' AND s.status_rec = 'A'
        AND s.export_group_id = u.export_group_id AND s.ppid = d.ppid
    WHERE u.acct_status = 'A'
),
priced AS (
    SELECT r.*, p.pr_month
    FROM routed r JOIN trade p USING (export_group_id, ppid, pricecode, plancode)
    WHERE p.kind = 'price' AND p.status_rec = 'A'
),
billed AS (SELECT * FROM priced WHERE status = 'A' AND userid IS NOT NULL AND pr_month IS NOT NULL)
"""
